"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

Each rule compares one signal of a text (share of symbols, capitals, repeated words ...)
with a cutoff. Cutoffs are chosen per stratum, for example per language, from labelled
documents: a cutoff may be used only if an exact binomial test shows that it rejects at
most a stated share of the good documents. Testing runs from the laxest cutoff to stricter
ones and stops at the first that fails, so that only strata and rules, not cutoffs, need a
correction for multiple tests.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playerlytics.llm.common import materialize, read_documents

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Signals in [0, 1]; a document with a value above the cutoff is rejected.
RULES = ["symbols", "marks", "capitals", "dup_lines", "repeats"]
#: Cutoffs are multiples of 1 / STEPS.
STEPS = 200

_SPACES = np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8)
_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_MARKS = np.array([b for b in range(33, 127) if not chr(b).isalnum()])
_LETTERS = np.array([b for b in range(128) if chr(b).isalpha()])


def words_in_repeats(words: list[bytes]) -> int:
    """Number of words inside three-word windows that occur at least twice among ``words``."""
    if len(words) < 4:
        return 0
    ids = pd.factorize(np.array(words, dtype=object))[0].astype(np.int64)
    base = ids.max() + 1
    pairs = np.unique(ids[:-1] * base + ids[1:], return_inverse=True)[1]
    _, which, times = np.unique(pairs[:-1] * base + ids[2:], return_inverse=True, return_counts=True)
    hit = times[which] > 1
    inside = np.zeros(len(ids), bool)
    for k in range(3):
        inside[k : k + len(hit)] |= hit
    return int(inside.sum())


def text_signals(text: str | None) -> tuple:
    """The counts in ``COUNTS`` and then the values in ``RULES`` of one text; None counts as empty."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    by_byte = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words = raw.split()
    chars = int(by_byte[:128].sum() + by_byte[192:].sum() - by_byte[_SPACES].sum())
    lines = [line for line in raw.split(b"\n") if line.strip()]
    counts = (len(words), chars, int(by_byte[_SYMBOLS].sum()), len(lines) - len(set(lines)), words_in_repeats(words))
    letters = by_byte[_LETTERS].sum()
    return *counts, *(
        float(part / max(whole, 1))
        for part, whole in (
            (counts[2], chars),
            (by_byte[_MARKS].sum(), chars),
            (by_byte[65:91].sum(), letters),
            (counts[3], len(lines)),
            (counts[4], len(words)),
        )
    )


@F.pandas_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS] + [T.StructField(r, T.DoubleType()) for r in RULES]))
def signals(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_signals(t) for t in texts], columns=COUNTS + RULES)


#: Otherwise Spark measures every text once for a filter on the signals and again for the signals themselves.
signals = signals.asNondeterministic()


def binomial_tail(k: np.ndarray, n: int, p: float) -> np.ndarray:
    """P(X <= k) for X ~ Binomial(n, p), exactly summed, for each k."""
    top = int(np.max(k, initial=0))
    log = [
        math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
        for i in range(top + 1)
    ]
    return np.minimum(np.cumsum(np.exp(log)), 1.0)[k]


def choose_cutoff(good: np.ndarray, bad: np.ndarray, risk: float, level: float) -> float:
    """The most useful cutoff among those proven to reject at most ``risk`` of good documents.

    ``good`` and ``bad`` count labelled documents by ceil(signal * STEPS). A cutoff is proven
    if a true rejection rate of ``risk`` would show so few rejections with a probability of at
    most ``level``. Of the proven ones, the cutoff with the most bad minus good rejections
    wins, the laxest if several do. Returns infinity, which rejects nothing, if none helps.
    """
    over_good = good.sum() - np.cumsum(good)  # rejected at cutoff i / STEPS
    over_bad = bad.sum() - np.cumsum(bad)
    best, cutoff = 0, math.inf
    tail = binomial_tail(over_good, int(good.sum()), risk)
    for i in range(len(good) - 1, -1, -1):
        if tail[i] > level:
            break
        if over_bad[i] - over_good[i] > best:
            best, cutoff = over_bad[i] - over_good[i], i / STEPS
    return cutoff


def fit_cutoffs(labelled: DataFrame, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """One row per stratum with a cutoff for each rule.

    ``labelled`` has ``stratum``, ``good`` (boolean) and the signals in ``RULES``. With a
    probability of at least 1 - ``error``, the rules together reject at most ``risk`` of the
    good documents in every stratum: each rule gets an equal part of ``risk``, and each test
    an equal part of ``error``. Strata with too few labels get infinite cutoffs.
    """
    cells = F.explode(
        F.array(*[F.struct(F.lit(r).alias("rule"), F.ceil(F.col(r) * STEPS).cast("int").alias("step")) for r in RULES])
    )
    counts = materialize(
        labelled.select("stratum", "good", cells.alias("cell"))
        .groupBy("stratum", "cell.rule", "cell.step")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")),
        "quality-counts",
    )
    tests = len(RULES) * max(1, counts.select("stratum").distinct().count())

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        row = {"stratum": group["stratum"].iloc[0]}
        for rule in RULES:
            own = group[group["rule"] == rule]
            good, bad = (np.bincount(own["step"], own[c], STEPS + 1).astype(np.int64) for c in ("good", "bad"))
            row[f"max_{rule}"] = choose_cutoff(good, bad, risk / len(RULES), error / tests)
        return pd.DataFrame([row])

    schema = "stratum string, " + ", ".join(f"max_{r} double" for r in RULES)
    return materialize(counts.groupBy("stratum").applyInPandas(choose, schema), "quality-cutoffs")


def judge_documents(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.02, error: float = 0.05
) -> DataFrame:
    """Adds ``quality`` to each document: its counts and signals, ``base_failed`` and ``kept``.

    ``docs`` has ``doc_id``, ``text`` and the ``stratum`` column; ``labels`` has ``doc_id``
    and ``quality`` (1 good, 0 bad). Texts with fewer than 50 words, or with more than half of
    their words in repeated three-word windows, fail the base rules; the rest is judged by the
    fitted cutoffs. Missing texts count as empty, a missing stratum as one of its own, labels
    without a quality are left out, and repeated label rows count once. A label counts for
    every row with its ``doc_id``. Without labels only the base rules reject.
    An input column named ``quality`` is replaced.
    """
    name = F.coalesce(F.col(stratum).cast("string"), F.lit(""))
    measured = docs.drop("quality").withColumn("quality", signals("text"))
    truth = labels.filter(F.col("quality").isNotNull()).groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    narrow = docs.select("doc_id", name.alias("stratum"), signals("text").alias("s")).select("doc_id", "stratum", "s.*")
    cutoffs = fit_cutoffs(narrow.filter(~_base_failed(F.col)).join(truth, "doc_id"), risk, error)
    cutoffs = cutoffs.select(F.struct("*").alias("_cutoffs"))
    value = lambda c: F.col(f"quality.{c}")
    over = [F.coalesce(value(r) > F.col(f"_cutoffs.max_{r}"), F.lit(False)) for r in RULES]
    rejected = over[0]
    for test in over[1:]:
        rejected = rejected | test
    failed = _base_failed(value)
    judged = F.struct("quality.*", failed.alias("base_failed"), (~failed & ~rejected).alias("kept"))
    return (
        measured.join(cutoffs, name == F.col("_cutoffs.stratum"), "left")
        .withColumn("quality", judged)
        .drop("_cutoffs")
    )


def _base_failed(value):
    return (value("n_words") < 50) | (100 * value("n_repeat_words") > 50 * value("n_words"))


def quality_rules(spark, sf_dir: str) -> DataFrame:
    """The verdict and the counts behind it for every document of the corpus."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    return judge_documents(docs, labels).select("doc_id", *[f"quality.{c}" for c in [*COUNTS, "base_failed", "kept", *RULES]])
