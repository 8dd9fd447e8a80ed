"""Removes passages that repeat across documents, found by hashing sentences, lines and runs of words.

Whole sentences and lines are compared as units, wherever each of them came first. Passages that
begin or end inside a sentence, or have none, are found as windows of words: two equal windows
have the same least hash among the short grams in them, so only windows whose least gram
occurs more than once are compared.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlytics.llm.common import NumberFilter, materialize, read_documents, small_parts

#: A unit ends at a line break, after a closing mark, or before a word that starts with a capital.
_BREAK = re.compile(r"\n\s*|\s+(?=[A-ZÀ-ÖØ-Þ])|(?<=[.!?。！？])\s*(?=\S)")

UNIT_WORDS = 8
PASSAGE_WORDS = 30
_WORD = re.compile(r"\S+")
_MIX, _JOIN = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def split_units(text: str | None) -> tuple[list[tuple[int, int, int]], list[str]]:
    """(start, end, number of words) of each unit of ``text``, and all its words in lower case."""
    text = text or ""
    units, words, at = [], [], 0
    for start, end in [*(m.span() for m in _BREAK.finditer(text)), (len(text), len(text))]:
        if own := text[at:start].lower().split():
            units.append((at, start, len(own)))
            words += own
        at = end
    return units, words


def text_units(text: str | None, unit_words: int = UNIT_WORDS) -> tuple[list[tuple[int, int, int]], list[int]]:
    """The units of ``text`` as in ``split_units``, and the digest of each.

    A digest covers the words of its unit, in lower case and without regard to white space,
    and those of the next units until there are ``unit_words``. So short units only match as
    part of a longer passage.
    """
    units, words = split_units(text)
    firsts = [0, *accumulate(n for _, _, n in units)]
    ends = [firsts[min(bisect_left(firsts, first + unit_words), len(units))] for first in firsts[:-1]]
    covered = (" ".join(words[a:b]).encode("utf-8", "surrogatepass") for a, b in zip(firsts, ends))
    digests = [xxhash.xxh3_64_intdigest(c) - (1 << 63) for c in covered]
    return units, digests


def run_digests(words: np.ndarray, size: int) -> np.ndarray:
    """A digest of the ``size`` words from each place on, given the hashes of all words.

    Runs of 1, 2, 4 ... words are put together from two halves, and ``size`` from these.
    """
    n = max(0, len(words) - size + 1)
    out, done, runs, width = np.zeros(n, np.uint64), 0, words, 1
    while width <= size:
        if size & width:
            out, done = (out ^ (out >> np.uint64(31))) * _JOIN + runs[done : done + n], done + width
        runs, width = (runs[:-width] ^ (runs[:-width] >> np.uint64(29))) * _MIX + runs[width:], 2 * width
    return (out ^ (out >> np.uint64(32))) * _MIX


def word_windows(text: str | None, size: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words and of the grams of ``text``, and the least gram in each window of ``size`` words."""
    words = (text or "").lower().split()
    if len(words) < size:
        return (np.empty(0, np.uint64),) * 3
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    grams = run_digests(hashes, gram)
    least, width, whole = grams, 1, size - gram + 1
    while width < whole:
        step = min(width, whole - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return hashes, grams, least


def joined_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` in order, with those that meet or overlap as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            start, end = out[-1][0], max(end, out.pop()[1])
        out.append((start, end))
    return out


def repeated_spans(units: list[tuple[int, int, int]], repeated: set[int], least: int) -> list[tuple[int, int]]:
    """Start and end of each run of ``repeated`` units that has ``least`` words or more."""
    spans, run = [], []
    for k in range(len(units) + 1):
        if k in repeated and k < len(units):
            run.append(units[k])
        elif run:
            if sum(u[2] for u in run) >= least:
                spans.append((run[0][0], run[-1][1]))
            run = []
    return spans


def drop_repeated_passages(docs: DataFrame, unit_words: int = UNIT_WORDS, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Removes repeated passages of ``passage_words`` words or more from all documents but the first.

    Of each unit (see ``text_units``) the occurrence in the smallest ``doc_id``, and there the
    first, stays; the others are repeats. Runs of repeats with enough words are removed. So is every
    run of ``passage_words`` words or more that occurs earlier in the same order, wherever it
    begins and ends; case and white space don't count.

    Returns the columns of ``docs`` with the shortened ``text``, and ``removed``: the ``start`` and
    ``end`` of each removed span, in characters of the original text. A column named ``removed``
    is replaced. Missing texts count as empty. Equal rows with one ``doc_id`` are one document; a
    missing ``doc_id`` ranks first.
    """

    def list_units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.iloc[low : low + 1000]
                digests = [text_units(t, unit_words)[1] for t in part["text"]]
                sizes = [len(d) for d in digests]
                yield pd.DataFrame(
                    {
                        "doc_id": np.repeat(part["doc_id"].to_numpy(), sizes),
                        "sig": np.repeat(part["sig"].to_numpy(), sizes),
                        "unit": np.concatenate([np.arange(n) for n in sizes]).astype("int32"),
                        "digest": np.concatenate([np.array(d, np.int64) for d in digests]),
                    }
                )

    sig = F.xxhash64(F.coalesce("text", F.lit("")))
    # A missing doc_id gets a number below all others, so that it can be ranked and joined.
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    keyed = docs.select(rank.alias("doc_id"), sig.alias("sig"), "text").filter("text is not null")
    units = materialize(keyed.mapInPandas(list_units, "doc_id long, sig long, unit int, digest long"), "units")
    first = F.min(F.struct("doc_id", "sig", "unit")).alias("first")
    groups = units.groupBy("digest").agg(F.count("*").alias("n"), first).filter("n > 1").select("digest", "first")
    repeats = units.join(groups, "digest").filter(F.struct("doc_id", "sig", "unit") != F.col("first"))
    # Each step is written by itself, so that the disks hold the shuffle files of one at a time.
    repeats = materialize(repeats.select("doc_id", "sig", "unit"), "repeated-units")

    # Equal windows share their least gram whatever its length; long ones seldom repeat by chance.
    gram = passage_words // 2 + 1

    def list_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in small_parts(batches):
            found = [word_windows(t, passage_words, gram)[1:] for t in part["text"]]
            yield pd.DataFrame({"gram": np.concatenate([g[np.isin(g, least)] for g, least in found]).view(np.int64)})

    grams = keyed.select("text").mapInPandas(list_grams, "gram long")
    common = NumberFilter(grams.groupBy("gram").count().filter("count > 1").select("gram"))

    def candidates(text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """First word of each window that may occur elsewhere, and the hashes of all words."""
        words, _, least = word_windows(text, passage_words, gram)
        return np.flatnonzero(common.may_hold(least.view(np.int64))), words

    def list_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in small_parts(batches):
            found = [candidates(t) for t in part["text"]]
            sizes = [len(at) for at, _ in found]
            yield pd.DataFrame(
                {
                    "doc_id": np.repeat(part["doc_id"].to_numpy(), sizes),
                    "sig": np.repeat(part["sig"].to_numpy(), sizes),
                    "word": np.concatenate([at for at, _ in found]).astype("int32"),
                    "digest": np.concatenate([run_digests(words, passage_words)[at] if len(at) else words[:0] for at, words in found]).view(np.int64),
                }
            )

    windows = keyed.mapInPandas(list_windows, "doc_id long, sig long, word int, digest long")
    firsts = windows.groupBy("digest").agg(F.min(F.struct("doc_id", "sig", "word")).alias("first")).select("first.*")
    firsts = materialize(firsts, "first-windows")
    # For each document its repeated units, and the windows that it has first.
    known = repeats.select("doc_id", "sig", "unit", F.lit(None).cast("int").alias("word")).union(
        firsts.select("doc_id", "sig", F.lit(None).cast("int"), "word")
    )
    known = known.groupBy(F.col("doc_id").alias("_rank"), F.col("sig").alias("_sig")).agg(
        F.collect_set("unit").alias("repeated"), F.collect_list("word").alias("firsts")
    )

    @F.pandas_udf("text string, removed array<struct<start:int,end:int>>")
    def cut(texts: pd.Series, repeated: pd.Series, firsts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own, first in zip(texts, repeated, firsts):
            spans = [] if own is None or not len(own) else repeated_spans(split_units(text)[0], set(own), passage_words)
            later = np.setdiff1d(candidates(text)[0], [] if first is None else first).astype(int)
            if len(later):
                words = [m.span() for m in _WORD.finditer(text)]
                spans = joined_spans(spans + [(words[k][0], words[k + passage_words - 1][1]) for k in later])
            kept, at = [], 0
            for start, end in spans:
                kept.append(text[at:start])
                at = end
            rows.append(("".join(kept) + (text or "")[at:], spans))
        return pd.DataFrame(rows, columns=["text", "removed"])

    columns = [c for c in docs.columns if c != "removed"]
    inner = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc")
    joined = docs.select(inner, rank.alias("_rank"), sig.alias("_sig"), "text").join(known, ["_rank", "_sig"], "left")
    return joined.select("doc", cut("text", "repeated", "firsts").alias("new")).select(
        *[F.col("new.text") if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in columns], "new.removed"
    )


def repeated_passages(spark, sf_dir: str) -> DataFrame:
    """Each document of the corpus without the passages that an earlier one has, and what was removed."""
    out = drop_repeated_passages(read_documents(spark, sf_dir).select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return out.select("doc_id", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "removed", "text")
