"""Mixes sources to target weights by dealing out fixed-length blocks of their words."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playerlytics.llm.common import materialize, read_documents

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


@F.pandas_udf(T.LongType())
def word_count(texts: pd.Series) -> pd.Series:
    return pd.Series([len(t.encode("utf-8", "surrogatepass").split()) if t else 0 for t in texts], dtype="int64")


def share_targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Splits ``total`` by weight; no part exceeds ``most`` times its size.

    What a capped part can't take is shared by weight among the others, until none is above.
    """
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        left = total - sum(targets[i] for i in range(len(sizes)) if i not in open_)
        whole = sum(weights[i] for i in open_)
        over = {i for i in open_ if left * weights[i] > most * sizes[i] * whole}
        for i in over or open_:
            targets[i] = most * sizes[i] if over else left * weights[i] / whole
        open_ = open_ - over if over else set()
    return targets


def shard_counts(slots: list[int], shards: int, seed: int) -> np.ndarray:
    """Multinomial counts of slots per shard and source; each column sums to ``slots``.

    Every shard draws from what the shards before it have left, and gives what a source no
    longer has to the sources with the most left.
    """
    draw, left, out = np.random.default_rng(seed), np.array(slots, np.int64), []
    for k in range(shards):
        size = int(left.sum()) // (shards - k)
        got = np.minimum(draw.multinomial(size, left / max(left.sum(), 1)), left) if size else np.zeros_like(left)
        while short := size - int(got.sum()):
            most = int((left - got).argmax())
            got[most] += min(short, int((left - got)[most]))
        left = left - got
        out.append(got)
    return np.array(out, np.int64).reshape(shards, len(slots))


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Position of each ``index`` in a pseudorandom permutation of range(``size``) chosen by ``seed``.

    A four-round Feistel network permutes the next power of four; numbers that land outside
    the range go through it again.
    """
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    x, todo = index.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():
        h, m, s = half[todo], mask[todo], seed[todo].astype(np.uint64)
        a, b = x[todo] >> h, x[todo] & m
        for k in range(4):
            f = (b + s + np.uint64(k * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            f = (f ^ (f >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            a, b = b, a ^ ((f >> np.uint64(29)) & m)
        x[todo] = (a << h) | b
        todo = x >= size.astype(np.uint64)
    return x.astype(np.int64)


@F.pandas_udf(T.LongType())
def block_of_slot(slot: pd.Series, blocks: pd.Series, seed: pd.Series) -> pd.Series:
    """The block that fills a slot. Every pass over a source has a permutation of its own."""
    passes, index = np.divmod(slot.to_numpy(), blocks.to_numpy())
    return pd.Series(permuted(index, blocks.to_numpy(), seed.to_numpy() * 1_000_003 + passes))


def measured(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``source``, ``size`` in words and ``rank``, which orders a source, per document."""
    return docs.select(
        "row",
        "doc_id",
        F.col("source").cast("string").alias("source"),
        word_count("text").alias("size"),
        F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("rank"),
    )


def mix_sources(
    rows: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    amount: float = 1.5,
    most: float = 2.0,
    block_words: int = 64,
    shards: int = 64,
    seed: int = 7,
    slice_rows: int = 50_000,
) -> DataFrame:
    """Decides which words of which documents a mix takes, and how often.

    ``rows`` is a written table as made by ``measured``. Sources in code point order, the
    missing one last, get the ``weights`` in turn and share ``amount`` times all words; none is
    used more than ``most`` times. A source's documents, in a pseudorandom order, are one
    stream of words cut into blocks of ``block_words``; every shard of the mix takes a
    multinomial number of them. Only one row per source and shard is held on the driver.

    Returns one row per input row: its columns, ``source_size``, ``target``, ``taken`` (words,
    repeats counted) and ``parts``, a list of (``turn``, ``first``, ``words``, ``shard``): the
    turn-th use of words from number ``first`` on. Documents without words have no parts.
    The result depends on the documents alone, not on how they are partitioned.
    """
    spark = rows.sparkSession
    totals = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    totals.sort(key=lambda x: (x["source"] is None, x["source"]))
    sizes = [int(x["size"]) for x in totals]
    if not totals:
        empty = "source_size long, target double, taken long, parts array<struct<turn:int,first:long,words:long,shard:int>>"
        columns = [F.lit(None).cast(c.split(" ", 1)[1]).alias(c.split(" ", 1)[0]) for c in re.split(", ", empty)]
        return rows.select("*", *columns)
    targets = share_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], amount * sum(sizes), most)
    blocks = [-(-n // block_words) for n in sizes]
    slots = [round(t / max(n, 1) * b) for t, n, b in zip(targets, sizes, blocks)]
    sources = spark.createDataFrame(
        [(x["source"], i, n, float(t), max(b, 1)) for i, (x, n, t, b) in enumerate(zip(totals, sizes, targets, blocks))],
        "source string, source_no int, source_size long, target double, blocks long",
    )

    # Where each document begins in the stream of its source.
    n_slices = sum(x["n"] for x in totals) // slice_rows + 1
    known = rows.alias("r").join(F.broadcast(sources).alias("s"), F.col("r.source").eqNullSafe(F.col("s.source"))).select(
        "r.*", "source_no", "source_size", "target", F.pmod("rank", F.lit(n_slices)).alias("slice")
    )
    before = Window.partitionBy("source_no").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = known.groupBy("source_no", "slice").agg(F.sum("size").alias("words")).select(
        "source_no", "slice", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("source_no", "slice").orderBy("rank", "doc_id", "row").rowsBetween(Window.unboundedPreceding, 0)
    placed = known.withColumn("begin", F.sum("size").over(within) - F.col("size")).join(offsets, ["source_no", "slice"])
    placed = placed.withColumn("begin", F.col("begin") + F.col("offset")).filter("size > 0")

    # The words of each document in each block.
    block = F.explode(F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("begin") + F.col("size") - 1) / block_words)))
    low = F.greatest(F.col("begin"), F.col("block") * block_words)
    high = F.least(F.col("begin") + F.col("size"), (F.col("block") + 1) * block_words)
    pieces = placed.select("row", "source_no", "begin", "size", block.alias("block")).select(
        "row", "source_no", "block", (low - F.col("begin")).alias("first"), (high - low).alias("words")
    )

    # The slots of each shard, filled by block number.
    counts = shard_counts(slots, shards, seed)
    ends = np.cumsum(counts, axis=0)
    ranges = [(k, i, int(ends[k, i] - counts[k, i]), int(ends[k, i])) for k in range(shards) for i in range(len(slots)) if counts[k, i]]
    chunk = 1 << 16
    dealt = (
        spark.createDataFrame(ranges, "shard int, source_no int, low long, high long")
        .select("*", F.explode(F.sequence("low", F.col("high") - 1, F.lit(chunk))).alias("at"))
        .repartition(F.col("shard"), F.col("source_no"), F.col("at"))
        .select("shard", "source_no", F.explode(F.sequence("at", F.least(F.col("high"), F.col("at") + chunk) - 1)).alias("slot"))
        .join(F.broadcast(sources.select("source_no", "blocks")), "source_no")
        .select(
            "shard",
            "source_no",
            F.floor(F.col("slot") / F.col("blocks")).cast("int").alias("turn"),
            block_of_slot("slot", "blocks", F.lit(seed) * 1009 + F.col("source_no")).alias("block"),
        )
    )
    taken = (
        pieces.join(dealt, ["source_no", "block"])
        .groupBy("row")
        .agg(F.sum("words").alias("taken"), F.sort_array(F.collect_list(F.struct("turn", "first", "words", "shard"))).alias("parts"))
    )
    return known.join(taken, "row", "left").select(
        *rows.columns, "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "parts"
    )


def cut_words(text: str, parts: list[tuple[int, int]]) -> str:
    """The words from ``first`` on of each part, in order; what lies between stays if parts adjoin."""
    merged: list[list[int]] = []
    for first, words in parts:
        if merged and merged[-1][1] == first:
            merged[-1][1] += words
        else:
            merged.append([first, first + words])
    spans = [m.span() for m in _WORD.finditer(text)]
    if merged == [[0, len(spans)]]:
        return text
    return "\n".join(text[spans[a][0] : spans[b - 1][1]] for a, b in merged)


@F.pandas_udf(T.StringType())
def taken_text(texts: pd.Series, parts: pd.Series) -> pd.Series:
    return pd.Series([cut_words(t, [(p["first"], p["words"]) for p in own]) for t, own in zip(texts, parts)], dtype=object)


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself, with the columns of ``docs``: each use of a document is a row with the words taken.

    ``settings`` are those of ``mix_sources``. ``n_chars``, if there is such a column, is that of
    the new text. Documents of which nothing is taken, and those without words, are left out.
    """
    inner = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    numbered = materialize(docs.select(F.monotonically_increasing_id().alias("row"), inner.alias("doc")), "mix-input")
    fields = numbered.select("row", *[F.col(f"doc.{c}").alias(c) for c in ("doc_id", "source", "text")])
    plan = mix_sources(materialize(measured(fields), "mix-sizes"), **settings)
    uses = plan.filter("taken > 0").select("row", "parts", F.explode(F.array_distinct("parts.turn")).alias("turn"))
    own = F.filter("parts", lambda p: p["turn"] == F.col("turn"))
    used = numbered.join(uses, "row").select("doc", taken_text("doc.text", own).alias("new"))
    new = {"text": F.col("new"), "n_chars": F.length("new").cast("long")}
    return used.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def source_mix(spark, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = read_documents(spark, sf_dir).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", "source")
    plan = mix_sources(materialize(measured(docs), "mix-sizes"))
    return plan.select("doc_id", "size", "source_size", "target", "taken")
