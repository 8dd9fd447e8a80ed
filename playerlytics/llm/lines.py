"""Removes lines that many documents share, remembering them in levelled sorted runs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlytics.llm.common import SPACE, materialize, read_documents
from playerlytics.session import checkpoint_root

KEY = ["k1", "k2"]
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class LineRuns:
    """Counts of line hashes over batches of documents, kept as sorted runs in levels.

    A run has one row per line: its hash (``k1``, ``k2``), ``n_docs`` and ``keeper``, the
    document whose copy stays: the largest ``doc_id`` of the first ``batch`` that had the
    line. ``fanout`` runs of one level are merged into one of the next, so a line is written
    anew once per level and a batch meets few runs.
    """

    def __init__(self, spark: SparkSession, min_docs: int = 3, fanout: int = 4):
        self.spark, self.min_docs, self.fanout = spark, min_docs, fanout
        self.root = f"{checkpoint_root(spark)}/line-runs-{uuid.uuid4().hex}"
        self.levels: list[list[str]] = [[]]
        self.batches = 0

    def add(self, lines: DataFrame) -> None:
        """Adds a batch of lines (``k1``, ``k2``, ``doc_id``), without those known to be common."""
        counts = (
            lines.groupBy(*KEY, "doc_id").agg(F.lit(1).alias("one"))
            .groupBy(*KEY)
            .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
            .withColumn("batch", F.lit(self.batches))
        )
        if self.batches:
            counts = counts.join(self.common(), KEY, "left_anti")
        self.batches += 1
        self._write(counts, 0)

    def common(self) -> DataFrame:
        """``k1``, ``k2`` and ``keeper`` of the lines found in at least ``min_docs`` documents."""
        return self._merged([p for level in self.levels for p in level]).filter(F.col("n_docs") >= self.min_docs).select(*KEY, "keeper")

    def _merged(self, paths: list[str]) -> DataFrame:
        first = F.min_by("keeper", "batch")
        return self.spark.read.parquet(*paths).groupBy(*KEY).agg(
            F.sum("n_docs").alias("n_docs"), first.alias("keeper"), F.min("batch").alias("batch")
        )

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.root}/level-{level}/{uuid.uuid4().hex}"
        run.sortWithinPartitions(*KEY).write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) >= self.fanout:
            merged, self.levels[level] = self._merged(self.levels[level]), []
            self._write(merged, level + 1)


def line_key(line):
    """A line without space around it and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACE)), _UPPER, _UPPER.lower())


def drop_common_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 4) -> DataFrame:
    """Removes lines found in at least ``min_docs`` documents from all but the largest ``doc_id``.

    Returns the columns of ``docs`` with the shortened ``text``, and ``n_lines`` (before) and
    ``n_dropped``, which replace input columns of these names. Lines are compared by
    ``line_key``; those with keys under ``min_chars`` characters always stay, and so does every
    line of the document that keeps it. Missing texts count as one empty line and come back
    empty. Rows with one ``doc_id`` are one document; a missing ``doc_id`` is a document that
    ranks lowest.

    Documents are added in batches from the largest ``doc_id`` down, so the first batch with a
    line holds the copy that stays.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    split = F.split(text, "\n")
    keyed = docs.select("doc_id", F.xxhash64(text).alias("sig"), F.posexplode(split).alias("pos", "line"))
    keyed = keyed.withColumn("key", line_key(F.col("line"))).filter(F.length("key") >= min_chars)
    ends = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    low, high = (ends[0] or 0, ends[1] or 0)
    below = F.lit(high).cast("decimal(20,0)") - F.col("doc_id").cast("decimal(20,0)")  # ids may span more than 63 bits
    batch = F.coalesce(F.floor(below / ((high - low) // batches + 1)), F.lit(batches - 1)).cast("int")
    lines = materialize(
        keyed.select("doc_id", "sig", "pos", F.xxhash64("key").alias("k1"), F.xxhash64(F.lit("line"), "key").alias("k2"), batch.alias("batch")),
        "lines",
    )
    runs = LineRuns(spark, min_docs)
    for b in range(batches):
        runs.add(lines.filter(F.col("batch") == b).select(*KEY, "doc_id"))
    drops = (
        lines.join(runs.common(), KEY)
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "sig")
        .agg(F.collect_set("pos").alias("drop"))
        .select(F.struct("doc_id", "sig").alias("of"), "drop")
    )
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("given"))
    text = F.coalesce("given.text", F.lit(""))
    split, key = F.split(text, "\n"), F.struct("given.doc_id", F.xxhash64(text).alias("sig"))
    left = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("drop"))
    rest = F.array_join(F.transform(left, lambda i: F.get(split, i)), "\n")
    return own.join(drops, key.eqNullSafe(F.col("of")), "left").select(
        *[
            F.when(F.col("drop").isNull(), text).otherwise(rest).alias(c) if c == "text" else F.col("given")[c].alias(c)
            for c in docs.columns if c not in ("n_lines", "n_dropped")
        ],
        F.size(split).cast("long").alias("n_lines"),
        F.coalesce(F.size("drop"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def common_lines(spark, sf_dir: str) -> DataFrame:
    """How many lines each document of the corpus loses as common ones, and a digest of what is left."""
    kept = drop_common_lines(read_documents(spark, sf_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
