"""Exact duplicates found by comparing lists of chunk identifiers instead of long texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlytics.llm.common import materialize, read_documents

#: A chunk has at least SHORTEST characters and ends with the next sentence or line, or at LONGEST.
SHORTEST, LONGEST = 512, 8192
CHUNK = rf"(?s).{{{SHORTEST - 1},{LONGEST - 1}}}?[.!?\n]|.{{1,{LONGEST}}}"


def chunk_recipes(docs: DataFrame, id_bits: int = 64) -> DataFrame:
    """One row per document: ``doc_id``, ``row`` (a number of its own), ``text_sha256`` and ``recipe``.

    The recipe lists the chunks of the text in order, each as an ``id`` of ``id_bits`` bits and
    the ``digest`` (SHA-256) that verifies it. Cuts depend on the content near them, so equal
    passages mostly give equal chunks wherever they stand.
    """
    text = F.coalesce("text", F.lit(""))
    identify = lambda c: F.struct(
        F.shiftrightunsigned(F.xxhash64(c), 64 - id_bits).alias("id"), F.unhex(F.sha2(c, 256)).alias("digest")
    )
    return docs.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        F.sha2(text, 256).alias("text_sha256"),
        F.transform(F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0)), identify).alias("recipe"),
    )


def exact_duplicates(docs: DataFrame, id_bits: int = 64) -> DataFrame:
    """Groups documents with identical texts; the row with the largest ``doc_id`` stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the ``doc_id`` of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256``. A missing text equals an empty one. If
    rows share the largest ``doc_id``, one of them stays; a missing ``doc_id`` ranks lowest.

    Chunks are first reduced to one entry per identifier. An identifier that stands for two
    different chunks is not used: documents that hold it are told apart by the digests of
    their chunks as well.
    """
    recipes = materialize(chunk_recipes(docs, id_bits), "chunk-recipes")
    chunks = recipes.select("row", F.explode("recipe").alias("chunk")).select("row", "chunk.*")
    ambiguous = materialize(
        chunks.groupBy("id")
        .agg(F.min("digest").alias("first"), F.max("digest").alias("last"))
        .filter("first <> last")
        .select("id"),
        "ambiguous-chunks",
    )
    listed = recipes.select("doc_id", "row", "text_sha256", F.col("recipe.id").alias("ids"), F.lit(None).cast("array<binary>").alias("digests"))
    if not ambiguous.isEmpty():
        unsure = chunks.join(ambiguous, "id", "left_semi").select("row").distinct().withColumn("unsure", F.lit(True))
        listed = recipes.join(unsure, "row", "left").select(
            "doc_id", "row", "text_sha256", F.col("recipe.id").alias("ids"), F.when(F.col("unsure"), F.col("recipe.digest")).alias("digests")
        )
    same = ["ids", "digests"]
    last = F.max(F.struct("doc_id", "row"))
    groups = listed.groupBy(*same).agg(F.count("*").alias("group_size"), last.alias("keep")).filter("group_size > 1")
    a, b = listed.alias("a"), groups.alias("b")
    return a.join(b, F.col("a.ids").eqNullSafe(F.col("b.ids")) & F.col("a.digests").eqNullSafe(F.col("b.digests")), "left").select(
        "a.doc_id",
        F.when(F.col("b.keep").isNull(), F.col("a.doc_id")).otherwise(F.col("b.keep.doc_id")).alias("keep_id"),
        F.coalesce("b.group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("b.keep.row") == F.col("a.row"), F.lit(True)).alias("kept"),
        "a.text_sha256",
    )


def exact_copies(spark, sf_dir: str) -> DataFrame:
    """Which document of each group of identical texts stays, for the whole corpus."""
    return exact_duplicates(read_documents(spark, sf_dir).select("doc_id", "text"))
