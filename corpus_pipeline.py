"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir), works on all documents that the one before it left, and
returns a DataFrame, which is written and read again before the next stage. All but the last
return the columns of ``docs``, whatever they are. They handle missing values as the
operators that they call do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlytics.llm.common import materialize, read_documents
from playerlytics.llm.lines import drop_common_lines
from playerlytics.llm.mixing import mixed_documents
from playerlytics.llm.near import near_duplicates, row_hash
from playerlytics.llm.packing import cut_documents, default_tokenizer, place_pieces
from playerlytics.llm.quality import judge_documents


def _same_columns(new: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``new``, with ``n_chars`` as it is now."""
    length = F.length("text").cast("long")
    return new.select(*[length.alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that fail a quality rule."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    given = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text", "lang")]).alias("given")
    judged = judge_documents(docs.select("doc_id", "text", "lang", given), labels).filter("quality.kept")
    return judged.select("doc_id", "text", "lang", "given.*").select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that many documents share from all but one of them."""
    given = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]).alias("given")
    left = drop_common_lines(docs.select("doc_id", "text", given))
    return _same_columns(left.select("doc_id", "text", "given.*"), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, and all that have none."""
    first = near_duplicates(docs.select("doc_id", "text")).filter("first")
    first = first.select(F.struct("doc_id", "sig").alias("_first")).distinct()
    given = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("given")
    own = docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"), row_hash().alias("sig")).alias("_own"), given)
    kept = own.join(first, F.col("_own").eqNullSafe(F.col("_first")), "left_semi")
    return kept.dropDuplicates(["_own"]).select("given.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes words from every source according to its weight, some of them twice."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts the documents into token pieces and gives each its place in a training sequence."""
    return place_pieces(cut_documents(docs, default_tokenizer()))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder: one row per piece of a training sequence."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
