"""Writing tables: atomic replacement by versions, appends, CSV copies.

A replaced table is a folder of versions (``_v000001``, ``_v000002`` ...). A new version is
written completely, with Spark's ``_SUCCESS`` marker, before it becomes visible, and readers
pick the newest complete version, so a reader never sees a half-written table and a
failed job leaves the previous version in place. Folder names start with an underscore,
which Spark's file listing skips when the folder itself is read as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    jvm = spark.sparkContext._jvm
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("_v") and name[2:].isdigit():
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            out.append((int(name[2:]), done))
    return sorted(out)


def current_version_path(spark: SparkSession, path: str) -> str | None:
    done = [v for v, ok in _versions(spark, path) if ok]
    return f"{path.rstrip('/')}/_v{done[-1]:06d}" if done else None


def read_current(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The newest complete version of a replaced table, or None when there is none."""
    vpath = current_version_path(spark, path)
    if vpath is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(vpath)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` as a new version of the table at ``path`` and returns the written table."""
    spark = df.sparkSession
    versions = _versions(spark, path)
    nxt = (versions[-1][0] + 1) if versions else 1
    target = f"{path.rstrip('/')}/_v{nxt:06d}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.parquet(target)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Appends rows; Spark's commit protocol makes each append all-or-nothing."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """A header-bearing CSV copy of a table (one folder of part files)."""
    df.write.mode("overwrite").option("header", True).csv(path)
