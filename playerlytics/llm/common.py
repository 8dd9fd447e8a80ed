"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlytics.session import checkpoint_root

#: The characters that separate words, as in ``bytes.split()``: space, tab, \\n, \\v, \\f, \\r.
SPACE = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries made and run in this block delete their shuffle files as soon as they end.

    Otherwise the files stay until the driver's garbage collection finds that nothing refers to them, so
    those of many steps fill the disks together.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` once to the shared checkpoint folder and returns the written table.

    Later steps then read it instead of computing it again, and a lost executor costs
    only the tasks that were running on it. Values such as row numbers stay as written.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    with brief_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_parts(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in frames of at most ``rows``, so that little is held at once."""
    for batch in batches:
        for low in range(0, len(batch), rows):
            yield batch.iloc[low : low + rows]


def add_arrays(rows: DataFrame, parts: int, kind: str) -> np.ndarray:
    """Adds up arrays that many tasks have made, in ``parts`` pieces of equal length.

    ``rows`` has ``part`` (its number) and ``numbers``, the piece as bytes of NumPy type ``kind``.
    Every task adds rows as they come, so memory and what the driver gets depend on the
    length of the array alone.
    """
    wide = "<f8" if "f" in kind else "<i8"

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, raw in batch.itertuples(index=False):
                sums[part] = sums.get(part, 0) + np.frombuffer(raw, kind).astype(wide)
        yield pd.DataFrame([(k, x.tobytes()) for k, x in sums.items()], columns=["part", "numbers"])

    found = dict(rows.repartition(parts, "part").mapInPandas(add, "part int, numbers binary").collect())
    return np.concatenate([np.frombuffer(found[k], wide) for k in range(parts)]) if found else np.zeros(0, wide)


def in_parts(numbers: np.ndarray, parts: int) -> pd.DataFrame:
    """An array as rows for ``add_arrays``; ``parts`` must divide its length."""
    return pd.DataFrame({"part": range(parts), "numbers": [x.tobytes() for x in np.split(numbers, parts)]})


class NumberFilter:
    """A table of fixed size that tells whether a number may be among those of ``keys``.

    It holds for every such number and for few others, as long as there are fewer than
    ``size`` of them. Rows for which it fails need not be moved to a join; the join decides about
    the rest. ``keys`` has one column of hashes. The table takes ``size`` / 8 bytes.
    """

    def __init__(self, keys: DataFrame, size: int = 1 << 26):
        with brief_shuffles(keys.sparkSession):
            slot = keys.select(F.col(keys.columns[0]).bitwiseAND(size - 1).alias("slot"))
            words = slot.groupBy(F.shiftright("slot", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits"))
            found, table = words.toArrow(), np.zeros(size // 64, np.int64)
        table[found["word"].to_numpy()] = found["bits"].to_numpy()
        self.size, self.table = size, keys.sparkSession.sparkContext.broadcast(table.view(np.uint64))

    def may_hold(self, numbers: np.ndarray) -> np.ndarray:
        slot = np.asarray(numbers, np.int64).view(np.uint64) & np.uint64(self.size - 1)
        return (self.table.value[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
