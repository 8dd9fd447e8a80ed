"""Running sums, ranks and exact quantiles that stay distributed.

A window with no partition key (or one per class or feature) pushes a whole table
through one task. Instead, the rows (already reduced to one row per distinct value)
are cut into ranges of the ordering value; each range's totals form a small table whose
prefix sums give every range its starting offset; the running sum inside a range is then
a window over that range only. The ends of the ranges are fixed values, so a row is in the
same range wherever the plan computes it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from playerlytics.session import checkpoint_root
from playerlytics.sources.sinks import replace_table

#: Values looked at for each range when choosing where ranges end.
SAMPLED_PER_RANGE = 20


def count_once(counts: DataFrame) -> DataFrame:
    """Writes counts per value to the checkpoint folder: running totals read their rows several times."""
    return replace_table(counts, f"{checkpoint_root(counts.sparkSession)}/value-counts-{uuid.uuid4().hex}")


def hash_range(hashed: Column, ranges: int) -> Column:
    """Numbers at least ``ranges`` consecutive ranges of a 64-bit hash. Hashes are spread evenly, so none need be looked at."""
    return F.shiftright(hashed, 64 - max(ranges - 1, 1).bit_length())


def range_number(df: DataFrame, order: str, ranges: int) -> Column:
    """A column that numbers ``ranges`` consecutive, roughly equal ranges of ``order`` from 0.

    The ends are read once from the values with the smallest hashes and become constants.
    NULL is in range 0. Uneven ends only make ranges uneven, never a running sum wrong.
    """
    value = df.select(F.col(order).alias("v")).filter("v is not null")
    some = value.orderBy(F.xxhash64("v")).limit(SAMPLED_PER_RANGE * ranges).orderBy("v").collect()
    ends = [F.lit(r["v"]) if not isinstance(r["v"], tuple) else _struct(r["v"]) for r in some[SAMPLED_PER_RANGE::SAMPLED_PER_RANGE]]
    if not ends:
        return F.lit(0)
    # Binary search for the number of ends below the value. Places after the last end give NULL and are not taken.
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(ends).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(F.array(*ends), at + step - 1) < F.col(order), at + step).otherwise(at))


def _struct(row) -> Column:
    return F.struct(*[F.lit(v).alias(name) for name, v in row.asDict().items()])


def running_totals(
    df: DataFrame,
    by: list[str],
    order: str,
    sums: list[str],
    descending: bool = False,
    buckets: int | None = None,
    hashed: str | None = None,
) -> DataFrame:
    """Adds ``cum_<c>`` for each column in ``sums``: the sum of ``c`` over rows of the same
    ``by`` group whose ``order`` value is at or before this row's (ties are not expected:
    pass one row per distinct order value). ``descending`` runs from the largest value.
    ``by`` has few groups (classes, features, models): one row per group and range is broadcast.
    If ``order`` is a struct that begins with a hash, ``hashed`` names the hash."""
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    okey = F.col(order).desc_nulls_last() if descending else F.col(order).asc_nulls_first()
    ranged = df.withColumn("_bucket", hash_range(F.col(hashed), n) if hashed else range_number(df, order, n))
    totals = ranged.groupBy(*by, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    bucket_order = F.desc("_bucket") if descending else F.asc("_bucket")
    before = (Window.partitionBy(*by) if by else Window).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_bucket", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums]
    )
    inner = Window.partitionBy(*by, "_bucket").orderBy(okey).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranged.join(F.broadcast(offsets), [*by, "_bucket"]).select(
        *df.columns, *[(F.col(f"_off_{c}") + F.sum(c).over(inner)).alias(f"cum_{c}") for c in sums]
    )


def long_values(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """Unpivots ``cols`` into (by..., feature, value) as doubles, dropping NULL and NaN values."""
    by = by or []
    stacked = df.select(
        *by,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])
        ).alias("_kv"),
    ).select(*by, "_kv.feature", "_kv.value")
    return stacked.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def exact_quantiles(
    df: DataFrame, cols: list[str], probs: list[float], by: list[str] | None = None, names: list[str] | None = None
) -> DataFrame:
    """Exact quantiles with linear interpolation at position p*(n-1) over non-null values.

    Returns one row per (by..., feature) with one column per probability (named by
    ``names``, default ``q<p>``) plus ``n``. Values are first counted per distinct value,
    then located through distributed running counts; no group's values are ever held in
    one task's memory.
    """
    by = by or []
    names = names or [f"q{str(p).replace('.', '_')}" for p in probs]
    keys = by + ["feature"]
    counts = count_once(long_values(df, cols, by).groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("cnt")))
    cum = running_totals(counts, keys, "value", ["cnt"]).withColumn("_prev", F.col("cum_cnt") - F.col("cnt"))
    sizes = counts.groupBy(*keys).agg(F.sum("cnt").alias("n"))
    prob_rows = F.explode(
        F.array(*[F.struct(F.lit(i).alias("pi"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)])
    )
    targets = sizes.select(*keys, "n", prob_rows.alias("_t")).select(
        *keys, "n", "_t.pi", "_t.p", (F.col("_t.p") * (F.col("n") - 1)).alias("_pos")
    ).withColumns(
        {
            "_lo": F.floor("_pos").cast("long"),
            "_hi": F.least(F.floor("_pos").cast("long") + 1, F.col("n") - 1),
            "_frac": F.col("_pos") - F.floor("_pos"),
        }
    )
    hit_lo = (F.col("_prev") <= F.col("_lo")) & (F.col("_lo") < F.col("cum_cnt"))
    hit_hi = (F.col("_prev") <= F.col("_hi")) & (F.col("_hi") < F.col("cum_cnt"))
    picked = (
        cum.join(F.broadcast(targets), keys)
        .filter(hit_lo | hit_hi)
        .groupBy(*keys, "n", "pi", "_frac")
        .agg(F.max(F.when(hit_lo, F.col("value"))).alias("_xlo"), F.max(F.when(hit_hi, F.col("value"))).alias("_xhi"))
        .withColumn("_q", F.col("_xlo") + (F.col("_xhi") - F.col("_xlo")) * F.col("_frac"))
    )
    return (
        picked.groupBy(*keys, "n")
        .pivot("pi", list(range(len(probs))))
        .agg(F.first("_q"))
        .withColumnsRenamed({str(i): names[i] for i in range(len(probs))})
    )
