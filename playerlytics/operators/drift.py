"""Drift between a reference and a current sample: two-sample Kolmogorov-Smirnov tests,
population stability index and score histograms.

Inputs are long tables (feature, value, period) with period 'reference' or 'current'.
The KS statistic comes from counts per distinct value and distributed running sums; PSI
and histograms from counts per bin. Only per-feature statistics leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlytics.functions.pvalues import ks_pvalue_udf
from playerlytics.operators.ordered import running_totals

REF, CUR = "reference", "current"


def tag_periods(reference: DataFrame, current: DataFrame, cols: list[str]) -> DataFrame:
    """Union of both samples as (feature, value, period), NULL and NaN values dropped."""
    def long(df, period):
        return df.select(
            F.lit(period).alias("period"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])).alias("kv"),
        ).select("kv.feature", "kv.value", "period")

    both = long(reference, REF).unionByName(long(current, CUR))
    return both.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def ks_test(tagged: DataFrame, threshold: float = 0.05) -> DataFrame:
    counts = tagged.groupBy("feature", "value").agg(
        F.count_if(F.col("period") == REF).alias("r"), F.count_if(F.col("period") == CUR).alias("c")
    )
    sizes = counts.groupBy("feature").agg(F.sum("r").alias("n_ref"), F.sum("c").alias("n_cur"))
    cum = running_totals(counts, ["feature"], "value", ["r", "c"]).join(sizes, "feature")
    gaps = cum.filter((F.col("n_ref") > 0) & (F.col("n_cur") > 0)).groupBy("feature", "n_ref", "n_cur").agg(
        F.max(F.abs(F.col("cum_r") / F.col("n_ref") - F.col("cum_c") / F.col("n_cur"))).alias("statistic")
    )
    out = gaps.withColumn("p_value", ks_pvalue_udf(F.col("statistic"), F.col("n_ref"), F.col("n_cur")))
    return out.withColumn("drifted", F.col("p_value") < threshold).select("feature", "n_ref", "n_cur", "statistic", "p_value", "drifted")


def drift_summary(ks: DataFrame, warn_at: float = 0.3, retrain_above: float = 0.3) -> DataFrame:
    s = ks.agg(
        F.array_sort(F.collect_list(F.when(F.col("drifted"), F.col("feature")))).alias("drifted_features"),
        F.count(F.lit(1)).alias("tested"),
        F.count_if(F.col("drifted")).alias("_d"),
    )
    ratio = F.col("_d") / F.greatest(F.col("tested"), F.lit(1))
    return s.select(
        "drifted_features",
        "tested",
        ratio.alias("drift_ratio"),
        (ratio >= warn_at).alias("warn"),
        (ratio > retrain_above).alias("retrain"),
    )


def psi(tagged: DataFrame, bins: int = 10, floor: float = 1e-4) -> DataFrame:
    """PSI per feature over equal-width bins of the combined range; shares floored, not renormalised."""
    rng = tagged.groupBy("feature").agg(
        F.min("value").alias("_lo"), F.max("value").alias("_hi"),
        F.count_if(F.col("period") == REF).alias("n_ref"), F.count_if(F.col("period") == CUR).alias("n_cur"),
    )
    w = (F.col("_hi") - F.col("_lo")) / bins
    b = F.least(F.floor((F.col("value") - F.col("_lo")) / w).cast("int"), F.lit(bins - 1))
    binned = tagged.join(F.broadcast(rng), "feature").filter(F.col("_hi") > F.col("_lo")).withColumn("bin", b)
    cells = binned.groupBy("feature", "bin", "n_ref", "n_cur").agg(
        F.count_if(F.col("period") == REF).alias("r"), F.count_if(F.col("period") == CUR).alias("c")
    )
    r = F.greatest(F.try_divide("r", "n_ref"), F.lit(floor))
    c = F.greatest(F.try_divide("c", "n_cur"), F.lit(floor))
    per = cells.groupBy("feature").agg(F.sum((c - r) * F.log(c / r)).alias("psi"))
    return rng.join(per, "feature", "left").select(
        "feature", F.when(F.col("_hi") > F.col("_lo"), F.coalesce(F.col("psi"), F.lit(0.0))).otherwise(F.lit(0.0)).alias("psi"), "n_ref", "n_cur"
    )


def psi_status(p):
    return F.when(p < 0.1, "stable").when(p < 0.2, "slight").otherwise("significant")


def score_histograms(tagged: DataFrame, bins: int = 30) -> DataFrame:
    """Per period: counts over shared equal-width bins (last bin closed), share and the period mean."""
    rng = tagged.agg(F.min("value").alias("_lo"), F.max("value").alias("_hi")).withColumn(
        "_w", F.when(F.col("_hi") > F.col("_lo"), (F.col("_hi") - F.col("_lo")) / bins).otherwise(F.lit(1.0))
    )
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(F.least(F.floor((F.col("value") - F.col("_lo")) / F.col("_w")).cast("int"), F.lit(bins - 1)))
    binned = tagged.crossJoin(F.broadcast(rng)).withColumn("bin", b)
    counts = binned.groupBy("period", "bin").agg(F.count(F.lit(1)).alias("count"))
    per = tagged.groupBy("period").agg(F.count(F.lit(1)).alias("_n"), F.avg("value").alias("mean"))
    grid = per.crossJoin(F.broadcast(rng)).select("period", "_n", "mean", "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (
        grid.join(counts, ["period", "bin"], "left")
        .select(
            "period",
            "bin",
            (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
            (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
            (F.coalesce(F.col("count"), F.lit(0)) / F.col("_n")).alias("share"),
            "mean",
        )
        .orderBy(F.desc("period"), "bin")
    )
