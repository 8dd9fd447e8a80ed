"""A/B experiment analysis: cleaning, audit, two-proportion tests, bootstrap and round bands.

Differences are control minus treatment (gate_30 - gate_40). All per-arm work reduces
to counts, so every analysis costs one scan of the experiment table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playerlytics.functions.pvalues import normal_two_sided_udf
from playerlytics.operators.ordered import exact_quantiles

ARMS = ("gate_30", "gate_40")
COLUMNS = ["userid", "version", "sum_gamerounds", "retention_1", "retention_7"]
METRICS = ["retention_1", "retention_7"]


def usable_row():
    return (
        F.col("version").isin(*ARMS)
        & F.col("sum_gamerounds").isNotNull()
        & (F.col("sum_gamerounds") >= 0)
        & F.col("retention_1").isNotNull()
        & F.col("retention_7").isNotNull()
    )


def clean_experiment(raw: DataFrame) -> DataFrame:
    """One row per user whose usable rows all agree; conflicting users and users with no
    usable row are dropped. One aggregation keyed by userid (min and max of the row agree)."""
    row = F.struct(*[F.col(c) for c in COLUMNS if c != "userid"])
    per_user = raw.filter(usable_row()).groupBy("userid").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return per_user.filter(F.col("_lo") == F.col("_hi")).select("userid", "_lo.*")


def ingest_report(raw: DataFrame) -> DataFrame:
    """Counts of repeated rows, conflicting users and rows failing each rule (one row per item)."""
    rule_counts = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.coalesce(F.col("version").isin(*ARMS), F.lit(False))).alias("version_not_in_arms"),
        F.count_if(F.col("sum_gamerounds").isNull()).alias("rounds_missing"),
        F.count_if(F.col("sum_gamerounds") < 0).alias("rounds_negative"),
        F.count_if(F.col("retention_1").isNull()).alias("retention_1_missing"),
        F.count_if(F.col("retention_7").isNull()).alias("retention_7_missing"),
    )
    repeated = raw.groupBy(*COLUMNS).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("repeated_rows"))
    row = F.struct(*[F.col(c) for c in COLUMNS if c != "userid"])
    conflicts = (
        raw.filter(usable_row())
        .groupBy("userid")
        .agg((F.min(row) != F.max(row)).alias("c"))
        .agg(F.count_if("c").alias("conflicting_users"))
    )
    wide = rule_counts.crossJoin(repeated).crossJoin(conflicts)
    stack = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in wide.columns)
    return wide.selectExpr(f"stack({len(wide.columns)}, {stack}) AS (item, count)")


def audit_dataset(raw: DataFrame) -> DataFrame:
    agg = raw.agg(
        F.count(F.lit(1)).alias("non_empty"),
        (F.count(F.lit(1)) - F.count_distinct("userid")).alias("userid_unique"),
        F.count_if(F.col("userid").isNull()).alias("userid_not_null"),
        F.count_if(
            F.col("version").isNull() | F.col("sum_gamerounds").isNull() | F.col("retention_1").isNull() | F.col("retention_7").isNull()
        ).alias("required_not_null"),
        F.count_distinct(F.when(~F.col("version").isin(*ARMS), F.col("version"))).alias("version_set"),
        F.count_distinct(F.when(F.col("version").isin(*ARMS), F.col("version"))).alias("_arms_seen"),
        F.count_if(F.col("sum_gamerounds") < 0).alias("rounds_nonnegative"),
    )
    names = ["non_empty", "userid_unique", "userid_not_null", "required_not_null", "version_set", "rounds_nonnegative"]
    stack = ", ".join(
        f"'{n}', CAST(`{n}` AS BIGINT), "
        + ("`non_empty` > 0" if n == "non_empty" else "`version_set` = 0 AND `_arms_seen` = 2" if n == "version_set" else f"`{n}` = 0")
        for n in names
    )
    return agg.selectExpr(f"stack({len(names)}, {stack}) AS (check, detail, passed)")


def ab_retention(clean: DataFrame) -> DataFrame:
    """Users and retention rates of each arm, and of all users together as version ``all``."""
    share = lambda c: F.avg(F.col(c).cast("int"))
    rates = [F.count("userid").alias("users"), share("retention_1").alias("retention_1_rate"), share("retention_7").alias("retention_7_rate")]
    return clean.groupBy("version").agg(*rates).unionByName(clean.agg(*rates).withColumn("version", F.lit("all")))


def _arm_counts(clean: DataFrame, control: str = "gate_30", treatment: str = "gate_40") -> DataFrame:
    """Per metric: users and successes in each arm, from one scan."""
    aggs = []
    for m in METRICS:
        for arm, tag in ((control, "c"), (treatment, "t")):
            in_arm = F.col("version") == arm
            aggs += [F.count(F.when(in_arm & F.col(m).isNotNull(), 1)).alias(f"{m}__n{tag}"), F.count_if(in_arm & F.col(m)).alias(f"{m}__x{tag}")]
    wide = clean.agg(*aggs)
    stack = ", ".join(f"'{m}', `{m}__nc`, `{m}__nt`, `{m}__xc`, `{m}__xt`" for m in METRICS)
    return wide.selectExpr(f"stack({len(METRICS)}, {stack}) AS (metric, n_control, n_treatment, x_control, x_treatment)")


def ab_test_report(clean: DataFrame) -> DataFrame:
    c = _arm_counts(clean)
    p1 = F.try_divide(F.col("x_control").cast("double"), F.col("n_control").cast("double"))
    p2 = F.try_divide(F.col("x_treatment").cast("double"), F.col("n_treatment").cast("double"))
    out = c.withColumns({"p_control": p1, "p_treatment": p2})
    out = out.withColumn("diff", F.col("p_control") - F.col("p_treatment"))
    pooled = F.try_divide(F.col("x_control") + F.col("x_treatment"), F.col("n_control") + F.col("n_treatment"))
    se_pooled = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), "n_control") + F.try_divide(F.lit(1.0), "n_treatment")))
    se = F.sqrt(
        F.try_divide(F.col("p_control") * (1 - F.col("p_control")), "n_control")
        + F.try_divide(F.col("p_treatment") * (1 - F.col("p_treatment")), "n_treatment")
    )
    out = out.withColumn("z", F.when(se_pooled > 0, F.col("diff") / se_pooled))
    out = out.withColumn("p_value", normal_two_sided_udf(F.col("z")))
    h = 2 * F.asin(F.sqrt("p_control")) - 2 * F.asin(F.sqrt("p_treatment"))
    out = out.withColumn("cohens_h", h)
    mag = F.abs("cohens_h")
    out = out.withColumn(
        "magnitude", F.when(mag < 0.2, "negligible").when(mag < 0.5, "small").when(mag < 0.8, "medium").otherwise("large")
    )
    out = out.withColumns({"ci_low": F.col("diff") - 1.96 * se, "ci_high": F.col("diff") + 1.96 * se})
    return out.select(
        "metric",
        "n_control",
        "n_treatment",
        "p_control",
        "p_treatment",
        "diff",
        "z",
        "p_value",
        (F.col("p_value") < 0.05).alias("significant"),
        "cohens_h",
        "magnitude",
        "ci_low",
        "ci_high",
    )


_REPLICATE_SCHEMA = T.StructType(
    [T.StructField("replicate", T.LongType()), T.StructField("metric", T.StringType()), T.StructField("gap", T.DoubleType())]
)


def ab_bootstrap(clean: DataFrame, replicates: int = 10000, seed: int = 42) -> DataFrame:
    """Bootstrap of the retention gap between arms.

    Resampling an arm of n users with k retained, with replacement, to size n gives a
    Binomial(n, k/n) count of retained users, so each replicate needs only the per-arm
    counts: a replicate is two binomial draws, seeded by (seed, replicate id) so results do
    not depend on partitioning. Cost grows with the replicate count, not the table.
    """
    counts = _arm_counts(clean)
    spark = clean.sparkSession
    reps = spark.range(replicates).withColumnRenamed("id", "replicate")
    rows = reps.crossJoin(F.broadcast(counts))  # counts has one row per metric

    def draw(batches):
        for pdf in batches:
            out_gap = np.empty(len(pdf))
            for i, (rep, nc, xc, nt, xt, m) in enumerate(
                zip(pdf["replicate"], pdf["n_control"], pdf["x_control"], pdf["n_treatment"], pdf["x_treatment"], pdf["metric"])
            ):
                rng = np.random.default_rng([seed, int(rep), METRICS.index(m)])
                a = rng.binomial(int(nc), xc / nc) / nc if nc else np.nan
                b = rng.binomial(int(nt), xt / nt) / nt if nt else np.nan
                out_gap[i] = a - b
            yield pd.DataFrame({"replicate": pdf["replicate"], "metric": pdf["metric"], "gap": out_gap})

    gaps = rows.mapInPandas(draw, _REPLICATE_SCHEMA)
    summary = gaps.groupBy("metric").agg(F.avg("gap").alias("mean_gap"), F.avg((F.col("gap") > 0).cast("double")).alias("share_positive"))
    qs = exact_quantiles(gaps.withColumnRenamed("metric", "m"), ["gap"], [0.025, 0.975], by=["m"], names=["p2_5", "p97_5"])
    return (
        summary.join(qs.select(F.col("m").alias("metric"), "p2_5", "p97_5"), "metric")
        .select("metric", "p2_5", "p97_5", "mean_gap", "share_positive")
        .orderBy("metric")
    )


ROUND_BANDS = ["(0,1]", "(1,10]", "(10,50]", "(50,100]", "(100,500]", "(500,inf)"]


def rounds_band(c: str = "sum_gamerounds", include_lowest: bool = False):
    r = F.col(c)
    first = (r >= 0) & (r <= 1) if include_lowest else (r > 0) & (r <= 1)
    return (
        F.when(first, "(0,1]")
        .when((r > 1) & (r <= 10), "(1,10]")
        .when((r > 10) & (r <= 50), "(10,50]")
        .when((r > 50) & (r <= 100), "(50,100]")
        .when((r > 100) & (r <= 500), "(100,500]")
        .when(r > 500, "(500,inf)")
    )


def _band_order():
    return F.array_position(F.array(*[F.lit(b) for b in ROUND_BANDS]), F.col("band"))


def retention_by_rounds(clean: DataFrame) -> DataFrame:
    banded = clean.withColumn("band", rounds_band()).filter(F.col("band").isNotNull())
    return (
        banded.groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.avg(F.col("retention_1").cast("double")).alias("retention_1_rate"),
            F.avg(F.col("retention_7").cast("double")).alias("retention_7_rate"),
        )
        .orderBy(_band_order())
    )


def ab_gap_by_rounds(clean: DataFrame, control: str = "gate_30", treatment: str = "gate_40") -> DataFrame:
    banded = clean.withColumn("band", rounds_band()).filter(F.col("band").isNotNull())
    r7 = F.col("retention_7").cast("double")
    out = banded.groupBy("band").agg(
        F.avg(F.when(F.col("version") == control, r7)).alias("gate_30_rate"),
        F.avg(F.when(F.col("version") == treatment, r7)).alias("gate_40_rate"),
    )
    return out.withColumn("gap", F.col("gate_30_rate") - F.col("gate_40_rate")).orderBy(_band_order())


def quantile_trim(clean: DataFrame, col: str = "sum_gamerounds", q: float = 0.99) -> DataFrame:
    cut = exact_quantiles(clean, [col], [q], names=["_cut"]).select("_cut")
    return clean.crossJoin(F.broadcast(cut)).filter(F.col(col) <= F.col("_cut")).drop("_cut")


# Reference SQL (DuckDB) over the raw experiment table.
CLEAN_EXPERIMENT_CTE = """
clean_experiment AS (
  SELECT userid, any_value(version) AS version, any_value(sum_gamerounds) AS sum_gamerounds,
         any_value(retention_1) AS retention_1, any_value(retention_7) AS retention_7
  FROM (SELECT DISTINCT * FROM gate_experiment
        WHERE version IN ('gate_30', 'gate_40') AND sum_gamerounds IS NOT NULL AND sum_gamerounds >= 0
          AND retention_1 IS NOT NULL AND retention_7 IS NOT NULL)
  GROUP BY userid HAVING count(*) = 1
)
"""

_BAND_SQL = """CASE WHEN sum_gamerounds > 0 AND sum_gamerounds <= 1 THEN '(0,1]'
  WHEN sum_gamerounds > 1 AND sum_gamerounds <= 10 THEN '(1,10]'
  WHEN sum_gamerounds > 10 AND sum_gamerounds <= 50 THEN '(10,50]'
  WHEN sum_gamerounds > 50 AND sum_gamerounds <= 100 THEN '(50,100]'
  WHEN sum_gamerounds > 100 AND sum_gamerounds <= 500 THEN '(100,500]'
  WHEN sum_gamerounds > 500 THEN '(500,inf)' END"""

RETENTION_BY_ROUNDS_SQL = "WITH " + CLEAN_EXPERIMENT_CTE + f"""
SELECT band, count(*) AS users, avg(CAST(retention_1 AS DOUBLE)) AS retention_1_rate,
       avg(CAST(retention_7 AS DOUBLE)) AS retention_7_rate
FROM (SELECT *, {_BAND_SQL} AS band FROM clean_experiment) WHERE band IS NOT NULL GROUP BY band
"""

AB_GAP_BY_ROUNDS_SQL = "WITH " + CLEAN_EXPERIMENT_CTE + f"""
SELECT band, avg(CASE WHEN version = 'gate_30' THEN CAST(retention_7 AS DOUBLE) END) AS gate_30_rate,
       avg(CASE WHEN version = 'gate_40' THEN CAST(retention_7 AS DOUBLE) END) AS gate_40_rate,
       avg(CASE WHEN version = 'gate_30' THEN CAST(retention_7 AS DOUBLE) END)
         - avg(CASE WHEN version = 'gate_40' THEN CAST(retention_7 AS DOUBLE) END) AS gap
FROM (SELECT *, {_BAND_SQL} AS band FROM clean_experiment) WHERE band IS NOT NULL GROUP BY band
"""

QUANTILE_TRIM_SQL = "WITH " + CLEAN_EXPERIMENT_CTE + """
SELECT * FROM clean_experiment
WHERE sum_gamerounds <= (SELECT quantile_cont(sum_gamerounds, 0.99) FROM clean_experiment)
"""
