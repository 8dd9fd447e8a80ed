"""Retention economics over scored players: lifetime value, threshold sweeps, ROI projections.

Default inputs: lifetime value 150, contact cost 5, success rate 0.25, monthly active
users 100,000. The floors are part of the projection and change the results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlytics.operators.ordered import exact_quantiles


@dataclass(frozen=True)
class Campaign:
    ltv: float = 150.0
    contact_cost: float = 5.0
    success: float = 0.25
    mau: int = 100_000


# Success rate of a retention contact per player segment; other segments use the default.
SEGMENT_SUCCESS = {"hardcore": 0.35, "casual": 0.20, "at_risk": 0.30, "new_user": 0.15}


def player_ltv(scored: DataFrame, mean_ltv: float = 150.0) -> DataFrame:
    raw = 8.0 * F.col("in_game_purchases") + 0.5 * F.col("play_time_hours") + 0.3 * F.col("player_level")
    with_raw = scored.withColumn("_raw", raw)
    mean = with_raw.agg(F.avg("_raw").alias("_mean_raw"))
    return with_raw.crossJoin(F.broadcast(mean)).withColumn(
        "ltv", F.when(F.col("_mean_raw") != 0, F.col("_raw") * mean_ltv / F.col("_mean_raw"))
    ).drop("_raw", "_mean_raw")


def expected_gain(ltv: DataFrame, c: Campaign = Campaign()) -> DataFrame:
    """Adds ``expected_gain``: what contacting a player should bring, by the success rate of their segment, less its cost."""
    rates = F.create_map(*[F.lit(x) for pair in SEGMENT_SUCCESS.items() for x in pair])
    success = F.coalesce(rates[F.col("segment")], F.lit(c.success))
    return ltv.withColumn("expected_gain", F.col("churn_probability") * success * F.col("ltv") - c.contact_cost)


def ltv_distribution(ltv: DataFrame) -> DataFrame:
    moments = ltv.agg(F.avg("ltv").alias("mean"), F.min("ltv").alias("min"), F.max("ltv").alias("max"), F.stddev_samp("ltv").alias("std"))
    qs = exact_quantiles(ltv, ["ltv"], [0.25, 0.5, 0.75, 0.9, 0.95], names=["p25", "p50", "p75", "p90", "p95"]).drop("feature", "n")
    return moments.crossJoin(qs).select("mean", "min", "max", "std", "p25", "p50", "p75", "p90", "p95")


def ltv_at_risk(ltv: DataFrame) -> DataFrame:
    return ltv.groupBy("is_churned").agg(F.count(F.lit(1)).alias("players"), F.avg("ltv").alias("mean_ltv"), F.sum("ltv").alias("total_ltv")).orderBy("is_churned")


def grid(lo_k: int = 2, hi_k: int = 18, step_den: int = 20) -> list[float]:
    """Thresholds k / step_den built from integers, so 0.5 is exactly 0.5."""
    return [k / step_den for k in range(lo_k, hi_k + 1)]


def threshold_sweep(scored: DataFrame, c: Campaign = Campaign(), thresholds: list[float] | None = None, by: list[str] | None = None) -> DataFrame:
    """Campaign outcome at each threshold from one aggregate pass of conditional counts."""
    thresholds = thresholds or grid()
    by = by or []
    y, p = F.col("is_churned") == 1, F.col("churn_probability")
    aggs = [F.count(F.lit(1)).alias("_n"), F.count_if(y).alias("_pos")]
    for i, t in enumerate(thresholds):
        aggs += [F.count_if(y & (p >= t)).alias(f"tp{i}"), F.count_if(~y & (p >= t)).alias(f"fp{i}")]
    wide = scored.groupBy(*by).agg(*aggs)
    entries = ", ".join(f"named_struct('threshold', CAST({t!r} AS DOUBLE), 'tp', tp{i}, 'fp', fp{i})" for i, t in enumerate(thresholds))
    long = wide.selectExpr(*by, "_n", "_pos", f"inline(array({entries}))")
    long = long.withColumn("fn", F.col("_pos") - F.col("tp"))
    prec = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(0.0)
    rec = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).otherwise(0.0)
    out = long.withColumns({"precision": prec, "recall": rec})
    out = out.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0, 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0))
    out = out.withColumns(
        {
            "cost": (F.col("tp") + F.col("fp")) * c.contact_cost * 1.0,
            "saved": F.col("tp") * c.success * c.ltv,
            "lost": F.col("fn") * c.ltv * 1.0,
        }
    )
    out = out.withColumn("net", F.col("saved") - F.col("cost"))
    out = out.withColumn("monthly", F.when(F.col("_n") > 0, F.col("net") * c.mau / F.col("_n")))
    return out.select(*by, "threshold", "tp", "fp", "fn", "precision", "recall", "f1", "cost", "saved", "lost", "net", "monthly")


def best_threshold(sweep: DataFrame, default: float = 0.5) -> DataFrame:
    best = sweep.orderBy(F.desc("net"), F.asc("threshold")).limit(1)
    at_default = sweep.filter(F.col("threshold") == default).select(F.col("net").alias("_net_default"))
    return best.crossJoin(at_default).select(
        "threshold", "net", "precision", "recall", (F.col("net") - F.col("_net_default")).alias("gain")
    )


def roi_projection(best: DataFrame, churn_rate: DataFrame, c: Campaign = Campaign()) -> DataFrame:
    """Projected campaign at the chosen threshold with the projection floors; precision and recall
    are rounded to 4 places first. ``churn_rate`` is a one-row table with column churn_rate."""
    b = best.select("threshold", F.round("precision", 4).alias("precision"), F.round("recall", 4).alias("recall")).crossJoin(churn_rate)
    b = b.withColumn("churners", F.floor(F.lit(c.mau) * F.col("churn_rate")).cast("long"))
    b = b.withColumn("tp", F.floor(F.col("churners") * F.col("recall")).cast("long"))
    b = b.withColumn("contacted", F.when(F.col("precision") > 0, F.floor(F.col("tp") / F.col("precision"))).otherwise(0).cast("long"))
    b = b.withColumn("saved", F.floor(F.col("tp") * c.success).cast("long"))
    b = b.withColumns({"revenue": F.col("saved") * c.ltv, "cost": F.col("contacted") * c.contact_cost * 1.0})
    b = b.withColumn("net", F.col("revenue") - F.col("cost"))
    b = b.withColumn("roi_pct", F.when((F.col("precision") > 0) & (F.col("cost") != 0), 100.0 * F.col("net") / F.col("cost")))
    b = b.withColumn("annual_net", 12.0 * F.col("net"))
    return b.select("threshold", "precision", "recall", "churn_rate", "churners", "tp", "contacted", "saved", "revenue", "cost", "net", "roi_pct", "annual_net")


def roi_assumed_churn(best: DataFrame, churn_rate: float = 0.25, c: Campaign = Campaign()) -> DataFrame:
    """Dashboard estimate without floors; its false-alert formula is kept as the dashboard had it."""
    p, r = F.col("precision"), F.col("recall")
    out = best.select(p, r).withColumn("churners", F.lit(c.mau * churn_rate))
    out = out.withColumn("tp", F.col("churners") * r)
    out = out.withColumn("false_alerts", (F.lit(c.mau) - F.col("churners")) * (1 - p) * r / F.greatest(1 - r, F.lit(0.01)))
    out = out.withColumn("cost", (F.col("tp") + F.col("false_alerts")) * c.contact_cost)
    out = out.withColumn("saved", F.col("tp") * c.success)
    out = out.withColumn("revenue", F.col("saved") * c.ltv)
    out = out.withColumn("net", F.col("revenue") - F.col("cost"))
    out = out.withColumn("roi_pct", 100.0 * F.col("net") / F.greatest(F.col("cost"), F.lit(1.0)))
    return out.select("churners", "tp", "false_alerts", "cost", "saved", "revenue", "net", "roi_pct")


def cumulative_benefit(roi: DataFrame, c: Campaign = Campaign(), months: int = 12) -> DataFrame:
    base = roi.select(
        "revenue",
        (F.col("tp") * c.contact_cost * 1.0).alias("tp_cost"),
        ((F.col("contacted") - F.col("tp")) * c.contact_cost * 1.0).alias("fp_cost"),
        "net",
    )
    out = base.select(F.explode(F.sequence(F.lit(1), F.lit(months))).alias("month"), "*")
    return out.withColumns(
        {"cumulative_net": F.col("month") * F.col("net"), "cumulative_cost": F.col("month") * (F.col("tp_cost") + F.col("fp_cost"))}
    ).select("month", "revenue", "tp_cost", "fp_cost", "net", "cumulative_net", "cumulative_cost")


def segment_roi(ltv_scored: DataFrame, best: DataFrame, c: Campaign = Campaign(), success: dict | None = None) -> DataFrame:
    """Projection per segment at the shared best threshold with segment success rates."""
    success = success or SEGMENT_SUCCESS
    rows = ltv_scored.filter(F.col("segment").isNotNull()).crossJoin(F.broadcast(best.select(F.col("threshold").alias("_t"))))
    y, hit = F.col("is_churned") == 1, F.col("churn_probability") >= F.col("_t")
    per = rows.groupBy("segment").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.avg("is_churned").alias("churn_rate"),
        F.count_if(y & hit).alias("_tp"),
        F.count_if(~y & hit).alias("_fp"),
        F.count_if(y).alias("_pos"),
        F.coalesce(F.avg(F.when(y, F.col("ltv"))), F.lit(0.0)).alias("_mean_ltv"),
    )
    total = per.agg(F.sum("_rows").alias("_all"))
    rate_map = F.create_map(*[x for k, v in success.items() for x in (F.lit(k), F.lit(float(v)))])
    s = per.crossJoin(F.broadcast(total))
    s = s.withColumn("mau", F.floor(F.lit(c.mau) * F.col("_rows") / F.col("_all")).cast("long"))
    s = s.withColumn("precision", F.greatest(F.when(F.col("_tp") + F.col("_fp") > 0, F.col("_tp") / (F.col("_tp") + F.col("_fp"))).otherwise(0.0), F.lit(0.01)))
    s = s.withColumn("recall", F.when(F.col("_pos") > 0, F.col("_tp") / F.col("_pos")).otherwise(0.0))
    s = s.withColumn("churners", F.floor(F.col("mau") * F.col("churn_rate")).cast("long"))
    s = s.withColumn("tp", F.floor(F.col("churners") * F.col("recall")).cast("long"))
    s = s.withColumn("contacted", F.floor(F.col("tp") / F.col("precision")).cast("long"))
    s = s.withColumn("saved", F.floor(F.col("tp") * F.coalesce(rate_map[F.col("segment")], F.lit(c.success))).cast("long"))
    s = s.withColumns({"revenue": F.col("saved") * F.col("_mean_ltv"), "cost": F.col("contacted") * c.contact_cost * 1.0})
    s = s.withColumn("net", F.col("revenue") - F.col("cost"))
    s = s.withColumn("roi_pct", 100.0 * F.col("net") / F.greatest(F.col("cost"), F.lit(1.0)))
    return s.select("segment", "mau", "churn_rate", "precision", "recall", "churners", "tp", "contacted", "saved", "revenue", "cost", "net", "roi_pct").orderBy("segment")


def annual_impact(seg: DataFrame) -> DataFrame:
    per = seg.select(
        "segment",
        (12 * F.col("revenue")).alias("annual_revenue"),
        (12 * F.col("cost")).alias("annual_cost"),
        (12 * F.col("net")).alias("annual_net"),
        (12 * F.col("saved")).cast("long").alias("annual_saved"),
        "churners",
        "mau",
        "saved",
        "net",
        "cost",
    )
    tot = per.agg(
        F.lit("total").alias("segment"),
        F.sum("annual_revenue").alias("annual_revenue"),
        F.sum("annual_cost").alias("annual_cost"),
        F.sum("annual_net").alias("annual_net"),
        F.sum("annual_saved").cast("long").alias("annual_saved"),
        (100.0 * F.sum("net") / F.greatest(F.sum("cost"), F.lit(1.0))).alias("roi_pct"),
        (F.sum("churners") / F.sum("mau") - F.sum("saved") / F.sum("mau")).alias("new_churn_rate"),
    )
    seg_rows = per.select(
        "segment", "annual_revenue", "annual_cost", "annual_net", "annual_saved",
        F.lit(None).cast("double").alias("roi_pct"), F.lit(None).cast("double").alias("new_churn_rate"),
    )
    both = seg_rows.unionByName(tot)
    total_net = tot.select(F.col("annual_net").alias("_total_net"))
    return both.crossJoin(F.broadcast(total_net)).select(
        "segment", "annual_revenue", "annual_cost", "annual_net", "annual_saved",
        F.when(F.col("_total_net") != 0, F.col("annual_net") / F.col("_total_net")).alias("net_share"),
        "roi_pct", "new_churn_rate",
    )


def roi_sensitivity(roi: DataFrame, c: Campaign = Campaign()) -> DataFrame:
    success = [k / 100 for k in range(10, 41, 5)]
    costs = [2.0, 5.0, 10.0, 15.0, 20.0, 25.0, 30.0]
    scen = [("success", s, s, c.contact_cost) for s in success] + [("cost", v, c.success, v) for v in costs]
    entries = ", ".join(f"named_struct('dimension', '{d}', 'value', CAST({v!r} AS DOUBLE), 's', CAST({s!r} AS DOUBLE), 'k', CAST({k!r} AS DOUBLE))" for d, v, s, k in scen)
    out = roi.select("tp", "contacted").selectExpr("tp", "contacted", f"inline(array({entries}))")
    out = out.withColumn("saved", F.col("tp") * F.col("s"))
    out = out.withColumns({"revenue": F.col("saved") * c.ltv, "cost": F.col("contacted") * F.col("k")})
    out = out.withColumn("net", F.col("revenue") - F.col("cost"))
    out = out.withColumn("roi_pct", F.when(F.col("cost") != 0, 100.0 * F.col("net") / F.col("cost")))
    return out.select("dimension", "value", "saved", "revenue", "cost", "net", "roi_pct", (F.col("net") < 0).alias("loss"))
