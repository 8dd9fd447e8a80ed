"""Evaluation and retention-economics jobs over the latest stored score of each current player."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlytics.functions.risk import playbook_actions, risk_band
from playerlytics.operators import economics as ec
from playerlytics.operators import evaluation as ev
from playerlytics.plans.inputs import current_features, latest_scores, latest_scores_of
from playerlytics.sources.tables import read_table


def classification_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ev.classification_metrics(latest_scores(spark, sf_dir))


def roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ev.roc_auc(latest_scores(spark, sf_dir))


def average_precision(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ev.average_precision(latest_scores(spark, sf_dir))


def class_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ev.class_report(latest_scores(spark, sf_dir))


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ev.confusion_matrix(latest_scores(spark, sf_dir))


def roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ev.roc_curve(latest_scores(spark, sf_dir))


def pr_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ev.pr_curve(latest_scores(spark, sf_dir))


def quality_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ev.quality_gate(latest_scores(spark, sf_dir))


def risk_level(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Re-derives every stored band from its probability and flags disagreements."""
    preds = read_table(spark, sf_dir, "predictions")
    return preds.select(
        "prediction_id",
        "churn_probability",
        risk_band("churn_probability").alias("derived"),
        F.col("risk_level").alias("stored"),
    ).withColumn("matches", F.coalesce(F.col("derived") == F.col("stored"), F.lit(False)))


def recommended_actions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return latest_scores(spark, sf_dir).select("player_id", "risk_level", playbook_actions("risk_level").alias("actions"))


def scoring_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    preds = read_table(spark, sf_dir, "predictions")
    return (
        preds.groupBy("predicted_at")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("risk_level").isin("high", "critical")).alias("high_or_critical"),
            F.count_distinct("player_id").alias("distinct_players"),
            F.array_sort(F.collect_set("model_version")).alias("model_versions"),
        )
        .orderBy("predicted_at")
    )


def segment_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = latest_scores(spark, sf_dir)
    total = s.agg(F.count(F.lit(1)).alias("_all"))
    return (
        s.groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.avg("is_churned").alias("churn_rate"),
            F.avg("play_time_hours").alias("avg_hours"),
            F.avg("player_level").alias("avg_level"),
            F.avg("in_game_purchases").alias("avg_purchases"),
        )
        .crossJoin(F.broadcast(total))
        .select(
            "segment",
            "count",
            F.round(F.col("count") / F.col("_all"), 4).alias("share"),
            F.round("churn_rate", 4).alias("churn_rate"),
            F.round("avg_hours", 4).alias("avg_hours"),
            F.round("avg_level", 4).alias("avg_level"),
            F.round("avg_purchases", 4).alias("avg_purchases"),
        )
        .orderBy(F.asc_nulls_first("segment"))
    )


def segment_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    cols = [
        "play_time_hours",
        "sessions_per_week",
        "avg_session_duration_minutes",
        "player_level",
        "achievements_unlocked",
        "in_game_purchases",
        "activity_score",
        "is_churned",
    ]
    s = latest_scores_of(current_features(spark, sf_dir), read_table(spark, sf_dir, "predictions")).fillna(0, subset=cols)
    return (
        s.groupBy("segment")
        .agg(F.count(F.lit(1)).alias("size"), *[F.round(F.avg(F.col(c).cast("double")), 2).alias(c) for c in cols])
        .orderBy(F.asc_nulls_first("segment"))
    )


# ------------------------------------------------------------------ economics
def _ltv(spark, sf_dir):
    return ec.player_ltv(latest_scores(spark, sf_dir))


def player_ltv(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _ltv(spark, sf_dir).select("player_id", "is_churned", "churn_probability", "ltv")


def ltv_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ec.ltv_distribution(_ltv(spark, sf_dir))


def ltv_at_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ec.ltv_at_risk(_ltv(spark, sf_dir))


def threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ec.threshold_sweep(latest_scores(spark, sf_dir)).orderBy("threshold")


def best_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ec.best_threshold(ec.threshold_sweep(latest_scores(spark, sf_dir)))


def retention_roi_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    scores = latest_scores(spark, sf_dir)
    best = ec.best_threshold(ec.threshold_sweep(scores))
    rate = scores.agg(F.avg("is_churned").alias("churn_rate"))
    return ec.roi_projection(best, rate)


def roi_assumed_churn(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ec.roi_assumed_churn(best_threshold(spark, sf_dir))


def cumulative_benefit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ec.cumulative_benefit(retention_roi_report(spark, sf_dir))


def segment_roi(spark: SparkSession, sf_dir: str) -> DataFrame:
    scores = latest_scores(spark, sf_dir)
    best = ec.best_threshold(ec.threshold_sweep(scores))
    return ec.segment_roi(ec.player_ltv(scores), best)


def annual_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ec.annual_impact(segment_roi(spark, sf_dir))


def roi_sensitivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ec.roi_sensitivity(retention_roi_report(spark, sf_dir))


# Reference SQL (DuckDB) over the raw predictions table.
RISK_LEVEL_SQL = """
SELECT prediction_id, churn_probability,
  CASE WHEN churn_probability < 0.3 THEN 'low' WHEN churn_probability < 0.5 THEN 'medium'
       WHEN churn_probability < 0.7 THEN 'high' ELSE 'critical' END AS derived,
  risk_level AS stored,
  coalesce(risk_level = CASE WHEN churn_probability < 0.3 THEN 'low' WHEN churn_probability < 0.5 THEN 'medium'
       WHEN churn_probability < 0.7 THEN 'high' ELSE 'critical' END, false) AS matches
FROM predictions
"""

SCORING_SUMMARY_SQL = """
SELECT predicted_at, count(*) AS rows, count(*) FILTER (WHERE risk_level IN ('high', 'critical')) AS high_or_critical,
  count(DISTINCT player_id) AS distinct_players,
  coalesce(list_sort(list(DISTINCT model_version) FILTER (WHERE model_version IS NOT NULL)), []) AS model_versions
FROM predictions GROUP BY predicted_at ORDER BY predicted_at
"""
