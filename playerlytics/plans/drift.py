"""Drift jobs: players (baseline against current) and churn scores (first against latest batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlytics.functions import features as feat
from playerlytics.operators import drift as dr
from playerlytics.operators import preprocess as pp
from playerlytics.plans.inputs import current_players, first_and_latest_batches
from playerlytics.sources.tables import read_table


def _player_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    players = current_players(spark, sf_dir)
    periods = pp.baseline_split(players)
    p = players.join(periods, "player_id")
    ref = p.filter(F.col("period") == "baseline")
    cur = p.filter(F.col("period") == "current")
    return dr.tag_periods(ref, cur, feat.RAW_NUMERIC)


def _score_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    b = first_and_latest_batches(read_table(spark, sf_dir, "predictions"))
    return b.select(F.lit("churn_probability").alias("feature"), F.col("churn_probability").alias("value"), "period").filter(
        F.col("value").isNotNull()
    )


def ks_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dr.ks_test(_player_periods(spark, sf_dir))


def drift_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dr.drift_summary(ks_drift(spark, sf_dir))


def prediction_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    tagged = _score_periods(spark, sf_dir)
    ks = dr.ks_test(tagged).select("statistic", "p_value", "drifted")
    moments = tagged.agg(
        F.avg(F.when(F.col("period") == dr.REF, F.col("value"))).alias("ref_mean"),
        F.avg(F.when(F.col("period") == dr.CUR, F.col("value"))).alias("cur_mean"),
        F.stddev_pop(F.when(F.col("period") == dr.REF, F.col("value"))).alias("ref_std"),
        F.stddev_pop(F.when(F.col("period") == dr.CUR, F.col("value"))).alias("cur_std"),
    )
    return ks.crossJoin(moments)


def psi(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dr.psi(_score_periods(spark, sf_dir)).select("psi", "n_ref", "n_cur")


def psi_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    p = dr.psi(_player_periods(spark, sf_dir))
    r = F.round("psi", 4)
    return p.select("feature", r.alias("psi"), dr.psi_status(r).alias("status")).orderBy(F.desc("psi"), "feature")


def score_shift(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dr.score_histograms(_score_periods(spark, sf_dir))
