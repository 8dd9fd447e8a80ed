"""Activity jobs: per-day activity, the activity summary and its risk features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlytics.functions.features import activity_risk_columns
from playerlytics.operators import activity as ac
from playerlytics.operators import logins as lg
from playerlytics.operators import models as md
from playerlytics.operators.boosting import fit_boosted_models
from playerlytics.plans.inputs import current_players
from playerlytics.session import dataset_root
from playerlytics.sources.sinks import replace_table, write_csv
from playerlytics.sources.tables import read_table


def player_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ac.player_days(read_table(spark, sf_dir, "activity_log"))


def daily_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ac.dense_daily(current_players(spark, sf_dir).select("player_id"), player_days(spark, sf_dir))


def activity_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ac.activity_features(player_days(spark, sf_dir), read_table(spark, sf_dir, "player_social"))


def activity_features(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the activity summary (Parquet, plus a CSV copy with a header) and returns it."""
    root = out_dir or dataset_root(spark, sf_dir)
    written = replace_table(activity_summary(spark, sf_dir), f"{root}/activity_summary")
    write_csv(written, f"{root}/activity_summary_csv")
    return written


def activity_risk_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return activity_summary(spark, sf_dir).withColumns(activity_risk_columns()).select(
        "player_id", "spend_per_hour", "social_score", "activity_declining", "inactivity_risk", "rule_based_risk"
    )


def active_players(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lg.active_players(player_days(spark, sf_dir))


def login_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lg.login_retention(player_days(spark, sf_dir))


def score_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lg.score_backtest(read_table(spark, sf_dir, "predictions"), read_table(spark, sf_dir, "activity_log"))


def forecast_idle(spark: SparkSession, sf_dir: str, cutoff: int = ac.DAYS - 7) -> DataFrame:
    """The probability that each player of the week before ``cutoff`` stays away in the week from it on.

    The model learns from the weeks before, whose outcomes were known at the cutoff, and is saved. The
    last week serves for nothing but the column ``idle``.
    """
    earlier = list(range(cutoff - 7, 27, -7))
    rows = lg.weekly_outlook(player_days(spark, sf_dir), [cutoff, *earlier]).withColumns({"row": F.xxhash64("player_id", "cutoff"), "idle": F.col("idle").cast("int")})
    rows = replace_table(md.assemble(rows, lg.IDLE_INPUTS), f"{dataset_root(spark, sf_dir)}/weekly_outlook")
    trees = fit_boosted_models(rows.filter(F.col("cutoff") < cutoff), [md.BOOSTED | {"maxIter": 60, "maxDepth": 3}], "idle", key="row")[0]
    model = md.ChurnModel("boosted", {"boosted": trees}, lg.IDLE_INPUTS)
    model.save(spark, f"{dataset_root(spark, sf_dir)}/models/idle")
    return model.score(rows.filter(F.col("cutoff") == cutoff), "idle_probability").select("player_id", "idle_probability", F.col("idle").cast("boolean"))
