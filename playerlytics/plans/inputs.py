"""Shared inputs of the jobs: the current valid players and the latest stored scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlytics.operators import players as pl
from playerlytics.sources.tables import read_table


def raw_players(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "players")


def current_players(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each player's latest version that passes every rule, with ``is_churned``."""
    return pl.current_players(raw_players(spark, sf_dir))


def current_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current valid players with the eight engineered features."""
    return pl.player_features(current_players(spark, sf_dir))


def latest_scores_of(players: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per current player, its prediction with the greatest ``predicted_at`` (ties: greatest
    ``prediction_id``), inner-joined to the player. One aggregation keyed by player."""
    latest = predictions.groupBy("player_id").agg(
        F.max(F.struct("predicted_at", "prediction_id", "churn_probability", "risk_level", "segment", "model_version")).alias("_p")
    ).select("player_id", "_p.*")
    return players.join(latest, "player_id")


def latest_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest stored score of every current valid player: label ``is_churned``, score ``churn_probability``."""
    return latest_scores_of(current_players(spark, sf_dir), read_table(spark, sf_dir, "predictions"))


LATEST_SCORES_CTE = """
latest_scores AS (
  SELECT c.*, p.prediction_id, p.churn_probability, p.risk_level, p.segment, p.model_version, p.predicted_at
  FROM current_players c
  JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_id
          ORDER BY predicted_at DESC, prediction_id DESC) AS rn FROM predictions) WHERE rn = 1) p
    ON p.player_id = c.player_id
)
"""


def first_and_latest_batches(predictions: DataFrame) -> DataFrame:
    """Rows of the earliest and the latest ``predicted_at``, tagged ``period`` reference / current.

    If there is only one batch, it is both, and each of its rows comes twice.
    """
    bounds = predictions.agg(F.min("predicted_at").alias("_first"), F.max("predicted_at").alias("_last"))
    return (
        predictions.join(F.broadcast(bounds), (F.col("predicted_at") == F.col("_first")) | (F.col("predicted_at") == F.col("_last")))
        .withColumn("period", F.explode(F.array_compact(F.array(
            F.when(F.col("predicted_at") == F.col("_first"), "reference"), F.when(F.col("predicted_at") == F.col("_last"), "current")
        ))))
        .drop("_first", "_last")
    )


