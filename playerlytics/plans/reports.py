"""Churn, prediction and registry reports as jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playerlytics.functions.rules import raw_row_valid
from playerlytics.operators import players as pl
from playerlytics.operators import reports as rp
from playerlytics.plans.inputs import current_players, raw_players
from playerlytics.sources.tables import read_table


def churn_overall(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rp.churn_overall(current_players(spark, sf_dir))


def churn_by_genre(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rp.churn_by_genre(current_players(spark, sf_dir))


def churn_by_difficulty(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rp.churn_by_difficulty(current_players(spark, sf_dir))


def churn_by_playtime_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rp.churn_by_playtime_band(current_players(spark, sf_dir))


def churn_by_level_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rp.churn_by_level_band(current_players(spark, sf_dir))


def churn_by_purchaser(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rp.churn_by_purchaser(current_players(spark, sf_dir))


def churn_by_purchase_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rp.churn_by_purchase_band(current_players(spark, sf_dir))


def high_risk_players(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rp.high_risk_players(current_players(spark, sf_dir), read_table(spark, sf_dir, "predictions"))


def risk_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rp.risk_distribution(current_players(spark, sf_dir), read_table(spark, sf_dir, "predictions"))


def model_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rp.model_history(read_table(spark, sf_dir, "model_registry"))


def active_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rp.active_model(read_table(spark, sf_dir, "model_registry"))


def churn_cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    latest = pl.latest_versions(raw_players(spark, sf_dir)).filter(raw_row_valid())
    return rp.churn_cohorts(latest.withColumn("is_churned", pl.churn_label()))
