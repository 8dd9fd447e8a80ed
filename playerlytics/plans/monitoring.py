"""Monitoring jobs over the scoring-event and gauge tables (batch reads of the whole log)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playerlytics.operators import alerts
from playerlytics.operators import monitoring as mo
from playerlytics.sources.tables import read_table


def windowed_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mo.windowed_quantiles(read_table(spark, sf_dir, "scoring_requests"))


def high_risk_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mo.high_risk_hourly(read_table(spark, sf_dir, "scoring_requests"))


def windowed_ratios(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mo.windowed_ratios(read_table(spark, sf_dir, "scoring_requests"))


def latest_gauges(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mo.latest_gauges(read_table(spark, sf_dir, "gauge_samples"))


def latency_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mo.latency_summary(read_table(spark, sf_dir, "scoring_requests"))


def sustained_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return alerts.sustained_alerts(read_table(spark, sf_dir, "scoring_requests"), read_table(spark, sf_dir, "gauge_samples"))
