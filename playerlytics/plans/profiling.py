"""Profiling, statistics and fitted-transform jobs over the player table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlytics.functions import features as feat
from playerlytics.operators import players as pl
from playerlytics.operators import preprocess as pp
from playerlytics.operators import profiling as pr
from playerlytics.operators import stats as st
from playerlytics.plans.inputs import current_features, current_players, raw_players
from playerlytics.session import dataset_root
from playerlytics.sources.sinks import replace_table


def dataset_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pr.dataset_summary(current_players(spark, sf_dir))


def describe_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pr.describe_numeric(current_players(spark, sf_dir))


def null_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pr.null_counts(raw_players(spark, sf_dir))


def value_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pr.value_counts(raw_players(spark, sf_dir))


def grouped_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pr.grouped_histogram(current_players(spark, sf_dir))


def grouped_box_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pr.grouped_box_stats(current_players(spark, sf_dir))


def churn_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pr.churn_by_category(current_players(spark, sf_dir))


def churn_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pr.churn_pivot(current_players(spark, sf_dir))


def group_mean_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pr.group_mean_gap(current_players(spark, sf_dir))


def player_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pl.player_features(current_players(spark, sf_dir), keep=False)


def validate_engineered(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pl.validate_engineered(current_features(spark, sf_dir))


def correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    return st.correlation_matrix(current_features(spark, sf_dir))


def target_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    return st.target_correlation(current_features(spark, sf_dir))


def correlated_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return st.correlated_features(current_features(spark, sf_dir))


def vif(spark: SparkSession, sf_dir: str) -> DataFrame:
    return st.vif(current_features(spark, sf_dir))


def mutual_information(spark: SparkSession, sf_dir: str) -> DataFrame:
    return st.mutual_information(current_features(spark, sf_dir))


def t_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    return st.t_test(current_players(spark, sf_dir))


def chi_square(spark: SparkSession, sf_dir: str) -> DataFrame:
    return st.chi_square(current_players(spark, sf_dir))


def label_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pp.label_encode(current_players(spark, sf_dir))


def target_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pp.target_encode(current_players(spark, sf_dir))


def iqr_clip(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pp.iqr_clip(current_players(spark, sf_dir), pr.BOX_COLUMNS)


def standard_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pp.standard_scale(current_features(spark, sf_dir))


def preprocess_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pp.preprocess_fit(current_features(spark, sf_dir))


def stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pp.stratified_split(current_players(spark, sf_dir))


def baseline_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pp.baseline_split(current_players(spark, sf_dir))


def _periods(spark: SparkSession, sf_dir: str):
    players = current_players(spark, sf_dir)
    periods = pp.baseline_split(players)
    train = players.join(periods.filter(F.col("period") == "baseline"), "player_id").drop("period")
    serve = players.join(periods.filter(F.col("period") == "current"), "player_id").drop("period")
    return train, serve


def store_transform(spark: SparkSession, sf_dir: str) -> DataFrame:
    train, serve = _periods(spark, sf_dir)
    store = pp.store_statistics(pl.player_features(train))
    out = pp.serving_features(serve, store)
    return out.select(
        "player_id",
        *[c for c in feat.ENGINEERED],
        *[f"{c}_code" for c in feat.CATEGORICAL],
    )


def store_range_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    train, serve = _periods(spark, sf_dir)
    train_f = pl.player_features(train)
    store = pp.store_statistics(train_f)
    serve_f = pp.serving_features(serve, store)
    return pp.range_check(train_f, serve_f)


def validate_raw(spark: SparkSession, sf_dir: str, strict: bool = False) -> DataFrame:
    """Violations of the player schema per column and rule; ``strict`` raises if there are any."""
    report = pl.validate_raw(raw_players(spark, sf_dir))
    return pl.raise_on_violations(report) if strict else report


def validate_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pl.validate_duplicates(raw_players(spark, sf_dir))


def validate_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Checks every player row as a scoring request and writes the invalid ones, with their
    reasons, to the quarantine table."""
    checked = pl.validate_inference(raw_players(spark, sf_dir))
    replace_table(checked.filter(~F.col("valid")).drop("valid"), f"{dataset_root(spark, sf_dir)}/inference_quarantine")
    return checked.select("player_id", "updated_at", "valid", "failed_rules")


def validate_constraints(spark: SparkSession, sf_dir: str) -> DataFrame:
    from playerlytics.sources.tables import read_table

    return pl.validate_constraints(
        raw_players(spark, sf_dir), read_table(spark, sf_dir, "predictions"), read_table(spark, sf_dir, "model_registry")
    )
