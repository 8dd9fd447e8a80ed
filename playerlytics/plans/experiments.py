"""A/B experiment jobs over the gate experiment table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playerlytics.operators import experiments as ex
from playerlytics.session import dataset_root
from playerlytics.sources.sinks import replace_table
from playerlytics.sources.tables import read_table


def raw_experiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "gate_experiment")


def clean_experiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ex.clean_experiment(raw_experiment(spark, sf_dir))


def ingest_experiment(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audits the raw file, writes the clean one-row-per-user table and returns it as written.

    The audit counts (repeated rows, conflicting users, rows failing each rule) are written
    beside the table as ``gate_experiment_ingest_report``."""
    root = out_dir or dataset_root(spark, sf_dir)
    raw = raw_experiment(spark, sf_dir)
    replace_table(ex.ingest_report(raw), f"{root}/gate_experiment_ingest_report")
    return replace_table(ex.clean_experiment(raw), f"{root}/experiment")


def audit_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ex.audit_dataset(raw_experiment(spark, sf_dir))


def ab_test_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ex.ab_test_report(clean_experiment(spark, sf_dir))


def ab_bootstrap(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ex.ab_bootstrap(clean_experiment(spark, sf_dir))


def retention_by_rounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ex.retention_by_rounds(clean_experiment(spark, sf_dir))


def ab_gap_by_rounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ex.ab_gap_by_rounds(clean_experiment(spark, sf_dir))


def quantile_trim(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ex.quantile_trim(clean_experiment(spark, sf_dir))


def ab_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ex.ab_retention(clean_experiment(spark, sf_dir))
