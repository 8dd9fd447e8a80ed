"""Run history and model registry: append runs, merge a model into the registry, leaderboards."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from playerlytics.operators.models import FEATURE_NAMES, SETTINGS
from playerlytics.session import dataset_root
from playerlytics.sources import schemas
from playerlytics.sources.sinks import append_table, read_current, replace_table
from playerlytics.sources.tables import read_table


def registry_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The current registry: the written one if any, else the registry of the input folder."""
    written = read_current(spark, f"{dataset_root(spark, sf_dir)}/model_registry", schemas.MODEL_REGISTRY)
    return written if written is not None else read_table(spark, sf_dir, "model_registry")


def merge_model(registry: DataFrame, entry: DataFrame, activate: bool = True) -> DataFrame:
    """Merges one new entry into the registry: same model_name updates that row in place (its
    model_id kept), otherwise a new row gets 1 + the largest model_id; ``activate`` makes the
    entry the only active row, otherwise it stays as active as it was. Running the same merge twice gives the same table."""
    if entry.count() != 1:
        raise ValueError("one registry entry is merged at a time")
    e = entry.select([c for c in entry.columns if c != "is_active"])
    next_id = registry.agg((F.coalesce(F.max("model_id"), F.lit(0)) + 1).alias("_next"))
    existing = registry.groupBy("model_name").agg(F.min("model_id").alias("_old_id"), F.bool_or("is_active").alias("_was_active"))
    new_row = (
        e.join(existing, "model_name", "left")
        .crossJoin(next_id)
        .select(
            F.coalesce(F.col("_old_id"), F.col("_next")).alias("model_id"),
            "model_name", "model_type", "auc_roc", "f1_score", "accuracy", "feature_count",
            F.lit(True).alias("is_active") if activate else F.coalesce(F.col("_was_active"), F.lit(False)).alias("is_active"),
            "trained_at",
        )
    )
    kept = registry.join(e.select("model_name"), "model_name", "left_anti")
    if activate:
        kept = kept.withColumn("is_active", F.lit(False))
    return kept.select(*[f.name for f in schemas.MODEL_REGISTRY.fields]).unionByName(new_row.select(*[f.name for f in schemas.MODEL_REGISTRY.fields]))


def register_model(spark: SparkSession, sf_dir: str, entry: DataFrame | None = None, activate: bool = True) -> DataFrame:
    """Writes the merged registry as a new version and returns it."""
    reg = registry_table(spark, sf_dir)
    if entry is None:
        entry = default_entry(spark, sf_dir)
    merged = merge_model(reg, entry, activate)
    return replace_table(merged, f"{dataset_root(spark, sf_dir)}/model_registry")


def default_entry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A registry entry for a model trained from the current tables: the best of the registry's
    own model types by AUC, re-registered under a new name."""
    reg = read_table(spark, sf_dir, "model_registry")
    best = reg.orderBy(F.desc_nulls_last("auc_roc"), F.desc("model_id")).limit(1)
    return best.select(
        F.concat(F.col("model_type"), F.lit("-retrained")).alias("model_name"),
        "model_type", "auc_roc", "f1_score", "accuracy", "feature_count",
        F.col("trained_at"),
    )


def register_saved(spark: SparkSession, sf_dir: str, kind: str, auc: float, f1: float, accuracy: float) -> DataFrame:
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    entry = spark.createDataFrame(
        [(f"churn-{kind}", kind, float(auc), float(f1), float(accuracy), 18, now)],
        "model_name string, model_type string, auc_roc double, f1_score double, accuracy double, feature_count int, trained_at timestamp",
    )
    return register_model(spark, sf_dir, entry, activate=True)


def log_run(spark: SparkSession, sf_dir: str, kind: str, params: dict, metrics: dict, artifact: str, trigger: str = "manual", deployed: bool | None = None) -> None:
    """Appends a finished run of one model to the run history, with whether it was deployed if that was decided."""
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    values = {
        "run_id": uuid.uuid4().hex,
        "experiment_name": "churn-training",
        "model_type": kind,
        "params": {k: str(v) for k, v in params.items()},
        "metrics": {k: float(v) for k, v in metrics.items() if v is not None},
        "tags": {"trigger": trigger} | ({} if deployed is None else {"deployed": str(deployed).lower()}),
        "feature_names": list(FEATURE_NAMES),
        "artifact_uri": artifact,
        "start_time": now,
        "status": "FINISHED",
    }
    row = tuple(values[f.name] for f in schemas.RUN_HISTORY.fields)
    append_table(spark.createDataFrame([row], schemas.RUN_HISTORY), f"{dataset_root(spark, sf_dir)}/run_history")


def log_comparison(spark: SparkSession, sf_dir: str, report: DataFrame, run: str) -> None:
    """Appends one run per model of a comparison, with its settings and its metrics on both splits."""
    metrics: dict[str, dict] = {}
    for r in report.collect():  # two rows per model
        prefix = "val_" if r["split"] == "validation" else "test_"
        own = metrics.setdefault(r["model"], {})
        own.update({f"{prefix}auc_roc": r["auc_roc"], f"{prefix}accuracy": r["accuracy"], f"{prefix}f1_score": r["f1"]})
    for kind, own in metrics.items():
        log_run(spark, sf_dir, kind, SETTINGS[kind], own, f"{run}/{kind}")


def leaderboard(runs: DataFrame, metric: str = "val_auc_roc") -> DataFrame:
    """Best FINISHED run per model type for ``metric`` (ties: latest start, then smallest id)."""
    has = runs.filter((F.col("status") == "FINISHED") & F.map_contains_key("metrics", metric)).withColumn("metric_value", F.col("metrics")[metric])
    w = Window.partitionBy("model_type").orderBy(F.desc_nulls_last("metric_value"), F.desc("start_time"), F.asc("run_id"))
    best = has.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    overall = Window.orderBy(F.desc_nulls_last("metric_value"), F.desc("start_time"), F.asc("run_id"))  # one row per model type
    return best.withColumn("rank_overall", F.row_number().over(overall).cast("int")).select(
        "model_type", "run_id", "metric_value", "params", "feature_names", "artifact_uri", "rank_overall"
    ).orderBy("rank_overall")


def run_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    return leaderboard(read_table(spark, sf_dir, "run_history"))


def register_model_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return register_model(spark, sf_dir)
