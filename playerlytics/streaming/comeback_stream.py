"""Comeback rewards: players at critical risk who have not logged in for seven days get one reward per absence.

The activity log is read as a stream. Each micro-batch adds the first and last login of its players' days, and
then works out the absences of these players anew from all their days. So a late login withdraws an absence, or splits it, and
a return is recorded as soon as it arrives. A batch writes to folders named by its id, so a batch that runs again after a failure replaces its own output.
An absence falls due once the log has got that far, even if its player is not heard of again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlytics.operators.logins import absences, in_force, login_spans
from playerlytics.session import dataset_root
from playerlytics.sources.sinks import replace_table
from playerlytics.sources.tables import read_stream, read_table

SPANS = "player_id long, day long, first timestamp, last timestamp, batch_id long"
ABSENT = "player_id long, absences array<struct<last_login: timestamp, due_at: timestamp, returned_at: timestamp>>, batch_id long"


def add_batch(log: DataFrame, root: str, batch_id: int) -> None:
    """Brings logins and absences under ``root`` up to date with one micro-batch of the activity log."""
    spark = log.sparkSession
    log.agg(F.max("ts").alias("latest")).write.mode("overwrite").parquet(f"{root}/clock/batch_id={batch_id}")
    login_spans(log).write.mode("overwrite").parquet(f"{root}/logins/batch_id={batch_id}")
    spans = spark.read.schema(SPANS).parquet(f"{root}/logins").filter(F.col("batch_id") <= batch_id)
    touched = spans.filter(F.col("batch_id") == batch_id).select("player_id").distinct()
    own = spans.join(touched, "player_id", "left_semi").groupBy("player_id", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    found = absences(own).groupBy("player_id").agg(F.collect_list(F.struct("last_login", "due_at", "returned_at")).alias("absences"))
    found.write.mode("overwrite").parquet(f"{root}/absences/batch_id={batch_id}")


def start_comebacks(log: DataFrame, root: str, available_now: bool = True):
    """Starts the streaming query over the activity log; returns the ``StreamingQuery``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("player_id", "ts", "kind", "minutes").persist()
        add_batch(batch, root, batch_id)
        batch.unpersist()

    writer = log.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def rewards(predictions: DataFrame, root: str) -> DataFrame:
    """The rewards that have fallen due so far: absences for which the prediction in force says critical."""
    spark = predictions.sparkSession
    latest = spark.read.schema("latest timestamp, batch_id long").parquet(f"{root}/clock").agg(F.max("latest").alias("latest"))
    newest = spark.read.schema(ABSENT).parquet(f"{root}/absences").groupBy("player_id").agg(F.max_by("absences", "batch_id").alias("absences"))
    due = newest.select("player_id", F.inline("absences")).join(F.broadcast(latest), F.col("due_at") <= F.col("latest")).drop("latest")
    found = in_force(due, predictions, "due_at").filter("prediction.risk_level = 'critical'")
    return found.select("player_id", "last_login", "due_at", "prediction.churn_probability", "returned_at")


def comeback_rewards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Takes in everything available in the activity log, resuming from the checkpoint, and writes and returns all rewards."""
    root = f"{dataset_root(spark, sf_dir)}/comebacks"
    start_comebacks(read_stream(spark, sf_dir, "activity_log"), root).awaitTermination()
    return replace_table(rewards(read_table(spark, sf_dir, "predictions"), root), f"{root}/rewards")
