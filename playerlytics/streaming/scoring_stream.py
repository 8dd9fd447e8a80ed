"""Streaming scoring: player records arriving on a stream are validated, scored with the
saved model and stored statistics, banded and appended to a results table; invalid
records go to a quarantine table; per-batch service events (requests, detections and
latency) are appended beside them. Sinks are written per batch id, so a restarted batch
replaces its own output and nothing is lost or duplicated."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlytics.sources.tables import read_stream


def start_stream_scoring(spark: SparkSession, sf_dir: str, stream: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    from playerlytics.plans.jobs import score_players

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        started = time.time()
        scored, quarantine = score_players(spark, sf_dir, batch)
        scored = scored.drop("model_version").withColumn("predicted_at", F.current_timestamp())
        scored.write.mode("overwrite").parquet(f"{out}/scored/batch_id={batch_id}")
        quarantine.write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        written = spark.read.parquet(f"{out}/scored/batch_id={batch_id}")
        events = written.agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("risk_level").isin("high", "critical")).alias("detections"),
        ).withColumn("latency_seconds", F.lit(time.time() - started)).withColumn("ts", F.current_timestamp())
        events.write.mode("overwrite").parquet(f"{out}/events/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    from playerlytics.session import dataset_root

    root = f"{dataset_root(spark, sf_dir)}/stream_scoring"
    q = start_stream_scoring(spark, sf_dir, read_stream(spark, sf_dir, "players"), root, f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(
        "player_id long, churn_probability double, is_churn_predicted boolean, risk_level string, actions array<string>, predicted_at timestamp, batch_id long"
    ).parquet(f"{root}/scored").select("player_id", "churn_probability", "is_churn_predicted", "risk_level", "actions", "predicted_at")
