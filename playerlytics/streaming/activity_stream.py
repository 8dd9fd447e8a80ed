"""Streaming ingest of the activity log into a per-player, per-day table.

A record that was delivered before, however long ago, is dropped by ``event_id``: each
micro-batch is compared with the ids that earlier batches have written, stored by day, so
that only the days in the batch are read. A batch writes its ids and per-day sums to folders
named by the batch id and compares itself with smaller ids only, so a batch that runs again
after a failure replaces its own output. The table is read by folding all batches per (player,
day): the same final rows whatever the batch boundaries and however often the job restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlytics.operators import activity as ac
from playerlytics.sources.tables import read_stream

_IDS = "event_id long, batch_id long, day date"


def start_activity_ingest(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Starts the streaming query; returns the ``StreamingQuery``. Late records count like all others."""
    ids_path = f"{table_path}_ids"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.withColumn("day", F.to_date("ts")).dropDuplicates(["event_id"])
        if batch_id:
            days = [x.day for x in fresh.select("day").distinct().collect()]
            seen = spark.read.schema(_IDS).parquet(ids_path).filter((F.col("batch_id") < batch_id) & F.col("day").isin(days))
            fresh = fresh.join(seen.select("day", "event_id"), ["day", "event_id"], "left_anti")
        fresh = fresh.persist()
        fresh.select("event_id", "day").write.mode("overwrite").partitionBy("day").parquet(f"{ids_path}/batch_id={batch_id}")
        ac.per_day(ac.event_values(fresh.drop("day"))).drop("login").write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")
        fresh.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_activity_days(spark: SparkSession, table_path: str) -> DataFrame:
    """The per-day table: all batch outputs folded per (player, day)."""
    parts = spark.read.schema("player_id long, day int, minutes double, sessions long, purchases long, purchase_amount double, batch_id long").parquet(table_path)
    return parts.groupBy("player_id", "day").agg(
        F.sum("minutes").alias("minutes"),
        F.sum("sessions").alias("sessions"),
        F.sum("purchases").alias("purchases"),
        F.sum("purchase_amount").alias("purchase_amount"),
    ).withColumn("login", F.col("minutes") > 0)


def ingest_activity_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs the ingest over everything available in the folder (resuming from its checkpoint)
    and returns the per-day table."""
    from playerlytics.session import dataset_root

    root = f"{dataset_root(spark, sf_dir)}/activity_stream"
    q = start_activity_ingest(read_stream(spark, sf_dir, "activity_log"), f"{root}/days", f"{root}/checkpoint")
    q.awaitTermination()
    return read_activity_days(spark, f"{root}/days").select("player_id", "day", "minutes", "sessions", "purchases", "purchase_amount", "login")
