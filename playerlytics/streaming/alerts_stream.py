"""Alert episodes kept up to date from the streams of scoring events and gauge samples.

Each micro-batch adds its facts per minute and works out anew which conditions hold from its earliest
event on; runs from before are cut there and joined to what follows. So a late event may open, move,
join or withdraw episodes. A batch writes to folders named by its id and starts from what smaller ids have written, so a
batch that runs again after a failure replaces its own output and restarts change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlytics.operators import alerts
from playerlytics.session import dataset_root
from playerlytics.sources.sinks import replace_table
from playerlytics.sources.tables import read_stream, read_table


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, batch_id long").parquet(path)


def add_batch(events: DataFrame, gauges: DataFrame, root: str, batch_id: int) -> None:
    """Brings the facts and runs under ``root`` up to date with the rows of one micro-batch."""
    spark = events.sparkSession
    alerts.minute_facts(events, gauges).write.mode("overwrite").parquet(f"{root}/facts/batch_id={batch_id}")
    facts = _written(spark, f"{root}/facts", alerts.FACTS).filter(F.col("batch_id") <= batch_id)
    minute, new = F.when(F.col("kind") == "clock", F.col("minute")), F.col("batch_id") == batch_id
    since, before, last = facts.agg(F.min(F.when(new, minute)), F.max(F.when(~new, minute)), F.max(minute)).first()
    runs = spark.createDataFrame([], alerts.RUNS)
    if batch_id:
        runs = _written(spark, f"{root}/runs", alerts.RUNS).filter(F.col("batch_id") == batch_id - 1).drop("batch_id")
    if since is not None:
        start = since if before is None else min(since, before + 1)
        kept = runs.filter(F.col("start") < start).withColumn("end", F.least("end", F.lit(start - 1)))
        runs = alerts.join_runs(kept.union(alerts.condition_runs(facts, start, last)))
    runs.write.mode("overwrite").parquet(f"{root}/runs/batch_id={batch_id}")


def start_alerts(events: DataFrame, gauges: DataFrame, root: str, available_now: bool = True):
    """Starts the streaming query over both streams; returns the ``StreamingQuery``."""
    both = events.select(F.struct("*").alias("event")).unionByName(gauges.select(F.struct("*").alias("gauge")), allowMissingColumns=True)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        add_batch(batch.filter("event is not null").select("event.*"), batch.filter("gauge is not null").select("gauge.*"), root, batch_id)
        batch.unpersist()

    writer = both.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The episodes as of the last complete batch."""
    runs = _written(spark, f"{root}/runs", alerts.RUNS)
    done = spark.read.parquet(f"{root}/facts").agg(F.max("batch_id"), F.max(F.when(F.col("kind") == "clock", F.col("minute")))).first()
    return alerts.episodes(runs.filter(F.col("batch_id") == done[0]).drop("batch_id"), done[1] or 0)


def sustained_alerts_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Takes in everything available in both tables, resuming from the checkpoint, and returns all episodes.

    What differs from the episodes worked out from the whole log is written to a table of differences.
    """
    root = f"{dataset_root(spark, sf_dir)}/alerts"
    start_alerts(read_stream(spark, sf_dir, "scoring_requests"), read_stream(spark, sf_dir, "gauge_samples"), root).awaitTermination()
    found = read_alerts(spark, root)
    whole = alerts.sustained_alerts(read_table(spark, sf_dir, "scoring_requests"), read_table(spark, sf_dir, "gauge_samples"))
    missing, extra = whole.exceptAll(found).withColumn("found_in", F.lit("log")), found.exceptAll(whole).withColumn("found_in", F.lit("stream"))
    replace_table(missing.union(extra), f"{root}/differences")
    return found
