"""The activity stream against the batch result, with restarts and a record delivered again long after."""

from pyspark.sql import functions as F

from playerlytics.operators import activity
from playerlytics.sources.tables import read_stream, read_table
from playerlytics.streaming.activity_stream import read_activity_days, start_activity_ingest


def test_stream_equals_batch_over_part_files_and_restarts(spark, sf_small, tmp_path):
    log = read_table(spark, sf_small, "activity_log")
    folder, out = f"{tmp_path}/activity_log.parquet", f"{tmp_path}/days"
    early = log.filter(F.col("ts") < "2026-03-20")
    for part in (log.filter("event_id % 2 = 0"), log.filter("event_id % 2 = 1"), early.limit(50)):
        part.coalesce(2).write.mode("append").parquet(folder)
        start_activity_ingest(read_stream(spark, str(tmp_path), "activity_log", 1), out, f"{tmp_path}/checkpoint").awaitTermination()
    want = activity.player_days(log)
    got = read_activity_days(spark, out)
    rounded = lambda df: sorted((r[0], r[1], round(r[2], 6), r[3], r[4], round(r[5], 6), r[6]) for r in df.select(want.columns).collect())
    assert rounded(got) == rounded(want)


def test_a_table_in_one_file_can_be_streamed(spark, sf_small, tmp_path):
    out = f"{tmp_path}/days"
    start_activity_ingest(read_stream(spark, sf_small, "activity_log"), out, f"{tmp_path}/checkpoint").awaitTermination()
    assert read_activity_days(spark, out).count() == activity.player_days(read_table(spark, sf_small, "activity_log")).count()
