"""Alert episodes: by hand, and from a stream in any order against the whole log."""

import datetime as dt

from pyspark.sql import functions as F

from playerlytics.operators import alerts
from playerlytics.sources import schemas
from playerlytics.sources.tables import read_stream, read_table
from playerlytics.streaming import alerts_stream

DAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def gauge_rows(spark, rows):
    """Made-up samples: (event_id, minute, instance, name, value)."""
    samples = [(i, DAY + dt.timedelta(minutes=m), instance, name, value) for i, m, instance, name, value in rows]
    return spark.createDataFrame(samples, schemas.TABLES["gauge_samples"])


def minutes(rows):
    utc = lambda t: t and (t.astimezone(dt.timezone.utc) - DAY).total_seconds() / 60
    return sorted((x.alert, x.label, utc(x.fired_at), utc(x.resolved_at)) for x in rows.collect() if x.alert != "no_cache_traffic")


def test_episodes_open_move_join_and_vanish_with_late_samples(spark, tmp_path):
    none = spark.createDataFrame([], schemas.TABLES["scoring_requests"])
    batches = [
        [(1, 0, "a", "model_loaded", 1.0), (2, 10, "a", "model_loaded", 0.0), (3, 20, "a", "model_loaded", 1.0), (4, 30, "a", "model_loaded", 0.0)],
        [(5, 40, "b", "drift_ratio", 0.9)],
        [(6, 20, "a", "model_loaded", 0.0)],  # later id at the same moment: the model was never back
        [(7, 5, "a", "model_loaded", 0.0)],
        [(8, 5, "a", "model_loaded", None), (9, 60, "b", "drift_ratio", 0.1)],
        [(10, 10.5, "a", "model_loaded", 1.0), (11, 6, "a", "model_loaded", 1.0), (12, 20.5, "a", "model_loaded", 1.0), (13, 30.5, "a", "model_loaded", 1.0)],
    ]
    expected = [
        [("model_unloaded", "a", 11, 20)],
        [("model_unloaded", "a", 11, 20), ("model_unloaded", "a", 31, None)],
        [("model_unloaded", "a", 11, None)],
        [("model_unloaded", "a", 6, None)],
        [("high_drift", "b", 50, 60), ("model_unloaded", "a", 6, None)],
        [("high_drift", "b", 50, 60)],
    ]
    for k, (rows, now) in enumerate(zip(batches, expected)):
        for _ in range(1 + (k == 2)):  # a batch may run again after a failure
            alerts_stream.add_batch(none, gauge_rows(spark, rows), str(tmp_path), k)
        assert minutes(alerts_stream.read_alerts(spark, str(tmp_path))) == now
    log = gauge_rows(spark, [x for own in batches for x in own])
    assert minutes(alerts.sustained_alerts(none, log)) == expected[-1]


def test_stream_in_any_order_and_with_restarts_gives_the_episodes_of_the_log(spark, sf_small, tmp_path):
    tables = ("scoring_requests", "gauge_samples")
    logs = [read_table(spark, sf_small, name) for name in tables]
    for part in range(3):
        for name, log in zip(tables, logs):
            log.filter(F.pmod(F.xxhash64(F.lit(1), "event_id"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
        streams = [read_stream(spark, str(tmp_path), name) for name in tables]
        alerts_stream.start_alerts(*streams, f"{tmp_path}/out").awaitTermination()  # each time anew from the checkpoint
    found, whole = alerts_stream.read_alerts(spark, f"{tmp_path}/out").collect(), alerts.sustained_alerts(*logs).collect()
    assert len(found) == len(whole) > 10 and set(found) == set(whole)
