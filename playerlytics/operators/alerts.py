"""Sustained alerts: conditions evaluated every whole minute over trailing windows, firing once
they have held for their hold time, reported as episodes with start and end.

Events are first counted per minute (a row at ts belongs to the tick ceil(ts), so the trailing
window (m - w, m] is the last w ticks). These facts add up, so they can come from the whole log or from one
batch of a stream after the other. A dense spine of ticks per label, whose size depends on the time span and not
on the data volume, carries rolling sums; gauges are forward-filled along it. Runs are stretches of ticks at which a
condition holds, and episodes are the runs that are long enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerlytics.operators.monitoring import detections

MINUTE_US = 60_000_000
# alert: (severity, hold in ticks)
RULES = {
    "high_error_rate": ("critical", 5),
    "high_latency": ("warning", 5),
    "model_unloaded": ("critical", 1),
    "high_drift": ("warning", 10),
    "no_cache_traffic": ("warning", 5),
    "detection_spike": ("warning", 0),
}
#: Ticks of the longest trailing window.
LOOKBACK = 60
#: Counts of a fact: events, and of requests those with an error, with a latency, and with one above ``SLOW`` seconds.
COUNTS = ["n", "errors", "timed", "slow"]
SLOW = 1.0
FACTS = f"kind string, label string, minute long, {', '.join(f'{n} long' for n in COUNTS)}, latest struct<ts: timestamp, event_id: bigint, value: double>"
RUNS = "alert string, label string, start long, end long"


def _minute(rounded, ts: str = "ts") -> Column:
    return rounded(F.unix_micros(ts) / MINUTE_US).cast("long")


def merge_facts(facts: DataFrame) -> DataFrame:
    """One fact per kind, label and minute from several."""
    return facts.groupBy("kind", "label", "minute").agg(*[F.sum(n).alias(n) for n in COUNTS], F.max("latest").alias("latest"))


def minute_facts(events: DataFrame, gauges: DataFrame) -> DataFrame:
    """What the conditions need to know of each minute, from scoring events and gauge samples."""
    at = {"minute": _minute(F.ceil)}
    flags = {"errors": F.col("error_type").isNotNull(), "timed": F.col("latency_seconds").isNotNull(), "slow": F.col("latency_seconds") > SLOW}
    level = F.explode(F.array(*[F.struct(F.lit(x).alias("label"), F.col(x).alias("n")) for x in ("high", "critical")])).alias("level")
    parts = [
        events.select(F.lit("requests").alias("kind"), F.col("endpoint").alias("label"), "ts", F.lit(1).cast("long").alias("n"), *[F.coalesce(x, F.lit(False)).cast("long").alias(c) for c, x in flags.items()]),
        events.select(F.lit("cache").alias("kind"), "ts", F.col("cache_hit").isNotNull().cast("long").alias("n")),
        detections(events).select("ts", level).select(F.lit("detections").alias("kind"), "ts", "level.*"),
        gauges.filter("value is not null").select(F.col("name").alias("kind"), F.col("instance").alias("label"), "ts", F.struct("ts", "event_id", "value").alias("latest")),
    ]
    facts = parts[0]
    for part in parts[1:]:
        facts = facts.unionByName(part, allowMissingColumns=True)
    clock = events.select("ts").union(gauges.select("ts")).select(F.lit("clock").alias("kind"), _minute(F.floor).alias("minute")).distinct()
    return merge_facts(facts.withColumns(at)).unionByName(clock, allowMissingColumns=True).select("kind", "label", "minute", *COUNTS, "latest")


def condition_runs(facts: DataFrame, start: int, last: int) -> DataFrame:
    """The runs of ticks from ``start`` to ``last`` at which each condition holds: alert, label, start and end."""
    first = start - LOOKBACK
    gauge = F.col("kind").isin("model_loaded", "drift_ratio")
    # Older values of a gauge count until there is a newer one.
    own = facts.filter(F.col("kind") != "clock").withColumn("minute", F.when(gauge, F.greatest("minute", F.lit(first))).otherwise(F.col("minute")))
    own = merge_facts(own.filter(F.col("minute").between(first, last)))
    always = facts.sparkSession.createDataFrame([("cache", None)], "kind string, label string")
    ticks = own.select("kind", "label").union(always).distinct().withColumn("minute", F.explode(F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long"))))
    keys = [ticks["kind"] == own["kind"], ticks["label"].eqNullSafe(own["label"]), ticks["minute"] == own["minute"]]
    dense = ticks.join(own, keys, "left").select(ticks["*"], *[F.coalesce(n, F.lit(0)).alias(n) for n in COUNTS], "latest")

    by = Window.partitionBy("kind", "label").orderBy("minute")  # as many rows as minutes
    five = [F.sum(n).over(by.rowsBetween(-4, 0)).alias(n) for n in COUNTS]
    seen = F.last("latest.value", ignorenulls=True).over(by.rowsBetween(Window.unboundedPreceding, 0))
    rolled = dense.select("kind", "label", "minute", *five, F.sum("n").over(by.rowsBetween(1 - LOOKBACK, 0)).alias("hour"), seen.alias("value"))
    # The 95th percentile is above SLOW if fewer than 95 % of the latencies are not.
    fast = F.col("timed") - F.col("slow")
    holds = {
        "high_error_rate": (F.col("kind") == "requests") & (F.col("n") > 0) & (F.col("errors") / F.col("n") > 0.05),
        "high_latency": (F.col("kind") == "requests") & (F.col("timed") > 0) & (fast < 0.95 * F.col("timed")),
        "model_unloaded": (F.col("kind") == "model_loaded") & (F.col("value") == 0),
        "high_drift": (F.col("kind") == "drift_ratio") & (F.col("value") > 0.5),
        "no_cache_traffic": (F.col("kind") == "cache") & (F.col("n") == 0),
        "detection_spike": (F.col("kind") == "detections") & (F.col("hour") > 100),
    }
    true = rolled.filter(F.col("minute") >= start).select("label", "minute", F.explode(F.array_compact(F.array(*[F.when(c, F.lit(a)) for a, c in holds.items()]))).alias("alert"))
    return join_runs(true.select("alert", "label", F.col("minute").alias("start"), F.col("minute").alias("end")))


def join_runs(runs: DataFrame) -> DataFrame:
    """Runs of one alert and label that follow each other without a gap, as one."""
    by = Window.partitionBy("alert", "label").orderBy("start")  # as many rows as minutes
    apart = runs.withColumn("apart", F.coalesce(F.col("start") > F.lag("end").over(by) + 1, F.lit(True)).cast("long"))
    return apart.withColumn("run", F.sum("apart").over(by)).groupBy("alert", "label", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run")


def episodes(runs: DataFrame, last: int) -> DataFrame:
    """The runs that lasted long enough to fire, open if they reach the ``last`` tick."""
    rules = F.create_map(*[F.lit(x) for a, (severity, hold) in RULES.items() for x in (a, f"{severity} {hold}")])
    rule = F.split(rules[F.col("alert")], " ")
    hold, at = rule[1].cast("long"), lambda minute: F.timestamp_micros(minute * MINUTE_US)
    return runs.filter(F.col("end") - F.col("start") >= hold).select(
        "alert", "label", rule[0].alias("severity"), at(F.col("start") + hold).alias("fired_at"),
        F.when(F.col("end") < last, at(F.col("end") + 1)).alias("resolved_at"),
    )


def sustained_alerts(events: DataFrame, gauges: DataFrame) -> DataFrame:
    """All alert episodes of a log."""
    facts = minute_facts(events, gauges)
    first, last = events.select("ts").union(gauges.select("ts")).agg(F.min(_minute(F.floor)), F.max(_minute(F.floor))).first()
    if first is None:
        return episodes(facts.sparkSession.createDataFrame([], RUNS), 0)
    return episodes(condition_runs(facts, first, last), last).orderBy("alert", "label", "fired_at")
