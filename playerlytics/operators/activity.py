"""Activity-log rollups: per-player, per-day activity and the per-player activity summary.

Days are whole UTC days from the start of the activity window. Redelivered records
(same ``event_id``) count once. Per-player work runs over at most ``days`` rows per
player, so even a player holding a large share of the log stays bounded after the
per-day aggregation (which itself is split by day and partially aggregated).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

WINDOW_START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
DAYS = 90
DAY_MICROS = 86_400_000_000
#: Records that a task holds at once, about: larger logs take more tasks, not larger ones.
RECORDS_PER_TASK = 500_000


def day_index(ts: str = "ts", start: dt.datetime = WINDOW_START):
    start_us = int(start.timestamp() * 1_000_000)
    return F.floor((F.unix_micros(F.col(ts)) - F.lit(start_us)) / F.lit(DAY_MICROS)).cast("int")


def event_values(log: DataFrame, start: dt.datetime = WINDOW_START, days: int = DAYS) -> DataFrame:
    """Per record: player, day, minutes (NULL or negative as 0), session / purchase flags, amount."""
    is_session, is_purchase = F.col("kind") == "session", F.col("kind") == "purchase"
    return log.select(
        "event_id",
        "player_id",
        day_index("ts", start).alias("day"),
        F.when(is_session, F.greatest(F.coalesce(F.col("minutes"), F.lit(0.0)), F.lit(0.0))).otherwise(0.0).alias("minutes"),
        is_session.cast("long").alias("sessions"),
        is_purchase.cast("long").alias("purchases"),
        F.when(is_purchase, F.coalesce(F.col("amount"), F.lit(0.0))).otherwise(0.0).alias("purchase_amount"),
    ).filter(F.col("day").between(0, days - 1))


def per_day(values: DataFrame) -> DataFrame:
    """Sums per (player, day) of already de-duplicated records."""
    return values.groupBy("player_id", "day").agg(
        F.sum("minutes").alias("minutes"),
        F.sum("sessions").alias("sessions"),
        F.sum("purchases").alias("purchases"),
        F.sum("purchase_amount").alias("purchase_amount"),
    ).withColumn("login", F.col("minutes") > 0)


def player_days(log: DataFrame, start: dt.datetime = WINDOW_START, days: int = DAYS) -> DataFrame:
    """Sparse per-day activity from a raw log: one row per player and day with any record."""
    tasks = max(log.count() // RECORDS_PER_TASK + 1, log.sparkSession.sparkContext.defaultParallelism)
    unique = event_values(log, start, days).repartition(tasks, "event_id").dropDuplicates(["event_id"])
    return per_day(unique.repartition(tasks, "player_id", "day"))


def dense_daily(players: DataFrame, days_table: DataFrame, days: int = DAYS) -> DataFrame:
    """Exactly ``days`` rows per player, zeros on idle days; activity of other players ignored."""
    grid = players.select("player_id", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("day"))
    return grid.join(days_table, ["player_id", "day"], "left").select(
        "player_id",
        "day",
        F.coalesce(F.col("minutes"), F.lit(0.0)).alias("minutes"),
        F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
        F.coalesce(F.col("purchases"), F.lit(0)).cast("long").alias("purchases"),
        F.coalesce(F.col("purchase_amount"), F.lit(0.0)).alias("purchase_amount"),
        F.coalesce(F.col("login"), F.lit(False)).alias("login"),
    )


def activity_summary(days_table: DataFrame, days: int = DAYS) -> DataFrame:
    """Per-player rollup of the sparse per-day table (a missing day counts as zero)."""
    last = days - 1
    d, m = F.col("day"), F.col("minutes")
    newest_login = Window.partitionBy("player_id").orderBy(F.desc("day"))  # at most `days` rows per player
    logins = days_table.filter(F.col("login")).withColumn("_rn", F.row_number().over(newest_login))
    streak = logins.groupBy("player_id").agg(F.count_if(F.lit(last) - d == F.col("_rn") - 1).alias("login_streak"))
    recent = (d >= last - 6)
    agg = days_table.groupBy("player_id").agg(
        F.sum(m).alias("total_playtime"),
        F.sum(F.when(recent, (d - (last - 3)) * m)).alias("_trend_num"),
        F.sum(F.when(recent, m)).alias("_recent"),
        F.max(F.when(F.col("login"), d)).alias("_last_login"),
        F.sum("sessions").alias("_sessions"),
        F.sum(F.when(recent, F.col("sessions"))).alias("session_count_7d"),
        F.sum("purchases").alias("purchase_count"),
        F.sum("purchase_amount").alias("_amount"),
        F.max(F.when(F.col("purchases") > 0, d)).alias("_last_purchase"),
    )
    return agg.join(streak, "player_id", "left").select(
        "player_id",
        "total_playtime",
        (F.col("total_playtime") / days).alias("avg_daily_playtime"),
        F.when(F.coalesce(F.col("_recent"), F.lit(0.0)) != 0, F.col("_trend_num") / 28.0).otherwise(0.0).alias("playtime_trend_7d"),
        F.coalesce(F.col("login_streak"), F.lit(0)).cast("long").alias("login_streak"),
        F.coalesce(F.lit(last) - F.col("_last_login"), F.lit(days)).cast("long").alias("days_since_last_login"),
        (F.col("_sessions") / days).alias("avg_sessions_per_day"),
        F.coalesce(F.col("session_count_7d"), F.lit(0)).cast("long").alias("session_count_7d"),
        (F.col("total_playtime") / F.greatest(F.col("_sessions"), F.lit(1))).alias("avg_session_length"),
        F.col("purchase_count").cast("long").alias("purchase_count"),
        F.floor(F.col("_amount")).cast("long").alias("total_purchase_amount"),
        F.when(F.col("purchase_count") > 0, F.floor(F.col("_amount") / F.col("purchase_count"))).otherwise(0).cast("long").alias("avg_purchase_amount"),
        F.coalesce(F.lit(last) - F.col("_last_purchase"), F.lit(days)).cast("long").alias("days_since_last_purchase"),
    )


SUMMARY_COLUMNS = [
    "player_id", "user_type", "is_churned", "total_playtime", "avg_daily_playtime", "playtime_trend_7d",
    "login_streak", "days_since_last_login", "avg_sessions_per_day", "session_count_7d", "avg_session_length",
    "purchase_count", "total_purchase_amount", "avg_purchase_amount", "days_since_last_purchase", "friend_count",
    "guild_activity_rate", "chat_messages_per_session", "peak_hour_ratio", "achievement_rate", "content_completion_rate",
]


def activity_features(days_table: DataFrame, social: DataFrame, days: int = DAYS) -> DataFrame:
    """One row per social row; players with no activity get zeros (90 for the recency columns)."""
    summary = activity_summary(days_table, days)
    joined = social.join(summary, "player_id", "left")
    zeros = {
        "total_playtime": 0.0, "avg_daily_playtime": 0.0, "playtime_trend_7d": 0.0, "login_streak": 0,
        "days_since_last_login": days, "avg_sessions_per_day": 0.0, "session_count_7d": 0, "avg_session_length": 0.0,
        "purchase_count": 0, "total_purchase_amount": 0, "avg_purchase_amount": 0, "days_since_last_purchase": days,
    }
    filled = joined.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(joined.schema[c].dataType)) for c, v in zeros.items()})
    return filled.select(*SUMMARY_COLUMNS)
