"""Engineered player and activity features as Spark column expressions.

Everything here is a built-in expression, so it stays inside whole-stage codegen.
"Guarded" division gives 0 when the denominator is zero, negative or missing.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

RAW_NUMERIC = [
    "age",
    "play_time_hours",
    "sessions_per_week",
    "avg_session_duration_minutes",
    "player_level",
    "achievements_unlocked",
    "in_game_purchases",
]
CATEGORICAL = ["gender", "location", "game_genre", "game_difficulty"]
ENGINEERED = [
    "playtime_per_session",
    "weekly_activity_intensity",
    "session_engagement_score",
    "level_efficiency",
    "achievement_rate",
    "purchase_per_hour",
    "activity_score",
]
# The 14 numeric model features in model order, then the four encoded categoricals.
NUMERIC_FEATURES = RAW_NUMERIC + ENGINEERED
MODEL_FEATURES = NUMERIC_FEATURES + CATEGORICAL
SEGMENT_FEATURES = [
    "play_time_hours",
    "sessions_per_week",
    "avg_session_duration_minutes",
    "player_level",
    "achievements_unlocked",
    "in_game_purchases",
    "activity_score",
]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def guarded_div(n: str | Column, d: str | Column) -> Column:
    n, d = col_of(n), col_of(d)
    return F.when(d > 0, n.cast("double") / d.cast("double")).otherwise(F.lit(0.0))


def age_group(age: str | Column = "age") -> Column:
    """Right-closed age bands: (0,18] teen ... (50,100] senior, otherwise NULL."""
    a = col_of(age)
    return (
        F.when((a > 0) & (a <= 18), "teen")
        .when((a > 18) & (a <= 25), "young_adult")
        .when((a > 25) & (a <= 35), "adult")
        .when((a > 35) & (a <= 50), "middle")
        .when((a > 50) & (a <= 100), "senior")
    )


def activity_score() -> Column:
    return (
        F.lit(0.3) * F.col("play_time_hours")
        + F.lit(0.3) * F.col("sessions_per_week")
        + F.lit(0.2) * F.col("player_level")
        + F.lit(0.2) * F.col("achievements_unlocked")
    ).cast("double")


def player_feature_columns(duration_mean: Column) -> dict[str, Column]:
    """The eight engineered player features; ``duration_mean`` is the mean session length
    to divide by (the batch mean when fitting, the stored training mean when serving)."""
    return {
        "playtime_per_session": guarded_div("play_time_hours", "sessions_per_week"),
        "weekly_activity_intensity": (F.col("sessions_per_week") * F.col("avg_session_duration_minutes")).cast("double"),
        "session_engagement_score": F.try_divide(F.col("avg_session_duration_minutes"), duration_mean),
        "level_efficiency": guarded_div("player_level", "play_time_hours"),
        "achievement_rate": guarded_div("achievements_unlocked", "player_level"),
        "purchase_per_hour": guarded_div("in_game_purchases", "play_time_hours"),
        "age_group": age_group(),
        "activity_score": activity_score(),
    }


def moved_features(players: dict[str, np.ndarray], name: str, values: np.ndarray, duration_mean: float) -> dict[str, np.ndarray]:
    """The numeric features that change if players' raw attribute ``name`` takes each of ``values``, as arrays.

    ``players`` has the raw attributes, one number for each player. The formulas are those of ``player_feature_columns``, for
    use inside a task; features have a row for each player, or one if it is the same for all.
    """
    raw = {c: x.astype(float)[:, None] for c, x in players.items()} | {name: values[None, :]}

    def ratio(n: str, d: str) -> np.ndarray:
        shape = np.broadcast_shapes(raw[n].shape, raw[d].shape)
        return np.divide(raw[n], raw[d], out=np.zeros(shape), where=np.broadcast_to(raw[d] > 0, shape))

    ratios = {
        "playtime_per_session": ("play_time_hours", "sessions_per_week"),
        "level_efficiency": ("player_level", "play_time_hours"),
        "achievement_rate": ("achievements_unlocked", "player_level"),
        "purchase_per_hour": ("in_game_purchases", "play_time_hours"),
    }
    out = {name: raw[name]} | {c: ratio(*own) for c, own in ratios.items() if name in own}
    if name in ("sessions_per_week", "avg_session_duration_minutes"):
        out["weekly_activity_intensity"] = raw["sessions_per_week"] * raw["avg_session_duration_minutes"]
    if name == "avg_session_duration_minutes":
        out["session_engagement_score"] = raw[name] / duration_mean if duration_mean else np.zeros((1, len(values)))
    if name in ("play_time_hours", "sessions_per_week", "player_level", "achievements_unlocked"):
        out["activity_score"] = 0.3 * raw["play_time_hours"] + 0.3 * raw["sessions_per_week"] + 0.2 * raw["player_level"] + 0.2 * raw["achievements_unlocked"]
    return out


def activity_risk_columns() -> dict[str, Column]:
    """Spend, social and rule-based risk features over the activity summary."""
    total = F.col("total_playtime")
    return {
        "spend_per_hour": F.when(total > 0, F.col("total_purchase_amount") / (total / 60.0)).otherwise(F.lit(0.0)),
        "social_score": (
            F.lit(0.4) * F.col("friend_count")
            + F.lit(0.3) * (F.lit(100.0) * F.col("guild_activity_rate"))
            + F.lit(0.3) * F.col("chat_messages_per_session")
        ).cast("double"),
        "activity_declining": F.when(F.col("playtime_trend_7d") < 0, 1).otherwise(0),
        "inactivity_risk": (F.col("days_since_last_login") / (F.col("login_streak") + 1)).cast("double"),
        "rule_based_risk": (
            F.when(F.col("days_since_last_login") > 7, 0.3).otherwise(0.0)
            + F.when(F.col("playtime_trend_7d") < -5, 0.3).otherwise(0.0)
            + F.when(F.col("purchase_count") == 0, 0.2).otherwise(0.0)
            + F.when(F.col("friend_count") < 3, 0.2).otherwise(0.0)
        ),
    }
