"""Declared schemas of every input table. Tables are never read with inferred schemas."""

from __future__ import annotations

from pyspark.sql import types as T

PLAYERS = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("game_genre", T.StringType()),
        T.StructField("game_difficulty", T.StringType()),
        T.StructField("play_time_hours", T.DoubleType()),
        T.StructField("sessions_per_week", T.IntegerType()),
        T.StructField("avg_session_duration_minutes", T.DoubleType()),
        T.StructField("player_level", T.IntegerType()),
        T.StructField("achievements_unlocked", T.IntegerType()),
        T.StructField("in_game_purchases", T.IntegerType()),
        T.StructField("engagement_level", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

PLAYER_SOCIAL = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("user_type", T.StringType()),
        T.StructField("friend_count", T.LongType()),
        T.StructField("guild_activity_rate", T.DoubleType()),
        T.StructField("chat_messages_per_session", T.LongType()),
        T.StructField("peak_hour_ratio", T.DoubleType()),
        T.StructField("achievement_rate", T.DoubleType()),
        T.StructField("content_completion_rate", T.DoubleType()),
        T.StructField("is_churned", T.IntegerType()),
    ]
)

ACTIVITY_LOG = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("minutes", T.DoubleType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("platform", T.StringType()),
        T.StructField("app_version", T.StringType()),
    ]
)

GATE_EXPERIMENT = T.StructType(
    [
        T.StructField("userid", T.LongType()),
        T.StructField("version", T.StringType()),
        T.StructField("sum_gamerounds", T.LongType()),
        T.StructField("retention_1", T.BooleanType()),
        T.StructField("retention_7", T.BooleanType()),
    ]
)

PREDICTIONS = T.StructType(
    [
        T.StructField("prediction_id", T.LongType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("churn_probability", T.DoubleType()),
        T.StructField("risk_level", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("predicted_at", T.TimestampType()),
    ]
)

BATCH_RISKS = T.StructType(
    [
        T.StructField("low", T.IntegerType()),
        T.StructField("medium", T.IntegerType()),
        T.StructField("high", T.IntegerType()),
        T.StructField("critical", T.IntegerType()),
    ]
)

SCORING_REQUESTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("instance", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("risk_level", T.StringType()),
        T.StructField("batch_risks", BATCH_RISKS),
        T.StructField("model_type", T.StringType()),
        T.StructField("latency_seconds", T.DoubleType()),
        T.StructField("batch_size", T.IntegerType()),
        T.StructField("cache_hit", T.BooleanType()),
        T.StructField("error_type", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)

GAUGE_SAMPLES = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("instance", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

MODEL_REGISTRY = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("model_type", T.StringType()),
        T.StructField("auc_roc", T.DoubleType()),
        T.StructField("f1_score", T.DoubleType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("feature_count", T.IntegerType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("trained_at", T.TimestampType()),
    ]
)

RUN_HISTORY = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment_name", T.StringType()),
        T.StructField("model_type", T.StringType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
        T.StructField("feature_names", T.ArrayType(T.StringType())),
        T.StructField("artifact_uri", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)

TABLES = {
    "players": PLAYERS,
    "player_social": PLAYER_SOCIAL,
    "activity_log": ACTIVITY_LOG,
    "gate_experiment": GATE_EXPERIMENT,
    "predictions": PREDICTIONS,
    "scoring_requests": SCORING_REQUESTS,
    "gauge_samples": GAUGE_SAMPLES,
    "model_registry": MODEL_REGISTRY,
    "run_history": RUN_HISTORY,
}
