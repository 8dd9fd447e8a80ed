"""Churn reports over the current valid players, and prediction / registry reports.

Each report is one grouped aggregate (partial aggregation before the shuffle) over
a pruned scan. ``round`` rounds half up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlytics.operators.players import CURRENT_PLAYERS_CTE


def _churn_pct():
    return F.round(F.avg("is_churned") * 100.0, 2).alias("churn_pct")


def churn_overall(players: DataFrame) -> DataFrame:
    return players.agg(
        F.count(F.lit(1)).alias("users"),
        F.coalesce(F.sum("is_churned"), F.lit(0)).cast("long").alias("churned"),
    ).withColumn("churn_pct", F.round(F.try_divide(F.col("churned") * 100.0, F.col("users").cast("double")), 2))


def churn_by_genre(players: DataFrame) -> DataFrame:
    return (
        players.groupBy("game_genre")
        .agg(
            F.count(F.lit(1)).alias("users"),
            _churn_pct(),
            F.round(F.avg("play_time_hours"), 1).alias("avg_hours"),
            F.round(F.avg("player_level"), 1).alias("avg_level"),
        )
        .orderBy(F.desc("churn_pct"), F.asc("game_genre"))
    )


def churn_by_difficulty(players: DataFrame) -> DataFrame:
    return (
        players.groupBy("game_difficulty")
        .agg(F.count(F.lit(1)).alias("users"), _churn_pct())
        .orderBy(F.desc("churn_pct"), F.asc("game_difficulty"))
    )


def playtime_band(hours="play_time_hours"):
    h = F.col(hours)
    return F.when(h < 5, "beginner").when(h < 20, "regular").when(h < 50, "active").otherwise("hardcore")


def churn_by_playtime_band(players: DataFrame) -> DataFrame:
    return (
        players.groupBy(playtime_band().alias("band"))
        .agg(
            F.count(F.lit(1)).alias("users"),
            _churn_pct(),
            F.round(F.avg("in_game_purchases"), 2).alias("avg_purchases"),
            F.round(F.avg("sessions_per_week"), 1).alias("avg_sessions"),
        )
        .orderBy(F.desc("churn_pct"), F.asc("band"))
    )


def churn_by_level_band(players: DataFrame) -> DataFrame:
    band = (F.floor(F.col("player_level") / 10) * 10).cast("int")
    return (
        players.groupBy(band.alias("level_band"))
        .agg(F.count(F.lit(1)).alias("users"), _churn_pct(), F.round(F.avg("play_time_hours"), 1).alias("avg_hours"))
        .orderBy("level_band")
    )


def churn_by_purchaser(players: DataFrame) -> DataFrame:
    return (
        players.groupBy((F.col("in_game_purchases") > 0).alias("purchaser"))
        .agg(
            F.count(F.lit(1)).alias("users"),
            _churn_pct(),
            F.round(F.avg("play_time_hours"), 1).alias("avg_hours"),
            F.round(F.avg("player_level"), 1).alias("avg_level"),
        )
        .orderBy("purchaser")
    )


def purchase_band(c="in_game_purchases"):
    p = F.col(c)
    return F.when(p == 0, "0").when(p.between(1, 5), "1-5").when(p.between(6, 15), "6-15").otherwise("16+")


def churn_by_purchase_band(players: DataFrame) -> DataFrame:
    return (
        players.groupBy(purchase_band().alias("band"))
        .agg(F.count(F.lit(1)).alias("users"), _churn_pct())
        .orderBy(F.desc("churn_pct"), F.asc("band"))
    )


def high_risk_players(players: DataFrame, predictions: DataFrame, k: int = 100) -> DataFrame:
    """Top k high or critical predictions joined to player details.

    The filter runs before the join and is pushed into the predictions scan; the top-k
    is a ``TakeOrderedAndProject`` (per-partition heaps, k rows per task to the final merge).
    """
    risky = predictions.filter(F.col("risk_level").isin("high", "critical")).select(
        "player_id", "churn_probability", "risk_level", "segment", "predicted_at"
    )
    details = players.select("player_id", "game_genre", "player_level", "play_time_hours")
    return (
        risky.join(details, "player_id")
        .orderBy(F.desc("churn_probability"), F.asc("player_id"), F.desc("predicted_at"))
        .limit(k)
        .select(
            "player_id",
            "game_genre",
            "player_level",
            "play_time_hours",
            "churn_probability",
            "risk_level",
            "segment",
            "predicted_at",
        )
    )


def latest_batch(predictions: DataFrame) -> DataFrame:
    """Predictions of the table-wide latest ``predicted_at`` (an uncorrelated scalar subquery)."""
    latest = predictions.agg(F.max("predicted_at").alias("_latest"))
    return predictions.join(F.broadcast(latest), F.col("predicted_at") == F.col("_latest")).drop("_latest")


def risk_distribution(players: DataFrame, predictions: DataFrame) -> DataFrame:
    batch = latest_batch(predictions).select("player_id", "risk_level", "churn_probability")
    return (
        batch.join(players.select("player_id", "play_time_hours", "in_game_purchases"), "player_id")
        .groupBy("risk_level")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.round(F.avg("churn_probability") * 100.0, 2).alias("avg_prob_pct"),
            F.round(F.avg("play_time_hours"), 1).alias("avg_hours"),
            F.round(F.avg("in_game_purchases"), 2).alias("avg_purchases"),
        )
        .orderBy(F.desc("avg_prob_pct"), F.asc("risk_level"))
    )


def model_history(registry: DataFrame, k: int = 10) -> DataFrame:
    return (
        registry.orderBy(F.desc("trained_at"), F.desc("model_id"))
        .limit(k)
        .select(
            "model_id",
            "model_name",
            "model_type",
            F.round("auc_roc", 4).alias("auc_roc"),
            F.round("f1_score", 4).alias("f1_score"),
            F.round("accuracy", 4).alias("accuracy"),
            "is_active",
            "trained_at",
        )
    )


def active_model(registry: DataFrame) -> DataFrame:
    return registry.filter(F.col("is_active"))


# Reference SQL (DuckDB) for the reports above.
_W = "WITH " + CURRENT_PLAYERS_CTE

CHURN_OVERALL_SQL = _W + """
SELECT count(*) AS users, CAST(coalesce(sum(is_churned), 0) AS BIGINT) AS churned,
       round(100.0 * sum(is_churned) / count(*), 2) AS churn_pct
FROM current_players
"""

CHURN_BY_GENRE_SQL = _W + """
SELECT game_genre, count(*) AS users, round(avg(is_churned) * 100, 2) AS churn_pct,
       round(avg(play_time_hours), 1) AS avg_hours, round(avg(player_level), 1) AS avg_level
FROM current_players GROUP BY game_genre ORDER BY churn_pct DESC, game_genre
"""

CHURN_BY_DIFFICULTY_SQL = _W + """
SELECT game_difficulty, count(*) AS users, round(avg(is_churned) * 100, 2) AS churn_pct
FROM current_players GROUP BY game_difficulty ORDER BY churn_pct DESC, game_difficulty
"""

CHURN_BY_PLAYTIME_BAND_SQL = _W + """
SELECT CASE WHEN play_time_hours < 5 THEN 'beginner' WHEN play_time_hours < 20 THEN 'regular'
            WHEN play_time_hours < 50 THEN 'active' ELSE 'hardcore' END AS band,
       count(*) AS users, round(avg(is_churned) * 100, 2) AS churn_pct,
       round(avg(in_game_purchases), 2) AS avg_purchases, round(avg(sessions_per_week), 1) AS avg_sessions
FROM current_players GROUP BY band ORDER BY churn_pct DESC, band
"""

CHURN_BY_LEVEL_BAND_SQL = _W + """
SELECT CAST(floor(player_level / 10) * 10 AS INTEGER) AS level_band, count(*) AS users,
       round(avg(is_churned) * 100, 2) AS churn_pct, round(avg(play_time_hours), 1) AS avg_hours
FROM current_players GROUP BY level_band ORDER BY level_band
"""

CHURN_BY_PURCHASER_SQL = _W + """
SELECT in_game_purchases > 0 AS purchaser, count(*) AS users, round(avg(is_churned) * 100, 2) AS churn_pct,
       round(avg(play_time_hours), 1) AS avg_hours, round(avg(player_level), 1) AS avg_level
FROM current_players GROUP BY purchaser ORDER BY purchaser
"""

CHURN_BY_PURCHASE_BAND_SQL = _W + """
SELECT CASE WHEN in_game_purchases = 0 THEN '0' WHEN in_game_purchases BETWEEN 1 AND 5 THEN '1-5'
            WHEN in_game_purchases BETWEEN 6 AND 15 THEN '6-15' ELSE '16+' END AS band,
       count(*) AS users, round(avg(is_churned) * 100, 2) AS churn_pct
FROM current_players GROUP BY band ORDER BY churn_pct DESC, band
"""

HIGH_RISK_PLAYERS_SQL = _W + """
SELECT c.player_id, c.game_genre, c.player_level, c.play_time_hours, p.churn_probability,
       p.risk_level, p.segment, p.predicted_at
FROM predictions p JOIN current_players c ON c.player_id = p.player_id
WHERE p.risk_level IN ('high', 'critical')
ORDER BY p.churn_probability DESC, c.player_id ASC, p.predicted_at DESC
LIMIT 100
"""

RISK_DISTRIBUTION_SQL = _W + """
SELECT p.risk_level, count(*) AS users, round(avg(p.churn_probability) * 100, 2) AS avg_prob_pct,
       round(avg(c.play_time_hours), 1) AS avg_hours, round(avg(c.in_game_purchases), 2) AS avg_purchases
FROM predictions p JOIN current_players c ON c.player_id = p.player_id
WHERE p.predicted_at = (SELECT max(predicted_at) FROM predictions)
GROUP BY p.risk_level ORDER BY avg_prob_pct DESC, p.risk_level
"""

MODEL_HISTORY_SQL = """
SELECT model_id, model_name, model_type, round(auc_roc, 4) AS auc_roc, round(f1_score, 4) AS f1_score,
       round(accuracy, 4) AS accuracy, is_active, trained_at
FROM model_registry ORDER BY trained_at DESC, model_id DESC LIMIT 10
"""

ACTIVE_MODEL_SQL = "SELECT * FROM model_registry WHERE is_active"


def churn_cohorts(latest: DataFrame) -> DataFrame:
    """Churn by the month (UTC) in which players created their account. ``latest`` has ``created_at`` and ``is_churned``."""
    days = F.floor(F.unix_micros("created_at") / 86_400_000_000).cast("int")
    month = F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), days), "month")
    found = latest.groupBy(month.alias("cohort")).agg(F.count("*").alias("users"), F.sum("is_churned").alias("churned"))
    return found.withColumn("churn_pct", F.round(F.lit(100.0) * F.col("churned") / F.col("users"), 2)).orderBy("cohort")
