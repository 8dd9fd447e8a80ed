"""Player table: latest versions, validation, the current valid players and their features.

All checks are single aggregate passes or row-wise projections, so they run as one
scan plus, at most, one shuffle keyed by ``player_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlytics.functions import features as feat
from playerlytics.functions import rules

PLAYER_COLUMNS = [
    "player_id",
    "age",
    "gender",
    "location",
    "game_genre",
    "game_difficulty",
    "play_time_hours",
    "sessions_per_week",
    "avg_session_duration_minutes",
    "player_level",
    "achievements_unlocked",
    "in_game_purchases",
    "engagement_level",
]
CURRENT_COLUMNS = PLAYER_COLUMNS + ["is_churned", "updated_at"]


def churn_label(level: str | Column = "engagement_level") -> Column:
    """1 when engagement is exactly 'Low', else 0 (a missing level gives 0)."""
    level = F.col(level) if isinstance(level, str) else level
    return level.eqNullSafe("Low").cast("int")


def latest_versions(raw: DataFrame) -> DataFrame:
    """One row per player: the version with the latest ``updated_at``.

    Exact repeats collapse; among differing rows that tie on ``updated_at`` the
    largest row (in column order) wins, so the choice is deterministic. This is a
    single aggregation keyed by ``player_id`` with map-side partial aggregation.
    """
    others = [c for c in raw.columns if c not in ("player_id", "updated_at")]
    packed = F.max(F.struct(F.col("updated_at"), *[F.col(c) for c in others])).alias("_row")
    return raw.groupBy("player_id").agg(packed).select("player_id", "_row.*").select(*raw.columns)


def current_players(raw: DataFrame) -> DataFrame:
    """The current valid players: each player's latest version, kept only when every rule holds,
    with the churn label ``is_churned``."""
    latest = latest_versions(raw)
    return latest.filter(rules.raw_row_valid()).withColumn("is_churned", churn_label()).select(*CURRENT_COLUMNS)


def rejected_latest(raw: DataFrame) -> DataFrame:
    """Latest player versions that break at least one rule, with the names of the broken rules."""
    latest = latest_versions(raw)
    return latest.filter(~rules.raw_row_valid()).withColumn("failed_rules", rules.raw_failed_rules())


def player_features(players: DataFrame, duration_mean: Column | None = None, keep: bool = True) -> DataFrame:
    """Adds the eight engineered features.

    ``duration_mean`` defaults to the mean session length of the input (one global
    aggregate joined back as a one-row broadcast). Serving passes the stored training
    mean instead so that a row's features never depend on the rest of its batch.
    """
    if duration_mean is None:
        mean_row = players.agg(F.avg("avg_session_duration_minutes").alias("_duration_mean"))
        base = players.crossJoin(F.broadcast(mean_row))
        cols = feat.player_feature_columns(F.col("_duration_mean"))
        out = base.withColumns(cols).drop("_duration_mean")
    else:
        out = players.withColumns(feat.player_feature_columns(duration_mean))
    if keep:
        return out
    return out.select("player_id", *feat.player_feature_columns(F.lit(1.0)).keys())


def validate_raw(raw: DataFrame) -> DataFrame:
    """Per checked column: rows missing a value ('not_null') and rows whose present value
    breaks its range or value set ('range' / 'in_set'). One aggregate pass, 24 rows."""
    aggs = []
    for c in rules.CHECKED_COLUMNS:
        aggs.append(F.count_if(rules.is_missing(c)).alias(f"{c}__not_null"))
        kind = "in_set" if c in rules.RAW_SETS else "range"
        aggs.append(F.count_if(~rules.is_missing(c) & rules.breaks_value_rule(c)).alias(f"{c}__{kind}"))
    wide = raw.agg(*aggs)
    stack = ", ".join(
        f"'{name.split('__')[0]}', '{name.split('__')[1]}', `{name}`" for name in wide.columns
    )
    return wide.selectExpr(f"stack({len(wide.columns)}, {stack}) AS (column, rule, violations)")


def raise_on_violations(report: DataFrame) -> DataFrame:
    """Strict mode: raise when any rule of a ``validate_raw`` report has violations."""
    bad = report.filter(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r['column']}.{r['rule']}={r['violations']}" for r in bad)
        raise ValueError(f"player file breaks its schema: {detail}")
    return report


def require_few_repeats(raw: DataFrame, max_share: float) -> None:
    """Raises if a player file is empty or more than ``max_share`` of its rows repeat others."""
    check = validate_duplicates(raw, max_share).first()
    if check is None or not check["passed"]:
        raise ValueError(f"player file rejected: rows={check and check['rows']}, repeated share={check and check['repeated_share']}")


def validate_duplicates(raw: DataFrame, max_share: float = 0.05) -> DataFrame:
    """Whole-row repeats: rows, distinct rows, repeated rows, their share and a pass flag.

    NULL equals NULL here, as in ``distinct``."""
    distinct_rows = raw.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    rows = raw.agg(F.count(F.lit(1)).alias("rows"))
    return (
        rows.crossJoin(distinct_rows)
        .withColumn("repeated", F.col("rows") - F.col("distinct_rows"))
        .withColumn("repeated_share", F.try_divide(F.col("repeated").cast("double"), F.col("rows").cast("double")))
        .withColumn("passed", (F.col("rows") > 0) & F.coalesce(F.col("repeated_share") < max_share, F.lit(False)))
        .select("rows", "distinct_rows", "repeated", "repeated_share", "passed")
    )


def validate_inference(requests: DataFrame) -> DataFrame:
    """Checks each scoring request; ``failed_rules`` is sorted and empty when the row is scorable."""
    return requests.withColumn("failed_rules", rules.inference_failed_rules()).withColumn(
        "valid", F.size("failed_rules") == 0
    )


def validate_engineered(features: DataFrame) -> DataFrame:
    """Rule counts over an engineered table: ratios non-negative, activity score present, label binary."""
    ratios = [
        "playtime_per_session",
        "weekly_activity_intensity",
        "session_engagement_score",
        "level_efficiency",
        "achievement_rate",
        "purchase_per_hour",
    ]
    aggs = [F.count_if(F.col(c).isNull() | (F.col(c) < 0)).alias(f"{c}__nonnegative") for c in ratios]
    aggs.append(F.count_if(F.col("activity_score").isNull() | F.isnan("activity_score")).alias("activity_score__not_null"))
    aggs.append(F.count_if(~F.coalesce(F.col("is_churned").isin(0, 1), F.lit(False))).alias("is_churned__binary"))
    wide = features.agg(*aggs)
    stack = ", ".join(f"'{n.split('__')[0]}', '{n.split('__')[1]}', `{n}`" for n in wide.columns)
    return wide.selectExpr(f"stack({len(wide.columns)}, {stack}) AS (column, rule, violations)").withColumn(
        "passed", F.col("violations") == 0
    )


def validate_constraints(players: DataFrame, predictions: DataFrame, registry: DataFrame) -> DataFrame:
    """Checks the stored tables against the SQL schema: keys, required values, allowed values,
    text lengths and the predictions-to-players reference. One row per check."""
    p = players.agg(
        (F.count(F.lit(1)) - F.count_distinct("player_id")).alias("players.pk"),
        F.count_if(F.col("age").isNull() | ~F.col("age").between(10, 100)).alias("players.age_check"),
        F.count_if(~F.coalesce(F.col("game_difficulty").isin(rules.DIFFICULTIES), F.lit(False))).alias("players.difficulty_check"),
        F.count_if(~F.coalesce(F.col("engagement_level").isin(rules.ENGAGEMENT_LEVELS), F.lit(False))).alias("players.engagement_check"),
        F.count_if(F.char_length("gender") > 10).alias("players.gender_length"),
        F.count_if(F.char_length("location") > 50).alias("players.location_length"),
        F.count_if(F.char_length("game_genre") > 30).alias("players.genre_length"),
    )
    # Predictions whose player is in no players row: an anti join on the distinct keys.
    known = players.select("player_id").distinct()
    orphans = predictions.join(known, "player_id", "left_anti").agg(F.count(F.lit(1)).alias("predictions.player_fk"))
    q = predictions.agg(
        (F.count(F.lit(1)) - F.count_distinct("prediction_id")).alias("predictions.pk"),
        F.count_if(F.char_length("risk_level") > 10).alias("predictions.risk_length"),
        F.count_if(F.char_length("segment") > 20).alias("predictions.segment_length"),
        F.count_if(F.char_length("model_version") > 50).alias("predictions.version_length"),
    )
    r = registry.agg(
        (F.count(F.lit(1)) - F.count_distinct("model_id")).alias("model_registry.pk"),
        F.count_if(F.col("model_name").isNull()).alias("model_registry.name_not_null"),
        F.count_if(F.col("model_type").isNull()).alias("model_registry.type_not_null"),
    )
    wide = p.crossJoin(q).crossJoin(orphans).crossJoin(r)
    names = wide.columns
    stack = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {stack}) AS (check, violations)").withColumn(
        "passed", F.col("violations") == 0
    )


# Reference SQL (DuckDB dialect, over the raw tables registered as views under their
# names): the current valid players as a CTE body, reused by the report SQL.
CURRENT_PLAYERS_CTE = """
current_players AS (
  SELECT player_id, age, gender, location, game_genre, game_difficulty, play_time_hours,
         sessions_per_week, avg_session_duration_minutes, player_level, achievements_unlocked,
         in_game_purchases, engagement_level,
         CAST(engagement_level IS NOT DISTINCT FROM 'Low' AS INTEGER) AS is_churned, updated_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY updated_at DESC, age DESC NULLS LAST,
      gender DESC NULLS LAST, location DESC NULLS LAST, game_genre DESC NULLS LAST,
      game_difficulty DESC NULLS LAST, play_time_hours DESC NULLS LAST, sessions_per_week DESC NULLS LAST,
      avg_session_duration_minutes DESC NULLS LAST, player_level DESC NULLS LAST,
      achievements_unlocked DESC NULLS LAST, in_game_purchases DESC NULLS LAST,
      engagement_level DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
    FROM players
  ) t
  WHERE rn = 1
    AND age BETWEEN 10 AND 100
    AND gender IN ('Male', 'Female')
    AND location IN ('USA', 'Europe', 'Asia', 'South America', 'Africa', 'Australia', 'Other')
    AND game_genre IN ('RPG', 'FPS', 'MOBA', 'Sports', 'Strategy', 'Simulation', 'Action', 'Adventure')
    AND game_difficulty IN ('Easy', 'Medium', 'Hard')
    AND engagement_level IN ('Low', 'Medium', 'High')
    AND NOT isnan(play_time_hours) AND play_time_hours BETWEEN 0 AND 50000
    AND sessions_per_week BETWEEN 0 AND 100
    AND NOT isnan(avg_session_duration_minutes) AND avg_session_duration_minutes BETWEEN 0 AND 1440
    AND player_level BETWEEN 1 AND 1000
    AND achievements_unlocked >= 0
    AND in_game_purchases >= 0
)
"""

CURRENT_PLAYERS_SQL = "WITH " + CURRENT_PLAYERS_CTE + " SELECT * FROM current_players"

PLAYER_FEATURES_CTE = """
player_features AS (
  SELECT c.*,
    CASE WHEN sessions_per_week > 0 THEN play_time_hours / sessions_per_week ELSE 0.0 END AS playtime_per_session,
    CAST(sessions_per_week * avg_session_duration_minutes AS DOUBLE) AS weekly_activity_intensity,
    avg_session_duration_minutes / m.mean_duration AS session_engagement_score,
    CASE WHEN play_time_hours > 0 THEN player_level / play_time_hours ELSE 0.0 END AS level_efficiency,
    CASE WHEN player_level > 0 THEN CAST(achievements_unlocked AS DOUBLE) / player_level ELSE 0.0 END AS achievement_rate,
    CASE WHEN play_time_hours > 0 THEN in_game_purchases / play_time_hours ELSE 0.0 END AS purchase_per_hour,
    CASE WHEN age > 0 AND age <= 18 THEN 'teen' WHEN age > 18 AND age <= 25 THEN 'young_adult'
         WHEN age > 25 AND age <= 35 THEN 'adult' WHEN age > 35 AND age <= 50 THEN 'middle'
         WHEN age > 50 AND age <= 100 THEN 'senior' END AS age_group,
    0.3e0 * play_time_hours + 0.3e0 * sessions_per_week + 0.2e0 * player_level + 0.2e0 * achievements_unlocked AS activity_score
  FROM current_players c
  CROSS JOIN (SELECT avg(avg_session_duration_minutes) AS mean_duration FROM current_players) m
)
"""

PLAYER_FEATURES_SQL = (
    "WITH " + CURRENT_PLAYERS_CTE + ", " + PLAYER_FEATURES_CTE
    + """ SELECT player_id, playtime_per_session, weekly_activity_intensity, session_engagement_score,
    level_efficiency, achievement_rate, purchase_per_hour, age_group, activity_score FROM player_features"""
)

VALIDATE_DUPLICATES_SQL = """
SELECT rows, distinct_rows, rows - distinct_rows AS repeated,
       CASE WHEN rows > 0 THEN (rows - distinct_rows) / rows::DOUBLE END AS repeated_share,
       rows > 0 AND coalesce((rows - distinct_rows) / nullif(rows, 0)::DOUBLE < 0.05, false) AS passed
FROM (SELECT count(*) AS rows FROM players) a,
     (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM players)) b
"""
