"""Validation rules of the player schema as Spark column expressions.

Each rule is a boolean column that is true when the row passes. A NULL or NaN value
fails every rule of its column. String rules are exact: case-sensitive, no trimming.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Closed value sets of the player file.
GENDERS = ["Male", "Female"]
LOCATIONS = ["USA", "Europe", "Asia", "South America", "Africa", "Australia", "Other"]
GENRES = ["RPG", "FPS", "MOBA", "Sports", "Strategy", "Simulation", "Action", "Adventure"]
DIFFICULTIES = ["Easy", "Medium", "Hard"]
ENGAGEMENT_LEVELS = ["Low", "Medium", "High"]

# Inclusive numeric ranges of the raw player file (None: no bound).
RAW_RANGES = {
    "age": (10, 100),
    "play_time_hours": (0, 50000),
    "sessions_per_week": (0, 100),
    "avg_session_duration_minutes": (0, 1440),
    "player_level": (1, 1000),
    "achievements_unlocked": (0, None),
    "in_game_purchases": (0, None),
}
RAW_SETS = {
    "gender": GENDERS,
    "location": LOCATIONS,
    "game_genre": GENRES,
    "game_difficulty": DIFFICULTIES,
    "engagement_level": ENGAGEMENT_LEVELS,
}
# The 12 checked columns in file order.
CHECKED_COLUMNS = [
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
DOUBLE_COLUMNS = {"play_time_hours", "avg_session_duration_minutes"}


def is_missing(c: str) -> Column:
    col = F.col(c)
    if c in DOUBLE_COLUMNS:
        return col.isNull() | F.isnan(col)
    return col.isNull()


def in_range(c: str, lo, hi) -> Column:
    col = F.col(c)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (col >= F.lit(lo))
    if hi is not None:
        cond = cond & (col <= F.lit(hi))
    return cond


def breaks_value_rule(c: str) -> Column:
    """True when a non-missing value breaks its range or set rule."""
    if c in RAW_SETS:
        return ~F.col(c).isin(RAW_SETS[c])
    lo, hi = RAW_RANGES[c]
    return ~in_range(c, lo, hi)


def raw_row_valid() -> Column:
    """True when every rule of the raw player file holds for the row."""
    cond = F.lit(True)
    for c in CHECKED_COLUMNS:
        cond = cond & ~is_missing(c) & ~breaks_value_rule(c)
    return F.coalesce(cond, F.lit(False))


def raw_failed_rules() -> Column:
    """Sorted names of the raw rules a row breaks (``<column>_missing`` or ``<column>_range``/``_set``)."""
    parts = []
    for c in CHECKED_COLUMNS:
        kind = "set" if c in RAW_SETS else "range"
        parts.append(F.when(is_missing(c), F.lit(f"{c}_missing")).when(breaks_value_rule(c), F.lit(f"{c}_{kind}")))
    return F.array_sort(F.filter(F.array(*parts), lambda x: x.isNotNull()))


# Scoring-request rules: 11 inputs, location and genre free text.
INFERENCE_INPUTS = [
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
]
_NON_NEGATIVE = [
    "play_time_hours",
    "sessions_per_week",
    "avg_session_duration_minutes",
    "achievements_unlocked",
    "in_game_purchases",
]


def inference_failed_rules() -> Column:
    """Sorted names of the scoring-request rules a row breaks; empty when scorable."""
    parts = []
    for c in INFERENCE_INPUTS:
        missing = is_missing(c)
        if c == "age":
            bad = ~in_range("age", 10, 100)
            name = "age_range"
        elif c == "player_level":
            bad = F.col(c) < 1
            name = "level_range"
        elif c in _NON_NEGATIVE:
            bad = F.col(c) < 0
            name = f"{c}_negative"
        elif c == "gender":
            bad = ~F.col(c).isin(GENDERS)
            name = "gender_set"
        elif c == "game_difficulty":
            bad = ~F.col(c).isin(DIFFICULTIES)
            name = "difficulty_set"
        else:
            bad = F.lit(False)
            name = None
        expr = F.when(missing, F.lit(f"missing_{c}"))
        if name is not None:
            expr = expr.when(bad, F.lit(name))
        parts.append(expr)
    return F.array_sort(F.filter(F.array(*parts), lambda x: x.isNotNull()))
