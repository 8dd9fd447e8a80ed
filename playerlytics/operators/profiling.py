"""Profiling of the player table: summaries, missing values, value counts, histograms,
box statistics and churn by category. Each is one scan with map-side partial aggregation;
quantiles go through ``ordered.exact_quantiles``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playerlytics.functions import features as feat
from playerlytics.operators.ordered import exact_quantiles, long_values


def dataset_summary(players: DataFrame) -> DataFrame:
    numeric = [
        f.name
        for f in players.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in ("player_id", "is_churned")
    ]
    categorical = [f.name for f in players.schema.fields if isinstance(f.dataType, T.StringType)]
    return players.agg(
        F.count(F.lit(1)).alias("users"), F.coalesce(F.sum(F.when(F.col("is_churned") == 1, 1)), F.lit(0)).cast("long").alias("churned")
    ).select(
        "users",
        "churned",
        (F.col("users") - F.col("churned")).alias("retained"),
        F.try_divide(F.col("churned").cast("double"), F.col("users").cast("double")).alias("churn_rate"),
        F.array(*[F.lit(c) for c in numeric]).alias("numeric_columns"),
        F.array(*[F.lit(c) for c in categorical]).alias("categorical_columns"),
    )


def describe_numeric(players: DataFrame, cols: list[str] = feat.RAW_NUMERIC) -> DataFrame:
    moments = long_values(players, cols).groupBy("feature").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.when(F.count(F.lit(1)) >= 2, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    qs = exact_quantiles(players, cols, [0.25, 0.5, 0.75], names=["q25", "q50", "q75"]).drop("n")
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("feature"))
    return (
        moments.join(qs, "feature")
        .orderBy(order)
        .select(F.col("feature").alias("column"), "count", "mean", "std", "min", "q25", "q50", "q75", "max")
    )


def null_counts(raw: DataFrame) -> DataFrame:
    aggs = []
    for f in raw.schema.fields:
        c = F.col(f.name)
        missing = c.isNull() | F.isnan(c) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c.isNull()
        aggs.append(F.count_if(missing).alias(f.name))
    wide = raw.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in wide.columns)
    return wide.selectExpr(f"stack({len(wide.columns)}, {stack}) AS (column, missing)")


def value_counts(raw: DataFrame, cols: list[str] | None = None) -> DataFrame:
    cols = cols or ["gender", "location", "game_genre", "game_difficulty", "engagement_level"]
    total = raw.agg(F.count(F.lit(1)).alias("_rows"))
    stacked = raw.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])).alias("kv"))
    counts = stacked.groupBy("kv.column", "kv.value").agg(F.count(F.lit(1)).alias("count"))
    return (
        counts.crossJoin(F.broadcast(total))
        .withColumn("share", F.col("count") / F.col("_rows"))
        .orderBy("column", F.desc("count"), F.asc_nulls_first("value"))
        .select("column", "value", "count", "share")
    )


def grouped_histogram(df: DataFrame, col: str = "play_time_hours", group: str = "is_churned", bins: int = 30) -> DataFrame:
    """Equal-width histogram per group over a range shared by all rows; the top edge falls in
    the last bin; a constant input puts every row in bin 0 with width 1. Empty bins included."""
    x = F.col(col)
    rng = df.agg(F.min(x).alias("_lo"), F.max(x).alias("_hi")).withColumn(
        "_w", F.when(F.col("_hi") > F.col("_lo"), (F.col("_hi") - F.col("_lo")) / bins).otherwise(F.lit(1.0))
    )
    valued = df.filter(x.isNotNull()).crossJoin(F.broadcast(rng))
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(
        F.least(F.floor((x - F.col("_lo")) / F.col("_w")).cast("int"), F.lit(bins - 1))
    )
    counts = valued.groupBy(F.col(group).alias(group), b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    sizes = counts.groupBy(group).agg(F.sum("count").alias("_n"))
    grid = sizes.crossJoin(F.broadcast(rng)).select(group, "_n", "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (
        grid.join(counts, [group, "bin"], "left")
        .select(
            group,
            "bin",
            (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
            (F.col("_lo") + F.col("bin") * F.col("_w") + F.col("_w")).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
            (F.coalesce(F.col("count"), F.lit(0)) / (F.col("_n") * F.col("_w"))).alias("density"),
        )
        .orderBy(group, "bin")
    )


BOX_COLUMNS = [
    "play_time_hours",
    "sessions_per_week",
    "avg_session_duration_minutes",
    "player_level",
    "achievements_unlocked",
    "in_game_purchases",
    "age",
]


def grouped_box_stats(df: DataFrame, cols: list[str] = BOX_COLUMNS, group: str = "is_churned") -> DataFrame:
    qs = exact_quantiles(df, cols, [0.25, 0.5, 0.75], by=[group], names=["q1", "median", "q3"]).withColumn(
        "iqr", F.col("q3") - F.col("q1")
    ).withColumns({"_lo": F.col("q1") - 1.5 * F.col("iqr"), "_hi": F.col("q3") + 1.5 * F.col("iqr")})
    vals = long_values(df, cols, [group])
    fenced = vals.join(F.broadcast(qs.select(group, "feature", "_lo", "_hi")), [group, "feature"])
    whiskers = fenced.groupBy(group, "feature").agg(
        F.min(F.when(F.col("value") >= F.col("_lo"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= F.col("_hi"), F.col("value"))).alias("whisker_high"),
        F.count_if((F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi"))).alias("outliers"),
    )
    return qs.join(whiskers, [group, "feature"]).select(
        F.col("feature").alias("column"), group, "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


def churn_by_category(players: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Churn rate per value of each column plus an 'overall' row, from one scan via grouping sets."""
    cols = cols or ["gender", "location", "game_genre", "game_difficulty", "in_game_purchases"]
    exploded = players.select(
        "is_churned",
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols],
                F.struct(F.lit("overall").alias("column"), F.lit(None).cast("string").alias("value")),
            )
        ).alias("kv"),
    )
    return exploded.groupBy("kv.column", "kv.value").agg(
        F.count(F.lit(1)).alias("users"), F.avg("is_churned").alias("churn_rate")
    )


def churn_pivot(players: DataFrame, row: str = "game_genre") -> DataFrame:
    """Churn rate by ``row`` crossed with paying or not, as two conditional means in one pass."""
    paid = F.col("in_game_purchases")
    return (
        players.groupBy(row)
        .agg(
            F.avg(F.when(paid == 0, F.col("is_churned"))).alias("non_purchaser_rate"),
            F.avg(F.when(paid > 0, F.col("is_churned"))).alias("purchaser_rate"),
        )
        .orderBy(row)
    )


def group_mean_gap(players: DataFrame, cols: list[str] = feat.RAW_NUMERIC) -> DataFrame:
    aggs = []
    for c in cols:
        aggs.append(F.avg(F.when(F.col("is_churned") == 0, F.col(c))).alias(f"{c}__r"))
        aggs.append(F.avg(F.when(F.col("is_churned") == 1, F.col(c))).alias(f"{c}__c"))
    wide = players.agg(*aggs)
    stack = ", ".join(f"'{c}', CAST(`{c}__r` AS DOUBLE), CAST(`{c}__c` AS DOUBLE)" for c in cols)
    long = wide.selectExpr(f"stack({len(cols)}, {stack}) AS (feature, retained_mean, churned_mean)")
    return long.withColumn("gap", F.col("churned_mean") - F.col("retained_mean")).withColumn(
        "gap_pct", F.when(F.col("retained_mean") != 0, 100.0 * F.col("gap") / F.col("retained_mean"))
    )
