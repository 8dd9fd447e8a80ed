"""Explanation and what-if jobs over the saved models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from playerlytics.functions.features import moved_features
from playerlytics.operators import explain as xp
from playerlytics.operators import models as md
from playerlytics.operators.boosting import as_matrix
from playerlytics.plans import models as pm
from playerlytics.plans.inputs import current_players


def shap_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    model = pm.trained(spark, sf_dir, "boosted")
    return xp.shap_values(pm.run_data(spark, sf_dir, pm.input_run(spark, sf_dir)), model.parts["boosted"], md.FEATURE_NAMES)


def player_risk_factors(spark: SparkSession, sf_dir: str, top: int = 5) -> DataFrame:
    """For each player the features that raise their own churn risk most: at most ``top``, strongest first."""
    order = F.array_position(F.array(*[F.lit(c) for c in md.FEATURE_NAMES]), F.col("feature"))
    description = F.concat(F.translate("feature", "_", " "), F.lit(" raises this player's churn risk"))
    factor = F.struct(
        (-F.col("contribution")).alias("rank"), order.alias("order"),
        F.struct("feature", F.round("contribution", 4).alias("impact"), description.alias("description")).alias("factor"),
    )
    found = shap_values(spark, sf_dir).groupBy("player_id").agg(F.collect_list(F.when(F.col("contribution") > 0, factor)).alias("all"))
    return found.select("player_id", F.transform(F.slice(F.array_sort("all"), 1, top), lambda x: x["factor"]).alias("factors"))


def shap_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = shap_values(spark, sf_dir).groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs"))
    order = F.array_position(F.array(*[F.lit(c) for c in md.FEATURE_NAMES]), F.col("feature"))
    return s.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("mean_abs"), order)).cast("int")).orderBy("rank")


def explain_riskiest(spark: SparkSession, sf_dir: str) -> DataFrame:
    model = pm.trained(spark, sf_dir, "boosted")
    scored = model.score(pm.run_data(spark, sf_dir, pm.input_run(spark, sf_dir)))
    top = scored.orderBy(F.desc("churn_probability"), F.asc("player_id")).limit(1)
    rows = xp.shap_values(top, model.parts["boosted"], md.FEATURE_NAMES)
    order = F.array_position(F.array(*[F.lit(c) for c in md.FEATURE_NAMES]), F.col("feature"))
    w = Window.partitionBy("player_id").orderBy(F.desc(F.abs("contribution")), order)
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int"))
    running = Window.partitionBy("player_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranked.withColumn("running", F.col("base") + F.sum("contribution").over(running)).select(
        "player_id", "feature", "value", "contribution", "base", "rank", "running"
    ).orderBy("rank")


def shap_agnostic(spark: SparkSession, sf_dir: str, sample: int = 200, draws: int = 64) -> DataFrame:
    """Sampling Shapley values of the logistic model for up to 200 players chosen by a seeded
    hash order; the same players serve as the background."""
    model = pm.trained(spark, sf_dir, "logistic")
    data = pm.run_data(spark, sf_dir, pm.input_run(spark, sf_dir))
    picked = data.orderBy(F.xxhash64(F.lit(42), "player_id"), "player_id").limit(sample).withColumn("_x", vector_to_array("features"))
    names = md.FEATURE_NAMES
    flat = picked.select("player_id", *[F.col("_x")[i].alias(n) for i, n in enumerate(names)]).checkpoint()

    def score(df):
        return model.score(md.assemble(df, names))

    return xp.sampled_shapley(flat, flat.select(*names), score, names, samples=draws)


def risk_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    top = md.feature_importance(pm.service(spark, sf_dir).model, 5)
    entries = [
        F.struct(F.lit(name).alias("feature"), F.round(F.lit(imp), 4).alias("impact"), F.lit(f"{name.replace('_', ' ')} is among the strongest churn signals").alias("description"))
        for name, imp in top
    ]
    empty = F.array().cast("array<struct<feature:string,impact:double,description:string>>")
    return current_players(spark, sf_dir).select("player_id", (F.array(*entries) if entries else empty).alias("factors"))


RAW_INPUTS = ["sessions_per_week", "avg_session_duration_minutes", "play_time_hours", "player_level", "achievements_unlocked", "in_game_purchases"]
# Scenario overrides of raw inputs: (scenario, column, value). 'baseline' overrides nothing.
DEFAULT_SCENARIOS = [
    ("baseline", None, None),
    ("more_sessions", "sessions_per_week", 10.0),
    ("longer_sessions", "avg_session_duration_minutes", 60.0),
    ("first_purchase", "in_game_purchases", 1.0),
    ("level_push", "player_level", 50.0),
    ("engaged", "sessions_per_week", 14.0),
    ("engaged", "avg_session_duration_minutes", 90.0),
]


def what_if(spark: SparkSession, sf_dir: str, scenarios: DataFrame | None = None) -> DataFrame:
    """Rescores every player under each scenario in one scoring pass (players x scenarios rows)."""
    if scenarios is None:
        scenarios = spark.createDataFrame(DEFAULT_SCENARIOS, "scenario string, column string, value double")
    wide = scenarios.groupBy("scenario").agg(*[F.max(F.when(F.col("column") == c, F.col("value"))).alias(f"_o_{c}") for c in RAW_INPUTS])
    players = current_players(spark, sf_dir)
    score = pm.service(spark, sf_dir).score
    base = score(players).select("player_id", F.col("churn_probability").alias("base_probability"))
    # the scenario table is small (a handful of rows) and joined to every player
    crossed = players.join(F.broadcast(wide), F.lit(True))
    overridden = crossed.withColumns({c: F.coalesce(F.col(f"_o_{c}"), F.col(c).cast("double")) for c in RAW_INPUTS})
    new = score(overridden).select("player_id", "scenario", F.col("churn_probability").alias("new_probability"))
    out = new.join(base, "player_id").withColumn("change", F.col("new_probability") - F.col("base_probability"))
    verdict = F.when(F.col("change") < -0.05, "improved").when(F.col("change") > 0.05, "worse").otherwise("negligible")
    return out.select("player_id", "scenario", "base_probability", "new_probability", "change", verdict.alias("verdict"))


SWEEP_GRIDS = {
    "sessions_per_week": (0.0, 30.0, 31),
    "play_time_hours": (0.0, 2000.0, 50),
    "avg_session_duration_minutes": (5.0, 300.0, 50),
    "player_level": (1.0, 150.0, 50),
    "achievements_unlocked": (0.0, 200.0, 50),
    "in_game_purchases": (0.0, 100.0, 50),
}


def feature_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean, least and greatest churn probability over all players as one raw input takes each value of its grid.

    Every player is scored at every value, within the task that reads the player, so that only sums by value are moved.
    """
    service = pm.service(spark, sf_dir)
    mean = service.statistics.filter((F.col("kind") == "numeric") & (F.col("feature") == "avg_session_duration_minutes")).first()["mean"]
    score, places = service.model.moved_scorer(), {c: k for k, c in enumerate(md.VECTOR_INPUTS)}
    grids = {f: lo + (hi - lo) * np.arange(n) / (n - 1) for f, (lo, hi, n) in SWEEP_GRIDS.items()}

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_matrix(batch["x"])
            raw = {c: x[:, places[c]] for c in grids}
            for feature, values in grids.items() if len(x) else ():
                p = score(x, {places[c]: v for c, v in moved_features(raw, feature, values, mean).items()})
                yield pa.RecordBatch.from_pydict({
                    "feature": [feature] * len(values), "value": values, "players": np.full(len(values), len(x)),
                    "total": p.sum(axis=0), "low": p.min(axis=0), "high": p.max(axis=0),
                })

    players = service.features(current_players(spark, sf_dir)).select(vector_to_array("features").alias("x"))
    found = players.mapInArrow(sweep, "feature string, value double, players long, total double, low double, high double")
    return found.groupBy("feature", "value").agg(
        (F.sum("total") / F.sum("players")).alias("mean_probability"), F.min("low").alias("min_probability"), F.max("high").alias("max_probability")
    ).orderBy("feature", "value")


def median_sweep(spark: SparkSession, sf_dir: str, points: int = 50) -> DataFrame:
    from playerlytics.operators.ordered import exact_quantiles

    data = pm.run_data(spark, sf_dir, pm.input_run(spark, sf_dir))
    names = md.FEATURE_NAMES
    flat = data.withColumn("_x", vector_to_array("features")).select(*[F.col("_x")[i].alias(n) for i, n in enumerate(names)])
    qs = exact_quantiles(flat, names, [0.05, 0.5, 0.95], names=["p5", "p50", "p95"])
    base_row = qs.agg(*[F.max(F.when(F.col("feature") == n, F.col("p50"))).alias(n) for n in names])
    sweep = qs.select("feature", "p5", "p95", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")).withColumn(
        "value", F.col("p5") + (F.col("p95") - F.col("p5")) * F.col("point") / F.lit(points - 1)
    )
    rows = sweep.crossJoin(F.broadcast(base_row)).withColumns({n: F.when(F.col("feature") == n, F.col("value")).otherwise(F.col(n)) for n in names})
    model = pm.service(spark, sf_dir).model
    scored = model.score(md.assemble(rows, names))
    return scored.select("feature", F.col("point").cast("int"), "value", "churn_probability").orderBy("feature", "point")
