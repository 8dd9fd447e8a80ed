"""Encoders, economics, profiles, drift, experiments and gauges on tables small enough to work out by hand."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from playerlytics.functions.distributions import ks_exact_two_sided
from playerlytics.operators import drift, economics, experiments, preprocess, profiling
from playerlytics.plans import inputs
from playerlytics.plans import profiling as profiling_jobs
from playerlytics.session import dataset_root
from playerlytics.sources.sinks import read_current


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def players(spark):
    data = [
        (1, "Male", "RPG", 0, 1, 10.0, 0.9),
        (2, "Female", "FPS", 2, 0, 20.0, 0.5),
        (3, "Male", "FPS", 0, 0, 30.0, 0.2),
        (4, None, "MOBA", 1, 1, 100.0, 0.4),
    ]
    return spark.createDataFrame(
        data, "player_id long, gender string, game_genre string, in_game_purchases int, is_churned int, play_time_hours double, churn_probability double"
    )


def test_label_codes_follow_code_points(players):
    got = preprocess.label_encode(players, ["gender", "game_genre"])
    assert rows(got, "player_id", "gender_code", "game_genre_code") == [(1, 1, 2), (2, 0, 0), (3, 1, 0), (4, -1, 1)]


def test_target_encoding_is_smoothed(players):
    got = {r["player_id"]: r["gender_te"] for r in preprocess.target_encode(players, ["gender"]).collect()}
    # The overall mean is 0.5; Male has 2 rows with mean 0.5, Female one with mean 0.
    assert got == pytest.approx({1: 6 / 12, 2: 5 / 11, 3: 6 / 12, 4: 0.5})


def test_clipping_and_scaling(spark, players):
    # Quartiles 17.5 and 47.5, so values are clamped to [-27.5, 92.5].
    assert [r[1] for r in preprocess.iqr_clip(players, ["play_time_hours"]).orderBy("player_id").collect()] == [10, 20, 30, 92.5]
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, None, 5.0), (3, 5.0, 5.0)], "player_id long, a double, b double")
    got = preprocess.standard_scale(df, ["a", "b"]).orderBy("player_id").collect()
    std = math.sqrt(14 / 3)
    assert [r["a"] for r in got] == pytest.approx([-1 / std, -2 / std, 3 / std]) and [r["b"] for r in got] == [0, 0, 0]


def test_lifetime_values_have_the_stated_mean(players):
    ltv = economics.player_ltv(players.withColumn("player_level", F.lit(10)))
    got = {r["player_id"]: r["ltv"] for r in ltv.collect()}
    raw = {1: 8.0, 2: 29.0, 3: 18.0, 4: 61.0}
    assert got == pytest.approx({k: v * 150 / 29 for k, v in raw.items()})


def test_threshold_sweep_and_best_threshold(players):
    sweep = economics.threshold_sweep(players)
    assert sweep.count() == 17
    half = sweep.filter("threshold = 0.5").first()
    assert [half[c] for c in ("tp", "fp", "fn", "precision", "recall", "f1")] == [1, 1, 1, 0.5, 0.5, 0.5]
    assert [half[c] for c in ("cost", "saved", "lost", "net", "monthly")] == [10, 37.5, 150, 27.5, 687500]
    # From 0.25 to 0.40 both churned players and one other are contacted: 75 - 15 = 60.
    best = economics.best_threshold(sweep).first()
    assert tuple(best) == pytest.approx((0.25, 60, 2 / 3, 1, 32.5))


def test_roi_projection_rounds_down(spark, players):
    best = economics.best_threshold(economics.threshold_sweep(players))
    roi = economics.roi_projection(best, spark.createDataFrame([(0.3,)], "churn_rate double")).first()
    assert (roi["precision"], roi["churners"], roi["tp"], roi["contacted"], roi["saved"]) == (0.6667, 30000, 30000, 44997, 7500)
    assert roi["net"] == 7500 * 150 - roi["contacted"] * 5 and roi["annual_net"] == 12 * roi["net"]


def test_profiles(spark, players):
    summary = profiling.dataset_summary(players.drop("churn_probability")).first()
    assert tuple(summary) == (4, 2, 2, 0.5, ["in_game_purchases", "play_time_hours"], ["gender", "game_genre"])
    df = spark.createDataFrame([(1, float("nan"), ""), (None, None, None), (2, 1.0, " ")], "a int, b double, c string")
    assert rows(profiling.null_counts(df), "column", "missing") == [("a", 1), ("b", 2), ("c", 1)]
    assert rows(profiling.churn_pivot(players), *["game_genre", "non_purchaser_rate", "purchaser_rate"]) == [("FPS", 0.0, 0.0), ("MOBA", None, 1.0), ("RPG", 1.0, None)]


def test_value_counts_are_ordered_by_column_and_keep_spellings(spark):
    df = spark.createDataFrame([("b", "x"), ("B", "x"), (None, "y"), ("b", "y ")], "z string, a string")
    got = [tuple(r) for r in profiling.value_counts(df, ["z", "a"]).collect()]
    assert got == [("a", "x", 2, 0.5), ("a", "y", 1, 0.25), ("a", "y ", 1, 0.25), ("z", "b", 2, 0.5), ("z", None, 1, 0.25), ("z", "B", 1, 0.25)]


def test_psi_and_a_single_batch(spark):
    score = lambda rows: spark.createDataFrame(rows, "churn_probability double, predicted_at string")
    tagged = lambda df: inputs.first_and_latest_batches(df).select(F.lit("p").alias("feature"), F.col("churn_probability").alias("value"), "period")
    two = drift.psi(tagged(score([(0.0, "a"), (1.0, "a"), (0.0, "c"), (0.0, "c"), (0.5, "b")]))).first()
    want = (1 - 0.5) * math.log(1 / 0.5) + (1e-4 - 0.5) * math.log(1e-4 / 0.5)
    assert (two["psi"], two["n_ref"], two["n_cur"]) == (pytest.approx(want), 2, 2)
    one = drift.psi(tagged(score([(0.1, "a"), (0.7, "a")]))).first()
    assert (one["psi"], one["n_ref"], one["n_cur"]) == (0, 2, 2)


def test_small_exact_tails():
    # All of the first sample below all of the second: two of the orders in which 40 values can fall.
    assert ks_exact_two_sided(20, 20, 1.0) == pytest.approx(2 / math.comb(40, 20), rel=1e-9)
    assert ks_exact_two_sided(1200, 500, 0.25) == pytest.approx(7e-20, rel=0.1)


def test_strict_validation_raises_and_invalid_requests_are_kept(spark, sf_small):
    with pytest.raises(ValueError, match="gender.in_set"):
        profiling_jobs.validate_raw(spark, sf_small, strict=True)
    invalid = profiling_jobs.validate_inference(spark, sf_small).filter("not valid").count()
    written = read_current(spark, f"{dataset_root(spark, sf_small)}/inference_quarantine")
    assert written.count() == invalid > 0 and written.filter(F.size("failed_rules") == 0).count() == 0
