"""Tests, curves, windows and money on tables small enough to work out by hand. All rows are made up."""

import datetime as dt
import math

import numpy as np
import pytest

from playerlytics.functions.features import activity_risk_columns
from playerlytics.operators import drift, economics, evaluation, experiments, profiling


def by(df, *keys):
    """Rows as dictionaries, found by the values of ``keys``."""
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r.asDict() for r in df.collect()}


def test_two_samples_that_differ_by_half(spark):
    data = [("x", float(v), drift.REF) for v in (1, 2, 3, 4)] + [("x", float(v), drift.CUR) for v in (3, 4, 5, 6)]
    data += [("y", 1.0, p) for p in (drift.REF, drift.CUR)]
    ks = drift.ks_test(spark.createDataFrame(data, "feature string, value double, period string"))
    got = by(ks, "feature")
    assert got["x"]["statistic"] == 0.5 and got["x"]["p_value"] == pytest.approx(54 / 70)
    assert got["y"]["statistic"] == 0 and got["y"]["p_value"] == 1
    summary = drift.drift_summary(ks).first()
    assert summary["tested"] == 2 and summary["drift_ratio"] == 0 and not summary["warn"] and not summary["retrain"]
    some = spark.createDataFrame([("b", True), ("a", True), ("c", False)], "feature string, drifted boolean")
    summary = drift.drift_summary(some).first()
    assert summary["drifted_features"] == ["a", "b"] and summary["drift_ratio"] == pytest.approx(2 / 3) and summary["retrain"]


def test_experiment_report_and_its_bootstrap(spark):
    data = [(arm, k < stay, k < 10) for arm, stay in (("gate_30", 50), ("gate_40", 40)) for k in range(100)]
    clean = spark.createDataFrame(data, "version string, retention_1 boolean, retention_7 boolean")
    got = by(experiments.ab_test_report(clean), "metric")
    first, week = got["retention_1"], got["retention_7"]
    z = 0.1 / math.sqrt(0.45 * 0.55 * 2 / 100)
    assert first["z"] == pytest.approx(z) and first["p_value"] == pytest.approx(math.erfc(z / math.sqrt(2)))
    assert (first["ci_low"], first["ci_high"]) == pytest.approx((0.1 - 1.96 * 0.07, 0.1 + 1.96 * 0.07))
    assert first["cohens_h"] == pytest.approx(2 * math.asin(math.sqrt(0.5)) - 2 * math.asin(math.sqrt(0.4)))
    assert first["magnitude"] == "small" and week["magnitude"] == "negligible" and week["diff"] == 0
    boot = by(experiments.ab_bootstrap(clean, replicates=2000), "metric")["retention_1"]
    assert boot["mean_gap"] == pytest.approx(0.1, abs=0.01) and boot["share_positive"] == pytest.approx(0.92, abs=0.03)
    assert (boot["p2_5"], boot["p97_5"]) == pytest.approx((first["ci_low"], first["ci_high"]), abs=0.03)


def test_activity_risk_features(spark):
    columns = "total_playtime double, total_purchase_amount double, friend_count int, guild_activity_rate double, "
    columns += "chat_messages_per_session double, playtime_trend_7d double, days_since_last_login int, login_streak int, purchase_count int"
    data = [(120.0, 10.0, 2, 0.5, 10.0, -6.0, 8, 3, 0), (0.0, 9.0, 3, 0.0, 0.0, -5.0, 7, 0, 1)]
    got = [tuple(r) for r in spark.createDataFrame(data, columns).select(*[c.alias(n) for n, c in activity_risk_columns().items()]).collect()]
    assert got[0] == pytest.approx((5.0, 0.8 + 15 + 3, 1, 2.0, 1.0))
    assert got[1] == pytest.approx((0.0, 1.2, 1, 7.0, 0.0))


def test_curves_report_and_gate(spark):
    scored = spark.createDataFrame([(0.9, 1), (0.5, 0), (0.5, 1), (0.2, 0)], "churn_probability double, is_churned int")
    assert [tuple(r) for r in evaluation.roc_curve(scored).collect()] == [(None, 0, 0), (0.9, 0, 0.5), (0.5, 0.5, 1), (0.2, 1, 1)]
    assert np.array(evaluation.pr_curve(scored).collect()) == pytest.approx(np.array([(0.9, 1, 0.5), (0.5, 2 / 3, 1), (0.2, 0.5, 1)]))
    got = {k: (v["precision"], v["recall"], v["f1"], v["support"]) for k, v in by(evaluation.class_report(scored), "label").items()}
    assert got["1"] == pytest.approx((2 / 3, 1, 0.8, 2)) and got["0"] == pytest.approx((1, 0.5, 2 / 3, 2))
    assert got["macro avg"] == pytest.approx((5 / 6, 0.75, 11 / 15, 4)) == got["weighted avg"]
    gate = {k: (v["value"], v["passed"]) for k, v in by(evaluation.quality_gate(scored), "check").items()}
    assert gate == {"auc": (0.875, False), "accuracy": (0.75, False), "score_range": (0, True), "both_classes": (2, True)}


def test_profiles_by_group(spark):
    data = [(0, float(x), "a") for x in (1, 2, 3, 4, 100)] + [(1, 33.0, None)]
    players = spark.createDataFrame(data, "is_churned int, play_time_hours double, gender string")
    box = by(profiling.grouped_box_stats(players, ["play_time_hours"]), "is_churned")[0]
    assert [box[k] for k in ("q1", "median", "q3", "whisker_low", "whisker_high", "outliers")] == [2, 3, 4, 1, 4, 1]
    bins = by(profiling.grouped_histogram(players, bins=3), "is_churned", "bin")
    assert [bins[0, k]["count"] for k in range(3)] == [4, 0, 1] and [bins[1, k]["count"] for k in range(3)] == [1, 0, 0]
    assert bins[0, 0]["density"] == pytest.approx(4 / 5 / 33) and bins[0, 2]["upper"] == pytest.approx(100)
    gap = profiling.group_mean_gap(players, ["play_time_hours"]).first()
    assert (gap["retained_mean"], gap["gap"], gap["gap_pct"]) == pytest.approx((22, 11, 50))
    rates = {k: (v["users"], v["churn_rate"]) for k, v in by(profiling.churn_by_category(players, ["gender"]), "column", "value").items()}
    assert rates == {("gender", "a"): (5, 0), ("gender", None): (1, 1), ("overall", None): (6, pytest.approx(1 / 6))}
    whole = profiling.describe_numeric(players, ["play_time_hours"]).first()
    values = [x for _, x, _ in data]
    assert [whole[k] for k in ("count", "mean", "std", "q25", "q75")] == pytest.approx(
        [6, np.mean(values), np.std(values, ddof=1), *np.percentile(values, [25, 75])]
    )


def test_campaign_estimates(spark):
    campaign = economics.Campaign(mau=1000, contact_cost=2, success=0.5, ltv=10)
    best = spark.createDataFrame([(0.5, 0.5)], "precision double, recall double")
    got = economics.roi_assumed_churn(best, 0.25, campaign).first()
    # 125 of 250 churners are found, with 375 false alerts; half of those found stay.
    assert tuple(got) == pytest.approx((250, 125, 375, 1000, 62.5, 625, -375, -37.5))
    roi = spark.createDataFrame([(625.0, 125, 500, -375.0)], "revenue double, tp long, contacted long, net double")
    months = economics.cumulative_benefit(roi, campaign).collect()
    assert len(months) == 12 and (months[11]["cumulative_net"], months[11]["cumulative_cost"]) == (12 * -375, 12 * 1000)
    values = spark.createDataFrame([(0, 10.0), (0, 30.0), (1, 5.0)], "is_churned int, ltv double")
    assert [tuple(r) for r in economics.ltv_at_risk(values).collect()] == [(0, 2, 20, 40), (1, 1, 5, 5)]
    spread = economics.ltv_distribution(values).first()
    assert (spread["mean"], spread["p50"], spread["p75"]) == (15, 10, 20)
