"""Boosted trees: what they learn, their limits, and the jobs that fit many of them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from playerlytics.operators import boosting as b
from playerlytics.operators import models as md
from playerlytics.plans import explain, jobs, models
from playerlytics.plans.inputs import current_players

FULL = dict(subsamplingRate=1.0, featureShare=1.0)


def test_the_first_splits_are_the_best_ones():
    """One feature decides the label but for one row; a tree of two leaves cuts there."""
    codes = np.array([[k, k % 3] for k in range(20)], np.uint8)
    label = (np.arange(20) >= 12).astype(float)
    label[3] = 1
    nodes = b.grow_tree(codes, 0.5 - label, np.full(20, 0.25), np.arange(20), np.arange(2), depth=5, leaves=2, least_rows=1)
    assert len(nodes) == 3 and nodes[0][:2] == [0, 11] and [n[5] for n in nodes] == [20, 12, 8]
    # Newton's step with the penalty: sum(y - p) / (sum(p (1 - p)) + 1)
    assert nodes[1][4] == pytest.approx((1 - 12 * 0.5) / (12 * 0.25 + 1)) and nodes[2][4] == pytest.approx(4 / (8 * 0.25 + 1))


def test_trees_keep_their_limits():
    rng = np.random.default_rng(0)
    codes, slope = rng.integers(0, 256, (2000, 5)).astype(np.uint8), rng.normal(size=2000)
    nodes = b.grow_tree(codes, slope, np.ones(2000), np.arange(2000), np.array([0, 2, 3]), depth=30, leaves=31, least_rows=20)
    leaves = [n for k, n in enumerate(nodes) if n[2] == k]
    assert len(leaves) == 31 and min(n[5] for n in leaves) >= 20 and sum(n[5] for n in leaves) == 2000
    assert {n[0] for k, n in enumerate(nodes) if n[2] != k} <= {0, 2, 3}
    assert len(b.grow_tree(codes, slope, np.ones(2000), np.arange(2000), np.arange(5), depth=2, leaves=99, least_rows=1)) == 7


def test_models_leave_out_their_fold_and_learn_from_a_bounded_sample(spark):
    rows = [(k, k % 2, float(k % 2), k % 3 if k % 2 else 0) for k in range(900)]
    train = md.assemble(spark.createDataFrame(rows, "player_id long, is_churned int, x double, fold int"), ["x"])
    settings = [dict(maxIter=20, maxDepth=2, stepSize=0.5, **FULL, fold=fold) for fold in (None, 0)]
    one, other = b.fit_boosted_models(train, settings, fold="fold")
    # Without fold 0 all remaining rows churned.
    assert one.log_odds(np.array([[0.0]]))[0] < -2 and other.log_odds(np.array([[0.0]]))[0] > 2
    some = b.training_sample(train, "is_churned", None, "player_id", 300)
    again = b.training_sample(train.orderBy(F.desc("player_id")), "is_churned", None, "player_id", 300)
    assert 200 < len(some.label) < 400 and (some.label == again.label).all()


def test_scores_are_those_of_walking_each_tree():
    """Also for missing values, trees of one leaf and trees of more than 64 leaves, and when features move."""
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 256, (3000, 4)).astype(np.uint8)
    label = (rng.random(3000) < codes[:, 0] / 255).astype(float)
    sample = b.Sample(codes, label, np.full(3000, -1), [np.arange(255) + 0.5] * 4)
    x = codes[:300].astype(float)
    x[7, 0] = np.nan
    for depth, most in ((0, 1), (6, 64), (10, 1024)):
        model = b.BoostedTrees(b.fit_trees(sample, maxIter=5, maxDepth=depth, stepSize=0.3, **FULL))
        assert 1 <= model.nodes.groupby("tree").size().max() <= 2 * most - 1
        expected = np.zeros(len(x))
        for feature, threshold, left, right, value in model.trees("feature", "threshold", "left", "right", "value"):
            for k, row in enumerate(x):
                node = 0
                while left[node] != node:
                    node = left[node] if row[feature[node]] <= threshold[node] else right[node]
                expected[k] += value[node]
        assert model.log_odds(x) == pytest.approx(expected, abs=1e-12)
        moved = {0: np.array([[3.0, 200.0]]), 2: x[:, [1, 3]]}
        for k, odds in enumerate(model.moved_log_odds(x, moved).T):
            own = x.copy()
            own[:, 0], own[:, 2] = moved[0][0, k], moved[2][:, k]
            assert odds == pytest.approx(model.log_odds(own), abs=1e-12)


def test_a_search_holds_only_some_models_at_once(spark):
    rows = [(k, k % 2, float(k % 7)) for k in range(200)]
    train = md.assemble(spark.createDataFrame(rows, "player_id long, is_churned int, x double"), ["x"])
    nodes = b.fit_stored_models(train, [dict(maxIter=n, maxDepth=2, stepSize=0.5, **FULL) for n in (9, 1, 2, 3)])
    sizes = [len(x.nodes) for x in b.fit_boosted_models(train, [dict(maxIter=n, maxDepth=2, stepSize=0.5, **FULL) for n in (9, 1, 2, 3)])]
    groups = list(b.read_models(nodes, at_once=sizes[1] + sizes[2]))
    assert [list(x) for x in groups] == [[0], [1, 2], [3]]
    assert [len(m.nodes) for x in groups for m in x.values()] == sizes
    scores = b.score_with_stored(nodes, train, "is_churned").groupBy("model").count().collect()
    assert sorted(scores) == [(k, 200) for k in range(4)]


def test_sweeps_score_every_player_at_every_value(spark, sf_small):
    """The sweep derives features by itself; here the service derives them from players with the moved attribute."""
    found = {(x.feature, x.value): x for x in explain.feature_sweep(spark, sf_small).collect()}
    assert len(found) == 281
    players, service = current_players(spark, sf_small), models.service(spark, sf_small)
    p = F.col("churn_probability")
    for feature, (low, high, _) in explain.SWEEP_GRIDS.items():
        for value in (low, high):
            own = service.score(players.withColumn(feature, F.lit(value))).agg(F.avg(p), F.min(p), F.max(p)).first()
            assert found[feature, value][2:] == pytest.approx(own, abs=1e-12)


def test_light_trees_have_up_to_31_leaves(spark, sf_mid):
    light = models.trained(spark, sf_mid, "boosted_light").parts["boosted_light"]
    sizes = light.nodes.groupby("tree").size()
    assert len(sizes) == 200 and 33 < sizes.max() <= 61 and light.nodes.cover.min() >= 20


def test_search_over_all_trials(spark, sf_mid):
    found = jobs.tune_boosted(spark, sf_mid).collect()
    assert [x.trial for x in found] == list(range(1, 51)) and sum(x.is_best for x in found) == 1
    best = next(x for x in found if x.is_best)
    assert best.val_auc == max(x.val_auc for x in found) >= 0.9
    for x in found:
        p = {k: float(v) for k, v in x.params.items()}
        assert 100 <= p["maxIter"] <= 500 and 3 <= p["maxDepth"] <= 10 and 0.01 <= p["stepSize"] <= 0.3
        assert 0.6 <= p["subsamplingRate"] <= 1 and 0.6 <= p["featureShare"] <= 1


def test_risk_factors_are_the_players_own(spark, sf_small):
    values = explain.shap_values(spark, sf_small).toPandas()
    found = {x.player_id: x.factors for x in explain.player_risk_factors(spark, sf_small).collect()}
    assert found.keys() == set(values.player_id) and len({tuple(f.feature for f in x) for x in found.values()}) > 10
    for player, own in values.groupby("player_id"):
        raising = own[own.contribution > 0].sort_values("contribution", ascending=False, kind="stable")[:5]
        assert [f.feature for f in found[player]] == raising.feature.tolist()
        assert [f.impact for f in found[player]] == pytest.approx(raising.contribution.tolist(), abs=5.1e-5)
    model = models.trained(spark, sf_small, "boosted").parts["boosted"]
    x = np.stack([own.value.to_numpy() for _, own in values.groupby("player_id")])
    total = values.groupby("player_id").agg(base=("base", "first"), own=("contribution", "sum"))
    assert (total.base + total.own).to_numpy() == pytest.approx(model.log_odds(x), abs=1e-6)
