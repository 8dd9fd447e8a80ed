import itertools
import math

import numpy as np
import pandas as pd
import pytest

from playerlytics.functions import distributions as dist
from playerlytics.operators import explain as xp
from playerlytics.operators.boosting import BoostedTrees


def test_tail_functions_match_table_values():
    assert dist.t_two_sided(2.228, 10) == pytest.approx(0.05, abs=2e-4)
    assert dist.chi2_sf(3.841, 1) == pytest.approx(0.05, abs=2e-4)
    assert dist.chi2_sf(11.070, 5) == pytest.approx(0.05, abs=2e-4)
    assert dist.normal_two_sided(1.959964) == pytest.approx(0.05, abs=1e-6)
    assert dist.kolmogorov_sf(1.358) == pytest.approx(0.05, abs=1e-3)


def _ks_brute(a, b):
    """Exact permutation distribution of D for tiny samples (made-up values)."""
    pooled = np.array(a + b, dtype=float)
    n = len(a)

    def stat(x, y):
        grid = np.union1d(x, y)
        fx = np.searchsorted(np.sort(x), grid, side="right") / len(x)
        fy = np.searchsorted(np.sort(y), grid, side="right") / len(y)
        return np.max(np.abs(fx - fy))

    d = stat(np.array(a, float), np.array(b, float))
    count = total = 0
    for idx in itertools.combinations(range(len(pooled)), n):
        mask = np.zeros(len(pooled), bool)
        mask[list(idx)] = True
        total += 1
        count += stat(pooled[mask], pooled[~mask]) >= d - 1e-12
    return d, count / total


@pytest.mark.parametrize("a,b", [([1, 2, 3, 4], [5, 6, 7]), ([1, 5, 9, 2, 6], [3, 4, 8]), ([0.1, 0.4, 0.5], [0.2, 0.3, 0.6, 0.9, 1.0])])
def test_exact_ks_matches_permutations(a, b):
    d, p = _ks_brute(a, b)
    assert dist.ks_exact_two_sided(len(a), len(b), d) == pytest.approx(p, abs=1e-9)


def toy_model():
    """Two made-up trees over 4 features; the first splits twice on feature 0, and feature 2 is never used."""
    columns = ["tree", "node", "feature", "threshold", "left", "right", "value", "cover"]
    rows = [
        (0, 0, 0, 0.5, 1, 2, 0.0, 100), (0, 1, 1, 0.3, 3, 4, 0.0, 60), (0, 2, 0, 0.8, 5, 6, 0.0, 40),
        (0, 3, 0, 0.0, 3, 3, 1.0, 25), (0, 4, 0, 0.0, 4, 4, -2.0, 35), (0, 5, 0, 0.0, 5, 5, 0.5, 10), (0, 6, 0, 0.0, 6, 6, 3.0, 30),
        (1, 0, 3, 1.0, 1, 2, 0.0, 100), (1, 1, 0, 0.0, 1, 1, 0.25, 70), (1, 2, 0, 0.0, 2, 2, -1.0, 30),
    ]
    return BoostedTrees(pd.DataFrame(rows, columns=columns))


def expected_odds(model, x, known):
    """Expected log-odds if only the features in ``known`` are given."""

    def go(tree, node):
        own = tree[node]
        if own.left == node:
            return own.value
        if own.feature in known:
            return go(tree, own.left if x[own.feature] <= own.threshold else own.right)
        return sum(tree[k].cover * go(tree, k) for k in (own.left, own.right)) / own.cover

    return sum(go(list(own.itertuples()), 0) for _, own in model.nodes.groupby("tree"))


def test_tree_shap_equals_brute_force_shapley():
    model = toy_model()
    x = np.array([[0.2, 1.0, 7.0, 0.0], [0.9, 0.1, -1.0, 2.0], [0.7, 3.0, 0.0, 1.0], [0.5, 0.3, 0.0, 1.5]])
    leaves, base = xp.tabulate_leaves(model)
    phi, p = xp.tree_shap(leaves, x), x.shape[1]
    for r in range(len(x)):
        for i in range(p):
            others = [j for j in range(p) if j != i]
            total = 0.0
            for k in range(len(others) + 1):
                for s in itertools.combinations(others, k):
                    w = math.factorial(k) * math.factorial(p - k - 1) / math.factorial(p)
                    total += w * (expected_odds(model, x[r], {*s, i}) - expected_odds(model, x[r], set(s)))
            assert phi[r, i] == pytest.approx(total, abs=1e-12)
        assert base + phi[r].sum() == pytest.approx(expected_odds(model, x[r], set(range(p))), abs=1e-12)
        assert model.log_odds(x)[r] == pytest.approx(expected_odds(model, x[r], set(range(p))), abs=1e-12)
    assert np.all(phi[:, 2] == 0.0)


def test_leaves_with_few_conditions_are_looked_up_together(monkeypatch):
    model, x = toy_model(), np.random.default_rng(1).normal(0.5, 0.7, (200, 4))
    together, base = xp.tabulate_leaves(model)
    assert len(together) == 2  # one for each tree, not one for each of the six leaves
    monkeypatch.setattr(xp, "CONDITIONS", 0)
    apart, same_base = xp.tabulate_leaves(model)
    assert len(apart) == 6 and same_base == pytest.approx(base, abs=1e-12)
    assert xp.tree_shap(together, x) == pytest.approx(xp.tree_shap(apart, x), abs=1e-12)
