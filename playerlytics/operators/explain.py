"""Explanations: exact path-dependent TreeSHAP for boosted trees, and a sampling
Shapley estimate for models without trees.

TreeSHAP (Lundberg, Erion and Lee 2018) is computed leaf by leaf: for a leaf reached by a
path over unique features with cover fractions z and indicators o(x) (does x follow the
path at that feature's splits), the leaf's contribution to feature i is
v * (o_i - z_i) * sum_s c_s * s! (m-1-s)! / m!, where c_s are the coefficients of
prod_{k != i} (z_k + o_k t). It depends on x only through o(x), so it is worked out once for each of the
2 ** m combinations of followed features. Neighbouring leaves share most of their conditions, so their
contributions are added up once for each combination of these, and then looked up for each row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerlytics.operators.boosting import BoostedTrees, as_matrix

#: Rows whose contributions are worked out together: their columns stay in the processor's cache.
ROWS_AT_ONCE = 16_384
#: Conditions that a branch depends on, at most, unless it is a single leaf.
CONDITIONS = 10

#: For each feature on a path, the range that leads along it and the share of training rows in it.
Path = dict[int, tuple[float, float, float]]


@dataclass
class Branch:
    """A part of a tree whose leaves are looked up together."""

    conditions: list[tuple[int, float, float]]  # feature, and the range (above, up to) that meets the condition
    features: list[int]
    table: np.ndarray  # features x 2 ** conditions: contributions for each combination of conditions that are met


def tree_branches(model: BoostedTrees) -> Iterator[tuple[list[tuple[int, float, float]], list[tuple[float, Path, np.ndarray]]]]:
    """Cuts every tree into the largest branches with few conditions: those of the path to the branch, and the splits within.

    Yields the conditions, and for each leaf its value, its path, and which features follow that path (a bit
    for each, in the path's order) for every combination of conditions.
    """
    for feature, threshold, left, right, value, cover in model.trees("feature", "threshold", "left", "right", "value", "cover"):
        splits = [set() for _ in left]  # within each node; children come after their parents
        for node in np.flatnonzero(left != np.arange(len(left)))[::-1]:
            splits[node] = {(int(feature[node]), threshold[node])} | splits[left[node]] | splits[right[node]]

        def below(node: int, path: Path) -> list[tuple[int, Path]]:
            f, cut = int(feature[node]), threshold[node]
            low, high, share = path.get(f, (-np.inf, np.inf, 1.0))
            sides = (left[node], (low, min(high, cut))), (right[node], (max(low, cut), high))
            return [(child, path | {f: (*ends, share * cover[child] / cover[node])}) for child, ends in sides]

        waiting = [(0, {})]
        while waiting:
            node, path = waiting.pop()
            if splits[node] and len(path) + len(splits[node]) > CONDITIONS:
                waiting += below(node, path)
                continue
            within = sorted(splits[node])
            conditions = [(f, low, high) for f, (low, high, _) in path.items()] + [(f, -np.inf, cut) for f, cut in within]
            met = (np.arange(1 << len(conditions)) >> np.arange(len(conditions))[:, None] & 1).astype(bool)
            bit = dict(zip(within, met[len(path) :]))
            leaves, inner = [], [(node, path, dict(zip(path, met)))]
            while inner:
                node, path, follows = inner.pop()
                if not splits[node]:
                    leaves.append((value[node], path, sum((follows[f].astype(np.intp) << k for k, f in enumerate(path)), np.zeros(met.shape[1], np.intp))))
                    continue
                f = int(feature[node])
                goes_left, so_far = bit[f, threshold[node]], follows.get(f, True)
                inner += [(*side, follows | {f: so_far & goes}) for side, goes in zip(below(node, path), (goes_left, ~goes_left))]
            yield conditions, leaves


def leaf_contributions(shares: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Contributions (leaves x 2 ** m x m) of leaves whose paths use m features, for each combination of followed features."""
    m = shares.shape[1]
    follows = np.arange(1 << m)[:, None] >> np.arange(m) & 1
    table = np.empty((len(values), 1 << m, m))
    for i in range(m):
        terms = np.zeros((len(values), 1 << m, m))
        terms[..., 0] = 1
        for k in set(range(m)) - {i}:
            higher = terms[..., :-1] * follows[:, k, None]
            terms *= shares[:, k, None, None]
            terms[..., 1:] += higher
        weight = terms @ np.array([1 / (m * comb(m - 1, s)) for s in range(m)])
        table[..., i] = values[:, None] * (follows[:, i] - shares[:, i, None]) * weight
    return table


def tabulate_leaves(model: BoostedTrees) -> tuple[list[Branch], float]:
    """The tables of all branches, and the model's expected log-odds. Meant for trees of up to about ten levels."""
    done, by_size, base = [], defaultdict(list), 0.0
    for conditions, leaves in tree_branches(model):
        features = sorted({f for _, path, _ in leaves for f in path})
        done.append(Branch(conditions, features, np.zeros((len(features), 1 << len(conditions)))))
        for value, path, place in leaves:
            base += value * np.prod([share for *_, share in path.values()])
            by_size[len(path)].append((value, path, place, done[-1]))
    for m, own in by_size.items():
        if m:
            shares = np.array([[share for *_, share in path.values()] for _, path, *_ in own])
            for (_, path, place, branch), table in zip(own, leaf_contributions(shares, np.array([value for value, *_ in own]))):
                branch.table[[branch.features.index(f) for f in path]] += table[place].T
    return [branch for branch in done if branch.features], float(base)


def tree_shap(branches: list[Branch], x: np.ndarray) -> np.ndarray:
    """Contributions (rows x features) to the log-odds of each row."""
    # Small numbers stand for the values of a feature: how many of the bounds in the model are below.
    bounds = [set() for _ in range(x.shape[1])]
    for branch in branches:
        for f, *ends in branch.conditions:
            bounds[f].update(ends)
    bounds = [np.array(sorted(own - {-np.inf, np.inf})) for own in bounds]
    codes = np.array([np.searchsorted(own, column) for own, column in zip(bounds, x.T)])
    codes = codes.astype(np.min_scalar_type(max(map(len, bounds))))
    number = [{end: codes.dtype.type(k) for k, end in enumerate(own.tolist())} for own in bounds]
    steps = [[(f, number[f].get(a), number[f].get(b)) for f, a, b in branch.conditions] for branch in branches]
    found = np.zeros(x.shape[::-1])
    for low in range(0, len(x), ROWS_AT_ONCE):
        columns, total = np.ascontiguousarray(codes[:, low : low + ROWS_AT_ONCE]), found[:, low : low + ROWS_AT_ONCE]
        for branch, own in zip(branches, steps):
            place = np.zeros(columns.shape[1], np.min_scalar_type(branch.table.shape[1] - 1))
            for k, (f, a, b) in enumerate(own):
                met = columns[f] <= b if a is None else columns[f] > a if b is None else (columns[f] > a) & (columns[f] <= b)
                place |= met.astype(place.dtype) << place.dtype.type(k)
            place = place.astype(np.intp)
            for f, row in zip(branch.features, branch.table):
                total[f] += row.take(place, mode="clip")
    return found.T


def shap_values(rows: DataFrame, model: BoostedTrees, names: list[str], features_col: str = "features") -> DataFrame:
    """One row per (player, feature) with its value, contribution and the base value."""
    branches, base = tabulate_leaves(model)
    shared = rows.sparkSession.sparkContext.broadcast(branches)

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if n := len(batch):
                x = as_matrix(batch["x"])
                yield pa.RecordBatch.from_pydict({
                    "player_id": batch["player_id"].take(np.repeat(np.arange(n), len(names))),
                    "feature": pa.array(names, pa.string()).take(np.tile(np.arange(len(names)), n)),
                    "value": x.ravel(), "contribution": tree_shap(shared.value, x).ravel(), "base": np.full(x.size, base),
                })

    schema = "player_id long, feature string, value double, contribution double, base double"
    return rows.select("player_id", vector_to_array(features_col).alias("x")).mapInArrow(explain, schema)


def sampled_shapley(rows: DataFrame, background: DataFrame, score, inputs: list[str], samples: int = 64, seed: int = 42) -> DataFrame:
    """Model-agnostic Shapley estimate by permutation sampling (Strumbelj and Kononenko 2014).

    For each explained row, sample s draws a background row and a feature order from a seeded
    hash; the contribution of feature i is f(x on S + {i}, background elsewhere) minus
    f(x on S, background elsewhere), with S the features before i. All model evaluations
    are one Spark scoring pass over the generated rows; ``score`` appends churn_probability.
    """
    p = len(inputs)
    bg = background.select(*[F.col(c).alias(f"_b_{c}") for c in inputs]).withColumn("_bi", F.row_number().over(Window.orderBy(*[f"_b_{c}" for c in inputs]))  # background has at most a few hundred rows
 - 1)
    nbg = bg.agg(F.count(F.lit(1)).alias("_nbg"))
    draws = rows.select("player_id", *inputs).crossJoin(F.broadcast(nbg)).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(samples - 1))).alias("_s")
    ).withColumn("_bi", F.pmod(F.xxhash64(F.lit(seed), "player_id", "_s"), F.col("_nbg")))
    draws = draws.join(F.broadcast(bg), "_bi")
    # feature order: rank of a per-(row, sample, feature) hash
    keys = F.array(*[F.struct(F.xxhash64(F.lit(seed + 1), "player_id", "_s", F.lit(i)).alias("h"), F.lit(i).alias("i")) for i in range(p)])
    draws = draws.withColumn("_order", F.transform(F.array_sort(keys), lambda s: s["i"]))
    pos = {i: F.array_position(F.col("_order"), i) for i in range(p)}
    expanded = draws.select("*", F.explode(F.sequence(F.lit(0), F.lit(p - 1))).alias("_f"))
    fpos = F.array_position(F.col("_order"), F.col("_f"))

    def state(with_f: bool):
        cols = {}
        for i, c in enumerate(inputs):
            before = pos[i] < fpos
            use_x = (before | (F.lit(i) == F.col("_f"))) if with_f else before
            cols[c] = F.when(use_x, F.col(c)).otherwise(F.col(f"_b_{c}"))
        return cols

    on = expanded.withColumns(state(True)).withColumn("_with", F.lit(1))
    off = expanded.withColumns(state(False)).withColumn("_with", F.lit(0))
    scored = score(on.unionByName(off))
    diff = scored.groupBy("player_id", "_s", "_f").agg(
        F.sum(F.when(F.col("_with") == 1, F.col("churn_probability")).otherwise(-F.col("churn_probability"))).alias("_d")
    )
    contrib = diff.groupBy("player_id", "_f").agg(F.avg("_d").alias("contribution"))
    names = F.array(*[F.lit(c) for c in inputs])
    vals = rows.select("player_id", F.array(*[F.col(c).cast("double") for c in inputs]).alias("_vals"))
    return contrib.join(vals, "player_id").select(
        "player_id", F.element_at(names, F.col("_f") + 1).alias("feature"), F.element_at("_vals", F.col("_f") + 1).alias("value"), "contribution"
    )
