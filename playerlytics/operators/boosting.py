"""Gradient-boosted trees for several settings and folds at once.

Trees are grown best split first up to a limit of leaves, which MLlib's cannot. Every model is a task of its
own, so a search over many settings takes as many tasks as settings. All of them learn from the
same training rows, of which at most ``FIT_ROWS`` are used: chosen by a hash of the key, so the same ones
each time. Scoring covers all rows and is distributed as usual.
"""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlytics.session import checkpoint_root

#: Training rows that a model learns from, at most. With 18 features they take 9 MB in a task.
FIT_ROWS = 500_000
#: Nodes of models that are held at once while many models score, unless one alone has more.
NODES_AT_ONCE = 500_000
#: Values that a feature's splits are chosen from, at most.
BINS = 256
#: Weight of the penalty on leaf values, and the least curvature of the loss in a leaf.
L2, LEAST_CURVATURE = 1.0, 1.0

NODES = "tree int, node int, feature int, threshold double, left int, right int, value double, cover double, gain double"


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Arrays of equal length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1))


class LeafMasks:
    """Trees of at most 64 leaves as bit masks, which score many rows at once.

    For each feature and interval between its thresholds there is a word per tree with a bit for every
    leaf that such a value may lead to. The words of all features of a row have just one common bit, its leaf.
    """

    def __init__(self, trees: list[list[np.ndarray]]):
        self.values = np.zeros((len(trees), 64))
        cuts: dict[int, list[tuple]] = {}
        for tree, (feature, threshold, left, right, value) in enumerate(trees):
            leaf = np.flatnonzero(left == np.arange(len(left)))
            self.values[tree, : len(leaf)] = value[leaf]
            below = [0] * len(left)  # the leaves below each node; children come after their parents
            for k, node in enumerate(leaf):
                below[node] = 1 << k
            for node in np.flatnonzero(left != np.arange(len(left)))[::-1]:
                low, high = below[left[node]], below[right[node]]
                below[node] = low | high
                cuts.setdefault(int(feature[node]), []).append((threshold[node], tree, low, high))
        self.features = []
        every = np.uint64((1 << 64) - 1)
        for feature, own in cuts.items():
            edges = np.unique([cut[0] for cut in own])
            words = np.full((len(trees), len(edges) + 1), every)
            for (_, tree, low, high), end in zip(own, np.searchsorted(edges, [cut[0] for cut in own]) + 1):
                words[tree, :end] &= ~np.uint64(high)
                words[tree, end:] &= ~np.uint64(low)
            self.features.append((feature, edges, np.ascontiguousarray(words.T)))
        # Trees without a split have their only leaf at the first bit.
        self.start = np.array([(1 << int((t[2] == np.arange(len(t[2]))).sum())) - 1 for t in trees], np.uint64)

    def log_odds(self, x: np.ndarray, moved: dict[int, np.ndarray] | None = None, rows: int = 256) -> np.ndarray:
        """The log-odds of each row, for every column of ``moved`` as in ``BoostedTrees.moved_log_odds``."""
        moved = moved or {}
        found = np.empty((len(x), next(iter(moved.values())).shape[1] if moved else 1))
        still = [(np.searchsorted(edges, x[:, f]), words) for f, edges, words in self.features if f not in moved]
        moving = [(np.searchsorted(edges, moved[f]), words) for f, edges, words in self.features if f in moved]
        first = np.arange(len(self.start)) * 64 - 1023
        for low in range(0, len(x), rows):
            fixed = np.tile(self.start, (min(rows, len(x) - low), 1))
            for place, words in still:
                fixed &= words.take(place[low : low + rows], axis=0)
            for k in range(found.shape[1]):
                leaf = fixed.copy() if moving else fixed
                for place, words in moving:
                    leaf &= words.take(place[low : low + rows, k] if len(place) == len(x) else place[:, k], axis=0)
                # The exponent of a power of two is the place of its bit.
                bit = np.abs(leaf.view(np.int64).astype(float)).view(np.int64) >> 52
                found[low : low + rows, k] = self.values.take(bit + first).sum(axis=1)
        return found


class BoostedTrees:
    """A fitted model: one row per node. Leaves have themselves as children; their values add up to log-odds."""

    def __init__(self, nodes: pd.DataFrame):
        self.nodes = nodes.sort_values(["tree", "node"], ignore_index=True)

    def trees(self, *columns: str) -> Iterator[list[np.ndarray]]:
        """Some columns of each tree's nodes."""
        starts = np.flatnonzero(self.nodes["node"] == 0)[1:]
        return zip(*[np.split(self.nodes[c].to_numpy(), starts) for c in columns])

    @cached_property
    def scorer(self) -> tuple[LeafMasks | None, list[list[np.ndarray]]]:
        """The trees of at most 64 leaves as masks, and those with more."""
        trees = list(self.trees("feature", "threshold", "left", "right", "value"))
        small = [t for t in trees if len(t[0]) < 128]
        return LeafMasks(small) if small else None, [t for t in trees if len(t[0]) >= 128]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        masks, large = self.scorer
        total = masks.log_odds(x)[:, 0] if masks else np.zeros(len(x))
        flat, first = np.ascontiguousarray(x).ravel(), np.arange(len(x)) * x.shape[1]
        for feature, threshold, left, right, value in large:
            at, children = np.zeros(len(x), np.int64), np.stack([right, left], axis=1).astype(np.int64).ravel()
            while ((below := children.take(2 * at + (flat.take(first + feature.take(at)) <= threshold.take(at)))) != at).any():
                at = below
            total += value.take(at)
        return total

    def moved_log_odds(self, x: np.ndarray, moved: dict[int, np.ndarray]) -> np.ndarray:
        """Log-odds (rows x points) of rows in which some features take other values at each point.

        ``moved`` has these values by feature, for each row or in one row for all. What the other
        features decide is looked up once for all points.
        """
        masks, large = self.scorer
        if not large:
            return masks.log_odds(x, moved)
        found = np.empty((len(x), next(iter(moved.values())).shape[1]))
        for k in range(found.shape[1]):
            own = x.copy()
            for feature, values in moved.items():
                own[:, feature] = values[:, k]
            found[:, k] = self.log_odds(own)
        return found

    def for_tasks(self) -> "BoostedTrees":
        """This model with no more than scoring needs, made ready once."""
        light = BoostedTrees.__new__(BoostedTrees)
        light.scorer = self.scorer
        return light

    def score(self, df: DataFrame, out: str, features: str = "features") -> DataFrame:
        """Appends the probability of the positive class as column ``out``."""
        scorer = self.for_tasks()

        @F.arrow_udf("double")
        def probability(x: pa.Array) -> pa.Array:
            return pa.array(1 / (1 + np.exp(-scorer.log_odds(as_matrix(x)))))

        return df.withColumn(out, probability(vector_to_array(features)))

    def importances(self, features: int) -> np.ndarray:
        """What the splits on each feature gained, as shares."""
        gain = np.bincount(self.nodes["feature"], self.nodes["gain"], features)
        return gain / (gain.sum() or 1)

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(self.nodes, NODES).coalesce(1).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "BoostedTrees":
        return BoostedTrees(spark.read.parquet(path).toArrow().to_pandas())  # bounded by trees and leaves


@dataclass
class Sample:
    """Training rows with every feature as the number of its bin; ``edges`` are the upper ends of the bins."""

    codes: np.ndarray
    label: np.ndarray
    fold: np.ndarray
    edges: list[np.ndarray]


def training_sample(train: DataFrame, label: str, fold: str | None, key: str, max_rows: int) -> Sample:
    """At most about ``max_rows`` rows of ``train``, all if there are no more, in an order that depends on their keys alone."""
    order = F.xxhash64(F.lit(42), key)
    share = max_rows / max(train.count(), 1)
    if share < 1:
        train = train.filter(F.pmod(order, F.lit(1 << 30)) < int(share * (1 << 30)))
    found = train.select(vector_to_array("features").alias("x"), F.col(label).cast("double").alias("y"), (F.col(fold) if fold else F.lit(-1)).cast("int").alias("fold"), order.alias("at"))
    found = found.toArrow().combine_chunks()
    found = found.take(np.argsort(found["at"].to_numpy()))
    x = as_matrix(found["x"].combine_chunks())
    codes, edges = np.zeros(x.shape, np.uint8), []
    for k, own in enumerate(x.T):
        values = np.unique(own)
        ends = values if len(values) <= BINS else np.unique(np.quantile(own, np.linspace(0, 1, BINS + 1)[1:], method="lower"))
        codes[:, k] = np.searchsorted(ends, own)
        edges.append((ends[:-1] + ends[1:]) / 2 if len(values) <= BINS else ends[:-1])
    return Sample(codes, found["y"].to_numpy(), found["fold"].to_numpy(), edges)


def grow_tree(codes: np.ndarray, slope: np.ndarray, curvature: np.ndarray, rows: np.ndarray, features: np.ndarray, depth: int, leaves: int, least_rows: int, leaf_of: np.ndarray | None = None) -> list[list]:
    """Splits the leaf that gains most until none gains or there are ``leaves``.

    Returns a list for each node: feature, bin, left, right, value, rows and gain. A row goes left if its bin is at most that of the node.
    The tree learns from ``rows``. ``leaf_of`` gets the leaf of every row, of the others too. Columns of ``codes`` are read one by one, so they
    are best contiguous.
    """
    nodes: list[list] = []
    waiting: list[tuple] = []
    columns = [codes[:, f] for f in features]
    others = np.zeros(0, np.int64) if leaf_of is None else np.setdiff1d(np.arange(len(codes)), rows, assume_unique=True)
    held = {}  # the rows of each leaf: those learnt from, and the others

    def sums(rows: np.ndarray, first: int) -> np.ndarray:
        """Slopes, curvatures and rows by bin for the ``first`` features. Rows are counted only if a leaf needs more than one."""
        found, weights = np.zeros((3, first, BINS)), (slope[rows], curvature[rows])
        for k, column in enumerate(columns[:first]):
            at = column[rows].astype(np.intp)
            for cells, weight in zip(found, weights):
                cells[k] = np.bincount(at, weight, BINS)
            if least_rows > 1:
                found[2, k] = np.bincount(at, minlength=BINS)
        return found

    def add(rows: np.ndarray, others: np.ndarray, cells: np.ndarray, level: int) -> int:
        """A new leaf, with its best split in the queue."""
        number, total = len(nodes), cells[:, 0].sum(axis=1)
        nodes.append([0, 0, number, number, -total[0] / (total[1] + L2), float(len(rows)), 0.0])
        held[number] = rows, others
        if level < depth and len(rows) >= 2 * least_rows:
            low = cells.cumsum(axis=2)[:, :, :-1]
            high = total[:, None, None] - low
            gain = low[0] ** 2 / (low[1] + L2) + high[0] ** 2 / (high[1] + L2) - total[0] ** 2 / (total[1] + L2)
            gain[np.minimum(low[1], high[1]) < LEAST_CURVATURE] = 0
            if least_rows > 1:
                gain[np.minimum(low[2], high[2]) < least_rows] = 0
            best = int(gain.argmax())
            if gain.flat[best] > 1e-9:
                heapq.heappush(waiting, (-gain.flat[best], number, *divmod(best, BINS - 1), level, cells))
        return number

    add(rows, others, sums(rows, len(features)), 0)
    while waiting and len(nodes) < 2 * leaves - 1:
        loss, number, k, end, level, cells = heapq.heappop(waiting)
        sides = [columns[k][part] <= end for part in held[number]]
        low, high = [tuple(part[side == goes] for part, side in zip(held[number], sides)) for goes in (True, False)]
        del held[number]
        fewer, first = len(high[0]) < len(low[0]), len(features) if level + 1 < depth else 1  # any feature tells the value of a last leaf
        own = sums((high if fewer else low)[0], first)
        both = (cells[:, :first] - own, own) if fewer else (own, cells[:, :first] - own)
        nodes[number][:4] = int(features[k]), end, *[add(*part, c, level + 1) for part, c in zip((low, high), both)]
        nodes[number][6] = -loss
    if leaf_of is not None:
        for number, parts in held.items():
            for part in parts:
                leaf_of[part] = number
    return nodes


def fit_trees(sample: Sample, maxIter: int, maxDepth: int, stepSize: float, subsamplingRate: float, featureShare: float, seed: int = 42, maxLeaves: int | None = None, minInstancesPerNode: int = 1, fold: int | None = None) -> pd.DataFrame:
    """The nodes of one model, fitted by Newton steps on log loss. Rows of ``fold`` are left out."""
    rng, n = np.random.default_rng(seed), sample.codes.shape[1]
    own = np.flatnonzero(sample.fold != fold) if fold is not None else np.arange(len(sample.label))
    codes, label = np.asfortranarray(sample.codes[own]), sample.label[own]
    share = (label.sum() + 0.5) / (len(label) + 1)
    start = np.log(share / (1 - share))
    odds, at, trees = np.full(len(label), start), np.zeros(len(label), np.int64), []
    for tree in range(maxIter):
        p = 1 / (1 + np.exp(-odds))
        rows = np.flatnonzero(rng.random(len(label)) < subsamplingRate)
        features = np.sort(rng.permutation(n)[: max(1, round(featureShare * n))])
        nodes = grow_tree(codes, p - label, p * (1 - p), rows, features, maxDepth, maxLeaves or 1 << maxDepth, minInstancesPerNode, at)
        feature, end, left, right, value, cover, gain = (np.array(x) for x in zip(*nodes))
        value = stepSize * value
        odds += value[at]
        threshold = [sample.edges[f][e] if a != k else 0.0 for k, (f, e, a) in enumerate(zip(feature, end, left))]
        trees.append(pd.DataFrame({"tree": tree, "node": range(len(nodes)), "feature": feature, "threshold": threshold, "left": left, "right": right, "value": value + (start if tree == 0 else 0), "cover": cover, "gain": gain}))
    return pd.concat(trees)


def fit_stored_models(train: DataFrame, settings: list[dict], label: str = "is_churned", fold: str | None = None, key: str = "player_id", max_rows: int = FIT_ROWS) -> DataFrame:
    """Fits one model for each of ``settings`` (the arguments of ``fit_trees``), each in a task of its own.

    ``train`` has the vector ``features``, ``label``, ``key`` and, if settings leave out folds, the column ``fold``. The nodes
    of all models are written to the checkpoint folder and returned, with the place of their settings as ``model``.
    """
    spark = train.sparkSession
    shared = spark.sparkContext.broadcast(training_sample(train, label, fold, key, max_rows))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in batch["id"]:
                yield fit_trees(shared.value, **settings[k]).assign(model=k)

    path, schema = f"{checkpoint_root(spark)}/trees-{uuid.uuid4().hex}", f"{NODES}, model int"
    spark.range(0, len(settings), 1, len(settings)).mapInPandas(fit, schema).write.partitionBy("model").parquet(path)
    return spark.read.schema(schema).parquet(path)


def read_models(nodes: DataFrame, at_once: int = NODES_AT_ONCE) -> Iterator[dict[int, BoostedTrees]]:
    """Stored models by their number, as many together as have ``at_once`` nodes, or one."""
    sizes = sorted(nodes.groupBy("model").count().collect())
    while sizes:
        own, total = [], 0
        while sizes and (not own or total + sizes[0]["count"] <= at_once):
            total += sizes[0]["count"]
            own.append(sizes.pop(0)["model"])
        found = nodes.filter(F.col("model").isin(own)).toArrow().to_pandas()
        yield {int(k): BoostedTrees(x.drop(columns="model")) for k, x in found.groupby("model")}


def fit_boosted_models(train: DataFrame, settings: list[dict], label: str = "is_churned", fold: str | None = None, key: str = "player_id", max_rows: int = FIT_ROWS) -> list[BoostedTrees]:
    """The models of ``fit_stored_models``, for a few of them."""
    return [model for some in read_models(fit_stored_models(train, settings, label, fold, key, max_rows)) for model in some.values()]


def score_with_each(models: dict[int, BoostedTrees], rows: DataFrame, label: str) -> DataFrame:
    """The probability that each of ``models`` gives each row: ``model`` (its number), ``label`` and ``churn_probability``."""
    scorers = {k: model.for_tasks() for k, model in models.items()}

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch["x"].to_numpy()) if len(batch) else np.zeros((0, 1))
            for k, model in scorers.items():
                yield pd.DataFrame({"model": k, label: batch[label], "churn_probability": 1 / (1 + np.exp(-model.log_odds(x)))})

    return rows.select(label, vector_to_array("features").alias("x")).mapInPandas(score, f"model int, {label} int, churn_probability double")


def score_with_stored(nodes: DataFrame, rows: DataFrame, label: str) -> DataFrame:
    """The scores of ``score_with_each`` by all stored models, of which only some are held at once. Written to the checkpoint folder."""
    path = f"{checkpoint_root(rows.sparkSession)}/scores-{uuid.uuid4().hex}"
    for models in read_models(nodes):
        score_with_each(models, rows, label).write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(f"model int, {label} int, churn_probability double").parquet(path)
