"""Churn classifiers: logistic regression, two settings of boosted trees, soft voting
and stacking, with save / load of a whole scoring bundle.

The 18 model features are the 14 numeric features followed by the four category codes
(kept as plain numbers so every tree split is a threshold). ``score`` appends
``churn_probability``; nothing leaves the executors except fitted parameters and the bounded
sample that boosted trees learn from.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlytics.functions import features as feat
from playerlytics.operators.boosting import BoostedTrees, fit_boosted_models

CODE_COLUMNS = [f"{c}_code" for c in feat.CATEGORICAL]
VECTOR_INPUTS = feat.NUMERIC_FEATURES + CODE_COLUMNS
FEATURE_NAMES = feat.MODEL_FEATURES  # names reported for the 18 vector slots
KINDS = ["logistic", "boosted", "boosted_light", "voting", "stacking"]

BOOSTED = dict(maxIter=200, maxDepth=6, stepSize=0.1, subsamplingRate=0.8, featureShare=0.8, seed=42)
# Trees may be as deep as their leaves allow, with at least 20 training rows in each.
BOOSTED_LIGHT = BOOSTED | dict(maxDepth=30, maxLeaves=31, minInstancesPerNode=20)
PRESETS = {"boosted": BOOSTED, "boosted_light": BOOSTED_LIGHT}

#: Settings of each kind of model, as logged with its runs.
LOGISTIC = dict(maxIter=1000, elasticNetParam=0.0, standardization=False, fitIntercept=True)
SETTINGS = {
    "logistic": LOGISTIC,
    "boosted": BOOSTED,
    "boosted_light": BOOSTED_LIGHT,
    "voting": {"members": "logistic, boosted, boosted_light"},
    "stacking": {"members": "boosted, boosted_light", "folds": 5},
}


def assemble(df: DataFrame, inputs: list[str] = VECTOR_INPUTS, out: str = "features") -> DataFrame:
    filled = df.fillna(0.0, subset=[c for c in inputs if c in df.columns])
    return VectorAssembler(inputCols=inputs, outputCol=out, handleInvalid="keep").transform(filled)


def with_balanced_weights(df: DataFrame, label: str = "is_churned") -> DataFrame:
    """Class weights n / (2 * class count), from one small aggregate joined back."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    w = counts.crossJoin(total).select(label, (F.col("_n") / (2.0 * F.col("_nc"))).alias("weight"))
    return df.join(F.broadcast(w), label)


def fit_logistic(train: DataFrame, label: str = "is_churned") -> LogisticRegressionModel:
    weighted = with_balanced_weights(train, label)
    n = weighted.count()
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight", regParam=1.0 / max(n, 1), **LOGISTIC
    )
    return lr.fit(weighted.withColumn("label", F.col(label).cast("double")))


def fit_boosted(train: DataFrame, label: str = "is_churned", **params) -> BoostedTrees:
    return fit_boosted_models(train, [BOOSTED | params], label)[0]


def fit_boosted_light(train: DataFrame, label: str = "is_churned", **params) -> BoostedTrees:
    return fit_boosted_models(train, [BOOSTED_LIGHT | params], label)[0]


def probability(model: Model | BoostedTrees, df: DataFrame, out: str, features: str = "features") -> DataFrame:
    """Appends the positive-class probability of a classifier as column ``out``."""
    if isinstance(model, BoostedTrees):
        return model.score(df, out, features)
    m = model.copy()
    m.setFeaturesCol(features)
    tag = out
    m.setProbabilityCol(f"_prob_{tag}").setRawPredictionCol(f"_raw_{tag}").setPredictionCol(f"_pred_{tag}")
    scored = m.transform(df)
    return scored.withColumn(out, vector_to_array(F.col(f"_prob_{tag}"))[1]).drop(f"_prob_{tag}", f"_raw_{tag}", f"_pred_{tag}")


@dataclass
class ChurnModel:
    """A scoring bundle: one or more fitted models combined by ``kind``."""

    kind: str
    parts: dict = field(default_factory=dict)
    feature_names: list = field(default_factory=lambda: list(FEATURE_NAMES))

    def score(self, df: DataFrame, out: str = "churn_probability", keep_parts: bool = False) -> DataFrame:
        if self.kind in ("logistic", "boosted", "boosted_light"):
            return probability(self.parts[self.kind], df, out)
        if self.kind == "voting":
            s = df
            for name in ("logistic", "boosted", "boosted_light"):
                s = probability(self.parts[name], s, f"p_{name}")
            s = s.withColumn(out, (F.col("p_logistic") + F.col("p_boosted") + F.col("p_boosted_light")) / 3.0)
            return s if keep_parts else s.drop("p_logistic", "p_boosted", "p_boosted_light")
        if self.kind == "stacking":
            s = probability(self.parts["boosted"], df, "p_boosted")
            s = probability(self.parts["boosted_light"], s, "p_light")
            s = VectorAssembler(inputCols=["p_boosted", "p_light"], outputCol="_meta").transform(s)
            s = probability(self.parts["meta"], s, out, features="_meta").drop("_meta")
            return s if keep_parts else s.drop("p_boosted", "p_light")
        raise ValueError(f"unknown model kind {self.kind}")

    def moved_scorer(self) -> Callable[[np.ndarray, dict[int, np.ndarray]], np.ndarray]:
        """For use in tasks: the probabilities (rows x points) of rows in which some features take other values
        at each point. See ``BoostedTrees.moved_log_odds``."""
        trees = {k: m.for_tasks() for k, m in self.parts.items() if isinstance(m, BoostedTrees)}
        linear = {k: (m.coefficients.toArray(), m.intercept) for k, m in self.parts.items() if k not in trees}
        kind = self.kind

        def odds(name: str, x: np.ndarray, moved: dict[int, np.ndarray]) -> np.ndarray:
            if name in trees:
                return trees[name].moved_log_odds(x, moved)
            weights, start = linear[name]
            still = np.delete(np.arange(x.shape[1]), list(moved))
            return (x[:, still] @ weights[still] + start)[:, None] + sum(weights[f] * values for f, values in moved.items())

        def score(x: np.ndarray, moved: dict[int, np.ndarray]) -> np.ndarray:
            p = {name: 1 / (1 + np.exp(-odds(name, x, moved))) for name in (*trees, *linear) if name != "meta"}
            if kind == "stacking":
                (a, b), start = linear["meta"]
                return 1 / (1 + np.exp(-(a * p["boosted"] + b * p["boosted_light"] + start)))
            return sum(p.values()) / len(p)

        return score

    def save(self, spark: SparkSession, path: str) -> None:
        for name, m in self.parts.items():
            if isinstance(m, BoostedTrees):
                m.save(spark, f"{path}/{name}")
            else:
                m.write().overwrite().save(f"{path}/{name}")
        manifest = {"kind": self.kind, "parts": {k: type(v).__name__ for k, v in self.parts.items()}, "feature_names": self.feature_names}
        spark.createDataFrame([(json.dumps(manifest),)], "manifest string").coalesce(1).write.mode("overwrite").text(f"{path}/manifest")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ChurnModel":
        manifest = json.loads(spark.read.text(f"{path}/manifest").first()[0])
        loaders = {"BoostedTrees": lambda p: BoostedTrees.load(spark, p), "LogisticRegressionModel": LogisticRegressionModel.load}
        parts = {k: loaders[t](f"{path}/{k}") for k, t in manifest["parts"].items()}
        return ChurnModel(manifest["kind"], parts, manifest["feature_names"])


def fit_kind(kind: str, train: DataFrame, label: str = "is_churned", base: dict | None = None) -> ChurnModel:
    """Fits one model kind; ``base`` may pass already fitted component models to reuse."""
    base = dict(base or {})
    if kind == "logistic":
        return ChurnModel(kind, {"logistic": base.get("logistic") or fit_logistic(train, label)})
    if kind == "boosted":
        return ChurnModel(kind, {"boosted": base.get("boosted") or fit_boosted(train, label)})
    if kind == "boosted_light":
        return ChurnModel(kind, {"boosted_light": base.get("boosted_light") or fit_boosted_light(train, label)})
    if kind == "voting":
        parts = {k: base.get(k) or fit_kind(k, train, label).parts[k] for k in ("logistic", "boosted", "boosted_light")}
        return ChurnModel(kind, parts)
    if kind == "stacking":
        return fit_stacking(train, label, base)
    raise ValueError(kind)


def fit_stacking(train: DataFrame, label: str = "is_churned", base: dict | None = None, folds: int = 5, seed: int = 42, key: str = "player_id") -> ChurnModel:
    """Logistic meta-model on 5-fold out-of-fold probabilities of the two boosted presets;
    the bases are fitted on all training rows beside them (or reused from ``base``)."""
    from playerlytics.operators.preprocess import _seeded_hash
    from playerlytics.operators.ordered import running_totals

    keyed = train.select(key, label, F.struct(_seeded_hash(seed + 1, key).alias("h"), F.col(key).alias("k")).alias("_o"), F.lit(1).alias("_one"))
    ranked = running_totals(keyed, [label], "_o", ["_one"], hashed="_o.h").select(key, (F.col("cum__one") % folds).alias("fold"))
    with_fold = train.join(ranked, key).cache()
    base = dict(base or {})
    missing = [name for name in PRESETS if name not in base]
    settings = [p | {"fold": k} for k in range(folds) for p in PRESETS.values()] + [PRESETS[name] for name in missing]
    fitted = fit_boosted_models(with_fold, settings, label, "fold", key)
    base |= dict(zip(missing, fitted[2 * folds :]))
    oof = None
    for k in range(folds):
        held = with_fold.filter(F.col("fold") == k)
        part = probability(fitted[2 * k + 1], probability(fitted[2 * k], held, "p_boosted"), "p_light").select(key, label, "p_boosted", "p_light")
        oof = part if oof is None else oof.unionByName(part)
    oof = oof.checkpoint()
    meta_in = VectorAssembler(inputCols=["p_boosted", "p_light"], outputCol="_meta").transform(oof)
    meta = LogisticRegression(featuresCol="_meta", labelCol="label", maxIter=1000, regParam=1.0 / max(meta_in.count(), 1)).fit(
        meta_in.withColumn("label", F.col(label).cast("double"))
    )
    with_fold.unpersist()
    return ChurnModel("stacking", {"boosted": base["boosted"], "boosted_light": base["boosted_light"], "meta": meta})


def feature_importance(model: ChurnModel, top_k: int = 20) -> list[tuple[str, float]]:
    """Tree importances (normalised to sum 1), else absolute coefficients; best first."""
    names = model.feature_names
    if model.kind in ("boosted", "boosted_light"):
        imp = model.parts[model.kind].importances(len(names))
    elif model.kind == "logistic":
        imp = [abs(c) for c in model.parts["logistic"].coefficients.toArray()]
    else:
        return []
    ranked = sorted(enumerate(imp), key=lambda t: (-t[1], t[0]))[:top_k]
    return [(names[i], float(v)) for i, v in ranked]
