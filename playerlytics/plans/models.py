"""Model jobs: training, comparison, the deployed model and the jobs that use it.

A training run keeps its data, with the split and the data's statistics, and its models in one folder.
Queries about one model share the run of the current player file, which is named by the file's
version; a training job starts a run of its own. Deploying a model writes a new version of a small
table that names the model and the statistics of its run, and scoring jobs load what is named there. So both
change in one step, and new data change no score before a new model is deployed.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlytics.operators import evaluation as ev
from playerlytics.operators import models as md
from playerlytics.operators import players as pl
from playerlytics.operators import preprocess as pp
from playerlytics.operators.boosting import fit_boosted_models
from playerlytics.plans.inputs import current_players, raw_players
from playerlytics.session import dataset_root
from playerlytics.sources.sinks import _fs, read_current, replace_table
from playerlytics.sources.tables import table_path


def models_root(spark: SparkSession, sf_dir: str) -> str:
    return f"{dataset_root(spark, sf_dir)}/models"


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def model_data(spark: SparkSession, sf_dir: str, players: DataFrame | None = None) -> DataFrame:
    """Current valid players (or ``players``) with the 18 model features assembled, the split and the label."""
    players = players or current_players(spark, sf_dir)
    featured = pl.player_features(players)
    coded = pp.apply_vocabulary(featured, pp.fit_vocabulary(players))
    split = pp.stratified_split(players).select("player_id", "split")
    return md.assemble(coded.join(split, "player_id"))


def input_run(spark: SparkSession, sf_dir: str) -> str:
    """Folder of the training run for the player file as it is now: new data give a new folder."""
    fs, path = _fs(spark, table_path(sf_dir, "players"))
    files = fs.listStatus(path)
    version = sorted(f"{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}" for f in files)
    return f"{models_root(spark, sf_dir)}/input-{hashlib.md5(chr(10).join(version).encode()).hexdigest()[:12]}"


def new_run(spark: SparkSession, sf_dir: str) -> str:
    return f"{models_root(spark, sf_dir)}/run-{uuid.uuid4().hex}"


def run_data(spark: SparkSession, sf_dir: str, run: str) -> DataFrame:
    """The data of a training run: assembled and split once, then read by all its fits and scores."""
    stored = read_current(spark, f"{run}/data")
    if stored is None:
        players = replace_table(current_players(spark, sf_dir), f"{run}/players")  # read for each statistic
        replace_table(pp.store_statistics(pl.player_features(players)), f"{run}/statistics")
        stored = replace_table(model_data(spark, sf_dir, players), f"{run}/data")
    return stored


def _is_saved(spark: SparkSession, path: str) -> bool:
    return _exists(spark, f"{path}/manifest/_SUCCESS")


def training_rows(spark: SparkSession, sf_dir: str, run: str) -> DataFrame:
    return run_data(spark, sf_dir, run).filter(F.col("split") == "train").select("player_id", "is_churned", "features")


def trained(spark: SparkSession, sf_dir: str, kind: str, run: str | None = None) -> md.ChurnModel:
    """The model of ``kind`` of a training run, fitted on its training split if the run has none yet."""
    run = run or input_run(spark, sf_dir)
    path = f"{run}/{kind}"
    if _is_saved(spark, path):
        return md.ChurnModel.load(spark, path)
    if kind == "voting":
        model = md.ChurnModel(kind, base_models(spark, sf_dir, run))
    else:
        # The trees that a stacked model is made of are fitted beside those of its folds.
        members = list(md.PRESETS) if kind == "stacking" else []
        base = {k: trained(spark, sf_dir, k, run).parts[k] for k in members if _is_saved(spark, f"{run}/{k}")}
        train = training_rows(spark, sf_dir, run).cache()
        model = md.fit_kind(kind, train, base=base)
        train.unpersist()
        for k in set(members) - set(base):
            md.ChurnModel(k, {k: model.parts[k]}).save(spark, f"{run}/{k}")
    model.save(spark, path)
    return model


def base_models(spark: SparkSession, sf_dir: str, run: str) -> dict:
    """The three models that others are made of. Those with trees are fitted side by side if the run has neither."""
    missing = [k for k in md.PRESETS if not _is_saved(spark, f"{run}/{k}")]
    if len(missing) > 1:
        for k, model in zip(missing, fit_boosted_models(training_rows(spark, sf_dir, run), [md.PRESETS[k] for k in missing])):
            md.ChurnModel(k, {k: model}).save(spark, f"{run}/{k}")
    return {k: trained(spark, sf_dir, k, run).parts[k] for k in ("logistic", *md.PRESETS)}


def test_scores(spark: SparkSession, sf_dir: str, kind: str, split: str = "test") -> DataFrame:
    run = input_run(spark, sf_dir)
    data = run_data(spark, sf_dir, run).filter(F.col("split") == split)
    return trained(spark, sf_dir, kind, run).score(data, keep_parts=True)


def train_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    return test_scores(spark, sf_dir, "logistic").select("player_id", "churn_probability")


def train_boosted(spark: SparkSession, sf_dir: str) -> DataFrame:
    return test_scores(spark, sf_dir, "boosted").select("player_id", "churn_probability")


def train_boosted_light(spark: SparkSession, sf_dir: str) -> DataFrame:
    return test_scores(spark, sf_dir, "boosted_light").select("player_id", "churn_probability")


def train_voting(spark: SparkSession, sf_dir: str) -> DataFrame:
    return test_scores(spark, sf_dir, "voting").select(
        "player_id", "p_logistic", "p_boosted", F.col("p_boosted_light").alias("p_light"), "churn_probability"
    )


def train_stacking(spark: SparkSession, sf_dir: str) -> DataFrame:
    return test_scores(spark, sf_dir, "stacking").select("player_id", "churn_probability")


COMPARED = ["logistic", "boosted", "boosted_light", "voting"]


def compare_models(spark: SparkSession, sf_dir: str, run: str, kinds: list[str] = COMPARED) -> DataFrame:
    """Validation and test metrics of each model from one grouped evaluation over the union
    of all scored rows."""
    data = run_data(spark, sf_dir, run).filter(F.col("split").isin("validation", "test"))
    # Score the three base models once; voting is their mean. The scored rows are checkpointed
    # so the grouped evaluation below does not re-run the models for every aggregate.
    voting = md.ChurnModel("voting", base_models(spark, sf_dir, run))
    base = voting.score(data, keep_parts=True).select(
        "split", "is_churned", "p_logistic", "p_boosted", "p_boosted_light", F.col("churn_probability").alias("p_voting")
    ).checkpoint()
    scored = base.select(
        "split", "is_churned",
        F.explode(F.array(*[F.struct(F.lit(k).alias("model"), F.col(f"p_{k}").alias("churn_probability")) for k in kinds])).alias("s"),
    ).select("s.model", "split", "is_churned", "s.churn_probability")
    auc = ev.roc_auc(scored, group=["model", "split"]).select("model", "split", F.col("auc").alias("auc_roc"))
    y, p = F.col("is_churned") == 1, F.col("churn_probability") >= 0.5
    counts = scored.groupBy("model", "split").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"), F.count_if(y & ~p).alias("fn"), F.count_if(~y & ~p).alias("tn")
    )
    prec = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(0.0)
    rec = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).otherwise(0.0)
    m = counts.withColumns({"accuracy": (F.col("tp") + F.col("tn")) / F.col("n"), "precision": prec, "recall": rec})
    m = m.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0, 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0))
    out = m.join(auc, ["model", "split"])
    order = F.array_position(F.array(*[F.lit(k) for k in kinds]), F.col("model"))
    best = out.filter(F.col("split") == "validation").orderBy(F.desc("auc_roc"), order).limit(1).select(F.col("model").alias("_best"))
    return out.crossJoin(best).select(
        "model", "split", "auc_roc", "accuracy", "precision", "recall", "f1", (F.col("model") == F.col("_best")).alias("is_best")
    ).orderBy(order, "split")


@dataclass
class Service:
    """What scoring needs: a model, and the feature statistics and vocabularies of the data that it learnt from."""

    model: md.ChurnModel
    statistics: DataFrame

    def features(self, players: DataFrame) -> DataFrame:
        """Appends the vector ``features`` to players with their raw attributes."""
        return md.assemble(pp.serving_features(players.drop("features"), self.statistics))

    def score(self, players: DataFrame) -> DataFrame:
        """Appends ``churn_probability`` to players with their raw attributes."""
        return self.model.score(self.features(players))


def run_service(spark: SparkSession, path: str, run: str) -> Service:
    """The model saved at ``path``, with the statistics of its training run."""
    return Service(md.ChurnModel.load(spark, path), read_current(spark, f"{run}/statistics"))


def deployed(spark: SparkSession, sf_dir: str) -> Service | None:
    """What scoring jobs use, or None if nothing was deployed."""
    named = read_current(spark, f"{models_root(spark, sf_dir)}/deployed")
    return None if named is None else run_service(spark, *named.select("path", "run").first())


def deploy(spark: SparkSession, sf_dir: str, path: str, run: str) -> None:
    """Makes scoring jobs use the model saved at ``path`` and the statistics of its ``run`` from now on."""
    replace_table(spark.createDataFrame([(path, run)], "path string, run string"), f"{models_root(spark, sf_dir)}/deployed")


def service(spark: SparkSession, sf_dir: str) -> Service:
    """What is deployed. If nothing is, models are trained and the best is deployed first."""
    found = deployed(spark, sf_dir)
    if found is None:
        run = input_run(spark, sf_dir)
        best = compare_models(spark, sf_dir, run).filter("is_best").first()["model"]
        trained(spark, sf_dir, best, run)
        deploy(spark, sf_dir, f"{run}/{best}", run)
        found = deployed(spark, sf_dir)
    return found


def train_churn_models(spark: SparkSession, sf_dir: str, max_repeat_share: float = 0.05) -> DataFrame:
    """Trains and compares all models anew, deploys the best, appends one run per model to the
    run history and registers the best with its test metrics. Fails, like the ingest, on a player
    file that is empty or has too many repeated rows."""
    from playerlytics.plans import registry

    pl.require_few_repeats(raw_players(spark, sf_dir), max_repeat_share)
    run = new_run(spark, sf_dir)
    report = replace_table(compare_models(spark, sf_dir, run), f"{dataset_root(spark, sf_dir)}/model_comparison")
    best = report.filter("is_best").filter(F.col("split") == "test").first()
    trained(spark, sf_dir, best["model"], run)
    deploy(spark, sf_dir, f"{run}/{best['model']}", run)
    registry.log_comparison(spark, sf_dir, report, run)
    registry.register_saved(spark, sf_dir, best["model"], best["auc_roc"], best["f1"], best["accuracy"])
    order = F.array_position(F.array(*[F.lit(k) for k in COMPARED]), F.col("model"))
    return report.orderBy(order, "split")


def feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = md.feature_importance(service(spark, sf_dir).model, 20)
    df = spark.createDataFrame(rows, "feature string, importance double")
    from pyspark.sql import Window

    return df.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("importance"), F.array_position(F.array(*[F.lit(c) for c in md.FEATURE_NAMES]), F.col("feature"))))).select("feature", "importance", F.col("rank").cast("int"))
