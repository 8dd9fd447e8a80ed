"""Operational jobs: ingesting players, the feature store, segmentation, batch scoring,
champion / challenger, tuning, the activity model and drift-gated retraining."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playerlytics.functions import features as feat
from playerlytics.functions.rules import INFERENCE_INPUTS
from playerlytics.functions.risk import playbook_actions, risk_band
from playerlytics.operators import drift as dr
from playerlytics.operators import economics as ec
from playerlytics.operators import evaluation as ev
from playerlytics.operators import models as md
from playerlytics.operators import players as pl
from playerlytics.operators import preprocess as pp
from playerlytics.operators import segments as sg
from playerlytics.operators.boosting import fit_stored_models, score_with_stored
from playerlytics.plans import models as pm
from playerlytics.plans import registry
from playerlytics.plans.inputs import current_players, latest_scores, raw_players
from playerlytics.session import dataset_root
from playerlytics.sources.sinks import append_table, read_current, replace_table
from playerlytics.sources.tables import read_table


def ingest_players(spark: SparkSession, sf_dir: str, out_dir: str | None = None, max_repeat_share: float = 0.05) -> DataFrame:
    """Reads the raw player file (declared schema), fails on an empty file or too many whole-row
    repeats, writes rejected latest rows with their failed rules to a quarantine table and
    replaces the players table with the current valid players."""
    root = out_dir or dataset_root(spark, sf_dir)
    raw = raw_players(spark, sf_dir)
    pl.require_few_repeats(raw, max_repeat_share)
    replace_table(pl.rejected_latest(raw), f"{root}/players_quarantine")
    return replace_table(pl.current_players(raw), f"{root}/players")


def feature_store_root(spark: SparkSession, sf_dir: str) -> str:
    return f"{dataset_root(spark, sf_dir)}/feature_store"


def build_feature_store(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Registers training statistics and vocabularies, with the feature lists and a 12-hex
    fingerprint of feature names and types, and returns the stored table as loaded back."""
    root = out_dir or feature_store_root(spark, sf_dir)
    featured = pl.player_features(current_players(spark, sf_dir))
    stats = replace_table(pp.store_statistics(featured), f"{root}/statistics")
    meta = {
        "numeric_features": feat.NUMERIC_FEATURES,
        "categorical_features": feat.CATEGORICAL,
        "fingerprint": pp.schema_fingerprint(featured, feat.MODEL_FEATURES),
        "created_at": dt.datetime.now(dt.timezone.utc).isoformat(),
    }
    replace_table(spark.createDataFrame([(json.dumps(meta),)], "metadata string"), f"{root}/metadata")
    return stats.select("kind", "feature", "value", "code", "n_rows", "mean", "std", "min", "max", "q1", "q3", "null_ratio")


def segment_players(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fits the segmentation, saves scaler, centroids and names as one row of one table, writes the per-segment
    summary and returns one row per player with its segment and distance to its centroid."""
    root = out_dir or f"{dataset_root(spark, sf_dir)}/segments"
    players = pl.player_features(current_players(spark, sf_dir))
    scaler, model, names = sg.fit_segments(players)
    centers = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())], "cluster int, center array<double>")
    clusters = names.join(centers, "cluster").agg(F.collect_list(F.struct("cluster", "segment", "center")).alias("clusters"))
    replace_table(scaler.agg(F.collect_list(F.struct("feature", "mean", "std")).alias("scaler")).crossJoin(clusters), f"{root}/model")
    assigned = sg.assign_segments(players, scaler, model, names).checkpoint()
    total = assigned.agg(F.count(F.lit(1)).alias("_all"))
    summary = assigned.groupBy("segment").agg(
        F.count(F.lit(1)).alias("count"), F.round(F.avg("is_churned"), 4).alias("churn_rate"),
        F.round(F.avg("play_time_hours"), 4).alias("avg_hours"), F.round(F.avg("player_level"), 4).alias("avg_level"),
        F.round(F.avg("in_game_purchases"), 4).alias("avg_purchases"),
    ).crossJoin(total).withColumn("share", F.round(F.col("count") / F.col("_all"), 4)).drop("_all")
    replace_table(summary, f"{root}/summary")
    return assigned.select("player_id", "segment", "distance")


def assign_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The segment of every player who can be scored, from the saved segment model, with what to do for them."""
    path = f"{dataset_root(spark, sf_dir)}/segments/model"
    if read_current(spark, path) is None:
        segment_players(spark, sf_dir)
    players = pl.validate_inference(pl.latest_versions(raw_players(spark, sf_dir))).filter("valid")
    return sg.nearest_segments(pl.player_features(players), read_current(spark, path))


def campaign_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The contact list of the retention campaign: every player at or above the best threshold, with
    what contacting them should gain. Writes the list as a table."""
    scores = latest_scores(spark, sf_dir)
    best = ec.best_threshold(ec.threshold_sweep(scores)).select("threshold")
    listed = ec.player_ltv(scores).join(F.broadcast(best), F.col("churn_probability") >= F.col("threshold"))
    chosen = ec.expected_gain(listed).select("player_id", "churn_probability", "risk_level", "segment", "ltv", "expected_gain", playbook_actions("risk_level").alias("actions"))
    return replace_table(chosen, f"{dataset_root(spark, sf_dir)}/campaign_targets")


def score_players(spark: SparkSession, sf_dir: str, requests: DataFrame, predicted_at=None, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Scores scoring requests with the deployed model and its statistics. Returns
    (scored rows, quarantined rows with failed rules). Features never use batch statistics,
    so one player scores the same alone or in a batch. ``keep`` names more input columns to return."""
    checked = pl.validate_inference(requests)
    quarantine = checked.filter(~F.col("valid")).drop("valid")
    ok = checked.filter(F.col("valid")).drop("valid", "failed_rules")
    service = pm.service(spark, sf_dir)
    scored = service.score(ok)
    p = F.col("churn_probability")
    out = scored.select(
        "player_id",
        *keep,
        F.round(p, 4).alias("churn_probability"),
        (p >= 0.5).alias("is_churn_predicted"),
        risk_band(p).alias("risk_level"),
    ).withColumn("actions", playbook_actions("risk_level")).withColumn("model_version", F.lit(f"churn-{service.model.kind}"))
    out = out.withColumn("predicted_at", F.lit(predicted_at) if predicted_at is not None else F.current_timestamp())
    return out, quarantine


def batch_score_players(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scores every current valid player, quarantines failing rows, appends the batch to the
    predictions table with fresh ids and returns the batch; a summary row is logged beside it."""
    root = out_dir or dataset_root(spark, sf_dir)
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    players = current_players(spark, sf_dir)
    scored, quarantine = score_players(spark, sf_dir, players, predicted_at=now)
    batch = replace_table(scored, f"{root}/scoring_batches/{now.strftime('%Y%m%dT%H%M%S')}")
    append_table(quarantine, f"{root}/scoring_quarantine")
    known = read_table(spark, sf_dir, "predictions").select("prediction_id")
    if pm._exists(spark, f"{root}/predictions"):
        known = known.union(spark.read.parquet(f"{root}/predictions").select("prediction_id"))
    start = known.agg(F.coalesce(F.max("prediction_id"), F.lit(0)).alias("_base"))
    rows = batch.crossJoin(start).withColumn("prediction_id", F.col("_base") + 1 + F.monotonically_increasing_id())
    append_table(
        rows.select("prediction_id", "player_id", "churn_probability", "risk_level", F.lit(None).cast("string").alias("segment"), "model_version", "predicted_at"),
        f"{root}/predictions",
    )
    append_table(batch.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("risk_level").isin("high", "critical")).alias("high_or_critical")).withColumn("predicted_at", F.lit(now)), f"{root}/scoring_summary")
    return batch.select("player_id", "churn_probability", "is_churn_predicted", "risk_level", "actions", "model_version", "predicted_at")


def challenge(spark: SparkSession, sf_dir: str, challenger: md.ChurnModel, params: dict, test: DataFrame, run: str, margin: float, trigger: str):
    """Scores the deployed model and ``challenger`` on the same rows, each with its own statistics, and deploys and
    registers the challenger unless its AUC is more than ``margin`` lower. Logs a run with both AUCs."""
    champion, path = pm.deployed(spark, sf_dir), f"{run}/challenger"
    challenger.save(spark, path)
    scored = pm.run_service(spark, path, run).score(test).select(F.lit("challenger").alias("model"), "is_churned", "churn_probability")
    if champion is not None:
        scored = scored.unionByName(champion.score(test).select(F.lit("champion").alias("model"), "is_churned", "churn_probability"))
    scored = scored.cache()
    aucs = {r["model"]: r["auc"] for r in ev.roc_auc(scored, group=["model"]).collect()}
    old, new = aucs.get("champion"), aucs["challenger"]
    wins = old is None or new >= old - margin
    metrics = ev.classification_metrics(scored.filter(F.col("model") == "challenger")).first()
    scored.unpersist()
    if wins:
        pm.deploy(spark, sf_dir, path, run)
        registry.register_saved(spark, sf_dir, challenger.kind, new, metrics["f1"], metrics["accuracy"])
    registry.log_run(spark, sf_dir, challenger.kind, params, {"test_auc_roc": new, "champion_test_auc_roc": old}, path, trigger, wins)
    return old, new, wins


def train_challenger(spark: SparkSession, sf_dir: str, seed: int, margin: float):
    """Trains a boosted model on the players as they are now and lets it challenge the deployed one."""
    run, params = pm.new_run(spark, sf_dir), md.BOOSTED | {"seed": seed}
    data = pm.run_data(spark, sf_dir, run)
    challenger = md.ChurnModel("boosted", {"boosted": md.fit_boosted(data.filter(F.col("split") == "train"), **params)})
    return challenge(spark, sf_dir, challenger, params, data.filter(F.col("split") == "test"), run, margin, "challenger")


def champion_challenger(spark: SparkSession, sf_dir: str, challenger_seed: int = 7, margin: float = 0.01) -> DataFrame:
    """Trains a challenger and deploys it unless its AUC on the test split is more than ``margin``
    below that of the deployed model."""
    result = train_challenger(spark, sf_dir, challenger_seed, margin)
    return spark.createDataFrame([result], "champion_auc double, challenger_auc double, deploy boolean")


def deploy_model(spark: SparkSession, sf_dir: str, seed: int = 7, margin: float = 0.01) -> DataFrame:
    """Lets a newly trained model challenge the deployed one, as ``champion_challenger`` does, and shows each
    current player's churn probability and risk with the model in service before and after."""
    before = pm.deployed(spark, sf_dir)
    *_, wins = train_challenger(spark, sf_dir, seed, margin)
    players = current_players(spark, sf_dir)

    def scores(service: pm.Service | None, prefix: str) -> DataFrame:
        p = F.col("churn_probability")
        scored = players.withColumn("churn_probability", F.lit(None).cast("double")) if service is None else service.score(players)
        return scored.select("player_id", F.round(p, 4).alias(f"{prefix}_probability"), F.when(p.isNotNull(), risk_band(p)).alias(f"{prefix}_risk"))

    found = scores(before, "old").join(scores(pm.deployed(spark, sf_dir), "new"), "player_id")
    return found.select("player_id", "old_probability", "new_probability", "old_risk", "new_risk", F.lit(wins).alias("deployed"))


def draw_trials(n: int, seed: int = 42, light: bool = False) -> list[dict]:
    """Random settings from the search space (a seeded draw per trial)."""
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        p = {
            "maxIter": rng.randint(100, 500),
            "maxDepth": rng.randint(3, 10),
            "stepSize": 10 ** rng.uniform(-2, -0.5228787),
            "subsamplingRate": rng.uniform(0.6, 1.0),
            "featureShare": rng.uniform(0.6, 1.0),
        }
        if light:
            p |= {"maxLeaves": rng.randint(20, 150), "minInstancesPerNode": rng.randint(5, 100)}
        out.append(p)
    return out


def tune_boosted(spark: SparkSession, sf_dir: str, trials: int = 50, light: bool = False) -> DataFrame:
    """Random search: all trials are fitted on the training split side by side, and score the validation
    split, a few at a time. One row per trial with its settings and exact validation AUC."""
    data = pm.run_data(spark, sf_dir, pm.input_run(spark, sf_dir))
    settings = draw_trials(trials, light=light)
    models = fit_stored_models(data.filter(F.col("split") == "train"), settings)
    scored = score_with_stored(models, data.filter(F.col("split") == "validation"), "is_churned")
    aucs = ev.roc_auc(scored, group=["model"]).select((F.col("model") + 1).alias("trial"), F.col("auc").alias("val_auc"))
    params = spark.createDataFrame([(i, {k: str(v) for k, v in p.items()}) for i, p in enumerate(settings, 1)], "trial int, params map<string,string>")
    best = Window.orderBy(F.desc_nulls_last("val_auc"), "trial")  # one row per trial
    return params.join(aucs, "trial", "left").select("trial", "params", "val_auc", (F.row_number().over(best) == 1).alias("is_best")).orderBy("trial")


def activity_model_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    from playerlytics.functions.features import activity_risk_columns
    from playerlytics.operators.activity import SUMMARY_COLUMNS
    from playerlytics.plans.activity import activity_summary

    summary = activity_summary(spark, sf_dir).withColumns(activity_risk_columns())
    numeric = [c for c in SUMMARY_COLUMNS if c not in ("player_id", "user_type", "is_churned")] + [
        "spend_per_hour", "social_score", "activity_declining", "inactivity_risk", "rule_based_risk"]
    coded = pp.apply_vocabulary(summary, pp.fit_vocabulary(summary, ["user_type"]), ["user_type"])
    split = pp.stratified_split(summary).select("player_id", "split")
    return md.assemble(coded.join(split, "player_id"), numeric + ["user_type_code"])


def train_activity_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    data = activity_model_data(spark, sf_dir)
    train = data.filter(F.col("split") == "train").select("player_id", "is_churned", "features").cache()
    model = md.fit_boosted(train)
    train.unpersist()
    model.save(spark, f"{pm.models_root(spark, sf_dir)}/activity_boosted")
    return md.probability(model, data.filter(F.col("split") == "test"), "churn_probability").select("player_id", "churn_probability")


def drift_gated_retrain(spark: SparkSession, sf_dir: str, trials: int = 20, retrain_above: float = 0.3) -> DataFrame:
    """Tests the current players against the training baseline; when more than ``retrain_above``
    of the features drifted, tunes, retrains on train + validation, compares with the
    champion and deploys or keeps it. One summary row."""
    players = current_players(spark, sf_dir)
    periods = pp.baseline_split(players)
    p = players.join(periods, "player_id")
    tagged = dr.tag_periods(p.filter(F.col("period") == "baseline"), p.filter(F.col("period") == "current"), feat.RAW_NUMERIC)
    summary = dr.drift_summary(dr.ks_test(tagged)).first()
    ratio, retrain = float(summary["drift_ratio"]), bool(summary["drift_ratio"] > retrain_above)
    champion_auc = challenger_auc = None
    deployed = False
    if retrain:
        trials_df = tune_boosted(spark, sf_dir, trials)
        best = trials_df.filter("is_best").first()["params"]
        params = {k: json.loads(v) for k, v in best.items()}
        run = pm.new_run(spark, sf_dir)
        data = pm.run_data(spark, sf_dir, run)
        new = md.ChurnModel("boosted", {"boosted": md.fit_boosted(data.filter(F.col("split").isin("train", "validation")), **params)})
        test = data.filter(F.col("split") == "test")
        champion_auc, challenger_auc, deployed = challenge(spark, sf_dir, new, params, test, run, 0.01, "drift")
    return spark.createDataFrame(
        [(summary["drifted_features"], int(summary["tested"]), ratio, retrain, champion_auc, challenger_auc, deployed)],
        "drifted_features array<string>, tested bigint, drift_ratio double, retrain boolean, champion_auc double, challenger_auc double, deployed boolean",
    )


def fresh_times(times: Column, ttl_micros: int) -> Column:
    """Of the sorted ``times`` of one input, those at which it is scored: the first, and each that comes
    more than ``ttl_micros`` after the last such time."""
    start = F.array().cast("array<bigint>")
    return F.aggregate(times, start, lambda done, t: F.when(F.size(done) == 0, F.array(t)).when(t - F.try_element_at(done, F.lit(-1)) > ttl_micros, F.array_append(done, t)).otherwise(done))


def score_incremental(spark: SparkSession, sf_dir: str, ttl_seconds: int = 300) -> DataFrame:
    """Result reuse: each raw player row is a scoring request at its ``updated_at``. It reuses the
    score of an identical input (by the MD5 of its JSON) that was scored at most ``ttl_seconds``
    before. Each distinct input goes through the model once, and requests get its score by the
    hash of their input."""
    keyed = raw_players(spark, sf_dir).withColumn("input_hash", F.md5(F.to_json(F.struct(*[F.col(c) for c in sorted(INFERENCE_INPUTS)]))))
    at = F.unix_micros("updated_at")
    inputs = keyed.groupBy("input_hash").agg(
        F.first(F.struct(*INFERENCE_INPUTS)).alias("_in"), F.min("player_id").alias("player_id"), F.array_sort(F.collect_set(at)).alias("_times")
    ).select("input_hash", "player_id", "_in.*", fresh_times(F.col("_times"), ttl_seconds * 1_000_000).alias("_fresh"))
    scored, _ = score_players(spark, sf_dir, inputs, keep=("input_hash", "_fresh"))
    requests = keyed.select("player_id", F.col("updated_at").alias("requested_at"), "input_hash")
    hit = ~F.array_contains("_fresh", F.unix_micros("requested_at"))
    return requests.join(scored.select("input_hash", "_fresh", "churn_probability", "risk_level"), "input_hash", "left").select(
        "player_id", "requested_at", "input_hash", "churn_probability", "risk_level", F.coalesce(hit, F.lit(False)).alias("cache_hit")
    )
