"""Training, deploying and scoring, with small models so that a run takes seconds."""

import pytest
from pyspark.sql import functions as F

from playerlytics.operators import boosting
from playerlytics.operators import models as md
from playerlytics.plans import jobs, models, registry
from playerlytics.session import dataset_root
from playerlytics.sources.sinks import read_current


@pytest.fixture
def small_models(monkeypatch):
    for settings in (md.BOOSTED, md.BOOSTED_LIGHT):
        monkeypatch.setitem(settings, "maxIter", 20)


@pytest.fixture
def data_dir(spark, sf_mid, tmp_path):
    """A copy of the tables that the jobs read, so that a test may change it."""
    for name in ("players", "predictions", "model_registry"):
        spark.read.parquet(f"{sf_mid}/{name}.parquet").coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_a_deployed_model_is_the_one_that_scores(spark, data_dir, small_models):
    report = models.train_churn_models(spark, data_dir).collect()
    assert len(report) == 8 and len({r["model"] for r in report if r["is_best"]}) == 1
    best = next(r["model"] for r in report if r["is_best"])
    first = {r["player_id"]: r["churn_probability"] for r in jobs.batch_score_players(spark, data_dir).collect()}
    assert models.deployed(spark, data_dir).model.kind == best

    decision = jobs.champion_challenger(spark, data_dir, margin=1.0).first()
    assert decision["deploy"] and decision["champion_auc"] is not None
    second = {r["player_id"]: r["churn_probability"] for r in jobs.batch_score_players(spark, data_dir).collect()}
    assert first.keys() == second.keys() and first != second
    active = registry.registry_table(spark, data_dir).filter("is_active").collect()
    assert len(active) == 1 and active[0]["model_type"] == "boosted"
    assert active[0]["accuracy"] > 0.5 and active[0]["f1_score"] > 0

    runs = spark.read.parquet(f"{dataset_root(spark, data_dir)}/run_history").collect()
    assert len(runs) == 5
    last = next(r for r in runs if r["tags"]["trigger"] == "challenger")
    assert last["metrics"]["champion_test_auc_roc"] == pytest.approx(decision["champion_auc"]) and last["params"]["maxDepth"] == "6"

    ids = spark.read.parquet(f"{dataset_root(spark, data_dir)}/predictions").select("prediction_id")
    assert ids.count() == len(first) + len(second) == ids.distinct().count()
    assert ids.join(spark.read.parquet(f"{data_dir}/predictions.parquet"), "prediction_id").count() == 0

    jobs.champion_challenger(spark, data_dir, challenger_seed=9, margin=-1.0)
    assert models.deployed(spark, data_dir).score(models.model_data(spark, data_dir)).count() == len(first)


def test_new_data_give_a_new_training_run(spark, data_dir, small_models):
    before = models.input_run(spark, data_dir)
    models.trained(spark, data_dir, "logistic")
    players = spark.read.parquet(f"{data_dir}/players.parquet").limit(500).collect()
    schema = spark.read.parquet(f"{data_dir}/players.parquet").schema
    spark.createDataFrame(players, schema).write.mode("append").parquet(f"{data_dir}/players.parquet")
    assert models.input_run(spark, data_dir) != before


def test_merge_keeps_an_entry_inactive(spark, data_dir):
    table = registry.registry_table(spark, data_dir)
    entry = registry.default_entry(spark, data_dir)
    merged = registry.merge_model(table, entry, activate=False)
    assert merged.count() == table.count() + 1
    assert merged.filter("is_active").count() == table.filter("is_active").count()
    with pytest.raises(ValueError):
        registry.merge_model(table, entry.union(entry))


def test_scoring_uses_the_statistics_of_the_deployed_models_data(spark, data_dir, small_models):
    first = jobs.deploy_model(spark, data_dir).collect()
    assert all(x.deployed and x.old_probability is None and x.old_risk is None for x in first)
    mean = lambda: models.deployed(spark, data_dir).statistics.filter("feature = 'avg_session_duration_minutes'").first()["mean"]
    codes = lambda: models.deployed(spark, data_dir).statistics.filter("kind = 'category'").count()
    old_mean, old_codes = mean(), codes()

    # Everybody plays three times as long and in one genre: scores change only once a new model is in service.
    players = spark.read.parquet(f"{data_dir}/players.parquet").withColumn("game_genre", F.lit("RPG"))
    players = players.withColumn("avg_session_duration_minutes", F.col("avg_session_duration_minutes") * 3)
    players = spark.createDataFrame(players.collect(), players.schema)
    players.write.mode("overwrite").parquet(f"{data_dir}/players.parquet")
    assert (mean(), codes()) == (old_mean, old_codes)

    kept = jobs.deploy_model(spark, data_dir, margin=-1.0).collect()
    assert not any(x.deployed for x in kept) and mean() == old_mean
    assert all((x.old_probability, x.old_risk) == (x.new_probability, x.new_risk) for x in kept)

    second = {x.player_id: x for x in jobs.deploy_model(spark, data_dir, margin=1.0).collect()}
    assert mean() > 2 * old_mean and codes() < old_codes
    assert {x.player_id: x.new_probability for x in kept} == {k: x.old_probability for k, x in second.items()}
    batch = jobs.batch_score_players(spark, data_dir).collect()
    assert {x.player_id: (x.churn_probability, x.risk_level) for x in batch} == {k: (x.new_probability, x.new_risk) for k, x in second.items()}
    active = registry.registry_table(spark, data_dir).filter("is_active").collect()
    assert [x["model_type"] for x in active] == ["boosted"]
    runs = spark.read.parquet(f"{dataset_root(spark, data_dir)}/run_history").collect()
    assert sorted(x["tags"]["deployed"] for x in runs) == ["false", "true", "true"]


def test_scores_are_reused_for_five_minutes(spark):
    times = F.array(*[F.lit(t).cast("bigint") for t in (0, 200, 300, 301, 601, 602, 1000)])
    assert spark.range(1).select(jobs.fresh_times(times, 300)).first()[0] == [0, 301, 602, 1000]


def test_every_request_gets_the_score_of_its_own_input(spark, data_dir, small_models):
    rows = jobs.score_incremental(spark, data_dir)
    assert rows.count() == spark.read.parquet(f"{data_dir}/players.parquet").count()
    assert rows.groupBy("input_hash").agg(F.count_distinct("churn_probability").alias("n")).filter("n > 1").count() == 0
    versions = rows.filter("churn_probability is not null").groupBy("player_id").agg(F.count_distinct("input_hash").alias("n")).filter("n > 1")
    assert versions.count() > 0


def test_segment_parts_are_saved_together(spark, data_dir):
    players = jobs.segment_players(spark, data_dir)
    saved = read_current(spark, f"{dataset_root(spark, data_dir)}/segments/model").first()
    assert len(saved["scaler"]) == 7 and {len(c["center"]) for c in saved["clusters"]} == {7}
    assert {c["segment"] for c in saved["clusters"]} == {r["segment"] for r in players.select("segment").distinct().collect()}


@pytest.mark.parametrize("kind, together", [("voting", [2]), ("stacking", [12])])
def test_trees_of_a_combined_model_are_fitted_side_by_side(spark, data_dir, small_models, monkeypatch, kind, together):
    fitted, fit = [], boosting.fit_stored_models
    monkeypatch.setattr(boosting, "fit_stored_models", lambda train, settings, *rest: fitted.append(len(settings)) or fit(train, settings, *rest))
    model = models.trained(spark, data_dir, kind)
    for name in ("boosted", "boosted_light"):  # saved as models of their own too
        assert models.trained(spark, data_dir, name).parts[name].nodes.equals(model.parts[name].nodes)
    assert fitted == together
