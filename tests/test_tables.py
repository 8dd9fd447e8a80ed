"""Constraints of the stored tables, and the jobs that list players for the retention team."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playerlytics.operators import experiments as ex
from playerlytics.operators import reports as rp
from playerlytics.plans import evaluation, jobs, reports, tables
from playerlytics.session import dataset_root
from playerlytics.sources import schemas
from playerlytics.sources.sinks import read_current
from playerlytics.sources.tables import read_table

GOOD = dict(age=20, gender="Male", location="Asia", game_genre="RPG", game_difficulty="Easy", play_time_hours=1.0, sessions_per_week=1,
            avg_session_duration_minutes=1.0, player_level=1, achievements_unlocked=1, in_game_purchases=0, engagement_level="Low")


def players(spark, *changes):
    """Made-up players 1, 2, ... that differ from a valid one as given."""
    rows = []
    for k, change in enumerate(changes, 1):
        row = dict(player_id=k, created_at=dt.datetime(2026, 1, 1), updated_at=dt.datetime(2026, 1, 1)) | GOOD | change
        rows.append(tuple(row[f.name] for f in schemas.PLAYERS.fields))
    return spark.createDataFrame(rows, schemas.PLAYERS)


def test_no_bad_row_gets_in(spark, tmp_path):
    later = dt.datetime(2026, 2, 1)
    rows = players(spark, {}, {"age": None}, {"age": 9, "gender": "x" * 11}, {"play_time_hours": float("nan"), "game_difficulty": "easy"},
                   {"player_id": 1, "updated_at": later}, {"player_id": 1, "updated_at": later, "age": 101}, {"location": "é" * 50})
    refused = tables.load_table(rows, "players", str(tmp_path)).select("row_key", "failed").collect()
    expected = [(1, ["age"]), (1, ["player_id"]), (2, ["age"]), (3, ["age", "gender"]), (4, ["game_difficulty", "play_time_hours"])]
    assert sorted(map(tuple, refused)) == expected
    stored = read_current(spark, f"{tmp_path}/players")
    assert sorted((x.player_id, x.updated_at) for x in stored.collect()) == [(1, later), (7, dt.datetime(2026, 1, 1))]

    now = dt.datetime(2026, 3, 1)
    scores = [(1, 1, 0.5, "low", None, None, now), (2, 3, 0.5, "low", None, None, now), (3, 3, None, "l" * 11, "s" * 21, "m", now), (4, 7, 0.1, None, None, None, now)]
    refused = tables.load_table(spark.createDataFrame(scores, schemas.TABLES["predictions"]), "predictions", str(tmp_path), players=stored)
    assert {x.row_key: x.failed for x in refused.collect()} == {2: ["player_id"], 3: ["churn_probability", "player_id", "risk_level", "segment"], 4: ["risk_level"]}

    with pytest.raises(ValueError):
        tables.load_table(players(spark, {"age": 30}, {"age": None}), "players", str(tmp_path), strict=True)
    assert read_current(spark, f"{tmp_path}/players").count() == 2
    tables.load_table(players(spark, {"age": 30}), "players", str(tmp_path), strict=True)
    assert read_current(spark, f"{tmp_path}/players").count() == 1


def test_stored_and_refused_rows_add_up(spark, odd_dir):
    refused = tables.create_tables(spark, odd_dir)
    assert refused.count() > 0
    for name in tables.KEYS:
        stored = read_current(spark, f"{dataset_root(spark, odd_dir)}/constrained/{name}")
        assert stored.count() + refused.filter(F.col("table_name") == name).count() == read_table(spark, odd_dir, name).count()


def test_saved_segments_apply_to_every_player(spark, sf_small):
    own = {x.player_id: x.segment for x in jobs.segment_players(spark, sf_small).collect()}
    found = {x.player_id: x for x in jobs.assign_segments(spark, sf_small).collect()}
    assert own.items() <= {k: x.segment for k, x in found.items()}.items() and len(found) >= len(own)
    assert {len(x.strategies) for x in found.values()} == {3} and all(x.description for x in found.values())


def test_campaign_lists_everybody_above_the_threshold(spark, sf_small):
    found = jobs.campaign_targets(spark, sf_small).collect()
    t = evaluation.best_threshold(spark, sf_small).first()["threshold"]
    at = evaluation.threshold_sweep(spark, sf_small).filter(F.col("threshold") == t).first()
    assert len(found) == at["tp"] + at["fp"] == len({x.player_id for x in found})
    ltv = {x.player_id: x.ltv for x in evaluation.player_ltv(spark, sf_small).collect()}
    success = {"hardcore": 0.35, "casual": 0.2, "at_risk": 0.3, "new_user": 0.15}
    for x in found:
        assert x.churn_probability >= t and x.ltv == pytest.approx(ltv[x.player_id]) and x.actions
        assert x.expected_gain == pytest.approx(x.churn_probability * success.get(x.segment, 0.25) * x.ltv - 5)


def test_retention_of_each_arm_and_of_all(spark):
    users = [(1, "gate_30", 1, True, False), (2, "gate_30", 1, True, True), (3, "gate_30", 1, False, False), (4, "gate_40", 1, True, False)]
    clean = spark.createDataFrame(users, "userid long, version string, sum_gamerounds long, retention_1 boolean, retention_7 boolean")
    found = {x.version: tuple(x)[1:] for x in ex.ab_retention(clean).collect()}
    assert found == {"gate_30": (3, 2 / 3, 1 / 3), "gate_40": (1, 1.0, 0.0), "all": (4, 0.75, 0.25)}
    assert [tuple(x) for x in ex.ab_retention(clean.limit(0)).collect()] == [("all", 0, None, None)]


def test_cohorts_by_month_of_account(spark, sf_small):
    rows = [("2026-01-31 23:59:59.999999", 1), ("2026-02-01 00:00:00", 0), ("2026-02-28 12:00:00", 1), ("2026-02-03 00:00:00", 1), ("1969-12-31 23:00:00", 0)]
    latest = spark.createDataFrame(rows, "at string, is_churned int").withColumn("created_at", F.expr("cast(at || '+00:00' as timestamp)"))
    found = [tuple(x) for x in rp.churn_cohorts(latest).collect()]
    day = dt.date
    assert found == [(day(1969, 12, 1), 1, 0, 0.0), (day(2026, 1, 1), 1, 1, 100.0), (day(2026, 2, 1), 3, 2, 66.67)]
    whole = reports.churn_cohorts(spark, sf_small).agg(F.sum("users"), F.sum("churned")).first()
    assert tuple(whole) == tuple(reports.churn_overall(spark, sf_small).first())[:2]
