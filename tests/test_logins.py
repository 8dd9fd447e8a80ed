"""Questions about logins, against plain loops over small made-up logs."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from playerlytics.operators import activity as ac
from playerlytics.operators import evaluation as ev
from playerlytics.operators import logins as lg
from playerlytics.plans import activity
from playerlytics.sources import schemas
from playerlytics.streaming import comeback_stream

START = ac.WINDOW_START
WEEK = dt.timedelta(days=7)
LOG = schemas.TABLES["activity_log"]


def make_log(seed, players=25, rows=500, days=60):
    """Rows of an activity log as dicts: few days per player, odd minutes, times on the hour so that moments coincide."""
    rng = random.Random(seed)
    found = []
    for k in range(rows):
        ts = START + dt.timedelta(hours=int(24 * days * rng.random() ** 1.5))
        kind, minutes = rng.choice([("session", 5.0), ("session", 5.0), ("session", 0.0), ("session", None), ("session", float("nan")), ("purchase", None)])
        found.append(dict(event_id=k, player_id=int(players * rng.random() ** 2), ts=ts, logged_at=ts, kind=kind, minutes=minutes, amount=2.5 if kind == "purchase" else None, app_version="1"))
    return found + rng.sample(found, 20)


def frame(spark, log):
    return spark.createDataFrame([tuple(x.get(f.name) for f in LOG.fields) for x in log], LOG)


def login_times(log):
    times = defaultdict(set)
    for x in log:
        if x["kind"] == "session" and x["minutes"] and x["minutes"] > 0:
            times[x["player_id"]].add(x["ts"])
    return times


def make_predictions(seed, players=25):
    """Made-up scores every three days, two at once for some players."""
    rng = random.Random(seed)
    rows = []
    for batch in range(20):
        at = START + dt.timedelta(days=3 * batch, hours=2)
        for player in rng.choices(range(players), k=15):
            p = rng.choice([0.1, 0.5, 0.6, 0.9])
            rows.append((len(rows), player, p, "critical" if p > 0.55 else "low", None, "m", at))
    return rows


def utc(row):
    return tuple(x.astimezone(dt.timezone.utc) if isinstance(x, dt.datetime) else x for x in row)


def expected_rewards(log, predictions):
    latest, found = max(x["ts"] for x in log), set()
    for player, times in login_times(log).items():
        for t in times:
            due = t + WEEK
            known = [(p[6], p[0], p[2], p[3]) for p in predictions if p[1] == player and p[6] <= due]
            if due <= latest and not any(t < x <= due for x in times) and known and max(known)[3] == "critical":
                found.add((player, t, due, max(known)[2], min((x for x in times if x > due), default=None)))
    return found


def test_comeback_rewards_follow_late_logins_and_restarts(spark, tmp_path):
    log, predictions = make_log(1), make_predictions(2)
    scores = spark.createDataFrame(predictions, schemas.TABLES["predictions"])
    random.Random(3).shuffle(log)
    for k in range(4):
        part = frame(spark, log[k::4])
        for _ in range(1 + (k == 1)):  # a batch may run again after a failure
            comeback_stream.add_batch(part, str(tmp_path), k)
        so_far = [x for own in range(k + 1) for x in log[own::4]]
        found = comeback_stream.rewards(scores, str(tmp_path)).collect()
        assert {utc(x) for x in found} == expected_rewards(so_far, predictions) and len(found) == len({utc(x) for x in found}) > 3


def test_backtest_counts_what_players_did_next(spark):
    log, predictions = make_log(4, rows=900), make_predictions(5)
    times, latest, expected = login_times(log), max(x["ts"] for x in log), {}
    for at in {p[6] for p in predictions}:
        rows = []
        for _, player, p, *_, b in predictions:
            if b == at and at + WEEK <= latest and any(at - WEEK <= t < at for t in times[player]):
                rows.append((p, not any(at <= t < at + WEEK for t in times[player])))
        if rows:
            gone, stay, said = [p for p, y in rows if y], [p for p, y in rows if not y], [y for p, y in rows if p >= 0.5]
            pairs = [(a > b) + 0.5 * (a == b) for a in gone for b in stay]
            expected[at] = (len(rows), len(gone), len(gone) / len(rows), sum(p for p, _ in rows) / len(rows), sum(said) / len(said) if said else 0.0,
                            sum(said) / len(gone) if gone else 0.0, sum(pairs) / len(pairs) if pairs else None)
    found = {utc(x)[0]: tuple(x)[1:] for x in lg.score_backtest(spark.createDataFrame(predictions, schemas.TABLES["predictions"]), frame(spark, log)).collect()}
    assert found.keys() == expected.keys() and len(found) > 10
    for at, row in found.items():
        assert row == pytest.approx(expected[at])


def test_active_players_and_cohorts(spark):
    log = [x for x in make_log(6) if x["minutes"] == x["minutes"]]
    days = ac.player_days(frame(spark, log))
    own = defaultdict(set)
    for player, times in login_times(log).items():
        own[player] = {(t - START).days for t in times}
    found = lg.active_players(days).collect()
    assert [x.day for x in found] == list(range(90))
    bought = {x["event_id"]: x for x in log if x["kind"] == "purchase"}.values()
    for x in found:
        counts = [sum(any(x.day - n < d <= x.day for d in mine) for mine in own.values()) for n in (1, 7, 30)]
        assert [x.dau, x.wau, x.mau] == counts and x.stickiness == (counts[0] / counts[2] if counts[2] else None)
        today = [b for b in bought if (b["ts"] - START).days == x.day]
        assert (x.payers, x.revenue) == (len({b["player_id"] for b in today}), 2.5 * len(today))

    expected = {}
    for cohort in range(13):
        mine = [{d // 7 for d in ds} for ds in own.values() if ds and min(ds) // 7 == cohort]
        for later in range(13 - cohort) if mine else []:
            expected[cohort, later] = (len(mine), sum(cohort + later in weeks for weeks in mine))
    cohorts = lg.login_retention(days).collect()
    assert {(x.cohort_week, x.weeks_later): (x.cohort_size, x.active) for x in cohorts} == expected and len(cohorts) == len(expected)
    assert all(x.retention == x.active / x.cohort_size for x in cohorts)


def test_forecast_does_not_look_ahead(spark, sf_mid, tmp_path):
    found = activity.forecast_idle(spark, sf_mid)
    assert found.count() >= 500
    assert ev.roc_auc(found.withColumn("idle", F.col("idle").cast("int")), "idle", "idle_probability").first()["auc"] >= 0.7
    log = spark.read.parquet(f"{sf_mid}/activity_log.parquet")
    log.filter(ac.day_index() < 83).orderBy(F.rand(1)).write.parquet(f"{tmp_path}/activity_log.parquet")
    blind = {x.player_id: x.idle_probability for x in activity.forecast_idle(spark, str(tmp_path)).collect()}
    assert blind == {x.player_id: x.idle_probability for x in found.collect()}


def test_larger_logs_take_more_tasks(spark, monkeypatch):
    log = spark.createDataFrame(make_log(5), LOG)
    want = sorted(map(str, ac.player_days(log).collect()))
    monkeypatch.setattr(ac, "RECORDS_PER_TASK", 10)
    days = ac.player_days(log)
    assert days.rdd.getNumPartitions() == 53
    assert sorted(map(str, days.collect())) == want
