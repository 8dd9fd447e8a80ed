import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from playerlytics.operators import activity as ac
from playerlytics.operators import evaluation as ev
from playerlytics.operators import preprocess as pp
from playerlytics.operators.ordered import exact_quantiles
from playerlytics.operators.players import PLAYER_FEATURES_SQL, VALIDATE_DUPLICATES_SQL
from playerlytics.plans import profiling
from tests.oracle import assert_same, duck


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    vals = [float(v) for v in rng.integers(0, 20, 301)] + [None, float("nan")]  # made-up values with ties, NULL and NaN
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, x double").repartition(5)
    got = exact_quantiles(df, ["x"], [0.0, 0.1, 0.5, 0.99, 1.0], names=list("abcde")).first()
    clean = np.array([v for v in vals if v is not None and not np.isnan(v)])
    want = np.quantile(clean, [0.0, 0.1, 0.5, 0.99, 1.0])
    assert [got[c] for c in "abcde"] == pytest.approx(list(want))
    assert got["n"] == len(clean)


def test_auc_and_average_precision_match_brute_force(spark):
    rng = np.random.default_rng(7)
    y = rng.integers(0, 2, 200)
    s = np.round(rng.random(200), 1)  # made-up scores with many ties
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, s)], "is_churned int, churn_probability double").repartition(4)
    pos, neg = s[y == 1], s[y == 0]
    brute = np.mean([(p > q) + 0.5 * (p == q) for p in pos for q in neg])
    assert ev.roc_auc(df).first()["auc"] == pytest.approx(brute)
    ap = 0.0
    prev_r = 0.0
    for t in sorted(set(s), reverse=True):
        tp = np.sum((s >= t) & (y == 1))
        prec, rec = tp / np.sum(s >= t), tp / np.sum(y == 1)
        ap += (rec - prev_r) * prec
        prev_r = rec
    assert ev.average_precision(df).first()["ap"] == pytest.approx(ap)


def test_stratified_split_sizes_and_stability(spark, sf_mid):
    from playerlytics.plans.inputs import current_players

    players = current_players(spark, sf_mid)
    a = pp.stratified_split(players).toPandas()
    b = pp.stratified_split(players.repartition(3)).toPandas()
    assert a.sort_values("player_id").reset_index(drop=True).equals(b.sort_values("player_id").reset_index(drop=True))
    for label, g in a.groupby("is_churned"):
        n = len(g)
        for split in ("test", "validation"):
            assert abs((g["split"] == split).sum() - round(0.2 * n)) <= 1
    other = pp.stratified_split(players, seed=7).toPandas()
    assert not a.sort_values("player_id")["split"].reset_index(drop=True).equals(other.sort_values("player_id")["split"].reset_index(drop=True))


def test_activity_rollup_on_small_log(spark):
    start = ac.WINDOW_START
    def at(day, hour=12):
        return start + dt.timedelta(days=day, hours=hour)
    # A made-up log: a redelivered session, a negative and a NULL minute value, purchases.
    rows = [
        (1, 10, at(89), "session", 30.0, None),
        (1, 10, at(89), "session", 30.0, None),
        (2, 10, at(88), "session", -1.0, None),
        (3, 10, at(87), "session", 10.0, None),
        (4, 10, at(86), "purchase", None, 4.99),
        (5, 10, at(86), "purchase", None, None),
        (6, 11, at(3), "session", None, None),
        (7, 11, at(2), "session", 5.0, None),
    ]
    log = spark.createDataFrame(rows, "event_id long, player_id long, ts timestamp, kind string, minutes double, amount double")
    days = ac.player_days(log)
    social = spark.createDataFrame([(10, "casual", 1), (11, "at_risk", 0), (12, "hardcore", 0)], "player_id long, user_type string, is_churned int")
    for c, t in [("friend_count", "long"), ("guild_activity_rate", "double"), ("chat_messages_per_session", "long"), ("peak_hour_ratio", "double"), ("achievement_rate", "double"), ("content_completion_rate", "double")]:
        social = social.withColumn(c, F.lit(1).cast(t))
    out = {r["player_id"]: r for r in ac.activity_features(days, social).collect()}
    p10 = out[10]
    assert p10["total_playtime"] == pytest.approx(40.0)
    assert p10["login_streak"] == 1 and p10["days_since_last_login"] == 0
    assert p10["purchase_count"] == 2 and p10["total_purchase_amount"] == 4 and p10["avg_purchase_amount"] == 2
    assert p10["days_since_last_purchase"] == 3 and p10["session_count_7d"] == 3
    assert p10["playtime_trend_7d"] == pytest.approx((3 * 30.0 + 1 * 10.0) / 28)
    assert out[11]["days_since_last_login"] == 87 and out[11]["login_streak"] == 0
    assert out[12]["days_since_last_login"] == 90 and out[12]["total_playtime"] == 0.0


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_player_features_and_duplicates_match_sql(spark, request, which):
    sf_dir = request.getfixturevalue(which)
    assert_same(profiling.player_features(spark, sf_dir), duck(sf_dir, PLAYER_FEATURES_SQL), key=["player_id"])
    assert_same(profiling.validate_duplicates(spark, sf_dir), duck(sf_dir, VALIDATE_DUPLICATES_SQL))
