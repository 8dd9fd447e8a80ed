import pytest

from playerlytics.operators import reports as rp
from playerlytics.plans import reports as plan
from tests.oracle import assert_same, duck

CASES = [
    ("churn_overall", rp.CHURN_OVERALL_SQL, None, False),
    ("churn_by_genre", rp.CHURN_BY_GENRE_SQL, ["game_genre"], True),
    ("churn_by_difficulty", rp.CHURN_BY_DIFFICULTY_SQL, ["game_difficulty"], True),
    ("churn_by_playtime_band", rp.CHURN_BY_PLAYTIME_BAND_SQL, ["band"], True),
    ("churn_by_level_band", rp.CHURN_BY_LEVEL_BAND_SQL, ["level_band"], True),
    ("churn_by_purchaser", rp.CHURN_BY_PURCHASER_SQL, ["purchaser"], False),
    ("churn_by_purchase_band", rp.CHURN_BY_PURCHASE_BAND_SQL, ["band"], True),
    ("high_risk_players", rp.HIGH_RISK_PLAYERS_SQL, ["player_id", "predicted_at"], True),
    ("risk_distribution", rp.RISK_DISTRIBUTION_SQL, ["risk_level"], True),
    ("model_history", rp.MODEL_HISTORY_SQL, ["model_id"], True),
    ("active_model", rp.ACTIVE_MODEL_SQL, ["model_id"], False),
]


@pytest.mark.parametrize("name,sql,key,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_report_matches_sql(spark, request, which, name, sql, key, ordered):
    sf_dir = request.getfixturevalue(which)
    assert_same(getattr(plan, name)(spark, sf_dir), duck(sf_dir, sql), key=key, ordered=ordered)
