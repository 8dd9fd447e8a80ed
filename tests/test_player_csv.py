"""Player files in CSV, with made-up rows."""

from playerlytics.sources.tables import import_players


def test_columns_are_found_by_their_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Age,PlayerID,Note,Gender,EngagementLevel,PlayTimeHours\n20,1,x,"a ""b"", c\nd",Low,0.1234567890123456789\n,2,y,"",,NaN\n', "utf-8")
    (tmp_path / "b.csv").write_text('EngagementLevel,PlayerID,Gender,Age\nlow,3, É ,old\nLow,3, É ,7\n', "utf-8")
    found = sorted(import_players(spark, str(tmp_path)).collect(), key=str)
    rows = {(x.player_id, x.age, x.gender, x.engagement_level, str(x.play_time_hours), x.is_churned) for x in found}
    assert rows == {
        (1, 20, 'a "b", c\nd', "Low", "0.12345678901234568", 1), (2, None, "", None, "nan", 0),
        (3, None, " É ", "low", "None", 0), (3, 7, " É ", "Low", "None", 1),
    }
    assert len(found) == 4 and found[0].location is None
