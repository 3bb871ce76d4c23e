"""Integrity rules against DuckDB SQL and a hand-made store."""

from crease.operators import integrity
from crease.plans import catalog
from tests.conftest import assert_same


def test_matches_sql(spark, sf001):
    assert_same(catalog.integrity_check(spark, sf001), sf001, integrity.INTEGRITY_CHECK_SQL)


def test_matches_sql_on_odd_rows(spark, odd):
    assert_same(catalog.integrity_check(spark, odd), odd, integrity.INTEGRITY_CHECK_SQL)


def test_hand_made_store(spark):
    def df(rows, schema):
        return spark.createDataFrame(rows, schema)
    tables = {
        "venues": df([(1,)], "venue_id long"),
        "teams": df([(1, 1), (2, 9), (2, None)], "team_id long, home_venue_id long"),
        "players": df([(10, 1), (11, 3)], "player_id long, team_id long"),
        "fixtures": df([(100, 1, 1, 2, None, None, 5), (101, 1, 2, 2, None, None, None)],
                       "match_id long, venue_id long, team1_id long, team2_id long, venue_team_id long, "
                       "toss_winner_id long, winner_id long"),
        "scorecards": df([(1000, 10, 100), (1000, 10, 100), (1001, 10, 101), (1002, 12, 100)],
                         "scorecard_id long, player_id long, match_id long"),
        "predictions": df([(1, 100, 2)], "prediction_id long, match_id long, predicted_winner_id long"),
        "player_predictions": df([(1, 10, 999)], "player_prediction_id long, player_id long, match_id long"),
    }
    got = {tuple(r) for r in integrity.integrity_check(tables).collect()}
    assert got == {
        ("teams", 2, "missing_parent:home_venue_id"), ("teams", 2, "repeated_key"),
        ("players", 11, "missing_parent:team_id"),
        ("fixtures", 100, "missing_parent:winner_id"), ("fixtures", 100, "outsider_winner"),
        ("fixtures", 101, "same_teams"),
        ("scorecards", 1000, "repeated_key"), ("scorecards", 1001, "not_in_match"),
        ("scorecards", 1002, "missing_parent:player_id"),
        ("player_predictions", 1, "missing_parent:match_id"),
    }
