"""Statistics worked out by hand for a few matches."""

import datetime as dt

import pytest

from crease.operators import performances as perf
from crease.operators import stats
from crease.sources.schemas import FIXTURES

# match_id, day of January 2020, team1_id, team2_id, venue_team_id, winner_id, score, economy
MATCHES = [(1, 1, 1, 2, 1, 1, 160, 8.0), (2, 2, 2, 1, 1, 2, 180, 9.0), (3, 3, 1, 3, 3, 3, 150, 7.5), (4, 4, 2, 3, 2, 2, 170, 8.5),
           (5, 4, 1, 2, 2, 1, 140, 7.0), (6, 5, 1, 3, 1, 1, 200, 10.0)]
PERFORMANCE = ("player_id long, match_id long, match_date timestamp_ntz, scorecard_id long, innings_type string, runs int, "
               "strike_rate double, economy_rate double, wickets int, bowling_average double")


@pytest.fixture(scope="module")
def appearances(spark):
    names = ("match_id", "match_date", "team1_id", "team2_id", "venue_team_id", "winner_id", "team1_score", "economy")
    rows = [dict(zip(names, (m[0], dt.datetime(2020, 1, m[1]), *m[2:])), team2_score=1) for m in MATCHES]
    return perf.team_appearances(spark.createDataFrame([tuple(r.get(f.name) for f in FIXTURES) for r in rows], FIXTURES))


def test_teams(spark, appearances):
    teams = spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "team_id long")
    got = {r.team_id: tuple(r[1:]) for r in stats.team_profile(teams, appearances).collect()}
    assert got[1] == pytest.approx((0.6, 2 / 3, 166, 8.3, 0.6))
    assert got[2] == pytest.approx((0.5, 0.5, 162.5, 8.125, 0.5))
    assert got[3] == pytest.approx((1 / 3, 1, 520 / 3, 26 / 3, 1 / 3))
    assert got[4] == (0, 0, None, None, 0.5)
    last = {r.team_id: r.recent_form for r in stats.team_recent_form(teams, appearances, 1).collect()}
    assert last == {1: 1, 2: 0, 3: 0, 4: 0.5}  # team 2 played twice on one day: the higher match_id is later


def test_players(spark):
    bat = lambda runs: ("batting", runs, 100.0, None, None, None)
    bowl = lambda economy, wickets: ("bowling", None, None, economy, wickets, None)
    history = {1: [[bat(r)] for r in (100, 10, 20, 30, 40, 50)], 2: [[bat(80), bowl(6.0, 3)], [bowl(9.0, 0)]], 3: [[bowl(15.0, 2)]]}
    rows = [(player, match, dt.datetime(2020, 1, 1 + match), 10 * player + match, *entry)
            for player, matches in history.items() for match, entries in enumerate(matches) for entry in entries]
    players = spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "player_id long")
    got = {r.player_id: (r.batting_avg, r.experience, r.recent_batting_form, r.recent_bowling_form)
           for r in stats.player_profile(players, spark.createDataFrame(rows, PERFORMANCE)).collect()}
    assert got[1] == pytest.approx((125 / 3, 6, 0.6, 0.5))
    assert got[2] == pytest.approx((80, 2, 1, 0.4375))
    assert got[3][0] is None and got[3][1:] == pytest.approx((1, 0, 1 / 3))
    assert got[4] == (None, 0, 0, 0.5)
