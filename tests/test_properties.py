"""Properties over generated league tables: the statistics equal their SQL definitions on any input,
stay within their ranges, and do not depend on row order or partitioning."""

import datetime as dt

import duckdb
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crease.operators import performances as perf
from crease.operators import stats
from crease.sources.schemas import FIXTURES, PLAYERS, SCORECARDS, TEAMS
from crease.sources.tables import nan_to_null
from tests.conftest import _norm

TEAM_IDS = [1, 2, 3, 4]

fixture_rows = st.lists(st.tuples(
    st.integers(1, 40),                                  # match_id (repeats dropped)
    st.integers(0, 9),                                   # day offset: same-date ties occur
    st.sampled_from(TEAM_IDS), st.sampled_from(TEAM_IDS),
    st.sampled_from([None, 1, 2, 3, 4]),                 # venue_team_id
    st.sampled_from([None, 1, 2, 3, 4, 9]),              # winner_id, 9 is an outsider
    st.one_of(st.none(), st.integers(80, 220)),          # team1_score
    st.one_of(st.none(), st.integers(80, 220)),          # team2_score
    st.one_of(st.none(), st.floats(5, 12), st.just(float("nan"))),
), min_size=1, max_size=30)

scorecard_rows = st.lists(st.tuples(
    st.integers(1, 60), st.sampled_from([1, 2, 3]), st.integers(1, 40), st.integers(0, 80),
    st.one_of(st.none(), st.integers(0, 50)), st.sampled_from([0.0, 1.0, 2.3, 3.4, 4.0]),
    st.integers(0, 4), st.one_of(st.none(), st.integers(0, 50)),
), max_size=40)


def _frames(spark, fx, sc):
    seen, rows = set(), []
    base = dt.datetime(2020, 1, 1, 10)
    for m, d, t1, t2, home, win, s1, s2, econ in fx:
        if m in seen:
            continue
        seen.add(m)
        rows.append((m, base + dt.timedelta(days=d), 1, t1, t2, home, None, None, None, None, win, s1, s2, econ))
    fixtures = spark.createDataFrame(rows, FIXTURES)
    teams = spark.createDataFrame([(t, f"T{t}", f"S{t}", None, None, 0.0, 0.0, 0.0, 0.0, 0.0) for t in TEAM_IDS],
                                  TEAMS)
    players = spark.createDataFrame([(p, f"P{p}", 1, "batsman", None, None, None, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)
                                     for p in (1, 2, 3)], PLAYERS)
    by_id = {}
    for sid, p, m, runs, balls, overs, wk, conceded in sc:
        by_id.setdefault(sid, (sid, p, m, runs, balls, None, None, overs, wk, conceded))
    cards = list(by_id.values())
    scorecards = spark.createDataFrame(cards + cards[:3], SCORECARDS)   # stored copies
    return nan_to_null(fixtures), teams, players, scorecards


def _duck(frames: dict) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name, df in frames.items():
        pdf = pd.DataFrame(df.collect(), columns=df.columns)
        con.register(f"{name}_raw", pdf)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM {name}_raw")
    return con


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(fx=fixture_rows, sc=scorecard_rows)
def test_statistics_equal_sql_on_generated_tables(spark, fx, sc):
    fixtures, teams, players, scorecards = _frames(spark, fx, sc)
    con = _duck({"fixtures": fixtures, "teams": teams, "players": players, "scorecards": scorecards})
    appearances = perf.team_appearances(fixtures)
    got = _rows(stats.team_profile(teams, appearances).collect())
    assert got == _rows(con.execute(stats.TEAM_PROFILE_SQL).fetchall())
    for r in got:
        assert 0 <= r[1] <= 1 and 0 <= r[2] <= 1 and 0 <= r[5] <= 1
    performances = perf.union_disciplines(scorecards, fixtures)
    assert _rows(stats.player_profile(players, performances).collect()) == \
        _rows(con.execute(stats.PLAYER_PROFILE_SQL).fetchall())
    assert _rows(stats.venue_stats(fixtures, performances).collect()) == \
        _rows(con.execute(stats.VENUE_STATS_SQL).fetchall())


def test_results_ignore_row_order_and_partitioning(spark, sf001):
    from crease.sources.tables import League
    lg = League(spark, sf001)
    plain = stats.team_profile(lg.teams, perf.team_appearances(lg.fixtures))
    shuffled_fixtures = lg.fixtures.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))
    shuffled = stats.team_profile(lg.teams.repartition(3), perf.team_appearances(shuffled_fixtures))
    assert _rows(plain.collect()) == _rows(shuffled.collect())
    perf_a = perf.union_disciplines(lg.scorecards, lg.fixtures)
    perf_b = perf.union_disciplines(lg.scorecards.repartition(5, F.rand(1)), shuffled_fixtures)
    assert _rows(stats.player_profile(lg.players, perf_a).collect()) == \
        _rows(stats.player_profile(lg.players, perf_b).collect())
