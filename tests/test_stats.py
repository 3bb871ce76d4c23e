"""Statistics jobs against DuckDB SQL of the same definitions."""

import pytest
from pyspark.sql import functions as F

from crease.operators import performances as perf
from crease.operators import stats
from crease.plans import catalog
from crease.sources.tables import League
from tests.conftest import assert_same

CASES = [
    ("union_disciplines", perf.UNION_DISCIPLINES_SQL),
    ("split_by_discipline", perf.SPLIT_BATTING_SQL),
    ("team_appearances", perf.TEAM_APPEARANCES_SQL),
    ("innings_rows", perf.INNINGS_ROWS_SQL),
    ("team_win_rate", stats.TEAM_WIN_RATE_SQL),
    ("team_home_advantage", stats.TEAM_HOME_ADVANTAGE_SQL),
    ("team_scoring", stats.TEAM_SCORING_SQL),
    ("team_recent_form", stats.TEAM_RECENT_FORM_SQL),
    ("team_profile", stats.TEAM_PROFILE_SQL),
    ("player_batting_stats", stats.PLAYER_BATTING_STATS_SQL),
    ("player_bowling_stats", stats.PLAYER_BOWLING_STATS_SQL),
    ("player_experience", stats.PLAYER_EXPERIENCE_SQL),
    ("player_batting_form", stats.PLAYER_BATTING_FORM_SQL),
    ("player_bowling_form", stats.PLAYER_BOWLING_FORM_SQL),
    ("player_profile", stats.PLAYER_PROFILE_SQL),
    ("venue_stats", stats.VENUE_STATS_SQL),
    ("head_to_head", stats.HEAD_TO_HEAD_SQL),
    ("toss_impact", stats.TOSS_IMPACT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(catalog, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(catalog, name)(spark, odd), odd, sql)


def test_tasks_stay_small_with_more_scorecards(spark, sf001, monkeypatch):
    monkeypatch.setattr(perf, "ROWS_PER_TASK", 2_000)
    tables = League(spark, sf001)
    rows = perf.union_disciplines(tables.scorecards, tables.fixtures)
    largest = rows.groupBy(F.spark_partition_id()).agg(F.count_distinct("scorecard_id").alias("n")).agg(F.max("n")).first()[0]
    assert largest < 2 * perf.ROWS_PER_TASK
    assert_same(rows, sf001, perf.UNION_DISCIPLINES_SQL)
