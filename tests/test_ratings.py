"""Ratings against dense solutions, and the laws they keep."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.operators import features as feat
from crease.operators import performances as perf
from crease.plans import catalog, ratings
from crease.sources.schemas import FIXTURES
from crease.sources.tables import League

CONTEXT = "player_id long, opposition_id long, venue_id long, innings_type string, plays_in_match boolean, runs int"


def dense_ratings(rows, penalty):
    """Ridge regression on one-hot columns, solved exactly: {player: rating}."""
    ids = [sorted({r[k] for r in rows}) for k in range(3)]
    x = np.array([[1.0] + [float(r[k] == i) for k in range(3) for i in ids[k]] for r in rows])
    y = np.array([r[3] for r in rows], dtype=float)
    ridge = penalty * np.eye(x.shape[1])
    ridge[0, 0] = 0
    beta = np.linalg.solve(x.T @ x + ridge, x.T @ y)
    return {p: beta[0] + beta[1 + i] for i, p in enumerate(ids[0])}


@pytest.mark.parametrize("penalty", [10.0, 0.5])
def test_player_ratings_equal_a_dense_solution(spark, penalty):
    rng = np.random.default_rng(2)
    rows = [(int(p), int(p * 7 % 4 + v % 2), int(v), int(30 + 9 * (p % 5) - 4 * v + rng.integers(0, 40)))
            for p, v in zip(rng.integers(0, 25, 600) ** 2 // 25, rng.integers(0, 6, 600))]
    context = spark.createDataFrame([(*r[:3], "batting", True, r[3]) for r in rows]
                                    + [(1, 1, 1, "batting", False, 500), (1, 1, 1, "bowling", True, None)], CONTEXT)
    want = dense_ratings(rows, penalty)
    got = {r.player_id: r for r in ratings.player_ratings(context, penalty).collect()}
    assert set(got) == set(want) and sum(r.innings for r in got.values()) == len(rows)
    assert max(abs(got[p].rating - want[p]) for p in want) < 1e-3
    more = ratings.player_ratings(context.withColumn("runs", F.col("runs") + 1).repartition(5), penalty).collect()
    assert max(abs(r.rating - 1 - want[r.player_id]) for r in more) < 1e-3


def test_player_ratings_without_spread_or_rows(spark):
    same = spark.createDataFrame([(p, 1, 1, "batting", True, 20) for p in (1, 2, 2)], CONTEXT)
    assert [r.rating for r in ratings.player_ratings(same).collect()] == pytest.approx([20.0, 20.0])
    assert ratings.player_ratings(same.where("false")).count() == 0


def balance(fixtures, strengths):
    """The largest difference between a team's wins and what the strengths expect, the drawn match included."""
    off = {t: 0.5 - s / (s + 1) for t, s in strengths.items()}
    for a, b, winner in fixtures:
        for own, other in ((a, b), (b, a)):
            off[own] += (winner == own) - strengths[own] / (strengths[own] + strengths[other])
    return max(map(abs, off.values()))


def matches(spark, rows):
    played = [{"match_id": i, "match_date": dt.datetime(2024, 1, 1), "venue_id": 1, "team1_id": a, "team2_id": b, "winner_id": w,
               "team1_score": 1, "team2_score": 1} for i, (a, b, w) in enumerate(rows)]
    return spark.createDataFrame([tuple(m.get(f.name) for f in FIXTURES) for m in played], FIXTURES)


def test_strengths_balance_wins_even_for_unbeaten_and_separate_teams(spark):
    rng = np.random.default_rng(5)
    pairs = [sorted(rng.choice(8, 2, replace=False).tolist()) for _ in range(150)]
    rows = [(a, b, a if rng.random() < (a + 1) / (a + b + 2) else b) for a, b in pairs]
    rows += [(20, 21, 20)] * 40 + [(30, 31, 31)] + [(8, a, 8) for a in range(8)] * 9   # two groups of their own and an unbeaten team
    left_out = [(1, 2, None), (1, 2, 99), (3, 3, 3)]
    got = ratings.team_strength(matches(spark, rows + left_out)).collect()
    strengths = {r.team_id: r.strength for r in got}
    assert set(strengths) == {*range(9), 20, 21, 30, 31}
    assert balance(rows, strengths) < 1e-6
    assert {r.team_id: (r.played, r.won) for r in got}[20] == (40, 40)
    assert ratings.team_strength(matches(spark, left_out)).count() == 0


def test_order_and_sides_do_not_matter(spark):
    rows = [(1, 2, 1), (2, 3, 2), (3, 1, 3), (1, 2, 1), (3, 2, 2)]
    one, other = ({r.team_id: r.strength for r in ratings.team_strength(matches(spark, m)).collect()}
                  for m in (rows, [(b, a, w) for a, b, w in rows[::-1]]))
    assert one == pytest.approx(other, rel=1e-6) and balance(rows, one) < 1e-6


def test_whole_league(spark, sf001):
    lg = League(spark, sf001)
    strengths = {r.team_id: r.strength for r in catalog.team_strength(spark, sf001).collect()}
    decided = perf.played_fixtures(lg.fixtures).where("winner_id in (team1_id, team2_id)").select("team1_id", "team2_id", "winner_id").collect()
    assert balance(decided, strengths) < 1e-6
    context = feat.player_match_context(perf.union_disciplines(lg.scorecards, lg.fixtures), lg.fixtures, lg.players)
    rows = context.where("innings_type = 'batting' and plays_in_match").select("player_id", "opposition_id", "venue_id", "runs").collect()
    want = dense_ratings(rows, 10.0)
    got = {r.player_id: r.rating for r in catalog.player_ratings(spark, sf001).collect()}
    assert set(got) == set(want) and max(abs(got[p] - want[p]) for p in want) < 1e-3
