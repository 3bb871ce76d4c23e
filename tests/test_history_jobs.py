"""Series, stints, drift, doubles, odds, live form and updated profiles."""

import datetime as dt
import os
import random
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.operators import drift, duplicates, roster, streaks
from crease.operators import performances as perf
from crease.operators.running import running_totals
from crease.plans import catalog, seasons
from crease.streaming import live_form
from tests.conftest import assert_same, rows_of_spark


def test_running_totals_cross_blocks(spark):
    rows = [(k, i, i * 7 % 5) for k in ("a", None) for i in range(40)]
    got = running_totals(spark.createDataFrame(rows, "k string, i int, v int"), ["k"], F.floor(F.col("i") / 9), ["i"], {"upto": F.col("v")})
    assert {(r.k, r.i): r.upto for r in got.collect()} == {(k, i): sum(j * 7 % 5 for j in range(i + 1)) for k, i, _ in rows}


def test_unbeaten_runs_match_sql(spark, sf001, odd):
    assert_same(catalog.unbeaten_runs(spark, sf001), sf001, streaks.UNBEATEN_RUNS_SQL)
    assert_same(catalog.unbeaten_runs(spark, odd), odd, streaks.UNBEATEN_RUNS_SQL)


def test_feature_drift_matches_sql(spark, sf001):
    assert_same(catalog.feature_drift(spark, sf001), sf001, drift.FEATURE_DRIFT_SQL)


def test_drift_of_equal_separate_and_missing_columns(spark):
    low = spark.createDataFrame([(float(i), "a", None, i % 2 == 0) for i in range(10)], "x double, c string, n double, b boolean")
    high = low.withColumn("x", F.col("x") + 10).withColumn("c", F.lit("z")).withColumn("n", F.lit(1.0))
    drifts = lambda a, b: {r.feature: tuple(r[1:]) for r in drift.column_drift(a, b, ["x", "n"], ["c", "b"]).collect()}
    assert drifts(low, low) == {"x": (0, 0, 0), "n": (1, 1, None), "c": (0, 0, 0), "b": (0, 0, 0)}
    assert drifts(low, high) == {"x": (0, 0, 1), "n": (1, 0, None), "c": (0, 0, 1), "b": (0, 0, 0)}
    assert drifts(low.where("false"), high) == {f: (None, 0, None) for f in "xncb"}


def test_roster_matches_sql(spark, sf001):
    assert_same(catalog.roster_history(spark, sf001), sf001, roster.ROSTER_HISTORY_SQL)


def test_roster_counts_a_busy_player_in_parts(spark, sf001, monkeypatch, capsys):
    monkeypatch.setattr(perf, "ROWS_PER_TASK", 5_000)
    rows = catalog.roster_history(spark, sf001)
    rows.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert_same(rows, sf001, roster.ROSTER_HISTORY_SQL)


def plain(name):
    return "".join(c for c in unicodedata.normalize("NFKD", name or "") if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd").lower()


def slip(a, b):
    """0 for equal texts, 1 for texts one edit or one swap apart, else None."""
    if a == b:
        return 0
    if abs(len(a) - len(b)) > 1:
        return None
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    rest = {a[i + 1:] == b[i + 1:], a[i + 1:] == b[i:], a[i:] == b[i + 1:], a[i:i + 2] == b[i:i + 2][::-1] and a[i + 2:] == b[i + 2:]}
    return 1 if True in rest else None


def test_duplicate_players_equal_comparing_all_pairs(spark):
    rng = random.Random(1)
    # made-up names for the test, some damaged on purpose
    names = ["".join(rng.choices("abÉ𝒳 -7", k=rng.randint(0, 6))) for _ in range(250)] + ["Ａnna", "ANNA", " anna", "Ana", "Nana", "Anan", None, "..."]
    players = [(i, n, i % 3 or None) for i, n in enumerate(names)]
    cards = [(i, p, i % 9) for i, p in enumerate(rng.choices(range(len(names)), k=900))]
    got = duplicates.duplicate_players(spark.createDataFrame(players + players[:3], "player_id long, name string, team_id long"),
                                       spark.createDataFrame(cards, "scorecard_id long, player_id long, match_id long"))
    seen = {p: {m for _, q, m in cards if q == p} for p, _, _ in players}
    want = {}
    for i, a, s in players:
        for j, b, t in players[i + 1:]:
            x, y = plain(a), plain(b)
            if x and y and x[0] == y[0] and slip(x, y) is not None:
                want[i, j] = (slip(x, y), s == t, len(seen[i] & seen[j]))
    rows = got.collect()
    assert len(rows) == len(want) > 100 and {(r[0], r[1]): tuple(r[2:]) for r in rows} == want


def test_double_entries_match_sql_and_are_gone_from_the_snapshot(spark, sf001):
    assert_same(catalog.clean_scorecards(spark, sf001), sf001, duplicates.DOUBLE_ENTRIES_SQL)


def test_wins_distribution_equals_all_outcomes():
    chances = np.array([0.2, 0.9, 0.5, 1.0, 0.01])
    want = np.zeros(6)
    for outcome in range(32):
        won = np.array([outcome >> k & 1 for k in range(5)], dtype=bool)
        want[won.sum()] += np.where(won, chances, 1 - chances).prod()
    assert seasons.wins_distribution(chances) == pytest.approx(want, abs=1e-15)


def test_season_odds_agree_with_the_forecast(spark, sf001, monkeypatch):
    monkeypatch.setattr(seasons, "LOT", 3)   # several lots for each team
    odds = {}
    for r in catalog.season_win_odds(spark, sf001, maxIter=2).collect():
        odds.setdefault((r.season, r.team_id), []).append(r)
    forecast = {(r.season, r.team_id): r for r in catalog.forecast_season(spark, sf001, maxIter=2).collect()}
    assert set(odds) == set(forecast)
    for key, rows in odds.items():
        rows.sort(key=lambda r: r.wins)
        f = forecast[key]
        assert [r.wins for r in rows] == list(range(f.won, f.won + f.remaining + 1))
        assert sum(r.probability for r in rows) == pytest.approx(1) and rows[0].at_least == pytest.approx(1)
        assert sum(r.wins * r.probability for r in rows) == pytest.approx(f.expected_wins, abs=1e-6)
        assert all(a.at_least >= b.at_least for a, b in zip(rows, rows[1:]))


def test_live_form_matches_sql(spark, sf001):
    assert_same(catalog.live_team_form(spark, sf001), sf001, live_form.LIVE_TEAM_FORM_SQL)
    assert_same(catalog.live_team_form(spark, sf001), sf001, live_form.LIVE_TEAM_FORM_SQL)   # a restart


def test_live_form_whatever_the_order_of_arrival(spark, sf001, tmp_path):
    lg = catalog._league(spark, sf001)
    parts = [lg.change_requests.where(F.pmod(F.xxhash64("change_id"), F.lit(3)) == i) for i in (2, 0, 1)]
    for part in [*parts, parts[0]]:
        out = live_form.run_live_form(part, lg.fixtures, lg.teams, lg.venues, str(tmp_path / "stream"))
    assert_same(out, sf001, live_form.LIVE_TEAM_FORM_SQL)


def test_updated_profiles_equal_profiles_from_scratch(spark, sf001):
    moved = {tuple(r[:3]): (r.old_value, r.new_value) for r in catalog.update_profiles(spark, sf001).collect()}
    assert moved
    lg = catalog._league(spark, sf001)
    base = catalog.ModelStore(spark, sf001).base
    folder = f"{base}/profiles-updated/{sorted(os.listdir(f'{base}/profiles-updated'))[-1]}"
    after = catalog.feed.after_feed(lg, spark.read.parquet(f"{folder}/feed/differences"), f"{folder}/feed")
    old = {"team": catalog.team_profile(spark, sf001), "player": catalog.player_profile(spark, sf001)}
    new = {"team": catalog.stats.team_profile(after.teams, catalog.perf.team_appearances(after.fixtures)),
           "player": catalog.stats.player_profile(after.players, catalog.perf.union_disciplines(after.scorecards, after.fixtures))}
    want = {}
    for entity in old:
        past, present = ({r[0]: r.asDict() for r in rows[entity].collect()} for rows in (old, new))
        for key in past.keys() | present.keys():
            for name in old[entity].columns[1:]:
                a, b = past.get(key, {}).get(name), present.get(key, {}).get(name)
                if (a is None) != (b is None) or a is not None and abs(a - b) > 1e-9:
                    want[entity, key, name] = (a, b)
        assert rows_of_spark(spark.read.parquet(f"{folder}/{entity}_profile")) == rows_of_spark(new[entity])
    assert set(moved) == set(want)
    for key, values in want.items():
        assert moved[key] == pytest.approx(values, abs=1e-9) if None not in values else moved[key] == values
