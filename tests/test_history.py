"""Statistics before each match, calibration, the walk-forward test and the season forecast."""

from pyspark.sql import functions as F

from crease.operators import history, metrics
from crease.operators import performances as perf
from crease.plans import catalog
from crease.sources.tables import League
from tests.conftest import assert_same, rows_of_spark


def test_asof_features_equal_a_look_back_for_every_match(spark, sf001):
    assert_same(catalog.asof_match_features(spark, sf001), sf001, history.ASOF_MATCH_FEATURES_SQL)


def test_later_matches_leave_earlier_features_unchanged(spark, sf0001):
    lg = League(spark, sf0001)
    cut = lg.fixtures.select(F.percentile_approx(F.unix_date(F.to_date("match_date")), 0.5)).first()[0]
    early = F.unix_date(F.to_date("match_date")) < cut

    def features(fixtures):
        return history.asof_match_features(fixtures, lg.teams, perf.union_disciplines(lg.scorecards, fixtures))

    got = rows_of_spark(features(lg.fixtures.where(early)))
    assert got and got == rows_of_spark(features(lg.fixtures).where(early))


def test_calibration(spark, sf001):
    assert_same(catalog.prediction_calibration(spark, sf001), sf001, metrics.PREDICTION_CALIBRATION_SQL)


def test_forecast_adds_one_win_for_each_scheduled_match(spark, sf001):
    rows = catalog.forecast_season(spark, sf001, maxIter=2).collect()
    assert rows and all(r.won <= r.expected_wins <= r.won + r.remaining for r in rows)
    assert abs(sum(r.expected_wins - r.won for r in rows) - sum(r.remaining for r in rows) / 2) < 1e-6


def test_backtest_uses_earlier_seasons_only(spark, sf001):
    rows = {r.season: r for r in catalog.backtest_match_model(spark, sf001, first_season=2025, maxIter=2).collect()}
    assert min(rows) == 2025
    sizes = {r[0]: r[1] for r in catalog.asof_match_features(spark, sf001).join(
        League(spark, sf001).fixtures.where("winner_id is not null").select("match_id"), "match_id")
        .groupBy(F.year("match_date")).count().collect()}
    for season, r in rows.items():
        assert r.test_rows == sizes[season] and r.train_rows == sum(n for s, n in sizes.items() if s < season)
        assert 0 <= r.accuracy <= 1 and 0 <= r.brier <= 1
