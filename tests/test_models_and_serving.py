"""Model, serving, evaluation, refresh and streaming laws.

Fits here use a few trees so the suite stays quick; the library defaults
(200 trees) are what the jobs use unless told otherwise.
"""

import datetime as dt
import io
import os
import urllib.error

import pytest
from pyspark.sql import functions as F

from crease.plans import catalog, modeling as M, training
from crease.plans.store import ModelStore, lasting_folder, store_id
from crease.streaming import match_requests
from tests.conftest import assert_same, rows_of_spark

SMALL = dict(match={"maxIter": 4}, score={"maxIter": 4}, batting={"numTrees": 4}, bowling={"numTrees": 4})


@pytest.fixture(scope="module")
def trained(spark, sf001):
    metrics = catalog.train_all_models(spark, sf001, **SMALL).collect()
    return {(r.model, r.metric): r for r in metrics}


def test_training_metrics_are_bounded(trained):
    assert set(trained) == {("match", "accuracy"), *[(m, k) for m in ("score", "batting", "bowling")
                                                   for k in ("mae", "rmse", "r2")]}
    assert 0 <= trained[("match", "accuracy")].value <= 1
    for m in ("score", "batting", "bowling"):
        assert trained[(m, "mae")].value >= 0 and trained[(m, "rmse")].value >= trained[(m, "mae")].value
        assert trained[(m, "r2")].value <= 1
        assert trained[(m, "mae")].train_rows > trained[(m, "mae")].test_rows > 0


def test_match_scores_alone_equal_batch(spark, sf001, trained):
    out = catalog.train_match_model(spark, sf001, maxIter=4)
    rows = out.collect()
    assert rows and all(0 <= r.probability <= 1 and r.prediction == int(r.probability > 0.5) for r in rows)
    fitted = training.fit_or_load(spark, sf001, "match", maxIter=4)
    one = fitted.split.test.limit(1)
    alone = fitted.model.score(one).select("match_id", "probability").first()
    assert {r.match_id: r.probability for r in rows}[alone.match_id] == alone.probability


def test_holdout_figures_are_saved_with_the_model(spark, sf001, trained):
    catalog.train_match_model(spark, sf001, maxIter=3)
    (saved,) = ModelStore(spark, sf001).holdout(training.spec_with("match", maxIter=3)).collect()
    rows = catalog.train_match_model(spark, sf001, maxIter=3).collect()
    assert saved.metric == "accuracy" and saved.value == pytest.approx(sum(r.label == r.prediction for r in rows) / len(rows))
    assert saved.test_rows == len(rows)
    kept = ModelStore(spark, sf001).holdout(training.spec_with("batting", numTrees=4)).collect()
    assert {r.metric: r.value for r in kept} == {k: trained["batting", k].value for k in ("mae", "rmse", "r2")}


def test_missing_models_are_fitted_together_and_once(spark, sf001, monkeypatch):
    snapshots, persist = [], training.persist_profiles
    monkeypatch.setattr(training, "persist_profiles", lambda *args: snapshots.append(1) or persist(*args))
    few = {"match": {"maxIter": 2}, "score": {"maxIter": 2}, "batting": {"numTrees": 2}, "bowling": {"numTrees": 2}}
    for _ in range(2):
        rows = catalog.model_roundtrip(spark, sf001, **few).collect()
        assert [r.model for r in rows] == list(few) and all(r.rows_scored > 0 and r.rows_differing == 0 for r in rows)
    assert len(snapshots) == 1


def test_player_models_record_discipline_and_stay_in_range(spark, sf001, trained):
    bat = catalog.train_batting_model(spark, sf001, numTrees=4).collect()
    assert bat and min(r.prediction for r in bat) >= 0
    bowl = catalog.train_bowling_model(spark, sf001, numTrees=4)
    wk = catalog.bowling_features(spark, sf001).agg(F.min("wickets_taken"), F.max("wickets_taken")).first()
    lo, hi = bowl.agg(F.min("prediction"), F.max("prediction")).first()
    assert wk[0] <= lo and hi <= wk[1]
    store = ModelStore(spark, sf001)
    assert store.load(training.spec_with("batting", numTrees=4)).discipline == "batting"
    assert store.load(training.spec_with("bowling", numTrees=4)).discipline == "bowling"


def test_roundtrip_is_identical(spark, sf001, trained):
    rows = {r.model: r for r in catalog.model_roundtrip(spark, sf001, **SMALL).collect()}
    assert set(rows) == {"match", "score", "batting", "bowling"}
    assert all(r.rows_differing == 0 and r.rows_scored > 0 for r in rows.values())
    assert rows["batting"].discipline == "batting" and rows["match"].discipline is None


def test_saving_an_unfitted_model_fails(spark, sf001):
    with pytest.raises(ValueError):
        ModelStore(spark, sf001).save(M.TrainedModel(M.MATCH))


def test_planted_signal_beats_the_majority(spark):
    # made-up matches for the test: team1 wins exactly when its win rate is higher
    rows = []
    for i in range(600):
        a, b = (i * 37 % 100) / 100, (i * 61 % 100) / 100
        rows.append((i, a, 0.5, 0.5, 150.0, 8.0, b, 0.5, 0.5, 150.0, 8.0, False, "balanced", 1, "bat",
                     1 if a > b else 0))
    df = spark.createDataFrame(rows, "match_id long, team1_win_rate double, team1_home_advantage double, "
                               "team1_recent_form double, team1_batting_avg double, team1_bowling_avg double, "
                               "team2_win_rate double, team2_home_advantage double, team2_recent_form double, "
                               "team2_batting_avg double, team2_bowling_avg double, is_day_night boolean, "
                               "pitch_type string, venue_id long, toss_decision string, label int"
                               ).withColumn("toss_winner_team1", F.lit(1))
    fitted = training.fit_model(M.MATCH.with_params(maxIter=10), df)
    scored = fitted.test_scores()
    acc = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    majority = max(scored.agg(F.avg("label")).first()[0], 1 - scored.agg(F.avg("label")).first()[0])
    assert acc > majority


def test_unseen_categories_score(spark, sf001, trained):
    fitted = training.fit_or_load(spark, sf001, "match", maxIter=4)
    odd = fitted.split.test.limit(3).withColumn("pitch_type", F.lit("never seen")).withColumn("venue_id", F.lit(10 ** 9))
    assert fitted.model.score(odd).where(F.col("probability").isNotNull()).count() == 3


def test_tuning_on_a_small_grid(spark, sf001):
    grid = training.tuning_grid((2, 3), (None, 30), (2, 5), (1,))
    out = training.tune_match_model(spark, sf001, grid=grid, folds=3).collect()
    assert len(out) == len(grid) and sum(r.is_best for r in out) == 1
    assert all(0 <= r.mean_accuracy <= 1 for r in out)
    by_point = {(r.num_trees, r.max_depth, r.min_split, r.min_leaf): r.mean_accuracy for r in out}
    assert by_point[(2, None, 2, 1)] == by_point[(2, 30, 5, 1)]
    best = max(range(len(out)), key=lambda i: (out[i].mean_accuracy, -i))
    assert out[best].is_best


def test_match_serving_rerun_appends_nothing(spark, sf001, trained):
    run = dt.datetime(2026, 7, 1, 12, 0, 0)
    first = catalog.predict_matches(spark, sf001, run_time=run, **SMALL).collect()
    assert any(not r.reused for r in first)
    again = catalog.predict_matches(spark, sf001, run_time=run, **SMALL).collect()
    assert len(again) == len(first) and all(r.reused for r in again)
    before = {r.match_id: r.prediction_id for r in first}
    assert {r.match_id: r.prediction_id for r in again} == before


def test_player_serving_appends_once(spark, sf001, trained):
    run = dt.datetime(2026, 7, 1, 12, 0, 0)
    rows = catalog.predict_players(spark, sf001, run_time=run, **SMALL).collect()
    keys = [(r.match_id, r.player_id, r.performance_type) for r in rows]
    assert len(set(keys)) == len(keys)
    for r in rows:
        if not r.reused:
            assert (r.predicted_runs is None) != (r.predicted_wickets is None)
            assert r.reasoning
    again = catalog.predict_players(spark, sf001, run_time=run, **SMALL).collect()
    assert all(r.reused for r in again) and len(again) == len(rows)


def test_score_requests_have_fixed_bands(spark, sf001, trained):
    rows = catalog.predict_scores(spark, sf001, maxIter=4).collect()
    assert rows and all(r.upper_bound - r.lower_bound == 30 and r.lower_bound <= r.predicted_score <= r.upper_bound
                        for r in rows)


def test_evaluation_report(spark, sf001, trained):
    t = dt.datetime(2026, 1, 2, 3, 4, 5)
    rows = catalog.evaluate_all_models(spark, sf001, report_time=t, **SMALL).collect()
    assert len(rows) == 13 and {r.report_time for r in rows} == {t}
    assert sum(r.headline for r in rows) == 4


def test_stream_matches_sql_and_survives_restart(spark, sf001):
    out = catalog.stream_match_requests(spark, sf001)
    assert_same(out, sf001, match_requests.FIRST_REQUESTS_SQL)
    assert catalog.stream_match_requests(spark, sf001).count() == out.count()


def test_stream_over_several_feeds(spark, sf001, tmp_path):
    lg = catalog._league(spark, sf001)
    parts = [lg.prediction_requests.where(f"request_id > {low} and request_id <= {high}") for low, high in (
        (0, 500), (500, 1000), (1000, 10 ** 9), (0, 500))]  # the last delivery is a retry
    for part in parts:
        out = match_requests.run_first_requests(part, lg.fixtures, lg.players, lg.predictions, str(tmp_path))
    assert_same(out, sf001, match_requests.FIRST_REQUESTS_SQL)


def copy_store(sf001, folder):
    """The store's tables as links, so that a test can replace some."""
    folder.mkdir()
    for name in os.listdir(sf001):
        (folder / name).symlink_to(os.path.join(sf001, name))
    return str(folder)


def replace_table(rows, root, name, tmp_path):
    """Put ``rows`` in the place of a stored table, under the same file name."""
    rows.coalesce(1).write.parquet(str(tmp_path / "new" / name))
    (part,) = (tmp_path / "new" / name).glob("part-*.parquet")
    os.replace(part, os.path.join(root, f"{name}.parquet"))


def test_stream_reads_a_feed_that_is_replaced_by_a_longer_one(spark, sf001, tmp_path):
    root = copy_store(sf001, tmp_path / "store")
    requests = catalog._league(spark, sf001).prediction_requests
    replace_table(requests.where("request_id <= 300"), root, "prediction_requests", tmp_path / "a")
    few = catalog.stream_match_requests(spark, root).count()
    replace_table(requests, root, "prediction_requests", tmp_path / "b")
    out = catalog.stream_match_requests(spark, root)
    assert 0 < few < out.count()
    assert_same(out, sf001, match_requests.FIRST_REQUESTS_SQL)


def test_stream_goes_on_when_other_tables_are_rewritten(spark, sf001, tmp_path):
    root = copy_store(sf001, tmp_path / "store")
    before = rows_of_spark(catalog.stream_match_requests(spark, root))
    replace_table(catalog._league(spark, sf001).fixtures, root, "fixtures", tmp_path / "a")
    assert rows_of_spark(catalog.stream_match_requests(spark, root)) == before


def test_store_follows_the_tables_contents(spark, tmp_path):
    for table in ("fixtures", "scorecards", "teams", "players", "venues", "predictions"):
        spark.range(3).coalesce(1).write.parquet(str(tmp_path / f"{table}.parquet"))
    before, kept = store_id(spark, str(tmp_path)), lasting_folder(spark, str(tmp_path), "appended")
    assert store_id(spark, str(tmp_path)) == before
    spark.range(5).coalesce(1).write.mode("append").parquet(str(tmp_path / "fixtures.parquet"))
    assert store_id(spark, str(tmp_path)) != before
    assert lasting_folder(spark, str(tmp_path), "appended") == kept


def test_models_of_other_splits_are_not_loaded(spark, sf001, trained):
    store = ModelStore(spark, sf001)
    spec = training.spec_with("match", **SMALL["match"])
    assert store.find(spec) and store.find(spec, split_seed=7) is None


def test_tuning_saves_the_forest_it_reports(spark, sf001):
    rows = catalog.tune_match_model(spark, sf001, grid=[(2, None, 2, 1), (2, None, 5, 1), (2, 2, 2, 1)], folds=2).collect()
    best = [r for r in rows if r.is_best]
    assert len(best) == 1 and best[0].mean_accuracy == max(r.mean_accuracy for r in rows)
    depth = 30 if best[0].max_depth is None else best[0].max_depth
    spec = M.MATCH_FOREST.with_params(numTrees=2, maxDepth=depth, minInstancesPerNode=1)
    saved = ModelStore(spark, sf001).load(spec).pipeline.stages[-1]
    assert saved.getNumTrees == 2 and saved.getOrDefault("maxDepth") == depth


def test_a_refreshed_league_predicts_every_unplayed_match(spark, sf001):
    lg = catalog._league(spark, sf001)
    rows = {r.match_id: r for r in catalog.refresh_league(spark, sf001, **SMALL).collect()}
    base = f"{ModelStore(spark, sf001).base}/league-refreshed"
    folder = f"{base}/{sorted(os.listdir(base))[-1]}"
    after = catalog.feed.after_feed(lg, spark.read.parquet(f"{folder}/feed/differences"), f"{folder}/feed")
    left = after.fixtures.where("(team1_score is null or team2_score is null) and team1_id <> team2_id").collect()
    assert set(rows) == {r.match_id for r in left}
    stored = {r.match_id for r in after.predictions.collect()}
    for f in left:
        r = rows[f.match_id]
        assert (r.match_date, r.team1_id, r.team2_id, r.reused) == (f.match_date, f.team1_id, f.team2_id, f.match_id in stored)
        if not r.reused:
            assert r.team1_win_probability + r.team2_win_probability == pytest.approx(1)
            assert r.predicted_winner_id in (f.team1_id, f.team2_id)
            assert r.confidence == max(r.team1_win_probability, r.team2_win_probability)
    added = spark.read.parquet(f"{folder}/predictions-added")
    assert added.count() == sum(not r.reused for r in rows.values()) and added.where("reasoning is null").count() == 0
    assert ModelStore(spark, sf001, f"{folder}/models").holdout(training.spec_with("score", maxIter=4)) is not None
