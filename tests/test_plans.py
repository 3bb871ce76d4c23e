"""Physical-plan checks: the data jobs stay in the JVM, never pair rows up, trim last-N windows
before the shuffle and read only the columns they use."""

import contextlib
import io

import pytest

from crease.operators import features
from crease.operators import performances as perf
from crease.plans import catalog
from crease.sources.tables import League

DATA_JOBS = [
    "scan_tables", "union_disciplines", "split_by_discipline", "team_appearances", "innings_rows",
    "team_win_rate", "team_home_advantage", "team_scoring", "team_recent_form", "team_profile",
    "player_batting_stats", "player_bowling_stats", "player_experience", "player_batting_form",
    "player_bowling_form", "player_profile", "venue_stats", "default_toss", "repair_winner", "match_labels",
    "match_features", "fixture_features", "score_features", "player_match_context", "batting_features",
    "bowling_features", "validate_requests", "lookup_by_id", "reuse_predictions", "filter_players",
    "filter_matches", "filter_scorecards", "filter_predictions", "filter_player_predictions", "slice_rows",
    "player_listing", "match_listing", "scorecard_listing", "prediction_listing", "player_prediction_listing",
    "display_labels", "score_interval", "runs_interval", "wickets_interval", "match_outcome",
    "explanation_prompts", "explanation_sections", "classification_metrics", "classification_report",
    "regression_metrics", "player_prediction_accuracy", "grade_metrics", "integrity_check", "ingest_json",
    "validate_records", "validate_match_records", "update_records", "cascade_delete", "export_json",
    "player_request_features", "holdout_split", "standardize", "head_to_head", "toss_impact",
    "asof_match_features", "prediction_calibration",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", DATA_JOBS)
def test_data_jobs_stay_in_the_jvm_and_never_pair_rows(spark, sf001, name):
    plan = plan_of(getattr(catalog, name)(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in plan]
    assert not [n for n in PAIRING_NODES if n in plan]


@pytest.mark.parametrize("name", ["team_profile", "player_profile", "team_recent_form", "player_batting_form",
                                  "head_to_head"])
def test_last_n_windows_are_trimmed_before_the_shuffle(spark, sf001, name):
    plan = plan_of(getattr(catalog, name)(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_used_columns(spark, sf001):
    plan = plan_of(catalog.player_profile(spark, sf001))
    scorecard_scans = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "runs_conceded" in line]
    assert scorecard_scans and all("fours" not in s and "sixes" not in s for s in scorecard_scans)
    fixture_scans = [line for line in plan_of(catalog.team_profile(spark, sf001)).splitlines()
                     if line.startswith("ReadSchema") and "team1_score" in line]
    assert fixture_scans and all("pitch_type" not in s for s in fixture_scans)


def test_filters_reach_the_scan(spark, sf001):
    plan = plan_of(catalog.filter_matches(spark, sf001, team_id=3, venue_id=7))
    assert "PushedFilters: [" in plan and "EqualTo(venue_id,7)" in plan


def test_feature_jobs_shuffle_scorecards_once(spark, sf001):
    df = catalog.batting_features(spark, sf001)
    df.collect()
    final = plan_of(df).split("== Initial Plan ==")[0]
    assert "== Final Plan ==" in final and "ReusedExchange" in final


def test_score_features_join_no_match_to_itself(spark, sf001):
    lg = catalog._league(spark, sf001)
    profile = spark.createDataFrame([], "team_id long, avg_score double, avg_economy double, recent_form double")
    venues = spark.createDataFrame([], "venue_id long, avg_score double")
    plan = plan_of(features.score_features(lg.fixtures, profile, venues))
    assert not [line for line in plan.splitlines() if line.startswith("Left keys") and "match_id" in line]


def test_deep_pages_sort_only_their_own_blocks(spark, sf001):
    plan = plan_of(catalog.slice_rows(spark, sf001, offset=2000, limit=10))
    assert "TakeOrderedAndProject" not in plan and "GlobalLimit" not in plan


def test_a_delete_rewrites_only_tables_that_change(spark, sf001, monkeypatch, tmp_path):
    monkeypatch.setattr(catalog, "_job_folder", lambda *_: str(tmp_path / "run"))
    removed = {r.table_name for r in catalog.cascade_delete(spark, sf001).collect()}
    written = {p.name.removesuffix(".parquet") for p in (tmp_path / "run").iterdir()}
    assert written == removed | ({"teams"} if "venues" in removed else set())


@pytest.mark.parametrize("job", [catalog.player_batting_form, catalog.cascade_delete])
def test_shuffles_widen_with_the_number_of_scorecards(spark, sf001, monkeypatch, job):
    setting, size = "spark.sql.shuffle.partitions", League(spark, sf001).scorecards.count()
    merged = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = {name: spark.conf.get(name) for name in (setting, merged)}
    try:
        spark.conf.set(setting, "2")
        monkeypatch.setattr(perf, "ROWS_PER_TASK", 10_000)
        job(spark, sf001)
        assert int(spark.conf.get(setting)) == -(-size // 10_000) > 2
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
