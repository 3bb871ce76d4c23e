"""The job catalogue: every job as a function of (spark, tables_root).

Each function reads the league store under ``tables_root`` (a folder of
Parquet tables named after the stored tables) and returns a lazy DataFrame.
Nothing here collects fact rows to the driver.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import browse, drift, duplicates, estimates, history, integrity, metrics, roster, stats, streaks
from crease.operators import features as feat
from crease.operators import fixtures as fx
from crease.operators import performances as perf
from crease.operators import requests as req
from crease.plans import evaluation, factors, feed, modeling, profiles, ratings, refresh, seasons, serving, training
from crease.plans.store import ModelStore, lasting_folder, load_model, store_id
from crease.sources import changes as chg
from crease.sources import sinks
from crease.sources.tables import League
from crease.sources.tables import scan_tables as _scan
from crease.streaming.live_form import run_live_form
from crease.streaming.match_requests import run_first_requests


def _league(spark: SparkSession, root: str) -> League:
    return League(spark, root)


def _performances(lg: League) -> DataFrame:
    return perf.union_disciplines(lg.scorecards, lg.fixtures)


# --- reshaping -------------------------------------------------------------

def union_disciplines(spark: SparkSession, root: str) -> DataFrame:
    return _performances(_league(spark, root))


def split_by_discipline(spark: SparkSession, root: str, discipline: str = "batting") -> DataFrame:
    return perf.split_by_discipline(_performances(_league(spark, root)), discipline)


def team_appearances(spark: SparkSession, root: str) -> DataFrame:
    return perf.team_appearances(_league(spark, root).fixtures)


def innings_rows(spark: SparkSession, root: str) -> DataFrame:
    return perf.innings_rows(_league(spark, root).fixtures)


def scan_tables(spark: SparkSession, root: str) -> DataFrame:
    return _scan(spark, root, "fixtures")


# --- team statistics ------------------------------------------------------------

def team_win_rate(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return stats.team_win_rate(lg.teams, perf.team_appearances(lg.fixtures))


def team_home_advantage(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return stats.team_home_advantage(lg.teams, perf.team_appearances(lg.fixtures))


def team_scoring(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return stats.team_scoring(lg.teams, perf.team_appearances(lg.fixtures))


def team_recent_form(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    lg = _league(spark, root)
    return stats.team_recent_form(lg.teams, perf.team_appearances(lg.fixtures), n)


def team_profile(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    lg = _league(spark, root)
    return stats.team_profile(lg.teams, perf.team_appearances(lg.fixtures), n)


# --- player and venue statistics ----------------------------------------------

def player_batting_stats(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return stats.player_batting_stats(lg.players, _performances(lg))


def player_bowling_stats(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return stats.player_bowling_stats(lg.players, _performances(lg))


def player_experience(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return stats.player_experience(lg.players, _performances(lg))


def player_batting_form(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    lg = _league(spark, root)
    return stats.player_batting_form(lg.players, _performances(lg), n)


def player_bowling_form(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    lg = _league(spark, root)
    return stats.player_bowling_form(lg.players, _performances(lg), n)


def player_profile(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    lg = _league(spark, root)
    return stats.player_profile(lg.players, _performances(lg), n)


def venue_stats(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return stats.venue_stats(lg.fixtures, _performances(lg))


def unbeaten_runs(spark: SparkSession, root: str) -> DataFrame:
    """Each team's longest series of matches without defeat, and the one it is on now."""
    lg = _league(spark, root)
    return streaks.unbeaten_runs(lg.teams, lg.fixtures)


# --- fixture transforms and feature tables --------------------------------------


def default_toss(spark: SparkSession, root: str) -> DataFrame:
    return fx.default_toss(_league(spark, root).fixtures).select(
        "match_id", "toss_winner_id", "toss_decision", "toss_defaulted")


def repair_winner(spark: SparkSession, root: str) -> DataFrame:
    return fx.repair_winner(_league(spark, root).fixtures).select("match_id", "winner_id", "winner_repaired")


def match_labels(spark: SparkSession, root: str) -> DataFrame:
    return fx.match_labels(_league(spark, root).fixtures)


class Profiles:
    """Team, player and venue profiles over one league's played history."""

    def __init__(self, lg: League, n: int = 5):
        self.league = lg
        self.performances = _performances(lg)
        self.team = stats.team_profile(lg.teams, perf.team_appearances(lg.fixtures), n)
        self.player = stats.player_profile(lg.players, self.performances, n)
        self.venue = stats.venue_stats(lg.fixtures, self.performances)


def match_features(spark: SparkSession, root: str) -> DataFrame:
    p = Profiles(_league(spark, root))
    return feat.match_features(p.league.fixtures, p.team, p.venue).select(*feat.MATCH_FEATURE_COLUMNS)


def fixture_features(spark: SparkSession, root: str) -> DataFrame:
    p = Profiles(_league(spark, root))
    return feat.fixture_features(p.league.fixtures, p.team)


def score_features(spark: SparkSession, root: str) -> DataFrame:
    p = Profiles(_league(spark, root))
    return feat.score_features(p.league.fixtures, p.team, p.venue)


def player_match_context(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return feat.player_match_context(_performances(lg), lg.fixtures, lg.players).select(*feat.CONTEXT_COLUMNS)


def batting_features(spark: SparkSession, root: str) -> DataFrame:
    p = Profiles(_league(spark, root))
    ctx = feat.player_match_context(p.performances, p.league.fixtures, p.league.players)
    return feat.batting_features(ctx, p.player, p.team)


def bowling_features(spark: SparkSession, root: str) -> DataFrame:
    p = Profiles(_league(spark, root))
    ctx = feat.player_match_context(p.performances, p.league.fixtures, p.league.players)
    return feat.bowling_features(ctx, p.player, p.team)


def _asof_features(lg: League) -> DataFrame:
    return history.asof_match_features(lg.fixtures, lg.teams, _performances(lg))


def asof_match_features(spark: SparkSession, root: str) -> DataFrame:
    """Match features from what was known before each match, so that no result leaks into its own features."""
    return _asof_features(_league(spark, root)).drop("_winner_id")


# --- request feed ----------------------------------------------------------------


def _validated(lg: League) -> DataFrame:
    return req.validate_requests(lg.prediction_requests, lg.fixtures, lg.players)


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    return _validated(_league(spark, root)).select(*req.VALIDATE_COLUMNS)


def lookup_by_id(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return req.lookup_by_id(_validated(lg), lg.fixtures)


def reuse_predictions(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return req.reuse_predictions(_validated(lg), lg.predictions)


# --- browsing ----------------------------------------------------------------------


def filter_players(spark: SparkSession, root: str, team_id: int | None = None,
                   role: str | None = None) -> DataFrame:
    return browse.filter_players(_league(spark, root).players, team_id, role).select(
        "player_id", "name", "team_id", "role", "batting_style", "bowling_style", "nationality", "experience")


def filter_matches(spark: SparkSession, root: str, team_id: int | None = None,
                   venue_id: int | None = None) -> DataFrame:
    return browse.filter_matches(_league(spark, root).fixtures, team_id, venue_id).select(
        "match_id", "match_date", "venue_id", "team1_id", "team2_id", "winner_id", "team1_score", "team2_score")


def filter_scorecards(spark: SparkSession, root: str, player_id: int | None = None,
                      match_id: int | None = None) -> DataFrame:
    return browse.filter_scorecards(_league(spark, root).scorecards, player_id, match_id)


def filter_predictions(spark: SparkSession, root: str, match_id: int | None = None) -> DataFrame:
    return browse.filter_predictions(_league(spark, root).predictions, match_id).select(
        "prediction_id", "match_id", "predicted_winner_id", "team1_win_probability", "team2_win_probability",
        "confidence", "reasoning", "created_at")


def filter_player_predictions(spark: SparkSession, root: str, player_id: int | None = None,
                              match_id: int | None = None) -> DataFrame:
    return browse.filter_player_predictions(_league(spark, root).player_predictions, player_id, match_id).select(
        "player_prediction_id", "player_id", "match_id", "predicted_runs", "predicted_wickets", "confidence",
        "created_at")


def slice_rows(spark: SparkSession, root: str, offset: int = 0, limit: int = 100, page: int | None = None,
               team_id: int | None = None, venue_id: int | None = None) -> DataFrame:
    rows = browse.filter_matches(_league(spark, root).fixtures, team_id, venue_id)
    return browse.slice_rows(rows, "match_id", offset, limit, page).select(
        "match_id", "position", "match_date", "team1_id", "team2_id", "venue_id", "total_count")


def player_listing(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return browse.player_listing(lg.players, lg.teams)


def match_listing(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return browse.match_listing(lg.fixtures, lg.teams, lg.venues)


def _match_label(lg: League) -> DataFrame:
    return browse.match_labels(lg.fixtures, lg.teams, lg.venues)


def scorecard_listing(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return browse.scorecard_listing(lg.scorecards, lg.players, _match_label(lg))


def prediction_listing(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return browse.prediction_listing(lg.predictions, lg.teams, _match_label(lg))


def player_prediction_listing(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return browse.player_prediction_listing(lg.player_predictions, lg.players, _match_label(lg))


def display_labels(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return browse.display_labels(lg.teams, lg.players, lg.venues, lg.fixtures, lg.scorecards,
                                 lg.predictions, lg.player_predictions)


# --- estimates and explanations ------------------------------------------------------


def score_interval(spark: SparkSession, root: str) -> DataFrame:
    return estimates.score_interval(_league(spark, root).fixtures)


def runs_interval(spark: SparkSession, root: str) -> DataFrame:
    return estimates.runs_interval(_league(spark, root).scorecards)


def wickets_interval(spark: SparkSession, root: str) -> DataFrame:
    return estimates.wickets_interval(_league(spark, root).scorecards)


def match_outcome(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return estimates.match_outcome(lg.predictions, lg.fixtures)


def explanation_prompts(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return estimates.explanation_prompts(lg.predictions, lg.fixtures)


def explanation_sections(spark: SparkSession, root: str) -> DataFrame:
    return estimates.explanation_sections(_league(spark, root).predictions)


# --- metrics of stored predictions ------------------------------------------------------


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return metrics.classification_metrics(metrics.match_prediction_rows(lg.predictions, lg.fixtures))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return metrics.classification_report(metrics.match_prediction_rows(lg.predictions, lg.fixtures))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return metrics.regression_metrics(metrics.score_prediction_pairs(lg.predictions, lg.fixtures))


def player_prediction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    pairs = metrics.player_prediction_pairs(lg.player_predictions, lg.scorecards, lg.fixtures)
    return metrics.regression_metrics(pairs, group_by=["model"])


def grade_metrics(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    values = metrics.stored_metric_values(lg.predictions, lg.player_predictions, lg.scorecards, lg.fixtures)
    return metrics.grade_metrics(values, spark)


def prediction_calibration(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return metrics.prediction_calibration(lg.predictions, lg.fixtures)


# --- integrity -------------------------------------------------------------------------


def integrity_check(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return integrity.integrity_check({t: lg.table(t) for t in integrity.CHECKED_TABLES})


def duplicate_players(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of players whose names differ by case, accents, padding or one typing error at most."""
    lg = _league(spark, root)
    return duplicates.duplicate_players(lg.players, lg.scorecards)


def clean_scorecards(spark: SparkSession, root: str) -> DataFrame:
    """Scorecards that were typed in again under a new key; a new snapshot is written without them."""
    lg, folder = _league(spark, root), _job_folder(spark, root, "scorecards-cleaned")
    double = _write_table(duplicates.double_entries(lg.scorecards), folder, "double_entries")
    _write_table(lg.scorecards.dropDuplicates(["scorecard_id"]).join(double, "scorecard_id", "left_anti"), folder, "scorecards")
    return double


# --- change feed ---------------------------------------------------------------------------


def ingest_json(spark: SparkSession, root: str) -> DataFrame:
    return chg.ingest_json(_league(spark, root).change_requests)


def _job_folder(spark: SparkSession, root: str, kind: str) -> str:
    """A new output folder of this league's job store."""
    return ModelStore(spark, root).new_folder(kind)


def _write_validated(validated: DataFrame, folder: str) -> DataFrame:
    """Write validated changes once, split by ``accepted``: the ``accepted=false`` part is the quarantine."""
    validated.write.partitionBy("accepted").parquet(folder)
    return validated.sparkSession.read.schema(validated.schema).parquet(folder)


def validate_records(spark: SparkSession, root: str) -> DataFrame:
    """Team and player changes accepted or rejected with reasons; rejected ones are written to quarantine."""
    lg = _league(spark, root)
    validated = chg.validate_records(lg.change_requests, lg.teams, lg.players, lg.venues)
    written = _write_validated(validated, _job_folder(spark, root, "validated-records"))
    return written.select("change_id", "entity", "accepted", "reasons")


def validate_match_records(spark: SparkSession, root: str) -> DataFrame:
    """Match changes accepted or rejected with reasons; rejected ones are written to quarantine."""
    lg = _league(spark, root)
    validated = chg.validate_match_records(lg.change_requests, lg.fixtures, lg.teams, lg.venues)
    written = _write_validated(validated, _job_folder(spark, root, "validated-matches"))
    return written.select("change_id", "action", "accepted", "reasons")


def validate_scorecard_records(spark: SparkSession, root: str) -> DataFrame:
    """Venue and scorecard changes accepted or rejected with reasons; rejected ones are written to quarantine."""
    written = _write_validated(_validated_scorecards(_league(spark, root)),
                               _job_folder(spark, root, "validated-scorecards"))
    return written.select("change_id", "entity", "accepted", "reasons")


def _validated_scorecards(lg: League) -> DataFrame:
    return chg.validate_scorecard_records(lg.change_requests, lg.venues, lg.players, lg.fixtures, lg.scorecards)


def _write_table(rows: DataFrame, folder: str, table: str) -> DataFrame:
    """Write a new snapshot of a table once and read it back."""
    rows.write.parquet(f"{folder}/{table}.parquet")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{table}.parquet")


def record_results(spark: SparkSession, root: str) -> DataFrame:
    """Fixtures after accepted updates and patches (tosses, scores, winners, dates), written as a new snapshot."""
    lg = _league(spark, root)
    validated = chg.validate_match_records(lg.change_requests, lg.fixtures, lg.teams, lg.venues)
    return _write_table(chg.set_fields(lg.fixtures.dropDuplicates(["match_id"]), validated, "match"),
                        _job_folder(spark, root, "results-recorded"), "fixtures")


def sync_players(spark: SparkSession, root: str) -> DataFrame:
    """Players after accepted edits, with accepted new players, written as a new snapshot."""
    lg = _league(spark, root)
    validated = chg.validate_records(lg.change_requests, lg.teams, lg.players, lg.venues)
    return _write_table(chg.sync_rows(lg.players, validated.where(F.col("entity") == "player"), "player"),
                        _job_folder(spark, root, "players-synced"), "players")


def sync_scorecards(spark: SparkSession, root: str) -> DataFrame:
    """Scorecards after accepted corrections, with accepted new entries, written as a new snapshot."""
    lg = _league(spark, root)
    validated = _validated_scorecards(lg).where(F.col("entity") == "scorecard")
    return _write_table(chg.sync_rows(lg.scorecards, validated, "scorecard"),
                        _job_folder(spark, root, "scorecards-synced"), "scorecards")


def append_records(spark: SparkSession, root: str) -> DataFrame:
    """New fixtures from accepted creates, after writing a new snapshot of all fixtures.

    Keys are computed from the stored table, so a rerun gives the same keys.
    """
    lg = _league(spark, root)
    rows = chg.append_records(lg.change_requests, lg.fixtures, lg.teams, lg.venues)
    folder = _job_folder(spark, root, "fixtures-appended")
    rows.write.parquet(f"{folder}/added")
    added = spark.read.schema(rows.schema).parquet(f"{folder}/added")
    lg.fixtures.unionByName(added.select(*lg.fixtures.columns)).write.parquet(f"{folder}/fixtures")
    return added


def update_records(spark: SparkSession, root: str) -> DataFrame:
    """Teams after accepted updates and patches, written as a new snapshot with a report of unknown targets."""
    lg = _league(spark, root)
    validated = chg.validate_records(lg.change_requests, lg.teams, lg.players, lg.venues)
    updated = chg.update_records(lg.teams, validated)
    folder = _job_folder(spark, root, "teams-updated")
    updated.write.parquet(f"{folder}/teams")
    chg.unknown_targets(validated.where(F.col("entity") == "team")).write.parquet(f"{folder}/unknown_targets")
    return spark.read.schema(updated.schema).parquet(f"{folder}/teams")


def cascade_delete(spark: SparkSession, root: str) -> DataFrame:
    """Rows removed by delete changes, transitively; new snapshots of the tables that change are written without them."""
    lg = _league(spark, root)
    tables = {t: lg.table(t) for t in chg.ENTITY_TABLES.values()} | {
        "predictions": lg.predictions, "player_predictions": lg.player_predictions}
    folder = _job_folder(spark, root, "after-delete")
    perf.widen_shuffles(spark, lg.scorecards.count())
    # the removed keys are few; materialise them once for the result and all snapshots
    removed = chg.cascade_delete(lg.change_requests, tables).checkpoint()
    changed = {r.table_name for r in removed.select("table_name").distinct().collect()}
    if "venues" in changed:
        changed.add("teams")  # their home venue may be gone
    after = chg.after_delete(lg.change_requests, tables, chg.removed_by_table(removed))
    for name in sorted(changed):
        after[name].write.parquet(f"{folder}/{name}.parquet")
    return removed


def apply_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """What the whole change feed changes in every table, after writing new snapshots of the changed ones."""
    return feed.apply_change_feed(spark, _league(spark, root), _job_folder(spark, root, "feed-applied"))


def roster_history(spark: SparkSession, root: str) -> DataFrame:
    """Which team each player belonged to and when, and how many matches the player played in each stint."""
    lg = _league(spark, root)
    validated = chg.validate_records(lg.change_requests, lg.teams, lg.players, lg.venues).where(F.col("entity") == "player")
    return roster.roster_history(lg.players, validated, lg.scorecards, lg.fixtures)


def update_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Every team and player statistic that the change feed moves, after writing the updated profiles."""
    lg, folder = _league(spark, root), _job_folder(spark, root, "profiles-updated")
    stored = profiles.stored_profiles(lg, f"{ModelStore(spark, root).base}/stored-profiles")
    differences = feed.apply_change_feed(spark, lg, f"{folder}/feed")
    return profiles.update_profiles(lg, feed.after_feed(lg, differences, f"{folder}/feed"), differences, stored, folder)


def export_json(spark: SparkSession, root: str) -> DataFrame:
    """Each fixture as a JSON object with names, also written as JSON-lines files."""
    lg = _league(spark, root)
    objects = sinks.export_json(lg.fixtures, lg.teams, lg.venues)
    sinks.write_json_lines(objects, _job_folder(spark, root, "fixtures-json"))
    return objects


# --- models -------------------------------------------------------------------------------


def holdout_split(spark: SparkSession, root: str, seed: int = 42, fraction: float = 0.2) -> DataFrame:
    return modeling.holdout_split(_league(spark, root).fixtures, seed, fraction)


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    return modeling.one_hot_encode(_league(spark, root).fixtures, "pitch_type")


def standardize(spark: SparkSession, root: str) -> DataFrame:
    return modeling.standardize(_league(spark, root).fixtures)


def _test_scores(spark: SparkSession, root: str, name: str, columns: list[str], **params) -> DataFrame:
    return training.fit_or_load(spark, root, name, **params).test_scores().select(*columns)


def train_match_model(spark: SparkSession, root: str, **params) -> DataFrame:
    """Test matches with label, team1-win probability and predicted class; the holdout accuracy is saved with the model."""
    return _test_scores(spark, root, "match", ["match_id", "label", "probability", "prediction"], **params)


def train_score_model(spark: SparkSession, root: str, **params) -> DataFrame:
    """Test innings with final score and raw estimate; holdout MAE, RMSE and R-squared are saved with the model."""
    return _test_scores(spark, root, "score", ["match_id", "batting_team_id", "final_score", "prediction"],
                        **params)


def train_batting_model(spark: SparkSession, root: str, **params) -> DataFrame:
    return _test_scores(spark, root, "batting", ["scorecard_id", "runs_scored", "prediction"], **params)


def train_bowling_model(spark: SparkSession, root: str, **params) -> DataFrame:
    return _test_scores(spark, root, "bowling", ["scorecard_id", "wickets_taken", "prediction"], **params)


def train_all_models(spark: SparkSession, root: str, **params_by_model) -> DataFrame:
    metrics_df, _ = training.train_all_models(spark, root, **params_by_model)
    return metrics_df


def tune_match_model(spark: SparkSession, root: str, **kwargs) -> DataFrame:
    return training.tune_match_model(spark, root, **kwargs)


def model_roundtrip(spark: SparkSession, root: str, **params_by_model) -> DataFrame:
    """Each model saved to its own folder, reloaded, and its test rows scored by both."""
    store = ModelStore(spark, root)
    parts = []
    for name, fitted in training.fit_or_load_all(spark, root, tuple(modeling.SPECS), store, **params_by_model).items():
        path = store.save(fitted.model, store.new_folder(f"roundtrip-{name}"))
        loaded = load_model(spark, path, fitted.model.spec)
        test = fitted.split.test
        first = fitted.model.score(test).select(*test.columns, F.col("prediction").alias("_saved"))
        parts.append(loaded.score(first).agg(
            F.count(F.lit(1)).alias("rows_scored"),
            F.count_if(~F.equal_null(F.col("_saved"), F.col("prediction"))).alias("rows_differing"),
        ).select(F.lit(name).alias("model"), F.lit(fitted.model.discipline).cast("string").alias("discipline"),
                 "rows_scored", "rows_differing"))
    return reduce(DataFrame.unionByName, parts)


def backtest_match_model(spark: SparkSession, root: str, first_season: int = 2024, **params) -> DataFrame:
    """The match model's accuracy in each season when fitted on earlier ones, with every test match's probability kept."""
    return seasons.backtest_match_model(spark, _asof_features(_league(spark, root)), _job_folder(spark, root, "backtest"),
                                        first_season, **params)


def forecast_season(spark: SparkSession, root: str, now: _dt.datetime | None = None, **params) -> DataFrame:
    """Expected wins by season's end, from the saved match model's chances in every scheduled fixture."""
    lg = _league(spark, root)
    model = training.fit_or_load(spark, root, "match", **params).model
    return seasons.forecast_season(lg.fixtures, stats.team_profile(lg.teams, perf.team_appearances(lg.fixtures)), model, now)


def season_win_odds(spark: SparkSession, root: str, now: _dt.datetime | None = None, **params) -> DataFrame:
    """The chance of every number of wins that each team can still end the season with."""
    lg = _league(spark, root)
    model = training.fit_or_load(spark, root, "match", **params).model
    return seasons.season_win_odds(lg.fixtures, stats.team_profile(lg.teams, perf.team_appearances(lg.fixtures)), model, now)


def prediction_factors(spark: SparkSession, root: str, **params) -> DataFrame:
    """How much each input moved the saved match model's score for every scheduled fixture."""
    model = training.fit_or_load(spark, root, "match", **params).model
    return factors.prediction_factors(fixture_features(spark, root), model)


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the match model's serving inputs have moved from its training rows."""
    p = Profiles(_league(spark, root))
    trained = feat.match_features(p.league.fixtures, p.team, p.venue).where("_winner_id is not null")
    return drift.column_drift(trained, feat.fixture_features(p.league.fixtures, p.team), drift.TEAM_STATISTICS, drift.MATCH_CONDITIONS)


def player_ratings(spark: SparkSession, root: str, penalty: float = ratings.PENALTY) -> DataFrame:
    """Runs per innings that each batter is worth against an average opponent at an average ground."""
    lg = _league(spark, root)
    return ratings.player_ratings(feat.player_match_context(_performances(lg), lg.fixtures, lg.players), penalty)


def team_strength(spark: SparkSession, root: str) -> DataFrame:
    """Each team's strength from whom it beat and lost to."""
    return ratings.team_strength(_league(spark, root).fixtures)


# --- serving, evaluation and refresh -------------------------------------------------------


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def player_request_features(spark: SparkSession, root: str) -> DataFrame:
    inputs = serving.serving_inputs(spark, root)
    return serving.player_request_rows(inputs).select(*feat.PLAYER_REQUEST_FEATURE_COLUMNS)


def predict_scores(spark: SparkSession, root: str, **params) -> DataFrame:
    model = training.fit_or_load(spark, root, "score", **params).model
    return serving.predict_scores(serving.serving_inputs(spark, root), model)


def predict_matches(spark: SparkSession, root: str, run_time: _dt.datetime | None = None, client=None,
                    **params_by_model) -> DataFrame:
    """Answer match requests: reuse stored predictions, score and explain the rest, append them."""
    models = training.fit_or_load_all(spark, root, ("match", "score"), **params_by_model)
    inputs = serving.serving_inputs(spark, root)
    log = serving.AppendLog(inputs.league.predictions, lasting_folder(spark, root, "appended/predictions"))
    answer, new_rows = serving.predict_matches(inputs, log.current(spark), models["match"].model, models["score"].model,
                                               run_time or _now(), client)
    log.append(new_rows)
    return answer


def predict_players(spark: SparkSession, root: str, run_time: _dt.datetime | None = None, client=None,
                    **params_by_model) -> DataFrame:
    """Answer player requests: reuse stored predictions, score and explain the rest, append them."""
    fitted = training.fit_or_load_all(spark, root, ("batting", "bowling"), **params_by_model)
    models = {d: f.model for d, f in fitted.items()}
    inputs = serving.serving_inputs(spark, root)
    log = serving.AppendLog(inputs.league.player_predictions, lasting_folder(spark, root, "appended/player_predictions"))
    answer, new_rows = serving.predict_players(inputs, log.current(spark), models, run_time or _now(), client)
    log.append(new_rows)
    return answer.select("player_prediction_id", "match_id", "player_id", "performance_type", "predicted_runs",
                         "predicted_wickets", "confidence", "reasoning", "created_at", "reused")


def evaluate_all_models(spark: SparkSession, root: str, report_time: _dt.datetime | None = None,
                        **params_by_model) -> DataFrame:
    return evaluation.evaluate_all_models(spark, root, report_time, **params_by_model)


def refresh_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Teams with refreshed statistics, after writing new snapshots of teams, players and venues."""
    store = ModelStore(spark, root)
    paths = refresh.write_refreshed(_league(spark, root), store.new_folder("refreshed"))
    return spark.read.parquet(paths["teams"])


def refresh_league(spark: SparkSession, root: str, run_time: _dt.datetime | None = None, client=None, **params_by_model) -> DataFrame:
    """A prediction for every unplayed match, after the change feed, refreshed statistics and newly fitted models."""
    return refresh.refresh_league(_league(spark, root), _job_folder(spark, root, "league-refreshed"), run_time or _now(), client,
                                  **params_by_model)


def stream_match_requests(spark: SparkSession, root: str) -> DataFrame:
    """Matches needing a prediction, from the request feed read as a stream (exactly once across restarts)."""
    lg = _league(spark, root)
    return run_first_requests(lg.prediction_requests, lg.fixtures, lg.players, lg.predictions,
                              lasting_folder(spark, root, "streams/match-requests"))


def live_team_form(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Every team's recent form after all results and corrections of the change feed, read as a stream."""
    lg = _league(spark, root)
    state = store_id(spark, root, ("fixtures", "teams", "venues"))
    return run_live_form(lg.change_requests, lg.fixtures, lg.teams, lg.venues,
                         lasting_folder(spark, root, f"streams/team-form-{state}-{n}"), n)


def head_to_head(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Each team's record against each opponent it met, with the win share of their last n meetings."""
    return stats.head_to_head(perf.team_appearances(_league(spark, root).fixtures), n)


def toss_impact(spark: SparkSession, root: str) -> DataFrame:
    """How often the toss winner wins, per venue and toss decision."""
    return stats.toss_impact(_league(spark, root).fixtures)


def explain_predictions(spark: SparkSession, root: str, client=None) -> DataFrame:
    """Each stored match prediction with its prompt and a generated explanation (the client's text or a notice)."""
    lg = _league(spark, root)
    prompts = estimates.explanation_prompts(lg.predictions, lg.fixtures)
    return serving.explain_predictions(prompts, "prompt", client)
