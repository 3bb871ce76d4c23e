"""Browsing the stored tables: filters, listings with display names, labels and paging.

Filters take optional parameters; only ``None`` disables one, so 0 is a real
id.  Given filters combine with AND and reach the Parquet scan as pushed
filters.  Listings left-join the referenced dimension rows by key; a missing
row gives NULL names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAGE_SIZE = 10
#: Keys that are counted together to find a page.
KEY_BLOCK = 10_000
DEFAULT_OFFSET, DEFAULT_LIMIT = 0, 100


def _where_all(df: DataFrame, conditions: list[Column]) -> DataFrame:
    if not conditions:
        return df
    return df.where(reduce(lambda a, b: a & b, conditions))


def filter_players(players: DataFrame, team_id: int | None = None, role: str | None = None) -> DataFrame:
    conds = []
    if team_id is not None:
        conds.append(F.col("team_id") == F.lit(team_id))
    if role is not None:
        conds.append(F.col("role") == F.lit(role))
    return _where_all(players, conds)


def filter_matches(fixtures: DataFrame, team_id: int | None = None, venue_id: int | None = None) -> DataFrame:
    """Fixtures with the team on either side (each fixture once), optionally at one venue."""
    conds = []
    if team_id is not None:
        conds.append((F.col("team1_id") == F.lit(team_id)) | (F.col("team2_id") == F.lit(team_id)))
    if venue_id is not None:
        conds.append(F.col("venue_id") == F.lit(venue_id))
    return _where_all(fixtures, conds)


def filter_scorecards(scorecards: DataFrame, player_id: int | None = None,
                      match_id: int | None = None) -> DataFrame:
    conds = []
    if player_id is not None:
        conds.append(F.col("player_id") == F.lit(player_id))
    if match_id is not None:
        conds.append(F.col("match_id") == F.lit(match_id))
    return _where_all(scorecards, conds)


def filter_predictions(predictions: DataFrame, match_id: int | None = None) -> DataFrame:
    return _where_all(predictions, [] if match_id is None else [F.col("match_id") == F.lit(match_id)])


def filter_player_predictions(player_predictions: DataFrame, player_id: int | None = None,
                              match_id: int | None = None) -> DataFrame:
    return filter_scorecards(player_predictions, player_id, match_id)


def slice_rows(rows: DataFrame, key: str = "match_id", offset: int = DEFAULT_OFFSET,
               limit: int = DEFAULT_LIMIT, page: int | None = None) -> DataFrame:
    """One page of rows in the order of their numeric key with its 1-based position and the total count.

    Rows are counted by blocks of keys.  Only the blocks that the page lies in are
    sorted, so a page far behind costs no more than the first one.
    """
    if page is not None:
        if page < 1:
            raise ValueError("page numbers start at 1")
        offset, limit = PAGE_SIZE * (page - 1), PAGE_SIZE
    if offset < 0 or limit < 0:
        raise ValueError("offset and limit must not be negative")
    total = rows.select(F.count(F.lit(1))).scalar()
    block = F.floor(F.col(key) / KEY_BLOCK)
    counts = rows.groupBy(block.alias("_block")).agg(F.count(F.lit(1)).alias("_rows"))
    before = counts.withColumn("_before", F.sum("_rows").over(Window.orderBy("_block")) - F.col("_rows"))  # a row for each block
    wanted = before.where((F.col("_before") < offset + limit) & (F.col("_before") + F.col("_rows") > offset)).drop("_rows")
    position = F.col("_before") + F.row_number().over(Window.partitionBy("_block").orderBy(key))
    return (rows.withColumn("_block", block).join(wanted, "_block").withColumn("position", position.cast("long"))
            .where((F.col("position") > offset) & (F.col("position") <= offset + limit))
            .drop("_block", "_before").withColumn("total_count", total))


# ---------------------------------------------------------------------------
# Listings and labels
# ---------------------------------------------------------------------------

def _names(df: DataFrame, key: str, name: str, alias_key: str, alias_name: str) -> DataFrame:
    return df.select(F.col(key).alias(alias_key), F.col(name).alias(alias_name))


def player_listing(players: DataFrame, teams: DataFrame) -> DataFrame:
    return players.join(_names(teams, "team_id", "name", "team_id", "team_name"), "team_id", "left").select(
        "player_id", "name", "team_id", "role", "team_name")


def match_listing(fixtures: DataFrame, teams: DataFrame, venues: DataFrame) -> DataFrame:
    return (fixtures
            .join(_names(teams, "team_id", "name", "team1_id", "team1_name"), "team1_id", "left")
            .join(_names(teams, "team_id", "name", "team2_id", "team2_name"), "team2_id", "left")
            .join(_names(venues, "venue_id", "name", "venue_id", "venue_name"), "venue_id", "left")
            .select("match_id", "match_date", "team1_id", "team2_id", "venue_id", "winner_id",
                    "team1_name", "team2_name", "venue_name"))


def match_labels(fixtures: DataFrame, teams: DataFrame, venues: DataFrame) -> DataFrame:
    """(match_id, label): 'SHORT1 vs SHORT2 at VENUE on yyyy-MM-dd', NULL when a part is missing."""
    rows = (fixtures.select("match_id", "team1_id", "team2_id", "venue_id", "match_date")
            .join(_names(teams, "team_id", "short_name", "team1_id", "_s1"), "team1_id", "left")
            .join(_names(teams, "team_id", "short_name", "team2_id", "_s2"), "team2_id", "left")
            .join(_names(venues, "venue_id", "name", "venue_id", "_v"), "venue_id", "left"))
    label = F.concat(F.col("_s1"), F.lit(" vs "), F.col("_s2"), F.lit(" at "), F.col("_v"), F.lit(" on "),
                     F.date_format(F.col("match_date"), "yyyy-MM-dd"))
    return rows.select("match_id", label.alias("label"))


def player_labels(players: DataFrame, teams: DataFrame) -> DataFrame:
    """(player_id, label, name): 'NAME (SHORT)' with the team's short name."""
    rows = players.select("player_id", "name", "team_id").join(
        _names(teams, "team_id", "short_name", "team_id", "_short"), "team_id", "left")
    return rows.select("player_id", F.concat(F.col("name"), F.lit(" ("), F.col("_short"), F.lit(")")).alias("label"),
                       "name")


def scorecard_listing(scorecards: DataFrame, players: DataFrame, match_label: DataFrame) -> DataFrame:
    sc = scorecards.dropDuplicates(["scorecard_id"])
    return (sc.join(players.select("player_id", F.col("name").alias("player_name")), "player_id", "left")
            .join(match_label.withColumnRenamed("label", "match_details"), "match_id", "left")
            .select("scorecard_id", "player_id", "match_id", "runs_scored", "wickets_taken",
                    "player_name", "match_details"))


def prediction_listing(predictions: DataFrame, teams: DataFrame, match_label: DataFrame) -> DataFrame:
    return (predictions
            .join(match_label.withColumnRenamed("label", "match_details"), "match_id", "left")
            .join(_names(teams, "team_id", "name", "predicted_winner_id", "predicted_winner_name"),
                  "predicted_winner_id", "left")
            .select("prediction_id", "match_id", "predicted_winner_id", "confidence", "created_at",
                    "match_details", "predicted_winner_name"))


def player_prediction_listing(player_predictions: DataFrame, players: DataFrame,
                              match_label: DataFrame) -> DataFrame:
    return (player_predictions
            .join(players.select("player_id", F.col("name").alias("player_name")), "player_id", "left")
            .join(match_label.withColumnRenamed("label", "match_details"), "match_id", "left")
            .select("player_prediction_id", "player_id", "match_id", "predicted_runs", "predicted_wickets",
                    "confidence", "player_name", "match_details"))


def display_labels(teams: DataFrame, players: DataFrame, venues: DataFrame, fixtures: DataFrame,
                   scorecards: DataFrame, predictions: DataFrame, player_predictions: DataFrame) -> DataFrame:
    """Every entity's display label as (entity, entity_id, label)."""
    m = match_labels(fixtures, teams, venues)
    p = player_labels(players, teams)

    def out(df: DataFrame, entity: str, key: str, label: Column) -> DataFrame:
        return df.select(F.lit(entity).alias("entity"), F.col(key).alias("entity_id"), label.alias("label"))

    player_names = players.select("player_id", F.col("name").alias("_pname"))
    sc = (scorecards.select("scorecard_id", "player_id", "match_id").dropDuplicates(["scorecard_id"])
          .join(player_names, "player_id", "left").join(m, "match_id", "left"))
    pp = (player_predictions.select("player_prediction_id", "player_id", "match_id")
          .join(player_names, "player_id", "left").join(m, "match_id", "left"))
    return reduce(DataFrame.unionByName, [
        out(teams, "team", "team_id", F.col("name")),
        out(p, "player", "player_id", F.col("label")),
        out(venues, "venue", "venue_id", F.concat(F.col("name"), F.lit(", "), F.col("city"))),
        out(m, "match", "match_id", F.col("label")),
        out(sc, "scorecard", "scorecard_id", F.concat(F.col("_pname"), F.lit(" in "), F.col("label"))),
        out(predictions.join(m, "match_id", "left"), "prediction", "prediction_id",
            F.concat(F.lit("Prediction for "), F.col("label"))),
        out(pp, "player_prediction", "player_prediction_id",
            F.concat(F.lit("Prediction for "), F.col("_pname"), F.lit(" in "), F.col("label"))),
    ])


# ---------------------------------------------------------------------------
# DuckDB statements of the same tables
# ---------------------------------------------------------------------------

FILTER_PLAYERS_SQL = ("SELECT player_id, name, team_id, role, batting_style, bowling_style, nationality, experience "
                      "FROM players")
FILTER_MATCHES_SQL = ("SELECT match_id, match_date, venue_id, team1_id, team2_id, winner_id, team1_score, team2_score "
                      "FROM fixtures")
FILTER_SCORECARDS_SQL = ("SELECT scorecard_id, player_id, match_id, runs_scored, balls_faced, fours, sixes, "
                         "overs_bowled, wickets_taken, runs_conceded FROM scorecards")
FILTER_PREDICTIONS_SQL = ("SELECT prediction_id, match_id, predicted_winner_id, team1_win_probability, "
                          "team2_win_probability, confidence, reasoning, created_at FROM predictions")
FILTER_PLAYER_PREDICTIONS_SQL = ("SELECT player_prediction_id, player_id, match_id, predicted_runs, "
                                 "predicted_wickets, confidence, created_at FROM player_predictions")

SLICE_ROWS_SQL = """
SELECT match_id, position, match_date, team1_id, team2_id, venue_id, total_count FROM (
  SELECT *, row_number() OVER (ORDER BY match_id) AS position, count(*) OVER () AS total_count FROM fixtures
) WHERE position BETWEEN 1 AND 100
"""

_MATCH_LABEL_SQL = """
ml AS (
  SELECT f.match_id, t1.short_name || ' vs ' || t2.short_name || ' at ' || v.name || ' on '
         || strftime(f.match_date, '%Y-%m-%d') AS label
  FROM fixtures f LEFT JOIN teams t1 ON t1.team_id = f.team1_id LEFT JOIN teams t2 ON t2.team_id = f.team2_id
  LEFT JOIN venues v ON v.venue_id = f.venue_id
)"""

PLAYER_LISTING_SQL = """
SELECT p.player_id, p.name, p.team_id, p.role, t.name AS team_name FROM players p LEFT JOIN teams t USING (team_id)
"""

MATCH_LISTING_SQL = """
SELECT f.match_id, f.match_date, f.team1_id, f.team2_id, f.venue_id, f.winner_id,
       t1.name AS team1_name, t2.name AS team2_name, v.name AS venue_name
FROM fixtures f LEFT JOIN teams t1 ON t1.team_id = f.team1_id LEFT JOIN teams t2 ON t2.team_id = f.team2_id
LEFT JOIN venues v ON v.venue_id = f.venue_id
"""

SCORECARD_LISTING_SQL = f"""
WITH {_MATCH_LABEL_SQL}
SELECT s.scorecard_id, s.player_id, s.match_id, s.runs_scored, s.wickets_taken, p.name AS player_name,
       ml.label AS match_details
FROM (SELECT DISTINCT ON (scorecard_id) * FROM scorecards) s
LEFT JOIN players p USING (player_id) LEFT JOIN ml USING (match_id)
"""

PREDICTION_LISTING_SQL = f"""
WITH {_MATCH_LABEL_SQL}
SELECT r.prediction_id, r.match_id, r.predicted_winner_id, r.confidence, r.created_at, ml.label AS match_details,
       t.name AS predicted_winner_name
FROM predictions r LEFT JOIN ml USING (match_id) LEFT JOIN teams t ON t.team_id = r.predicted_winner_id
"""

PLAYER_PREDICTION_LISTING_SQL = f"""
WITH {_MATCH_LABEL_SQL}
SELECT r.player_prediction_id, r.player_id, r.match_id, r.predicted_runs, r.predicted_wickets, r.confidence,
       p.name AS player_name, ml.label AS match_details
FROM player_predictions r LEFT JOIN players p USING (player_id) LEFT JOIN ml USING (match_id)
"""

DISPLAY_LABELS_SQL = f"""
WITH {_MATCH_LABEL_SQL}
SELECT 'team' AS entity, team_id AS entity_id, name AS label FROM teams
UNION ALL
SELECT 'player', p.player_id, p.name || ' (' || t.short_name || ')' FROM players p LEFT JOIN teams t USING (team_id)
UNION ALL
SELECT 'venue', venue_id, name || ', ' || city FROM venues
UNION ALL
SELECT 'match', match_id, label FROM ml
UNION ALL
SELECT 'scorecard', s.scorecard_id, p.name || ' in ' || ml.label
FROM (SELECT DISTINCT ON (scorecard_id) * FROM scorecards) s LEFT JOIN players p USING (player_id)
LEFT JOIN ml USING (match_id)
UNION ALL
SELECT 'prediction', r.prediction_id, 'Prediction for ' || ml.label FROM predictions r LEFT JOIN ml USING (match_id)
UNION ALL
SELECT 'player_prediction', r.player_prediction_id, 'Prediction for ' || p.name || ' in ' || ml.label
FROM player_predictions r LEFT JOIN players p USING (player_id) LEFT JOIN ml USING (match_id)
"""
