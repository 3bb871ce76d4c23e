"""Declared schemas of the league store.

Every table is read under these types; nothing is inferred from values.
Timestamps are ``TimestampNTZType`` holding UTC wall-clock time, so no session
time zone ever shifts them.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _D, _S, _B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


VENUES = _schema(
    ("venue_id", _L), ("name", _S), ("city", _S), ("country", _S), ("capacity", _I),
    ("avg_score", _D), ("avg_wickets", _D),
)

TEAMS = _schema(
    ("team_id", _L), ("name", _S), ("short_name", _S), ("logo", _S), ("home_venue_id", _L),
    ("win_rate", _D), ("home_advantage", _D), ("avg_score", _D), ("avg_economy", _D),
    ("recent_form", _D),
)

PLAYERS = _schema(
    ("player_id", _L), ("name", _S), ("team_id", _L), ("role", _S), ("batting_style", _S),
    ("bowling_style", _S), ("nationality", _S), ("experience", _I), ("batting_avg", _D),
    ("strike_rate", _D), ("bowling_avg", _D), ("economy_rate", _D),
    ("recent_batting_form", _D), ("recent_bowling_form", _D),
)

FIXTURES = _schema(
    ("match_id", _L), ("match_date", _TS), ("venue_id", _L), ("team1_id", _L), ("team2_id", _L),
    ("venue_team_id", _L), ("is_day_night", _B), ("pitch_type", _S), ("toss_winner_id", _L),
    ("toss_decision", _S), ("winner_id", _L), ("team1_score", _I), ("team2_score", _I),
    ("economy", _D),
)

SCORECARDS = _schema(
    ("scorecard_id", _L), ("player_id", _L), ("match_id", _L), ("runs_scored", _I),
    ("balls_faced", _I), ("fours", _I), ("sixes", _I), ("overs_bowled", _D),
    ("wickets_taken", _I), ("runs_conceded", _I),
)

PREDICTIONS = _schema(
    ("prediction_id", _L), ("match_id", _L), ("predicted_winner_id", _L),
    ("team1_win_probability", _D), ("team2_win_probability", _D),
    ("team1_predicted_score", _I), ("team2_predicted_score", _I), ("confidence", _D),
    ("reasoning", _S), ("created_at", _TS),
)

PLAYER_PREDICTIONS = _schema(
    ("player_prediction_id", _L), ("player_id", _L), ("match_id", _L), ("predicted_runs", _I),
    ("predicted_wickets", _I), ("confidence", _D), ("reasoning", _S), ("created_at", _TS),
)

PREDICTION_REQUESTS = _schema(
    ("request_id", _L), ("requested_at", _TS), ("kind", _S), ("body", _S),
)

CHANGE_REQUESTS = _schema(
    ("change_id", _L), ("sent_at", _TS), ("received_at", _TS), ("entity", _S), ("action", _S),
    ("target_id", _L), ("payload", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "venues": VENUES,
    "teams": TEAMS,
    "players": PLAYERS,
    "fixtures": FIXTURES,
    "scorecards": SCORECARDS,
    "predictions": PREDICTIONS,
    "player_predictions": PLAYER_PREDICTIONS,
    "prediction_requests": PREDICTION_REQUESTS,
    "change_requests": CHANGE_REQUESTS,
}

# The first column of each stored table is its key.
KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# Stored defaults of the statistic columns (and of counts that may arrive NULL).
STAT_COLUMNS: dict[str, tuple[str, ...]] = {
    "teams": ("win_rate", "home_advantage", "avg_score", "avg_economy", "recent_form"),
    "players": ("experience", "batting_avg", "strike_rate", "bowling_avg", "economy_rate",
                "recent_batting_form", "recent_bowling_form"),
    "venues": ("avg_score", "avg_wickets"),
}
