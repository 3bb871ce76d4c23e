"""Model feature tables: training rows from played history, serving rows from fixtures.

Profiles (one row per team or player) are joined to fact rows by key.  Team
and venue profiles are small, so Spark broadcasts them by its size estimate;
beyond the threshold it falls back to a sort-merge join.  A default applies
only when the looked-up row is missing: each lookup carries a marker column
and the default is chosen on the marker, so an existing NULL statistic stays
NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.operators import performances as perf
from crease.operators import stats
from crease.operators.fixtures import default_toss

VENUE_SCORE_DEFAULT, VENUE_WICKETS_DEFAULT = 160.0, 7.0
BATTING_DEFAULTS = {"avg": 25.0, "rate": 125.0, "form": 0.5, "experience": 20, "opposition": 8.0}
BOWLING_DEFAULTS = {"avg": 30.0, "rate": 8.0, "form": 0.5, "experience": 20, "opposition": 160.0}


def _conditions() -> dict[str, Column]:
    return {
        "is_day_night": F.coalesce(F.col("is_day_night"), F.lit(False)),
        "pitch_type": F.coalesce(F.col("pitch_type"), F.lit("balanced")),
    }


def _side_stats(profile: DataFrame, prefix: str, key: str) -> DataFrame:
    """Team profile columns renamed for one side of a match."""
    return profile.select(
        F.col("team_id").alias(key),
        F.col("win_rate").alias(f"{prefix}_win_rate"),
        F.col("home_advantage").alias(f"{prefix}_home_advantage"),
        F.col("recent_form").alias(f"{prefix}_recent_form"),
        F.col("avg_score").alias(f"{prefix}_batting_avg"),
        F.col("avg_economy").alias(f"{prefix}_bowling_avg"),
    )


_MATCH_STAT_COLUMNS = [f"team{n}_{s}" for n in (1, 2)
                       for s in ("win_rate", "home_advantage", "recent_form", "batting_avg", "bowling_avg")]


def match_features(fixtures: DataFrame, team_profile: DataFrame, venue_stats: DataFrame) -> DataFrame:
    """Training rows of the match model, one per played fixture with both teams known."""
    venues = venue_stats.select("venue_id", F.col("avg_score").alias("_v_score"),
                                F.col("avg_wickets").alias("_v_wkts"), F.lit(True).alias("_v_found"))
    rows = (perf.played_fixtures(fixtures)
            .join(_side_stats(team_profile, "team1", "team1_id"), "team1_id")
            .join(_side_stats(team_profile, "team2", "team2_id"), "team2_id")
            .join(venues, "venue_id", "left"))
    found = F.col("_v_found").isNotNull()
    return rows.select(
        "match_id", "venue_id", *_MATCH_STAT_COLUMNS,
        F.when(found, F.col("_v_score")).otherwise(F.lit(VENUE_SCORE_DEFAULT)).alias("venue_avg_score"),
        F.when(found, F.col("_v_wkts")).otherwise(F.lit(VENUE_WICKETS_DEFAULT)).alias("venue_avg_wickets"),
        *[c.alias(n) for n, c in _conditions().items()],
        F.when(F.col("toss_winner_id") == F.col("team1_id"), 1).otherwise(0).alias("toss_winner_team1"),
        "toss_decision",
        F.when(F.col("winner_id") == F.col("team1_id"), 1).otherwise(0).alias("label"),
        # carried for the caller's row filters (ties), not a model input
        F.col("winner_id").alias("_winner_id"),
    )


def fixture_features(fixtures: DataFrame, team_profile: DataFrame) -> DataFrame:
    """Serving-time match features for every unplayed fixture with both teams known."""
    unplayed = fixtures.where(F.col("team1_score").isNull() | F.col("team2_score").isNull())
    return serving_match_features(unplayed, team_profile)


def serving_match_features(fixtures: DataFrame, team_profile: DataFrame, how: str = "inner") -> DataFrame:
    """Match features of any fixtures, from current profiles and a defaulted toss; no venue statistics.

    With ``how="left"`` fixtures of unknown teams stay, without those teams' statistics.
    """
    rows = (default_toss(fixtures)
            .join(_side_stats(team_profile, "team1", "team1_id"), "team1_id", how)
            .join(_side_stats(team_profile, "team2", "team2_id"), "team2_id", how))
    return rows.select(
        "match_id", "venue_id", *_MATCH_STAT_COLUMNS,
        *[c.alias(n) for n, c in _conditions().items()],
        F.when(F.col("toss_winner_id") == F.col("team1_id"), 1).otherwise(0).alias("toss_winner_team1"),
        "toss_decision",
    )


def score_rows_features(innings: DataFrame, team_profile: DataFrame, venue_stats: DataFrame,
                        how: str = "inner") -> DataFrame:
    """Innings-total features of innings rows that carry venue and conditions columns.

    With ``how="left"`` innings of unknown teams stay, without those teams' statistics.
    """
    bat = team_profile.select(F.col("team_id").alias("batting_team_id"),
                              F.col("avg_score").alias("batting_team_avg_score"),
                              F.col("recent_form").alias("batting_team_recent_form"))
    bowl = team_profile.select(F.col("team_id").alias("bowling_team_id"),
                               F.col("avg_economy").alias("bowling_team_avg_economy"),
                               F.col("recent_form").alias("bowling_team_recent_form"))
    venues = venue_stats.select("venue_id", F.col("avg_score").alias("_v_score"), F.lit(True).alias("_v_found"))
    rows = innings.join(bat, "batting_team_id", how).join(bowl, "bowling_team_id", how).join(venues, "venue_id", "left")
    return rows.withColumn(
        "venue_avg_score",
        F.when(F.col("_v_found").isNotNull(), F.col("_v_score")).otherwise(F.lit(VENUE_SCORE_DEFAULT)),
    ).withColumns(_conditions())


def score_features(fixtures: DataFrame, team_profile: DataFrame, venue_stats: DataFrame) -> DataFrame:
    """Training rows of the innings-total model, one per innings of a played match."""
    innings = perf.innings_rows(fixtures, ("is_day_night", "pitch_type"))
    return score_rows_features(innings, team_profile, venue_stats).select(
        "match_id", "batting_team_id", "bowling_team_id", "venue_id", "batting_team_avg_score",
        "batting_team_recent_form", "bowling_team_avg_economy", "bowling_team_recent_form",
        "venue_avg_score", "is_first_innings", "is_day_night", "pitch_type", "final_score",
    )


def player_match_context(performances: DataFrame, fixtures: DataFrame, players: DataFrame) -> DataFrame:
    """Opponent, home flag and participation of each performance row's player."""
    fx = fixtures.select("match_id", "team1_id", "team2_id", "venue_team_id", "venue_id",
                         "is_day_night", "pitch_type")
    # performances are partitioned by match already, so fixtures join first
    rows = (performances.join(fx, "match_id")
            .join(players.select("player_id", "team_id", F.col("bowling_style").alias("_style")), "player_id"))
    t, t1, t2 = F.col("team_id"), F.col("team1_id"), F.col("team2_id")
    return rows.select(
        "scorecard_id", "innings_type", "match_id", "player_id", "team_id",
        F.when(t == t1, t2).otherwise(t1).alias("opposition_id"),
        F.coalesce((t == t1) | (t == t2), F.lit(False)).alias("plays_in_match"),
        F.when(F.col("venue_team_id") == t, 1).otherwise(0).alias("is_home_ground"),
        "venue_id",
        *[c.alias(n) for n, c in _conditions().items()],
        # carried for the discipline feature tables
        "runs", "wickets", "_style",
    )


def _with_lookups(context: DataFrame, player_profile: DataFrame, team_profile: DataFrame,
                  player_cols: dict[str, str], opposition_col: str) -> DataFrame:
    pp = player_profile.select("player_id", F.lit(True).alias("_p_found"),
                               *[F.col(src).alias(f"_p_{dst}") for dst, src in player_cols.items()])
    tp = team_profile.select(F.col("team_id").alias("opposition_id"), F.lit(True).alias("_t_found"),
                             F.col(opposition_col).alias("_t_value"))
    return context.join(pp, "player_id", "left").join(tp, "opposition_id", "left")


def _pick(found: str, value: str, default) -> Column:
    return F.when(F.col(found).isNotNull(), F.col(value)).otherwise(F.lit(default))


def bowling_style_class(style: Column) -> Column:
    """'spin' for spin or orthodox, else 'fast' for fast, else 'medium' (NULL too)."""
    s = F.lower(style)
    return (F.when(s.contains("spin") | s.contains("orthodox"), "spin")
             .when(s.contains("fast"), "fast").otherwise("medium"))


def batting_features(context: DataFrame, player_profile: DataFrame, team_profile: DataFrame) -> DataFrame:
    """Training rows of the runs model: one per batting row of the player context."""
    d = BATTING_DEFAULTS
    rows = _with_lookups(
        context.where(F.col("innings_type") == perf.BATTING), player_profile, team_profile,
        {"avg": "batting_avg", "rate": "strike_rate", "form": "recent_batting_form", "exp": "experience"},
        "avg_economy")
    return rows.select(
        "scorecard_id", "match_id", "player_id", "opposition_id", "venue_id",
        _pick("_p_found", "_p_avg", d["avg"]).alias("player_batting_avg"),
        _pick("_p_found", "_p_rate", d["rate"]).alias("player_strike_rate"),
        _pick("_p_found", "_p_form", d["form"]).alias("player_recent_form"),
        _pick("_p_found", "_p_exp", d["experience"]).cast("int").alias("player_experience"),
        _pick("_t_found", "_t_value", d["opposition"]).alias("opposition_bowling_avg"),
        "is_home_ground", "is_day_night", "pitch_type",
        F.lit("top_order").alias("batting_position"),
        F.col("runs").alias("runs_scored"),
    )


def bowling_features(context: DataFrame, player_profile: DataFrame, team_profile: DataFrame) -> DataFrame:
    """Training rows of the wickets model: one per bowling row of the player context."""
    d = BOWLING_DEFAULTS
    styled = context.where(F.col("innings_type") == perf.BOWLING).withColumn(
        "bowling_style", bowling_style_class(F.col("_style")))
    rows = _with_lookups(
        styled, player_profile, team_profile,
        {"avg": "bowling_avg", "rate": "economy_rate", "form": "recent_bowling_form", "exp": "experience"},
        "avg_score")
    return rows.select(
        "scorecard_id", "match_id", "player_id", "opposition_id", "venue_id",
        _pick("_p_found", "_p_avg", d["avg"]).alias("player_bowling_avg"),
        _pick("_p_found", "_p_rate", d["rate"]).alias("player_economy_rate"),
        _pick("_p_found", "_p_form", d["form"]).alias("player_recent_form"),
        _pick("_p_found", "_p_exp", d["experience"]).cast("int").alias("player_experience"),
        _pick("_t_found", "_t_value", d["opposition"]).alias("opposition_batting_avg"),
        "is_home_ground", "is_day_night", "pitch_type", "bowling_style",
        F.col("wickets").alias("wickets_taken"),
    )


CONTEXT_COLUMNS = ["scorecard_id", "innings_type", "match_id", "player_id", "team_id", "opposition_id",
                   "plays_in_match", "is_home_ground", "venue_id", "is_day_night", "pitch_type"]
MATCH_FEATURE_COLUMNS = ["match_id", "venue_id", *_MATCH_STAT_COLUMNS, "venue_avg_score", "venue_avg_wickets",
                         "is_day_night", "pitch_type", "toss_winner_team1", "toss_decision", "label"]


# ---------------------------------------------------------------------------
# DuckDB statements of the same tables
# ---------------------------------------------------------------------------

_PROFILES_SQL = f"""
tp AS ({stats.TEAM_PROFILE_SQL}),
vs AS ({stats.VENUE_STATS_SQL})"""

_MATCH_STATS_SELECT = """
       t1.win_rate AS team1_win_rate, t1.home_advantage AS team1_home_advantage, t1.recent_form AS team1_recent_form,
       t1.avg_score AS team1_batting_avg, t1.avg_economy AS team1_bowling_avg,
       t2.win_rate AS team2_win_rate, t2.home_advantage AS team2_home_advantage, t2.recent_form AS team2_recent_form,
       t2.avg_score AS team2_batting_avg, t2.avg_economy AS team2_bowling_avg"""

MATCH_FEATURES_SQL = f"""
WITH {_PROFILES_SQL}
SELECT f.match_id, f.venue_id, {_MATCH_STATS_SELECT},
       CASE WHEN v.venue_id IS NULL THEN 160.0 ELSE v.avg_score END AS venue_avg_score,
       CASE WHEN v.venue_id IS NULL THEN 7.0 ELSE v.avg_wickets END AS venue_avg_wickets,
       coalesce(f.is_day_night, false) AS is_day_night, coalesce(f.pitch_type, 'balanced') AS pitch_type,
       CASE WHEN f.toss_winner_id = f.team1_id THEN 1 ELSE 0 END AS toss_winner_team1, f.toss_decision,
       CASE WHEN f.winner_id = f.team1_id THEN 1 ELSE 0 END AS label
FROM ({perf.PLAYED_FIXTURES_SQL}) f
JOIN tp t1 ON t1.team_id = f.team1_id JOIN tp t2 ON t2.team_id = f.team2_id
LEFT JOIN vs v ON v.venue_id = f.venue_id
"""

FIXTURE_FEATURES_SQL = f"""
WITH tp AS ({stats.TEAM_PROFILE_SQL})
SELECT f.match_id, f.venue_id, {_MATCH_STATS_SELECT},
       coalesce(f.is_day_night, false) AS is_day_night, coalesce(f.pitch_type, 'balanced') AS pitch_type,
       CASE WHEN f.toss_winner_id IS NULL OR f.toss_winner_id = f.team1_id THEN 1 ELSE 0 END AS toss_winner_team1,
       CASE WHEN f.toss_winner_id IS NULL THEN 'bat' ELSE f.toss_decision END AS toss_decision
FROM fixtures f
JOIN tp t1 ON t1.team_id = f.team1_id JOIN tp t2 ON t2.team_id = f.team2_id
WHERE f.team1_score IS NULL OR f.team2_score IS NULL
"""

SCORE_FEATURES_SQL = f"""
WITH {_PROFILES_SQL}, inn AS ({perf.INNINGS_ROWS_SQL})
SELECT i.match_id, i.batting_team_id, i.bowling_team_id, i.venue_id,
       b.avg_score AS batting_team_avg_score, b.recent_form AS batting_team_recent_form,
       o.avg_economy AS bowling_team_avg_economy, o.recent_form AS bowling_team_recent_form,
       CASE WHEN v.venue_id IS NULL THEN 160.0 ELSE v.avg_score END AS venue_avg_score,
       i.is_first_innings, coalesce(f.is_day_night, false) AS is_day_night,
       coalesce(f.pitch_type, 'balanced') AS pitch_type, i.final_score
FROM inn i JOIN fixtures f USING (match_id)
JOIN tp b ON b.team_id = i.batting_team_id JOIN tp o ON o.team_id = i.bowling_team_id
LEFT JOIN vs v ON v.venue_id = i.venue_id
"""

_CONTEXT_SQL = f"""
ctx AS (
  SELECT u.scorecard_id, u.innings_type, u.match_id, u.player_id, p.team_id,
         CASE WHEN p.team_id = f.team1_id THEN f.team2_id ELSE f.team1_id END AS opposition_id,
         coalesce(p.team_id = f.team1_id OR p.team_id = f.team2_id, false) AS plays_in_match,
         CASE WHEN f.venue_team_id = p.team_id THEN 1 ELSE 0 END AS is_home_ground,
         f.venue_id, coalesce(f.is_day_night, false) AS is_day_night,
         coalesce(f.pitch_type, 'balanced') AS pitch_type,
         u.runs, u.wickets, p.bowling_style AS raw_style
  FROM ({perf.UNION_DISCIPLINES_SQL}) u JOIN players p USING (player_id) JOIN fixtures f USING (match_id)
)"""

PLAYER_MATCH_CONTEXT_SQL = f"""
WITH {_CONTEXT_SQL}
SELECT scorecard_id, innings_type, match_id, player_id, team_id, opposition_id, plays_in_match,
       is_home_ground, venue_id, is_day_night, pitch_type
FROM ctx
"""

BATTING_FEATURES_SQL = f"""
WITH {_CONTEXT_SQL}, tp AS ({stats.TEAM_PROFILE_SQL}), pp AS ({stats.PLAYER_PROFILE_SQL})
SELECT c.scorecard_id, c.match_id, c.player_id, c.opposition_id, c.venue_id,
       CASE WHEN pp.player_id IS NULL THEN 25.0 ELSE pp.batting_avg END AS player_batting_avg,
       CASE WHEN pp.player_id IS NULL THEN 125.0 ELSE pp.strike_rate END AS player_strike_rate,
       CASE WHEN pp.player_id IS NULL THEN 0.5 ELSE pp.recent_batting_form END AS player_recent_form,
       CASE WHEN pp.player_id IS NULL THEN 20 ELSE pp.experience END AS player_experience,
       CASE WHEN tp.team_id IS NULL THEN 8.0 ELSE tp.avg_economy END AS opposition_bowling_avg,
       c.is_home_ground, c.is_day_night, c.pitch_type, 'top_order' AS batting_position, c.runs AS runs_scored
FROM ctx c LEFT JOIN pp USING (player_id) LEFT JOIN tp ON tp.team_id = c.opposition_id
WHERE c.innings_type = 'batting'
"""

BOWLING_FEATURES_SQL = f"""
WITH {_CONTEXT_SQL}, tp AS ({stats.TEAM_PROFILE_SQL}), pp AS ({stats.PLAYER_PROFILE_SQL})
SELECT c.scorecard_id, c.match_id, c.player_id, c.opposition_id, c.venue_id,
       CASE WHEN pp.player_id IS NULL THEN 30.0 ELSE pp.bowling_avg END AS player_bowling_avg,
       CASE WHEN pp.player_id IS NULL THEN 8.0 ELSE pp.economy_rate END AS player_economy_rate,
       CASE WHEN pp.player_id IS NULL THEN 0.5 ELSE pp.recent_bowling_form END AS player_recent_form,
       CASE WHEN pp.player_id IS NULL THEN 20 ELSE pp.experience END AS player_experience,
       CASE WHEN tp.team_id IS NULL THEN 160.0 ELSE tp.avg_score END AS opposition_batting_avg,
       c.is_home_ground, c.is_day_night, c.pitch_type,
       CASE WHEN lower(c.raw_style) LIKE '%spin%' OR lower(c.raw_style) LIKE '%orthodox%' THEN 'spin'
            WHEN lower(c.raw_style) LIKE '%fast%' THEN 'fast' ELSE 'medium' END AS bowling_style,
       c.wickets AS wickets_taken
FROM ctx c LEFT JOIN pp USING (player_id) LEFT JOIN tp ON tp.team_id = c.opposition_id
WHERE c.innings_type = 'bowling'
"""


def player_request_features(requests: DataFrame, fixtures: DataFrame, players: DataFrame, teams: DataFrame,
                            player_profile: DataFrame, team_profile: DataFrame) -> DataFrame:
    """Serving features of valid player requests, with home judged by the team's home ground.

    ``requests`` carries request_id, match_id, player_id and performance_type
    of requests already validated ok.
    """
    fx = fixtures.select("match_id", "team1_id", "team2_id", "venue_id", "is_day_night", "pitch_type")
    own = players.select("player_id", "team_id").join(
        teams.select("team_id", "home_venue_id"), "team_id", "left")
    rows = requests.select("request_id", "match_id", "player_id", "performance_type") \
        .join(fx, "match_id").join(own, "player_id")
    t = F.col("team_id")
    rows = rows.withColumns({
        "opposition_id": F.when(t == F.col("team1_id"), F.col("team2_id")).otherwise(F.col("team1_id")),
        "is_home_ground": F.when(F.col("venue_id") == F.col("home_venue_id"), 1).otherwise(0),
    })
    pp = player_profile.select("player_id", F.lit(True).alias("_p_found"), *[
        F.col(c).alias(f"_p_{c}") for c in ("batting_avg", "strike_rate", "recent_batting_form", "bowling_avg",
                                            "economy_rate", "recent_bowling_form", "experience")])
    tp = team_profile.select(F.col("team_id").alias("opposition_id"), F.lit(True).alias("_t_found"),
                             F.col("avg_economy").alias("_t_avg_economy"), F.col("avg_score").alias("_t_avg_score"))
    rows = rows.join(pp, "player_id", "left").join(tp, "opposition_id", "left")
    bat = F.col("performance_type") == "batting"
    b, w = BATTING_DEFAULTS, BOWLING_DEFAULTS

    def by_discipline(bat_col: str, bowl_col: str, bat_default, bowl_default, found: str) -> Column:
        return F.when(bat, _pick(found, bat_col, bat_default)).otherwise(_pick(found, bowl_col, bowl_default))

    return rows.select(
        "request_id", "match_id", "player_id", "performance_type", "opposition_id", "is_home_ground",
        by_discipline("_p_batting_avg", "_p_bowling_avg", b["avg"], w["avg"], "_p_found").alias("player_avg"),
        by_discipline("_p_strike_rate", "_p_economy_rate", b["rate"], w["rate"], "_p_found").alias("player_rate"),
        by_discipline("_p_recent_batting_form", "_p_recent_bowling_form", b["form"], w["form"],
                      "_p_found").alias("recent_form"),
        _pick("_p_found", "_p_experience", b["experience"]).cast("int").alias("experience"),
        by_discipline("_t_avg_economy", "_t_avg_score", b["opposition"], w["opposition"],
                      "_t_found").alias("opposition_avg"),
        *[c.alias(n) for n, c in _conditions().items()],
        F.lit("top_order").alias("batting_position"),
        F.lit("medium").alias("bowling_style"),
        "venue_id",
    )


PLAYER_REQUEST_FEATURE_COLUMNS = [
    "request_id", "match_id", "player_id", "performance_type", "opposition_id", "is_home_ground", "player_avg",
    "player_rate", "recent_form", "experience", "opposition_avg", "is_day_night", "pitch_type",
    "batting_position", "bowling_style"]


def player_request_sql(validated_sql: str) -> str:
    return f"""
WITH {validated_sql}, tp AS ({stats.TEAM_PROFILE_SQL}), pp AS ({stats.PLAYER_PROFILE_SQL}),
r AS (
  SELECT v.request_id, v.match_id, v.player_id, v.performance_type, p.team_id, f.team1_id, f.team2_id,
         f.venue_id, f.is_day_night, f.pitch_type, t.home_venue_id
  FROM validated v JOIN fixtures f USING (match_id) JOIN players p USING (player_id)
  LEFT JOIN teams t ON t.team_id = p.team_id
  WHERE v.status = 'ok' AND v.kind = 'player'
),
o AS (SELECT *, CASE WHEN team_id = team1_id THEN team2_id ELSE team1_id END AS opposition_id FROM r)
SELECT o.request_id, o.match_id, o.player_id, o.performance_type, o.opposition_id,
       CASE WHEN o.venue_id = o.home_venue_id THEN 1 ELSE 0 END AS is_home_ground,
       CASE WHEN o.performance_type = 'batting' THEN (CASE WHEN pp.player_id IS NULL THEN 25.0 ELSE pp.batting_avg END)
            ELSE (CASE WHEN pp.player_id IS NULL THEN 30.0 ELSE pp.bowling_avg END) END AS player_avg,
       CASE WHEN o.performance_type = 'batting' THEN (CASE WHEN pp.player_id IS NULL THEN 125.0 ELSE pp.strike_rate END)
            ELSE (CASE WHEN pp.player_id IS NULL THEN 8.0 ELSE pp.economy_rate END) END AS player_rate,
       CASE WHEN o.performance_type = 'batting'
            THEN (CASE WHEN pp.player_id IS NULL THEN 0.5 ELSE pp.recent_batting_form END)
            ELSE (CASE WHEN pp.player_id IS NULL THEN 0.5 ELSE pp.recent_bowling_form END) END AS recent_form,
       CASE WHEN pp.player_id IS NULL THEN 20 ELSE pp.experience END AS experience,
       CASE WHEN o.performance_type = 'batting' THEN (CASE WHEN tp.team_id IS NULL THEN 8.0 ELSE tp.avg_economy END)
            ELSE (CASE WHEN tp.team_id IS NULL THEN 160.0 ELSE tp.avg_score END) END AS opposition_avg,
       coalesce(o.is_day_night, false) AS is_day_night, coalesce(o.pitch_type, 'balanced') AS pitch_type,
       'top_order' AS batting_position, 'medium' AS bowling_style
FROM o LEFT JOIN pp USING (player_id) LEFT JOIN tp ON tp.team_id = o.opposition_id
"""
