"""Team, player and venue statistics over played history.

Every per-entity statistic returns one row per entity of its dimension,
including entities without history, by a left join from the dimension to a
single aggregate.  Aggregates are plain ``groupBy`` so Spark combines
partially before the shuffle; a hot key (a busy team, the placeholder
player) is pre-aggregated map-side.

Last-N form filters ``row_number() <= n`` directly over a window partitioned
by entity.  Spark plans that as a ``WindowGroupLimit`` that keeps at most n
rows per entity on the map side before the shuffle, so a key holding a third
of all rows sends only n rows per map task.  Clamps apply before the outer
join and defaults after it, so an entity without rows gets the default, not
a clamped NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.performances import (
    BATTING,
    BOWLING,
    TEAM_APPEARANCES_SQL,
    UNION_DISCIPLINES_SQL,
    PLAYED_FIXTURES_SQL,
)

DEFAULT_FORM_MATCHES = 5


def _ratio(num, den):
    return F.try_divide(num.cast("double"), den.cast("double"))


# ---------------------------------------------------------------------------
# Teams
# ---------------------------------------------------------------------------

def team_aggregates(appearances: DataFrame) -> DataFrame:
    """One aggregate per team with appearances: counts and means, not yet defaulted."""
    return appearances.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if("won").alias("_wins"),
        F.count_if("home").alias("_home_n"),
        F.count_if(F.col("home") & F.col("won")).alias("_home_wins"),
        F.avg("score").alias("avg_score"),
        F.avg("economy").alias("avg_economy"),
    )


def team_recent_form_values(appearances: DataFrame, n: int = DEFAULT_FORM_MATCHES) -> DataFrame:
    """Share of wins over each team's last n appearances, for teams that played."""
    w = Window.partitionBy("team_id").orderBy(F.col("match_date").desc(), F.col("match_id").desc())
    last = appearances.select("team_id", "match_id", "match_date", "won") \
        .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return last.groupBy("team_id").agg(F.avg(F.col("won").cast("double")).alias("recent_form"))


def _team_keys(teams: DataFrame) -> DataFrame:
    return teams.select("team_id")


def team_win_rate(teams: DataFrame, appearances: DataFrame) -> DataFrame:
    agg = team_aggregates(appearances)
    return _team_keys(teams).join(agg, "team_id", "left").select(
        "team_id", F.coalesce(_ratio(F.col("_wins"), F.col("_n")), F.lit(0.0)).alias("win_rate"))


def team_home_advantage(teams: DataFrame, appearances: DataFrame) -> DataFrame:
    agg = team_aggregates(appearances)
    return _team_keys(teams).join(agg, "team_id", "left").select(
        "team_id",
        F.coalesce(_ratio(F.col("_home_wins"), F.col("_home_n")), F.lit(0.0)).alias("home_advantage"))


def team_scoring(teams: DataFrame, appearances: DataFrame) -> DataFrame:
    agg = team_aggregates(appearances)
    return _team_keys(teams).join(agg, "team_id", "left").select("team_id", "avg_score", "avg_economy")


def team_recent_form(teams: DataFrame, appearances: DataFrame, n: int = DEFAULT_FORM_MATCHES) -> DataFrame:
    form = team_recent_form_values(appearances, n)
    return _team_keys(teams).join(form, "team_id", "left").select(
        "team_id", F.coalesce(F.col("recent_form"), F.lit(0.5)).alias("recent_form"))


def team_profile(teams: DataFrame, appearances: DataFrame, n: int = DEFAULT_FORM_MATCHES) -> DataFrame:
    """One row per team: win rate, home win rate, scoring, economy and recent form."""
    agg = team_aggregates(appearances)
    form = team_recent_form_values(appearances, n)
    return (
        _team_keys(teams).join(agg, "team_id", "left").join(form, "team_id", "left")
        .select(
            "team_id",
            F.coalesce(_ratio(F.col("_wins"), F.col("_n")), F.lit(0.0)).alias("win_rate"),
            F.coalesce(_ratio(F.col("_home_wins"), F.col("_home_n")), F.lit(0.0)).alias("home_advantage"),
            "avg_score",
            "avg_economy",
            F.coalesce(F.col("recent_form"), F.lit(0.5)).alias("recent_form"),
        )
    )


_TEAM_AGG_SQL = f"""
ta AS ({TEAM_APPEARANCES_SQL}),
agg AS (
  SELECT team_id, count(*) AS n, count(*) FILTER (WHERE won) AS wins,
         count(*) FILTER (WHERE home) AS home_n, count(*) FILTER (WHERE home AND won) AS home_wins,
         avg(score) AS avg_score, avg(economy) AS avg_economy
  FROM ta GROUP BY team_id
)"""

_TEAM_FORM_SQL = """
ranked AS (
  SELECT team_id, won, row_number() OVER (PARTITION BY team_id ORDER BY match_date DESC, match_id DESC) AS rn
  FROM ta
),
form AS (SELECT team_id, avg(won::DOUBLE) AS recent_form FROM ranked WHERE rn <= 5 GROUP BY team_id)"""

TEAM_WIN_RATE_SQL = f"""
WITH {_TEAM_AGG_SQL}
SELECT t.team_id, coalesce(a.wins / a.n, 0.0) AS win_rate
FROM teams t LEFT JOIN agg a USING (team_id)
"""

TEAM_HOME_ADVANTAGE_SQL = f"""
WITH {_TEAM_AGG_SQL}
SELECT t.team_id, coalesce(CASE WHEN a.home_n > 0 THEN a.home_wins / a.home_n END, 0.0) AS home_advantage
FROM teams t LEFT JOIN agg a USING (team_id)
"""

TEAM_SCORING_SQL = f"""
WITH {_TEAM_AGG_SQL}
SELECT t.team_id, a.avg_score, a.avg_economy FROM teams t LEFT JOIN agg a USING (team_id)
"""

TEAM_RECENT_FORM_SQL = f"""
WITH {_TEAM_AGG_SQL}, {_TEAM_FORM_SQL}
SELECT t.team_id, coalesce(f.recent_form, 0.5) AS recent_form FROM teams t LEFT JOIN form f USING (team_id)
"""

TEAM_PROFILE_SQL = f"""
WITH {_TEAM_AGG_SQL}, {_TEAM_FORM_SQL}
SELECT t.team_id,
       coalesce(a.wins / a.n, 0.0) AS win_rate,
       coalesce(CASE WHEN a.home_n > 0 THEN a.home_wins / a.home_n END, 0.0) AS home_advantage,
       a.avg_score, a.avg_economy,
       coalesce(f.recent_form, 0.5) AS recent_form
FROM teams t LEFT JOIN agg a USING (team_id) LEFT JOIN form f USING (team_id)
"""


# ---------------------------------------------------------------------------
# Players
# ---------------------------------------------------------------------------

def player_aggregates(performances: DataFrame) -> DataFrame:
    """Career batting and bowling means and distinct matches, for players with rows."""
    bat = F.col("innings_type") == BATTING
    bowl = F.col("innings_type") == BOWLING
    return performances.groupBy("player_id").agg(
        F.avg(F.when(bat, F.col("runs"))).alias("batting_avg"),
        F.avg(F.when(bat, F.col("strike_rate"))).alias("strike_rate"),
        F.avg(F.when(bowl, F.col("bowling_average"))).alias("bowling_avg"),
        F.avg(F.when(bowl, F.col("economy_rate"))).alias("economy_rate"),
        F.count_distinct("match_id").cast("int").alias("experience"),
    )


def player_form_values(performances: DataFrame, n: int = DEFAULT_FORM_MATCHES) -> DataFrame:
    """Clamped recent batting and bowling form for players with rows in that discipline.

    One window over (player, discipline) ranks both disciplines in a single
    shuffle; the map-side group limit keeps at most n rows per key.
    """
    w = Window.partitionBy("player_id", "innings_type").orderBy(
        F.col("match_date").desc(), F.col("match_id").desc(), F.col("scorecard_id").desc())
    last = (performances.select("player_id", "innings_type", "match_date", "match_id", "scorecard_id",
                                "runs", "economy_rate", "wickets")
            .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n))
    bat = F.col("innings_type") == BATTING
    bowl = F.col("innings_type") == BOWLING
    agg = last.groupBy("player_id").agg(
        F.avg(F.when(bat, F.col("runs"))).alias("_runs"),
        F.avg(F.when(bowl, F.col("economy_rate"))).alias("_econ"),
        F.avg(F.when(bowl, F.col("wickets"))).alias("_wkts"),
    )
    # least and greatest pass over NULL, so a discipline without rows has to be left out by hand
    batted, bowled = F.col("_runs").isNotNull(), F.col("_econ").isNotNull()
    return agg.select(
        "player_id",
        F.when(batted, F.least(F.lit(1.0), F.col("_runs") / 50.0)).alias("recent_batting_form"),
        F.when(bowled, (F.greatest(F.lit(0.0), 1.0 - F.col("_econ") / 12.0) + F.least(F.lit(1.0), F.col("_wkts") / 3.0))
               / 2.0).alias("recent_bowling_form"),
    )


def _player_keys(players: DataFrame) -> DataFrame:
    return players.select("player_id")


def player_batting_stats(players: DataFrame, performances: DataFrame) -> DataFrame:
    agg = player_aggregates(performances)
    return _player_keys(players).join(agg, "player_id", "left").select("player_id", "batting_avg", "strike_rate")


def player_bowling_stats(players: DataFrame, performances: DataFrame) -> DataFrame:
    agg = player_aggregates(performances)
    return _player_keys(players).join(agg, "player_id", "left").select("player_id", "bowling_avg", "economy_rate")


def player_experience(players: DataFrame, performances: DataFrame) -> DataFrame:
    agg = performances.groupBy("player_id").agg(F.count_distinct("match_id").cast("int").alias("experience"))
    return _player_keys(players).join(agg, "player_id", "left").select(
        "player_id", F.coalesce(F.col("experience"), F.lit(0)).alias("experience"))


def player_batting_form(players: DataFrame, performances: DataFrame, n: int = DEFAULT_FORM_MATCHES) -> DataFrame:
    form = player_form_values(performances.where(F.col("innings_type") == BATTING), n)
    return _player_keys(players).join(form, "player_id", "left").select(
        "player_id", F.coalesce(F.col("recent_batting_form"), F.lit(0.0)).alias("recent_batting_form"))


def player_bowling_form(players: DataFrame, performances: DataFrame, n: int = DEFAULT_FORM_MATCHES) -> DataFrame:
    form = player_form_values(performances.where(F.col("innings_type") == BOWLING), n)
    return _player_keys(players).join(form, "player_id", "left").select(
        "player_id", F.coalesce(F.col("recent_bowling_form"), F.lit(0.5)).alias("recent_bowling_form"))


def player_profile(players: DataFrame, performances: DataFrame, n: int = DEFAULT_FORM_MATCHES) -> DataFrame:
    """One row per player: career statistics, experience and recent form in both disciplines."""
    agg = player_aggregates(performances)
    form = player_form_values(performances, n)
    return (
        _player_keys(players).join(agg, "player_id", "left").join(form, "player_id", "left")
        .select(
            "player_id", "batting_avg", "strike_rate", "bowling_avg", "economy_rate",
            F.coalesce(F.col("experience"), F.lit(0)).alias("experience"),
            F.coalesce(F.col("recent_batting_form"), F.lit(0.0)).alias("recent_batting_form"),
            F.coalesce(F.col("recent_bowling_form"), F.lit(0.5)).alias("recent_bowling_form"),
        )
    )


_PERF_SQL = f"perf AS ({UNION_DISCIPLINES_SQL})"

_PLAYER_AGG_SQL = """
pagg AS (
  SELECT player_id,
         avg(runs) FILTER (WHERE innings_type = 'batting') AS batting_avg,
         avg(strike_rate) FILTER (WHERE innings_type = 'batting') AS strike_rate,
         avg(bowling_average) FILTER (WHERE innings_type = 'bowling') AS bowling_avg,
         avg(economy_rate) FILTER (WHERE innings_type = 'bowling') AS economy_rate,
         count(DISTINCT match_id) AS experience
  FROM perf GROUP BY player_id
)"""

_PLAYER_FORM_SQL = """
pranked AS (
  SELECT *, row_number() OVER (PARTITION BY player_id, innings_type
                               ORDER BY match_date DESC, match_id DESC, scorecard_id DESC) AS rn
  FROM perf
),
pform AS (
  SELECT player_id,
         CASE WHEN count(runs) > 0 THEN least(1.0, avg(runs) FILTER (WHERE innings_type = 'batting') / 50.0) END
           AS recent_batting_form,
         CASE WHEN count(economy_rate) > 0 THEN
           (greatest(0.0, 1.0 - avg(economy_rate) FILTER (WHERE innings_type = 'bowling') / 12.0)
            + least(1.0, avg(wickets) FILTER (WHERE innings_type = 'bowling') / 3.0)) / 2.0 END AS recent_bowling_form
  FROM pranked WHERE rn <= 5 GROUP BY player_id
)"""

PLAYER_BATTING_STATS_SQL = f"""
WITH {_PERF_SQL}, {_PLAYER_AGG_SQL}
SELECT p.player_id, a.batting_avg, a.strike_rate FROM players p LEFT JOIN pagg a USING (player_id)
"""

PLAYER_BOWLING_STATS_SQL = f"""
WITH {_PERF_SQL}, {_PLAYER_AGG_SQL}
SELECT p.player_id, a.bowling_avg, a.economy_rate FROM players p LEFT JOIN pagg a USING (player_id)
"""

PLAYER_EXPERIENCE_SQL = f"""
WITH {_PERF_SQL}, {_PLAYER_AGG_SQL}
SELECT p.player_id, coalesce(a.experience, 0)::INTEGER AS experience FROM players p LEFT JOIN pagg a USING (player_id)
"""

PLAYER_BATTING_FORM_SQL = f"""
WITH {_PERF_SQL}, {_PLAYER_FORM_SQL}
SELECT p.player_id, coalesce(f.recent_batting_form, 0.0) AS recent_batting_form
FROM players p LEFT JOIN pform f USING (player_id)
"""

PLAYER_BOWLING_FORM_SQL = f"""
WITH {_PERF_SQL}, {_PLAYER_FORM_SQL}
SELECT p.player_id, coalesce(f.recent_bowling_form, 0.5) AS recent_bowling_form
FROM players p LEFT JOIN pform f USING (player_id)
"""

PLAYER_PROFILE_SQL = f"""
WITH {_PERF_SQL}, {_PLAYER_AGG_SQL}, {_PLAYER_FORM_SQL}
SELECT p.player_id, a.batting_avg, a.strike_rate, a.bowling_avg, a.economy_rate,
       coalesce(a.experience, 0)::INTEGER AS experience,
       coalesce(f.recent_batting_form, 0.0) AS recent_batting_form,
       coalesce(f.recent_bowling_form, 0.5) AS recent_bowling_form
FROM players p LEFT JOIN pagg a USING (player_id) LEFT JOIN pform f USING (player_id)
"""


# ---------------------------------------------------------------------------
# Venues
# ---------------------------------------------------------------------------

def venue_stats(fixtures: DataFrame, performances: DataFrame) -> DataFrame:
    """Mean match score and wickets per innings at each venue with played matches.

    Wickets are summed per match first (a shuffle by match that the
    performances already share), then joined to the played fixtures and
    aggregated per venue in one ``groupBy``.
    """
    from crease.operators.performances import played_fixtures

    wickets = (performances.where(F.col("innings_type") == BOWLING)
               .groupBy("match_id").agg(F.sum("wickets").alias("_wickets")))
    played = played_fixtures(fixtures).select("match_id", "venue_id", "team1_score")
    return (
        played.join(wickets, "match_id", "left")
        .groupBy("venue_id")
        .agg(
            F.avg("team1_score").alias("avg_score"),
            F.sum("_wickets").alias("_w"),
            F.count("_wickets").alias("_m"),
        )
        .select("venue_id", "avg_score", _ratio(F.col("_w"), F.col("_m") * 2).alias("avg_wickets"))
    )


VENUE_STATS_SQL = f"""
WITH played AS ({PLAYED_FIXTURES_SQL}), {_PERF_SQL},
w AS (SELECT match_id, sum(wickets) AS wk FROM perf WHERE innings_type = 'bowling' GROUP BY match_id)
SELECT p.venue_id, avg(p.team1_score) AS avg_score,
       CASE WHEN count(w.wk) > 0 THEN sum(w.wk) / (2.0 * count(w.wk)) END AS avg_wickets
FROM played p LEFT JOIN w USING (match_id)
GROUP BY p.venue_id
"""


# ---------------------------------------------------------------------------
# Rivalries and the toss
# ---------------------------------------------------------------------------

def head_to_head(appearances: DataFrame, n: int = DEFAULT_FORM_MATCHES) -> DataFrame:
    """Per (team, opponent) pair that met: meetings, wins, win rate and the win share of the last n meetings.

    Both directions of a pair appear (A against B and B against A).  The
    last-n share uses the same map-side group limit as the form statistics.
    """
    agg = appearances.groupBy("team_id", "opponent_id").agg(
        F.count(F.lit(1)).alias("meetings"), F.count_if("won").alias("wins"))
    w = Window.partitionBy("team_id", "opponent_id").orderBy(F.col("match_date").desc(), F.col("match_id").desc())
    last = (appearances.select("team_id", "opponent_id", "match_date", "match_id", "won")
            .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
            .groupBy("team_id", "opponent_id").agg(F.avg(F.col("won").cast("double")).alias("recent_win_share")))
    return agg.join(last, ["team_id", "opponent_id"]).select(
        "team_id", "opponent_id", "meetings", "wins", (F.col("wins") / F.col("meetings")).alias("win_rate"),
        "recent_win_share")


HEAD_TO_HEAD_SQL = f"""
WITH ta AS ({TEAM_APPEARANCES_SQL}),
agg AS (SELECT team_id, opponent_id, count(*) AS meetings, count(*) FILTER (WHERE won) AS wins
        FROM ta GROUP BY team_id, opponent_id),
r AS (SELECT team_id, opponent_id, won,
             row_number() OVER (PARTITION BY team_id, opponent_id ORDER BY match_date DESC, match_id DESC) AS rn
      FROM ta),
last AS (SELECT team_id, opponent_id, avg(won::DOUBLE) AS recent_win_share FROM r WHERE rn <= 5
         GROUP BY team_id, opponent_id)
SELECT a.team_id, a.opponent_id, a.meetings, a.wins, a.wins / a.meetings AS win_rate, l.recent_win_share
FROM agg a JOIN last l USING (team_id, opponent_id)
"""


def toss_impact(fixtures: DataFrame) -> DataFrame:
    """Per venue and toss decision: played matches with a known toss and how often the toss winner won.

    Only decisions exactly 'bat' or 'field' by a toss winner on either side
    count; a tie (no winner) counts as a match the toss winner did not win.
    """
    from crease.operators.performances import played_fixtures

    toss = F.col("toss_winner_id")
    rows = played_fixtures(fixtures).where(
        F.col("toss_decision").isin("bat", "field") & ((toss == F.col("team1_id")) | (toss == F.col("team2_id"))))
    return rows.groupBy("venue_id", "toss_decision").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("winner_id") == toss).alias("toss_winner_wins"),
    ).withColumn("toss_win_rate", F.col("toss_winner_wins") / F.col("matches"))


TOSS_IMPACT_SQL = f"""
SELECT venue_id, toss_decision, count(*) AS matches,
       count(*) FILTER (WHERE winner_id = toss_winner_id) AS toss_winner_wins,
       count(*) FILTER (WHERE winner_id = toss_winner_id) / count(*) AS toss_win_rate
FROM ({PLAYED_FIXTURES_SQL})
WHERE toss_decision IN ('bat', 'field') AND toss_winner_id IN (team1_id, team2_id)
GROUP BY venue_id, toss_decision
"""
