"""Played history reshaped for statistics.

* ``played_fixtures``   -- fixtures with both scores and two distinct sides.
* ``union_disciplines`` -- wide scorecards to long batting/bowling rows.
* ``split_by_discipline`` -- one discipline with only its own columns.
* ``team_appearances``  -- both sides of each match as one row per team.
* ``innings_rows``      -- two innings per match, sides swapped.

Reshapes use ``inline``/``explode`` over a two-element array: one scan and a
Generate node, never a UNION of two scans or an OR-join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATTING, BOWLING = "batting", "bowling"
#: Scorecards that one task groups, sorts and counts; each takes up to a kilobyte of its memory.
ROWS_PER_TASK = 500_000
#: Shuffled bytes that one task reads; sorting the packed keys of scorecards takes up to 25 times as much memory.
MERGED_BYTES = "16m"

PLAYED_FIXTURES_SQL = """
SELECT * REPLACE (CASE WHEN isnan(economy) THEN NULL ELSE economy END AS economy)
FROM fixtures
WHERE team1_score IS NOT NULL AND team2_score IS NOT NULL AND team1_id <> team2_id
"""


def is_played() -> Column:
    return (F.col("team1_score").isNotNull() & F.col("team2_score").isNotNull()
            & (F.col("team1_id") != F.col("team2_id")))


def played_fixtures(fixtures: DataFrame) -> DataFrame:
    """Fixtures that were played: both scores recorded and two distinct sides."""
    return fixtures.where(is_played())


def true_overs(overs_bowled: Column) -> Column:
    """Cricket notation to true overs: 3.4 is three overs and four balls."""
    whole = F.floor(overs_bowled)
    balls = F.round((overs_bowled - whole) * 10)
    return whole + balls / 6.0


def widen_shuffles(spark: SparkSession, size: int) -> None:
    """Let the session's shuffles have a partition for every ``ROWS_PER_TASK`` of so many rows.

    Later sorts and groupings of rows, by whatever key, then hold no more of a
    larger table in one task.  The number is only ever raised; Spark merges small
    partitions, here up to ``MERGED_BYTES``.
    """
    number, merged = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    wanted = math.ceil(size / ROWS_PER_TASK)
    if int(spark.conf.get(number)) < wanted:
        spark.conf.set(number, str(wanted))
    if wanted > 1:
        spark.conf.set(merged, MERGED_BYTES)


def by_match(rows: DataFrame, size: int) -> DataFrame:
    """Hash-partition rows by ``match_id``, into more partitions the more rows there are.

    ``size`` is their number or a bound of it.  Rows that fit one task are left
    to Spark, which merges small partitions.
    """
    if size <= ROWS_PER_TASK:
        return rows.repartition("match_id")
    return rows.repartition(max(math.ceil(size / ROWS_PER_TASK), rows.sparkSession.sparkContext.defaultParallelism), "match_id")


def union_disciplines(scorecards: DataFrame, fixtures: DataFrame, size: int | None = None) -> DataFrame:
    """Long performance rows, one per discipline performed in a played match.

    Stored copies (rows sharing ``scorecard_id``) count once.  Copies share
    their match, so scorecards are hash-partitioned by ``match_id`` once: the
    de-duplication on ``(match_id, scorecard_id)`` and a sort-merge join with
    the played fixtures both reuse that partitioning.  Every consumer reads
    the same columns, so a job that needs these rows twice (career
    aggregates and recent form) reuses the one shuffle.  ``size`` bounds the
    number of scorecards; without it they are counted.
    """
    played = played_fixtures(fixtures).select("match_id", "match_date")
    cards = scorecards.select("scorecard_id", "player_id", "match_id", "runs_scored", "balls_faced",
                              "overs_bowled", "wickets_taken", "runs_conceded")
    size = scorecards.count() if size is None else size
    widen_shuffles(scorecards.sparkSession, size)
    sc = by_match(cards, size).dropDuplicates(["match_id", "scorecard_id"])
    base = sc.join(played, "match_id")

    balls = F.coalesce(F.col("balls_faced"), F.lit(0))
    overs = true_overs(F.col("overs_bowled"))
    conceded = F.coalesce(F.col("runs_conceded"), F.lit(0))
    wickets = F.col("wickets_taken")
    null_d, null_i = F.lit(None).cast("double"), F.lit(None).cast("int")

    def entry(kind, runs, balls_, sr, ov, wk, econ, bavg) -> Column:
        return F.struct(
            F.lit(kind).alias("innings_type"), runs.alias("runs"), balls_.alias("balls_faced"),
            sr.alias("strike_rate"), ov.alias("overs"), wk.alias("wickets"),
            econ.alias("economy_rate"), bavg.alias("bowling_average"),
        )

    batting = F.when(
        balls > 0,
        entry(BATTING, F.col("runs_scored"), balls, F.col("runs_scored") * 100.0 / balls,
              null_d, null_i, null_d, null_d),
    )
    bowling = F.when(
        F.col("overs_bowled") > 0,
        entry(BOWLING, null_i, null_i, null_d, overs, wickets, conceded / overs,
              F.when(wickets != 0, conceded / wickets)),
    )
    rows = base.select(
        "scorecard_id", "match_id", "player_id", "match_date",
        F.explode(F.filter(F.array(batting, bowling), lambda e: e.isNotNull())).alias("e"),
    )
    return rows.select(
        "scorecard_id", "e.innings_type", "match_id", "player_id", "match_date",
        "e.runs", "e.balls_faced", "e.strike_rate", "e.overs", "e.wickets",
        "e.economy_rate", "e.bowling_average",
    )


UNION_DISCIPLINES_SQL = f"""
WITH played AS ({PLAYED_FIXTURES_SQL}),
sc AS (SELECT DISTINCT ON (scorecard_id) * FROM scorecards),
base AS (
  SELECT s.*, p.match_date,
         floor(s.overs_bowled) + round((s.overs_bowled - floor(s.overs_bowled)) * 10) / 6.0 AS ov
  FROM sc s JOIN played p USING (match_id)
)
SELECT scorecard_id, 'batting' AS innings_type, match_id, player_id, match_date,
       runs_scored AS runs, balls_faced, runs_scored * 100.0 / balls_faced AS strike_rate,
       NULL::DOUBLE AS overs, NULL::INTEGER AS wickets, NULL::DOUBLE AS economy_rate,
       NULL::DOUBLE AS bowling_average
FROM base WHERE coalesce(balls_faced, 0) > 0
UNION ALL
SELECT scorecard_id, 'bowling', match_id, player_id, match_date,
       NULL, NULL, NULL, ov, wickets_taken, coalesce(runs_conceded, 0) / ov,
       CASE WHEN wickets_taken = 0 THEN NULL ELSE coalesce(runs_conceded, 0) / wickets_taken END
FROM base WHERE overs_bowled > 0
"""


_DISCIPLINE_COLUMNS = {
    BATTING: ("runs", "balls_faced", "strike_rate"),
    BOWLING: ("overs", "wickets", "economy_rate", "bowling_average"),
}


def split_by_discipline(performances: DataFrame, discipline: str = BATTING) -> DataFrame:
    """Keep one discipline's rows with the keys and only that discipline's columns."""
    if discipline not in _DISCIPLINE_COLUMNS:
        raise ValueError(f"discipline must be batting or bowling, not {discipline!r}")
    return performances.where(F.col("innings_type") == discipline).select(
        "scorecard_id", "match_id", "player_id", "match_date", *_DISCIPLINE_COLUMNS[discipline]
    )


SPLIT_BATTING_SQL = f"""
SELECT scorecard_id, match_id, player_id, match_date, runs, balls_faced, strike_rate
FROM ({UNION_DISCIPLINES_SQL}) WHERE innings_type = 'batting'
"""


def team_appearances(fixtures: DataFrame) -> DataFrame:
    """Both sides of every played match, one row per (match, team)."""
    played = played_fixtures(fixtures)

    def side(team: str, other: str) -> Column:
        return F.struct(
            F.col(team).alias("team_id"), F.col(other).alias("opponent_id"),
            F.coalesce(F.col("winner_id") == F.col(team), F.lit(False)).alias("won"),
            F.coalesce(F.col("venue_team_id") == F.col(team), F.lit(False)).alias("home"),
        )

    return played.select(
        "match_id", "match_date", F.col("team1_score").alias("score"), "economy",
        F.inline(F.array(side("team1_id", "team2_id"), side("team2_id", "team1_id"))),
    ).select("match_id", "team_id", "opponent_id", "match_date", "won", "home", "score", "economy")


TEAM_APPEARANCES_SQL = f"""
WITH played AS ({PLAYED_FIXTURES_SQL})
SELECT match_id, team1_id AS team_id, team2_id AS opponent_id, match_date,
       coalesce(winner_id = team1_id, false) AS won, coalesce(venue_team_id = team1_id, false) AS home,
       team1_score AS score, economy
FROM played
UNION ALL
SELECT match_id, team2_id, team1_id, match_date,
       coalesce(winner_id = team2_id, false), coalesce(venue_team_id = team2_id, false),
       team1_score, economy
FROM played
"""


def first_batting_side() -> Column:
    """The toss winner bats first on 'bat', the other side on 'field', else team1."""
    toss, t1, t2 = F.col("toss_winner_id"), F.col("team1_id"), F.col("team2_id")
    other = F.when(toss == t1, t2).otherwise(t1)
    on_side = toss.isNotNull() & ((toss == t1) | (toss == t2))
    return (F.when(on_side & (F.col("toss_decision") == "bat"), toss)
             .when(on_side & (F.col("toss_decision") == "field"), other)
             .otherwise(t1))


def innings_rows(fixtures: DataFrame, conditions: tuple[str, ...] = ()) -> DataFrame:
    """Two innings per played match; ``final_score`` is the batting side's own score.

    ``conditions`` names further columns of the fixtures to add.
    """
    played = played_fixtures(fixtures).withColumn("_first", first_batting_side())
    t1, t2 = F.col("team1_id"), F.col("team2_id")
    second = F.when(F.col("_first") == t1, t2).otherwise(t1)

    def score_of(team: Column) -> Column:
        return F.when(team == t1, F.col("team1_score")).otherwise(F.col("team2_score"))

    def inning(bat: Column, bowl: Column, first: bool) -> Column:
        return F.struct(bat.alias("batting_team_id"), bowl.alias("bowling_team_id"),
                        F.lit(first).alias("is_first_innings"), score_of(bat).alias("final_score"))

    return played.select(
        "match_id", "venue_id", "match_date", *conditions,
        F.inline(F.array(inning(F.col("_first"), second, True), inning(second, F.col("_first"), False))),
    ).select("match_id", "batting_team_id", "bowling_team_id", "is_first_innings", "final_score",
             "venue_id", "match_date", *conditions)


INNINGS_ROWS_SQL = f"""
WITH played AS ({PLAYED_FIXTURES_SQL}),
f AS (
  SELECT *, CASE
      WHEN toss_winner_id IN (team1_id, team2_id) AND toss_decision = 'bat' THEN toss_winner_id
      WHEN toss_winner_id IN (team1_id, team2_id) AND toss_decision = 'field'
        THEN CASE WHEN toss_winner_id = team1_id THEN team2_id ELSE team1_id END
      ELSE team1_id END AS first_side
  FROM played
),
g AS (SELECT *, CASE WHEN first_side = team1_id THEN team2_id ELSE team1_id END AS second_side FROM f)
SELECT match_id, first_side AS batting_team_id, second_side AS bowling_team_id, true AS is_first_innings,
       CASE WHEN first_side = team1_id THEN team1_score ELSE team2_score END AS final_score, venue_id, match_date
FROM g
UNION ALL
SELECT match_id, second_side, first_side, false,
       CASE WHEN second_side = team1_id THEN team1_score ELSE team2_score END, venue_id, match_date
FROM g
"""
