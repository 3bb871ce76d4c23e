"""Series of matches without defeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.performances import TEAM_APPEARANCES_SQL, played_fixtures
from crease.operators.running import running_totals


def unbeaten_runs(teams: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Each team's longest series of matches without defeat, its first and last match, and the series it is on now.

    A team is beaten when its opponent is the recorded winner.  Matches are in
    order of match_date, then match_id; of equally long series the latest counts.
    A series is all matches with the same number of defeats up to them, less the
    defeat that begins it.  A team without such matches has 0 and NULL.
    """
    side = lambda own, other: F.struct(F.col(own).alias("team_id"), F.coalesce(F.col("winner_id") == F.col(other), F.lit(False)).alias("beaten"))
    matches = played_fixtures(fixtures).select(
        "match_id", "match_date", F.inline(F.array(side("team1_id", "team2_id"), side("team2_id", "team1_id"))))
    counted = running_totals(matches, ["team_id"], F.date_trunc("month", "match_date"), ["match_date", "match_id"],
                             {"defeats": F.col("beaten").cast("long")})
    place = F.struct("match_date", "match_id")
    series = counted.groupBy("team_id", "defeats").agg(
        F.count_if(~F.col("beaten")).alias("length"), F.min(F.when(~F.col("beaten"), place)).alias("first"),
        F.max(F.when(~F.col("beaten"), place)).alias("last"))
    best = series.groupBy("team_id").agg(
        F.max(F.when(F.col("length") > 0, F.struct("length", "last", "first"))).alias("best"),
        F.max_by("length", "defeats").alias("current"))
    return teams.select("team_id").join(best, "team_id", "left").select(
        "team_id", F.coalesce("best.length", F.lit(0)).cast("long").alias("longest_run"),
        F.col("best.first.match_id").alias("first_match_id"), F.col("best.last.match_id").alias("last_match_id"),
        F.coalesce("current", F.lit(0)).cast("long").alias("current_run"))


UNBEATEN_RUNS_SQL = f"""
WITH m AS (
  SELECT a.team_id, a.match_id, a.match_date, coalesce(f.winner_id = a.opponent_id, false) AS beaten
  FROM ({TEAM_APPEARANCES_SQL}) a JOIN fixtures f USING (match_id)
),
c AS (SELECT *, sum(beaten::INTEGER) OVER (PARTITION BY team_id ORDER BY match_date, match_id) AS defeats FROM m),
s AS (
  SELECT team_id, defeats, count(*) FILTER (WHERE NOT beaten) AS length,
         arg_min(match_id, (match_date, match_id)) FILTER (WHERE NOT beaten) AS first_match_id,
         arg_max(match_id, (match_date, match_id)) FILTER (WHERE NOT beaten) AS last_match_id
  FROM c GROUP BY team_id, defeats
),
r AS (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY length DESC, defeats DESC) AS rank,
             last_value(length) OVER (PARTITION BY team_id ORDER BY defeats
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS current_run FROM s)
SELECT t.team_id, coalesce(r.length, 0) AS longest_run, r.first_match_id, r.last_match_id,
       coalesce(r.current_run, 0) AS current_run
FROM teams t LEFT JOIN r ON r.team_id = t.team_id AND r.rank = 1
"""
