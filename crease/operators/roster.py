"""Which team each player belonged to and when, from the stored players and the changes made to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import json_fields as J
from crease.operators.performances import PLAYED_FIXTURES_SQL, by_match, played_fixtures
from crease.sources import changes as chg

#: A player's matches meet the player's stints in so many parts.
PARTS = 16


def team_changes(players: DataFrame, validated: DataFrame) -> DataFrame:
    """(player_id, team_id, since): a player's stored team, with NULL as its start, and every team that a change named.

    Created players have the keys that ``changes.new_rows`` gives them.  Of
    changes sent at one time, the one with the highest change_id counts.
    """
    stored = players.dropDuplicates(["player_id"]).select(
        "player_id", "team_id", F.lit(None).cast("timestamp_ntz").alias("since"))
    edits = (validated.where(F.col("accepted") & F.col("action").isin("update", "patch"))
             .select(F.col("target_id").alias("player_id"), "sent_at", "change_id",
                     J.integer_like(J.parse(F.col("payload")), "team_id").alias("team_id")).where("team_id is not null")
             .groupBy("player_id", "sent_at").agg(F.max_by("team_id", "change_id").alias("team_id"))
             .select("player_id", "team_id", F.col("sent_at").alias("since")))
    created = chg.new_rows(players, validated, "player", keep=("sent_at",)).select(
        "player_id", "team_id", F.col("sent_at").alias("since"))
    return stored.unionByName(edits).unionByName(created)


def stints(teams_since: DataFrame) -> DataFrame:
    """(player_id, stint, team_id, valid_from, valid_to): unbroken periods in one team, numbered in order of time.

    Naming the present team again starts no stint.  The first stint of a
    stored player has no start, and the last of every player no end.
    """
    time = Window.partitionBy("player_id").orderBy(F.col("since").asc_nulls_first())
    moved = F.lag("team_id").over(time).isNull() | (F.lag("team_id").over(time) != F.col("team_id"))
    return (teams_since.withColumn("moved", moved).where("moved")
            .select("player_id", F.row_number().over(time).alias("stint"), "team_id", F.col("since").alias("valid_from"),
                    F.lead("since").over(time).alias("valid_to")))


def roster_history(players: DataFrame, validated: DataFrame, scorecards: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Each player's stints with ``matches``, the played matches within them for which the player has a scorecard.

    Scorecards meet only the list of the player's starts, a few for each player, so
    no scorecard is multiplied.  They meet in parts, and matches are told apart in
    partitions by match, so that no task holds all scorecards of a very busy player.
    """
    periods = stints(team_changes(players, validated)).checkpoint()
    starts = periods.groupBy("player_id").agg(F.sort_array(F.collect_list(F.struct("stint", "valid_from"))).alias("starts"))
    size = scorecards.count()
    dated = (by_match(scorecards.select("player_id", "match_id"), size).distinct()
             .join(played_fixtures(fixtures).select("match_id", "match_date"), "match_id")
             .withColumn("part", F.pmod(F.hash("match_id"), F.lit(PARTS)))
             .join(starts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))), ["player_id", "part"]))
    begun = F.filter("starts", lambda s: s["valid_from"].isNull() | (s["valid_from"] <= F.col("match_date")))
    matches = (by_match(dated.select("player_id", F.size(begun).alias("stint"), "match_id"), size).distinct()
               .groupBy("player_id", "stint").agg(F.count(F.lit(1)).alias("matches")))
    return periods.join(matches, ["player_id", "stint"], "left").withColumn("matches", F.coalesce("matches", F.lit(0).cast("long")))


ROSTER_HISTORY_SQL = f"""
WITH v AS ({chg.VALIDATE_RECORDS_SQL}),
ch AS (SELECT DISTINCT ON (change_id) * FROM change_requests WHERE entity = 'player'),
a AS (SELECT ch.*, {J.duck_integer_like('payload', 'team_id')} AS new_team FROM ch JOIN v USING (change_id) WHERE v.accepted),
named AS (
  SELECT player_id, team_id, NULL::TIMESTAMP AS since FROM players
  UNION ALL
  SELECT target_id, arg_max(new_team, change_id), sent_at FROM a
  WHERE action IN ('update', 'patch') AND new_team IS NOT NULL GROUP BY target_id, sent_at
  UNION ALL
  SELECT (SELECT max(player_id) FROM players) + row_number() OVER (ORDER BY sent_at, change_id), new_team, sent_at
  FROM a WHERE action = 'create'
),
moves AS (SELECT *, lag(team_id) OVER (PARTITION BY player_id ORDER BY since NULLS FIRST) AS before FROM named),
s AS (
  SELECT player_id, team_id, since AS valid_from,
         row_number() OVER (PARTITION BY player_id ORDER BY since NULLS FIRST)::INTEGER AS stint,
         lead(since) OVER (PARTITION BY player_id ORDER BY since NULLS FIRST) AS valid_to
  FROM moves WHERE before IS NULL OR before <> team_id
)
SELECT s.player_id, s.stint, s.team_id, s.valid_from, s.valid_to, count(DISTINCT f.match_id) AS matches
FROM s LEFT JOIN scorecards c USING (player_id)
LEFT JOIN ({PLAYED_FIXTURES_SQL}) f ON f.match_id = c.match_id
  AND (s.valid_from IS NULL OR f.match_date >= s.valid_from) AND (s.valid_to IS NULL OR f.match_date < s.valid_to)
GROUP BY ALL
"""
