"""Match features as they were known before each match.

Career profiles look at the whole history, so a past match's own result would
be part of its features.  Here every statistic counts only matches at a
strictly earlier instant.  A team's or venue's matches are first summed for each
instant; running totals over those rows then exclude the match itself and all
others of the same instant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.operators import performances as perf
from crease.operators.features import VENUE_SCORE_DEFAULT, VENUE_WICKETS_DEFAULT
from crease.operators.running import running_totals
from crease.operators.stats import DEFAULT_FORM_MATCHES

TEAM_STATS = ("win_rate", "home_advantage", "recent_form", "batting_avg", "bowling_avg", "history")


def _earlier(key: str, rows: int | None = None) -> Window:
    """All instants of a key before the current one, or the last ``rows`` of them."""
    return Window.partitionBy(key).orderBy("match_date").rowsBetween(
        Window.unboundedPreceding if rows is None else -rows, -1)


def team_history(appearances: DataFrame, n: int = DEFAULT_FORM_MATCHES) -> DataFrame:
    """(team_id, match_date, ...``TEAM_STATS``) of each instant at which a team played, from its earlier matches."""
    latest = F.slice(F.sort_array(F.collect_list(F.struct("match_id", "won")), False), 1, n)
    instants = appearances.where("match_date is not null").groupBy("team_id", "match_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("won").alias("wins"), F.count_if("home").alias("home_n"),
        F.count_if(F.col("home") & F.col("won")).alias("home_wins"), F.sum("score").alias("score"),
        F.sum("economy").alias("economy"), F.count("economy").alias("economy_n"), latest.alias("latest"))
    before = _earlier("team_id")

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column).over(before), F.lit(0))

    # an instant has one match at least, so the last n instants hold the last n matches
    last = F.slice(F.flatten(F.reverse(F.collect_list("latest").over(_earlier("team_id", n)))), 1, n)
    won = F.size(F.filter("last", lambda match: match["won"]))
    return instants.withColumn("last", last).select(
        "team_id", "match_date",
        F.coalesce(F.try_divide(total("wins"), total("n")), F.lit(0.0)).alias("win_rate"),
        F.coalesce(F.try_divide(total("home_wins"), total("home_n")), F.lit(0.0)).alias("home_advantage"),
        F.coalesce(F.try_divide(won, F.size("last")), F.lit(0.5)).alias("recent_form"),
        F.try_divide(total("score"), total("n")).alias("batting_avg"),
        F.try_divide(total("economy"), total("economy_n")).alias("bowling_avg"),
        total("n").alias("history"))


def venue_history(fixtures: DataFrame, performances: DataFrame) -> DataFrame:
    """(venue_id, match_date, earlier, avg_score, avg_wickets) of each instant at which a venue hosted a match."""
    wickets = (performances.where(F.col("innings_type") == perf.BOWLING)
               .groupBy("match_id").agg(F.sum("wickets").alias("wickets")))
    instants = (perf.played_fixtures(fixtures).where("match_date is not null")
                .select("match_id", "venue_id", "match_date", "team1_score").join(wickets, "match_id", "left")
                .groupBy("venue_id", "match_date").agg(
                    F.count(F.lit(1)).alias("n"), F.sum("team1_score").alias("score"),
                    F.sum("wickets").alias("wickets"), F.count("wickets").alias("wickets_n")))
    # there are few venues, so that each one's history is long
    sums = {f"upto_{c}": F.coalesce(F.col(c), F.lit(0)) for c in ("n", "score", "wickets", "wickets_n")}
    counted = running_totals(instants, ["venue_id"], F.date_trunc("month", "match_date"), ["match_date"], sums)
    total = lambda column: F.col(f"upto_{column}") - F.coalesce(F.col(column), F.lit(0))
    return counted.select("venue_id", "match_date", F.nullif(total("n"), F.lit(0)).alias("earlier"),
                          F.try_divide(total("score"), total("n")).alias("avg_score"),
                          F.try_divide(total("wickets"), 2 * total("wickets_n")).alias("avg_wickets"))


def asof_match_features(fixtures: DataFrame, teams: DataFrame, performances: DataFrame) -> DataFrame:
    """Training rows of the match model, each with the statistics known before the match.

    One row per played fixture of two known teams.  A team without earlier
    matches gets the defaults of its profile, a venue without them the usual
    score and wickets.  ``_winner_id`` lets callers leave out ties.
    """
    history = team_history(perf.team_appearances(fixtures))
    rows = perf.played_fixtures(fixtures)
    for side in ("team1", "team2"):
        known = teams.select(F.col("team_id").alias(f"{side}_id"))
        own = history.select(F.col("team_id").alias(f"{side}_id"), "match_date",
                             *[F.col(c).alias(f"{side}_{c}") for c in TEAM_STATS])
        rows = rows.join(known, f"{side}_id", "left_semi").join(own, [f"{side}_id", "match_date"], "left")
    rows = rows.join(venue_history(fixtures, performances), ["venue_id", "match_date"], "left")
    unseen = F.col("earlier").isNull()
    defaults = {"win_rate": 0.0, "home_advantage": 0.0, "recent_form": 0.5, "history": 0}
    return rows.select(
        "match_id", "match_date", "venue_id",
        *[F.coalesce(f"{side}_{c}", F.lit(defaults.get(c))).alias(f"{side}_{c}")
          for side in ("team1", "team2") for c in TEAM_STATS],
        F.when(unseen, VENUE_SCORE_DEFAULT).otherwise(F.col("avg_score")).alias("venue_avg_score"),
        F.when(unseen, VENUE_WICKETS_DEFAULT).otherwise(F.col("avg_wickets")).alias("venue_avg_wickets"),
        F.coalesce("is_day_night", F.lit(False)).alias("is_day_night"),
        F.coalesce("pitch_type", F.lit("balanced")).alias("pitch_type"),
        F.when(F.col("toss_winner_id") == F.col("team1_id"), 1).otherwise(0).alias("toss_winner_team1"),
        "toss_decision", F.when(F.col("winner_id") == F.col("team1_id"), 1).otherwise(0).alias("label"),
        F.col("winner_id").alias("_winner_id"))


_SIDE_SQL = """
  SELECT f.match_id, count(h.match_id) AS history,
         coalesce(avg(h.won::INT), 0.0) AS win_rate,
         coalesce(avg(h.won::INT) FILTER (WHERE h.home), 0.0) AS home_advantage,
         coalesce(list_avg(list_slice(list(h.won::INT ORDER BY h.match_date DESC, h.match_id DESC)
                                      FILTER (WHERE h.match_id IS NOT NULL), 1, 5)), 0.5) AS recent_form,
         avg(h.score) AS batting_avg, avg(h.economy) AS bowling_avg
  FROM played f LEFT JOIN ta h ON h.team_id = f.{side}_id AND h.match_date < f.match_date
  GROUP BY f.match_id"""

#: Looks back over the whole history for every match anew.
ASOF_MATCH_FEATURES_SQL = f"""
WITH played AS ({perf.PLAYED_FIXTURES_SQL}), ta AS ({perf.TEAM_APPEARANCES_SQL}),
w AS (SELECT match_id, sum(wickets) AS wickets FROM ({perf.UNION_DISCIPLINES_SQL}) WHERE innings_type = 'bowling'
      GROUP BY match_id),
a AS ({_SIDE_SQL.format(side="team1")}), b AS ({_SIDE_SQL.format(side="team2")}),
v AS (
  SELECT f.match_id, count(h.match_id) AS earlier, avg(h.team1_score) AS avg_score,
         sum(w.wickets) / (2.0 * nullif(count(w.wickets), 0)) AS avg_wickets
  FROM played f LEFT JOIN played h ON h.venue_id = f.venue_id AND h.match_date < f.match_date
  LEFT JOIN w ON w.match_id = h.match_id GROUP BY f.match_id)
SELECT f.match_id, f.match_date, f.venue_id,
       {", ".join(f"{t}.{c}" for t in "ab" for c in TEAM_STATS)},
       CASE WHEN v.earlier = 0 THEN 160.0 ELSE v.avg_score END,
       CASE WHEN v.earlier = 0 THEN 7.0 ELSE v.avg_wickets END,
       coalesce(f.is_day_night, false), coalesce(f.pitch_type, 'balanced'),
       CASE WHEN f.toss_winner_id = f.team1_id THEN 1 ELSE 0 END, f.toss_decision,
       CASE WHEN f.winner_id = f.team1_id THEN 1 ELSE 0 END
FROM played f JOIN a USING (match_id) JOIN b USING (match_id) JOIN v USING (match_id)
WHERE f.team1_id IN (SELECT team_id FROM teams) AND f.team2_id IN (SELECT team_id FROM teams)
"""
