"""Every team's recent form, kept current while match results and late corrections stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import json_fields as J
from crease.operators.performances import TEAM_APPEARANCES_SQL, team_appearances
from crease.operators.stats import DEFAULT_FORM_MATCHES
from crease.sources import changes as chg
from crease.streaming.landing import land_new_rows, read_landed


def form(appearances: DataFrame, n: int) -> DataFrame:
    """(team_id, recent_form, matches, last_match_id) over the last n appearances of each team that has any."""
    latest = Window.partitionBy("team_id").orderBy(F.col("match_date").desc(), F.col("match_id").desc())
    return (appearances.withColumn("place", F.row_number().over(latest)).where(F.col("place") <= n).groupBy("team_id")
            .agg(F.avg(F.col("won").cast("double")).alias("recent_form"), F.count(F.lit(1)).alias("matches"),
                 F.min_by("match_id", "place").alias("last_match_id")))


def run_live_form(changes: DataFrame, fixtures: DataFrame, teams: DataFrame, venues: DataFrame, folder: str,
                  n: int = DEFAULT_FORM_MATCHES) -> DataFrame:
    """Process every change that is new in the feed, then return the form of each team in ``teams``.

    Accepted changes of a micro-batch are added to those of earlier ones.  The form of the teams
    that they concern, now or before, is then computed again and kept under the batch's
    number.  For each field the change sent last wins, so the order of arrival, repeated
    changes and repeated batches make no difference.  ``folder`` belongs to one
    state of the stored tables and keeps the progress.
    """
    spark = changes.sparkSession
    land_new_rows(changes, "change_id", f"{folder}/landed")
    stored = fixtures.dropDuplicates(["match_id"])

    def correct(batch: DataFrame, number: int) -> None:
        validated = chg.validate_match_records(batch, fixtures, teams, venues)
        validated.where(F.col("accepted") & F.col("action").isin("update", "patch")).withColumn("batch", F.lit(number)) \
            .write.mode("append").parquet(f"{folder}/accepted")
        accepted = spark.read.parquet(f"{folder}/accepted").dropDuplicates(["change_id"])
        matches = accepted.where(F.col("batch") == number).select(F.col("target_id").alias("match_id")).distinct()
        document = J.parse(F.col("payload"))
        named = accepted.select(F.col("target_id").alias("match_id"), *[
            J.integer_like(document, side).alias(side) for side in ("team1_id", "team2_id")])
        concerned = (stored.select("match_id", "team1_id", "team2_id").unionByName(named).join(matches, "match_id", "left_semi")
                     .select(F.explode(F.array("team1_id", "team2_id")).alias("team_id")).distinct())
        current = team_appearances(chg.set_fields(stored, accepted, "match"))
        (concerned.where("team_id is not null").join(form(current.join(concerned, "team_id", "left_semi"), n), "team_id", "left")
         .withColumn("batch", F.lit(number)).write.mode("append").parquet(f"{folder}/form"))

    (read_landed(spark, changes.schema, f"{folder}/landed").writeStream.foreachBatch(correct)
     .option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start().awaitTermination())
    values = F.struct("recent_form", "matches", "last_match_id")
    latest = spark.read.parquet(f"{folder}/form").groupBy("team_id").agg(F.max_by(values, "batch").alias("latest"))
    first = form(team_appearances(stored), n).select("team_id", values.alias("first"))
    now = F.when(F.col("latest").isNotNull(), F.col("latest")).otherwise(F.col("first"))
    return teams.select("team_id").join(first, "team_id", "left").join(latest, "team_id", "left").select("team_id", now.alias("now")).select(
        "team_id", F.coalesce("now.recent_form", F.lit(0.5)).alias("recent_form"),
        F.coalesce("now.matches", F.lit(0)).cast("long").alias("matches"), "now.last_match_id")


LIVE_TEAM_FORM_SQL = f"""
WITH recorded AS ({chg.RECORD_RESULTS_SQL}),
a AS ({TEAM_APPEARANCES_SQL.replace("FROM fixtures", "FROM recorded")}),
r AS (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY match_date DESC, match_id DESC) AS place FROM a),
f AS (SELECT team_id, avg(won::INTEGER) AS recent_form, count(*) AS matches, arg_min(match_id, place) AS last_match_id
      FROM r WHERE place <= 5 GROUP BY team_id)
SELECT t.team_id, coalesce(f.recent_form, 0.5) AS recent_form, coalesce(f.matches, 0) AS matches, f.last_match_id
FROM teams t LEFT JOIN f USING (team_id)
"""
