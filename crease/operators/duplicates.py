"""Rows that stand for one thing twice: players under similar names, and scorecards typed in again."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PLACEHOLDER_PLAYER = 1
#: What tells two entries of a player in a match apart.
FIGURES = ("runs_scored", "balls_faced", "fours", "sixes", "overs_bowled", "wickets_taken", "runs_conceded")


@F.pandas_udf(T.StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Letters and digits only, in lower case and without accents (Spark has no Unicode decomposition)."""
    def plain(name: str | None) -> str | None:
        return None if name is None else "".join(
            c for c in unicodedata.normalize("NFKD", name) if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd").lower()

    return names.map(plain)


def one_slip_apart(a: Column, b: Column) -> Column:
    """Whether two different texts become equal by inserting, deleting or replacing a character or swapping two neighbours."""
    differ = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x != y)
    at = F.array_position(differ, True).cast("int")
    swapped = F.concat(F.substr(a, F.lit(1), at - 1), F.substr(a, at + 1, F.lit(1)), F.substr(a, at, F.lit(1)), F.substr(a, at + 2))
    return (F.levenshtein(a, b) == 1) | ((F.length(a) == F.length(b)) & (swapped == b))


def similar_names(names: DataFrame) -> DataFrame:
    """(a, b, distance) of all pairs of different ``name`` values that are one slip apart and start alike.

    Two such names have a form in common: themselves, or what is left without one
    character.  Only names that share a form are compared, each pair once.
    """
    places = F.sequence(F.lit(1), F.length("name"))
    forms = names.where("name <> ''").distinct().select("name", F.explode(F.array_distinct(F.concat(F.array("name"), F.transform(
        places, lambda i: F.concat(F.substr("name", F.lit(1), i - 1), F.substr("name", i + 1)))))).alias("form"),
        F.substring("name", 1, 1).alias("initial"))
    pairs = (forms.withColumnRenamed("name", "a").join(forms.withColumnRenamed("name", "b"), ["initial", "form"])
             .where("a < b").select("a", "b").distinct())
    return pairs.where(one_slip_apart(F.col("a"), F.col("b"))).withColumn("distance", F.lit(1))


def duplicate_players(players: DataFrame, scorecards: DataFrame) -> DataFrame:
    """(player_id, other_id, distance, same_team, shared_matches) of each pair of players with matching names.

    Case, accents, spaces and punctuation don't count; equal names have distance 0,
    names one slip apart 1.  Matches in which both have a scorecard speak for two people.
    A name without letters and digits matches none.
    """
    named = players.dropDuplicates(["player_id"]).select("player_id", "team_id", plain_name("name").alias("name")).checkpoint()
    first = named.select("player_id", F.col("team_id").alias("team"), F.col("name").alias("a"))
    second = named.select(F.col("player_id").alias("other_id"), F.col("team_id").alias("other_team"), F.col("name").alias("b"))
    near = similar_names(named.select("name"))
    either = near.unionByName(near.select(F.col("b").alias("a"), F.col("a").alias("b"), "distance"))
    same = first.where("a <> ''").join(second, F.col("a") == F.col("b")).withColumn("distance", F.lit(0))
    slips = first.join(either, "a").join(second, "b")
    columns = ["player_id", "other_id", "distance", F.equal_null("team", "other_team").alias("same_team")]
    pairs = same.select(*columns).unionByName(slips.select(*columns)).where("player_id < other_id").checkpoint()

    involved = pairs.select(F.explode(F.array("player_id", "other_id")).alias("player_id")).distinct()
    seen = scorecards.select("player_id", "match_id").join(involved, "player_id", "left_semi").distinct()
    shared = (pairs.select("player_id", "other_id").join(seen, "player_id")
              .join(seen.withColumnRenamed("player_id", "other_id"), ["other_id", "match_id"])
              .groupBy("player_id", "other_id").agg(F.count(F.lit(1)).alias("shared_matches")))
    return pairs.join(shared, ["player_id", "other_id"], "left").withColumn(
        "shared_matches", F.coalesce("shared_matches", F.lit(0)).cast("long"))


def double_entries(scorecards: DataFrame) -> DataFrame:
    """(scorecard_id, kept_id, player_id, match_id) of each scorecard that repeats one with a lower key.

    Repeated figures of one player in one match are a double entry; a NULL count is 0.  The
    placeholder player stands for several people, so its rows never are.
    """
    figures = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in FIGURES]
    rows = scorecards.where(F.col("player_id") != PLACEHOLDER_PLAYER).select("scorecard_id", "player_id", "match_id", *figures)
    return (rows.groupBy("player_id", "match_id", *FIGURES).agg(F.array_sort(F.collect_set("scorecard_id")).alias("ids"))
            .where(F.size("ids") > 1)
            .select(F.explode(F.slice("ids", F.lit(2), F.size("ids"))).alias("scorecard_id"), F.col("ids")[0].alias("kept_id"),
                    "player_id", "match_id"))


DOUBLE_ENTRIES_SQL = f"""
WITH s AS (SELECT DISTINCT ON (scorecard_id) scorecard_id, player_id, match_id,
                  {", ".join(f"coalesce({c}, 0) AS {c}" for c in FIGURES)} FROM scorecards WHERE player_id <> 1),
k AS (SELECT scorecard_id, min(scorecard_id) OVER (PARTITION BY player_id, match_id, {", ".join(FIGURES)}) AS kept_id,
             player_id, match_id FROM s)
SELECT * FROM k WHERE scorecard_id <> kept_id
"""
