"""The match model over seasons: a walk-forward test on past ones, a forecast of the current one and its odds.

A season is the calendar year of a match.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import features as feat
from crease.operators import performances as perf
from crease.plans import modeling as M
from crease.session import checkpoint_root

BACKTEST_SCHEMA = "season int, train_rows long, test_rows long, baseline double, accuracy double, brier double"
#: Matches whose chances are combined at a time.
LOT = 2000


def backtest_match_model(spark: SparkSession, features: DataFrame, folder: str, first_season: int = 2024,
                         **params) -> DataFrame:
    """Fit on all earlier seasons, predict the next one, and compare with guessing the more frequent result.

    ``features`` are rows whose statistics were known before each match.  They are
    written once to ``folder``, as is the probability of every test match.
    Seasons are fitted at the same time; one without earlier rows is left out.
    """
    spec = M.MATCH.with_params(**params)
    (features.where("_winner_id is not null").withColumn("season", F.year("match_date"))
     .where("season is not null").write.parquet(f"{folder}/rows"))
    rows = spark.read.parquet(f"{folder}/rows")
    seasons = sorted(r[0] for r in rows.select("season").distinct().collect())

    @inheritable_thread_target(spark)
    def test(season: int) -> DataFrame:
        train = rows.where(F.col("season") < season)
        size, ones = train.agg(F.count(F.lit(1)), F.sum("label")).first()
        train = train.repartition(M.training_partitions(size)).persist()
        model = M.fit_trees(spec, train, size)
        train.unpersist()
        scored = model.score(rows.where(F.col("season") == season)).select(
            "season", "match_id", "label", "probability", "prediction", F.lit(size).alias("train_rows"),
            F.lit(int(2 * ones >= size)).alias("guess"))
        scored.write.parquet(f"{folder}/probabilities/fold={season}")
        return spark.read.parquet(f"{folder}/probabilities/fold={season}")

    tested = [s for s in seasons[1:] if s >= first_season]
    if not tested:
        return spark.createDataFrame([], BACKTEST_SCHEMA)
    with ThreadPoolExecutor(len(tested)) as pool:
        scored = reduce(DataFrame.unionByName, pool.map(test, tested))
    share = lambda right: F.avg(right.cast("double"))
    return scored.groupBy("season").agg(
        F.max("train_rows").cast("long").alias("train_rows"), F.count(F.lit(1)).alias("test_rows"),
        share(F.col("label") == F.col("guess")).alias("baseline"),
        share(F.col("label") == F.col("prediction")).alias("accuracy"),
        F.avg((F.col("probability") - F.col("label")) ** 2).alias("brier"))


def season_records(fixtures: DataFrame, team_profile: DataFrame, model: M.TrainedModel,
                   now: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """(season, team_id, match_id, chance) of each scheduled fixture and side, and (season, team_id, played, won) so far.

    ``now`` defaults to the date of the last played match.  A team that is
    not in the profiles has missing statistics; its fixtures still count.
    """
    at = (perf.played_fixtures(fixtures).select(F.max("match_date")).scalar() if now is None
          else F.lit(now).cast("timestamp_ntz"))
    season = F.year("match_date").alias("season")
    scheduled = fixtures.where((F.col("team1_score").isNull() | F.col("team2_score").isNull())
                               & (F.col("team1_id") != F.col("team2_id")) & (F.col("match_date") > at))
    chances = model.score(feat.serving_match_features(scheduled, team_profile, how="left")).select(
        "match_id", F.col("probability").alias("p"))
    ahead = scheduled.select("match_id", season, "team1_id", "team2_id").join(chances, "match_id").select(
        "match_id", "season", F.inline(F.array(*[
            F.struct(F.col(side).alias("team_id"), chance.alias("chance"))
            for side, chance in (("team1_id", F.col("p")), ("team2_id", 1 - F.col("p")))])))
    past = perf.team_appearances(fixtures).where(F.col("match_date") <= at).groupBy(season, "team_id").agg(
        F.count(F.lit(1)).alias("played"), F.count_if("won").alias("won"))
    return ahead, past


def forecast_season(fixtures: DataFrame, team_profile: DataFrame, model: M.TrainedModel,
                    now: dt.datetime | None = None) -> DataFrame:
    """Expected wins by season's end of each team with scheduled fixtures (see ``season_records``)."""
    ahead, past = season_records(fixtures, team_profile, model, now)
    ahead = ahead.groupBy("season", "team_id").agg(F.count(F.lit(1)).alias("remaining"), F.sum("chance").alias("chances"))
    count = lambda column: F.coalesce(column, F.lit(0).cast("long"))
    return ahead.join(past, ["season", "team_id"], "left").select(
        "season", "team_id", count("played").alias("played"), count("won").alias("won"), "remaining",
        (count("won") + F.col("chances")).alias("expected_wins"))


def wins_distribution(chances: np.ndarray) -> np.ndarray:
    """Probability of each number of wins, from 0, in independent matches won with the given chances.

    Halves are worked out first and then combined, so that no sum has more terms
    than it needs.  All terms are positive: the smallest probabilities are exact too.
    """
    if len(chances) < 2:
        return np.array([1.0 - chances[0], chances[0]]) if len(chances) else np.ones(1)
    half = len(chances) // 2
    return np.convolve(wins_distribution(chances[:half]), wins_distribution(chances[half:]))


def season_win_odds(fixtures: DataFrame, team_profile: DataFrame, model: M.TrainedModel,
                    now: dt.datetime | None = None) -> DataFrame:
    """(season, team_id, wins, probability, at_least) for every number of wins that a team can still end a season with.

    A team's scheduled matches count as independent, with the chances that
    ``forecast_season`` adds up.  They are combined in lots of ``LOT`` matches,
    then lot by lot, so that no task has to hold all chances of a busy team.
    """
    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.iloc[:1][["season", "team_id"]].assign(odds=[wins_distribution(rows["chance"].to_numpy())])

    def odds(rows: pd.DataFrame) -> pd.DataFrame:
        chances = reduce(np.convolve, sorted(rows["odds"], key=len))
        season, team, won = rows.iloc[0][["season", "team_id", "won"]]
        return pd.DataFrame({"season": season, "team_id": team, "wins": int(won) + np.arange(len(chances)), "probability": chances,
                             "at_least": np.minimum(1.0, chances[::-1].cumsum()[::-1])})

    ahead, past = season_records(fixtures, team_profile, model, now)
    checkpoint_root(fixtures.sparkSession)
    ahead = ahead.checkpoint()  # two small rows for each scheduled fixture, so that they are scored once
    sizes = ahead.groupBy("season", "team_id").agg(F.ceil(F.count(F.lit(1)) / LOT).alias("lots"))
    lots = (ahead.join(sizes, ["season", "team_id"]).withColumn("lot", F.pmod(F.xxhash64("match_id"), "lots"))
            .groupBy("season", "team_id", "lot").applyInPandas(combine, "season int, team_id long, odds array<double>"))
    return (lots.join(past, ["season", "team_id"], "left").withColumn("won", F.coalesce("won", F.lit(0)))
            .groupBy("season", "team_id").applyInPandas(
                odds, "season int, team_id long, wins long, probability double, at_least double"))
