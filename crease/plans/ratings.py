"""Ratings of teams and players that allow for whom they met and where.

Both are linear models with one coefficient for each team, player or ground.
Spark ML fits them over partitioned rows; only the coefficients, as many as there
are rated teams or players, pass through the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.operators.performances import BATTING, played_fixtures
from crease.session import checkpoint_root
from crease.sources.sinks import assign_keys

#: How strongly effects are drawn to 0, in innings.
PENALTY = 10.0
#: Expected wins of a team may be so far off, and steps may change a strength's logarithm by so much.
EXACT, LONGEST_STEP, STEPS = 1e-7, 2.0, 60

MODEL_ROW = T.StructType([T.StructField("features", VectorUDT()), T.StructField("label", T.DoubleType()),
                          T.StructField("weight", T.DoubleType())])


def model_rows(places: np.ndarray, values: np.ndarray, size: int, label: np.ndarray, weight: np.ndarray) -> pa.RecordBatch:
    """Rows for Spark ML whose features are ``values`` at ``places`` (one row each, ascending) and 0 elsewhere.

    A value of 0 is left out with its place.
    """
    some = values != 0
    cuts = pa.array(np.r_[0, np.cumsum(some.sum(axis=1))].astype(np.int32))
    features = pa.StructArray.from_arrays(
        [pa.array(np.zeros(len(label), dtype=np.int8)), pa.array(np.full(len(label), size, dtype=np.int32)),
         pa.ListArray.from_arrays(cuts, pa.array(places[some].astype(np.int32))), pa.ListArray.from_arrays(cuts, pa.array(values[some]))],
        ["type", "size", "indices", "values"])
    return pa.RecordBatch.from_arrays([features, pa.array(label), pa.array(weight)], MODEL_ROW.names)


def numbered(rows: DataFrame, *columns: str) -> DataFrame:
    """(kind, id, place) of every value of the ``columns``, with places from 0 in the order of the columns."""
    ids = rows.select(F.inline(F.array(*[F.struct(F.lit(i).alias("kind"), F.col(c).alias("id")) for i, c in enumerate(columns)])))
    return assign_keys(ids.distinct(), ["kind", "id"], F.lit(-1), "place").checkpoint()


def with_places(rows: DataFrame, places: DataFrame, *columns: str, same_kind: bool = False) -> DataFrame:
    """Add ``<column>_at``, the place of each column's value."""
    for i, column in enumerate(columns):
        own = places.where(F.col("kind") == (0 if same_kind else i)).select(F.col("id").alias(column), F.col("place").alias(f"{column}_at"))
        rows = rows.join(own, column)
    return rows


def player_ratings(context: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """(player_id, innings, raw_average, rating) of each player who batted in a match of the own team.

    An innings is modelled as base + player + opponent + ground.  The rating is base +
    player: runs against an average opponent at an average ground.  ``penalty``
    times the squares of all effects is added to the squared errors, so
    players with few innings stay near the average.
    """
    checkpoint_root(context.sparkSession)
    columns = ("player_id", "opposition_id", "venue_id")
    innings = context.where((F.col("innings_type") == BATTING) & F.col("plays_in_match"))
    cells = innings.groupBy(*columns).agg(F.count(F.lit(1)).alias("innings"), F.sum("runs").alias("runs")).checkpoint()
    places = numbered(cells, *columns)
    size, total = places.count(), cells.agg(F.sum("innings")).first()[0]
    if not total:
        return cells.select("player_id", "innings", *[F.lit(None).cast("double").alias(c) for c in ("raw_average", "rating")])

    def rows(batches):
        for batch in batches:
            at = np.stack([batch.column(f"{c}_at").to_numpy() for c in columns], axis=1)
            count = batch.column("innings").to_numpy().astype(float)
            yield model_rows(at, np.ones(at.shape), size, batch.column("runs").to_numpy() / count, count)

    located = with_places(cells, places, *columns).persist()
    fitted = located.mapInArrow(rows, MODEL_ROW).persist()
    # Spark ML divides the penalty by the labels' spread
    spread = fitted.select(Summarizer.std(array_to_vector(F.array("label")), F.col("weight"))).first()[0][0]
    model = LinearRegression(weightCol="weight", regParam=penalty / total * spread, standardization=False, solver="l-bfgs", tol=1e-12,
                             maxIter=1000).fit(fitted)
    fitted.unpersist()
    effects = context.sparkSession.createDataFrame(pd.DataFrame({"place": np.arange(size), "effect": model.coefficients.toArray()}))
    of = lambda column: effects.select(F.col("place").alias(f"{column}_at"), F.col("effect").alias(f"{column}_effect"))
    met = F.col("opposition_id_effect") + F.col("venue_id_effect")
    # a fit by steps is least exact for players with few innings; given the other effects, theirs follow directly
    players = located.join(of("opposition_id"), "opposition_id_at").join(of("venue_id"), "venue_id_at").groupBy("player_id").agg(
        F.sum("innings").alias("innings"), F.sum("runs").alias("runs"), F.sum(F.col("innings") * (met + model.intercept)).alias("expected"))
    return players.select("player_id", "innings", (F.col("runs") / F.col("innings")).alias("raw_average"),
                          (model.intercept + (F.col("runs") - F.col("expected")) / (F.col("innings") + penalty)).alias("rating"))


def team_strength(fixtures: DataFrame) -> DataFrame:
    """(team_id, played, won, strength) of each team with a decided match.

    A team of strength s beats one of strength t with probability s / (s + t).  The
    strengths make each team's expected wins equal its wins, with one drawn match
    against a team of strength 1 added for everyone: it keeps unbeaten and winless
    teams finite and makes groups of teams that never met comparable.

    Their logarithms are found by Newton's method.  Every step is a weighted linear
    regression over pairs of teams.
    """
    spark = fixtures.sparkSession
    checkpoint_root(spark)
    decided = played_fixtures(fixtures).where((F.col("winner_id") == F.col("team1_id")) | (F.col("winner_id") == F.col("team2_id")))
    pairs = (decided.select(F.least("team1_id", "team2_id").alias("a"), F.greatest("team1_id", "team2_id").alias("b"), "winner_id")
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("played"), F.count_if(F.col("winner_id") == F.col("a")).alias("won")).checkpoint())
    side = lambda team, won: F.struct(F.col(team).alias("team_id"), "played", won.alias("won"))
    records = pairs.select(F.inline(F.array(side("a", F.col("won")), side("b", F.col("played") - F.col("won"))))).groupBy("team_id").agg(
        F.sum("played").alias("played"), F.sum("won").alias("won"))
    places = numbered(records, "team_id")
    size = places.count()
    if not size:
        return records.withColumn("strength", F.lit(None).cast("double"))
    drawn = places.select(F.col("place").alias("a_at"), F.lit(-1).cast("long").alias("b_at"), F.lit(1.0).alias("played"), F.lit(0.5).alias("won"))
    met = with_places(pairs, places, "a", "b", same_kind=True).select(
        "a_at", "b_at", F.col("played").cast("double"), F.col("won").cast("double")).unionByName(drawn).persist()

    logs = np.zeros(size)
    for _ in range(STEPS):
        known = spark.sparkContext.broadcast(np.r_[logs, 0.0])  # place -1 is the team of strength 1

        def expected(batches):
            for batch in batches:
                a, b, played, won = (c.to_numpy() for c in batch.columns)
                chance = 1 / (1 + np.exp(known.value[b] - known.value[a]))
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(played * chance * (1 - chance)), pa.array(won - played * chance)],
                                                 ["a_at", "b_at", "weight", "more"])

        weighted = met.mapInArrow(expected, "a_at long, b_at long, weight double, more double").persist()
        more = F.inline(F.array(F.struct(F.col("a_at").alias("at"), F.col("more").alias("off")),
                                F.struct(F.col("b_at").alias("at"), (-F.col("more")).alias("off"))))
        off = weighted.select(more).where("at >= 0").groupBy("at").agg(F.sum("off").alias("off")).toPandas().set_index("at")["off"]
        unit = off.abs().max()
        if unit <= EXACT:
            break
        missing = spark.sparkContext.broadcast(off.reindex(range(size)).to_numpy() / unit)

        def rows(batches):
            for batch in batches:
                a, b, weight, _ = (c.to_numpy() for c in batch.columns)
                # each team's missing wins are put on its drawn match; the other pairs only tie the teams together
                label = np.where(b < 0, missing.value[a] / weight, 0.0)
                values = np.stack([np.ones(len(a)), -(b >= 0).astype(float)], axis=1)
                at, order = np.stack([a, b], axis=1), np.argsort(np.stack([a, np.where(b < 0, size, b)], axis=1), axis=1)
                yield model_rows(np.take_along_axis(at, order, 1), np.take_along_axis(values, order, 1), size, label, weight)

        step = LinearRegression(weightCol="weight", fitIntercept=False, solver="l-bfgs", tol=1e-9, maxIter=1000).fit(
            weighted.mapInArrow(rows, MODEL_ROW)).coefficients.toArray() * unit
        weighted.unpersist()
        logs += step * min(1.0, LONGEST_STEP / np.abs(step).max())
    met.unpersist()
    strengths = spark.createDataFrame(pd.DataFrame({"place": np.arange(size), "strength": np.exp(logs)}))
    found = places.join(strengths, "place").select(F.col("id").alias("team_id"), "strength")
    return records.join(found, "team_id").select("team_id", "played", "won", "strength")
