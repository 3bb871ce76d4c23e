"""Model preparation operators against DuckDB SQL and their laws."""

import math

import pytest
from pyspark.sql import functions as F
from crease.plans import catalog, modeling


def test_holdout_share_and_stability(spark, sf001):
    split = catalog.holdout_split(spark, sf001)
    n = split.count()
    share = split.where("is_test").count() / n
    assert abs(share - 0.2) <= 4 * math.sqrt(0.2 * 0.8 / n)
    shuffled = catalog.holdout_split(spark, sf001).repartition(7, "match_id")
    assert {tuple(r) for r in shuffled.collect()} == {tuple(r) for r in split.collect()}
    other = catalog.holdout_split(spark, sf001, seed=7)
    assert {tuple(r) for r in other.collect()} != {tuple(r) for r in split.collect()}


def test_one_hot_law(spark, sf001):
    enc = catalog.one_hot_encode(spark, sf001)
    sums = {r.match_id: r.s for r in enc.groupBy("match_id").agg(F.sum("indicator").alias("s")).collect()}
    fixtures = {r.match_id: r.pitch_type for r in catalog.scan_tables(spark, sf001).collect()}
    vocab = {r.category for r in enc.select("category").distinct().collect()}
    for m, pitch in fixtures.items():
        assert sums[m] == (1 if pitch in vocab else 0)


def test_standardize_laws(spark):
    df = spark.createDataFrame([(1, 1, 5), (2, 3, 5)], "match_id long, team1_score int, team2_score int")
    out = {r.match_id: (r.team1_score_z, r.team2_score_z) for r in modeling.standardize(df).collect()}
    assert out == {1: (-1.0, 0.0), 2: (1.0, 0.0)}
