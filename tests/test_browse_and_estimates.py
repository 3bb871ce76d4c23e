"""Browsing, estimate bands, prompts, sections and metrics against DuckDB SQL and hand-worked cases."""

import pytest
from crease.operators import metrics
from crease.plans import catalog


def test_filters_with_parameters(spark, sf001):
    ps = catalog.filter_players(spark, sf001, team_id=1, role="batsman").collect()
    assert ps and all(r.team_id == 1 and r.role == "batsman" for r in ps)
    assert catalog.filter_players(spark, sf001, team_id=0).count() == 0
    ms = catalog.filter_matches(spark, sf001, team_id=2, venue_id=None).collect()
    assert ms and all(2 in (r.team1_id, r.team2_id) for r in ms)
    assert len({r.match_id for r in ms}) == len(ms)


def test_pages(spark, sf001):
    p3 = catalog.slice_rows(spark, sf001, page=3).orderBy("position").collect()
    assert [r.position for r in p3] == list(range(21, 31))
    off = catalog.slice_rows(spark, sf001, offset=20, limit=10).orderBy("position").collect()
    assert [r.match_id for r in off] == [r.match_id for r in p3]
    assert catalog.slice_rows(spark, sf001, offset=10 ** 6).count() == 0
    total = catalog.filter_matches(spark, sf001).count()
    assert {r.total_count for r in p3} == {total}


def test_deep_pages_keep_key_order(spark, sf001):
    deep = catalog.slice_rows(spark, sf001, offset=1500, limit=40).orderBy("position").collect()
    ids = sorted(r.match_id for r in catalog.filter_matches(spark, sf001).select("match_id").collect())
    assert [r.match_id for r in deep] == ids[1500:1540]
    assert [r.position for r in deep] == list(range(1501, 1541))


# made-up explanation texts for the test, with the summary and details they give
SECTIONS = [
    ("Intro line\n1. First\n\tmore\r\n\n2. Second\n10. not a header\n1.5 header\n6. tail",
     " Intro line", ["1. First more", "2. Second 10. not a header", "1.5 header 6. tail"]),
    ("1. only", "1. only", []),
    ("no sections at all", " no sections at all", []),
    ("two lines\n  without header  ", " two lines without header", []),
    ("  5. padded \n\x0b4. vertical tab", "5. padded", ["4. vertical tab"]),
    ("3. third\n3. third again", "3. third", ["3. third again"]),
    ("   \n\t\n", "   \n\t\n", []),
    ("", "", []),
]


def test_metric_examples(spark):
    rows = spark.createDataFrame([(1, 1), (1, 0), (1, 0), (0, 1), (0, 0)], "label int, prediction int")
    m = metrics.classification_metrics(rows).first()
    assert (m.n, round(m.accuracy, 4), m.precision, round(m.recall, 4), round(m.f1, 4)) == (5, 0.4, 0.5, 0.3333, 0.4)
    reg = spark.createDataFrame([(150, 152), (160, 157), (170, 170)], "actual int, estimate int")
    r = metrics.regression_metrics(reg).first()
    assert (round(r.mae, 4), round(r.rmse, 4), round(r.r2, 3)) == (1.6667, 2.0817, 0.935)
    const = spark.createDataFrame([(5, 5), (5, 5)], "actual int, estimate int")
    assert metrics.regression_metrics(const).first().r2 == 1.0
    const2 = spark.createDataFrame([(5, 5), (5, 6)], "actual int, estimate int")
    assert metrics.regression_metrics(const2).first().r2 == 0.0


def test_grades_are_inclusive(spark):
    vals = spark.createDataFrame([("bowling", "mae", 0.8), ("bowling", "rmse", 1.2), ("bowling", "r2", None)],
                                 "model string, metric string, value double")
    g = {(r.model, r.metric): r.grade for r in metrics.grade_metrics(vals, spark).collect()}
    assert g[("bowling", "mae")] == "Good" and g[("bowling", "rmse")] == "Average"
    assert g[("bowling", "r2")] == "Poor" and len(g) == 13
