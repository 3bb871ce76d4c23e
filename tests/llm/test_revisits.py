from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crease.llm import revisits

CAPTURE = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, payload string, place int"


def at(hour):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)


@pytest.mark.parametrize("a,b,same", [
    ("http://www.Example.org", "https://example.org:443/#top", True), ("http://e.org/a?y=1&x=2", "http://e.org/a?x=2&y=1#f", True),
    ("http://e.org/A", "http://e.org/a", False), ("http://e.org/a?x=1", "http://e.org/a", False)])
def test_canonical_urls(spark, a, b, same):
    keys = [r[0] for r in spark.createDataFrame([(a,), (b,)], "url string").select(revisits.canonical_url("url")).collect()]
    assert (keys[0] == keys[1]) is same and None not in keys


def test_revisits_take_the_latest_earlier_response(spark):
    # made-up captures
    old, new = {"etag": '"1"', "content-type": "text/html", "date": "a"}, {"etag": '"2"'}
    rows = [(1, "http://e.org/", at(0), 200, old, "old", 0), (2, "https://www.e.org", at(5), 200, new, "new", 0),
            (3, "http://e.org/", at(3), 304, {"etag": 'W/"1"', "date": "b", "content-type": "x"}, None, 0),
            (4, "http://e.org/#x", at(9), 304, {"etag": '"1"'}, None, 0), (5, "http://e.org/", at(9), 304, None, None, 0),
            (6, "http://e.org/", at(-1), 304, old, None, 0), (7, None, at(9), 304, old, None, 0), (8, "http://e.org/", None, 304, old, None, 0),
            (9, "http://e.org/", at(1), 404, old, "gone", 0), (10, "http://f.org/", at(1), 304, {"last-modified": "m"}, None, 0),
            (3, "http://e.org/", at(3), 304, {"etag": 'W/"1"', "date": "b", "content-type": "x"}, None, 0)]
    got = {r["record_id"]: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, CAPTURE)).collect()}
    assert {i: (r["outcome"], r["response_id"], r["payload"]) for i, r in got.items()} == {
        3: ("resolved", 1, "old"), 4: ("changed", None, None), 5: ("resolved", 2, "new"), 6: ("missing", None, None),
        7: ("missing", None, None), 8: ("missing", None, None), 10: ("missing", None, None)}
    assert got[3]["headers"] == {"etag": 'W/"1"', "content-type": "text/html", "date": "b"}
    assert revisits.resolve_revisits(spark.createDataFrame([], CAPTURE)).count() == 0


def test_a_url_captured_very_often_matches_brute_force(spark):
    rows = spark.range(3000).select(
        "id", F.when(F.col("id") % 4 > 0, "http://hot.org/").otherwise(F.concat(F.lit("http://e.org/"), F.col("id") % 9)).alias("url"),
        F.timestamp_seconds(F.col("id") * 7919 % 2003).alias("t"), F.when(F.col("id") * 31 % 97 < 3, 200).otherwise(304).alias("status"))
    captures = rows.selectExpr("id record_id", "url", "t captured_at", "status", "cast(map() as map<string,string>) headers", "string(id) payload")
    got = {r["record_id"]: r["response_id"] for r in revisits.resolve_revisits(captures).collect()}
    latest, want = {}, {}
    for r in sorted(rows.collect(), key=lambda r: (r["url"], r["t"], r["id"])):
        if r["status"] == 200:
            latest[r["url"]] = r["id"]
        else:
            want[r["id"]] = latest.get(r["url"])
    assert got == want
