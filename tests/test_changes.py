"""Change feed: typing, validation, keys, field updates, cascades and export."""

import json

from pyspark.sql import functions as F
from crease.sources import sinks
from crease.plans import catalog
from tests.conftest import rows_of_sql

FEED = "change_id long, sent_at timestamp_ntz, received_at timestamp_ntz, entity string, action string, " \
       "target_id long, payload string"


def feed(spark, rows):
    import datetime as dt
    base = dt.datetime(2020, 1, 1)
    full = [(cid, base + dt.timedelta(minutes=m), base + dt.timedelta(minutes=m), e, a, t, p)
            for cid, m, e, a, t, p in rows]
    return spark.createDataFrame(full, FEED)


def store(spark):
    venues = spark.createDataFrame([(1, "Ground", "City")], "venue_id long, name string, city string")
    teams = spark.createDataFrame(
        [(1, "One", "ONE", None, 1, 0.0, 0.0, 0.0, 0.0, 0.0), (2, "Two", "TWO", "http://x.org/a", None,
                                                               0.0, 0.0, 0.0, 0.0, 0.0)],
        "team_id long, name string, short_name string, logo string, home_venue_id long, win_rate double, "
        "home_advantage double, avg_score double, avg_economy double, recent_form double")
    players = spark.createDataFrame([(10, 1), (20, 2)], "player_id long, team_id long")
    fixtures = spark.createDataFrame([(100, 1, 1, 2, None, 2), (101, 1, 2, 1, 1, None)],
                                     "match_id long, venue_id long, team1_id long, team2_id long, "
                                     "toss_winner_id long, winner_id long")
    return venues, teams, players, fixtures


def test_export_objects_equal_sql(spark, sf001):
    got = {r.match_id: json.loads(r.json) for r in catalog.export_json(spark, sf001).collect()}
    want = {m: json.loads(j) for m, j in rows_of_sql(sf001, sinks.EXPORT_JSON_SQL)}
    assert got == want
    assert all(len(o) == 17 for o in got.values())


def test_export_writes_json_lines(spark, sf0001, tmp_path):
    out = str(tmp_path / "fixtures_json")
    sinks.write_json_lines(catalog.export_json(spark, sf0001), out)
    back = spark.read.text(out)
    assert back.count() == catalog.scan_tables(spark, sf0001).count()
    assert back.where(F.col("value").startswith("{")).count() == back.count()


import pytest


def test_feed_jobs_write_their_outputs(spark, sf001):
    from crease.plans.store import ModelStore

    base = ModelStore(spark, sf001).base
    result = catalog.validate_records(spark, sf001)
    rejected = {r.change_id for r in result.where("not accepted").collect()}
    quarantined = {r.change_id for r in spark.read.parquet(f"{base}/validated-records/*/accepted=false").collect()}
    assert rejected and rejected <= quarantined
    exported = catalog.export_json(spark, sf001).count()
    assert spark.read.text(f"{base}/fixtures-json/*").count() >= exported


def test_exported_dates_do_not_depend_on_the_time_zone(spark):
    fixtures = spark.sql("select 1L match_id, 1L venue_id, 1L team1_id, 1L team2_id, timestamp_ntz'2024-03-10 02:30:00' match_date")
    names = spark.sql("select 1L team_id, 1L venue_id, 'x' name")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert '"match_date":"2024-03-10T02:30:00Z"' in sinks.export_json(fixtures, names, names).first().json
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
