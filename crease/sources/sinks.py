"""Writing the league store: fresh keys, new snapshots and JSON-lines export.

Stored tables are immutable snapshots.  A job never overwrites the folder it
reads; it writes a new snapshot folder and callers switch to it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def assign_keys(df: DataFrame, order: list[str], start: Column, key: str) -> DataFrame:
    """Dense increasing keys ``start + 1, start + 2, ...`` in ``order``, computed in parallel.

    Rows are range-partitioned and sorted on ``order``; each partition numbers
    its rows locally, and a per-partition count (one row per partition, a
    bounded table) gives every partition its offset.  The numbered rows are
    checkpointed first so that the counts and the rows come from one
    materialisation, even if an executor is lost.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    from crease.session import checkpoint_root
    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    from pyspark.sql import Window
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(key, (start + F.col("_off") + local + 1).cast("long"))
            .drop("_pid", "_mid", "_off"))


def snapshot_path(root: str, table: str, tag: str | None = None) -> str:
    """A new snapshot folder of a table under ``root``."""
    return f"{root.rstrip('/')}/{table}/snapshot={tag or uuid.uuid4().hex}"


def write_snapshot(df: DataFrame, path: str) -> str:
    """Write a table snapshot; fails rather than overwrite an existing folder."""
    df.write.mode("errorifexists").parquet(path)
    return path


def export_json(fixtures: DataFrame, teams: DataFrame, venues: DataFrame) -> DataFrame:
    """(match_id, json): each fixture with team and venue names as a JSON object that keeps NULLs."""
    def names(df: DataFrame, k: str, alias: tuple[str, str]) -> DataFrame:
        return df.select(F.col(k).alias(alias[0]), F.col("name").alias(alias[1]))

    rows = (fixtures
            .join(names(teams, "team_id", ("team1_id", "team1_name")), "team1_id", "left")
            .join(names(teams, "team_id", ("team2_id", "team2_name")), "team2_id", "left")
            .join(names(venues, "venue_id", ("venue_id", "venue_name")), "venue_id", "left"))
    cols = [c for c in fixtures.columns]
    # as text, since formatting would go through the session's time zone
    written = F.col("match_date").cast("string")
    utc = F.concat(F.substring(written, 1, 10), F.lit("T"), F.substring(written, 12, 8), F.lit("Z"))
    fields = [utc.alias("match_date") if c == "match_date"
              else F.col(c) for c in cols]
    obj = F.struct(*fields, "team1_name", "team2_name", "venue_name")
    return rows.select("match_id", F.to_json(obj, {"ignoreNullFields": "false"}).alias("json"))


def write_json_lines(df: DataFrame, path: str, column: str = "json") -> str:
    """Write one JSON object per line into a new folder."""
    df.select(column).write.mode("errorifexists").text(path)
    return path


EXPORT_JSON_SQL = """
SELECT f.match_id, json_object(
  'match_id', f.match_id, 'match_date', strftime(f.match_date, '%Y-%m-%dT%H:%M:%SZ'), 'venue_id', f.venue_id,
  'team1_id', f.team1_id, 'team2_id', f.team2_id, 'venue_team_id', f.venue_team_id,
  'is_day_night', f.is_day_night, 'pitch_type', f.pitch_type, 'toss_winner_id', f.toss_winner_id,
  'toss_decision', f.toss_decision, 'winner_id', f.winner_id, 'team1_score', f.team1_score,
  'team2_score', f.team2_score, 'economy', CASE WHEN isnan(f.economy) THEN NULL ELSE f.economy END,
  'team1_name', t1.name, 'team2_name', t2.name, 'venue_name', v.name)::VARCHAR AS json
FROM fixtures f LEFT JOIN teams t1 ON t1.team_id = f.team1_id LEFT JOIN teams t2 ON t2.team_id = f.team2_id
LEFT JOIN venues v ON v.venue_id = f.venue_id
"""
