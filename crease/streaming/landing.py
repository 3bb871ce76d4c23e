"""Feeds that are stored as tables, read as streams without losing or repeating a row.

A file stream remembers the files that it has read by name.  A feed that is kept in
one file, or rewritten in place, would be read once and never again.  So its new
rows are first landed: written as files of their own that never change.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def land_new_rows(feed: DataFrame, key: str, folder: str) -> None:
    """Write the rows of ``feed`` whose ``key`` has not landed in ``folder`` yet, copies once, as new files there."""
    spark = feed.sparkSession
    try:
        feed = feed.join(spark.read.schema(feed.schema).parquet(f"{folder}/*").select(key), key, "left_anti").select(*feed.columns)
    except AnalysisException:  # nothing has landed yet
        pass
    feed.dropDuplicates([key]).write.parquet(f"{folder}/{uuid.uuid4().hex}")


def read_landed(spark: SparkSession, schema: T.StructType, folder: str) -> DataFrame:
    """All landed rows as a stream."""
    return spark.readStream.schema(schema).parquet(f"{folder}/*")
