"""Readers for the league store.

``read_table`` reads a Parquet table under its declared schema and turns
floating NaN into NULL, so that means and comparisons skip it the way missing
values are skipped.  The projection and filters of later operators reach the
Parquet scan (column pruning, pushed filters); the readers select nothing
themselves.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating column."""
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    if not floats:
        return df
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast(df.schema[c].dataType)) for c in floats})


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table under its declared schema, NaN as NULL."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(root, name))
    return nan_to_null(df)


def scan_tables(spark: SparkSession, root: str, name: str = "fixtures") -> DataFrame:
    """A stored table exactly as declared, one row per stored row."""
    return read_table(spark, root, name)


@dataclass(frozen=True)
class League:
    """Lazy handles on every table of one league store.

    ``newer`` names the folders of tables that a job has written anew.
    """

    spark: SparkSession
    root: str
    newer: dict[str, str] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.newer.get(name, self.root), name)

    def with_newer(self, folder: str, *names: str) -> League:
        """The same store, but for tables that are read from ``folder`` from now on."""
        return replace(self, newer=self.newer | dict.fromkeys(names, folder))
