"""Running totals of keys with any number of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(rows: DataFrame, keys: list[str], block: Column, order: list[str], totals: dict[str, Column]) -> DataFrame:
    """Add a running sum for each of ``totals``: over the rows of the same ``keys`` up to and with each row.

    ``order`` tells a key's rows apart and ``block`` never falls along it.  Rows are
    summed within their block, and blocks by their sums, so that no task has to
    hold more than one block of a key.
    """
    cut = rows.withColumn("_block", block)
    sums = cut.groupBy(*keys, "_block").agg(*[F.sum(value).alias(f"_{name}") for name, value in totals.items()])
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*[F.col(k).alias(f"_of_{k}") for k in keys], F.col("_block").alias("_of_block"),
                         *[F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}") for name in totals])
    same = F.col("_block").eqNullSafe(F.col("_of_block"))
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    within = Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (cut.withColumns({name: F.sum(value).over(within) for name, value in totals.items()}).join(before, same)
            .select(*rows.columns, *[(F.col(name) + F.col(f"_{name}")).alias(name) for name in totals]))
