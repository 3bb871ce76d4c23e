"""Shards that are compact in several metadata dimensions at once, for pruning files by any of them.

Each dimension is quantised so that its cells hold about equal numbers of rows.
Rows are then sorted by where their cell lies on a Hilbert curve, whose
neighbours differ little in every dimension, and the sorted run is cut into
shards of equal row counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.operators.running import running_totals
from crease.session import checkpoint_root
from crease.sources.sinks import assign_keys

BITS = 4
SHARDS = 8
DIMENSIONS = ("source", "lang", "size")


def curve_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells`` (one column for each dimension, below 2**bits)."""
    axes = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i, axis in enumerate(axes):
            swap = np.where(axis & bit, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(axis & bit, axes[0] ^ low, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros(len(cells), dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    index = np.zeros(len(cells), dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | ((axis ^ flip) >> level & 1)
    return index


def string_bounds(rows: DataFrame, column: str, cells: int) -> list[str]:
    """Values that cut the rows, in order of a string column, into ``cells`` parts of about equal size."""
    counts = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    upto = running_totals(counts, [], F.substring(F.col(column), 1, 2), [column], {"upto": F.col("n")})
    total = counts.agg(F.sum("n")).first()[0] or 0
    bounds = upto.agg(*[F.min(F.when(F.col("upto") * cells >= total * i, F.col(column))) for i in range(1, cells)]).first()
    return sorted({b for b in bounds if b is not None}, key=str.encode)


def _number(rows: DataFrame, column: str, cells: int) -> Column:
    """The column as a number that sorts alike: of a string, in which of ``cells`` parts of the rows it lies."""
    if isinstance(rows.schema[column].dataType, T.StringType):
        below = [(F.col(column) > F.lit(b)).cast("double") for b in string_bounds(rows, column, cells)]
        return F.coalesce(sum(below, F.when(F.col(column).isNotNull(), F.lit(0.0))), F.lit(-1.0))
    return F.coalesce(F.col(column).cast("double"), F.lit(-1.0))


def with_curve(rows: DataFrame, dimensions: tuple[str, ...], bits: int = BITS) -> DataFrame:
    """Add ``curve``, each row's position on the Hilbert curve through ``dimensions``.

    NULL sorts before all values.  The cells' bounds are quantiles over all
    rows; a value that is very frequent fills a cell of its own.
    """
    shares = [i / 2 ** bits for i in range(1, 2 ** bits)]
    numbers = [_number(rows, d, 2 ** bits) for d in dimensions]
    bounds = rows.agg(*[F.percentile_approx(n, shares, 10000).alias(f"d{i}") for i, n in enumerate(numbers)]).first()

    @F.pandas_udf("long")
    def curve(*values: pd.Series) -> pd.Series:
        cells = np.stack([np.searchsorted(np.unique(b), v) for b, v in zip(edges, values)], axis=1)
        return pd.Series(curve_index(cells, bits))

    edges = [list(b or []) for b in bounds]
    return rows.withColumn("curve", curve(*numbers))


def assign_shards(rows: DataFrame, key: str, dimensions: tuple[str, ...], shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot`` (the place in the shard, from 0); shards' row counts differ by one at most.

    Rows are numbered along the curve, and by ``key`` within a cell, by range
    partitions that each number their own rows.
    """
    total = max(1, rows.count())
    ranked = assign_keys(with_curve(rows, dimensions), ["curve", key], F.lit(-1), "rank")
    return (ranked.withColumn("shard", F.expr(f"cast((rank * {shards}) div {total} as int)"))
            .withColumn("slot", F.expr(f"rank - (shard * {total}L + {shards - 1}) div {shards}")))


def write_shards(docs: DataFrame, path: str, dimensions: tuple[str, ...], shards: int = SHARDS) -> None:
    """Write whole rows as about ``shards`` Parquet files in the order of the curve; ``path`` must be new."""
    with_curve(docs, dimensions).repartitionByRange(shards, "curve").sortWithinPartitions("curve").write.parquet(path)


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) of every document.

    The size is the text's bytes plus 1 (NULL: none).  The law is ``rows``:
    shards have equal counts.  That a further shard would move rows between all
    shards is why ``grown_shard`` is NULL.
    """
    checkpoint_root(spark)
    text = F.coalesce("text", F.lit(""))
    thin = (spark.read.parquet(f"{root}/documents.parquet")
            .select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                    F.crc32(text.cast("binary")).alias("text_crc32"), "lang", "source").checkpoint())
    return assign_shards(thin, "doc_id", DIMENSIONS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
