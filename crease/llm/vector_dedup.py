"""Near-duplicate vectors by a pivot-permutation index.

A vector is described by its nearest reference points (pivots), in order of
nearness.  Similar vectors have near pivots in common.  An inverted list for
each pivot gives the vectors it is near to; two vectors with enough shared pivots
are compared exactly, in the list of the first pivot they share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.linking import block_pairs, comparable, connected, lowest_linked

SIMILARITY = 0.9
NEAREST = 8
SHARED = 2
LIST_LENGTH = 100
MOST_PIVOTS = 4096
BLOCK = 140
#: Highest cosine of two pivots.
APART = 0.6


def _unit(lists: pa.ListArray, width: int) -> np.ndarray:
    """Vectors of length 1, in double precision; those with fewer than ``width`` components end in zeros."""
    rows = np.zeros((len(lists), width))
    rows[np.arange(width) < lists.value_lengths().to_numpy(zero_copy_only=False)[:, None]] = lists.flatten().to_numpy()
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame, count: int, width: int) -> np.ndarray:
    """A bounded sample as reference points: the vectors whose hashed ids are smallest, without near ones.

    Two pivots close together would compete for the same neighbours, whose
    lists then differ by chance.
    """
    most = min(MOST_PIVOTS, max(64, 1 << (count * NEAREST // LIST_LENGTH).bit_length()))
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most).select("embedding").toArrow()
    if not len(rows):
        return np.zeros((0, 0))
    sample = _unit(rows.column(0).combine_chunks(), width)
    pivots, n = np.zeros_like(sample), 0
    for row in sample:
        if (pivots[:n] @ row < APART).all():
            pivots[n], n = row, n + 1
    return pivots[:n]


def near_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of each vector.

    Vectors link if their cosine, in double precision, is at least
    ``similarity``.  Vectors with different numbers of components never do.  Those
    that are NULL, zero, or hold NULL or non-finite components link with nothing.  Repeated rows count
    as one vector.  Different ids with equal vectors link with each other; they are
    counted, not compared.  Every link found is right; of pairs that are only
    just similar enough, up to 4 % share too few pivots and are missed.
    """
    rows = vectors.select("vec_id", "embedding").distinct()
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)))
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    alike = usable.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")).checkpoint()
    shared = vectors.sparkSession.sparkContext.broadcast(choose_pivots(alike, alike.count(), width))

    def described(batches):
        for batch in batches:
            if batch.num_rows:
                near = _unit(batch.column("embedding"), width) @ shared.value.T
                nearest = np.argsort(-near, axis=1, kind="stable")[:, :NEAREST].astype(np.int32)
                cuts = np.arange(len(near) + 1, dtype=np.int32) * nearest.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.ListArray.from_arrays(pa.array(cuts), pa.array(nearest.ravel()))],
                    [*batch.schema.names, "pivots"])

    def compared(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        unit = _unit(group.column("embedding").chunk(0), width)
        sizes = group.column("embedding").chunk(0).value_lengths().to_numpy(zero_copy_only=False)
        pivots = group.column("pivots").chunk(0).flatten().to_numpy().reshape(len(unit), -1)
        copies, ids, block = (group.column(c).to_numpy() for c in ("copies", "vec_id", "block"))
        here, first, second = (group.column(c)[0].as_py() for c in ("pivot", "first", "second"))
        names, at = np.unique(pivots, return_inverse=True)
        near = np.zeros((len(unit), len(names)), dtype=np.float32)
        near[np.arange(len(unit))[:, None], at.reshape(pivots.shape)] = 1
        earlier = near[:, names < here]
        linked = comparable(block, first, second) & (sizes[:, None] == sizes) & (near @ near.T >= min(SHARED, pivots.shape[1])) \
            & (earlier @ earlier.T == 0) & (unit @ unit.T >= similarity)
        some = np.flatnonzero(linked.any(axis=1))
        return pa.table({"vec_id": ids[some], "links": (linked @ copies)[some], "lowest": ids[lowest_linked(linked)[some]]})

    kind = dict(alike.dtypes)["embedding"]
    listed = (alike.mapInArrow(described, f"embedding {kind}, vec_id long, copies long, pivots array<int>")
              .withColumn("pivot", F.explode("pivots")))
    lengths = listed.groupBy("pivot").agg(F.count(F.lit(1)).alias("members"))
    found = (block_pairs(listed.join(lengths, "pivot"), "members", "vec_id", BLOCK)
             .groupBy("pivot", "first", "second").applyInArrow(compared, "vec_id long, links long, lowest long").checkpoint())
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected(found.select(F.col("vec_id").alias("a"), F.col("lowest").alias("b")))
    result = (alike.join(links, "vec_id", "left").join(groups, F.col("vec_id") == F.col("node"), "left")
              .select("embedding", F.coalesce("component", "vec_id").alias("component_id"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (rows.join(result, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def link_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
