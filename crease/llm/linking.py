"""Groups of linked rows: connected components over Spark tables, and inside one block."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.session import checkpoint_root


def connected(links: DataFrame) -> DataFrame:
    """(node, component) of every node of the links (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Each round
    keeps at most one link for each node and neighbour, so that a node with
    very many links never has them gathered in one place.
    """
    checkpoint_root(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    edges, before = edges.checkpoint(), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))


def lowest_linked(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the lowest index that each row reaches."""
    label = np.arange(len(linked))
    while len(label):
        new = np.minimum(label, np.where(linked, label, len(label)).min(axis=1))
        new = new[new]
        if (new == label).all():
            break
        label = new
    return label


def block_pairs(rows: DataFrame, members: str, node: str, limit: int) -> DataFrame:
    """Deal each group's rows to pairs of blocks, so that every two rows of a group meet in one pair.

    ``members`` holds the size of a row's group.  The group is cut into blocks
    of about ``limit`` rows; added are the row's ``block`` and the pair's
    ``first`` and ``second`` block.  Group by these two to compare all rows of
    a group without ever gathering more than two blocks of it.
    """
    blocks = F.ceil(F.col(members) / limit).cast("long")
    return (rows.withColumn("block", F.pmod(F.xxhash64(F.lit(limit), node), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
            .drop("other"))


def comparable(block: np.ndarray, first: int, second: int) -> np.ndarray:
    """Which rows to compare in a pair of blocks: each with all others of one block, or only across two."""
    return ~np.eye(len(block), dtype=bool) if first == second else block[:, None] != block
