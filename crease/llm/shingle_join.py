"""Find all pairs of texts whose sets of word shingles are similar, and the groups they form.

The sets are joined by signature trees: a node holds the combined token bitmap and
the size range of the sets below it, and two trees are walked together, leaving out
pairs of nodes whose sets cannot overlap enough.  Only the pairs that are left are
intersected.

A tree over unrelated texts could leave out nothing: its bitmaps fill up.  So each
tree holds a cluster of texts that have a key in common.  A key stands for the lowest
shingles of a set in several random orders; two sets have the same lowest shingle with
the probability of their Jaccard similarity.
"""

from __future__ import annotations

import uuid
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import segments
from crease.llm.identity import document_key
from crease.llm.linking import block_pairs, comparable, connected, lowest_linked
from crease.session import checkpoint_root

AGREE = 12
#: Random orders for all keys of a set.
ORDERS = 420
BLOCK = 128
FANOUT = 8
BITS = 4096
#: Pairs that are intersected at a time.
PAIRS = 2048


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of each text's different shingles of ``size`` words, by row and then hash.

    A-Z count as a-z.  A text with fewer words has its whole sequence as one
    shingle, a text without words none.
    """
    lower = segments.LOWER[data]
    start, end = segments.runs(~segments.SPACE[lower], offsets)
    row, word = segments.rows_of(start, offsets), segments.hashes(lower, start, end)
    found, first = segments.windows(word, row, size)
    rows = [row[first]]
    hashes = [found]
    words = np.bincount(row, minlength=len(offsets) - 1)
    for n in range(1, size):
        found, first = segments.windows(word, row, n)
        short = words[row[first]] == n
        rows.append(row[first][short])
        hashes.append(segments.mix(found[short] + np.uint64(n)))
    row, value = np.concatenate(rows), np.concatenate(hashes)
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]


def key_plan(similarity: float, agree: float = AGREE) -> tuple[int, int]:
    """(keys, orders): how many keys a set gets, and from how many orders each is made.

    Two sets that are just similar enough share ``agree`` keys on average, so that
    they share none with probability exp(-agree) at most, whatever their sizes.
    More orders for each key keep less similar sets apart; ``ORDERS`` limits their work.
    """
    plans = [(int(np.ceil(agree / similarity ** orders - 1e-9)), orders) for orders in range(1, ORDERS)]
    return max((plan for plan in plans if plan[0] * plan[1] <= ORDERS), key=lambda plan: plan[1], default=plans[0])


def sketch_keys(value: np.ndarray, sizes: np.ndarray, similarity: float, agree: float = AGREE) -> np.ndarray:
    """One row of keys for each set that isn't empty, from the sets' hashes one after another."""
    keys, orders = key_plan(similarity, agree)
    first = (np.cumsum(sizes) - sizes)[sizes > 0]
    out = np.zeros((len(first), keys), dtype=np.uint64)
    if len(first):
        short = (value >> np.uint64(32)).astype(np.uint32)
        factors = segments.mix(np.arange(1, keys * orders + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
        for i, factor in enumerate(factors):
            lowest = np.minimum.reduceat(short * factor, first)
            out[:, i // orders] = segments.mix(out[:, i // orders] + lowest + np.uint64(i))
    return out


def set_ids(value: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit id of each row's set of hashes, from hashes sorted by row."""
    sums = np.r_[np.uint64(0), np.cumsum(segments.mix(value))]
    ends = np.r_[0, np.cumsum(sizes)]
    return segments.mix(sums[ends[1:]] - sums[ends[:-1]] + sizes.astype(np.uint64)).view(np.int64)


def describe(docs: DataFrame, size: int, similarity: float, agree: float = AGREE) -> DataFrame:
    """(doc_id, n_shingles, node, keys) of each row; texts with equal sets have equal nodes."""
    def described(batches):
        for rows, data, offsets in segments.slices(batches):
            row, value = shingles(data, offsets, size)
            sizes = np.bincount(row, minlength=len(offsets) - 1)
            node = set_ids(value, sizes)
            keys = sketch_keys(value, sizes, similarity, agree)
            cuts = np.r_[0, np.cumsum((sizes > 0) * keys.shape[1])].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(sizes), pa.array(node, mask=sizes == 0),
                 pa.ListArray.from_arrays(pa.array(cuts), pa.array(keys.ravel().view(np.int64)))],
                ["doc_id", "n_shingles", "node", "keys"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(described, "doc_id long, n_shingles long, node long, keys array<long>"))


class Tree:
    """Sets in order of size under nodes of ``FANOUT`` children, each level in arrays; level 0 holds the sets.

    ``bits`` is the OR of the sets' bitmaps, ``low`` and ``high`` their sizes,
    ``spare`` the most shingles of one set that share their bit with another.
    """

    def __init__(self, row: np.ndarray, value: np.ndarray, sizes: np.ndarray):
        bits = np.zeros((len(sizes), BITS), dtype=bool)
        bits[row, (value % np.uint64(BITS)).astype(np.int64)] = True
        packed = np.packbits(bits, axis=1).view(np.uint64)
        self.levels = [(packed, sizes, sizes, sizes - bits.sum(axis=1))]
        while len(self.levels[-1][1]) > 1:
            packed, low, high, spare = self.levels[-1]
            at = np.arange(0, len(low), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(packed, at), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(spare, at)))

    def pairs(self, similarity: float) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of sets that may be similar, each once, from walking the tree against itself."""
        a = b = np.zeros(1, dtype=np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            packed, low, high, spare = self.levels[depth]
            if depth < len(self.levels) - 1:
                child = np.arange(FANOUT)
                a, b = (np.broadcast_to(x, (len(a), FANOUT, FANOUT)).ravel() for x in (
                    a[:, None, None] * FANOUT + child[:, None], b[:, None, None] * FANOUT + child))
                there = (a < len(low)) & (b < len(low)) & (a <= b)
                a, b = a[there], b[there]
            keep = (high[a] >= similarity * low[b] - 1e-9) & (high[b] >= similarity * low[a] - 1e-9)
            a, b = a[keep], b[keep]
            common = np.concatenate([np.zeros(0, dtype=np.int64)] + [
                np.bitwise_count(packed[a[i:i + 4096]] & packed[b[i:i + 4096]]).sum(axis=1, dtype=np.int64)
                for i in range(0, len(a), 4096)])
            most = np.minimum(common + np.minimum(spare[a], spare[b]), np.minimum(high[a], high[b]))
            keep = most * (1 + similarity) >= similarity * (low[a] + low[b]) - 1e-6
            a, b = a[keep], b[keep]
        return a[a != b], b[a != b]


def overlaps(value: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact sizes of the intersections of the sets ``a`` with the sets ``b``."""
    words, word = np.unique(value, return_inverse=True)
    row, first = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
    held = np.sort(row * len(words) + word)
    out = np.zeros(len(a), dtype=np.int64)
    for low in range(0, len(a), PAIRS):
        x, y = a[low:low + PAIRS], b[low:low + PAIRS]
        pair = np.repeat(np.arange(len(x)), sizes[x])
        place = np.arange(len(pair)) - np.repeat(np.cumsum(sizes[x]) - sizes[x], sizes[x]) + first[x][pair]
        wanted = y[pair] * len(words) + word[place]
        found = held[np.minimum(np.searchsorted(held, wanted), len(held) - 1)] == wanted
        out[low:low + PAIRS] = np.bincount(pair[found], minlength=len(x))
    return out


def link_clusters(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the similar sets of (cluster, members, node, shingles).

    Where many sets of a block are similar to each other, the links are a star, not all pairs.
    """
    def linked(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        lists = group.column("shingles").chunk(0)
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        order = np.argsort(sizes, kind="stable")
        lists, sizes = lists.take(pa.array(order)), sizes[order]
        node, block = (group.column(c).to_numpy()[order] for c in ("node", "block"))
        row, value = np.repeat(np.arange(len(sizes)), sizes), lists.flatten().to_numpy().view(np.uint64)
        first, second = (group.column(c)[0].as_py() for c in ("first", "second"))
        x, y = Tree(row, value, sizes).pairs(percent / 100)
        meet = comparable(block, first, second)[x, y]
        x, y = x[meet], y[meet]
        common = overlaps(value, sizes, x, y)
        close = 100 * common >= percent * (sizes[x] + sizes[y] - common)
        similar = np.zeros((len(sizes),) * 2, dtype=bool)
        similar[x[close], y[close]] = similar[y[close], x[close]] = True
        low = lowest_linked(similar)
        at = np.flatnonzero(low != np.arange(len(low)))
        return pa.table({"a": node[at], "b": node[low[at]]})

    return (block_pairs(members, "members", "node", BLOCK)
            .groupBy("cluster", "first", "second").applyInArrow(linked, "a long, b long"))


def near_duplicates(docs: DataFrame, size: int, percent: int, agree: float = AGREE) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each row of ``docs``.

    Two texts link if their sets of ``size``-word shingles have at least
    ``percent`` % of their union in common; component_id is the smallest
    doc_id reachable by links, the own one included.  A text without words, or
    NULL, has an empty set and links with nothing.  Texts with equal sets link, so
    repeated rows do; they are never compared pair by pair.  A pair that is
    only just similar enough is missed with a probability of exp(-agree) at most.
    Further columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    place = f"{checkpoint_root(spark)}/shingle-join-{uuid.uuid4().hex}"
    describe(docs, size, percent / 100, agree).write.parquet(place)
    sets = spark.read.parquet(place)
    # equal sets are searched once; read from a table, so that joins know how many there are
    sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id")).write.parquet(f"{place}-holders")
    holders = spark.read.parquet(f"{place}-holders")
    keys = sets.join(holders, ["node", "doc_id"], "left_semi").select("node", F.explode("keys").alias("key"))
    least = keys.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("z")).where("a < z").select("key", "a")
    clusters = connected(keys.join(least, "key").where("a < node").select("a", F.col("node").alias("b")))

    def shingled(batches):
        for rows, data, offsets in segments.slices(batches):
            row, value = shingles(data, offsets, size)
            sizes = np.bincount(row, minlength=len(offsets) - 1)
            cuts = np.r_[0, np.cumsum(sizes)].astype(np.int32)
            found = pa.RecordBatch.from_arrays(
                [rows.column("cluster"), rows.column("node"),
                 pa.ListArray.from_arrays(pa.array(cuts), pa.array(value.view(np.int64)))], ["cluster", "node", "shingles"])
            # other texts under the same doc_id are not the one that was chosen
            yield found.filter(pa.array(set_ids(value, sizes) == rows.column("node").to_numpy()))

    chosen = clusters.withColumnRenamed("component", "cluster").join(holders, "node")
    members = (docs.select("doc_id", "text").join(chosen, "doc_id").select("cluster", "node", "text")
               .mapInArrow(shingled, "cluster long, node long, shingles array<long>"))
    counts = clusters.groupBy(F.col("component").alias("cluster")).agg(F.count(F.lit(1)).alias("members"))
    groups = connected(link_clusters(members.join(counts, "cluster"), percent))
    lowest = groups.join(holders, "node").groupBy("component").agg(F.min("doc_id").alias("lowest"))
    labels = holders.join(groups.join(lowest, "component").select("node", "lowest"), "node", "left").select(
        "node", F.coalesce("lowest", "doc_id").alias("component_id"))
    return sets.select("doc_id", "n_shingles", "node").join(labels, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_each(docs: DataFrame, size: int = 5, percent: int = 80, agree: float = AGREE) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest doc_id, with all its columns.

    Rows that repeat a doc_id count as one document, as do rows without a doc_id
    that repeat a text; of a group, these are kept only if no other has a doc_id.
    """
    keyed = docs.withColumn("_key", document_key())
    found = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"), size, percent, agree)
    kept = found.where("doc_id = component_id").select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), 3, 90)
