"""Boosted trees and forests over one-hot inputs, grown from histograms that Spark's tasks sum.

A row has one value in each category column, however many indicators the column
has.  Its rows therefore keep one code for a whole column, and one histogram over the
codes gives the split on every indicator.  The work of a fit grows with the columns,
not with the number of teams or players.

Trees are binary and kept as flat arrays: the children of node i are 2i + 1 and
2i + 2.  An input at or below a node's threshold goes left.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BINS = 32
#: Rows of a block; a task holds the histograms of its blocks, so that fewer and larger ones move less.
BLOCK_ROWS = 1_000_000
#: Trees of a forest that grow at the same time, and the histogram cells that one task may hold for them.
BATCHES, CELLS_AT_ONCE = 8, 60_000_000
#: Columns are counted together while their joint histogram has no more cells, so that it stays in a processor's cache.
JOINT_CELLS = 100_000
#: Histograms up to this many numbers are summed by the caller, larger ones in a shuffle.
SMALL = 4_000_000
#: Boosted rows are computed from the first ones again after so many trees, so that their lineage stays short.
LINEAGE = 20
TREES_SCHEMA = ("tree int, weight double, feature array<int>, threshold array<double>, value array<double>, "
                "rows array<double>")


@dataclass(frozen=True)
class Inputs:
    """How a vector of inputs is laid out: ``single`` numbers, then the indicators of each category column."""

    single: int
    categories: tuple[int, ...]

    @property
    def slot(self) -> np.ndarray:
        """The column that each input belongs to."""
        return np.r_[np.arange(self.single), np.repeat(self.single + np.arange(len(self.categories)), self.categories)].astype(int)

    @property
    def first(self) -> np.ndarray:
        """The first input of each category column."""
        return self.single + np.r_[0, np.cumsum(self.categories)[:-1]].astype(int)

    def read(self, vectors: pa.StructArray) -> np.ndarray:
        """One row for each vector and one column for each slot; of a category column the input that is set, or -1."""
        indices, values = vectors.field("indices"), vectors.field("values")
        sizes = np.diff(values.offsets.to_numpy())
        row = np.repeat(np.arange(len(vectors)), sizes)
        at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        sparse = (vectors.field("type").to_numpy(zero_copy_only=False) == 0)[row]
        at[sparse] = indices.flatten().to_numpy(zero_copy_only=False)
        value = values.flatten().to_numpy(zero_copy_only=False)
        out = np.zeros((len(vectors), self.single + len(self.categories)))
        out[:, self.single:] = -1
        row, at, value = (x[value != 0] for x in (row, at, value))
        out[row, self.slot[at]] = np.where(at < self.single, value, at)
        return out


@dataclass
class Trees:
    """Fitted trees; ``feature`` is -1 where a node has no split, ``rows`` counts the training rows that reached it."""

    weight: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    rows: np.ndarray

    def score(self, inputs: Inputs, read: np.ndarray, lot: int = 4096) -> np.ndarray:
        """The weighted sum of all trees for each row that ``inputs`` read."""
        tree, slots = np.arange(len(self.weight)), inputs.slot
        out = np.zeros(len(read))
        for start in range(0, len(read), lot):
            rows = read[start:start + lot]
            at = np.zeros((len(rows), len(tree)), dtype=np.int64)
            for _ in range((self.feature.shape[1] + 1).bit_length() - 2):
                feature = self.feature[tree, at]
                value = np.take_along_axis(rows, slots[feature], axis=1)
                right = np.where(feature < inputs.single, value > self.threshold[tree, at], value == feature)
                at = np.where(feature < 0, at, 2 * at + 1 + right)
            out[start:start + lot] = self.value[tree, at] @ self.weight
        return out

    def column(self, spark: SparkSession, inputs: Inputs, features: str) -> Column:
        """The score of each row's vector of inputs."""
        shared = spark.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def score(vectors: pa.Array) -> pa.Array:
            return pa.array(shared.value.score(inputs, inputs.read(vectors)))

        return score(F.unwrap_udt(F.col(features)))

    def save(self, spark: SparkSession, folder: str) -> None:
        rows = [(i, float(self.weight[i]), *(x[i].tolist() for x in (self.feature, self.threshold, self.value, self.rows)))
                for i in range(len(self.weight))]
        spark.createDataFrame(rows, TREES_SCHEMA).coalesce(1).write.parquet(folder)

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "Trees":
        rows = spark.read.schema(TREES_SCHEMA).parquet(folder).orderBy("tree").collect()
        return Trees(*(np.array([r[name] for r in rows]) for name in ("weight", "feature", "threshold", "value", "rows")))


# ---------------------------------------------------------------------------
# Growing
# ---------------------------------------------------------------------------

@dataclass
class Block:
    """Training rows of one task: a code for each slot, the label and, while boosting, the score so far.

    For the trees of a forest, ``drawn`` tells how often each tree takes each row.
    """

    number: int
    codes: np.ndarray
    label: np.ndarray
    score: np.ndarray | None = None
    drawn: np.ndarray | None = None


class Growing:
    """Trees of one batch while they grow, level by level; a category's split sends one code to the right."""

    def __init__(self, numbers: list[int], depth: int):
        nodes = 2 ** (depth + 1) - 1
        self.numbers, self.depth = numbers, depth
        self.slot = np.full((len(numbers), nodes), -1)
        self.cut = np.zeros((len(numbers), nodes), dtype=np.int64)
        self.value, self.rows = np.zeros((2, len(numbers), nodes))

    def place(self, tree: int, codes: np.ndarray, rows: np.ndarray, single: int, levels: int, lot: int = 16384) -> np.ndarray:
        """The node that each listed row has come to after so many levels; ``codes`` holds the codes row by row."""
        slot, cut, flat = self.slot[tree], self.cut[tree], codes.ravel()
        # a row goes right if its code is one of ``span`` codes from ``low`` on
        low = np.where(slot < single, cut + 1, cut).astype(np.int32)
        span = np.where(slot < single, 2 ** 31, 1).astype(np.uint32)
        out = np.zeros(len(rows), dtype=np.int64)
        for start in range(0, len(rows) if levels else 0, lot):
            first, at = rows[start:start + lot] * codes.shape[1], out[start:start + lot]
            for _ in range(levels):
                column = slot[at]
                code = flat[first + column].astype(np.int32)
                code -= low[at]
                down = at + 1
                down += code.view(np.uint32) < span[at]
                down[column < 0] = 0
                at += down
        return out


def best_cuts(sums: np.ndarray, single: bool) -> np.ndarray:
    """(gain, cut, rows and sum on the right, rows and sum in all) of each node's best split of one column.

    ``sums`` holds rows and label sums by node and code.  The gain is the fall in squared error.
    """
    total = sums.sum(axis=2, dtype=float)
    right = total[:, :, None] - np.cumsum(sums, axis=2, dtype=float)[:, :, :-1] if single else sums[:, :, :-1].astype(float)
    if not right.shape[2]:
        return np.vstack([np.zeros((4, total.shape[1])), total])
    left = total[:, :, None] - right
    with np.errstate(divide="ignore", invalid="ignore"):
        whole = total[1] ** 2 / total[0]
        gain = left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - whole[:, None]
    gain[~((left[0] > 0.5) & (right[0] > 0.5))] = 0
    cut, node = gain.argmax(axis=1), np.arange(gain.shape[0])
    found = gain[node, cut]
    found[~(found > 1e-6 * whole)] = 0  # what rounding alone may give
    return np.vstack([found, cut, right[:, node, cut], total])


def together(sizes: list[int], most: int) -> list[list[int]]:
    """Columns in groups whose codes have at most so many combinations; a larger column stays alone."""
    groups = []
    for slot in sorted(range(len(sizes)), key=lambda s: -sizes[s]):
        fitting = (g for g in groups if sizes[slot] * math.prod(sizes[s] for s in g) <= most)
        group = next(fitting, None)
        if group is None:
            groups.append([slot])
        else:
            group.append(slot)
    return groups


def summed_cuts(parts, single: int) -> dict[tuple[int, int], np.ndarray]:
    """The best cuts by tree and column, from histograms of parts of the rows."""
    sums = {}
    for key, part in parts:
        if key in sums:
            sums[key] += part
        else:
            sums[key] = part.astype(np.float64)
    return {key: best_cuts(total, key[1] < single) for key, total in sums.items()}


def grow(blocks: RDD, sizes: list[int], single: int, numbers: list[int], depth: int, target) -> Growing:
    """Grow trees on what ``target`` makes of each block, each tree on the rows drawn for it if blocks have any."""
    trees = Growing(numbers, depth)
    for level in range(depth):
        first, nodes = 2 ** level - 1, 2 ** level

        groups = together(sizes, JOINT_CELLS // nodes)

        def histograms(block: Block, trees=trees, level=level, first=first, nodes=nodes, groups=groups):
            label, by_row = target(block), np.ascontiguousarray(block.codes.T)
            joint = [np.ravel_multi_index([block.codes[s] for s in group], [sizes[s] for s in group]) for group in groups]
            for tree in range(len(trees.numbers)):
                rows = np.arange(len(label)) if block.drawn is None else np.flatnonzero(block.drawn[tree])
                at = trees.place(tree, by_row, rows, single, level) - first
                if at.min(initial=0) < 0:
                    rows, at = rows[at >= 0], at[at >= 0]
                weight = None if block.drawn is None else block.drawn[tree][rows].astype(float)
                weighted = label[rows] if weight is None else label[rows] * weight
                for group, code in zip(groups, joint):
                    shape = (nodes, *(sizes[s] for s in group))
                    cell = at * math.prod(shape[1:])
                    cell += code[rows]
                    sums = np.stack([np.bincount(cell, w, math.prod(shape)).reshape(shape) for w in (weight, weighted)])
                    for axis, slot in enumerate(group, 2):
                        others = tuple(a for a in range(2, sums.ndim) if a != axis)
                        yield (tree, slot), sums.sum(axis=others).astype(np.float64 if block.drawn is None else np.float32)

        found = blocks.flatMap(histograms)
        if blocks.getNumPartitions() * len(numbers) * nodes * sum(sizes) * 2 <= SMALL:
            best = summed_cuts(found.collect(), single)
        else:
            # a task has one histogram of a kind, so that there is nothing to sum before the shuffle
            dealt = found.partitionBy(min(len(numbers) * len(sizes), 4 * blocks.getNumPartitions()))
            best = dict(dealt.mapPartitions(lambda parts: summed_cuts(parts, single).items()).collect())
        split = False
        for tree in range(len(numbers)):
            options = np.stack([best[tree, slot] for slot in range(len(sizes))])
            slot, node = options[:, 0].argmax(axis=0), np.arange(nodes)
            gain, cut, right_rows, right_sum, rows, total = options[slot, :, node].T
            at = first + node
            mean = lambda s, n: np.divide(s, n, out=np.zeros(len(n)), where=n > 0)
            if not level:
                trees.rows[tree, 0], trees.value[tree, 0] = rows[0], mean(total, rows)[0]
            won = gain > 0
            trees.slot[tree, at[won]], trees.cut[tree, at[won]] = slot[won], cut[won]
            for child, n, s in ((2 * at + 1, rows - right_rows, total - right_sum), (2 * at + 2, right_rows, right_sum)):
                trees.rows[tree, child[won]], trees.value[tree, child[won]] = n[won], mean(s, n)[won]
            split |= won.any()
        if not split:
            break
    return trees


def into_blocks(rows: DataFrame, inputs: Inputs, features: str, label: str, edges: list[np.ndarray]) -> RDD:
    """One block of codes for each partition of the rows."""
    sizes = [len(e) + 1 for e in edges] + [n + 1 for n in inputs.categories]

    def code(batches):
        for batch in batches:
            read = inputs.read(batch.column("features"))
            codes = [np.searchsorted(e, read[:, s]) for s, e in enumerate(edges)]
            for s, (first, n) in enumerate(zip(inputs.first, inputs.categories), inputs.single):
                codes.append(np.where(read[:, s] < 0, n, read[:, s] - first))
            packed = [pa.array([c.astype(np.int32).tobytes()], pa.binary()) for c in codes]
            yield pa.RecordBatch.from_arrays([*packed, pa.array([batch.column("label").to_numpy().tobytes()], pa.binary())],
                                             [*(f"c{s}" for s in range(len(sizes))), "label"])

    def join(number, parts):
        parts = list(parts)
        if parts:
            kind = np.uint8 if max(sizes) <= 256 else np.uint16 if max(sizes) <= 65536 else np.int32
            codes = np.stack([np.concatenate([np.frombuffer(p[s], np.int32).astype(kind) for p in parts]) for s in range(len(sizes))])
            yield Block(number, codes, np.concatenate([np.frombuffer(p[-1]) for p in parts]))

    schema = ", ".join([*(f"c{s} binary" for s in range(len(sizes))), "label binary"])
    packed = rows.select(F.unwrap_udt(F.col(features)).alias("features"), F.col(label).cast("double").alias("label")).mapInArrow(code, schema)
    return packed.rdd.mapPartitionsWithIndex(join).persist(StorageLevel.MEMORY_AND_DISK)


def finished(grown: list[Growing], weights: list[float], inputs: Inputs, edges: list[np.ndarray]) -> Trees:
    """Trees with splits on inputs instead of codes."""
    slot, cut, value, rows = (np.concatenate([getattr(g, name) for g in grown]) for name in ("slot", "cut", "value", "rows"))
    feature, threshold = slot.copy(), np.zeros(slot.shape)
    for s, e in enumerate(edges):
        if len(e):
            threshold[slot == s] = e[np.minimum(cut[slot == s], len(e) - 1)]
    for s, first in enumerate(inputs.first, inputs.single):
        feature[slot == s] = first + cut[slot == s]
    return Trees(np.array(weights), feature, threshold, value, rows)


def boost(blocks: RDD, inputs: Inputs, edges: list[np.ndarray], classes: bool, trees: int, rate: float, depth: int) -> Trees:
    """Gradient boosting: by squared error, or for ``classes`` 0 and 1 by logistic loss of labels -1 and 1.

    The first tree fits the labels; each later one fits the slope of the loss and counts ``rate``.
    """
    single = inputs.single
    sizes = [len(e) + 1 for e in edges] + [n + 1 for n in inputs.categories]

    def target(block: Block) -> np.ndarray:
        label = 2 * block.label - 1 if classes else block.label
        if block.score is None:
            return label
        return 4 * label / (1 + np.exp(2 * label * block.score)) if classes else 2 * (label - block.score)

    def scored(new: list[tuple[float, Growing]]):
        def add(block: Block) -> Block:
            score = np.zeros(len(block.label)) if block.score is None else block.score
            by_row, rows = np.ascontiguousarray(block.codes.T), np.arange(len(score))
            for weight, g in new:
                score = score + weight * g.value[0, g.place(0, by_row, rows, single, depth)]
            return Block(block.number, block.codes, block.label, score)
        return add

    grown, state, old = [], blocks, None
    for number in range(trees):
        grown.append((rate if number else 1.0, grow(state, sizes, single, [number], depth, target)))
        if old is not None:
            old.unpersist()
        old = state if state is not blocks else None
        again = (number + 1) % LINEAGE == 0
        state = (blocks if again else state).map(scored(grown[:] if again else grown[-1:])).persist(StorageLevel.MEMORY_AND_DISK)
    for left in (old, state):
        if left is not None:
            left.unpersist()
    return finished([g for _, g in grown], [w for w, _ in grown], inputs, edges)


def forest(blocks: RDD, inputs: Inputs, edges: list[np.ndarray], trees: int, depth: int, seed: int, spark: SparkSession) -> Trees:
    """A forest of regression trees, each grown on as many rows as there are, drawn with replacement."""
    sizes = [len(e) + 1 for e in edges] + [n + 1 for n in inputs.categories]
    batch = int(np.clip(CELLS_AT_ONCE // (2 ** depth * sum(sizes)), 1, -(-trees // BATCHES)))

    @inheritable_thread_target(spark)
    def part(start: int) -> Growing:
        numbers = list(range(start, min(start + batch, trees)))

        def draw(block: Block) -> Block:
            drawn = [np.random.default_rng([seed, n, block.number]).poisson(1.0, len(block.label)).astype(np.uint8) for n in numbers]
            return replace(block, drawn=np.stack(drawn))

        drawn = blocks.map(draw).persist(StorageLevel.MEMORY_AND_DISK)
        grown = grow(drawn, sizes, inputs.single, numbers, depth, lambda b: b.label)
        drawn.unpersist()
        return grown

    with ThreadPoolExecutor(BATCHES) as pool:
        return finished(list(pool.map(part, range(0, trees, batch))), [1 / trees] * trees, inputs, edges)
