"""How much each input moved a boosted model's score: Shapley values along the paths of its trees.

A leaf is reached if every input on its path lies in an interval.  What it adds
to an input's Shapley value depends only on which of the path's inputs do, so
each leaf gets a table over these patterns, worked out once for the model.  Scoring a
row is then a comparison with the intervals and one look into each table.
"""

from __future__ import annotations

from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from crease.plans.modeling import TrainedModel, inputs_of

#: The tables of a leaf grow with 2 to the power of its depth.
DEEPEST = 8
FACTORS_SCHEMA = "match_id long, factor string, contribution double, base double, score double"


def pattern_values(kept: np.ndarray) -> np.ndarray:
    """Shapley values of a leaf worth 1 for each pattern of inputs that lie in their intervals.

    ``kept`` are the shares of training rows that stay on the path at the splits
    on each input; an unknown input counts as its share.  Row ``p`` of the
    result is for the pattern whose bit ``k`` says that input ``k`` does lie there.
    """
    n = len(kept)
    inside = (np.arange(2 ** n)[:, None] >> np.arange(n) & 1).astype(float)
    weights = np.array([factorial(known) * factorial(n - known - 1) / factorial(n) for known in range(n)])
    out = np.zeros((2 ** n, n))
    for k in range(n):
        worth = np.eye(1, n).repeat(2 ** n, axis=0)  # of the other inputs, summed by how many of them are known
        for j in (j for j in range(n) if j != k):
            worth[:, 1:] = worth[:, 1:] * kept[j] + worth[:, :-1] * inside[:, [j]]
            worth[:, 0] *= kept[j]
        out[:, k] = worth @ weights * (inside[:, k] - kept[k])
    return out


class Leaves:
    """All leaves of a boosted model: intervals of the inputs on their paths, and their pattern tables."""

    def __init__(self, trees: list[tuple[float, dict]], owner: np.ndarray, factors: int):
        """``trees`` holds (weight, nodes by id); ``owner`` names the factor that each model input belongs to."""
        paths, self.base = [], 0.0
        for weight, nodes in trees:
            stack = [(0, {})]
            while stack:
                at, path = stack.pop()
                node = nodes[at]
                if node["leftChild"] < 0:
                    paths.append((weight * node["prediction"], path))
                    continue
                if node["split"]["numCategories"] >= 0:
                    raise ValueError("only splits at a threshold can be explained")
                feature, (limit,) = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"]
                low, high, kept = path.get(feature, (-np.inf, np.inf, 1.0))
                for child, bounds in ((node["leftChild"], (low, min(high, limit))), (node["rightChild"], (max(low, limit), high))):
                    share = nodes[child]["rawCount"] / node["rawCount"]
                    stack.append((child, path | {feature: (*bounds, kept * share)}))
        width = max((len(path) for _, path in paths), default=0)
        if width > DEEPEST:
            raise ValueError(f"paths of {width} different inputs are too long to explain; {DEEPEST} are possible")
        self.feature = np.zeros((len(paths), width), dtype=np.int64)
        self.low, self.high = np.full((len(paths), width), -np.inf), np.full((len(paths), width), np.inf)
        self.table = np.zeros((len(paths), 2 ** width, factors))
        tables = {}
        for i, (value, path) in enumerate(paths):
            kept = tuple(share for _, _, share in path.values())
            self.base += value * np.prod(kept)
            if kept not in tables:
                tables[kept] = pattern_values(np.array(kept))
            for k, (feature, (low, high, _)) in enumerate(path.items()):
                self.feature[i, k], self.low[i, k], self.high[i, k] = feature, low, high
                # places that the path doesn't use always match, so their bits are set
                self.table[i, -2 ** len(path):, owner[feature]] += value * tables[kept][:, k]

    def explain(self, rows: np.ndarray, block: int = 64) -> np.ndarray:
        """Each row's contributions, one column for each factor."""
        out = np.zeros((len(rows), self.table.shape[2]))
        bits = 1 << np.arange(self.feature.shape[1])
        leaf = np.arange(len(self.table))
        for at in range(0, len(rows), block):
            value = rows[at:at + block, self.feature]
            inside = ~(value <= self.low) & ((value <= self.high) | np.isposinf(self.high))
            out[at:at + block] = self.table[leaf, inside @ bits].sum(axis=1)
        return out


def read_leaves(model: TrainedModel) -> Leaves:
    """The leaves of a fitted model's trees."""
    trees = model.trees

    def node(tree: int, at: int) -> dict:
        feature = int(trees.feature[tree, at])
        inner = feature >= 0
        return {"prediction": trees.value[tree, at], "rawCount": trees.rows[tree, at],
                "leftChild": 2 * at + 1 if inner else -1, "rightChild": 2 * at + 2 if inner else -1,
                "split": {"featureIndex": feature, "leftCategoriesOrThreshold": [trees.threshold[tree, at]], "numCategories": -1}}

    owner = inputs_of(model.spec, model.pipeline).slot
    factors = len(model.spec.numeric) + len(model.spec.flags) + len(model.spec.categorical)
    return Leaves([(weight, {at: node(tree, at) for at in range(trees.feature.shape[1])})
                   for tree, weight in enumerate(trees.weight)], owner, factors)


def prediction_factors(features: DataFrame, model: TrainedModel) -> DataFrame:
    """(match_id, factor, contribution, base, score) of each row of ``features`` and column that the model reads.

    ``score`` is the weighted sum of the trees before it becomes a probability;
    higher favours team1.  ``base`` is what the model says without knowing any input:
    at each split both branches count by the training rows that took them.
    Contributions are Shapley values and add up to the difference.
    """
    spark, spec = features.sparkSession, model.spec
    leaves = spark.sparkContext.broadcast(read_leaves(model))
    names = pa.array([*spec.numeric, *spec.flags, *spec.categorical])

    def explained(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            inputs = batch.column("inputs").flatten().to_numpy().reshape(batch.num_rows, -1)
            found = leaves.value.explain(inputs)
            row = pa.array(np.repeat(np.arange(len(found)), len(names)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("match_id").take(row), names.take(pa.array(np.tile(np.arange(len(names)), len(found)))),
                 pa.array(found.ravel()), pa.array(np.full(found.size, leaves.value.base)), batch.column("score").take(row)],
                ["match_id", "factor", "contribution", "base", "score"])

    return model.score(features).select(
        "match_id", vector_to_array("features").alias("inputs"),
        "score").mapInArrow(explained, FACTORS_SCHEMA)
