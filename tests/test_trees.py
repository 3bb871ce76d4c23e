"""Trees grown from histograms against plain searches for the best split."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from crease.plans import trees as T

INPUTS = T.Inputs(2, (300, 4))


def made_up_rows(n=1500):
    """(vector, label): two numbers and an indicator for one of 300 and one of 4 values, or none."""
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(n):
        set_inputs = {0: float(rng.integers(1, 9)), 1: float(rng.normal())}
        big, small = int(rng.integers(0, 20)), int(rng.integers(0, 5))
        set_inputs[2 + big] = 2.5
        if small < 4:
            set_inputs[302 + small] = 1.5
        label = 3.0 * set_inputs[0] + 40.0 * (big == 7) - 10.0 * (small == 2) + float(rng.normal())
        rows.append((Vectors.sparse(306, set_inputs), label))
    return rows


@pytest.fixture(scope="module")
def grown(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, ["features", "label"]).repartition(3).persist()
    dense = np.array([v.toArray() for v, _ in rows])
    edges = [np.unique(np.quantile(dense[:, s], np.linspace(0, 1, 33)[1:-1])) for s in range(2)]
    return df, dense, np.array([y for _, y in rows]), edges, T.into_blocks(df, INPUTS, "features", "label", edges)


def test_a_column_keeps_one_code_however_many_indicators_it_has(grown):
    blocks = grown[-1].collect()
    assert sum(b.codes.shape[1] for b in blocks) == 1500 and {b.codes.shape[0] for b in blocks} == {4}


def test_first_split_is_the_best_of_all_inputs(grown):
    _, dense, label, edges, blocks = grown
    tree = T.boost(blocks, INPUTS, edges, False, 1, 0.1, 1)
    error = lambda y: ((y - y.mean()) ** 2).sum() if len(y) else 0.0
    options = [(error(label[dense[:, f] <= t]) + error(label[dense[:, f] > t]), f, t)
               for f in range(306) for t in (edges[f] if f < 2 else [0.0])]
    _, feature, threshold = min(options)
    assert (tree.feature[0, 0], tree.threshold[0, 0]) == (feature, threshold)
    right = dense[:, feature] > threshold
    assert tree.value[0, 1:] == pytest.approx([label[~right].mean(), label[right].mean()])
    assert tree.rows[0].tolist() == [1500, (~right).sum(), right.sum()]


def test_boosting_and_forests_learn_and_survive_saving(spark, grown, tmp_path):
    df, _, label, edges, blocks = grown
    for kind, trees in (("boosted", T.boost(blocks, INPUTS, edges, False, 25, 0.1, 4)),
                        ("forest", T.forest(blocks, INPUTS, edges, 12, 6, 1, spark))):
        trees.save(spark, str(tmp_path / kind))
        again = T.Trees.load(spark, str(tmp_path / kind))
        rows = df.select("label", trees.column(spark, INPUTS, "features").alias("a"), again.column(spark, INPUTS, "features").alias("b")).collect()
        assert all(r.a == r.b for r in rows)
        assert np.mean([(r.a - r.label) ** 2 for r in rows]) < 0.2 * label.var()


def test_sums_in_a_shuffle_grow_the_same_trees(grown, monkeypatch):
    *_, edges, blocks = grown
    here = T.boost(blocks, INPUTS, edges, False, 3, 0.1, 3)
    monkeypatch.setattr(T, "SMALL", 0)
    there = T.boost(blocks, INPUTS, edges, False, 3, 0.1, 3)
    assert (here.feature == there.feature).all() and here.value == pytest.approx(there.value)


def test_columns_counted_together_grow_the_same_trees(grown, spark, monkeypatch):
    *_, edges, blocks = grown
    assert sorted(map(sorted, T.together([32, 2, 301, 5], 64))) == [[0, 1], [2], [3]]
    together = T.forest(blocks, INPUTS, edges, 3, 4, 1, spark)
    monkeypatch.setattr(T, "JOINT_CELLS", 0)
    alone = T.forest(blocks, INPUTS, edges, 3, 4, 1, spark)
    assert (together.feature == alone.feature).all() and together.value == pytest.approx(alone.value, rel=1e-5)
