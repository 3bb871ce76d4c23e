"""Explained predictions against every subset of known inputs."""

from itertools import combinations
from math import factorial

import numpy as np
import pytest

from crease.plans import catalog, factors


def worth(nodes, at, row, known):
    """A tree's output when only the ``known`` inputs are: both branches count at splits on the others."""
    node = nodes[at]
    if node["leftChild"] < 0:
        return node["prediction"]
    feature, (limit,) = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"]
    left, right = node["leftChild"], node["rightChild"]
    if feature in known:
        return worth(nodes, left if row[feature] <= limit else right, row, known)
    return sum(nodes[c]["rawCount"] / node["rawCount"] * worth(nodes, c, row, known) for c in (left, right))


def by_subsets(trees, row, owner, n_factors):
    total, n = np.zeros(n_factors), len(row)
    for k in range(n):
        others = [j for j in range(n) if j != k]
        for size in range(n):
            share = factorial(size) * factorial(n - size - 1) / factorial(n)
            for known in combinations(others, size):
                total[owner[k]] += share * sum(w * (worth(t, 0, row, {*known, k}) - worth(t, 0, row, known)) for w, t in trees)
    return total


def random_tree(rng, depth, inputs):
    nodes = {}

    def grow(level, rows):
        at = len(nodes)
        nodes[at] = node = {"prediction": float(rng.normal()), "rawCount": rows, "leftChild": -1, "rightChild": -1,
                            "split": {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1}}
        if level < depth and rows > 1 and (level == 0 or rng.random() < 0.8):
            node["split"] = {"featureIndex": int(rng.integers(inputs)), "leftCategoriesOrThreshold": [float(rng.normal())], "numCategories": -1}
            left = int(rng.integers(1, rows))
            node["leftChild"], node["rightChild"] = grow(level + 1, left), grow(level + 1, rows - left)
        return at

    grow(0, 100)
    return nodes


def test_equals_all_subsets_of_inputs():
    rng = np.random.default_rng(7)
    trees = [(w, random_tree(rng, 4, 5)) for w in (1.0, 0.1, 0.1)] + [(0.5, random_tree(rng, 0, 5))]
    owner = np.array([0, 1, 2, 2, 3])
    leaves = factors.Leaves(trees, owner, 5)
    rows = np.vstack([rng.normal(size=(20, 5)), np.zeros((1, 5))])
    rows[1, 2] = trees[0][1][0]["split"]["leftCategoriesOrThreshold"][0]
    got = leaves.explain(rows, block=8)
    for row, values in zip(rows, got):
        assert values == pytest.approx(by_subsets(trees, row, owner, 5), abs=1e-9)
        assert leaves.base + values.sum() == pytest.approx(sum(w * worth(t, 0, row, range(5)) for w, t in trees))
    assert (got[:, 4] == 0).all()


def test_contributions_add_up_to_the_score_of_every_fixture(spark, sf001):
    rows = catalog.prediction_factors(spark, sf001, maxIter=4).collect()
    features = {r.match_id: r for r in catalog.fixture_features(spark, sf001).collect()}
    by_match = {}
    for r in rows:
        by_match.setdefault(r.match_id, {})[r.factor] = r
    assert set(by_match) == set(features) and len({r.base for r in rows}) == 1
    alike = {}
    for match, found in by_match.items():
        assert set(found) == set(features[match].asDict()) - {"match_id"}
        one = next(iter(found.values()))
        assert one.base + sum(r.contribution for r in found.values()) == pytest.approx(one.score, abs=1e-6)
        alike.setdefault(tuple(features[match])[1:], set()).add(tuple(sorted((f, r.contribution) for f, r in found.items())))
    assert all(len(values) == 1 for values in alike.values())
    chances = catalog.training.fit_or_load(spark, sf001, "match", maxIter=4).model.score(catalog.fixture_features(spark, sf001))
    for r in chances.select("match_id", "probability").collect():
        score = next(iter(by_match[r.match_id].values())).score
        assert r.probability == pytest.approx(1 / (1 + np.exp(-2 * score)), abs=1e-9)
