from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.llm import segments, shingle_join, vector_dedup
from crease.llm.linking import connected


def components(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= (label[a], label[b]) != (low, low)
            label[a] = label[b] = low
    return label


def test_connected_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(90, 130)] + [(7, 7), (300, 200), (200, 250), (250, 300)]
    got = {r["node"]: r["component"] for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for link in links for n in link}
    assert got == components(nodes, links)
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0


def shingle_set(text, size):
    words = words_of(text)
    if not words:
        return set()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def words_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lower = lower.replace(c, " ")
    return [w for w in lower.split(" ") if w]


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_near_duplicates_match_all_pairs(make_docs, size, percent):
    rng = np.random.default_rng(3)
    words = [f"w{i}É" for i in range(400)]
    texts = [None, "", " \n", "one", "ONE", "one two", "One  two\n", "one two É", "one two é"]
    for length in (4, 12, 30, 60, 200):
        for _ in range(4):
            base = list(rng.choice(words, length))
            for edits in (0, 0, 1, 1, 2, 4, 8, 16):
                new = base.copy()
                for _ in range(edits):
                    new[rng.integers(length)] = str(rng.choice(words))
                texts.append(" ".join(new))
    base = list(rng.choice(words, 150))
    texts += [" ".join([*base[:i % 140], "changed", *base[i % 140 + 1:]]) for i in range(300)]  # a group over one block
    docs = make_docs(texts).withColumn("node", F.lit("clash"))
    sets = {i: shingle_set(t, size) for i, t in enumerate(texts)}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = components(sets, links)
    rows = shingle_join.near_duplicates(docs, size, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(s), want[i]) for i, s in sets.items()}
    assert len(rows) == len(texts)


@pytest.mark.parametrize("percent", [80, 90])
@pytest.mark.parametrize("union", [10, 50, 190, 1000, 2000, 53_700])
def test_sets_just_similar_enough_share_a_key_whatever_their_size(percent, union):
    rng = np.random.default_rng(union)
    pairs, common = max(50, 400_000 // union), union * percent // 100
    sets = []
    for i in range(pairs):
        values = rng.integers(0, 2 ** 64, union, dtype=np.uint64)
        own = common + (union - common) // 2 * (i % 2)  # two equal sets, or one inside the other
        sets += [np.sort(values[:own]), np.sort(np.r_[values[:common], values[own:]])]
    sizes = np.array([len(s) for s in sets])
    keys = shingle_join.sketch_keys(np.concatenate(sets), sizes, percent / 100)
    assert (keys[::2] == keys[1::2]).any(axis=1).all()
    assert len(np.unique(keys[::2])) == keys[::2].size  # sets with nothing in common share none


def test_texts_under_one_id_are_told_apart(spark):
    rows = []
    for i in range(20):
        first = [f"w{i}x{k}" for k in range(60)]
        second = [*first[:20], "new", *first[21:40], "new", *first[41:]]  # shares 70 % of the shingles
        rows += [(100 + i, first), (100 + i, second), (i, first[:-1] + ["end"]), (50 + i, second[:-1] + ["last"])]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id long, text string")
    found = shingle_join.near_duplicates(docs, 5, 80).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == sorted(
        pair for i in range(20) for pair in ((i, i), (50 + i, 50 + i), (100 + i, i), (100 + i, 50 + i)))


def test_one_of_each_pair_of_long_near_copies_is_kept(spark):
    texts = []
    for i in range(80):
        words = [f"{i}w{k}" for k in range(133 * 45 + 4)]
        texts.append(" ".join(words))
        words[20:133 * 45:45] = ["new" + str(k) for k in range(133)]  # shares 80 % of the five-word shingles
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    kept = shingle_join.keep_one_each(docs).select("doc_id").collect()
    assert sorted(r["doc_id"] for r in kept) == list(range(0, 160, 2))


def test_the_tree_leaves_out_only_pairs_that_are_not_similar():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 60 * (1 + i % 9), 40 + i)) for i in range(70)]
    sets.sort(key=len)
    row, value = np.repeat(np.arange(70), [len(s) for s in sets]), segments.mix(np.concatenate(sets))
    sizes = np.array([len(s) for s in sets])
    every = np.triu_indices(70, 1)
    common = shingle_join.overlaps(value, sizes, *every)
    assert common.tolist() == [len(np.intersect1d(sets[a], sets[b])) for a, b in zip(*every)]
    near = common >= 0.5 * (sizes[every[0]] + sizes[every[1]] - common)
    left = set(zip(*(x.tolist() for x in shingle_join.Tree(row, value, sizes).pairs(0.5))))
    assert {(int(a), int(b)) for a, b, n in zip(*every, near) if n} <= left
    fewer = shingle_join.Tree(row, value, sizes).pairs(0.9)
    assert len(fewer[0]) < len(left) < len(every[0])


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(40, 32))
    rows = [c + rng.normal(size=32) * s for c in centres for s in (0, 0.1, 0.3, 0.45, 0.5)]
    rows += [centres[0] + rng.normal(size=32) * 0.15 for _ in range(300)] + [centres[1]] * 5 + [centres[2] * 7]
    table = [(i, [float(x) for x in np.float32(r)]) for i, r in enumerate(rows)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] + [1.0] * 31, [1.0] * 5]
    table += [(1000 + i, v) for i, v in enumerate(odd)] + table[:3]
    df = spark.createDataFrame(table, "vec_id long, embedding array<float>").selectExpr("*", "1 block", "2 pivot")
    got = {r["vec_id"]: r for r in vector_dedup.near_vectors(df).collect()}
    assert len(got) == len(rows) + len(odd)
    unit = np.float32(rows).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    found = sum(got[i]["n_links"] for i in range(len(rows)))
    assert 0.97 * near.sum() <= found <= near.sum()
    assert all(got[i]["n_links"] <= near[i].sum() for i in range(len(rows)))
    label = components(range(len(rows)), np.argwhere(near).tolist())
    assert np.mean([got[i]["component_id"] == label[i] for i in range(len(rows))]) > 0.97
    assert all((r["component_id"] == i) == r["kept"] for i, r in got.items())
    assert all(got[1000 + i]["n_links"] == 0 and got[1000 + i]["kept"] for i in range(len(odd)))
    assert vector_dedup.near_vectors(df.limit(0)).count() == 0


def test_vectors_link_within_their_length_only(spark):
    rng = np.random.default_rng(3)
    long, short = rng.normal(size=(30, 16)), rng.normal(size=(4, 5))
    rows = [*long, *short, short[0] * 3, short[0] + 0.01, np.r_[short[1], np.zeros(11)]]
    table = spark.createDataFrame([(i, [float(x) for x in r]) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_dedup.near_vectors(table).collect()}
    assert got == {i: (0, i) for i in range(37)} | {30: (2, 30), 34: (2, 30), 35: (2, 30)}
