from __future__ import annotations

import numpy as np
import pytest

from crease.llm import mixing, shingle_join


def water_fill(sizes):
    """Share by weight, stop full sources and share their excess again."""
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(order)}
    left, open_, out = 1.5 * sum(sizes.values()), set(sizes), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] >= 2 * sizes[s]}
        if not full:
            return out | {s: level * weight[s] for s in open_}
        out |= {s: 2 * sizes[s] for s in full}
        left, open_ = left - sum(2 * sizes[s] for s in full), open_ - full
    return out


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 500, "c": 40, None: 7}, {"a": 0, "B": 3}, {"x": 5}, {None: 0},
                                   {f"s{i}": (i * 37) % 101 for i in range(23)}])
def test_targets_fill_sources_by_weight(spark, sizes):
    rows = spark.createDataFrame([(s, v) for s, v in sizes.items()], "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.targets(rows).collect()}
    assert got == pytest.approx(water_fill(sizes))


def test_no_choice_of_documents_comes_nearer_to_a_budget():
    rng = np.random.default_rng(1)
    for _ in range(400):
        lengths = rng.choice(np.arange(1, 60), rng.integers(1, 12), replace=False)
        counts = rng.integers(1, 9, len(lengths))
        budget = int(rng.integers(0, lengths @ counts + 5))
        sums = {0}
        for length, count in zip(lengths.tolist(), counts.tolist()):
            sums = {s + k * length for s in sums for k in range(count + 1)}
        taken = mixing.fit_budget(lengths, counts, budget)
        assert (0 <= taken).all() and (taken <= counts).all()
        assert lengths @ taken == max(s for s in sums if s <= budget)


def test_large_budgets_are_met_and_stay_in_proportion():
    rng = np.random.default_rng(2)
    lengths = np.unique(rng.integers(20, 20_000, 3000))
    counts = rng.integers(1, 50, len(lengths))
    total = int(lengths @ counts)
    for budget in (total // 3, total // 2 + 1, total - 12_345):
        taken = mixing.fit_budget(lengths, counts, budget)
        assert (taken <= counts).all() and lengths @ taken == budget
        for part in np.array_split(np.arange(len(lengths)), 10):
            assert lengths[part] @ taken[part] == pytest.approx(lengths[part] @ counts[part] * budget / total, rel=0.05)


def test_mix_meets_targets_and_reruns_agree(spark):
    rows = spark.range(3000).selectExpr("id doc_id", "if(id % 3 > 0, 'big', if(id % 2 = 0, 'small', null)) source",
                                        "if(id % 50 = 0, 0, id * 7919 % 400) size")
    rows = rows.unionByName(rows.where("doc_id = 5"))
    first = sorted(map(tuple, mixing.mix(rows).select("doc_id", "copies").collect()))
    assert first == sorted(map(tuple, mixing.mix(rows.repartition(7)).select("doc_id", "copies").collect()))
    assert len(first) == 3001 and {c for _, c in first} <= {0, 1, 2}
    for r in mixing.mix(rows).groupBy("source").agg({"target": "max", "*": "count"}).collect():
        taken = mixing.mix(rows).where("source <=> " + (f"'{r[0]}'" if r[0] else "null")).selectExpr(
            "sum(copies * size)").first()[0]
        assert abs(taken - r["max(target)"]) <= 4  # the small sources have even sizes only


def test_empty_table_and_word_counts(spark, make_docs):
    assert mixing.mix(spark.range(0).selectExpr("id doc_id", "'a' source", "id size")).count() == 0
    counts = make_docs([None, "", " \t\n", "a b c\x0bd", "x" * 9]).select("doc_id", mixing.word_count().alias("n"))
    assert dict(map(tuple, counts.collect())) == {0: 0, 1: 0, 2: 0, 3: 3, 4: 1}


def test_documents_without_an_id_stay_in_the_mix(spark):
    words = [f"w{k}" for k in range(100)]
    texts = {"a": words, "b": [*words[:-1], "end"], "c": words[::-1], "d": ["other", *words[::-2]]}
    rows = [(7 if name == "b" else None, " ".join(text), "s") for name, text in texts.items()]
    docs = spark.createDataFrame(rows + rows[2:3], "doc_id long, text string, source string")
    kept = shingle_join.keep_one_each(docs)
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in docs.collect()[1:4])
    assert {r["text"] for r in mixing.mix_rows(docs).collect()} == {r[1] for r in rows}
