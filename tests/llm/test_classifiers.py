from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.llm import boosting, quality_classifier, quality_rules, toxicity

RNG = np.random.default_rng(2)
WORDS = [f"word{i}" for i in range(60)]


def sentence(*extra):
    return " ".join([*RNG.choice(WORDS, 8), *extra]) + "."


@pytest.fixture(scope="module")
def labelled(make_docs, spark):
    """Made-up documents: odd ids are toxic by one word in one sentence, every fourth is junk."""
    texts = []
    for i in range(400):
        parts = [sentence() for _ in range(8)]
        if i % 2:
            parts[i % 8] = sentence("nasty")
        texts.append(" ".join(parts) if i % 4 else "*** ".join(parts * 2).replace(" ", " ### "))
    labels = spark.range(400).selectExpr("id doc_id", "cast(id % 4 > 0 as int) quality", "cast(id % 2 as int) toxic")
    labels = labels.unionByName(spark.sql("select 3L doc_id, cast(null as int) quality, cast(null as int) toxic"))
    return texts, make_docs(texts), labels


def test_toxic_documents_and_their_sentences_are_found(labelled):
    texts, docs, labels = labelled
    model = toxicity.fit_toxicity(docs, labels)
    rows = toxicity.score_toxicity(docs, model).collect()
    held = [r for r in rows if r["held_out"]]
    assert 40 < len(held) < 130
    assert np.mean([r["predicted"] == r["doc_id"] % 2 for r in held]) > 0.95
    found = [texts[r["doc_id"]][s["start"]:s["end"]] for r in held if r["doc_id"] % 2 for s in r["sentences"]]
    assert found and np.mean(["nasty" in f for f in found]) > 0.95


def test_quality_is_learned(labelled):
    _, docs, labels = labelled
    model = quality_classifier.fit_quality(docs, labels)
    rows = quality_classifier.score_quality(docs, model).collect()
    assert np.mean([r["predicted"] == (r["doc_id"] % 4 > 0) for r in rows if r["held_out"]]) > 0.95
    kept = quality_classifier.keep_good(docs, model)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in rows if r["predicted"]}


def test_odd_texts_get_scores(labelled, make_docs):
    _, docs, labels = labelled
    odd = make_docs([None, "", " \n", "é", "x" * 300000, "."]).withColumn("score", F.lit("clash"))
    for rows in (toxicity.score_toxicity(odd, toxicity.fit_toxicity(docs.limit(0), labels)),
                 quality_classifier.score_quality(odd, quality_classifier.fit_quality(docs.limit(0), labels))):
        assert sorted(r["doc_id"] for r in rows.collect()) == list(range(6))
        assert all(0 <= r["score"] <= 1 for r in rows.collect())
        assert rows.limit(0).count() == 0


def test_statistics_match_plain_counting(make_docs, labelled):
    texts = [None, "", "a b c a b c\n\na b\na b \n a b\na b", "é# *$%&|<> x\ty\x0bz", "w " * 60, "one two three four " * 20, "line\nline\r\nline"]
    _, docs, labels = labelled
    rows = {r["doc_id"]: r for r in quality_rules.judge_documents(make_docs(texts), quality_rules.fit_rules(docs, labels)).collect()}
    for i, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        grams = list(zip(words, words[1:], words[2:]))
        many = Counter(grams)
        repeated = {j for at, g in enumerate(grams) if many[g] > 1 for j in (at, at + 1, at + 2)}
        lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(rows[i][c] for c in quality_rules.COUNTS[:5]) == want
        assert rows[i]["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (rows[i]["base_failed"] and rows[i]["kept"])


def test_trees_are_accurate_and_monotonic():
    rows = RNG.normal(size=(3000, 3))
    labels = (rows[:, 0] - rows[:, 1] + 0.3 * np.sin(5 * rows[:, 2]) > 0).astype(float)
    forest = boosting.fit(rows, labels, (1, -1, 0))
    assert np.mean((forest.score(rows) > 0.5) == labels) > 0.9
    for feature, direction in ((0, 1), (1, -1)):
        line = np.repeat(RNG.normal(size=(50, 1, 3)), 80, axis=1)
        line[:, :, feature] = np.linspace(-3, 3, 80)
        steps = np.diff(forest.score(line.reshape(-1, 3)).reshape(50, 80), axis=1)
        assert (direction * steps >= -1e-12).all()
    assert boosting.fit(rows[:0], labels[:0], (1, -1, 0)).score(rows[:2]).tolist() == [0.5, 0.5]
