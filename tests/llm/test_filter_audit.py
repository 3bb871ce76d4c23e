from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from crease.llm import filter_audit

PROSE = " ".join(f"word{i}" for i in range(60))
TEXTS = [None, "", PROSE, PROSE, PROSE + " $", "Of the of the " * 20, "LOUD " * 60 + "#", "É" * 99, PROSE.upper(), PROSE, " a\tb\x0bc ",
         "short & sweet", PROSE + " $", PROSE + "\n", "of the of the " * 20]


def failing(texts):
    """The letters that each (doc_id, text) fails, by plain Python."""
    out = []
    for doc_id, text in texts:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                  "E": any(doc_id is not None and d is not None and d < doc_id and (t or "") == text for d, t in texts)}
        out.append({k for k, v in checks.items() if v})
    return out


def by_simulation(rows, labels):
    """Apply the filters in every order to every document."""
    fails, out = failing([(d, t) for d, t, _ in rows]), {}
    for part in {s or "" for _, _, s in rows}:
        here = [(d, f) for (d, _, s), f in zip(rows, fails) if (s or "") == part]
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = here
            for step, letter in enumerate(order, 1):
                gone = [(d, f) for d, f in left if letter in f]
                left = [(d, f) for d, f in left if letter not in f]
                lost = [sum(labels.get(d, (0, 0))[k] for d, _ in gone) for k in (0, 1)]
                failed = sum(letter in f for _, f in here)
                out[part, order, step] = [len(left), len(gone), failed - len(gone), sum(f == {letter} for _, f in here), *lost]
                shapley[letter] += len(gone)
        for order in map("".join, permutations("ABCDE")):
            for step, letter in enumerate(order, 1):
                out[part, order, step].append(shapley[letter])
    return out


def test_equals_applying_the_filters_in_every_order(spark):
    rows = [(i, t, [None, "", "web", "books"][i % 4]) for i, t in enumerate(TEXTS)] + [(None, PROSE, "web"), (2, PROSE, "web")]
    labels = {2: (1, 0), 3: (1, 1), 6: (0, 1), 9: (1, 0), 12: (1, 1)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as first", "'x' as part")
    marks = spark.createDataFrame([(d, *v) for d, v in labels.items()] + [(6, 0, 0), (None, 1, 1)],
                                  "doc_id long, quality int, toxic int")
    got = filter_audit.audit(docs, marks, filter_audit.text_filters(), "E").collect()
    want = by_simulation(rows, labels)
    assert len(got) == len(want) == 3 * 600
    for r in got:
        assert [*r[3:]] == want[tuple(r[:3])], r


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(docs, labels, filter_audit.text_filters(), "E").count() == 0
