from __future__ import annotations

import hashlib
import random
import re

from crease.llm import phrase_index

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_comparing_all(texts, items, size):
    """(n_words, n_hit, items) of each text from every window of every item at every place."""
    out = []
    for text in texts:
        own, hit, found = words(text), set(), set()
        for name, item in items:
            item = words(item)
            n = min(size, len(item))
            for i in range(len(item) - n + 1 if n else 0):
                for p in range(len(own) - n + 1):
                    if own[p:p + n] == item[i:i + n]:
                        hit |= set(range(p, p + n))
                        found.add("" if name is None else str(name))
        out.append((len(own), len(hit), sorted(found)))
    return out


def test_equals_comparing_every_window(spark, make_docs):
    rng = random.Random(4)
    draw = lambda n, k: " ".join(rng.choices(["a", "B", "c", "Été", "é", "漢", "x1"][:k], k=n))
    items = [(i, draw(rng.randint(1, 14), 7)) for i in range(30)] + [(30, None), (30, "!"), (None, "a b c d e"), (3, "zz top zz top zz")]
    items += items[:2] + [(99, items[5][1]), (7, "never seen anywhere at all")]
    texts = [draw(rng.randint(0, 60), rng.choice([2, 7])) for _ in range(60)] + [None, "", "...", "zz top, zz top. ZZ top", "zz top zz top"]
    texts += ["-".join([texts[3], t or "", texts[4]]) for _, t in items]
    docs = make_docs(texts)
    docs = docs.withColumn("pos", docs.lang).unionByName(docs.where("doc_id = 3").withColumn("pos", docs.lang))
    tables = spark.createDataFrame(items, "item_id long, text string")
    want = by_comparing_all(texts, items, 5)
    rows = phrase_index.contamination(docs, tables, size=5).collect()
    assert len(rows) == len(texts) + 1
    assert sum(len(w[2]) > 0 for w in want) > 40
    for r in rows:
        assert (r["n_words"], r["n_hit"], r["items"]) == want[r["doc_id"]], texts[r["doc_id"]]


def test_proximity_search_allows_words_to_shift(spark, make_docs):
    items = spark.createDataFrame([("q", "one two three four five six")], "item_id string, text string")
    docs = make_docs(["one two three four five six", "one two so three four five six", "two one three four six five",
                      "one a b c two d e f three four five six", "six five four three two one"])
    hits = lambda slack: {r["doc_id"]: r["n_hit"] for r in phrase_index.contamination(docs, items, slack=slack).collect()}
    assert hits(0) == {0: 6, 1: 0, 2: 0, 3: 0, 4: 0}
    assert hits(1) == {0: 6, 1: 6, 2: 6, 3: 0, 4: 0}


def test_documents_of_one_id_are_searched_apart(spark):
    docs = spark.createDataFrame([(1, "p q r"), (1, "s t u"), (None, "q r s")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "p q r s"), (2, "q r s")], "item_id long, text string")
    got = phrase_index.contamination(docs, items).collect()
    assert sorted((str(r["doc_id"]), r["n_hit"], tuple(r["items"])) for r in got) == [("1", 0, ()), ("1", 0, ()), ("None", 3, ("2",))]


def test_empty_tables(spark, make_docs):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert phrase_index.contamination(make_docs(["a b"]).limit(0), items).count() == 0
    assert phrase_index.contamination(make_docs(["a b"]), items.limit(0)).collect()[0]["n_hit"] == 0


def test_digest_of_all_documents(spark, sf0001):
    rows = phrase_index.check_documents(spark, sf0001)
    assert rows.count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()
    clean = rows.where("not contaminated").first()
    assert clean["items_sha256"] == hashlib.sha256(b"").hexdigest() and clean["n_items"] == 0
