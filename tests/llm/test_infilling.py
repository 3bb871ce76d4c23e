from __future__ import annotations

import hashlib
import random

from crease.llm import infilling

TEXTS = [None, "", "a", "été 漢字 🙂🙂 end", "🙂", "has <P> a mark", "almost <P and S>", "x" * 5000, "漢" * 3000 + "abc" * 9, "<", "<<S", "<M"]


def rearranged(doc_id, text, seed=1):
    """(n, form, prefix_chars, middle_chars, output) by slicing Python strings."""
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_slicing_strings_and_restores(make_docs):
    rng = random.Random(3)
    texts = TEXTS * 12 + ["".join(rng.choices("ab é漢🙂<PSM>\n", k=rng.randint(0, 80))) for _ in range(300)]
    docs = make_docs(texts)
    docs = docs.withColumn("h1", docs.lang).unionByName(docs.where("doc_id = 3").withColumn("h1", docs.lang))
    rows = infilling.rearrange(docs).withColumn("restored", infilling.restore()).collect()
    assert len(rows) == len(texts) + 1 and {r["form"] for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert tuple(r[1:6]) == rearranged(r["doc_id"], texts[r["doc_id"]])
        assert r["restored"] == (texts[r["doc_id"]] or "")


def test_missing_id_and_empty_table(spark, make_docs):
    one = spark.createDataFrame([(None, "some text")], "doc_id long, text string")
    assert tuple(infilling.rearrange(one).first()[1:]) == rearranged(None, "some text")
    assert infilling.rearrange(make_docs(["a"]).limit(0)).count() == 0
