from __future__ import annotations

import os

import numpy as np
import pytest

from crease.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


TEXTS = ["", None, "a", "It's we'll  \n\n  x\t\tDON'T", "été 12345 – 漢字漢字 🙂🙂 <|endoftext|>", " " * 40, "\n" * 7 + "x",
         "word " * 300, "naïve  spaces   everywhere \n " * 60, "漢字" * 200, "x" * 900, "a1!" * 400 + " end",
         ("they're " * 9 + "\n\n" + "12 34  ") * 30]


@pytest.mark.parametrize("chunk,overlap", [(64, 16), (100, 40), (1 << 16, 1 << 10)])
def test_pieces_encode_like_the_whole_text(make_docs, ranks, chunk, overlap):
    encoding = byte_bpe._encoding(ranks)
    docs = make_docs(TEXTS + ["word " * 300])
    docs = docs.unionByName(docs.where("doc_id in (3, 7)"))
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks, chunk, overlap), ranks).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted([*range(len(TEXTS) + 1), 3, 7])
    texts = dict(enumerate(TEXTS + ["word " * 300]))
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == encoding.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()


def test_endless_white_space_is_encoded_beside_other_texts(make_docs, ranks):
    texts = [" " * 5_000_000, "\n" * 5_000_000, "one " + " \n" * 1_000_000 + "word", "\t" * 1_000_000 + "2 two", "plain  text"]
    for r in byte_bpe.decode(byte_bpe.encode(make_docs(texts), ranks), ranks).collect():
        assert bytes(r["decoded"]) == texts[r["doc_id"]].encode()


@pytest.mark.parametrize("space", [" ", "\n", "\u2003", " \t\r\n"])
@pytest.mark.parametrize("end", ["", "word", "12", "!?", "'s", "\x1c"])
def test_white_space_split_by_hand_gives_the_same_ids(ranks, monkeypatch, space, end):
    encoding = byte_bpe._encoding(ranks)
    text = "It's " + space * 40 + end + space * 23 + "x" + space * 30
    monkeypatch.setattr(byte_bpe, "LONG_SPACE", 20)
    assert byte_bpe.encode_text(encoding, text).tolist() == encoding.encode_ordinary(text)


def test_long_texts_are_cut_where_neighbours_agree(make_docs, spark):
    texts = make_docs(["word " * 300, "x" * 900]).selectExpr("doc_id text_key", "text")
    cuts = {r["text_key"]: r["cuts"] for r in byte_bpe.cut_points(texts, 100, 40).collect()}
    assert len(cuts[0]) == 14 and all(c % 5 == 4 for c in cuts[0])
    assert cuts[1] == []


def test_empty_table(make_docs, ranks):
    assert byte_bpe.digest_tokens(make_docs(["a"]).limit(0), ranks).count() == 0
