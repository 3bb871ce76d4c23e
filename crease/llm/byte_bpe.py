"""Byte-level BPE encoding and decoding of whole texts.

A long text is cut into overlapping chunks that are split into pre-tokens in
parallel.  Where two neighbouring chunks both begin a pre-token at the same
place of their overlap, their splits agree from there on; the text is cut there
and its pieces are encoded in parallel.  Short texts are one piece.

Ids are packed as little-endian unsigned 32-bit integers, the form in which
token files are stored.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 16
OVERLAP = 1 << 10
ROWS = 200
#: The splitting expression may run out of stack on more white space than this in a row.
LONG_SPACE = 10_000
#: A boundary this close to a chunk's end may depend on characters beyond it.
_UNSURE = 4


@cache
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    lines = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in lines})


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``ROWS``, so that few texts and ids are in memory at once."""
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            yield batch.slice(first, ROWS)


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """A text's ids.  Very long runs of white space are split by hand, as the pattern would.

    Such a run is one pre-token, but for its last character if a word follows.
    """
    parts, at = [], 0
    for run in regex.finditer(rf"\p{{White_Space}}{{{LONG_SPACE},}}", text) if len(text) >= LONG_SPACE else ():
        end = run.end() - (run.end() < len(text))
        parts += [encoding.encode_to_numpy(text[at:run.start()], disallowed_special=()),
                  np.array(encoding._encode_single_piece(text[run.start():end]), dtype=np.uint32)]
        at = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[at:], disallowed_special=())]).astype("<u4")


def read_ranks(path: str) -> bytes:
    """A rank file as it is: base64 of a token, a blank and its id on each line."""
    with open(path, "rb") as file:
        return file.read()


def boundaries(text: str) -> list[int]:
    """Where pre-tokens begin that surely begin there in any longer text too, given that one begins at 0.

    Only those after a character that isn't white space count: how a run of
    white space is split depends on what follows it.
    """
    starts = [m.start() for m in regex.finditer(PATTERN, text)]
    return [s for s in starts[1:] if s <= len(text) - _UNSURE and not text[s - 1].isspace()]


def cut_points(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """(text_key, cuts): where each text, longer than a chunk, can be cut between two pre-tokens.

    If any pair of neighbours finds no common boundary (one pre-token fills
    the overlap), the text isn't cut and ``cuts`` is empty.
    """
    def found(batches):
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                starts = boundaries(r["part"])
                offset = r["chunk"] * chunk
                head = [offset + s for s in starts if s < overlap]
                tail = [offset + s for s in starts if s >= chunk]
                out += [(r["text_key"], r["chunk"], head, None), (r["text_key"], r["chunk"] + 1, None, tail)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in out], t) for i, t in enumerate(
                    (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())))],
                ["text_key", "seam", "head", "tail"])

    chunks = texts.select("text_key", "text", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.length("text") - 1) / chunk))).alias("chunk"))
    parts = chunks.select("text_key", "chunk", F.col("text").substr(
        (F.col("chunk") * chunk + 1).cast("int"), F.lit(chunk + overlap)).alias("part"))
    seams = (parts.mapInArrow(found, "text_key long, seam long, head array<long>, tail array<long>")
             .groupBy("text_key", "seam").agg(F.max("head").alias("head"), F.max("tail").alias("tail"))
             .where(F.col("head").isNotNull() & F.col("tail").isNotNull() & (F.col("seam") > 0))
             .withColumn("cut", F.array_min(F.array_intersect("head", "tail"))))
    return seams.groupBy("text_key").agg(
        F.when(F.count("cut") == F.count(F.lit(1)), F.sort_array(F.collect_list("cut")))
        .otherwise(F.array().cast("array<long>")).alias("cuts"))


def _joined(pieces: str, field: str) -> Column:
    return F.unhex(F.array_join(F.transform(pieces, lambda p: F.hex(p[field])), ""))


def encode(docs: DataFrame, ranks: bytes, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """(doc_id, ids) of each row: the packed ids of its whole text, without special tokens.

    NULL and empty texts give no ids.  Repeated rows give repeated results;
    further columns of ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encoded(batches):
        encoding = _encoding(shared.value)
        for batch in _small(batches):
            ids = [encode_text(encoding, t or "").tobytes() for t in batch.column("text").to_pylist()]
            keep = [i for i, name in enumerate(batch.schema.names) if name != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in keep), pa.array(ids, pa.binary())],
                                             [*(batch.schema.names[i] for i in keep), "ids"])

    own = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    short = own.where(F.length("text") <= chunk).mapInArrow(encoded, "doc_id long, ids binary")
    long = (own.where(F.length("text") > chunk).withColumn("text_key", F.xxhash64("text"))
            .groupBy("doc_id", "text_key").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies")))
    ends = F.concat(F.col("cuts"), F.array(F.length("text").cast("long")))
    starts = F.concat(F.array(F.lit(0).cast("long")), F.col("cuts"))
    pieces = (long.join(cut_points(long, chunk, overlap), "text_key")
              .select("doc_id", "text_key", "copies", "text", F.explode(F.arrays_zip(
                  starts.alias("start"), ends.alias("end"))).alias("piece"))
              .select("doc_id", "text_key", "copies", F.col("piece.start").alias("start"),
                      F.col("text").substr((F.col("piece.start") + 1).cast("int"),
                                           (F.col("piece.end") - F.col("piece.start")).cast("int")).alias("text")))
    whole = (pieces.mapInArrow(encoded, "doc_id long, text_key long, copies long, start long, ids binary")
             .groupBy("doc_id", "text_key", "copies")
             .agg(F.sort_array(F.collect_list(F.struct("start", "ids"))).alias("pieces"))
             .select("doc_id", _joined("pieces", "ids").alias("ids"),
                     F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")))
    return short.unionByName(whole.drop("copy"))


def decode(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the concatenated raw bytes of the packed ``ids``, to (doc_id, ids)."""
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    def decoded(batches):
        encoding = _encoding(shared.value)
        for batch in _small(batches):
            texts = [encoding.decode_bytes(np.frombuffer(ids, dtype="<u4").tolist())
                     for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    return tokens.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids binary, decoded binary")


def digest_tokens(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of each row's encoded and decoded text."""
    return decode(encode(docs, ranks), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenize_documents(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Digests of every document's tokens; ``rank_file`` defaults to the one in the folder TOKENIZER_DIR."""
    import os

    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return digest_tokens(spark.read.parquet(f"{root}/documents.parquet"), read_ranks(path))
