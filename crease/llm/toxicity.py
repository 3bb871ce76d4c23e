"""Toxic documents and the sentences that make them so, learned from document labels alone.

Labels say whether a document is toxic, not where.  Each sentence gets a
probability from its words, and a document is toxic if any of its sentences
is: ``1 - product(1 - p)`` (noisy-or).  Fitting that to the document labels
teaches the word weights, which then locate the offending sentences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import segments
from crease.llm.labelled import fold, training_texts
from crease.llm.quality_classifier import fit_in_task

BUCKETS = 1 << 18
EPOCHS = 8
PER_CLASS = 3000
MIN_DOCUMENTS = 3
MIN_SURPRISE = 10
STEMS = (4, 5, 6)
THRESHOLD = 0.5
_WORD = np.ones(256, dtype=bool)
_WORD[:128] = [chr(b).isalnum() for b in range(128)]
_STOP = np.zeros(256, dtype=bool)
_STOP[list(b".!?")] = True


def sentences(data: np.ndarray, offsets: np.ndarray, known: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """(bucket, sentence) of each different token and (row, start, end) of each sentence that has a word.

    A word gives several tokens: itself and its first bytes, which inflected
    forms share.  ``known`` marks the buckets to return, all if it is None.
    A sentence ends at a line break, or at ``.``, ``!`` or ``?`` before white
    space.  Sentences never reach from one text into the next.
    """
    lower = segments.LOWER[data]
    start, end = segments.runs(_WORD[lower], offsets)
    tokens = [(segments.hashes(lower, start, end), np.arange(len(start)))]
    for size in STEMS:
        long = np.flatnonzero(end - start > size)
        tokens.append((segments.hashes(lower, start[long], start[long] + size) ^ np.uint64(size), long))
    stop = _STOP[data]
    stop[:-1] &= segments.SPACE[data[1:]]
    stops = np.flatnonzero(stop | (data == 10))
    row, part = segments.rows_of(start, offsets), np.searchsorted(stops, start)
    first = np.ones(len(start), dtype=bool)
    first[1:] = (row[1:] != row[:-1]) | (part[1:] != part[:-1])
    last = np.roll(first, -1)
    sentence, found = np.cumsum(first) - 1, []
    for token, at in tokens:
        bucket = (token % np.uint64(BUCKETS)).astype(np.int64)
        keep = slice(None) if known is None else np.flatnonzero(known[bucket])
        found.append(sentence[at[keep]] * BUCKETS + bucket[keep])
    once = np.unique(np.concatenate(found))
    return once % BUCKETS, once // BUCKETS, row[first], start[first], end[last]


def train(texts: list[str], labels: list[int], epochs: int = EPOCHS, rate: float = 0.1, decay: float = 0.02,
          seed: int = 7) -> np.ndarray:
    """Fit on whole texts; returns the bias and then a weight for each bucket.

    Weights start from how much more often toxic documents have a word, and
    shrink by ``decay`` in each step that sees it.  Words in fewer than
    ``MIN_DOCUMENTS`` documents keep weight 0, so that a document's label
    cannot be explained by names that occur nowhere else.
    """
    random, bags = np.random.default_rng(seed), []
    seen = np.zeros((2, BUCKETS))
    for text, label in zip(texts, labels):
        data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
        bucket, sentence, row, _, _ = sentences(data, np.array([0, len(data)]))
        seen[label][np.unique(bucket)] += 1
        bags.append((bucket, sentence, len(row)))
    size = np.bincount(np.array(labels, dtype=int), minlength=2) + 1.0
    odds = np.log((seen[1] + 0.5) / size[1]) - np.log((seen[0] + 0.5) / size[0])
    sure = np.abs(odds) * np.sqrt(seen.sum(axis=0)) > MIN_SURPRISE
    weight = np.where(sure & (seen.sum(axis=0) >= MIN_DOCUMENTS), odds, 0)
    known, speed, bias = weight != 0, np.full(BUCKETS, 1.0), -7.0
    for i, (bucket, sentence, n) in enumerate(bags):
        words, own = np.unique(bucket[known[bucket]], return_inverse=True)
        bags[i] = words, own, sentence[known[bucket]], n
    for _ in range(epochs):
        for i in random.permutation(len(bags)):
            words, own, sentence, n = bags[i]
            if not n:
                continue
            logit = bias + np.bincount(sentence, weight[words][own], n)
            single = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
            clean = np.exp(-np.logaddexp(0, logit).sum())
            slope = single if not labels[i] else -single * clean / max(1 - clean, 1e-9)
            change = np.bincount(own, slope[sentence], len(words))
            speed[words] += change ** 2
            weight[words] -= rate * (change / np.sqrt(speed[words]) + decay * weight[words] * np.abs(change))
            bias = float(np.clip(bias - 0.01 * rate * np.clip(slope.sum(), -1, 1), -9, -6))
    return np.r_[bias, weight].astype(np.float32)


def score(model: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Toxicity of each text of a slice, and (row, start, end, probability) of its sentences in bytes."""
    bucket, sentence, row, start, end = sentences(data, offsets, model[1:] != 0)
    logit = model[0] + np.bincount(sentence, model[1:][bucket], len(row))
    doubt = np.bincount(row, np.logaddexp(0, logit), len(offsets) - 1)
    return -np.expm1(-doubt), row, start, end, 1 / (1 + np.exp(-logit))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> np.ndarray:
    """Train on at most ``per_class`` labelled documents of each class outside fold 0."""
    return np.frombuffer(fit_in_task(training_texts(docs, labels, "toxic", per_class), train), dtype=np.float32)


def score_toxicity(docs: DataFrame, model: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """One row per input row: doc_id, held_out, score, predicted (1: toxic) and its offending sentences.

    ``sentences`` lists (start, end, score) of those at or over the threshold,
    in code points with the end exclusive.  A text that is NULL or has no word
    scores 0.  Repeated rows are scored alike; further columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def scored(batches):
        for rows, data, offsets in segments.slices(batches):
            total, row, start, end, single = score(shared.value, data, offsets)
            bad = np.flatnonzero(single >= threshold)
            points, row = segments.code_points(data), row[bad]
            items = pa.StructArray.from_arrays(
                [pa.array(points[at[bad]] - points[offsets[row]]) for at in (start, end)] + [pa.array(single[bad])],
                fields=list(spans.value_type))
            cuts = np.searchsorted(row, np.arange(len(offsets))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(total), pa.ListArray.from_arrays(pa.array(cuts), items)],
                ["doc_id", "score", "sentences"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(scored, "doc_id long, score double, "
                                "sentences array<struct<start: long, end: long, score: double>>")
            .select("doc_id", (fold() == 0).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted"), "sentences"))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside fold 0."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return score_toxicity(docs, fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet")))
