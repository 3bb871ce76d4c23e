"""Document quality from learned subword embeddings.

Every word and every character n-gram of a text is hashed to a learned vector;
their average goes through a softmax layer.  Vectors and layer are trained
together by stochastic gradient descent.  Since the layer is linear, scoring
needs only one number for each hash bucket (the vector's difference between the two
classes' logits): the model that Spark sends to its tasks has a fixed size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import segments
from crease.llm.labelled import fold, training_texts

BUCKETS = 1 << 17
DIMENSIONS = 16
GRAMS = (3, 4)
EPOCHS = 5
PER_CLASS = 3000
THRESHOLD = 0.3
_WORD = np.ones(256, dtype=bool)
_WORD[:128] = [chr(b).isalnum() for b in range(128)]


def features(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(hash bucket, start) of each feature in a slice of texts.

    Features are words, runs of punctuation, a mark for each of these that
    equals the one before it, and n-grams of bytes without white space inside.
    """
    lower = segments.LOWER[data]
    word, visible, found = _WORD[lower], ~segments.SPACE[lower], []
    for inside in (word, visible & ~word):
        start, end = segments.runs(inside, offsets)
        token = segments.hashes(lower, start, end)
        row = segments.rows_of(start, offsets)
        again = np.flatnonzero((token[1:] == token[:-1]) & (row[1:] == row[:-1])) + 1
        found += [(token % np.uint64(BUCKETS), start), (np.full(len(again), len(found), dtype=np.uint64), start[again])]
    for n in GRAMS:
        count = len(lower) - n + 1
        if count <= 0:
            continue
        whole, key = visible[:count].copy(), lower[:count].astype(np.uint32)
        for k in range(1, n):
            whole &= visible[k:count + k]
            key = key << np.uint32(8) | lower[k:count + k]
        for cut in offsets[1:-1]:
            whole[max(0, cut - n + 1):cut] = False
        at = np.flatnonzero(whole)
        key = (key[at] + np.uint32(n)) * np.uint32(0x9E3779B1)
        found.append((key >> np.uint32(15), at))
    return [(bucket.astype(np.int64), at) for bucket, at in found]


def train(texts: list[str], labels: list[int], epochs: int = EPOCHS, rate: float = 0.5, seed: int = 7) -> np.ndarray:
    """Fit on whole texts; returns the bias and then the logit of class 1 for each bucket."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, 2), dtype=np.float32), np.zeros(2, dtype=np.float32)
    bags = []
    for text in texts:
        data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
        buckets = np.concatenate([b for b, _ in features(data, np.array([0, len(data)]))])
        bucket, count = np.unique(buckets, return_counts=True)
        bags.append((bucket.astype(np.int32), (count / max(1, len(buckets))).astype(np.float32)))
    steps, done = epochs * len(bags), 0
    for _ in range(epochs):
        for i in random.permutation(len(bags)):
            bucket, weight = bags[i]
            step = np.float32(rate * (1 - done / steps))
            done += 1
            mean = weight @ vectors[bucket]
            logits = mean @ layer + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = layer @ error
            layer -= step * np.outer(mean, error)
            bias -= step * error * np.float32(0.1)
            vectors[bucket] -= step * len(bucket) ** 0.5 * weight[:, None] * back
    return np.r_[bias[1] - bias[0], vectors @ (layer[:, 1] - layer[:, 0])].astype(np.float32)


def score(model: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability of class 1 for each text of a slice; a text without features gets the bias alone."""
    total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
    for bucket, at in features(data, offsets):
        row = segments.rows_of(at, offsets)
        total += np.bincount(row, model[1:][bucket], len(total))
        count += np.bincount(row, minlength=len(total))
    return 1 / (1 + np.exp(-(model[0] + total / np.maximum(count, 1))))


def fit_in_task(texts: DataFrame, trainer) -> bytes:
    """Run ``trainer(texts, labels)`` in one task over a bounded sample; returns its model as bytes; without rows, an untrained one."""
    def fit(batches):
        rows = [(r["doc_id"], r["text"], r["label"]) for b in batches for r in b.to_pylist()]
        rows.sort()
        model = trainer([r[1] for r in rows], [r[2] for r in rows])
        yield pa.RecordBatch.from_pydict({"model": pa.array([model.tobytes()], pa.binary())})

    model = texts.repartition(1).mapInArrow(fit, "model binary").first()
    return bytes(model["model"]) if model else trainer([], []).tobytes()


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> np.ndarray:
    """Train on at most ``per_class`` labelled documents of each class outside fold 0."""
    return np.frombuffer(fit_in_task(training_texts(docs, labels, "quality", per_class), train), dtype=np.float32)


def quality_score(spark: SparkSession, model: np.ndarray) -> Callable[[Column], Column]:
    """A function that turns a text column into its quality score."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [score(shared.value, data, offsets) for _, data, offsets in segments.slices([batch])]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return lambda text: scored(text.cast("string"))


def score_quality(docs: DataFrame, model: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """One row per input row: doc_id, held_out, score and predicted (1: good).

    NULL and empty texts have no features and get the model's bias as score.
    Repeated rows are scored alike; further columns of ``docs`` are not read.
    """
    scored = docs.select("doc_id", quality_score(docs.sparkSession, model)(F.col("text")).alias("score"))
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, model: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns."""
    return docs.where(quality_score(docs.sparkSession, model)(F.col("text")) >= threshold)


def classify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents outside fold 0."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return score_quality(docs, fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet")))
