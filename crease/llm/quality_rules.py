"""Quality rules: plain limits on text statistics, then boosted trees over the same statistics.

The statistics are counted over whole texts.  Two limits reject a document
outright; the trees judge the others.  The trees are trained from quality labels
and may only lower a document's score as it gets more symbols, repeated lines or
repeated passages.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import boosting, segments
from crease.llm.labelled import training_texts

PER_CLASS = 3000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
THRESHOLD = 0.3
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_repeated_next", "n_capitals")
#: Of the features below: how the quality score may change as each grows.
DIRECTIONS = (0, 0, -1, -1, -1, -1, 0)
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _per_row(rows: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(rows, minlength=n)


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``COUNTS`` of each text of a slice.

    Words are runs without ASCII white space.  ``n_dup_lines`` counts lines
    with a word that equal an earlier line, ``n_repeat_words`` the words in
    three-word windows that the text has more than once, ``n_repeated_next``
    the words equal to the one before.
    """
    n, visible = len(offsets) - 1, ~segments.SPACE[data]
    start, end = segments.runs(visible, offsets)
    row = segments.rows_of(start, offsets)
    word = segments.hashes(data, start, end)
    at = np.flatnonzero(visible & ((data & 0xC0) != 0x80))
    chars = np.diff(np.searchsorted(at, offsets))
    symbols = np.diff(np.searchsorted(np.flatnonzero(_SYMBOL[data]), offsets))
    capitals = np.diff(np.searchsorted(np.flatnonzero((data >= 65) & (data <= 90)), offsets))

    line, line_end = segments.runs(data != 10, offsets)
    filled = np.searchsorted(start, line_end) > np.searchsorted(start, line)
    line, line_end = line[filled], line_end[filled]
    line_row = segments.rows_of(line, offsets)
    own = np.unique(np.stack([line_row.astype(np.uint64), segments.hashes(data, line, line_end)], axis=1), axis=0)
    duplicates = _per_row(line_row, n) - _per_row(own[:, 0].astype(np.int64), n)

    window, first = segments.windows(word, row, 3)
    window = segments.mix(window + row[first].astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    order = np.argsort(window)
    same = window[order][1:] == window[order][:-1]
    many = first[order[np.r_[same, False] | np.r_[False, same]]] if len(order) else first
    covered = np.zeros(len(word), dtype=bool)
    for k in range(3):
        covered[many + k] = True
    again = np.flatnonzero((word[1:] == word[:-1]) & (row[1:] == row[:-1])) + 1
    return np.stack([_per_row(row, n), chars, symbols, duplicates, _per_row(row[covered], n),
                     _per_row(row[again], n), capitals], axis=1).astype(np.int64)


def features(counts: np.ndarray) -> np.ndarray:
    """Log of the words, and the other counts as shares of words or characters."""
    words, chars, symbols, lines, repeats, following, capitals = counts.T.astype(float)
    some, letters = np.maximum(words, 1), np.maximum(chars, 1)
    return np.stack([np.log1p(words), chars / some, symbols / letters, lines / some, repeats / some,
                     following / some, capitals / letters], axis=1)


def fit_rules(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> boosting.Forest:
    """Train on at most ``per_class`` labelled documents of each quality class outside fold 0.

    The statistics are counted where the texts lie; only their few numbers
    for each document of the bounded sample meet in the task that fits the trees.
    """
    def counted(batches):
        for rows, data, offsets in segments.slices(batches):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("label"),
                                              pa.array(list(statistics(data, offsets)))], ["doc_id", "label", "counts"])

    def fit(batches):
        rows = sorted((r["doc_id"], r["label"], r["counts"]) for b in batches for r in b.to_pylist())
        counts = np.array([r[2] for r in rows], dtype=np.int64).reshape(-1, len(COUNTS))
        forest = boosting.fit(features(counts), np.array([r[1] for r in rows], dtype=float), DIRECTIONS)
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(forest)], pa.binary())})

    sample = training_texts(docs, labels, "quality", per_class)
    model = (sample.mapInArrow(counted, "doc_id long, label int, counts array<long>").repartition(1)
             .mapInArrow(fit, "model binary").first())
    return pickle.loads(model["model"]) if model else boosting.fit(np.zeros((0, len(DIRECTIONS))), np.zeros(0), DIRECTIONS)


def judge_documents(docs: DataFrame, forest: boosting.Forest, threshold: float = THRESHOLD) -> DataFrame:
    """One row per input row: doc_id, ``COUNTS``, base_failed, score of the trees and kept.

    A NULL text counts as an empty one: all counts are 0 and it fails the limit
    on words.  Repeated rows are judged alike; further columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(forest)

    def judged(batches):
        for rows, data, offsets in segments.slices(batches):
            counts = statistics(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *map(pa.array, counts.T.copy()), pa.array(shared.value.score(features(counts)))],
                ["doc_id", *COUNTS, "score"])

    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(judged, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", score double")
            .select("doc_id", *COUNTS[:5], failed.alias("base_failed"),
                    (~failed & (F.col("score") >= threshold)).alias("kept"), *COUNTS[5:], "score"))


def filter_documents(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return judge_documents(docs, fit_rules(docs, spark.read.parquet(f"{root}/labels.parquet")))
