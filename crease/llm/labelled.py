"""Labelled training rows for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def fold(key: str = "doc_id") -> Column:
    """crc32 of the key as text, modulo ``FOLDS``; fold 0 is held out from training."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % FOLDS


def training_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """(text, label) of at most ``per_class`` labelled documents of each class outside fold 0.

    The sample holds the documents whose hashed ids are smallest, so reruns
    agree.  Being bounded by ``per_class``, it may be broadcast: the documents
    themselves are not shuffled.
    """
    known = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
             .where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & (fold() != 0)))
    order = F.xxhash64("doc_id", F.lit(label))
    chosen = [known.where(F.col("label") == y).orderBy(order, "doc_id").limit(per_class) for y in (0, 1)]
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
            .select("doc_id", "text", "label"))
