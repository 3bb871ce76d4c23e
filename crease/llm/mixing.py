"""Mix sources to target weights by fitting each source's budget of words exactly, where its documents allow.

Documents of a source are counted by exact length.  Every length first gives
its proportional share of documents, rounded so that errors don't add up, but for
a margin; a bounded knapsack over the lengths' remaining documents then fills the
rest of the budget.  The margin is widened until the budget is met.  Which documents of a length are taken follows a seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.identity import document_key
from crease.session import checkpoint_root
from crease.sources.sinks import assign_keys

WEIGHTS = (3, 1, 2)
PERCENT = 150
MOST_COPIES = 2
SEED = 17
#: The margin left to the knapsack at first, and at most, in words.
MARGIN, WIDEST = 256, 1 << 17


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, percent: int = PERCENT,
            most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target) from (source, size), one row for each source, NULL among them.

    Sources in code point order, NULL last, take ``weights`` in turn and share
    ``percent`` of all words.  A target stops at ``most`` times its source; the
    excess goes to the others by weight until none is above.  That is one
    common level: target = min(most * size, level * weight), found by filling
    sources in the order in which they fill up.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    full = F.col("limit") / F.col("weight")
    before = Window.orderBy(full, F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.col("weights") - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (by_source.withColumn("weight", weight).withColumn("limit", most * F.col("source_size").cast("double"))
            .withColumn("budget", percent / 100 * F.sum("source_size").over(every))
            .withColumn("weights", F.sum("weight").over(every))
            .withColumn("level", level).withColumn("open", F.when(full > F.col("level"), F.col("level")))
            .withColumn("final", F.max("open").over(every))
            .select("source", "source_size", F.when(F.col("open").isNull(), F.col("limit"))
                    .otherwise(F.col("final") * F.col("weight")).alias("target")))


def proportional(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Documents of each length in proportion to its words, the longest first, ``budget`` words at most."""
    total = int(lengths @ counts)
    taken, want, have = np.zeros(len(lengths), dtype=np.int64), 0, 0
    for i in np.argsort(-lengths):
        want += int(lengths[i]) * int(counts[i]) * budget
        taken[i] = min(int(counts[i]), max(0, (want // total - have) // int(lengths[i])))
        have += int(taken[i]) * int(lengths[i])
    return taken


def fill(lengths: np.ndarray, counts: np.ndarray, rest: int) -> np.ndarray:
    """Documents of each length whose words come as near to ``rest`` as any choice does, but not above it."""
    taken = np.zeros(len(lengths), dtype=np.int64)
    via = np.full(rest + 1, -1, dtype=np.int64)
    reached = np.zeros(rest + 1, dtype=bool)
    reached[0], bundles = True, []
    for i in np.argsort(lengths):
        left, size = min(int(counts[i]), rest // int(lengths[i])), 1
        while left > 0 and not reached[rest]:
            size = min(size, left)
            step = size * int(lengths[i])
            new = np.flatnonzero(reached[:-step] & ~reached[step:]) + step
            via[new] = len(bundles)
            reached[new] = True
            bundles.append((i, size, step))
            left, size = left - size, size * 2
        if reached[rest]:
            break
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, size, step = bundles[via[at]]
        taken[i] += size
        at -= step
    return taken


def widen(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """The proportional choice but for a margin, which is filled and widened until the budget is met."""
    best, margin = None, 0
    while True:
        taken = proportional(lengths, counts, max(0, budget - margin))
        taken += fill(lengths, counts - taken, budget - int(lengths @ taken))
        if best is None or lengths @ taken > lengths @ best:
            best = taken
        if lengths @ best == budget or margin >= min(budget, WIDEST):
            return best
        margin = max(MARGIN, margin * 8)


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come as near to ``budget`` as possible.

    ``lengths`` are different and positive, ``counts`` how many documents have
    each.  Never takes more than there are, nor more words than the budget.  Up to
    a budget of ``WIDEST`` words no choice comes nearer; beyond it, none that
    differs from the proportional one by that much only.
    """
    total = int(lengths @ counts)
    if budget >= total:
        return counts.copy()
    taken = widen(lengths, counts, budget)
    if lengths @ taken < budget:  # where most is taken, it is easier to find what to leave out
        rest = counts - widen(lengths, counts, total - budget)
        if lengths @ rest == budget:
            return rest
    return taken


def _fit_source(lengths: pd.DataFrame) -> pd.DataFrame:
    """Whole copies and further documents for each length of one source."""
    lengths = lengths.sort_values("size")
    total, target = int(lengths["source_size"].iloc[0]), round(float(lengths["target"].iloc[0]))
    copies = min(target // total, MOST_COPIES) if total else 0
    some = lengths["size"].to_numpy() > 0
    extra = np.zeros(len(lengths), dtype=np.int64)
    if total and copies < MOST_COPIES:
        extra[some] = fit_budget(lengths["size"].to_numpy()[some], lengths["documents"].to_numpy()[some],
                                 target - copies * total)
    return lengths.assign(copies=copies, extra=extra)[
        ["source", "size", "source_size", "target", "first", "copies", "extra"]]


def mix(sized: DataFrame, seed: int = SEED) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) of each row of (doc_id, source, size).

    ``copies`` (0 to ``MOST_COPIES``) says how often the mix takes the row.
    Rows are ranked by source, size and seeded hash in range partitions, so
    that no source or length, however frequent, meets in one task.
    """
    checkpoint_root(sized.sparkSession)
    ranked = assign_keys(sized.withColumn("lot", F.xxhash64(F.lit(seed), "doc_id")),
                         ["source", "size", "lot", "doc_id"], F.lit(-1), "rank")
    lengths = ranked.groupBy("source", "size").agg(F.count(F.lit(1)).alias("documents"), F.min("rank").alias("first"))
    goals = targets(ranked.select("source", "size")).withColumnRenamed("source", "goal_source")
    fitted = (lengths.join(goals, F.col("source").eqNullSafe(F.col("goal_source"))).drop("goal_source")
              .groupBy("source").applyInPandas(_fit_source, "source string, size long, source_size long, target double, "
                                                            "first long, copies long, extra long"))
    fitted = fitted.select(F.col("source").alias("of_source"), F.col("size").alias("of_size"), "source_size", "target",
                           "first", "copies", "extra")
    return (ranked.join(fitted, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("size") == F.col("of_size")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("copies") + (F.col("rank") - F.col("first") < F.col("extra")).cast("int")).alias("copies")))


def word_count(text: str = "text"):
    """Number of runs without ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_rows(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``docs`` as the mix takes them: some rows not at all, some once, some twice, with all their columns.

    Rows that repeat a doc_id are one document, taken from one of them; so are
    rows without a doc_id that repeat a text.
    """
    keyed = docs.withColumn("_key", document_key())
    sized = keyed.select(F.col("_key").alias("doc_id"), "source", word_count().alias("size")).dropDuplicates(["doc_id"])
    taken = (mix(sized, seed).where("copies > 0")
             .select(F.col("doc_id").alias("_key"), F.sequence(F.lit(1).cast("long"), F.col("copies")).alias("_copies")))
    return (keyed.join(taken, "_key").dropDuplicates(["_key"])
            .select(*[F.col(c) for c in docs.columns], F.explode("_copies").alias("_copy")).drop("_copy"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of every document; ``taken`` counts repeats."""
    sized = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", word_count().alias("size"))
    return mix(sized).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
