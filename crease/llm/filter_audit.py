"""How filters overlap: what each removes, alone and in every order in which they can be applied.

Documents are first counted by part and by which filters they fail.  Each such
cell then walks through all orders of the filters by ``transform`` and
``aggregate``, giving one weighted struct for each order and step, and the structs
are added up by place.  The orders cost nothing for each document.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from crease.session import checkpoint_root

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_filters(text: str = "text") -> dict[str, Column]:
    """Whether a text fails: A few words, B repeated words, C capitals, D symbols; NULL counts as empty."""
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    words = F.array_remove(F.split(whole, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(whole, "[^A-Z]+", ""))
    return {"A": F.size(words) < 50, "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            "C": 100 * capitals.cast("long") > 5 * F.length(whole), "D": whole.rlike(r"[#$%&*|]")}


def failed(docs: DataFrame, filters: dict[str, Column], repeats: str) -> DataFrame:
    """(doc_id, part, fails): the letters of the filters that each document fails, in alphabetic order.

    ``repeats`` is the letter of one filter more: a document fails it if some
    smaller doc_id has the same text.  Rows that share their text's smallest
    doc_id, and rows without a doc_id, don't fail it.
    """
    checkpoint_root(docs.sparkSession)
    letters = F.concat(*[F.when(fails, letter).otherwise("") for letter, fails in sorted(filters.items())])
    seen = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), letters.alias("fails"),
                       F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256).alias("content")).checkpoint()
    first = (seen.where("doc_id is not null").groupBy("content").agg(F.min("doc_id").alias("doc_id"))
             .withColumn("first", F.lit(True)))
    again = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), repeats).otherwise("")
    return seen.join(first, ["content", "doc_id"], "left").select(
        "doc_id", "part", F.array_join(F.array_sort(F.split(F.concat("fails", again), "")), "").alias("fails"))


def effects(fails: Column, letters: str) -> Column:
    """One struct for each order of the filters and step: what the step does to the documents of a cell.

    The cell has ``fails``, the letters that its documents fail, and the counts
    documents, good and toxic.
    """
    orders = F.array(*[F.lit("".join(order)) for order in permutations(letters)])
    none, n = F.lit(0).cast("long"), F.col("documents")

    def walk(order: Column) -> Column:
        def step(done: Column, place: Column) -> Column:
            letter = F.substr(order, place, F.lit(1))
            fail = F.contains(fails, letter)
            here = fail & ~done["gone"]
            effect = F.struct(
                order.alias("filter_order"), place.alias("step"), F.when(done["gone"] | fail, none).otherwise(n).alias("kept"),
                F.when(here, n).otherwise(none).alias("removed"), F.when(fail & done["gone"], n).otherwise(none).alias("redundant"),
                F.when(fails == letter, n).otherwise(none).alias("unique_fails"),
                F.when(here, F.col("good")).otherwise(none).alias("good_lost"),
                F.when(here, F.col("toxic")).otherwise(none).alias("toxic_lost"))
            return F.struct((done["gone"] | fail).alias("gone"), F.concat(done["effects"], F.array(effect)).alias("effects"))

        kind = "array<struct<filter_order: string, step: int, " + ", ".join(f"{c}: bigint" for c in COUNTS) + ">>"
        start = F.struct(F.lit(False).alias("gone"), F.array().cast(kind).alias("effects"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(len(letters))), start, step, lambda done: done["effects"])

    return F.flatten(F.transform(orders, walk))


def audit(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], repeats: str) -> DataFrame:
    """(part, filter_order, step, counts of ``COUNTS``, shapley) for each part, order of the filters and step.

    Parts are the sources, NULL being the empty string.  Labels that repeat a
    doc_id count once: as 1 if any of them is.  Repeated documents count each.
    An empty table has no parts.
    """
    letters = "".join(sorted([*filters, repeats]))
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("long").alias(column)
    cells = failed(docs, filters, repeats).join(marks, "doc_id", "left").groupBy("part", "fails").agg(
        F.count(F.lit(1)).alias("documents"), total("good"), total("toxic"))
    every = cells.select("part", F.inline(effects(F.col("fails"), letters))).groupBy("part", "filter_order", "step").agg(
        *[F.sum(c).alias(c) for c in COUNTS])
    same_filter = Window.partitionBy("part", F.substr("filter_order", F.col("step"), F.lit(1)))
    return every.withColumn("shapley", F.sum("removed").over(same_filter))


def audit_documents(spark: SparkSession, root: str) -> DataFrame:
    """How five text filters interact over all documents; E fails repeated texts."""
    return audit(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"),
                 text_filters(), "E")
