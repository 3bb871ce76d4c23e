"""Find benchmark passages in training texts by a positional inverted index.

The index stores a posting (term, doc, pos) for every occurrence of a benchmark
term in the training texts, written once, part by part as the texts lie.  A
passage is searched from its rarest terms: their lists, each moved back by the
term's place in the passage, must name the same start.  Only where two lists
agree are the other terms' lists read, and only those of the documents concerned.
All of it is DataFrame expressions.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.session import checkpoint_root

WINDOW = 10
#: What lies between words: everything in ASCII but digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def terms(text: str = "text") -> Column:
    """A text's words with A-Z as a-z at places 1, 2 and so on, with an empty term before and behind them."""
    padded = F.concat(F.lit(" "), F.coalesce(F.col(text).cast("string"), F.lit("")), F.lit(" "))
    return F.split(F.translate(padded, string.ascii_uppercase, string.ascii_lowercase), BETWEEN)


def passages(items: DataFrame) -> DataFrame:
    """(passage, item, i, term) of each word of (item_id, text); an item without an id counts as one named ''."""
    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), terms().alias("terms"))
    return (named.distinct().select(F.xxhash64("item", "terms").alias("passage"), "item", F.posexplode("terms").alias("i", "term"))
            .where("term <> ''"))


def kept(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared folder and read again: joins with the index then know how few they are."""
    folder = f"{checkpoint_root(rows.sparkSession)}/phrase-search-{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def build_index(docs: DataFrame, wanted: DataFrame, folder: str) -> DataFrame:
    """Write the postings (doc_id, doc, pos, term) of ``docs`` (doc_id, text) for the terms of ``wanted`` to a new folder.

    ``doc`` tells apart texts under one doc_id.  Every row also has one posting
    of the empty term, right behind its last word: it gives the text's length.
    """
    vocabulary = kept(wanted.select("term").unionByName(docs.sparkSession.createDataFrame([("",)], "term string")).distinct())
    split = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), terms().alias("terms"))
    # no text lacks terms; asking for outer rows spares a first split of every text to find that out
    postings = split.select("doc_id", "doc", F.posexplode_outer("terms").alias("pos", "term")).where("pos > 0")
    postings.join(vocabulary, "term", "left_semi").select("doc_id", "doc", "pos", "term").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def rarest_pairs(words: DataFrame, index: DataFrame, size: int) -> DataFrame:
    """(passage, i, term, other_i, other): the two rarest terms of every window of ``size`` words, each pair once.

    A passage with fewer words is one window; one of a single word is paired
    with itself.  Windows with a term that no training text has are left out.
    """
    counted = words.join(index.groupBy("term").agg(F.count(F.lit(1)).alias("postings")), "term", "left")
    every = Window.partitionBy("passage")
    ahead = every.orderBy("i").rowsBetween(0, size - 1)
    ranked = F.array_sort(F.collect_list(F.struct(F.coalesce("postings", F.lit(0)).alias("postings"), "i", "term")).over(ahead))
    windows = (counted.select("passage", ranked.alias("ranked"), F.least(F.lit(size), F.count(F.lit(1)).over(every)).alias("words"))
               .where((F.size("ranked") == F.col("words")) & (F.col("ranked")[0]["postings"] > 0)))
    first, second = F.col("ranked")[0], F.col("ranked")[F.least(F.lit(2), F.col("words")).cast("int") - 1]
    return windows.select("passage", first["i"].alias("i"), first["term"].alias("term"),
                          second["i"].alias("other_i"), second["term"].alias("other")).distinct()


def find_passages(index: DataFrame, words: DataFrame, size: int = WINDOW, slack: int = 0) -> DataFrame:
    """(doc, passage, item, first, words, places) of every stretch of a passage that a document repeats.

    A stretch has at least ``size`` consecutive words of the passage, or all if
    it has fewer.  With ``slack`` 0 the document has them exactly in a row
    (phrase search).  Otherwise each word may lie up to ``slack`` places from where
    the phrase would have it (proximity search).  ``first`` is the stretch's first
    word in the passage, from 1, and ``places`` are the document's words in it.
    """
    near = F.sequence(F.lit(-slack), F.lit(slack))
    pairs = kept(rarest_pairs(words, index, size))
    starts = (index.join(pairs, "term").select("doc", "passage", "pos", "i", "other_i", "other", F.explode(near).alias("off"))
              .select("doc", "passage", (F.col("pos") - F.col("i") - F.col("off")).alias("start"), "other_i", "other")
              .select("*", F.explode(near).alias("off"))
              .select("doc", "passage", "start", F.col("other").alias("term"),
                      (F.col("start") + F.col("other_i") + F.col("off")).alias("pos")).distinct())
    others = index.select("doc", "pos", "term").join(pairs.select(F.col("other").alias("term")).distinct(), "term", "left_semi")
    agreed = kept(starts.join(others, ["doc", "pos", "term"], "left_semi").select("doc", "passage", "start").distinct())

    expected = (agreed.join(words, "passage").select("doc", "passage", "item", "start", "i", "term", F.explode(near).alias("off"))
                .withColumn("pos", F.col("start") + F.col("i") + F.col("off")))
    lists = index.select("doc", "pos", "term").join(agreed.select("doc").distinct(), "doc", "left_semi")
    place = Window.partitionBy("doc", "passage", "start").orderBy("i")
    lengths = words.groupBy("passage").agg(F.least(F.lit(size), F.count(F.lit(1))).alias("least"))
    return (expected.join(lists, ["doc", "pos", "term"])
            .withColumn("run", F.col("i") - F.dense_rank().over(place))
            .groupBy("doc", "passage", "item", "start", "run")
            .agg(F.min("i").alias("first"), (F.max("i") - F.min("i") + 1).alias("words"), F.collect_set("pos").alias("places"))
            .join(lengths, "passage").where("words >= least")
            .select("doc", "passage", "item", "first", "words", "places"))


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW, slack: int = 0) -> DataFrame:
    """(doc_id, n_words, n_hit, items) of each row of ``docs``: its words inside found passages, and whose they are.

    NULL and empty texts have no words and no hits.  Repeated rows give repeated
    results.  Items without words are found nowhere; further columns of both
    tables are not read.
    """
    words = passages(items)
    index = build_index(docs, words, f"{checkpoint_root(docs.sparkSession)}/phrase-index-{uuid.uuid4().hex}")
    found = find_passages(index, words, size, slack)
    hits = found.select("doc", "item", F.explode("places").alias("pos")).groupBy("doc").agg(
        F.count_distinct("pos").alias("n_hit"), F.sort_array(F.collect_set("item")).alias("items"))
    return index.where("term = ''").join(hits, "doc", "left").select(
        "doc_id", (F.col("pos") - 1).cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def check_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold ten words in a row of a benchmark item, and how many of their words do."""
    found = contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
