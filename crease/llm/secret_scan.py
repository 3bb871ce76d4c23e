"""Secrets in every version of every text, scanning each content once for each rule version.

A text is known by the SHA-256 of its bytes (its blob).  The ledger remembers
which rule versions have scanned which blob and what they found.  A scan reads
only the blobs that the ledger lacks for some rule, and findings are joined back
to every row that holds the blob.  All of it is DataFrame expressions.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.session import checkpoint_root


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters are findings of ``kind``.

    Change ``version`` with the pattern: the ledger then scans all blobs for it again.
    """

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
_SPAN = "struct<start: int, rule: int, end: int, key: string>"


def spans(text: Column, rule: Rule, order: int) -> Column:
    """Array of (start, rule, end, key) of a rule's findings, in code points with the end exclusive.

    The text between the matches gives their places: a match starts where all
    earlier matches and gaps end.
    """
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), matches.alias("match"),
                         F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("value"))
    none = F.array().cast(f"array<{_SPAN}>")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("rule"), end.alias("end"), F.lit(rule.key).alias("key"))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= rule.least, F.concat(
            done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    return F.when(F.size(matches) == 0, none).otherwise(
        F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"]))


def blob(text: str = "text") -> Column:
    """SHA-256 of a text's bytes; NULL counts as an empty text."""
    return F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")), 256)


def scan(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows (blob, rules, spans) for the blobs of ``versions`` that some rule hasn't scanned.

    ``versions`` needs a column text; equal texts are scanned once.  Append
    the result to the ledger.
    """
    wanted = F.array(*[F.lit(r.key) for r in rules])
    texts = versions.select(blob().alias("blob"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.groupBy("blob").agg(F.first("text").alias("text")).withColumn("rules", wanted)
    if ledger is not None:
        known = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("known"))
        texts = (texts.join(known, "blob", "left")
                 .withColumn("rules", F.array_except("rules", F.coalesce("known", F.array().cast("array<string>"))))
                 .where(F.size("rules") > 0))
    found = [F.when(F.array_contains("rules", r.key), spans(F.col("text"), r, i))
             .otherwise(F.array().cast(f"array<{_SPAN}>")) for i, r in enumerate(rules)]
    return texts.select("blob", "rules", F.concat(*found).alias("spans"))


def findings(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, found) of every row of ``versions``: its spans by start, then by the order of ``rules``."""
    keys = [r.key for r in rules]
    found = (ledger.select("blob", F.explode("spans").alias("span")).where(F.col("span.key").isin(keys))
             .groupBy("blob").agg(F.sort_array(F.collect_set("span")).alias("found")))
    return (versions.select("doc_id", blob().alias("blob")).join(found, "blob", "left")
            .select("doc_id", F.coalesce("found", F.array().cast(f"array<{_SPAN}>")).alias("found")))


def scan_texts(docs: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan ``docs``, append to the ledger at path ``ledger`` and return (doc_id, found) of every row.

    Without a path the scan starts a new ledger in the shared checkpoint
    folder.  A given path must be a ledger already, or not exist.
    """
    spark = docs.sparkSession
    known = None
    if ledger is None:
        ledger = f"{checkpoint_root(spark)}/secret-ledger-{uuid.uuid4().hex}"
    else:
        place = spark._jvm.org.apache.hadoop.fs.Path(ledger)
        if place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place):
            known = spark.read.parquet(ledger)
    scan(docs, known, rules).write.mode("append").parquet(ledger)
    return findings(docs, spark.read.parquet(ledger), rules)


def redact(docs: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with each secret in its text replaced by its kind in brackets; other texts stay as they are.

    Overlapping secrets give one mark each, and none of their characters.
    """
    kinds = F.array(*[F.lit(f"[{r.kind}]") for r in rules])
    found = scan_texts(docs.select(blob().alias("doc_id"), "text"), ledger, rules).where(F.size("found") > 0)
    found = found.groupBy(F.col("doc_id").alias("_blob")).agg(F.first("found").alias("_found"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        gap = F.when(span["start"] > done["at"], F.substr(F.col("text"), done["at"] + 1, span["start"] - done["at"])).otherwise("")
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.concat(done["out"], gap, F.element_at(kinds, span["rule"] + 1)).alias("out"))

    text = F.aggregate("_found", start, step, lambda done: F.concat(done["out"], F.substr(F.col("text"), done["at"] + 1)))
    columns = [F.when(F.col("_found").isNull(), F.col("text")).otherwise(text).alias("text") if c == "text" else F.col(c)
               for c in docs.columns]
    return docs.withColumn("_blob", blob()).join(found, "_blob", "left").select(*columns)


def digest_findings(found: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts of each kind, and the spans of (doc_id, found) as text ``kind:start:end`` joined by commas."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    text = F.array_join(F.transform("found", lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["rule"] + 1), s["start"], s["end"])), ",")
    kinds_found = F.transform("found", lambda s: s["rule"])
    counts = [(F.size("found") - F.size(F.array_remove(kinds_found, i))).cast("long").alias(f"n_{r.kind}")
              for i, r in enumerate(rules)]
    return found.select("doc_id", *counts, F.sha2(text, 256).alias("base_sha256"), text.alias("spans"))


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document."""
    return digest_findings(scan_texts(spark.read.parquet(f"{root}/documents.parquet")))
