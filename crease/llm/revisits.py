"""Resolve web captures that only say "not modified" to the response they repeat.

A crawler that asks for a page again may get status 304 and no content.  Such
a revisit stands for the latest earlier full response of the same canonical URL,
provided that their validators agree; the few headers that a 304 may renew
replace the stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.session import checkpoint_root

#: Headers that a 304 response may renew (RFC 9110, section 15.4.5, and Last-Modified).
RENEWED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: str) -> Column:
    """Host without ``www.`` and default port, path and sorted query; scheme and fragment don't count.

    NULL if it has no host.
    """
    part = lambda pattern, group=1: F.regexp_extract(F.trim(F.col(url)), pattern, group)
    host = F.regexp_replace(F.lower(part(r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]*)")), r"^www\.|:(80|443)$", "")
    path = part(r"^[^:/?#]+://[^/?#]*([^?#]*)")
    query = F.array_join(F.array_sort(F.split(part(r"^[^?#]*\?([^#]*)"), "&")), "&")
    return F.when(host != "", F.concat(host, F.when(path == "", "/").otherwise(path),
                                       F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def latest_responses(captures: DataFrame) -> DataFrame:
    """(record_id, response) of each revisit: the latest full response before it, or NULL.

    Captures are sorted by URL, date and record_id in range partitions.  Each
    partition looks back within itself, then takes what the last earlier partition
    with a response of that URL has, so that a URL captured very often is not
    gathered in one task.
    """
    header = lambda name: F.element_at("headers", name)
    thin = captures.select("record_id", canonical_url("url").alias("place"), "captured_at", (
        F.col("status") == 304).alias("revisit"), F.struct("record_id", header("etag").alias("etag"), header(
            "last-modified").alias("modified")).alias("own")).where("place is not null and captured_at is not null")
    order = ["place", "captured_at", "record_id"]
    n = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(captures.sparkSession)
    ranged = (thin.withColumn("own", F.when(F.col("revisit"), None).otherwise(F.col("own")))
              .repartitionByRange(n, *order).withColumn("range", F.spark_partition_id()).checkpoint())
    inside = Window.partitionBy("range", "place").orderBy("captured_at", "record_id").rowsBetween(
        Window.unboundedPreceding, -1)
    before = Window.partitionBy("place").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max_by("own", F.when(F.col("own").isNotNull(), F.struct("captured_at", "record_id")))
    carried = (ranged.groupBy("place", "range").agg(last.alias("own"))
               .select("place", "range", F.last("own", ignorenulls=True).over(before).alias("carried")))
    return (ranged.withColumn("near", F.last("own", ignorenulls=True).over(inside)).where("revisit")
            .join(carried, ["place", "range"])
            .select("record_id", F.coalesce("near", "carried").alias("response")))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: record_id, url, captured_at, outcome, response_id, status, headers, payload.

    ``captures`` has record_id, url, captured_at, status, headers (a map with
    lower-case names) and payload; status 304 marks a revisit, 200 a full
    response, and other captures are left out.  The outcome is

    - ``resolved``: status, payload and headers are the response's, with the
      revisit's ``RENEWED`` headers over them;
    - ``changed``: ETags (weakly compared), or without a pair of them the
      modification dates, differ or can't be compared; nothing is merged;
    - ``missing``: no earlier response, or no usable URL or date.

    Captures of one moment count in the order of their record_id.  Repeated rows
    are taken once.  Further columns are not read.
    """
    rows = (captures.select("record_id", "url", "captured_at", "status", F.coalesce(
        "headers", F.create_map().cast("map<string,string>")).alias("headers"), "payload").where("status in (200, 304)"))
    weak = lambda tag: F.regexp_replace(tag, "^W/", "")
    etag, modified = F.element_at("headers", "etag"), F.element_at("headers", "last-modified")
    agree = (F.when(etag.isNotNull() & F.col("response.etag").isNotNull(), weak(etag) == weak(F.col("response.etag")))
             .when(modified.isNotNull() & F.col("response.modified").isNotNull(), modified == F.col("response.modified"))
             .otherwise(etag.isNull() & modified.isNull()))
    found = latest_responses(rows).groupBy("record_id").agg(F.first("response").alias("response"))
    revisits = (rows.where("status = 304").drop("payload", "status").dropDuplicates(["record_id"])
                .join(found, "record_id", "left")
                .withColumn("outcome", F.when(F.col("response").isNull(), "missing").when(agree, "resolved").otherwise("changed"))
                .withColumn("response_id", F.when(F.col("outcome") == "resolved", F.col("response.record_id"))))
    full = rows.where("status = 200").dropDuplicates(["record_id"]).select(
        F.col("record_id").alias("full_id"), "status", F.col("headers").alias("stored"), "payload")
    renewed = F.map_filter("headers", lambda name, _: name.isin(*RENEWED))
    merged = F.map_concat(F.map_filter("stored", lambda name, _: ~F.array_contains(F.map_keys(renewed), name)), renewed)
    return (revisits.join(full, F.col("response_id") == F.col("full_id"), "left")
            .select("record_id", "url", "captured_at", "outcome", "response_id", "status",
                    F.when(F.col("outcome") == "resolved", merged).otherwise(F.col("headers")).alias("headers"), "payload"))
