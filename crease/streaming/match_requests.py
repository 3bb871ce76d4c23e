"""Match prediction requests as a stream: each match that needs a prediction, exactly once.

New rows of the request feed are landed as files and read as a stream.  Each
micro-batch keeps the lowest qualifying request of every match, leaves out matches
that have a stored prediction or were emitted before, and appends the rest.  A
batch that is repeated after a failure finds its own matches already emitted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators import requests as req
from crease.streaming.landing import land_new_rows, read_landed

OUTPUT_SCHEMA = "match_id long, first_request_id long, first_requested_at timestamp_ntz"


def first_requests(requests: DataFrame, fixtures: DataFrame, players: DataFrame, predictions: DataFrame) -> DataFrame:
    """The first qualifying request of each match without a stored prediction."""
    validated = req.validate_requests(requests, fixtures, players)
    qualifying = validated.where((F.col("status") == req.OK) & (F.col("kind") == "match"))
    return (qualifying.join(predictions.select("match_id"), "match_id", "left_anti").groupBy("match_id")
            .agg(F.min("request_id").alias("first_request_id"), F.min_by("requested_at", "request_id").alias("first_requested_at")))


def run_first_requests(requests: DataFrame, fixtures: DataFrame, players: DataFrame, predictions: DataFrame,
                       folder: str) -> DataFrame:
    """Process every request that is new in the feed, then return all rows emitted so far (this run and earlier ones).

    ``folder`` keeps the stream's progress and output.  It stays right when the feed is
    kept in one file, grows, is rewritten or delivers a request again.
    """
    spark, emitted = requests.sparkSession, f"{folder}/emitted"
    land_new_rows(requests, "request_id", f"{folder}/landed")

    def emit(batch: DataFrame, _: int) -> None:
        found = first_requests(batch, fixtures, players, predictions)
        try:
            found = found.join(spark.read.schema(OUTPUT_SCHEMA).parquet(emitted).select("match_id"), "match_id", "left_anti")
        except AnalysisException:  # the first batch of all
            pass
        found.write.mode("append").parquet(emitted)

    (read_landed(spark, requests.schema, f"{folder}/landed").writeStream.foreachBatch(emit)
     .option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(OUTPUT_SCHEMA).parquet(emitted)


def _first_requests_sql() -> str:
    from crease.operators.requests import PARSED_REQUESTS_SQL
    return f"""
WITH {PARSED_REQUESTS_SQL},
q AS (SELECT * FROM validated WHERE status = 'ok' AND kind = 'match'
      AND match_id NOT IN (SELECT match_id FROM predictions WHERE match_id IS NOT NULL))
SELECT match_id, min(request_id) AS first_request_id, arg_min(requested_at, request_id) AS first_requested_at
FROM q GROUP BY match_id
"""


FIRST_REQUESTS_SQL = _first_requests_sql()
