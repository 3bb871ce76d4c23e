"""Request validation, lookup and reuse against DuckDB SQL, plus hand-made bodies."""

import pytest
from pyspark.sql import functions as F

from crease.functions import json_fields as J


def test_integer_like_rule(spark):
    bodies = ['{"x": 12}', '{"x": "12"}', '{"x": "12.0"}', '{"x": 12.0}', '{"x": "12x"}',
              '{"x": ""}', '{"x": true}', '{"x": 1.5}', '{"x": null}', '{}', '{"x": "1.5"}']
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r[0] for r in df.select(J.integer_like(J.parse(F.col("body")), "x")).collect()]
    assert got == [12, 12, 12, 12, None, None, None, None, None, None, None]
