"""crease: Twenty20 cricket analytics and prediction on Apache Spark.

The package computes team, player and venue statistics from a league store,
assembles model feature tables, trains and serves Spark ML models, grades
them, and validates and maintains the stored tables -- all as DataFrame
jobs that partition and shuffle on Spark.

Sub-packages:

* ``sources``   -- declared table schemas, readers, the change feed and sinks.
* ``functions`` -- column expressions (JSON fields, rounding, text).
* ``operators`` -- DataFrame-in, DataFrame-out relational operators.
* ``plans``     -- model pipelines, training, serving, evaluation jobs and
  the (spark, tables_root) job catalogue.
* ``streaming`` -- Structured Streaming jobs.
"""

__version__ = "0.1.0"
