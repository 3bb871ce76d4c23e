"""How far the values of each column have moved between two tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.features import FIXTURE_FEATURES_SQL, MATCH_FEATURES_SQL
from crease.operators.running import running_totals


def column_drift(before: DataFrame, after: DataFrame, numbers: list[str], categories: list[str]) -> DataFrame:
    """(feature, training_missing, serving_missing, drift) of each named column of ``before`` and ``after``.

    Drift lies from 0 to 1.  For ``numbers``, rounded to 6 decimals, it is the largest
    difference between the shares of values up to some value; for ``categories``
    half the sum of the differences between each value's shares.  It is NULL
    where one side has no value at all.

    Rows are first counted by value, so that only distinct values are ever sorted.
    """
    def values(rows: DataFrame, side: int) -> DataFrame:
        cells = [F.struct(F.lit(c).alias("feature"), F.round(F.col(c).cast("double"), 6).alias("number"),
                          F.lit(None).cast("string").alias("text"), F.col(c).isNull().alias("missing")) for c in numbers]
        cells += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("number"), F.col(c).cast("string").alias("text"),
                           F.col(c).isNull().alias("missing")) for c in categories]
        return rows.select(F.inline(F.array(*cells)), F.lit(side).alias("side"))

    sides = reduce(DataFrame.unionByName, [values(before, 0), values(after, 1)])
    count = lambda side: F.count_if(F.col("side") == side)
    counts = sides.groupBy("feature", "number", "text", "missing").agg(count(0).alias("n0"), count(1).alias("n1")).checkpoint()
    known = counts.where("not missing")
    totals = counts.groupBy("feature").agg(
        *[F.coalesce(F.sum(F.when(F.col("missing"), F.col(n))), F.lit(0)).alias(f"{n}_missing") for n in ("n0", "n1")],
        *[F.coalesce(F.sum(F.when(~F.col("missing"), F.col(n))), F.lit(0)).alias(f"{n}_known") for n in ("n0", "n1")])
    share = lambda n, of: F.try_divide(F.col(n).cast("double"), F.col(of).cast("double"))
    apart = F.abs(share("upto0", "n0_known") - share("upto1", "n1_known"))
    # values are summed up within stretches of one part in a thousand of their size
    stretch = F.round(F.signum("number") * F.log1p(F.abs("number")), 3)
    steps = running_totals(known.where("number is not null"), ["feature"], stretch, ["number"],
                           {"upto0": F.col("n0"), "upto1": F.col("n1")})
    farthest = steps.join(totals, "feature").groupBy("feature").agg(F.max(apart).alias("drift"))
    halves = known.where("number is null").join(totals, "feature").groupBy("feature").agg(
        (F.sum(F.abs(share("n0", "n0_known") - share("n1", "n1_known"))) / 2).alias("drift"))
    missing = lambda n: F.try_divide(F.col(f"{n}_missing").cast("double"), F.col(f"{n}_missing") + F.col(f"{n}_known"))
    named = before.sparkSession.createDataFrame([(c,) for c in (*numbers, *categories)], "feature string")
    return (named.join(totals, "feature", "left").join(farthest.unionByName(halves), "feature", "left")
            .select("feature", missing("n0").alias("training_missing"), missing("n1").alias("serving_missing"), "drift"))


def column_drift_sql(before: str, after: str, numbers: list[str], categories: list[str]) -> str:
    def one(c: str, number: bool) -> str:
        value = f"round({c}::DOUBLE, 6)" if number else f"{c}::VARCHAR"
        total = "count(*) FILTER (WHERE v IS NOT NULL AND side = {0}) OVER ()"
        shares = ", ".join(f"count(*) FILTER (WHERE v IS NOT NULL AND side = {s}) "
                           + (f"OVER (ORDER BY v RANGE UNBOUNDED PRECEDING) / nullif({total.format(s)}, 0) AS s{s}" if number else
                              f"OVER (PARTITION BY v) / nullif({total.format(s)}, 0) AS s{s}") for s in (0, 1))
        drift = "max(abs(s0 - s1))" if number else "sum(abs(s0 - s1)) / 2"
        return f"""
SELECT '{c}' AS feature, (SELECT avg(({c} IS NULL)::INTEGER) FROM b) AS training_missing,
       (SELECT avg(({c} IS NULL)::INTEGER) FROM a) AS serving_missing,
       (SELECT {drift} FROM (SELECT DISTINCT v, s0, s1 FROM (
          SELECT v, {shares} FROM (SELECT {value} AS v, 0 AS side FROM b UNION ALL SELECT {value}, 1 FROM a)
        ) WHERE v IS NOT NULL)) AS drift"""

    parts = [one(c, True) for c in numbers] + [one(c, False) for c in categories]
    return f"WITH b AS ({before}), a AS ({after})" + " UNION ALL ".join(parts)


TEAM_STATISTICS = [f"team{n}_{s}" for n in (1, 2)
                   for s in ("win_rate", "home_advantage", "recent_form", "batting_avg", "bowling_avg")]
MATCH_CONDITIONS = ["is_day_night", "toss_winner_team1", "pitch_type", "toss_decision", "venue_id"]
FEATURE_DRIFT_SQL = column_drift_sql(
    f"SELECT m.* FROM ({MATCH_FEATURES_SQL}) m JOIN fixtures f USING (match_id) WHERE f.winner_id IS NOT NULL",
    FIXTURE_FEATURES_SQL, TEAM_STATISTICS, MATCH_CONDITIONS)
