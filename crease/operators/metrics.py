"""Model quality: classification and regression metrics and their grading.

Metrics are one aggregate over (label, prediction) or (actual, estimate)
rows; every count is a ``count_if`` in the same pass and partial
aggregation keeps the shuffle to one row per map task.  Zero denominators
give 0, and R-squared of constant actuals is 1 when every error is 0, else 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.performances import PLAYED_FIXTURES_SQL, played_fixtures


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(precision: Column, recall: Column) -> Column:
    return _safe_ratio(2 * precision * recall, precision + recall)


def confusion_counts(rows: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, tp, fp, fn, tn for class 1."""
    y, p = F.col(label) == 1, F.col(prediction) == 1
    return rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"), F.count_if(~y & ~p).alias("tn"),
    )


def classification_metrics(rows: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    c = confusion_counts(rows, label, prediction)
    precision = _safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select(
        "n",
        _safe_ratio(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"), _f1(precision, recall).alias("f1"),
    )


def classification_report(rows: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy and macro and weighted averages."""
    c = confusion_counts(rows, label, prediction)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))
    p1, r1 = _safe_ratio(tp, tp + fp), _safe_ratio(tp, tp + fn)
    p0, r0 = _safe_ratio(tn, tn + fn), _safe_ratio(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    s1, s0 = tp + fn, tn + fp

    def w(a: Column, b: Column) -> Column:
        return _safe_ratio(a * s0 + b * s1, n)

    def row(name: str, precision, recall, f1, support) -> Column:
        return F.struct(F.lit(name).alias("row_label"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        support.cast("long").alias("support"))

    return c.select(F.inline(F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), _safe_ratio(tp + tn, n), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", w(p0, p1), w(r0, r1), w(f1_0, f1_1), n),
    )))


def regression_metrics(rows: DataFrame, actual: str = "actual", estimate: str = "estimate",
                       group_by: list[str] | None = None) -> DataFrame:
    """n, MAE, RMSE and R-squared, optionally per group."""
    e = F.col(estimate).cast("double") - F.col(actual).cast("double")
    keys = group_by or []
    agg = (rows.groupBy(*keys) if keys else rows.groupBy()).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("_mse"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(F.col(actual).cast("double")) * F.count(F.lit(1))).alias("_sst"),
        (F.max(actual) == F.min(actual)).alias("_constant"),
    )
    r2 = (F.when(F.col("_constant"), F.when(F.col("_sse") == 0, 1.0).otherwise(0.0))
           .otherwise(1.0 - F.col("_sse") / F.col("_sst")))
    return agg.select(*keys, "n", "mae", F.sqrt("_mse").alias("rmse"), r2.alias("r2"))


# --- stored predictions against results ------------------------------------------

def match_prediction_rows(predictions: DataFrame, fixtures: DataFrame) -> DataFrame:
    """(label, prediction) of stored predictions of played matches won by a participant."""
    played = played_fixtures(fixtures).where(
        (F.col("winner_id") == F.col("team1_id")) | (F.col("winner_id") == F.col("team2_id")))
    rows = predictions.select("match_id", "predicted_winner_id").join(
        played.select("match_id", "team1_id", "winner_id"), "match_id")
    return rows.select(
        F.when(F.col("winner_id") == F.col("team1_id"), 1).otherwise(0).alias("label"),
        F.when(F.col("predicted_winner_id") == F.col("team1_id"), 1).otherwise(0).alias("prediction"),
    )


def score_prediction_pairs(predictions: DataFrame, fixtures: DataFrame) -> DataFrame:
    """(actual, estimate) pairs: both sides' predicted totals of played matches."""
    rows = predictions.select("match_id", "team1_predicted_score", "team2_predicted_score").join(
        played_fixtures(fixtures).select("match_id", "team1_score", "team2_score"), "match_id")
    return rows.select(F.inline(F.array(
        F.struct(F.col("team1_score").alias("actual"), F.col("team1_predicted_score").alias("estimate")),
        F.struct(F.col("team2_score").alias("actual"), F.col("team2_predicted_score").alias("estimate")),
    )))


def player_prediction_pairs(player_predictions: DataFrame, scorecards: DataFrame,
                            fixtures: DataFrame) -> DataFrame:
    """(model, actual, estimate) pairs of stored runs and wickets predictions.

    The actual is the largest figure among the player's scorecard rows of
    that match.  Scorecards are first reduced to the predicted (player,
    match) pairs with a semi-join, so only those rows are aggregated.
    """
    keys = player_predictions.select("player_id", "match_id").distinct()
    actual = (scorecards.select("player_id", "match_id", "runs_scored", "wickets_taken")
              .join(keys, ["player_id", "match_id"], "left_semi")
              .groupBy("player_id", "match_id")
              .agg(F.max("runs_scored").alias("_runs"), F.max("wickets_taken").alias("_wkts")))
    rows = (player_predictions.select("player_id", "match_id", "predicted_runs", "predicted_wickets")
            .join(actual, ["player_id", "match_id"])
            .join(played_fixtures(fixtures).select("match_id"), "match_id", "left_semi"))
    pairs = rows.select(F.explode(F.filter(F.array(
        F.when(F.col("predicted_runs").isNotNull(),
               F.struct(F.lit("batting").alias("model"), F.col("_runs").alias("actual"),
                        F.col("predicted_runs").alias("estimate"))),
        F.when(F.col("predicted_wickets").isNotNull(),
               F.struct(F.lit("bowling").alias("model"), F.col("_wkts").alias("actual"),
                        F.col("predicted_wickets").alias("estimate"))),
    ), lambda x: x.isNotNull())).alias("p"))
    return pairs.select("p.model", "p.actual", "p.estimate")


# --- grading -------------------------------------------------------------------

# (model, metric, good, average, higher_is_better, headline): inclusive thresholds.
GRADE_THRESHOLDS = [
    ("match", "accuracy", 0.7, 0.6, True, True),
    ("match", "precision", 0.7, 0.6, True, False),
    ("match", "recall", 0.7, 0.6, True, False),
    ("match", "f1", 0.7, 0.6, True, False),
    ("score", "mae", 10.0, 15.0, False, True),
    ("score", "rmse", 15.0, 20.0, False, False),
    ("score", "r2", 0.7, 0.5, True, False),
    ("batting", "mae", 10.0, 15.0, False, True),
    ("batting", "rmse", 15.0, 20.0, False, False),
    ("batting", "r2", 0.7, 0.5, True, False),
    ("bowling", "mae", 0.8, 1.2, False, True),
    ("bowling", "rmse", 1.0, 1.5, False, False),
    ("bowling", "r2", 0.7, 0.5, True, False),
]


def thresholds(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        GRADE_THRESHOLDS,
        "model string, metric string, good double, average double, higher_is_better boolean, headline boolean")


def unpivot_metrics(metrics: DataFrame, model: Column | str, names: list[str]) -> DataFrame:
    """(model, metric, value) rows from metric columns."""
    m = F.lit(model) if isinstance(model, str) else model
    return metrics.select(m.alias("model"), F.inline(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])))


def grade_metrics(values: DataFrame, spark: SparkSession) -> DataFrame:
    """Grade each of the 13 (model, metric) pairs Good, Average or Poor; a missing value is Poor."""
    t = thresholds(spark)
    rows = t.join(values, ["model", "metric"], "left")
    v = F.col("value")
    good = F.when(F.col("higher_is_better"), v >= F.col("good")).otherwise(v <= F.col("good"))
    avg = F.when(F.col("higher_is_better"), v >= F.col("average")).otherwise(v <= F.col("average"))
    grade = F.when(v.isNull() | F.isnan(v), "Poor").when(good, "Good").when(avg, "Average").otherwise("Poor")
    return rows.select("model", "metric", "value", grade.alias("grade"), "headline")


def stored_metric_values(predictions: DataFrame, player_predictions: DataFrame, scorecards: DataFrame,
                         fixtures: DataFrame) -> DataFrame:
    """(model, metric, value) of the stored predictions against results."""
    cm = classification_metrics(match_prediction_rows(predictions, fixtures))
    rm = regression_metrics(score_prediction_pairs(predictions, fixtures))
    pa = regression_metrics(player_prediction_pairs(player_predictions, scorecards, fixtures), group_by=["model"])
    return reduce(DataFrame.unionByName, [
        unpivot_metrics(cm, "match", ["accuracy", "precision", "recall", "f1"]),
        unpivot_metrics(rm, "score", ["mae", "rmse", "r2"]),
        unpivot_metrics(pa, F.col("model"), ["mae", "rmse", "r2"]),
    ])


# ---------------------------------------------------------------------------
# DuckDB statements of the same tables
# ---------------------------------------------------------------------------

_MATCH_ROWS_SQL = f"""
mrows AS (
  SELECT CASE WHEN f.winner_id = f.team1_id THEN 1 ELSE 0 END AS label,
         CASE WHEN r.predicted_winner_id = f.team1_id THEN 1 ELSE 0 END AS prediction
  FROM predictions r JOIN ({PLAYED_FIXTURES_SQL}) f USING (match_id)
  WHERE f.winner_id = f.team1_id OR f.winner_id = f.team2_id
),
cc AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
  FROM mrows
),
cm AS (
  SELECT n, coalesce(CASE WHEN n > 0 THEN (tp + tn) / n END, 0.0) AS accuracy,
         coalesce(CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END, 0.0) AS precision,
         coalesce(CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END, 0.0) AS recall
  FROM cc
)"""

CLASSIFICATION_METRICS_SQL = f"""
WITH {_MATCH_ROWS_SQL}
SELECT n, accuracy, precision, recall,
       coalesce(CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END, 0.0) AS f1
FROM cm
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {_MATCH_ROWS_SQL},
k AS (
  SELECT n, tp, fp, fn, tn, tp + fn AS s1, tn + fp AS s0,
         coalesce(CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END, 0.0) AS p1,
         coalesce(CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END, 0.0) AS r1,
         coalesce(CASE WHEN tn + fn > 0 THEN tn / (tn + fn) END, 0.0) AS p0,
         coalesce(CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END, 0.0) AS r0
  FROM cc
),
kf AS (
  SELECT *, coalesce(CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) END, 0.0) AS f1_1,
            coalesce(CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) END, 0.0) AS f1_0
  FROM k
)
SELECT '0' AS row_label, p0 AS precision, r0 AS recall, f1_0 AS f1, s0 AS support FROM kf
UNION ALL SELECT '1', p1, r1, f1_1, s1 FROM kf
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce(CASE WHEN n > 0 THEN (tp + tn) / n END, 0.0), n FROM kf
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n FROM kf
UNION ALL SELECT 'weighted avg',
  coalesce(CASE WHEN n > 0 THEN (p0 * s0 + p1 * s1) / n END, 0.0),
  coalesce(CASE WHEN n > 0 THEN (r0 * s0 + r1 * s1) / n END, 0.0),
  coalesce(CASE WHEN n > 0 THEN (f1_0 * s0 + f1_1 * s1) / n END, 0.0), n FROM kf
"""

_REGRESSION_SELECT = """count(*) AS n, avg(abs(estimate - actual)) AS mae, sqrt(avg((estimate - actual) ^ 2)) AS rmse,
       CASE WHEN max(actual) = min(actual) THEN CASE WHEN sum((estimate - actual) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((estimate - actual) ^ 2) / (var_pop(actual) * count(*)) END AS r2"""

_SCORE_PAIRS_SQL = f"""
spairs AS (
  SELECT f.team1_score AS actual, r.team1_predicted_score AS estimate
  FROM predictions r JOIN ({PLAYED_FIXTURES_SQL}) f USING (match_id)
  UNION ALL
  SELECT f.team2_score, r.team2_predicted_score FROM predictions r JOIN ({PLAYED_FIXTURES_SQL}) f USING (match_id)
)"""

REGRESSION_METRICS_SQL = f"""
WITH {_SCORE_PAIRS_SQL}
SELECT {_REGRESSION_SELECT} FROM spairs
"""

_PLAYER_PAIRS_SQL = f"""
act AS (
  SELECT player_id, match_id, max(runs_scored) AS runs, max(wickets_taken) AS wkts FROM scorecards
  GROUP BY player_id, match_id
),
base AS (
  SELECT r.*, a.runs, a.wkts FROM player_predictions r JOIN act a USING (player_id, match_id)
  WHERE r.match_id IN (SELECT match_id FROM ({PLAYED_FIXTURES_SQL}))
),
ppairs AS (
  SELECT 'batting' AS model, runs AS actual, predicted_runs AS estimate FROM base WHERE predicted_runs IS NOT NULL
  UNION ALL
  SELECT 'bowling', wkts, predicted_wickets FROM base WHERE predicted_wickets IS NOT NULL
)"""

PLAYER_PREDICTION_ACCURACY_SQL = f"""
WITH {_PLAYER_PAIRS_SQL}
SELECT model, {_REGRESSION_SELECT} FROM ppairs GROUP BY model
"""

GRADE_METRICS_SQL = f"""
WITH {_MATCH_ROWS_SQL}, {_SCORE_PAIRS_SQL}, {_PLAYER_PAIRS_SQL},
cmf AS ({CLASSIFICATION_METRICS_SQL}),
rm AS (SELECT {_REGRESSION_SELECT} FROM spairs),
pa AS (SELECT model, {_REGRESSION_SELECT} FROM ppairs GROUP BY model),
vals AS (
  SELECT 'match' AS model, 'accuracy' AS metric, accuracy AS value FROM cmf
  UNION ALL SELECT 'match', 'precision', precision FROM cmf
  UNION ALL SELECT 'match', 'recall', recall FROM cmf
  UNION ALL SELECT 'match', 'f1', f1 FROM cmf
  UNION ALL SELECT 'score', 'mae', mae FROM rm
  UNION ALL SELECT 'score', 'rmse', rmse FROM rm
  UNION ALL SELECT 'score', 'r2', r2 FROM rm
  UNION ALL SELECT model, 'mae', mae FROM pa
  UNION ALL SELECT model, 'rmse', rmse FROM pa
  UNION ALL SELECT model, 'r2', r2 FROM pa
),
t(model, metric, good, average, higher, headline) AS (VALUES
  ('match', 'accuracy', 0.7, 0.6, true, true), ('match', 'precision', 0.7, 0.6, true, false),
  ('match', 'recall', 0.7, 0.6, true, false), ('match', 'f1', 0.7, 0.6, true, false),
  ('score', 'mae', 10.0, 15.0, false, true), ('score', 'rmse', 15.0, 20.0, false, false),
  ('score', 'r2', 0.7, 0.5, true, false),
  ('batting', 'mae', 10.0, 15.0, false, true), ('batting', 'rmse', 15.0, 20.0, false, false),
  ('batting', 'r2', 0.7, 0.5, true, false),
  ('bowling', 'mae', 0.8, 1.2, false, true), ('bowling', 'rmse', 1.0, 1.5, false, false),
  ('bowling', 'r2', 0.7, 0.5, true, false)
)
SELECT t.model, t.metric, v.value,
       CASE WHEN v.value IS NULL OR isnan(v.value) THEN 'Poor'
            WHEN (t.higher AND v.value >= t.good) OR (NOT t.higher AND v.value <= t.good) THEN 'Good'
            WHEN (t.higher AND v.value >= t.average) OR (NOT t.higher AND v.value <= t.average) THEN 'Average'
            ELSE 'Poor' END AS grade,
       t.headline
FROM t LEFT JOIN vals v USING (model, metric)
"""


# ---------------------------------------------------------------------------
# Calibration
# ---------------------------------------------------------------------------

def prediction_calibration(predictions: DataFrame, fixtures: DataFrame) -> DataFrame:
    """How often team1 won in each tenth of its predicted win probability.

    Only predictions made before the match count, and only played matches that
    one of the sides won.  A bin is the number of tenths that the stored
    probability reaches, so that 0.3 falls in bin 3 whatever its rounding.
    """
    results = played_fixtures(fixtures).where(
        (F.col("winner_id") == F.col("team1_id")) | (F.col("winner_id") == F.col("team2_id"))).select(
        "match_id", "match_date", (F.col("winner_id") == F.col("team1_id")).cast("int").alias("label"))
    p = F.col("team1_win_probability")
    tenths = F.array(*[F.lit(k / 10) for k in range(1, 10)])
    rows = predictions.where(p.between(0, 1) & ~F.isnan(p)).select("match_id", "created_at", p.alias("p")).join(
        results, "match_id").where(F.col("created_at") < F.col("match_date"))
    return rows.groupBy(F.size(F.filter(tenths, lambda t: t <= F.col("p"))).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_probability"),
        F.avg(F.col("label").cast("double")).alias("win_share"), F.avg((F.col("p") - F.col("label")) ** 2).alias("brier"))


PREDICTION_CALIBRATION_SQL = f"""
SELECT len(list_filter([0.1::DOUBLE, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9], lambda t: t <= p))::INTEGER AS bin,
       count(*) AS n, avg(p) AS mean_probability, avg(label) AS win_share, avg((p - label) * (p - label)) AS brier
FROM (
  SELECT r.team1_win_probability AS p, (f.winner_id = f.team1_id)::INTEGER AS label
  FROM predictions r JOIN ({PLAYED_FIXTURES_SQL}) f USING (match_id)
  WHERE r.created_at < f.match_date AND f.winner_id IN (f.team1_id, f.team2_id)
    AND r.team1_win_probability BETWEEN 0 AND 1
)
GROUP BY ALL
"""
