"""Model preparation and training on Spark ML.

Each model is one ``Pipeline``: a SQL projection that types the inputs, an
``Imputer`` (missing numeric inputs take the training mean), one-hot
encoding whose vocabulary is fixed at fit time (``StringIndexer`` keeping an
extra bucket that ``OneHotEncoder`` drops, so missing and unseen values give
all zeros), a ``VectorAssembler`` and a ``StandardScaler``.  The fitted
``PipelineModel`` carries encoding and scaling wherever it is saved; the trees
of ``crease.plans.trees`` are kept beside it.  Tuned forests are Spark ML's own.

Splits are by a hash of (seed, match id), so a row's side depends only on
the seed and its match, whatever the partitioning or the other rows.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import (
    Imputer,
    OneHotEncoder,
    OneHotEncoderModel,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.operators.performances import PLAYED_FIXTURES_SQL, played_fixtures
from crease.plans import trees as T

log = logging.getLogger("crease.models")

DEFAULT_SEED = 42
DEFAULT_TEST_FRACTION = 0.2
TOP_PLAYERS = 100
ROWS_PER_TRAINING_PARTITION = 250_000
_BUCKETS = 10_000


# ---------------------------------------------------------------------------
# Preparation operators
# ---------------------------------------------------------------------------

def split_bucket(key: Column, seed: int) -> Column:
    """A bucket in [0, 10000) from the MD5 of 'seed:key'."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(_BUCKETS))


def is_test_row(key: Column, seed: int = DEFAULT_SEED, fraction: float = DEFAULT_TEST_FRACTION) -> Column:
    return split_bucket(key, seed) < F.lit(int(round(fraction * _BUCKETS)))


def holdout_split(fixtures: DataFrame, seed: int = DEFAULT_SEED,
                  fraction: float = DEFAULT_TEST_FRACTION) -> DataFrame:
    """Played fixtures flagged as test rows (about ``fraction``) or training rows."""
    return played_fixtures(fixtures).select("match_id", is_test_row(F.col("match_id"), seed, fraction).alias("is_test"))


def holdout_split_sql(seed: int = DEFAULT_SEED, fraction: float = DEFAULT_TEST_FRACTION) -> str:
    return f"""
SELECT match_id,
       (('0x' || substr(md5('{seed}:' || match_id::VARCHAR), 1, 8))::BIGINT % {_BUCKETS}) < {int(round(fraction * _BUCKETS))}
         AS is_test
FROM ({PLAYED_FIXTURES_SQL})
"""


HOLDOUT_SPLIT_SQL = holdout_split_sql()


def fold_of(key: Column, folds: int, seed: int = DEFAULT_SEED) -> Column:
    """A cross-validation fold fixed per key."""
    digest = F.md5(F.concat_ws(":", F.lit(f"fold-{seed}"), key.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(folds)).cast("int")


def one_hot_encode(fixtures: DataFrame, column: str = "pitch_type") -> DataFrame:
    """(match_id, category, indicator) for every fixture and category seen among played fixtures.

    The vocabulary is fitted by ``StringIndexer`` over the played fixtures'
    non-null values; it is small and bounded by the category column's
    distinct values.  NULL and unseen values fall in the dropped extra bucket.
    """
    played = fixtures.where(F.col("team1_score").isNotNull() & F.col("team2_score").isNotNull())
    vocab_rows = played.where(F.col(column).isNotNull())
    indexer = StringIndexer(inputCol=column, outputCol="_idx", handleInvalid="keep",
                            stringOrderType="alphabetAsc").fit(vocab_rows)
    encoder = OneHotEncoder(inputCol="_idx", outputCol="_vec", dropLast=True).fit(indexer.transform(vocab_rows))
    labels = F.array(*[F.lit(v) for v in indexer.labels]) if indexer.labels else F.array().cast("array<string>")
    encoded = encoder.transform(indexer.transform(fixtures.select("match_id", column)))
    return encoded.select(
        "match_id",
        F.inline(F.arrays_zip(labels.alias("category"),
                              F.transform(vector_to_array(F.col("_vec")), lambda x: x.cast("int")).alias("indicator"))),
    )


ONE_HOT_ENCODE_SQL = """
WITH vocab AS (SELECT DISTINCT pitch_type AS category FROM fixtures
               WHERE team1_score IS NOT NULL AND team2_score IS NOT NULL AND pitch_type IS NOT NULL)
SELECT f.match_id, v.category, CASE WHEN f.pitch_type = v.category THEN 1 ELSE 0 END AS indicator
FROM fixtures f, vocab v
"""


def standardize(fixtures: DataFrame, columns: tuple[str, ...] = ("team1_score", "team2_score")) -> DataFrame:
    """z = (x - mean) / population deviation over played fixtures; a constant column gives 0.

    Means and deviations are scalar subqueries: one small aggregate, no join.
    """
    played = fixtures.where(F.col("team1_score").isNotNull() & F.col("team2_score").isNotNull())
    out = [F.col("match_id")]
    for c in columns:
        mean = played.select(F.avg(c)).scalar()
        std = played.select(F.stddev_pop(c)).scalar()
        z = F.when(std == 0, F.lit(0.0)).otherwise((F.col(c) - mean) / std)
        out.append(z.alias(f"{c}_z"))
    return played.select(*out)


STANDARDIZE_SQL = """
WITH p AS (SELECT * FROM fixtures WHERE team1_score IS NOT NULL AND team2_score IS NOT NULL),
s AS (SELECT avg(team1_score) AS m1, stddev_pop(team1_score) AS s1, avg(team2_score) AS m2,
             stddev_pop(team2_score) AS s2 FROM p)
SELECT match_id, CASE WHEN s1 = 0 THEN 0.0 ELSE (team1_score - m1) / s1 END AS team1_score_z,
       CASE WHEN s2 = 0 THEN 0.0 ELSE (team2_score - m2) / s2 END AS team2_score_z
FROM p, s
"""


# ---------------------------------------------------------------------------
# Model specifications
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class ModelSpec:
    """What a model reads and how it is fitted."""

    name: str
    label: str
    numeric: tuple[str, ...]
    flags: tuple[str, ...]
    categorical: tuple[str, ...]
    estimator: str                      # gbt_classifier, gbt_regressor, rf_regressor, rf_classifier
    keys: tuple[str, ...]
    discipline: str | None = None
    top_categories: dict[str, int] = field(default_factory=dict)
    params: dict = field(default_factory=dict)

    def with_params(self, **params) -> "ModelSpec":
        return replace(self, params={**self.params, **params})


_TEAM_STATS = tuple(f"team{n}_{s}" for n in (1, 2)
                    for s in ("win_rate", "home_advantage", "recent_form", "batting_avg", "bowling_avg"))

MATCH = ModelSpec(
    name="match", label="label", numeric=_TEAM_STATS, flags=("is_day_night", "toss_winner_team1"),
    categorical=("pitch_type", "venue_id", "toss_decision"), estimator="gbt_classifier", keys=("match_id",),
    params={"maxIter": 200, "stepSize": 0.1, "maxDepth": 5, "seed": DEFAULT_SEED},
)
SCORE = ModelSpec(
    name="score", label="final_score",
    numeric=("batting_team_avg_score", "batting_team_recent_form", "bowling_team_avg_economy",
             "bowling_team_recent_form", "venue_avg_score"),
    flags=("is_first_innings", "is_day_night"),
    categorical=("pitch_type", "venue_id", "batting_team_id", "bowling_team_id"), estimator="gbt_regressor",
    keys=("match_id", "batting_team_id"),
    params={"maxIter": 200, "stepSize": 0.1, "maxDepth": 5, "seed": DEFAULT_SEED},
)
BATTING = ModelSpec(
    name="batting", label="runs_scored",
    numeric=("player_batting_avg", "player_strike_rate", "player_recent_form", "player_experience",
             "opposition_bowling_avg"),
    flags=("is_home_ground", "is_day_night"),
    categorical=("pitch_type", "venue_id", "opposition_id", "batting_position", "player_id"),
    estimator="rf_regressor", keys=("scorecard_id",), discipline="batting",
    top_categories={"player_id": TOP_PLAYERS},
    params={"numTrees": 200, "maxDepth": 10, "seed": DEFAULT_SEED},
)
BOWLING = ModelSpec(
    name="bowling", label="wickets_taken",
    numeric=("player_bowling_avg", "player_economy_rate", "player_recent_form", "player_experience",
             "opposition_batting_avg"),
    flags=("is_home_ground", "is_day_night"),
    categorical=("pitch_type", "venue_id", "opposition_id", "bowling_style", "player_id"),
    estimator="rf_regressor", keys=("scorecard_id",), discipline="bowling",
    top_categories={"player_id": TOP_PLAYERS},
    params={"numTrees": 200, "maxDepth": 10, "seed": DEFAULT_SEED},
)
#: The random forest that tuning fits; its settings are the grid's.
MATCH_FOREST = replace(MATCH, name="match_forest", estimator="rf_classifier", params={"seed": DEFAULT_SEED})
SPECS = {s.name: s for s in (MATCH, SCORE, BATTING, BOWLING)}


def tuned_forest(spec: ModelSpec) -> RandomForestClassifier:
    """The unfitted forest of a tuning point."""
    return RandomForestClassifier(featuresCol="features", labelCol=spec.label, cacheNodeIds=True, **spec.params)


def top_categories(rows: DataFrame, column: str, k: int) -> list:
    """The k values of a column with most rows (ties by value): a bounded top-k."""
    top = (rows.where(F.col(column).isNotNull()).groupBy(column).count()
           .orderBy(F.col("count").desc(), F.col(column).asc()).limit(k))
    return [r[0] for r in top.collect()]


def _sql_literal(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    return str(int(v))


def build_pipeline(spec: ModelSpec, kept: dict[str, list] | None = None) -> Pipeline:
    """The unfitted preparation of a model's inputs; ``kept`` limits a category column to listed values."""
    kept = kept or {}
    proj = ["*"]
    for c in spec.numeric:
        proj.append(f"CAST(`{c}` AS DOUBLE) AS `{c}__d`")
    for c in spec.flags:
        proj.append(f"CAST(CAST(`{c}` AS INT) AS DOUBLE) AS `{c}__n`")
    for c in spec.categorical:
        if c in kept:
            values = ", ".join(_sql_literal(v) for v in kept[c])
            expr = (f"CASE WHEN `{c}` IN ({values}) THEN CAST(`{c}` AS STRING) END" if values
                    else "CAST(NULL AS STRING)")
        else:
            expr = f"CAST(`{c}` AS STRING)"
        proj.append(f"{expr} AS `{c}__c`")
    typed = SQLTransformer(statement=f"SELECT {', '.join(proj)} FROM __THIS__")
    cats = [f"{c}__c" for c in spec.categorical]
    stages = [
        typed,
        Imputer(strategy="mean", inputCols=[f"{c}__d" for c in spec.numeric],
                outputCols=[f"{c}__i" for c in spec.numeric]),
        StringIndexer(inputCols=cats, outputCols=[f"{c}__x" for c in spec.categorical],
                      handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=[f"{c}__x" for c in spec.categorical],
                      outputCols=[f"{c}__v" for c in spec.categorical], dropLast=True),
        VectorAssembler(inputCols=[f"{c}__i" for c in spec.numeric] + [f"{c}__n" for c in spec.flags]
                        + [f"{c}__v" for c in spec.categorical], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True),
    ]
    return Pipeline(stages=stages)


# ---------------------------------------------------------------------------
# Fitted models
# ---------------------------------------------------------------------------

@dataclass
class TrainedModel:
    """Fitted preparation and trees with their name, discipline and what they were fitted on.

    ``trees`` is None for tuned forests, which are the pipeline's last stage.
    """

    spec: ModelSpec
    pipeline: PipelineModel | None = None
    train_rows: int = 0
    test_rows: int = 0
    split_seed: int = DEFAULT_SEED
    trees: T.Trees | None = None

    @property
    def name(self) -> str:
        return self.spec.name

    @property
    def discipline(self) -> str | None:
        return self.spec.discipline

    def score(self, rows: DataFrame) -> DataFrame:
        """Rows with ``prediction`` (and ``probability`` of class 1 for the match model)."""
        if self.pipeline is None:
            raise ValueError(f"the {self.name} model was never fitted")
        out = self.pipeline.transform(rows)
        if self.trees is not None:
            score = self.trees.column(rows.sparkSession, inputs_of(self.spec, self.pipeline), "features")
            if not self.spec.estimator.endswith("classifier"):
                return out.withColumn("prediction", score)
            out = out.withColumn("score", score).withColumn("probability", 1 / (1 + F.exp(-2 * F.col("score"))))
        else:
            out = out.withColumn("probability", vector_to_array(F.col("probability")).getItem(1))
        return out.withColumn("prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0))


def inputs_of(spec: ModelSpec, pipeline: PipelineModel) -> T.Inputs:
    """The layout of a fitted preparation's features."""
    encoder = next(stage for stage in pipeline.stages if isinstance(stage, OneHotEncoderModel))
    return T.Inputs(len(spec.numeric) + len(spec.flags), tuple(size - 1 for size in encoder.categorySizes))


def training_partitions(n_rows: int) -> int:
    """Partitions for a training set.

    Each partition sends statistics of every tree node, however few of its rows
    reach it, so that many small partitions slow a fit down.
    """
    return max(1, math.ceil(n_rows / ROWS_PER_TRAINING_PARTITION))


@dataclass
class Split:
    train: DataFrame
    test: DataFrame
    train_rows: int
    test_rows: int
    seed: int = DEFAULT_SEED

    def release(self) -> None:
        """Free the training rows; test rows stay for scoring."""
        self.train.unpersist()


def split_rows(rows: DataFrame, seed: int = DEFAULT_SEED, fraction: float = DEFAULT_TEST_FRACTION,
               key: str = "match_id") -> Split:
    """Compute the rows once; training rows are persisted in partitions sized for the many passes of a fit."""
    flagged = rows.withColumn("_is_test", is_test_row(F.col(key), seed, fraction)).persist(StorageLevel.MEMORY_AND_DISK)
    counts = dict(map(tuple, flagged.groupBy("_is_test").count().collect()))
    part = {t: flagged.where(F.col("_is_test") == t).drop("_is_test") for t in (True, False)}
    train = part[False].repartition(training_partitions(counts.get(False, 0)))
    return Split(train.persist(StorageLevel.MEMORY_AND_DISK), part[True], counts.get(False, 0), counts.get(True, 0), seed)


def bin_edges(spec: ModelSpec, pipeline: PipelineModel, train: DataFrame) -> list[np.ndarray]:
    """Thresholds between equal shares of the training rows for each numeric input and flag, scaled as the features are."""
    columns = [*(f"{c}__i" for c in spec.numeric), *(f"{c}__n" for c in spec.flags)]
    shares = [i / T.BINS for i in range(1, T.BINS)]
    found = pipeline.transform(train).agg(*[F.percentile_approx(c, shares, 10_000) for c in columns]).first()
    return [np.unique(np.array(values or [], dtype=float) * (1 / std if std else 0.0))
            for values, std in zip(found, pipeline.stages[-1].std.toArray())]


def fit_trees(spec: ModelSpec, train: DataFrame, rows: int, kept: dict[str, list] | None = None) -> TrainedModel:
    """Fit the preparation and then the trees on persisted training rows."""
    pipeline = build_pipeline(spec, kept).fit(train)
    inputs, edges = inputs_of(spec, pipeline), bin_edges(spec, pipeline, train)
    grove, p = spec.estimator == "rf_regressor", spec.params
    ready = pipeline.transform(train.coalesce(math.ceil(rows / T.BLOCK_ROWS) or 1) if grove else train)
    blocks = T.into_blocks(ready, inputs, "features", spec.label, edges)
    if grove:
        trees = T.forest(blocks, inputs, edges, p["numTrees"], p["maxDepth"], p["seed"], train.sparkSession)
    else:
        trees = T.boost(blocks, inputs, edges, spec.estimator == "gbt_classifier", p["maxIter"], p["stepSize"], p["maxDepth"])
    blocks.unpersist()
    return TrainedModel(spec, pipeline, rows, trees=trees)


def growing_forest_accuracy(groves: list, rows: DataFrame) -> list[float]:
    """Accuracy on ``rows`` of the forest made of the first grove, the first two, and so on.

    Groves are classifier forests with equally many trees, so that the mean of
    their probabilities is the probability of the whole.
    """
    total, right = F.lit(0.0), []
    for i, grown in enumerate(groves):
        rows = grown.setPredictionCol("").setRawPredictionCol("").setProbabilityCol(f"_grove{i}").transform(rows)
        total = total + vector_to_array(F.col(f"_grove{i}")).getItem(1)
        right.append(F.avg(((total > (i + 1) / 2) == (F.col("label") == 1)).cast("double")))
    return list(rows.agg(*right).first())


def fit(spec: ModelSpec, split: Split) -> TrainedModel:
    kept = {c: top_categories(split.train, c, k) for c, k in spec.top_categories.items()}
    if spec.estimator == "rf_classifier":
        stages = [*build_pipeline(spec, kept).getStages(), tuned_forest(spec)]
        return TrainedModel(spec, Pipeline(stages=stages).fit(split.train), split.train_rows, split.test_rows, split.seed)
    return replace(fit_trees(spec, split.train, split.train_rows, kept), test_rows=split.test_rows, split_seed=split.seed)


def regression_report(scored: DataFrame, label: str) -> DataFrame:
    from crease.operators.metrics import regression_metrics
    return regression_metrics(scored.select(F.col(label).alias("actual"), F.col("prediction").alias("estimate")))


def accuracy_report(scored: DataFrame) -> DataFrame:
    return scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
