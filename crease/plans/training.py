"""Training jobs: profiles, training sets, four fitted models, their holdout metrics and tuning.

Profiles are computed once and persisted as a snapshot, so the four
training sets read them instead of recomputing the history aggregates.
Each training set is split by match, persisted for the passes of its fit and
released afterwards.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import features as feat
from crease.operators import performances as perf
from crease.operators import stats
from crease.plans import modeling as M
from crease.plans.store import ModelStore
from crease.sources.tables import League


@dataclass
class Profiles:
    team: DataFrame
    player: DataFrame
    venue: DataFrame
    performances: DataFrame


def compute_profiles(lg: League, n: int = 5) -> Profiles:
    performances = perf.union_disciplines(lg.scorecards, lg.fixtures)
    return Profiles(
        team=stats.team_profile(lg.teams, perf.team_appearances(lg.fixtures), n),
        player=stats.player_profile(lg.players, performances, n),
        venue=stats.venue_stats(lg.fixtures, performances),
        performances=performances,
    )


def persist_profiles(spark: SparkSession, profiles: Profiles, folder: str) -> Profiles:
    """Write the three profiles as a snapshot and read them back, cutting their lineage."""
    for name in ("team", "player", "venue"):
        getattr(profiles, name).write.mode("errorifexists").parquet(f"{folder}/{name}_profile")
    return Profiles(
        team=spark.read.parquet(f"{folder}/team_profile"),
        player=spark.read.parquet(f"{folder}/player_profile"),
        venue=spark.read.parquet(f"{folder}/venue_profile"),
        performances=profiles.performances,
    )


def training_sets(lg: League, p: Profiles) -> dict[str, DataFrame]:
    """Rows of the four models: matches without ties, innings, batting and bowling rows."""
    matches = feat.match_features(lg.fixtures, p.team, p.venue).where(F.col("_winner_id").isNotNull())
    ctx = feat.player_match_context(p.performances, lg.fixtures, lg.players)
    return {
        "match": matches.select(*feat.MATCH_FEATURE_COLUMNS),
        "score": feat.score_features(lg.fixtures, p.team, p.venue),
        "batting": feat.batting_features(ctx, p.player, p.team),
        "bowling": feat.bowling_features(ctx, p.player, p.team),
    }


@dataclass
class Fitted:
    model: M.TrainedModel
    split: M.Split

    def test_scores(self) -> DataFrame:
        return self.model.score(self.split.test)


def fit_model(spec: M.ModelSpec, rows: DataFrame, seed: int = M.DEFAULT_SEED,
              fraction: float = M.DEFAULT_TEST_FRACTION) -> Fitted:
    split = M.split_rows(rows, seed, fraction)
    model = M.fit(spec, split)
    split.release()
    return Fitted(model, split)


def holdout_metrics(fitted: Fitted) -> DataFrame:
    """(model, metric, value, train_rows, test_rows) of raw test predictions."""
    spec = fitted.model.spec
    scored = fitted.test_scores()
    if spec.estimator.endswith("classifier"):
        values = M.accuracy_report(scored)
        names = ["accuracy"]
    else:
        values = M.regression_report(scored, spec.label)
        names = ["mae", "rmse", "r2"]
    from crease.operators.metrics import unpivot_metrics
    return unpivot_metrics(values, spec.name, names).select(
        "model", "metric", "value",
        F.lit(fitted.model.train_rows).cast("long").alias("train_rows"),
        F.lit(fitted.model.test_rows).cast("long").alias("test_rows"))


def save_fitted(store: ModelStore, fitted: Fitted) -> DataFrame:
    """Save a model together with its holdout metrics, and return them."""
    return store.save_holdout(store.save(fitted.model), holdout_metrics(fitted))


def spec_with(name: str, **params) -> M.ModelSpec:
    spec = M.SPECS[name]
    return spec.with_params(**params) if params else spec


def fit_or_load(spark: SparkSession, root: str, name: str, store: ModelStore | None = None,
                seed: int = M.DEFAULT_SEED, **params) -> Fitted:
    """The named model of this store: loaded when already saved with these parameters, else fitted and saved.

    The test split is always recomputed, since it depends only on the seed
    and the rows.
    """
    store = store or ModelStore(spark, root)
    spec = spec_with(name, **params)
    lg = League(spark, root)
    rows = training_sets(lg, compute_profiles(lg))[name]
    saved = store.load(spec, split_seed=seed)
    if saved is not None:
        flagged = rows.withColumn("_is_test", M.is_test_row(F.col("match_id"), seed, M.DEFAULT_TEST_FRACTION))
        test = flagged.where(F.col("_is_test")).drop("_is_test")
        train = flagged.where(~F.col("_is_test")).drop("_is_test")
        return Fitted(saved, M.Split(train, test, saved.train_rows, saved.test_rows))
    fitted = fit_model(spec, rows, seed)
    save_fitted(store, fitted)
    return fitted


def fit_together(spark: SparkSession, specs: list[M.ModelSpec], lg: League, store: ModelStore, seed: int) -> dict[str, Fitted]:
    """Several models by name, from one snapshot of the profiles.

    Boosters run many short jobs and leave most cores idle, so the fits overlap.
    """
    sets = training_sets(lg, persist_profiles(spark, compute_profiles(lg), store.profiles_folder()))

    @inheritable_thread_target(spark)
    def fit_one(spec: M.ModelSpec) -> Fitted:
        return fit_model(spec, sets[spec.name], seed)

    with ThreadPoolExecutor(len(specs)) as pool:
        return {f.model.name: f for f in pool.map(fit_one, specs)}


def fit_or_load_all(spark: SparkSession, root: str, names: tuple[str, ...], store: ModelStore | None = None,
                    seed: int = M.DEFAULT_SEED, **params_by_model) -> dict[str, Fitted]:
    """The named models as ``fit_or_load`` gives them; if several aren't saved yet, they are fitted together."""
    store = store or ModelStore(spark, root)
    specs = [spec_with(name, **params_by_model.get(name, {})) for name in names]
    missing = [spec for spec in specs if store.find(spec, seed) is None]
    fitted = fit_together(spark, missing, League(spark, root), store, seed) if len(missing) > 1 else {}
    for f in fitted.values():
        save_fitted(store, f)
    return {name: fitted.get(name) or fit_or_load(spark, root, name, store, seed, **params_by_model.get(name, {}))
            for name in names}


def train_all_models(spark: SparkSession, root: str, store: ModelStore | None = None,
                     seed: int = M.DEFAULT_SEED, league: League | None = None,
                     **params_by_model) -> tuple[DataFrame, dict[str, Fitted]]:
    """Profiles, training sets, four fitted and saved models, and their holdout metrics."""
    store = store or ModelStore(spark, root)
    lg = league or League(spark, root)
    fitted = fit_together(spark, [spec_with(name, **params_by_model.get(name, {})) for name in M.SPECS], lg, store, seed)
    return reduce(DataFrame.unionByName, [save_fitted(store, f) for f in fitted.values()]), fitted


# ---------------------------------------------------------------------------
# Tuning
# ---------------------------------------------------------------------------

TREE_COUNTS = (100, 200, 300)
MAX_DEPTHS = (None, 10, 20, 30)           # None: unlimited
MIN_SPLITS = (2, 5, 10)
MIN_LEAVES = (1, 2, 4)
DEEPEST_TREE = 30                          # the deepest tree Spark ML grows
FOLDS = 5


def tuning_grid(tree_counts=TREE_COUNTS, max_depths=MAX_DEPTHS, min_splits=MIN_SPLITS,
                min_leaves=MIN_LEAVES) -> list[tuple[int, int | None, int, int]]:
    """Grid points in their listed order."""
    return [(t, d, s, l) for t in tree_counts for d in max_depths for s in min_splits for l in min_leaves]


def tune_match_model(spark: SparkSession, root: str, store: ModelStore | None = None,
                     grid: list[tuple[int, int | None, int, int]] | None = None, folds: int = FOLDS,
                     parallelism: int = 8, seed: int = M.DEFAULT_SEED) -> DataFrame:
    """5-fold grid search of a random-forest match classifier by mean accuracy.

    Folds are fixed per match id.  Spark ML forests take no minimum number of
    rows to split and grow at most 30 levels, so grid points that differ only
    in the minimum split, or in 30 versus unlimited depth, fit the same
    forest: each distinct forest is cross-validated once and its score is
    reported for every grid point it stands for.  Forests that differ only
    in their number of trees share trees.  The best point (highest
    mean accuracy, ties to the earlier point) is refitted on all training
    rows and saved.
    """
    store = store or ModelStore(spark, root)
    grid = grid or tuning_grid()
    lg = League(spark, root)
    split = M.split_rows(training_sets(lg, compute_profiles(lg))["match"], seed)
    train = split.train.withColumn("fold", M.fold_of(F.col("match_id"), folds, seed))

    def forest_of(point):
        trees, depth, _split, leaf = point
        return trees, DEEPEST_TREE if depth is None else min(depth, DEEPEST_TREE), leaf

    def spec_of(trees, depth, leaf, part=0):
        return M.MATCH_FOREST.with_params(seed=seed + part, numTrees=trees, maxDepth=depth, minInstancesPerNode=leaf)

    @inheritable_thread_target(spark)
    def prepare(fold: int) -> list[DataFrame]:
        steps = M.build_pipeline(M.MATCH_FOREST).fit(train.where(F.col("fold") != fold))
        rows = steps.transform(train).select("features", "label", (F.col("fold") == fold).alias("held_out"))
        return [rows.where(F.col("held_out") == h).persist() for h in (False, True)]

    counts = sorted({p[0] for p in grid})
    grove = math.gcd(*counts)

    @inheritable_thread_target(spark)
    def accuracies(task) -> dict:
        (depth, leaf), fold = task
        seen, unseen = prepared[fold]
        groves = [M.tuned_forest(spec_of(grove, depth, leaf, part)).fit(seen) for part in range(counts[-1] // grove)]
        right = M.growing_forest_accuracy(groves, unseen)
        return {(trees, depth, leaf, fold): right[trees // grove - 1] for trees in counts}

    found = {}
    with ThreadPoolExecutor(parallelism) as pool:
        prepared = dict(zip(range(folds), pool.map(prepare, range(folds))))
        shapes = sorted({forest_of(p)[1:] for p in grid}, key=lambda shape: (-shape[0], shape[1]))  # slowest first
        for part in pool.map(accuracies, [(shape, fold) for shape in shapes for fold in range(folds)]):
            found |= part
    for part in (part for parts in prepared.values() for part in parts):
        part.unpersist()
    scored = [(*p, sum(found[*forest_of(p), fold] for fold in range(folds)) / folds) for p in grid]
    best = max(range(len(scored)), key=lambda i: (scored[i][4], -i))
    store.save(M.fit(spec_of(*forest_of(grid[best])), split))
    split.release()
    out = [(t, d, s, l, a, i == best) for i, (t, d, s, l, a) in enumerate(scored)]
    return spark.createDataFrame(out, "num_trees int, max_depth int, min_split int, min_leaf int, "
                                      "mean_accuracy double, is_best boolean")
