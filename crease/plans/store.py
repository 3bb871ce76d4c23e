"""Saved models and job outputs of one league store.

Models live under ``<spark.checkpoint.dir>/crease-store/<store id>``, where
the store id is a digest of the tables' location and files, so models fitted
on other tables are never picked up.  Appended rows and streams outlive changes of
the tables: their folder is named after the location alone.  Every save goes to a new folder and is
recorded in a small registry table (one JSON row per save); loading takes the
latest entry of a name.  Nothing is overwritten or deleted.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from crease.plans.modeling import DEFAULT_SEED, MATCH_FOREST, SPECS, ModelSpec, TrainedModel
from crease.plans.trees import Trees
from crease.session import checkpoint_root
from crease.sources.tables import table_path

_REGISTRY_SCHEMA = ("name string, discipline string, path string, params string, train_rows long, "
                    "test_rows long, split_seed long, saved_at timestamp_ntz")


def store_id(spark: SparkSession, root: str, tables: tuple[str, ...] = ("fixtures", "scorecards", "teams",
                                                                        "players", "venues")) -> str:
    """A digest of the tables' files: their paths, sizes and times of change."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([table_path(root, t) for t in tables]).select("path", "length", "modificationTime"))
    total = files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0]
    return hashlib.sha1(f"{root.rstrip('/')} {total}".encode()).hexdigest()[:16]


def lasting_folder(spark: SparkSession, root: str, kind: str) -> str:
    """Where what belongs to a store's location is kept, whatever happens to its tables: appended rows, streams."""
    place = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/crease-store/{place}/{kind}"


def _params_key(spec: ModelSpec) -> str:
    return repr(sorted((k, repr(v)) for k, v in spec.params.items()))


class ModelStore:
    """Save and load fitted models of one league store."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root
        self.base = base or f"{checkpoint_root(spark)}/crease-store/{store_id(spark, root)}"

    @property
    def registry(self) -> str:
        return f"{self.base}/registry"

    def new_folder(self, kind: str) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return f"{self.base}/{kind}/{stamp}-{uuid.uuid4().hex[:8]}"

    def save(self, model: TrainedModel, path: str | None = None) -> str:
        """Write the pipeline (encoding, scaling, trees) and record its discipline."""
        if model.pipeline is None:
            raise ValueError(f"the {model.name} model was never fitted; nothing to save")
        path = path or self.new_folder(model.name)
        model.pipeline.write().save(f"{path}/pipeline")
        if model.trees is not None:
            model.trees.save(self.spark, f"{path}/trees")
        entry = self.spark.createDataFrame(
            [(model.name, model.discipline, path, _params_key(model.spec), model.train_rows, model.test_rows,
              model.split_seed,              dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], _REGISTRY_SCHEMA)
        entry.coalesce(1).write.mode("overwrite").json(f"{path}/meta")
        entry.coalesce(1).write.mode("append").json(self.registry)
        return path

    def save_holdout(self, path: str, metrics: DataFrame) -> DataFrame:
        """Keep a saved model's holdout metrics beside it; returns them as kept."""
        metrics.coalesce(1).write.parquet(f"{path}/holdout")
        return self.spark.read.parquet(f"{path}/holdout")

    def holdout(self, spec: ModelSpec, split_seed: int = DEFAULT_SEED) -> DataFrame | None:
        """(model, metric, value, train_rows, test_rows) of the latest saved model of these settings; None if there is none."""
        path = self.find(spec, split_seed)
        return None if path is None else self.spark.read.parquet(f"{path}/holdout")

    def _entries(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_REGISTRY_SCHEMA).json(self.registry)
        except AnalysisException:
            return None

    def find(self, spec: ModelSpec, split_seed: int = DEFAULT_SEED) -> str | None:
        entries = self._entries()
        if entries is None:
            return None
        hit = (entries.where((F.col("name") == spec.name) & (F.col("params") == _params_key(spec))
                             & (F.col("split_seed") == split_seed))
               .orderBy(F.col("saved_at").desc()).select("path").limit(1).collect())
        return hit[0][0] if hit else None

    def load(self, spec: ModelSpec, path: str | None = None, split_seed: int = DEFAULT_SEED) -> TrainedModel | None:
        path = path or self.find(spec, split_seed)
        if path is None:
            return None
        return load_model(self.spark, path, spec)

    def profiles_folder(self) -> str:
        return self.new_folder("profiles")


def load_model(spark: SparkSession, path: str, spec: ModelSpec | None = None) -> TrainedModel:
    """Load a saved model with its discipline and sizes."""
    meta = spark.read.schema(_REGISTRY_SCHEMA).json(f"{path}/meta").first()
    base = spec or (SPECS | {MATCH_FOREST.name: MATCH_FOREST})[meta["name"]]
    if meta["discipline"] != base.discipline:
        raise ValueError(f"saved model at {path} is for {meta['discipline']}, not {base.discipline}")
    trees = None if base.estimator == "rf_classifier" else Trees.load(spark, f"{path}/trees")
    return TrainedModel(base, PipelineModel.load(f"{path}/pipeline"), meta["train_rows"], meta["test_rows"],
                        meta["split_seed"], trees)
