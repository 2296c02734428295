"""The run history and the version log of the models: read, extended and resolved.

Both are tables in a registry folder. They start as copies of the landed tables ``training_runs`` and ``model_versions``
and only ever grow, so later jobs see the runs and versions that earlier ones added. A third table, ``saved_models``,
lists the runs whose model was stored and can be loaded; landed runs are records only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlane import schemas
from wattlane.operators import registry
from wattlane.session import fresh_folder, is_complete
from wattlane.sources import feeds

LOGS = {"training_runs": schemas.TRAINING_RUNS, "model_versions": schemas.MODEL_VERSIONS, "saved_models": schemas.SAVED_MODELS}


def runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds.read_table(spark, source_dir, "training_runs")


def versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds.read_table(spark, source_dir, "model_versions")


def open_registry(spark: SparkSession, source_dir: str, folder: str | None = None) -> str:
    """The registry folder (default: a new one), filled from the landed tables where it holds none yet."""
    folder = folder or fresh_folder(spark, source_dir, "registry")
    for name, landed in (("training_runs", runs), ("model_versions", versions)):
        if not is_complete(spark, f"{folder}/{name}"):
            landed(spark, source_dir).select(*LOGS[name].names).write.mode("overwrite").parquet(f"{folder}/{name}")
    return folder


def read_log(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a registry folder, empty if nothing was ever added."""
    path = f"{folder}/{name}"
    return spark.read.schema(LOGS[name]).parquet(path) if is_complete(spark, path) else spark.createDataFrame([], LOGS[name])


def append(rows: DataFrame, folder: str, name: str) -> None:
    """Add rows to one table of a registry folder."""
    rows.select(*LOGS[name].names).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def promote(spark: SparkSession, folder: str) -> DataFrame:
    """Append the experiment's best run as the new champion version; returns that row, or none without runs."""
    staged = f"{folder}/promotions/{uuid.uuid4().hex[:12]}"
    registry.next_champion(read_log(spark, folder, "training_runs"), read_log(spark, folder, "model_versions"),
                           schemas.EXPERIMENT, schemas.MODEL_NAME).write.parquet(staged)
    appended = spark.read.parquet(staged)
    append(appended, folder, "model_versions")
    return appended


def resolve_saved(spark: SparkSession, folder: str) -> DataFrame:
    """The model to score with among the runs with a stored model: at most one row, see :func:`registry.resolve`."""
    saved = read_log(spark, folder, "saved_models").select("run_id")
    kept = read_log(spark, folder, "training_runs").join(saved, "run_id", "left_semi")
    return registry.resolve(kept, read_log(spark, folder, "model_versions"), schemas.EXPERIMENT, schemas.MODEL_NAME)


# ------------------------------------------------------------------ jobs
def best_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per experiment, the run with the lowest test RMSE over its history."""
    return registry.best_run(runs(spark, source_dir))


def run_history(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Training runs with flattened parameters and metrics, duration and rank: those of a registry folder, else the landed ones."""
    return registry.run_history(read_log(spark, folder, "training_runs") if folder else runs(spark, source_dir))


def promote_champion(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Register the forecasting experiment's best run as a new champion version.

    The version log of the registry ``folder`` (default: a new one) grows by one row with every call; earlier versions
    stay as they are. Returns the appended row.
    """
    return promote(spark, open_registry(spark, source_dir, folder))


def resolve_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """The model to score with: current champion, else the best run; fails when neither has a model."""
    chosen = registry.resolve(runs(spark, source_dir), versions(spark, source_dir), schemas.EXPERIMENT,
                              schemas.MODEL_NAME)
    if chosen.isEmpty():
        raise LookupError(f"no model of {schemas.MODEL_NAME!r} resolves: no champion and no best run with a model")
    return chosen.select("model_name", F.col("version").cast("int"), "run_id", "artifact_uri", "source")
