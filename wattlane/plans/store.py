"""Stored feature matrix: the full matrix and its train, val and test splits as Parquet.

Layout below the folder: ``full/`` (22 columns) and ``splits/split=<name>/``
(the same 22 columns per split, partitioned by the split name). Each split is
written sorted by zone and time, so reading its files in name order and rows
in file order gives every zone in time order.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlane import schemas
from wattlane.operators import clean, series
from wattlane.operators import features as feature_steps
from wattlane.plans import features
from wattlane.session import fingerprint, fresh_folder, is_complete, path_exists, remove_folder, workspace

#: Makes smaller files of the same rows than Spark's default.
CODEC = "zstd"


@dataclass(frozen=True)
class MatrixFiles:
    root: str

    @property
    def full(self) -> str:
        return f"{self.root}/full"

    @property
    def splits(self) -> str:
        return f"{self.root}/splits"

    def split(self, name: str) -> str:
        return f"{self.splits}/split={name}"


def write_matrix(matrix_with_split: DataFrame, root: str, tasks: int = 0) -> MatrixFiles:
    """Write the splits by at least ``tasks`` tasks, then the full matrix read back from them (overwriting both)."""
    files = MatrixFiles(root)
    ordered = matrix_with_split.repartitionByRange(series.task_count(matrix_with_split, tasks), "split", *schemas.KEY).sortWithinPartitions("split", *schemas.KEY)
    ordered.write.mode("overwrite").partitionBy("split").parquet(files.splits, compression=CODEC)
    spark = matrix_with_split.sparkSession
    for name in schemas.SPLITS:
        if not path_exists(spark, files.split(name)):
            spark.createDataFrame([], schemas.MATRIX).coalesce(1).write.parquet(files.split(name))
    stored = spark.read.parquet(files.splits).select(*schemas.MATRIX_COLUMNS)
    stored.write.mode("overwrite").parquet(files.full, compression=CODEC)
    return files


def _build(spark: SparkSession, source_dir: str, root: str) -> MatrixFiles:
    """Store the matrix of the feeds below ``root``.

    Its steps read the hourly table several times. It is written once for them, as Spark would compute it anew each time.
    """
    hourly = f"{root}/hourly-{uuid.uuid4().hex[:12]}"
    features.hourly_market(spark, source_dir).write.parquet(hourly, compression=CODEC)
    rows = spark.read.schema(schemas.HOURLY).parquet(hourly)
    tasks = clean.tasks_for(rows)
    files = write_matrix(feature_steps.matrix_with_split(rows, tasks=tasks), root, tasks)
    remove_folder(spark, hourly)
    return files


def matrix_version(spark: SparkSession, source_dir: str) -> str:
    """Changes whenever a file that the matrix is built from does."""
    return fingerprint(spark, [f"{source_dir}/{feed}_feed.parquet" for feed in ("price", "load", "generation")])


def build_matrix_files(spark: SparkSession, source_dir: str, root: str | None = None,
                       rebuild: bool = False) -> MatrixFiles:
    """Build the feature matrix from the feeds under ``source_dir`` and store it.

    Reuses a finished earlier build of the same feed files unless ``rebuild``.
    """
    files = MatrixFiles(root or workspace(spark, source_dir, "feature_matrix", matrix_version(spark, source_dir)))
    if not rebuild and is_complete(spark, files.full) and is_complete(spark, files.splits):
        return files
    return _build(spark, source_dir, files.root)


def read_split(spark: SparkSession, files: MatrixFiles, name: str) -> DataFrame | None:
    """One stored split, or None when its folder is missing."""
    path = files.split(name)
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path)


def read_full(spark: SparkSession, files: MatrixFiles) -> DataFrame | None:
    if not path_exists(spark, files.full):
        return None
    return spark.read.parquet(files.full)


def stacked(spark: SparkSession, files: MatrixFiles, names: list[str] | None = None) -> DataFrame | None:
    """The named stored splits stacked, with a ``split`` column; None when none exists."""
    frames = []
    for n in names or schemas.SPLITS:
        df = read_split(spark, files, n)
        if df is not None:
            frames.append(df.withColumn("split", F.lit(n)))
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def feature_matrix(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write the 22-column feature matrix and its splits below ``root`` (default: a new folder); returns the matrix."""
    files = _build(spark, source_dir, root or fresh_folder(spark, source_dir, "matrix"))
    return spark.read.parquet(files.full)
