"""Run history and model registry as tables.

``training_runs`` holds one row per training run with its parameters,
metrics and model location; ``model_versions`` is an append log of model
registrations where the largest version carrying an alias holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def best_first(metric: Column | str = "metrics.test_rmse") -> list[Column]:
    """Run order: metric ascending with missing values last, then run_id."""
    m = F.col(metric) if isinstance(metric, str) else metric
    return [m.asc_nulls_last(), F.col("run_id").asc()]


def best_run(runs: DataFrame, metric: str = "metrics.test_rmse") -> DataFrame:
    """Per experiment, the run with the lowest metric over its whole history."""
    w = Window.partitionBy("experiment").orderBy(*best_first(metric))
    ranked = runs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return ranked.select("experiment", "run_id", "run_name", "status",
                         F.col(metric).alias("test_rmse"), "artifact_uri")


def run_history(runs: DataFrame, ranges: int = 64) -> DataFrame:
    """Runs with flattened parameters and metrics, duration and rank by test RMSE.

    An experiment may hold most runs, so its metrics are cut into ``ranges`` and ranked range by range; the number of runs
    in the better ranges is added.
    """
    metric = F.col("metrics.test_rmse")
    span = runs.groupBy("experiment").agg(F.min(metric).alias("_low"), F.max(metric).alias("_high"))
    place = F.when(F.col("_high") > F.col("_low"), F.floor((metric - F.col("_low")) / (F.col("_high") - F.col("_low")) * ranges)).otherwise(0)
    dealt = runs.join(span, runs.experiment.eqNullSafe(span.experiment)).drop(span.experiment).withColumn(
        "_range", F.when(metric.isNull(), ranges + 1).otherwise(place))
    before = Window.partitionBy("experiment").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    better = dealt.groupBy("experiment", "_range").agg(F.count("*").alias("_n")).select(
        F.col("experiment").alias("_e"), F.col("_range").alias("_r"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_better"))
    dealt = dealt.join(better, F.col("experiment").eqNullSafe(F.col("_e")) & (F.col("_range") == F.col("_r")))
    w = Window.partitionBy("experiment", "_range").orderBy(*best_first())
    duration = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1e6)
    return dealt.select(
        "run_id", "experiment", "run_name", "status", "started_at",
        duration.cast("double").alias("duration_s"),
        F.col("params.learning_rate").alias("learning_rate"),
        F.col("metrics.test_rmse").alias("test_rmse"),
        F.col("metrics.test_mae").alias("test_mae"),
        F.col("metrics.test_r2").alias("test_r2"),
        F.col("metrics.test_mape").alias("test_mape"),
        (F.col("_better") + F.row_number().over(w)).cast("int").alias("rank"),
    )


def next_champion(runs: DataFrame, versions: DataFrame, experiment: str, model_name: str,
                  alias: str = "champion") -> DataFrame:
    """The registration that promotes the experiment's best run: empty when it has no runs."""
    best = best_run(runs.where(F.col("experiment") == F.lit(experiment))).select("run_id")
    top = versions.where(F.col("model_name") == F.lit(model_name)).agg(F.max("version").alias("_v"))
    tagged = best.select("run_id", F.lit(None).cast("int").alias("_v")).unionByName(
        top.select(F.lit(None).cast("string").alias("run_id"), "_v"))
    one = tagged.agg(F.max("run_id").alias("run_id"), F.max("_v").alias("_v")).where(F.col("run_id").isNotNull())
    return one.select(
        F.lit(model_name).alias("model_name"),
        (F.coalesce(F.col("_v"), F.lit(0)) + 1).cast("int").alias("version"),
        "run_id",
        F.lit(alias).alias("alias"),
        F.current_timestamp().alias("registered_at"),
    )


def current_holder(versions: DataFrame, model_name: str, alias: str = "champion") -> DataFrame:
    """The version currently holding ``alias``: the largest version carrying it."""
    held = versions.where((F.col("model_name") == F.lit(model_name)) & (F.col("alias") == F.lit(alias)))
    return held.agg(F.max_by("run_id", "version").alias("run_id"), F.max("version").alias("version")).where(
        F.col("version").isNotNull())


def resolve(runs: DataFrame, versions: DataFrame, experiment: str, model_name: str,
            usable: Column | None = None) -> DataFrame:
    """The model to score with, as at most one row: champion (``registry``), else best run (``run``).

    ``usable`` marks runs whose model can be loaded; by default a run is
    usable when it names an artifact.
    """
    usable = usable if usable is not None else F.col("artifact_uri").isNotNull()
    marked = runs.withColumn("_usable", usable)
    champ = current_holder(versions, model_name).join(
        marked.where("_usable").select("run_id", "artifact_uri"), "run_id").select(
        F.lit(1).alias("_priority"), F.col("version").cast("int").alias("version"), "run_id", "artifact_uri",
        F.lit("registry").alias("source"))
    exp = marked.where(F.col("experiment") == F.lit(experiment))
    w = Window.partitionBy("experiment").orderBy(*best_first())
    best = exp.withColumn("_r", F.row_number().over(w)).where((F.col("_r") == 1) & F.col("_usable")).select(
        F.lit(2).alias("_priority"), F.lit(None).cast("int").alias("version"), "run_id", "artifact_uri",
        F.lit("run").alias("source"))
    both = champ.unionByName(best)
    first = both.agg(F.min_by(F.struct("version", "run_id", "artifact_uri", "source"), "_priority").alias("m"))
    return first.where(F.col("m").isNotNull()).select(
        F.lit(model_name).alias("model_name"), "m.version", "m.run_id", "m.artifact_uri", "m.source")
