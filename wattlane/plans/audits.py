"""Audit jobs over the stored feature matrix (see :mod:`wattlane.plans.store`).

Each job builds the stored matrix for ``source_dir`` when it is not there
yet, reads the stored files back, and returns its checks as rows. A missing
file is reported in the rows, never raised, and failing checks never stop a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlane import schemas
from wattlane.operators import audit, profile
from wattlane.plans import store
from wattlane.plans.ingest import raw_load, raw_prices
from wattlane.session import path_exists
from wattlane.sources import feeds

SAMPLE_ROWS = 100_000
SAMPLE_SEED = 42


class StoredSplits:
    """The stored splits of one matrix build, stacked, plus which files exist."""

    def __init__(self, spark: SparkSession, files: store.MatrixFiles):
        self.spark = spark
        self.files = files
        self.present = {s for s in schemas.SPLITS if path_exists(spark, files.split(s))}
        self.full = store.read_full(spark, files)
        stacked = store.stacked(spark, files, [s for s in schemas.SPLITS if s in self.present])
        if stacked is None:
            stacked = spark.createDataFrame([], schemas.MATRIX).withColumn("split", F.lit(None).cast("string"))
        self.stacked = stacked

    def split(self, name: str) -> DataFrame | None:
        return store.read_split(self.spark, self.files, name)

    def split_schemas(self) -> list:
        return [self.split(s).schema for s in schemas.SPLITS if s in self.present]

    def in_stored_order(self) -> DataFrame:
        """Rows with their split rank, file name and row position, for order checks."""
        frames = []
        for i, s in enumerate(schemas.SPLITS):
            df = self.split(s)
            if df is None:
                continue
            frames.append(df.select("country_code", "period_start", F.lit(i).alias("_seq"),
                                    F.col("_metadata.file_name").alias("_file"),
                                    F.col("_metadata.row_index").alias("_row")))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out


def stored(spark: SparkSession, source_dir: str) -> StoredSplits:
    return StoredSplits(spark, store.build_matrix_files(spark, source_dir))


# ------------------------------------------------------------------ checks
def schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected types of six matrix columns against the stored splits."""
    return audit.schema_check(spark, stored(spark, source_dir).split_schemas())


def critical_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls in the columns that must never be null."""
    return audit.critical_nulls(stored(spark, source_dir).stacked)


def extreme_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warning on prices above 2000 or below -500 EUR/MWh."""
    return audit.extreme_values(stored(spark, source_dir).stacked)


def split_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zone: the splits follow each other strictly in time."""
    return audit.split_integrity(stored(spark, source_dir).stacked)


def leakage_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys shared by each pair of stored splits."""
    return audit.leakage(stored(spark, source_dir).stacked)


def row_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """The splits hold as many rows as the full matrix."""
    s = stored(spark, source_dir)
    return audit.row_consistency(s.full, s.stacked)


def target_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean train and test prices."""
    s = stored(spark, source_dir)
    return audit.target_drift(s.stacked, s.present)


def temporal_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest test hour against the latest train hour, over all zones."""
    return audit.temporal_order(stored(spark, source_dir).stacked)


def _verdict(s: StoredSplits) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame, DataFrame]:
    leak = audit.leakage(s.stacked)
    rows = audit.row_consistency(s.full, s.stacked)
    drift = audit.target_drift(s.stacked, s.present)
    order = audit.temporal_order(s.stacked)
    return leak, rows, drift, order, audit.audit_verdict(leak, rows, drift, order)


def audit_verdict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lenient three-of-four and strict verdicts of the split checks."""
    return _verdict(stored(spark, source_dir))[-1]


def split_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four split checks and the lenient verdict as rows with readable details."""
    s = stored(spark, source_dir)
    leak, rows, drift, order, verdict = _verdict(s)
    missing = [n for n in ["full"] + schemas.SPLITS if (n == "full" and s.full is None) or
               (n != "full" and n not in s.present)]
    missing_note = f"; missing files: {', '.join(missing)}" if missing else ""
    details = (
        leak.agg(F.concat_ws(", ", F.collect_list(F.concat_ws("", "first_set", F.lit("/"), "second_set",
                                                                  F.lit("="), "common"))).alias("d"))
        .select(F.lit("leakage").alias("check_name"), F.concat(F.col("d"), F.lit(missing_note)).alias("detail"))
        .unionByName(rows.select(F.lit("row_consistency").alias("check_name"),
                                 F.format_string("full=%s splits=%s difference=%s", "full_rows", "split_rows",
                                                 "difference").alias("detail")))
        .unionByName(drift.select(F.lit("target_drift").alias("check_name"),
                                  F.format_string("train_mean=%s test_mean=%s", "train_mean", "test_mean")
                                  .alias("detail")))
        .unionByName(order.select(F.lit("temporal_order").alias("check_name"),
                                  F.format_string("train_max=%s test_min=%s", F.col("train_max").cast("string"),
                                                  F.col("test_min").cast("string")).alias("detail")))
        .unionByName(verdict.select(F.lit("verdict").alias("check_name"),
                                    F.format_string("%s of 4 checks passed", "checks_passed").alias("detail")))
    )
    checks = [("leakage", "leakage_passed"), ("row_consistency", "rows_passed"), ("target_drift", "drift_passed"),
              ("temporal_order", "order_passed"), ("verdict", "ready")]
    flags = verdict.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(col).alias("passed"), F.col("checks_passed"))
        for name, col in checks
    ])))
    return flags.join(details, "check_name").select("check_name", "passed", "checks_passed", "detail")


def sort_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each zone's stored rows never go back in time."""
    return audit.sort_check(stored(spark, source_dir).in_stored_order())


def feature_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schema, critical nulls, order, target statistics, extreme prices and split order of the stored splits.

    Only split order decides the verdict.
    """
    s = stored(spark, source_dir)
    cols = "check_name string, subject string, observed string, passed boolean, blocking boolean"
    schema_rows = audit.schema_check(spark, s.split_schemas()).select(
        F.lit("schema").alias("check_name"), F.col("column_name").alias("subject"),
        F.coalesce("actual", F.lit("missing")).alias("observed"), (F.col("status") == "match").alias("passed"),
        F.lit(False).alias("blocking"))
    nulls = audit.critical_nulls(s.stacked).where("present").select(
        F.lit("nulls").alias("check_name"), F.col("column_name").alias("subject"),
        F.format_string("%s nulls (%s%%)", "nulls", "pct").alias("observed"), "passed", F.lit(False).alias("blocking"))
    parts = [schema_rows, nulls]
    if s.present:
        parts.append(audit.sort_check(s.in_stored_order()).select(
            F.lit("sorted").alias("check_name"), F.col("country_code").alias("subject"),
            F.col("sorted").cast("string").alias("observed"), F.col("sorted").alias("passed"),
            F.lit(False).alias("blocking")))
    stats = profile.describe({"matrix": s.stacked.select(schemas.LABEL)})
    parts.append(stats.select(
        F.lit("target_stats").alias("check_name"), F.lit(schemas.LABEL).alias("subject"),
        F.format_string("count=%s mean=%s std=%s min=%s median=%s max=%s", "count", "mean", "std", "min", "median",
                        "max").alias("observed"), F.lit(True).alias("passed"), F.lit(False).alias("blocking")))
    parts.append(audit.extreme_values(s.stacked).select(
        F.lit("extreme_prices").alias("check_name"), F.lit(schemas.LABEL).alias("subject"),
        F.format_string("min=%s max=%s", "min_price", "max_price").alias("observed"),
        (~F.col("warning")).alias("passed"), F.lit(False).alias("blocking")))
    order = audit.split_integrity(s.stacked)
    parts.append(order.select(
        F.lit("split_order").alias("check_name"), F.col("country_code").alias("subject"),
        F.format_string("train_max=%s val=[%s, %s] test_min=%s", *[F.col(c).cast("string") for c in
                        ["train_max", "val_min", "val_max", "test_min"]]).alias("observed"),
        "passed", F.lit(True).alias("blocking")))
    parts.append(order.agg(F.coalesce(F.bool_and("passed"), F.lit(True)).alias("passed"),
                           F.count_if(~F.col("passed")).alias("_f")).select(
        F.lit("verdict").alias("check_name"), F.lit("all").alias("subject"),
        F.format_string("%s zones out of order", "_f").alias("observed"), "passed", F.lit(True).alias("blocking")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*[c.split()[0] for c in cols.split(", ")])


def quick_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shape, target nulls and, per zone, where train ends and test starts."""
    s = stored(spark, source_dir)
    matrix = s.full if s.full is not None else s.stacked.drop("split")
    column_count = len(matrix.columns)
    tagged = matrix.select("country_code", F.lit(None).cast("string").alias("split"), "period_start",
                           F.col(schemas.LABEL).isNull().alias("_null"), F.lit(1).alias("_m")).unionByName(
        s.stacked.select("country_code", "split", "period_start", F.lit(False).alias("_null"), F.lit(0).alias("_m")))
    per_zone = tagged.groupBy("country_code").agg(
        F.count_if(F.col("_m") == 1).alias("_rows"),
        F.count_if(F.col("_null") & (F.col("_m") == 1)).alias("_nulls"),
        F.max(F.when(F.col("split") == "train", F.col("period_start"))).alias("train_end"),
        F.min(F.when(F.col("split") == "test", F.col("period_start"))).alias("test_start"),
    ).where(F.col("_rows") > 0)
    from pyspark.sql.window import Window

    everywhere = Window.partitionBy()
    return per_zone.select(
        "country_code",
        F.sum("_rows").over(everywhere).cast("bigint").alias("row_count"),
        F.lit(column_count).cast("int").alias("column_count"),
        F.sum("_nulls").over(everywhere).cast("bigint").alias("target_nulls"),
        "train_end", "test_start",
        F.coalesce(F.col("test_start") >= F.col("train_end"), F.lit(False)).alias("ok"),
    )


# ---------------------------------------------------------- missing values
def _report_inputs(s: StoredSplits) -> dict[str, DataFrame]:
    return {n: df for n in ["train", "test"] if (df := s.split(n)) is not None}


def missing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns with nulls in the stored train and test splits, worst first."""
    report = audit.missing_report(_report_inputs(stored(spark, source_dir)))
    return report.drop("sampled_rows")


def missing_report_sampled(spark: SparkSession, source_dir: str) -> DataFrame:
    """The missing-value report on a seeded sample of at most 100,000 rows per split."""
    inputs = {n: profile.seeded_sample(df, SAMPLE_ROWS, SAMPLE_SEED) if df.count() > SAMPLE_ROWS else df
              for n, df in _report_inputs(stored(spark, source_dir)).items()}
    return audit.missing_report(inputs)


def missing_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per audited split: columns with nulls, total missing cells, clean or review."""
    inputs = _report_inputs(stored(spark, source_dir))
    return audit.missing_summary(audit.missing_report(inputs), list(inputs))


# ------------------------------------------------------------ raw tables
def key_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (zone, time) keys shared by the raw price and load tables, both ways."""
    prices = raw_prices(feeds.read_prices(spark, source_dir))
    load = raw_load(feeds.read_load(spark, source_dir))
    return audit.key_overlap(prices, load, "prices", "load").unionByName(
        audit.key_overlap(load, prices, "load", "prices"))
