"""Audits of the stored feature matrix and its splits.

Inputs are the stored splits stacked into one frame with a ``split`` column
(a missing split simply has no rows) plus the names of the splits that exist.
Every check is one aggregation over that frame, so an audit reads each file
once; results are small typed frames, one row per check subject.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from wattlane import schemas
from wattlane.operators.profile import NUMERIC

KEY = schemas.KEY
TS = "period_start"
PRICE = "price_eur_mwh"


def _in(split: str) -> Column:
    return F.col("split") == F.lit(split)


def _pct(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, F.round(part * 100.0 / whole, 2)).otherwise(F.lit(0.0)).cast("double")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ------------------------------------------------------------ schema, nulls
def schema_check(spark: SparkSession, stored: list[T.StructType]) -> DataFrame:
    """Expected column types against the schemas of all stored splits: match, mismatch or missing.

    Where splits differ in a column's type, ``actual`` lists every type and the column is a mismatch.
    """
    rows = []
    for name, expected in schemas.EXPECTED_TYPES:
        types = {f.dataType.simpleString() for schema in stored for f in schema if f.name == name}
        actual = ", ".join(sorted(types)) or None
        status = "missing" if actual is None else ("match" if actual == expected else "mismatch")
        rows.append((name, expected, actual, status))
    return spark.createDataFrame(rows, "column_name string, expected string, actual string, status string")


def critical_nulls(stacked: DataFrame, columns: list[str] = schemas.CRITICAL_COLUMNS) -> DataFrame:
    """Null count and percentage of the columns that must never be null."""
    have = [c for c in columns if c in stacked.columns]
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count_if(F.col(c).isNull()).alias(f"_z{i}")
                                              for i, c in enumerate(have)]
    one = stacked.agg(*aggs)
    structs = []
    for c in columns:
        if c in have:
            z = F.col(f"_z{have.index(c)}")
            structs.append(F.struct(F.lit(c).alias("column_name"), F.lit(True).alias("present"),
                                    z.cast("bigint").alias("nulls"), _pct(z, F.col("_n")).alias("pct"),
                                    (z == 0).alias("passed")))
        else:
            structs.append(F.struct(F.lit(c).alias("column_name"), F.lit(False).alias("present"),
                                    F.lit(None).cast("bigint").alias("nulls"),
                                    F.lit(None).cast("double").alias("pct"), F.lit(False).alias("passed")))
    return one.select(F.inline(F.array(*structs)))


def extreme_values(stacked: DataFrame, high: float = schemas.EXTREME_PRICE_HIGH,
                   low: float = schemas.EXTREME_PRICE_LOW) -> DataFrame:
    """Smallest and largest price and whether either passes the warning bounds."""
    one = stacked.agg(F.min(PRICE).alias("min_price"), F.max(PRICE).alias("max_price"))
    warn = F.coalesce((F.col("max_price") > high) | (F.col("min_price") < low), F.lit(False))
    return one.select(F.col("min_price").cast("double"), F.col("max_price").cast("double"), warn.alias("warning"))


# ------------------------------------------------------------ split order
def split_integrity(stacked: DataFrame) -> DataFrame:
    """Per zone: train ends strictly before val starts, val strictly before test."""
    agg = stacked.groupBy("country_code").agg(
        F.max(F.when(_in("train"), F.col(TS))).alias("train_max"),
        F.min(F.when(_in("val"), F.col(TS))).alias("val_min"),
        F.max(F.when(_in("val"), F.col(TS))).alias("val_max"),
        F.min(F.when(_in("test"), F.col(TS))).alias("test_min"),
    )
    ok = F.coalesce((F.col("train_max") < F.col("val_min")) & (F.col("val_max") < F.col("test_min")), F.lit(False))
    return agg.withColumn("passed", ok)


def temporal_order(stacked: DataFrame) -> DataFrame:
    """Across all zones at once: the earliest test hour is not before the latest train hour."""
    one = stacked.agg(
        F.max(F.when(_in("train"), F.col(TS))).alias("train_max"),
        F.min(F.when(_in("test"), F.col(TS))).alias("test_min"),
    )
    return one.withColumn("passed", F.coalesce(F.col("test_min") >= F.col("train_max"), F.lit(False)))


def leakage(stacked: DataFrame, pairs=(("train", "val"), ("train", "test"), ("val", "test"))) -> DataFrame:
    """Distinct (zone, time) keys shared by each pair of splits, and their share of the second split."""
    names = sorted({s for p in pairs for s in p})
    member = stacked.groupBy(*KEY).agg(*[F.max(_in(s).cast("int")).alias(f"_in_{s}") for s in names])
    aggs = [F.count_if(F.col(f"_in_{s}") == 1).alias(f"_k_{s}") for s in names]
    aggs += [F.count_if((F.col(f"_in_{a}") == 1) & (F.col(f"_in_{b}") == 1)).alias(f"_c_{a}_{b}") for a, b in pairs]
    one = member.agg(*aggs)
    structs = [
        F.struct(F.lit(a).alias("first_set"), F.lit(b).alias("second_set"),
                 F.col(f"_c_{a}_{b}").cast("bigint").alias("common"),
                 _pct(F.col(f"_c_{a}_{b}"), F.col(f"_k_{b}")).alias("pct"))
        for a, b in pairs
    ]
    return one.select(F.inline(F.array(*structs)))


def key_overlap(first: DataFrame, second: DataFrame, first_name: str, second_name: str) -> DataFrame:
    """Distinct keys common to two tables, and that count as a percentage of the second's keys."""
    tagged = first.select(*KEY, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        second.select(*KEY, F.lit(0).alias("_a"), F.lit(1).alias("_b")))
    member = tagged.groupBy(*KEY).agg(F.max("_a").alias("_a"), F.max("_b").alias("_b"))
    one = member.agg(F.count_if((F.col("_a") == 1) & (F.col("_b") == 1)).alias("_c"),
                     F.count_if(F.col("_b") == 1).alias("_k"))
    return one.select(F.lit(first_name).alias("first_set"), F.lit(second_name).alias("second_set"),
                      F.col("_c").cast("bigint").alias("common"), _pct(F.col("_c"), F.col("_k")).alias("pct"))


def row_consistency(full: DataFrame | None, stacked: DataFrame) -> DataFrame:
    """Rows of the three splits together against the rows of the full matrix."""
    parts = stacked.select(F.lit(0).alias("_full"))
    if full is not None:
        parts = parts.unionByName(full.select(F.lit(1).alias("_full")))
    one = parts.agg(F.count_if(F.col("_full") == 1).alias("_f"), F.count_if(F.col("_full") == 0).alias("_s"))
    if full is None:
        return one.select(F.lit(None).cast("bigint").alias("full_rows"), F.col("_s").cast("bigint").alias("split_rows"),
                          F.lit(None).cast("bigint").alias("difference"), F.lit(None).cast("boolean").alias("passed"))
    diff = (F.col("_s") - F.col("_f")).cast("bigint")
    return one.select(F.col("_f").cast("bigint").alias("full_rows"), F.col("_s").cast("bigint").alias("split_rows"),
                      diff.alias("difference"), (diff == 0).alias("passed"))


def target_drift(stacked: DataFrame, present: set[str]) -> DataFrame:
    """Mean train and test price; passes whenever both splits exist."""
    one = stacked.agg(F.avg(F.when(_in("train"), F.col(PRICE))).alias("train_mean"),
                      F.avg(F.when(_in("test"), F.col(PRICE))).alias("test_mean"))
    both = "train" in present and "test" in present
    return one.select("train_mean", "test_mean", (F.col("test_mean") - F.col("train_mean")).alias("difference"),
                      F.lit(both).alias("passed"))


def audit_verdict(leak: DataFrame, rows: DataFrame, drift: DataFrame, order: DataFrame) -> DataFrame:
    """Lenient verdict (at least three of four checks) and a strict all-pass verdict."""
    checks = _union([
        leak.agg(F.coalesce(F.bool_and(F.col("common") == 0), F.lit(True)).alias("passed"))
        .select(F.lit("leakage").alias("check"), "passed"),
        rows.select(F.lit("rows").alias("check"), F.coalesce("passed", F.lit(False)).alias("passed")),
        drift.select(F.lit("drift").alias("check"), "passed"),
        order.select(F.lit("order").alias("check"), "passed"),
    ])
    flags = {c: F.coalesce(F.max(F.when(F.col("check") == c, F.col("passed"))), F.lit(False)) for c in
             ["leakage", "rows", "drift", "order"]}
    one = checks.agg(*[v.alias(f"{k}_passed") for k, v in flags.items()])
    n = sum(F.col(f"{k}_passed").cast("int") for k in flags)
    return one.select("*", n.cast("int").alias("checks_passed")).withColumns(
        {"ready": F.col("checks_passed") >= 3, "strict_ready": F.col("checks_passed") == 4})


# ------------------------------------------------------------ sort order
def sort_check(ordered: DataFrame) -> DataFrame:
    """Whether each zone's rows never go back in time in stored order.

    ``ordered`` has ``_seq`` (split rank), ``_file`` and ``_row`` giving the
    stored order. Order inside each file is checked with a window per (zone,
    file); order across files with a window over one row per (zone, file).
    """
    w = Window.partitionBy("country_code", "_seq", "_file").orderBy("_row")
    inner = ordered.withColumn("_back", F.col(TS) < F.lag(TS).over(w))
    per_file = inner.groupBy("country_code", "_seq", "_file").agg(
        F.coalesce(F.bool_or("_back"), F.lit(False)).alias("_back"),
        F.min_by(TS, "_row").alias("_first"),
        F.max_by(TS, "_row").alias("_last"),
        F.count(F.lit(1)).alias("_rows"),
    )
    files = Window.partitionBy("country_code").orderBy("_seq", "_file")
    across = per_file.withColumn("_jump", F.col("_first") < F.lag("_last").over(files))
    return across.groupBy("country_code").agg(
        (~(F.bool_or("_back") | F.coalesce(F.bool_or("_jump"), F.lit(False)))).alias("sorted"),
        F.sum("_rows").cast("bigint").alias("row_count"),
    )


# ------------------------------------------------------------ missing values
def missing_report(datasets: dict[str, DataFrame], top: int = 5, sampled: dict[str, DataFrame] | None = None
                   ) -> DataFrame:
    """Columns with nulls per dataset, worst first, with mean and deviation of the worst numeric ones."""
    frames = []
    for name, df in datasets.items():
        cols = df.columns
        numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)}
        aggs = [F.count(F.lit(1)).alias("_n")]
        fields = []
        for i, c in enumerate(cols):
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"_z{i}"))
            if c in numeric:
                aggs += [F.avg(F.col(c).cast("double")).alias(f"_a{i}"),
                         F.stddev_samp(F.col(c).cast("double")).alias(f"_s{i}")]
            mean = F.col(f"_a{i}") if c in numeric else F.lit(None).cast("double")
            std = F.col(f"_s{i}") if c in numeric else F.lit(None).cast("double")
            fields.append(F.struct(F.lit(c).alias("column_name"), F.col(f"_z{i}").alias("missing"),
                                   F.lit(c in numeric).alias("_numeric"), mean.alias("mean"), std.alias("std")))
        one = df.agg(*aggs)
        long = one.select(F.col("_n"), F.inline(F.array(*fields))).where(F.col("missing") > 0)
        frames.append(long.select(F.lit(name).alias("dataset"), "*"))
    out = _union(frames)
    by_rank = Window.partitionBy("dataset").orderBy(F.desc("missing"), F.asc("column_name"))
    numeric_rank = Window.partitionBy("dataset", "_numeric").orderBy(F.desc("missing"), F.asc("column_name"))
    out = out.withColumns({"rank": F.row_number().over(by_rank).cast("int"),
                           "_nrank": F.row_number().over(numeric_rank)})
    keep = F.col("_numeric") & (F.col("_nrank") <= top)
    return out.select(
        "dataset", "column_name", F.col("_n").cast("bigint").alias("sampled_rows"),
        F.col("missing").cast("bigint"), _pct(F.col("missing"), F.col("_n")).alias("pct"), "rank",
        F.when(keep, F.col("mean")).alias("mean"), F.when(keep, F.col("std")).alias("std"),
    )


def missing_summary(report: DataFrame, datasets: list[str]) -> DataFrame:
    """Per dataset: columns with nulls, total missing cells, clean or review."""
    base = report.sparkSession.createDataFrame([(d,) for d in datasets], "dataset string")
    per = report.groupBy("dataset").agg(F.count(F.lit(1)).cast("int").alias("cols_with_nulls"),
                                        F.sum("missing").cast("bigint").alias("total_missing"))
    out = base.join(per, "dataset", "left").select(
        "dataset", F.coalesce("cols_with_nulls", F.lit(0)).cast("int").alias("cols_with_nulls"),
        F.coalesce("total_missing", F.lit(0)).cast("bigint").alias("total_missing"))
    return out.withColumn("status", F.when(F.col("total_missing") == 0, "clean").otherwise("review"))
