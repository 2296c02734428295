"""Table profiling: shape, missing values, statistics, categories, duplicates, samples.

Every measure of a table is computed in one aggregation pass over it (or one
pass after exploding columns into (column, value) pairs) and unpivoted into
long rows, so profiling a wide table reads it once and nothing but the final
one-row-per-column results ever leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from wattlane.functions import timecols

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
FRACTIONAL = (T.FloatType, T.DoubleType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def category_columns(df: DataFrame) -> list[str]:
    """Text and timestamp columns."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.TimestampType))]


def type_name(dt: T.DataType) -> str:
    """Lower-case simple type name (``bigint``, ``int``, ``timestamp``, ...)."""
    return dt.simpleString()


def present(df: DataFrame, c: str) -> Column:
    """``c`` with NaN treated as missing (null)."""
    dt = df.schema[c].dataType
    if isinstance(dt, FRACTIONAL):
        return F.when(~F.isnan(F.col(c)), F.col(c))
    return F.col(c)


def _unpivot(one_row: DataFrame, table: str, per_column: dict[str, dict[str, str]]) -> DataFrame:
    """Turn a one-row aggregate into one row per column.

    ``per_column`` maps a column name to {output field: aggregate column}.
    """
    structs = [
        F.struct(F.lit(col).alias("column_name"), *[F.col(src).alias(dst) for dst, src in fields.items()])
        for col, fields in per_column.items()
    ]
    out = one_row.select(F.inline(F.array(*structs)))
    return out.select(F.lit(table).alias("table_name"), "*")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, column count, names and types of each table."""
    frames = []
    for name, df in tables.items():
        names = [f.name for f in df.schema.fields]
        types = [type_name(f.dataType) for f in df.schema.fields]
        frames.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(len(names)).cast("int").alias("column_count"),
                F.array(*[F.lit(n) for n in names]).alias("column_names"),
                F.array(*[F.lit(t) for t in types]).alias("column_types"),
            )
        )
    return _union(frames)


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing values (null, and NaN in floating columns) per column and their percentage."""
    frames = []
    for name, df in tables.items():
        cols = df.columns
        aggs = [F.count(F.lit(1)).alias("_n")] + [
            F.count_if(present(df, c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)
        ]
        one = df.agg(*aggs)
        long = _unpivot(one, name, {c: {"missing": f"_m{i}", "_n": "_n"} for i, c in enumerate(cols)})
        frames.append(long)
    out = _union(frames)
    pct = F.when(F.col("_n") > 0, F.round(F.col("missing") * 100.0 / F.col("_n"), 2)).otherwise(F.lit(0.0))
    return out.select("table_name", "column_name", F.col("missing").cast("bigint"), pct.cast("double").alias("pct"))


def describe(tables: dict[str, DataFrame]) -> DataFrame:
    """Count, missing, mean, sample deviation, min, linear quartiles and max of numeric columns.

    Moments and extremes come from one aggregation pass per table; the exact
    quartiles from :func:`exact_quantiles` over the table's numeric values
    exploded into (column, value) pairs, so no column is ever held whole by one task.
    """
    frames = []
    for name, df in tables.items():
        cols = numeric_columns(df)
        aggs, fields = [], {}
        for i, c in enumerate(cols):
            v = present(df, c).cast("double")
            aggs += [
                F.count(v).alias(f"_c{i}"),
                F.count_if(v.isNull()).alias(f"_z{i}"),
                F.avg(v).alias(f"_a{i}"),
                F.stddev_samp(v).alias(f"_s{i}"),
                F.min(v).alias(f"_lo{i}"),
                F.max(v).alias(f"_hi{i}"),
            ]
            fields[c] = {"count": f"_c{i}", "nulls": f"_z{i}", "mean": f"_a{i}", "std": f"_s{i}",
                         "min": f"_lo{i}", "max": f"_hi{i}"}
        stats = _unpivot(df.agg(*aggs), name, fields)
        pairs = df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), present(df, c).cast("double").alias("_v")) for c in cols])))
        quartiles = exact_quantiles(pairs.where(F.col("_v").isNotNull()), ["column_name"], "_v",
                                    [0.25, 0.5, 0.75])
        frames.append(stats.join(quartiles, "column_name", "left"))
    out = _union(frames)
    return out.select(
        "table_name", "column_name",
        F.col("count").cast("bigint"), F.col("nulls").cast("bigint"),
        "mean", "std", "min",
        F.col("q0").alias("q25"), F.col("q1").alias("median"), F.col("q2").alias("q75"),
        "max",
    )


def numeric_ranges(tables: dict[str, DataFrame]) -> DataFrame:
    """Smallest and largest non-missing value of each numeric column, as double."""
    frames = []
    for name, df in tables.items():
        cols = numeric_columns(df)
        aggs, fields = [], {}
        for i, c in enumerate(cols):
            v = present(df, c).cast("double")
            aggs += [F.min(v).alias(f"_lo{i}"), F.max(v).alias(f"_hi{i}")]
            fields[c] = {"min": f"_lo{i}", "max": f"_hi{i}"}
        frames.append(_unpivot(df.agg(*aggs), name, fields))
    return _union(frames)


def _category_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, _s, _t) triples of the text and timestamp columns, one scan, nulls dropped.

    Text values sit in ``_s`` and timestamps, as epoch microseconds, in
    ``_t``, so grouping works on the raw values and only results are formatted.
    """
    pairs = []
    for c in cols:
        is_time = isinstance(df.schema[c].dataType, T.TimestampType)
        text = F.lit(None).cast("string") if is_time else F.col(c)
        micros = F.unix_micros(F.col(c)) if is_time else F.lit(None).cast("bigint")
        pairs.append(F.struct(F.lit(c).alias("column_name"), text.alias("_s"), micros.alias("_t")))
    exploded = df.select(F.inline(F.array(*pairs)))
    return exploded.where(F.col("_s").isNotNull() | F.col("_t").isNotNull())


def _value_text(c_s: str = "_s", c_t: str = "_t") -> Column:
    return F.coalesce(F.col(c_s), timecols.utc_text(F.timestamp_micros(F.col(c_t))))


def distinct_counts(tables: dict[str, DataFrame], approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct non-null values of each text and timestamp column.

    With ``approximate`` a HyperLogLog++ sketch per column is used, and a
    (country_code, period_start) key count is added.
    """
    frames = []
    for name, df in tables.items():
        cols = category_columns(df)
        if approximate:
            aggs = [F.approx_count_distinct(F.col(c), rsd).alias(f"_d{i}") for i, c in enumerate(cols)]
            fields = {c: {"distinct_values": f"_d{i}"} for i, c in enumerate(cols)}
            if {"country_code", "period_start"} <= set(df.columns):
                key = F.when(
                    F.col("country_code").isNotNull() & F.col("period_start").isNotNull(),
                    F.xxhash64("country_code", "period_start"),
                )
                aggs.append(F.approx_count_distinct(key, rsd).alias("_dk"))
                fields["country_code+period_start"] = {"distinct_values": "_dk"}
            frames.append(_unpivot(df.agg(*aggs), name, fields))
        else:
            pairs = _category_values(df, cols).distinct().select("column_name", F.lit(1).alias("_n"))
            columns = df.sparkSession.createDataFrame([(c, 0) for c in cols], "column_name string, _n int")
            frames.append(
                pairs.union(columns).groupBy("column_name").agg(F.sum("_n").alias("distinct_values"))
                .select(F.lit(name).alias("table_name"), "column_name", "distinct_values")
            )
    out = _union(frames)
    return out.select("table_name", "column_name", F.col("distinct_values").cast("bigint"))


def top_values(tables: dict[str, DataFrame], k: int = 3) -> DataFrame:
    """The ``k`` most frequent non-null values per text and timestamp column; ties by value."""
    frames = []
    for name, df in tables.items():
        pairs = _category_values(df, category_columns(df))
        counted = pairs.groupBy("column_name", "_s", "_t").agg(F.count(F.lit(1)).alias("count"))
        w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("_t"), F.asc("_s"))
        ranked = counted.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        frames.append(ranked.select(F.lit(name).alias("table_name"), "column_name",
                                    F.col("rank").cast("int"), _value_text().alias("value"),
                                    F.col("count").cast("bigint")))
    return _union(frames)


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows repeating an earlier identical row (null equals null, NaN equals NaN)."""
    frames = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_k"))
        frames.append(
            groups.agg(F.coalesce(F.sum("_k"), F.lit(0)).alias("row_count"), F.count(F.lit(1)).alias("_d")).select(
                F.lit(name).alias("table_name"),
                F.col("row_count").cast("bigint"),
                (F.col("row_count") - F.col("_d")).cast("bigint").alias("duplicates"),
            )
        )
    return _union(frames)


def approx_quantiles(
    tables: dict[str, DataFrame], values: dict[str, str], group: str = "country_code", accuracy: int = 10000
) -> DataFrame:
    """Exact count, min and max and approximate quartiles of a value column per group."""
    frames = []
    for name, df in tables.items():
        v = present(df, values[name]).cast("double")
        rows = df.select(F.col(group), v.alias("_v")).where(F.col("_v").isNotNull())
        agg = rows.groupBy(group).agg(
            F.count("_v").alias("count"),
            F.min("_v").alias("min"),
            F.percentile_approx("_v", [0.25, 0.5, 0.75], accuracy).alias("_q"),
            F.max("_v").alias("max"),
        )
        frames.append(agg.select(
            F.lit(name).alias("table_name"), F.col(group), F.col("count").cast("bigint"), "min",
            F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"), "max",
        ))
    return _union(frames)


def seeded_sample(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement: the ``n`` rows with the smallest seeded hash.

    The choice depends only on the rows and the seed, not on partitioning;
    ties between different rows are broken by the row values. 64-bit row
    hashes are close to uniform, so a hash threshold sized for a little more
    than ``n`` rows is computed from the row count first and only rows below
    it reach the final ordering: that merge holds about ``n`` rows however
    many partitions the table has. The threshold is widened in the rare case
    it admits fewer than ``n`` rows.
    """
    cols = df.columns
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]))
    total = hashed.count()
    if n >= total:
        return df
    share = min(1.0, (n + 6 * n ** 0.5 + 100) / total)
    while True:
        bound = int(-(2 ** 63) + share * (2 ** 64 - 1))
        kept = hashed.where(F.col("_h") <= F.lit(bound)) if share < 1.0 else hashed
        if share >= 1.0 or kept.count() >= n:
            break
        share = min(1.0, share * 2)
    return kept.orderBy("_h", *cols).limit(n).drop("_h")


def first_rows(df: DataFrame, order: list[str], n: int = 5, pos: str = "row_pos") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from 1."""
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias(pos), *df.columns)


def exact_quantiles(values: DataFrame, by: list[str], value: str, probs: list[float], buckets: int = 128
                    ) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per group, without a whole group in one task.

    The quantile ``p`` of ``n`` sorted values sits at position ``(n - 1) * p``
    from 0, between its neighbours in proportion. Distinct values are counted
    (a distributed aggregation), cut into ``buckets`` ranges by sketch
    boundaries over the distinct values, and a per-bucket count table gives each bucket's first rank.
    Only the buckets holding the needed ranks are ordered, each in its own
    window task. Output: ``by`` columns and ``q0, q1, ...`` in ``probs`` order.
    """
    v = F.col(value)
    freq = values.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    # Boundaries balance distinct values per bucket, which is what bounds a window task.
    edges = freq.groupBy(*by).agg(
        F.percentile_approx(v, [i / buckets for i in range(1, buckets)], 1000).alias("_edges"),
        F.sum("_c").alias("_n"))
    n1 = F.col("_n") - 1
    positions = [n1.cast("double") * F.lit(p) for p in probs]
    ranks = []
    for pos in positions:
        lo = F.floor(pos)
        ranks += [lo, F.least(lo + 1, n1)]
    edges = edges.withColumn("_ranks", F.array(*[r.cast("bigint") for r in ranks]))
    bucketed = freq.join(edges.select(*by, "_edges"), by).withColumn(
        "_b", F.size(F.filter(F.col("_edges"), lambda x: x < v))).drop("_edges")
    per_bucket = bucketed.groupBy(*by, "_b").agg(F.sum("_c").alias("_bc"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_off", F.coalesce(F.sum("_bc").over(before), F.lit(0)))
    needed = per_bucket.join(edges.select(*by, "_ranks"), by).where(
        F.exists("_ranks", lambda r: (r >= F.col("_off")) & (r < F.col("_off") + F.col("_bc"))))
    inside = bucketed.join(needed.select(*by, "_b", "_off", "_ranks"), [*by, "_b"])
    upto = Window.partitionBy(*by, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    covered = inside.withColumn("_end", F.col("_off") + F.sum("_c").over(upto) - 1).withColumn(
        "_start", F.col("_end") - F.col("_c") + 1)
    hits = covered.select(*by, v.alias("_v"), F.explode(F.filter(
        "_ranks", lambda r: (r >= F.col("_start")) & (r <= F.col("_end")))).alias("_rank"))
    at_rank = hits.groupBy(*by, "_rank").agg(F.first("_v").alias("_v"))
    joined = at_rank.join(edges.select(*by, "_n"), by)
    aggs = []
    for i, pos in enumerate(positions):
        lo_rank = F.floor(pos).cast("bigint")
        hi_rank = F.least(lo_rank + 1, n1).cast("bigint")
        lo_v = F.max(F.when(F.col("_rank") == lo_rank, F.col("_v")))
        hi_v = F.max(F.when(F.col("_rank") == hi_rank, F.col("_v")))
        frac = F.max(pos - F.floor(pos))
        aggs.append((lo_v + (hi_v - lo_v) * frac).alias(f"q{i}"))
    return joined.groupBy(*by).agg(*aggs)
