"""Hourly feature matrix: filled load, calendar fields, price history and regime flag.

Lags and trailing means count rows of a zone's hourly series, not clock hours:
after a missing hour ``lag_24h`` reaches further back in time. The time-based
alternative is :func:`lags_by_time`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wattlane import schemas
from wattlane.functions import calendar, timecols
from wattlane.operators import series

KEY = schemas.KEY
ZONE = "country_code"
TIME = "period_start"

# Longest row lag or trailing frame (one week of hours).
CONTEXT_ROWS = 168
# Rows per window block; each block also holds CONTEXT_ROWS copied rows.
BLOCK_ROWS = 4096
# Width of the time buckets used to number rows and carry the last load.
BUCKET_SECONDS = 30 * 86400


def history(
    hourly: DataFrame, block_rows: int = BLOCK_ROWS, bucket_seconds: int = BUCKET_SECONDS, tasks: int = 0
) -> DataFrame:
    """Add per-zone history columns to the hourly market rows.

    Adds ``load_was_null``, ``load_filled`` (last known load, else 0.0),
    ``lag_24h``, ``lag_168h``, ``price_mean_24h``, ``load_mean_7d`` (frames
    including the row), ``price_mean_24h_past``, ``load_mean_7d_past`` (frames
    ending just before it), and ``_pos``/``_block`` for later numbering. The rows
    are dealt over at least ``tasks`` tasks.
    """
    numbered = _numbered(hourly, bucket_seconds, ["load_mw"], tasks)
    return _windows(series.with_context(numbered, "_pos", CONTEXT_ROWS, block_rows), tasks).where(~F.col("_context")).drop("_context")


def _numbered(hourly: DataFrame, bucket_seconds: int, fill: list[str], tasks: int = 0) -> DataFrame:
    """Rows numbered within their zone, with the last known load."""
    bucket = timecols.truncate_seconds(TIME, bucket_seconds)
    return series.position(hourly, [ZONE], TIME, bucket, fill=fill, tasks=tasks).withColumns(
        {
            "load_was_null": F.col("load_mw").isNull(),
            "load_filled": F.coalesce(F.col("load_mw_ffill"), F.lit(0.0)),
        }
    ).drop("load_mw_ffill")


def _windows(ctx: DataFrame, tasks: int = 0) -> DataFrame:
    """Lags and trailing means of numbered rows dealt into blocks with context."""
    w = Window.partitionBy(ZONE, "_block").orderBy("_pos")
    price = "price_eur_mwh"
    return series.deal(ctx, ZONE, "_block", least=tasks).withColumns(
        {
            "lag_24h": F.lag(price, 24).over(w),
            "lag_168h": F.lag(price, 168).over(w),
            "price_mean_24h": series.trailing_mean(price, 24, w),
            "load_mean_7d": series.trailing_mean("load_filled", 168, w),
            "price_mean_24h_past": series.trailing_mean(price, 24, w, include_current=False),
            "load_mean_7d_past": series.trailing_mean("load_filled", 168, w, include_current=False),
        }
    )


def history_after(hourly: DataFrame, touched: DataFrame, block_rows: int = BLOCK_ROWS,
                  bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """The :func:`history` rows that a change of the hours ``touched`` (zone and time) can have altered.

    A row depends on the ``CONTEXT_ROWS`` rows before it, and each of those on the hour that its filled load comes from,
    however far back. Lags and means are computed only in blocks that hold such a row.
    """
    known = hourly.withColumn("_load_at", F.when(F.col("load_mw").isNotNull(), F.col(TIME)))
    numbered = _numbered(known, bucket_seconds, ["load_mw", "_load_at"])
    for flag, at in (("_here", TIME), ("_filled", "_load_at_ffill")):
        marks = touched.select(ZONE, F.col(TIME).alias(at), F.lit(True).alias(flag)).distinct()
        numbered = numbered.join(marks, [ZONE, at], "left")
    numbered = numbered.withColumn("_altered", F.coalesce("_here", "_filled", F.lit(False)))
    reach = F.array(*[F.floor((F.col("_pos") + ahead) / block_rows) for ahead in (0, CONTEXT_ROWS)])
    blocks = numbered.where("_altered").select(ZONE, F.explode(reach).alias("_block")).distinct()
    ctx = series.with_context(numbered, "_pos", CONTEXT_ROWS, block_rows).join(blocks, [ZONE, "_block"], "left_semi")
    near = Window.partitionBy(ZONE, "_block").orderBy("_pos").rowsBetween(-CONTEXT_ROWS, 0)
    return _windows(ctx).withColumn("_altered", F.max("_altered").over(near)).where(F.col("_altered") & ~F.col("_context"))


def assign_splits(matrix: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Matrix rows with the chronological ``split`` that their position in their zone gives them now."""
    bucket = timecols.truncate_seconds(TIME, bucket_seconds)
    numbered = series.position(matrix, [ZONE], TIME, bucket, pos="_mpos", count="_mn")
    return numbered.select(*schemas.MATRIX_COLUMNS, split_column("_mpos", "_mn").alias("split"))


def matrix_columns() -> list[Column]:
    """The 22 matrix columns from a :func:`history` frame."""
    cal = calendar.calendar_columns(TIME)
    cols: list[Column] = [F.col(ZONE), F.col(TIME), F.col("price_eur_mwh"), F.col("load_filled").alias("load_mw")]
    cols += [F.col(f) for f in schemas.FUELS]
    cols += [cal[c].alias(c) for c in schemas.CALENDAR_COLUMNS]
    cols += [F.col(c) for c in schemas.HISTORY_COLUMNS]
    cols.append(calendar.regime_flag(ZONE, TIME).alias("es_price_cap_flag"))
    return cols


def complete_rows(hist: DataFrame) -> DataFrame:
    """Rows whose price and both lags exist; the windows saw every row before this drop."""
    return hist.where(
        F.col("price_eur_mwh").isNotNull() & F.col("lag_24h").isNotNull() & F.col("lag_168h").isNotNull()
    )


def feature_matrix(hourly: DataFrame) -> DataFrame:
    """The 22-column hourly feature matrix."""
    kept = complete_rows(history(hourly))
    return kept.select(*matrix_columns())


def split_column(pos: str, n: str, ratios: tuple[float, float, float] = schemas.SPLIT_RATIOS) -> Column:
    """Chronological split of row ``pos`` (0-based) of ``n``: train, val, then test as the rest.

    Cut points truncate products computed in double, so n = 90 gives 62/14/14.
    """
    train, val, _ = ratios
    nd = F.col(n).cast("double")
    train_end = F.floor(nd * F.lit(train))
    val_end = F.floor(nd * F.lit(train + val))
    return (
        F.when(F.col(pos) < train_end, F.lit("train"))
        .when(F.col(pos) < val_end, F.lit("val"))
        .otherwise(F.lit("test"))
    )


def matrix_with_split(
    hourly: DataFrame, block_rows: int = BLOCK_ROWS, bucket_seconds: int = BUCKET_SECONDS, tasks: int = 0
) -> DataFrame:
    """The feature matrix plus its chronological ``split`` column.

    Matrix rows are numbered again after the drop, reusing the history blocks
    as buckets, so the split never needs a whole zone in one task.
    """
    kept = complete_rows(history(hourly, block_rows, bucket_seconds, tasks))
    numbered = series.position(kept, [ZONE], TIME, F.col("_block"), pos="_mpos", count="_mn", tasks=tasks)
    return numbered.select(*matrix_columns(), split_column("_mpos", "_mn").alias("split"))


def lags_by_time(hourly: DataFrame, hours: tuple[int, ...] = (24, 168)) -> DataFrame:
    """Price exactly ``h`` clock hours earlier in the same zone, null when that hour has no row."""
    out = hourly.select(*KEY)
    for h in hours:
        earlier = hourly.select(
            ZONE,
            (F.col(TIME) + F.make_interval(hours=F.lit(h))).alias(TIME),
            F.col("price_eur_mwh").alias(f"lag_{h}h_time"),
        )
        out = out.join(earlier, KEY, "left")
    return out


def hourly_gaps(hourly: DataFrame, block_rows: int = BLOCK_ROWS, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Runs of missing hours inside each zone's hourly series: first and last missing hour and their count.

    Consecutive rows are compared inside position blocks that carry the
    previous block's last row, so no task holds a whole zone.
    """
    bucket = timecols.truncate_seconds(TIME, bucket_seconds)
    numbered = series.position(hourly.select(ZONE, TIME), [ZONE], TIME, bucket)
    ctx = series.with_context(numbered, "_pos", 1, block_rows)
    w = Window.partitionBy(ZONE, "_block").orderBy("_pos")
    prev = ctx.withColumn("_prev", F.lag(TIME).over(w)).where(~F.col("_context") & F.col("_prev").isNotNull())
    step = F.unix_seconds(TIME) - F.unix_seconds("_prev")
    gaps = prev.where(step > timecols.SECONDS_PER_HOUR)
    return gaps.select(
        ZONE,
        F.timestamp_seconds(F.unix_seconds("_prev") + timecols.SECONDS_PER_HOUR).alias("gap_start"),
        F.timestamp_seconds(F.unix_seconds(TIME) - timecols.SECONDS_PER_HOUR).alias("gap_end"),
        (step / timecols.SECONDS_PER_HOUR - 1).cast("bigint").alias("missing_hours"),
    )
