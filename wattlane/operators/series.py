"""Row-based window features of long keyed series without whole-key tasks.

A window partitioned by zone alone puts a zone's entire history in one task.
Here a series is cut into bounded buckets instead:

* :func:`position` numbers each row within its key. Rows are grouped into
  time buckets; a small per-(key, bucket) count table, whose size depends on
  the time span and not on the row count, yields each bucket's offset, and a
  window over (key, bucket) numbers the rows inside it. The same pass carries
  the last non-null value of a column across buckets for forward filling.
* :func:`with_context` groups rows into blocks of consecutive positions and
  copies the last ``context`` rows of each block into the next, so lags and
  trailing frames of up to ``context`` rows are exact inside a block window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def task_count(rows: DataFrame, least: int = 0) -> int:
    """The session's number of shuffle partitions, or ``least`` if that is more."""
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), least)


def deal(rows: DataFrame, *columns: str, least: int = 0) -> DataFrame:
    """Hash-partition rows over :func:`task_count` tasks.

    Adaptive execution merges partitions by their compressed size. Hourly series compress so well that it would put
    millions of rows into one task; it leaves a named number of partitions alone.
    """
    return rows.repartition(task_count(rows, least), *columns)


def position(
    df: DataFrame,
    key: list[str],
    order: str,
    bucket: Column,
    fill: list[str] | None = None,
    pos: str = "_pos",
    count: str = "_n",
    tasks: int = 0,
) -> DataFrame:
    """Add ``pos`` (0-based rank of ``order`` within the key) and ``count`` (rows of the key).

    ``order`` must be unique within a key. For each column in ``fill`` a column
    ``<name>_ffill`` holds the latest non-null value at or before the row in
    the key (null when there is none). The rows are dealt over at least ``tasks`` tasks.
    """
    fill = fill or []
    rows = df.withColumn("_bucket", bucket)
    last_aggs = [
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_last_{c}") for c in fill
    ]
    per_bucket = rows.groupBy(*key, "_bucket").agg(F.count(F.lit(1)).alias("_rows"), *last_aggs)
    before = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(
        *key,
        "_bucket",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy(*key)).alias(count),
        *[F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_carry_{c}") for c in fill],
    )
    joined = deal(rows, *key, "_bucket", least=tasks).join(carried, [*key, "_bucket"])
    inside = Window.partitionBy(*key, "_bucket").orderBy(order)
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    cols = {pos: F.col("_offset") + F.row_number().over(inside) - 1}
    for c in fill:
        cols[f"{c}_ffill"] = F.coalesce(
            F.col(c), F.last(c, ignorenulls=True).over(upto), F.col(f"_carry_{c}")
        )
    out = joined.withColumns(cols)
    return out.drop("_bucket", "_offset", *[f"_carry_{c}" for c in fill])


def with_context(df: DataFrame, pos: str, context: int, block: int) -> DataFrame:
    """Assign rows to blocks of ``block`` positions, copying each block's last ``context`` rows into the next.

    Adds ``_block`` and ``_context`` (true on copies). Filter ``~_context``
    after computing windows over ``partitionBy(key, "_block").orderBy(pos)``.
    """
    if block < context:
        raise ValueError("block must hold at least the context rows")
    own = F.floor(F.col(pos) / block)
    blocks = F.when(F.pmod(F.col(pos), F.lit(block)) >= block - context, F.array(own, own + 1)).otherwise(
        F.array(own)
    )
    out = df.withColumn("_block", F.explode(blocks))
    return out.withColumn("_context", F.col("_block") != F.floor(F.col(pos) / block))


def trailing_mean(value: str, rows: int, w, include_current: bool = True) -> Column:
    """Mean of ``value`` over the ``rows`` rows ending at (or just before) the row; null unless all are non-null."""
    frame = w.rowsBetween(1 - rows, 0) if include_current else w.rowsBetween(-rows, -1)
    return F.when(F.count(value).over(frame) == rows, F.avg(value).over(frame))
