"""Cleaning and merging of feed deliveries.

A feed row belongs to a delivery (one fetch of one zone and window) and to an
ingest run. Cleaning runs in this order:

1. within a delivery keep the first row of each (zone, time) key by
   ``row_no``; landed-twice copies share ``(delivery_id, row_no)`` and collapse;
2. drop values outside the plausibility bounds (null included); a delivery
   whose first copy of a key is bad therefore contributes nothing for it;
3. within a run and zone keep, per time, the row of the earliest delivery.

Runs are then merged into the raw table: prices take the newest run's value,
load keeps the first stored value.

Partitioning: every step groups by a superset of ``(country_code,
period_start)``. The feed is hash-partitioned on that pair once, and every
later aggregation and window of the chain runs inside those partitions with no
further exchange. A zone can be large; a single (zone, time) key holds only
the handful of re-fetches of that reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wattlane import schemas
from wattlane.operators import series

KEY = schemas.KEY
#: The aggregations of a cleaning task hold their rows at the same time, together up to 2 KB for each.
ROWS_PER_TASK = 250_000


def tasks_for(*feeds: DataFrame) -> int:
    """Cleaning tasks that keep the largest of the feeds within ``ROWS_PER_TASK``; feeds dealt alike join without moving again."""
    return max(1 + feed.count() // ROWS_PER_TASK for feed in feeds)


def by_key(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """Hash-partition rows on (country_code, period_start) for the cleaning chain, over ``tasks`` or as many as they need."""
    if tasks is None:
        tasks = 0 if rows.isStreaming else tasks_for(rows)
    return series.deal(rows, *KEY, least=tasks)


def distinct_rows(feed: DataFrame, columns: list[str]) -> DataFrame:
    """Collapse copies of a row landed twice (equal ``delivery_id`` and ``row_no``)."""
    return feed.select(*columns).distinct()


def first_per_delivery(rows: DataFrame, value: str) -> DataFrame:
    """Step 1: per delivery and key, the row with the smallest ``row_no``."""
    return rows.groupBy("delivery_id", *KEY).agg(
        F.max("run_id").alias("run_id"),
        F.min("row_no").alias("row_no"),
        F.min_by(value, "row_no").alias(value),
    )


def within_bounds(rows: DataFrame, value: str, bounds: tuple[float, float]) -> DataFrame:
    """Step 2: keep values in ``[lo, hi]`` inclusive; nulls go."""
    lo, hi = bounds
    return rows.where(F.col(value).between(F.lit(lo), F.lit(hi)))


def first_per_run(rows: DataFrame, value: str) -> DataFrame:
    """Step 3: per run and key, the row of the earliest delivery.

    After step 1 a delivery holds one row per key, so the smallest
    ``delivery_id`` identifies the row with the smallest ``(delivery_id, row_no)``.
    """
    return rows.groupBy("run_id", *KEY).agg(
        F.min_by(value, "delivery_id").alias(value),
        F.min("delivery_id").alias("delivery_id"),
        F.min_by("row_no", "delivery_id").alias("row_no"),
    )


def clean_feed(feed: DataFrame, value: str, bounds: tuple[float, float], tasks: int | None = None) -> DataFrame:
    """Surviving rows per run: ``run_id, country_code, period_start, value, delivery_id, row_no``."""
    rows = by_key(feed.select("delivery_id", "row_no", "run_id", *KEY, value), tasks)
    kept = first_per_run(within_bounds(first_per_delivery(rows, value), value, bounds), value)
    return kept.select("run_id", *KEY, value, "delivery_id", "row_no")


def clean_prices(price_feed: DataFrame, tasks: int | None = None) -> DataFrame:
    return clean_feed(price_feed, "price_eur_mwh", schemas.PRICE_BOUNDS, tasks)


def clean_load(load_feed: DataFrame, tasks: int | None = None) -> DataFrame:
    return clean_feed(load_feed, "load_mw", schemas.LOAD_BOUNDS, tasks)


def newest_run_wins(cleaned: DataFrame, value: str) -> DataFrame:
    """Merge runs in order where a later run's value replaces an earlier one; keeps the ``run_id`` it is from."""
    return cleaned.groupBy(*KEY).agg(F.max_by(value, "run_id").alias(value), F.max("run_id").alias("run_id"))


def first_run_wins(cleaned: DataFrame, value: str, order: str = "run_id") -> DataFrame:
    """Merge runs in order where a stored key keeps its first value."""
    return cleaned.groupBy(*KEY).agg(F.min_by(value, order).alias(value))


def first_storer(cleaned: DataFrame, order: str, key: list[str] | None = None) -> DataFrame:
    """Flag rows whose key no smaller ``order`` holds (``is_new``): the rows an insert stores."""
    w = Window.partitionBy(*(key or KEY))
    return cleaned.withColumn("is_new", F.col(order) == F.min(order).over(w))


def revisions(cleaned: DataFrame, value: str) -> DataFrame:
    """Per run and zone: keys an earlier run also kept, how many of them changed value, and the largest change.

    Each (zone, time) key's window holds only the runs that kept it.
    """
    w = Window.partitionBy(*KEY).orderBy("run_id")
    prev = cleaned.withColumn("_prev", F.lag(value).over(w)).where(F.col("_prev").isNotNull())
    change = F.abs(F.col(value) - F.col("_prev"))
    return prev.groupBy("run_id", "country_code").agg(
        F.count(F.lit(1)).alias("refetched"),
        F.count_if(change > 0).alias("revised"),
        F.max(change).alias("max_abs_change"),
    )
