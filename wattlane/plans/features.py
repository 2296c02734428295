"""Feature jobs: hourly market table, history features, matrix and split.

The jobs here are lazy; :mod:`wattlane.plans.store` writes the matrix and
its splits for the audit and training jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlane import schemas
from wattlane.functions import calendar
from wattlane.operators import clean, features, generation, market
from wattlane.plans import ingest
from wattlane.sources import feeds

KEY = schemas.KEY


def feed_tasks(spark: SparkSession, source_dir: str) -> int:
    """Tasks that keep the rows of each task few, for the raw tables and all that follows from them."""
    return clean.tasks_for(feeds.read_prices(spark, source_dir), feeds.read_load(spark, source_dir), feeds.read_generation(spark, source_dir))


def raw_tables(spark: SparkSession, source_dir: str, tasks: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three raw tables (prices, load, long generation) built from the feeds."""
    landed = feeds.read_prices(spark, source_dir), feeds.read_load(spark, source_dir), feeds.read_generation(spark, source_dir)
    tasks = tasks or clean.tasks_for(*landed)
    return ingest.raw_prices(landed[0], tasks), ingest.raw_load(landed[1], tasks), ingest.raw_generation(landed[2], tasks)


def generation_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long generation pivoted to one column per fuel, absent fuels 0.0."""
    return generation.pivot_fuels(ingest.raw_generation(feeds.read_generation(spark, source_dir)))


def hourly_market(spark: SparkSession, source_dir: str, tasks: int | None = None) -> DataFrame:
    """Prices with load and fuels at exact times, averaged per zone and hour."""
    tasks = tasks or feed_tasks(spark, source_dir)
    prices, load, gen = raw_tables(spark, source_dir, tasks)
    return market.hourly_market(prices, load, generation.pivot_fuels(gen), tasks)


def hourly_market_resampled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each input averaged per zone and hour first, then joined on the hours with a price."""
    tasks = feed_tasks(spark, source_dir)
    prices, load, gen = raw_tables(spark, source_dir, tasks)
    return market.hourly_market_resampled(prices, load, generation.pivot_fuels(gen), tasks)


def hourly_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly mean load per zone with the number of readings."""
    feed = feeds.read_load(spark, source_dir)
    tasks = clean.tasks_for(feed)
    return market.hourly_load(ingest.raw_load(feed, tasks), tasks)


def history(spark: SparkSession, source_dir: str) -> DataFrame:
    tasks = feed_tasks(spark, source_dir)
    return features.history(hourly_market(spark, source_dir, tasks), tasks=tasks)


def forward_fill_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly load filled per zone with the last known value, else 0.0."""
    h = history(spark, source_dir)
    return h.select(*KEY, F.col("load_filled").alias("load_mw"), "load_was_null")


def price_lags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prices 24 and 168 rows earlier in each zone's hourly series."""
    return history(spark, source_dir).select(*KEY, "lag_24h", "lag_168h")


def rolling_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing 24-row price and 168-row filled-load means, including the row."""
    return history(spark, source_dir).select(*KEY, "price_mean_24h", "load_mean_7d")


def rolling_means_past_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing means over the rows before the row only (leak-free variant)."""
    return history(spark, source_dir).select(*KEY, "price_mean_24h_past", "load_mean_7d_past")


def calendar_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """UTC hour, weekday (Monday = 1), month and weekend flag of each hourly row."""
    cal = calendar.calendar_columns("period_start")
    return hourly_market(spark, source_dir).select(*KEY, *[cal[c].alias(c) for c in schemas.CALENDAR_COLUMNS])


def price_cap_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Iberian price-cap regime flag of each hourly row."""
    return hourly_market(spark, source_dir).select(*KEY, calendar.regime_flag().alias("es_price_cap_flag"))


def lags_by_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prices exactly 24 and 168 clock hours earlier in the same zone."""
    return features.lags_by_time(hourly_market(spark, source_dir))


def matrix_with_split(spark: SparkSession, source_dir: str) -> DataFrame:
    tasks = feed_tasks(spark, source_dir)
    return features.matrix_with_split(hourly_market(spark, source_dir, tasks), tasks=tasks)


def feature_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 22-column hourly feature matrix."""
    return features.feature_matrix(hourly_market(spark, source_dir))


def chronological_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train, val or test for each matrix row by its position in its zone, 70/15/15."""
    return matrix_with_split(spark, source_dir).select(*KEY, "split")


def split_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last hour and row count per zone and split."""
    return (
        matrix_with_split(spark, source_dir)
        .groupBy("country_code", "split")
        .agg(
            F.min("period_start").alias("first_start"),
            F.max("period_start").alias("last_start"),
            F.count("*").alias("row_count"),
        )
    )


def hourly_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of missing hours in each zone's hourly price series."""
    return features.hourly_gaps(hourly_market(spark, source_dir))


def daily_market_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prices per zone and local delivery day."""
    return market.daily_report(hourly_market(spark, source_dir), feeds.read_table(spark, source_dir, "bidding_zones"))
