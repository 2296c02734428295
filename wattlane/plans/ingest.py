"""Ingest jobs: clean the three feeds and merge them run by run into the raw tables.

The raw tables are the result of applying every run in ``run_id`` order (or,
for generation, every delivery in ``delivery_id`` order). Applying all of
them at once is the same as applying them one after another, so the batch
jobs below compute the tables with one aggregation per feed and merge the
result into the stored table; ``ingest_run`` merges a single run the same way.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlane import schemas
from wattlane.operators import clean, generation
from wattlane.session import fresh_folder, is_complete
from wattlane.sources import chunks, feeds, store

KEY = schemas.KEY


# ------------------------------------------------------------ operators
def raw_prices(price_feed: DataFrame, tasks: int | None = None) -> DataFrame:
    """Raw price table: per key, the price of the newest run that kept it, and that run's ``run_id``."""
    return clean.newest_run_wins(clean.clean_prices(price_feed, tasks), "price_eur_mwh")


def raw_load(load_feed: DataFrame, tasks: int | None = None) -> DataFrame:
    """Raw load table: per key, the load of the first run that kept it, as decimal(10,2)."""
    merged = clean.first_run_wins(clean.clean_load(load_feed, tasks), "load_mw")
    return merged.select(
        *KEY,
        F.col("load_mw").cast("decimal(10,2)").alias("load_mw"),
        F.current_timestamp().alias("ingestion_timestamp"),
    )


def raw_generation(generation_feed: DataFrame, tasks: int | None = None) -> DataFrame:
    """Raw long generation table: per (zone, time, fuel) the earliest delivery's sum, decimal(18,2)."""
    merged = generation.first_delivery_wins(generation.generation_by_fuel(generation_feed, tasks))
    return merged.select(
        *generation.GEN_KEY,
        F.col("gen_mw").cast("decimal(18,2)").alias("gen_mw"),
        F.current_timestamp().alias("ingestion_timestamp"),
    )


def _stage_counts(feed: DataFrame, value: str, bounds: tuple[float, float], name: str) -> DataFrame:
    rows = clean.by_key(feed.select("delivery_id", "row_no", "run_id", *KEY, value))
    fetched = clean.distinct_rows(rows, ["delivery_id", "row_no", "run_id", *KEY])
    fetched = fetched.groupBy("run_id", "country_code").agg(F.count("*").alias("fetched"))
    bounded = clean.within_bounds(clean.first_per_delivery(rows, value), value, bounds)
    after = bounded.groupBy("run_id", "country_code").agg(F.count("*").alias("_kept"))
    kept = clean.first_storer(clean.first_per_run(bounded, value), "run_id")
    sub = kept.groupBy("run_id", "country_code").agg(
        F.count("*").alias("submitted"), F.count_if("is_new").alias("stored")
    )
    return (
        fetched.join(after, ["run_id", "country_code"], "left")
        .join(sub, ["run_id", "country_code"], "left")
        .select(
            F.lit(name).alias("feed"),
            "run_id",
            "country_code",
            "fetched",
            (F.col("fetched") - F.coalesce("_kept", F.lit(0))).alias("removed"),
            F.coalesce("submitted", F.lit(0)).alias("submitted"),
            F.coalesce("stored", F.lit(0)).alias("stored"),
        )
    )


def _price_counts(feed: DataFrame) -> DataFrame:
    return _stage_counts(feed, "price_eur_mwh", schemas.PRICE_BOUNDS, "price")


def _load_counts(feed: DataFrame) -> DataFrame:
    return _stage_counts(feed, "load_mw", schemas.LOAD_BOUNDS, "load")


def _generation_counts(feed: DataFrame) -> DataFrame:
    rows = clean.by_key(feed.select("delivery_id", "row_no", "run_id", *KEY, "psr_type", "gen_mw"))
    mapped = generation.mapped_rows(rows)
    fetched = mapped.groupBy("run_id", "country_code").agg(
        F.count("*").alias("fetched"),
        F.count_if(F.col("fuel_type").isNull() | F.col("gen_mw").isNull()).alias("removed"),
    )
    sums = clean.first_storer(generation.by_fuel(mapped), "delivery_id", generation.GEN_KEY)
    sub = sums.groupBy("run_id", "country_code").agg(
        F.count("*").alias("submitted"), F.count_if("is_new").alias("stored")
    )
    return fetched.join(sub, ["run_id", "country_code"], "left").select(
        F.lit("generation").alias("feed"),
        "run_id",
        "country_code",
        "fetched",
        "removed",
        F.coalesce("submitted", F.lit(0)).alias("submitted"),
        F.coalesce("stored", F.lit(0)).alias("stored"),
    )


def counts(price_feed: DataFrame, load_feed: DataFrame, generation_feed: DataFrame) -> DataFrame:
    """Rows fetched, removed by cleaning, submitted and newly stored, per feed, run and zone."""
    out = (
        _price_counts(price_feed)
        .unionByName(_load_counts(load_feed))
        .unionByName(_generation_counts(generation_feed))
    )
    return out.select(
        "feed", "run_id", "country_code", *[F.col(c).cast("bigint").alias(c) for c in
                                             ["fetched", "removed", "submitted", "stored"]]
    )


@dataclass(frozen=True)
class RawTable:
    """How a raw table is read from its feed, built, keyed, merged and counted."""

    read: Callable[[SparkSession, str], DataFrame]
    build: Callable[[DataFrame], DataFrame]
    count: Callable[[DataFrame], DataFrame]
    schema: T.StructType
    key: list[str]
    value: str
    replaces: str = "false"


#: A stored price gives way only to one of the same or a later run, so runs may be merged again or out of order.
LATER_RUN = "new.run_id >= old.run_id"

RAW = {
    "prices": RawTable(feeds.read_prices, raw_prices, _price_counts, schemas.RAW_PRICES, KEY, "price_eur_mwh", LATER_RUN),
    "load": RawTable(feeds.read_load, raw_load, _load_counts, schemas.RAW_LOAD, KEY, "load_mw"),
    "generation": RawTable(feeds.read_generation, raw_generation, _generation_counts, schemas.RAW_GENERATION,
                           generation.GEN_KEY, "gen_mw"),
}


# ----------------------------------------------------------------- jobs
def clean_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price rows per run that survive deduplication and the range filter."""
    return clean.clean_prices(feeds.read_prices(spark, source_dir))


def clean_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load rows per run that survive deduplication and the range filter."""
    return clean.clean_load(feeds.read_load(spark, source_dir))


def generation_by_fuel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generation per delivery, mapped to the nine fuels and summed per zone, time and fuel."""
    return generation.generation_by_fuel(feeds.read_generation(spark, source_dir))


def _merge(spark: SparkSession, feed: DataFrame, table: str, folder: str) -> DataFrame:
    """Merge feed rows into the raw table below ``folder``; returns the changed keys with old and new values."""
    spec = RAW[table]
    rows = store.conform(spec.build(feed), spec.schema)
    return store.merge_table(spark, f"{folder}/{table}", rows, spec.key, spec.replaces)


def _record(counted: DataFrame, folder: str) -> None:
    """Add counts to the log of ingest runs below ``folder``."""
    counted.withColumn("recorded_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{folder}/ingest_counts")


def _ingest(spark: SparkSession, source_dir: str, table: str, folder: str | None) -> DataFrame:
    spec = RAW[table]
    folder = folder or fresh_folder(spark, source_dir, "raw")
    feed = spec.read(spark, source_dir)
    _merge(spark, feed, table, folder)
    _record(spec.count(feed), folder)
    return read_raw(spark, folder, table)


def read_raw(spark: SparkSession, folder: str, table: str, months: list | None = None) -> DataFrame:
    """A stored raw table, by its declared columns; all of it, or the partitions of some months."""
    schema = RAW[table].schema
    rows = spark.read.schema(schema).parquet(f"{folder}/{table}")
    if months is not None:
        rows = rows.where(F.col(store.MONTH).isin(months))
    return rows.select(*[c for c in schema.names if c != "run_id"])


def ingest_prices(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Merge every run into the raw price table below ``folder`` (default: a new one), log its counts, return the table."""
    return _ingest(spark, source_dir, "prices", folder)


def ingest_load(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Add every run to the raw load table below ``folder`` (default: a new one), log its counts, return the table."""
    return _ingest(spark, source_dir, "load", folder)


def ingest_generation(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Add every delivery to the raw generation table below ``folder`` (default: a new one), log counts, return the table."""
    return _ingest(spark, source_dir, "generation", folder)


def landed_feeds(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The feed rows of every raw table."""
    return {name: spec.read(spark, source_dir) for name, spec in RAW.items()}


def newest_run(landed: dict[str, DataFrame]) -> int:
    """The largest run of the feeds, 0 without rows."""
    newest = [rows.agg(F.max("run_id")).first()[0] for rows in landed.values()]
    return max((n for n in newest if n is not None), default=0)


def build_missing(spark: SparkSession, landed: dict[str, DataFrame], run: int, folder: str) -> None:
    """Build each raw table that ``folder`` lacks from the runs before ``run``."""
    for name, rows in landed.items():
        if not is_complete(spark, f"{folder}/{name}"):
            _merge(spark, rows.where(F.col("run_id") < run), name, folder)


def merge_run(spark: SparkSession, landed: dict[str, DataFrame], run: int, folder: str) -> DataFrame:
    """Merge one run into the raw tables below ``folder``, log its counts and return every key it added or changed."""
    changes = []
    for name, spec in RAW.items():
        rows = landed[name]
        changed = _merge(spark, rows.where(F.col("run_id") == run), name, folder)
        _record(spec.count(rows.where(F.col("run_id") <= run)).where(F.col("run_id") == run), folder)
        fuel = F.col("fuel_type") if "fuel_type" in spec.key else F.lit(None).cast("string")
        changes.append(changed.select(
            F.lit(name).alias("table_name"), *KEY, fuel.alias("fuel_type"),
            F.when(F.col("old").isNull(), "inserted").otherwise("updated").alias("change"),
            F.col(f"old.{spec.value}").cast("double").alias("old_value"),
            F.col(f"new.{spec.value}").cast("double").alias("new_value")))
    return reduce(DataFrame.unionByName, changes)


def ingest_run(spark: SparkSession, source_dir: str, run: int | None = None, folder: str | None = None) -> DataFrame:
    """Merge one ingest run, by default the newest, into the raw tables and report every key it added or changed.

    A table that ``folder`` (default: a new one) lacks is first built from the earlier runs. Only prices are ever
    updated; merging the same run again reports nothing.
    """
    folder = folder or fresh_folder(spark, source_dir, "raw")
    landed = landed_feeds(spark, source_dir)
    run = newest_run(landed) if run is None else run
    build_missing(spark, landed, run, folder)
    return merge_run(spark, landed, run, folder)


def ingest_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest bookkeeping per feed, run and zone."""
    return counts(
        feeds.read_prices(spark, source_dir),
        feeds.read_load(spark, source_dir),
        feeds.read_generation(spark, source_dir),
    )


def zone_chunks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Request windows of every zone and feed."""
    return chunks.zone_chunks(feeds.read_table(spark, source_dir, "bidding_zones"))


def price_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run and zone: re-fetched price keys, how many a later run revised, and the largest revision."""
    return clean.revisions(clean.clean_prices(feeds.read_prices(spark, source_dir)), "price_eur_mwh")
