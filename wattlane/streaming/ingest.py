"""Incremental ingestion of the three feeds with Structured Streaming.

Each feed is read as a file stream. Every micro-batch

1. appends its rows to the feed's landed table, partitioned by UTC day of
   ``period_start`` (a replayed batch adds exact copies, which the cleaning
   collapses, so replays change nothing);
2. recomputes the raw table for the days the batch touched, from all landed
   rows of those days, with the batch operators of :mod:`wattlane.plans.ingest`;
3. swaps those day partitions into the raw table (and, for prices, into the
   hourly table).

Cleaning and merging are per (zone, time) key and a key lives in one day, so
recomputing whole days is exact: the tables after any sequence of batches
equal the batch job over all rows seen, however the input was cut into
batches and however often the query stopped and restarted from its
checkpoint. No watermark is used; rows of any age are accepted.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlane import schemas
from wattlane.functions import timecols
from wattlane.operators import market
from wattlane.plans import ingest as batch_ingest
from wattlane.session import fresh_folder, is_directory, path_exists
from wattlane.sources import feeds, store

DAY = "day"


@dataclass(frozen=True)
class FeedSpec:
    feed: str
    table: str
    build: callable


SPECS = {
    "price_feed": FeedSpec("price_feed", "prices", batch_ingest.raw_prices),
    "load_feed": FeedSpec("load_feed", "load", batch_ingest.raw_load),
    "generation_feed": FeedSpec("generation_feed", "generation", batch_ingest.raw_generation),
}


def feed_stream(spark: SparkSession, source_dir: str, feed: str, max_files: int | None = None) -> DataFrame:
    """A streaming read of a feed: the folder ``<feed>.parquet`` or that file in ``source_dir``."""
    path = feeds.table_path(source_dir, feed)
    reader = spark.readStream.schema(schemas.FEED_SCHEMAS[feed])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn(DAY, timecols.utc_date("period_start"))


class FeedIngest:
    """The landed and raw tables of one feed below ``root``, and the micro-batch step that updates them."""

    def __init__(self, spark: SparkSession, root: str, spec: FeedSpec, hourly: bool = False):
        self.spark = spark
        self.root = root
        self.spec = spec
        self.hourly = hourly

    @property
    def landed(self) -> str:
        return f"{self.root}/landed/{self.spec.feed}"

    @property
    def raw(self) -> str:
        return f"{self.root}/raw/{self.spec.table}"

    @property
    def hourly_table(self) -> str:
        return f"{self.root}/hourly/{self.spec.table}"

    def checkpoint(self) -> str:
        return f"{self.root}/checkpoints/{self.spec.feed}"

    def staging(self) -> str:
        """A new folder for rows on their way into a table."""
        return f"{self.root}/staging/{self.spec.table}-{uuid.uuid4().hex[:12]}"

    def step(self, batch: DataFrame, batch_id: int) -> None:
        rows = _with_day(feeds.with_nan_as_null(batch))
        days = [r[DAY] for r in rows.select(DAY).distinct().collect()]
        if not days:
            return
        rows.repartition(DAY).write.mode("append").partitionBy(DAY).parquet(self.landed)
        landed = self.spark.read.parquet(self.landed).where(F.col(DAY).isin(days)).drop(DAY)
        raw = _with_day(self.spec.build(landed))
        if "ingestion_timestamp" in raw.columns and path_exists(self.spark, self.raw):
            key = [c for c in raw.columns if c not in ("gen_mw", "load_mw", "ingestion_timestamp", DAY)]
            before = self.spark.read.parquet(self.raw).where(F.col(DAY).isin(days)).select(
                *key, F.col("ingestion_timestamp").alias("_first"))
            raw = raw.join(before, key, "left").withColumn(
                "ingestion_timestamp", F.coalesce("_first", "ingestion_timestamp")).drop("_first")
        store.swap_partitions(self.spark, raw, self.raw, self.staging(), DAY)
        if self.hourly:
            fresh = self.spark.read.parquet(self.raw).where(F.col(DAY).isin(days)).drop(DAY)
            hourly = market.hourly_mean(fresh, ["price_eur_mwh"], count_as="readings")
            store.swap_partitions(self.spark, _with_day(hourly), self.hourly_table, self.staging(), DAY)

    def run(self, source_dir: str, max_files: int | None = None) -> None:
        """Process everything available now, resuming from the checkpoint, then stop."""
        stream = feed_stream(self.spark, source_dir, self.spec.feed, max_files)
        query = (stream.writeStream.foreachBatch(self.step).option("checkpointLocation", self.checkpoint())
                 .trigger(availableNow=True).start())
        query.awaitTermination()


def ingest_streams(spark: SparkSession, source_dir: str, root: str, max_files: int | None = None) -> dict:
    jobs = {name: FeedIngest(spark, root, spec) for name, spec in SPECS.items()}
    for job in jobs.values():
        job.run(source_dir, max_files)
    return jobs


def raw_union(spark: SparkSession, root: str) -> DataFrame:
    """The three raw tables as one long table ``(table_name, country_code, period_start, fuel_type, value)``."""
    parts = []
    for spec in SPECS.values():
        table = batch_ingest.RAW[spec.table]
        path, value = f"{root}/raw/{spec.table}", table.value
        # A feed without rows has stored nothing.
        df = spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], table.schema)
        fuel = F.col("fuel_type") if "fuel_type" in df.columns else F.lit(None).cast("string")
        parts.append(df.select(F.lit(spec.table).alias("table_name"), "country_code", "period_start",
                               fuel.alias("fuel_type"), F.col(value).cast("double").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_feeds_stream(spark: SparkSession, source_dir: str, root: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Stream the three feeds into the raw tables and return them as one long table."""
    root = root or fresh_folder(spark, source_dir, "streams")
    ingest_streams(spark, source_dir, root, max_files)
    return raw_union(spark, root)


def hourly_prices_stream(spark: SparkSession, source_dir: str, root: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Stream the price feed and keep hourly mean prices per zone current."""
    root = root or fresh_folder(spark, source_dir, "streams")
    job = FeedIngest(spark, root, SPECS["price_feed"], hourly=True)
    job.run(source_dir, max_files)
    if not path_exists(spark, job.hourly_table):  # no price has arrived
        return spark.createDataFrame([], "country_code string, period_start timestamp, price_eur_mwh double, readings bigint")
    return spark.read.parquet(job.hourly_table).select("country_code", "period_start", "price_eur_mwh", "readings")
