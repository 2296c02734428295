"""Streaming ingestion converges to the batch tables, whatever the batching and restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import duck, frames_equal
from wattlane import schemas
from wattlane.sources import feeds
from wattlane.streaming import ingest, ingest_sql


def test_three_feeds_stream_equals_batch(spark, sf_small):
    got = ingest.ingest_feeds_stream(spark, sf_small)
    assert frames_equal(got, duck(sf_small), ingest_sql.INGEST_FEEDS_STREAM_SQL,
                        ["table_name", "country_code", "period_start", "fuel_type"]) == []


def test_feeds_without_rows_give_empty_tables(spark, tmp_path):
    for feed, schema in schemas.FEED_SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(str(tmp_path / "in" / f"{feed}.parquet"))
    assert ingest.ingest_feeds_stream(spark, str(tmp_path / "in"), str(tmp_path / "a")).count() == 0
    assert ingest.hourly_prices_stream(spark, str(tmp_path / "in"), str(tmp_path / "b")).count() == 0


@pytest.fixture(scope="module")
def chunked_source(spark, data_root):
    """The odd price feed cut into four files by delivery, in arrival order."""
    src = os.path.join(data_root, "odd")
    out = tempfile.mkdtemp(prefix="run-")
    df = feeds.read_table(spark, src, "price_feed")
    edges = df.approxQuantile("delivery_id", [0.25, 0.5, 0.75], 0.0)
    bounds = [float("-inf")] + edges + [float("inf")]
    folder = os.path.join(out, "price_feed.parquet")
    for i in range(4):
        part = df.where((F.col("delivery_id") > bounds[i]) & (F.col("delivery_id") <= bounds[i + 1]))
        part.coalesce(1).write.parquet(os.path.join(out, f"part{i}"))
    return src, out, folder


def test_hourly_stream_survives_restart_and_batching(spark, chunked_source):
    src, out, folder = chunked_source
    os.makedirs(folder, exist_ok=True)
    root = tempfile.mkdtemp(prefix="run-")

    def land(i):
        part_dir = os.path.join(out, f"part{i}")
        for name in sorted(os.listdir(part_dir)):
            if name.endswith(".parquet"):
                os.link(os.path.join(part_dir, name), os.path.join(folder, f"p{i}-{name}"))

    land(0)
    land(1)
    ingest.hourly_prices_stream(spark, out, root=root, max_files=1)
    land(2)
    land(3)
    got = ingest.hourly_prices_stream(spark, out, root=root, max_files=1)
    assert frames_equal(got, duck(src), ingest_sql.HOURLY_PRICES_STREAM_SQL, ["country_code", "period_start"]) == []
    # Replaying a micro-batch changes nothing.
    job = ingest.FeedIngest(spark, root, ingest.SPECS["price_feed"], hourly=True)
    job.step(spark.read.parquet(os.path.join(out, "part3")), 99)
    again = spark.read.parquet(job.hourly_table).select("country_code", "period_start", "price_eur_mwh", "readings")
    assert frames_equal(again, duck(src), ingest_sql.HOURLY_PRICES_STREAM_SQL, ["country_code", "period_start"]) == []
