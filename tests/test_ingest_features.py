"""Ingest and feature jobs agree with their reference SQL on the small and the odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import duck, frames_equal
from wattlane.operators import clean, market, series
from wattlane.operators import features as feature_ops
from wattlane.plans import features, features_sql, ingest, ingest_sql

KEYS = {
    "clean_prices": ["run_id", "country_code", "period_start"],
    "clean_load": ["run_id", "country_code", "period_start"],
    "generation_by_fuel": ["delivery_id", "country_code", "period_start", "fuel_type"],
    "ingest_generation": ["country_code", "period_start", "fuel_type"],
    "ingest_counts": ["feed", "run_id", "country_code"],
    "zone_chunks": ["zone_code", "feed", "chunk_no"],
    "split_bounds": ["country_code", "split"],
    "price_revisions": ["run_id", "country_code"],
    "hourly_gaps": ["country_code", "gap_start"],
}
INGEST = ["clean_prices", "clean_load", "generation_by_fuel", "ingest_prices", "ingest_load",
          "ingest_generation", "ingest_counts", "zone_chunks", "price_revisions"]
FEATURES = ["generation_wide", "hourly_market", "hourly_market_resampled", "hourly_load",
            "forward_fill_load", "price_lags", "rolling_means", "rolling_means_past_only",
            "calendar_features", "price_cap_flag", "lags_by_time", "feature_matrix",
            "chronological_split", "split_bounds", "hourly_gaps"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables absent")
    return path


@pytest.mark.parametrize("name", INGEST)
def test_ingest_matches_sql(spark, source, name):
    got = getattr(ingest, name)(spark, source)
    sql = getattr(ingest_sql, name.upper() + "_SQL")
    assert frames_equal(got, duck(source), sql, KEYS.get(name, ["country_code", "period_start"]),
                        ignore=("ingestion_timestamp",)) == []


@pytest.mark.parametrize("name", FEATURES)
def test_features_match_sql(spark, source, name):
    got = getattr(features, name)(spark, source)
    sql = getattr(features_sql, name.upper() + "_SQL")
    assert frames_equal(got, duck(source), sql, KEYS.get(name, ["country_code", "period_start"])) == []


def test_small_blocks_give_the_same_matrix(spark, sf_mid):
    """Blocks far shorter than a zone's series, and two-day buckets, change nothing."""
    hourly = features.hourly_market(spark, sf_mid)
    got = feature_ops.matrix_with_split(hourly, block_rows=170, bucket_seconds=2 * 86400)
    cols = features_sql.MATRIX_COLUMNS + ", split"
    sql = features_sql.MATRIX_CTE.join(["WITH ", f"\nSELECT {cols} FROM matrix_split"])
    assert frames_equal(got, duck(sf_mid), sql, ["country_code", "period_start"]) == []


def test_small_blocks_give_the_same_history(spark, sf_mid):
    hourly = features.hourly_market(spark, sf_mid)
    got = feature_ops.history(hourly, block_rows=168, bucket_seconds=3600 * 7).select(
        "country_code", "period_start", "load_filled", "lag_24h", "lag_168h", "price_mean_24h",
        "load_mean_7d", "price_mean_24h_past", "load_mean_7d_past")
    sql = ("WITH " + features_sql.HISTORY_CTE + "\nSELECT country_code, period_start, load_filled, lag_24h, "
           "lag_168h, price_mean_24h, load_mean_7d, price_mean_24h_past, load_mean_7d_past FROM hist")
    assert frames_equal(got, duck(sf_mid), sql, ["country_code", "period_start"]) == []


def test_gaps_with_small_blocks(spark, sf_mid):
    hourly = features.hourly_market(spark, sf_mid)
    got = feature_ops.hourly_gaps(hourly, block_rows=50, bucket_seconds=86400)
    assert frames_equal(got, duck(sf_mid), features_sql.HOURLY_GAPS_SQL, ["country_code", "gap_start"]) == []


def test_tasks_stay_small_however_well_rows_compress(spark, tmp_path):
    """Made-up readings, equal but for their time: adaptive execution alone would put them all into one task."""
    spark.range(40_000).select(
        F.lit(1).alias("delivery_id"), F.col("id").alias("row_no"), F.lit(1).alias("run_id"), F.lit("FR").alias("country_code"),
        F.timestamp_seconds(F.col("id") * 3600).alias("period_start"), F.lit(5.0).alias("price_eur_mwh")).write.parquet(
        str(tmp_path / "feed"))
    prices = clean.clean_prices(spark.read.parquet(str(tmp_path / "feed")))
    hourly = market.hourly_mean(prices, ["price_eur_mwh"]).withColumn("load_mw", F.col("price_eur_mwh"))
    for rows in (prices, hourly, feature_ops.history(hourly)):
        held = rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        assert held < 40_000 / 3


def test_feeds_of_any_size_are_cleaned_in_equally_many_small_tasks(spark, sf_small, monkeypatch):
    monkeypatch.setattr(clean, "ROWS_PER_TASK", 500)
    tasks = [rows.rdd.getNumPartitions() for rows in features.raw_tables(spark, sf_small)]
    assert len(set(tasks)) == 1 and tasks[0] > 8


def test_numbering_moves_whole_rows_once(spark):
    rows = spark.range(100).select(F.lit("FR").alias("zone"), F.col("id").alias("at"))
    numbered = series.position(rows, ["zone"], "at", F.floor(F.col("at") / 10))
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 1
    assert [r._pos for r in numbered.orderBy("at").collect()] == list(range(100))


def test_windows_over_more_rows_get_more_tasks(spark, sf_small, monkeypatch):
    monkeypatch.setattr(clean, "ROWS_PER_TASK", 500)
    tasks = features.feed_tasks(spark, sf_small)
    plan = features.history(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    dealt = [line for line in plan.splitlines() if "RepartitionByExpression" in line]
    assert tasks > 8 and dealt and all(line.endswith(f", {tasks}") for line in dealt)
