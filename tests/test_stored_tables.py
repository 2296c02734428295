"""Stored raw tables, the stored matrix and the version log: what a job writes can be read back and built upon."""

import uuid

import pytest
from pyspark.sql import functions as F
from wattlane.plans import ingest, registry, store
from wattlane.sources import feeds


def _values(rows, value, key=("country_code", "period_start")):
    return {tuple(r[k] for k in key): r[value] for r in rows.collect()}


def test_a_run_reports_exactly_what_it_changes(spark, sf_small, tmp_path):
    folder = str(tmp_path / "raw")
    reported = ingest.ingest_run(spark, sf_small, folder=folder).collect()
    newest = max(r.run_id for r in spark.read.parquet(f"{folder}/ingest_counts").collect())
    for name, spec in ingest.RAW.items():
        landed = spec.read(spark, sf_small)
        before = _values(spec.build(landed.where(F.col("run_id") < newest)), spec.value, spec.key)
        after = _values(spec.build(landed), spec.value, spec.key)
        stored = _values(spark.read.parquet(f"{folder}/{name}"), spec.value, spec.key)
        assert stored == after
        mine = {tuple(r[k] for k in spec.key): r for r in reported if r.table_name == name}
        assert set(mine) == {k for k in after if k not in before or before[k] != after[k]}
        for k, r in mine.items():
            assert r.change == ("updated" if k in before else "inserted")
            assert r.new_value == float(after[k]) and r.old_value == (float(before[k]) if k in before else None)
    assert any(r.change == "inserted" for r in reported)
    assert {r.table_name for r in reported if r.change == "updated"} <= {"prices"}


def test_merging_again_changes_nothing(spark, sf_small, tmp_path):
    folder = str(tmp_path / "raw")
    first = ingest.ingest_load(spark, sf_small, folder).collect()
    again = ingest.ingest_load(spark, sf_small, folder).collect()
    assert sorted(first) == sorted(again)  # the time of the first storing included
    ingest.ingest_prices(spark, sf_small, folder)
    ingest.ingest_generation(spark, sf_small, folder)
    assert ingest.ingest_run(spark, sf_small, folder=folder).count() == 0
    logged = spark.read.parquet(f"{folder}/ingest_counts").where("feed = 'load'")
    assert logged.select("run_id").distinct().count() == feeds.read_load(spark, sf_small).select("run_id").distinct().count()


def test_runs_merged_again_or_out_of_order_change_nothing(spark, sf_small, tmp_path):
    landed = ingest.landed_feeds(spark, sf_small)
    runs = [r[0] for r in landed["prices"].select("run_id").distinct().orderBy("run_id").collect()]
    whole, mixed = str(tmp_path / "whole"), str(tmp_path / "mixed")
    ingest.ingest_prices(spark, sf_small, whole)
    before = _values(ingest.read_raw(spark, whole, "prices"), "price_eur_mwh")
    assert ingest.merge_run(spark, {**landed, "load": landed["load"].limit(0), "generation": landed["generation"].limit(0)},
                            runs[0], whole).where("table_name = 'prices'").count() == 0
    for run in (runs[-1], *runs[:-1]):
        ingest.merge_run(spark, {name: rows.where("country_code = 'FR'") for name, rows in landed.items()}, run, mixed)
    assert _values(ingest.read_raw(spark, whole, "prices"), "price_eur_mwh") == before
    assert _values(ingest.read_raw(spark, mixed, "prices"), "price_eur_mwh") == {k: v for k, v in before.items() if k[0] == "FR"}


def test_feature_matrix_is_written_with_its_splits(spark, sf_small, tmp_path):
    root = str(tmp_path / "matrix")
    full = store.feature_matrix(spark, sf_small, root)
    parts = store.stacked(spark, store.MatrixFiles(root))
    assert full.count() == parts.count() > 0
    assert full.exceptAll(parts.drop("split")).isEmpty()


def test_an_empty_split_is_stored_empty(spark, sf_small, tmp_path):
    rows = store.stacked(spark, store.build_matrix_files(spark, sf_small)).where("split != 'test'")
    files = store.write_matrix(rows, str(tmp_path / uuid.uuid4().hex))
    assert store.read_split(spark, files, "test").count() == 0
    assert store.read_full(spark, files).count() == rows.count()


def test_promotions_in_one_folder_count_up(spark, sf_small, tmp_path):
    folder = str(tmp_path / "registry")
    landed = registry.versions(spark, sf_small).count()
    one = registry.promote_champion(spark, sf_small, folder).first()
    two = registry.promote_champion(spark, sf_small, folder).first()
    assert (two.version, two.run_id) == (one.version + 1, one.run_id)
    assert spark.read.parquet(f"{folder}/model_versions").count() == landed + 2


def test_the_stored_matrix_is_dealt_out_once(spark, sf_small, tmp_path, monkeypatch):
    kind, calls = type(spark.range(0)), []
    deal = kind.repartitionByRange
    monkeypatch.setattr(kind, "repartitionByRange", lambda self, *args: calls.append(args) or deal(self, *args))
    matrix = store.feature_matrix(spark, sf_small, str(tmp_path / "matrix"))
    assert len(calls) == 1 and matrix.count() == spark.read.parquet(str(tmp_path / "matrix/splits")).count() > 0
