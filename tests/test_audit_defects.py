"""Every audit passes on sound splits and reports the one defect that is planted for it."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlane import schemas
from wattlane.operators import audit

ONE = "country_code = 'ES' AND at = 15 * 3600"  # a row of val


@pytest.fixture(scope="module")
def sound(spark):
    """Two made-up zones with 20 hours each, cut into train, val and test."""
    rows = [(zone, k * 3600, "train" if k < 14 else "val" if k < 17 else "test", k + 1.0, 1.0, 1.0, 1.0) for zone in ("FR", "ES") for k in range(20)]
    columns = "country_code string, at long, split string, price_eur_mwh double, lag_24h double, lag_168h double, price_mean_24h double"
    return spark.createDataFrame(rows, columns).withColumn("period_start", F.timestamp_seconds("at"))


def _planted(rows, column, value, where=ONE):
    return rows.withColumn(column, F.when(F.expr(where), F.expr(value)).otherwise(F.col(column)))


def test_a_null_in_a_critical_column(sound):
    assert all(r.passed and r.nulls == 0 for r in audit.critical_nulls(sound).collect())
    found = {r.column_name: (r.nulls, r.pct, r.passed) for r in audit.critical_nulls(_planted(sound, "lag_24h", "null").drop("lag_168h")).collect()}
    assert found == {"price_eur_mwh": (0, 0.0, True), "lag_24h": (1, 2.5, False), "lag_168h": (None, None, False), "price_mean_24h": (0, 0.0, True)}


@pytest.mark.parametrize("price,warning", [("2000.0", False), ("2000.01", True), ("-500.0", False), ("-500.01", True)])
def test_an_extreme_price(sound, price, warning):
    assert audit.extreme_values(_planted(sound, "price_eur_mwh", price)).first().warning is warning


def test_a_train_hour_inside_val(sound):
    assert all(r.passed for r in audit.split_integrity(sound).collect())
    assert {r.country_code: r.passed for r in audit.split_integrity(_planted(sound, "split", "'train'")).collect()} == {"FR": True, "ES": False}


def test_a_test_hour_before_the_end_of_train(sound):
    assert audit.temporal_order(sound).first().passed
    assert not audit.temporal_order(_planted(sound, "split", "'test'", "country_code = 'ES' AND at = 0")).first().passed


def test_a_key_in_two_splits(sound):
    assert all(r.common == 0 for r in audit.leakage(sound).collect())
    leaked = sound.unionByName(sound.where(ONE).withColumn("split", F.lit("test")))
    assert {(r.first_set, r.second_set): r.common for r in audit.leakage(leaked).collect()} == {("train", "val"): 0, ("train", "test"): 0, ("val", "test"): 1}


def test_a_row_missing_from_the_splits(sound):
    assert audit.row_consistency(sound, sound).first().passed
    row = audit.row_consistency(sound, sound.where(f"NOT ({ONE})")).first()
    assert (row.full_rows, row.split_rows, row.difference, row.passed) == (40, 39, -1, False)
    assert audit.row_consistency(None, sound).first().passed is None


def test_a_missing_split_and_the_verdicts(sound):
    def verdict(stacked, present):
        return audit.audit_verdict(audit.leakage(stacked), audit.row_consistency(sound, stacked), audit.target_drift(stacked, present),
                                   audit.temporal_order(stacked)).first()

    best = verdict(sound, {"train", "val", "test"})
    assert (best.checks_passed, best.ready, best.strict_ready) == (4, True, True)
    lost = verdict(sound.where(f"NOT ({ONE})"), {"train", "val", "test"})
    assert (lost.checks_passed, lost.rows_passed, lost.ready, lost.strict_ready) == (3, False, True, False)
    none = verdict(sound.where("split != 'test'"), {"train", "val"})
    assert (none.drift_passed, none.order_passed, none.ready) == (False, False, False)


def test_a_column_of_another_type(spark):
    def statuses(types):
        stored = [T.StructType([T.StructField(name, T._parse_datatype_string(kind)) for name, kind in part.items()]) for part in types]
        return {r.column_name: r.status for r in audit.schema_check(spark, stored).collect()}

    right = dict(schemas.EXPECTED_TYPES)
    assert set(statuses([right, right]).values()) == {"match"}
    assert statuses([right, right | {"hour": "int"}])["hour"] == "mismatch"
    assert statuses([{k: v for k, v in right.items() if k != "load_mw"}])["load_mw"] == "missing"


def test_rows_stored_out_of_order(sound):
    stored = sound.select("country_code", "period_start", F.lit(0).alias("_seq"), (F.col("at") > 9 * 3600).cast("string").alias("_file"), F.col("at").alias("_row"))
    assert all(r.sorted and r.row_count == 20 for r in audit.sort_check(stored).collect())
    inside = _planted(stored, "_row", "-1", "country_code = 'ES' AND _row = 5 * 3600")
    across = _planted(stored, "_file", "'x'", "country_code = 'ES' AND _row = 5 * 3600")
    for rows in (inside, across):
        assert {r.country_code: r.sorted for r in audit.sort_check(rows).collect()} == {"FR": True, "ES": False}
