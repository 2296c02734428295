"""Audit jobs over the stored matrix agree with reference SQL; see test_audit_defects for planted defects."""

import os

import pytest

from tests.compare import duck, frames_equal
from wattlane.plans import audits, audits_sql

KEYS = {
    "schema_check": ["column_name"],
    "critical_nulls": ["column_name"],
    "extreme_values": None,
    "split_integrity": ["country_code"],
    "leakage_check": ["first_set", "second_set"],
    "row_consistency": None,
    "target_drift": None,
    "temporal_order": None,
    "audit_verdict": None,
    "split_audit": ["check_name"],
    "sort_check": ["country_code"],
    "quick_check": ["country_code"],
    "missing_report": ["dataset", "column_name"],
    "missing_report_sampled": ["dataset", "column_name"],
    "missing_summary": ["dataset"],
    "key_overlap": ["first_set", "second_set"],
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables absent")
    return path


@pytest.mark.parametrize("name", sorted(KEYS))
def test_audit_matches_sql(spark, source, name):
    got = getattr(audits, name)(spark, source)
    sql = getattr(audits_sql, name.upper() + "_SQL")
    assert frames_equal(got, duck(source), sql, KEYS[name], ignore=("detail",)) == []


def test_feature_audit_rows(spark, source):
    rows = audits.feature_audit(spark, source).collect()
    checks = {(r.check_name, r.subject): r for r in rows}
    assert all(checks[("schema", c)].passed for c in ["period_start", "price_eur_mwh", "load_mw", "hour",
                                                       "is_weekend", "lag_24h"])
    assert checks[("verdict", "all")].blocking and checks[("verdict", "all")].passed
    assert all(r.passed for r in rows if r.check_name == "sorted")
    assert {r.check_name for r in rows} == {"schema", "nulls", "sorted", "target_stats", "extreme_prices",
                                           "split_order", "verdict"}
    assert all(r.blocking == (r.check_name in ("split_order", "verdict")) for r in rows)
