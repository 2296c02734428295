"""Registry, metrics, validation and model jobs: reference SQL where results are fixed, laws elsewhere."""

import gc
import shutil
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import duck, frames_equal
from wattlane import schemas
from wattlane.operators.registry import run_history as history_of
from wattlane.plans import models_sql, registry, scoring, scoring_sql

SQL_KEYS = {
    ("registry", "best_run"): ["experiment"],
    ("registry", "run_history"): ["run_id"],
    ("registry", "resolve_model"): None,
    ("scoring", "validate_requests"): ["request_id"],
}
MODULES = {"registry": (registry, models_sql),
           "scoring": (scoring, scoring_sql)}


@pytest.mark.parametrize("where,name", sorted(SQL_KEYS))
def test_matches_sql(spark, sf_small, where, name):
    jobs, sqls = MODULES[where]
    got = getattr(jobs, name)(spark, sf_small)
    sql = getattr(sqls, name.upper() + "_SQL")
    assert frames_equal(got, duck(sf_small), sql, SQL_KEYS[(where, name)]) == []


def test_validate_requests_on_odd_rows(spark, data_root):
    import os

    odd = os.path.join(data_root, "odd")
    got = scoring.validate_requests(spark, odd)
    assert frames_equal(got, duck(odd), scoring_sql.VALIDATE_REQUESTS_SQL, ["request_id"]) == []


def test_promote_champion_appends_next_version(spark, sf_small):
    got = registry.promote_champion(spark, sf_small).collect()
    want = duck(sf_small).execute(models_sql.PROMOTE_CHAMPION_SQL).fetchall()
    assert [(r.model_name, r.version, r.run_id, r.alias) for r in got] == [w[:4] for w in want]


def test_run_history_ranks_across_ranges(spark):
    scores = [9.0, 7.0, None, 7.0, 1.0, 100.0, None, 3.5]
    rows = spark.createDataFrame([(f"r{k}", "e", None, "FINISHED", None, None, None, (s, None, None, None, None), None)
                                  for k, s in enumerate(scores)], schemas.TRAINING_RUNS)
    got = {r.run_id: r["rank"] for r in history_of(rows, ranges=3).collect()}
    order = sorted(range(len(scores)), key=lambda k: (scores[k] is None, scores[k] or 0, f"r{k}"))
    assert got == {f"r{k}": rank for rank, k in enumerate(order, 1)}
