"""Compare a Spark DataFrame with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "price_feed", "load_feed", "generation_feed", "bidding_zones",
    "score_requests", "training_runs", "model_versions",
]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
    return out


def _is_null(x) -> bool:
    return x is None or x is pd.NaT or x is pd.NA or (isinstance(x, float) and math.isnan(x))


def _same(a, b, rel: float, abs_: float) -> bool:
    a_null = _is_null(a)
    b_null = _is_null(b)
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "tolist"):
        a = a.tolist()
    if hasattr(b, "tolist"):
        b = b.tolist()
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    try:
        from decimal import Decimal

        if isinstance(a, Decimal) or isinstance(b, Decimal):
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    except TypeError:
        pass
    return a == b


def frames_equal(
    spark_df,
    con: duckdb.DuckDBPyConnection,
    sql: str,
    key: list[str] | None,
    ignore: tuple[str, ...] = (),
    rel: float = 1e-9,
    abs_: float = 1e-6,
) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when they agree)."""
    got = _normalise(spark_df.toPandas())
    want = _normalise(con.execute(sql).fetchdf())
    problems = []
    if list(got.columns) != list(want.columns):
        return [f"columns differ: {list(got.columns)} vs {list(want.columns)}"]
    cols = [c for c in got.columns if c not in ignore]
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs {len(want)}")
        return problems
    order = key or cols
    got = got.sort_values(order, kind="mergesort", na_position="first").reset_index(drop=True)
    want = want.sort_values(order, kind="mergesort", na_position="first").reset_index(drop=True)
    for c in cols:
        for i, (a, b) in enumerate(zip(got[c].tolist(), want[c].tolist())):
            if not _same(a, b, rel, abs_):
                problems.append(f"{c} row {i}: {a!r} vs {b!r} (key {[got[k][i] for k in order]})")
                if len(problems) > 5:
                    return problems
    return problems
