"""Reference SQL (DuckDB dialect) for the profiling jobs in :mod:`wattlane.plans.profiling`."""

from __future__ import annotations

FEEDS = {
    "price_feed": ["delivery_id", "row_no", "run_id", "chunk_start", "chunk_end", "fetched_at", "country_code",
                   "period_start", "price_eur_mwh"],
    "load_feed": ["delivery_id", "row_no", "run_id", "chunk_start", "chunk_end", "fetched_at", "country_code",
                  "period_start", "load_mw"],
    "generation_feed": ["delivery_id", "row_no", "run_id", "chunk_start", "chunk_end", "fetched_at",
                        "country_code", "period_start", "psr_type", "measure", "gen_mw"],
}
DOUBLES = {"price_eur_mwh", "load_mw", "gen_mw"}
NUMERIC = {"delivery_id", "row_no", "run_id"} | DOUBLES
TIMESTAMPS = {"chunk_start", "chunk_end", "fetched_at", "period_start"}
TEXT = {"country_code", "psr_type", "measure"}
VALUE = {"price_feed": "price_eur_mwh", "load_feed": "load_mw", "generation_feed": "gen_mw"}


def _present(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in DOUBLES else c


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


NULL_COUNTS_SQL = _union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE ({_present(c)}) IS NULL) AS BIGINT) AS missing, "
    f"CASE WHEN count(*) = 0 THEN 0.0 ELSE "
    f"round(100.0 * count(*) FILTER (WHERE ({_present(c)}) IS NULL) / count(*), 2) END AS pct FROM {t}"
    for t, cols in FEEDS.items() for c in cols
])

DESCRIBE_COLUMNS_SQL = _union([
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(v) AS count,
        CAST(count(*) - count(v) AS BIGINT) AS nulls, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
        quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75,
        max(v) AS max
        FROM (SELECT CAST({_present(c)} AS DOUBLE) AS v FROM {t})"""
    for t, cols in FEEDS.items() for c in cols if c in NUMERIC
])

NUMERIC_RANGES_SQL = _union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, min(v) AS min, max(v) AS max "
    f"FROM (SELECT CAST({_present(c)} AS DOUBLE) AS v FROM {t})"
    for t, cols in FEEDS.items() for c in cols if c in NUMERIC
])

DISTINCT_COUNTS_SQL = _union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values FROM {t}"
    for t, cols in FEEDS.items() for c in cols if c in TIMESTAMPS | TEXT
])

APPROX_DISTINCT_COUNTS_SQL = DISTINCT_COUNTS_SQL + "\nUNION ALL\n" + _union([
    f"SELECT '{t}' AS table_name, 'country_code+period_start' AS column_name, "
    f"count(DISTINCT (country_code, period_start)) AS distinct_values FROM {t} "
    f"WHERE country_code IS NOT NULL AND period_start IS NOT NULL"
    for t in FEEDS
])


def _text(c: str) -> str:
    return f"strftime(timezone('UTC', {c}), '%Y-%m-%d %H:%M:%S')" if c in TIMESTAMPS else c


TOP_VALUES_SQL = "SELECT * FROM (" + _union([
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name,
        CAST(row_number() OVER (ORDER BY count(*) DESC, {c}) AS INTEGER) AS rank,
        {_text(c)} AS value, count(*) AS count
        FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}"""
    for t, cols in FEEDS.items() for c in cols if c in TIMESTAMPS | TEXT
]) + ") WHERE rank <= 3"

DUPLICATE_ROWS_SQL = _union([
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicates"
    for t in FEEDS
])

_TYPES = {"delivery_id": "bigint", "row_no": "int", "run_id": "bigint", "chunk_start": "timestamp",
          "chunk_end": "timestamp", "fetched_at": "timestamp", "country_code": "string",
          "period_start": "timestamp", "price_eur_mwh": "double", "load_mw": "double", "psr_type": "string",
          "measure": "string", "gen_mw": "double"}


def _list(items: list[str]) -> str:
    return "[" + ", ".join(f"'{x}'" for x in items) + "]"


TABLE_SHAPE_SQL = _union([
    f"SELECT '{t}' AS table_name, count(*) AS row_count, {len(cols)} AS column_count, "
    f"{_list(cols)} AS column_names, {_list([_TYPES[c] for c in cols])} AS column_types FROM {t}"
    for t, cols in FEEDS.items()
])

PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY delivery_id, row_no) AS INTEGER) AS row_pos, *
FROM (SELECT * FROM price_feed ORDER BY delivery_id, row_no LIMIT 5)
"""

APPROX_QUANTILES_EXACT_SQL = _union([
    f"""SELECT '{t}' AS table_name, country_code, count(v) AS count, min(v) AS min,
        quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75,
        max(v) AS max
        FROM (SELECT country_code, {_present(VALUE[t])} AS v FROM {t}) WHERE v IS NOT NULL GROUP BY country_code"""
    for t in FEEDS
])
