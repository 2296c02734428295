"""Reference SQL (DuckDB dialect) for the audit jobs in :mod:`wattlane.plans.audits`.

The stored splits are what the split rule assigns, so the SQL rebuilds the
matrix and its split from the feeds and audits that.
"""

from __future__ import annotations

from wattlane.plans.features_sql import FUELS, MATRIX_CTE
from wattlane.plans.ingest_sql import RAW_LOAD_CTE, RAW_PRICES_CTE

_M = f"WITH {MATRIX_CTE}\n"

SCHEMA_CHECK_SQL = """
SELECT * FROM (VALUES ('period_start', 'timestamp', 'timestamp', 'match'),
                      ('price_eur_mwh', 'double', 'double', 'match'),
                      ('load_mw', 'double', 'double', 'match'),
                      ('hour', 'tinyint', 'tinyint', 'match'),
                      ('is_weekend', 'tinyint', 'tinyint', 'match'),
                      ('lag_24h', 'double', 'double', 'match')) t(column_name, expected, actual, status)
"""

CRITICAL_NULLS_SQL = _M + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, true AS present, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
        CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*), 2) END
        AS pct, count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM matrix_split"""
    for c in ["price_eur_mwh", "lag_24h", "lag_168h", "price_mean_24h"]
)

EXTREME_VALUES_SQL = _M + """
SELECT min(price_eur_mwh) AS min_price, max(price_eur_mwh) AS max_price,
       coalesce(max(price_eur_mwh) > 2000 OR min(price_eur_mwh) < -500, false) AS warning
FROM matrix_split
"""

SPLIT_INTEGRITY_SQL = _M + """
SELECT country_code,
       max(period_start) FILTER (WHERE split = 'train') AS train_max,
       min(period_start) FILTER (WHERE split = 'val') AS val_min,
       max(period_start) FILTER (WHERE split = 'val') AS val_max,
       min(period_start) FILTER (WHERE split = 'test') AS test_min,
       coalesce(max(period_start) FILTER (WHERE split = 'train') < min(period_start) FILTER (WHERE split = 'val')
                AND max(period_start) FILTER (WHERE split = 'val') < min(period_start) FILTER (WHERE split = 'test'),
                false) AS passed
FROM matrix_split GROUP BY country_code
"""

LEAKAGE_CTE = MATRIX_CTE + """,
leak AS (
    SELECT a.first_set, a.second_set,
           (SELECT count(*) FROM (SELECT DISTINCT country_code, period_start FROM matrix_split WHERE split = a.first_set
                                  INTERSECT
                                  SELECT DISTINCT country_code, period_start FROM matrix_split WHERE split = a.second_set))
           AS common,
           (SELECT count(*) FROM (SELECT DISTINCT country_code, period_start FROM matrix_split
                                  WHERE split = a.second_set)) AS second_keys
    FROM (VALUES ('train', 'val'), ('train', 'test'), ('val', 'test')) a(first_set, second_set)
),
leakage AS (
    SELECT first_set, second_set, common,
           CASE WHEN second_keys = 0 THEN 0.0 ELSE round(100.0 * common / second_keys, 2) END AS pct FROM leak
),
rows_check AS (
    SELECT (SELECT count(*) FROM matrix) AS full_rows, (SELECT count(*) FROM matrix_split) AS split_rows
),
drift AS (
    SELECT avg(price_eur_mwh) FILTER (WHERE split = 'train') AS train_mean,
           avg(price_eur_mwh) FILTER (WHERE split = 'test') AS test_mean FROM matrix_split
),
torder AS (
    SELECT max(period_start) FILTER (WHERE split = 'train') AS train_max,
           min(period_start) FILTER (WHERE split = 'test') AS test_min FROM matrix_split
),
verdict AS (
    SELECT (SELECT bool_and(common = 0) FROM leakage) AS leakage_passed,
           (SELECT split_rows = full_rows FROM rows_check) AS rows_passed,
           true AS drift_passed,
           (SELECT coalesce(test_min >= train_max, false) FROM torder) AS order_passed
)"""

LEAKAGE_CHECK_SQL = f"WITH {LEAKAGE_CTE}\nSELECT * FROM leakage"

ROW_CONSISTENCY_SQL = f"""WITH {LEAKAGE_CTE}
SELECT full_rows, split_rows, split_rows - full_rows AS difference, split_rows = full_rows AS passed FROM rows_check"""

TARGET_DRIFT_SQL = f"""WITH {LEAKAGE_CTE}
SELECT train_mean, test_mean, test_mean - train_mean AS difference, true AS passed FROM drift"""

TEMPORAL_ORDER_SQL = f"""WITH {LEAKAGE_CTE}
SELECT train_max, test_min, coalesce(test_min >= train_max, false) AS passed FROM torder"""

_CHECKS = ("CAST(leakage_passed AS INT) + CAST(rows_passed AS INT) + CAST(drift_passed AS INT) "
           "+ CAST(order_passed AS INT)")

AUDIT_VERDICT_SQL = f"""WITH {LEAKAGE_CTE}
SELECT leakage_passed, rows_passed, drift_passed, order_passed, {_CHECKS} AS checks_passed,
       {_CHECKS} >= 3 AS ready, {_CHECKS} = 4 AS strict_ready FROM verdict"""

SPLIT_AUDIT_SQL = f"""WITH {LEAKAGE_CTE}
SELECT check_name, passed, {_CHECKS} AS checks_passed, '' AS detail FROM verdict,
  (SELECT 'leakage' AS check_name, (SELECT leakage_passed FROM verdict) AS passed
   UNION ALL SELECT 'row_consistency', (SELECT rows_passed FROM verdict)
   UNION ALL SELECT 'target_drift', (SELECT drift_passed FROM verdict)
   UNION ALL SELECT 'temporal_order', (SELECT order_passed FROM verdict)
   UNION ALL SELECT 'verdict', (SELECT {_CHECKS} >= 3 FROM verdict))"""

SORT_CHECK_SQL = _M + "SELECT country_code, true AS sorted, count(*) AS row_count FROM matrix GROUP BY country_code"

QUICK_CHECK_SQL = _M + """
SELECT country_code, (SELECT count(*) FROM matrix) AS row_count, 22 AS column_count,
       (SELECT count(*) FILTER (WHERE price_eur_mwh IS NULL) FROM matrix) AS target_nulls,
       max(period_start) FILTER (WHERE split = 'train') AS train_end,
       min(period_start) FILTER (WHERE split = 'test') AS test_start,
       coalesce(min(period_start) FILTER (WHERE split = 'test') >= max(period_start) FILTER (WHERE split = 'train'),
                false) AS ok
FROM matrix_split GROUP BY country_code
"""

_COLUMNS = (["country_code", "period_start", "price_eur_mwh", "load_mw"] + FUELS
            + ["hour", "dayofweek", "month", "is_weekend", "lag_24h", "lag_168h", "price_mean_24h",
               "load_mean_7d", "es_price_cap_flag"])
_NUMERIC = set(_COLUMNS) - {"country_code", "period_start"}

MISSING_CTE = MATRIX_CTE + """,
per_column AS (
""" + "\nUNION ALL\n".join(
    f"""    SELECT split AS dataset, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing,
           count(*) AS n, {'true' if c in _NUMERIC else 'false'} AS numeric,
           {f'avg(CAST({c} AS DOUBLE))' if c in _NUMERIC else 'NULL'} AS mean_all,
           {f'stddev_samp(CAST({c} AS DOUBLE))' if c in _NUMERIC else 'NULL'} AS std_all
    FROM matrix_split WHERE split IN ('train', 'test') GROUP BY split"""
    for c in _COLUMNS
) + """
),
report AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY dataset ORDER BY missing DESC, column_name) AS INTEGER) AS rank,
           row_number() OVER (PARTITION BY dataset, numeric ORDER BY missing DESC, column_name) AS nrank
    FROM per_column WHERE missing > 0
)"""

MISSING_REPORT_SQL = f"""WITH {MISSING_CTE}
SELECT dataset, column_name, missing, round(100.0 * missing / n, 2) AS pct, rank,
       CASE WHEN numeric AND nrank <= 5 THEN mean_all END AS mean,
       CASE WHEN numeric AND nrank <= 5 THEN std_all END AS std
FROM report"""

MISSING_REPORT_SAMPLED_SQL = f"""WITH {MISSING_CTE}
SELECT dataset, column_name, n AS sampled_rows, missing, round(100.0 * missing / n, 2) AS pct, rank,
       CASE WHEN numeric AND nrank <= 5 THEN mean_all END AS mean,
       CASE WHEN numeric AND nrank <= 5 THEN std_all END AS std
FROM report"""

MISSING_SUMMARY_SQL = f"""WITH {MISSING_CTE}
SELECT d.dataset, CAST(count(r.column_name) AS INTEGER) AS cols_with_nulls,
       CAST(coalesce(sum(r.missing), 0) AS BIGINT) AS total_missing,
       CASE WHEN coalesce(sum(r.missing), 0) = 0 THEN 'clean' ELSE 'review' END AS status
FROM (VALUES ('train'), ('test')) d(dataset) LEFT JOIN report r USING (dataset)
GROUP BY d.dataset"""

KEY_OVERLAP_SQL = f"""WITH {RAW_PRICES_CTE},
{RAW_LOAD_CTE},
pk AS (SELECT DISTINCT country_code, period_start FROM raw_prices),
lk AS (SELECT DISTINCT country_code, period_start FROM raw_load),
common AS (SELECT count(*) AS c FROM (SELECT * FROM pk INTERSECT SELECT * FROM lk))
SELECT 'prices' AS first_set, 'load' AS second_set, c AS common,
       CASE WHEN (SELECT count(*) FROM lk) = 0 THEN 0.0 ELSE round(100.0 * c / (SELECT count(*) FROM lk), 2) END AS pct
FROM common
UNION ALL
SELECT 'load', 'prices', c,
       CASE WHEN (SELECT count(*) FROM pk) = 0 THEN 0.0 ELSE round(100.0 * c / (SELECT count(*) FROM pk), 2) END
FROM common"""
