"""Reference SQL (DuckDB dialect) for the streaming ingest jobs: the batch tables they must converge to."""

from __future__ import annotations

from wattlane.plans.ingest_sql import RAW_GENERATION_CTE, RAW_LOAD_CTE, RAW_PRICES_CTE

INGEST_FEEDS_STREAM_SQL = f"""
WITH {RAW_PRICES_CTE},
{RAW_LOAD_CTE},
{RAW_GENERATION_CTE}
SELECT 'prices' AS table_name, country_code, period_start, CAST(NULL AS VARCHAR) AS fuel_type,
       price_eur_mwh AS value FROM raw_prices
UNION ALL
SELECT 'load', country_code, period_start, NULL, CAST(load_mw AS DOUBLE) FROM raw_load
UNION ALL
SELECT 'generation', country_code, period_start, fuel_type, CAST(gen_mw AS DOUBLE) FROM raw_generation
"""

HOURLY_PRICES_STREAM_SQL = f"""
WITH {RAW_PRICES_CTE}
SELECT country_code, to_timestamp(floor(epoch(period_start) / 3600) * 3600) AS period_start,
       avg(price_eur_mwh) AS price_eur_mwh, count(*) AS readings
FROM raw_prices GROUP BY 1, 2
"""
