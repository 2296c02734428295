"""Reference SQL (DuckDB dialect) for the feature jobs in :mod:`wattlane.plans.features`."""

from __future__ import annotations

from wattlane.plans.ingest_sql import RAW_GENERATION_CTE, RAW_LOAD_CTE, RAW_PRICES_CTE

FUELS = ["Solar", "Wind", "Coal", "Gas", "Hydro", "Biomass", "Nuclear", "Geothermal", "Other"]
_FUEL_LIST = ", ".join(FUELS)
_FUEL_SUMS = ",\n           ".join(
    f"CAST(coalesce(sum(gen_mw) FILTER (WHERE fuel_type = '{f}'), 0) AS DOUBLE) AS {f}" for f in FUELS
)
_FUEL_AVGS = ", ".join(f"avg({f}) AS {f}" for f in FUELS)


def _hour(col: str) -> str:
    return f"to_timestamp(floor(epoch({col}) / 3600) * 3600)"


WIDE_CTE = f"""
{RAW_GENERATION_CTE},
wide AS (
    SELECT country_code, period_start,
           {_FUEL_SUMS}
    FROM raw_generation GROUP BY country_code, period_start
)"""

GENERATION_WIDE_SQL = f"""
WITH {WIDE_CTE}
SELECT country_code, period_start, {_FUEL_LIST} FROM wide
"""

HOURLY_CTE = f"""
{RAW_PRICES_CTE},
{RAW_LOAD_CTE},
{WIDE_CTE},
joined AS (
    SELECT p.country_code, p.period_start, p.price_eur_mwh, CAST(l.load_mw AS DOUBLE) AS load_mw,
           {", ".join("w." + f for f in FUELS)}
    FROM raw_prices p
    LEFT JOIN raw_load l USING (country_code, period_start)
    LEFT JOIN wide w USING (country_code, period_start)
),
hourly AS (
    SELECT country_code, {_hour('period_start')} AS period_start,
           avg(price_eur_mwh) AS price_eur_mwh, avg(load_mw) AS load_mw, {_FUEL_AVGS}
    FROM joined GROUP BY 1, 2
)"""

HOURLY_MARKET_SQL = f"""
WITH {HOURLY_CTE}
SELECT country_code, period_start, price_eur_mwh, load_mw, {_FUEL_LIST} FROM hourly
"""

HOURLY_MARKET_RESAMPLED_SQL = f"""
WITH {RAW_PRICES_CTE},
{RAW_LOAD_CTE},
{WIDE_CTE},
hp AS (SELECT country_code, {_hour('period_start')} AS period_start, avg(price_eur_mwh) AS price_eur_mwh
       FROM raw_prices GROUP BY 1, 2),
hl AS (SELECT country_code, {_hour('period_start')} AS period_start, avg(CAST(load_mw AS DOUBLE)) AS load_mw
       FROM raw_load GROUP BY 1, 2),
hg AS (SELECT country_code, {_hour('period_start')} AS period_start, {_FUEL_AVGS}
       FROM wide GROUP BY 1, 2)
SELECT hp.country_code, hp.period_start, hp.price_eur_mwh, hl.load_mw, {", ".join("hg." + f for f in FUELS)}
FROM hp LEFT JOIN hl USING (country_code, period_start) LEFT JOIN hg USING (country_code, period_start)
"""

HOURLY_LOAD_SQL = f"""
WITH {RAW_LOAD_CTE}
SELECT country_code, {_hour('period_start')} AS period_start, avg(CAST(load_mw AS DOUBLE)) AS load_mw,
       count(*) AS readings
FROM raw_load GROUP BY 1, 2
"""

HISTORY_CTE = f"""
{HOURLY_CTE},
filled AS (
    SELECT *, load_mw IS NULL AS load_was_null,
           coalesce(last_value(load_mw IGNORE NULLS) OVER (
               PARTITION BY country_code ORDER BY period_start
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS load_filled
    FROM hourly
),
hist AS (
    SELECT *,
        lag(price_eur_mwh, 24) OVER w AS lag_24h,
        lag(price_eur_mwh, 168) OVER w AS lag_168h,
        CASE WHEN count(price_eur_mwh) OVER (w ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24
             THEN avg(price_eur_mwh) OVER (w ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) END AS price_mean_24h,
        CASE WHEN count(load_filled) OVER (w ROWS BETWEEN 167 PRECEDING AND CURRENT ROW) = 168
             THEN avg(load_filled) OVER (w ROWS BETWEEN 167 PRECEDING AND CURRENT ROW) END AS load_mean_7d,
        CASE WHEN count(price_eur_mwh) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) = 24
             THEN avg(price_eur_mwh) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) END AS price_mean_24h_past,
        CASE WHEN count(load_filled) OVER (w ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) = 168
             THEN avg(load_filled) OVER (w ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) END AS load_mean_7d_past,
        timezone('UTC', period_start) AS utc_time
    FROM filled
    WINDOW w AS (PARTITION BY country_code ORDER BY period_start)
)"""

FORWARD_FILL_LOAD_SQL = f"""
WITH {HISTORY_CTE}
SELECT country_code, period_start, load_filled AS load_mw, load_was_null FROM hist
"""

PRICE_LAGS_SQL = f"""
WITH {HISTORY_CTE}
SELECT country_code, period_start, lag_24h, lag_168h FROM hist
"""

ROLLING_MEANS_SQL = f"""
WITH {HISTORY_CTE}
SELECT country_code, period_start, price_mean_24h, load_mean_7d FROM hist
"""

ROLLING_MEANS_PAST_ONLY_SQL = f"""
WITH {HISTORY_CTE}
SELECT country_code, period_start, price_mean_24h_past, load_mean_7d_past FROM hist
"""

_CALENDAR = """
CAST(hour(utc_time) AS TINYINT) AS hour,
CAST(isodow(utc_time) AS TINYINT) AS dayofweek,
CAST(month(utc_time) AS TINYINT) AS month,
CAST(CASE WHEN isodow(utc_time) IN (6, 7) THEN 1 ELSE 0 END AS TINYINT) AS is_weekend"""

_FLAG = """
CAST(CASE WHEN country_code = 'ES' AND CAST(utc_time AS DATE) BETWEEN DATE '2022-06-01' AND DATE '2023-05-31'
          THEN 1 ELSE 0 END AS TINYINT) AS es_price_cap_flag"""

CALENDAR_FEATURES_SQL = f"""
WITH {HOURLY_CTE}
SELECT country_code, period_start, {_CALENDAR}
FROM (SELECT *, timezone('UTC', period_start) AS utc_time FROM hourly)
"""

PRICE_CAP_FLAG_SQL = f"""
WITH {HOURLY_CTE}
SELECT country_code, period_start, {_FLAG}
FROM (SELECT *, timezone('UTC', period_start) AS utc_time FROM hourly)
"""

LAGS_BY_TIME_SQL = f"""
WITH {HOURLY_CTE}
SELECT h.country_code, h.period_start, a.price_eur_mwh AS lag_24h_time, b.price_eur_mwh AS lag_168h_time
FROM hourly h
LEFT JOIN hourly a ON a.country_code = h.country_code AND a.period_start = h.period_start - INTERVAL 24 HOUR
LEFT JOIN hourly b ON b.country_code = h.country_code AND b.period_start = h.period_start - INTERVAL 168 HOUR
"""

MATRIX_CTE = f"""
{HISTORY_CTE},
matrix AS (
    SELECT country_code, period_start, price_eur_mwh, load_filled AS load_mw, {_FUEL_LIST},
           {_CALENDAR},
           lag_24h, lag_168h, price_mean_24h, load_mean_7d,
           {_FLAG}
    FROM hist
    WHERE price_eur_mwh IS NOT NULL AND lag_24h IS NOT NULL AND lag_168h IS NOT NULL
),
matrix_split AS (
    SELECT *, CASE
        WHEN pos < floor(n * CAST(0.7 AS DOUBLE)) THEN 'train'
        WHEN pos < floor(n * (CAST(0.7 AS DOUBLE) + CAST(0.15 AS DOUBLE))) THEN 'val'
        ELSE 'test' END AS split
    FROM (SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY period_start) - 1 AS pos,
                 count(*) OVER (PARTITION BY country_code) AS n
          FROM matrix)
)"""

MATRIX_COLUMNS = (
    "country_code, period_start, price_eur_mwh, load_mw, " + _FUEL_LIST
    + ", hour, dayofweek, month, is_weekend, lag_24h, lag_168h, price_mean_24h, load_mean_7d, es_price_cap_flag"
)

FEATURE_MATRIX_SQL = f"""
WITH {MATRIX_CTE}
SELECT {MATRIX_COLUMNS} FROM matrix
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH {MATRIX_CTE}
SELECT country_code, period_start, split FROM matrix_split
"""

SPLIT_BOUNDS_SQL = f"""
WITH {MATRIX_CTE}
SELECT country_code, split, min(period_start) AS first_start, max(period_start) AS last_start,
       count(*) AS row_count
FROM matrix_split GROUP BY country_code, split
"""

HOURLY_GAPS_SQL = f"""
WITH {HOURLY_CTE},
steps AS (
    SELECT country_code, period_start,
           lag(period_start) OVER (PARTITION BY country_code ORDER BY period_start) AS prev FROM hourly
)
SELECT country_code, prev + INTERVAL 1 HOUR AS gap_start, period_start - INTERVAL 1 HOUR AS gap_end,
       CAST((epoch(period_start) - epoch(prev)) / 3600 - 1 AS BIGINT) AS missing_hours
FROM steps WHERE prev IS NOT NULL AND epoch(period_start) - epoch(prev) > 3600
"""
