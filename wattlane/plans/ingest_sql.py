"""Reference SQL (DuckDB dialect) for the ingest jobs, over the landed tables as views.

Each constant states in plain SQL what the matching job in
:mod:`wattlane.plans.ingest` returns; the tests compare the two.
"""

from __future__ import annotations


def _clean_ctes(feed: str, value: str, lo: float, hi: float) -> str:
    return f"""
feed_rows AS (
    SELECT DISTINCT delivery_id, row_no, run_id, country_code, period_start,
           CASE WHEN isnan({value}) THEN NULL ELSE {value} END AS {value}
    FROM {feed}
),
first_rows AS (
    SELECT * FROM feed_rows
    QUALIFY row_number() OVER (PARTITION BY delivery_id, country_code, period_start ORDER BY row_no) = 1
),
bounded AS (
    SELECT * FROM first_rows WHERE {value} BETWEEN {lo} AND {hi}
),
kept AS (
    SELECT * FROM bounded
    QUALIFY row_number() OVER (
        PARTITION BY run_id, country_code, period_start ORDER BY delivery_id, row_no) = 1
)"""


PRICE_CLEAN_CTES = _clean_ctes("price_feed", "price_eur_mwh", -500, 5000)
LOAD_CLEAN_CTES = _clean_ctes("load_feed", "load_mw", 0, 100000)

CLEAN_PRICES_SQL = f"""
WITH {PRICE_CLEAN_CTES}
SELECT run_id, country_code, period_start, price_eur_mwh, delivery_id, row_no FROM kept
"""

CLEAN_LOAD_SQL = f"""
WITH {LOAD_CLEAN_CTES}
SELECT run_id, country_code, period_start, load_mw, delivery_id, row_no FROM kept
"""

RAW_PRICES_CTE = f"""
{PRICE_CLEAN_CTES},
raw_prices AS (
    SELECT country_code, period_start, price_eur_mwh FROM kept
    QUALIFY row_number() OVER (PARTITION BY country_code, period_start ORDER BY run_id DESC) = 1
)"""

INGEST_PRICES_SQL = f"""
WITH {RAW_PRICES_CTE}
SELECT country_code, period_start, price_eur_mwh FROM raw_prices
"""

_LOAD_FIRST = """
SELECT country_code, period_start, CAST(load_mw AS DECIMAL(10,2)) AS load_mw
FROM kept
QUALIFY row_number() OVER (PARTITION BY country_code, period_start ORDER BY run_id) = 1"""

RAW_LOAD_CTE = f"""
{LOAD_CLEAN_CTES.replace('feed_rows', 'load_rows').replace('first_rows', 'load_first').replace('bounded', 'load_bounded').replace('kept', 'load_kept')},
raw_load AS ({_LOAD_FIRST.replace('FROM kept', 'FROM load_kept')}
)"""

INGEST_LOAD_SQL = f"""
WITH {RAW_LOAD_CTE}
SELECT country_code, period_start, load_mw, current_timestamp AS ingestion_timestamp FROM raw_load
"""

GENERATION_BY_FUEL_CTE = """
gen_rows AS (
    SELECT DISTINCT delivery_id, row_no, run_id, country_code, period_start, psr_type,
           CASE WHEN isnan(gen_mw) THEN NULL ELSE gen_mw END AS gen_mw
    FROM generation_feed
),
gen_mapped AS (
    SELECT *, CASE psr_type
        WHEN 'Fossil Hard coal' THEN 'Coal'
        WHEN 'Fossil Brown coal/Lignite' THEN 'Coal'
        WHEN 'Fossil Gas' THEN 'Gas'
        WHEN 'Nuclear' THEN 'Nuclear'
        WHEN 'Wind Onshore' THEN 'Wind'
        WHEN 'Wind Offshore' THEN 'Wind'
        WHEN 'Solar' THEN 'Solar'
        WHEN 'Geothermal' THEN 'Geothermal'
        WHEN 'Hydro Run-of-river and poundage' THEN 'Hydro'
        WHEN 'Hydro Water Reservoir' THEN 'Hydro'
        WHEN 'Hydro Pumped Storage' THEN 'Hydro'
        WHEN 'Biomass' THEN 'Biomass'
        WHEN 'Other renewable' THEN 'Other'
        WHEN 'Other' THEN 'Other'
    END AS fuel_type
    FROM gen_rows
),
gen_by_fuel AS (
    SELECT delivery_id, max(run_id) AS run_id, country_code, period_start, fuel_type,
           sum(gen_mw) AS gen_mw, count(*) AS row_count
    FROM gen_mapped
    WHERE fuel_type IS NOT NULL AND gen_mw IS NOT NULL
    GROUP BY delivery_id, country_code, period_start, fuel_type
)"""

GENERATION_BY_FUEL_SQL = f"""
WITH {GENERATION_BY_FUEL_CTE}
SELECT delivery_id, run_id, country_code, period_start, fuel_type, gen_mw, row_count FROM gen_by_fuel
"""

RAW_GENERATION_CTE = f"""
{GENERATION_BY_FUEL_CTE},
raw_generation AS (
    SELECT country_code, period_start, fuel_type, CAST(gen_mw AS DECIMAL(18,2)) AS gen_mw
    FROM gen_by_fuel
    QUALIFY row_number() OVER (PARTITION BY country_code, period_start, fuel_type ORDER BY delivery_id) = 1
)"""

INGEST_GENERATION_SQL = f"""
WITH {RAW_GENERATION_CTE}
SELECT country_code, period_start, fuel_type, gen_mw, current_timestamp AS ingestion_timestamp
FROM raw_generation
"""


def _counts(feed_name: str, ctes: str) -> str:
    return f"""
    SELECT '{feed_name}' AS feed, f.run_id, f.country_code, f.fetched,
           f.fetched - coalesce(b.n, 0) AS removed,
           coalesce(s.submitted, 0) AS submitted, coalesce(s.stored, 0) AS stored
    FROM (SELECT run_id, country_code, count(*) AS fetched FROM feed_rows GROUP BY ALL) f
    LEFT JOIN (SELECT run_id, country_code, count(*) AS n FROM bounded GROUP BY ALL) b
      USING (run_id, country_code)
    LEFT JOIN (
        SELECT run_id, country_code, count(*) AS submitted,
               count(*) FILTER (WHERE is_new) AS stored
        FROM (SELECT *, run_id = min(run_id) OVER (PARTITION BY country_code, period_start) AS is_new
              FROM kept)
        GROUP BY ALL
    ) s USING (run_id, country_code)"""


INGEST_COUNTS_SQL = f"""
WITH price_counts AS (
    WITH {PRICE_CLEAN_CTES}
    {_counts('price', PRICE_CLEAN_CTES)}
),
load_counts AS (
    WITH {LOAD_CLEAN_CTES}
    {_counts('load', LOAD_CLEAN_CTES)}
),
generation_counts AS (
    WITH {GENERATION_BY_FUEL_CTE}
    SELECT 'generation' AS feed, f.run_id, f.country_code, f.fetched, f.removed,
           coalesce(s.submitted, 0) AS submitted, coalesce(s.stored, 0) AS stored
    FROM (SELECT run_id, country_code, count(*) AS fetched,
                 count(*) FILTER (WHERE fuel_type IS NULL OR gen_mw IS NULL) AS removed
          FROM gen_mapped GROUP BY ALL) f
    LEFT JOIN (
        SELECT run_id, country_code, count(*) AS submitted, count(*) FILTER (WHERE is_new) AS stored
        FROM (SELECT *, delivery_id = min(delivery_id)
                        OVER (PARTITION BY country_code, period_start, fuel_type) AS is_new
              FROM gen_by_fuel)
        GROUP BY ALL
    ) s USING (run_id, country_code)
)
SELECT feed, run_id, country_code, CAST(fetched AS BIGINT) AS fetched, CAST(removed AS BIGINT) AS removed,
       CAST(submitted AS BIGINT) AS submitted, CAST(stored AS BIGINT) AS stored
FROM (SELECT * FROM price_counts UNION ALL SELECT * FROM load_counts UNION ALL SELECT * FROM generation_counts)
"""

ZONE_CHUNKS_SQL = """
WITH feeds(feed, monthly) AS (VALUES ('price', true), ('load', true), ('generation', false)),
windows AS (
    SELECT z.zone_code, f.feed, k AS chunk_no,
           CASE WHEN f.monthly THEN z.fetch_from + to_months(k) ELSE z.fetch_from + to_days(7 * k) END AS chunk_start,
           least(CASE WHEN f.monthly THEN z.fetch_from + to_months(k + 1)
                      ELSE z.fetch_from + to_days(7 * (k + 1)) END, z.fetch_to) AS chunk_end,
           z.fetch_to
    FROM bidding_zones z CROSS JOIN feeds f,
         range(0, CAST(greatest(0, datediff('day', z.fetch_from, z.fetch_to)) / 7 + 2 AS BIGINT)) r(k)
)
SELECT zone_code, feed, CAST(chunk_no AS INTEGER) AS chunk_no, chunk_start, chunk_end
FROM windows WHERE chunk_start < fetch_to
"""

PRICE_REVISIONS_SQL = f"""
WITH {PRICE_CLEAN_CTES},
steps AS (
    SELECT run_id, country_code, price_eur_mwh,
           lag(price_eur_mwh) OVER (PARTITION BY country_code, period_start ORDER BY run_id) AS prev FROM kept
)
SELECT run_id, country_code, count(*) AS refetched,
       count(*) FILTER (WHERE abs(price_eur_mwh - prev) > 0) AS revised,
       max(abs(price_eur_mwh - prev)) AS max_abs_change
FROM steps WHERE prev IS NOT NULL GROUP BY run_id, country_code
"""
