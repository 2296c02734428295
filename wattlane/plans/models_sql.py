"""Reference SQL (DuckDB dialect) for the deterministic model and registry jobs."""

from __future__ import annotations

from wattlane.plans.features_sql import MATRIX_CTE

_FEATURES = ["load_mw", "Solar", "Wind", "Coal", "Gas", "Hydro", "Biomass", "Nuclear", "Geothermal", "Other",
             "hour", "dayofweek", "month", "is_weekend", "lag_24h", "lag_168h", "price_mean_24h", "load_mean_7d",
             "es_price_cap_flag"]

DESIGN_MATRIX_SQL = f"""WITH {MATRIX_CTE}
SELECT country_code, period_start, split, price_eur_mwh AS label,
       [{", ".join(f"CAST({c} AS DOUBLE)" for c in _FEATURES)}] AS features
FROM matrix_split"""

ENCODE_ZONES_SQL = f"""WITH {MATRIX_CTE},
zones AS (SELECT country_code, bool_or(split = 'train') AS seen FROM matrix_split GROUP BY country_code)
SELECT country_code,
       CAST(CASE WHEN seen THEN (SELECT count(*) FROM zones z WHERE z.seen AND z.country_code < zones.country_code)
                 ELSE (SELECT count(*) FROM zones z WHERE z.seen) END AS INTEGER) AS zone_index,
       seen
FROM zones"""

NAIVE_FORECAST_METRICS_SQL = f"""WITH {MATRIX_CTE},
pairs AS (
    SELECT split, 'lag_24h' AS predictor, price_eur_mwh AS y, lag_24h AS p FROM matrix_split
    UNION ALL SELECT split, 'lag_168h', price_eur_mwh, lag_168h FROM matrix_split
    UNION ALL SELECT split, 'price_mean_24h', price_eur_mwh, price_mean_24h FROM matrix_split
)
SELECT split, predictor, count(*) AS n, sqrt(avg((p - y) * (p - y))) AS rmse, avg(abs(p - y)) AS mae,
       CASE WHEN var_pop(y) > 0 THEN 1 - avg((p - y) * (p - y)) / var_pop(y)
            WHEN max(abs(p - y)) = 0 THEN 1.0 ELSE 0.0 END AS r2,
       coalesce(avg(abs(p - y) / abs(y)) FILTER (WHERE abs(y) > 1), 0.0) AS mape
FROM pairs WHERE y IS NOT NULL AND p IS NOT NULL
GROUP BY split, predictor"""

BEST_RUN_SQL = """
SELECT experiment, run_id, run_name, status, metrics.test_rmse AS test_rmse, artifact_uri
FROM training_runs
QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY metrics.test_rmse ASC NULLS LAST, run_id) = 1"""

RUN_HISTORY_SQL = """
SELECT run_id, experiment, run_name, status, started_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_s,
       params.learning_rate AS learning_rate, metrics.test_rmse AS test_rmse, metrics.test_mae AS test_mae,
       metrics.test_r2 AS test_r2, metrics.test_mape AS test_mape,
       CAST(row_number() OVER (PARTITION BY experiment ORDER BY metrics.test_rmse ASC NULLS LAST, run_id) AS INTEGER)
       AS rank
FROM training_runs"""

PROMOTE_CHAMPION_SQL = """
SELECT 'energy_price_model' AS model_name,
       CAST(coalesce((SELECT max(version) FROM model_versions WHERE model_name = 'energy_price_model'), 0) + 1
            AS INTEGER) AS version,
       run_id, 'champion' AS alias, current_timestamp AS registered_at
FROM training_runs WHERE experiment = 'day_ahead_price'
QUALIFY row_number() OVER (ORDER BY metrics.test_rmse ASC NULLS LAST, run_id) = 1"""

RESOLVE_MODEL_SQL = """
WITH champion AS (
    SELECT v.version, v.run_id, r.artifact_uri FROM model_versions v JOIN training_runs r USING (run_id)
    WHERE v.model_name = 'energy_price_model' AND v.alias = 'champion' AND r.artifact_uri IS NOT NULL
      AND v.version = (SELECT max(version) FROM model_versions
                       WHERE model_name = 'energy_price_model' AND alias = 'champion')
),
best AS (
    SELECT run_id, artifact_uri FROM training_runs WHERE experiment = 'day_ahead_price'
    QUALIFY row_number() OVER (ORDER BY metrics.test_rmse ASC NULLS LAST, run_id) = 1
)
SELECT 'energy_price_model' AS model_name, version, run_id, artifact_uri, 'registry' AS source FROM champion
UNION ALL
SELECT 'energy_price_model', CAST(NULL AS INTEGER), run_id, artifact_uri, 'run' FROM best
WHERE artifact_uri IS NOT NULL AND NOT EXISTS (SELECT 1 FROM champion)"""
