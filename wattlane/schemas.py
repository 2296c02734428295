"""Declared schemas and domain constants.

Feeds and tables are always read with these schemas, never inferred, so a
changed upstream column fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------- feeds
_DELIVERY_FIELDS = [
    T.StructField("delivery_id", T.LongType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("chunk_start", T.TimestampType()),
    T.StructField("chunk_end", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("period_start", T.TimestampType()),
]

PRICE_FEED = T.StructType(_DELIVERY_FIELDS + [T.StructField("price_eur_mwh", T.DoubleType())])
LOAD_FEED = T.StructType(_DELIVERY_FIELDS + [T.StructField("load_mw", T.DoubleType())])
GENERATION_FEED = T.StructType(
    _DELIVERY_FIELDS
    + [
        T.StructField("psr_type", T.StringType()),
        T.StructField("measure", T.StringType()),
        T.StructField("gen_mw", T.DoubleType()),
    ]
)

FEED_SCHEMAS = {
    "price_feed": PRICE_FEED,
    "load_feed": LOAD_FEED,
    "generation_feed": GENERATION_FEED,
}

# Value column of each feed.
FEED_VALUE = {"price_feed": "price_eur_mwh", "load_feed": "load_mw", "generation_feed": "gen_mw"}

BIDDING_ZONES = T.StructType(
    [
        T.StructField("zone_code", T.StringType()),
        T.StructField("eic_code", T.StringType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("tz_name", T.StringType()),
        T.StructField("price_step_min", T.IntegerType()),
        T.StructField("load_step_min", T.IntegerType()),
        T.StructField("gen_step_min", T.IntegerType()),
        T.StructField("fetch_from", T.TimestampType()),
        T.StructField("fetch_to", T.TimestampType()),
    ]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

RUN_PARAMS = T.StructType(
    [
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("n_estimators", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("early_stopping_rounds", T.IntegerType()),
        T.StructField("random_state", T.IntegerType()),
        T.StructField("max_leaves", T.IntegerType()),
    ]
)
RUN_METRICS = T.StructType(
    [
        T.StructField("test_rmse", T.DoubleType()),
        T.StructField("test_mae", T.DoubleType()),
        T.StructField("test_r2", T.DoubleType()),
        T.StructField("test_mape", T.DoubleType()),
        T.StructField("val_rmse", T.DoubleType()),
    ]
)
TRAINING_RUNS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("params", RUN_PARAMS),
        T.StructField("metrics", RUN_METRICS),
        T.StructField("artifact_uri", T.StringType()),
    ]
)
MODEL_VERSIONS = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("alias", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

#: Runs whose fitted model is stored, and where.
SAVED_MODELS = T.StructType([T.StructField("run_id", T.StringType()), T.StructField("path", T.StringType())])

FORECAST_TARGETS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("target_start", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    **FEED_SCHEMAS,
    "bidding_zones": BIDDING_ZONES,
    "score_requests": SCORE_REQUESTS,
    "forecast_targets": FORECAST_TARGETS,
    "training_runs": TRAINING_RUNS,
    "model_versions": MODEL_VERSIONS,
}

# ----------------------------------------------------------- raw tables
RAW_PRICES = T.StructType(
    [
        T.StructField("country_code", T.StringType(), False),
        T.StructField("period_start", T.TimestampType(), False),
        T.StructField("price_eur_mwh", T.DoubleType()),
        T.StructField("run_id", T.LongType()),
    ]
)
RAW_LOAD = T.StructType(
    [
        T.StructField("country_code", T.StringType(), False),
        T.StructField("period_start", T.TimestampType(), False),
        T.StructField("load_mw", T.DecimalType(10, 2)),
        T.StructField("ingestion_timestamp", T.TimestampType()),
    ]
)
RAW_GENERATION = T.StructType(
    [
        T.StructField("country_code", T.StringType(), False),
        T.StructField("period_start", T.TimestampType(), False),
        T.StructField("fuel_type", T.StringType(), False),
        T.StructField("gen_mw", T.DecimalType(18, 2)),
        T.StructField("ingestion_timestamp", T.TimestampType()),
    ]
)

# ------------------------------------------------------------ constants
KEY = ["country_code", "period_start"]

# Feed fuel names (ENTSO-E production types) and the nine model fuels they map to.
FUEL_MAP = {
    "Fossil Hard coal": "Coal",
    "Fossil Brown coal/Lignite": "Coal",
    "Fossil Gas": "Gas",
    "Nuclear": "Nuclear",
    "Wind Onshore": "Wind",
    "Wind Offshore": "Wind",
    "Solar": "Solar",
    "Geothermal": "Geothermal",
    "Hydro Run-of-river and poundage": "Hydro",
    "Hydro Water Reservoir": "Hydro",
    "Hydro Pumped Storage": "Hydro",
    "Biomass": "Biomass",
    "Other renewable": "Other",
    "Other": "Other",
}

# The nine fuel columns of the wide tables, in their fixed order.
FUELS = ["Solar", "Wind", "Coal", "Gas", "Hydro", "Biomass", "Nuclear", "Geothermal", "Other"]

# Plausibility bounds applied after per-delivery deduplication (inclusive).
PRICE_BOUNDS = (-500.0, 5000.0)
LOAD_BOUNDS = (0.0, 100000.0)

# Audit thresholds on the stored matrix.
EXTREME_PRICE_HIGH = 2000.0
EXTREME_PRICE_LOW = -500.0

# Iberian gas price cap regime (zone, first and last UTC date, inclusive).
PRICE_CAP_RULES = [("ES", "2022-06-01", "2023-05-31")]

# Feature matrix layout.
CALENDAR_COLUMNS = ["hour", "dayofweek", "month", "is_weekend"]
HISTORY_COLUMNS = ["lag_24h", "lag_168h", "price_mean_24h", "load_mean_7d"]
MATRIX_COLUMNS = (
    KEY
    + ["price_eur_mwh", "load_mw"]
    + FUELS
    + CALENDAR_COLUMNS
    + HISTORY_COLUMNS
    + ["es_price_cap_flag"]
)
# Numeric model features in their fixed order (zone is added as a category).
FEATURE_COLUMNS = (
    ["load_mw"] + FUELS + CALENDAR_COLUMNS + HISTORY_COLUMNS + ["es_price_cap_flag"]
)
LABEL = "price_eur_mwh"

SPLITS = ["train", "val", "test"]
SPLIT_RATIOS = (0.70, 0.15, 0.15)

EXPERIMENT = "day_ahead_price"
MODEL_NAME = "energy_price_model"

MATRIX = T.StructType(
    [T.StructField("country_code", T.StringType()), T.StructField("period_start", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in ["price_eur_mwh", "load_mw"] + FUELS]
    + [T.StructField(c, T.ByteType()) for c in CALENDAR_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in HISTORY_COLUMNS]
    + [T.StructField("es_price_cap_flag", T.ByteType())]
)

#: Hourly market rows: prices, load and the nine fuels.
HOURLY = T.StructType(MATRIX.fields[: 4 + len(FUELS)])

# Columns the split audits expect, with their stored types.
EXPECTED_TYPES = [
    ("period_start", "timestamp"),
    ("price_eur_mwh", "double"),
    ("load_mw", "double"),
    ("hour", "tinyint"),
    ("is_weekend", "tinyint"),
    ("lag_24h", "double"),
]
# Columns that must never be null in the stored splits.
CRITICAL_COLUMNS = ["price_eur_mwh", "lag_24h", "lag_168h", "price_mean_24h"]
