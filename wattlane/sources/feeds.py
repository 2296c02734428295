"""Read landed tables with their declared schemas.

Feed values arrive with NaN as well as null; Spark treats NaN as an ordinary
(and the largest) double, so NaN is turned into null on entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlane import schemas


def nan_to_null(c: Column) -> Column:
    """``c`` with NaN replaced by null."""
    return F.when(~F.isnan(c), c)


def with_nan_as_null(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every double column of ``df``."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    if not doubles:
        return df
    return df.withColumns({c: nan_to_null(F.col(c)) for c in doubles})


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``source_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a feed with its declared schema and NaN turned into null."""
    return with_nan_as_null(read_table(spark, source_dir, name))


def read_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed(spark, source_dir, "price_feed")


def read_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed(spark, source_dir, "load_feed")


def read_generation(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed(spark, source_dir, "generation_feed")


