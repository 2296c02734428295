"""Request validation job over the received scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlane.operators import requests
from wattlane.sources import feeds


def validate_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every request body parsed and validated: accepted flag, failing fields, typed fields."""
    return requests.validate(feeds.read_table(spark, source_dir, "score_requests"))
