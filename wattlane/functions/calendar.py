"""Calendar features and regime flags of hourly rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlane import schemas
from wattlane.functions import timecols


def calendar_columns(ts: str = "period_start") -> dict[str, Column]:
    """``hour``, ``dayofweek`` (1 = Monday), ``month`` and ``is_weekend`` as tinyint, in UTC."""
    dow = timecols.iso_weekday(ts)
    return {
        "hour": timecols.utc_hour(ts).cast("tinyint"),
        "dayofweek": dow.cast("tinyint"),
        "month": timecols.utc_month(ts).cast("tinyint"),
        "is_weekend": F.when(dow.isin(6, 7), 1).otherwise(0).cast("tinyint"),
    }


def regime_flag(
    zone: str = "country_code",
    ts: str = "period_start",
    rules: Sequence[tuple[str, str, str]] = tuple(schemas.PRICE_CAP_RULES),
) -> Column:
    """1 when ``zone`` equals a rule's zone and the UTC date lies in its inclusive range, else 0."""
    day = timecols.utc_date(ts)
    hit = F.lit(False)
    for code, first, last in rules:
        hit = hit | (
            (F.col(zone) == F.lit(code))
            & (day >= F.to_date(F.lit(first)))
            & (day <= F.to_date(F.lit(last)))
        )
    return F.when(hit, 1).otherwise(0).cast("tinyint")
