"""Hourly market table: prices joined with load and fuels, averaged per zone and hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlane import schemas
from wattlane.functions import timecols
from wattlane.operators import series

KEY = schemas.KEY
VALUE_COLUMNS = ["price_eur_mwh", "load_mw"] + schemas.FUELS


def hourly_mean(df: DataFrame, values: list[str], count_as: str | None = None, tasks: int = 0) -> DataFrame:
    """Mean of each value column per zone and UTC clock hour, by at least ``tasks`` tasks; nulls skipped, empty hours absent."""
    aggs = [F.avg(c).alias(c) for c in values]
    if count_as:
        aggs.append(F.count("*").alias(count_as))
    hourly = df.withColumn("period_start", timecols.hour_start("period_start"))
    return series.deal(hourly, *KEY, least=tasks).groupBy(*KEY).agg(*aggs)


def join_exact(prices: DataFrame, load: DataFrame, wide: DataFrame) -> DataFrame:
    """Left-join load and the fuel columns onto the price rows at exactly equal times."""
    load = load.select(*KEY, F.col("load_mw").cast("double").alias("load_mw"))
    return prices.select(*KEY, "price_eur_mwh").join(load, KEY, "left").join(
        wide.select(*KEY, *schemas.FUELS), KEY, "left"
    )


def hourly_market(prices: DataFrame, load: DataFrame, wide: DataFrame, tasks: int = 0) -> DataFrame:
    """Join at exact times, then average every value per zone and hour.

    Only readings at times that have a price count, so with hourly prices the
    quarter-hour load and generation readings off the hour are ignored.
    """
    return hourly_mean(join_exact(prices, load, wide), VALUE_COLUMNS, tasks=tasks).select(*KEY, *VALUE_COLUMNS)


def hourly_market_resampled(prices: DataFrame, load: DataFrame, wide: DataFrame, tasks: int = 0) -> DataFrame:
    """Average each input per zone and hour first, then join the hours that have a price."""
    p = hourly_mean(prices, ["price_eur_mwh"], tasks=tasks)
    ld = hourly_mean(load.withColumn("load_mw", F.col("load_mw").cast("double")), ["load_mw"], tasks=tasks)
    g = hourly_mean(wide, schemas.FUELS, tasks=tasks)
    return p.join(ld, KEY, "left").join(g, KEY, "left").select(*KEY, *VALUE_COLUMNS)


def hourly_load(load: DataFrame, tasks: int = 0) -> DataFrame:
    """Hourly mean load per zone with the number of readings averaged."""
    ld = load.withColumn("load_mw", F.col("load_mw").cast("double"))
    return hourly_mean(ld, ["load_mw"], count_as="readings", tasks=tasks).select(*KEY, "load_mw", "readings")


def daily_report(hourly: DataFrame, zones: DataFrame) -> DataFrame:
    """Prices per zone and local delivery day: mean, peak hours, negative hours, and what load, wind and solar power met.

    ``zones`` names each zone's time zone; UTC counts where it has none. ``complete`` tells whether every hour that starts on
    the local day is there: 23 or 25 of them when clocks change. Weighted prices leave out hours without a positive weight.
    """
    names = zones.select(F.col("zone_code").alias("country_code"), "tz_name").dropDuplicates(["country_code"])
    rows = hourly.join(names, "country_code", "left").withColumn("tz_name", F.coalesce("tz_name", F.lit("UTC")))
    local = F.from_utc_timestamp("period_start", F.col("tz_name"))
    rows = rows.withColumns({"delivery_day": timecols.utc_date(local), "_hour": timecols.utc_hour(local)})
    price = F.col("price_eur_mwh")

    def weighted(weight: str) -> Column:
        used = F.col(weight) > 0
        return F.sum(F.when(used, price * F.col(weight))) / F.sum(F.when(used & price.isNotNull(), F.col(weight)))

    def first_hour(days_later: int) -> Column:
        """Number of the first UTC hour that starts on the local day, or on a later one."""
        midnight = F.timestamp_seconds((F.unix_date("delivery_day") + days_later) * timecols.SECONDS_PER_DAY)
        return F.ceil(F.unix_seconds(F.to_utc_timestamp(midnight, F.col("tz_name"))) / timecols.SECONDS_PER_HOUR)

    days = rows.groupBy("country_code", "delivery_day", "tz_name").agg(
        F.count("*").alias("hours"), F.avg(price).alias("base_price"),
        F.avg(F.when(F.col("_hour").between(8, 19), price)).alias("peak_price"), F.count_if(price < 0).alias("negative_hours"),
        weighted("load_mw").alias("load_price"), weighted("Wind").alias("wind_price"), weighted("Solar").alias("solar_price"))
    return days.select("country_code", "delivery_day", "hours", (F.col("hours") == first_hour(1) - first_hour(0)).alias("complete"),
                       "base_price", "peak_price", "negative_hours", "load_price", "wind_price", "solar_price")
