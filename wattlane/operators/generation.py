"""Generation by fuel: map feed fuel names, sum per delivery, pivot wide."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlane import schemas
from wattlane.operators import clean

KEY = schemas.KEY
GEN_KEY = KEY + ["fuel_type"]


def fuel_of(psr_type: Column, mapping: dict[str, str] | None = None) -> Column:
    """The model fuel of a feed fuel name; null for names outside the mapping."""
    mapping = mapping or schemas.FUEL_MAP
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(lookup, psr_type)


def mapped_rows(generation_feed: DataFrame) -> DataFrame:
    """Distinct feed rows with their fuel: copies of a row collapse, null fuel for unmapped names."""
    rows = clean.distinct_rows(
        generation_feed, ["delivery_id", "row_no", "run_id", *KEY, "psr_type", "gen_mw"]
    )
    return rows.withColumn("fuel_type", fuel_of(F.col("psr_type")))


def by_fuel(rows: DataFrame) -> DataFrame:
    """Sum mapped readings per delivery, zone, time and fuel (all measures together)."""
    kept = rows.where(F.col("fuel_type").isNotNull() & F.col("gen_mw").isNotNull())
    return kept.groupBy("delivery_id", *KEY, "fuel_type").agg(
        F.max("run_id").alias("run_id"),
        F.sum("gen_mw").alias("gen_mw"),
        F.count("*").alias("row_count"),
    )


def generation_by_fuel(generation_feed: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per delivery: mapped generation summed per (zone, time, fuel), with the rows summed."""
    rows = clean.by_key(generation_feed.select(
        "delivery_id", "row_no", "run_id", *KEY, "psr_type", "gen_mw"), tasks)
    out = by_fuel(mapped_rows(rows))
    return out.select("delivery_id", "run_id", *KEY, "fuel_type", "gen_mw", "row_count")


def first_delivery_wins(per_delivery: DataFrame) -> DataFrame:
    """Insert deliveries in order, ignoring known keys: the earliest delivery's sum per key."""
    return per_delivery.groupBy(*GEN_KEY).agg(F.min_by("gen_mw", "delivery_id").alias("gen_mw"))


def pivot_fuels(long: DataFrame, value: str = "gen_mw", fuels: list[str] | None = None) -> DataFrame:
    """One row per (zone, time) with one column per fuel, summed; absent fuels are 0.0.

    The fuel list is fixed, so the pivot needs no discovery job and the columns
    never depend on which fuels occur.
    """
    fuels = fuels or schemas.FUELS
    sums = [
        F.coalesce(F.sum(F.when(F.col("fuel_type") == F.lit(f), F.col(value).cast("double"))), F.lit(0.0)).alias(f)
        for f in fuels
    ]
    return long.groupBy(*KEY).agg(*sums)
