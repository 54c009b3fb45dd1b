"""Build the two dimensions and three fact tables from raw rows. Each uses partial aggregation before its shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, month, when, year

from cropmart.domain import DEFAULT_REGION, MEASURE_CODES, SUMMER_SEASON, Region, Season
from cropmart.functions.dates import in_season, season_year
from cropmart.functions.names import strip_state_suffix
from cropmart.tables import (
    DIM_MUNICIPALITY,
    FACT_MONTHLY_PRICE,
    FACT_PRODUCTION,
    FACT_SEASON_WEATHER,
    Table,
)


def get_name_variants(
    raw_production: DataFrame, dimension: Table, region: Region = DEFAULT_REGION
) -> DataFrame:
    """Return a dimension's ``code`` and ``name`` pairs from the raw rows, including null names.

    Pairs are deduplicated before names are cleaned, so the result may still contain duplicates.
    """
    (key_column,) = dimension.key
    if dimension is DIM_MUNICIPALITY:
        name_column = "municipality_name"
        cleaned_name = strip_state_suffix(col("municipality_name"), region.state_code)
    else:
        name_column = "crop_name"
        cleaned_name = col("crop_name")
    pairs = (
        raw_production.filter(col(key_column).isNotNull())
        .select(key_column, name_column)
        .distinct()
    )
    return pairs.select(col(key_column).alias("code"), cleaned_name.alias("name"))


def summarize_names(
    raw_production: DataFrame, dimension: Table, region: Region = DEFAULT_REGION
) -> DataFrame:
    """Return one row per ``code`` with its ``first_name`` and ``last_name`` in code point order, and null-name flags.

    A code has exactly one name if the two are equal. Comparing them avoids collecting an unbounded list of names.
    """
    return (
        get_name_variants(raw_production, dimension, region)
        .groupBy("code")
        .agg(
            F.min("name").alias("first_name"),
            F.max("name").alias("last_name"),
            (count("name") > 0).alias("is_named"),
            (count("name") < count("*")).alias("has_nameless_row"),
        )
    )


def _has_one_name() -> Column:
    # The count behind ``is_named`` also stops Catalyst from dropping the distinct step as redundant, which would
    # make it clean and sort every raw row.
    return col("is_named") & (col("first_name") == col("last_name"))


def get_accepted_members(
    name_summary: DataFrame, dimension: Table, region: Region = DEFAULT_REGION
) -> DataFrame:
    """Return dimension rows for the codes with exactly one name. Codes with conflicting names are excluded."""
    key_column, name_column, *_ = dimension.columns
    accepted = name_summary.filter(_has_one_name()).select(
        col("code").alias(key_column), col("first_name").alias(name_column)
    )
    return accepted.withColumn("state_code", lit(region.state_code)).select(
        *dimension.columns
    )


def get_rejected_members(name_summary: DataFrame) -> DataFrame:
    """Return the codes excluded from a dimension, with the rejection ``reason``."""
    reason = when(col("is_named"), "conflicting_names").otherwise("no_name")
    return name_summary.filter(~_has_one_name()).withColumn("reason", reason)


def build_dimension(
    dimension: Table, raw_production: DataFrame, region: Region = DEFAULT_REGION
) -> DataFrame:
    """Build the municipality dimension (by id, state suffix removed) or crop dimension (by code, names unchanged)."""
    return get_accepted_members(
        summarize_names(raw_production, dimension, region), dimension, region
    )


def fact_production(raw_production: DataFrame) -> DataFrame:
    """Aggregate area, quantity and yield per municipality, year and crop, taking the maximum of duplicate measures."""
    # Conditional aggregates need one shuffle, whereas pivot() needs two.
    measures = [
        F.max(when(col("measure_code") == code, col("measure_value"))).alias(name)
        for name, code in MEASURE_CODES.items()
    ]
    valid_rows = raw_production.filter(
        "municipality_id IS NOT NULL AND crop_year IS NOT NULL AND crop_code IS NOT NULL"
    )
    return valid_rows.groupBy(*FACT_PRODUCTION.key).agg(*measures)


def filter_season_rows(
    raw_weather: DataFrame, season: Season = SUMMER_SEASON
) -> DataFrame:
    """Keep the daily rows that have a municipality and fall within the season, and add ``season_year``."""
    season_rows = raw_weather.filter(
        col("municipality_id").isNotNull() & in_season(col("obs_date"), season)
    )
    return season_rows.withColumn("season_year", season_year(col("obs_date"), season))


def fact_season_weather(
    raw_weather: DataFrame, season: Season = SUMMER_SEASON
) -> DataFrame:
    """Sum rain and evapotranspiration per municipality and season, including duplicate days and partial seasons."""
    by_season = filter_season_rows(raw_weather, season).groupBy(
        *FACT_SEASON_WEATHER.key
    )
    return by_season.agg(
        F.sum("rain_mm").alias("rain_mm"), F.sum("et0_mm").alias("et0_mm")
    )


def filter_priced_rows(raw_prices: DataFrame) -> DataFrame:
    """Keep the quotes that have a date and a price, and add ``price_year`` and ``price_month``."""
    priced_rows = raw_prices.filter("price_date IS NOT NULL AND price IS NOT NULL")
    return priced_rows.withColumns(
        {"price_year": year("price_date"), "price_month": month("price_date")}
    )


def fact_monthly_price(raw_prices: DataFrame) -> DataFrame:
    """Compute the mean price (to ten decimals) and maximum bag weight per crop and month, across all series."""
    by_month = (
        filter_priced_rows(raw_prices)
        .filter(col("crop_code").isNotNull())
        .groupBy(*FACT_MONTHLY_PRICE.key)
    )
    return by_month.agg(avg("price").alias("price"), F.max("bag_kg").alias("bag_kg"))


def build_fact(
    fact: Table, raw_df: DataFrame, region: Region = DEFAULT_REGION
) -> DataFrame:
    """Build one of the three fact tables from the raw rows of its feed."""
    if fact is FACT_SEASON_WEATHER:
        return fact_season_weather(raw_df, region.season)
    return (
        fact_production(raw_df)
        if fact is FACT_PRODUCTION
        else fact_monthly_price(raw_df)
    )
