"""The six mart views used by dashboards and lookups. The view builders keep measures as exact decimals."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cropmart.domain import MEASURE_CODES, SOY
from cropmart.functions.dates import harvest_month
from cropmart.functions.numbers import (
    cast_decimals_to_double,
    rounded_mean,
    revenue_per_hectare,
)
from cropmart.mart.star import Mart
from cropmart.operators.joins import join_low_cardinality

View = Callable[[Mart], DataFrame]


def join_dimension_names(mart: Mart, df: DataFrame) -> DataFrame:
    """Add municipality and crop names, dropping rows that are missing from either dimension."""
    return join_low_cardinality(
        df.join(mart.municipalities, "municipality_id"), mart.crops, ["crop_code"]
    )


def production_view(mart: Mart) -> DataFrame:
    """Return area, quantity and yield with municipality and crop names."""
    return join_dimension_names(mart, mart.production).select(
        "crop_year",
        "municipality_id",
        "municipality",
        "state_code",
        "crop_code",
        "crop",
        *MEASURE_CODES,
    )


def join_weather_to_yield(
    mart: Mart, season_weather: DataFrame, crop_code: int
) -> DataFrame:
    """Join each season's weather to the given crop's yield for the year in which the season ends."""
    yields = mart.production.filter(col("crop_code") == crop_code)
    joined = season_weather.withColumnRenamed("season_year", "crop_year").join(
        yields, ["municipality_id", "crop_year"]
    )
    return joined.join(mart.municipalities, "municipality_id").select(
        "municipality_id",
        "municipality",
        "crop_year",
        "rain_mm",
        "et0_mm",
        "yield_kg_ha",
    )


def rain_yield_view(mart: Mart, crop_code: int = SOY) -> DataFrame:
    """Return seasonal rainfall and a summer crop's yield, keeping rows where either is null."""
    return join_weather_to_yield(mart, mart.season_weather, crop_code).drop("et0_mm")


def harvest_prices(
    monthly_prices: DataFrame, harvest_months: Mapping[int, int]
) -> DataFrame:
    """Return the harvest-month price per crop and year, with no fallback to another month if it is missing."""
    at_harvest = monthly_prices.filter(
        col("price_month") == harvest_month(col("crop_code"), harvest_months)
    )
    return at_harvest.select(
        "crop_code",
        col("price_year").alias("crop_year"),
        col("price").alias("harvest_price"),
        "bag_kg",
    )


def with_revenue(yields: DataFrame, prices: DataFrame) -> DataFrame:
    """Join non-null yields to the output of ``harvest_prices`` and add ``revenue_ha``."""
    non_null_yields = yields.filter("yield_kg_ha IS NOT NULL")
    priced = join_low_cardinality(non_null_yields, prices, ["crop_code", "crop_year"])
    return priced.withColumn(
        "revenue_ha",
        revenue_per_hectare(col("yield_kg_ha"), col("harvest_price"), col("bag_kg")),
    )


def production_with_revenue(mart: Mart) -> DataFrame:
    """Return the revenue view's rows with all of the production view's columns included."""
    return with_revenue(
        production_view(mart),
        harvest_prices(mart.monthly_prices, mart.region.harvest_months),
    )


def revenue_view(mart: Mart) -> DataFrame:
    """Estimate revenue per hectare as bags harvested per hectare times the harvest-month price."""
    id_cols = ["municipality_id", "municipality", "crop_year", "crop", "crop_code"]
    return production_with_revenue(mart).select(
        *id_cols, "yield_kg_ha", "harvest_price", "bag_kg", "revenue_ha"
    )


def price_seasonality_view(mart: Mart) -> DataFrame:
    """Return the mean price per crop and calendar month. Years are weighted equally regardless of quote count."""
    by_month = mart.monthly_prices.groupBy("crop_code", "price_month")
    mean_prices = by_month.agg(
        rounded_mean(col("price"), value_places=10, places=2).alias("mean_price")
    )
    return mean_prices.join(mart.crops, "crop_code").select(
        "crop_code", "crop", "price_month", "mean_price"
    )


def season_weather_view(mart: Mart) -> DataFrame:
    """Return seasonal rainfall and evapotranspiration with municipality names."""
    joined = mart.season_weather.join(mart.municipalities, "municipality_id")
    return joined.select(
        "municipality_id", "municipality", "season_year", "rain_mm", "et0_mm"
    )


def monthly_price_view(mart: Mart) -> DataFrame:
    """Return monthly prices with crop names."""
    joined = mart.monthly_prices.join(mart.crops, "crop_code")
    return joined.select(
        "crop_code", "crop", "price_year", "price_month", "price", "bag_kg"
    )


VIEWS: tuple[View, ...] = (
    production_view,
    rain_yield_view,
    revenue_view,
    price_seasonality_view,
    season_weather_view,
    monthly_price_view,
)


def register_view(mart: Mart, view: View) -> DataFrame:
    """Register and return a temp view named after the view function, with measures cast to double."""
    df = cast_decimals_to_double(view(mart))
    df.createOrReplaceTempView(view.__name__)
    return df


def register_views(mart: Mart) -> dict[str, DataFrame]:
    """Register all six views and return them keyed by name."""
    return {view.__name__: register_view(mart, view) for view in VIEWS}
