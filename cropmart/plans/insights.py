"""Jobs that analyze and model weather, yields and markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropmart.analytics import (
    alerts,
    forecasts,
    markets,
    profiles,
    seasons,
    year_effects,
)
from cropmart.domain import SOY, WHEAT, WINTER_SEASON, Season
from cropmart.functions.numbers import cast_decimals_to_double
from cropmart.mart import builds, views
from cropmart.mart.star import open_mart
from cropmart.storage.inputs import read_table
from cropmart.storage.warehouse import Warehouse
from cropmart.tables import RAW_PRICES, RAW_WEATHER


def wheat_season_rain_yield(
    spark: SparkSession,
    input_dir: str,
    crop_code: int = WHEAT,
    season: Season = WINTER_SEASON,
) -> DataFrame:
    """Join a winter crop's yield to the weather for its growing season (May to September by default)."""
    mart = open_mart(spark, input_dir)
    weather = builds.fact_season_weather(mart.source.read(RAW_WEATHER), season)
    return cast_decimals_to_double(
        views.join_weather_to_yield(mart, weather, crop_code)
    )


def rain_yield_correlation(
    spark: SparkSession, input_dir: str, crop_code: int = SOY
) -> DataFrame:
    """Compute the correlation between rainfall and yield per municipality, using only complete seasons."""
    return seasons.rain_yield_correlation(open_mart(spark, input_dir), crop_code)


def drought_impact(
    spark: SparkSession, input_dir: str, crop_code: int = SOY
) -> DataFrame:
    """Compare each complete season's rainfall and yield with the municipality's other seasons."""
    return seasons.compute_drought_impact(open_mart(spark, input_dir), crop_code)


def season_water_stress(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each season's longest dry spell and maximum water deficit, which total rainfall does not capture."""
    mart = open_mart(spark, input_dir)
    return cast_decimals_to_double(
        seasons.compute_water_stress(mart.source.read(RAW_WEATHER), mart.region.season)
    )


def rain_alerts(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    days: int = 30,
) -> DataFrame:
    """Store periods when a municipality's rolling rainfall is at a record low or high for the time of year."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as txn:
        txn.replace(
            alerts.RAIN_ALERTS,
            alerts.rain_alerts(read_table(spark, input_dir, RAW_WEATHER), days),
        )
    return cast_decimals_to_double(warehouse.read(alerts.RAIN_ALERTS))


def revenue_change_drivers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decompose year-over-year changes in revenue per hectare into yield and price effects."""
    return markets.decompose_revenue_changes(open_mart(spark, input_dir))


def sell_or_store(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare selling at harvest with selling one to eleven months later."""
    return markets.compute_storage_returns(open_mart(spark, input_dir))


def top_producers_by_crop_year(
    spark: SparkSession, input_dir: str, count: int = 10
) -> DataFrame:
    """Rank the top producers per crop and year, with their share of the total."""
    return cast_decimals_to_double(
        markets.top_producers_by_crop_year(open_mart(spark, input_dir), count)
    )


def harvest_value_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the harvest's gross value by crop and year, with subtotals."""
    return cast_decimals_to_double(
        markets.harvest_value_totals(open_mart(spark, input_dir))
    )


def price_outliers(
    spark: SparkSession, input_dir: str, tolerance: float = 0.25
) -> DataFrame:
    """Flag price series that deviate from the median for their crop and month, distorting the mean."""
    return markets.find_price_outliers(
        read_table(spark, input_dir, RAW_PRICES), tolerance
    )


def approx_yield_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate yield percentiles across municipalities for each crop and year."""
    return profiles.compute_yield_percentiles(open_mart(spark, input_dir).production)


def yield_year_effects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a yearly yield index per crop, controlling for changes in the set of producers."""
    return year_effects.yield_index(open_mart(spark, input_dir).production)


def cluster_municipalities(
    spark: SparkSession, input_dir: str, clusters: int = 5
) -> DataFrame:
    """Cluster municipalities into farming profiles by the area share of each main crop."""
    return profiles.cluster_farming_profiles(
        open_mart(spark, input_dir).production, clusters
    )


def fit_rain_yield_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a quadratic regression of yield on season rainfall per crop, allowing yield to level off in wet years."""
    mart = open_mart(spark, input_dir)
    return forecasts.fit_rain_response(mart.production, seasons.complete_seasons(mart))


def forecast_yield(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the latest year's yields from earlier harvests and season rainfall."""
    mart = open_mart(spark, input_dir)
    return forecasts.forecast_yield(mart.production, seasons.complete_seasons(mart))


def forecast_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each series' prices in the latest year from its earlier years."""
    return forecasts.forecast_prices(read_table(spark, input_dir, RAW_PRICES))
