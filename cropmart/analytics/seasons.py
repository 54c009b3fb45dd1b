"""Seasonal weather completeness, water stress, and the relationship between rainfall and yield.

Each window partition holds one municipality's seasons or one season's distinct days, so the calendar bounds its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    lag,
    least,
    lit,
    row_number,
    stddev_pop,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from cropmart.domain import SOY, SUMMER_SEASON, Season
from cropmart.functions.dates import season_length
from cropmart.functions.numbers import safe_divide
from cropmart.mart import builds, views
from cropmart.mart.star import Mart
from cropmart.tables import FACT_SEASON_WEATHER, RAW_WEATHER

DRY_DAY_MM = 1

_SEASON_KEY = FACT_SEASON_WEATHER.key


def _seasons_with_day_counts(raw_weather: DataFrame, season: Season) -> DataFrame:
    """Compute the season weather fact and its day counts in a single scan."""
    daily_weather = (
        builds.filter_season_rows(raw_weather, season)
        .groupBy(*_SEASON_KEY, "obs_date")
        .agg(
            count("*").alias("rows"),
            F.sum("rain_mm").alias("rain_mm"),
            F.sum("et0_mm").alias("et0_mm"),
        )
    )
    seasons = daily_weather.groupBy(*_SEASON_KEY).agg(
        season_length(col("season_year"), season).alias("expected_days"),
        count("*").cast("int").alias("days_present"),
        count("rain_mm").cast("int").alias("rain_days"),
        count("et0_mm").cast("int").alias("et0_days"),
        (F.sum("rows") - count("*")).alias("extra_rows"),
        F.sum("rain_mm").alias("rain_mm"),
        F.sum("et0_mm").alias("et0_mm"),
    )
    return seasons.withColumn("is_complete", col("rain_days") == col("expected_days"))


def compute_season_completeness(
    raw_weather: DataFrame, season: Season = SUMMER_SEASON
) -> DataFrame:
    """Count present days, non-null days and duplicates per season. It is complete if every day has a rain value."""
    return _seasons_with_day_counts(raw_weather, season).drop("rain_mm", "et0_mm")


def complete_seasons(mart: Mart) -> DataFrame:
    """Return the season weather fact for complete seasons only. A partial season would look like a drought."""
    with_counts = _seasons_with_day_counts(
        mart.source.read(RAW_WEATHER), mart.region.season
    )
    return FACT_SEASON_WEATHER.conform(with_counts.filter("is_complete"))


def compute_water_stress(
    raw_weather: DataFrame,
    season: Season = SUMMER_SEASON,
    dry_day_mm: float = DRY_DAY_MM,
) -> DataFrame:
    """Compute each season's longest dry spell and peak cumulative water deficit.

    The deficit accumulates evapotranspiration minus rainfall and is floored at zero. This equals the running balance
    minus its running minimum, so it can be computed with window functions instead of a loop.
    """
    daily_weather = (
        builds.filter_season_rows(raw_weather, season)
        .groupBy(*_SEASON_KEY, unix_date("obs_date").alias("day"))
        .agg(F.max("rain_mm").alias("rain_mm"), F.max("et0_mm").alias("et0_mm"))
    )
    season_window = Window.partitionBy(*_SEASON_KEY).orderBy("day")
    cumulative_window = season_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    dry_day = when(col("rain_mm") < dry_day_mm, col("day"))
    with_balance = daily_weather.withColumns(
        {
            "dry_day": dry_day,
            "spell_start": when(
                ~lag(dry_day).over(season_window).eqNullSafe(col("day") - 1), dry_day
            ),
            "balance": F.sum(col("et0_mm") - col("rain_mm")).over(cumulative_window),
        }
    )
    daily_stress = with_balance.withColumns(
        {
            "spell": col("dry_day") - F.max("spell_start").over(cumulative_window) + 1,
            "deficit": col("balance")
            - least(F.min("balance").over(cumulative_window), lit(0)),
        }
    )
    return daily_stress.groupBy(*_SEASON_KEY).agg(
        coalesce(F.max("spell"), lit(0)).alias("longest_dry_days"),
        coalesce(F.max("deficit"), lit(0)).alias("peak_deficit_mm"),
    )


def _complete_season_yields(mart: Mart, crop_code: int) -> DataFrame:
    return views.join_weather_to_yield(mart, complete_seasons(mart), crop_code).dropna(
        subset="yield_kg_ha"
    )


def rain_yield_correlation(
    mart: Mart, crop_code: int = SOY, min_seasons: int = 3
) -> DataFrame:
    """Compute the correlation and regression slope (kg per mm) of yield on season rainfall per municipality."""
    rain = col("rain_mm")
    crop_yield = col("yield_kg_ha")
    # Check for constant values on the exact decimals, since a floating-point variance may not be exactly zero.
    rain_varies = F.min(rain) < F.max(rain)
    yield_varies = F.min(crop_yield) < F.max(crop_yield)
    covariance = covar_pop(rain, crop_yield)
    correlation = try_divide(covariance, stddev_pop(rain) * stddev_pop(crop_yield))
    stats = (
        _complete_season_yields(mart, crop_code)
        .groupBy("municipality_id")
        .agg(
            count("*").alias("seasons"),
            when(rain_varies & yield_varies, correlation).alias("correlation"),
            when(rain_varies, try_divide(covariance, var_pop(rain))).alias("kg_per_mm"),
        )
    )
    return stats.filter(col("seasons") >= min_seasons)


def compute_drought_impact(mart: Mart, crop_code: int = SOY) -> DataFrame:
    """Compute each season's rainfall and yield as a ratio to the municipality's leave-one-out mean."""
    municipality_window = Window.partitionBy("municipality_id")
    other_season_count = count("*").over(municipality_window) - 1
    ratios = {
        name: safe_divide(
            col(column).cast("double") * other_season_count,
            F.sum(column).over(municipality_window) - col(column),
        )
        for name, column in {
            "rain_ratio": "rain_mm",
            "yield_ratio": "yield_kg_ha",
        }.items()
    }
    dryness_rank = row_number().over(
        municipality_window.orderBy("rain_mm", "crop_year")
    )
    metrics = {**ratios, "dryness_rank": dryness_rank}
    with_metrics = _complete_season_yields(mart, crop_code).withColumns(
        {**metrics, "others": other_season_count}
    )
    return with_metrics.filter("others > 0").select(
        "municipality_id", "crop_year", *metrics
    )
