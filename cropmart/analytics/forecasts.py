"""Yield response to rainfall, and yield and price forecasts for the latest year.

Each forecast is trained on prior years only and returned alongside the actual value and a naive baseline,
so every run is also a holdout evaluation of the model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    exp,
    floor,
    greatest,
    lag,
    least,
    lit,
    ln,
    median,
    percentile,
    sqrt,
    struct,
    try_divide,
    when,
)

from cropmart.functions.numbers import safe_divide
from cropmart.mart import builds
from cropmart.operators.joins import join_low_cardinality
from cropmart.operators.least_squares import fit_per_group, linear_term
from cropmart.storage.scratch import materialize

_MUNICIPALITY_CROP_KEY = ["municipality_id", "crop_code"]


def _clip(value: Column, low: float, high: float) -> Column:
    return greatest(least(value, lit(high)), lit(low))


def _yields_with_season_rain(
    fact_production: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Left join non-null yields (``harvest``) to their season's rainfall in metres (``rain``)."""
    yields = fact_production.filter(col("yield_kg_ha").isNotNull())
    weather = seasons.withColumnRenamed("season_year", "crop_year")
    joined = yields.join(weather, ["municipality_id", "crop_year"], "left")
    return joined.selectExpr(
        *_MUNICIPALITY_CROP_KEY,
        "crop_year",
        "double(yield_kg_ha) AS harvest",
        "double(rain_mm) / 1000 AS rain",
    )


def fit_rain_response(
    fact_production: DataFrame, seasons: DataFrame, min_levels: int = 5
) -> DataFrame:
    """Fit yield as a quadratic in season rainfall (metres) per crop with at least ``min_levels`` distinct totals."""
    features = ["rain", "rain_squared"]
    samples = materialize(
        _yields_with_season_rain(fact_production, seasons).filter(
            col("rain").isNotNull()
        ),
        "samples",
    )
    samples = samples.withColumn("rain_squared", col("rain") * col("rain"))
    models = fit_per_group(samples, ["crop_code"], features, "harvest")
    samples_with_model = join_low_cardinality(samples, models, ["crop_code"])
    residual = col("harvest") - col("intercept") - linear_term(features)
    by_model = samples_with_model.groupBy(
        "crop_code",
        "samples",
        "intercept",
        col("slopes")[0].alias("linear"),
        col("slopes")[1].alias("quadratic"),
    )
    metrics = by_model.agg(
        sqrt(avg(residual * residual)).alias("rmse"),
        count_distinct("rain").alias("levels"),
    )
    return metrics.filter(col("levels") >= min_levels).drop("levels")


def forecast_yield(
    fact_production: DataFrame, seasons: DataFrame, ridge: float = 0.05
) -> DataFrame:
    """Predict the latest year's yields where ``seasons`` has that year's weather.

    For each crop, log yield is modelled as a municipality fixed effect plus a trend and a quadratic in log rainfall.
    Slopes are fitted on deviations from each municipality's mean, so soil quality is not confounded with rainfall.
    For a municipality with no weather history, past rainfall is imputed with the crop average.
    """
    weather_features = ["wetness", "wetness_squared"]
    features = ["trend", *weather_features]
    log_rain = ln(_clip(col("rain"), 0.05, 5.0))
    has_rain = col("rain").isNotNull()
    samples = materialize(
        _yields_with_season_rain(fact_production, seasons), "harvests"
    ).withColumns(
        {
            "log_yield": when(col("harvest") > 0, ln("harvest")),
            # Scale the year so trend and rainfall coefficients are of similar size and can share one ridge penalty.
            "trend": col("crop_year") / 20,
            "wetness": when(has_rain, log_rain),
            "wetness_squared": when(has_rain, log_rain * log_rain),
        }
    )
    target_year = samples.agg(F.max("crop_year")).first()[0]
    history = samples.filter(col("crop_year") < target_year)

    # ``anchor`` holds the means per municipality and crop over years with weather data, falling back to all years.
    has_positive_yield = col("log_yield").isNotNull()
    mean_exprs = {
        column: coalesce(
            avg(when(has_positive_yield & has_rain, col(column))),
            avg(when(has_positive_yield, col(column))),
        )
        for column in (*features, "log_yield")
    }
    municipality_means = history.groupBy(*_MUNICIPALITY_CROP_KEY).agg(
        avg("harvest").alias("baseline_kg_ha"),
        struct(*(mean.alias(column) for column, mean in mean_exprs.items())).alias(
            "anchor"
        ),
    )
    training_samples = history.filter(has_positive_yield & has_rain)
    demeaned = training_samples.join(
        municipality_means, _MUNICIPALITY_CROP_KEY
    ).withColumns(
        {column: col(column) - col(f"anchor.{column}") for column in mean_exprs}
    )
    crop_means = training_samples.groupBy("crop_code").agg(
        struct(*(avg(name).alias(name) for name in features)).alias("usual")
    )
    models = fit_per_group(demeaned, ["crop_code"], features, "log_yield", ridge).join(
        crop_means, "crop_code"
    )

    targets = samples.filter((col("crop_year") == target_year) & has_rain).join(
        municipality_means, _MUNICIPALITY_CROP_KEY
    )
    adjustment = linear_term(
        [col(name) - coalesce(f"anchor.{name}", f"usual.{name}") for name in features]
    )
    predicted = exp(
        col("anchor.log_yield") + _clip(coalesce(adjustment, lit(0.0)), -2.0, 2.0)
    )
    return join_low_cardinality(targets, models, ["crop_code"], "left").select(
        *_MUNICIPALITY_CROP_KEY,
        "crop_year",
        col("harvest").alias("actual_kg_ha"),
        "baseline_kg_ha",
        coalesce(predicted, lit(0.0)).alias("predicted_kg_ha"),
    )


def forecast_prices(
    raw_prices: DataFrame, min_months: int = 24, yearly_decay: float = 0.7
) -> DataFrame:
    """Predict the latest year's monthly prices for each series with at least ``min_months`` of history.

    A month's forecast is the weighted median of that month's prices in all prior years, each projected forward at the
    series' median annual growth rate. Weights decay by a factor of ``yearly_decay`` per year but never reach zero.
    Medians make the forecast robust to outliers. Each window partition is bounded by the months of one series.
    """
    monthly_prices = materialize(
        builds.filter_priced_rows(raw_prices)
        .filter(col("series_id").isNotNull())
        .groupBy("series_id", "price_year", "price_month")
        .agg(safe_divide(F.sum("price"), count("*")).alias("price")),
        "series-months",
    )
    target_year = monthly_prices.agg(F.max("price_year")).first()[0]
    age_years = lit(target_year).cast("int") - col("price_year")
    series_window = Window.partitionBy("series_id")
    month_window = Window.partitionBy("series_id", "price_month").orderBy("price_year")

    history = monthly_prices.filter(age_years > 0).repartition("series_id")
    price_ratio = try_divide("price", lag("price").over(month_window))
    annual_growth = when(
        price_ratio > 0,
        F.pow(
            price_ratio, 1 / (col("price_year") - lag("price_year").over(month_window))
        ),
    )
    median_growth = _clip(
        coalesce(median("yearly").over(series_window), lit(1.0)), 0.5, 2.0
    )
    projected = history.withColumn("yearly", annual_growth).withColumn(
        "carried", col("price") * F.pow(median_growth, age_years)
    )
    weight = floor(1_000 * F.pow(lit(yearly_decay), age_years)) + 1
    forecasts = projected.groupBy("series_id", "price_month").agg(
        percentile("carried", 0.5, weight).alias("outlook")
    )

    latest_price = F.max(struct("price_year", "price_month", "price"))["price"]
    series_stats = history.groupBy("series_id").agg(
        count("*").alias("months"), latest_price.alias("baseline_price")
    )
    targets = monthly_prices.filter(age_years == 0).join(
        series_stats.filter(col("months") >= min_months), "series_id"
    )
    return targets.join(forecasts, ["series_id", "price_month"], "left").select(
        "series_id",
        "price_year",
        "price_month",
        col("price").alias("actual_price"),
        "baseline_price",
        coalesce("outlook", "baseline_price").alias("predicted_price"),
    )
