"""Market analytics: prices, revenue and top producers."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    lag,
    lit,
    pmod,
    sign,
    struct,
    when,
)

from cropmart.functions.dates import harvest_month
from cropmart.functions.numbers import safe_divide, to_unscaled
from cropmart.mart import builds, views
from cropmart.mart.star import Mart
from cropmart.operators.joins import join_low_cardinality
from cropmart.operators.ranking import top_n_per_group, get_median_rows
from cropmart.storage.scratch import materialize
from cropmart.tables import FACT_MONTHLY_PRICE


def decompose_revenue_changes(mart: Mart) -> DataFrame:
    """Decompose the year-over-year change in revenue per hectare into yield and price ratios.

    A harvest is ``cushioned`` if its yield fell while the price per kilogram rose. Only consecutive years are compared.
    """
    history_window = Window.partitionBy("municipality_id", "crop_code").orderBy(
        "crop_year"
    )
    metrics = struct(
        "crop_year", "yield_kg_ha", "harvest_price", "bag_kg", "revenue_ha"
    )
    revenue = views.revenue_view(mart).filter(col("bag_kg") != 0)
    with_prior_year = revenue.withColumn(
        "earlier", lag(metrics).over(history_window)
    ).filter("earlier.crop_year = crop_year - 1 AND earlier.revenue_ha > 0")
    # Cross-multiply to compare prices per kilogram, so equal prices never differ by a rounding error.
    price = expr("harvest_price * earlier.bag_kg")
    prior_price = expr("earlier.harvest_price * bag_kg")
    price_increased = (
        sign(price - prior_price) * sign("bag_kg") * sign("earlier.bag_kg") > 0
    )
    return with_prior_year.select(
        "municipality_id",
        "crop_code",
        "crop_year",
        safe_divide(col("yield_kg_ha"), col("earlier.yield_kg_ha")).alias(
            "yield_ratio"
        ),
        safe_divide(price, prior_price).alias("price_ratio"),
        safe_divide(col("revenue_ha"), col("earlier.revenue_ha")).alias(
            "revenue_ratio"
        ),
        ((col("yield_kg_ha") < col("earlier.yield_kg_ha")) & price_increased).alias(
            "cushioned"
        ),
    )


def compute_storage_returns(mart: Mart) -> DataFrame:
    """Compare post-harvest prices with the harvest price, by crop and months in storage, across all years."""
    # Assign each month to the most recent harvest, so the two can be matched with an equi-join.
    month_offset = col("price_month") - harvest_month(
        col("crop_code"), mart.region.harvest_months
    )
    post_harvest_prices = mart.monthly_prices.filter(month_offset != 0).select(
        "crop_code",
        (col("price_year") - (month_offset < 0).cast("int")).alias("crop_year"),
        pmod(month_offset, lit(12)).alias("months_held"),
        "price",
    )
    harvest_prices = views.harvest_prices(
        mart.monthly_prices, mart.region.harvest_months
    ).filter("harvest_price > 0")
    price_ratio = safe_divide(col("price"), col("harvest_price"))
    return (
        post_harvest_prices.join(harvest_prices, ["crop_code", "crop_year"])
        .groupBy("crop_code", "months_held")
        .agg(
            F.count("*").alias("harvests"),
            count_if(col("price") > col("harvest_price")).alias("harvests_gained"),
            avg(price_ratio).alias("mean_ratio"),
            F.min(price_ratio).alias("worst_ratio"),
        )
    )


def top_producers_by_crop_year(mart: Mart, count: int = 10) -> DataFrame:
    """Return the top producers per crop and year, with their share of total production."""
    group_keys = ["crop_code", "crop_year"]
    production = views.production_view(mart).dropna(subset="quantity_t")
    totals = production.groupBy(*group_keys).agg(F.sum("quantity_t").alias("total_t"))
    top_producers = top_n_per_group(
        production,
        group_keys,
        [desc("quantity_t"), "municipality_id"],
        count,
        "rank_no",
    )
    share = safe_divide(col("quantity_t"), col("total_t")).alias("total_share")
    return top_producers.join(totals, group_keys).select(
        *group_keys, "rank_no", "municipality_id", "municipality", "quantity_t", share
    )


def harvest_value_totals(mart: Mart) -> DataFrame:
    """Aggregate gross harvest value by crop and year, with subtotals under the key ``all``."""
    revenue = views.production_with_revenue(mart).filter("bag_kg != 0 AND area_ha > 0")
    # Pre-aggregate at the finest grain so the cube does not replicate every fact row four times.
    crop_year_totals = revenue.groupBy("crop_code", "crop_year").agg(
        F.count("*").alias("facts"),
        F.sum("area_ha").alias("area_ha"),
        F.sum(col("area_ha").cast("double") * col("revenue_ha")).alias("gross_value"),
    )
    measures = ["facts", "area_ha", "gross_value"]
    totals = crop_year_totals.cube("crop_code", "crop_year").agg(
        *(F.sum(measure).alias(measure) for measure in measures)
    )
    return totals.select(
        coalesce(col("crop_code").cast("string"), lit("all")).alias("crop_key"),
        coalesce(col("crop_year").cast("string"), lit("all")).alias("year_key"),
        *measures,
        safe_divide(col("gross_value"), col("area_ha")).alias("weighted_revenue_ha"),
    )


def find_price_outliers(
    raw_prices: DataFrame, tolerance: float = 0.25, min_series: int = 3
) -> DataFrame:
    """Find series whose price per kilogram deviates from the crop's monthly median by more than ``tolerance``."""
    group_keys = list(FACT_MONTHLY_PRICE.key)
    valid_prices = builds.filter_priced_rows(raw_prices).filter(
        "series_id IS NOT NULL AND crop_code IS NOT NULL AND price > 0 AND bag_kg > 0"
    )
    per_series = valid_prices.groupBy("series_id", *group_keys).agg(
        to_unscaled(F.sum("price"), 6).alias("paid"),
        F.sum("bag_kg").alias("kg"),
        safe_divide(F.sum("price"), F.sum("bag_kg")).alias("price_per_kg"),
    )
    series_prices = materialize(per_series, "series-prices")
    median_rows = get_median_rows(
        series_prices, group_keys, ["price_per_kg", "series_id"]
    ).filter(col("size") >= min_series)
    median = (col("lower.price_per_kg") + col("upper.price_per_kg")) / 2
    with_median = join_low_cardinality(
        series_prices, median_rows.withColumn("median_per_kg", median), group_keys
    )
    return with_median.filter(_exceeds_tolerance(Fraction(str(tolerance)))).select(
        "series_id",
        *group_keys,
        "price_per_kg",
        "median_per_kg",
        col("size").alias("series_count"),
    )


def _exceeds_tolerance(tolerance: Fraction) -> Column:
    """Check whether a price is strictly outside the tolerance, using doubles or, at the boundary, exact arithmetic."""
    excess = F.abs(col("price_per_kg") / col("median_per_kg") - 1) - float(tolerance)
    scaled_price = expr("paid * 2 * lower.kg * upper.kg")
    scaled_median = expr("(lower.paid * upper.kg + upper.paid * lower.kg) * kg")
    exact_check = (
        F.abs(scaled_price - scaled_median) * tolerance.denominator
        > scaled_median * tolerance.numerator
    )
    return when(F.abs(excess) > 1e-12, excess > 0).otherwise(exact_check)
