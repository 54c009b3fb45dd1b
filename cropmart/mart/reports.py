"""The six dashboard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from cropmart.domain import SOY_NAME
from cropmart.functions.dates import harvest_month
from cropmart.functions.names import alphabetical_sort_key
from cropmart.functions.numbers import safe_divide, rounded_mean
from cropmart.mart import views
from cropmart.mart.star import Mart
from cropmart.operators.ranking import top_n, number_rows


def production_by_year(mart: Mart) -> DataFrame:
    """Return total production in tonnes per year and crop name."""
    grouped = views.production_view(mart).groupBy("crop_year", "crop")
    return grouped.agg(F.sum("quantity_t").alias("production_t")).orderBy(
        "crop_year", "crop"
    )


def top_producers(mart: Mart, crop: str = SOY_NAME, limit: int = 10) -> DataFrame:
    """Return a crop's top producers, grouped by municipality name, in the latest year with data for any crop."""
    # Pre-aggregate by municipality and crop to find the latest year, which is then pushed down to the fact scan.
    latest_years = mart.production.groupBy("municipality_id", "crop_code").agg(
        F.max("crop_year").alias("crop_year")
    )
    latest_year = (
        views.join_dimension_names(mart, latest_years)
        .select(F.max("crop_year"))
        .scalar()
    )
    production = views.production_view(mart)
    harvests = production.filter(
        (col("crop") == crop) & (col("crop_year") == latest_year)
    ).dropna(subset="quantity_t")
    totals = harvests.groupBy("municipality").agg(
        F.sum("quantity_t").alias("production_t")
    )
    sort_keys = [
        desc("production_t"),
        alphabetical_sort_key("municipality"),
        "municipality",
    ]
    return top_n(totals, sort_keys, limit, "rank_no").select(
        "rank_no", "municipality", "production_t"
    )


def yield_trend(mart: Mart) -> DataFrame:
    """Return mean yield per year and crop name. Municipalities are weighted equally, regardless of area."""
    grouped = (
        views.production_view(mart)
        .dropna(subset="yield_kg_ha")
        .groupBy("crop_year", "crop")
    )
    return grouped.agg(
        safe_divide(F.sum("yield_kg_ha"), count("*")).alias("yield_kg_ha")
    ).orderBy("crop_year", "crop")


def rain_yield_report(mart: Mart) -> DataFrame:
    """Return season rainfall and soy yield, with rows numbered in municipality and year order."""
    sort_keys = [alphabetical_sort_key("municipality"), "crop_year", "municipality_id"]
    numbered = number_rows(views.rain_yield_view(mart), sort_keys, "row_no")
    return numbered.select(
        "row_no", "crop_year", "municipality", "rain_mm", "yield_kg_ha"
    ).orderBy("row_no")


def revenue_trend(mart: Mart) -> DataFrame:
    """Return mean revenue per hectare by year and crop name, rounded to a whole number."""
    grouped = views.revenue_view(mart).groupBy("crop_year", "crop")
    mean_revenue = rounded_mean(col("revenue_ha"), value_places=2, places=0)
    return grouped.agg(mean_revenue.alias("revenue_ha")).orderBy("crop_year", "crop")


def price_seasonality_report(mart: Mart) -> DataFrame:
    """Return each crop's mean price per calendar month, with row numbers and a harvest month flag."""
    sort_keys = [alphabetical_sort_key("crop"), "price_month", "crop_code"]
    numbered = number_rows(views.price_seasonality_view(mart), sort_keys, "row_no")
    is_harvest = col("price_month").eqNullSafe(
        harvest_month(col("crop_code"), mart.region.harvest_months)
    )
    report = numbered.select(
        "row_no", "price_month", "crop", "mean_price", is_harvest.alias("is_harvest")
    )
    return report.orderBy("row_no")
