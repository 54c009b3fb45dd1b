"""Jobs that serve the mart: views, dashboard reports, typed lookups and exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cropmart.domain import SOY_NAME
from cropmart.functions.numbers import cast_decimals_to_double
from cropmart.mart import (
    call_log,
    empty_answers,
    export,
    lookups,
    refresh,
    reports,
    views,
)
from cropmart.mart.star import open_mart
from cropmart.search import dictionary
from cropmart.storage.database import Database
from cropmart.storage.warehouse import Warehouse
from cropmart.tables import DATA_DICTIONARY, TOOL_CALLS


def production_view(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register and return the view of area, quantity and yield with municipality and crop names."""
    return views.register_view(open_mart(spark, input_dir), views.production_view)


def rain_yield_view(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register and return the view of season rainfall and soy yield per municipality."""
    return views.register_view(open_mart(spark, input_dir), views.rain_yield_view)


def revenue_view(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register and return the view of revenue per hectare at the harvest month's price."""
    return views.register_view(open_mart(spark, input_dir), views.revenue_view)


def price_seasonality_view(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register and return the view of mean price per crop and calendar month."""
    return views.register_view(
        open_mart(spark, input_dir), views.price_seasonality_view
    )


def season_weather_view(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register and return the view of season rainfall and evapotranspiration with municipality names."""
    return views.register_view(open_mart(spark, input_dir), views.season_weather_view)


def monthly_price_view(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register and return the view of monthly prices with crop names."""
    return views.register_view(open_mart(spark, input_dir), views.monthly_price_view)


def production_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return total production in tonnes per year and crop."""
    return cast_decimals_to_double(
        reports.production_by_year(open_mart(spark, input_dir))
    )


def top_producers(
    spark: SparkSession, input_dir: str, crop: str = SOY_NAME, count: int = 10
) -> DataFrame:
    """Return the top-producing municipalities for a crop in the latest year."""
    return cast_decimals_to_double(
        reports.top_producers(open_mart(spark, input_dir), crop, count)
    )


def yield_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return mean yield per year and crop."""
    return reports.yield_trend(open_mart(spark, input_dir))


def rain_yield_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return season rainfall and soy yield by municipality and year."""
    return cast_decimals_to_double(
        reports.rain_yield_report(open_mart(spark, input_dir))
    )


def revenue_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return mean estimated revenue per hectare by year and crop."""
    return cast_decimals_to_double(reports.revenue_trend(open_mart(spark, input_dir)))


def price_seasonality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each crop's prices by calendar month, with the harvest month flagged."""
    return cast_decimals_to_double(
        reports.price_seasonality_report(open_mart(spark, input_dir))
    )


def lookup_production(
    spark: SparkSession,
    input_dir: str,
    municipality: str = "serra",
    crop: str = "SOJA",
    year: int | None = None,
) -> DataFrame:
    """Look up area, quantity and yield by partial municipality and crop names, optionally filtered by year."""
    return cast_decimals_to_double(
        lookups.production(open_mart(spark, input_dir), municipality, crop, year)
    )


def lookup_season_rain(
    spark: SparkSession, input_dir: str, municipality: str = "SERRA", season: int = 2022
) -> DataFrame:
    """Look up one season's rainfall and evapotranspiration by partial municipality name."""
    return cast_decimals_to_double(
        lookups.season_rain(open_mart(spark, input_dir), municipality, season)
    )


def lookup_prices(
    spark: SparkSession,
    input_dir: str,
    crop: str = "GRÃO",
    first_year: int = 2016,
    last_year: int = 2022,
) -> DataFrame:
    """Look up monthly prices by partial crop name over a range of years."""
    return cast_decimals_to_double(
        lookups.prices(open_mart(spark, input_dir), crop, first_year, last_year)
    )


def lookup_revenue(
    spark: SparkSession,
    input_dir: str,
    municipality: str = "s_rra",
    crop: str = "milho",
    year: int = 2022,
) -> DataFrame:
    """Look up one year's revenue per hectare by partial municipality and crop names."""
    return cast_decimals_to_double(
        lookups.revenue(open_mart(spark, input_dir), municipality, crop, year)
    )


def _answer_logged_calls(
    spark: SparkSession, input_dir: str, lookup: lookups.Lookup
) -> DataFrame:
    mart = open_mart(spark, input_dir)
    return cast_decimals_to_double(
        call_log.replay_calls(mart, mart.source.read(TOOL_CALLS), lookup)
    )


def answer_production_calls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replay every production lookup in the tool log."""
    return _answer_logged_calls(spark, input_dir, lookups.PRODUCTION)


def answer_season_rain_calls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replay every season rainfall lookup in the tool log."""
    return _answer_logged_calls(spark, input_dir, lookups.SEASON_RAIN)


def answer_price_calls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replay every price lookup in the tool log."""
    return _answer_logged_calls(spark, input_dir, lookups.PRICES)


def answer_revenue_calls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replay every revenue lookup in the tool log."""
    return _answer_logged_calls(spark, input_dir, lookups.REVENUE)


def explain_empty_answers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the cause of each empty lookup result in the tool log."""
    mart = open_mart(spark, input_dir)
    return empty_answers.explain(mart, mart.source.read(TOOL_CALLS))


def export_production_records(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the production view to ``production_records`` as JSON Lines, then read back and return the records."""
    destination = Warehouse(spark, warehouse_dir)
    export.write_production_records(open_mart(spark, input_dir), destination)
    return export.read_production_records(destination)


def publish_mart_to_database(
    spark: SparkSession,
    input_dir: str,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish the mart and dictionary to the serving database and return each table's row count and latest year.

    Without a JDBC ``url``, a single-process session does a trial run against an embedded database.
    """
    database = (
        Database(spark, url, properties or {}) if url else Database.for_rehearsal(spark)
    )
    mart = open_mart(spark, input_dir)
    dfs_by_table = export.consistent_tables(mart) | {
        DATA_DICTIONARY: dictionary.indexed_entries(mart)
    }
    database.replace(dfs_by_table)
    table_stats = [
        (table.name, *database.count(table, refresh.YEAR_COLUMNS))
        for table in dfs_by_table
    ]
    return spark.createDataFrame(
        table_stats, "object_name string, row_count bigint, latest_year int"
    )
