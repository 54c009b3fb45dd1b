"""Jobs that write to the warehouse: raw reloads, mart builds, refreshes and recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from cropmart import tables
from cropmart.domain import DEFAULT_REGION, FIRST_PRICE_YEAR, MEASURE_CODES, Region
from cropmart.functions.numbers import cast_decimals_to_double
from cropmart.mart import builds, loads, refresh, reloads, views
from cropmart.mart.star import Mart, open_for_loading
from cropmart.operators.merge import union_all
from cropmart.search import catalogue, dictionary
from cropmart.search.encoders import DEFAULT_ENCODER, Encoder
from cropmart.session import run_concurrently
from cropmart.sources.feeds import FEEDS, PRICES, PRODUCTION, WEATHER, Feed
from cropmart.sources.responses import read_all_responses, read_responses
from cropmart.storage.inputs import open_tables, read_table
from cropmart.storage.warehouse import Warehouse
from cropmart.tables import Table


def _reload(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None,
    feed: Feed,
    first_year: int = FIRST_PRICE_YEAR,
) -> DataFrame:
    source = open_tables(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    refresh.adopt_raw(warehouse, source, feed)
    report = reloads.reload_raw(warehouse, read_responses(source, feed, first_year))
    flagged_df = warehouse.read(feed.raw).withColumn(
        "reloaded", col("ingested_at") == report.loaded_at
    )
    return cast_decimals_to_double(flagged_df.drop("ingested_at"))


def reload_raw_production(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite raw production for each year with a usable response for every territory, and return the table."""
    return _reload(spark, input_dir, warehouse_dir, PRODUCTION)


def reload_raw_weather(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the full raw history of each municipality with a usable response, and return the table."""
    return _reload(spark, input_dir, warehouse_dir, WEATHER)


def reload_raw_prices(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    first_year: int = FIRST_PRICE_YEAR,
) -> DataFrame:
    """Overwrite the full raw history of each series with a usable response, and return the table."""
    return _reload(spark, input_dir, warehouse_dir, PRICES, first_year)


def load_counts(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload all three raw tables and return deleted and written row counts for each requested slice."""
    source = open_tables(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def reload_feed(feed: Feed) -> DataFrame:
        refresh.adopt_raw(warehouse, source, feed)
        before_df = warehouse.read(feed.raw)
        responses = read_responses(source, feed)
        reloads.reload_raw(warehouse, responses)
        return reloads.count_slice_changes(before_df, responses)

    return union_all(run_concurrently(spark, reload_feed, FEEDS))


def _build_dimension(
    warehouse: Warehouse, dimension: Table, raw_production: DataFrame, region: Region
) -> DataFrame:
    with warehouse.transaction() as txn:
        loads.stage_dimension(txn, dimension, raw_production, region)
    return warehouse.read(dimension)


def build_dim_municipality(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    region: Region | None = None,
) -> DataFrame:
    """Load municipalities that have exactly one name, stripping the state suffix, and quarantine the rest."""
    raw_production = read_table(spark, input_dir, tables.RAW_PRODUCTION)
    warehouse, region = open_for_loading(spark, warehouse_dir, region)
    return _build_dimension(warehouse, tables.DIM_MUNICIPALITY, raw_production, region)


def build_dim_crop(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load crops that have exactly one name and quarantine the rest."""
    raw_production = read_table(spark, input_dir, tables.RAW_PRODUCTION)
    return _build_dimension(
        Warehouse(spark, warehouse_dir), tables.DIM_CROP, raw_production, DEFAULT_REGION
    )


def _build_fact(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None,
    feed: Feed,
    region: Region | None = None,
) -> DataFrame:
    warehouse, region = open_for_loading(spark, warehouse_dir, region)
    with warehouse.transaction() as txn:
        txn.upsert(
            feed.fact,
            builds.build_fact(
                feed.fact, read_table(spark, input_dir, feed.raw), region
            ),
        )
    return cast_decimals_to_double(warehouse.read(feed.fact))


def build_fact_production(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert area, quantity and yield per municipality, year and crop, without foreign key checks."""
    return _build_fact(spark, input_dir, warehouse_dir, PRODUCTION)


def build_fact_season_weather(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    region: Region | None = None,
) -> DataFrame:
    """Upsert rainfall and evapotranspiration totals per growing season, without foreign key checks."""
    return _build_fact(spark, input_dir, warehouse_dir, WEATHER, region)


def build_fact_monthly_price(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert one price and bag weight per crop and month, without foreign key checks."""
    return _build_fact(spark, input_dir, warehouse_dir, PRICES)


def upsert_dim_municipality(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    region: Region | None = None,
) -> DataFrame:
    """Upsert names from new responses into the municipality dimension and return each row's change type."""
    source = open_tables(spark, input_dir)
    warehouse, region = open_for_loading(spark, warehouse_dir, region)
    dimension = tables.DIM_MUNICIPALITY
    if not warehouse.has(dimension):
        _build_dimension(
            warehouse, dimension, source.read(tables.RAW_PRODUCTION), region
        )
    before_df = warehouse.read(dimension)
    with warehouse.transaction() as txn:
        incoming_df = loads.stage_dimension(
            txn, dimension, read_responses(source, PRODUCTION).rows(), region
        )
    return loads.describe_name_changes(
        before_df, incoming_df, warehouse.read(dimension)
    )


def _refresh_feed(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None,
    feed: Feed,
    region: Region | None = None,
    first_year: int = FIRST_PRICE_YEAR,
) -> Mart:
    source = open_tables(spark, input_dir)
    warehouse, region = open_for_loading(spark, warehouse_dir, region)
    refresh.refresh(warehouse, source, feed, region, first_year)
    return Mart(warehouse, region)


def refresh_production(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    region: Region | None = None,
) -> DataFrame:
    """Reload raw production by year, upsert both dimensions and the fact together, and return facts with names."""
    view = views.production_view(
        _refresh_feed(spark, input_dir, warehouse_dir, PRODUCTION, region)
    )
    return cast_decimals_to_double(
        view.select(*tables.FACT_PRODUCTION.key, "municipality", "crop", *MEASURE_CODES)
    )


def refresh_weather(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    region: Region | None = None,
) -> DataFrame:
    """Reload raw weather by municipality, then upsert and return the season weather fact table."""
    return cast_decimals_to_double(
        _refresh_feed(spark, input_dir, warehouse_dir, WEATHER, region).season_weather
    )


def refresh_prices(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    first_year: int = FIRST_PRICE_YEAR,
) -> DataFrame:
    """Reload raw prices by series, then upsert and return the monthly price fact table."""
    return cast_decimals_to_double(
        _refresh_feed(
            spark, input_dir, warehouse_dir, PRICES, first_year=first_year
        ).monthly_prices
    )


def refresh_warehouse(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    region: Region | None = None,
) -> DataFrame:
    """Refresh all three feeds in dependency order and count the inserted, updated and unchanged mart rows."""
    source = open_tables(spark, input_dir)
    warehouse, region = open_for_loading(spark, warehouse_dir, region)
    refresh.in_loading_order(
        spark, lambda feed: refresh.adopt_mart(warehouse, source, feed, region)
    )
    snapshots = {table: warehouse.read(table) for table in tables.MART_TABLES}
    refresh.refresh_all(warehouse, source, region)
    return union_all(
        refresh.count_changes(table, before_df, warehouse.read(table))
        for table, before_df in snapshots.items()
    )


def refresh_weather_in_groups(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    groups: int = 2,
    stop_after: int | None = None,
    region: Region | None = None,
) -> DataFrame:
    """Refresh weather in multiple commits, resuming any interrupted run, and summarize the stored data."""
    source = open_tables(spark, input_dir)
    warehouse, region = open_for_loading(spark, warehouse_dir, region)
    responses = refresh.prepare(warehouse, source, WEATHER, region)
    refresh.refresh_weather_in_groups(warehouse, responses, groups, stop_after, region)
    return cast_decimals_to_double(refresh.weather_holdings(warehouse))


def resume_stopped_refresh(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Simulate failure recovery: stop a weather refresh halfway, then resume it using only persisted state."""
    warehouse_root = Warehouse(spark, warehouse_dir).root
    refresh_weather_in_groups(spark, input_dir, warehouse_root, groups=2, stop_after=1)
    return refresh_weather_in_groups(spark, input_dir, warehouse_root, groups=1)


def strict_mart_load(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    region: Region | None = None,
) -> DataFrame:
    """Load the new responses and then the raw tables, each atomically, and report the outcome of all six loads."""
    source = open_tables(spark, input_dir)
    warehouse, region = open_for_loading(spark, warehouse_dir, region)
    response_batches = [
        (responses.feed, responses.rows()) for responses in read_all_responses(source)
    ]
    raw_batches = [(feed, source.read(feed.raw)) for feed in FEEDS]
    load_reports = []
    for load_no, (feed, batch_df) in enumerate(response_batches + raw_batches, start=1):
        outcome = loads.load_mart_strictly(warehouse, feed, batch_df, region)
        load_reports.append(
            warehouse.read(feed.fact).agg(
                lit(load_no).alias("load_no"),
                lit(feed.name).alias("feed"),
                lit(outcome.violations).cast("bigint").alias("violations"),
                lit(outcome.committed).alias("committed"),
                count("*").alias("fact_rows"),
            )
        )
    return union_all(load_reports)


def rebuild_warehouse(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    region: Region | None = None,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Build a new warehouse from saved responses only, register its views, and report table and view row counts."""
    source = open_tables(spark, input_dir)
    warehouse, region = open_for_loading(spark, warehouse_dir, region)
    refresh.rebuild(warehouse, read_all_responses(source), region)
    mart = Mart(warehouse, region)
    dictionary.write_index(warehouse, catalogue.entries_for(source, mart), encoder)
    tables_by_name = {
        table.name: warehouse.read(table) for table in tables.WAREHOUSE_TABLES
    }
    return refresh.inventory(tables_by_name | views.register_views(mart))
