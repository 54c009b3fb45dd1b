"""Jobs that load a feed end to end, from its source to the mart."""

from __future__ import annotations

from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from cropmart.domain import Region
from cropmart.mart import loads, refresh, reloads
from cropmart.mart.star import open_for_loading
from cropmart.operators.joins import join_lookup
from cropmart.operators.merge import union_all
from cropmart.session import run_concurrently
from cropmart.sources import fetch, mirror, requests
from cropmart.sources.feeds import FEEDS, PRICES, PRODUCTION, WEATHER, Feed
from cropmart.sources.responses import HTTP_OK, Responses, attempts, parse
from cropmart.storage.inputs import TableSource, open_tables
from cropmart.storage.scratch import make_output_folder
from cropmart.storage.warehouse import Warehouse
from cropmart.tables import PRICE_SERIES, WEATHER_SITES

# Per feed: the join key between slices and facts, and the measure to sum for each slice.
_SUMMARY_COLUMNS = {
    PRODUCTION: ("crop_year", "quantity_t"),
    WEATHER: ("municipality_id", "rain_mm"),
    PRICES: ("crop_code", "price"),
}


def _plan_feed_requests(
    source: TableSource,
    feed: Feed,
    years: tuple[int, int] | None,
    territory_id: int | None,
) -> tuple[DataFrame, DataFrame]:
    """Return a feed's planned slices and the requests needed to fetch them."""
    if feed is WEATHER:
        sites = source.read(WEATHER_SITES)
        return sites, requests.weather_requests(sites, years or requests.WEATHER_YEARS)
    if feed is PRICES:
        series = source.read(PRICE_SERIES)
        return series, requests.price_requests(series)
    years = years or requests.PRODUCTION_YEARS
    yearly_requests = requests.production_requests(
        source.spark, years, territory_id or requests.DEFAULT_TERRITORY
    )
    if territory_id is not None or not source.has(feed.payloads):
        return yearly_requests, yearly_requests
    return yearly_requests, requests.territory_requests(
        source.read(feed.payloads).select("territory_id").distinct(), years
    )


def _summarize_slices(
    warehouse: Warehouse, slices: DataFrame, responses: Responses
) -> DataFrame:
    """Return the fetch count, reload status, stored row counts and measure total for each planned slice."""
    feed = responses.feed
    slice_column, (fact_key, measure) = feed.slice_column, _SUMMARY_COLUMNS[feed]
    fetch_counts = responses.parsed.groupBy(slice_column).agg(
        count_if(col("http_status") == HTTP_OK).alias("fetched")
    )
    raw_counts = (
        warehouse.read(feed.raw).groupBy(slice_column).agg(count("*").alias("raw_rows"))
    )
    grouped_facts = warehouse.read(feed.fact).groupBy(fact_key)
    fact_totals = grouped_facts.agg(
        count("*").alias("fact_rows"), F.sum(measure).cast("double").alias("fact_total")
    )
    for slice_stats in (fetch_counts, responses.slices(), raw_counts):
        slices = slices.join(slice_stats, slice_column, "left")
    return join_lookup(slices, fact_totals, [fact_key], "left").select(
        lit(feed.name).alias("feed"),
        col(slice_column).cast("string").alias("slice_key"),
        expr("coalesce(fetched, 0) AS fetched"),
        expr("answered IS TRUE AS reloaded"),
        expr("coalesce(raw_rows, 0) AS raw_rows"),
        expr("coalesce(fact_rows, 0) AS fact_rows"),
        "fact_total",
    )


def fetch_and_refresh_feed(
    spark: SparkSession,
    input_dir: str,
    feed: str,
    warehouse_dir: str | None = None,
    address: str | None = None,
    years: tuple[int, int] | None = None,
    territory_id: int | None = None,
    region: Region | None = None,
    connections: int | None = None,
    transport: fetch.Transport = fetch.get,
) -> DataFrame:
    """Fetch the production, weather or prices feed, reload its raw table, upsert the mart, and summarize each slice.

    ``address`` is a service URL or a mirror directory and defaults to the public service. Production is requested for
    ``territory_id`` if given, otherwise for every territory with responses in the input. A failed request is saved,
    logged and quarantined, and leaves its slice unchanged.
    """
    feeds_by_name = {spec.name: spec for spec in FEEDS}
    if feed not in feeds_by_name:
        raise ValueError(
            f"the feed must be one of {', '.join(feeds_by_name)}, not {feed!r}"
        )
    feed_spec = feeds_by_name[feed]
    source = open_tables(spark, input_dir)
    warehouse, region = open_for_loading(spark, warehouse_dir, region)
    refresh.adopt_mart(warehouse, source, feed_spec, region)

    slices, request_plan = _plan_feed_requests(source, feed_spec, years, territory_id)
    address = address or requests.SERVICE_BASE_URLS[feed]
    if fetch.is_http_url(address):
        connections = connections or fetch.WEB_CONNECTIONS
    else:
        address = mirror.resolve_address(spark, address)
        request_plan = mirror.mirror_requests(feed_spec, request_plan)
    raw_responses = fetch.fetch(
        request_plan, address, connections=connections, transport=transport
    )
    saved_responses = fetch.save_responses(warehouse, feed_spec, raw_responses)
    fetch.report_failures(feed_spec, saved_responses)

    responses = parse(feed_spec, attempts(feed_spec, saved_responses, slices))
    reloads.reload_raw(warehouse, responses)
    loads.update_mart(warehouse, feed_spec, region)
    return _summarize_slices(warehouse, slices, responses)


def fetch_and_refresh_feeds(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    address: str | None = None,
) -> DataFrame:
    """Load all three feeds from a mirror into the mart, production first, and summarize each planned slice.

    If ``address`` is omitted, a mirror is first created from the saved responses in ``input_dir``.
    """
    source = open_tables(spark, input_dir)
    warehouse, region = open_for_loading(spark, warehouse_dir, None)

    def ensure_mirror() -> str:
        return address or mirror.write_best_responses(
            source, make_output_folder(spark, "mirror")
        )

    def bootstrap_mart() -> None:
        refresh.in_loading_order(
            spark, lambda feed: refresh.adopt_mart(warehouse, source, feed, region)
        )

    mirror_address, _ = run_concurrently(spark, call, [ensure_mirror, bootstrap_mart])
    return union_all(
        fetch_and_refresh_feed(
            spark, input_dir, feed.name, warehouse.root, mirror_address
        )
        for feed in FEEDS
    )
