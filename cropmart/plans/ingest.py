"""Jobs that plan requests to the three source services, then fetch and parse the responses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, sha2, when

from cropmart.domain import FIRST_PRICE_YEAR
from cropmart.mart import reloads
from cropmart.operators.merge import union_all
from cropmart.sources import fetch, mirror, requests
from cropmart.sources.feeds import PRICES, PRODUCTION, WEATHER, Feed
from cropmart.sources.responses import (
    HTTP_OK,
    Responses,
    read_all_responses,
    read_responses,
)
from cropmart.storage.inputs import open_tables
from cropmart.storage.scratch import make_output_folder
from cropmart.storage.warehouse import Warehouse
from cropmart.tables import WEATHER_SITES


def plan_source_requests(
    spark: SparkSession,
    input_dir: str,
    production_years: tuple[int, int] = requests.PRODUCTION_YEARS,
    weather_years: tuple[int, int] = requests.WEATHER_YEARS,
    territory_id: int = requests.DEFAULT_TERRITORY,
) -> DataFrame:
    """List the requests for a full refresh, one per year, site and series, without sending them."""
    requests_by_feed = requests.plan_requests(
        open_tables(spark, input_dir), production_years, weather_years, territory_id
    )
    return union_all(requests_by_feed.values()).select(*requests.PLAN_COLUMNS)


def fetch_live_sources(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    production_years: tuple[int, int] = requests.PRODUCTION_YEARS,
    weather_years: tuple[int, int] = requests.WEATHER_YEARS,
    territory_id: int = requests.DEFAULT_TERRITORY,
    addresses: Mapping[str, str] = requests.SERVICE_BASE_URLS,
    connections: int = fetch.WEB_CONNECTIONS,
    timeout: float = fetch.TIMEOUT_SECONDS,
    transport: fetch.Transport = fetch.get,
) -> DataFrame:
    """Call the public services and save every response in the warehouse, which can then feed the refreshes.

    All attempts are saved first; then the job fails if any of them got an HTTP error or timed out.
    """
    source = open_tables(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    requests_by_feed = requests.plan_requests(
        source, production_years, weather_years, territory_id
    )
    requests.store_seeds(source, warehouse)
    responses_by_feed = {
        feed: fetch.save_responses(
            warehouse,
            feed,
            fetch.fetch(
                feed_requests, addresses[feed.name], timeout, connections, transport
            ),
        )
        for feed, feed_requests in requests_by_feed.items()
    }
    if failure_count := sum(
        fetch.report_failures(feed, responses)
        for feed, responses in responses_by_feed.items()
    ):
        raise fetch.FetchError(
            f"{failure_count} requests failed; the payload tables in {warehouse.root} list them"
        )
    return union_all(
        responses.select(
            lit(feed.name).alias("feed"),
            col(feed.slice_column).cast("string").alias("slice_key"),
            "payload_id",
            octet_length("body").cast("bigint").alias("byte_count"),
        )
        for feed, responses in responses_by_feed.items()
    )


def fetch_from_mirror(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    address: str | None = None,
) -> DataFrame:
    """Fetch and save each site's weather response from a mirror, and return its size and SHA-256 digest.

    If ``address`` is omitted, a mirror is first created from the saved responses in ``input_dir``.
    """
    source = open_tables(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    address = address or mirror.write_mirror(
        source.read(WEATHER.payloads), make_output_folder(spark, "mirror")
    )
    responses = fetch.fetch(
        mirror.mirror_requests(WEATHER, source.read(WEATHER_SITES)), address
    )
    saved_responses = fetch.save_responses(warehouse, WEATHER, responses)
    fetch.report_failures(WEATHER, saved_responses)
    is_success = col("http_status").eqNullSafe(HTTP_OK)
    body = when(is_success, col("body"))
    return saved_responses.select(
        "municipality_id",
        is_success.alias("fetched"),
        octet_length(body).cast("bigint").alias("byte_count"),
        sha2(body, 256).alias("body_sha256"),
    )


def _quarantine_responses(warehouse: Warehouse, *parsed_responses: Responses) -> None:
    with warehouse.transaction() as txn:
        for responses in parsed_responses:
            reloads.quarantine_unusable(txn, responses)


def _read_feed_payloads(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None,
    feed: Feed,
    first_year: int = FIRST_PRICE_YEAR,
) -> DataFrame:
    responses = read_responses(open_tables(spark, input_dir), feed, first_year)
    _quarantine_responses(Warehouse(spark, warehouse_dir), responses)
    return responses.published_rows()


def read_production_payloads(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse the latest usable response per territory and year into one row per municipality, crop and measure."""
    return _read_feed_payloads(spark, input_dir, warehouse_dir, PRODUCTION)


def read_weather_payloads(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse the latest usable response per municipality into one row per day."""
    return _read_feed_payloads(spark, input_dir, warehouse_dir, WEATHER)


def read_price_payloads(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    first_year: int = FIRST_PRICE_YEAR,
) -> DataFrame:
    """Parse the latest usable response per series into dated price observations from ``first_year`` onward."""
    return _read_feed_payloads(spark, input_dir, warehouse_dir, PRICES, first_year)


def triage_payloads(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each saved response's validation status and quarantine unusable responses so they are not loaded."""
    parsed_responses = read_all_responses(open_tables(spark, input_dir))
    _quarantine_responses(Warehouse(spark, warehouse_dir), *parsed_responses)
    return union_all(responses.verdicts() for responses in parsed_responses)
