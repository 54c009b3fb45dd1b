"""Build the requests for a refresh from year ranges, the site list and the series list."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, format_string, lit, replace, url_encode

from cropmart.sources.feeds import PRICES, PRODUCTION, WEATHER, Feed
from cropmart.storage.inputs import TableSource
from cropmart.storage.warehouse import Warehouse
from cropmart.tables import PRICE_SERIES, WEATHER_SITES

# Base URLs, endpoint paths and query parameters of the public services.
SERVICE_BASE_URLS = {
    "production": "https://apisidra.ibge.gov.br",
    "weather": "https://archive-api.open-meteo.com",
    "prices": "http://www.ipeadata.gov.br",
}
PRODUCTION_PATH = "/values/t/5457/n6/in%20n3%20{territory}/v/214,216,112/p/{year}/c782/40124,40122,40127,40102"
WEATHER_PATH = "/v1/archive"
WEATHER_MEASURES = "precipitation_sum,et0_fao_evapotranspiration"
WEATHER_TIME_ZONE = "America/Sao_Paulo"
PRICE_PATH = "/api/odata4/ValoresSerie(SERCODIGO='{series}')"

DEFAULT_TERRITORY = 43
PRODUCTION_YEARS = (2013, 2023)
# Weather starts a year earlier, because the first season begins in the October before its harvest.
WEATHER_YEARS = (2012, 2023)

PLAN_COLUMNS = (
    "feed",
    "slice_key",
    "request_path",
    "latitude",
    "longitude",
    "start_date",
    "end_date",
    "daily",
    "time_zone",
)


def _fill_template(template: str, **values: Column) -> Column:
    text = lit(template)
    for name, value in values.items():
        text = replace(text, lit(f"{{{name}}}"), value.cast("string"))
    return text


def _build_requests(
    request_params: DataFrame, feed: Feed, path: Column, target: Column
) -> DataFrame:
    """Add request columns. ``request_path`` is for display; ``target`` is the URL-encoded path and query to send."""
    slice_key = col(feed.slice_column).cast("string")
    return request_params.withColumns(
        {
            "feed": lit(feed.name),
            "slice_key": slice_key,
            "request_path": path,
            "target": target,
        }
    )


def production_requests(
    spark: SparkSession,
    years: tuple[int, int] = PRODUCTION_YEARS,
    territory_id: int = DEFAULT_TERRITORY,
) -> DataFrame:
    """Build one request per year in an inclusive range, each covering all municipalities of a territory."""
    return territory_requests(
        spark.range(1).select(lit(territory_id).cast("bigint").alias("territory_id")),
        years,
    )


def territory_requests(
    territories: DataFrame, years: tuple[int, int] = PRODUCTION_YEARS
) -> DataFrame:
    """Build one production request per year in an inclusive range for each row's ``territory_id``."""
    year_array = lit(list(range(years[0], years[1] + 1))).cast("array<int>")
    request_params = territories.withColumn("crop_year", explode(year_array))
    path = _fill_template(
        PRODUCTION_PATH, territory=col("territory_id"), year=col("crop_year")
    )
    return _build_requests(request_params, PRODUCTION, path, path)


def weather_requests(
    sites: DataFrame, years: tuple[int, int] = WEATHER_YEARS
) -> DataFrame:
    """Build one request per site for daily data, in local time, over an inclusive range of years."""
    request_params = sites.withColumns(
        {
            "start_date": lit(date(years[0], 1, 1)),
            "end_date": lit(date(years[1], 12, 31)),
            "daily": lit(WEATHER_MEASURES),
            "time_zone": lit(WEATHER_TIME_ZONE),
        }
    )
    target = format_string(
        WEATHER_PATH
        + "?latitude=%.6f&longitude=%.6f&start_date=%s&end_date=%s&daily=%s&timezone=%s",
        "latitude",
        "longitude",
        col("start_date").cast("string"),
        col("end_date").cast("string"),
        url_encode("daily"),
        url_encode("time_zone"),
    )
    return _build_requests(request_params, WEATHER, lit(WEATHER_PATH), target)


def price_requests(series: DataFrame) -> DataFrame:
    """Build one request per series. The service always returns the full history."""
    encoded_id = replace(url_encode("series_id"), lit("+"), lit("%20"))
    path = _fill_template(PRICE_PATH, series=col("series_id"))
    target = _fill_template(PRICE_PATH, series=encoded_id)
    return _build_requests(series.select("series_id"), PRICES, path, target)


def plan_requests(
    source: TableSource,
    production_years: tuple[int, int] = PRODUCTION_YEARS,
    weather_years: tuple[int, int] = WEATHER_YEARS,
    territory_id: int = DEFAULT_TERRITORY,
) -> dict[Feed, DataFrame]:
    """Build each feed's requests, using the sites and series listed in ``source``."""
    return {
        PRODUCTION: production_requests(source.spark, production_years, territory_id),
        WEATHER: weather_requests(source.read(WEATHER_SITES), weather_years),
        PRICES: price_requests(source.read(PRICE_SERIES)),
    }


def store_seeds(source: TableSource, warehouse: Warehouse) -> None:
    """Copy the site and series seed tables to the warehouse, so that it can be refreshed without ``source``."""
    with warehouse.transaction() as txn:
        for table in (WEATHER_SITES, PRICE_SERIES):
            txn.replace(table, source.read(table))
