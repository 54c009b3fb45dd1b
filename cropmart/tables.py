"""Explicit schemas for the input, raw and mart tables. The library never uses schema inference."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

MEASURE_TYPE = "decimal(18,6)"
MEASURE_SUM_TYPE = "decimal(28,6)"
MEASURE_MEAN_TYPE = "decimal(22,10)"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema, key and storage layout.

    A table with ``split_by`` is partitioned by that expression, or by its hash bucket when ``hashed`` is set, so a
    load rewrites only the affected partitions. That is still too expensive for streams, which instead append
    complete revisions to the ``revised_by`` table. Readers see the latest revision for each ``split_by`` value.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    split_by: str | None = None
    hashed: bool = False
    revised_by: Table | None = None

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"cast({column} as {dtype}) as {column}"
                for column, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema that the optimiser can prune from joins and unions."""
        return self.conform(
            spark.range(1).withColumns(dict.fromkeys(self.columns, lit(None)))
        ).limit(0)


WEATHER_SITES = Table(
    "weather_sites",
    {"municipality_id": "bigint", "latitude": "double", "longitude": "double"},
    key=("municipality_id",),
)
PRICE_SERIES = Table(
    "price_series",
    {"series_id": "string", "crop_code": "int", "bag_kg": "int"},
    key=("series_id",),
)

_RESPONSE_COLUMNS = {"fetched_at": "timestamp", "http_status": "int", "body": "string"}
PRODUCTION_PAYLOADS = Table(
    "production_payloads",
    {
        "payload_id": "bigint",
        "territory_id": "bigint",
        "crop_year": "int",
        **_RESPONSE_COLUMNS,
    },
    key=("payload_id",),
)
WEATHER_PAYLOADS = Table(
    "weather_payloads",
    {"payload_id": "bigint", "municipality_id": "bigint", **_RESPONSE_COLUMNS},
    key=("payload_id",),
)
PRICE_PAYLOADS = Table(
    "price_payloads",
    {"payload_id": "bigint", "series_id": "string", **_RESPONSE_COLUMNS},
    key=("payload_id",),
)

RAW_PRODUCTION = Table(
    "raw_production",
    {
        "municipality_id": "bigint",
        "municipality_name": "string",
        "crop_year": "int",
        "crop_code": "int",
        "crop_name": "string",
        "measure_code": "int",
        "measure_name": "string",
        "unit_name": "string",
        "measure_value": MEASURE_TYPE,
        "ingested_at": "timestamp",
    },
    split_by="crop_year",
)
STREAMED_WEATHER = Table(
    "streamed_weather",
    {
        "municipality_id": "bigint",
        "revision": "struct<fetched_at: timestamp, payload_id: bigint>",
        "row": f"struct<obs_date: date, rain_mm: {MEASURE_TYPE}, et0_mm: {MEASURE_TYPE}, ingested_at: timestamp>",
    },
)
RAW_WEATHER = Table(
    "raw_weather",
    {
        "municipality_id": "bigint",
        "obs_date": "date",
        "rain_mm": MEASURE_TYPE,
        "et0_mm": MEASURE_TYPE,
        "ingested_at": "timestamp",
    },
    split_by="municipality_id",
    hashed=True,
    revised_by=STREAMED_WEATHER,
)
RAW_PRICES = Table(
    "raw_prices",
    {
        "series_id": "string",
        "crop_code": "int",
        "price_date": "date",
        "price": MEASURE_TYPE,
        "bag_kg": "int",
        "ingested_at": "timestamp",
    },
    split_by="series_id",
    hashed=True,
)

DIM_MUNICIPALITY = Table(
    "dim_municipality",
    {"municipality_id": "bigint", "municipality": "string", "state_code": "string"},
    key=("municipality_id",),
)
DIM_CROP = Table("dim_crop", {"crop_code": "int", "crop": "string"}, key=("crop_code",))
FACT_PRODUCTION = Table(
    "fact_production",
    {
        "municipality_id": "bigint",
        "crop_year": "int",
        "crop_code": "int",
        "area_ha": MEASURE_TYPE,
        "quantity_t": MEASURE_TYPE,
        "yield_kg_ha": MEASURE_TYPE,
    },
    key=("municipality_id", "crop_year", "crop_code"),
    split_by="crop_year",
)
FACT_SEASON_WEATHER = Table(
    "fact_season_weather",
    {
        "municipality_id": "bigint",
        "season_year": "int",
        "rain_mm": MEASURE_SUM_TYPE,
        "et0_mm": MEASURE_SUM_TYPE,
    },
    key=("municipality_id", "season_year"),
    split_by="season_year",
)
FACT_MONTHLY_PRICE = Table(
    "fact_monthly_price",
    {
        "crop_code": "int",
        "price_year": "int",
        "price_month": "int",
        "price": MEASURE_MEAN_TYPE,
        "bag_kg": "int",
    },
    key=("crop_code", "price_year", "price_month"),
)

# Dimensions referenced by each fact table. Each foreign key has the same name as the dimension's key.
DIMENSIONS_BY_FACT = {
    FACT_PRODUCTION: (DIM_MUNICIPALITY, DIM_CROP),
    FACT_SEASON_WEATHER: (DIM_MUNICIPALITY,),
    FACT_MONTHLY_PRICE: (DIM_CROP,),
}
RAW_TABLES = (RAW_PRODUCTION, RAW_WEATHER, RAW_PRICES)
MART_TABLES = (
    DIM_MUNICIPALITY,
    DIM_CROP,
    FACT_PRODUCTION,
    FACT_SEASON_WEATHER,
    FACT_MONTHLY_PRICE,
)

DICTIONARY_ENTRIES = Table(
    "dictionary_entries",
    {
        "entry_id": "bigint",
        "object_name": "string",
        "description": "string",
        "embedding": "array<float>",
    },
    key=("entry_id",),
)
DATA_DICTIONARY = Table(
    "data_dictionary", DICTIONARY_ENTRIES.columns, key=("entry_id",)
)
WAREHOUSE_TABLES = (*RAW_TABLES, *MART_TABLES, DATA_DICTIONARY)

SEARCH_QUESTIONS = Table(
    "search_questions",
    {"question_id": "bigint", "question": "string", "embedding": "array<float>"},
    key=("question_id",),
)

TOOL_CALLS = Table(
    "tool_calls",
    {
        "call_id": "bigint",
        "called_at": "timestamp",
        "tool_name": "string",
        "municipality_text": "string",
        "crop_text": "string",
        "asked_year": "int",
        "start_year": "int",
        "end_year": "int",
        "question": "string",
        "next_tool": "string",
    },
)
REQUEST_LOG = Table(
    "request_log",
    {
        "event_id": "bigint",
        "ts": "timestamp",
        "received_at": "timestamp",
        "instance_name": "string",
        "forwarded_for": "string",
        "peer": "string",
        "url_path": "string",
        "authorized": "boolean",
    },
)
