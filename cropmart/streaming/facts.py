"""Incrementally update fact tables from streams of raw rows.

Late data is always accepted, so there is no watermark: the state holds one row per fact, like the stored table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count
from pyspark.sql.streaming import StreamingQuery

from cropmart.domain import DEFAULT_REGION, MEASURE_CODES, Region
from cropmart.mart import builds, views
from cropmart.operators.joins import join_lookup
from cropmart.operators.merge import union_all, upsert
from cropmart.storage.warehouse import Transaction, Warehouse
from cropmart.streaming.runtime import start_transactional_stream
from cropmart.tables import (
    FACT_PRODUCTION,
    FACT_SEASON_WEATHER,
    MEASURE_TYPE,
    MEASURE_MEAN_TYPE,
    Table,
)

# The season weather fact, plus the row count and latest date included in each running total.
LIVE_SEASON_WEATHER = replace(
    FACT_SEASON_WEATHER,
    name="live_season_weather",
    columns={**FACT_SEASON_WEATHER.columns, "rows_seen": "bigint", "last_date": "date"},
)

_YIELD_COLUMNS = {
    "municipality_id": "bigint",
    "crop_year": "int",
    "crop_code": "int",
    "yield_kg_ha": MEASURE_TYPE,
}
_PRICE_COLUMNS = {
    "crop_year": "int",
    "crop_code": "int",
    "harvest_price": MEASURE_MEAN_TYPE,
    "bag_kg": "int",
}
LIVE_HARVEST_PRICES = Table(
    "live_harvest_prices", _PRICE_COLUMNS, key=("crop_year", "crop_code")
)
LIVE_YIELDS = Table(
    "live_yields", _YIELD_COLUMNS, key=FACT_PRODUCTION.key, split_by="crop_year"
)
LIVE_REVENUE = Table(
    "live_revenue",
    {**_YIELD_COLUMNS, **_PRICE_COLUMNS, "revenue_ha": "decimal(28,2)"},
    key=FACT_PRODUCTION.key,
    split_by="crop_year",
)


def start_season_weather(
    warehouse: Warehouse,
    raw_weather: DataFrame,
    region: Region = DEFAULT_REGION,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate daily weather by season and upsert changes into the mart's fact table and ``live_season_weather``.

    Totals are computed from streamed rows only, so the stream must include all rows of every season it updates.
    """
    season_totals = (
        builds.filter_season_rows(raw_weather, region.season)
        .groupBy(*LIVE_SEASON_WEATHER.key)
        .agg(
            F.sum("rain_mm").alias("rain_mm"),
            F.sum("et0_mm").alias("et0_mm"),
            count("*").alias("rows_seen"),
            F.max("obs_date").alias("last_date"),
        )
    )

    def upsert_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.upsert(LIVE_SEASON_WEATHER, batch_df)
        txn.upsert(FACT_SEASON_WEATHER, batch_df)

    return start_transactional_stream(
        season_totals,
        warehouse,
        LIVE_SEASON_WEATHER.name,
        upsert_batch,
        "update",
        every,
    )


def start_revenue(
    warehouse: Warehouse,
    raw_production: DataFrame,
    raw_prices: DataFrame,
    region: Region = DEFAULT_REGION,
    every: str | None = None,
) -> StreamingQuery:
    """Update ``live_revenue`` as yields and prices arrive in any order.

    Spark cannot join two streaming aggregates in update mode, so a single aggregation tracks both, with a null
    municipality marking price rows. Each micro-batch recomputes revenue for the affected rows.
    """
    key_cols = list(LIVE_REVENUE.key)
    raw_yields = raw_production.filter(
        col("measure_code") == MEASURE_CODES["yield_kg_ha"]
    )
    yields = raw_yields.select(
        *key_cols, col("measure_value").alias("yield_kg_ha")
    ).dropna()
    prices = views.harvest_prices(
        builds.filter_priced_rows(raw_prices), region.harvest_months
    )
    aggregates = (
        union_all([yields, prices])
        .groupBy(*key_cols)
        .agg(
            F.max("yield_kg_ha").alias("yield_kg_ha"),
            avg("harvest_price").alias("harvest_price"),
            F.max("bag_kg").alias("bag_kg"),
        )
    )

    def update_revenue(txn: Transaction, batch_df: DataFrame) -> None:
        new_yields = LIVE_YIELDS.conform(
            batch_df.filter(col("municipality_id").isNotNull())
        )
        new_prices = LIVE_HARVEST_PRICES.conform(
            batch_df.filter(col("municipality_id").isNull())
        )
        existing_yields = warehouse.read_parts(LIVE_YIELDS, new_prices)
        yields_to_reprice = join_lookup(
            existing_yields, new_prices, LIVE_HARVEST_PRICES.key, "left_semi"
        )
        txn.upsert(LIVE_YIELDS, new_yields)
        txn.upsert(LIVE_HARVEST_PRICES, new_prices)
        affected_yields = upsert(yields_to_reprice, new_yields, key_cols)
        txn.upsert(
            LIVE_REVENUE,
            views.with_revenue(affected_yields, txn.read(LIVE_HARVEST_PRICES)),
        )

    return start_transactional_stream(
        aggregates, warehouse, LIVE_REVENUE.name, update_revenue, "update", every
    )
