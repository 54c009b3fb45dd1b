"""Jobs that backfill a streaming job from a stored table, restarting from the checkpoint after each batch.

Rerunning a job on the same warehouse processes only new rows and gives the same result as one run over all rows.
To stream from a live directory instead, pass ``streaming.runtime.read_landing`` to the same streaming job.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cropmart.domain import Region
from cropmart.functions.numbers import cast_decimals_to_double
from cropmart.mart.star import open_for_loading
from cropmart.storage.inputs import open_tables
from cropmart.storage.warehouse import Warehouse
from cropmart.streaming import bursts, facts, quotas, reloads
from cropmart.streaming.backfill import DELIVERIES, Backlog, backfill
from cropmart.tables import (
    RAW_PRICES,
    RAW_PRODUCTION,
    RAW_WEATHER,
    REQUEST_LOG,
    WEATHER_PAYLOADS,
)
from cropmart.traffic.admission import DEFAULT_RULES, AdmissionRules


def _backfill_request_log(
    job: quotas.QuotaStream, input_dir: str, deliveries: int
) -> None:
    source = open_tables(job.warehouse.spark, input_dir)
    backfill(
        job.start,
        Backlog(
            job.warehouse, job.name, source, REQUEST_LOG, deliveries, "received_at"
        ),
    )
    job.drain()


def stream_client_quota(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = DELIVERIES,
    rules: AdmissionRules = DEFAULT_RULES,
) -> DataFrame:
    """Apply the per-client quota to the request log stream and return all decisions."""
    warehouse = Warehouse(spark, warehouse_dir)
    _backfill_request_log(
        quotas.ClientQuotaStream(warehouse, rules), input_dir, deliveries
    )
    return warehouse.read(quotas.CLIENT_DECISIONS)


def stream_request_outcomes(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = DELIVERIES,
    rules: AdmissionRules = DEFAULT_RULES,
) -> DataFrame:
    """Apply all admission rules to the request log stream and return hourly counts per outcome."""
    warehouse = Warehouse(spark, warehouse_dir)
    _backfill_request_log(quotas.OutcomeStream(warehouse, rules), input_dir, deliveries)
    return warehouse.read(quotas.HOURLY_OUTCOMES)


def stream_unauthorized_bursts(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Detect and return bursts of requests without a valid token in the request log stream."""
    source = open_tables(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    job = bursts.BurstStream(warehouse)
    backlog = Backlog(
        warehouse, "bursts", source, REQUEST_LOG, deliveries, "received_at"
    )
    backfill(job.start, backlog)
    job.drain(backlog.taken())
    return warehouse.read(bursts.UNAUTHORIZED_BURSTS)


def stream_season_weather(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = DELIVERIES,
    region: Region | None = None,
) -> DataFrame:
    """Update the mart's season totals from the daily weather stream and return them with each season's progress."""
    warehouse, region = open_for_loading(spark, warehouse_dir, region)
    backlog = Backlog(
        warehouse, "seasons", open_tables(spark, input_dir), RAW_WEATHER, deliveries
    )
    backfill(partial(facts.start_season_weather, warehouse, region=region), backlog)
    return cast_decimals_to_double(warehouse.read(facts.LIVE_SEASON_WEATHER))


def stream_revenue(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = DELIVERIES,
    region: Region | None = None,
) -> DataFrame:
    """Update revenue per hectare from separate yield and price streams and return the stored table."""
    source = open_tables(spark, input_dir)
    warehouse, region = open_for_loading(spark, warehouse_dir, region)
    backlogs = [
        Backlog(warehouse, "revenue", source, table, deliveries)
        for table in (RAW_PRODUCTION, RAW_PRICES)
    ]
    backfill(partial(facts.start_revenue, warehouse, region=region), *backlogs)
    return cast_decimals_to_double(warehouse.read(facts.LIVE_REVENUE))


def stream_weather_reloads(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Load streamed weather responses, keeping the latest, and return a summary of the active responses."""
    source = open_tables(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    backlog = Backlog(warehouse, "reloads", source, WEATHER_PAYLOADS, deliveries)
    backfill(partial(reloads.start_weather_reloads, warehouse), backlog)
    return cast_decimals_to_double(reloads.summarize_active_responses(warehouse))
