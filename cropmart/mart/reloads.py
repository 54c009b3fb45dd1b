"""Replace slices of a raw table with newly fetched rows."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from cropmart.operators import merge
from cropmart.operators.joins import join_lookup
from cropmart.operators.ranking import number_rows
from cropmart.sources.feeds import WEATHER
from cropmart.sources.responses import Responses, recency_key
from cropmart.storage.warehouse import Transaction, Warehouse
from cropmart.tables import MEASURE_TYPE, RAW_WEATHER, STREAMED_WEATHER, Table

log = logging.getLogger(__name__)

# Tracks the source response of each municipality's raw rows. Committed in the same transaction as those rows.
ACTIVE_WEATHER_RESPONSES = Table(
    "weather_in_force",
    {"municipality_id": "bigint", "fetched_at": "timestamp", "payload_id": "bigint"},
    key=("municipality_id",),
)


@dataclass(frozen=True)
class ReloadReport:
    """Metrics for one reload, also stored in its commit metadata. ``loaded_at`` is its rows' ingestion timestamp."""

    feed: str
    loaded_at: datetime
    rows_written: int
    slices_replaced: int
    slices_untouched: int
    rows_oversized: int


def get_reloadable_slices(responses: Responses) -> DataFrame:
    """Return slices with a usable response for every request. Replacing an incomplete slice would lose rows."""
    return responses.slices().filter("answered").select(responses.feed.slice_column)


def _get_loadable_responses(responses: Responses) -> DataFrame:
    """Return the selected responses for the reloadable slices."""
    feed = responses.feed
    if feed.request_key == (feed.slice_column,):
        return responses.chosen()
    return join_lookup(
        responses.chosen(),
        get_reloadable_slices(responses),
        [feed.slice_column],
        "left_semi",
    )


def build_incoming_rows(
    responses: Responses, loaded_at: datetime, selected: DataFrame | None = None
) -> DataFrame:
    """Build raw rows with ``ingested_at`` for the reloadable slices, or only for the ``selected`` responses."""
    raw_df = responses.rows(
        _get_loadable_responses(responses) if selected is None else selected
    )
    return responses.feed.raw.conform(raw_df.withColumn("ingested_at", lit(loaded_at)))


def quarantine_unusable(txn: Transaction, responses: Responses) -> None:
    """Append unusable responses not yet in the feed's quarantine table, without rewriting stored response bodies."""
    table = responses.feed.quarantine
    unusable = responses.unusable()
    if (existing := txn.read(table)).inputFiles():
        unusable = unusable.join(
            existing, ["payload_id", "fetched_at", "verdict"], "left_anti"
        )
        if unusable.isEmpty():
            return
    txn.append(table, unusable)


def quarantine_oversized(
    txn: Transaction, responses: Responses, selected: DataFrame, loaded_at: datetime
) -> None:
    """Store the original values of loaded rows in which a number overflowed the raw table's column type."""
    feed = responses.feed
    affected = selected.filter("oversized > 0")
    if not affected.isEmpty():
        log.warning(
            "%s: some numbers do not fit %s; %s lists them",
            feed.name,
            feed.raw.name,
            feed.oversized.name,
        )
        audit_columns = {
            "ingested_at": lit(loaded_at),
            "reason": lit(f"does not fit {MEASURE_TYPE}"),
        }
        txn.append(
            feed.oversized,
            responses.published_rows(affected, only_oversized=True).withColumns(
                audit_columns
            ),
        )


def preview_reload(raw_df: DataFrame, responses: Responses) -> DataFrame:
    """Return the raw table as it would be after a reload, without writing anything."""
    return merge.replace_slices(
        raw_df,
        build_incoming_rows(responses, datetime.now(UTC)),
        get_reloadable_slices(responses),
    )


def reload_raw(
    warehouse: Warehouse,
    responses: Responses,
    loaded_at: datetime | None = None,
    before_commit: Callable[[Transaction], None] | None = None,
) -> ReloadReport:
    """Replace every reloadable slice of the stored raw table in one commit, and quarantine unusable responses.

    The optional ``before_commit`` callback can stage additional changes in the same transaction.
    """
    feed = responses.feed
    loaded_at = loaded_at or datetime.now(UTC)
    if feed is WEATHER:
        compact_streamed_weather(warehouse)
    with warehouse.transaction() as txn:
        txn.replace_slices(
            feed.raw,
            build_incoming_rows(responses, loaded_at),
            get_reloadable_slices(responses),
        )
        quarantine_unusable(txn, responses)
        if feed is WEATHER:
            txn.upsert(ACTIVE_WEATHER_RESPONSES, responses.chosen())
        report = _build_reload_report(responses, loaded_at)
        if report.rows_oversized:
            quarantine_oversized(
                txn, responses, _get_loadable_responses(responses), loaded_at
            )
        txn.notes[f"{feed.name}_reload"] = asdict(report) | {
            "loaded_at": loaded_at.isoformat()
        }
        if before_commit:
            before_commit(txn)
    log.info(
        "%s: wrote %d raw rows in %d slices",
        feed.name,
        report.rows_written,
        report.slices_replaced,
    )
    return report


def _build_reload_report(
    responses: Responses, loaded_at: datetime, max_examples: int = 20
) -> ReloadReport:
    slices = responses.slices()
    slice_column = responses.feed.slice_column
    totals = (
        F.sum(when(col("answered"), col(count_column)))
        for count_column in ("row_count", "oversized")
    )
    rows_written, rows_oversized, slices_replaced, slices_untouched = slices.agg(
        *totals, count_if("answered"), count_if(~col("answered"))
    ).first()
    if slices_untouched:
        example_keys = [
            row[slice_column]
            for row in slices.filter("NOT answered")
            .orderBy(slice_column)
            .take(max_examples)
        ]
        log.warning(
            "left as they were for lack of a usable response: %s %s (%d in all)",
            slice_column,
            example_keys,
            slices_untouched,
        )
    return ReloadReport(
        responses.feed.name,
        loaded_at,
        rows_written or 0,
        slices_replaced,
        slices_untouched,
        rows_oversized or 0,
    )


def count_slice_changes(raw_before: DataFrame, responses: Responses) -> DataFrame:
    """Report whether each requested slice is reloaded, and how many rows the reload deletes and writes."""
    slice_column = responses.feed.slice_column
    is_reloadable = col("answered")
    slice_counts = raw_before.groupBy(slice_column).agg(count("*").alias("size"))
    rows_before = coalesce("size", lit(0))
    return join_lookup(responses.slices(), slice_counts, [slice_column], "left").select(
        lit(responses.feed.name).alias("feed"),
        col(slice_column).cast("string").alias("slice_key"),
        is_reloadable.alias("reloaded"),
        rows_before.alias("rows_before"),
        when(is_reloadable, rows_before).otherwise(0).alias("rows_deleted"),
        when(is_reloadable, col("row_count")).otherwise(0).alias("rows_written"),
    )


def weather_in_force(warehouse: Warehouse) -> DataFrame:
    """Return the active ``revision`` of each municipality's raw weather, across batch and streaming loads."""
    batch_revisions = warehouse.read(ACTIVE_WEATHER_RESPONSES).select(
        "municipality_id", recency_key().alias("revision")
    )
    stream_revisions = (
        warehouse.read(STREAMED_WEATHER).filter("row IS NULL").drop("row")
    )
    return (
        batch_revisions.union(stream_revisions)
        .groupBy("municipality_id")
        .agg(F.max("revision").alias("revision"))
    )


def compact_streamed_weather(warehouse: Warehouse) -> None:
    """Compact rows appended by the stream into the raw table's files, without changing query results."""
    if warehouse.layout(STREAMED_WEATHER):
        latest_revisions, latest_rows = merge.get_latest_revisions(
            warehouse.read(STREAMED_WEATHER), "municipality_id"
        )
        with warehouse.transaction() as txn:
            txn.replace_slices(RAW_WEATHER, latest_rows, latest_revisions)
            txn.upsert(
                ACTIVE_WEATHER_RESPONSES,
                latest_revisions.select("municipality_id", "revision.*"),
            )
            txn.create(STREAMED_WEATHER)


def get_pending_weather_responses(
    warehouse: Warehouse, responses: Responses
) -> DataFrame:
    """Return the selected weather responses that are newer than their municipality's active revision, if any."""
    joined = responses.chosen().join(
        weather_in_force(warehouse), "municipality_id", "left"
    )
    return joined.filter(
        col("revision").isNull() | (recency_key() > col("revision"))
    ).drop("revision")


def apply_weather_responses(
    txn: Transaction, responses: Responses, selected: DataFrame, loaded_at: datetime
) -> None:
    """Replace the raw weather of the municipalities in ``selected``, and mark those responses as active."""
    txn.replace_slices(
        RAW_WEATHER, build_incoming_rows(responses, loaded_at, selected), selected
    )
    txn.upsert(ACTIVE_WEATHER_RESPONSES, selected)
    quarantine_oversized(txn, responses, selected, loaded_at)


def reload_weather_in_batches(
    warehouse: Warehouse,
    responses: Responses,
    num_batches: int,
    stop_after: int | None = None,
) -> int:
    """Reload weather in up to ``num_batches`` batches, or only the first ``stop_after``; return the number committed.

    A run can be interrupted after any commit. The next run skips responses already applied, so no work is lost or
    repeated. Batches follow the raw table's bucket order to avoid rewriting rows from other batches.
    """
    loaded_at = datetime.now(UTC)
    compact_streamed_weather(warehouse)
    with warehouse.transaction() as txn:
        quarantine_unusable(txn, responses)
        sort_keys = [warehouse.part_of(RAW_WEATHER), "municipality_id"]
        pending = number_rows(
            get_pending_weather_responses(warehouse, responses), sort_keys, "place"
        )
    total = pending.count()
    batch_size = max(1, math.ceil(total / num_batches))
    offsets = range(0, total, batch_size)[:stop_after]
    for offset in offsets:
        with warehouse.transaction() as txn:
            apply_weather_responses(
                txn,
                responses,
                pending.filter(col("place").between(offset + 1, offset + batch_size)),
                loaded_at,
            )
        log.info(
            "weather: reloaded %d of %d pending municipalities",
            min(offset + batch_size, total),
            total,
        )
    return len(offsets)
