"""Streaming ingestion of weather responses."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from cropmart.mart import reloads
from cropmart.mart.refresh import weather_histories
from cropmart.operators.merge import union_all
from cropmart.sources.responses import parse_weather, recency_key
from cropmart.storage.scratch import materialize
from cropmart.storage.warehouse import Transaction, Warehouse
from cropmart.streaming.runtime import start_transactional_stream
from cropmart.tables import RAW_WEATHER, STREAMED_WEATHER


def start_weather_reloads(
    warehouse: Warehouse, payloads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that replaces each municipality's raw history when a newer valid response arrives.

    Each micro-batch appends only its own rows, as revisions that supersede the older history when the raw table is
    read. The next batch weather reload compacts them into the raw table.
    """

    def load_batch(txn: Transaction, batch_df: DataFrame) -> None:
        responses = parse_weather(batch_df)
        loaded_at = datetime.now(UTC)
        reloads.quarantine_unusable(txn, responses)
        pending = materialize(
            reloads.get_pending_weather_responses(warehouse, responses),
            "newer-responses",
        )
        if not pending.isEmpty():
            revisions = pending.select(
                "payload_id", "municipality_id", recency_key().alias("revision")
            )
            row = struct(
                "obs_date", "rain_mm", "et0_mm", lit(loaded_at).alias("ingested_at")
            )
            observations = responses.rows(pending).select(
                "payload_id", row.alias("row")
            )
            txn.append(
                STREAMED_WEATHER,
                union_all([revisions, observations.join(revisions, "payload_id")]),
            )
            reloads.quarantine_oversized(txn, responses, pending, loaded_at)

    return start_transactional_stream(
        payloads, warehouse, "weather_reloads", load_batch, every=every
    )


def summarize_active_responses(warehouse: Warehouse) -> DataFrame:
    """Return each municipality's active response with a summary of its stored raw rows."""
    active_responses = reloads.weather_in_force(warehouse).select(
        "municipality_id", "revision.payload_id"
    )
    histories = weather_histories(warehouse.read(RAW_WEATHER))
    return active_responses.join(histories, "municipality_id", "left").fillna(
        0, ["raw_rows"]
    )
