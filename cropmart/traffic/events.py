"""Convert request log rows to events and identify each event's client."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    substring_index,
    unix_micros,
    when,
)

from cropmart.functions.dates import to_micros

# The service's health check path and its placeholder for clients with no address.
HEALTH_PATH = "/healthz"
UNKNOWN_CLIENT = "desconhecido"

ALLOWED_LATENESS = timedelta(minutes=10)

_WHITE_SPACE = " \t\n\r\f\v"


def client_key() -> Column:
    """Return the first forwarded address, falling back to the peer. Clients can spoof it, so it is not validated."""
    forwarded = btrim(substring_index("forwarded_for", ",", 1), lit(_WHITE_SPACE))
    return coalesce(when(forwarded != "", forwarded), "peer", lit(UNKNOWN_CLIENT))


def is_late(allowed_lateness: timedelta = ALLOWED_LATENESS) -> Column:
    """Check whether ingestion delay exceeds ``allowed_lateness``. Evaluated per row, so batching has no effect."""
    return unix_micros("received_at") - unix_micros("ts") > to_micros(allowed_lateness)


def enrich_requests(request_log: DataFrame) -> DataFrame:
    """Add ``client_key`` and ``is_health_check``, and default null ``authorized`` to false. Duplicates are kept."""
    return request_log.withColumns(
        {
            "client_key": client_key(),
            "is_health_check": col("url_path") == HEALTH_PATH,
            "authorized": col("authorized").eqNullSafe(True),
        }
    )


def deduplicate_events(request_log: DataFrame, *columns: str) -> DataFrame:
    """Return one row per event with ``event_id``, ``ts`` and ``columns``. Assumes rows sharing an ID are duplicates."""
    return enrich_requests(request_log).select("event_id", "ts", *columns).distinct()
