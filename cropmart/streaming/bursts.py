"""Streaming detection of clients that send bursts of requests without a valid token."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from cropmart.functions.dates import to_micros
from cropmart.operators.merge import union_all
from cropmart.storage.warehouse import Transaction, Warehouse
from cropmart.streaming.runtime import ProvisionalFinalizer, start_transactional_stream
from cropmart.tables import Table
from cropmart.traffic.events import ALLOWED_LATENESS, enrich_requests, is_late

UNAUTHORIZED_BURSTS = Table(
    "unauthorized_bursts",
    {
        "client_key": "string",
        "window_start": "timestamp",
        "requests": "bigint",
        "paths": "bigint",
    },
    key=("client_key", "window_start"),
)


@dataclass(frozen=True)
class BurstStream:
    """Emits one row per client and ``window`` with at least ``min_requests`` unauthorized requests, on window close.

    The watermark closes windows and evicts their state. It only advances with new data, so ``drain`` flushes the rest.
    """

    warehouse: Warehouse
    window: timedelta = timedelta(minutes=5)
    min_requests: int = 20
    lateness: timedelta = ALLOWED_LATENESS

    @property
    def _ending(self) -> ProvisionalFinalizer:
        return ProvisionalFinalizer(
            self.warehouse, UNAUTHORIZED_BURSTS.name, [UNAUTHORIZED_BURSTS]
        )

    def start(self, request_log: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a request log stream, resuming from its checkpoint if one exists."""
        self._ending.withdraw()
        bursts = self._bursts(self._watermarked(enrich_requests(request_log)))
        return start_transactional_stream(
            bursts,
            self.warehouse,
            UNAUTHORIZED_BURSTS.name,
            _append_bursts,
            every=every,
        )

    def drain(self, ingested_log: DataFrame) -> None:
        """Flush the open windows, treating ``ingested_log`` as the complete input. A later ``start`` reopens them."""
        with self._ending.transaction() as txn:
            # Windows close in order, so every window up to the last emitted one is final.
            last_start = (
                self.warehouse.read(UNAUTHORIZED_BURSTS)
                .agg(F.max(unix_micros("window_start")))
                .first()[0]
            )
            if last_start is not None:
                ingested_log = ingested_log.filter(
                    col("ts")
                    >= timestamp_micros(lit(last_start + to_micros(self.window)))
                )
            txn.append(
                UNAUTHORIZED_BURSTS,
                self._bursts(enrich_requests(ingested_log).filter(self._counts())),
            )

    def _counts(self) -> Column:
        return ~col("authorized") & ~col("is_health_check") & ~is_late(self.lateness)

    def _bursts(self, df: DataFrame) -> DataFrame:
        # Deduplicate events and paths with chained aggregations. These partially aggregate before each shuffle and
        # keep a URL scanner's state in many small rows rather than one growing set.
        window = F.window("ts", f"{to_micros(self.window)} microseconds")
        events = df.groupBy(window, "client_key", "url_path", "event_id").count()
        path_counts = events.groupBy("window", "client_key", "url_path").agg(
            count("event_id").alias("requests")
        )
        client_counts = path_counts.groupBy("window", "client_key").agg(
            col("window.start").alias("window_start"),
            F.sum("requests").alias("requests"),
            count("*").alias("paths"),
        )
        return client_counts.filter(col("requests") >= max(1, self.min_requests))

    def _watermarked(self, df: DataFrame) -> DataFrame:
        """Apply watermarks. Rows excluded from the counts keep only their timestamp, to advance the watermark."""
        # Add a second because Spark drops rows exactly on the watermark, even though they are not yet late.
        delay = f"{to_micros(self.lateness + timedelta(seconds=1))} microseconds"
        masked_cols = [
            when(self._counts(), col(name)).alias(name)
            for name in ("client_key", "url_path", "event_id")
        ]
        # Spark uses the minimum of the two watermarks. The arrival-time watermark prevents a request with a future
        # timestamp from closing windows early.
        streams = df.select("ts", *masked_cols), df.select(
            col("received_at").alias("ts")
        )
        return union_all(stream.withWatermark("ts", delay) for stream in streams)


def _append_bursts(changes: Transaction, bursts: DataFrame) -> None:
    if not bursts.isEmpty():
        changes.append(UNAUTHORIZED_BURSTS, bursts)
