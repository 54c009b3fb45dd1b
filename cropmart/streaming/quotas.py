"""Evaluate quotas on a live request stream, with the same results as a batch replay of the full log.

Rows arrive in ``received_at`` order but are evaluated in ``ts`` order. An event received more than ``lateness``
after its event time is late and consumes no quota slot. Once the stream clock (the maximum ``received_at``) is more
than ``lateness`` past an event, no earlier event can still arrive on time, so the event is finalized.

State lives in two warehouse tables, committed with the results: pending events, and admitted events that still hold
a slot. Each micro-batch runs the batch quota logic over both. Keyed state would put a high-volume client's entire
backlog into one task and one state row, and could not chain the two quotas in one query.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from cropmart.functions.dates import tumbling_window_start, to_micros
from cropmart.operators.merge import union_all
from cropmart.storage.scratch import materialize
from cropmart.storage.warehouse import Transaction, Warehouse
from cropmart.streaming.runtime import ProvisionalFinalizer, start_transactional_stream
from cropmart.tables import Table
from cropmart.traffic import admission
from cropmart.traffic.admission import DEFAULT_RULES, AdmissionRules
from cropmart.traffic.events import ALLOWED_LATENESS, enrich_requests, is_late

LATE = "late"

CLIENT_DECISIONS = Table(
    "client_decisions",
    {
        "event_id": "bigint",
        "instance_name": "string",
        "client_key": "string",
        "accepted": "boolean",
    },
    key=("event_id",),
)
HOURLY_OUTCOMES = Table(
    "hourly_outcomes",
    {
        "instance_name": "string",
        "hour_start": "timestamp",
        "outcome": "string",
        "requests": "bigint",
    },
    key=("instance_name", "hour_start", "outcome"),
    split_by="date_from_unix_date(int(floor(unix_seconds(hour_start) / 86400)))",
)

_SLOT_COLUMNS = {
    "event_id": "bigint",
    "ts": "timestamp",
    "instance_name": "string",
    "client_key": "string",
    "authorized": "boolean",
}
_EVENT_COLUMNS = {
    **_SLOT_COLUMNS,
    "is_health_check": "boolean",
    "received_at": "timestamp",
}
_MIN_TIMESTAMP = -(2**62)


@dataclass
class QuotaStream(ABC):
    """Base class that handles event finalization and state for both quota streams."""

    name: ClassVar[str]
    results: ClassVar[Table]

    warehouse: Warehouse
    rules: AdmissionRules = DEFAULT_RULES
    lateness: timedelta = ALLOWED_LATENESS

    @cached_property
    def unsettled(self) -> Table:
        return Table(f"{self.name}_unsettled", _EVENT_COLUMNS)

    @cached_property
    def slots(self) -> Table:
        """State table of events that hold a client quota slot; ``authorized`` events also hold an instance slot.

        A client that is idle for a full window holds no slots, so its state expires.
        """
        return Table(f"{self.name}_slots", _SLOT_COLUMNS)

    @cached_property
    def late_events(self) -> Table:
        return Table(f"{self.name}_late_events", _EVENT_COLUMNS)

    @cached_property
    def _ending(self) -> ProvisionalFinalizer:
        return ProvisionalFinalizer(
            self.warehouse,
            self.name,
            (self.unsettled, self.slots, self.late_events, self.results),
        )

    @property
    def _clock_note(self) -> str:
        return f"{self.name}_clock"

    @property
    def _clock(self) -> int:
        return (
            _MIN_TIMESTAMP
            if (clock := self.warehouse.note(self._clock_note)) is None
            else clock
        )

    def start(self, request_log: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a request log stream, resuming from its checkpoint if one exists."""
        self._ending.withdraw()
        events = enrich_requests(request_log).select(*_EVENT_COLUMNS)
        return start_transactional_stream(
            events,
            self.warehouse,
            self.name,
            self._take,
            every=every,
            prepare=self._gather,
        )

    def drain(self) -> None:
        """Finalize pending events as if the log had ended. A later ``start`` reverts this, since more may arrive."""
        with self._ending.transaction() as txn:
            self._settle(txn, self.warehouse.read(self.unsettled), -_MIN_TIMESTAMP)

    def _gather(self, batch_df: DataFrame) -> DataFrame:
        """Union the micro-batch with pending events. Duplicates are kept, since the quota's sort step removes them."""
        return batch_df.unionByName(self.warehouse.read(self.unsettled))

    def _take(self, txn: Transaction, events: DataFrame) -> None:
        max_received_at = events.agg(F.max(unix_micros("received_at"))).first()[0]
        if max_received_at is not None:
            clock = txn.notes[self._clock_note] = max(self._clock, max_received_at)
            self._settle(txn, events, clock)

    def _settle(self, txn: Transaction, events: DataFrame, clock: int) -> None:
        # An out-of-order row whose event time was already finalized also counts as late. Late rows stay pending
        # until the clock passes their arrival time, because duplicates may arrive in the next micro-batch.
        deadline = unix_micros("ts") + to_micros(self.lateness)
        is_new = deadline >= self._clock
        is_late_event = is_late(self.lateness) | ~is_new
        is_final = (
            when(is_late_event, unix_micros("received_at")).otherwise(deadline) < clock
        )
        late_df = events.filter(is_final & is_late_event).distinct()
        txn.replace(self.unsettled, events.filter(~is_final).distinct())
        txn.append(self.late_events, late_df)

        # Events that hold a slot precede all new events and are within the limits, so they are admitted again.
        active_slots = self.warehouse.read(self.slots).withColumn(
            "is_health_check", lit(False)
        )
        ready_df = union_all(
            [events.filter(is_final & ~is_late_event).drop("received_at"), active_slots]
        )
        window = max(self.rules.per_client.window, self.rules.per_instance.window)
        in_window = deadline + to_micros(window) > clock
        txn.replace(self.slots, self._decide(txn, ready_df, is_new, in_window, late_df))

    @abstractmethod
    def _decide(
        self,
        txn: Transaction,
        ready_df: DataFrame,
        is_new: Column,
        in_window: Column,
        late_df: DataFrame,
    ) -> DataFrame:
        """Evaluate ``ready_df``, stage results for ``is_new`` events, and return ``slots`` for ``in_window`` events."""


class ClientQuotaStream(QuotaStream):
    """Applies each instance's per-client quota and writes one decision per request to ``client_decisions``."""

    name = "client_quota"
    results = CLIENT_DECISIONS

    def _decide(
        self,
        txn: Transaction,
        ready_df: DataFrame,
        is_new: Column,
        in_window: Column,
        late_df: DataFrame,
    ) -> DataFrame:
        decisions = materialize(
            admission.client_decisions(ready_df, self.rules.per_client), "decided"
        )
        txn.append(CLIENT_DECISIONS, decisions.filter(is_new))
        return decisions.filter(col("accepted") & in_window).withColumn(
            "authorized", lit(False)
        )


class OutcomeStream(QuotaStream):
    """Applies all admission rules and updates ``hourly_outcomes``, rewriting only the affected daily partitions."""

    name = "outcomes"
    results = HOURLY_OUTCOMES

    def _decide(
        self,
        txn: Transaction,
        ready_df: DataFrame,
        is_new: Column,
        in_window: Column,
        late_df: DataFrame,
    ) -> DataFrame:
        outcome = col("outcome")
        decisions = union_all(
            [
                admission.label_outcomes(ready_df, self.rules),
                late_df.withColumn("outcome", lit(LATE)),
            ]
        )
        # Keep individual rows only for events that still hold a slot. All others are aggregated into counts.
        holds_slot = in_window & ~outcome.isin(
            admission.EXEMPT, admission.CLIENT_LIMITED, LATE
        )
        slot_cols = [
            when(holds_slot, col(name)).alias(name)
            for name in ("event_id", "ts", "client_key")
        ]
        hour = tumbling_window_start(col("ts"), timedelta(hours=1)).alias("hour_start")
        requests = count_if(is_new | (outcome == LATE)).alias("requests")
        counts = materialize(
            decisions.groupBy("instance_name", hour, "outcome", *slot_cols).agg(
                requests
            ),
            "tallies",
        )
        txn.add_to(HOURLY_OUTCOMES, counts.filter("requests > 0"))
        return counts.filter("event_id IS NOT NULL").withColumn(
            "authorized", outcome == admission.ACCEPTED
        )
