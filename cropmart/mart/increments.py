"""Detect which saved responses an incremental refresh needs to read.

Each refresh writes a ledger with the digest and validation result of every input response. The next refresh compares
its input with the ledger and skips slices whose attempts are unchanged. In changed slices, it parses only new responses
and the one last selected for each request, so failed and superseded responses are never parsed twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cropmart.domain import FIRST_PRICE_YEAR
from cropmart.operators.joins import join_lookup
from cropmart.operators.merge import union_all
from cropmart.sources.feeds import Feed
from cropmart.sources.responses import (
    Responses,
    parse,
    recency_key,
    read_saved_attempts,
)
from cropmart.storage.inputs import TableSource
from cropmart.storage.scratch import materialize
from cropmart.storage.warehouse import Transaction, Warehouse


@dataclass(frozen=True)
class Increment:
    """The ``responses`` for slices that may have changed, and the ``ledger`` to store when they are loaded."""

    responses: Responses
    ledger: DataFrame

    def record(self, txn: Transaction) -> None:
        """Record that the raw table is up to date with these responses, in the transaction that reloads them."""
        feed = self.responses.feed
        txn.replace(feed.ledger, self.ledger)
        txn.notes[feed.ledger.name] = txn.stamp(feed.raw)


def read_increment(
    warehouse: Warehouse,
    source: TableSource,
    feed: Feed,
    first_price_year: int = FIRST_PRICE_YEAR,
) -> Increment | None:
    """Return the changes in ``source`` not yet applied to the warehouse's raw table, or None if there are none.

    If another job has modified the raw table since the last refresh, every slice is treated as changed.
    """
    attempts = read_saved_attempts(source, feed, first_price_year)
    if not warehouse.has(feed.ledger):
        responses = parse(feed, attempts, first_price_year)
        return Increment(responses, responses.parsed)

    join_keys = ["payload_id", feed.slice_column, "digest"]
    ledger = warehouse.read(feed.ledger).withColumn("known", lit(True))
    attempt_metadata = attempts.drop("body").withColumn("given", lit(True))
    joined = materialize(attempt_metadata.join(ledger, join_keys, "full"), "attempts")
    candidate_attempts = source_attempts = joined.filter("given")
    if warehouse.note(feed.ledger.name) == warehouse.stamp(feed.raw):
        changed_slices = joined.filter("given IS NULL OR known IS NULL").select(
            feed.slice_column
        )
        if changed_slices.isEmpty():
            return None
        candidate_attempts = join_lookup(
            source_attempts, changed_slices.distinct(), [feed.slice_column], "left_semi"
        )

    usable_by_request = candidate_attempts.filter("known AND fault IS NULL").groupBy(
        *feed.request_key
    )
    latest_usable_ids = usable_by_request.agg(
        F.max(recency_key()).alias("newest")
    ).select("newest.payload_id")
    ids_to_parse = materialize(
        candidate_attempts.filter("known IS NULL")
        .select("payload_id")
        .union(latest_usable_ids),
        "wanted",
    )
    parsed = parse(
        feed, attempts.join(ids_to_parse, "payload_id", "left_semi"), first_price_year
    ).parsed
    # Include earlier failures: a request that has never succeeded must still block replacement of its slice.
    failures = candidate_attempts.filter("fault IS NOT NULL")
    skipped = source_attempts.join(ids_to_parse, "payload_id", "left_anti")
    return Increment(
        Responses(feed, union_all([parsed, failures])), union_all([parsed, skipped])
    )
