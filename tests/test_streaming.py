from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cropmart.operators.sliding_quota import Quota
from cropmart.plans import backfills, sql
from cropmart.storage.warehouse import Warehouse
from cropmart.streaming import facts, quotas, reloads
from cropmart.streaming.runtime import read_landing
from cropmart.tables import (
    RAW_PRICES,
    RAW_PRODUCTION,
    RAW_WEATHER,
    REQUEST_LOG,
    WEATHER_PAYLOADS,
)
from cropmart.traffic.admission import DEFAULT_RULES, AdmissionRules
from tests.brute_force import expected_events, expected_outcomes, make_random_log
from tests.samples import weather_body
from tests.support import (
    arrow_table,
    assert_same_rows,
    timestamp_at,
    read_records,
    to_sorted_tuples,
    run_sql,
    write_inputs,
)


class LandingZone:
    """A streaming source directory that tests write Parquet files to."""

    def __init__(self, spark, parent_dir: Path, table):
        self.table = table
        self.folder = parent_dir / table.name
        self.folder.mkdir()
        self.stream = read_landing(spark, str(self.folder), table)

    def drop(self, rows):
        pq.write_table(
            arrow_table(self.table, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


def hourly_counts(log, rules):
    events = expected_events(log)
    outcomes = expected_outcomes(
        [event for event in events if not event["late"]], rules
    )
    counts = Counter(
        (
            e["instance_name"],
            e["ts"].replace(minute=0, second=0, microsecond=0),
            outcomes.get(e["event_id"], "late"),
        )
        for e in events
    )
    return [(*key, count) for key, count in counts.items()]


def test_streaming_client_quota_matches_replay_of_on_time_events(
    spark, input_dir, warehouse
):
    events = expected_events(read_records(input_dir, REQUEST_LOG))
    on_time_events = [event for event in events if not event["late"]]
    outcomes = expected_outcomes(on_time_events, DEFAULT_RULES)
    expected = [
        (
            e["event_id"],
            e["instance_name"],
            e["client_key"],
            outcomes[e["event_id"]] != "client_limited",
        )
        for e in on_time_events
        if outcomes[e["event_id"]] != "exempt"
    ]
    assert_same_rows(
        backfills.stream_client_quota(spark, input_dir, warehouse.root), expected
    )

    job = quotas.ClientQuotaStream(Warehouse(spark, warehouse.root))
    late_ids = sorted((event["event_id"],) for event in events if event["late"])
    assert to_sorted_tuples(job.warehouse.read(job.late_events), "event_id") == late_ids
    assert backfills.stream_client_quota(
        spark, input_dir, warehouse.root
    ).count() == len(expected)


def test_outcome_stream_deduplicates_across_micro_batches(spark, tmp_path, warehouse):
    rules = AdmissionRules(Quota(4), Quota(5, timedelta(seconds=90)))
    log = sorted(
        make_random_log(seed=2, size=3000, seconds=4000),
        key=lambda row: (row["received_at"], row["event_id"]),
    )
    late_ids = {event["event_id"] for event in expected_events(log) if event["late"]}
    duplicate_indices = [n for n in range(1, len(log)) if log[n] == log[n - 1]]
    first_split = next(
        n for n in duplicate_indices if n > 1000 and log[n]["event_id"] not in late_ids
    )
    second_split = next(
        n for n in duplicate_indices if n > 2000 and log[n]["event_id"] in late_ids
    )

    landing = LandingZone(spark, tmp_path, REQUEST_LOG)
    for batch in (log[:first_split], log[first_split:second_split], log[second_split:]):
        landing.drop(batch)
        job = quotas.OutcomeStream(Warehouse(spark, warehouse.root), rules)
        job.start(landing.stream).awaitTermination()
    job.drain()
    assert_same_rows(
        job.warehouse.read(quotas.HOURLY_OUTCOMES), hourly_counts(log, rules)
    )


def test_idle_client_state_is_evicted_and_batch_replay_is_idempotent(
    spark, tmp_path, warehouse, monkeypatch
):
    landing = LandingZone(spark, tmp_path, REQUEST_LOG)
    job = quotas.ClientQuotaStream(warehouse)
    requests = [("idle", 0), ("recent", 100), ("unsettled", 730)]
    landing.drop(
        [
            (n, timestamp_at(s), timestamp_at(s), "a", client, None, "/mcp", True)
            for n, (client, s) in enumerate(requests)
        ]
    )

    def simulate_crash(*_):
        raise OSError("stopped after the commit, before Spark recorded the batch")

    with monkeypatch.context() as patch:
        original_publish = Warehouse._publish
        patch.setattr(
            Warehouse, "_publish", lambda *args: simulate_crash(original_publish(*args))
        )
        with pytest.raises(StreamingQueryException):
            job.start(landing.stream).awaitTermination()
    job = quotas.ClientQuotaStream(Warehouse(spark, warehouse.root))
    job.start(landing.stream).awaitTermination()

    assert to_sorted_tuples(
        job.warehouse.read(quotas.CLIENT_DECISIONS), "client_key"
    ) == [("idle",), ("recent",)]
    assert to_sorted_tuples(job.warehouse.read(job.slots), "client_key") == [
        ("recent",)
    ]
    assert to_sorted_tuples(job.warehouse.read(job.unsettled), "client_key") == [
        ("unsettled",)
    ]


def test_burst_detection_is_exact_with_future_timestamps_and_borderline_late_events(
    spark, tmp_path
):
    input_dir = write_inputs(
        tmp_path, {REQUEST_LOG: make_random_log(seed=3, size=4000, seconds=7200)}
    )
    expected = run_sql(input_dir, sql.build_statement("stream_unauthorized_bursts"))
    assert expected.num_rows > 10
    assert_same_rows(
        backfills.stream_unauthorized_bursts(spark, input_dir, deliveries=4), expected
    )


def test_new_prices_and_yields_update_stored_revenue(spark, tmp_path, warehouse):
    yield_landing = LandingZone(spark, tmp_path, RAW_PRODUCTION)
    price_landing = LandingZone(spark, tmp_path, RAW_PRICES)

    def ingest_and_get_revenue(landing, rows):
        landing.drop(rows)
        facts.start_revenue(
            warehouse, yield_landing.stream, price_landing.stream
        ).awaitTermination()
        return to_sorted_tuples(
            warehouse.read(facts.LIVE_REVENUE), "municipality_id", "revenue_ha"
        )

    def make_soy_row(municipality_id, yield_kg_ha):
        return (municipality_id, None, 2022, 40124, None, 112, None, None, yield_kg_ha)

    assert (
        ingest_and_get_revenue(
            yield_landing, [make_soy_row(1, 600), make_soy_row(2, 1200)]
        )
        == []
    )
    assert ingest_and_get_revenue(
        price_landing, [("s", 40124, "2022-04-01", 100, 60)]
    ) == [(1, 1000), (2, 2000)]
    yield_landing.drop([make_soy_row(1, 660), make_soy_row(2, 6)])
    assert ingest_and_get_revenue(
        price_landing, [("t", 40124, "2022-04-30", 200, None)]
    ) == [(1, 1650), (2, 3000)]


def test_weather_history_is_replaced_only_by_newer_valid_response(
    spark, tmp_path, warehouse
):
    landing = LandingZone(spark, tmp_path, WEATHER_PAYLOADS)
    body = weather_body(["2024-01-01"], [1.5], [2])
    initial_batch = [(n, n, timestamp_at(10), 200, body) for n in (1, 2, 3)]
    stale = (4, 1, timestamp_at(9), 200, "{}")
    empty = (5, 2, timestamp_at(10), 200, "{}")
    failed = (6, 3, timestamp_at(99), 500, body)
    for batch in (initial_batch, [stale, empty, failed]):
        landing.drop(batch)
        reloads.start_weather_reloads(warehouse, landing.stream).awaitTermination()
    active_responses_df = reloads.summarize_active_responses(warehouse)
    assert to_sorted_tuples(
        active_responses_df, "municipality_id", "payload_id", "raw_rows"
    ) == [(1, 1, 1), (2, 5, 0), (3, 3, 1)]
    assert to_sorted_tuples(warehouse.read(RAW_WEATHER), "municipality_id") == [
        (1,),
        (3,),
    ]
