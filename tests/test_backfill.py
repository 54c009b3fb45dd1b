"""Tests for incremental streaming backfills and the cost of a single micro-batch. All rows are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cropmart import tables
from cropmart.domain import SOY, Region, Season
from cropmart.mart import reloads as batch_reloads
from cropmart.operators.sliding_quota import Quota
from cropmart.plans import backfills, loading, serving, sql
from cropmart.storage.inputs import read_table
from cropmart.storage.warehouse import Warehouse
from cropmart.streaming import bursts, quotas, reloads
from cropmart.streaming.backfill import InputChanged
from cropmart.streaming.runtime import CheckpointMismatch
from cropmart.tables import (
    RAW_PRICES,
    RAW_PRODUCTION,
    RAW_WEATHER,
    REQUEST_LOG,
    WEATHER_PAYLOADS,
)
from cropmart.traffic.admission import AdmissionRules
from tests.brute_force import expected_events, expected_outcomes, make_random_log
from tests.samples import harvest, weather_body
from tests.support import (
    arrow_table,
    assert_same_rows,
    timestamp_at,
    read_records,
    to_sorted_tuples,
    run_sql,
    write_inputs,
)
from tests.test_streaming import LandingZone, hourly_counts

RULES = AdmissionRules(Quota(4), Quota(5))
LOG = sorted(
    make_random_log(seed=4, size=2500, seconds=3000), key=lambda row: row["received_at"]
)


def add_file(input_dir: Path, table, rows) -> str:
    table_dir = input_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(input_dir)


def run_in_two_batches(job, spark, input_dir, warehouse, rows_by_table, **options):
    """Run a job on the first half of each table, append the second half, and run it again."""
    for batch_index in (0, 1):
        for table, rows in rows_by_table.items():
            add_file(
                input_dir,
                table,
                rows[len(rows) // 2 :] if batch_index else rows[: len(rows) // 2],
            )
        result = job(spark, str(input_dir), warehouse.root, deliveries=1, **options)
    return result


@pytest.mark.parametrize(
    "name, inputs",
    [
        ("stream_season_weather", [RAW_WEATHER]),
        ("stream_revenue", [RAW_PRODUCTION, RAW_PRICES]),
        ("stream_weather_reloads", [WEATHER_PAYLOADS]),
        ("stream_unauthorized_bursts", []),
    ],
)
def test_incremental_run_matches_full_recompute(
    spark, input_dir, tmp_path, warehouse, name, inputs
):
    rows_by_table = {table: read_records(input_dir, table) for table in inputs} or {
        REQUEST_LOG: LOG
    }
    result = run_in_two_batches(
        getattr(backfills, name), spark, tmp_path / "in", warehouse, rows_by_table
    )
    assert_same_rows(result, run_sql(str(tmp_path / "in"), sql.build_statement(name)))


def test_appending_requests_recomputes_decisions_at_end_of_previous_run(
    spark, tmp_path, warehouse
):
    on_time_events = [event for event in expected_events(LOG) if not event["late"]]
    expected = [
        (n, outcome != "client_limited")
        for n, outcome in expected_outcomes(on_time_events, RULES).items()
        if outcome != "exempt"
    ]
    decisions = run_in_two_batches(
        backfills.stream_client_quota,
        spark,
        tmp_path / "a",
        warehouse,
        {REQUEST_LOG: LOG},
        rules=RULES,
    )
    assert_same_rows(decisions.select("event_id", "accepted"), expected)
    counts = run_in_two_batches(
        backfills.stream_request_outcomes,
        spark,
        tmp_path / "b",
        warehouse,
        {REQUEST_LOG: LOG},
        rules=RULES,
    )
    assert_same_rows(counts, hourly_counts(LOG, RULES))

    with pytest.raises(InputChanged, match="come before"):
        backfills.stream_client_quota(
            spark,
            add_file(tmp_path / "a", REQUEST_LOG, LOG[:1]),
            warehouse.root,
            rules=RULES,
        )


def test_allows_append_only_rewrites_and_detects_missing_checkpoint(
    spark, tmp_path, warehouse
):
    def backfill_rainfall(*amounts):
        inputs = write_inputs(
            tmp_path / "in",
            {RAW_WEATHER: [(1, "2022-01-01", amount) for amount in amounts]},
        )
        return to_sorted_tuples(
            backfills.stream_season_weather(
                spark, inputs, warehouse.root, deliveries=1
            ),
            "rain_mm",
        )

    assert backfill_rainfall(1) == [(1,)]
    assert backfill_rainfall(1, 1, 20) == [(22,)]
    with pytest.raises(InputChanged, match="changed or removed"):
        backfill_rainfall(1, 20, 300)
    (tmp_path / "warehouse/_streams").rename(tmp_path / "mislaid")
    with pytest.raises(CheckpointMismatch):
        backfill_rainfall(1, 1, 20, 300)


def test_streams_multi_file_directory_in_place(spark, tmp_path, warehouse):
    def backfill_rainfall():
        return to_sorted_tuples(
            backfills.stream_season_weather(
                spark, str(tmp_path / "in"), warehouse.root
            ),
            "rain_mm",
        )

    for amount in (1, 2, 4):
        add_file(tmp_path / "in", RAW_WEATHER, [(1, "2022-01-01", amount)])
    assert backfill_rainfall() == [(7,)]
    assert Warehouse(spark, warehouse.root).note("live_season_weather_batch") == 2
    add_file(tmp_path / "in", RAW_WEATHER, [(1, "2022-01-01", 8)])
    assert backfill_rainfall() == [(15,)]
    assert not list((tmp_path / "warehouse/_backfill").rglob("*.parquet"))

    pq.write_table(
        arrow_table(RAW_WEATHER, []), tmp_path / "in/raw_weather.parquet/0.parquet"
    )
    with pytest.raises(InputChanged):
        backfill_rainfall()


def test_fact_streams_use_warehouse_region_and_update_lookups(
    spark, tmp_path, warehouse
):
    rows_by_table = {
        RAW_PRODUCTION: harvest(1, "Vila Alta - PR", 2022, SOY, yield_kg_ha=600),
        RAW_WEATHER: [(1, "2021-09-15", 100), (1, "2022-03-15", 7)],
        RAW_PRICES: [
            ("s", SOY, "2022-03-01", 10, 60),
            ("s", SOY, "2022-04-01", 99, 60),
        ],
    }
    inputs = write_inputs(tmp_path / "in", rows_by_table)
    loading.build_dim_municipality(
        spark, inputs, warehouse.root, Region("PR", Season(9, 2), {SOY: 3})
    )
    backfills.stream_season_weather(spark, inputs, warehouse.root, deliveries=1)
    assert to_sorted_tuples(
        serving.lookup_season_rain(spark, warehouse.root, "alta", 2022),
        "municipality",
        "rain_mm",
    ) == [("Vila Alta", 100)]
    assert to_sorted_tuples(
        backfills.stream_revenue(spark, inputs, warehouse.root, deliveries=1),
        "revenue_ha",
    ) == [(100,)]


def test_ingesting_one_response_writes_only_its_rows(spark, tmp_path, warehouse):
    def ingest_and_list_files(rows):
        landing.drop(rows)
        reloads.start_weather_reloads(warehouse, landing.stream).awaitTermination()
        return set((tmp_path / "warehouse").rglob("*.parquet"))

    landing = LandingZone(spark, tmp_path, WEATHER_PAYLOADS)
    full_year_body = weather_body(["2023-01-01"] * 365, [1] * 365, [1] * 365)
    existing_files = ingest_and_list_files(
        [
            (n, n, timestamp_at(1), 200 if n < 100 else 500, full_year_body)
            for n in range(150)
        ]
    )
    new_files = (
        ingest_and_list_files(
            [(900, 7, timestamp_at(2), 200, weather_body(["2024-01-01"], [5], [1]))]
        )
        - existing_files
    )
    # One daily weather row, plus the marker row that records the reload.
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 2

    current_rows = to_sorted_tuples(read_table(spark, warehouse.root, RAW_WEATHER))
    assert len(current_rows) == 99 * 365 + 1
    batch_reloads.compact_streamed_weather(warehouse)
    assert (
        to_sorted_tuples(warehouse.read(RAW_WEATHER)),
        warehouse.layout(tables.STREAMED_WEATHER),
    ) == (current_rows, {})
    ingest_and_list_files([(899, 7, timestamp_at(2), 200, full_year_body)])
    assert to_sorted_tuples(warehouse.read(RAW_WEATHER)) == current_rows


def test_hourly_outcomes_do_not_rewrite_earlier_date_partitions(
    spark, tmp_path, warehouse
):
    landing = LandingZone(spark, tmp_path, REQUEST_LOG)
    layouts = []
    for hours in ([0, 24, 48, 49], [50, 72, 73]):
        landing.drop(
            [
                (
                    hour,
                    timestamp_at(3600 * hour),
                    timestamp_at(3600 * hour),
                    "a",
                    "c",
                    None,
                    "/mcp",
                    True,
                )
                for hour in hours
            ]
        )
        quotas.OutcomeStream(warehouse).start(landing.stream).awaitTermination()
        layouts.append(warehouse.layout(quotas.HOURLY_OUTCOMES))
    assert {
        day
        for day, partition_dirs in layouts[1].items()
        if partition_dirs != layouts[0].get(day)
    } == {
        "2025-11-05",
        "2025-11-06",
    }
    assert len(layouts[1]) == 4


def test_burst_stream_evicts_state_for_closed_windows(spark, tmp_path, warehouse):
    def ingest_and_count_state_rows(seconds):
        landing.drop(
            [
                (
                    second,
                    timestamp_at(second),
                    timestamp_at(second),
                    "a",
                    "scanner",
                    None,
                    "/probe",
                    False,
                )
                for second in seconds
            ]
        )
        query = bursts.BurstStream(warehouse).start(landing.stream)
        query.awaitTermination()
        return sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    landing = LandingZone(spark, tmp_path, REQUEST_LOG)
    assert ingest_and_count_state_rows(range(200)) >= 200
    assert ingest_and_count_state_rows([7200]) <= 2
    assert to_sorted_tuples(warehouse.read(bursts.UNAUTHORIZED_BURSTS)) == [
        ("scanner", timestamp_at(0), 200, 1)
    ]
