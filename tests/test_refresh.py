"""Tests for reloads, upserts, strict loads and restarts, using synthetic responses."""

import pytest

from cropmart import tables
from cropmart.domain import SOY
from cropmart.mart import builds, increments, loads, reloads
from cropmart.plans import loading
from cropmart.sources.feeds import PRICES, PRODUCTION, WEATHER
from cropmart.sources.responses import parse_production
from cropmart.storage.warehouse import Warehouse
from tests.samples import (
    harvest,
    price_body,
    production_body,
    production_record,
    weather_body,
)
from tests.support import timestamp_at, frame, to_sorted_tuples, write_inputs


def soy_yield_row(municipality_id, name, year, yield_kg_ha):
    return (
        *harvest(municipality_id, name, year, SOY, yield_kg_ha=yield_kg_ha)[2],
        timestamp_at(0),
    )


RAW_PRODUCTION = [
    soy_yield_row(n, f"Vila {n} - RS", year, 100)
    for n in (1, 2)
    for year in (2020, 2021, 2022)
]
RESPONSES = [
    (1, 1, 2020, timestamp_at(1), 200, production_body()),
    (
        2,
        1,
        2021,
        timestamp_at(1),
        200,
        production_body(production_record(1, "Vila 1", 2021, "555")),
    ),
    (3, 2, 2021, timestamp_at(1), 200, '[{"cut off'),
    (
        4,
        1,
        2022,
        timestamp_at(1),
        200,
        production_body(
            production_record(1, "Vila 1", 2022, ".."),
            production_record(2, "Renamed", 2022, "200"),
        ),
    ),
    (
        5,
        1,
        2023,
        timestamp_at(1),
        200,
        production_body(
            production_record(3, "This", 2023),
            production_record(3, "That", 2023),
            production_record(4, "New", 2023),
        ),
    ),
]


def test_reload_sets_ingested_at_on_new_rows_and_reports_skipped_slices(
    spark, warehouse, caplog
):
    with warehouse.transaction() as txn:
        txn.replace(
            tables.RAW_PRODUCTION, frame(spark, tables.RAW_PRODUCTION, RAW_PRODUCTION)
        )
    responses = parse_production(frame(spark, tables.PRODUCTION_PAYLOADS, RESPONSES))
    report = reloads.reload_raw(warehouse, responses, loaded_at=timestamp_at(60))
    assert (report.rows_written, report.slices_replaced, report.slices_untouched) == (
        5,
        3,
        1,
    )
    assert "[2021]" in caplog.text
    counts_df = (
        warehouse.read(tables.RAW_PRODUCTION)
        .groupBy("crop_year", "ingested_at")
        .count()
    )
    assert to_sorted_tuples(counts_df) == [
        (2021, timestamp_at(0), 2),
        (2022, timestamp_at(60), 2),
        (2023, timestamp_at(60), 3),
    ]


def test_production_refresh_upserts_quarantines_and_is_idempotent(
    spark, tmp_path, warehouse
):
    input_dir = write_inputs(
        tmp_path / "in",
        {tables.RAW_PRODUCTION: RAW_PRODUCTION, tables.PRODUCTION_PAYLOADS: RESPONSES},
    )
    for _ in range(2):
        facts_df = loading.refresh_production(spark, input_dir, warehouse.root)
        assert to_sorted_tuples(
            facts_df, "municipality", "crop_year", "yield_kg_ha"
        ) == [
            ("New", 2023, 1000),
            ("Vila 1", 2020, 100),
            ("Vila 1", 2021, 100),
            ("Vila 1", 2022, None),
            ("Vila 2", 2020, 100),
            ("Vila 2", 2021, 100),
            ("Vila 2", 2022, 200),
        ]
    reopened_warehouse = Warehouse(spark, warehouse.root)
    assert to_sorted_tuples(
        reopened_warehouse.read(PRODUCTION.quarantine), "payload_id", "verdict"
    ) == [(3, "invalid_json")]
    conflicts_df = reopened_warehouse.read(
        loads.QUARANTINE_TABLES[tables.DIM_MUNICIPALITY]
    )
    assert to_sorted_tuples(conflicts_df, "code", "reason") == [
        (2, "conflicting_names"),
        (3, "conflicting_names"),
    ]
    orphans_df = reopened_warehouse.read(
        loads.QUARANTINE_TABLES[tables.FACT_PRODUCTION]
    )
    assert to_sorted_tuples(orphans_df, "municipality_id", "missing_from") == [
        (3, ["dim_municipality"])
    ]


@pytest.mark.parametrize("stop_after", [1, 3])
def test_interrupted_weather_refresh_resumes_from_warehouse_state(
    spark, tmp_path, warehouse, stop_after
):
    municipality_ids = range(1, 7)
    body = weather_body(["2023-01-01", "2023-01-02"], [5, 6], [1, 1])
    rows_by_table = {
        tables.RAW_PRODUCTION: [
            soy_yield_row(n, f"Vila {n}", 2022, 1) for n in municipality_ids
        ],
        tables.RAW_WEATHER: [
            (n, "2022-01-01", 1, 1, timestamp_at(0))
            for n in municipality_ids
            for _ in range(3)
        ],
        tables.WEATHER_PAYLOADS: [
            (n, n, timestamp_at(1), 200, body) for n in municipality_ids
        ],
    }
    input_dir = write_inputs(tmp_path / "in", rows_by_table)

    partial_df = loading.refresh_weather_in_groups(
        spark, input_dir, warehouse.root, groups=3, stop_after=stop_after
    )
    refreshed_count = 2 * stop_after
    assert to_sorted_tuples(partial_df, "raw_rows", "season_rain_mm") == [
        (2, 3)
    ] * refreshed_count + [(3, 3)] * (6 - refreshed_count)
    raw_df = Warehouse(spark, warehouse.root).read(tables.RAW_WEATHER)
    first_run_rows = set(
        to_sorted_tuples(raw_df.filter(raw_df.ingested_at != timestamp_at(0)))
    )

    resumed_df = loading.refresh_weather_in_groups(spark, input_dir, warehouse.root)
    assert (
        to_sorted_tuples(resumed_df, "raw_rows", "seasons", "season_rain_mm")
        == [(2, 2, 14)] * 6
    )
    assert first_run_rows <= set(
        to_sorted_tuples(Warehouse(spark, warehouse.root).read(tables.RAW_WEATHER))
    )


def test_strict_load_rejects_entire_batch_on_any_violation(spark, warehouse):
    def load(feed, rows):
        result = loads.load_mart_strictly(warehouse, feed, frame(spark, feed.raw, rows))
        return result.violations, warehouse.read(feed.fact).count()

    assert load(PRODUCTION, RAW_PRODUCTION) == (0, 6)
    batch_with_null_name = [
        soy_yield_row(5, "Fine", 2023, 1),
        soy_yield_row(6, "A", 2023, 1),
        soy_yield_row(6, None, 2022, 1),
    ]
    assert load(PRODUCTION, batch_with_null_name) == (1, 6)
    assert load(
        WEATHER, [(1, "2022-01-01", 1), (5, "2022-01-01", 1), (None, "2022-01-01", 1)]
    ) == (2, 0)
    assert load(
        WEATHER, [(1, "2022-01-01", 1), (5, "2022-06-01", 1), (5, None, 1)]
    ) == (0, 1)
    assert load(
        PRICES, [("s", SOY, None, 1), ("s", 7, None, 1), ("s", 7, "2022-04-01", None)]
    ) == (2, 0)
    assert to_sorted_tuples(
        warehouse.read(tables.DIM_MUNICIPALITY), "municipality_id"
    ) == [(1,), (2,)]
    assert to_sorted_tuples(warehouse.read(loads.LOAD_VIOLATIONS), "feed", "code") == [
        ("prices", 7),
        ("prices", SOY),
        ("production", 6),
        ("weather", None),
        ("weather", 5),
    ]


def test_full_refresh_loads_weather_for_municipality_added_in_same_run(
    spark, tmp_path, warehouse
):
    rows_by_table = {
        tables.RAW_PRODUCTION: RAW_PRODUCTION,
        tables.RAW_PRICES: [
            ("s", SOY, "2022-04-01", 100, 60, timestamp_at(0)),
            ("s", SOY, "2022-05-01", 100, 60, timestamp_at(0)),
        ],
        tables.PRICE_SERIES: [("s", SOY, 60)],
        tables.PRODUCTION_PAYLOADS: RESPONSES,
        tables.WEATHER_PAYLOADS: [
            (n, n, timestamp_at(1), 200, weather_body(["2023-01-01"], [5], [1]))
            for n in (3, 4)
        ],
        tables.PRICE_PAYLOADS: [
            (1, "s", timestamp_at(1), 200, price_body(("2022-04-01", 110)))
        ],
    }
    assert to_sorted_tuples(
        loading.refresh_warehouse(
            spark, write_inputs(tmp_path / "in", rows_by_table), warehouse.root
        )
    ) == [
        ("dim_crop", 0, 0, 1),
        ("dim_municipality", 1, 0, 2),
        ("fact_monthly_price", 0, 1, 1),
        ("fact_production", 1, 2, 4),
        ("fact_season_weather", 1, 0, 0),
    ]


def test_decimal_overflow_is_loaded_as_null_and_quarantined(spark, tmp_path, warehouse):
    body = weather_body(["2023-01-01", "2023-01-02"], [1e12, 5], [1, 2])
    input_dir = write_inputs(
        tmp_path / "in", {tables.WEATHER_PAYLOADS: [(9, 1, timestamp_at(1), 200, body)]}
    )
    assert to_sorted_tuples(
        loading.reload_raw_weather(spark, input_dir, warehouse.root),
        "rain_mm",
        "et0_mm",
    ) == [
        (None, 1),
        (5, 2),
    ]
    quarantined_df = Warehouse(spark, warehouse.root).read(WEATHER.oversized)
    assert to_sorted_tuples(
        quarantined_df, "payload_id", "element_no", "rain_mm", "reason"
    ) == [(9, 1, 1e12, "does not fit decimal(18,6)")]


def test_incremental_refresh_reads_and_writes_only_changed_partitions(
    spark, tmp_path, warehouse, monkeypatch
):
    parsed_ids, original_parse = [], increments.parse

    def spy_on_parse(feed, attempts, first_year):
        parsed_ids.extend(
            row.payload_id for row in attempts.select("payload_id").collect()
        )
        return original_parse(feed, attempts, first_year)

    def refresh(responses):
        parsed_ids.clear()
        input_dir = write_inputs(
            tmp_path / "in",
            {
                tables.RAW_PRODUCTION: RAW_PRODUCTION,
                tables.PRODUCTION_PAYLOADS: responses,
            },
        )
        loading.refresh_production(spark, input_dir, warehouse.root)
        reopened_warehouse = Warehouse(spark, warehouse.root)
        return reopened_warehouse, [
            reopened_warehouse.layout(table)
            for table in (PRODUCTION.raw, PRODUCTION.fact, PRODUCTION.quarantine)
        ]

    def make_response(payload_id, territory, year, value):
        return (
            payload_id,
            territory,
            year,
            timestamp_at(payload_id),
            200,
            production_body(
                production_record(territory, f"Vila {territory}", year, value)
            ),
        )

    monkeypatch.setattr(increments, "parse", spy_on_parse)
    initial_responses = [
        make_response(1, 1, 2022, "1"),
        make_response(2, 1, 2022, "2"),
        make_response(3, 2, 2022, "3"),
        make_response(4, 1, 2023, "4"),
    ]
    initial_responses += [
        make_response(5, 1, 2021, "5"),
        (6, 2, 2021, timestamp_at(6), 500, "{}"),
    ]
    _, layouts_before = refresh(initial_responses)
    assert (refresh(initial_responses)[1], parsed_ids) == (layouts_before, [])

    reopened_warehouse, layouts_after = refresh(
        [
            *initial_responses,
            make_response(7, 2, 2022, "7"),
            make_response(8, 1, 2021, "8"),
        ]
    )
    assert sorted(parsed_ids) == [2, 3, 5, 7, 8]
    rewritten_partitions = [
        {part for part in new if new[part] != old[part]}
        for old, new in zip(layouts_before, layouts_after, strict=True)
    ]
    assert rewritten_partitions == [{"2022"}, {"2022"}, set()]
    facts_df = reopened_warehouse.read(PRODUCTION.fact)
    assert to_sorted_tuples(facts_df) == to_sorted_tuples(
        builds.fact_production(reopened_warehouse.read(PRODUCTION.raw))
    )
    assert to_sorted_tuples(
        facts_df.filter("crop_year > 2020"), "crop_year", "yield_kg_ha"
    ) == [
        (2021, 100),
        (2021, 100),
        (2022, 2),
        (2022, 7),
        (2023, 4),
    ]


def test_refresh_restores_slices_overwritten_by_another_job(spark, tmp_path, warehouse):
    input_dir = write_inputs(
        tmp_path / "in",
        {tables.RAW_PRODUCTION: RAW_PRODUCTION, tables.PRODUCTION_PAYLOADS: RESPONSES},
    )
    expected = to_sorted_tuples(
        loading.refresh_production(spark, input_dir, warehouse.root)
    )
    other_responses = [
        (
            1,
            1,
            2023,
            timestamp_at(1),
            200,
            production_body(production_record(4, "New", 2023, "1")),
        )
    ]
    loading.reload_raw_production(
        spark,
        write_inputs(tmp_path / "other", {tables.PRODUCTION_PAYLOADS: other_responses}),
        warehouse.root,
    )
    assert (
        to_sorted_tuples(loading.refresh_production(spark, input_dir, warehouse.root))
        == expected
    )
