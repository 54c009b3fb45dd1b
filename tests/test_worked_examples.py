"""Test jobs against hand-calculated results for a small synthetic dataset."""

import json
from datetime import date, timedelta

import pytest

from cropmart import tables
from cropmart.analytics import alerts, forecasts
from cropmart.domain import MAIZE, RICE, SOY, WHEAT
from cropmart.mart import call_log, loads, lookups, quality
from cropmart.mart.star import open_mart
from cropmart.operators.pattern_join import match_patterns
from cropmart.plans import audits, insights, loading, service, serving
from cropmart.storage.warehouse import Warehouse
from tests.samples import (
    CROP_NAMES,
    harvest,
    price_body,
    production_body,
    production_record,
)
from tests.support import (
    assert_same_rows,
    timestamp_at,
    frame,
    to_sorted_tuples,
    write_inputs,
)

SOY_NAME = CROP_NAMES[SOY]
# Água Boa's rain in each complete season, and its soy yield: 1000 + 6000 x - 3000 x² for x metres of rain.
RAIN_BY_YEAR = {2018: 200, 2019: 400, 2020: 600, 2021: 1000, 2022: 800}
YIELD_BY_YEAR = {2018: 2080, 2019: 2920, 2020: 3520, 2021: 4000, 2022: 3880}


def days(start_date, end_date):
    return [
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    ]


def tool_call_row(
    call_id,
    tool,
    municipality=None,
    crop=None,
    year=None,
    first_year=None,
    last_year=None,
):
    return (
        call_id,
        timestamp_at(0),
        tool,
        municipality,
        crop,
        year,
        first_year,
        last_year,
    )


EMPTY_RESULT_CALLS = {
    tool_call_row(20, "revenue", "boa", "soja"): "missing_argument",
    tool_call_row(21, "prices", None, "nada", None, 2022, 2021): "reversed_years",
    tool_call_row(22, "production", "lua", "nada"): "unknown_municipality",
    tool_call_row(23, "production", "agua", "nada"): "unknown_crop",
    tool_call_row(24, "production", "agua", "soja"): "lost_accents",
    tool_call_row(25, "prices", "lua", "grao", None, 2021, 2022): "lost_accents",
    tool_call_row(26, "season_rain", "barra", "nada", 2022): "no_weather",
    tool_call_row(27, "revenue", "boa", "arroz", 2022): "no_prices",
    tool_call_row(28, "production", "boa", "arroz"): "no_production",
    tool_call_row(29, "revenue", "boa", "soja", 2018): "no_harvest_price",
    tool_call_row(30, "revenue", "barra", "soja", 2021): "no_yield",
    tool_call_row(31, "season_rain", "boa", None, 1999): "year_without_data",
}


@pytest.fixture(scope="module")
def county(tmp_path_factory):
    season_dates = {
        year: days(date(year - 1, 10, 1), date(year, 3, 31)) for year in RAIN_BY_YEAR
    }
    rows_by_table = {
        tables.RAW_PRODUCTION: [
            *(
                row
                for year in YIELD_BY_YEAR
                for row in harvest(
                    1, "Água Boa - RS", year, SOY, 10, 30, YIELD_BY_YEAR[year]
                )
            ),
            *harvest(1, "Água Boa - RS", 2022, WHEAT, yield_kg_ha=2000),
            *harvest(2, "Barra", 2021, SOY),
            *harvest(2, "Barra", 2022, SOY, 30, 90, 3000),
            *harvest(2, "Barra", 2022, RICE, 5, 0),
        ],
        tables.RAW_WEATHER: [
            *(
                (1, day, RAIN_BY_YEAR[year] * (day == dates[0]), 1)
                for year, dates in season_dates.items()
                for day in dates
            ),
            *[(1, "2022-05-01", 4, None)] * 2,
            (1, "2022-04-30", 50, 1),
            (9, "2022-01-01", 1, 1),
            (None, None, 1, 1),
        ],
        tables.RAW_PRICES: [
            ("a", SOY, "2021-04-01", 120, 60),
            ("a", SOY, "2021-06-01", 90, 60),
            ("a", SOY, "2022-04-01", 150, 60),
            ("b", SOY, "2022-06-01", 300, 60),
            ("c", MAIZE, "2022-05-01", 80, 60),
        ],
        tables.PRICE_SERIES: [("a", SOY, 60), ("b", SOY, 60)],
        tables.PRODUCTION_PAYLOADS: [
            (
                1,
                1,
                2021,
                timestamp_at(1),
                200,
                production_body(
                    production_record(1, "Água Boa", 2021, "-"),
                    production_record(2, "Barra Nova", 2021, "7"),
                ),
            ),
            (
                2,
                1,
                2020,
                timestamp_at(1),
                200,
                production_body(
                    production_record(1, "Água Boa", 2020, "3521"),
                    production_record(3, "Céu", 2020),
                ),
            ),
            (
                3,
                2,
                2020,
                timestamp_at(1),
                200,
                production_body(
                    production_record(4, "Um", 2020),
                    production_record(4, "Outro", 2020),
                ),
            ),
            (4, 1, 2018, timestamp_at(1), 200, "[]"),
        ],
        tables.WEATHER_PAYLOADS: [
            (1, 9, timestamp_at(1), 200, "{}"),
            (2, 1, timestamp_at(1), 500, "{}"),
        ],
        tables.PRICE_PAYLOADS: [
            (
                1,
                "b",
                timestamp_at(1),
                200,
                price_body(("2022-07-01", 1), ("2022-08-01", 1)),
            )
        ],
        tables.TOOL_CALLS: [
            *[tool_call_row(1, "season_rain", "ÁGUA", None, 2020)] * 2,
            tool_call_row(2, "prices", None, "soja", None, 2022, 2030),
            tool_call_row(3, "revenue", "", "soja", 2022),
            *EMPTY_RESULT_CALLS,
            *EMPTY_RESULT_CALLS,
        ],
    }
    return write_inputs(tmp_path_factory.mktemp("county"), rows_by_table)


REVENUE_2022 = [
    (1, "Água Boa", 2022, SOY_NAME, 3880, 150, 9700),
    (2, "Barra", 2022, SOY_NAME, 3000, 150, 7500),
]
EXPECTED = {
    audits.check_unique_keys: [("weather_day", "1|2022-05-01", 2)],
    audits.check_references: [
        ("fact_season_weather", "dim_municipality", 9, 1),
        ("fact_monthly_price", "dim_crop", MAIZE, 1),
    ],
    audits.production_revisions: [
        *((1, year, SOY, "area_ha", 10, None, "withdrawn") for year in (2020, 2021)),
        *((1, year, SOY, "quantity_t", 30, None, "withdrawn") for year in (2020, 2021)),
        (1, 2020, SOY, "yield_kg_ha", 3520, 3521, "revised"),
        (1, 2021, SOY, "yield_kg_ha", 4000, None, "withdrawn"),
        (2, 2021, SOY, "yield_kg_ha", None, 7, "filled"),
    ],
    audits.stale_mart_rows: [
        ("fact_production", f"1|2018|{SOY}", 30),
        ("fact_season_weather", "9|2022", 1),
        ("fact_monthly_price", f"{SOY}|2022|6", 300),
    ],
    audits.indicator_coverage: [
        *((SOY, year, 1, 1, 1, 0, 1) for year in (2018, 2019, 2020)),
        (SOY, 2021, 2, 1, 1, 1, 1),
        (SOY, 2022, 2, 2, 1, 2, 0.25),
        (WHEAT, 2022, 1, 1, 1, 0, None),
        (RICE, 2022, 1, 0, 0, 0, 0),
    ],
    loading.load_counts: [
        ("production", "2018", True, 3, 3, 0),
        ("production", "2020", True, 3, 3, 4),
        ("production", "2021", True, 6, 6, 2),
        ("weather", "1", False, 914, 0, 0),
        ("weather", "9", True, 1, 1, 0),
        ("prices", "b", True, 1, 1, 2),
    ],
    insights.drought_impact: [
        (1, 2018, 200 / 700, 2080 / 3580, 1),
        (1, 2019, 400 / 650, 2920 / 3370, 2),
        (1, 2020, 600 / 600, 3520 / 3220, 3),
        (1, 2021, 1000 / 500, 4000 / 3100, 5),
        (1, 2022, 800 / 550, 3880 / 3130, 4),
    ],
    # After mean-centring, the sum of cross-products is 960,000; sums of squares are 400,000 (rain) and 2,505,600 (yield).
    insights.rain_yield_correlation: [
        (1, 5, 960_000 / (400_000 * 2_505_600) ** 0.5, 2.4)
    ],
    insights.revenue_change_drivers: [(1, SOY, 2022, 0.97, 1.25, 9700 / 8000, True)],
    insights.sell_or_store: [(SOY, 2, 2, 1, 1.375, 0.75)],
    insights.harvest_value_totals: [
        (crop, *totals)
        for crop in (str(SOY), "all")
        for totals in (
            ("2021", 1, 10, 80_000, 8000),
            ("2022", 2, 40, 322_000, 8050),
            ("all", 3, 50, 402_000, 8040),
        )
    ],
    insights.top_producers_by_crop_year: [
        *((SOY, year, 1, 1, "Água Boa", 30, 1) for year in range(2018, 2022)),
        (SOY, 2022, 1, 2, "Barra", 90, 0.75),
        (SOY, 2022, 2, 1, "Água Boa", 30, 0.25),
        (RICE, 2022, 1, 2, "Barra", 0, None),
    ],
    insights.wheat_season_rain_yield: [(1, "Água Boa", 2022, 8, None, 2000)],
    serving.season_weather_view: [
        (1, "Água Boa", year, rain, 182 + (year == 2020))
        for year, rain in RAIN_BY_YEAR.items()
    ],
    serving.answer_season_rain_calls: [(1, 1, "Água Boa", 2020, 600, 183)],
    serving.answer_price_calls: [
        (2, 1, SOY_NAME, 2022, 4, 150, 60),
        (2, 2, SOY_NAME, 2022, 6, 300, 60),
    ],
    serving.answer_revenue_calls: [(3, *row) for row in REVENUE_2022],
    serving.explain_empty_answers: [
        (call[0], call[2], reason) for call, reason in EMPTY_RESULT_CALLS.items()
    ],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, county, job):
    assert_same_rows(job(spark, county), EXPECTED[job])


def test_single_lookups(spark, county):
    assert to_sorted_tuples(
        serving.lookup_season_rain(spark, county, "gua b", 2019)
    ) == [(1, "Água Boa", 2019, 400, 182)]
    assert (
        to_sorted_tuples(serving.lookup_revenue(spark, county, "a", "SOJA", 2022))
        == REVENUE_2022
    )


def test_rain_yield_model_recovers_quadratic_coefficients(spark, county):
    (model_row,) = to_sorted_tuples(insights.fit_rain_yield_model(spark, county))
    assert model_row == pytest.approx((SOY, 5, 1000, 6000, -3000, 0), abs=1e-5)


def test_rows_without_required_values_are_counted_and_quarantined(
    spark, county, warehouse
):
    report_df = audits.check_required_values(spark, county, warehouse.root)
    assert report_df.count() == 9
    expected_failures = [
        ("raw_weather", column, 916, 1, False)
        for column in ("municipality_id", "obs_date")
    ]
    assert to_sorted_tuples(report_df.filter("NOT passed")) == expected_failures
    reopened = Warehouse(spark, warehouse.root)
    quarantined = [
        to_sorted_tuples(reopened.read(table), "missing_columns")
        for table in quality.INCOMPLETE_ROW_TABLES.values()
    ]
    assert quarantined == [[], [(["municipality_id", "obs_date"],)], []]


def test_municipality_upsert_quarantines_conflicts_and_is_idempotent(
    spark, county, warehouse
):
    assert to_sorted_tuples(
        loading.upsert_dim_municipality(spark, county, warehouse.root)
    ) == [
        (1, "Água Boa", "RS", "unchanged", "Água Boa"),
        (2, "Barra Nova", "RS", "updated", "Barra"),
        (3, "Céu", "RS", "inserted", None),
    ]
    rerun_df = loading.upsert_dim_municipality(spark, county, warehouse.root)
    assert to_sorted_tuples(rerun_df, "municipality", "change_kind") == [
        (name, "unchanged") for name in ("Barra Nova", "Céu", "Água Boa")
    ]
    assert to_sorted_tuples(
        Warehouse(spark, warehouse.root).read(
            loads.QUARANTINE_TABLES[tables.DIM_MUNICIPALITY]
        ),
        "code",
    ) == [(4,)]


def test_export_overwrites_previous_output(spark, county, tmp_path):
    for _ in range(2):
        serving.export_production_records(spark, county, str(tmp_path))
    lines = [
        line
        for file in (tmp_path / "production_records").rglob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert len(lines) == len(set(lines)) == 9
    assert {len(json.loads(line)) for line in lines} == {9}


def test_traffic_is_aggregated_by_client(spark, tmp_path):
    log = [
        *[
            (
                1,
                timestamp_at(1),
                timestamp_at(1),
                "a",
                "\tone , proxy",
                "p",
                "/mcp",
                True,
            )
        ]
        * 2,
        (2, timestamp_at(5), timestamp_at(5), "b", "one", None, "/healthz", None),
        (3, timestamp_at(3), timestamp_at(3), "a", "", "one", "/healthz/", None),
        (4, timestamp_at(4), timestamp_at(4), "a", None, None, "/mcp", False),
    ]
    assert to_sorted_tuples(
        service.client_traffic(spark, write_inputs(tmp_path, {tables.REQUEST_LOG: log}))
    ) == [
        ("desconhecido", 1, 0, 1, 1, timestamp_at(4), timestamp_at(4)),
        ("one", 3, 1, 1, 2, timestamp_at(1), timestamp_at(5)),
    ]


def test_alerts_require_three_prior_years_and_thirty_observed_days(
    spark, tmp_path, warehouse
):
    rain_overrides = {
        date(2015, 6, 10): 90,
        date(2016, 3, 1): 0,
        date(2016, 3, 11): None,
        date(2016, 12, 20): 8,
    }
    rows = [
        (1, day, rain_overrides.get(day, 1))
        for day in days(date(2013, 1, 1), date(2017, 5, 1))
    ]
    input_path = write_inputs(
        tmp_path / "in", {tables.RAW_WEATHER: rows * 2 + [(1, "2016-12-20", 2)]}
    )
    expected = [
        (1, "dry", date(2016, 3, 1), date(2016, 3, 10), 29),
        (1, "wet", date(2016, 12, 20), date(2017, 1, 18), 37),
    ]
    assert (
        to_sorted_tuples(insights.rain_alerts(spark, input_path, warehouse.root))
        == expected
    )
    assert (
        to_sorted_tuples(Warehouse(spark, warehouse.root).read(alerts.RAIN_ALERTS))
        == expected
    )


def test_price_forecast_uses_same_month_history_across_multi_year_gap(spark):
    quotes = [
        ("s", SOY, f"{year}-{month:02}-01", 10)
        for year in range(2012, 2024)
        for month in (1, 2, 3)
    ]
    prices_df = frame(
        spark,
        tables.RAW_PRICES,
        [*quotes, ("s", SOY, "2012-07-01", 40), ("s", SOY, "2023-07-01", 41)],
    )
    assert to_sorted_tuples(
        forecasts.forecast_prices(prices_df).filter("price_month = 7"),
        "predicted_price",
    ) == [(40,)]


def test_broad_patterns_match_only_requested_crop_and_year(spark, county):
    mart = open_mart(spark, county)
    mart = mart.using(
        {
            tables.DIM_MUNICIPALITY: mart.municipalities.selectExpr(
                "*", "municipality_id AS place"
            )
        }
    )
    schema = "crop_code int, municipality_pattern string, first_year int, last_year int"
    queries_df = frame(
        spark, schema, [(SOY, pattern, 2022, 2022) for pattern in ("%", "%a%", "%_%")]
    )
    joined_df = call_log.join_queries_to_view(mart, queries_df, lookups.PRODUCTION)
    assert to_sorted_tuples(joined_df, "crop_code", "crop_year") == [(SOY, 2022)] * 6


def test_salted_pattern_join_does_not_drop_or_duplicate_matches(spark):
    names_df = frame(spark, "name string", [(f"vila {n}",) for n in range(100)])
    patterns_df = frame(spark, "pattern string", [("%",), ("%a%",), ("%7%",), ("%z%",)])
    matches_df = match_patterns(
        patterns_df, "pattern", names_df, "name", names_per_salt=7
    )
    assert to_sorted_tuples(matches_df.groupBy("pattern").count()) == [
        ("%", 100),
        ("%7%", 19),
        ("%a%", 100),
    ]
