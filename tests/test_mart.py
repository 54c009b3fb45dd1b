"""Tests for the data mart, using a dataset small enough to verify by hand."""

import json

import pytest

from cropmart import tables
from cropmart.domain import MAIZE, RICE, SOY, WHEAT, Region, Season
from cropmart.mart import builds, call_log, lookups, reports, views
from cropmart.mart.star import open_mart
from tests.samples import harvest
from tests.support import timestamp_at, frame, to_sorted_tuples, to_tuples, write_inputs

ZETA, AGUA = 1, 2**62 + 1

PRODUCTION = [
    *harvest(ZETA, "Zeta - RS", 2022, SOY, 41000, 86100, 2100),
    *harvest(ZETA, "Zeta-RS", 2022, SOY, yield_kg_ha=2000),
    *harvest(ZETA, None, 2022, WHEAT, 100, 300, 3000),
    *harvest(AGUA, "Água Boa - RS", 2022, SOY, 1000, 1337, 1337),
    *harvest(AGUA, "Água Boa - RS", 2022, MAIZE),
    *harvest(AGUA, "Água Boa - RS", 2022, RICE, 10, 70, 7000),
    *harvest(3, "One Name - RS", 2022, SOY, 1, 1, 1),
    *harvest(3, "Another - RS", 2023, SOY, 1, 1, 1),
]
WEATHER = [
    (AGUA, "2021-09-30", 99, 9),
    (AGUA, "2021-10-01", 10.5, 3),
    (AGUA, "2021-12-31", None, 4),
    (AGUA, "2022-03-31", 4.5, 2),
    (AGUA, "2022-04-01", 99, 9),
    (AGUA, "2022-10-01", 7, None),
    (ZETA, "2022-01-01", 1, 1),
    (ZETA, "2022-01-01", 1, 1),
    (None, "2022-01-01", 1, 1),
]
PRICES = [
    ("s", SOY, "2021-04-01", 150, 60),
    ("s", SOY, "2022-04-01", 170, 60),
    (None, SOY, "2022-04-15", 170.2, 50),
    ("s", SOY, "2022-05-01", None, 60),
    ("m", MAIZE, "2022-05-01", 80, 60),
    ("w", WHEAT, "2022-09-01", 95, 60),
]


@pytest.fixture(scope="module")
def mart(spark, tmp_path_factory):
    raw_tables = {
        tables.RAW_PRODUCTION: PRODUCTION,
        tables.RAW_WEATHER: WEATHER,
        tables.RAW_PRICES: PRICES,
    }
    return open_mart(spark, write_inputs(tmp_path_factory.mktemp("raw"), raw_tables))


def test_dimension_excludes_codes_with_conflicting_names(mart):
    assert to_sorted_tuples(mart.municipalities) == [
        (ZETA, "Zeta", "RS"),
        (AGUA, "Água Boa", "RS"),
    ]


def test_production_takes_max_of_duplicate_measures_and_keeps_all_null_harvests(mart):
    facts = to_sorted_tuples(mart.production)
    assert (ZETA, 2022, SOY, 41000, 86100, 2100) in facts
    assert (AGUA, 2022, MAIZE, None, None, None) in facts


def test_season_weather_aggregates_october_to_march(mart):
    assert to_sorted_tuples(mart.season_weather) == [
        (ZETA, 2022, 2, 2),
        (AGUA, 2022, 15, 9),
        (AGUA, 2023, 7, None),
    ]


def test_revenue_requires_yield_and_harvest_month_price(mart):
    # 1337 kg at 170.10 per 60 kg is 3790.395, an exact rounding tie.
    revenue = to_sorted_tuples(views.revenue_view(mart), "municipality", "revenue_ha")
    assert revenue == [("Zeta", 5953.50), ("Água Boa", 3790.40)]
    assert to_tuples(reports.revenue_trend(mart)) == [(2022, "Soja (em grão)", 4872)]


def test_seasonality_is_a_mean_of_monthly_means(mart):
    assert to_tuples(
        reports.price_seasonality_report(mart),
        "row_no",
        "price_month",
        "mean_price",
        "is_harvest",
    ) == [
        (1, 5, 80, True),
        (2, 4, 160.05, True),
        (3, 9, 95, False),
    ]


def test_names_are_sorted_alphabetically_not_by_code_point(mart):
    assert to_tuples(reports.rain_yield_report(mart)) == [
        (1, 2022, "Água Boa", 15, 1337),
        (2, 2022, "Zeta", 2, 2100),
    ]


def test_crop_with_null_measures_is_included_in_totals_and_excluded_from_means(mart):
    assert to_tuples(reports.production_by_year(mart), "production_t") == [
        (70,),
        (None,),
        (87437,),
        (300,),
    ]
    assert to_tuples(reports.yield_trend(mart), "yield_kg_ha") == [
        (7000,),
        (1718.5,),
        (3000,),
    ]


def test_top_producers_sums_by_name_and_uses_latest_year_across_crops(spark, tmp_path):
    producers = [(1, "Twin", 2), (2, "Twin", 3), (3, "Éden", 5)]
    rows = [
        row
        for n, name, tonnes in producers
        for row in harvest(n, name, 2022, SOY, quantity=tonnes)
    ]
    tied_mart = open_mart(
        spark, write_inputs(tmp_path / "tied", {tables.RAW_PRODUCTION: rows})
    )
    assert to_tuples(reports.top_producers(tied_mart)) == [
        (1, "Éden", 5),
        (2, "Twin", 5),
    ]
    later_year_dir = write_inputs(
        tmp_path / "later",
        {tables.RAW_PRODUCTION: rows + harvest(1, "Twin", 2023, RICE)},
    )
    assert to_tuples(reports.top_producers(open_mart(spark, later_year_dir))) == []


def test_custom_region_uses_its_state_suffix_and_season(spark):
    region = Region("PR", Season(12, 1), {SOY: 2})
    raw_df = frame(spark, tables.RAW_PRODUCTION, harvest(1, "Vila - PR", 2022, SOY))
    assert to_sorted_tuples(
        builds.build_dimension(tables.DIM_MUNICIPALITY, raw_df, region)
    ) == [(1, "Vila", "PR")]
    season_weather = builds.fact_season_weather(
        frame(spark, tables.RAW_WEATHER, WEATHER), region.season
    )
    assert to_sorted_tuples(season_weather) == [
        (ZETA, 2022, 2, 2),
        (AGUA, 2022, None, 4),
    ]


def test_registered_views_are_queryable_with_sql(spark, mart):
    assert len(views.register_views(mart)) == 6
    assert to_tuples(spark.sql("SELECT max(revenue_ha) FROM revenue_view")) == [
        (5953.5,)
    ]


@pytest.mark.parametrize(
    "municipality, crop, year, count",
    [
        ("ÁGUA", "soja", 2022, 1),
        ("", "", None, 5),
        ("agua", "", None, 0),
        ("z_t%", "", 2022, 2),
        ("z_t%", "", 2021, 0),
        ("' OR ''='", "", None, 0),
    ],
)
def test_lookups_ignore_case_but_not_accents(mart, municipality, crop, year, count):
    assert lookups.production(mart, municipality, crop, year).count() == count


def test_call_log_replay_matches_individual_lookups(spark, mart):
    arguments = [
        ("", "", None),
        ("a", "grão", 2022),
        ("a", "GRÃO", 2022),
        ("\\zeta", "%", None),
        ("", "", 1999),
    ]
    logged_calls = [
        (n, timestamp_at(0), "production", *call)
        for n, call in enumerate([*arguments, (None, "", 2022)])
    ]
    result_df = call_log.replay_calls(
        mart,
        frame(spark, tables.TOOL_CALLS, logged_calls * 2),
        lookups.PRODUCTION,
        limit=3,
    )
    expected = [
        (n, *row)
        for n, call in enumerate(arguments)
        for row in to_tuples(lookups.production(mart, *call, limit=3))
    ]
    assert to_sorted_tuples(result_df) == expected
