"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from cropmart.mart import lookups
from cropmart.mart.star import open_mart
from cropmart.operators.sliding_quota import Quota, admitted_events
from cropmart.plans import insights, serving
from cropmart.session import overridden
from cropmart.storage.inputs import read_table
from cropmart.tables import RAW_PRODUCTION, REQUEST_LOG
from cropmart.traffic.admission import admission_events
from tests.support import to_sorted_tuples, write_inputs


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    static_plan_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with overridden(
        spark, {**static_plan_conf, "spark.sql.maxMetadataStringLength": 1000}
    ):
        yield explain


def test_views_use_no_broadcast_hints_or_python_udfs(spark, input_dir, plan_of):
    assert not re.search(
        "Broadcast|Python|Arrow|Pandas",
        plan_of(serving.revenue_trend(spark, input_dir)),
    )


def test_lookup_pushes_down_year_filter_and_uses_top_k_sort(spark, input_dir, plan_of):
    plan = plan_of(serving.lookup_production(spark, input_dir, year=2020))
    assert "GreaterThanOrEqual(crop_year,2020), LessThanOrEqual(crop_year,2020)" in plan
    assert "TakeOrderedAndProject" in plan
    assert "unit_name" not in plan


def test_lookup_pushes_down_matched_dimension_keys_to_fact_scan(
    spark, input_dir, plan_of
):
    (scan,) = re.findall(
        "FileScan.*", plan_of(serving.lookup_production(spark, input_dir))
    )
    pushed_filters = scan.partition("PushedFilters")[2]
    assert set(re.findall(r"(?:In|EqualTo)\((\w+)", pushed_filters)) == {
        "municipality_id",
        "crop_code",
    }


@pytest.mark.parametrize("job", [serving.lookup_season_rain, serving.lookup_revenue])
def test_lookup_returns_same_rows_when_pushdown_limit_is_exceeded(
    spark, input_dir, job, monkeypatch
):
    expected = to_sorted_tuples(job(spark, input_dir, municipality="a"))
    monkeypatch.setattr(lookups, "MAX_PUSHED_CODES", 2)
    assert (
        len(expected) > 3
        and to_sorted_tuples(job(spark, input_dir, municipality="a")) == expected
    )


def test_top_producers_uses_latest_year_with_non_null_names_across_all_crops(
    spark, tmp_path
):
    def make_production_row(municipality, year, crop, tonnes):
        return (
            ord(municipality),
            municipality,
            year,
            len(crop),
            crop,
            214,
            None,
            None,
            tonnes,
        )

    harvests = [
        ("A", 2022, "soy", 900),
        ("B", 2023, "soy", 5),
        ("C", 2023, "soy", None),
        ("A", 2023, "rice", 70),
    ]
    rows = [make_production_row(*row) for row in [*harvests, ("B", 2022, "wheat", 8)]]
    null_name_row = (7, None, 2024, 3, "soy", 214, None, None, 1)
    input_dir = write_inputs(tmp_path, {RAW_PRODUCTION: [*rows, null_name_row]})
    assert to_sorted_tuples(serving.top_producers(spark, input_dir, "soy")) == [
        (1, "B", 5)
    ]
    assert to_sorted_tuples(serving.top_producers(spark, input_dir, "wheat")) == []


def test_raw_names_are_hash_aggregated_before_sorting(spark, input_dir, plan_of):
    plan = plan_of(open_mart(spark, input_dir).municipalities)
    assert re.findall(r"\w+Aggregate", plan)[-1] == "HashAggregate"


def test_top_ten_per_group_applies_limit_before_shuffle(spark, input_dir, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(insights.top_producers_by_crop_year(spark, input_dir)),
    )


def test_quota_ranks_events_in_one_shuffle(spark, input_dir, plan_of):
    events_df = admission_events(read_table(spark, input_dir, REQUEST_LOG))
    plan = plan_of(admitted_events(events_df, ["client_key"], Quota(30)))
    assert len(re.findall("WindowGroupLimit.*Partial", plan)) == 1
