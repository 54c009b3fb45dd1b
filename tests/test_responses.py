"""Tests for parsing saved API responses. All bodies, including the malformed ones, are synthetic."""

import json
from datetime import date

import pytest

from cropmart import tables
from cropmart.functions import documents
from cropmart.sources.responses import parse_prices, parse_production, parse_weather
from tests.samples import price_body, production_body, production_record, weather_body
from tests.support import timestamp_at, frame, to_sorted_tuples

MALFORMED_JSON = [
    None,
    "",
    "  ",
    "<html>",
    '{"a": [1',
    "{} trailing",
    "{}{}",
    "[]]",
    "1, 2",
    "{'a': 1}",
    "[NaN]",
    "[1,]",
]


def assert_validation_results(responses, cases):
    statuses = [
        status
        for _, status in to_sorted_tuples(responses.verdicts(), "payload_id", "verdict")
    ]
    assert list(zip((body for body, _ in cases), statuses, strict=True)) == cases


def test_production_response_validation(spark):
    cases = [
        (production_body(production_record()), "ready"),
        (json.dumps(["any header", production_record()], indent=2) + "\n", "ready"),
        *(
            (body, "empty")
            for body in (
                "[]",
                production_body(),
                json.dumps(production_record()),
                "null",
                "7",
            )
        ),
        *(
            (
                production_body(production_record(), production_record(D4C=code)),
                "bad_content",
            )
            for code in ("", "n/d", "1.5", None)
        ),
        (production_body(production_record(), 5), "bad_content"),
        *((body, "invalid_json") for body in MALFORMED_JSON),
    ]
    payloads = [
        (n, n, 2022, timestamp_at(0), 200, body) for n, (body, _) in enumerate(cases)
    ]
    assert_validation_results(
        parse_production(frame(spark, tables.PRODUCTION_PAYLOADS, payloads)), cases
    )


def test_production_rows_preserve_duplicates_bigint_ids_and_nulls(spark):
    max_bigint = 2**63 - 1
    body = production_body(
        production_record(max_bigint, value=" 12.5 "),
        production_record(max_bigint, value=" 12.5 "),
        production_record(2, None, value="-"),
    )
    parsed_df = parse_production(
        frame(
            spark,
            tables.PRODUCTION_PAYLOADS,
            [(9, 1, 2022, timestamp_at(0), 200, body)],
        )
    ).rows()
    assert to_sorted_tuples(
        parsed_df, "element_no", "municipality_id", "municipality_name", "measure_value"
    ) == [
        (1, max_bigint, "Vila Alta - RS", 12.5),
        (2, max_bigint, "Vila Alta - RS", 12.5),
        (3, 2, None, None),
    ]


def test_weather_response_validation(spark):
    dates = ["2024-02-28", "2024-02-29"]
    empty_bodies = (
        "{}",
        '{"daily": null}',
        '{"daily": {}}',
        '{"daily": {"time": null}}',
        weather_body([], ["x"], None),
    )
    cases = [
        (weather_body(dates, [1, None], [0.5, 2e-3]), "ready"),
        (weather_body(dates, [1, 2], [1, 1e30]), "ready"),
        (weather_body(dates, [1, 2, "surplus"], [1, 2, 3]), "ready"),
        *((body, "empty") for body in empty_bodies),
        *(
            (weather_body(dates, rain, [1, 2]), "bad_content")
            for rain in ([1], None, [], 5, {"a": 1, "b": 2})
        ),
        *(
            (weather_body(dates, [1, 2], [1, value]), "bad_content")
            for value in ("2", "null", True, [2], {})
        ),
        *(
            (weather_body([day], [1], [1]), "bad_content")
            for day in ("2023-02-29", "2024-1-5", "2024", 2024, None)
        ),
        *(
            (body, "bad_content")
            for body in (
                "[]",
                "null",
                '{"daily": 5}',
                '{"daily": {"time": "2024-01-01"}}',
            )
        ),
        *((body, "invalid_json") for body in MALFORMED_JSON),
    ]
    payloads = [(n, n, timestamp_at(0), 200, body) for n, (body, _) in enumerate(cases)]
    assert_validation_results(
        parse_weather(frame(spark, tables.WEATHER_PAYLOADS, payloads)), cases
    )


def test_weather_values_round_half_away_from_zero(spark):
    body = weather_body(
        ["2024-01-01"] * 2, [1.0000005, None, 9], [-1.0000005, 2.5e-6, 9]
    )
    parsed_df = parse_weather(
        frame(spark, tables.WEATHER_PAYLOADS, [(1, 7, timestamp_at(0), 200, body)])
    ).rows()
    day = date(2024, 1, 1)
    assert to_sorted_tuples(parsed_df) == [
        (1, 1, 7, day, 1.000001, -1.000001),
        (1, 2, 7, day, None, 0.000003),
    ]


def test_selects_latest_valid_attempt_and_preserves_failed_payloads(spark):
    valid_body = weather_body(["2024-01-01"], [1], [1])
    attempts = [
        (9, 0, 200, valid_body),
        (2, 5, 200, valid_body),
        (3, 5, 200, valid_body),
        (4, 8, 503, valid_body),
        (5, 9, None, None),
    ]
    payloads = [
        (n, 7, timestamp_at(second), status, body)
        for n, second, status, body in attempts
    ]
    responses = parse_weather(frame(spark, tables.WEATHER_PAYLOADS, payloads))
    assert to_sorted_tuples(
        responses.verdicts(), "payload_id", "verdict", "row_count"
    ) == [
        (2, "superseded", None),
        (3, "ready", 1),
        (4, "http_error", None),
        (5, "http_error", None),
        (9, "superseded", None),
    ]
    assert to_sorted_tuples(responses.unusable(), "payload_id", "body") == [
        (4, valid_body),
        (5, None),
    ]


def test_price_response_validation(spark):
    cases = [
        (price_body(("2012-01-01", None), ("2011-13-45", "unread")), "ready"),
        ('{"value": [{"VALDATA": "2020-01-01"}]}', "ready"),
        *(
            (body, "empty")
            for body in (
                "{}",
                '{"value": null}',
                price_body(),
                price_body((None, "x"), ("", 1)),
            )
        ),
        *(
            (price_body((day, 1)), "bad_content")
            for day in ("31/01/2020", "2020-02-30", "2020-1-1", " ")
        ),
        *(
            (price_body(("2020-01-01", price)), "bad_content")
            for price in ("91.5", "n/d", "null", False, [])
        ),
        *(
            (body, "bad_content")
            for body in ("[]", '[{"VALDATA": "2020-01-01"}]', '{"value": 5}')
        ),
        *(
            (body, "bad_content")
            for body in ('{"value": "[]"}', '{"value": "{}"}', '{"value": ["oops", 5]}')
        ),
        *((body, "invalid_json") for body in MALFORMED_JSON),
    ]
    payloads = [
        (n, f"s{n}", timestamp_at(0), 200, body) for n, (body, _) in enumerate(cases)
    ]
    series_df = frame(
        spark, tables.PRICE_SERIES, [(f"s{n}", 40124, 60) for n in range(len(cases))]
    )
    assert_validation_results(
        parse_prices(frame(spark, tables.PRICE_PAYLOADS, payloads), series_df), cases
    )


def test_price_rows_preserve_position_and_ignore_timezone_offset(spark):
    body = price_body(("2011-12-31", 5), ("2020-01-31T23:00:00-03:00", 91.1234565001))
    payloads_df = frame(
        spark,
        tables.PRICE_PAYLOADS,
        [(1, "s", timestamp_at(0), 200, body), (2, "S", timestamp_at(0), 500, None)],
    )
    responses = parse_prices(
        payloads_df, frame(spark, tables.PRICE_SERIES, [("s", 40124, 60)])
    )
    assert to_sorted_tuples(responses.rows()) == [
        (1, 2, "s", 40124, date(2020, 1, 31), 91.123457, 60)
    ]
    assert to_sorted_tuples(responses.unusable(), "payload_id", "verdict") == [
        (2, "unknown_series")
    ]


@pytest.fixture
def read_each_feed(spark):
    """Provide a function that parses one body per feed and returns each row's element number and first measure."""

    def parse_bodies(production_json, weather_json, prices_json):
        series_df = frame(spark, tables.PRICE_SERIES, [("s", 40124, 60)])
        parsed_feeds = (
            parse_production(
                frame(
                    spark,
                    tables.PRODUCTION_PAYLOADS,
                    [(1, 1, 2022, timestamp_at(0), 200, production_json)],
                )
            ),
            parse_weather(
                frame(
                    spark,
                    tables.WEATHER_PAYLOADS,
                    [(1, 1, timestamp_at(0), 200, weather_json)],
                )
            ),
            parse_prices(
                frame(
                    spark,
                    tables.PRICE_PAYLOADS,
                    [(1, "s", timestamp_at(0), 200, prices_json)],
                ),
                series_df,
            ),
        )
        return [
            to_sorted_tuples(
                responses.published_rows(), "element_no", responses.feed.measures[0]
            )
            for responses in parsed_feeds
        ]

    return parse_bodies


def make_response_bodies(values):
    return (
        production_body(*(production_record(value=repr(value)) for value in values)),
        weather_body(["2024-01-01"] * len(values), values, values + [0] * 9),
        price_body(*(("2024-01-01", value) for value in values)),
    )


def test_parses_very_large_numbers(read_each_feed):
    values = [1e12, 10**12, -2.5e300, 999999999999.5]
    assert (
        read_each_feed(*make_response_bodies(values))
        == [list(enumerate(values, start=1))] * 3
    )


def test_duplicate_json_keys_use_last_value(read_each_feed):
    keys = ('"V":', '"precipitation_sum":', '"VALVALOR":')
    bodies = (
        body.replace(key, f'{key} "first", {key}')
        for key, body in zip(keys, make_response_bodies([1.0000005]), strict=True)
    )
    assert read_each_feed(*bodies) == [[(1, 1.000001)]] * 3


def test_chunked_parsing_preserves_element_positions(read_each_feed, monkeypatch):
    monkeypatch.setattr(documents, "WHOLE_BYTES", 1_000)
    values = list(range(2 * documents.ELEMENTS_PER_CHUNK - 1))
    assert (
        read_each_feed(*make_response_bodies(values))
        == [list(enumerate(values, start=1))] * 3
    )
    bodies_with_invalid_last_row = (
        "n/d".join(body.rsplit("202", 1))
        for body in make_response_bodies([1] * len(values))
    )
    assert read_each_feed(*bodies_with_invalid_last_row) == [[]] * 3


def test_parses_body_exceeding_variant_size_limit(spark):
    body = weather_body(["2024-01-01"], [7], [1])
    payloads_df = spark.range(1, numPartitions=1).selectExpr(
        "id AS payload_id",
        "id AS municipality_id",
        "now() AS fetched_at",
        "200 AS http_status",
        f"""concat('{{"notes": [', repeat('"{"x" * 996}", ', int(id) + 140000), '0], {body[1:]}') AS body""",
    )
    assert to_sorted_tuples(parse_weather(payloads_df).published_rows(), "rain_mm") == [
        (7,)
    ]
