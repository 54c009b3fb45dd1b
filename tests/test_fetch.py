"""Tests for fetching through stub transports and local mirrors. All service responses are synthetic."""

import hashlib
import io
import urllib.error
import urllib.request
from urllib.response import addinfourl

import pyarrow as pa
import pytest

from cropmart import tables
from cropmart.plans import feeds, ingest
from cropmart.sources import fetch, mirror, requests
from cropmart.sources.fetch import FetchError
from cropmart.storage.inputs import open_tables
from cropmart.storage.warehouse import Warehouse
from tests.samples import price_body, production_body, production_record, weather_body
from tests.support import timestamp_at, frame, to_sorted_tuples, write_inputs


@pytest.fixture
def seeds(tmp_path):
    seed_tables = {
        tables.WEATHER_SITES: [(1, -28.5, -53.25)],
        tables.PRICE_SERIES: [("A B/1", 40124, 60)],
    }
    return write_inputs(tmp_path / "seeds", seed_tables)


def healthy_services(address, timeout):
    if "/values/" in address:
        return (
            200,
            production_body(
                production_record(year=address.split("/p/")[1][:4])
            ).encode(),
        )
    if "/archive" in address:
        return 200, weather_body(["2022-01-01"], [3], [4]).encode()
    return 200, price_body(("2022-04-01", 120)).encode()


def failing_services(address, timeout):
    if "/archive" in address:
        raise TimeoutError(f"no answer in {timeout} seconds")
    return 503, b'{"error": true}'


def test_request_targets_are_url_encoded(spark, seeds):
    planned_requests = requests.plan_requests(
        open_tables(spark, seeds),
        production_years=(2020, 2019),
        weather_years=(2020, 2021),
    )
    weather_target = (
        "/v1/archive?latitude=-28.500000&longitude=-53.250000&start_date=2020-01-01&end_date=2021-12-31"
        "&daily=precipitation_sum%2Cet0_fao_evapotranspiration&timezone=America%2FSao_Paulo"
    )
    price_target = "/api/odata4/ValoresSerie(SERCODIGO='A%20B%2F1')"
    assert [to_sorted_tuples(df, "target") for df in planned_requests.values()] == [
        [],
        [(weather_target,)],
        [(price_target,)],
    ]


def test_persists_errors_and_timeouts_before_failing_job(spark, seeds, warehouse):
    with pytest.raises(FetchError, match="3 requests failed"):
        ingest.fetch_live_sources(
            spark, seeds, warehouse.root, (2022, 2022), transport=failing_services
        )
    reopened_warehouse = Warehouse(spark, warehouse.root)
    assert to_sorted_tuples(
        reopened_warehouse.read(tables.WEATHER_PAYLOADS), "http_status", "body"
    ) == [(None, None)]
    assert to_sorted_tuples(
        reopened_warehouse.read(tables.PRICE_PAYLOADS), "http_status", "body"
    ) == [(503, '{"error": true}')]


def test_mirror_returns_bodies_byte_for_byte(spark, tmp_path):
    body = "\ufeff não é JSON\r\n\n🌧\n"
    payloads = [
        (1, 1, timestamp_at(0), 200, body),
        (2, 2, timestamp_at(0), 200, "{}"),
        (3, 2, timestamp_at(1), 500, "{}"),
        (4, 9, timestamp_at(0), 200, "{}"),
    ]
    mirror_dir = str(tmp_path / "a mirror")
    address = mirror.write_mirror(
        frame(spark, tables.WEATHER_PAYLOADS, payloads), mirror_dir
    )
    sites_dir = write_inputs(
        tmp_path / "sites", {tables.WEATHER_SITES: [(1, 0.0, 0.0), (2, 0.0, 0.0)]}
    )
    assert to_sorted_tuples(
        ingest.fetch_from_mirror(spark, sites_dir, address=address)
    ) == [
        (1, True, len(body.encode()), hashlib.sha256(body.encode()).hexdigest()),
        (2, False, None, None),
    ]
    with pytest.raises(FileExistsError):
        mirror.write_mirror(frame(spark, tables.WEATHER_PAYLOADS, []), mirror_dir)


def test_http_transport_returns_success_and_error_responses_and_forwards_timeout(
    monkeypatch,
):
    def fake_urlopen(address, timeout):
        if address.endswith("/slow"):
            raise TimeoutError(f"no answer in {timeout} seconds")
        if address.endswith("/busy"):
            raise urllib.error.HTTPError(address, 429, "busy", {}, io.BytesIO(b"later"))
        return addinfourl(io.BytesIO(b"[]"), {}, address, 200)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert fetch.get("https://service.invalid/fine", 5) == (200, b"[]")
    assert fetch.get("http://service.invalid/busy", 5) == (429, b"later")
    with pytest.raises(TimeoutError, match="in 5 seconds"):
        fetch.get("https://service.invalid/slow", 5)


def test_feeds_load_end_to_end_and_failed_fetch_leaves_mart_unchanged(
    spark, seeds, warehouse
):
    def refresh_feed(feed, transport):
        return to_sorted_tuples(
            feeds.fetch_and_refresh_feed(
                spark,
                seeds,
                feed,
                warehouse.root,
                years=(2022, 2022),
                transport=transport,
            )
        )

    assert refresh_feed("production", healthy_services) == [
        ("production", "2022", 1, True, 1, 1, None)
    ]
    assert refresh_feed("weather", healthy_services) == [
        ("weather", "1", 1, True, 1, 1, 3)
    ]
    assert refresh_feed("prices", healthy_services) == [
        ("prices", "A B/1", 1, True, 1, 1, 120)
    ]
    assert refresh_feed("prices", failing_services) == [
        ("prices", "A B/1", 0, False, 1, 1, 120)
    ]
    reopened_warehouse = Warehouse(spark, warehouse.root)
    assert to_sorted_tuples(
        reopened_warehouse.read(tables.PRICE_PAYLOADS), "http_status"
    ) == [(200,), (503,)]
    assert to_sorted_tuples(
        reopened_warehouse.read(feeds.PRICES.quarantine), "verdict"
    ) == [("http_error",)]


def test_batches_small_responses_and_flushes_on_large_response():
    def transport(address, timeout):
        return 200, address.encode() * (1 << 20 if address == "/2" else 1)

    targets = [f"/{n}" for n in range(100)]
    batches = list(
        fetch._fetch_partition(
            iter([pa.record_batch({"target": targets})]), "", 1.0, transport
        )
    )
    assert [len(batch) for batch in batches] == [3, 97]
    responses = [
        (row["target"], row["http_status"], row["body"])
        for batch in batches
        for row in batch.to_pylist()
    ]
    assert responses == [(target, *transport(target, 1.0)) for target in targets]


def test_mirror_selects_best_response_and_parses_only_requests_with_multiple_candidates(
    spark, tmp_path, monkeypatch
):
    attempts = [
        (1, 200, "{}"),
        (1, 200, "{cut"),
        (2, 200, "{old"),
        (2, 200, "{new"),
        (3, 200, "{only"),
        (3, 500, "{}"),
    ]
    attempts += [(4, 200, "{ }"), (4, 200, ""), (5, 200, None), (5, None, "{}")]
    payloads = [
        dict(
            payload_id=n,
            fetched_at=timestamp_at(n),
            municipality_id=site,
            http_status=status,
            body=body,
        )
        for n, (site, status, body) in enumerate(attempts)
    ]
    empty_tables = dict.fromkeys(
        (tables.PRODUCTION_PAYLOADS, tables.PRICE_PAYLOADS, tables.PRICE_SERIES), ()
    )
    source = open_tables(
        spark,
        write_inputs(
            tmp_path / "input", empty_tables | {tables.WEATHER_PAYLOADS: payloads}
        ),
    )
    parsed_ids, original_parse = [], mirror.parse

    def spy_parse(feed, candidates_df):
        parsed_ids.extend(to_sorted_tuples(candidates_df, "payload_id"))
        return original_parse(feed, candidates_df)

    monkeypatch.setattr(mirror, "parse", spy_parse)
    mirror.write_best_responses(source, str(tmp_path / "mirror"))
    mirrored_bodies = {
        file.name: file.read_text() for file in (tmp_path / "mirror").iterdir()
    }
    assert mirrored_bodies == {
        "1.json": "{}",
        "2.json": "{new",
        "3.json": "{only",
        "4.json": "{ }",
    }
    assert parsed_ids == [(0,), (1,), (2,), (3,)]
