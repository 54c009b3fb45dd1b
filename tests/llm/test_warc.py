"""Tests for reading and writing WARC files. All pages and archives, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pytest

from cropmart.llm import jobs, warc
from cropmart.llm.corpus import PAGES
from cropmart.llm.warc_format import encode_record, labelled_digest, read_records
from tests.llm.made_up import with_conflicting_columns
from tests.support import (
    assert_same_rows,
    frame,
    to_sorted_tuples,
    run_sql,
    write_inputs,
)


def resource(payload):
    return encode_record(
        {"WARC-Type": "resource", "WARC-Payload-Digest": labelled_digest(payload)},
        payload,
    )


def make_modified_record(old, new):
    return gzip.compress(gzip.decompress(resource(b"middle")).replace(old, new))


def read(data):
    return list(read_records(io.BufferedReader(io.BytesIO(data))))


def test_record_framing_uses_content_length_regardless_of_payload():
    payloads = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        resource(b"nested"),
        random.Random(1).randbytes(70_000),
        bytes(3_000_000),
    ]
    payloads += [b"x" * size for size in range(3_800, 4_200)]
    archive = b"".join(map(resource, payloads))
    records = read(archive)
    assert [(record.payload, record.error) for record in records] == [
        (payload, None) for payload in payloads
    ]
    assert [
        archive[record.offset : record.offset + record.length] for record in records
    ] == list(map(resource, payloads))


@pytest.mark.parametrize(
    "damaged, error",
    [
        (b"not gzip \x1f\x8b\x08 at all" * 900, "bad_gzip"),
        (resource(b"middle")[:-6] + bytes(6), "bad_gzip"),
        (gzip.compress(b"<html>"), "bad_header"),
        (make_modified_record(b"Length: 6", b"Length: six"), "bad_header"),
        (make_modified_record(b"Length: 6", b"Length: 5"), "bad_length"),
        (make_modified_record(b"Length: 6", b"Length: 999999999999"), "bad_length"),
        (make_modified_record(b"middle", b"muddle"), "bad_block_digest"),
        (
            make_modified_record(
                b"Payload-Digest: sha256:", b"Payload-Digest: sha256:0"
            ),
            "bad_payload_digest",
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_without_losing_adjacent_records(damaged, error):
    first, middle, last = read(resource(b"first") + damaged + resource(b"last"))
    assert (first.payload, middle.error, middle.length, last.payload) == (
        b"first",
        error,
        len(damaged),
        b"last",
    )


def test_truncated_archive_preserves_complete_records():
    member = resource(b"last")
    for size in range(1, len(member)):
        assert [
            record.error for record in read(resource(b"first") + member[:size])
        ] == [None, "truncated"]


def test_reads_third_party_archive(spark, tmp_path):
    block = b"HTTP/1.1 200 OK\r\nServer: made-up\r\n\r\nhello"
    digest = base64.b32encode(hashlib.sha1(b"hello").digest())
    header = b"WARC/1.0\r\nwarc-type: response\r\nContent-Type: application/http;\r\n msgtype=response\r\n"
    header += b"WARC-Payload-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n" % (
        digest,
        len(block),
    )
    (archive_dir := tmp_path / "a crawl").mkdir()
    (archive_dir / "one.warc.gz").write_bytes(
        gzip.compress(header + block + b"\r\n\r\n")
    )
    (archive_dir / "empty.warc.gz").touch()
    assert to_sorted_tuples(
        warc.read_archives(warc.list_archives(spark, str(archive_dir))),
        "payload",
        "error",
    ) == [(b"hello", None)]


def test_archive_pages_matches_reference_sql(spark, input_dir, tmp_path):
    texts = [
        None,
        "",
        None,
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
        "y" * 5_000_000,
        *["z" * 100] * 40,
    ]
    edge_cases = [
        (100 - n, [None, "http://a.example/\r\nPage-ID: 7"][n % 2], html)
        for n, html in enumerate(texts)
    ]
    for source_dir in (input_dir, write_inputs(tmp_path, {PAGES: edge_cases})):
        assert_same_rows(
            jobs.archive_pages(spark, source_dir),
            run_sql(source_dir, warc.PAGE_INVENTORY_SQL),
        )


def test_revisits_reference_stored_response_and_orphan_files_are_ignored(
    spark, tmp_path
):
    html = "<p>same</p>" * 20
    pages = with_conflicting_columns(
        frame(
            spark,
            PAGES,
            [(n, f"http://a.example/{n}", html) for n in (3, 1, 3, 2, None)],
        )
    )
    assert warc.write_pages(pages, str(tmp_path / "full"), archive_bytes=1).count() == 5
    (tmp_path / "full/left-by-a-lost-task.warc.gz").write_bytes(resource(b"stray"))
    records = warc.read_archives(warc.list_archives(spark, str(tmp_path / "full")))
    assert to_sorted_tuples(
        warc.build_page_inventory(records), "page_id", "refers_to"
    ) == [
        (None, None),
        (1, None),
        (2, 1),
        (3, 1),
        (3, 1),
    ]
    records_by_id = {row.headers["warc-record-id"]: row for row in records.collect()}
    revisits = [
        row for row in records_by_id.values() if "warc-refers-to" in row.headers
    ]
    assert {
        (row.payload, records_by_id[row.headers["warc-refers-to"]].payload)
        for row in revisits
    } == {(b"", html.encode())}
    assert warc.read_archives(
        warc.write_pages(pages.limit(0), str(tmp_path / "empty"))
    ).isEmpty()

    next((tmp_path / "full").glob("pages-*")).write_bytes(b"overwritten")
    with pytest.raises(Exception, match="bad_gzip"):
        warc.build_page_inventory(records).collect()
