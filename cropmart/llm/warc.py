"""Write pages to WARC archives with payload deduplication, and read archives into a DataFrame.

Tasks stream the files through Arrow's file systems (local, HDFS, S3, GCS or Azure), so memory use depends on record
size rather than archive size. The folder must be on storage shared by all executors.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cropmart.llm.batches import Batches, split_batches_by_size
from cropmart.llm.corpus import text_or_empty
from cropmart.llm.warc_format import encode_record, read_records
from cropmart.session import fixed_partitions
from cropmart.storage import files
from cropmart.storage.scratch import materialize

ARCHIVES_SCHEMA = "archive string, records bigint, bytes bigint"
RECORDS_SCHEMA = (
    "archive string, offset bigint, length bigint, headers map<string, string>, http_head string, payload binary, "
    "error string"
)
# The standard WARC profile for a revisit record whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
MANIFEST_NAME = "_archives"
BUFFER_BYTES = 4 << 20

# DuckDB SQL for the expected output of ``build_page_inventory`` after a table of pages is archived and read back.
PAGE_INVENTORY_SQL = """
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
           if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if local_match := re.fullmatch(r"(?:file:)?/*(/.*)", location):
        return fs.LocalFileSystem(), local_match[1]
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", location))


def _record_id(page_id: int | None, uri: str, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{uri} {date} {page_id} {digest}').urn}>"


def _target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _encode_page(page: dict, date: str, compression_level: int) -> bytes:
    uri = _target_uri(page["url"])
    digest = page["digest"]
    payload = page["payload"]
    original = page["original"]
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], uri, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        original_uri = _target_uri(original["url"])
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original_uri, digest, date
            ),
            "WARC-Refers-To-Target-URI": original_uri,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return encode_record(
        headers, http_head.encode() + (payload or b""), compression_level
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its payload or, for a duplicate, a reference to the ``original`` page.

    Originals are found by shuffling digests rather than payloads. They are materialized so that Spark can broadcast
    them if they are small enough, and otherwise use a shuffle join that can split partitions skewed by a common payload.
    """
    hashed_pages = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    ).withColumns({"digest": sha2("payload", 256), "size": octet_length("payload")})
    originals = (
        hashed_pages.where(
            (col("size") >= min_revisit_bytes) & col("page_id").isNotNull()
        )
        .groupBy("digest")
        .agg(
            F.min(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    is_revisit = coalesce(col("page_id") != col("original.page_id"), lit(False))
    return hashed_pages.join(
        materialize(originals.drop("copies"), "originals"), "digest", "left"
    ).withColumns(
        {
            "original": when(is_revisit, col("original")),
            "payload": when(~is_revisit, col("payload")),
        }
    )


def write_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
    compression_level: int = 4,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder, and return the archive manifest.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the smallest id gets the response record and
    the others get revisit records. Null html is written as empty, and a null url as ``about:blank``. Duplicate rows are
    all written. A page without an id is always a response. Other columns are ignored, and empty input writes no archive.

    Each archive is renamed to its final path once complete, and Spark commits the manifest to ``_archives``, so files
    left by failed or retried tasks are never listed.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    files.make_folder(spark, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in split_batches_by_size(batches, "payload", BUFFER_BYTES)
            for row in batch.to_pylist()
        )
        gzip_members = (_encode_page(row, date, compression_level) for row in rows)
        for first_member in gzip_members:
            manifest_entry = {
                "archive": f"{folder}/pages-{uuid.uuid4().hex}.warc.gz",
                "records": 0,
                "bytes": 0,
            }
            filesystem, path = _resolve_filesystem(manifest_entry["archive"])
            with filesystem.open_output_stream(
                f"{path}.open", compression=None, buffer_size=BUFFER_BYTES
            ) as stream:
                for member in chain([first_member], gzip_members):
                    manifest_entry["records"] += 1
                    manifest_entry["bytes"] += stream.write(member)
                    if manifest_entry["bytes"] >= archive_bytes:
                        break
            filesystem.move(f"{path}.open", path)
            yield pa.RecordBatch.from_pylist([manifest_entry])

    _plan_records(pages, min_revisit_bytes).mapInArrow(
        write_partition, ARCHIVES_SCHEMA
    ).write.parquet(f"{folder}/{MANIFEST_NAME}")
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the archives committed by ``write_pages``, or all ``.warc.gz`` files if the folder has no manifest."""
    if files.exists(spark, f"{folder}/{MANIFEST_NAME}"):
        manifest = spark.read.schema(ARCHIVES_SCHEMA).parquet(
            f"{folder}/{MANIFEST_NAME}"
        )
        file_name = substring_index("archive", "/", -1)
        return manifest.withColumn(
            "archive", concat(lit(f"{files.qualify_path(spark, folder)}/"), file_name)
        )
    archive_files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return archive_files.selectExpr(
        "path AS archive", "bigint(null) AS records", "length AS bytes"
    )


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the files in the ``archive`` column into ``RECORDS_SCHEMA`` rows. One task reads each file sequentially.

    Block and payload digests are verified. Corrupt data always produces a row with the cause in ``error``, and no valid
    record is lost. Null paths and empty files produce no rows, and duplicate paths are read once.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for archive in (
            location for batch in batches for location in batch["archive"].to_pylist()
        ):
            filesystem, path = _resolve_filesystem(archive)
            rows, buffered_bytes = [], 0
            with io.BufferedReader(
                filesystem.open_input_file(path), BUFFER_BYTES
            ) as stream:
                for record in read_records(stream):
                    rows.append({"archive": archive, **record._asdict()})
                    buffered_bytes += record.length + len(record.payload or b"")
                    if buffered_bytes >= BUFFER_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    archive_paths = archives.select("archive").dropna().distinct()
    return archive_paths.repartition(
        fixed_partitions(archives.sparkSession)
    ).mapInArrow(read_partition, RECORDS_SCHEMA)


def build_page_inventory(records: DataFrame) -> DataFrame:
    """Extract page metadata from records written by ``write_pages``. Size and digest describe the full payload.

    A corrupt record fails the job, since a page would otherwise be missing from the result.
    """
    return records.selectExpr(
        "if(error IS NULL, bigint(headers['page-id']), raise_error(concat_ws(' ', error, archive, offset))) AS page_id",
        """bigint(if(headers['warc-type'] = 'revisit',
            bigint(regexp_extract(http_head, 'Content-Length: ([0-9]+)')), octet_length(payload))) AS payload_bytes""",
        "substring_index(headers['warc-payload-digest'], ':', -1) AS payload_digest",
        "headers['warc-type'] AS record_type",
        "bigint(headers['refers-to-page-id']) AS refers_to",
    )
