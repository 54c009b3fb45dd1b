"""Fetch responses on the executors, from a web service or a mirror directory."""

from __future__ import annotations

import logging
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from http import HTTPStatus
from http.client import HTTPException

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from cropmart.sources.feeds import Feed
from cropmart.sources.responses import HTTP_OK
from cropmart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

TIMEOUT_SECONDS = 90.0
# Limit concurrency to avoid overloading the free public services.
WEB_CONNECTIONS = 4
FLUSH_THRESHOLD_BYTES = 1 << 20

# Takes a URI and a timeout, and returns a status code and a body. Raises OSError if no response is received.
Transport = Callable[[str, float], tuple[int, bytes | None]]


class FetchError(RuntimeError):
    """Raised when some requests received no successful response. All attempts have been saved."""


def is_http_url(address: str) -> bool:
    return address.startswith(("http://", "https://"))


def get(address: str, timeout: float) -> tuple[int, bytes | None]:
    """Read ``address`` with an HTTP GET or from any file system that Arrow supports. This is the default transport."""
    if is_http_url(address):
        try:
            with urllib.request.urlopen(address, timeout=timeout) as response:
                return response.status, response.read()
        except urllib.error.HTTPError as error:
            return error.code, error.read()
    filesystem, path = fs.FileSystem.from_uri(address)
    try:
        with filesystem.open_input_stream(path, compression=None) as stream:
            return HTTPStatus.OK, stream.readall()
    except FileNotFoundError:
        return HTTPStatus.NOT_FOUND, None


def fetch(
    requests: DataFrame,
    address: str,
    timeout: float = TIMEOUT_SECONDS,
    connections: int | None = None,
    transport: Transport = get,
) -> DataFrame:
    """Fetch each row's ``target`` relative to ``address``, adding ``fetched_at``, ``http_status`` and ``body``.

    The status and body are null if no response is received. At most ``connections`` requests run concurrently, by
    default one per core. Every action on the result repeats the requests, so write it out before using it.
    """
    num_partitions = (
        connections or requests.sparkSession.sparkContext.defaultParallelism
    )
    schema = StructType(list(requests.schema))
    schema.add("fetched_at", "timestamp").add("http_status", "integer").add(
        "body", "binary"
    )
    worker = partial(
        _fetch_partition,
        address=address.rstrip("/"),
        timeout=timeout,
        transport=transport,
    )
    return (
        requests.repartition(num_partitions)
        .mapInArrow(worker, schema)
        .withColumn("body", col("body").cast("string"))
    )


def _fetch_partition(
    batches: Iterator[pa.RecordBatch],
    address: str,
    timeout: float,
    transport: Transport,
) -> Iterator[pa.RecordBatch]:
    """Fetch responses, flushing at ``FLUSH_THRESHOLD_BYTES`` so that the buffer exceeds it by at most one body."""
    for batch in batches:
        responses, buffered_bytes = [], 0
        for processed_count, target in enumerate(batch["target"].to_pylist(), start=1):
            try:
                status, body = transport(address + target, timeout)
            except (OSError, HTTPException) as error:
                logging.getLogger(__name__).warning(
                    "no answer for %s: %s", target, error
                )
                status, body = None, None
            responses.append((datetime.now(UTC), status, body))
            buffered_bytes += len(body or b"")
            if buffered_bytes >= FLUSH_THRESHOLD_BYTES or processed_count == len(batch):
                timestamps, statuses, bodies = zip(*responses, strict=True)
                yield (
                    batch.slice(processed_count - len(responses), len(responses))
                    .append_column(
                        "fetched_at", pa.array(timestamps, pa.timestamp("us", "UTC"))
                    )
                    .append_column("http_status", pa.array(statuses, pa.int32()))
                    .append_column("body", pa.array(bodies, pa.binary()))
                )
                responses, buffered_bytes = [], 0


def save_responses(warehouse: Warehouse, feed: Feed, responses: DataFrame) -> DataFrame:
    """Append fetched responses, including failures, to the feed's payload table and return the stored rows."""
    max_id = warehouse.read(feed.payloads).agg(F.max("payload_id")).first()[0] or 0
    new_payloads = responses.withColumn(
        "payload_id", monotonically_increasing_id() + max_id + 1
    )
    with warehouse.transaction() as txn:
        txn.append(feed.payloads, new_payloads)
    return warehouse.read(feed.payloads).filter(col("payload_id") > max_id)


def report_failures(feed: Feed, responses: DataFrame, max_examples: int = 10) -> int:
    """Log the number of failed requests with up to ``max_examples`` examples, and return the count."""
    failures = responses.filter(~col("http_status").eqNullSafe(HTTP_OK)).select(
        *feed.request_key, "http_status"
    )
    count = failures.count()
    if count:
        examples = [
            row.asDict()
            for row in failures.orderBy(*feed.request_key).take(max_examples)
        ]
        log.warning(
            "%d %s requests failed; %s holds them all. First: %s",
            count,
            feed.name,
            feed.payloads.name,
            examples,
        )
    return count
