"""A file-based mirror of the three services, for clusters without internet access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, sha2, struct

from cropmart.operators.joins import join_lookup
from cropmart.operators.merge import union_all
from cropmart.session import run_concurrently
from cropmart.sources.feeds import FEEDS, PRICES, PRODUCTION, WEATHER, Feed
from cropmart.sources.responses import HTTP_OK, parse, recency_key, read_saved_attempts
from cropmart.storage import files
from cropmart.storage.inputs import TableSource
from cropmart.storage.scratch import materialize


def _target_path(feed: Feed) -> Column:
    """Return a request's mirror file path. Series ids can contain arbitrary text, so they are hashed."""
    if feed is PRODUCTION:
        return format_string("/production-%d-%d.json", "territory_id", "crop_year")
    if feed is PRICES:
        return format_string("/prices-%s.json", sha2("series_id", 256))
    return format_string("/%d.json", "municipality_id")


def resolve_address(spark: SparkSession, folder: str) -> str:
    """Return a mirror's URI, given either a directory path or a URI."""
    return (
        folder
        if ":/" in folder
        else quote(files.qualify_path(spark, folder), safe=":/@")
    )


def mirror_requests(feed: Feed, requests: DataFrame) -> DataFrame:
    """Build mirror requests from rows that contain the feed's request key."""
    return requests.select(*feed.request_key, _target_path(feed).alias("target"))


def write_mirror(payloads: DataFrame, folder: str) -> str:
    """Write the latest weather response for each municipality, and return the mirror's URI.

    A municipality is skipped if its latest attempt failed or was empty. Bodies are copied without validation.
    """
    latest_ids = payloads.groupBy("municipality_id").agg(
        F.max(recency_key())["payload_id"].alias("payload_id")
    )
    successful_payloads = payloads.filter(
        (col("http_status") == HTTP_OK) & (col("body") != "")
    )
    return _write(
        _select_file_contents(WEATHER, successful_payloads, latest_ids), folder
    )


def write_best_responses(source: TableSource, folder: str) -> str:
    """Write each request's latest valid response, or else its latest non-empty successful one, and return the URI.

    A request's only successful body is selected whether or not it is valid, so only requests with multiple candidates
    need validation.
    """
    is_candidate = (col("http_status") == HTTP_OK) & (col("body") != "")

    def select_best_responses(feed: Feed) -> DataFrame:
        payloads = source.read(feed.payloads)
        key_columns = list(feed.request_key)
        aggregations = count("*").alias("bodies"), F.max("payload_id").alias(
            "payload_id"
        )
        counts = materialize(
            payloads.filter(is_candidate).groupBy(*key_columns).agg(*aggregations),
            "served",
        )
        candidates = (
            read_saved_attempts(source, feed)
            .filter(is_candidate)
            .join(counts.filter("bodies > 1"), key_columns, "left_semi")
        )
        best_id = F.max(struct(col("fault").isNull(), "fetched_at", "payload_id"))[
            "payload_id"
        ].alias("payload_id")
        best_candidates = (
            parse(feed, candidates).parsed.groupBy(*key_columns).agg(best_id)
        )
        selected_ids = union_all([counts.filter("bodies = 1"), best_candidates]).select(
            "payload_id"
        )
        return _select_file_contents(
            feed, payloads, materialize(selected_ids, "wanted")
        )

    return _write(
        union_all(run_concurrently(source.spark, select_best_responses, FEEDS)), folder
    )


def _select_file_contents(
    feed: Feed, payloads: DataFrame, selected_ids: DataFrame
) -> DataFrame:
    selected_payloads = join_lookup(
        payloads, selected_ids.select("payload_id"), ["payload_id"], "left_semi"
    )
    return selected_payloads.select(
        _target_path(feed).alias("target"), col("body").cast("binary")
    )


def _write(contents: DataFrame, folder: str) -> str:
    spark = contents.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(
            f"{folder} is not empty, and older files would be served as current"
        )
    files.make_folder(spark, folder)
    address = quote(files.qualify_path(spark, folder), safe=":/@")
    contents.mapInArrow(partial(_write_files, address=address), "target string").count()
    return address


def _write_files(
    batches: Iterator[pa.RecordBatch], address: str
) -> Iterator[pa.RecordBatch]:
    """Write to a temporary path and then rename, so that a failed or retried task never leaves a partial target file."""
    filesystem, folder = fs.FileSystem.from_uri(address)
    for batch in batches:
        for target, body in zip(
            batch["target"].to_pylist(), batch["body"], strict=True
        ):
            temp_path = f"{folder}/_{uuid.uuid4().hex}.draft"
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(body.as_buffer())
            filesystem.move(temp_path, folder + target)
        yield batch.select(["target"])
