"""Parse and validate saved responses, select the latest valid one per request, and flatten it into rows."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    expr,
    flatten,
    inline,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from cropmart.domain import FIRST_PRICE_YEAR
from cropmart.functions.documents import ELEMENTS_PER_CHUNK, with_json_chunks
from cropmart.functions.numbers import read_value
from cropmart.operators.joins import repartition_small_scan
from cropmart.session import run_concurrently
from cropmart.sources import bodies
from cropmart.sources.feeds import FEEDS, PRICES, PRODUCTION, WEATHER, Feed
from cropmart.storage.inputs import TableSource
from cropmart.storage.scratch import materialize
from cropmart.tables import PRICE_SERIES

HTTP_OK = 200


def recency_key() -> Column:
    """Return a sort key that orders attempts by fetch time, breaking ties by payload id."""
    return struct("fetched_at", "payload_id")


@dataclass(frozen=True)
class Responses:
    """A feed's responses, parsed once and materialized in columnar format.

    ``parsed`` contains the payload columns, ``digest``, ``fault`` (null for a valid response), ``elements``,
    ``row_count``, and ``oversized``, the number of rows with a value that overflows the raw table's type. Deduplicating
    attempts reads only the narrow columns, so bodies are never sorted.
    """

    feed: Feed
    parsed: DataFrame

    def unusable(self) -> DataFrame:
        """Return the invalid responses in full, with the rejection reason in ``verdict``."""
        invalid = self.parsed.filter(col("fault").isNotNull())
        return invalid.select(
            *self.feed.payloads.columns, col("fault").alias("verdict")
        )

    @cached_property
    def requests(self) -> DataFrame:
        """One row per request, with the latest valid response's id, fetch time and counts, or nulls if it has none."""
        valid_response = when(
            col("fault").isNull(),
            struct("fetched_at", "payload_id", "row_count", "oversized"),
        )
        latest = self.parsed.groupBy(*self.feed.request_key).agg(
            F.max(valid_response).alias("newest")
        )
        return materialize(
            latest.select(*self.feed.request_key, "newest.*"), "requests"
        )

    def chosen(self) -> DataFrame:
        """Return the requests that have a valid response."""
        return self.requests.filter(col("payload_id").isNotNull())

    def slices(self) -> DataFrame:
        """Return row counts per requested slice. ``answered`` is true if all its requests have a valid response."""
        return self.requests.groupBy(self.feed.slice_column).agg(
            expr("bool_and(payload_id IS NOT NULL) AS answered"),
            F.sum("row_count").alias("row_count"),
            F.sum("oversized").alias("oversized"),
        )

    def _elements(self, selected: DataFrame | None) -> DataFrame:
        payload_ids = (self.chosen() if selected is None else selected).select(
            "payload_id"
        )
        return self.parsed.join(payload_ids, "payload_id", "left_semi").select(
            "payload_id", inline("elements")
        )

    def rows(self, selected: DataFrame | None = None) -> DataFrame:
        """Return the rows of the ``selected`` responses (default: ``chosen()``), with ``payload_id`` and ``element_no``.

        Measures use the raw table's exact decimal type and are null on overflow.
        """
        return self._elements(selected).withColumns(
            {name: col(name)["exact"] for name in self.feed.measures}
        )

    def published_rows(
        self, selected: DataFrame | None = None, only_oversized: bool = False
    ) -> DataFrame:
        """Like ``rows``, but return measures as doubles, preserving values that overflow the decimal type."""
        df = self._elements(selected)
        if only_oversized:
            df = df.filter(_is_oversized(self.feed, struct(*self.feed.measures)))
        return df.withColumns(
            {name: read_value(col(name)) for name in self.feed.measures}
        )

    def verdicts(self) -> DataFrame:
        """Return each response's status: its ``fault`` if invalid, otherwise ``superseded``, ``empty`` or ``ready``."""
        selected = self.chosen().select("payload_id", "row_count")
        joined = self.parsed.select("payload_id", "fault").join(
            selected, "payload_id", "left"
        )
        status = (
            when(col("row_count") > 0, "ready")
            .when(col("row_count") == 0, "empty")
            .otherwise("superseded")
        )
        return joined.select(
            lit(self.feed.name).alias("feed"),
            "payload_id",
            coalesce("fault", status).alias("verdict"),
            "row_count",
        )


def attempts(
    feed: Feed,
    payloads: DataFrame,
    series: DataFrame | None = None,
    first_price_year: int = FIRST_PRICE_YEAR,
) -> DataFrame:
    """Prepare saved responses for ``parse``, adding a ``digest`` of all inputs that affect their status and rows.

    The price feed also requires the ``series`` lookup table, which provides each response's crop and bag weight.
    """
    if feed is PRICES:
        series_lookup = series.withColumns(
            {"listed": lit(True), "first_year": lit(first_price_year)}
        )
        payloads = payloads.join(series_lookup, "series_id", "left")
    return payloads.withColumn("digest", xxhash64(*payloads.columns))


def read_saved_attempts(
    source: TableSource, feed: Feed, first_price_year: int = FIRST_PRICE_YEAR
) -> DataFrame:
    series = source.read(PRICE_SERIES) if feed is PRICES else None
    return attempts(feed, source.read(feed.payloads), series, first_price_year)


def parse(
    feed: Feed, tried: DataFrame, first_price_year: int = FIRST_PRICE_YEAR
) -> Responses:
    """Parse and validate each response body in ``tried``, a DataFrame returned by ``attempts``."""
    json_shape, parse_chunk = {
        PRODUCTION: (bodies.PRODUCTION_JSON_SHAPE, bodies.read_production_piece),
        WEATHER: (bodies.WEATHER_JSON_SHAPE, bodies.read_weather_piece),
        PRICES: (
            bodies.PRICE_JSON_SHAPE,
            partial(bodies.read_price_piece, first_year=first_price_year),
        ),
    }[feed]
    is_http_ok = col("http_status").eqNullSafe(HTTP_OK)
    contents = transform(
        "pieces", lambda chunk, index: parse_chunk(chunk, index * ELEMENTS_PER_CHUNK)
    )
    chunked = with_json_chunks(
        repartition_small_scan(tried), when(is_http_ok, col("body")), json_shape
    ).withColumn("contents", contents)
    rejection_reason = (
        when(col("listed").isNull() if feed is PRICES else lit(False), "unknown_series")
        .when(~is_http_ok, "http_error")
        .when(col("contents").isNull(), "invalid_json")
        .when(array_contains("contents.sound", False), "bad_content")
    )
    is_valid = col("fault").isNull()
    parsed = (
        chunked.withColumn("fault", rejection_reason)
        .withColumn("body", when(~is_valid, col("body")))
        .withColumn("elements", when(is_valid, flatten("contents.elements")))
        .select(
            *feed.payloads.columns,
            "digest",
            "fault",
            "elements",
            array_size("elements").cast("bigint").alias("row_count"),
            array_size(
                F.filter("elements", lambda row: _is_oversized(feed, row))
            ).alias("oversized"),
        )
    )
    return Responses(feed, materialize(parsed, f"{feed.name}-responses"))


def parse_production(payloads: DataFrame) -> Responses:
    return parse(PRODUCTION, attempts(PRODUCTION, payloads))


def parse_weather(payloads: DataFrame) -> Responses:
    return parse(WEATHER, attempts(WEATHER, payloads))


def parse_prices(
    payloads: DataFrame, series: DataFrame, first_year: int = FIRST_PRICE_YEAR
) -> Responses:
    return parse(PRICES, attempts(PRICES, payloads, series, first_year), first_year)


def read_responses(
    source: TableSource, feed: Feed, first_price_year: int = FIRST_PRICE_YEAR
) -> Responses:
    """Parse all of a feed's saved responses in ``source``."""
    return parse(
        feed, read_saved_attempts(source, feed, first_price_year), first_price_year
    )


def read_all_responses(source: TableSource) -> list[Responses]:
    """Parse the saved responses of all three feeds, and return them in load order."""
    return run_concurrently(
        source.spark, lambda feed: read_responses(source, feed), FEEDS
    )


def _is_oversized(feed: Feed, row: Column) -> Column:
    return coalesce(*(row[name]["beyond"] for name in feed.measures)).isNotNull()
