"""Strict JSON parsing built on Spark's variant type.

``from_json`` alone is too permissive for a load that overwrites existing data: it turns malformed input into null,
wraps a single object in an array and accepts quoted numbers. A variant preserves every value's JSON type.
"""

from __future__ import annotations

import json
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    get,
    is_variant_null,
    lit,
    octet_length,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from cropmart.functions.binding import let
from cropmart.functions.numbers import reading

# Variants have a size limit, so larger documents are parsed in chunks of ELEMENTS_PER_CHUNK elements per array.
WHOLE_BYTES = 16 << 20
ELEMENTS_PER_CHUNK = 10_000

# A projection of a JSON value: a dict of selected fields, a list holding the element projection, or None to select all.
Outline = dict[str, "Outline"] | list["Outline"] | None


class _RawNumber(str):
    """A JSON number kept as its source text to avoid losing precision."""


def _parse_json_strict(text: Column) -> Column:
    """Parse JSON, rejecting the trailing content that Spark's parser would ignore. The text is wrapped in a
    two-element array with its checksum as the second element, which is only reached if there is no trailing content.
    """
    checksum = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    )
    verified = F.filter(
        array(wrapped), lambda pair: try_variant_get(pair, "$[1]", "bigint") == checksum
    )
    return try_variant_get(get(verified, 0), "$[0]", "variant")


def _max_array_length(value: Any, projection: Outline) -> int:
    if isinstance(value, dict) and isinstance(projection, dict):
        return max(
            _max_array_length(value.get(name), child)
            for name, child in projection.items()
        )
    return len(value) if isinstance(value, list) and isinstance(projection, list) else 0


def _piece(value: Any, projection: Outline, array_slice: slice) -> str:
    """Serialize the projected part of ``value`` to JSON, applying ``array_slice`` to each array in the projection."""
    if isinstance(value, dict):
        selected = projection if isinstance(projection, dict) else dict.fromkeys(value)
        fields = (
            f"{json.dumps(name)}:{_piece(value[name], selected[name], array_slice)}"
            for name in selected
            if name in value
        )
        return "{" + ",".join(fields) + "}"
    if isinstance(value, list):
        items, (child,) = (
            (value[array_slice], projection)
            if isinstance(projection, list)
            else (value, [None])
        )
        return "[" + ",".join(_piece(item, child, array_slice) for item in items) + "]"
    return value if isinstance(value, _RawNumber) else json.dumps(value)


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _cut(text: bytes, projection: Outline) -> list[str] | None:
    try:
        value = json.loads(
            text.decode(errors="replace"),
            parse_int=_RawNumber,
            parse_float=_RawNumber,
            parse_constant=_reject_json_constant,
        )
        if type(value) is not type(projection):
            return ["null"]
        offsets = range(
            0, _max_array_length(value, projection) or 1, ELEMENTS_PER_CHUNK
        )
        return [
            _piece(value, projection, slice(offset, offset + ELEMENTS_PER_CHUNK))
            for offset in offsets
        ]
    except (ValueError, RecursionError):
        return None


def with_json_chunks(df: DataFrame, text: Column, projection: Outline) -> DataFrame:
    """Add ``pieces``, an array of variants, which is null unless ``text`` is exactly one JSON value.

    Spark normally parses a document as a single chunk. Oversized documents and those with duplicate keys (the last
    wins) are first split in Python: chunk n starts at element ``n * ELEMENTS_PER_CHUNK`` of each projected array.
    """

    @arrow_udf("array<string>")
    def split_json(texts: pa.Array) -> pa.Array:
        chunks = (
            _cut(scalar.as_py(), projection) if scalar.is_valid else None
            for scalar in texts
        )
        return pa.array(chunks, pa.list_(pa.string()))

    parsed = col("whole")
    with_parsed = df.withColumn(
        "whole", when(octet_length(text) <= WHOLE_BYTES, _parse_json_strict(text))
    )
    fallback_chunks = transform(
        split_json(when(parsed.isNull(), text).cast("binary")),
        lambda chunk: try_parse_json(chunk),
    )
    return with_parsed.withColumn(
        "pieces", when(parsed.isNull(), fallback_chunks).otherwise(array(parsed))
    ).drop("whole")


def is_missing(value: Column) -> Column:
    """Check whether a field is absent or a JSON null."""
    return value.isNull() | is_variant_null(value)


def is_blank(value: Column) -> Column:
    """Check whether a field is missing or an empty array, object or string."""
    return is_missing(value) | to_json(value).isin("[]", "{}", '""')


def parse_json_number(value: Column) -> Column:
    """Parse a JSON number with ``reading``. Any other JSON type gives an empty result."""
    # Serializing to JSON keeps the quotes around a string, which a direct cast would coerce to a number.
    return let(to_json(value), reading)
