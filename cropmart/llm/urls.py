"""Column expressions for parsing and canonicalizing URLs."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    coalesce,
    concat,
    concat_ws,
    greatest,
    left,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    upper,
    url_decode,
    when,
)

from cropmart.functions.binding import let

# Query parameters that track the traffic source and do not identify the page.
TRACKING_PARAM_PATTERN = "(?i)^(utm_[a-z_]*|gclid|fbclid|msclkid|mc_cid|mc_eid)(=|$)"
# Percent-encoded letters, digits and "-._~", which are equivalent to their decoded forms (RFC 3986, section 2.3).
_UNRESERVED_ESCAPE_PATTERN = "(?i)^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"
_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)[?]?([^#]*)"


def _extract_url_part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group_index), lit(""))


def host(url: Column) -> Column:
    """Extract the text from the first ``://`` to the next ``/``, ``?`` or ``#``, lowercasing A-Z. Empty if absent."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def path(url: Column) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``. Empty if there is no host."""
    return _extract_url_part(url, 2)


def _normalize_percent_encoding(text: Column) -> Column:
    def normalize_escape(part: Column) -> Column:
        escape = left(part, lit(3))
        rest = substr(part, lit(4))
        return (
            when(
                part.rlike(_UNRESERVED_ESCAPE_PATTERN), concat(url_decode(escape), rest)
            )
            .when(part.rlike(r"^%\p{XDigit}{2}"), concat(upper(escape), rest))
            .otherwise(part)
        )

    return array_join(transform(split(text, "(?=%)"), normalize_escape), "")


def _normalize_path(url: Column) -> Column:
    def merge_segment(acc: Column, segment: Column) -> Column:
        pending_skips = when(segment == "..", acc.skips + 1).otherwise(
            greatest(acc.skips - 1, lit(0))
        )
        extended_path = when(
            (segment != "..") & (acc.skips == 0), concat_ws("/", segment, acc.kept)
        )
        return struct(
            pending_skips.alias("skips"),
            coalesce(extended_path, acc.kept).alias("kept"),
        )

    def resolve_parent_segments(segments: Column) -> Column:
        initial = struct(lit(0).alias("skips"), lit(None).cast("string").alias("kept"))
        resolved = aggregate(
            reverse(segments),
            initial,
            merge_segment,
            lambda acc: coalesce(acc.kept, lit("")),
        )
        return when(array_contains(segments, ".."), resolved).otherwise(
            array_join(segments, "/")
        )

    return let(
        F.filter(
            split(_normalize_percent_encoding(path(url)), "/"),
            lambda segment: ~segment.isin("", "."),
        ),
        resolve_parent_segments,
    )


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, default port, ``www.``, trailing dot, dot segments, duplicate and trailing slashes,
    unnecessary percent-encoding, tracking parameters and fragment. The remaining query parameters are sorted.
    """
    normalized_host = regexp_replace(
        lower(_extract_url_part(url, 1)), r"^(.*@)?(www\.)?|\.?(:(80|443)?)?\z", ""
    )
    parameters = F.filter(
        split(_normalize_percent_encoding(_extract_url_part(url, 3)), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return concat(
        nullif(normalized_host, lit("")),
        lit("/"),
        concat_ws("?", _normalize_path(url), query),
    )
