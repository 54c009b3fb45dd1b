"""Response body parsers for each feed.

Each parser takes one parsed JSON chunk of a body (``piece``) and the number of array elements in the preceding chunks
(``before``). It returns a struct of ``elements``, an array of raw rows numbered by ``element_no`` with each measure as
a ``reading``, and ``sound``, which is true only if the entire chunk is valid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    forall,
    get,
    is_variant_null,
    lit,
    regexp_substr,
    struct,
    transform,
    zip_with,
)

from cropmart.functions.binding import let
from cropmart.functions.dates import iso_date, iso_date_prefix
from cropmart.functions.documents import is_blank, is_missing, parse_json_number
from cropmart.functions.numbers import parse_number_lenient, read_value

# Field names as returned by the services. In the production feed, D1 is the municipality, D2 the measure, D3 the year
# and D4 the crop, each as a code (C) or a name (N); MN is the unit and V the value.
PRODUCTION_FIELDS = ("D1C", "D1N", "D2C", "D2N", "D3C", "D4C", "D4N", "MN", "V")
PRODUCTION_BODY_SCHEMA = (
    f"array<struct<{', '.join(f'{name}:string' for name in PRODUCTION_FIELDS)}>>"
)
WEATHER_BODY_SCHEMA = "struct<daily:variant>"
WEATHER_DAILY_SCHEMA = "struct<time:variant, precipitation_sum:array<variant>, et0_fao_evapotranspiration:array<variant>>"
PRICE_BODY_SCHEMA = "struct<value:variant>"
PRICE_POINT_SCHEMA = "struct<VALDATA:string, VALVALOR:variant>"

PRODUCTION_JSON_SHAPE = [dict.fromkeys(PRODUCTION_FIELDS)]
WEATHER_JSON_SHAPE = {
    "daily": {
        "time": [None],
        "precipitation_sum": [None],
        "et0_fao_evapotranspiration": [None],
    }
}
PRICE_JSON_SHAPE = {"value": [{"VALDATA": None, "VALVALOR": None}]}


def _build_content_struct(elements: Column, is_valid: Column) -> Column:
    return struct(
        coalesce(elements, array()).alias("elements"),
        is_valid.eqNullSafe(True).alias("sound"),
    )


def read_production_piece(piece: Column, before: Column) -> Column:
    """Parse an array of string records, skipping the header. Any other JSON value is a valid response with no rows.

    A malformed code invalidates the entire body, whereas a non-numeric value is treated as missing.
    """

    def to_row(record: Column, index: Column) -> Column:
        return struct(
            (before + index).alias("element_no"),
            record["D1C"].try_cast("bigint").alias("municipality_id"),
            record["D1N"].alias("municipality_name"),
            record["D3C"].try_cast("int").alias("crop_year"),
            record["D4C"].try_cast("int").alias("crop_code"),
            record["D4N"].alias("crop_name"),
            record["D2C"].try_cast("int").alias("measure_code"),
            record["D2N"].alias("measure_name"),
            record["MN"].alias("unit_name"),
            parse_number_lenient(record["V"]).alias("measure_value"),
        )

    def has_valid_codes(row: Column) -> Column:
        return (
            row["municipality_id"].isNotNull()
            & row["crop_year"].isNotNull()
            & row["crop_code"].isNotNull()
            & row["measure_code"].isNotNull()
        )

    records = coalesce(piece.try_cast(PRODUCTION_BODY_SCHEMA), array())
    elements = F.filter(transform(records, to_row), lambda row: row["element_no"] > 0)
    return let(
        elements,
        lambda rows: _build_content_struct(
            rows, piece.isNotNull() & forall(rows, has_valid_codes)
        ),
    )


def read_weather_piece(piece: Column, before: Column) -> Column:
    """Parse parallel daily arrays into one row per date. Extra measures are ignored; too few invalidate the body."""

    def build_content(root: Column, daily: Column) -> Column:
        rain = daily["precipitation_sum"]
        et0 = daily["et0_fao_evapotranspiration"]

        def to_row(day: Column, index: Column) -> Column:
            return struct(
                (before + index + 1).alias("element_no"),
                "municipality_id",
                iso_date(day).alias("obs_date"),
                parse_json_number(get(rain, index)).alias("rain_mm"),
                parse_json_number(get(et0, index)).alias("et0_mm"),
            )

        def is_valid_row(row: Column) -> Column:
            # An out-of-bounds index yields SQL NULL rather than JSON null, so a short array fails this check.
            index = row["element_no"] - before - 1
            return (
                row["obs_date"].isNotNull()
                & (
                    read_value(row["rain_mm"]).isNotNull()
                    | is_variant_null(get(rain, index))
                )
                & (
                    read_value(row["et0_mm"]).isNotNull()
                    | is_variant_null(get(et0, index))
                )
            )

        def is_valid_chunk(rows: Column) -> Column:
            has_no_dates = is_blank(root["daily"]) | (
                daily.isNotNull() & is_blank(daily["time"])
            )
            return root.isNotNull() & coalesce(forall(rows, is_valid_row), has_no_dates)

        elements = transform(daily["time"].try_cast("array<string>"), to_row)
        return let(
            elements, lambda rows: _build_content_struct(rows, is_valid_chunk(rows))
        )

    def parse_daily(root: Column) -> Column:
        return let(
            root["daily"].try_cast(WEATHER_DAILY_SCHEMA),
            lambda daily: build_content(root, daily),
        )

    return let(piece.try_cast(WEATHER_BODY_SCHEMA), parse_daily)


def read_price_piece(piece: Column, before: Column, first_year: int) -> Column:
    """Parse dated price points, adding the response's ``crop_code`` and ``bag_kg``.

    Undated points and those before ``first_year`` are dropped without validation. A missing price is kept as null.
    A point that is neither an object nor null invalidates the body.
    """

    def to_indexed_point(value: Column, index: Column) -> Column:
        return struct(
            (before + index + 1).alias("no"),
            value.try_cast(PRICE_POINT_SCHEMA).alias("fields"),
            is_missing(value).alias("missing"),
        )

    def should_keep(point: Column) -> Column:
        date = point["fields"]["VALDATA"]
        year = regexp_substr(date, lit(r"\A\d{4}")).cast("int")
        is_malformed = point["fields"].isNull() & ~point["missing"]
        return is_malformed | (
            (date != "") & (coalesce(year, lit(first_year)) >= first_year)
        )

    def to_row(point: Column) -> Column:
        return struct(
            point["no"].alias("element_no"),
            "series_id",
            "crop_code",
            iso_date_prefix(point["fields"]["VALDATA"]).alias("price_date"),
            parse_json_number(point["fields"]["VALVALOR"]).alias("price"),
            "bag_kg",
        )

    def is_valid_row(point: Column, row: Column) -> Column:
        is_valid_price = read_value(row["price"]).isNotNull() | is_missing(
            point["fields"]["VALVALOR"]
        )
        return row["price_date"].isNotNull() & is_valid_price

    def build_content(root: Column, points: Column) -> Column:
        def is_valid_chunk(rows: Column) -> Column:
            all_valid = forall(
                zip_with(points, rows, is_valid_row), lambda is_valid: is_valid
            )
            return root.isNotNull() & coalesce(all_valid, is_blank(root["value"]))

        return let(
            transform(points, to_row),
            lambda rows: _build_content_struct(rows, is_valid_chunk(rows)),
        )

    def parse_points(root: Column) -> Column:
        points = F.filter(
            transform(root["value"].try_cast("array<variant>"), to_indexed_point),
            should_keep,
        )
        return let(points, lambda filtered_points: build_content(root, filtered_points))

    return let(piece.try_cast(PRICE_BODY_SCHEMA), parse_points)
