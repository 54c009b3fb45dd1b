"""The four typed lookup queries.

Names are matched by case-insensitive substring; ``%`` and ``_`` are wildcards. Arguments are passed as literals,
never interpolated into SQL. Each lookup returns the first ``limit`` matching rows in its sort order.

Names are resolved first. If few match, their codes are pushed down as a scan filter, so other facts are neither
aggregated nor shuffled. Less selective patterns fall back to a join, which gives the same result.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, lit
from pyspark.sql.types import ArrayType

from cropmart.functions.names import (
    alphabetical_sort_key,
    matches_pattern,
    search_pattern,
)
from cropmart.mart import views
from cropmart.mart.star import Mart
from cropmart.operators.ranking import top_n
from cropmart.session import run_concurrently
from cropmart.tables import DIM_CROP, DIM_MUNICIPALITY

DIMENSION_BY_NAME = {"municipality": DIM_MUNICIPALITY, "crop": DIM_CROP}
MAX_PUSHED_CODES = 1_000
RESULT_LIMIT = 500
ALL_YEARS = (-(2**31), 2**31 - 1)


@dataclass(frozen=True)
class Lookup:
    """A lookup definition: its view, filter columns (``names`` and ``year``), sort order and output columns.

    ``logged_years`` are the columns of the tool log that hold the first and last year of a call.
    """

    tool_name: str
    view: views.View
    names: tuple[str, ...]
    year: str
    order: tuple[str, ...]
    columns: tuple[str, ...]
    logged_years: tuple[str, str] = ("asked_year", "asked_year")
    year_is_optional: bool = False

    def sort_keys(self) -> list[Column]:
        return [
            alphabetical_sort_key(column) if column in self.names else col(column)
            for column in self.order
        ]


PRODUCTION = Lookup(
    tool_name="production",
    view=views.production_view,
    names=("municipality", "crop"),
    year="crop_year",
    order=("crop_year", "municipality", "municipality_id", "crop_code"),
    columns=(
        "crop_year",
        "municipality",
        "crop",
        "area_ha",
        "quantity_t",
        "yield_kg_ha",
    ),
    year_is_optional=True,
)
SEASON_RAIN = Lookup(
    tool_name="season_rain",
    view=views.season_weather_view,
    names=("municipality",),
    year="season_year",
    order=("municipality", "municipality_id"),
    columns=("municipality", "season_year", "rain_mm", "et0_mm"),
)
PRICES = Lookup(
    tool_name="prices",
    view=views.monthly_price_view,
    names=("crop",),
    year="price_year",
    order=("price_year", "price_month", "crop_code"),
    columns=("crop", "price_year", "price_month", "price", "bag_kg"),
    logged_years=("start_year", "end_year"),
)
REVENUE = Lookup(
    tool_name="revenue",
    view=views.revenue_view,
    names=("municipality", "crop"),
    year="crop_year",
    order=("municipality", "municipality_id", "crop_code"),
    columns=(
        "municipality",
        "crop_year",
        "crop",
        "yield_kg_ha",
        "harvest_price",
        "revenue_ha",
    ),
)


def production(
    mart: Mart,
    municipality: str,
    crop: str,
    year: int | None = None,
    limit: int = RESULT_LIMIT,
) -> DataFrame:
    """Return area, quantity and yield for one year, or for all years if ``year`` is None."""
    years = ALL_YEARS if year is None else (year, year)
    return _run_lookup(mart, PRODUCTION, (municipality, crop), years, limit)


def season_rain(
    mart: Mart, municipality: str, season_year: int, limit: int = RESULT_LIMIT
) -> DataFrame:
    """Return rainfall and evapotranspiration for the season ending in ``season_year``."""
    return _run_lookup(
        mart, SEASON_RAIN, (municipality,), (season_year, season_year), limit
    )


def prices(
    mart: Mart, crop: str, first_year: int, last_year: int, limit: int = RESULT_LIMIT
) -> DataFrame:
    """Return monthly prices for an inclusive range of years."""
    return _run_lookup(mart, PRICES, (crop,), (first_year, last_year), limit)


def revenue(
    mart: Mart, municipality: str, crop: str, year: int, limit: int = RESULT_LIMIT
) -> DataFrame:
    """Return estimated revenue per hectare for one year."""
    return _run_lookup(mart, REVENUE, (municipality, crop), (year, year), limit)


def _run_lookup(
    mart: Mart,
    lookup: Lookup,
    search_terms: tuple[str, ...],
    years: tuple[int, int],
    limit: int,
) -> DataFrame:
    spark = mart.source.spark
    predicate = col(lookup.year).between(*years)
    filtered_dims = {
        DIMENSION_BY_NAME[name]: mart.read(DIMENSION_BY_NAME[name]).filter(
            matches_pattern(col(name), search_pattern(lit(term)))
        )
        for name, term in zip(lookup.names, search_terms, strict=True)
    }
    collected_members = run_concurrently(
        spark, lambda dim_df: dim_df.take(MAX_PUSHED_CODES + 1), filtered_dims.values()
    )
    for dimension, members in zip(filtered_dims, collected_members, strict=True):
        if len(members) <= MAX_PUSHED_CODES:
            (key,) = dimension.key
            # Rebuild the DataFrame from a JSON literal to avoid starting a Python worker.
            members_json = lit(json.dumps([member.asDict() for member in members]))
            filtered_dims[dimension] = spark.tvf.inline(
                from_json(members_json, ArrayType(filtered_dims[dimension].schema))
            )
            predicate &= col(key).isin([member[key] for member in members])
    matched_rows = lookup.view(mart.using(filtered_dims)).filter(predicate)
    return top_n(matched_rows, lookup.sort_keys(), limit, "row_no").select(
        "row_no", *lookup.columns
    )
