"""Replay a log of typed lookup calls as a single batch."""

from __future__ import annotations

from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from cropmart.functions.names import alphabetical_sort_key, search_pattern
from cropmart.mart.lookups import ALL_YEARS, RESULT_LIMIT, DIMENSION_BY_NAME, Lookup
from cropmart.mart.star import Mart
from cropmart.operators.joins import join_lookup, join_salted
from cropmart.operators.pattern_join import match_patterns
from cropmart.operators.ranking import top_n_per_group, number_rows
from cropmart.session import run_concurrently
from cropmart.storage.scratch import materialize
from cropmart.tables import DIM_MUNICIPALITY, Table

_YEAR_RANGE_COLUMNS = ("first_year", "last_year")


def replay_calls(
    mart: Mart, tool_calls: DataFrame, lookup: Lookup, limit: int = RESULT_LIMIT
) -> DataFrame:
    """Replay every logged call of one lookup, returning the same results as running each call individually.

    Each distinct set of arguments is evaluated once. Name patterns are matched against the dimensions, not the facts,
    using an index rather than pairwise comparison. Calls with a missing argument return no rows.
    """
    dimensions = [DIMENSION_BY_NAME[name] for name in lookup.names]
    tasks = [
        partial(_get_complete_calls, tool_calls, lookup),
        *(partial(_materialize_dimension, mart, table) for table in dimensions),
    ]
    calls, *dimension_dfs = run_concurrently(tool_calls.sparkSession, call, tasks)
    mart = mart.using(dict(zip(dimensions, dimension_dfs, strict=True)))

    queries = calls.drop("call_id").distinct()
    results = _run_batch_lookup(mart, queries, lookup, limit)
    return join_salted(calls, results, queries.columns, "call_id").select(
        "call_id", "row_no", *lookup.columns
    )


def extract_call_arguments(tool_calls: DataFrame, lookup: Lookup) -> DataFrame:
    """Return the lookup's calls with a pattern per name, ``first_year``, ``last_year`` and a ``complete`` flag."""
    arguments = {
        f"{name}_pattern": search_pattern(col(f"{name}_text")) for name in lookup.names
    }
    for bound_column, log_column, default_year in zip(
        _YEAR_RANGE_COLUMNS, lookup.logged_years, ALL_YEARS, strict=True
    ):
        arguments[bound_column] = (
            coalesce(log_column, lit(default_year))
            if lookup.year_is_optional
            else col(log_column)
        )
    calls = tool_calls.filter(col("tool_name") == lookup.tool_name).withColumns(
        arguments
    )
    is_complete_sql = " AND ".join(f"{name} IS NOT NULL" for name in arguments)
    return calls.selectExpr(
        "call_id", "tool_name", *arguments, f"{is_complete_sql} AS complete"
    )


def _get_complete_calls(tool_calls: DataFrame, lookup: Lookup) -> DataFrame:
    calls = (
        extract_call_arguments(tool_calls, lookup)
        .filter("complete")
        .drop("tool_name", "complete")
    )
    return materialize(calls.distinct(), "calls")


def _materialize_dimension(mart: Mart, dimension: Table) -> DataFrame:
    """Materialize a dimension. Collation is slow, so municipalities also get their alphabetical rank in ``place``."""
    if dimension is DIM_MUNICIPALITY:
        return number_rows(
            mart.municipalities,
            [alphabetical_sort_key("municipality"), "municipality_id"],
            "place",
        )
    return materialize(mart.read(dimension), dimension.name)


def _run_batch_lookup(
    mart: Mart, queries: DataFrame, lookup: Lookup, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows for each query, numbered in ``row_no``."""
    order_by = [
        "place" if column == "municipality" else column for column in lookup.order
    ]
    resolved_queries = queries
    candidate_rows = lookup.view(mart)
    join_keys = []
    if "crop" in lookup.names:
        matched_crops = match_patterns(
            queries, "crop_pattern", mart.crops, "crop"
        ).select("crop_pattern", "crop_code")
        resolved_queries = materialize(
            join_lookup(queries, matched_crops, ["crop_pattern"]), "wanted"
        )
        join_keys.append("crop_code")
    if "municipality" in lookup.names:
        join_keys += ["municipality_pattern", *_YEAR_RANGE_COLUMNS]
        candidate_rows = join_queries_to_view(
            mart, resolved_queries.select(*join_keys).distinct(), lookup
        )
        # A query matches either all or none of a crop's candidate rows, so the limit can safely be applied early.
        candidate_rows = top_n_per_group(
            candidate_rows, join_keys, order_by, limit, "row_no"
        )
    matched_rows = candidate_rows.join(resolved_queries, join_keys).filter(
        f"{lookup.year} BETWEEN first_year AND last_year"
    )
    return top_n_per_group(matched_rows, queries.columns, order_by, limit, "row_no")


def join_queries_to_view(mart: Mart, queries: DataFrame, lookup: Lookup) -> DataFrame:
    """Join each query to only the view rows that match its municipality pattern, crop and year range.

    A range is either one year or all years, so exploding each view row into both allows an equi-join. Patterns that
    match many municipalities are salted.
    """
    matches = match_patterns(
        queries, "municipality_pattern", mart.municipalities, "municipality"
    )
    matched_municipalities = materialize(
        matches.select("municipality_pattern", "municipality_id", "place"), "places"
    )
    resolved_queries = join_salted(
        matched_municipalities, queries, ["municipality_pattern"], "municipality_id"
    )
    year_ranges = [(col(lookup.year),) * 2] + [
        tuple(map(lit, ALL_YEARS))
    ] * lookup.year_is_optional
    year_range_array = array(
        *(
            struct(first.alias("first_year"), last.alias("last_year"))
            for first, last in year_ranges
        )
    )
    join_keys = [
        "municipality_id" if column == "municipality_pattern" else column
        for column in queries.columns
    ]
    return (
        lookup.view(mart)
        .select("*", inline(year_range_array))
        .join(resolved_queries, join_keys)
    )
