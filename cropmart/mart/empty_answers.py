"""Diagnose why logged lookups returned no rows, to distinguish missing data from invalid arguments."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, collect_set, expr, lit, when

from cropmart.mart import call_log, lookups, views
from cropmart.mart.star import Mart
from cropmart.operators.joins import join_low_cardinality, join_lookup, join_salted
from cropmart.operators.merge import union_all
from cropmart.operators.pattern_join import match_patterns
from cropmart.session import run_concurrently
from cropmart.storage.scratch import materialize

_LOOKUPS = (lookups.PRODUCTION, lookups.SEASON_RAIN, lookups.PRICES, lookups.REVENUE)
_QUERY_KEY = [
    "tool_name",
    "municipality_pattern",
    "crop_pattern",
    "first_year",
    "last_year",
]
# Sentinel for a name argument that a tool does not accept. User input never produces an empty pattern.
_UNUSED_ARGUMENT = ""

# Evaluated in order: the first matching condition determines the reason.
_REASON_CONDITIONS = {
    "reversed_years": "first_year > last_year",
    "unknown_municipality": "municipality_fault = 'unknown'",
    "unknown_crop": "crop_fault = 'unknown'",
    "lost_accents": "'accents' IN (municipality_fault, crop_fault)",
    "no_weather": "tool_name = 'season_rain' AND rain IS NULL",
    "no_prices": "tool_name IN ('prices', 'revenue') AND price IS NULL",
    "no_production": "tool_name IN ('production', 'revenue') AND harvest IS NULL",
    "no_harvest_price": "tool_name = 'revenue' AND known_yield",
    "no_yield": "tool_name = 'revenue' AND harvest",
    "year_without_data": "true",
}
_HAS_RESULTS_SQL = """CASE tool_name
    WHEN 'production' THEN harvest WHEN 'season_rain' THEN rain WHEN 'prices' THEN price ELSE revenue END"""


def _strip_accents(text: Column) -> Column:
    @arrow_udf("string")
    def strip_marks(texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(
            pc.utf8_normalize(texts, "NFD"), r"\p{Mn}", ""
        )

    return strip_marks(text)


def _diagnose_unmatched_patterns(
    queries: DataFrame, name_column: str, dim_df: DataFrame, matches: DataFrame
) -> DataFrame:
    """Label each unmatched pattern ``accents`` if it matches once accents are stripped, otherwise ``unknown``."""
    pattern_column = f"{name_column}_pattern"
    unmatched = (
        queries.select(pattern_column)
        .filter(col(pattern_column) != _UNUSED_ARGUMENT)
        .subtract(matches.select(pattern_column))
    )
    unaccented_patterns = materialize(
        unmatched.withColumn("plain", _strip_accents(col(pattern_column))), "unmatched"
    )
    unaccented_names = materialize(
        dim_df.select(_strip_accents(col(name_column)).alias(name_column)),
        "plain-names",
    )
    unaccented_matches = (
        match_patterns(unaccented_patterns, "plain", unaccented_names, name_column)
        .select("plain", lit("accents").alias("fault"))
        .distinct()
    )
    mismatch_reason = coalesce("fault", lit("unknown")).alias(f"{name_column}_fault")
    return unaccented_patterns.join(unaccented_matches, "plain", "left").select(
        pattern_column, mismatch_reason
    )


def _check_year_coverage(
    queries: DataFrame, facts: DataFrame, keys: list[str], year_exprs: dict[str, Column]
) -> DataFrame:
    """For each query that joins to ``facts``, flag whether each year expression has a value in the requested range.

    Facts are pre-aggregated to one row per join key, with the years collected into sets.
    """
    years_by_key = facts.groupBy(*keys).agg(
        *(collect_set(year).alias(flag) for flag, year in year_exprs.items())
    )
    coverage_flags = (
        expr(
            f"bool_or(exists({flag}, year -> year BETWEEN first_year AND last_year)) AS {flag}"
        )
        for flag in year_exprs
    )
    return (
        join_lookup(queries, years_by_key, keys)
        .groupBy(*_QUERY_KEY)
        .agg(*coverage_flags)
    )


def explain(mart: Mart, tool_calls: DataFrame) -> DataFrame:
    """Return a ``reason`` for each distinct call to the four lookups that has an empty result.

    Each distinct query is evaluated once, as an existence check, without computing its result.
    """
    logged_calls = union_all(
        call_log.extract_call_arguments(tool_calls, lookup) for lookup in _LOOKUPS
    )
    calls = materialize(
        logged_calls.fillna(
            _UNUSED_ARGUMENT, ["municipality_pattern", "crop_pattern"]
        ).distinct(),
        "calls",
    )
    queries = materialize(
        calls.filter("complete").select(*_QUERY_KEY).distinct(), "questions"
    )

    def match_dimension(name_column: str) -> tuple[DataFrame, DataFrame, DataFrame]:
        dimension = lookups.DIMENSION_BY_NAME[name_column]
        pattern_column = f"{name_column}_pattern"
        dim_df = materialize(mart.read(dimension), dimension.name)
        matched_rows = match_patterns(
            queries.filter(col(pattern_column) != _UNUSED_ARGUMENT),
            pattern_column,
            dim_df,
            name_column,
        )
        matches = materialize(
            matched_rows.select(pattern_column, *dimension.key), "matches"
        )
        return (
            dim_df,
            matches,
            _diagnose_unmatched_patterns(queries, name_column, dim_df, matches),
        )

    dim_dfs, (municipality_matches, crop_matches), mismatches = zip(
        *run_concurrently(
            calls.sparkSession, match_dimension, lookups.DIMENSION_BY_NAME
        ),
        strict=True,
    )
    mart = mart.using(
        dict(zip(lookups.DIMENSION_BY_NAME.values(), dim_dfs, strict=True))
    )

    def join_municipalities(df: DataFrame) -> DataFrame:
        return join_salted(
            municipality_matches, df, ["municipality_pattern"], "municipality_id"
        )

    crop_queries = join_lookup(queries, crop_matches, ["crop_pattern"])
    year = col("crop_year")
    prices = views.harvest_prices(
        mart.monthly_prices, mart.region.harvest_months
    ).withColumn("priced", lit(True))
    harvests = join_low_cardinality(
        views.production_view(mart), prices, ["crop_code", "crop_year"], "left"
    )
    has_yield = col("yield_kg_ha").isNotNull()
    harvest_years = {
        "harvest": year,
        "known_yield": when(has_yield, year),
        "revenue": when(has_yield & col("priced"), year),
    }
    rain_queries = join_municipalities(queries.filter("tool_name = 'season_rain'"))

    diagnostics = queries.join(mismatches[0], "municipality_pattern", "left").join(
        mismatches[1], "crop_pattern", "left"
    )
    for coverage in (
        _check_year_coverage(
            rain_queries,
            mart.season_weather,
            ["municipality_id"],
            {"rain": col("season_year")},
        ),
        _check_year_coverage(
            crop_queries,
            mart.monthly_prices,
            ["crop_code"],
            {"price": col("price_year")},
        ),
        _check_year_coverage(
            join_municipalities(crop_queries),
            harvests,
            ["municipality_id", "crop_code"],
            harvest_years,
        ),
    ):
        diagnostics = diagnostics.join(coverage, _QUERY_KEY, "left")
    reason = coalesce(
        *(when(expr(condition), name) for name, condition in _REASON_CONDITIONS.items())
    )
    empty_queries = diagnostics.filter(f"{_HAS_RESULTS_SQL} IS NOT TRUE").select(
        *_QUERY_KEY, reason.alias("reason")
    )

    diagnosed_calls = join_lookup(calls.filter("complete"), empty_queries, _QUERY_KEY)
    incomplete_calls = calls.filter("NOT complete").withColumn(
        "reason", lit("missing_argument")
    )
    return diagnosed_calls.unionByName(incomplete_calls).select(
        "call_id", "tool_name", "reason"
    )
