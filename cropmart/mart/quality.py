"""Data quality reports: missing values, duplicate and orphan keys, revised and stale facts, and indicator coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from cropmart import tables
from cropmart.domain import DEFAULT_REGION, MEASURE_CODES, Region
from cropmart.functions.numbers import safe_divide
from cropmart.mart import builds, views
from cropmart.mart.star import Mart
from cropmart.operators import constraints
from cropmart.operators.joins import join_low_cardinality
from cropmart.operators.merge import union_all
from cropmart.storage.inputs import TableSource
from cropmart.storage.warehouse import Warehouse
from cropmart.tables import Table

REQUIRED_COLUMNS = {
    tables.RAW_PRODUCTION: (
        "municipality_id",
        "municipality_name",
        "crop_year",
        "crop_code",
        "crop_name",
    ),
    tables.RAW_WEATHER: ("municipality_id", "obs_date"),
    tables.RAW_PRICES: ("crop_code", "price_date"),
}
INCOMPLETE_ROW_TABLES = {
    table: Table(
        f"quarantine_{table.name}",
        {**table.columns, "missing_columns": "array<string>"},
    )
    for table in REQUIRED_COLUMNS
}

_NAME_CHECKS = {
    "municipality_name": tables.DIM_MUNICIPALITY,
    "crop_name": tables.DIM_CROP,
}
_ROW_CHECKS = {
    "production_measure": (
        tables.RAW_PRODUCTION,
        (*tables.FACT_PRODUCTION.key, "measure_code"),
    ),
    "weather_day": (tables.RAW_WEATHER, ("municipality_id", "obs_date")),
    "price_point": (tables.RAW_PRICES, ("series_id", "price_date")),
}
_MAIN_MEASURE = {
    tables.FACT_PRODUCTION: "quantity_t",
    tables.FACT_SEASON_WEATHER: "rain_mm",
    tables.FACT_MONTHLY_PRICE: "price",
}


def _key_text(keys: Sequence[str]) -> Column:
    return concat_ws("|", *(col(key).cast("string") for key in keys)).alias("key_text")


def count_missing_required_values(source: TableSource) -> DataFrame:
    """Count nulls in each raw column that the mart requires. Each table is scanned once."""

    def count_nulls(table: Table, required: Sequence[str]) -> DataFrame:
        null_counts = [
            count_if(col(column).isNull()).alias(column) for column in required
        ]
        wide_df = source.read(table).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("total_rows"),
            *null_counts,
        )
        return wide_df.unpivot(
            ["table_name", "total_rows"], list(required), "column_name", "null_rows"
        )

    counts = union_all(
        count_nulls(table, required) for table, required in REQUIRED_COLUMNS.items()
    )
    passed = (col("null_rows") == 0).alias("passed")
    return counts.select("table_name", "column_name", "total_rows", "null_rows", passed)


def quarantine_incomplete_rows(source: TableSource, warehouse: Warehouse) -> None:
    """Quarantine raw rows with nulls in required columns, recording the names of those columns."""
    with warehouse.transaction() as txn:
        for table, required in REQUIRED_COLUMNS.items():
            txn.replace(
                INCOMPLETE_ROW_TABLES[table],
                constraints.find_rows_with_nulls(source.read(table), required),
            )


def check_key_uniqueness(
    source: TableSource, region: Region = DEFAULT_REGION
) -> DataFrame:
    """Return codes with conflicting names and duplicate keys in the raw tables."""

    def report_duplicates(
        check_name: str, df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        duplicates = constraints.find_duplicate_keys(df, keys)
        return duplicates.select(
            lit(check_name).alias("check_name"), _key_text(keys), "occurrences"
        )

    raw_production = source.read(tables.RAW_PRODUCTION)
    name_conflicts = [
        report_duplicates(
            name,
            builds.get_name_variants(raw_production, dimension, region)
            .dropna()
            .distinct(),
            ["code"],
        )
        for name, dimension in _NAME_CHECKS.items()
    ]
    duplicate_keys = [
        report_duplicates(name, source.read(table), keys)
        for name, (table, keys) in _ROW_CHECKS.items()
    ]
    return union_all(name_conflicts + duplicate_keys)


def find_orphan_fact_keys(mart: Mart) -> DataFrame:
    """Return foreign keys with no matching dimension row, and the number of fact rows referencing each."""
    return union_all(
        constraints.find_orphan_keys(
            mart.read(fact), mart.read(dimension), dimension.key[0]
        ).select(
            lit(fact.name).alias("fact_table"),
            lit(dimension.name).alias("dimension_table"),
            col(dimension.key[0]).cast("bigint").alias("missing_key"),
            col("row_count").alias("fact_rows"),
        )
        for fact, dimensions in tables.DIMENSIONS_BY_FACT.items()
        for dimension in dimensions
    )


def diff_production_facts(old_facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Return production measures that differ between two builds, labeled ``revised``, ``withdrawn`` or ``filled``."""
    join_keys = list(tables.FACT_PRODUCTION.key)
    value_pairs = [
        struct(
            lit(measure).alias("measure"),
            col(f"old.{measure}").alias("old_value"),
            col(f"new.{measure}").alias("new_value"),
        )
        for measure in MEASURE_CODES
    ]
    old_value = col("old_value")
    new_value = col("new_value")
    change_kind = (
        when(old_value.isNull(), "filled")
        .when(new_value.isNull(), "withdrawn")
        .otherwise("revised")
    )
    comparison = (
        old_facts.alias("old")
        .join(new_facts.alias("new"), join_keys)
        .select(*join_keys, inline(array(*value_pairs)))
    )
    return comparison.filter(~old_value.eqNullSafe(new_value)).withColumn(
        "change_kind", change_kind
    )


def find_stale_facts(
    fact: Table,
    old_facts: DataFrame,
    raw_df: DataFrame,
    region: Region = DEFAULT_REGION,
) -> DataFrame:
    """Return facts whose keys are missing from a rebuild from ``raw_df``. An upsert would silently retain them."""
    stale_facts = old_facts.join(
        builds.build_fact(fact, raw_df, region), list(fact.key), "left_anti"
    )
    stale_value = col(_MAIN_MEASURE[fact]).cast("double").alias("stale_value")
    return stale_facts.select(
        lit(fact.name).alias("fact_table"), _key_text(fact.key), stale_value
    )


def indicator_coverage(mart: Mart) -> DataFrame:
    """Count facts with yield, rainfall and revenue per crop and year, and compute the area share with rainfall data."""
    rainfall = mart.season_weather.filter(col("rain_mm").isNotNull()).withColumnRenamed(
        "season_year", "crop_year"
    )
    prices = views.harvest_prices(mart.monthly_prices, mart.region.harvest_months)
    facts = views.production_view(mart).join(
        rainfall, ["municipality_id", "crop_year"], "left"
    )
    has_rain = col("rain_mm").isNotNull()
    has_yield = col("yield_kg_ha").isNotNull()
    area = coalesce("area_ha", lit(0))
    return (
        join_low_cardinality(facts, prices, ["crop_code", "crop_year"], "left")
        .groupBy("crop_code", "crop_year")
        .agg(
            count("*").alias("facts"),
            count_if(has_yield).alias("with_yield"),
            count_if(has_rain).alias("with_rain"),
            count_if(has_yield & (col("bag_kg") != 0)).alias("with_revenue"),
            safe_divide(F.sum(when(has_rain, area).otherwise(0)), F.sum(area)).alias(
                "rain_area_share"
            ),
        )
    )
