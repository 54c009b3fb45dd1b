"""Data quality audit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropmart.analytics import seasons
from cropmart.functions.numbers import cast_decimals_to_double
from cropmart.mart import builds, quality, reloads
from cropmart.mart.star import open_mart
from cropmart.operators.merge import union_all
from cropmart.sources.feeds import PRODUCTION
from cropmart.sources.responses import Responses, read_all_responses, read_responses
from cropmart.storage.inputs import open_tables
from cropmart.storage.warehouse import Warehouse
from cropmart.tables import RAW_WEATHER


def check_required_values(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine and count raw rows that are missing a key or name required by the mart."""
    source = open_tables(spark, input_dir)
    quality.quarantine_incomplete_rows(source, Warehouse(spark, warehouse_dir))
    return quality.count_missing_required_values(source)


def check_unique_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """List codes that map to multiple names, and duplicate keys in the raw tables."""
    mart = open_mart(spark, input_dir)
    return quality.check_key_uniqueness(mart.source, mart.region)


def check_references(spark: SparkSession, input_dir: str) -> DataFrame:
    """List municipality and crop keys that are referenced by facts but missing from their dimension tables."""
    return quality.find_orphan_fact_keys(open_mart(spark, input_dir))


def production_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the production values that loading the incoming responses would revise, withdraw or fill in."""
    mart = open_mart(spark, input_dir)
    incoming = builds.fact_production(read_responses(mart.source, PRODUCTION).rows())
    return cast_decimals_to_double(
        quality.diff_production_facts(mart.production, incoming)
    )


def stale_mart_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the facts that would have no raw source rows left after loading the incoming responses."""
    mart = open_mart(spark, input_dir)

    def find_stale_rows(responses: Responses) -> DataFrame:
        feed = responses.feed
        reloaded = reloads.preview_reload(mart.source.read(feed.raw), responses)
        return quality.find_stale_facts(
            feed.fact, mart.read(feed.fact), reloaded, mart.region
        )

    return union_all(map(find_stale_rows, read_all_responses(mart.source)))


def season_completeness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the present, measured and duplicate days that contribute to each season's totals."""
    mart = open_mart(spark, input_dir)
    return seasons.compute_season_completeness(
        mart.source.read(RAW_WEATHER), mart.region.season
    )


def indicator_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report rain and revenue indicator coverage per crop and year, by fact count and by area."""
    return quality.indicator_coverage(open_mart(spark, input_dir))
