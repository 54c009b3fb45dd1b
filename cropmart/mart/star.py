"""Access to the five star schema tables used by every view, report and lookup."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from cropmart import tables
from cropmart.domain import DEFAULT_REGION, Region
from cropmart.mart import builds
from cropmart.operators.joins import with_runtime_stats
from cropmart.sources.feeds import FEEDS
from cropmart.storage.inputs import TableSource, open_tables
from cropmart.storage.warehouse import Warehouse
from cropmart.tables import Table

REGION_METADATA_KEY = "region"


@dataclass(frozen=True)
class Mart:
    """Reads each mart table from ``source`` if it exists there, and otherwise derives it from the raw tables.

    In both cases Spark knows a dimension's size before joining, and broadcasts it only if it is small enough.
    """

    source: TableSource
    region: Region = DEFAULT_REGION
    _opened: dict[Table, DataFrame] = field(default_factory=dict, repr=False)

    @property
    def municipalities(self) -> DataFrame:
        return self.read(tables.DIM_MUNICIPALITY)

    @property
    def crops(self) -> DataFrame:
        return self.read(tables.DIM_CROP)

    @property
    def production(self) -> DataFrame:
        return self.read(tables.FACT_PRODUCTION)

    @property
    def season_weather(self) -> DataFrame:
        return self.read(tables.FACT_SEASON_WEATHER)

    @property
    def monthly_prices(self) -> DataFrame:
        return self.read(tables.FACT_MONTHLY_PRICE)

    def read(self, table: Table) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = (
                self.source.read(table)
                if self.source.has(table)
                else self._derive(table)
            )
        return self._opened[table]

    def using(self, precomputed: Mapping[Table, DataFrame]) -> Mart:
        """Return a copy of this mart that uses the ``precomputed`` tables, to avoid deriving them repeatedly."""
        return replace(self, _opened={**self._opened, **precomputed})

    def _derive(self, table: Table) -> DataFrame:
        (feed,) = (feed for feed in FEEDS if table is feed.fact or table in feed.fills)
        raw_df = self.source.read(feed.raw)
        if table is feed.fact:
            return builds.build_fact(table, raw_df, self.region)
        return with_runtime_stats(builds.build_dimension(table, raw_df, self.region))


def open_mart(spark: SparkSession, location: str, region: Region | None = None) -> Mart:
    """The mart of a warehouse, or of a folder of raw tables. A warehouse knows the region that it was loaded for."""
    source = open_tables(spark, location)
    return Mart(source, region or read_stored_region(source) or DEFAULT_REGION)


def read_stored_region(source: TableSource) -> Region | None:
    region_json = (
        source.note(REGION_METADATA_KEY) if isinstance(source, Warehouse) else None
    )
    return Region.from_json(region_json) if region_json else None


def open_for_loading(
    spark: SparkSession, location: str | None, region: Region | None
) -> tuple[Warehouse, Region]:
    """Return a warehouse and its region. The first load fixes the region to avoid mixing season definitions."""
    warehouse = Warehouse(spark, location)
    has_mart_tables = any(warehouse.has(table) for table in tables.MART_TABLES)
    existing_region = read_stored_region(warehouse) or (
        DEFAULT_REGION if has_mart_tables else None
    )
    if region and existing_region and region != existing_region:
        raise ValueError(
            f"the warehouse at {warehouse.root} was loaded for {existing_region}"
        )
    if region and not existing_region:
        with warehouse.transaction() as txn:
            txn.notes[REGION_METADATA_KEY] = region.to_json()
    return warehouse, existing_region or region or DEFAULT_REGION
