"""Readers for a job's input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cropmart.storage import files
from cropmart.storage.warehouse import MANIFESTS_DIR, Warehouse
from cropmart.tables import Table


@dataclass(frozen=True)
class InputFolder:
    """A folder with one ``<table>.parquet`` file or directory for each table."""

    spark: SparkSession
    root: str

    def has(self, table: Table) -> bool:
        return files.exists(self.spark, *self.folders(table))

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(*self.folders(table))

    def folders(self, table: Table) -> list[str]:
        return [f"{self.root}/{table.name}.parquet"]


class InputWarehouse(Warehouse):
    """A warehouse opened as input. Reading a missing table raises, since a load would otherwise treat it as empty."""

    def read(self, table: Table) -> DataFrame:
        if not self.has(table):
            raise FileNotFoundError(
                f"the warehouse at {self.root} has no table {table.name}"
            )
        return super().read(table)


TableSource = InputFolder | Warehouse


def open_tables(spark: SparkSession, location: str) -> TableSource:
    """Open ``location`` as a warehouse if it contains one, otherwise as a plain input folder."""
    is_warehouse = files.exists(spark, f"{location}/{MANIFESTS_DIR}")
    return (
        InputWarehouse(spark, location)
        if is_warehouse
        else InputFolder(spark, location)
    )


def read_table(spark: SparkSession, location: str, table: Table) -> DataFrame:
    return open_tables(spark, location).read(table)
