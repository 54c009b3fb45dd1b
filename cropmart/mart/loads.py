"""Load the mart from raw rows in lenient or strict mode. Loads are upserts and never delete mart rows."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    current_timestamp,
    lit,
    size,
    when,
)

from cropmart.domain import DEFAULT_REGION, Region
from cropmart.functions.dates import in_season
from cropmart.mart import builds
from cropmart.operators.constraints import find_orphan_keys
from cropmart.operators.merge import get_changed_rows, union_all
from cropmart.session import run_concurrently
from cropmart.sources.feeds import PRODUCTION, WEATHER, Feed
from cropmart.storage.scratch import materialize
from cropmart.storage.warehouse import Transaction, Warehouse
from cropmart.tables import DIM_CROP, DIM_MUNICIPALITY, DIMENSIONS_BY_FACT, Table

log = logging.getLogger(__name__)

_INSERT_ONLY_COLUMNS = ("state_code",)
_REJECTED_CODE_SCHEMA = {
    "code": "bigint",
    "reason": "string",
    "first_name": "string",
    "last_name": "string",
}

# Each quarantine table holds the rows rejected by the latest load of its mart table.
QUARANTINE_TABLES: Mapping[Table, Table] = {
    **{
        table: Table(f"quarantine_{table.name}", _REJECTED_CODE_SCHEMA)
        for table in (DIM_MUNICIPALITY, DIM_CROP)
    },
    **{
        table: Table(
            f"quarantine_{table.name}",
            {**table.columns, "missing_from": "array<string>"},
        )
        for table in DIMENSIONS_BY_FACT
    },
}

LOAD_VIOLATIONS = Table(
    "load_violations",
    {
        "attempted_at": "timestamp",
        "feed": "string",
        "dimension": "string",
        "code": "bigint",
        "violations": "bigint",
    },
)


def stage_dimension(
    txn: Transaction,
    dimension: Table,
    raw_production: DataFrame,
    region: Region = DEFAULT_REGION,
) -> DataFrame:
    """Upsert codes with exactly one name, quarantine the rest, and return the accepted dimension rows."""
    name_summary = materialize(
        builds.summarize_names(raw_production, dimension, region), "names"
    )
    members = builds.get_accepted_members(name_summary, dimension, region)
    txn.upsert(dimension, members, keep=_INSERT_ONLY_COLUMNS)
    txn.replace(QUARANTINE_TABLES[dimension], builds.get_rejected_members(name_summary))
    return members


def stage_fact(txn: Transaction, fact: Table, df: DataFrame) -> None:
    """Upsert new and changed facts whose dimension rows exist as of this transaction, and quarantine the orphans.

    Unchanged facts are skipped, so the files of a year with no changes are not rewritten.
    """
    df = get_changed_rows(txn.read(fact), fact.conform(df), fact.key)
    missing_dimensions = []
    for dimension in DIMENSIONS_BY_FACT[fact]:
        dimension_keys = txn.read(dimension).select(
            *dimension.key, lit(True).alias(dimension.name)
        )
        df = df.join(dimension_keys, list(dimension.key), "left")
        missing_dimensions.append(when(col(dimension.name).isNull(), dimension.name))
    checked = materialize(
        df.select(
            *fact.columns,
            array_compact(array(*missing_dimensions)).alias("missing_from"),
        ),
        fact.name,
    )
    txn.upsert(fact, checked.filter(size("missing_from") == 0))
    txn.replace(QUARANTINE_TABLES[fact], checked.filter(size("missing_from") > 0))


def _stage_mart(
    txn: Transaction, feed: Feed, raw_df: DataFrame, region: Region
) -> None:
    run_concurrently(
        raw_df.sparkSession,
        lambda dimension: stage_dimension(txn, dimension, raw_df, region),
        feed.fills,
    )
    stage_fact(txn, feed.fact, builds.build_fact(feed.fact, raw_df, region))


def load_mart(
    warehouse: Warehouse, feed: Feed, raw_df: DataFrame, region: Region = DEFAULT_REGION
) -> None:
    """Build a feed's mart tables from ``raw_df`` and upsert them in one commit, quarantining invalid rows."""
    with warehouse.transaction() as txn:
        _stage_mart(txn, feed, raw_df, region)


def update_mart(
    warehouse: Warehouse, feed: Feed, region: Region = DEFAULT_REGION
) -> None:
    """Load the mart from the stored raw table, skipping if no table involved was written since the last update."""
    metadata_key = f"{feed.name}_mart"
    tracked_tables = (feed.raw, feed.fact, *DIMENSIONS_BY_FACT[feed.fact])
    if warehouse.note(metadata_key) != warehouse.stamp(*tracked_tables):
        with warehouse.transaction() as txn:
            _stage_mart(txn, feed, warehouse.read(feed.raw), region)
            txn.notes[metadata_key] = txn.stamp(*tracked_tables)


def describe_name_changes(
    before: DataFrame, incoming: DataFrame, after: DataFrame
) -> DataFrame:
    """Return the upserted municipality dimension with each row's ``change_kind`` and ``previous_name``."""
    previous_names = before.select(
        "municipality_id", col("municipality").alias("previous_name")
    )
    incoming_keys = incoming.select("municipality_id", lit(True).alias("arrived"))
    change_kind = (
        when(col("previous_name").isNull(), "inserted")
        .when(col("arrived").isNull(), "kept")
        .when(col("municipality") != col("previous_name"), "updated")
        .otherwise("unchanged")
    )
    joined = after.join(previous_names, "municipality_id", "left").join(
        incoming_keys, "municipality_id", "left"
    )
    return joined.select(
        *after.columns, change_kind.alias("change_kind"), "previous_name"
    )


@dataclass(frozen=True)
class StrictLoadResult:
    """The result of a strict load, which commits only if there are no violations."""

    violations: int

    @property
    def committed(self) -> bool:
        return self.violations == 0


def find_violations(
    warehouse: Warehouse, feed: Feed, raw_df: DataFrame, region: Region = DEFAULT_REGION
) -> DataFrame:
    """Return the ``dimension``, ``code`` and count of the constraint violations in ``raw_df``.

    For production, a violation is a code with a missing name or conflicting names. For the other feeds, it is a row
    that would enter the fact table with an incomplete key or no matching dimension row.
    """
    if feed is PRODUCTION:
        return union_all(
            builds.summarize_names(raw_df, dimension, region)
            .filter("has_nameless_row OR first_name != last_name")
            .select(
                lit(dimension.name).alias("dimension"),
                "code",
                lit(1).alias("violations"),
            )
            for dimension in feed.fills
        )
    (dimension,) = DIMENSIONS_BY_FACT[feed.fact]
    (key,) = dimension.key
    dim_df = warehouse.read(dimension)
    if feed is WEATHER:
        violations = find_orphan_keys(
            raw_df.filter(in_season(col("obs_date"), region.season)), dim_df, key
        )
    else:
        null_date_counts = (
            raw_df.filter("price IS NOT NULL AND price_date IS NULL")
            .groupBy(key)
            .count()
        )
        violations = find_orphan_keys(
            builds.filter_priced_rows(raw_df), dim_df, key
        ).union(null_date_counts)
    return violations.select(
        lit(dimension.name).alias("dimension"),
        col(key).alias("code"),
        col("row_count").alias("violations"),
    )


def load_mart_strictly(
    warehouse: Warehouse, feed: Feed, raw_df: DataFrame, region: Region = DEFAULT_REGION
) -> StrictLoadResult:
    """Load all of ``raw_df`` or none of it. A rejected load only appends its violating keys to ``load_violations``."""
    violations = materialize(
        find_violations(warehouse, feed, raw_df, region), "violations"
    )
    result = StrictLoadResult(violations.agg(F.sum("violations")).first()[0] or 0)
    with warehouse.transaction() as txn:
        if result.committed:
            txn.upsert(feed.fact, builds.build_fact(feed.fact, raw_df, region))
            for dimension in feed.fills:
                txn.upsert(
                    dimension,
                    builds.build_dimension(dimension, raw_df, region),
                    keep=_INSERT_ONLY_COLUMNS,
                )
        else:
            log.warning(
                "%s load refused: %d violations, see %s",
                feed.name,
                result.violations,
                LOAD_VIOLATIONS.name,
            )
            audit_columns = {
                "attempted_at": current_timestamp(),
                "feed": lit(feed.name),
            }
            txn.append(LOAD_VIOLATIONS, violations.withColumns(audit_columns))
    return result
