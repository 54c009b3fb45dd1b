"""Operators for merging incoming rows into existing data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct

from cropmart.operators.joins import join_lookup


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Insert new keys and update existing ones. Both inputs must be unique by ``keys``.

    An incoming null overwrites the existing value. The ``keep`` columns are set on insert and never updated.
    """
    value_cols = [column for column in existing.columns if column not in keys]
    old = existing.select(*keys, struct(*value_cols).alias("_old"))
    new = incoming.select(*keys, struct(*value_cols).alias("_new"))
    prefer_old = coalesce("_old", "_new")
    prefer_new = coalesce("_new", "_old")
    merged_cols = {
        column: (prefer_old if column in keep else prefer_new)[column]
        for column in value_cols
    }
    return (
        old.join(new, list(keys), "full")
        .withColumns(merged_cols)
        .select(*existing.columns)
    )


def replace_slices(
    existing: DataFrame, incoming: DataFrame, slices: DataFrame
) -> DataFrame:
    """Delete the existing rows that match a row of ``slices``, then append ``incoming``.

    The slice keys are passed separately so that a slice with no incoming rows is still cleared.
    """
    return (
        join_lookup(existing, slices, slices.columns, "left_anti")
        .select(*existing.columns)
        .unionByName(incoming)
    )


def get_changed_rows(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows that are new or differ from the existing row with the same key."""
    values = struct(
        *(column for column in incoming.columns if column not in keys)
    ).alias("_values")
    changed = incoming.select("*", values).join(
        existing.select(*keys, values), [*keys, "_values"], "left_anti"
    )
    return changed.select(*incoming.columns)


def get_latest_revisions(revisions: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Return the latest ``revision`` per slice, and those revisions' rows. A null ``row`` is a revision marker."""
    latest = (
        revisions.filter("row IS NULL")
        .groupBy(key)
        .agg(F.max("revision").alias("revision"))
    )
    latest_rows = join_lookup(
        revisions.filter("row IS NOT NULL"), latest, [key, "revision"], "left_semi"
    )
    return latest, latest_rows.select(key, "row.*")
