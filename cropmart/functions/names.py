"""Expressions for normalizing, matching and sorting municipality and crop names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    collate,
    concat,
    like,
    lit,
    lower,
    regexp_replace,
    translate,
)


def strip_state_suffix(name: Column, state_code: str) -> Column:
    """Remove one trailing state suffix such as `` - RS`` (case-sensitive). Inner hyphens are preserved."""
    return regexp_replace(name, rf"\s*-\s*{re.escape(state_code)}\z", "")


def alphabetical_sort_key(column_name: str) -> Column:
    """Return a sort key using the Unicode root collation, which puts Água before Zeta."""
    return collate(col(column_name), "UNICODE")


def fold_case(text: Column) -> Column:
    """Lowercase each character independently of context, so a substring folds the same way as in the full name."""
    return lower(translate(text, "İΣ", "iσ"))


def search_pattern(text: Column) -> Column:
    """Build the case-folded LIKE pattern ``%text%`` for a search term.

    ``%`` and ``_`` remain wildcards. A backslash escapes any following character; Spark only accepts one before
    a wildcard or another backslash, so the others are dropped. Consecutive ``%`` are collapsed, which lets more calls
    share a pattern.
    """
    pattern = concat(lit("%"), fold_case(text), lit("%"))
    return regexp_replace(pattern, r"(?s)(\\[%_\\])|\\(.)|(%)%+", "$1$2$3")


def matches_pattern(name: Column, pattern: Column) -> Column:
    """Check whether ``name`` matches a pattern from ``search_pattern``. Accents and whitespace are significant."""
    return like(fold_case(name), pattern)
