"""Definitions of the three feeds and their tables at each pipeline stage."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from cropmart import tables
from cropmart.tables import Table


@dataclass(frozen=True)
class Feed:
    """A source whose saved responses (``payloads``) are parsed into ``raw`` and then aggregated into ``fact``.

    Responses with the same ``request_key`` are attempts at the same request. ``fills`` lists the dimension tables
    that the feed populates.
    """

    name: str
    payloads: Table
    request_key: tuple[str, ...]
    raw: Table
    fact: Table
    fills: tuple[Table, ...] = ()

    @property
    def slice_column(self) -> str:
        """The column identifying the slices that a reload overwrites in full: a year, a municipality or a series."""
        return self.raw.split_by

    @cached_property
    def quarantine(self) -> Table:
        """The quarantine table that stores invalid responses in full, with the rejection reason in ``verdict``."""
        columns = {**self.payloads.columns, "verdict": "string"}
        return Table(f"quarantine_{self.payloads.name}", columns, key=self.payloads.key)

    @property
    def measures(self) -> list[str]:
        return [
            column
            for column, data_type in self.raw.columns.items()
            if data_type == tables.MEASURE_TYPE
        ]

    @cached_property
    def oversized(self) -> Table:
        """The quarantine table for rows with numeric overflow. The raw table stores null for the overflowing values."""
        columns = {
            **self.raw.columns,
            **dict.fromkeys(self.measures, "double"),
            "reason": "string",
        }
        return Table(
            f"quarantine_oversized_{self.name}",
            {"payload_id": "bigint", "element_no": "int", **columns},
        )

    @cached_property
    def ledger(self) -> Table:
        """The table that tracks the last refresh's input responses, with a null ``fault`` for the valid ones."""
        slice_field = {self.slice_column: self.raw.columns[self.slice_column]}
        return Table(
            f"{self.name}_ledger",
            {
                "payload_id": "bigint",
                **slice_field,
                "digest": "bigint",
                "fault": "string",
            },
        )


PRODUCTION = Feed(
    "production",
    tables.PRODUCTION_PAYLOADS,
    ("territory_id", "crop_year"),
    tables.RAW_PRODUCTION,
    tables.FACT_PRODUCTION,
    fills=(tables.DIM_MUNICIPALITY, tables.DIM_CROP),
)
WEATHER = Feed(
    "weather",
    tables.WEATHER_PAYLOADS,
    ("municipality_id",),
    tables.RAW_WEATHER,
    tables.FACT_SEASON_WEATHER,
)
PRICES = Feed(
    "prices",
    tables.PRICE_PAYLOADS,
    ("series_id",),
    tables.RAW_PRICES,
    tables.FACT_MONTHLY_PRICE,
)

# In load order: production populates the dimensions that the other two feeds are validated against.
FEEDS = (PRODUCTION, WEATHER, PRICES)
