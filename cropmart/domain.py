"""Classification codes and the regional settings that jobs take as parameters."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

# Crop codes from the national agricultural statistics.
SOY = 40124
MAIZE = 40122
WHEAT = 40127
RICE = 40102
MAIN_CROPS = {"soy": SOY, "maize": MAIZE, "wheat": WHEAT, "rice": RICE}
SOY_NAME = "Soja (em grão)"

# Measure codes from the same source, keyed by target fact column.
MEASURE_CODES = {"area_ha": 216, "quantity_t": 214, "yield_kg_ha": 112}

# Prices before this year are quoted in older currencies.
FIRST_PRICE_YEAR = 2012


@dataclass(frozen=True)
class Season:
    """A range of consecutive calendar months, labelled by the year in which it ends."""

    first_month: int
    last_month: int

    def __post_init__(self) -> None:
        if not (1 <= self.first_month <= 12 and 1 <= self.last_month <= 12):
            raise ValueError(f"months run from 1 to 12, got {self}")

    @property
    def crosses_new_year(self) -> bool:
        return self.first_month > self.last_month

    @property
    def months(self) -> list[int]:
        length = (self.last_month - self.first_month) % 12 + 1
        return [(self.first_month - 1 + offset) % 12 + 1 for offset in range(length)]


SUMMER_SEASON = Season(first_month=10, last_month=3)
WINTER_SEASON = Season(first_month=5, last_month=9)


@dataclass(frozen=True)
class Region:
    """Per-state configuration: the name suffix, the growing season and each crop's harvest month."""

    state_code: str = "RS"
    season: Season = SUMMER_SEASON
    harvest_months: Mapping[int, int] = field(
        default_factory=lambda: {SOY: 4, MAIZE: 5, WHEAT: 10}
    )

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Region:
        fields = json.loads(text)
        months = {
            int(crop_code): month
            for crop_code, month in fields["harvest_months"].items()
        }
        return cls(fields["state_code"], Season(**fields["season"]), months)


DEFAULT_REGION = Region()
