"""Adversarial but schema-valid input tables with nulls, duplicates, extreme values, ties and conflicts."""

from __future__ import annotations

import json
import random
from datetime import date, timedelta

from cropmart import tables
from cropmart.domain import MAIZE, RICE, SOY, WHEAT
from cropmart.tables import Table
from tests.brute_force import make_random_log
from tests.samples import (
    CROP_NAMES,
    price_body,
    production_body,
    production_record,
    weather_body,
)
from tests.support import timestamp_at

MUNICIPALITIES = {
    -(2**63): "Serra 100% - RS",
    -1: "serra_baixa\\ - RS",
    0: "",
    1: "Água da SERRA  -RS",
    2: "Água da SERRA",
    3: "Agua da Serra - rs",
    4: 'Sérra "Alta"\n🌧 - RS',
    2**63 - 2: "Zeta - RS ",
    2**63 - 1: "Zeta - RS",
}
CROPS = {**CROP_NAMES, -5: CROP_NAMES[MAIZE], 2**31 - 1: " "}
SERIES = {
    "": SOY,
    "a": SOY,
    "A": SOY,
    "a ": MAIZE,
    "it's|%s{series}": WHEAT,
    "ç/": RICE,
    "stray": 77,
}
YEARS = range(2017, 2024)
SEARCH_FRAGMENTS = [
    "",
    "%",
    "_",
    "serra",
    "ÁGUA",
    "100\\%",
    "a\\_b",
    "\\",
    "\\\\",
    "🌧",
    "s%a",
    " ",
    "grão",
    "milho",
    "zeta",
]


def make_adversarial_tables(seed: int) -> dict[Table, list]:
    rng = random.Random(seed)

    def add_noise(rows: list[tuple], null_rate: float) -> list[tuple]:
        """Set random values to null, append an ingestion timestamp and add 10% duplicate rows."""
        with_nulls = [
            (
                *(None if rng.random() < null_rate else value for value in row),
                timestamp_at(0),
            )
            for row in rows
        ]
        return with_nulls + rng.choices(with_nulls, k=len(with_nulls) // 10)

    def make_amount() -> str:
        return rng.choice(
            [
                "0",
                "-3.5",
                "0.000001",
                "1001",
                "1001",
                "99999999.999999",
                f"{rng.uniform(0, 900):.6f}",
            ]
        )

    def make_payloads(requests: list[tuple], make_body) -> list[tuple]:
        """Generate up to three responses per request, with tied timestamps, failures and truncated bodies."""
        attempts = [request for request in requests for _ in range(rng.randint(1, 3))]
        payload_ids = rng.sample(range(2**62, 2**62 + 999), len(attempts))
        statuses = rng.choices([200, 500, None], [12, 1, 1], k=len(attempts))
        return [
            (
                n,
                *request,
                timestamp_at(rng.randrange(2)),
                status,
                make_body(*request)[: rng.choice([None] * 9 + [-1])],
            )
            for n, request, status in zip(payload_ids, attempts, statuses, strict=True)
        ]

    def make_production_body(territory: int, year: int) -> str:
        names = {
            **MUNICIPALITIES,
            1: "Renamed",
            50: "New - RS",
            51: f"Unsure {seed % 2 and year}",
        }
        sampled_ids = rng.sample(list(names), rng.choice([0, 6, 11]))
        return production_body(
            *(
                production_record(
                    n, names[n], rng.choice([year] * 9 + [2017]), make_amount()
                )
                for n in sampled_ids
            )
        )

    def make_weather_body(site: int) -> str:
        dates = [
            str(date(2021, 9, 20) + timedelta(rng.randrange(900)))
            for _ in range(rng.choice([0, 40, 40]))
        ]
        return weather_body(
            dates, *([rng.choice([None, 0, 1.25, -2]) for _ in dates] for _ in range(2))
        )

    def make_price_body(series: str) -> str:
        months = [
            f"{year}-{month:02d}-01T00:00"
            for year in (2011, 2022, 2024)
            for month in (4, 5)
        ]
        return price_body(
            *((month, rng.choice([None, 0, 90.3, 1.0000005])) for month in months)
        )

    def make_embedding() -> list | None:
        valid = [rng.gauss(0, 1) for _ in range(384)]
        return rng.choice(
            [valid] * 6
            + [[0.5] * 384] * 3
            + [None, [], [0.0] * 384, [None, *valid[1:]], [1e9] * 385]
        )

    def make_tool_call(call_id: int) -> tuple:
        tool = rng.choice(
            ["production", "season_rain", "prices", "revenue", "search", "Production"]
        )
        texts = [
            rng.choice([None, *SEARCH_FRAGMENTS]),
            rng.choice([None, "", "", *SEARCH_FRAGMENTS[-5:]]),
        ]
        years = [rng.choice([None, -(2**31), 2**31 - 1, *YEARS]) for _ in range(3)]
        return (
            call_id,
            timestamp_at(rng.randrange(-9, 9) * 43_200),
            tool,
            *texts,
            *years,
            json.dumps(texts),
            rng.choice([None, tool]),
        )

    municipalities = [*MUNICIPALITIES.items(), (7, "One"), (7, "Other"), (8, None)]
    production = [
        (*municipality, year, *crop, measure, None, None, make_amount())
        for municipality in municipalities
        for year in YEARS
        for crop in CROPS.items()
        for measure in (216, 214, 112, 112, 907)
        if rng.random() < 0.8
    ]
    calendar = [date(2016, 10, 1) + timedelta(n) for n in range(2400)]
    complete_weather = [
        (site, day, site % 2 or rng.randrange(9), 2)
        for site in (1, 2, 4)
        for day in calendar
    ]
    sparse_weather = [
        (
            rng.choice([*MUNICIPALITIES, 7, 99]),
            rng.choice(calendar[-500:]),
            make_amount(),
            make_amount(),
        )
        for _ in range(3000)
    ]
    prices = [
        (
            series,
            crop,
            date(year, month, 28),
            make_amount(),
            rng.choice([0, -1] if year == 2019 else [None, 50, 60, 60]),
        )
        for series, crop in SERIES.items()
        for year in YEARS
        for month in range(1, 13)
    ]
    calls = [make_tool_call(n) for n in range(600)]
    return {
        tables.RAW_PRODUCTION: add_noise(production, 0.04),
        tables.RAW_WEATHER: add_noise(complete_weather, 0)
        + add_noise([row for row in sparse_weather if row[0] != 1], 0.1),
        tables.RAW_PRICES: add_noise(prices, 0.05),
        tables.WEATHER_SITES: [(site, -0.0, 179.9999999) for site in MUNICIPALITIES],
        tables.PRICE_SERIES: [(series, SOY, 60) for series in list(SERIES)[:-1]],
        tables.PRODUCTION_PAYLOADS: make_payloads(
            [(n, year) for n in (1, 2) for year in range(2020, 2026)],
            make_production_body,
        ),
        tables.WEATHER_PAYLOADS: make_payloads(
            [(site,) for site in list(MUNICIPALITIES)[::2]], make_weather_body
        ),
        tables.PRICE_PAYLOADS: make_payloads(
            [(series,) for series in SERIES], make_price_body
        ),
        tables.DICTIONARY_ENTRIES: [
            (n - 20, "", rng.choice(SEARCH_FRAGMENTS), make_embedding())
            for n in range(40)
        ],
        tables.SEARCH_QUESTIONS: [
            (n, rng.choice(SEARCH_FRAGMENTS), make_embedding()) for n in range(20)
        ],
        tables.TOOL_CALLS: calls + calls[:50],
        tables.REQUEST_LOG: make_random_log(seed, size=1500, seconds=3000),
    }
