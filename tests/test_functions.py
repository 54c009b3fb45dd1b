import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from cropmart.domain import SUMMER_SEASON, WINTER_SEASON, Season
from cropmart.functions import dates, names, numbers
from cropmart.session import overridden
from tests.support import frame, to_tuples


def apply_column_function(spark, data_type, function, values):
    df = frame(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in to_tuples(df.select(function(col("value"))))]


def round_half_up(value: Fraction, scale: int) -> Decimal:
    unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-scale)


def test_lenient_number_parses_plain_numbers_and_returns_null_otherwise(spark):
    valid = {
        " 12 ": 12,
        "-1.0000005": -1.000001,
        "+.5": 0.5,
        "7.": 7,
        "1e3": 1000,
        "25E-07": 3e-6,
        "1e-999999999": 0,
    }
    invalid = [
        "..",
        "...",
        "-",
        "X",
        "NaN",
        "inf",
        "1.204,5",
        "1_000",
        "1d",
        "0x10",
        "١٢",
        "",
        None,
        "1e999999999",
    ]
    assert apply_column_function(
        spark, "string", numbers.lenient_number, [*valid, *invalid]
    ) == [*valid.values()] + [None] * len(invalid)


@pytest.mark.parametrize("ansi", [True, False])
def test_revenue_matches_exact_arithmetic(spark, ansi):
    rng = random.Random(5)
    cases = [
        (Decimal(rng.randrange(-900, 9000)), Decimal(rng.randrange(30000)) / 100, 60)
        for _ in range(2000)
    ]
    for _ in range(2000):
        yield_kg_ha, price = Decimal(rng.randrange(10**15)).scaleb(-6), Decimal(
            rng.randrange(10**19)
        ).scaleb(-10)
        cases.append((yield_kg_ha, price, rng.randrange(-9, 99)))
    # The first case is 1e-16 below a rounding tie.
    cases += [
        (Decimal("0.000001"), Decimal("4999.9999999999"), 1),
        (Decimal(1), Decimal(1), None),
    ]
    schema = "harvest decimal(18,6), price decimal(22,10), bag int"
    df = frame(
        spark,
        schema,
        [
            (f"{yield_kg_ha:f}", f"{price:f}", bag_kg)
            for yield_kg_ha, price, bag_kg in cases
        ],
    )
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = [
            row[0]
            for row in df.select(
                numbers.revenue_per_hectare(*map(col, df.columns))
            ).collect()
        ]
    assert actual == [
        round_half_up(Fraction(y) * Fraction(p) / bag_kg, 2) if bag_kg else None
        for y, p, bag_kg in cases
    ]


def test_rounded_mean_avoids_double_rounding(spark):
    df = spark.range(50_000).selectExpr(
        "cast(if(id = 0, 0.49, 0.50) AS decimal(28,2)) AS value"
    )
    assert to_tuples(df.agg(numbers.rounded_mean(col("value"), 2, 0))) == [(0,)]


def test_strips_only_trailing_uppercase_state_suffix(spark):
    stripped = {
        "Vila - RS": "Vila",
        "Vila-Mirim\t-  RS": "Vila-Mirim",
        "Vila - RS - RS": "Vila - RS",
        "-RS": "",
    }
    unchanged = ["Vila - rs", "Vila - RS ", "Vila - RS\n", "Vila RS", None]
    actual = apply_column_function(
        spark,
        "string",
        lambda name: names.strip_state_suffix(name, "RS"),
        [*stripped, *unchanged],
    )
    assert actual == [*stripped.values(), *unchanged]


def test_season_length_handles_leap_years_and_invalid_months_are_rejected(spark):
    assert apply_column_function(
        spark,
        "int",
        lambda year: dates.season_length(year, SUMMER_SEASON),
        [2023, 2024],
    ) == [182, 183]
    assert apply_column_function(
        spark, "int", lambda year: dates.season_length(year, WINTER_SEASON), [2024]
    ) == [153]
    with pytest.raises(ValueError, match="1 to 12"):
        Season(0, 13)
