"""Alerts for periods of record low or high rainfall for a municipality and time of year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    month,
    row_number,
    unix_date,
    when,
    year,
)

from cropmart.tables import MEASURE_SUM_TYPE, Table

RAIN_ALERTS = Table(
    "rain_alerts",
    {
        "municipality_id": "bigint",
        "kind": "string",
        "first_date": "date",
        "last_date": "date",
        "extreme_mm": MEASURE_SUM_TYPE,
    },
    key=("municipality_id", "first_date"),
)


def rain_alerts(
    raw_weather: DataFrame, days: int = 30, min_years: int = 3
) -> DataFrame:
    """Find date ranges whose rolling rainfall over ``days`` is below or above all of that month's prior-year totals.

    A rolling total requires a value for every day, and an alert requires ``min_years`` of history. Duplicate days are
    aggregated before the shuffle, so a window holds one row per calendar day regardless of a municipality's row count.
    """
    valid_weather = raw_weather.dropna(
        subset=["municipality_id", "obs_date", "rain_mm"]
    )
    daily_rain = valid_weather.groupBy("municipality_id", "obs_date").agg(
        F.max("rain_mm").alias("rain_mm")
    )
    rolling_window = (
        Window.partitionBy("municipality_id")
        .orderBy(unix_date("obs_date"))
        .rangeBetween(1 - days, 0)
    )
    rolling_total = when(
        count("*").over(rolling_window) == days, F.sum("rain_mm").over(rolling_window)
    )
    totals = daily_rain.withColumn("total", rolling_total).filter("total IS NOT NULL")

    month_window = Window.partitionBy("municipality_id", month("obs_date")).orderBy(
        year("obs_date")
    )
    prior_years_window = month_window.rangeBetween(Window.unboundedPreceding, -1)
    alert_kind = (
        when(dense_rank().over(month_window) <= min_years, None)
        .when(col("total") < F.min("total").over(prior_years_window), "dry")
        .when(col("total") > F.max("total").over(prior_years_window), "wet")
    )
    flagged = totals.withColumn("kind", alert_kind).filter("kind IS NOT NULL")

    # Gaps and islands: date minus row number is constant across consecutive dates.
    kind_window = Window.partitionBy("municipality_id", "kind").orderBy("obs_date")
    island_id = unix_date("obs_date") - row_number().over(kind_window)
    islands = flagged.withColumn("run", island_id).groupBy(
        "municipality_id", "kind", "run"
    )
    return islands.agg(
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        when(col("kind") == "dry", F.min("total"))
        .otherwise(F.max("total"))
        .alias("extreme_mm"),
    ).drop("run")
