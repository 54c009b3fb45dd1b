"""Expressions for seasons, harvest months and tumbling windows. All are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    coalesce,
    date_from_unix_date,
    datediff,
    lit,
    make_date,
    pmod,
    substring,
    timestamp_micros,
    unix_micros,
    when,
)

from cropmart.domain import Season


def iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-mm-dd`` date, or return null. A plain cast would also accept ``2020`` and ``2020-1-5``."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def iso_date_prefix(text: Column) -> Column:
    """Parse the date prefix of a timestamp string. The offset is ignored, as applying it could change the month."""
    return iso_date(substring(text, 1, 10))


def in_season(date: Column, season: Season) -> Column:
    return F.month(date).isin(season.months)


def season_year(date: Column, season: Season) -> Column:
    """Return the year label of the season containing an in-season date."""
    if not season.crosses_new_year:
        return F.year(date)
    return F.year(date) + (F.month(date) >= season.first_month).cast("int")


def season_length(year: Column, season: Season) -> Column:
    """Return the number of days in the season labelled ``year``."""
    start = make_date(
        year - int(season.crosses_new_year), lit(season.first_month), lit(1)
    )
    return datediff(add_months(start, len(season.months)), start)


def harvest_month(crop_code: Column, harvest_months: Mapping[int, int]) -> Column:
    """Return a crop's harvest month, or null if the crop is not in ``harvest_months``."""
    months = [when(crop_code == code, month) for code, month in harvest_months.items()]
    return coalesce(*months, lit(None).cast("int"))


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def tumbling_window_index(ts: Column, duration: timedelta) -> Column:
    """Return the index, counted from the epoch, of the tumbling window of ``duration`` that contains ``ts``."""
    ts_micros = unix_micros(ts)
    window_micros = lit(to_micros(duration))
    return call_function(
        "div", ts_micros - pmod(ts_micros, window_micros), window_micros
    )


def tumbling_window_start(ts: Column, duration: timedelta) -> Column:
    return timestamp_micros(tumbling_window_index(ts, duration) * to_micros(duration))


def utc_date(ts: Column) -> Column:
    return date_from_unix_date(tumbling_window_index(ts, timedelta(days=1)).cast("int"))
