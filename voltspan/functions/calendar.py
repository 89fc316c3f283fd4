"""Calendar parts, cyclical encodings and observed public holidays."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Peak hours, inclusive, every day of the week.
PEAK_HOUR_RANGES = [(7, 10), (16, 20)]

# Core calendar feature columns.
CORE_CALENDAR_COLUMNS = [
    "hour",
    "day_of_week",
    "month",
    "quarter",
    "is_weekend",
    "is_peak_hour",
    "hour_sin",
    "hour_cos",
    "dow_sin",
    "dow_cos",
    "month_sin",
    "month_cos",
]
CALENDAR_COLUMNS = CORE_CALENDAR_COLUMNS[:4] + ["season"] + CORE_CALENDAR_COLUMNS[4:] + [
    "is_holiday",
    "is_holiday_or_weekend",
]

# Fixed-date public holidays (month, day, name); a Saturday date is observed on the
# Friday before and a Sunday date on the Monday after.
FIXED_HOLIDAYS = [
    (1, 1, "New Year's Day"),
    (6, 19, "Juneteenth National Independence Day"),
    (7, 4, "Independence Day"),
    (11, 11, "Veterans Day"),
    (12, 25, "Christmas Day"),
]
# Floating public holidays (month, weekday with Monday = 0, n-th occurrence or -1 for the last, name).
FLOATING_HOLIDAYS = [
    (1, 0, 3, "Birthday of Martin Luther King, Jr."),
    (2, 0, 3, "Washington's Birthday"),
    (5, 0, -1, "Memorial Day"),
    (9, 0, 1, "Labor Day"),
    (10, 0, 2, "Columbus Day"),
    (11, 3, 4, "Thanksgiving Day"),
]


def is_peak_hour(hour: Column) -> Column:
    cond = F.lit(False)
    for lo, hi in PEAK_HOUR_RANGES:
        cond = cond | hour.between(lo, hi)
    return cond.cast("int")


def cyclical(value: Column, period: int) -> tuple[Column, Column]:
    angle = value.cast("double") * F.lit(2 * math.pi / period)
    return F.sin(angle), F.cos(angle)


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Calendar columns of a timestamp, without holiday flags (Monday = 0)."""
    hour = F.hour(ts)
    dow = F.weekday(ts)
    month = F.month(ts)
    hour_sin, hour_cos = cyclical(hour, 24)
    dow_sin, dow_cos = cyclical(dow, 7)
    month_sin, month_cos = cyclical(month, 12)
    return {
        "hour": hour.cast("int"),
        "day_of_week": dow.cast("int"),
        "month": month.cast("int"),
        "quarter": F.quarter(ts).cast("int"),
        "season": (F.pmod(month, F.lit(12)) / 3).cast("int") + 1,
        "is_weekend": (dow >= 5).cast("int"),
        "is_peak_hour": is_peak_hour(hour),
        "hour_sin": hour_sin,
        "hour_cos": hour_cos,
        "dow_sin": dow_sin,
        "dow_cos": dow_cos,
        "month_sin": month_sin,
        "month_cos": month_cos,
    }


def _observed(day: Column) -> Column:
    dow = F.weekday(day)
    return F.when(dow == 5, F.date_sub(day, 1)).when(dow == 6, F.date_add(day, 1)).otherwise(day)


def _nth_weekday(year: Column, month: int, weekday: int, nth: int) -> Column:
    if nth > 0:
        first = F.make_date(year, F.lit(month), F.lit(1))
        offset = F.pmod(F.lit(weekday) - F.weekday(first), F.lit(7)) + 7 * (nth - 1)
        return F.date_add(first, offset.cast("int"))
    last = F.last_day(F.make_date(year, F.lit(month), F.lit(1)))
    return F.date_sub(last, F.pmod(F.weekday(last) - F.lit(weekday), F.lit(7)).cast("int"))


def observed_holidays(years: DataFrame) -> DataFrame:
    """Distinct observed holiday dates of the given years (column ``year``).

    An observed day may fall in the year before (Jan 1 on a Saturday).
    """
    y = F.col("year")
    entries = [F.struct(_observed(F.make_date(y, F.lit(m), F.lit(d))).alias("holiday_date"), F.lit(n).alias("holiday_name")) for m, d, n in FIXED_HOLIDAYS]
    entries += [
        F.struct(_nth_weekday(y, m, wd, nth).alias("holiday_date"), F.lit(n).alias("holiday_name"))
        for m, wd, nth, n in FLOATING_HOLIDAYS
    ]
    listed = years.select(F.inline(F.array(*entries)))
    return listed.groupBy("holiday_date").agg(F.min("holiday_name").alias("holiday_name"))


def panel_years(panel: DataFrame, ts_col: str = "hour_ts") -> DataFrame:
    return panel.select(F.year(ts_col).alias("year")).distinct()
