"""Text-to-value expressions for raw session exports.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen; invalid text becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
SECONDS_PER_DAY = 86_400

# A plain decimal number: optional sign, digits with an optional fraction, no exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
MONTH_DAY_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_DATE_OPTIONAL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$"
WHITE_SPACE = " \t\n\x0b\f\r"
CLOCK_DURATION = r"^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])$"


def strip_edges(col: Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def plain_number(col: Column) -> Column:
    """Double value of text that is a plain decimal number after trimming, else NULL."""
    text = strip_edges(col)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def session_date(col: Column) -> Column:
    """Midnight (or the given time) of a date text: M/d/yyyy first, then ISO."""
    text = strip_edges(col)
    month, day = F.substring_index(text, "/", 1), F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    # Casting a rearranged text is several times faster than parsing it by a pattern.
    month_day_year = F.when(text.rlike(MONTH_DAY_YEAR), F.concat_ws("-", F.right(text, F.lit(4)), month, day).try_cast("date").cast("timestamp"))
    iso = F.when(text.rlike(ISO_DATE_OPTIONAL_TIME), text.try_cast("timestamp"))
    return F.coalesce(month_day_year, iso)


def clock_seconds(col: Column) -> Column:
    """Seconds after midnight of an H:MM:SS or HH:MM:SS text (hours may exceed 23)."""
    text = strip_edges(col)
    hours, minutes, seconds = F.substring_index(text, ":", 1), F.substring(text, -5, 2), F.right(text, F.lit(2))
    return F.when(text.rlike(CLOCK_DURATION), hours.cast("long") * 3600 + minutes.cast("long") * 60 + seconds.cast("long"))


def plus_seconds(ts: Column, seconds: Column) -> Column:
    """Timestamp shifted by a whole number of seconds."""
    return F.timestamp_micros(F.unix_micros(ts) + seconds.cast("long") * F.lit(MICROS_PER_SECOND).cast("long"))


def minutes_between(start: Column, end: Column) -> Column:
    """Elapsed minutes from start to end, as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_MINUTE))


def blank_to_null(col: Column, extra_tokens: tuple[str, ...] = ("nan",)) -> Column:
    """Trimmed text, with the empty string and the given tokens turned into NULL."""
    text = strip_edges(col)
    return F.when((text == "") | text.isin(*extra_tokens), F.lit(None).cast("string")).otherwise(text)
