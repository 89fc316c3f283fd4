"""Session cleaning: de-duplication, parsing, key normalisation and plausibility checks.

The job works on *distinct* export lines with their copy count. Grouping on all
fifteen columns is one shuffle with map-side combining, so even a line repeated
millions of times costs one partial-aggregate row per task. Every later stage
(parsing, rejection, reports) runs once per distinct line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltspan.functions.parsing import (
    SECONDS_PER_DAY,
    blank_to_null,
    clock_seconds,
    minutes_between,
    plain_number,
    plus_seconds,
    session_date,
)
from voltspan.sources.raw_sessions import MEASURE_COLUMNS, SERIES_KEYS, SESSION_COLUMNS

MAX_CONNECTED_MINUTES = 10_080.0  # one week
MIN_CONNECTED_MINUTES = 1.0

REASON_DUPLICATE = "duplicate"
REASON_MISSING = "missing"
REASON_INVALID = "invalid"

CLEAN_COLUMNS = SESSION_COLUMNS + [
    "session_start",
    "session_end",
    "parsed_overnight_session",
    "actual_connected_duration_min",
]

# Rows whose copies are expanded per output task when quarantining repeats.
DUPLICATE_CHUNK_ROWS = 10_000


def distinct_lines(raw: DataFrame, *extra) -> DataFrame:
    """Distinct export lines with ``copies``, the number of equal lines (NULL equals NULL).

    ``extra`` aggregates (for example the first landing time) are kept per line.
    """
    return raw.groupBy(*SESSION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"), *extra)


def session_times(date: Column, connected: Column, disconnected: Column) -> tuple[Column, Column, Column]:
    """(session_start, session_end, parsed_overnight_session) from date and clock texts.

    Clock texts are durations added to the date; an end at or before the start
    moves to the next day (equal clock times give a 24-hour session).
    """
    day = session_date(date)
    return times_from_parts(day, clock_seconds(connected), clock_seconds(disconnected))


def times_from_parts(day: Column, connected_seconds: Column, disconnected_seconds: Column):
    start = plus_seconds(day, connected_seconds)
    end_same_day = plus_seconds(day, disconnected_seconds)
    overnight = start.isNotNull() & end_same_day.isNotNull() & (end_same_day <= start)
    end = F.when(overnight, plus_seconds(end_same_day, F.lit(SECONDS_PER_DAY))).otherwise(end_same_day)
    return start, end, overnight.cast("int")


def _with_time_parts(df: DataFrame) -> DataFrame:
    """Parse the date and clock texts once into separate columns (keeps generated code small)."""
    return df.withColumns(
        {
            "_day": session_date(F.col("date")),
            "_connected_s": clock_seconds(F.col("connected_time")),
            "_disconnected_s": clock_seconds(F.col("disconnected_time")),
        }
    )


def _times_from_part_columns() -> tuple[Column, Column, Column]:
    return times_from_parts(F.col("_day"), F.col("_connected_s"), F.col("_disconnected_s"))


def with_session_times(df: DataFrame) -> DataFrame:
    start, end, overnight = _times_from_part_columns()
    parted = _with_time_parts(df)
    return parted.withColumns(
        {"session_start": start, "session_end": end, "parsed_overnight_session": overnight}
    ).drop("_day", "_connected_s", "_disconnected_s")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Coerce measures, normalise keys, parse times and tag each line with its reject reason.

    ``reject_reason`` is NULL for clean lines, ``missing`` for a NULL timestamp,
    key or measure, and ``invalid`` for a failed plausibility check. The raw
    texts of keys and measures are kept in ``raw_*`` columns for quarantine.
    """
    start, end, overnight = _times_from_part_columns()
    parted = _with_time_parts(lines).select(
        *[F.col(c).alias(f"raw_{c}") for c in SERIES_KEYS + MEASURE_COLUMNS],
        *[c for c in lines.columns if c not in SERIES_KEYS + MEASURE_COLUMNS],
        *[blank_to_null(F.col(c)).alias(c) for c in SERIES_KEYS],
        *[plain_number(F.col(c)).alias(c) for c in MEASURE_COLUMNS],
        "_day",
        "_connected_s",
        "_disconnected_s",
    )
    timed = parted.select(
        "*",
        start.alias("session_start"),
        end.alias("session_end"),
        overnight.alias("parsed_overnight_session"),
    ).drop("_day", "_connected_s", "_disconnected_s")
    parsed = timed.withColumn(
        "actual_connected_duration_min", minutes_between(F.col("session_start"), F.col("session_end"))
    )
    complete = F.lit(True)
    for c in ["session_start", "session_end", *SERIES_KEYS, *MEASURE_COLUMNS]:
        complete = complete & F.col(c).isNotNull()
    plausible = (
        (F.col("session_end") > F.col("session_start"))
        & (F.col("energy_provided_kwh") >= 0)
        & (F.col("charge_duration_min") > 0)
        & (F.col("connected_duration_min") > 0)
        & (F.col("connected_duration_min") >= F.col("charge_duration_min"))
        & F.col("actual_connected_duration_min").between(MIN_CONNECTED_MINUTES, MAX_CONNECTED_MINUTES)
    )
    reason = F.when(~complete, F.lit(REASON_MISSING)).when(~plausible, F.lit(REASON_INVALID))
    return parse_boundary(parsed.withColumn("reject_reason", reason))


def parse_boundary(df: DataFrame) -> DataFrame:
    """Emit each row through a one-element generator.

    Later filters then refer to generator outputs, so Catalyst evaluates the
    parse once per line in a projection with shared subexpressions instead of
    inlining the whole parse tree into every filter condition.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


@dataclass
class CleaningResult:
    """Lazy outputs of the cleaning job, all derived from one parsed line table."""

    lines: DataFrame  # distinct lines with copies, parsed values and reject_reason

    @property
    def clean(self) -> DataFrame:
        """Clean sessions: one row per distinct kept line, standard columns first."""
        return self.lines.filter(F.col("reject_reason").isNull()).select(*CLEAN_COLUMNS)

    def report(self) -> DataFrame:
        return cleaning_report(self.lines)

    def rejected(self) -> DataFrame:
        return rejected_lines(self.lines)

    def rejects_by_station(self) -> DataFrame:
        return rejects_by_station(self.lines)


def clean_sessions(raw: DataFrame, *extra) -> CleaningResult:
    """Run the cleaning stages over a raw export (text columns, missing tokens already NULL)."""
    return CleaningResult(parse_lines(distinct_lines(raw, *extra)))


def _count_where(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("long")


def cleaning_report(lines: DataFrame) -> DataFrame:
    """One-row funnel: input, duplicate, missing, invalid and clean counts, overnight share, start range."""
    reason = F.col("reject_reason")
    clean = reason.isNull()
    agg = lines.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("input_rows"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("duplicates_removed"),
        _count_where(reason == REASON_MISSING).alias("missing_removed"),
        _count_where(reason == REASON_INVALID).alias("invalid_physical_sessions_removed"),
        _count_where(clean).alias("clean_rows"),
        _count_where(clean & (F.col("parsed_overnight_session") == 1)).alias("overnight_sessions"),
        F.min(F.when(clean, F.col("session_start"))).alias("session_start_min"),
        F.max(F.when(clean, F.col("session_start"))).alias("session_start_max"),
    )
    return agg.select(
        "input_rows",
        "duplicates_removed",
        "missing_removed",
        "invalid_physical_sessions_removed",
        "clean_rows",
        "overnight_sessions",
        F.try_divide(F.col("overnight_sessions").cast("double"), F.nullif(F.col("clean_rows"), F.lit(0))).alias(
            "overnight_session_fraction"
        ),
        "session_start_min",
        "session_start_max",
    )


def _raw_text_columns() -> list[Column]:
    return [
        (F.col(f"raw_{c}") if c in SERIES_KEYS + MEASURE_COLUMNS else F.col(c)).alias(c) for c in SESSION_COLUMNS
    ]


def rejected_lines(lines: DataFrame, chunk_rows: int = DUPLICATE_CHUNK_ROWS) -> DataFrame:
    """Every dropped export line (raw text) with the first stage that dropped it.

    A line with n copies yields n - 1 ``duplicate`` rows. The copies are first
    split into chunks of at most ``chunk_rows`` and spread over tasks before they
    are expanded, so a line repeated a billion times never lands in one task.
    """
    raw_cols = _raw_text_columns()
    dropped = lines.filter(F.col("reject_reason").isNotNull()).select(*raw_cols, F.col("reject_reason"))
    repeats = lines.filter(F.col("copies") > 1).select(*raw_cols, (F.col("copies") - 1).alias("extra"))
    chunks = repeats.select(
        *SESSION_COLUMNS,
        F.col("extra"),
        F.explode(F.sequence(F.lit(0), F.floor((F.col("extra") - 1) / chunk_rows).cast("long"))).alias("chunk"),
    )
    spread = chunks.repartition("chunk", *SESSION_COLUMNS[:3])
    copies = spread.select(
        *SESSION_COLUMNS,
        F.explode(
            F.sequence(
                F.lit(1),
                F.least(F.lit(chunk_rows).cast("long"), F.col("extra") - F.col("chunk") * chunk_rows),
            )
        ).alias("_copy"),
    ).select(*SESSION_COLUMNS, F.lit(REASON_DUPLICATE).alias("reject_reason"))
    return copies.unionByName(dropped)


def raw_key_group(col: str) -> Column:
    """Series key as a raw line groups on it: edge white space removed, '' and 'nan' NULL."""
    return blank_to_null(F.col(f"raw_{col}")).alias(col)


def rejects_by_station(lines: DataFrame) -> DataFrame:
    """Cleaning funnel per (trimmed raw) station and location; NULL keys form their own group."""
    reason = F.col("reject_reason")
    return lines.groupBy(raw_key_group("station_name"), raw_key_group("location_name")).agg(
        F.sum("copies").cast("long").alias("input_rows"),
        F.sum(F.col("copies") - 1).cast("long").alias("duplicate_rows"),
        _count_where(reason == REASON_MISSING).alias("missing_rows"),
        _count_where(reason == REASON_INVALID).alias("invalid_rows"),
        _count_where(reason.isNull()).alias("clean_rows"),
    )


def session_time_rows(raw: DataFrame) -> DataFrame:
    """Per raw row (repeats kept): the date and clock texts with parsed start, end and overnight flag."""
    return with_session_times(raw.select("date", "connected_time", "disconnected_time"))
