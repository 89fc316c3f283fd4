"""Interval expansion: sessions to hourly slices, observed station-hours and the dense panel.

The range join "session overlaps hour" is written as an explode over each
session's own hour sequence (a week at most), so it never compares sessions with
hours. Hour aggregation shuffles on (series, hour), which spreads even the
busiest station over many tasks. Densifying then shuffles the much smaller
aggregate by series only and fills gaps with a ``lead`` + ``explode``: no
grid-to-observed join, and the panel leaves that step already partitioned by
series for the feature windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltspan.functions.parsing import MICROS_PER_MINUTE
from voltspan.sources.raw_sessions import SERIES_KEYS



def one_hour():
    return F.expr("INTERVAL 1 HOUR")


def one_microsecond():
    return F.expr("INTERVAL 0.000001 SECOND")


PANEL_MEASURES = ["session_count", "session_starts", "total_energy_kwh", "occupied_minutes", "avg_duration_min"]
PANEL_COLUMNS = SERIES_KEYS + ["hour_ts"] + PANEL_MEASURES + ["occupancy_rate_proxy"]


def session_hour_slices(sessions: DataFrame) -> DataFrame:
    """One row per session and clock hour it overlaps, with overlap minutes and prorated energy.

    Hours run from floor_hour(start) to floor_hour(end - 1 microsecond), so an
    end exactly on the hour does not touch that hour. Energy is spread evenly
    over the elapsed connected time.
    """
    first_hour = F.date_trunc("hour", F.col("session_start"))
    last_hour = F.date_trunc("hour", F.col("session_end") - one_microsecond())
    expanded = sessions.filter(F.col("session_end") > F.col("session_start")).select(
        *SERIES_KEYS,
        "session_start",
        "session_end",
        "energy_provided_kwh",
        "actual_connected_duration_min",
        "charge_duration_min",
        first_hour.alias("_first_hour"),
        F.explode(F.sequence(first_hour, last_hour, one_hour())).alias("hour_ts"),
    )
    hour, start, end = (F.unix_micros(c) for c in ("hour_ts", "session_start", "session_end"))
    overlap = (F.least(end, hour + F.lit(60 * MICROS_PER_MINUTE)) - F.greatest(start, hour)) / F.lit(float(MICROS_PER_MINUTE))
    return expanded.select(
        *SERIES_KEYS,
        "hour_ts",
        "session_start",
        "session_end",
        overlap.alias("overlap_minutes"),
        (F.col("energy_provided_kwh") * overlap / F.col("actual_connected_duration_min")).alias("energy_kwh"),
        (F.col("hour_ts") == F.col("_first_hour")).cast("int").alias("is_start_hour"),
        "charge_duration_min",
    )


def observed_station_hours(slices: DataFrame) -> DataFrame:
    """Demand per (station, location, hour) for hours some session touches."""
    return slices.groupBy(*SERIES_KEYS, "hour_ts").agg(
        F.count(F.lit(1)).alias("session_count"),
        F.sum("is_start_hour").cast("long").alias("session_starts"),
        F.sum("energy_kwh").alias("total_energy_kwh"),
        F.sum("overlap_minutes").alias("occupied_minutes"),
        F.avg("charge_duration_min").alias("avg_duration_min"),
    )


def densify_hours(observed: DataFrame) -> DataFrame:
    """Fill each series' hours between its first and last observed hour with zero rows.

    Each observed row emits itself plus the empty hours up to the next observed
    hour of its series, so the output is gap-free and keeps the series partitioning.
    """
    by_series = Window.partitionBy(*SERIES_KEYS).orderBy("hour_ts")
    with_next = observed.withColumn("_next_hour", F.lead("hour_ts").over(by_series))
    last_fill = F.coalesce(F.col("_next_hour") - one_hour(), F.col("hour_ts"))
    filled = with_next.select(
        *SERIES_KEYS,
        F.col("hour_ts").alias("_observed_hour"),
        *PANEL_MEASURES,
        F.explode(F.sequence(F.col("hour_ts"), last_fill, one_hour())).alias("hour_ts"),
    )
    is_observed = F.col("hour_ts") == F.col("_observed_hour")
    zero = {"session_count": F.lit(0).cast("long"), "session_starts": F.lit(0).cast("long")}
    return filled.select(
        *SERIES_KEYS,
        "hour_ts",
        *[F.when(is_observed, F.col(m)).otherwise(zero.get(m, F.lit(0.0))).alias(m) for m in PANEL_MEASURES],
    )


def station_hour_panel(observed: DataFrame) -> DataFrame:
    """Dense hourly panel per series with the occupancy proxy (occupied minutes / 60, may exceed 1)."""
    dense = densify_hours(observed)
    return dense.withColumn("occupancy_rate_proxy", F.col("occupied_minutes") / F.lit(60.0))


def panel_from_sessions(sessions: DataFrame) -> DataFrame:
    """Clean sessions to the dense station-hour panel."""
    return station_hour_panel(observed_station_hours(session_hour_slices(sessions)))


def system_hourly_series(panel: DataFrame) -> DataFrame:
    """Network totals per hour present in the panel."""
    return panel.groupBy("hour_ts").agg(
        F.sum("session_count").cast("long").alias("global_session_count"),
        F.sum("total_energy_kwh").alias("global_energy_kwh"),
        F.count(F.lit(1)).alias("series_present"),
    )
