"""Stretches without sessions at stations that are usually in use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltspan.operators.intervals import one_hour
from voltspan.sources.raw_sessions import SERIES_KEYS

LEAST_EXPECTED = 5.0  # session starts that a silent stretch must have been expected to hold


def to_latest_hour(panel: DataFrame) -> DataFrame:
    """Hours of each series with demand and starts, continued with zeros up to the panel's latest hour."""
    latest = panel.select(F.max("hour_ts")).scalar()
    ends = panel.groupBy(*SERIES_KEYS).agg(F.max("hour_ts").alias("_end")).withColumn("_latest", latest)
    missing = F.when(F.col("_end") < F.col("_latest"), F.sequence(F.col("_end") + one_hour(), F.col("_latest"), one_hour()))
    after = ends.select(*SERIES_KEYS, F.explode(missing).alias("hour_ts"), F.lit(0).cast("long").alias("session_count"), F.lit(0).cast("long").alias("session_starts"))
    return panel.select(*after.columns).unionByName(after)


def silent_stretches(panel: DataFrame, least_expected: float = LEAST_EXPECTED) -> DataFrame:
    """Longest runs of hours without a running session in which ``least_expected`` or more starts were usual.

    Usual for an hour is the series' mean number of starts at that weekday and hour of day,
    silent hours included. All steps share one partitioning by series, and a series holds
    one row per hour, however many sessions it has.
    """
    series = Window.partitionBy(*SERIES_KEYS).orderBy("hour_ts")
    slot = Window.partitionBy(*SERIES_KEYS, "_weekday", "_hour")
    # repartition() lets the weekly slots, the order of hours and the stretches use the same exchange.
    hours = to_latest_hour(panel).repartition(*SERIES_KEYS).withColumns({"_weekday": F.weekday("hour_ts"), "_hour": F.hour("hour_ts")})
    usual = hours.withColumn("_usual", F.avg("session_starts").over(slot))
    busy_before = F.sum((F.col("session_count") > 0).cast("long")).over(series)
    stretches = (
        usual.withColumns({"_stretch": busy_before, "_latest": F.lead("hour_ts").over(series).isNull()})
        .filter("session_count = 0")
        .groupBy(*SERIES_KEYS, "_stretch")
        .agg(
            F.min("hour_ts").alias("silent_from"),
            (F.max("hour_ts") + one_hour()).alias("silent_until"),
            F.count(F.lit(1)).alias("hours"),
            F.sum("_usual").alias("expected_starts"),
            F.max("_latest").alias("ongoing"),
        )
    )
    return stretches.filter(F.round("expected_starts", 6) >= least_expected).drop("_stretch")
