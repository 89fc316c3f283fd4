"""Load of each site: vehicles plugged in at once, and how far even charging would lower the energy peak."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltspan.functions.parsing import minutes_between
from voltspan.operators.intervals import one_hour, one_microsecond


def site_peak_load(sessions: DataFrame) -> DataFrame:
    """Per location and calendar month: the most vehicles plugged in at one instant, since when, and for how long in all.

    A session counts from its start up to its end, in each month for its part there. Parts
    are cut at midnight, so the sweep over starts and ends runs day by day and a busy site
    spreads over many tasks; sessions that begin or end in the same second are added up
    before. ``connectors`` counts the exported pairs of charge box and connector, without
    pairs that lack one.
    """
    days = F.sequence(F.to_date("session_start"), F.to_date(F.col("session_end") - F.expr("INTERVAL 1 MICROSECOND")))
    parts = sessions.filter("session_end > session_start").select("location_name", "charge_box_id", "connector_id", "session_start", "session_end", F.explode(days).alias("day"))
    parts = parts.select(
        "location_name", "charge_box_id", "connector_id", "day", F.trunc("day", "month").alias("month_start"),
        F.greatest("session_start", F.col("day").cast("timestamp")).alias("begins"),
        F.least("session_end", F.date_add("day", 1).cast("timestamp")).alias("ends"),
    )
    month = ["location_name", "month_start"]
    hours = (F.unix_micros("ends") - F.unix_micros("begins")) / 3.6e9
    usage = parts.groupBy(*month).agg(F.sum(hours).alias("connected_hours"), F.count_distinct("charge_box_id", "connector_id").alias("connectors"))

    moves = F.array(F.struct(F.col("begins").alias("at"), F.lit(1).alias("change")), F.struct(F.col("ends").alias("at"), F.lit(-1).alias("change")))
    changes = parts.select(*month, "day", F.inline(moves)).groupBy(*month, "day", "at").agg(F.sum("change").alias("change"))
    in_day = Window.partitionBy(*month, "day").orderBy("at")
    levels = changes.withColumn("connected", F.sum("change").over(in_day)).withColumn("until", F.lead("at").over(in_day)).filter("until IS NOT NULL AND connected > 0")
    minutes = (F.unix_micros("until") - F.unix_micros("at")) / 6e7
    by_level = levels.groupBy(*month, "connected").agg(F.sum(minutes).alias("minutes"), F.min("at").alias("since"))
    peak = by_level.groupBy(*month).agg(F.max(F.struct("connected", "minutes", "since")).alias("peak"))
    return usage.join(peak, month).select(
        *month, F.col("peak.connected").cast("long").alias("peak_connected"), F.col("peak.since").alias("peak_start"),
        F.col("peak.minutes").alias("minutes_at_peak"), "connected_hours", "connectors",
    )


def managed_charging_potential(sessions: DataFrame) -> DataFrame:
    """Per location and calendar month: the hourly energy peak as charged and if each vehicle charged over its whole stay.

    As charged, a session's energy falls evenly on its charging time from the start on, cut
    at the end of the stay. ``shifted_kwh`` is what even charging takes out of the hours
    that had more before. Each session is expanded to its own hours, a week at most, and
    energies are summed per hour before the months are compared.
    """
    first, last = F.date_trunc("hour", "session_start"), F.date_trunc("hour", F.col("session_end") - one_microsecond())
    stay = F.col("actual_connected_duration_min")
    hours = sessions.filter("session_end > session_start").select(
        "location_name", "session_start", F.col("energy_provided_kwh").alias("_kwh"), stay.alias("_stay"),
        F.least("charge_duration_min", stay).alias("_charging"), F.explode(F.sequence(first, last, one_hour())).alias("hour_ts"),
    )
    begins = minutes_between(F.col("session_start"), F.col("hour_ts"))

    def in_hour(minutes: str) -> Column:
        """Energy in the hour if all of it is spread over the first ``minutes`` of the session."""
        overlap = F.least(F.col(minutes), begins + 60) - F.greatest(F.lit(0.0), begins)
        return F.col("_kwh") * F.greatest(F.lit(0.0), overlap) / F.col(minutes)

    loads = hours.groupBy("location_name", "hour_ts").agg(F.sum(in_hour("_charging")).alias("_at_once"), F.sum(in_hour("_stay")).alias("_managed"))
    peaks = loads.groupBy("location_name", F.trunc("hour_ts", "month").alias("month_start")).agg(
        F.max("_at_once").alias("peak_kwh_at_once"),
        F.max("_managed").alias("peak_kwh_managed"),
        F.sum(F.greatest(F.lit(0.0), F.col("_at_once") - F.col("_managed"))).alias("shifted_kwh"),
    )
    fall = F.try_divide(100 * (F.col("peak_kwh_at_once") - F.col("peak_kwh_managed")), F.col("peak_kwh_at_once"))
    return peaks.select("location_name", "month_start", "peak_kwh_at_once", "peak_kwh_managed", fall.alias("peak_reduction_pct"), "shifted_kwh")
