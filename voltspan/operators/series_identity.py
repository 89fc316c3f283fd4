"""Which exported station names stand for the same station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltspan.functions.parsing import strip_edges
from voltspan.operators.components import connected_components
from voltspan.session import materialize
from voltspan.sources.raw_sessions import SERIES_KEYS


def loose_name(col: Column) -> Column:
    """A name in lower case with every run of white space as one space."""
    return F.lower(F.regexp_replace(col, r"\s+", " "))


def series_identity(sessions: DataFrame) -> DataFrame:
    """Map each (station, location) spelling to the spelling of its series with most sessions.

    Within a location, spellings are one series if their names differ only in case and
    white space or if a charge box occurs with both, directly or through other spellings.
    Every spelling is tied to the smallest one that shares its name or box, so a box that
    was renamed often makes no pairs of all its names. Sessions are counted per spelling
    and box first; only those counts are shuffled again.
    """
    box = F.nullif(strip_edges(F.col("charge_box_id")), F.lit("")).alias("_box")
    counts = materialize(sessions.groupBy(*SERIES_KEYS, box).agg(F.count(F.lit(1)).alias("sessions")), "spelling-boxes")
    totals = counts.groupBy(*SERIES_KEYS).agg(F.sum("sessions").alias("sessions"))
    spellings = materialize(totals.withColumn("_node", F.monotonically_increasing_id()), "spellings")

    site = loose_name(F.col("location_name")).alias("_site")
    names = spellings.select("_node", site, F.lit("name").alias("kind"), loose_name(F.col("station_name")).alias("mark"))
    boxes = counts.filter("_box IS NOT NULL").join(spellings.select(*SERIES_KEYS, "_node"), SERIES_KEYS)
    marked = names.unionByName(boxes.select("_node", site, F.lit("box").alias("kind"), F.col("_box").alias("mark")))
    shared = marked.groupBy("_site", "kind", "mark").agg(F.min("_node").alias("b"))
    edges = marked.join(shared, ["_site", "kind", "mark"]).select(F.col("_node").alias("a"), "b")

    roots = connected_components(edges).withColumnRenamed("node", "_node")
    rooted = spellings.join(roots, "_node", "left").withColumn("root", F.coalesce("root", "_node"))
    first = F.min(F.struct((-F.col("sessions")).alias("_most"), *SERIES_KEYS))
    series = rooted.groupBy("root").agg(first.alias("_first"), F.count(F.lit(1)).alias("series_spellings"))
    return rooted.join(series, "root").select(
        *SERIES_KEYS, "sessions", *[F.col(f"_first.{c}").alias(f"series_{c}") for c in SERIES_KEYS], "series_spellings"
    )
