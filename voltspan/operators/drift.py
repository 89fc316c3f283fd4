"""Whether the feature values that scoring requests send are like those the models were trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltspan.operators.quantiles import finite

DIGITS = 6
BINS = 1024


def _long(rows: DataFrame, features: list[str], own: str, other: str) -> DataFrame:
    """(feature, v, counts of the two sides) of every value."""
    present = [f for f in features if f in rows.columns]
    if not present:
        return rows.sparkSession.createDataFrame([], f"feature string, v double, {own} long, {other} long")
    # Adding zero makes -0.0 equal to 0.0.
    cells = [F.struct(F.lit(f).alias("feature"), (F.round(finite(F.col(f)), DIGITS) + F.lit(0.0)).alias("v")) for f in present]
    listed = rows.select(F.inline(F.array(*cells))).filter("v IS NOT NULL")
    return listed.groupBy("feature", "v").agg(F.count(F.lit(1)).alias(own)).withColumn(other, F.lit(0).cast("long"))


def distribution_gaps(values: DataFrame) -> DataFrame:
    """(feature, ks_distance): the greatest gap between the shares of both sides' values up to any value.

    ``values`` has a row per feature and value with its count in ``train`` and ``request``.
    Each feature's range is cut into bins whose totals are summed up first, so that running
    counts are only taken within bins and no task gathers a feature. NULL if a side is empty.
    """
    feature = Window.partitionBy("feature")
    ranges = values.groupBy("feature").agg(F.min("v").alias("low"), F.max("v").alias("high"), F.sum("train").alias("trained"), F.sum("request").alias("requested"))
    width = (F.col("high") - F.col("low")) / BINS
    # One row per feature.
    binned = values.join(F.broadcast(ranges), "feature").withColumn("bin", F.when(width > 0, F.least(F.floor((F.col("v") - F.col("low")) / width), F.lit(BINS))).otherwise(F.lit(0)))
    totals = binned.groupBy("feature", "bin").agg(F.sum("train").alias("t"), F.sum("request").alias("r"))
    earlier = feature.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before")
    # At most a thousand rows per feature.
    placed = binned.join(F.broadcast(totals.select("feature", "bin", before("t"), before("r"))), ["feature", "bin"])
    within = Window.partitionBy("feature", "bin").orderBy("v")
    share = lambda count, passed, total: F.try_divide(F.col(passed) + F.sum(count).over(within), F.nullif(total, F.lit(0)))
    gap: Column = F.abs(share("train", "t_before", F.col("trained")) - share("request", "r_before", F.col("requested")))
    return placed.select("feature", gap.alias("gap")).groupBy("feature").agg(F.max("gap").alias("ks_distance"))


def input_drift(train: DataFrame, requests: DataFrame, features: list[str]) -> DataFrame:
    """One row per feature: how many values both sides have, how often requests lack it, both means and the distance.

    Rows of ``requests`` are those whose payload could be read. Values are rounded to six
    decimals. A feature that the training rows lack has no values there.
    """
    counts = _long(train, features, "train", "request").unionByName(_long(requests, features, "request", "train"))
    values = counts.groupBy("feature", "v").agg(F.sum("train").alias("train"), F.sum("request").alias("request"))
    mean = lambda side: F.try_divide(F.sum(F.col("v") * F.col(side)), F.nullif(F.sum(side), F.lit(0)).cast("double"))
    stats = values.groupBy("feature").agg(F.sum("train").alias("train_values"), F.sum("request").alias("request_values"), mean("train").alias("train_mean"), mean("request").alias("request_mean"))
    names = train.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    sent = requests.select(F.count(F.lit(1))).scalar()
    joined = names.join(stats, "feature", "left").join(distribution_gaps(values), "feature", "left")
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    missing = F.try_divide(100.0 * (sent - number("request_values")), F.nullif(sent, F.lit(0)).cast("double"))
    return joined.select("feature", number("train_values").alias("train_values"), number("request_values").alias("request_values"), missing.alias("missing_pct"), "train_mean", "request_mean", "ks_distance")
