"""Profiles and summaries of the raw export and the hourly panel.

Column profiles unpivot the table into (column, value) pairs and aggregate
value counts with map-side combining; no column's values are ever gathered in
one task. Exact percentiles run over (value, frequency) pairs, whose number is
bounded by the measures' recorded resolution rather than by the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltspan.functions.parsing import plain_number
from voltspan.operators.quantiles import exact_quantiles
from voltspan.sources.raw_sessions import MEASURE_COLUMNS, SERIES_KEYS, SESSION_COLUMNS

DAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]  # English weekday abbreviations, Monday first


def schema_profile(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per column: position, type, missing share (5 decimals) and table-level counts.

    ``lines`` holds the distinct rows with their ``copies`` count, so row count,
    NULL counts and the duplicate count come from one pass over it.
    """
    columns = raw.columns
    types = dict(raw.dtypes)
    agg = lines.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("copies"))), F.lit(0)).alias(f"n{i}") for i, c in enumerate(columns)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i).alias("column_position"),
                F.lit(types[c]).alias("data_type"),
                F.col(f"n{i}").alias("nulls"),
            )
            for i, c in enumerate(columns)
        ]
    )
    exploded = agg.select("row_count", "distinct_rows", F.inline(entries))
    return exploded.select(
        "column_name",
        F.col("column_position").cast("int"),
        "data_type",
        F.when(F.col("row_count") == 0, F.lit(0.0))
        .otherwise(F.bround(F.col("nulls") / F.col("row_count"), 5))
        .alias("missing_fraction"),
        "row_count",
        F.lit(len(columns)).cast("int").alias("column_count"),
        (F.col("row_count") - F.col("distinct_rows")).alias("duplicate_rows"),
    )


def _long_values(raw: DataFrame) -> DataFrame:
    """(column_name, value) pairs for every cell."""
    return raw.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in raw.columns]))
    )


def column_profile(raw: DataFrame, numeric_columns: list[str] = MEASURE_COLUMNS) -> DataFrame:
    """Counts, distinct values, most frequent text and numeric statistics per column."""
    counts = _long_values(raw).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    present = counts.filter(F.col("value").isNotNull())
    per_column = present.groupBy("column_name").agg(
        F.sum("n").alias("non_null_count"),
        F.count(F.lit(1)).alias("distinct_count"),
        F.max("n").alias("top_count"),
    )
    top = (
        present.join(per_column.select("column_name", F.col("top_count").alias("n")), ["column_name", "n"])
        .groupBy("column_name")
        .agg(F.min("value").alias("top_value"))
    )
    numeric = (
        counts.filter(F.col("column_name").isin(*numeric_columns))
        .select("column_name", plain_number(F.col("value")).alias("x"), "n")
        .filter(F.col("x").isNotNull())
        .groupBy("column_name", "x")
        .agg(F.sum("n").alias("n"))
    )
    weighted = numeric.groupBy("column_name").agg(
        F.sum("n").alias("_k"),
        F.sum(F.col("x") * F.col("n")).alias("_s1"),
        F.sum(F.col("x") * F.col("x") * F.col("n")).alias("_s2"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
        F.percentile(F.col("x"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("n")).alias("_q"),
    )
    mean = F.col("_s1") / F.col("_k")
    # Sample variance from centred moments of the (value, count) table.
    centred = numeric.join(weighted.select("column_name", (F.col("_s1") / F.col("_k")).alias("_m")), "column_name")
    spread = centred.groupBy("column_name").agg(
        F.sum(F.col("n") * (F.col("x") - F.col("_m")) * (F.col("x") - F.col("_m"))).alias("_ss")
    )
    stats = weighted.join(spread, "column_name").select(
        "column_name",
        mean.alias("mean"),
        F.when(F.col("_k") >= 2, F.sqrt(F.col("_ss") / (F.col("_k") - 1))).alias("std"),
        "min",
        F.col("_q").getItem(0).alias("p25"),
        F.col("_q").getItem(1).alias("p50"),
        F.col("_q").getItem(2).alias("p75"),
        "max",
    )
    names = raw.sparkSession.createDataFrame([(c, i) for i, c in enumerate(raw.columns)], "column_name string, _pos int")
    return (
        names.join(per_column, "column_name", "left")
        .join(top, "column_name", "left")
        .join(stats, "column_name", "left")
        .orderBy("_pos")
        .select(
            "column_name",
            F.coalesce(F.col("non_null_count"), F.lit(0)).cast("long").alias("non_null_count"),
            F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"),
            F.when(F.col("top_count").isNotNull(), F.col("top_value")).alias("top_value"),
            F.col("top_count").cast("long").alias("top_count"),
            "mean",
            "std",
            "min",
            "p25",
            "p50",
            "p75",
            "max",
        )
    )


def monthly_session_counts(timed: DataFrame) -> DataFrame:
    """Rows per start month from the first to the last month with a start; empty months are 0."""
    months = timed.filter(F.col("session_start").isNotNull()).groupBy(
        F.trunc(F.to_date("session_start"), "month").alias("month_start")
    ).agg(F.count(F.lit(1)).alias("sessions"))
    span = months.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    grid = span.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    return grid.join(months, "month_start", "left").select(
        "month_start", F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions")
    )


def panel_summary(panel: DataFrame) -> DataFrame:
    """One-row summary of the panel."""
    return panel.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("station_name").alias("stations"),
        F.count_distinct("location_name").alias("locations"),
        F.count_distinct("hour_ts").alias("hours"),
        F.min("hour_ts").alias("start"),
        F.max("hour_ts").alias("end"),
        F.avg("session_count").alias("target_mean"),
        F.avg((F.col("session_count") == 0).cast("double")).alias("target_zero_fraction"),
        F.avg((F.col("total_energy_kwh") == 0).cast("double")).alias("energy_zero_fraction"),
        F.sum("session_count").cast("long").alias("total_session_hours"),
        F.sum("total_energy_kwh").alias("total_energy_kwh"),
    )


def panel_key_check(panel: DataFrame, keys: list[str] = SERIES_KEYS + ["hour_ts"]) -> DataFrame:
    """surplus_rows = rows beyond one per key; passed when 0."""
    per_key = panel.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("surplus_rows")).select(
        "surplus_rows", (F.col("surplus_rows") == 0).alias("passed")
    )


def assert_unique_panel(panel: DataFrame) -> None:
    """Stop a job when the panel key is not unique."""
    check = panel_key_check(panel).first()
    if not check["passed"]:
        raise ValueError(f"panel key is not unique: {check['surplus_rows']} surplus rows")


def target_histograms(panel: DataFrame, energy_bins: int = 40, cap_quantile: float = 0.99) -> DataFrame:
    """Unit bins of session_count; equal bins of positive energy capped at its 99th percentile."""
    counts = panel.groupBy("session_count").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("session_count").alias("target"),
        F.col("session_count").cast("int").alias("bin"),
        F.col("session_count").cast("double").alias("bin_low"),
        (F.col("session_count") + 1).cast("double").alias("bin_high"),
        "rows",
    )
    positive = panel.filter(F.col("total_energy_kwh") > 0).select(F.col("total_energy_kwh").alias("e"))
    value_counts = positive.groupBy("e").agg(F.count(F.lit(1)).alias("n"))
    cap = exact_quantiles(positive, ["e"], cap_quantile).select("value").scalar()
    bounds = positive.agg(F.min("e").alias("lo")).select("lo", cap.alias("cap"))
    width = (F.col("cap") - F.col("lo")) / energy_bins
    capped = F.least(F.col("e"), F.col("cap"))
    raw_bin = F.when(width > 0, F.floor((capped - F.col("lo")) / width) + 1).otherwise(F.lit(energy_bins))
    binned = (
        value_counts.join(F.broadcast(bounds), how="cross")
        .select(F.least(raw_bin, F.lit(energy_bins)).cast("int").alias("bin"), "n")
        .groupBy("bin")
        .agg(F.sum("n").alias("rows"))
    )
    grid = bounds.filter(F.col("lo").isNotNull()).select(
        "lo", "cap", F.explode(F.sequence(F.lit(1), F.lit(energy_bins))).alias("bin")
    )
    edge_width = (F.col("cap") - F.col("lo")) / energy_bins
    energy = grid.join(binned, "bin", "left").select(
        F.lit("total_energy_kwh").alias("target"),
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * edge_width).alias("bin_low"),
        (F.col("lo") + F.col("bin") * edge_width).alias("bin_high"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )
    return counts.unionByName(energy)


def seasonal_profiles(panel: DataFrame) -> DataFrame:
    """Mean demand and energy by hour of day and by weekday (Monday = 0), in one scan."""
    slots = panel.select(
        F.hour("hour_ts").alias("hour"),
        F.weekday("hour_ts").alias("weekday"),
        "session_count",
        "total_energy_kwh",
    )
    grouped = slots.groupingSets([["hour"], ["weekday"]], "hour", "weekday").agg(
        F.avg("session_count").alias("mean_session_count"),
        F.avg("total_energy_kwh").alias("mean_energy_kwh"),
        F.count(F.lit(1)).alias("rows"),
    )
    return grouped.select(
        F.when(F.col("hour").isNotNull(), F.lit("hour")).otherwise(F.lit("weekday")).alias("profile"),
        F.coalesce(F.col("hour"), F.col("weekday")).cast("int").alias("slot"),
        "mean_session_count",
        "mean_energy_kwh",
        "rows",
    )


def weekday_hour_matrix(panel: DataFrame, target: str = "session_count") -> DataFrame:
    """7 x 24 matrix of the target's mean; one row per weekday present, Monday first."""
    slots = panel.select(
        F.weekday("hour_ts").alias("day_of_week"), F.hour("hour_ts").alias("hour"), F.col(target).alias("y")
    )
    pivoted = slots.groupBy("day_of_week").pivot("hour", list(range(24))).agg(F.avg("y"))
    names = F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), F.col("day_of_week") + 1)
    return pivoted.select(
        F.col("day_of_week").cast("int"),
        names.alias("day_name"),
        *[F.col(str(h)).alias(f"h{h:02d}") for h in range(24)],
    ).orderBy("day_of_week")


def energy_by_demand_level(panel: DataFrame) -> DataFrame:
    return panel.groupBy("session_count").agg(
        F.avg("total_energy_kwh").alias("mean_energy_kwh"), F.count(F.lit(1)).alias("rows")
    )


def top_station_days(panel: DataFrame, k: int = 100) -> DataFrame:
    """The k busiest station-days by summed hourly demand, ties broken by energy then keys and day."""
    days = panel.groupBy(*SERIES_KEYS, F.to_date("hour_ts").alias("day")).agg(
        F.sum("session_count").cast("long").alias("session_hours"), F.sum("total_energy_kwh").alias("energy_kwh")
    )
    order = [F.desc("session_hours"), F.desc("energy_kwh"), F.asc("station_name"), F.asc("location_name"), F.asc("day")]
    top = days.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *SERIES_KEYS, "day", "session_hours", "energy_kwh")


def energy_quantiles_approx(panel: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99/p999 of hourly energy per series (rank error about 1/accuracy)."""
    q = F.percentile_approx("total_energy_kwh", [0.5, 0.9, 0.99, 0.999], accuracy)
    return panel.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        *SERIES_KEYS,
        "rows",
        *[F.col("_q").getItem(i).alias(n) for i, n in enumerate(["p50", "p90", "p99", "p999"])],
    )


def seeded_sample(df: DataFrame, n: int, seed: int = 42, key_columns: list[str] | None = None) -> DataFrame:
    """A repeatable sample of at most n rows without replacement.

    Rows are ranked by a seeded hash of their content plus their copy number
    among equal rows, so the draw does not depend on partitioning or input order;
    identical rows can each be drawn. Sort plus limit runs as a distributed top-k.
    """
    cols = key_columns or df.columns
    content = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    copy_no = F.row_number().over(Window.partitionBy(content).orderBy(*[F.col(c) for c in cols]))
    keyed = df.withColumn("_h", content).withColumn("_copy", copy_no)
    rank = F.xxhash64(F.lit(seed), F.col("_h"), F.col("_copy"))
    return keyed.orderBy(rank, "_h", "_copy").limit(int(n)).drop("_h", "_copy")
