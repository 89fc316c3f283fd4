"""Jobs over the raw session export: reading, cleaning, reports and the hourly panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltspan.operators import cleaning, intervals, outages, profiling, series_identity, site_load
from voltspan.session import materialize, new_work_dir, prepare_session, stored
from voltspan.sources import raw_sessions
from voltspan.sources.tables import table_path, write_report, write_table

RAW_TABLE = "charging_sessions"


def raw_session_read(spark: SparkSession, data_dir: str, row_cap: int | None = None) -> DataFrame:
    """The raw export as text, missing tokens turned into NULL, repeats kept."""
    prepare_session(spark)
    return raw_sessions.read_raw_sessions(spark, table_path(data_dir, RAW_TABLE), row_cap=row_cap)


def cleaning_result(spark: SparkSession, data_dir: str) -> cleaning.CleaningResult:
    return cleaning.clean_sessions(raw_session_read(spark, data_dir))


def clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, timed sessions (one row per kept export line)."""
    return cleaning_result(spark, data_dir).clean


def derived(spark: SparkSession, data_dir: str, name: str, build, check=None) -> DataFrame:
    """A table made from the session export, written once for all jobs that read it."""
    return stored(spark, name, table_path(data_dir, RAW_TABLE), build, check)


def check_panel(panel: DataFrame) -> None:
    """Stop the job if the panel has no rows or more than one for a station, location and hour."""
    if panel.isEmpty():
        raise ValueError("no clean sessions: the station-hour panel is empty")
    profiling.assert_unique_panel(panel)


def station_hour_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense station-hour demand panel built from the clean sessions, written and checked once for all jobs."""
    build = lambda: intervals.panel_from_sessions(clean_sessions(spark, data_dir))
    return derived(spark, data_dir, "station_hour_panel", build, check_panel)


def header_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export headers mapped to standard names, with the required flag; fails on missing required names."""
    prepare_session(spark)
    headers = raw_sessions.export_headers(spark, table_path(data_dir, RAW_TABLE))
    return raw_sessions.header_mapping_frame(spark, headers)


def session_time_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed start, end and overnight flag for every raw row (repeats kept)."""
    return cleaning.session_time_rows(raw_session_read(spark, data_dir))


def session_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job into a new work folder and return its clean session table."""
    out = new_work_dir(spark, "session-cleaning")
    run_session_cleaning(spark, data_dir, out)
    return spark.read.parquet(f"{out}/clean_sessions")


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written one-row funnel of the cleaning job."""
    return write_report(cleaning_result(spark, data_dir).report(), new_work_dir(spark, "cleaning-report"))


def rejected_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written quarantine of all export lines that cleaning drops."""
    return materialize(cleaning_result(spark, data_dir).rejected(), "rejected-sessions")


def rejects_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning_result(spark, data_dir).rejects_by_station()


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_session_read(spark, data_dir)
    return write_report(profiling.schema_profile(raw, cleaning.distinct_lines(raw)), new_work_dir(spark, "schema-profile"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_profile(raw_session_read(spark, data_dir))


def monthly_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.monthly_session_counts(session_time_parsing(spark, data_dir))


def seeded_session_sample(spark: SparkSession, data_dir: str, n: int = 4000, seed: int = 42) -> DataFrame:
    return profiling.seeded_sample(clean_sessions(spark, data_dir), n, seed)


def session_hour_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervals.session_hour_slices(clean_sessions(spark, data_dir))


def observed_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervals.observed_station_hours(session_hour_slices(spark, data_dir))


def system_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervals.system_hourly_series(station_hour_panel(spark, data_dir))


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.panel_summary(station_hour_panel(spark, data_dir))


def panel_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.panel_key_check(station_hour_panel(spark, data_dir))


def target_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.target_histograms(station_hour_panel(spark, data_dir))


def seasonal_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.seasonal_profiles(station_hour_panel(spark, data_dir))


def weekday_hour_matrix(spark: SparkSession, data_dir: str, target: str = "session_count") -> DataFrame:
    return profiling.weekday_hour_matrix(station_hour_panel(spark, data_dir), target)


def energy_by_demand_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.energy_by_demand_level(station_hour_panel(spark, data_dir))


def top_station_days(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return profiling.top_station_days(station_hour_panel(spark, data_dir), k)


def energy_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.energy_quantiles_approx(station_hour_panel(spark, data_dir))


def site_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most vehicles plugged in at once per site and month, with the connectors used."""
    return site_load.site_peak_load(clean_sessions(spark, data_dir))


def managed_charging_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each site's monthly energy peak would fall if vehicles charged evenly over their stay."""
    return site_load.managed_charging_potential(clean_sessions(spark, data_dir))


def silent_station_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches without sessions where usual demand called for some: likely outages."""
    return outages.silent_stretches(station_hour_panel(spark, data_dir))


def series_identity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling or renaming of a station, with the name its series goes by."""
    return materialize(series_identity.series_identity(clean_sessions(spark, data_dir)), "series-identity-map")


def run_session_cleaning(spark: SparkSession, data_dir: str, output_dir: str) -> dict:
    """Clean the export and write clean sessions, the quarantine table and the cleaning report.

    Fails listing missing required columns before any data is read. The parsed lines are
    stored first, as all three outputs come from them.
    """
    result = cleaning.CleaningResult(materialize(cleaning_result(spark, data_dir).lines, "parsed-lines"))
    out = output_dir.rstrip("/")
    write_table(result.clean, f"{out}/clean_sessions")
    write_table(result.rejected(), f"{out}/rejected_sessions")
    return write_report(result.report(), f"{out}/cleaning_report").first().asDict()


def run_panel_build(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write the station-hour panel to a folder; an empty panel or a duplicate key fails the job."""
    path = f"{output_dir.rstrip('/')}/station_hour_panel"
    write_table(station_hour_panel(spark, data_dir), path)
    return spark.read.parquet(path)


# Names under which the clean session table may have been written.
CLEAN_TABLE_CANDIDATES = ["clean_sessions", "cleaned_sessions", "sessions_clean"]


def result_table_preview(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Run the cleaning job into a work folder, then preview its clean session table by candidate names."""
    from voltspan.sources.results import preview, read_result_table

    out = new_work_dir(spark, "cleaning-job")
    run_session_cleaning(spark, data_dir, out)
    table = read_result_table(spark, out, CLEAN_TABLE_CANDIDATES)
    return preview(table, limit, ["session_start", "station_name", "location_name", "driver_id"])
