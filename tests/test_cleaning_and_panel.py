from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.golden import golden_raw
from voltspan.functions.parsing import clock_seconds, session_date
from voltspan.operators import cleaning, intervals, profiling
from voltspan.sources.raw_sessions import MissingColumnsError, header_mapping, require_columns


def test_cleaning_funnel_golden(spark):
    report = cleaning.clean_sessions(golden_raw(spark)).report().first()
    assert report["input_rows"] == 12
    assert report["duplicates_removed"] == 1
    assert report["missing_removed"] == 3
    assert report["invalid_physical_sessions_removed"] == 4
    assert report["clean_rows"] == 4
    assert report["overnight_sessions"] == 1
    assert report["overnight_session_fraction"] == pytest.approx(0.25)


def test_rejected_rows_add_up(spark):
    result = cleaning.clean_sessions(golden_raw(spark))
    reasons = {r["reject_reason"]: r["count"] for r in result.rejected().groupBy("reject_reason").count().collect()}
    assert reasons == {"duplicate": 1, "missing": 3, "invalid": 4}
    by_station = result.rejects_by_station().collect()
    assert sum(r["input_rows"] for r in by_station) == 12
    assert sum(r["clean_rows"] for r in by_station) == 4


def test_repeats_are_chunked_but_complete(spark):
    raw = golden_raw(spark).limit(1).crossJoin(spark.range(25).select()).select(golden_raw(spark).columns)
    lines = cleaning.distinct_lines(raw)
    rejected = cleaning.rejected_lines(cleaning.parse_lines(lines), chunk_rows=4)
    assert rejected.filter("reject_reason = 'duplicate'").count() == 24


def test_panel_golden(spark):
    clean = cleaning.clean_sessions(golden_raw(spark)).clean
    panel = intervals.panel_from_sessions(clean).orderBy("station_name", "hour_ts").collect()
    got = [
        (r.station_name, r.hour_ts, r.session_count, r.session_starts, round(r.total_energy_kwh, 9),
         round(r.occupied_minutes, 9), round(r.avg_duration_min, 9), round(r.occupancy_rate_proxy, 9))
        for r in panel
    ]
    d = datetime
    assert got == [
        ("A", d(2024, 1, 1, 8), 1, 1, 3.0, 30.0, 90.0, 0.5),
        ("A", d(2024, 1, 1, 9), 2, 1, 11.0, 120.0, 75.0, 2.0),
        ("A", d(2024, 1, 1, 10), 1, 0, 3.0, 30.0, 90.0, 0.5),
        ("A", d(2024, 1, 1, 11), 0, 0, 0.0, 0.0, 0.0, 0.0),
        ("A", d(2024, 1, 1, 12), 0, 0, 0.0, 0.0, 0.0, 0.0),
        ("A", d(2024, 1, 1, 13), 1, 1, 0.0, 30.0, 20.0, 0.5),
        ("B", d(2024, 1, 1, 23), 1, 1, 4.0, 30.0, 30.0, 0.5),
        ("B", d(2024, 1, 2, 0), 1, 0, 4.0, 30.0, 30.0, 0.5),
    ]


def test_equal_clock_times_give_a_full_day(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("3/4/2024", "08:00:00", "08:00:00")], "date string, connected_time string, disconnected_time string")
    row = cleaning.session_time_rows(df).first()
    assert row.parsed_overnight_session == 1
    assert (row.session_end - row.session_start).total_seconds() == 86400
    assert df.select(F.lit(1)).count() == 1


def test_energy_and_minutes_are_conserved(spark, data_root):
    from pyspark.sql import functions as F

    from voltspan.plans import sessions

    d = str(data_root / "sf0.001")
    clean = sessions.clean_sessions(spark, d)
    panel = intervals.panel_from_sessions(clean)
    per_series_clean = clean.groupBy("station_name", "location_name").agg(
        F.sum("energy_provided_kwh").alias("e"), F.count(F.lit(1)).alias("n"), F.sum("actual_connected_duration_min").alias("m")
    )
    per_series_panel = panel.groupBy("station_name", "location_name").agg(
        F.sum("total_energy_kwh").alias("pe"), F.sum("session_starts").alias("ps"), F.sum("occupied_minutes").alias("pm")
    )
    for r in per_series_clean.join(per_series_panel, ["station_name", "location_name"]).collect():
        assert r.pe == pytest.approx(r.e, rel=1e-9, abs=1e-9)
        assert r.ps == r.n
        assert r.pm == pytest.approx(r.m, rel=1e-9)
    assert profiling.panel_key_check(panel).first().passed


def test_header_mapping_and_required_columns():
    mapping = dict((o, s) for o, s, _ in header_mapping(["Station Name", "Energy Provided (kWh)", " Extra Col "]))
    assert mapping == {"Station Name": "station_name", "Energy Provided (kWh)": "energy_provided_kwh", " Extra Col ": "extra_col"}
    with pytest.raises(MissingColumnsError) as err:
        require_columns(["date", "station_name"])
    assert "location_name" in str(err.value)


def test_missing_tokens_are_exact(spark):
    from voltspan.sources.raw_sessions import null_missing_tokens

    df = spark.createDataFrame([("NA",), (" NA",), ("na",), ("",), ("nan",)], "x string")
    assert [r.x for r in null_missing_tokens(df).collect()] == [None, " NA", "na", None, None]


def test_plain_numbers_only(spark):
    from pyspark.sql import functions as F

    from voltspan.functions.parsing import plain_number

    df = spark.createDataFrame([("12.5",), (" 12.5 ",), ("1d",), ("NaN",), ("abc",), ("-3",), ("1e3",)], "x string")
    assert [r.v for r in df.select(plain_number(F.col("x")).alias("v")).collect()] == [12.5, 12.5, None, None, None, -3.0, None]


def test_dates_and_clocks_parse_without_patterns_or_splits(spark):
    """No cell goes through a date pattern, a split or a replacement, which take most of the time of reading an export."""
    rows = [(" 2/29/2024\t", "1:02:03"), ("2/30/2023", "99:59:59\n"), ("2023-01-05T10:11", "1:2:3"), ("13/1/2023", "10:60:00")]
    table = spark.createDataFrame(rows, "d string, c string").select(session_date(F.col("d")).alias("d"), clock_seconds(F.col("c")).alias("c"))
    assert [tuple(r) for r in table.collect()] == [(datetime(2024, 2, 29), 3723), (None, 359999), (datetime(2023, 1, 5, 10, 11), None), (None, None)]
    plan = table._jdf.queryExecution().analyzed().toString()
    assert not any(slow in plan for slow in ("regexp_replace", "split(", "M/d/yyyy"))
