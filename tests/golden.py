"""Small hand-built inputs shared by the tests."""

from voltspan.sources.raw_sessions import SESSION_COLUMNS, null_missing_tokens

# A made-up export: exact repeats, padded and blank keys, junk dates and measures,
# an overnight session and implausible durations.
GOLDEN_LINES = [
    ("01/01/2024", "A", "L1", "d1", "08:30:00", "10:30:00", "90", "120", "12"),
    ("01/01/2024", "A", "L1", "d1", "08:30:00", "10:30:00", "90", "120", "12"),
    ("01/01/2024", " A ", "L1", "d2", "09:00:00", "10:00:00", "60", "60", "5"),
    ("2024-01-01", "A", "L1", "d1", "13:15:00", "13:45:00", "20", "30", "0"),
    ("01/01/2024", "B", "L1", "d3", "23:30:00", "00:30:00", "30", "60", "8"),
    ("01/01/2024", "", "L1", "d4", "08:00:00", "09:00:00", "30", "60", "1"),
    ("junk", "A", "L1", "d4", "08:00:00", "09:00:00", "30", "60", "1"),
    ("01/01/2024", "A", "L1", "d4", "08:00:00", "09:00:00", "30", "60", "abc"),
    ("01/01/2024", "A", "L1", "d4", "08:00:00", "09:00:00", "30", "60", "-1"),
    ("01/01/2024", "A", "L1", "d4", "08:00:00", "09:00:00", "90", "60", "1"),
    ("01/01/2024", "A", "L1", "d4", "08:00:00", "08:00:30", "0.5", "0.5", "1"),
    ("01/01/2024", "A", "L1", "d4", "08:00:00", "09:00:00", "0", "60", "1"),
]
GOLDEN_FIELDS = [
    "date",
    "station_name",
    "location_name",
    "driver_id",
    "connected_time",
    "disconnected_time",
    "charge_duration_min",
    "connected_duration_min",
    "energy_provided_kwh",
]


def golden_raw(spark):
    rows = []
    for line in GOLDEN_LINES:
        values = dict(zip(GOLDEN_FIELDS, line))
        rows.append(tuple(values.get(c) for c in SESSION_COLUMNS))
    schema = ", ".join(f"{c} string" for c in SESSION_COLUMNS)
    return null_missing_tokens(spark.createDataFrame(rows, schema))


def series_panel(spark, values, start="2024-01-01 00:00:00", station="S", location="L"):
    """A one-series panel with the given hourly session counts (energy = count, minutes = 30 x count)."""
    from datetime import datetime, timedelta

    t0 = datetime.fromisoformat(start)
    rows = [
        (station, location, t0 + timedelta(hours=i), int(v), 0, float(v), 30.0 * v, 0.0, 0.5 * v)
        for i, v in enumerate(int(x) for x in values)
    ]
    schema = (
        "station_name string, location_name string, hour_ts timestamp, session_count long, session_starts long, "
        "total_energy_kwh double, occupied_minutes double, avg_duration_min double, occupancy_rate_proxy double"
    )
    return spark.createDataFrame(rows, schema)
