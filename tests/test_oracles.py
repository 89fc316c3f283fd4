"""Spark queries against the DuckDB reference SQL on the generated tables."""

import pytest

from tests.oracle import assert_same
from voltspan.plans import sessions, sessions_sql

CASES = [
    ("cleaning_report", sessions.cleaning_report),
    ("rejects_by_station", sessions.rejects_by_station),
    ("observed_station_hours", sessions.observed_station_hours),
    ("station_hour_panel", sessions.station_hour_panel),
    ("system_hourly_series", sessions.system_hourly_series),
    ("panel_summary", sessions.panel_summary),
    ("energy_by_demand_level", sessions.energy_by_demand_level),
    ("seasonal_profiles", sessions.seasonal_profiles),
    ("top_station_days", sessions.top_station_days),
    ("monthly_session_counts", sessions.monthly_session_counts),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_root, scale, name, query):
    data_dir = data_root / scale
    if not data_dir.exists():
        pytest.skip(f"no {scale} tables")
    assert_same(query(spark, str(data_dir)), sessions_sql.ORACLE_SQL[name], data_dir)
