"""Plugged-in vehicles per site, drift of scoring inputs, and replayed forecasts on small tables."""

from datetime import date, datetime

import numpy as np
import pytest
from voltspan.operators import drift
from voltspan.operators.baselines import LinearModel
from voltspan.operators.site_load import site_peak_load

SESSIONS = "location_name string, charge_box_id string, connector_id string, session_start timestamp, session_end timestamp"


def at(text):
    return datetime.fromisoformat(text)


def test_peak_of_overlapping_sessions(spark):
    rows = [
        ("L", "a", "1", at("2024-03-05 08:00"), at("2024-03-05 10:00")),
        ("L", "a", "2", at("2024-03-05 09:00"), at("2024-03-05 11:00")),
        ("L", "b", None, at("2024-03-05 10:00"), at("2024-03-05 12:00")),
        # Over the end of a month, and over midnight within one.
        ("M", "c", "1", at("2024-01-31 22:00"), at("2024-02-02 01:00")),
        ("M", "c", "2", at("2024-02-01 23:30"), at("2024-02-02 00:30")),
        ("N", "d", "1", at("2024-02-01 00:00"), at("2024-03-01 00:00")),
    ]
    got = {(r[0], r[1]): tuple(r)[2:] for r in site_peak_load(spark.createDataFrame(rows, SESSIONS)).collect()}
    assert got == {
        ("L", date(2024, 3, 1)): (2, at("2024-03-05 09:00"), 120.0, 6.0, 2),
        ("M", date(2024, 1, 1)): (1, at("2024-01-31 22:00"), 120.0, 2.0, 1),
        ("M", date(2024, 2, 1)): (2, at("2024-02-01 23:30"), 60.0, 26.0, 2),
        ("N", date(2024, 2, 1)): (1, at("2024-02-01 00:00"), 29 * 1440.0, 29 * 24.0, 1),
    }


def test_drift_of_small_samples(spark):
    train = spark.createDataFrame([(0.0, 5.0, 1.0), (0.0, None, 1.0), (1.0, 5.0, 2.0), (2.0, 5.0, 3.0)], "x double, same double, unsent double")
    sent = spark.createDataFrame([(1.0, 5.0000001, None, 3.0), (2.0, 5.0, None, None)], "x double, same double, unsent double, unknown double")
    got = {r["feature"]: tuple(r)[1:] for r in drift.input_drift(train, sent, ["x", "same", "unsent", "unknown"]).collect()}
    assert got["x"] == (4, 2, 0.0, 0.75, 1.5, 0.5)
    assert got["same"] == (3, 2, 0.0, 5.0, 5.0, 0.0)
    assert got["unsent"] == (4, 0, 100.0, 1.75, None, None)
    assert got["unknown"] == (0, 1, 50.0, None, 3.0, None)


def test_distance_of_many_values(spark):
    rng = np.random.default_rng(2)
    a, b = np.round(rng.normal(size=3000), 6), np.round(rng.normal(0.3, 2, size=500), 6)
    got = drift.input_drift(spark.createDataFrame([(float(x),) for x in a], "x double"), spark.createDataFrame([(float(x),) for x in b], "x double"), ["x"]).first()
    points = np.concatenate([a, b])
    shares = lambda v: np.searchsorted(np.sort(v), points, side="right") / len(v)
    assert got["ks_distance"] == pytest.approx(np.abs(shares(a) - shares(b)).max())


MODEL = LinearModel("demand", "session_count", 0.5, {"lag_1h_sessions": 0.5, "lag_24h_sessions": 0.2, "rolling_24h_sessions": 0.1})
