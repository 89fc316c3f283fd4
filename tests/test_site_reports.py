"""Station identities, silent stretches, even charging and forecast ranges on small tables."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.golden import series_panel
from voltspan.operators.baselines import LinearModel
from voltspan.operators.outages import silent_stretches
from voltspan.operators.series_identity import series_identity
from voltspan.operators.site_load import managed_charging_potential


def at(text):
    return datetime.fromisoformat(text)


def identities(spark, rows):
    df = spark.createDataFrame(rows, "station_name string, location_name string, charge_box_id string")
    return {(r[0], r[1]): tuple(r)[2:] for r in series_identity(df).collect()}


def test_stations_joined_by_name_or_box(spark):
    rows = [
        ("A", "Garage", "1"), ("B", "Garage", " 1 "), ("B", "Garage", "2"), ("C", "GARAGE", "2"),
        # The same box and name elsewhere, a box that differs in case, and boxes that are missing.
        ("A", "Lot", "1"), ("D", "Garage", "x"), ("E", "Garage", "X"), ("F", "Garage", None), ("G", "Garage", " "), ("H", "Garage", ""),
        ("North  1", "Lot", None), ("north 1", "lot", "7"), ("north 1", "lot", "7"),
    ]
    got = identities(spark, rows)
    assert got == {
        ("A", "Garage"): (1, "B", "Garage", 3), ("B", "Garage"): (2, "B", "Garage", 3), ("C", "GARAGE"): (1, "B", "Garage", 3),
        ("A", "Lot"): (1, "A", "Lot", 1),
        **{(s, "Garage"): (1, s, "Garage", 1) for s in "DEFGH"},
        ("North  1", "Lot"): (1, "north 1", "lot", 2), ("north 1", "lot"): (2, "north 1", "lot", 2),
    }
    assert identities(spark, [("b", "L", "1"), ("a", "L", "1"), ("a", "l", "1")])["b", "L"] == (1, "a", "L", 3)
    assert identities(spark, []) == {}


def test_long_chain_of_renamings(spark):
    rows = [(f"S{i:02}", "L", str(box)) for i in range(40) for box in (i, i + 1)]
    assert set(identities(spark, rows).values()) == {(2, "S00", "L", 40)}


def plain_stretches(counts, starts, first, total):
    """The silent stretches of one series, hour by hour."""
    counts, starts = list(counts) + [0] * (total - len(counts)), list(starts) + [0] * (total - len(starts))
    slot = lambda i: (first + timedelta(hours=i)).weekday() * 24 + (first + timedelta(hours=i)).hour
    held = {}
    for i in range(total):
        held.setdefault(slot(i), []).append(starts[i])
    found, i = [], 0
    while i < total:
        j = i
        while j < total and counts[j] == 0:
            j += 1
        expected = sum(np.mean(held[slot(k)]) for k in range(i, j))
        if round(expected, 6) >= 5:
            found.append((first + timedelta(hours=i), first + timedelta(hours=j), j - i, pytest.approx(expected), j == total))
        i = max(i + 1, j)
    return found


def test_silent_stretches(spark):
    rng = np.random.default_rng(4)
    first, total = at("2024-01-01 00:00"), 24 * 42
    busy = rng.poisson(0.8, total)
    busy[300:340] = 0
    busy[-1] = 1
    early = rng.poisson(1.5, 24 * 21)
    early[-1] = 2
    with_starts = lambda values, name: series_panel(spark, values, station=name).withColumn("session_starts", F.col("session_count"))
    panel = with_starts(busy, "busy").unionByName(with_starts(early, "ended early")).unionByName(with_starts([1, 0, 0, 2], "rare"))
    got = {}
    for r in silent_stretches(panel).orderBy("silent_from").collect():
        got.setdefault(r["station_name"], []).append(tuple(r)[2:])
    assert got == {"busy": plain_stretches(busy, busy, first, total), "ended early": plain_stretches(early, early, first, total)}
    assert got["ended early"][-1][-1] and not got["busy"][-1][-1]
    # A running session that started earlier keeps an hour from being silent.
    running = series_panel(spark, [1] * total).withColumn("session_starts", F.lit(0).cast("long"))
    assert silent_stretches(running).count() == 0


SESSIONS = "location_name string, session_start timestamp, session_end timestamp, charge_duration_min double, actual_connected_duration_min double, energy_provided_kwh double"


def test_even_charging(spark):
    rows = [
        ("L", at("2024-03-05 08:00"), at("2024-03-05 10:00"), 60.0, 120.0, 6.0),
        # Charging is cut at the end of the stay; over the end of a month.
        ("M", at("2024-01-31 23:30"), at("2024-02-01 00:30"), 90.0, 60.0, 4.0),
        ("N", at("2024-03-05 08:15"), at("2024-03-05 09:15"), 30.0, 60.0, 0.0),
        # Even charging can raise the peak: it moves the first session into the second one's hour.
        ("P", at("2024-03-05 08:00"), at("2024-03-05 10:00"), 60.0, 120.0, 4.0),
        ("P", at("2024-03-05 09:00"), at("2024-03-05 10:00"), 60.0, 60.0, 6.0),
    ]
    got = {(r[0], r[1]): tuple(r)[2:] for r in managed_charging_potential(spark.createDataFrame(rows, SESSIONS)).collect()}
    assert got == {
        ("L", date(2024, 3, 1)): (6.0, 3.0, 50.0, 3.0),
        ("M", date(2024, 1, 1)): (2.0, 2.0, 0.0, 0.0),
        ("M", date(2024, 2, 1)): (2.0, 2.0, 0.0, 0.0),
        ("N", date(2024, 3, 1)): (0.0, 0.0, None, 0.0),
        ("P", date(2024, 3, 1)): (6.0, 8.0, pytest.approx(-100 / 3), 2.0),
    }
