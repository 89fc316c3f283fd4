import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.golden import series_panel
from voltspan.functions.calendar import observed_holidays


def test_holidays_2021(spark):
    years = spark.createDataFrame([(2021,)], "year int")
    dates = sorted(str(r.holiday_date) for r in observed_holidays(years).collect())
    assert dates == [
        "2021-01-01", "2021-01-18", "2021-02-15", "2021-05-31", "2021-06-18", "2021-07-05",
        "2021-09-06", "2021-10-11", "2021-11-11", "2021-11-25", "2021-12-24",
    ]
    both = spark.createDataFrame([(2021,), (2022,)], "year int")
    assert "2021-12-31" in {str(r.holiday_date) for r in observed_holidays(both).collect()}


def test_calendar_encodings(spark):
    from voltspan.functions.calendar import calendar_parts

    df = spark.createDataFrame([("2024-01-06 18:00:00",)], "t string").select(F.col("t").cast("timestamp").alias("t"))
    row = df.select(*[c.alias(n) for n, c in calendar_parts(F.col("t")).items()]).first()
    assert (row.hour, row.day_of_week, row.month, row.quarter, row.season) == (18, 5, 1, 1, 1)
    assert (row.is_weekend, row.is_peak_hour) == (1, 1)
    assert row.hour_sin == pytest.approx(math.sin(2 * math.pi * 18 / 24))


def test_unusable_panels_stop_the_job(spark):
    from voltspan.plans.sessions import check_panel

    panel = series_panel(spark, [2, 0])
    check_panel(panel)
    for unusable in (panel.filter("false"), panel.union(panel)):
        with pytest.raises(ValueError):
            check_panel(unusable)
