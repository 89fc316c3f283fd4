from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from voltspan.operators import baselines
from voltspan.operators.baselines import LinearModel


def _rows(spark, n):
    t0 = datetime(2024, 1, 1)
    return spark.createDataFrame(
        [("S", "L", t0 + timedelta(hours=i), i) for i in range(n)], "station_name string, location_name string, hour_ts timestamp, session_count long"
    )


def test_clip_golden(spark):
    train = spark.createDataFrame([(1,), (2,), (3,), (10,)], "session_count long")
    cap = baselines.training_quantile(train)
    preds = spark.createDataFrame([(-1.0,), (5.0,), (12.0,), (None,)], "raw double")
    out = [r.c for r in preds.select(baselines.clip(F.col("raw"), cap).alias("c")).collect()]
    assert out[:2] == [0.0, 5.0]
    assert out[2] == pytest.approx(9.979)
    assert out[3] is None


def test_blend_rejects_zero_weights():
    with pytest.raises(ValueError):
        baselines.blend([F.lit(1.0)], [0.0])


def test_scoring_rejects_missing_features(spark):
    from voltspan.operators.scoring import score_requests

    model = LinearModel("m", "session_count", 0.5, {"lag_1h_sessions": 1.0, "is_peak_hour": 2.0})
    # Made-up requests: one complete, one missing a feature, one null feature, one broken payload.
    reqs = spark.createDataFrame(
        [
            (1, '{"station_name":"A","location_name":"L","hour_ts":"2024-01-01T08:00:00","lag_1h_sessions":1.0,"is_peak_hour":1,"note":"x"}'),
            (2, '{"station_name":"A","location_name":"L","hour_ts":"2024-01-01T08:00:00","is_peak_hour":1}'),
            (3, '{"station_name":"A","location_name":"L","hour_ts":"2024-01-01T08:00:00","lag_1h_sessions":null,"is_peak_hour":null}'),
            (4, '{"station_name":"A","lag_1h'),
        ],
        "request_id long, payload string",
    )
    out = {r.request_id: r for r in score_requests(reqs, model).collect()}
    assert out[1].predicted_session_count == pytest.approx(3.5) and not out[1].rejected
    assert out[2].rejected and list(out[2].missing_features) == ["lag_1h_sessions"]
    assert list(out[3].missing_features) == ["is_peak_hour", "lag_1h_sessions"]
    assert out[4].rejected and out[4].station_name is None
