"""Batch scoring of ready-made feature rows with a stored linear model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltspan.operators.baselines import LinearModel
from voltspan.sources.landed import parse_requests


def score_requests(requests: DataFrame, model: LinearModel) -> DataFrame:
    """One row per request: prediction, sorted list of missing model features, rejected flag.

    A request is rejected when its payload is not a JSON object or a model
    feature is absent or null; otherwise prediction = max(0, model output).
    """
    feats = model.features
    parsed = parse_requests(requests, feats)
    missing = F.array_compact(
        F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in feats]) if feats else F.array().cast("array<string>")
    )
    with_missing = parsed.withColumn("missing_features", F.array_sort(missing))
    rejected = ~F.col("_object") | (F.size("missing_features") > 0)
    return with_missing.select(
        "request_id",
        "station_name",
        "location_name",
        "hour_ts",
        F.when(~rejected, model.prediction()).alias("predicted_session_count"),
        F.when(F.col("_object"), F.col("missing_features")).otherwise(F.array().cast("array<string>")).alias("missing_features"),
        rejected.alias("rejected"),
    )
