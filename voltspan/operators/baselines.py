"""Naive baselines, prediction clipping and blending, and fixed linear models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltspan.sources.raw_sessions import SERIES_KEYS

BLEND_NAME = "Baseline_blend_recent_daily_weekly"
CLIP_QUANTILE = 0.999
INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class TargetLags:
    """A target and the lag columns its naive baselines use (model name suffix, column)."""

    target: str
    lags: tuple[tuple[str, str], ...]


DEMAND_LAGS = TargetLags(
    "session_count",
    (
        ("lag_1h_sessions", "lag_1h_sessions"),
        ("lag_24h_sessions", "lag_24h_sessions"),
        ("lag_168h_sessions", "lag_168h_sessions"),
    ),
)
ENERGY_LAGS = TargetLags(
    "total_energy_kwh",
    (
        ("energy_lag_1h", "lag_1h_energy"),
        ("energy_lag_24h", "lag_24h_energy"),
        ("energy_lag_168h", "lag_168h_energy"),
    ),
)


def target_lags(target: str) -> TargetLags:
    return DEMAND_LAGS if target == "session_count" else ENERGY_LAGS


def naive_baselines(train: DataFrame, test: DataFrame, target: str = "session_count") -> DataFrame:
    """(model, keys, hour_ts, actual, prediction) for each available naive baseline.

    A lag baseline exists when its lag has a non-NULL test value; its prediction
    is max(0, lag or the training mean). The blend (mean of the lag baselines)
    exists when at least two do. Availability and the fallback are scalar
    subqueries, evaluated once.
    """
    spec = target_lags(target)
    fallback = train.select(F.avg(F.col(spec.target).cast("double"))).scalar()
    flags = [test.select(F.max(F.col(col).isNotNull().cast("int"))).scalar() for _, col in spec.lags]
    available = [F.coalesce(f, F.lit(0)) == 1 for f in flags]
    n_available = sum((F.coalesce(f, F.lit(0)) for f in flags), F.lit(0))
    preds = [F.greatest(F.lit(0.0), F.coalesce(F.col(col).cast("double"), fallback)) for _, col in spec.lags]
    blend_sum = sum((F.when(a, p).otherwise(F.lit(0.0)) for a, p in zip(available, preds)), F.lit(0.0))
    blend = F.greatest(F.lit(0.0), blend_sum / n_available)
    entries = [
        F.when(a, F.struct(F.lit(f"Baseline_{name}").alias("model"), p.alias("prediction")))
        for (name, _), a, p in zip(spec.lags, available, preds)
    ]
    entries.append(F.when(n_available >= 2, F.struct(F.lit(BLEND_NAME).alias("model"), blend.alias("prediction"))))
    wide = test.select(*SERIES_KEYS, "hour_ts", F.col(spec.target).cast("double").alias("actual"), F.array(*entries).alias("_m"))
    return wide.select(*SERIES_KEYS, "hour_ts", "actual", F.explode("_m").alias("_e")).filter(
        F.col("_e").isNotNull()
    ).select("_e.model", *SERIES_KEYS, "hour_ts", "actual", "_e.prediction")


def training_quantile(train: DataFrame, target: str = "session_count", q: float = CLIP_QUANTILE) -> Column:
    """Scalar subquery: exact (interpolated) quantile of the training target over (value, count) pairs."""
    counts = train.groupBy(F.col(target).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.percentile(F.col("v"), F.lit(q), F.col("n"))).scalar()


def clip(raw: Column, cap: Column | None = None) -> Column:
    """Floor at 0 and, when the cap is positive, cap; NULL stays NULL."""
    floored = F.greatest(raw, F.lit(0.0))
    if cap is not None:
        floored = F.when(cap > 0, F.least(floored, cap)).otherwise(floored)
    return F.when(raw.isNotNull(), floored)


def blend(predictions: list[Column], weights: list[float]) -> Column:
    """Weight-normalised mean of prediction columns; weights must sum above 0."""
    total = float(sum(weights))
    if not total > 0:
        raise ValueError("blend weights must sum above 0")
    return sum((p * F.lit(float(w)) for p, w in zip(predictions, weights)), F.lit(0.0)) / F.lit(total)


# --------------------------------------------------------------------------- fixed linear models


@dataclass(frozen=True)
class LinearModel:
    """A stored linear model: intercept plus one weight per feature."""

    name: str
    target: str
    intercept: float
    weights: dict[str, float]

    @property
    def features(self) -> list[str]:
        return sorted(self.weights)

    def raw_output(self, null_as_zero: bool = True) -> Column:
        out = F.lit(float(self.intercept))
        for f, w in self.weights.items():
            x = F.col(f).cast("double")
            out = out + F.lit(float(w)) * (F.coalesce(x, F.lit(0.0)) if null_as_zero else x)
        return out

    def prediction(self) -> Column:
        """max(0, intercept + sum of weight x feature), a NULL feature contributing 0."""
        return F.greatest(F.lit(0.0), self.raw_output())


def load_linear_model(terms: DataFrame, model_name: str) -> LinearModel:
    """Read one model from a (model_name, target, term, weight) table (a few rows)."""
    rows = terms.filter(F.col("model_name") == model_name).dropDuplicates(["model_name", "term"]).collect()
    if not rows:
        raise ValueError(f"model {model_name!r} not found")
    intercept = sum(r["weight"] for r in rows if r["term"] == INTERCEPT)
    weights = {r["term"]: float(r["weight"]) for r in rows if r["term"] != INTERCEPT}
    return LinearModel(model_name, rows[0]["target"], float(intercept), weights)
