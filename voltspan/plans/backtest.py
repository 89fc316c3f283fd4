"""Jobs that split the feature table, run naive baselines and score predictions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from voltspan.functions.stats import regression_metric_columns
from voltspan.operators import baselines, drift, evaluation, forecasting, validation
from voltspan.operators import features as fx
from voltspan.operators.feature_rows import FeatureRows
from voltspan.operators.quantiles import value_ranges
from voltspan.plans.features import BASELINE_COLUMNS, baseline_rows, core_feature_rows, core_moments, feature_rows, feature_table_core, training_features
from voltspan.plans.forecasting import demand_model
from voltspan.plans.sessions import derived, station_hour_panel
from voltspan.session import materialize
from voltspan.sources.landed import parse_requests
from voltspan.sources.raw_sessions import SERIES_KEYS
from voltspan.sources.tables import read_table

KEY_COLUMNS = SERIES_KEYS + ["hour_ts"]
STAND_IN_MODEL = "Baseline_lag_168h_sessions"


def split_tables(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Training and test rows with both targets and the lags that baselines use."""
    return validation.train_test(baseline_rows(spark, data_dir), test_size)


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.temporal_split(baseline_rows(spark, data_dir))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.split_summary(baseline_rows(spark, data_dir))


def expanding_cv_folds(spark: SparkSession, data_dir: str, cap: int = validation.FOLD_CAP) -> DataFrame:
    train, _ = split_tables(spark, data_dir)
    return validation.expanding_cv_folds(train, cap)


def audited_numeric(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """Train and test rows with the names of the audited features kept for modelling."""
    train, test = validation.train_test(core_feature_rows(spark, data_dir), hours=baseline_rows(spark, data_dir))
    return train, test, kept_numeric(spark, data_dir, training_features(spark, data_dir))


def kept_numeric(spark: SparkSession, data_dir: str, train: FeatureRows) -> list[str]:
    """Names of the audited core features kept for modelling."""
    candidates = validation.candidate_features(train.columns)
    return validation.kept_features(validation.feature_coverage(train, candidates, fx.CORE.audit_threshold, core_moments(spark, data_dir, train)))


def kept_moments(spark: SparkSession, data_dir: str, train: FeatureRows, kept: list[str]) -> list[Row]:
    """The stored moments of the kept features, numbered in their order."""
    place = {validation.candidate_features(train.columns).index(name): i for i, name in enumerate(kept)}
    return [Row(**{**r.asDict(), "i": place[r["i"]]}) for r in core_moments(spark, data_dir, train).collect() if r["i"] in place]


def feature_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    features = training_features(spark, data_dir)
    kept = kept_numeric(spark, data_dir, features)
    ranges = value_ranges(kept_moments(spark, data_dir, features, kept))
    fills = lambda: validation.imputation_fills(split_tables(spark, data_dir)[0], kept, features=features, ranges=ranges)
    return derived(spark, data_dir, "core_feature_fills", fills)


def feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    features = training_features(spark, data_dir)
    kept = kept_numeric(spark, data_dir, features)
    fills = validation.collect_fills(feature_imputation(spark, data_dir))
    return validation.filled_scales(kept_moments(spark, data_dir, features, kept), fills, kept, split_tables(spark, data_dir)[0].count())


def category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = split_tables(spark, data_dir)
    return validation.category_levels(train, test)


def naive_baseline_forecasts(spark: SparkSession, data_dir: str, target: str = "session_count") -> DataFrame:
    train, test = split_tables(spark, data_dir)
    return baselines.naive_baselines(train, test, target)


def regression_metrics(spark: SparkSession, data_dir: str, target: str = "session_count") -> DataFrame:
    return evaluation.regression_metrics(naive_baseline_forecasts(spark, data_dir, target))


def stand_in_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = naive_baseline_forecasts(spark, data_dir, "session_count")
    return preds.filter(F.col("model") == STAND_IN_MODEL)


def series_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.series_metrics(stand_in_predictions(spark, data_dir))


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written table of test predictions with their errors."""
    return materialize(evaluation.prediction_errors(stand_in_predictions(spark, data_dir)), "prediction-errors")


def system_actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.system_actual_vs_predicted(prediction_errors(spark, data_dir))


def task_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline metrics of both tasks, one row per (task, model), from one split of the table."""
    train, test = split_tables(spark, data_dir)
    demand = evaluation.regression_metrics(baselines.naive_baselines(train, test, "session_count"))
    energy = evaluation.regression_metrics(baselines.naive_baselines(train, test, "total_energy_kwh"))
    return demand.withColumn("task", F.lit("demand")).unionByName(energy.withColumn("task", F.lit("energy")))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.leaderboard(task_metrics(spark, data_dir))


def baseline_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.baseline_uplift(task_metrics(spark, data_dir))


def prediction_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip a stand-in raw prediction (2 x lag 1 - lag 2) at 0 and the training 0.999 quantile."""
    train, test = split_tables(spark, data_dir)
    cap = baselines.training_quantile(train)
    raw = 2 * F.col("lag_1h_sessions") - F.col("lag_2h_sessions")
    return test.select(*KEY_COLUMNS, raw.alias("raw"), cap.alias("cap")).withColumn(
        "clipped", baselines.clip(F.col("raw"), F.col("cap"))
    )


def prediction_blend(spark: SparkSession, data_dir: str, weights: tuple[float, float] = (1.0, 1.0)) -> DataFrame:
    """Equal-weight blend of two stand-in models (lag 24 and lag 168, gaps filled by the training mean)."""
    train, test = split_tables(spark, data_dir)
    mean = train.select(F.avg(F.col("session_count").cast("double"))).scalar()
    a = F.coalesce(F.col("lag_24h_sessions"), mean)
    b = F.coalesce(F.col("lag_168h_sessions"), mean)
    blended = baselines.blend([a, b], list(weights))
    cap = baselines.training_quantile(train)
    return test.select(*KEY_COLUMNS, baselines.clip(blended, cap).alias("blended"))


def fixed_model_predictions(test: DataFrame, model: baselines.LinearModel) -> DataFrame:
    return test.select(
        F.lit(model.name).alias("model"),
        *KEY_COLUMNS,
        F.col(model.target).cast("double").alias("actual"),
        model.prediction().alias("prediction"),
    )


def fixed_model_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored linear demand model's test errors next to the naive baselines."""
    model = baselines.load_linear_model(read_table(spark, data_dir, "model_terms"), "demand_linear")
    rows = materialize(feature_rows(spark, data_dir, columns=[*BASELINE_COLUMNS, *model.features]), "scored-rows")
    train, test = validation.train_test(rows)
    preds = fixed_model_predictions(test, model).unionByName(baselines.naive_baselines(train, test, "session_count"))
    return evaluation.regression_metrics(preds)


def test_mondays(spark: SparkSession, data_dir: str) -> list[datetime]:
    """Mondays of the test period that a whole forecast horizon of the panel follows."""
    panel = station_hour_panel(spark, data_dir)
    table = baseline_rows(spark, data_dir)
    cutoff = spark.range(1).select(validation.cutoff_hour(table).alias("c")).first()["c"]
    ends = panel.agg(F.min("hour_ts").alias("first"), F.max("hour_ts").alias("last")).first()
    return forecasting.monday_origins(cutoff, ends["first"], ends["last"]) if cutoff else []


def forecast_horizon_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored demand model's week-long forecast from every Monday of the test period."""
    return forecasting.horizon_backtest(station_hour_panel(spark, data_dir), demand_model(spark, data_dir), test_mondays(spark, data_dir))


def demand_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored demand model's forecast with a range that past forecasts of each series were off by."""
    panel, model = station_hour_panel(spark, data_dir), demand_model(spark, data_dir)
    past = forecasting.past_forecasts(panel, model, test_mondays(spark, data_dir))
    return materialize(forecasting.with_bounds(forecasting.recursive_forecast(panel, model), past), "forecast-intervals")


def scoring_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feature values of scoring requests with those of the training rows."""
    terms = read_table(spark, data_dir, "model_terms").filter(F.col("term") != baselines.INTERCEPT)
    features = sorted(r["term"] for r in terms.select("term").distinct().collect())
    requests = parse_requests(read_table(spark, data_dir, "score_requests"), features).filter("_object")
    known = [f for f in features if f in feature_table_core(spark, data_dir).columns]
    train, _ = validation.train_test(materialize(feature_rows(spark, data_dir, columns=known), "drift-rows"))
    return drift.input_drift(train, requests, features)


def fold_baselines(folds: DataFrame, target: str = "session_count") -> DataFrame:
    """Naive baselines per CV fold: fold train rows give the fallback, validate rows are scored."""
    spec = baselines.target_lags(target)
    lag_cols = [col for _, col in spec.lags]
    per_fold = folds.groupBy("fold").agg(
        F.avg(F.when(F.col("role") == "train", F.col(target).cast("double"))).alias("_fallback"),
        *[F.max(F.when(F.col("role") == "validate", F.col(c).isNotNull().cast("int"))).alias(f"_has{i}") for i, c in enumerate(lag_cols)],
    )
    scored = folds.filter(F.col("role") == "validate").join(F.broadcast(per_fold), "fold")
    available = [F.coalesce(F.col(f"_has{i}"), F.lit(0)) == 1 for i in range(len(lag_cols))]
    n_available = sum((F.coalesce(F.col(f"_has{i}"), F.lit(0)) for i in range(len(lag_cols))), F.lit(0))
    preds = [F.greatest(F.lit(0.0), F.coalesce(F.col(c).cast("double"), F.col("_fallback"))) for c in lag_cols]
    blend_sum = sum((F.when(a, p).otherwise(F.lit(0.0)) for a, p in zip(available, preds)), F.lit(0.0))
    entries = [
        F.when(a, F.struct(F.lit(f"Baseline_{name}").alias("model"), p.alias("prediction")))
        for (name, _), a, p in zip(spec.lags, available, preds)
    ]
    entries.append(
        F.when(
            n_available >= 2,
            F.struct(F.lit(baselines.BLEND_NAME).alias("model"), F.greatest(F.lit(0.0), blend_sum / n_available).alias("prediction")),
        )
    )
    long = scored.select("fold", F.col(target).cast("double").alias("actual"), F.explode(F.array(*entries)).alias("_e"))
    return long.filter(F.col("_e").isNotNull()).select("fold", "_e.model", "actual", "_e.prediction")


def baseline_cv_backtest(spark: SparkSession, data_dir: str, target: str = "session_count") -> DataFrame:
    train, _ = split_tables(spark, data_dir)
    spec = baselines.target_lags(target)
    folds = validation.expanding_cv_folds(train, keep=[target] + [c for _, c in spec.lags])
    preds = fold_baselines(folds, target)
    return preds.groupBy("fold", "model").agg(*regression_metric_columns())
