"""End-to-end runs: raw export to clean sessions, panel, features, models, forecasts and a run report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltspan.operators import evaluation, forecasting, profiling, validation
from voltspan.operators import features as fx
from voltspan.operators.importance import permutation_importance
from voltspan.operators.network_forecast import network_forecast
from voltspan.plans import features as feature_jobs
from voltspan.plans import sessions
from voltspan.plans.backtest import audited_numeric
from voltspan.plans.modeling import compare_models, with_demand
from voltspan.session import new_work_dir
from voltspan.sources import raw_sessions
from voltspan.sources.tables import table_path, write_report, write_table

TOP_FEATURES = 20


def charging_forecast_run(spark: SparkSession, data_dir: str, output_dir: str | None = None, horizon: int = forecasting.HORIZON) -> DataFrame:
    """Run the core job end to end, write every result table, and return the run report row."""
    out = (output_dir or new_work_dir(spark, "charging-forecast-run")).rstrip("/")
    headers = raw_sessions.export_headers(spark, table_path(data_dir, sessions.RAW_TABLE))
    raw_sessions.require_columns([raw_sessions.standard_name(h) for h in headers])
    write_table(sessions.schema_profile(spark, data_dir), f"{out}/schema_profile", fmt="json")
    cleaning_report = sessions.run_session_cleaning(spark, data_dir, out)
    if not cleaning_report["clean_rows"]:
        raise ValueError("no clean sessions")
    panel = sessions.station_hour_panel(spark, data_dir)
    write_table(panel, f"{out}/station_hour_panel")
    summary = profiling.panel_summary(panel).first()
    if not summary["rows"]:
        raise ValueError("the station-hour panel is empty")
    table = feature_jobs.core_feature_rows(spark, data_dir)
    write_table(table, f"{out}/feature_table")
    train, test, kept = audited_numeric(spark, data_dir)
    cutoff = table.select(validation.cutoff_hour(table).alias("c")).first()["c"]
    comparison, fitted, winner = compare_models(train, test, kept)
    write_table(comparison, f"{out}/model_comparison")
    model = fitted[winner]
    model.save(f"{out}/model")
    preds = model.predict(test)
    write_table(evaluation.prediction_errors(preds), f"{out}/test_predictions")
    importance = permutation_importance(model, test).orderBy(F.desc("importance_mean"), "feature")
    write_table(importance, f"{out}/feature_importance")
    top = [r["feature"] for r in importance.limit(TOP_FEATURES).collect()]
    write_table(network_forecast(panel, model, horizon), f"{out}/hourly_forecast")
    written = spark.read.parquet(f"{out}/hourly_forecast")
    write_table(forecasting.daily_forecast(written), f"{out}/daily_forecast")
    report = spark.createDataFrame(
        [
            (
                *[cleaning_report[k] for k in ("input_rows", "duplicates_removed", "missing_removed", "invalid_physical_sessions_removed", "clean_rows", "overnight_sessions", "overnight_session_fraction")],
                summary["rows"], summary["stations"], summary["locations"], summary["start"], summary["end"],
                summary["target_mean"], summary["target_zero_fraction"],
                train.count(), test.count(), cutoff, winner, top,
            )
        ],
        "input_rows bigint, duplicates_removed bigint, missing_removed bigint, invalid_physical_sessions_removed bigint, "
        "clean_rows bigint, overnight_sessions bigint, overnight_session_fraction double, panel_rows bigint, stations bigint, "
        "locations bigint, panel_start timestamp, panel_end timestamp, target_mean double, target_zero_fraction double, "
        "train_rows bigint, test_rows bigint, test_start timestamp, best_model string, top_features array<string>",
    )
    write_report(report, f"{out}/run_report")
    return report


def _comparison_metrics(table: DataFrame, task: str) -> DataFrame:
    return table.select(F.lit(task).alias("task"), "model", "mae", "rmse", "r2", "wmape_pct")


def extended_inputs(table: DataFrame) -> list[str]:
    """Every feature of the extended table that a model may use, the energy families included."""
    return sorted(c for c in fx.feature_columns(table) if dict(table.dtypes)[c] != "string")


def extended_analysis_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Extended run: extended features, demand and stacked energy models, evaluation, segments and forecasts.

    Writes every result table under ``output_dir`` and returns one row per table with its row count.
    """
    from voltspan.operators import segments
    from voltspan.plans import drivers
    from voltspan.plans import forecasting as forecast_jobs

    out = (output_dir or new_work_dir(spark, "extended-analysis-run")).rstrip("/")
    written: list[tuple[str, str]] = []

    def keep(df: DataFrame, name: str) -> DataFrame:
        path = f"{out}/{name}"
        write_table(df, path)
        written.append((name, path))
        return spark.read.parquet(path)

    sessions.run_session_cleaning(spark, data_dir, out)
    written += [("clean_sessions", f"{out}/clean_sessions"), ("rejected_sessions", f"{out}/rejected_sessions")]
    panel = keep(sessions.station_hour_panel(spark, data_dir), "station_hour_panel")
    profiling.assert_unique_panel(panel)
    table = keep(feature_jobs.feature_table_extended(spark, data_dir), "feature_table_extended")
    train, test = validation.train_test(table)
    audit = keep(
        validation.feature_audit(train, extended_inputs(table), fx.EXTENDED.audit_threshold),
        "feature_audit",
    )
    kept = validation.kept_features(audit)
    keep(validation.split_summary(table), "split_summary")
    demand_table, demand_models, demand_winner = compare_models(train, test, kept, "session_count", folds_cap=5)
    demand_table = keep(demand_table, "demand_model_comparison")
    demand_preds = keep(demand_models[demand_winner].predict(test), "demand_test_predictions_raw")
    keep(evaluation.prediction_errors(demand_preds), "demand_test_predictions")
    keep(evaluation.series_metrics(demand_preds), "demand_series_metrics")
    keep(evaluation.system_actual_vs_predicted(evaluation.prediction_errors(demand_preds)), "demand_system_actual_vs_predicted")
    winner = demand_models[demand_winner]

    stacked_train, stacked_test = with_demand(winner, train), with_demand(winner, test)
    energy_inputs = [c for c in kept if "energy" in c] + ["predicted_demand"]
    energy_table, energy_models, energy_winner = compare_models(
        stacked_train, stacked_test, energy_inputs, "total_energy_kwh", folds_cap=5
    )
    energy_table = keep(energy_table, "energy_model_comparison")
    energy_preds = energy_models[energy_winner].predict(stacked_test)
    keep(evaluation.prediction_errors(energy_preds, "total_energy_kwh"), "energy_test_predictions")
    metrics = _comparison_metrics(demand_table, "demand").unionByName(_comparison_metrics(energy_table, "energy"))
    keep(evaluation.leaderboard(metrics), "model_leaderboard")
    keep(evaluation.baseline_uplift(metrics), "baseline_uplift")
    keep(drivers.driver_profiles(spark, data_dir), "driver_profiles")
    assignments, score = drivers.segmentation(spark, data_dir)
    assignments = keep(assignments, "segment_assignments")
    keep(segments.segment_summary(assignments, drivers.driver_profiles(spark, data_dir), score), "segment_summary")
    keep(segments.pca_projection(drivers.clustering_points(spark, data_dir)), "driver_pca_projection")
    hourly = keep(forecast_jobs.hourly_forecast(spark, data_dir), "hourly_forecast")
    keep(forecasting.daily_forecast(hourly), "daily_station_forecast")
    keep(forecasting.system_forecast(hourly), "system_forecast")
    rows = [(name, path, spark.read.parquet(path).count()) for name, path in written]
    return spark.createDataFrame(rows, "table string, path string, rows bigint")
