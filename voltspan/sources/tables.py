"""Locating and writing tables in a data folder."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite", **options) -> None:
    """Write a result table; CSV gets a header row."""
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer = writer.option("header", True)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.format(fmt).save(path)


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Write a small report DataFrame as JSON lines in a single file, and read it back."""
    df.coalesce(1).write.mode("overwrite").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def report_to_json(row_dict: dict) -> str:
    return json.dumps(row_dict, default=str, sort_keys=True)
