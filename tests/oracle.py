"""Helpers that compare a Spark query with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

TABLES = ["charging_sessions", "landed_records", "score_requests", "model_terms", "segment_labels"]


def duckdb_rows(sql: str, data_dir: Path) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = data_dir / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def normalise(value, digits: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def canonical(rows, digits: int = 6):
    return sorted((tuple(normalise(v, digits) for v in r) for r in rows), key=repr)


def assert_same(spark_df, sql: str, data_dir: Path, digits: int = 6) -> None:
    cols, expected = duckdb_rows(sql, data_dir)
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    a, b = canonical(got, digits), canonical(expected, digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    mismatches = [(x, y) for x, y in zip(a, b) if x != y]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:2]}"
