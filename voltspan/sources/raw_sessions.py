"""Raw charging-session export: declared all-text schema, header mapping, missing tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Standard column names of a session export, in export order.
SESSION_COLUMNS = [
    "date",
    "station_name",
    "location_name",
    "country",
    "charge_box_id",
    "connector_id",
    "driver_id",
    "id_tag",
    "connected_time",
    "disconnected_time",
    "charge_duration_min",
    "connected_duration_min",
    "energy_provided_kwh",
    "session_status",
    "invalidity_reason",
]

MEASURE_COLUMNS = ["charge_duration_min", "connected_duration_min", "energy_provided_kwh"]
SERIES_KEYS = ["station_name", "location_name"]

# Columns a session export must provide.
REQUIRED_COLUMNS = [
    "date",
    "connected_time",
    "disconnected_time",
    "station_name",
    "location_name",
    "charge_duration_min",
    "connected_duration_min",
    "energy_provided_kwh",
]

# Export headers with a fixed standard name (units are dropped).
KNOWN_HEADERS = {
    "Date": "date",
    "Station Name": "station_name",
    "Location Name": "location_name",
    "Country": "country",
    "Charge Box ID": "charge_box_id",
    "Connector ID": "connector_id",
    "Driver ID": "driver_id",
    "ID Tag": "id_tag",
    "Connected Time": "connected_time",
    "Disconnected Time": "disconnected_time",
    "Charge Duration (min)": "charge_duration_min",
    "Connected Duration (min)": "connected_duration_min",
    "Energy Provided (kWh)": "energy_provided_kwh",
    "Session Status": "session_status",
    "Invalidity Reason": "invalidity_reason",
}

# Cell texts read as missing: the standard CSV missing-value tokens, matched exactly
# (case and surrounding white space matter). The empty string is missing too.
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

RAW_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in SESSION_COLUMNS])


class MissingColumnsError(ValueError):
    """Raised when an export lacks required columns."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__(f"missing required columns: {', '.join(missing)}")


def standard_name(header: str) -> str:
    """Standard name of an export header: fixed map first, else trimmed, lower-cased, spaces to _."""
    if header in KNOWN_HEADERS:
        return KNOWN_HEADERS[header]
    return header.strip().lower().replace(" ", "_")


def header_mapping(headers: list[str]) -> list[tuple[str, str, bool]]:
    """(original_name, standard_name, required) for each header."""
    return [(h, standard_name(h), standard_name(h) in REQUIRED_COLUMNS) for h in headers]


def require_columns(columns: list[str], required: list[str] = REQUIRED_COLUMNS) -> None:
    missing = [c for c in required if c not in set(columns)]
    if missing:
        raise MissingColumnsError(missing)


def header_mapping_frame(spark: SparkSession, headers: list[str], check: bool = True) -> DataFrame:
    """The header mapping as a DataFrame; fails listing required names no header maps to."""
    rows = header_mapping(headers)
    if check:
        require_columns([std for _, std, _ in rows])
    schema = "original_name string, standard_name string, required boolean"
    return spark.createDataFrame(rows, schema)


def null_missing_tokens(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn cells whose whole text is a missing token into NULL."""
    columns = columns or df.columns
    return df.select(
        *[
            F.when(F.col(c).isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
            if c in columns
            else F.col(c)
            for c in df.columns
        ]
    )


def export_headers(spark: SparkSession, path: str, fmt: str = "parquet", encoding: str | None = None) -> list[str]:
    """Header names of an export, without reading its rows."""
    reader = spark.read
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", False)
        if encoding:
            reader = reader.option("encoding", encoding)
    return reader.format(fmt).load(path).columns


def standardize_export(df: DataFrame) -> DataFrame:
    """Rename export headers to standard names, check required ones, keep the 15 session columns."""
    renamed = df.toDF(*[standard_name(c) for c in df.columns])
    require_columns(renamed.columns)
    present = set(renamed.columns)
    return renamed.select(
        *[
            (F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
            for c in SESSION_COLUMNS
        ]
    )


def read_raw_sessions(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    row_cap: int | None = None,
    encoding: str | None = None,
) -> DataFrame:
    """Read a session export as text with a declared schema; missing tokens become NULL.

    Headers are mapped to standard names first (failing on missing required
    columns); every source column is declared as a string so nothing is inferred.
    ``row_cap`` is off by default and only meant for smoke runs.
    """
    headers = export_headers(spark, path, fmt, encoding)
    declared = T.StructType([T.StructField(h, T.StringType(), True) for h in headers])
    reader = spark.read.schema(declared)
    if fmt == "csv":
        reader = reader.option("header", True).option("enforceSchema", False)
        if encoding:
            reader = reader.option("encoding", encoding)
    df = standardize_export(reader.format(fmt).load(path))
    if row_cap is not None:
        df = df.limit(int(row_cap))
    return null_missing_tokens(df)
