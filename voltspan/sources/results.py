"""Reading result tables that earlier jobs wrote, by candidate names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


def read_result_table(
    spark: SparkSession, folder: str, candidates: list[str], encodings: tuple[str, ...] = ("UTF-8", "ISO-8859-1")
) -> DataFrame:
    """The first existing table among the candidate names: a Parquet folder, else a headed CSV.

    CSV is read with the first encoding that decodes without replacement characters.
    """
    base = folder.rstrip("/")
    for name in candidates:
        path = f"{base}/{name}"
        for candidate in (path, f"{path}.parquet"):
            if _exists(spark, candidate):
                try:
                    return spark.read.parquet(candidate)
                except Exception:
                    pass
        csv_path = path if path.endswith(".csv") else f"{path}.csv"
        if _exists(spark, csv_path):
            last = None
            for enc in encodings:
                df = spark.read.option("header", True).option("encoding", enc).csv(csv_path)
                last = df
                text_cols = [c for c, t in df.dtypes if t == "string"]
                if not text_cols:
                    return df
                from pyspark.sql import functions as F

                bad = df.filter(F.greatest(*[F.instr(F.col(c), "�") for c in text_cols]) > 0).limit(1).count()
                if bad == 0:
                    return df
            return last
    raise FileNotFoundError(f"none of {candidates} found under {folder}")


def preview(df: DataFrame, limit: int = 100, order_by: list[str] | None = None) -> DataFrame:
    """The first ``limit`` rows (1 to 10,000) of a table, in a stable order."""
    if not 1 <= limit <= 10_000:
        raise ValueError(f"a preview shows 1 to 10,000 rows, not {limit}")
    order = order_by or df.columns
    return df.orderBy(*order).limit(limit)
