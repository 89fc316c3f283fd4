"""Reading a table's needed columns under fixed names, whatever else the table holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltspan.session import materialize

ROW = "_row"


def texts(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id`` (long), ``text`` (null read as empty) and the named further columns; the rest is dropped.

    Operators start from this, so that extra columns can't clash with their own.
    """
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *more
    )


def numbered(docs: DataFrame) -> DataFrame:
    """``docs``, stored, with a number of its own for every row in ``ROW``: a ``doc_id`` can be missing or repeated."""
    return materialize(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")
