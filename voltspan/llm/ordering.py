"""Running totals over a whole table without a single-task window."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltspan.session import materialize


def running_total(df: DataFrame, value: str, order: list[Column], name: str) -> DataFrame:
    """``df`` with the sum of ``value`` over all rows before each row in ``order``.

    Rows are dealt by ranges of the order and summed within each task; one number per
    task then shifts them. The result is stored, so pass only the columns needed.
    """

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            ends = total + np.cumsum(batch.column(value).to_numpy(zero_copy_only=False).astype("i8"))
            starts = np.concatenate([[total], ends[:-1]]).astype("i8") if len(ends) else ends
            total = int(ends[-1]) if len(ends) else total
            names = [*batch.schema.names, "_part", name]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(ends), part, "i4")), pa.array(starts)], names)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    parts = materialize(ranged.mapInArrow(within, f"{fields}, _part int, `{name}` long"), "running-total")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.groupBy("_part").agg(F.sum(value).alias("_sum")).select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_shift"))
    # One row per task that summed, so the broadcast is small whatever the table's size.
    return parts.join(F.broadcast(shifts), "_part").withColumn(name, (F.col(name) + F.col("_shift")).cast("long")).drop("_part", "_shift")
