"""Gap-free surrogate keys in a given row order, without moving all rows to one task.

``row_number()`` over an unpartitioned window sends every row to a single task,
and ``monotonically_increasing_id()`` leaves gaps. Instead:

1. range-partition the rows on the order columns and sort each partition, so
   partition ``p`` holds a contiguous slice of the order;
2. number rows inside each partition (partition id and position), and cut the
   lineage with a reliable checkpoint so the range bounds, which Spark draws
   from a sample, are fixed once;
3. count rows per partition (a table with one row per partition), turn the
   counts into running offsets, broadcast them back and add the position.

The only single-task step is the running sum over the per-partition counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.session import join_small, run_folder, write_and_read


def dense_keys(
    df: DataFrame,
    order: list[str],
    key: str = "key",
    start: int = 1,
    parts: int | None = None,
    only: Column | None = None,
) -> DataFrame:
    """Add ``key``: the row's position in ``order`` (ascending, nulls first), from ``start``.

    Keys are unique and gap-free. Rows equal on every order column get
    consecutive keys in no fixed order among themselves. With ``only``, rows that do
    not meet it stay in the result without a key and are not counted.
    """
    if only is not None:
        df = df.withColumn("_unkeyed", ~F.coalesce(only, F.lit(False)))
    # Without a fixed count the ranges start from the session's shuffle partition
    # count and adaptive execution merges neighbouring small ranges, which keeps
    # them contiguous and in order.
    ranged = df.repartitionByRange(parts, *order) if parts else df.repartitionByRange(*order)
    pid = F.spark_partition_id().cast("long")
    numbered = (
        ranged.sortWithinPartitions(*([] if only is None else ["_unkeyed"]), *order)
        .withColumn("_part", pid)
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(pid, 33))
    )
    # Stored by columns, so that counting the ranges reads one column only.
    numbered = write_and_read(numbered, run_folder(df.sparkSession, "keys"))
    rows = F.count("*") if only is None else F.count_if(~F.col("_unkeyed"))
    counts = numbered.groupBy("_part").agg(rows.alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_offset") + F.col("_pos") + F.lit(start)
    return (
        join_small(numbered, offsets, "_part")
        .withColumn(key, position if only is None else F.when(~F.col("_unkeyed"), position))
        .drop("_part", "_pos", "_offset", "_unkeyed")
    )


def max_or(df: DataFrame, column: str, default: int = 0) -> int:
    """Largest value of a key column, or ``default`` when the column is empty (high-water mark)."""
    value = df.agg(F.max(column)).first()[0]
    return default if value is None else int(value)
