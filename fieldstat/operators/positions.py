"""Numbering of a whole sorted list without a task that holds all of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldstat.session import checkpoint_dir

ROW_BITS = 33   # monotonically_increasing_id keeps the row of a partition in its lower 33 bits


def with_position(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``position``, counted from 1 in the given order, which should be total.

    The rows are sorted by ranges and written once, each with its place in its own
    range; the rows of all earlier ranges are then added to it. Only the list of
    ranges, one row for each partition, passes through one task.
    """
    checkpoint_dir(rows.sparkSession)
    row_id = F.col("_row_id")
    placed = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_row_id", F.monotonically_increasing_id())
              .withColumn("_range", F.shiftright(row_id, ROW_BITS))
              .checkpoint(eager=True))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = row_id.bitwiseAND(F.lit((1 << ROW_BITS) - 1)) + 1
    return (placed.join(before, "_range")
            .select((F.col("_before") + place).alias("position"), *rows.columns))
