"""Exact quantiles of groups of any size.

Equal values are counted first. The counted values are then sorted by ranges over all tasks, so a large group
is spread over many of them; the counts of earlier ranges tell each range which positions it holds. Only the values at
the wanted positions leave their range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldstat.session import checkpoint_dir


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the columns of their group; null keys match each other."""
    own = groups.withColumnsRenamed({key: f"_of_{key}" for key in keys})
    match = F.lit(True)
    for key in keys:
        match &= F.col(key).eqNullSafe(F.col(f"_of_{key}"))
    return rows.join(own, match).drop(*[f"_of_{key}" for key in keys])


def exact_quantiles(df: DataFrame, keys: list[str], value: str, shares: list[float]) -> DataFrame:
    """Quantiles of ``value`` per group as columns q0, q1, ... in the order of ``shares``.

    They interpolate linearly between the sorted values at position (n - 1) * share. Null values don't
    count; a group without any other is left out.
    """
    checkpoint_dir(df.sparkSession)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    # The ranges are written once: computed again, they could fall differently.
    ranged = counts.repartitionByRange(*keys, value).withColumn("_range", F.spark_partition_id()).checkpoint()
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy(*keys, "_range").agg(F.sum("_n").alias("_in_range")).select(
        *keys, "_range", F.coalesce(F.sum("_in_range").over(earlier), F.lit(0)).alias("_before"),
        (F.sum("_in_range").over(group) - 1).alias("_last"))
    upto = Window.partitionBy(*keys, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    placed = ranged.withColumn("_upto", F.sum("_n").over(upto))
    rows = join_groups(placed, sizes, [*keys, "_range"]).select(
        *keys, value, "_last", (F.col("_before") + F.col("_upto")).alias("_end"),
        (F.col("_before") + F.col("_upto") - F.col("_n")).alias("_start"))

    def at(position: Column) -> Column:
        return F.max(F.when((F.col("_start") <= position) & (position < F.col("_end")), F.col(value)))

    picked = rows.groupBy(*keys).agg(F.max("_last").alias("_last"), *[
        at(f(F.col("_last") * F.lit(share))).alias(f"_{name}{i}")
        for i, share in enumerate(shares) for name, f in (("low", F.floor), ("high", F.ceil))])

    def between(i: int, share: float) -> Column:
        place = F.col("_last") * F.lit(share)
        low, high = F.col(f"_low{i}"), F.col(f"_high{i}")
        return F.when(low == high, low).otherwise(
            (F.ceil(place) - place) * low + (place - F.floor(place)) * high).alias(f"q{i}")

    return picked.select(*keys, *[between(i, share) for i, share in enumerate(shares)])
