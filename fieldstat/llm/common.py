"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldstat.session import scratch_dir
from fieldstat.storage import size_of

BLOCK_CHARS = 2_000_000  # text that a task holds in split form at a time
THIN_BYTES = 16_000_000  # of Parquet in a partition of a table of ids and numbers
BUCKET_ROWS = 50_000     # rows that one task numbers


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def write_and_read(df: DataFrame, name: str, options: dict[str, int] | None = None) -> DataFrame:
    """Cut the lineage: write the rows to a new shared folder, with ``options`` of Parquet, and read them back."""
    path = scratch_dir(df.sparkSession, name)
    df.write.options(**options or {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_and_read_thin(df: DataFrame, name: str) -> DataFrame:
    """The same for tables of ids and numbers, read back in as few partitions as their size asks for.

    What fits in one partition is then grouped and joined without a shuffle, which spares
    iterative jobs most of their small tasks.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    parts = size_of(df.sparkSession, path) // THIN_BYTES + 1
    return df.sparkSession.read.schema(df.schema).parquet(path).coalesce(parts)


@contextmanager
def arrow_batches(spark: SparkSession, limit: int) -> Iterator[None]:
    """Hand rows to Python in batches of about ``limit`` bytes while the block runs.

    Only what is written or collected inside is affected; afterwards the session's own limit holds again.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(limit))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def text_blocks(texts: Sequence[str | None], limit: int = BLOCK_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` characters; a longer text is alone in its range."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if size and size + n > limit:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def running_total(df: DataFrame, group: list[str], value: Column, order: list[Column], bucket: Column,
                  name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows ahead of each row in its group.

    The order is that of ``bucket``, then ``order``. Each task sorts one bucket of
    one group; the totals of the buckets before it come from a small aggregate, so
    no task sees a whole group.
    """
    rows = df.withColumns({"_bucket": bucket, "_value": value})
    totals = rows.groupBy(*group, "_bucket").agg(F.sum("_value").alias("_total"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(c).alias(f"_o_{c}") for c in group], F.col("_bucket").alias("_o_bucket"),
                            F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    match = F.col("_bucket") == F.col("_o_bucket")
    for c in group:
        match &= F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    inside = Window.partitionBy(*group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    return (rows.join(offsets, match).withColumn(name, F.col("_offset") + F.col("_inside"))
            .drop("_bucket", "_value", "_inside", "_offset", "_o_bucket", *[f"_o_{c}" for c in group]))


def bucket_count(rows: int) -> int:
    """Buckets for numbering so many rows."""
    return rows // BUCKET_ROWS + 1


_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            factors = np.full(2 * n, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.cumprod(factors)
    return _powers["up"], _powers["down"]


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order; on large arrays many times faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]][:len(values)]]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def hashed_tokens(texts: Sequence[str | None], kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, 64-bit hash) of each token of some texts, in order.

    ``kinds`` gives each byte of UTF-8 a kind: 0 separates tokens, a run of 1 is one token, each 2
    is a token of its own. Hashes come from running sums over the bytes, without a step per token.
    """
    data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    raw = np.frombuffer(b"\n".join(data) + b"\n", np.uint8)
    kind = kinds[raw]
    word = np.r_[False, kind == 1, False]
    mark = kind == 2
    starts = np.flatnonzero(mark | word[1:-1] & ~word[:-2])
    ends = np.flatnonzero(mark | word[1:-1] & ~word[2:]) + 1
    up, down = _power(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[raw] * up[:len(raw)], out=sums[1:])
    borders = np.cumsum([len(d) + 1 for d in data])
    return np.searchsorted(borders, starts, "right"), mixed((sums[ends] - sums[starts]) * down[starts])
