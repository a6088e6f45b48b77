"""Fixity audit of WARC archives: compare two replicas by Merkle trees.

Each record has a SHA-256 digest. The records that begin in one stretch of an archive file
form a leaf range, in the order of their offsets; sixteen ranges form a node, and so on up
to one root per file. Replicas with the same root are the same. Where roots differ, only
the branches that differ are followed down, until the damaged records are found. Only
digests are shuffled, never the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldstat.llm.common import write_and_read_thin

RANGE_BYTES = 1 << 20   # stretch of a file that forms one leaf range
FAN = 16                # child ranges of a node


def record_digests(records: DataFrame) -> DataFrame:
    """(file, offset, digest) of every row of ``records`` (file, offset, record: binary).

    A null record has the digest of nothing and differs from an empty one.
    """
    digest = F.coalesce(F.sha2("record", 256), F.lit("none"))
    return records.select("file", "offset", digest.alias("digest"))


def _joined(order: Column) -> Column:
    parts = F.array_sort(F.collect_list(F.struct(order.alias("at"), "digest")))
    return F.sha2(F.array_join(F.transform(parts, lambda p: F.concat_ws(":", p["at"].cast("string"), p["digest"])),
                               ","), 256)


def merkle_levels(digests: DataFrame, height: int) -> list[DataFrame]:
    """(file, node, digest) of each level, leaf ranges first; after ``height`` levels node 0 is the root."""
    node = F.floor(F.coalesce("offset", F.lit(-1)) / RANGE_BYTES)
    levels = [digests.groupBy("file", node.alias("node")).agg(_joined(F.col("offset")).alias("digest"))]
    for _ in range(height):
        levels.append(levels[-1].groupBy("file", F.floor(F.col("node") / FAN).alias("above"))
                      .agg(_joined(F.col("node")).alias("digest")).withColumnRenamed("above", "node"))
    return levels


def _differing(one: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    both = one.withColumnRenamed("digest", "expected").join(other.withColumnRenamed("digest", "found"), keys, "full")
    return both.where(~F.col("expected").eqNullSafe(F.col("found")))


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """The records of ``replica`` that differ from ``original`` (both file, offset, record).

    Returns file, offset, damage (``altered``, ``missing`` or ``unexpected``) and both digests.
    Offsets name records: a repeated (file, offset) with equal records counts once. Rows without
    a file are not audited. Two empty or equal replicas give an empty result.
    """
    sides = [write_and_read_thin(record_digests(r).where("file is not null").distinct(), "digests")
             for r in (original, replica)]
    last = max(side.agg(F.max("offset")).first()[0] or 0 for side in sides) // RANGE_BYTES
    height = 0
    while last:
        last, height = last // FAN, height + 1
    trees = [[write_and_read_thin(level, "merkle") for level in merkle_levels(side, height)] for side in sides]
    suspect = _differing(trees[0][height], trees[1][height], ["file", "node"]).select("file", "node")
    for level in reversed(range(height)):
        parents = suspect.withColumnRenamed("node", "parent")
        below = [t[level].withColumn("parent", F.floor(F.col("node") / FAN))
                 .join(parents, ["file", "parent"], "left_semi").drop("parent") for t in trees]
        suspect = _differing(*below, ["file", "node"]).select("file", "node")
    suspect = write_and_read_thin(suspect, "suspect")
    inside = [side.withColumn("node", F.floor(F.coalesce("offset", F.lit(-1)) / RANGE_BYTES))
              .join(suspect, ["file", "node"], "left_semi").drop("node") for side in sides]
    damage = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "unexpected")
    return _differing(*inside, ["file", "offset"]).select("file", "offset", damage.otherwise("altered").alias("damage"),
                                                          "expected", "found")
