"""Tables that streams keep up to date on storage.

Each epoch of a stream adds its changes in a folder of its own, written with overwrite, so an epoch that runs
again after a failure replaces only itself. Once the changes outweigh the table they apply to, both are merged
into a new base. A reader merges the latest base with the changes after it, so what it reads follows the number of
keys and not the number of runs. Older folders stay until the owner of the storage clears them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldstat.storage import child_names, exists, size_of

BUCKETS = 64    # parts of a table by key, of which an epoch reads only those that it changes


def bucket_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def newest(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """A merge that keeps the latest row of each key."""
    latest = Window.partitionBy(*keys).orderBy(F.col("epoch").desc())
    return lambda rows: rows.withColumn("_r", F.row_number().over(latest)).where("_r = 1").drop("_r")


class ChangeLog:
    """One such table: ``schema`` names its columns, ``merge`` reduces base and changes to the table itself.

    ``merge`` sees a column ``epoch``, which is greater in later changes. With ``key``, the rows are stored in buckets by it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame], key: str | None = None):
        self.spark, self.path, self.merge, self.key = spark, path, merge, key
        self.schema = schema + (", bucket int" if key else "")

    def _folders(self, kind: str, after: int, before: int | None) -> dict[int, str]:
        """Complete folders of a kind by epoch."""
        found = {}
        for name in child_names(self.spark, f"{self.path}/kind={kind}"):
            epoch, folder = int(name.partition("=")[2]), f"{self.path}/kind={kind}/{name}"
            if epoch > after and (before is None or epoch < before) and exists(self.spark, f"{folder}/_SUCCESS"):
                found[epoch] = folder
        return dict(sorted(found.items()))

    def _write(self, rows: DataFrame, kind: str, epoch: int) -> None:
        writer = rows.withColumn("bucket", bucket_of(self.key)).write.partitionBy("bucket") if self.key else rows.write
        # The whole folder is replaced, not only the buckets that come again.
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{self.path}/kind={kind}/epoch={epoch}")

    def add(self, changes: DataFrame, epoch: int) -> DataFrame:
        """Store the changes of an epoch; return them as read from there, which spares computing them again."""
        self._write(changes, "changes", epoch)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/kind=changes/epoch={epoch}").drop("bucket")

    def table(self, before: int | None = None, touching: DataFrame | None = None) -> DataFrame:
        """The table as of now, or as it was before an epoch; with ``touching``, only the buckets of the keys in it."""
        bases = self._folders("base", -1, before)
        last = max(bases, default=-1)
        folders = [*([bases[last]] if bases else []), *self._folders("changes", last, before).values()]
        schema = f"{self.schema}, kind string, epoch bigint"
        rows = self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders) if folders \
            else self.spark.createDataFrame([], schema)
        if touching is not None:
            buckets = [r[0] for r in touching.select(bucket_of(self.key)).distinct().collect()]
            rows = rows.where(F.col("bucket").isin(buckets)).join(touching.select(self.key).distinct(), self.key, "left_semi")
        return self.merge(rows.drop("kind")).drop("epoch", "bucket")

    def fold(self) -> DataFrame:
        """Merge the changes into a new base if they outweigh the present one; return the table."""
        bases = self._folders("base", -1, None)
        last = max(bases, default=-1)
        changes = self._folders("changes", last, None)
        size = sum(size_of(self.spark, folder) for folder in changes.values())
        if len(changes) > 1 and size >= (size_of(self.spark, bases[last]) if bases else 0):
            self._write(self.table(), "base", max(changes))
        return self.table()
