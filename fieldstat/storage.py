"""Questions about stored files, answered by the file system Spark itself uses.

Every path goes through Hadoop's ``FileSystem``: a path without a scheme means
the cluster's default storage, not the disk of the machine that plans the job.
Only a missing path counts as missing; any other storage error is raised.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def exists(spark: SparkSession, path: str) -> bool:
    fs, location = _file_system(spark, path)
    return fs.exists(location)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, location = _file_system(spark, path)
    return fs.exists(location) and fs.getFileStatus(location).isDirectory()


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; none if the folder does not exist."""
    fs, location = _file_system(spark, path)
    if not fs.exists(location):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(location))


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes of a file, or of all files below a folder."""
    return contents_of(spark, path)[1]


def contents_of(spark: SparkSession, path: str) -> tuple[int, int]:
    """Number and bytes of all files below a folder; a missing folder has none."""
    fs, location = _file_system(spark, path)
    if not fs.exists(location):
        return 0, 0
    summary = fs.getContentSummary(location)
    return summary.getFileCount(), summary.getLength()
