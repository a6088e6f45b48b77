"""Reading bronze tables.

A bronze table is a Parquet dataset (one file, or a folder partitioned by
``ingest_date``) below a root folder, named after the table. Columns are matched
by name across files, so a column added in a later load reads as null in
earlier ones; a table never landed reads as a typed empty relation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldstat.sources.contracts import CONTRACTS
from fieldstat.storage import exists


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_bronze(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All loads of one bronze table, typed as its contract says."""
    contract = CONTRACTS[name]
    path = table_path(root, name)
    if not exists(spark, path):
        return spark.createDataFrame([], contract.schema)
    # The contract schema is given to the reader: no inference job, columns are
    # matched by name and a column missing from older files reads as null.
    return spark.read.schema(contract.schema).parquet(path)


def read_delimited(spark: SparkSession, path: str, table: str, sep: str = ",",
                   null_marker: str = "\\N", header: bool = True) -> DataFrame:
    """A delimited extract of a table, typed by its contract.

    The null marker (``\\N``) is distinct from the empty string, which stays an
    empty string, so a saved empty text answer is not confused with a missing one.
    """
    reader = (spark.read.schema(CONTRACTS[table].source_schema).option("header", header).option("sep", sep)
              .option("nullValue", null_marker).option("emptyValue", "").option("mode", "FAILFAST"))
    return reader.csv(path)
