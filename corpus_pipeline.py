"""From raw documents to training shards.

Each stage takes (spark, docs, folder) and works on all that the stage before it kept.
``folder`` holds the tables ``labels`` and ``benchmark``. All stages but the last return the
columns of the documents (doc_id, text and source are used; others pass through). Rows may lack an id, a text or a
source or share an id: different texts stay different documents. Without documents every stage returns none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldstat.llm import quality_classifier
from fieldstat.llm.common import read_table, write_and_read
from fieldstat.llm.decontamination import contamination
from fieldstat.llm.label_sharding import assign_shards
from fieldstat.llm.simhash_dedup import near_duplicates
from fieldstat.llm.source_mix import mixed_documents

SHARDS = 8


def _identity() -> Column:
    """What a row is known by: different texts can share an id, or have none. Rows with an id come first."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"),
                    F.xxhash64("text").alias("text_hash"))


def _identified(docs: DataFrame) -> DataFrame:
    """``docs`` with the identity of each row in place of its id."""
    return docs.withColumn("doc_id", _identity())


def _with_identity(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` joined with ``found``, whose doc_id is an identity, renamed to _found."""
    return docs.withColumn("_row", _identity()).join(found.withColumnRenamed("doc_id", "_found"),
                                                  F.col("_row").eqNullSafe(F.col("_found")), how)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality model, learnt from the labels, rejects."""
    labels = read_table(spark, folder, "labels")
    model = quality_classifier.fit(quality_classifier.labelled_documents(docs, labels))
    return docs.where(quality_classifier.quality_score(model) >= quality_classifier.THRESHOLD)


def different_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    groups = near_duplicates(_identified(docs), shingle_words=4, radius=4)
    kept = groups.select(F.col("component_id").alias("doc_id")).distinct()
    return _with_identity(docs, kept, "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    found = contamination(_identified(docs), read_table(spark, folder, "benchmark"), slop=0).where("n_hit > 0")
    found = write_and_read(found.select("doc_id").distinct(), "contaminated")
    return _with_identity(docs, found, "left_anti").select(docs.columns)


def weighted_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take the documents as often as the mix of the sources asks for."""
    copies = mixed_documents(_identified(docs)).where("copies > 0").select("doc_id", F.col("copies").alias("_copies"))
    taken = _with_identity(docs, copies, "inner")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns)


def sharded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add ``shard`` and ``slot`` to every document, in place of columns of these names.

    Repeated documents share a shard where it has room.
    """
    docs = docs.drop("shard", "slot")
    copy = F.row_number().over(Window.partitionBy("doc_id", "_text").orderBy("doc_id"))
    rows = docs.withColumn("_text", F.xxhash64("text")).withColumn("_row", F.struct("doc_id", "_text", copy.alias("copy")))
    link = F.when(F.col("text").isNotNull(), F.hex("_text"))
    placed = assign_shards(rows.select(F.col("_row").alias("doc_id"), link.alias("link")), SHARDS)
    placed = placed.select(F.col("doc_id").alias("_placed"), "shard", "slot")
    return rows.join(placed, F.col("_row").eqNullSafe(F.col("_placed"))).select(*docs.columns, "shard", "slot")


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", different_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("source mix", weighted_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read by the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = write_and_read(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
