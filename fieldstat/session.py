"""Spark session settings used by every job.

Times in the source tables are naive UTC, so the session time zone is pinned to
UTC. Adaptive execution re-plans joins and shuffle partition counts at run time
and splits skewed join partitions; Parquet output is ZSTD compressed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # A union of children hash-partitioned alike may otherwise report their
    # partitioning while its partition counts differ at run time.
    "spark.sql.unionOutputPartitioning": "false",
    # State of streams grows with all keys ever seen; it is kept on disk, not in the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}
STATIC_KEYS = ("spark.ui.enabled",)


def build_session(master: str | None = None, app_name: str = "fieldstat",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable settings the jobs rely on to an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key not in STATIC_KEYS and spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Where the setting is missing, a local session gets a new local folder; on a
    cluster that folder would be invisible to the executors, so it is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("spark.checkpoint.dir must name a folder on storage shared by the cluster")
        configured = tempfile.mkdtemp(prefix="fieldstat-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured


def scratch_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder below the shared checkpoint folder, another one on every call."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}/run-{uuid.uuid4().hex}"
