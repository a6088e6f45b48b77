"""Structured Streaming jobs over arriving bronze files.

Each stream reads a table's files as they land (file source, contract schema),
keeps its progress in a checkpoint folder, and runs to completion on demand
with ``Trigger.AvailableNow`` so a scheduler can refresh it. Restarting on the
same checkpoint never re-reads committed input.

Keyed state (latest version of an id, first interview per device id) is a
streaming aggregation whose state store lives in the checkpoint; each
micro-batch emits the keys it changed (update mode). Tables derived from them are
updated from these changes alone: what a changed row said before is looked up and taken
back, what it says now is added.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldstat.plans.silver import silver_paradata_session
from fieldstat.sources.bronze import table_path
from fieldstat.sources.contracts import CONTRACTS
from fieldstat.storage import is_folder
from fieldstat.streaming.change_log import ChangeLog, newest

USABLE = ("completed", "submitted", "validated")


def stream_source(spark: SparkSession, root: str, table: str, max_files: int | None = None) -> DataFrame:
    """The table's files below ``root`` as a stream, with the contract schema.

    A table is either a folder of Parquet files (new files arrive into it) or a
    single ``<table>.parquet`` file in ``root``; for the latter the folder is
    watched with a file-name filter.
    """
    reader = spark.readStream.schema(CONTRACTS[table].schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(root, table)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(root)


def run_to_completion(query) -> None:
    """Wait for an AvailableNow query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# -- append-only copy ---------------------------------------------------------------


def append_copy(spark: SparkSession, root: str, table: str, out: str, checkpoint: str) -> None:
    """Append the arriving rows of a table, unchanged, to a Parquet copy (exactly once)."""
    q = (stream_source(spark, root, table).writeStream.format("parquet")
         .option("path", out).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    run_to_completion(q)


def bronze_stream_ingest(spark: SparkSession, root: str, work: str,
                         tables=("answers", "interviews", "paradata")) -> DataFrame:
    """Copy each table as a stream; report rows and distinct ids in each copy."""
    parts = []
    for t in tables:
        out, ck = f"{work}/bronze/{t}", f"{work}/checkpoints/bronze_{t}"
        append_copy(spark, root, t, out, ck)
        copy = spark.read.schema(CONTRACTS[t].schema).parquet(out)
        parts.append(copy.agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                              F.count_distinct("id").alias("distinct_ids")))
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df


# -- keyed state ------------------------------------------------------------------------


def run_epochs(updates: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run a streaming aggregation in update mode; ``process`` gets the changed keys of each epoch."""
    run_to_completion(updates.writeStream.outputMode("update").foreachBatch(process)
                      .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest_versions(stream: DataFrame, key: str, columns: list[str], *more: Column) -> DataFrame:
    """Streaming state: the latest version (by load time, then batch id) of every key."""
    value = F.struct(*[F.col(c) for c in columns], F.col("_ingested_at"), F.col("_batch_id"))
    return stream.groupBy(key).agg(F.max_by(value, F.struct("_ingested_at", "_batch_id")).alias("v"), *more).select(
        key, "v.*", *[F.col(c) for c in ("owners",) if more])


def interview_current_merge(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Upsert the interview change stream into a current-state table keyed by id."""
    log = ChangeLog(spark, f"{work}/interviews_current", "id string, status string, updated_at timestamp_ntz, "
                    "_ingested_at timestamp_ntz, _batch_id string", newest("id"))
    run_epochs(latest_versions(stream_source(spark, root, "interviews"), "id", ["status", "updated_at"]), log.add,
               f"{work}/checkpoints/interviews_current")
    return log.fold().select("id", "_batch_id", "status", "updated_at")


def idempotent_interview_start(spark: SparkSession, root: str, work: str) -> DataFrame:
    """One interview per device-side id: the earliest created, however often it is resent."""
    s = stream_source(spark, root, "interviews").where(F.col("client_uuid").isNotNull())
    state = s.groupBy("client_uuid").agg(
        F.min_by("id", F.struct("created_at", "id")).alias("kept_id"),
        F.collect_set("id").alias("ids"))
    log = ChangeLog(spark, f"{work}/interview_starts", "client_uuid string, kept_id string, ids array<string>", newest("client_uuid"))
    run_epochs(state, log.add, f"{work}/checkpoints/interview_starts")
    return log.fold().select("client_uuid", "kept_id", F.size("ids").cast("bigint").alias("ids"),
                             (F.size("ids") > 1).alias("duplicate"))


EVENTS = ("id string, interview_id string, event_type string, question_code string, occurred_at timestamp_ntz, "
          "duration_ms bigint, _ingested_at timestamp_ntz, _batch_id string, owner string")


def paradata_session_stream(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Per-interview session statistics, kept up to date from the event stream.

    Events are stored by interview, each in its latest version. An epoch counts anew only the interviews that its events
    belong to, or belonged to in an earlier version.
    """
    events = ChangeLog(spark, f"{work}/paradata_events", EVENTS, newest("owner", "id"), key="owner")
    columns = [c.split()[0] for c in EVENTS.split(", ")][1:6]
    counted = silver_paradata_session(spark.createDataFrame([], EVENTS))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in counted.schema)
    sessions = ChangeLog(spark, f"{work}/paradata_sessions", schema, newest("interview_id"))

    def process(batch: DataFrame, epoch: int) -> None:
        added = events.add(batch.withColumn("owner", F.explode("owners")).drop("owners"), epoch)
        touched = added.select("owner").distinct()
        own = events.table(before=epoch + 1, touching=touched).where("interview_id = owner")
        stats = silver_paradata_session(own.drop("owner"))
        # An interview that lost all its events keeps a row without a count.
        sessions.add(touched.select(F.col("owner").alias("interview_id")).join(stats, "interview_id", "left"), epoch)

    owners = F.collect_set("interview_id").alias("owners")
    run_epochs(latest_versions(stream_source(spark, root, "paradata"), "id", columns, owners), process,
               f"{work}/checkpoints/paradata_events")
    events.fold()
    return sessions.fold().where("event_count IS NOT NULL")


FIRST_EVENTS = ("id string, interview_id string, event_type string, occurred_at timestamp_ntz, "
                "_ingested_at timestamp_ntz, _batch_id string")


def first_versions(rows: DataFrame) -> DataFrame:
    """Each event as its earliest load brought it; of several at once, the one with the greatest batch id."""
    first = Window.partitionBy("id").orderBy(F.col("_ingested_at").asc(), F.col("_batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(first)).where("_r = 1").drop("_r")


def late_paradata_events(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Every device event once, marking those a strict event-time cursor would have lost.

    An event counts from its first load; the cursor of a load is the greatest event time of all earlier loads.
    The stored table of first versions takes in what arrives, so an event that is sent again counts once however late
    that is, and no state has to be kept for it. The latest event time of each load is stored beside it, one row a load.
    """
    events = ChangeLog(spark, f"{work}/first_events", FIRST_EVENTS, first_versions)
    loads = ChangeLog(spark, f"{work}/event_loads", "_ingested_at timestamp_ntz, latest timestamp_ntz",
                      lambda rows: rows.groupBy("_ingested_at").agg(F.max("latest").alias("latest")))
    columns = [c.split()[0] for c in FIRST_EVENTS.split(", ")]

    def process(batch: DataFrame, epoch: int) -> None:
        events.add(first_versions(batch.select(columns)), epoch)
        loads.add(batch.groupBy("_ingested_at").agg(F.max("occurred_at").alias("latest")), epoch)

    run_epochs(stream_source(spark, root, "paradata"), process, f"{work}/checkpoints/first_events")
    before = Window.orderBy("_ingested_at").rowsBetween(Window.unboundedPreceding, -1)
    cursors = loads.fold().select("_ingested_at", F.max("latest").over(before).alias("cursor"))
    occurred = F.col("occurred_at")
    return events.fold().join(F.broadcast(cursors), "_ingested_at", "left").select(
        "id", "interview_id", "event_type", "occurred_at",
        F.col("_ingested_at").alias("first_loaded_at"),
        (occurred.isNull() | (F.col("cursor").isNotNull() & (occurred <= F.col("cursor")))).alias("is_late"))


VISITS = ("id string, survey_id string, enumerator_id string, started_at timestamp_ntz, _ingested_at timestamp_ntz, "
          "_batch_id string, cell string")
SKETCH_SIZE = 12        # log2 of a sketch's registers: a standard error of 1.6 % at 4 KB


def active_interviewer_sketches(spark: SparkSession, root: str, work: str) -> DataFrame:
    """(survey_id, day, sketch): the interviewers with an interview started that day, as sketches that can be merged.

    A sketch can't forget anyone. So interviews are stored by survey and day, and an epoch builds the sketches anew of
    those days that its interviews belong to, or belonged to in an earlier version.
    """
    visits = ChangeLog(spark, f"{work}/visits", VISITS, newest("cell", "id"), key="cell")
    sketches = ChangeLog(spark, f"{work}/interviewer_sketches", "cell string, survey_id string, day date, sketch binary",
                         newest("cell"))
    cell = F.to_json(F.struct("survey_id", F.to_date("started_at").alias("day")))

    def process(batch: DataFrame, epoch: int) -> None:
        added = visits.add(batch.withColumn("cell", F.explode("owners")).drop("owners"), epoch)
        touched = added.select("cell").distinct()
        own = visits.table(before=epoch + 1, touching=touched).where(
            (cell == F.col("cell")) & F.col("enumerator_id").isNotNull() & F.col("started_at").isNotNull())
        built = own.groupBy("cell", "survey_id", F.to_date("started_at").alias("day")).agg(
            F.hll_sketch_agg("enumerator_id", F.lit(SKETCH_SIZE)).alias("sketch"))
        # A day that lost all its interviews keeps a row without a sketch.
        sketches.add(touched.join(built, "cell", "left"), epoch)

    stream = stream_source(spark, root, "interviews").withColumn("cell", cell)
    run_epochs(latest_versions(stream, "id", ["survey_id", "enumerator_id", "started_at"], F.collect_set("cell").alias("owners")),
               process, f"{work}/checkpoints/visits")
    visits.fold()
    return sketches.fold().where("sketch IS NOT NULL").drop("cell")


def active_interviewers(sketches: DataFrame, period: str) -> DataFrame:
    """Distinct interviewers per survey and period (week, month, quarter or year), merged from the sketches of its days."""
    return sketches.groupBy("survey_id", F.to_date(F.date_trunc(period, "day")).alias("period_start")).agg(
        F.count(F.lit(1)).alias("active_days"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("interviewers"))


def rolling_usable_rate(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Seven-day rolling count and daily rate of usable interviews per survey, from stored daily counts.

    A changed interview takes one off the day that it counted for before, and adds one to the day that it counts for now.
    """
    interviews = ChangeLog(spark, f"{work}/interviews_rate", "id string, survey_id string, status string, started_at timestamp_ntz, "
                           "_ingested_at timestamp_ntz, _batch_id string", newest("id"), key="id")
    days = ChangeLog(spark, f"{work}/usable_days", "survey_id string, day date, usable bigint",
                     lambda rows: rows.groupBy("survey_id", "day").agg(F.sum("usable").alias("usable")))

    def counted(rows: DataFrame, sign: int) -> DataFrame:
        return rows.where(F.col("status").isin(*USABLE) & F.col("started_at").isNotNull()).select(
            "survey_id", F.to_date("started_at").alias("day"), F.lit(sign).cast("bigint").alias("usable"))

    def process(batch: DataFrame, epoch: int) -> None:
        now = interviews.add(batch, epoch)
        before = interviews.table(before=epoch, touching=now)
        days.add(days.merge(counted(now, 1).unionByName(counted(before, -1))).where("usable <> 0"), epoch)

    run_epochs(latest_versions(stream_source(spark, root, "interviews"), "id", ["survey_id", "status", "started_at"]), process,
               f"{work}/checkpoints/interviews_rate")
    interviews.fold()
    rolling = days.fold().where("usable > 0").select(
        "survey_id", "usable", F.explode(F.sequence("day", F.date_add("day", 6))).alias("day"))
    return rolling.groupBy("survey_id", "day").agg(F.sum("usable").alias("usable7")).withColumn(
        "rate", F.col("usable7") / F.lit(7.0))
