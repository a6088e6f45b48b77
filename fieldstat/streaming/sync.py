"""Offline device synchronisation as a stream.

A device sends its interviews in batches, often more than once. The stream reads the table ``sync_batches``, splits each
batch into its interviews and gives every one an outcome:

* ``rejected``, with the reason, when it has no device-side id, its survey is not collecting, its service is unknown,
  not used by the survey or needs an interviewer who isn't named, or one of its answers fails its check;
* ``duplicate`` when its device-side id belongs to a stored interview or one accepted before;
* ``accepted`` otherwise.

One bad interview never cancels its batch, and a rejected interview doesn't use up its id, so a corrected copy is
accepted later. Who owns an id is kept in a keyed state store, which survives restarts. The ids of the interviews stored
before the first run are kept beside it, so that only those that a device sends again enter the state. A batch that
arrives again unchanged changes nothing.

Outcomes go to one folder per epoch, written with overwrite, so an epoch that runs again replaces only its own rows.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from fieldstat.functions.columns import json_string_array
from fieldstat.plans.gold import COLLECTION_SERVICES, ENUMERATOR_SERVICES
from fieldstat.storage import exists
from fieldstat.streaming.streams import run_to_completion

COLLECTING = ("active", "pilot")    # survey statuses that take interviews
OUTCOMES = ("batch_id string, device_id string, document int, client_uuid string, outcome string, reason string, "
            "question_code string")


class IdOwners(StatefulProcessor):
    """The state of one device-side id: the interview that it belongs to.

    Rejected interviews and empty batches come with a key of their own, which only keeps copies from counting again.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.owner = handle.getValueState("owner", "owner string")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        claims = sorted(rows, key=lambda r: [(v is None, v) for v in (r.received_at, r.batch_id, r.document)])
        known = self.owner.get()
        if known is None and claims[0].is_stored:
            known = ("stored interview",)
            self.owner.update(known)
        owned, seen = known is not None, set()
        for row in claims:
            if (row.batch_id, row.document) in seen:
                continue
            seen.add((row.batch_id, row.document))
            if known and row.claim == known[0]:
                continue
            if not owned:
                self.owner.update((row.claim,))
            yield Row(batch_id=row.batch_id, device_id=row.device_id, document=row.document, client_uuid=row.client_uuid,
                      outcome="duplicate" if owned else row.outcome, reason=row.reason, question_code=row.question_code)
            owned = True

    def close(self) -> None:
        pass


def claims_of(documents: DataFrame, surveys: DataFrame) -> DataFrame:
    """What each checked device document asks for: the id that it claims, or why it is rejected."""
    own = surveys.select(F.col("id").alias("survey_id"), F.col("status").alias("_status"),
                         json_string_array("collection_services").alias("_services"))
    service, uuid = F.col("collection_service"), F.col("client_uuid")
    fault = F.get(F.filter("checked", lambda a: ~a["accepted"]), F.lit(0))
    general = (F.when(uuid.isNull() | (uuid == ""), "missing_client_uuid")
               .when(~F.coalesce(F.col("_status").isin(*COLLECTING), F.lit(False)), "survey_not_collecting")
               .when(~service.isin(*[s[0] for s in COLLECTION_SERVICES]), "unknown_service")
               .when(~F.coalesce(F.array_contains("_services", service), F.lit(False)), "service_not_used")
               .when(F.col("questionnaire_id").isNull(), "no_published_questionnaire")
               .when(service.isin(*ENUMERATOR_SERVICES) & F.col("enumerator_id").isNull(), "missing_interviewer"))
    rows = documents.join(own, "survey_id", "left").select(
        "batch_id", "device_id", "document", "client_uuid", "received_at", general.alias("general"), fault.alias("fault"))
    claim = F.concat_ws(":", "batch_id", F.coalesce("document", F.lit(0)))
    outcome = F.when(F.col("document").isNull(), "empty").when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    rows = rows.withColumns({"claim": claim, "reason": F.when(F.col("document").isNotNull(), F.coalesce("general", "fault.reason")),
                             "question_code": F.when(F.col("general").isNull(), F.col("fault.question_code"))})
    return rows.withColumn("outcome", outcome).withColumn(
        "key", F.when(F.col("outcome") == "accepted", uuid).otherwise(claim)).drop("general", "fault")


def sync_ingest(documents: DataFrame, surveys: DataFrame, interviews: DataFrame, work: str) -> DataFrame:
    """Run a stream of checked device documents to its present end; return the outcomes of all runs on ``work``.

    ``interviews`` are those stored before the first run; later runs read their ids from ``work``.
    """
    spark = documents.sparkSession
    ids = f"{work}/stored-ids"
    if not exists(spark, f"{ids}/_SUCCESS"):
        interviews.where("client_uuid <> ''").select(F.col("client_uuid").alias("key")).write.mode("append").parquet(ids)
    stored = spark.read.schema("key string").parquet(ids).distinct().withColumn("is_stored", F.lit(True))
    outcomes = claims_of(documents, surveys).join(stored, "key", "left").groupBy("key").transformWithState(
        IdOwners(), OUTCOMES, "Append", "None")

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work}/outcomes/epoch={epoch}")

    run_to_completion(outcomes.writeStream.foreachBatch(write).outputMode("append").trigger(availableNow=True)
                      .option("checkpointLocation", f"{work}/checkpoints/outcomes").start())
    if not exists(spark, f"{work}/outcomes"):
        return spark.createDataFrame([], OUTCOMES)
    # A duplicate in a batch that came again is still one.
    return spark.read.schema(OUTCOMES).parquet(f"{work}/outcomes").dropDuplicates(["batch_id", "document"])


def batch_summaries(outcomes: DataFrame) -> DataFrame:
    """One row per batch: its interviews by outcome, the rejected ones with their reasons, and its status."""
    count = lambda outcome: F.count_if(F.col("outcome") == outcome)
    error = F.struct("document", "client_uuid", "reason", "question_code")
    return outcomes.groupBy("batch_id", "device_id").agg(
        F.count("document").alias("received"), count("accepted").alias("accepted"), count("duplicate").alias("duplicates"),
        count("rejected").alias("rejected"),
        F.array_sort(F.collect_list(F.when(F.col("outcome") == "rejected", error))).alias("errors")).withColumn(
        "status", F.when(F.col("rejected") == 0, "completed").otherwise("partial"))
