"""Fieldwork jobs: interviewer eligibility, workload, assignment and monitoring.

All jobs read the current records (latest version per key). The automatic
assignment matches units with the free slots of interviewers, pool by pool.
"""

from __future__ import annotations

import datetime as dt
import heapq

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldstat.functions.columns import USABLE_STATUSES, json_string_array
from fieldstat.operators.dedup import latest
from fieldstat.operators.positions import with_position
from fieldstat.session import checkpoint_dir

OPEN_STATUSES = ("assigned", "in_progress")
DEFAULT_DAILY_CAPACITY = 8  # interviews per day assumed when a profile has no capacity
LOW_SCORE = 0.6
NO_ZONE = "\x00"  # pool key of interviewers without zone (no real zone name starts with NUL)


def survey_services(surveys: DataFrame) -> DataFrame:
    """(survey_id, service): distinct elements of each survey's service list (JSON array)."""
    return (surveys.select(F.col("id").alias("survey_id"),
                           F.explode(json_string_array("collection_services")).alias("service"))
            .where(F.col("service").isNotNull()).distinct())


def enumerator_open_load(assignments: DataFrame) -> DataFrame:
    """Open assignments (assigned or in progress) per survey and interviewer."""
    return (assignments.where(F.col("enumerator_id").isNotNull() & F.col("status").isin(*OPEN_STATUSES))
            .groupBy("survey_id", "enumerator_id").agg(F.count(F.lit(1)).alias("open_assignments")))


def eligible_enumerators(surveys: DataFrame, enumerators: DataFrame) -> DataFrame:
    """Interviewers eligible for each service of each survey.

    Eligible: active, trained, and certified for the service, where no list or an
    empty list means every service. Certified interviewers are matched on the
    service with an equi join; the rest pair with every survey service, a table
    bounded by the number of surveys times their services.
    """
    services = survey_services(surveys)
    ready = enumerators.where((F.col("status") == "active") & F.col("training_completed"))
    certs = F.col("certified_services")
    n = F.json_array_length(certs)
    listed = (ready.where(n > 0)
              .select("user_id", F.explode(json_string_array(certs)).alias("service")))
    certified = listed.join(services, "service")
    anyone = ready.where(certs.isNull() | (n == 0)).select("user_id")
    universal = anyone.crossJoin(F.broadcast(services))
    return (certified.unionByName(universal).select("survey_id", "service", "user_id").distinct())


def _take_slots(units: pd.DataFrame, slots: pd.DataFrame) -> pd.DataFrame:
    """Give each unit, in order, the first free slot of its pool, or of all pools where it has none."""
    queues = {pool: list(zip(rows["level"], rows["user_id"]))[::-1]
              for pool, rows in slots.sort_values(["level", "user_id"]).groupby("pool")}
    heads = [(*queue[-1], pool) for pool, queue in queues.items()]
    heapq.heapify(heads)
    chosen = []
    for pool in units.sort_values("unit_rank")["pool"]:
        if pd.isna(pool):
            # Heads that a unit of their own pool took in the meantime are replaced by the next ones.
            while heads and (not queues[heads[0][2]] or queues[heads[0][2]][-1] != heads[0][:2]):
                stale = heads[0][2]
                heapq.heappop(heads)
                if queues[stale]:
                    heapq.heappush(heads, (*queues[stale][-1], stale))
            pool = heads[0][2] if heads else None
        queue = queues.get(pool)
        chosen.append(queue.pop()[1] if queue else None)
    return units.sort_values("unit_rank")[["id", "due_date"]].assign(user_id=chosen)


def auto_assignment(pending: DataFrame, units: DataFrame, eligible: DataFrame, enumerators: DataFrame,
                    open_load: DataFrame, as_of: dt.date, days: int = 7,
                    limit: int = 10000) -> DataFrame:
    """Assign pending units to interviewers of their zone, least-loaded first within capacity.

    Each unit in order goes to the pool member with the least load, ties by smallest
    user id, among those with load < capacity x days. An interviewer therefore offers
    one slot at each level ``load, load+1, ..., cap-1``, and every unit takes the first
    free slot of its pool in (level, user id) order. A unit whose zone has no
    interviewers turns to those without zone, and if there are none, to the first free
    slot of any zone. Pools are matched apart from each other, unless such units
    tie them together. A run holds at most ``limit`` units and as many slots of a pool.
    """
    order = [F.col("priority").asc_nulls_last(), F.col("geo_level_1").asc_nulls_last(),
             F.col("id").asc_nulls_last()]
    u = units.select(F.col("id").alias("sample_unit_id"), "geo_level_1")
    # Both inputs of the matching are read more than once, so they are written first.
    checkpoint_dir(pending.sparkSession)
    first = (pending.join(u, "sample_unit_id", "left")
             .orderBy(*order).limit(limit)
             .withColumn("unit_rank", F.row_number().over(Window.orderBy(*order)))
             .checkpoint(eager=True))

    profile = enumerators.select("user_id", "base_zone", "daily_capacity")
    members = (eligible.select("user_id").distinct().join(profile, "user_id")
               .join(open_load.select(F.col("enumerator_id").alias("user_id"),
                                      F.col("open_assignments").alias("load")), "user_id", "left")
               .select("user_id", F.coalesce("base_zone", F.lit(NO_ZONE)).alias("pool"),
                       F.coalesce("load", F.lit(0)).cast("int").alias("load"),
                       (F.coalesce("daily_capacity", F.lit(DEFAULT_DAILY_CAPACITY)) * F.lit(days))
                       .cast("int").alias("cap"))
               .checkpoint(eager=True))

    pools = members.select("pool").distinct()
    without_zone = pools.agg(F.max(F.when(F.col("pool") == NO_ZONE, F.col("pool"))).alias("without_zone"))
    placed = (first.join(pools, F.col("geo_level_1") == F.col("pool"), "left").crossJoin(without_zone)
              .withColumn("pool", F.coalesce("pool", "without_zone")))
    tied = placed.agg(F.coalesce(F.max(F.col("pool").isNull()), F.lit(False)).alias("tied"))
    group = F.when(F.col("tied"), F.lit("")).otherwise(F.col("pool")).alias("group")

    in_pool = Window.partitionBy("pool").orderBy("level", "user_id")
    slots = (members.where("load < cap")
             .select("user_id", "pool", F.explode(F.sequence("load", F.least(
                 F.col("cap") - 1, F.col("load") + F.lit(limit)))).alias("level"))
             .withColumn("_k", F.row_number().over(in_pool)).where(F.col("_k") <= limit))
    chosen = (placed.crossJoin(tied).select(group, "id", "due_date", "unit_rank", "pool").groupBy("group")
              .cogroup(slots.crossJoin(tied).select(group, "pool", "level", "user_id").groupBy("group"))
              .applyInPandas(_take_slots, "id string, due_date date, user_id string"))
    due = F.when(F.col("user_id").isNotNull(),
                 F.coalesce(F.col("due_date"), F.date_add(F.lit(as_of), days)))
    return chosen.select(F.col("id").alias("assignment_id"), F.col("user_id").alias("enumerator_id"),
                         due.alias("due_date"))


def assignment_counts(result: DataFrame) -> DataFrame:
    """Assigned and unassigned totals and units per interviewer of an assignment run."""
    totals = result.agg(F.count("enumerator_id").alias("assigned"),
                        F.count_if(F.col("enumerator_id").isNull()).alias("unassigned"))
    per = result.where(F.col("enumerator_id").isNotNull()).groupBy("enumerator_id").agg(
        F.count(F.lit(1)).alias("units"))
    return per.crossJoin(totals)


def apply_assignment(assignments: DataFrame, result: DataFrame) -> DataFrame:
    """Assignments with the chosen ones set to status assigned, interviewer and due date."""
    r = result.where(F.col("enumerator_id").isNotNull()).select(
        F.col("assignment_id").alias("id"), F.col("enumerator_id").alias("_to"), F.col("due_date").alias("_due"))
    hit = F.col("_to").isNotNull()
    return assignments.join(r, "id", "left").select(
        *[F.when(hit, F.col("_to")).otherwise(F.col(c)).alias(c) if c == "enumerator_id"
          else F.when(hit, F.lit("assigned")).otherwise(F.col(c)).alias(c) if c == "status"
          else F.when(hit, F.col("_due")).otherwise(F.col(c)).alias(c) if c == "due_date"
          else F.col(c) for c in assignments.columns])


def transfer_assignments(assignments: DataFrame, requests: DataFrame, on: dt.date) -> DataFrame:
    """Outcome of each request (id, assignment_id, new_enumerator_id, reason, requested_at) for another interviewer.

    The requests for one assignment apply in the order in which they were made, so a later
    one moves it on from the interviewer chosen by the one before. ``refused``: the
    assignment is done or the request names nobody; ``unknown``: no such assignment. An
    accepted transfer sets the status to assigned and leaves a dated note.
    """
    a = assignments.select(F.col("id").alias("assignment_id"), "survey_id", "enumerator_id", "status")
    before = (Window.partitionBy("assignment_id").orderBy("requested_at", "id")
              .rowsBetween(Window.unboundedPreceding, -1))
    to, done = F.col("new_enumerator_id"), F.col("status") == "done"
    rows = (requests.withColumn("_earlier", F.last(to, ignorenulls=True).over(before))
            .join(a.withColumn("_known", F.lit(True)), "assignment_id", "left")
            .withColumn("_moved", F.col("_earlier").isNotNull() & ~F.coalesce(done, F.lit(False))))
    holder = F.when(F.col("_moved"), F.col("_earlier")).otherwise(F.col("enumerator_id"))
    status = F.when(F.col("_known") & F.col("_moved"), F.lit("assigned")).otherwise(F.col("status"))
    outcome = (F.when(F.col("_known").isNull(), F.lit("unknown"))
               .when(F.coalesce(done, F.lit(False)) | to.isNull(), F.lit("refused")).otherwise(F.lit("transferred")))
    moved = outcome == "transferred"
    note = F.when(moved, F.format_string("[%s] transferred from %s to %s: %s", F.lit(on.isoformat()),
                                         F.coalesce(holder, F.lit("-")), to, F.coalesce("reason", F.lit(""))))
    return rows.select(
        F.col("id").alias("request_id"), "assignment_id", "survey_id",
        F.when(F.col("_known"), holder).alias("from_enumerator_id"), to.alias("to_enumerator_id"),
        status.alias("old_status"), F.when(moved, F.lit("assigned")).otherwise(status).alias("new_status"),
        outcome.alias("outcome"), note.alias("note"))


def assignment_status_update(assignments: DataFrame, interviews: DataFrame) -> DataFrame:
    """Each assignment's status derived from its latest interview."""
    w = Window.partitionBy("assignment_id").orderBy(F.col("updated_at").desc_nulls_last(),
                                                    F.col("id").desc_nulls_last())
    last = (interviews.where(F.col("assignment_id").isNotNull())
            .withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select(F.col("assignment_id").alias("id"), F.col("status").alias("_interview_status")))
    s = F.col("_interview_status")
    new = (F.when(s == "rejected", F.lit("assigned"))
           .when(s.isin(*USABLE_STATUSES), F.lit("done")).otherwise(F.col("status")))
    return assignments.join(last, "id", "left").select(
        "id", F.col("status").alias("old_status"), new.alias("new_status"),
        (~F.col("status").eqNullSafe(new)).alias("changed"))


def enumerator_performance(interviews: DataFrame, open_load: DataFrame, survey_id: str,
                           since: dt.datetime | None = None) -> DataFrame:
    """Interviewer performance within a survey, rates rounded half-even."""
    rows = interviews.where((F.col("survey_id") == survey_id) & F.col("enumerator_id").isNotNull())
    if since is not None:
        text = since if isinstance(since, str) else since.isoformat(sep=" ")
        rows = rows.where(F.col("started_at") >= F.lit(text).cast("timestamp_ntz"))
    s = F.col("status")
    agg = rows.groupBy("enumerator_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(s.isin(*USABLE_STATUSES)).alias("completed"),
        F.count_if(s == "rejected").alias("rejected"),
        F.count_if(s == "partial").alias("partial"),
        # decimal means, so that half-even rounding sees the exact mean and not a
        # binary neighbour of a tie
        F.avg(F.col("duration_seconds").cast("decimal(20,0)")).alias("_dur"),
        F.avg(F.col("quality_score").cast("decimal(20,9)")).alias("_score"),
    )
    load = open_load.where(F.col("survey_id") == survey_id).select("enumerator_id", "open_assignments")
    return agg.join(load, "enumerator_id", "left").select(
        "enumerator_id", "total", "completed", "rejected", "partial",
        F.bround(F.col("completed") / F.col("total"), 3).alias("completion_rate"),
        F.bround(F.col("rejected") / F.col("total"), 3).alias("rejection_rate"),
        F.coalesce(F.bround(F.col("_dur") / F.lit(60), 1).cast("double"), F.lit(0.0)).alias("avg_duration_minutes"),
        F.coalesce(F.bround("_score", 3).cast("double"), F.lit(0.0)).alias("avg_quality_score"),
        F.coalesce("open_assignments", F.lit(0)).cast("bigint").alias("open_load"),
    )


def survey_fieldwork_progress(surveys: DataFrame, interviews: DataFrame,
                              assignments: DataFrame) -> DataFrame:
    """Fieldwork progress per survey broken down by interview status, service and assignment status."""
    # Interviews are counted once, by all that any breakdown asks for; the breakdowns add up these few counts.
    counted = interviews.groupBy("survey_id", "status", "collection_service").agg(F.count(F.lit(1)).alias("n"))
    usable = F.col("status").isin(*USABLE_STATUSES)
    row = lambda dimension, value: F.struct(F.lit(dimension).alias("dimension"), value.alias("value"))
    breakdowns = F.array_compact(F.array(
        row("interview_status", F.col("status")), F.when(usable, row("collection_service", F.col("collection_service"))),
        F.when(usable, row("total", F.lit("usable")))))
    tasks = assignments.groupBy("survey_id", F.col("status").alias("value")).agg(F.count(F.lit(1)).alias("n")).select(
        "survey_id", F.lit("assignment_status").alias("dimension"), "value", "n")
    every = surveys.select(F.col("id").alias("survey_id"), F.lit("total"), F.lit("usable"), F.lit(0).cast("bigint"))
    rows = counted.select("survey_id", "n", F.inline(breakdowns)).select("survey_id", "dimension", "value", "n") \
        .union(tasks).union(every).groupBy("survey_id", "dimension", "value").agg(F.sum("n").alias("count"))
    target = F.when(F.col("dimension") == "total", F.nullif("target_sample", F.lit(0)))
    return rows.join(surveys.select(F.col("id").alias("survey_id"), "target_sample"), "survey_id", "left").select(
        "survey_id", "dimension", "value", "count", F.bround(F.col("count") / target, 3).alias("completion"))


def flagged_interviews(interviews: DataFrame, survey_id: str, threshold: float = LOW_SCORE,
                       limit: int = 200) -> DataFrame:
    """Completed or submitted interviews scoring below a threshold, worst first."""
    rows = interviews.where((F.col("survey_id") == survey_id)
                            & F.col("status").isin("completed", "submitted")
                            & (F.col("quality_score") < threshold)).select(
        "id", "enumerator_id", "collection_service", "quality_score", "quality_flags")
    order = [F.col("quality_score").asc(), F.col("id").asc()]
    top = rows.orderBy(*order).limit(limit)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


NEXT_OPEN = 100  # open assignments listed per interviewer in the workload view


def enumerator_workload(enumerators: DataFrame, assignments: DataFrame, interviews: DataFrame,
                        answers: DataFrame, as_of: dt.date) -> DataFrame:
    """Daily workload per interviewer: open assignments, interviews finished and answers recorded.

    ``answers`` holds all versions, the other tables the current ones.
    """
    open_rows = assignments.where(F.col("status").isin(*OPEN_STATUSES) & F.col("enumerator_id").isNotNull())
    counts = open_rows.groupBy("enumerator_id").agg(F.count(F.lit(1)).alias("open"))
    w = Window.partitionBy("enumerator_id").orderBy(
        F.col("priority").asc_nulls_last(), F.col("due_date").asc_nulls_last(), F.col("id").asc())
    nxt = (open_rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= NEXT_OPEN)
           .groupBy("enumerator_id")
           .agg(F.array_sort(F.collect_list(F.struct("_r", "id"))).alias("_next"))
           .select("enumerator_id", F.transform("_next", lambda s: s["id"]).alias("next_ids")))
    day = F.lit(as_of)
    done = (interviews.where(F.col("status").isin(*USABLE_STATUSES) & (F.to_date("ended_at") == day))
            .groupBy("enumerator_id").agg(F.count(F.lit(1)).alias("done_today")))
    # Only answers with a version of that day can count, so only those are reduced to their current version.
    touched = answers.where(F.to_date("answered_at") == day).select("id").distinct()
    todays = latest(answers.join(touched, "id", "left_semi"), "id").where(F.to_date("answered_at") == day).select("interview_id")
    owners = interviews.select(F.col("id").alias("interview_id"), "enumerator_id")
    recorded = (todays.join(owners, "interview_id").groupBy("enumerator_id")
                .agg(F.count(F.lit(1)).alias("answers_today")))
    e = enumerators.select(F.col("user_id").alias("enumerator_id"))
    return (e.join(counts, "enumerator_id", "left").join(nxt, "enumerator_id", "left")
            .join(done, "enumerator_id", "left").join(recorded, "enumerator_id", "left")
            .select(F.col("enumerator_id").alias("user_id"),
                    F.coalesce("open", F.lit(0)).cast("bigint").alias("open"),
                    F.coalesce("next_ids", F.array().cast("array<string>")).alias("next_ids"),
                    F.coalesce("done_today", F.lit(0)).cast("bigint").alias("done_today"),
                    F.coalesce("answers_today", F.lit(0)).cast("bigint").alias("answers_today")))


def scoped_interviews(interviews: DataFrame, enumerators: DataFrame, surveys: DataFrame,
                      user_id: str, role: str, org_id: str) -> DataFrame:
    """Interviews a user may see: own rows as interviewer, the team's rows as supervisor."""
    in_org = surveys.where(F.col("org_id") == org_id).select(F.col("id").alias("survey_id"))
    rows = interviews.join(in_org, "survey_id", "left_semi")
    if role == "enumerator":
        rows = rows.where(F.col("enumerator_id") == user_id)
    elif role == "supervisor":
        team = enumerators.where(F.col("supervisor_id") == user_id).select(
            F.col("user_id").alias("enumerator_id"))
        rows = rows.join(team, "enumerator_id", "left_semi")
    else:
        raise ValueError(f"unknown role {role!r}")
    return rows.select("id", "survey_id", "enumerator_id", "status")


def current_questionnaire_versions(questionnaires: DataFrame) -> DataFrame:
    """Per survey: current published version, older published ones to archive, next version number."""
    published = questionnaires.where(F.col("status") == "published")
    w = Window.partitionBy("survey_id").orderBy(F.col("version").desc_nulls_last(), F.col("id").asc())
    ranked = published.withColumn("_r", F.row_number().over(w))
    current = ranked.where("_r = 1").select("survey_id", F.col("id").alias("current_id"),
                                            F.col("version").alias("current_version"))
    archive = ranked.where("_r > 1").groupBy("survey_id").agg(
        F.array_sort(F.collect_list("id")).alias("to_archive"))
    nxt = questionnaires.groupBy("survey_id").agg((F.max("version") + 1).alias("next_version"))
    return (nxt.join(current, "survey_id", "left").join(archive, "survey_id", "left")
            .select("survey_id", "current_id", "current_version",
                    F.coalesce("to_archive", F.array().cast("array<string>")).alias("to_archive"),
                    "next_version"))


def survey_overview(surveys: DataFrame, versions: DataFrame, interviews: DataFrame) -> DataFrame:
    """One overview line per survey."""
    usable = (interviews.where(F.col("status").isin(*USABLE_STATUSES))
              .groupBy("survey_id").agg(F.count(F.lit(1)).alias("_u")))
    target = F.col("target_sample")
    return (surveys.select(F.col("id").alias("survey_id"), "code", "status",
                           F.col("collection_services").alias("services"), "target_sample")
            .join(versions.select("survey_id", "current_version"), "survey_id", "left")
            .join(usable, "survey_id", "left")
            .select("survey_id", "code", "status", "current_version", "services", "target_sample",
                    F.coalesce("_u", F.lit(0)).cast("bigint").alias("usable"),
                    F.when(target.isNotNull() & (target != 0),
                           F.bround(F.coalesce("_u", F.lit(0)) / target, 3)).alias("completion")))


def survey_list(rows: DataFrame, survey_id: str, order: list[Column], columns: list[str],
                status: str | None = None, enumerator_id: str | None = None,
                size: int | None = None, offset: int = 0) -> DataFrame:
    """Numbered list of a survey's assignments or interviews, whole or one page of it.

    ``position`` counts from 1 through the whole filtered list, whatever the page; ``order``
    must end with a unique column, so that the pages together hold every row once.
    """
    listed = rows.where(F.col("survey_id") == survey_id)
    if status is not None:
        listed = listed.where(F.col("status") == status)
    if enumerator_id is not None:
        listed = listed.where(F.col("enumerator_id") == enumerator_id)
    page = with_position(listed, order).where(F.col("position") > offset)
    if size is not None:
        page = page.where(F.col("position") <= offset + size)
    return page.select("position", *columns)


def enumerator_list(enumerators: DataFrame, zone: str | None = None, service: str | None = None) -> DataFrame:
    """Interviewers of a home zone who may work in a service, numbered by their registration number.

    Who has no list of certified services, or an empty one, may work in all of them.
    """
    listed = json_string_array("certified_services")
    rows = enumerators.withColumn("_services", F.coalesce(listed, F.array().cast("array<string>")))
    if zone is not None:
        rows = rows.where(F.col("base_zone") == zone)
    if service is not None:
        certified = F.col("certified_services")
        everything = certified.isNull() | F.coalesce(F.json_array_length(certified) == 0, F.lit(False))
        rows = rows.where(everything | F.array_contains("_services", service.upper()))
    order = [F.col(c).asc_nulls_last() for c in ("matricule", "user_id")]
    return with_position(rows, order).select(
        "position", "user_id", "matricule", "base_zone", "daily_capacity", F.col("_services").alias("certified_services"),
        "training_completed", "status")
