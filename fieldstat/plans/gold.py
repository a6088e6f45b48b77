"""Gold layer: the star schema.

Seven dimensions (date, survey, collection service, interviewer, question,
geography, interview status) and five facts (interview, answer, daily
fieldwork, sample coverage, quota). Facts carry pre-computed 0/1 counters and
weighted measures so that marts and measures are plain sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldstat.functions.columns import (
    NOT_GIVEN,
    date_key,
    geography_key_or_unknown,
    json_array_size,
    json_or_null,
    json_string_array,
    ratio,
    seconds_between,
)

# The collection-service catalogue: service, display name, channel, works offline,
# self-administered, relative cost 1-5, typical minutes per interview, typical response rate.
COLLECTION_SERVICES = [
    ("CAWI", "Enquete en ligne", "web", False, True, 1, 12, 0.25),
    ("CAPI", "Face a face", "mobile", True, False, 5, 45, 0.85),
    ("CATI", "Telephone", "phone", False, False, 3, 20, 0.45),
    ("PAPI", "Papier", "paper", False, False, 4, 40, 0.80),
    ("SMS", "SMS / USSD", "telecom", False, True, 1, 4, 0.18),
    ("MIXED", "Dispositif multimode", "multi", True, False, 4, 30, 0.70),
]
COLLECTION_SERVICE_SCHEMA = (
    "collection_service string, service_name string, channel string, supports_offline boolean, "
    "is_self_administered boolean, cost_index int, typical_duration_minutes int, "
    "typical_response_rate double"
)
# Services whose interviews carry a GPS fix, and services that need an interviewer.
GEOLOCATED_SERVICES = ("CAPI", "MIXED")
ENUMERATOR_SERVICES = ("CAPI", "CATI", "PAPI", "MIXED")
OFFLINE_CLOSE_SERVICES = ("CAPI", "PAPI", "MIXED")

# Interview statuses: status, label, analytic group, usable for estimates.
INTERVIEW_STATUSES = [
    ("in_progress", "En cours", "En cours", False),
    ("completed", "Termine", "Exploitable", True),
    ("submitted", "Transmis", "Exploitable", True),
    ("validated", "Valide", "Exploitable", True),
    ("partial", "Partiel", "Incomplet", False),
    ("rejected", "Rejete", "Ecarte", False),
    ("refused", "Refus", "Ecarte", False),
]
INTERVIEW_STATUS_SCHEMA = "interview_status string, status_label string, status_group string, is_usable boolean"


def dim_collection_service(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(COLLECTION_SERVICES, COLLECTION_SERVICE_SCHEMA)


def dim_interview_status(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(INTERVIEW_STATUSES, INTERVIEW_STATUS_SCHEMA)


def dim_date(interviews: DataFrame, as_of: dt.date) -> DataFrame:
    """Calendar from 30 days before the first interview to a year after the last one.

    The bounds come from a one-row aggregate, so the calendar is generated on the
    executors; it has about one row per day of collection plus 395.
    """
    as_of_lit = F.lit(as_of)
    bounds = interviews.agg(F.min("interview_date").alias("lo"), F.max("interview_date").alias("hi"))
    lo = F.coalesce(F.col("lo"), F.date_sub(as_of_lit, 30))
    hi = F.coalesce(F.col("hi"), as_of_lit)
    days = bounds.select(F.explode(F.sequence(F.date_sub(lo, 30), F.date_add(hi, 365))).alias("date"))
    d = F.col("date")
    dow = (F.dayofweek(d) - 1).cast("int")
    return days.select(
        date_key(d).alias("date_key"), d,
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week_of_year"), F.dayofmonth(d).alias("day_of_month"),
        dow.alias("day_of_week"), F.date_format(d, "EEEE").alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
    )


def dim_survey(surveys: DataFrame) -> DataFrame:
    """Survey attributes with a readable service list, service count and multimode flag."""
    n = json_array_size("collection_services_json")
    return surveys.select(
        "id", "code", "title", "status", "target_sample", "start_date", "end_date",
        "planned_duration_days", "default_language",
        F.when(n.isNotNull(), F.array_join(json_string_array("collection_services_json"), " + "))
        .alias("collection_services_label"),
        n.alias("collection_service_count"),
        (n > 1).alias("is_multimode"),
    )


def dim_enumerator(enumerators: DataFrame) -> DataFrame:
    """Interviewer dimension; carries the pseudonym, never a personal name."""
    label = F.when(json_array_size("certified_services_json").isNotNull(),
                   F.array_join(json_string_array("certified_services_json"), ", "))
    return enumerators.select(
        "user_id", "matricule", "pseudonym", "base_zone", "supervisor_id", "hired_at",
        "daily_capacity", "training_completed", "status", "is_active",
        label.alias("certified_services_label"),
    )



def question_order():
    """Questionnaire order: section order, question order (nulls last), then id."""
    return (F.col("section_order").asc_nulls_last(), F.col("order_index").asc_nulls_last(),
            F.col("id").asc_nulls_last())


def with_absolute_order(design: DataFrame) -> DataFrame:
    """Add the 1-based position of each question within its questionnaire."""
    w = Window.partitionBy("questionnaire_id").orderBy(*question_order())
    return design.withColumn("absolute_order", F.row_number().over(w).cast("int"))


DIM_QUESTION_COLUMNS = [
    "id", "code", "question_label", "type", "analysis_role", "is_required", "is_pii", "section_id",
    "section_code", "section_label", "section_order", "order_index", "questionnaire_id", "version",
    "schema_hash", "survey_id", "absolute_order",
]


def dim_question(ordered_design: DataFrame) -> DataFrame:
    return ordered_design.select(*DIM_QUESTION_COLUMNS)


def dim_geography(spark: SparkSession, geography: DataFrame) -> DataFrame:
    """Geography with display defaults, plus one UNKNOWN member."""
    known = geography.select(
        "geography_key",
        F.coalesce("geo_level_1", F.lit(NOT_GIVEN)).alias("region"),
        F.coalesce("geo_level_2", F.lit(NOT_GIVEN)).alias("departement"),
        F.coalesce("geo_level_3", F.lit(NOT_GIVEN)).alias("commune"),
    )
    unknown = spark.createDataFrame(
        [("UNKNOWN", NOT_GIVEN, NOT_GIVEN, NOT_GIVEN)],
        "geography_key string, region string, departement string, commune string")
    return known.unionByName(unknown)


FACT_INTERVIEW_COLUMNS = [
    "id", "survey_id", "questionnaire_id", "enumerator_id", "assignment_id", "collection_service",
    "status", "geography_key", "date_key", "interview_date", "interview_hour", "stratum",
    "interview_count", "usable_count", "validated_count", "rejected_count", "partial_count",
    "duration_seconds", "duration_minutes", "quality_score", "quality_flag_count",
    "sampling_weight", "weighted_usable", "event_count", "change_count", "correction_ratio",
    "questions_touched", "attempts",
]


def _flag(c: str):
    return F.when(F.col(c), F.lit(1)).otherwise(F.lit(0))


def fact_interview(interviews: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per interview: counters, duration, score, weight and paradata measures."""
    s = sessions.select(F.col("interview_id").alias("id"), "event_count", "change_count",
                        "correction_ratio", "questions_touched")
    return interviews.join(s, "id", "left").select(
        "id", "survey_id", "questionnaire_id", "enumerator_id", "assignment_id",
        "collection_service", "status",
        geography_key_or_unknown("geo_level_1", "geo_level_2", "geo_level_3").alias("geography_key"),
        date_key("interview_date").alias("date_key"),
        "interview_date", "interview_hour", "stratum",
        F.lit(1).alias("interview_count"),
        _flag("is_usable").alias("usable_count"),
        _flag("is_validated").alias("validated_count"),
        _flag("is_rejected").alias("rejected_count"),
        _flag("is_partial").alias("partial_count"),
        "duration_seconds",
        (F.col("duration_seconds") / F.lit(60.0)).alias("duration_minutes"),
        "quality_score", "quality_flag_count", "sampling_weight",
        F.when(F.col("is_usable"), F.col("sampling_weight")).otherwise(F.lit(0.0)).alias("weighted_usable"),
        "event_count", "change_count", "correction_ratio", "questions_touched", "attempts",
    )


FACT_ANSWER_COLUMNS = [
    "id", "interview_id", "question_key", "survey_id", "enumerator_id", "collection_service",
    "question_code", "question_type", "repeat_index", "date_key", "geography_key", "value_text",
    "value_number", "value_date", "value_label", "selected_count", "answer_count",
    "answered_count", "missing_count", "sampling_weight", "weighted_answered", "weighted_value",
]


def answer_facts(detail: DataFrame) -> DataFrame:
    """Answer facts with the extra context columns the marts use (usability, labels, json)."""
    answered = _flag("is_answered")
    return detail.select(
        "id", "interview_id", "question_key", "survey_id", "enumerator_id", "collection_service",
        "question_code", "question_type", "repeat_index",
        date_key("interview_date").alias("date_key"),
        geography_key_or_unknown("geo_level_1", "geo_level_2", "geo_level_3").alias("geography_key"),
        "value_text", "value_number", "value_date",
        F.coalesce("choice_label", "value_text").alias("value_label"),
        "selected_count",
        F.lit(1).alias("answer_count"),
        answered.alias("answered_count"),
        (F.lit(1) - answered).alias("missing_count"),
        "sampling_weight",
        F.when(F.col("is_answered"), F.col("sampling_weight")).otherwise(F.lit(0.0)).alias("weighted_answered"),
        (F.col("value_number") * F.col("sampling_weight")).alias("weighted_value"),
        "is_usable", "analysis_role", "is_pii", "question_label", "section_label", "value_json",
    )


def fact_answer(facts: DataFrame) -> DataFrame:
    return facts.select(*FACT_ANSWER_COLUMNS)


def fact_fieldwork_daily(interviews: DataFrame, enumerators: DataFrame) -> DataFrame:
    """Daily production per interviewer and service; the aggregate runs before the profile join."""
    daily = (
        interviews.where(F.col("enumerator_id").isNotNull() & F.col("interview_date").isNotNull())
        .groupBy("enumerator_id", "collection_service", "interview_date")
        .agg(
            F.count(F.lit(1)).alias("interviews_started"),
            F.count_if("is_usable").alias("interviews_usable"),
            F.count_if("is_rejected").alias("interviews_rejected"),
            F.count_if("is_partial").alias("interviews_partial"),
            F.avg("duration_seconds").alias("avg_duration_seconds"),
            F.sum("duration_seconds").alias("total_duration_seconds"),
            F.avg("quality_score").alias("avg_quality_score"),
            F.min("started_at").alias("_first"),
            F.max(F.coalesce("ended_at", "started_at")).alias("_last"),
        )
    )
    e = enumerators.select(F.col("user_id").alias("enumerator_id"), "base_zone", "supervisor_id",
                           "daily_capacity")
    return daily.join(e, "enumerator_id", "left").select(
        "enumerator_id", "collection_service", date_key("interview_date").alias("date_key"),
        "interview_date", "base_zone", "supervisor_id", "interviews_started", "interviews_usable",
        "interviews_rejected", "interviews_partial", "avg_duration_seconds",
        "total_duration_seconds", "avg_quality_score", "daily_capacity",
        F.when(F.col("daily_capacity") > 0, ratio("interviews_usable", "daily_capacity"))
        .alias("capacity_utilisation"),
        (seconds_between("_first", "_last") / F.lit(3600.0)).alias("field_span_hours"),
    )


def fact_sample_coverage(assignments: DataFrame) -> DataFrame:
    """Coverage of the sample by survey, service, interviewer, geography and stratum."""
    keys = ["survey_id", "collection_service", "enumerator_id", "geography_key", "stratum"]
    return (
        assignments
        .withColumn("geography_key",
                    geography_key_or_unknown("geo_level_1", "geo_level_2", "geo_level_3"))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("assignments_total"),
            F.count_if("is_done").alias("assignments_done"),
            F.count_if("is_open").alias("assignments_open"),
            F.count_if("is_overdue").alias("assignments_overdue"),
            F.sum("attempts").alias("attempts_total"),
            F.sum("sampling_weight").alias("weight_total"),
            F.coalesce(F.sum(F.when(F.col("is_done"), F.col("sampling_weight"))), F.lit(0.0))
            .alias("weight_covered"),
        )
    )


def fact_quota(quotas: DataFrame) -> DataFrame:
    """Current quotas with remaining count, completion rate and full flag."""
    target, achieved = F.col("target"), F.col("achieved")
    return quotas.select(
        "id", "survey_id", "label",
        json_or_null("dimensions").alias("dimensions_json"),
        "target", "achieved",
        F.greatest(target - achieved, F.lit(0)).cast("bigint").alias("remaining"),
        F.when(target > 0, achieved.cast("double") / target.cast("double")).alias("completion_rate"),
        (achieved >= target).alias("is_full"),
        "is_blocking",
    )
