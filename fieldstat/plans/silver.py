"""Silver layer: current, typed, conformed records.

Every builder takes the *current* version of its inputs (see
``fieldstat.operators.dedup.latest``) and returns one row per business key.
Design tables (surveys, questionnaires, sections, questions, choices, quotas)
stay small whatever the collection volume; field tables (sample units,
assignments, interviews, answers, paradata) grow with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldstat.functions.columns import (
    USABLE_STATUSES,
    geography_key,
    json_array_size,
    json_or_null,
    json_text,
    ratio,
)

MAX_DURATION_SECONDS = 8 * 3600  # durations beyond eight hours are device faults


def silver_survey(surveys: DataFrame) -> DataFrame:
    """Typed surveys with the service list kept only when it is valid JSON."""
    return surveys.select(
        "id", "org_id", "code", "title", "status", "target_sample", "start_date", "end_date",
        "default_language",
        json_or_null("collection_services").alias("collection_services_json"),
        F.datediff("end_date", "start_date").alias("planned_duration_days"),
    )


def default_analysis_role(type_col: str = "type"):
    t = F.col(type_col)
    return (F.when(t.isin("integer", "decimal", "scale"), F.lit("mesure"))
            .when(t.isin("single_choice", "multi_choice"), F.lit("dimension"))
            .otherwise(F.lit("attribut")))


def question_design(questions: DataFrame, sections: DataFrame, questionnaires: DataFrame) -> DataFrame:
    """Questions with their section and questionnaire version, all design columns kept.

    Inner joins: a question whose section or questionnaire is unknown is dropped.
    """
    s = sections.select(
        F.col("id").alias("section_id"), F.col("questionnaire_id"),
        F.col("code").alias("section_code"),
        F.coalesce(json_text("label", "fr"), F.col("code")).alias("section_label"),
        F.col("order_index").alias("section_order"), "is_repeatable",
        F.col("repeat_count_question"),
        F.col("label").alias("section_label_json"),
    )
    n = questionnaires.select(
        F.col("id").alias("questionnaire_id"), "survey_id", "version", "schema_hash",
        F.col("status").alias("questionnaire_status"),
    )
    q = questions.select(
        "id", "section_id", "code", "type",
        F.coalesce(json_text("label", "fr"), json_text("label", "en"), F.col("code")).alias("question_label"),
        F.col("label").alias("label_json"),
        "order_index", "is_required", "is_pii", "relevance", "constraint_expr", "constraint_message",
        "calculation", "min_value", "max_value", "choice_list_id", "allow_other", "only_services",
        F.coalesce(F.col("analysis_role"), default_analysis_role()).alias("analysis_role"),
    )
    return q.join(s, "section_id").join(n, "questionnaire_id")


SILVER_QUESTION_COLUMNS = [
    "id", "code", "type", "question_label", "order_index", "is_required", "is_pii", "relevance",
    "min_value", "max_value", "choice_list_id", "analysis_role", "section_id", "section_code",
    "section_label", "section_order", "is_repeatable", "questionnaire_id", "survey_id", "version",
    "schema_hash",
]


def silver_question(design: DataFrame) -> DataFrame:
    return design.select(*SILVER_QUESTION_COLUMNS)


def silver_choice(choices: DataFrame) -> DataFrame:
    """Choices with their French label, else their code."""
    return choices.select(
        "id", "choice_list_id", "code",
        F.coalesce(json_text("label", "fr"), F.col("code")).alias("choice_label"),
        "order_index", "score", "is_exclusive",
    )


def silver_enumerator(enumerators: DataFrame) -> DataFrame:
    """Interviewer profiles keyed by user id, with a pseudonym and activity flag."""
    return enumerators.select(
        "user_id", "matricule",
        F.concat(F.lit("ENQ-"), F.col("matricule")).alias("pseudonym"),
        "base_zone", "supervisor_id", "hired_at", "daily_capacity",
        json_or_null("certified_services").alias("certified_services_json"),
        "training_completed", "status",
        (F.col("status") == "active").alias("is_active"),
    )


def reliable_duration(stored: str = "duration_seconds", start: str = "started_at",
                      end: str = "ended_at"):
    """Stored duration when plausible, else the clock difference when plausible, else null."""
    d = F.col(stored)
    clock = F.timestamp_diff("SECOND", F.col(start), F.col(end))
    return (F.when(d.between(0, MAX_DURATION_SECONDS), d)
            .when(clock.between(1, MAX_DURATION_SECONDS), clock)
            .cast("bigint"))


SILVER_INTERVIEW_COLUMNS = [
    "id", "survey_id", "questionnaire_id", "enumerator_id", "assignment_id", "sample_unit_id",
    "collection_service", "status", "started_at", "ended_at", "interview_date", "interview_hour",
    "duration_seconds", "quality_score", "quality_flag_count", "is_usable", "is_validated",
    "is_rejected", "is_partial", "base_zone", "geo_level_1", "geo_level_2", "geo_level_3",
    "stratum", "sampling_weight", "attempts",
]


def _join_by_reference(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Left join on a reference that is often null.

    Rows without a reference get keys of their own that match nothing, so they spread over all
    tasks instead of meeting in one.
    """
    nothing = F.concat(F.lit("none-"), F.pmod(F.xxhash64("id"), F.lit(4096)).cast("string"))
    return (rows.withColumn("_own", F.coalesce(F.col(key), nothing))
            .join(other.withColumnRenamed(key, "_theirs"), F.col("_own") == F.col("_theirs"), "left")
            .drop("_own", "_theirs"))


def silver_interview(interviews: DataFrame, enumerators: DataFrame, assignments: DataFrame,
                     units: DataFrame) -> DataFrame:
    """Interviews enriched with interviewer zone, assignment attempts and the unit's geography."""
    e = enumerators.select(F.col("user_id").alias("enumerator_id"), "base_zone")
    a = assignments.select(F.col("id").alias("assignment_id"), "sample_unit_id", "attempts")
    u = units.select(F.col("id").alias("sample_unit_id"), "geo_level_1", "geo_level_2",
                     "geo_level_3", "stratum", F.col("sampling_weight").alias("unit_weight"))
    status = F.col("status")
    rows = _join_by_reference(interviews, e, "enumerator_id")
    rows = _join_by_reference(rows, a, "assignment_id")
    return (
        _join_by_reference(rows, u, "sample_unit_id")
        .select(
            "id", "survey_id", "questionnaire_id", "enumerator_id", "assignment_id",
            "sample_unit_id", "collection_service", "status", "started_at", "ended_at",
            F.to_date("started_at").alias("interview_date"),
            F.hour("started_at").alias("interview_hour"),
            reliable_duration().alias("duration_seconds"),
            "quality_score",
            F.coalesce(json_array_size("quality_flags"), F.lit(0)).alias("quality_flag_count"),
            status.isin(*USABLE_STATUSES).alias("is_usable"),
            (status == "validated").alias("is_validated"),
            (status == "rejected").alias("is_rejected"),
            (status == "partial").alias("is_partial"),
            "base_zone", "geo_level_1", "geo_level_2", "geo_level_3", "stratum",
            F.coalesce(F.col("unit_weight"), F.lit(1.0)).alias("sampling_weight"),
            "attempts",
        )
    )


SILVER_ANSWER_COLUMNS = [
    "id", "interview_id", "survey_id", "collection_service", "question_code", "question_type",
    "repeat_index", "question_key", "analysis_role", "is_pii", "value_text", "value_number",
    "value_date", "value_json", "choice_label", "selected_count", "is_answered", "sampling_weight",
    "answered_at",
]


def answer_detail(answers: DataFrame, interviews: DataFrame, design: DataFrame,
                  choices: DataFrame) -> DataFrame:
    """Answers of known interviews with question, choice label, masking and interview context.

    The interview columns needed downstream (usability, interviewer, date, geography)
    travel with the answer, so the answer facts and marts need no second join with
    interviews. Question and choice tables are design tables and small.
    """
    i = interviews.select(
        F.col("id").alias("interview_id"), "survey_id", "collection_service", "sampling_weight",
        F.col("questionnaire_id").alias("interview_questionnaire_id"), "is_usable",
        "enumerator_id", "interview_date", "geo_level_1", "geo_level_2", "geo_level_3",
    )
    first_question = Window.partitionBy("questionnaire_id", "code").orderBy(
        F.col("order_index").asc_nulls_last(), F.col("id").asc_nulls_last())
    q = (design.withColumn("_r", F.row_number().over(first_question)).where("_r = 1")
         .select(F.col("id").alias("question_key"), F.col("code").alias("_q_code"),
                 F.col("questionnaire_id").alias("_q_questionnaire"),
                 F.col("analysis_role"), F.col("is_pii").alias("_q_pii"),
                 F.col("choice_list_id").alias("_q_list"),
                 F.col("question_label").alias("_q_label"),
                 F.col("section_label").alias("_q_section_label")))
    first_choice = Window.partitionBy("choice_list_id", "code").orderBy(
        F.col("order_index").asc_nulls_last(), F.col("id").asc_nulls_last())
    c = (choices.withColumn("_r", F.row_number().over(first_choice)).where("_r = 1")
         .select(F.col("choice_list_id").alias("_c_list"), F.col("code").alias("_c_code"),
                 F.col("choice_label").alias("_c_label")))
    # Questions and choices are design tables, fixed by the questionnaires whatever the
    # collection volume, so they are broadcast: the answers are never shuffled by
    # question code, a key where one roster question holds a tenth of all rows.
    joined = (
        answers.join(i, "interview_id")
        .join(F.broadcast(q), (F.col("question_code") == F.col("_q_code"))
              & (F.col("interview_questionnaire_id") == F.col("_q_questionnaire")), "left")
        .join(F.broadcast(c), (F.col("question_type") == "single_choice")
              & (F.col("_q_list") == F.col("_c_list"))
              & (F.col("value_text") == F.col("_c_code")), "left")
    )
    pii = F.coalesce(F.col("_q_pii"), F.lit(False))

    def masked(c):
        return F.when(~pii, c)

    parsed_json = json_or_null("value_json")
    answered = (F.col("value_text").isNotNull() | F.col("value_number").isNotNull()
                | F.col("value_date").isNotNull() | F.col("value_json").isNotNull())
    return joined.select(
        "id", "interview_id", "survey_id", "collection_service", "question_code", "question_type",
        "repeat_index", "question_key", "analysis_role", pii.alias("is_pii"),
        masked(F.col("value_text")).alias("value_text"),
        masked(F.col("value_number")).alias("value_number"),
        masked(F.col("value_date")).alias("value_date"),
        masked(parsed_json).alias("value_json"),
        masked(F.col("_c_label")).alias("choice_label"),
        F.when((F.col("question_type") == "multi_choice") & ~pii,
               json_array_size(parsed_json)).alias("selected_count"),
        answered.alias("is_answered"),
        "sampling_weight", "answered_at",
        # interview and question context for the facts and marts
        "is_usable", "enumerator_id", "interview_date", "geo_level_1", "geo_level_2", "geo_level_3",
        F.col("_q_label").alias("question_label"), F.col("_q_section_label").alias("section_label"),
    )


def silver_answer(detail: DataFrame) -> DataFrame:
    return detail.select(*SILVER_ANSWER_COLUMNS)


SILVER_ASSIGNMENT_COLUMNS = [
    "id", "survey_id", "sample_unit_id", "enumerator_id", "collection_service", "status",
    "due_date", "priority", "attempts", "outcome_code", "created_date", "is_done", "is_open",
    "is_overdue", "geo_level_1", "geo_level_2", "geo_level_3", "stratum", "sampling_weight",
]


def silver_assignment(assignments: DataFrame, units: DataFrame, as_of) -> DataFrame:
    """Assignments with their unit's geography and weight, and done/open/overdue flags."""
    u = units.select(F.col("id").alias("sample_unit_id"), "geo_level_1", "geo_level_2",
                     "geo_level_3", "stratum", F.col("sampling_weight").alias("unit_weight"))
    status = F.col("status")
    is_open = status.isin("assigned", "in_progress")
    return assignments.join(u, "sample_unit_id", "left").select(
        "id", "survey_id", "sample_unit_id", "enumerator_id", "collection_service", "status",
        "due_date", "priority",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        "outcome_code", F.to_date("created_at").alias("created_date"),
        (status == "done").alias("is_done"),
        is_open.alias("is_open"),
        (is_open & F.col("due_date").isNotNull() & (F.col("due_date") < F.lit(as_of))).alias("is_overdue"),
        "geo_level_1", "geo_level_2", "geo_level_3", "stratum",
        F.coalesce(F.col("unit_weight"), F.lit(1.0)).alias("sampling_weight"),
    )


def silver_geography(units: DataFrame) -> DataFrame:
    """Distinct geography triples of the current sample, keyed by a stable hash."""
    levels = ["geo_level_1", "geo_level_2", "geo_level_3"]
    return (
        units.where(F.col("geo_level_1").isNotNull() | F.col("geo_level_2").isNotNull()
                    | F.col("geo_level_3").isNotNull())
        .select(*levels).distinct()
        .select(geography_key(*levels).alias("geography_key"), *levels)
    )


def silver_paradata_session(paradata: DataFrame) -> DataFrame:
    """Per-interview statistics of device events (each event id counted once)."""
    et = F.col("event_type")
    return (
        paradata.groupBy("interview_id").agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_if(et == "answer_changed").alias("change_count"),
            F.count_if(et == "answer_saved").alias("save_count"),
            F.count_distinct("question_code").alias("questions_touched"),
            F.min("occurred_at").alias("first_event_at"),
            F.max("occurred_at").alias("last_event_at"),
            F.avg("duration_ms").alias("avg_duration_ms"),
        )
        .withColumn("correction_ratio",
                    F.when(F.col("save_count") > 0, ratio("change_count", "save_count")))
    )
