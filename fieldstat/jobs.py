"""Job entry points: one function per published table or report.

Every function takes a ``SparkSession`` and the root folder holding the bronze
tables (``<root>/<table>.parquet``), plus optional parameters, and returns a
lazy DataFrame. Date-dependent jobs take ``as_of``; when omitted it is the day
of the latest interview load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldstat.plans.warehouse import Warehouse

# -- silver -------------------------------------------------------------------


def silver_survey(spark: SparkSession, root: str) -> DataFrame:
    """Current surveys, typed, with the parsed service list and planned duration."""
    return Warehouse.of(spark, root).silver_survey


def silver_question(spark: SparkSession, root: str) -> DataFrame:
    """Current questions with section, questionnaire version, label and analysis role."""
    return Warehouse.of(spark, root).silver_question


def silver_choice(spark: SparkSession, root: str) -> DataFrame:
    """Current answer choices with their display label."""
    return Warehouse.of(spark, root).silver_choice


def silver_interview(spark: SparkSession, root: str) -> DataFrame:
    """Current interviews with interviewer, assignment, unit, duration and status flags."""
    return Warehouse.of(spark, root).silver_interview


def silver_answer(spark: SparkSession, root: str) -> DataFrame:
    """Current answers of known interviews, labelled, with personal data masked."""
    return Warehouse.of(spark, root).silver_answer


def silver_enumerator(spark: SparkSession, root: str) -> DataFrame:
    """Current interviewer profiles with pseudonym and activity flag."""
    return Warehouse.of(spark, root).silver_enumerator


def silver_assignment(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Current assignments with geography, weight and done/open/overdue flags."""
    return Warehouse.of(spark, root, as_of).silver_assignment


def silver_geography(spark: SparkSession, root: str) -> DataFrame:
    """Distinct geography triples of the sample with a stable hash key."""
    return Warehouse.of(spark, root).silver_geography


def silver_paradata_session(spark: SparkSession, root: str) -> DataFrame:
    """Per-interview device event statistics."""
    return Warehouse.of(spark, root).silver_paradata_session


# -- gold ---------------------------------------------------------------------


def dim_date(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Calendar dimension around the interview period."""
    return Warehouse.of(spark, root, as_of).dim_date


def dim_survey(spark: SparkSession, root: str) -> DataFrame:
    """Survey dimension."""
    return Warehouse.of(spark, root).dim_survey


def dim_enumerator(spark: SparkSession, root: str) -> DataFrame:
    """Interviewer dimension."""
    return Warehouse.of(spark, root).dim_enumerator


def dim_question(spark: SparkSession, root: str) -> DataFrame:
    """Question dimension over all versions with absolute order."""
    return Warehouse.of(spark, root).dim_question


def dim_geography(spark: SparkSession, root: str) -> DataFrame:
    """Geography dimension with an unknown member."""
    return Warehouse.of(spark, root).dim_geography


def dim_collection_service(spark: SparkSession, root: str) -> DataFrame:
    """The collection-service catalogue."""
    return Warehouse.of(spark, root).dim_collection_service


def dim_interview_status(spark: SparkSession, root: str) -> DataFrame:
    """Interview statuses with their analytic group."""
    return Warehouse.of(spark, root).dim_interview_status


def fact_interview(spark: SparkSession, root: str) -> DataFrame:
    """One fact row per interview."""
    return Warehouse.of(spark, root).fact_interview


def fact_answer(spark: SparkSession, root: str) -> DataFrame:
    """One fact row per answer."""
    return Warehouse.of(spark, root).fact_answer


def fact_fieldwork_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily interviewer production per service."""
    return Warehouse.of(spark, root).fact_fieldwork_daily


def fact_sample_coverage(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Sample coverage by survey, service, interviewer, geography and stratum."""
    return Warehouse.of(spark, root, as_of).fact_sample_coverage


def fact_quota(spark: SparkSession, root: str) -> DataFrame:
    """Current quotas with remaining count and completion."""
    return Warehouse.of(spark, root).fact_quota


# -- marts --------------------------------------------------------------------


def mart_frequency_table(spark: SparkSession, root: str) -> DataFrame:
    """Weighted frequency table of categorical questions."""
    return Warehouse.of(spark, root).mart_frequency_table


def mart_numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Descriptive statistics of numeric questions per service."""
    return Warehouse.of(spark, root).mart_numeric_summary


def mart_collection_progress(spark: SparkSession, root: str) -> DataFrame:
    """Collection progress per survey and service."""
    return Warehouse.of(spark, root).mart_collection_progress


def mart_enumerator_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Interviewer scorecard per service."""
    return Warehouse.of(spark, root).mart_enumerator_scorecard


def mart_mode_effect(spark: SparkSession, root: str) -> DataFrame:
    """Mode effect between collection services."""
    return Warehouse.of(spark, root).mart_mode_effect


def mart_quality_overview(spark: SparkSession, root: str) -> DataFrame:
    """Per-interviewer quality overview."""
    return Warehouse.of(spark, root).mart_quality_overview


def frequency_multichoice_exploded(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each selected multi-choice code."""
    from fieldstat.plans.marts import frequency_multichoice_exploded as build
    return build(Warehouse.of(spark, root).answer_facts)


def pooled_numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Numeric statistics pooled over services."""
    from fieldstat.plans.marts import pooled_numeric_summary as build
    return build(Warehouse.of(spark, root).answer_facts)


def approx_numeric_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles for very large groups."""
    from fieldstat.plans.marts import approx_numeric_quantiles as build
    return build(Warehouse.of(spark, root).answer_facts)


def mart_read(spark: SparkSession, root: str, name: str = "mart_frequency_table",
              survey_id: str | None = None, question_code: str | None = None,
              limit: int = 1000) -> DataFrame:
    """One allow-listed mart with optional survey/question filters and a row limit."""
    from fieldstat.plans.marts import mart_read as read
    return read(Warehouse.of(spark, root).marts(), name, survey_id, question_code, limit)


# -- quality checks -------------------------------------------------------------


def quality_checks(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The 19 data-quality checks on the gold tables, failing rows and pass flag each."""
    from fieldstat.plans import quality
    wh = Warehouse.of(spark, root, as_of)
    return quality.run_quality_checks(spark, wh.stored_gold(), wh.as_of)


def quality_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """One publishability verdict over the check run."""
    from fieldstat.plans import quality
    return quality.quality_summary(quality_checks(spark, root, as_of))


def bronze_orphan_check(spark: SparkSession, root: str) -> DataFrame:
    """Answers and paradata in bronze whose interview never appears in bronze."""
    from fieldstat.plans import quality
    wh = Warehouse.of(spark, root)
    return quality.bronze_orphan_check(wh.bronze("answers"), wh.bronze("paradata"),
                                       wh.bronze("interviews"))


# -- measures -----------------------------------------------------------------


def survey_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline collection indicators per survey."""
    from fieldstat.plans import measures
    wh = Warehouse.of(spark, root)
    return measures.survey_kpis(wh.fact_interview, wh.dim_survey)


def daily_progress_curve(spark: SparkSession, root: str) -> DataFrame:
    """Daily usable interviews, running total, 7-day rate and projected end per survey."""
    from fieldstat.plans import measures
    wh = Warehouse.of(spark, root)
    return measures.daily_progress_curve(wh.fact_interview, wh.dim_survey)


def quality_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Quality indicators per survey and service."""
    from fieldstat.plans import measures
    return measures.quality_kpis(Warehouse.of(spark, root).fact_interview)


def enumerator_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Interviewer league table."""
    from fieldstat.plans import measures
    wh = Warehouse.of(spark, root)
    return measures.enumerator_ranking(wh.fact_fieldwork_daily, wh.fact_interview, wh.dim_enumerator)


def answer_measures(spark: SparkSession, root: str) -> DataFrame:
    """Answer-level indicators per survey and question."""
    from fieldstat.plans import measures
    return measures.answer_measures(Warehouse.of(spark, root).fact_answer)


def modality_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of each answer label within its question, weighted and raw."""
    from fieldstat.plans import measures
    return measures.modality_shares(Warehouse.of(spark, root).fact_answer)


def quota_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Quota indicators per survey."""
    from fieldstat.plans import measures
    return measures.quota_kpis(Warehouse.of(spark, root).fact_quota)


def survey_schedule_status(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Traffic-light schedule status per survey."""
    from fieldstat.plans import measures
    wh = Warehouse.of(spark, root, as_of)
    kpis = measures.survey_kpis(wh.fact_interview, wh.dim_survey)
    return measures.survey_schedule_status(wh.dim_survey, kpis, wh.as_of)


# -- reports and alerts ---------------------------------------------------------

DEFAULT_SURVEY = "MEN26"


def report_progress(spark: SparkSession, root: str, survey_code: str = DEFAULT_SURVEY) -> DataFrame:
    """Collection progress of one survey by service, largest first."""
    from fieldstat.plans import reports
    wh = Warehouse.of(spark, root)
    return reports.report_progress(wh.mart_collection_progress, wh.survey_id(survey_code))


def report_numeric(spark: SparkSession, root: str, survey_code: str = DEFAULT_SURVEY) -> DataFrame:
    """Numeric statistics of one survey averaged over services."""
    from fieldstat.plans import reports
    wh = Warehouse.of(spark, root)
    return reports.report_numeric(wh.mart_numeric_summary, wh.survey_id(survey_code))


def report_frequency(spark: SparkSession, root: str, survey_code: str = DEFAULT_SURVEY) -> DataFrame:
    """One-way tables of the first twelve categorical questions of one survey."""
    from fieldstat.plans import reports
    wh = Warehouse.of(spark, root)
    return reports.report_frequency(wh.mart_frequency_table, wh.survey_id(survey_code))


def report_scorecard(spark: SparkSession, root: str, survey_code: str = DEFAULT_SURVEY) -> DataFrame:
    """Sixty best-producing interviewer-service rows among the survey's interviewers."""
    from fieldstat.plans import reports
    wh = Warehouse.of(spark, root)
    return reports.report_scorecard(wh.mart_enumerator_scorecard, wh.fact_interview,
                                    wh.survey_id(survey_code))


def report_quality(spark: SparkSession, root: str, survey_code: str = DEFAULT_SURVEY) -> DataFrame:
    """Ten lowest mean-score interviewer rows of one survey."""
    from fieldstat.plans import reports
    wh = Warehouse.of(spark, root)
    return reports.report_quality(wh.mart_quality_overview, wh.survey_id(survey_code))


def report_mode_effect(spark: SparkSession, root: str, survey_code: str = DEFAULT_SURVEY) -> DataFrame:
    """Twelve largest mode effects of one survey with a warning flag."""
    from fieldstat.plans import reports
    wh = Warehouse.of(spark, root)
    return reports.report_mode_effect(wh.mart_mode_effect, wh.survey_id(survey_code))


def report_dictionary(spark: SparkSession, root: str, survey_code: str = DEFAULT_SURVEY) -> DataFrame:
    """Variable dictionary of one survey in questionnaire order."""
    from fieldstat.plans import reports
    wh = Warehouse.of(spark, root)
    return reports.report_dictionary(wh.dim_question, wh.survey_id(survey_code))


def report_instrument(spark: SparkSession, root: str, survey_code: str = DEFAULT_SURVEY) -> DataFrame:
    """Latest questionnaire version, its hash and distinct interviewers of one survey."""
    from fieldstat.plans import reports
    wh = Warehouse.of(spark, root)
    return reports.report_instrument(wh.dim_question, wh.fact_interview, wh.survey_id(survey_code))


def report_curve(spark: SparkSession, root: str, survey_code: str = DEFAULT_SURVEY) -> DataFrame:
    """Usable interviews per collection day of one survey and their running total."""
    from fieldstat.plans import reports
    wh = Warehouse.of(spark, root)
    return reports.report_curve(wh.fact_interview, wh.survey_id(survey_code))


def report_summary(spark: SparkSession, root: str, survey_code: str = DEFAULT_SURVEY) -> DataFrame:
    """Headline totals of one survey."""
    from fieldstat.plans import reports
    wh = Warehouse.of(spark, root)
    return reports.report_summary(wh.mart_collection_progress, wh.survey_id(survey_code))


def alert_quality(spark: SparkSession, root: str) -> DataFrame:
    """Survey days with too many low-score interviews, with the five lowest."""
    from fieldstat.plans import reports
    return reports.alert_quality(Warehouse.of(spark, root).fact_interview)


def alert_delay(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Surveys lagging their schedule by more than fifteen points."""
    from fieldstat.plans import reports
    return reports.alert_delay(survey_schedule_status(spark, root, as_of))


def alert_quota(spark: SparkSession, root: str) -> DataFrame:
    """Full quotas that block further interviews."""
    from fieldstat.plans import reports
    return reports.alert_quota(Warehouse.of(spark, root).fact_quota)


# -- fieldwork ------------------------------------------------------------------

DEFAULT_SERVICE = "CAPI"


def enumerator_open_load(spark: SparkSession, root: str) -> DataFrame:
    """Open assignments per survey and interviewer."""
    from fieldstat.plans import fieldwork
    return fieldwork.enumerator_open_load(Warehouse.of(spark, root).current("assignments"))


def eligible_enumerators(spark: SparkSession, root: str) -> DataFrame:
    """Interviewers eligible for each service of each survey."""
    from fieldstat.plans import fieldwork
    wh = Warehouse.of(spark, root)
    return fieldwork.eligible_enumerators(wh.current("surveys"), wh.current("enumerators"))


def auto_assignment(spark: SparkSession, root: str, survey_code: str = DEFAULT_SURVEY,
                    service: str = DEFAULT_SERVICE, days: int = 7, limit: int = 10000,
                    as_of=None, target: str | None = None) -> DataFrame:
    """Assign pending units of a survey and service to eligible interviewers of their zone.

    Writes the changed assignments (``assignments``) and the units per interviewer with the
    assigned and unassigned totals (``counts``) below ``target``, by default a new folder
    below the checkpoint folder, and returns the chosen interviewer of each unit.
    """
    from pyspark.sql import functions as F

    from fieldstat.plans import fieldwork
    from fieldstat.session import scratch_dir
    wh = Warehouse.of(spark, root, as_of)
    survey_id = wh.survey_id(survey_code)
    assignments = wh.current("assignments")
    pending = assignments.where((F.col("survey_id") == survey_id)
                                & (F.col("collection_service") == service)
                                & (F.col("status") == "pending"))
    eligible = fieldwork.eligible_enumerators(wh.current("surveys"), wh.current("enumerators")).where(
        (F.col("survey_id") == survey_id) & (F.col("service") == service))
    load = fieldwork.enumerator_open_load(assignments).where(F.col("survey_id") == survey_id)
    result = fieldwork.auto_assignment(pending, wh.current("sample_units"), eligible,
                                       wh.current("enumerators"), load, wh.as_of, days, limit)
    target = target or scratch_dir(spark, "assignment")
    result.write.parquet(f"{target}/result")
    result = spark.read.schema(result.schema).parquet(f"{target}/result")
    fieldwork.apply_assignment(pending, result).write.parquet(f"{target}/assignments")
    fieldwork.assignment_counts(result).write.parquet(f"{target}/counts")
    return result


def assignment_status_update(spark: SparkSession, root: str) -> DataFrame:
    """Assignment statuses derived from their latest interview."""
    from fieldstat.plans import fieldwork
    wh = Warehouse.of(spark, root)
    return fieldwork.assignment_status_update(wh.current("assignments"), wh.current("interviews"))


def assignment_transfer(spark: SparkSession, root: str, on=None) -> DataFrame:
    """Outcome of every request to give an assignment to another interviewer."""
    from fieldstat.plans import fieldwork
    wh = Warehouse.of(spark, root, on)
    return fieldwork.transfer_assignments(wh.current("assignments"), wh.current("transfer_requests"), wh.as_of)


def enumerator_performance(spark: SparkSession, root: str, survey_code: str = DEFAULT_SURVEY,
                           since=None) -> DataFrame:
    """Interviewer performance within a survey."""
    from fieldstat.plans import fieldwork
    wh = Warehouse.of(spark, root)
    assignments = wh.current("assignments")
    return fieldwork.enumerator_performance(wh.current("interviews"),
                                            fieldwork.enumerator_open_load(assignments),
                                            wh.survey_id(survey_code), since)


def survey_fieldwork_progress(spark: SparkSession, root: str) -> DataFrame:
    """Fieldwork progress per survey by interview status, service and assignment status."""
    from fieldstat.plans import fieldwork
    wh = Warehouse.of(spark, root)
    return fieldwork.survey_fieldwork_progress(wh.current("surveys"), wh.current("interviews"),
                                               wh.current("assignments"))


def flagged_interviews(spark: SparkSession, root: str, survey_code: str = DEFAULT_SURVEY,
                       threshold: float = 0.6, limit: int = 200) -> DataFrame:
    """Low-score completed or submitted interviews of a survey, worst first."""
    from fieldstat.plans import fieldwork
    wh = Warehouse.of(spark, root)
    return fieldwork.flagged_interviews(wh.current("interviews"), wh.survey_id(survey_code),
                                        threshold, limit)


def enumerator_workload(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Daily workload per interviewer."""
    from fieldstat.plans import fieldwork
    wh = Warehouse.of(spark, root, as_of)
    return fieldwork.enumerator_workload(wh.current("enumerators"), wh.current("assignments"),
                                         wh.current("interviews"), wh.bronze("answers"), wh.as_of)


def scoped_interviews(spark: SparkSession, root: str, user_id: str | None = None,
                      role: str = "supervisor", org_id: str | None = None) -> DataFrame:
    """Interviews visible to a user in an organisation.

    Without explicit arguments the scope is that of the supervisor with the
    smallest id in the organisation of the default survey.
    """
    from pyspark.sql import functions as F

    from fieldstat.plans import fieldwork
    wh = Warehouse.of(spark, root)
    if org_id is None:
        org_id = wh.current("surveys").where(F.col("code") == DEFAULT_SURVEY).first()["org_id"]
    if user_id is None:
        column = "supervisor_id" if role == "supervisor" else "user_id"
        user_id = wh.current("enumerators").agg(F.min(column).alias("u")).first()["u"]
    return fieldwork.scoped_interviews(wh.current("interviews"), wh.current("enumerators"),
                                       wh.current("surveys"), user_id, role, org_id)


def current_questionnaire_versions(spark: SparkSession, root: str) -> DataFrame:
    """Current published version, versions to archive and next version number per survey."""
    from fieldstat.plans import fieldwork
    return fieldwork.current_questionnaire_versions(Warehouse.of(spark, root).current("questionnaires"))


def survey_overview(spark: SparkSession, root: str) -> DataFrame:
    """One overview line per survey."""
    from fieldstat.plans import fieldwork
    wh = Warehouse.of(spark, root)
    versions = fieldwork.current_questionnaire_versions(wh.current("questionnaires"))
    return fieldwork.survey_overview(wh.current("surveys"), versions, wh.current("interviews"))


def approx_active_interviewers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active interviewers per survey and day (HyperLogLog++)."""
    from pyspark.sql import functions as F
    i = Warehouse.of(spark, root).current("interviews")
    return (i.where(F.col("enumerator_id").isNotNull() & F.col("started_at").isNotNull())
            .groupBy("survey_id", F.to_date("started_at").alias("day"))
            .agg(F.approx_count_distinct("enumerator_id", 0.01).alias("interviewers")))


# -- questionnaire rules ----------------------------------------------------------


def rule_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Relevance rule of every question evaluated for every interview of its questionnaire."""
    from fieldstat.plans import rules
    return rules.rule_evaluation(Warehouse.of(spark, root).evaluated_questions)


def missing_required_answers(spark: SparkSession, root: str) -> DataFrame:
    """Required relevant questions without an answer, per interview."""
    from fieldstat.plans import rules
    wh = Warehouse.of(spark, root)
    return rules.missing_required_answers(wh.current("interviews"), wh.asked_questions)


def interview_close_status(spark: SparkSession, root: str) -> DataFrame:
    """Closing status of the interviews still in progress."""
    from fieldstat.plans import rules
    wh = Warehouse.of(spark, root)
    missing = rules.missing_required_answers(wh.current("interviews"), wh.asked_questions)
    return rules.interview_close_status(wh.current("interviews"), missing)


def next_questions(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """The next k relevant unanswered questions of each open interview."""
    from fieldstat.plans import rules
    wh = Warehouse.of(spark, root)
    return rules.next_questions(wh.asked_questions, k)


def calculated_answers(spark: SparkSession, root: str) -> DataFrame:
    """Results of the calculate questions of every interview."""
    from fieldstat.plans import rules
    wh = Warehouse.of(spark, root)
    return rules.calculated_answers(wh.current("interviews"), wh.answer_values, wh.ordered_design)


def answer_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every stored answer validated against its question's definition."""
    from fieldstat.plans import rules
    wh = Warehouse.of(spark, root)
    return rules.answer_validation(wh.current("answers"), wh.current("interviews"), wh.question_design,
                                   wh.current("choices"), wh.answer_values)


def rule_syntax_check(spark: SparkSession, root: str) -> DataFrame:
    """Validity and referenced, unknown and forward variables of every rule text."""
    from fieldstat.plans import rules
    wh = Warehouse.of(spark, root)
    return rules.rule_syntax_check(wh.current("questions"), wh.ordered_design)


def answer_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Repeated submissions of each answer slot resolved, last one wins."""
    from fieldstat.plans import rules
    return rules.answer_upsert(Warehouse.of(spark, root).bronze("answers"))


# -- questionnaire design and planning ------------------------------------------------


def allowed_question_types(spark: SparkSession, root: str) -> DataFrame:
    """Question types usable in every service of each survey."""
    from fieldstat.plans import questionnaire
    return questionnaire.allowed_question_types(spark, Warehouse.of(spark, root).current("surveys"))


def collection_plan_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Field-effort estimate per survey from its services and target."""
    from fieldstat.plans import questionnaire
    return questionnaire.collection_plan_estimate(spark, Warehouse.of(spark, root).current("surveys"))


def service_compatibility_report(spark: SparkSession, root: str) -> DataFrame:
    """Per questionnaire version and service: question counts and unsupported questions."""
    from fieldstat.plans import questionnaire
    wh = Warehouse.of(spark, root)
    return questionnaire.service_compatibility_report(
        spark, wh.current("questionnaires"), wh.current("surveys"), wh.question_design)


def questionnaire_issues(spark: SparkSession, root: str) -> DataFrame:
    """Design errors and warnings of every questionnaire version."""
    from fieldstat.plans import questionnaire, rules
    wh = Warehouse.of(spark, root)
    syntax = rules.rule_syntax_check(wh.current("questions"), wh.ordered_design)
    return questionnaire.questionnaire_issues(
        spark, wh.current("questionnaires"), wh.current("surveys"), wh.current("sections"),
        wh.question_design, wh.current("choices"), syntax)


def questionnaire_schema_hash(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of the whole design of every questionnaire version."""
    from fieldstat.plans import questionnaire
    wh = Warehouse.of(spark, root)
    return questionnaire.questionnaire_schema_hash(
        *[wh.current(name) for name in ("questionnaires", "sections", "questions", "choices")])


# -- scoring and quotas ------------------------------------------------------------------


def interview_quality_score(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed quality score and anomaly flags of every interview."""
    from fieldstat.plans import scoring
    wh = Warehouse.of(spark, root)
    return scoring.interview_quality_score(spark, wh.current("interviews"), wh.current("answers"),
                                           wh.current("paradata"), wh.current("questions"),
                                           wh.current("sections"))


def quota_achievement(spark: SparkSession, root: str) -> DataFrame:
    """Complete interviews matching every dimension of each quota."""
    from fieldstat.plans import scoring
    wh = Warehouse.of(spark, root)
    return scoring.quota_achievement(wh.current("quotas"), wh.current("interviews"), wh.current("answers"))


def quota_profile_state(spark: SparkSession, root: str) -> DataFrame:
    """Whether each in-progress interview is blocked by a full blocking quota."""
    from fieldstat.plans import scoring
    wh = Warehouse.of(spark, root)
    return scoring.quota_profile_state(wh.current("quotas"), wh.current("interviews"),
                                       wh.current("answers"))


# -- landing, import and publication -------------------------------------------------------


def bronze_ingest(spark: SparkSession, root: str, bronze_root: str | None = None,
                  load_time=None, watermarks=None) -> DataFrame:
    """Land every table of ``root`` in bronze (full or above the stored watermark).

    Without ``bronze_root`` the load goes to a new folder below the session's
    checkpoint folder.
    """
    from fieldstat.session import scratch_dir
    from fieldstat.sources import ingest
    target = bronze_root or scratch_dir(spark, "bronze")
    return ingest.bronze_ingest(spark, root, target, load_time, watermarks)


def sample_import(spark: SparkSession, root: str, batch_id: str | None = None,
                  service: str = DEFAULT_SERVICE, target: str | None = None) -> DataFrame:
    """Import one batch of sample units (the latest by default) and return each unit's outcome.

    Adds the created units to ``sample_units``, a pending assignment for each of them to
    ``assignments`` and the counts per survey to ``counts`` below ``target``, by default a
    new folder below the checkpoint folder.
    """
    from pyspark.sql import functions as F

    from fieldstat.session import scratch_dir
    from fieldstat.sources import ingest
    wh = Warehouse.of(spark, root)
    units = wh.bronze("sample_units")
    if batch_id is None:
        batch_id = units.agg(F.max("_batch_id").alias("b")).first()["b"]
    outcomes = ingest.sample_import(units, wh.current("surveys"), batch_id, service)
    target = target or scratch_dir(spark, "sample-import")
    run = f"{target}/outcomes/batch={batch_id}"
    outcomes.write.parquet(run)
    outcomes = spark.read.schema(outcomes.schema).parquet(run)
    loaded_at = units.where(F.col("_batch_id") == batch_id).agg(F.min("_ingested_at").alias("t")).first()["t"]
    ingest.imported_units(units, outcomes, batch_id).write.mode("append").parquet(f"{target}/sample_units")
    if loaded_at is not None:
        ingest.pending_assignments(outcomes, service, loaded_at).write.mode("append").parquet(f"{target}/assignments")
    ingest.import_counts(outcomes).write.mode("append").parquet(f"{target}/counts")
    return outcomes


def warehouse_refresh(spark: SparkSession, root: str, publish_dir: str | None = None,
                      as_of=None) -> DataFrame:
    """Build silver and gold, run the checks and publish gold behind the gate."""
    from fieldstat.plans import publish
    from fieldstat.session import scratch_dir
    target = publish_dir or scratch_dir(spark, "publish")
    return publish.warehouse_refresh(spark, root, target, as_of)


# -- streams ---------------------------------------------------------------------------------


def _work(spark: SparkSession, work: str | None, name: str) -> str:
    from fieldstat.session import apply_conf, scratch_dir
    apply_conf(spark)
    return work or scratch_dir(spark, name)


def bronze_stream_ingest(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Append answers, interviews and paradata to bronze as restartable streams."""
    from fieldstat.streaming import streams
    return streams.bronze_stream_ingest(spark, root, _work(spark, work, "stream-ingest"))


def idempotent_interview_start(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """One interview per device-side id from the interview stream."""
    from fieldstat.streaming import streams
    return streams.idempotent_interview_start(spark, root, _work(spark, work, "interview-start"))


def paradata_session_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Per-interview paradata statistics maintained from the event stream."""
    from fieldstat.streaming import streams
    return streams.paradata_session_stream(spark, root, _work(spark, work, "paradata-sessions"))


def late_paradata_events(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Every device event once, with the late ones marked."""
    from fieldstat.streaming import streams
    return streams.late_paradata_events(spark, root, _work(spark, work, "late-events"))


def active_interviewers_by_period(spark: SparkSession, root: str, work: str | None = None,
                                  period: str = "week") -> DataFrame:
    """Distinct active interviewers per survey and period, from sketches kept up to date by day."""
    from fieldstat.streaming import streams
    sketches = streams.active_interviewer_sketches(spark, root, _work(spark, work, "interviewer-sketches"))
    return streams.active_interviewers(sketches, period)


def interview_current_merge(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Current state of every interview merged from the change stream."""
    from fieldstat.streaming import streams
    return streams.interview_current_merge(spark, root, _work(spark, work, "interview-merge"))


def rolling_usable_rate(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Seven-day rolling usable interviews per survey from the interview stream."""
    from fieldstat.streaming import streams
    return streams.rolling_usable_rate(spark, root, _work(spark, work, "usable-rate"))


def sync_ingest_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Take in the interviews that offline devices sent; one summary per batch."""
    from fieldstat.streaming import streams, sync
    work = _work(spark, work, "sync")
    wh = Warehouse.of(spark, root)
    documents = wh.checked_documents(streams.stream_source(spark, root, "sync_batches"))
    return sync.batch_summaries(sync.sync_ingest(documents, wh.current("surveys"), wh.current("interviews"), work))


# -- listings, bundles and grouped measures --------------------------------------------------


def survey_daily_measures(spark: SparkSession, root: str) -> DataFrame:
    """Interview measures per survey and collection day (a dashboard's day-level view)."""
    from fieldstat.plans import measures
    fi = Warehouse.of(spark, root).fact_interview.where("interview_date IS NOT NULL")
    return measures.interview_measures(fi, ["survey_id", "interview_date"])


def interview_measures(spark: SparkSession, root: str, by: list[str]) -> DataFrame:
    """Interview measures for any grouping of the interview facts."""
    from fieldstat.plans import measures
    return measures.interview_measures(Warehouse.of(spark, root).fact_interview, by)


def survey_bundle(spark: SparkSession, root: str, survey_code: str = DEFAULT_SURVEY) -> DataFrame:
    """The five mart datasets of one survey in display order, each record as JSON."""
    from fieldstat.plans import reports
    wh = Warehouse.of(spark, root)
    return reports.survey_bundle(wh.marts(), wh.fact_interview, wh.survey_id(survey_code))


def enumerator_list(spark: SparkSession, root: str, zone: str | None = None,
                    service: str | None = None) -> DataFrame:
    """Interviewers by registration number, all or those of a home zone or for a service."""
    from fieldstat.plans import fieldwork
    return fieldwork.enumerator_list(Warehouse.of(spark, root).current("enumerators"), zone, service)


def response_coverage(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Raw and weighted response rates of the sample by survey, stratum and region."""
    from fieldstat.plans import measures
    wh = Warehouse.of(spark, root, as_of)
    return measures.response_coverage(wh.fact_sample_coverage, wh.dim_geography)


def cross_tabulation(spark: SparkSession, root: str) -> DataFrame:
    """Weighted two-way tables of every pair of categorical questions of a survey."""
    from fieldstat.plans import tabulations
    return tabulations.cross_tabulation(Warehouse.of(spark, root).answer_facts)


def measure_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Weighted means of every numeric question within each answer of every categorical question."""
    from fieldstat.plans import tabulations
    return tabulations.measure_by_dimension(Warehouse.of(spark, root).answer_facts)


def weight_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Interview weights that agree with the whole sample by region and by stratum."""
    from fieldstat.plans import calibration
    wh = Warehouse.of(spark, root)
    return calibration.weight_calibration(wh.current("interviews"), wh.current("assignments"),
                                          wh.current("sample_units"))


def assignment_list(spark: SparkSession, root: str, survey_code: str = DEFAULT_SURVEY, status: str | None = None,
                    enumerator_id: str | None = None, size: int | None = None, offset: int = 0) -> DataFrame:
    """Assignments of a survey by urgency: priority, then due date."""
    from pyspark.sql import functions as F

    from fieldstat.plans import fieldwork
    wh = Warehouse.of(spark, root)
    order = [F.col(c).asc_nulls_last() for c in ("priority", "due_date", "id")]
    columns = ["id", "sample_unit_id", "enumerator_id", "collection_service", "status", "priority", "attempts",
               "due_date"]
    return fieldwork.survey_list(wh.current("assignments"), wh.survey_id(survey_code), order, columns, status,
                                 enumerator_id, size, offset)


def interview_list(spark: SparkSession, root: str, survey_code: str = DEFAULT_SURVEY, status: str | None = None,
                   enumerator_id: str | None = None, size: int | None = None, offset: int = 0) -> DataFrame:
    """Interviews of a survey, newest first."""
    from pyspark.sql import functions as F

    from fieldstat.plans import fieldwork
    wh = Warehouse.of(spark, root)
    order = [F.col("created_at").desc_nulls_last(), F.col("id").asc_nulls_last()]
    columns = ["id", "collection_service", "status", "enumerator_id", "started_at", "duration_seconds",
               "quality_score"]
    return fieldwork.survey_list(wh.current("interviews"), wh.survey_id(survey_code), order, columns, status,
                                 enumerator_id, size, offset)


def microdata_export(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Anonymised microdata of all usable interviews, one record each.

    Writes the records and a wide table per questionnaire version below ``target``, by
    default a new folder below the checkpoint folder.
    """
    from pyspark.sql import functions as F

    from fieldstat.plans import microdata
    from fieldstat.session import scratch_dir
    wh = Warehouse.of(spark, root)
    target = target or scratch_dir(spark, "microdata")
    records = microdata.microdata_export(wh.fact_interview, wh.silver_answer)
    (records.withColumn("version", F.coalesce("questionnaire_id", F.lit("none")))
     .write.partitionBy("version").parquet(f"{target}/records"))
    microdata.write_wide_tables(spark, f"{target}/records", f"{target}/wide")
    return spark.read.schema(records.schema).parquet(f"{target}/records").select(*records.columns)


def answer_batch_report(spark: SparkSession, root: str) -> DataFrame:
    """Every answer that devices sent, in typed slots or rejected with the reason."""
    from fieldstat.plans import device_answers
    wh = Warehouse.of(spark, root)
    return device_answers.answer_batch_report(wh.checked_documents(wh.current("sync_batches")))
