"""The expected result of each warehouse table, stated as DuckDB SQL.

These statements are an independent second implementation used to test the
Spark jobs: they run in DuckDB over the raw tables registered as views under
their own names. Each statement is self-contained; ``statement(name)`` prefixes
the shared definitions of the current records and of the lower layers.

The reference date of the date-dependent tables is the day of the latest
interview load, as in the Spark jobs.
"""

from __future__ import annotations

AS_OF = "(SELECT max(ingest_date) FROM interviews)"


def _current(table: str, key: str = "id") -> str:
    return (f"cur_{table} AS (SELECT * FROM {table} QUALIFY row_number() OVER "
            f"(PARTITION BY {key} ORDER BY _ingested_at DESC, _batch_id DESC) = 1)")


def _fr(label: str) -> str:
    return f"(CASE WHEN json_valid({label}) THEN json_extract_string({label}, '$.fr') END)"


def _en(label: str) -> str:
    return f"(CASE WHEN json_valid({label}) THEN json_extract_string({label}, '$.en') END)"


def _json(c: str) -> str:
    return f"(CASE WHEN json_valid({c}) THEN {c} END)"


def _array_len(c: str) -> str:
    return (f"(CASE WHEN json_valid({c}) AND json_type({c}) = 'ARRAY' "
            f"THEN CAST(json_array_length({c}) AS INTEGER) END)")


def _geo_key(l1: str, l2: str, l3: str) -> str:
    return (f"md5(coalesce({l1}, '~') || '|' || coalesce({l2}, '~') || '|' || coalesce({l3}, '~'))")


def _geo_key_or_unknown(l1: str, l2: str, l3: str) -> str:
    return (f"(CASE WHEN {l1} IS NULL AND {l2} IS NULL AND {l3} IS NULL THEN 'UNKNOWN' "
            f"ELSE {_geo_key(l1, l2, l3)} END)")


def _date_key(d: str) -> str:
    return f"CAST(strftime({d}, '%Y%m%d') AS INTEGER)"


LAYERS: list[tuple[str, str]] = [
    ("cur", ",\n".join([
        _current("surveys"), _current("questionnaires"), _current("sections"),
        _current("questions"), _current("choices"), _current("enumerators", "user_id"),
        _current("quotas"), _current("sample_units"), _current("assignments"),
        _current("interviews"), _current("answers"), _current("paradata"),
    ])),
    ("silver_survey", f"""
SELECT id, org_id, code, title, status, target_sample, start_date, end_date, default_language,
       {_json('collection_services')} AS collection_services_json,
       CAST(date_diff('day', start_date, end_date) AS INTEGER) AS planned_duration_days
FROM cur_surveys"""),
    ("question_design", f"""
SELECT q.id, q.code, q.type,
       coalesce({_fr('q.label')}, {_en('q.label')}, q.code) AS question_label,
       q.order_index, q.is_required, q.is_pii, q.relevance, q.min_value, q.max_value,
       q.choice_list_id,
       coalesce(q.analysis_role, CASE WHEN q.type IN ('integer', 'decimal', 'scale') THEN 'mesure'
                                      WHEN q.type IN ('single_choice', 'multi_choice') THEN 'dimension'
                                      ELSE 'attribut' END) AS analysis_role,
       s.id AS section_id, s.code AS section_code, coalesce({_fr('s.label')}, s.code) AS section_label,
       s.order_index AS section_order, s.is_repeatable, n.id AS questionnaire_id, n.survey_id,
       n.version, n.schema_hash
FROM cur_questions q JOIN cur_sections s ON q.section_id = s.id
JOIN cur_questionnaires n ON s.questionnaire_id = n.id"""),
    ("silver_question", "SELECT * FROM question_design"),
    ("silver_choice", f"""
SELECT id, choice_list_id, code, coalesce({_fr('label')}, code) AS choice_label, order_index,
       score, is_exclusive
FROM cur_choices"""),
    ("silver_enumerator", f"""
SELECT user_id, matricule, 'ENQ-' || matricule AS pseudonym, base_zone, supervisor_id, hired_at,
       daily_capacity, {_json('certified_services')} AS certified_services_json, training_completed,
       status, status = 'active' AS is_active
FROM cur_enumerators"""),
    ("silver_interview", f"""
SELECT i.id, i.survey_id, i.questionnaire_id, i.enumerator_id, i.assignment_id, a.sample_unit_id,
       i.collection_service, i.status, i.started_at, i.ended_at,
       CAST(i.started_at AS DATE) AS interview_date, CAST(hour(i.started_at) AS INTEGER) AS interview_hour,
       CAST(CASE WHEN i.duration_seconds BETWEEN 0 AND 28800 THEN i.duration_seconds
                 WHEN date_diff('second', i.started_at, i.ended_at) BETWEEN 1 AND 28800
                 THEN date_diff('second', i.started_at, i.ended_at) END AS BIGINT) AS duration_seconds,
       i.quality_score, coalesce({_array_len('i.quality_flags')}, 0) AS quality_flag_count,
       i.status IN ('completed', 'submitted', 'validated') AS is_usable,
       i.status = 'validated' AS is_validated, i.status = 'rejected' AS is_rejected,
       i.status = 'partial' AS is_partial,
       e.base_zone, u.geo_level_1, u.geo_level_2, u.geo_level_3, u.stratum,
       coalesce(u.sampling_weight, 1.0) AS sampling_weight, a.attempts
FROM cur_interviews i
LEFT JOIN cur_enumerators e ON e.user_id = i.enumerator_id
LEFT JOIN cur_assignments a ON a.id = i.assignment_id
LEFT JOIN cur_sample_units u ON u.id = a.sample_unit_id"""),
    ("silver_answer", f"""
WITH q1 AS (SELECT *, row_number() OVER (PARTITION BY questionnaire_id, code
                                         ORDER BY order_index NULLS LAST, id) AS rn
            FROM question_design),
     c1 AS (SELECT *, row_number() OVER (PARTITION BY choice_list_id, code
                                         ORDER BY order_index NULLS LAST, id) AS rn
            FROM silver_choice),
     j AS (
SELECT a.*, i.survey_id, i.collection_service, i.sampling_weight, q.id AS question_key,
       q.analysis_role, coalesce(q.is_pii, false) AS pii, c.choice_label AS c_label
FROM cur_answers a JOIN silver_interview i ON a.interview_id = i.id
LEFT JOIN q1 q ON q.rn = 1 AND q.code = a.question_code AND q.questionnaire_id = i.questionnaire_id
LEFT JOIN c1 c ON c.rn = 1 AND a.question_type = 'single_choice'
                  AND c.choice_list_id = q.choice_list_id AND c.code = a.value_text)
SELECT id, interview_id, survey_id, collection_service, question_code, question_type, repeat_index,
       question_key, analysis_role, pii AS is_pii,
       CASE WHEN NOT pii THEN value_text END AS value_text,
       CASE WHEN NOT pii THEN value_number END AS value_number,
       CASE WHEN NOT pii THEN value_date END AS value_date,
       CASE WHEN NOT pii THEN {_json('value_json')} END AS value_json,
       CASE WHEN NOT pii THEN c_label END AS choice_label,
       CASE WHEN question_type = 'multi_choice' AND NOT pii THEN {_array_len('value_json')} END
           AS selected_count,
       (value_text IS NOT NULL OR value_number IS NOT NULL OR value_date IS NOT NULL
        OR value_json IS NOT NULL) AS is_answered,
       sampling_weight, answered_at
FROM j"""),
    ("silver_assignment", f"""
SELECT a.id, a.survey_id, a.sample_unit_id, a.enumerator_id, a.collection_service, a.status,
       a.due_date, a.priority, coalesce(a.attempts, 0) AS attempts, a.outcome_code,
       CAST(a.created_at AS DATE) AS created_date, a.status = 'done' AS is_done,
       a.status IN ('assigned', 'in_progress') AS is_open,
       a.status IN ('assigned', 'in_progress') AND a.due_date IS NOT NULL
           AND a.due_date < {AS_OF} AS is_overdue,
       u.geo_level_1, u.geo_level_2, u.geo_level_3, u.stratum,
       coalesce(u.sampling_weight, 1.0) AS sampling_weight
FROM cur_assignments a LEFT JOIN cur_sample_units u ON u.id = a.sample_unit_id"""),
    ("silver_geography", f"""
SELECT {_geo_key('geo_level_1', 'geo_level_2', 'geo_level_3')} AS geography_key,
       geo_level_1, geo_level_2, geo_level_3
FROM (SELECT DISTINCT geo_level_1, geo_level_2, geo_level_3 FROM cur_sample_units
      WHERE geo_level_1 IS NOT NULL OR geo_level_2 IS NOT NULL OR geo_level_3 IS NOT NULL)"""),
    ("silver_paradata_session", """
SELECT interview_id, count(*) AS event_count,
       count(*) FILTER (WHERE event_type = 'answer_changed') AS change_count,
       count(*) FILTER (WHERE event_type = 'answer_saved') AS save_count,
       count(DISTINCT question_code) AS questions_touched,
       min(occurred_at) AS first_event_at, max(occurred_at) AS last_event_at,
       avg(duration_ms) AS avg_duration_ms,
       CASE WHEN count(*) FILTER (WHERE event_type = 'answer_saved') > 0
            THEN count(*) FILTER (WHERE event_type = 'answer_changed') * 1.0
                 / count(*) FILTER (WHERE event_type = 'answer_saved') END AS correction_ratio
FROM cur_paradata GROUP BY interview_id"""),
    ("dim_date", f"""
WITH b AS (SELECT coalesce(min(interview_date), CAST({AS_OF} AS DATE) - 30) AS lo,
                  coalesce(max(interview_date), CAST({AS_OF} AS DATE)) AS hi FROM silver_interview),
     d AS (SELECT CAST(unnest(generate_series(CAST(lo - 30 AS TIMESTAMP), CAST(hi + 365 AS TIMESTAMP),
                                              INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT {_date_key('date')} AS date_key, date, CAST(year(date) AS INTEGER) AS year,
       CAST(quarter(date) AS INTEGER) AS quarter, CAST(month(date) AS INTEGER) AS month,
       strftime(date, '%B') AS month_name, CAST(weekofyear(date) AS INTEGER) AS week_of_year,
       CAST(day(date) AS INTEGER) AS day_of_month, CAST(dayofweek(date) AS INTEGER) AS day_of_week,
       strftime(date, '%A') AS day_name, dayofweek(date) IN (0, 6) AS is_weekend,
       strftime(date, '%Y-%m') AS year_month
FROM d"""),
    ("dim_survey", f"""
SELECT id, code, title, status, target_sample, start_date, end_date, planned_duration_days,
       default_language,
       CASE WHEN {_array_len('collection_services_json')} IS NOT NULL
            THEN array_to_string(CAST(collection_services_json AS VARCHAR[]), ' + ') END
           AS collection_services_label,
       {_array_len('collection_services_json')} AS collection_service_count,
       {_array_len('collection_services_json')} > 1 AS is_multimode
FROM silver_survey"""),
    ("dim_enumerator", f"""
SELECT user_id, matricule, pseudonym, base_zone, supervisor_id, hired_at, daily_capacity,
       training_completed, status, is_active,
       CASE WHEN {_array_len('certified_services_json')} IS NOT NULL
            THEN array_to_string(CAST(certified_services_json AS VARCHAR[]), ', ') END
           AS certified_services_label
FROM silver_enumerator"""),
    ("dim_question", """
SELECT id, code, question_label, type, analysis_role, is_required, is_pii, section_id, section_code,
       section_label, section_order, order_index, questionnaire_id, version, schema_hash, survey_id,
       CAST(row_number() OVER (PARTITION BY questionnaire_id
                               ORDER BY section_order NULLS LAST, order_index NULLS LAST, id)
            AS INTEGER) AS absolute_order
FROM question_design"""),
    ("dim_geography", """
SELECT geography_key, coalesce(geo_level_1, 'Non renseigne') AS region,
       coalesce(geo_level_2, 'Non renseigne') AS departement,
       coalesce(geo_level_3, 'Non renseigne') AS commune
FROM silver_geography
UNION ALL SELECT 'UNKNOWN', 'Non renseigne', 'Non renseigne', 'Non renseigne'"""),
    ("fact_interview", f"""
SELECT i.id, i.survey_id, i.questionnaire_id, i.enumerator_id, i.assignment_id, i.collection_service,
       i.status, {_geo_key_or_unknown('i.geo_level_1', 'i.geo_level_2', 'i.geo_level_3')} AS geography_key,
       {_date_key('i.interview_date')} AS date_key, i.interview_date, i.interview_hour, i.stratum,
       1 AS interview_count, CAST(i.is_usable AS INTEGER) AS usable_count,
       CAST(i.is_validated AS INTEGER) AS validated_count, CAST(i.is_rejected AS INTEGER) AS rejected_count,
       CAST(i.is_partial AS INTEGER) AS partial_count, i.duration_seconds,
       i.duration_seconds / 60.0 AS duration_minutes, i.quality_score, i.quality_flag_count,
       i.sampling_weight, CASE WHEN i.is_usable THEN i.sampling_weight ELSE 0.0 END AS weighted_usable,
       p.event_count, p.change_count, p.correction_ratio, p.questions_touched, i.attempts
FROM silver_interview i LEFT JOIN silver_paradata_session p ON p.interview_id = i.id"""),
    ("fact_answer", f"""
SELECT a.id, a.interview_id, a.question_key, a.survey_id, i.enumerator_id, a.collection_service,
       a.question_code, a.question_type, a.repeat_index, {_date_key('i.interview_date')} AS date_key,
       {_geo_key_or_unknown('i.geo_level_1', 'i.geo_level_2', 'i.geo_level_3')} AS geography_key,
       a.value_text, a.value_number, a.value_date, coalesce(a.choice_label, a.value_text) AS value_label,
       a.selected_count, 1 AS answer_count, CAST(a.is_answered AS INTEGER) AS answered_count,
       1 - CAST(a.is_answered AS INTEGER) AS missing_count, a.sampling_weight,
       CASE WHEN a.is_answered THEN a.sampling_weight ELSE 0.0 END AS weighted_answered,
       a.value_number * a.sampling_weight AS weighted_value
FROM silver_answer a JOIN silver_interview i ON i.id = a.interview_id"""),
    ("fact_fieldwork_daily", f"""
WITH g AS (
  SELECT enumerator_id, collection_service, interview_date, count(*) AS interviews_started,
         count(*) FILTER (WHERE is_usable) AS interviews_usable,
         count(*) FILTER (WHERE is_rejected) AS interviews_rejected,
         count(*) FILTER (WHERE is_partial) AS interviews_partial,
         avg(duration_seconds) AS avg_duration_seconds,
         CAST(sum(duration_seconds) AS BIGINT) AS total_duration_seconds,
         avg(quality_score) AS avg_quality_score,
         epoch_us(max(coalesce(ended_at, started_at))) - epoch_us(min(started_at)) AS span_us
  FROM silver_interview WHERE enumerator_id IS NOT NULL AND interview_date IS NOT NULL
  GROUP BY ALL)
SELECT g.enumerator_id, g.collection_service, {_date_key('g.interview_date')} AS date_key,
       g.interview_date, e.base_zone, e.supervisor_id, g.interviews_started, g.interviews_usable,
       g.interviews_rejected, g.interviews_partial, g.avg_duration_seconds, g.total_duration_seconds,
       g.avg_quality_score, e.daily_capacity,
       CASE WHEN e.daily_capacity > 0 THEN g.interviews_usable * 1.0 / e.daily_capacity END
           AS capacity_utilisation,
       g.span_us / 1e6 / 3600.0 AS field_span_hours
FROM g LEFT JOIN silver_enumerator e ON e.user_id = g.enumerator_id"""),
    ("fact_sample_coverage", f"""
SELECT survey_id, collection_service, enumerator_id,
       {_geo_key_or_unknown('geo_level_1', 'geo_level_2', 'geo_level_3')} AS geography_key, stratum,
       count(*) AS assignments_total, count(*) FILTER (WHERE is_done) AS assignments_done,
       count(*) FILTER (WHERE is_open) AS assignments_open,
       count(*) FILTER (WHERE is_overdue) AS assignments_overdue,
       CAST(sum(attempts) AS BIGINT) AS attempts_total, sum(sampling_weight) AS weight_total,
       coalesce(sum(sampling_weight) FILTER (WHERE is_done), 0.0) AS weight_covered
FROM silver_assignment GROUP BY ALL"""),
    ("fact_quota", f"""
SELECT id, survey_id, label, {_json('dimensions')} AS dimensions_json, target, achieved,
       greatest(target - achieved, 0) AS remaining,
       CASE WHEN target > 0 THEN achieved * 1.0 / target END AS completion_rate,
       achieved >= target AS is_full, is_blocking
FROM cur_quotas"""),
    ("answer_mart_input", """
SELECT f.*, q.question_label, q.section_label, q.analysis_role AS role
FROM fact_answer f JOIN fact_interview i ON i.id = f.interview_id AND i.usable_count = 1
JOIN dim_question q ON q.id = f.question_key"""),
    ("mart_frequency_table", """
WITH g AS (
  SELECT survey_id, question_code, question_label, section_label, collection_service,
         coalesce(value_label, 'Non renseigne') AS modality, count(*) AS n_raw,
         sum(sampling_weight) AS n_weighted
  FROM answer_mart_input WHERE role = 'dimension' GROUP BY ALL)
SELECT *,
  CASE WHEN sum(n_raw) OVER w <> 0 THEN 100.0 * n_raw / sum(n_raw) OVER w END AS pct_raw,
  CASE WHEN sum(n_weighted) OVER w <> 0 THEN 100.0 * n_weighted / sum(n_weighted) OVER w END
      AS pct_weighted
FROM g WINDOW w AS (PARTITION BY survey_id, question_code, collection_service)"""),
    ("mart_numeric_summary", """
SELECT survey_id, question_code, question_label, collection_service, count(*) AS n,
       avg(value_number) AS mean,
       CASE WHEN sum(sampling_weight) <> 0
            THEN sum(value_number * sampling_weight) / sum(sampling_weight) END AS weighted_mean,
       quantile_cont(value_number, 0.5) AS median, stddev_samp(value_number) AS std_dev,
       min(value_number) AS min_value, max(value_number) AS max_value,
       quantile_cont(value_number, 0.25) AS p25, quantile_cont(value_number, 0.75) AS p75,
       stddev_samp(value_number) / sqrt(count(*)) AS std_error,
       1.96 * stddev_samp(value_number) / sqrt(count(*)) AS ci95_half_width
FROM answer_mart_input WHERE role = 'mesure' AND value_number IS NOT NULL GROUP BY ALL"""),
    ("pooled_numeric_summary", """
SELECT survey_id, question_code, count(*) AS n, avg(value_number) AS mean,
       CASE WHEN sum(sampling_weight) <> 0
            THEN sum(value_number * sampling_weight) / sum(sampling_weight) END AS weighted_mean,
       quantile_cont(value_number, 0.5) AS median, stddev_samp(value_number) AS std_dev,
       min(value_number) AS min_value, max(value_number) AS max_value,
       quantile_cont(value_number, 0.25) AS p25, quantile_cont(value_number, 0.75) AS p75,
       stddev_samp(value_number) / sqrt(count(*)) AS std_error,
       1.96 * stddev_samp(value_number) / sqrt(count(*)) AS ci95_half_width
FROM answer_mart_input WHERE role = 'mesure' AND value_number IS NOT NULL GROUP BY ALL"""),
    ("dim_collection_service", """
SELECT * FROM (VALUES
    ('CAWI', 'Enquete en ligne', 'web', FALSE, TRUE, 1, 12, 0.25),
    ('CAPI', 'Face a face', 'mobile', TRUE, FALSE, 5, 45, 0.85),
    ('CATI', 'Telephone', 'phone', FALSE, FALSE, 3, 20, 0.45),
    ('PAPI', 'Papier', 'paper', FALSE, FALSE, 4, 40, 0.80),
    ('SMS', 'SMS / USSD', 'telecom', FALSE, TRUE, 1, 4, 0.18),
    ('MIXED', 'Dispositif multimode', 'multi', TRUE, FALSE, 4, 30, 0.70))
  AS t(collection_service, service_name, channel, supports_offline, is_self_administered,
       cost_index, typical_duration_minutes, typical_response_rate)"""),
    ("mart_collection_progress", """
SELECT f.survey_id, s.code, s.title, s.target_sample, f.collection_service, c.service_name,
       count(*) AS interviews_total, CAST(sum(f.usable_count) AS BIGINT) AS interviews_usable,
       CAST(sum(f.validated_count) AS BIGINT) AS interviews_validated,
       CAST(sum(f.rejected_count) AS BIGINT) AS interviews_rejected,
       sum(f.weighted_usable) AS weighted_usable, avg(f.duration_minutes) AS avg_duration_minutes,
       avg(f.quality_score) AS avg_quality_score, min(f.interview_date) AS first_interview_date,
       max(f.interview_date) AS last_interview_date,
       count(DISTINCT f.enumerator_id) AS enumerators_active,
       CASE WHEN s.target_sample <> 0 THEN sum(f.usable_count) * 1.0 / s.target_sample END
           AS completion_rate
FROM fact_interview f JOIN dim_survey s ON s.id = f.survey_id
LEFT JOIN dim_collection_service c ON c.collection_service = f.collection_service
GROUP BY f.survey_id, s.code, s.title, s.target_sample, f.collection_service, c.service_name"""),
    ("mart_enumerator_scorecard", """
SELECT f.enumerator_id, e.matricule, e.pseudonym, e.base_zone, e.daily_capacity,
       f.collection_service, count(DISTINCT f.interview_date) AS days_worked,
       CAST(sum(f.interviews_started) AS BIGINT) AS interviews_started,
       CAST(sum(f.interviews_usable) AS BIGINT) AS interviews_usable,
       CAST(sum(f.interviews_rejected) AS BIGINT) AS interviews_rejected,
       sum(f.interviews_usable) * 1.0 / nullif(sum(f.interviews_started), 0) AS success_rate,
       sum(f.interviews_rejected) * 1.0 / nullif(sum(f.interviews_started), 0) AS rejection_rate,
       sum(f.interviews_usable) * 1.0 / nullif(count(DISTINCT f.interview_date), 0) AS interviews_per_day,
       avg(f.avg_duration_seconds) / 60.0 AS avg_duration_minutes,
       avg(f.avg_quality_score) AS avg_quality_score,
       avg(f.capacity_utilisation) AS avg_capacity_utilisation
FROM fact_fieldwork_daily f JOIN dim_enumerator e ON e.user_id = f.enumerator_id
GROUP BY f.enumerator_id, e.matricule, e.pseudonym, e.base_zone, e.daily_capacity, f.collection_service"""),
    ("mart_mode_effect", """
SELECT survey_id, question_code, question_label, modality,
       sum(pct_weighted) FILTER (WHERE collection_service = 'CAWI') AS pct_cawi,
       sum(pct_weighted) FILTER (WHERE collection_service = 'CAPI') AS pct_capi,
       sum(pct_weighted) FILTER (WHERE collection_service = 'CATI') AS pct_cati,
       sum(pct_weighted) FILTER (WHERE collection_service = 'PAPI') AS pct_papi,
       max(pct_weighted) - min(pct_weighted) AS spread_points,
       count(DISTINCT collection_service) AS modes_observed
FROM mart_frequency_table GROUP BY ALL HAVING count(DISTINCT collection_service) > 1"""),
    ("mart_quality_overview", """
WITH g AS (
  SELECT f.survey_id, f.collection_service, f.enumerator_id, e.matricule, count(*) AS interviews,
         avg(f.quality_score) AS avg_quality_score,
         count(*) FILTER (WHERE f.quality_score < 0.6) AS interviews_flagged,
         count(*) FILTER (WHERE f.quality_flag_count > 0) AS interviews_with_flags,
         avg(f.duration_minutes) AS avg_duration_minutes,
         avg(f.correction_ratio) AS avg_correction_ratio
  FROM fact_interview f LEFT JOIN dim_enumerator e ON e.user_id = f.enumerator_id
  GROUP BY ALL)
SELECT *, avg_duration_minutes
          - median(avg_duration_minutes) OVER (PARTITION BY survey_id, collection_service)
          AS duration_gap_to_team
FROM g"""),
]


MEN = "(SELECT id FROM dim_survey WHERE code = 'MEN26')"

LAYERS += [
    ("survey_kpis", """
SELECT s.id AS survey_id, coalesce(f.interviews, 0) AS interviews, coalesce(f.usable, 0) AS usable,
       coalesce(f.validated, 0) AS validated, coalesce(f.rejected, 0) AS rejected,
       coalesce(f.partial, 0) AS partial, coalesce(f.weighted_usable, 0.0) AS weighted_usable,
       s.target_sample AS target,
       CASE WHEN s.target_sample <> 0 THEN coalesce(f.usable, 0) * 1.0 / s.target_sample END
           AS realisation_rate,
       CASE WHEN s.target_sample IS NOT NULL THEN greatest(0, s.target_sample - coalesce(f.usable, 0)) END
           AS remaining
FROM dim_survey s LEFT JOIN (
  SELECT survey_id, count(*) AS interviews, CAST(sum(usable_count) AS BIGINT) AS usable,
         CAST(sum(validated_count) AS BIGINT) AS validated, CAST(sum(rejected_count) AS BIGINT) AS rejected,
         CAST(sum(partial_count) AS BIGINT) AS partial, sum(weighted_usable) AS weighted_usable
  FROM fact_interview GROUP BY survey_id) f ON f.survey_id = s.id"""),
    ("daily_progress_curve", """
WITH d AS (SELECT survey_id, interview_date, count(*) AS usable FROM fact_interview
           WHERE usable_count = 1 AND interview_date IS NOT NULL GROUP BY ALL),
     b AS (SELECT survey_id, min(interview_date) AS lo, max(interview_date) AS hi, sum(usable) AS total
           FROM d GROUP BY survey_id),
     days AS (SELECT b.survey_id, b.hi, b.total,
                     CAST(unnest(generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY))
                          AS DATE) AS interview_date FROM b),
     c AS (
  SELECT days.survey_id, days.interview_date, days.hi, days.total, coalesce(d.usable, 0) AS usable,
         sum(coalesce(d.usable, 0)) OVER (PARTITION BY days.survey_id ORDER BY days.interview_date) AS cumulative,
         sum(coalesce(d.usable, 0)) OVER (PARTITION BY days.survey_id ORDER BY days.interview_date
                                          RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) / 7.0 AS rate7
  FROM days LEFT JOIN d ON d.survey_id = days.survey_id AND d.interview_date = days.interview_date),
     last AS (SELECT survey_id, rate7 AS last_rate FROM c WHERE interview_date = hi)
SELECT c.survey_id, c.interview_date, CAST(c.usable AS BIGINT) AS usable, CAST(c.cumulative AS BIGINT) AS cumulative,
       c.rate7,
       CASE WHEN last.last_rate > 0 AND s.target_sample IS NOT NULL
            THEN CAST(c.hi + CAST(ceil(greatest(0, s.target_sample - c.total) / last.last_rate) AS INTEGER) AS DATE)
       END AS projected_end
FROM c JOIN last ON last.survey_id = c.survey_id LEFT JOIN dim_survey s ON s.id = c.survey_id"""),
    ("quality_kpis", """
SELECT survey_id, collection_service, count(*) AS interviews, avg(quality_score) AS avg_quality_score,
       sum(rejected_count) * 1.0 / count(*) AS reject_rate,
       count(*) FILTER (WHERE quality_score < 0.6) AS low_quality,
       count(*) FILTER (WHERE quality_score < 0.6) * 1.0 / count(*) AS low_quality_rate,
       avg(duration_minutes) AS avg_minutes, avg(correction_ratio) AS avg_correction_ratio,
       count(DISTINCT enumerator_id) AS active_enumerators
FROM fact_interview GROUP BY ALL"""),
    ("enumerator_ranking", """
WITH p AS (SELECT enumerator_id, CAST(sum(interviews_usable) AS BIGINT) AS usable,
                  count(DISTINCT interview_date) AS days_worked, avg(capacity_utilisation) AS avg_capacity_utilisation
           FROM fact_fieldwork_daily GROUP BY enumerator_id),
     m AS (SELECT enumerator_id, avg(duration_minutes) AS avg_minutes FROM fact_interview
           WHERE enumerator_id IS NOT NULL GROUP BY enumerator_id),
     r AS (SELECT p.*, e.matricule, m.avg_minutes FROM p LEFT JOIN m USING (enumerator_id)
           LEFT JOIN dim_enumerator e ON e.user_id = p.enumerator_id)
SELECT enumerator_id, matricule, usable, days_worked, usable * 1.0 / days_worked AS per_day,
       avg_capacity_utilisation, CAST(dense_rank() OVER (ORDER BY usable DESC) AS INTEGER) AS rank,
       avg_minutes, avg_minutes - (SELECT median(avg_minutes) FROM r) AS duration_gap
FROM r"""),
    ("answer_measures", """
SELECT survey_id, question_code, count(*) AS answers, CAST(sum(answered_count) AS BIGINT) AS answered,
       sum(missing_count) * 1.0 / count(*) AS item_nonresponse,
       CASE WHEN sum(sampling_weight) <> 0 THEN sum(weighted_value) / sum(sampling_weight) END AS weighted_mean
FROM fact_answer GROUP BY ALL"""),
    ("modality_shares", """
WITH g AS (SELECT survey_id, question_code, value_label, count(*) AS answered, sum(sampling_weight) AS weight
           FROM fact_answer WHERE answered_count = 1 GROUP BY ALL)
SELECT survey_id, question_code, value_label, answered, weight,
       CASE WHEN sum(weight) OVER w <> 0 THEN weight / sum(weight) OVER w END AS share_weighted,
       CASE WHEN sum(answered) OVER w <> 0 THEN answered * 1.0 / sum(answered) OVER w END AS share_raw
FROM g WINDOW w AS (PARTITION BY survey_id, question_code)"""),
    ("quota_kpis", """
SELECT survey_id, CAST(sum(target) AS BIGINT) AS target, CAST(sum(achieved) AS BIGINT) AS achieved,
       CAST(sum(remaining) AS BIGINT) AS remaining,
       CASE WHEN sum(target) <> 0 THEN sum(achieved) * 1.0 / sum(target) END AS fill_rate,
       count(*) FILTER (WHERE is_full) AS full_quotas
FROM fact_quota GROUP BY survey_id"""),
    ("survey_schedule_status", f"""
WITH b AS (
  SELECT s.id AS survey_id, k.realisation_rate AS realised,
         CASE WHEN date_diff('day', s.start_date, s.end_date) <> 0
              THEN date_diff('day', s.start_date, CAST({AS_OF} AS DATE)) * 1.0
                   / date_diff('day', s.start_date, s.end_date) END AS theoretical
  FROM dim_survey s LEFT JOIN survey_kpis k ON k.survey_id = s.id),
     t AS (SELECT *, CASE WHEN realised IS NULL OR theoretical IS NULL THEN NULL
                          WHEN realised >= theoretical THEN 'Conforme'
                          WHEN realised >= 0.85 * theoretical THEN 'A surveiller'
                          ELSE 'En retard' END AS status FROM b)
SELECT survey_id, realised, theoretical, status,
       CASE status WHEN 'Conforme' THEN '#2E7D32' WHEN 'A surveiller' THEN '#B5501F'
                   WHEN 'En retard' THEN '#C0392B' END AS color
FROM t"""),
    ("alert_quality", """
WITH dated AS (SELECT * FROM fact_interview WHERE interview_date IS NOT NULL),
     days AS (SELECT survey_id, interview_date, count(*) AS interviews,
                     count(*) FILTER (WHERE quality_score < 0.6) AS flagged
              FROM dated GROUP BY ALL),
     low AS (SELECT survey_id, interview_date,
                    list(id ORDER BY quality_score, id) AS ids
             FROM dated WHERE quality_score < 0.6 GROUP BY ALL)
SELECT d.survey_id, d.interview_date, d.interviews, d.flagged,
       coalesce(low.ids[1:5], CAST([] AS VARCHAR[])) AS lowest
FROM days d LEFT JOIN low USING (survey_id, interview_date)
WHERE d.flagged > 0.1 * d.interviews"""),
    ("alert_delay", """
SELECT survey_id, realised, theoretical, 100.0 * (realised - theoretical) AS gap_points
FROM survey_schedule_status
WHERE realised IS NOT NULL AND theoretical IS NOT NULL AND 100.0 * (realised - theoretical) < -15"""),
    ("alert_quota", "SELECT id, survey_id, label, target, achieved FROM fact_quota WHERE is_full AND is_blocking"),
    ("report_progress", f"""
SELECT collection_service, service_name, interviews_total, interviews_usable, interviews_validated,
       interviews_rejected, weighted_usable, avg_duration_minutes, avg_quality_score, completion_rate,
       CAST(row_number() OVER (ORDER BY interviews_total DESC, collection_service ASC NULLS LAST) AS INTEGER)
           AS position
FROM mart_collection_progress WHERE survey_id = {MEN}"""),
    ("report_numeric", f"""
SELECT question_code, question_label, CAST(sum(n) AS BIGINT) AS n, avg(mean) AS mean,
       avg(weighted_mean) AS weighted_mean, avg(median) AS median, avg(ci95_half_width) AS ci95
FROM mart_numeric_summary WHERE survey_id = {MEN} GROUP BY ALL"""),
    ("report_frequency", f"""
WITH r AS (SELECT * FROM mart_frequency_table WHERE survey_id = {MEN}),
     q AS (SELECT DISTINCT question_code FROM r ORDER BY question_code LIMIT 12),
     g AS (SELECT r.question_code, modality, CAST(sum(n_raw) AS BIGINT) AS n_raw, sum(n_weighted) AS n_weighted
           FROM r JOIN q USING (question_code) GROUP BY ALL),
     l AS (SELECT question_code, min(question_label) AS label FROM r GROUP BY question_code)
SELECT g.question_code, coalesce(l.label, g.question_code) AS question_label, g.modality, g.n_raw, g.n_weighted,
       100.0 * g.n_raw / CASE WHEN sum(g.n_raw) OVER w = 0 THEN 1 ELSE sum(g.n_raw) OVER w END AS pct_raw,
       100.0 * g.n_weighted / CASE WHEN sum(g.n_weighted) OVER w = 0 THEN 1 ELSE sum(g.n_weighted) OVER w END
           AS pct_weighted
FROM g JOIN l USING (question_code) WINDOW w AS (PARTITION BY g.question_code)"""),
    ("report_scorecard", f"""
SELECT enumerator_id, collection_service, matricule, interviews_started, interviews_usable, success_rate,
       rejection_rate, interviews_per_day, avg_quality_score,
       CAST(row_number() OVER (ORDER BY interviews_usable DESC, enumerator_id, collection_service NULLS LAST)
            AS INTEGER) AS position
FROM mart_enumerator_scorecard
WHERE enumerator_id IN (SELECT enumerator_id FROM fact_interview WHERE survey_id = {MEN})
ORDER BY position LIMIT 60"""),
    ("report_quality", f"""
SELECT collection_service, enumerator_id, matricule, interviews, avg_quality_score, interviews_flagged,
       duration_gap_to_team,
       CAST(row_number() OVER (ORDER BY round(avg_quality_score, 9) ASC NULLS LAST, collection_service ASC NULLS LAST,
                               enumerator_id ASC NULLS LAST) AS INTEGER) AS position
FROM mart_quality_overview WHERE survey_id = {MEN} ORDER BY position LIMIT 10"""),
    ("report_mode_effect", f"""
WITH r AS (SELECT * FROM mart_mode_effect WHERE survey_id = {MEN}),
     t AS (SELECT question_code, question_label, modality, pct_cawi, pct_capi, pct_cati, pct_papi, spread_points,
                  CAST(row_number() OVER (ORDER BY round(spread_points, 9) DESC NULLS LAST, question_code, question_label,
                                          modality) AS INTEGER) AS position FROM r)
SELECT t.*, (SELECT max(spread_points) FROM r) AS max_spread, (SELECT max(spread_points) FROM r) > 10 AS warning
FROM t WHERE position <= 12"""),
    ("report_dictionary", f"""
SELECT id AS question_id, code, question_label, type, analysis_role, version, absolute_order
FROM dim_question WHERE survey_id = {MEN}"""),
    ("report_instrument", f"""
WITH q AS (SELECT * FROM dim_question WHERE survey_id = {MEN}),
     v AS (SELECT max(version) AS version FROM q)
SELECT v.version, (SELECT min(schema_hash) FROM q WHERE q.version = v.version) AS schema_hash,
       (SELECT count(DISTINCT enumerator_id) FROM fact_interview WHERE survey_id = {MEN}) AS interviewers
FROM v"""),
    ("report_curve", f"""
WITH d AS (SELECT interview_date, CAST(sum(usable_count) AS BIGINT) AS usable FROM fact_interview
           WHERE survey_id = {MEN} AND interview_date IS NOT NULL GROUP BY interview_date)
SELECT interview_date, CAST(row_number() OVER (ORDER BY interview_date) AS INTEGER) AS day_number, usable,
       CAST(sum(usable) OVER (ORDER BY interview_date) AS BIGINT) AS cumulative
FROM d"""),
    ("report_summary", f"""
WITH r AS (SELECT * FROM mart_collection_progress WHERE survey_id = {MEN}),
     a AS (SELECT CAST(sum(interviews_total) AS BIGINT) AS interviews,
                  CAST(sum(interviews_usable) AS BIGINT) AS usable,
                  CAST(sum(interviews_rejected) AS BIGINT) AS rejected, max(target_sample) AS target,
                  sum(avg_duration_minutes * interviews_total) FILTER (WHERE avg_duration_minutes IS NOT NULL)
                    / sum(interviews_total) FILTER (WHERE avg_duration_minutes IS NOT NULL) AS avg_duration_minutes,
                  sum(avg_quality_score * interviews_total) FILTER (WHERE avg_quality_score IS NOT NULL)
                    / sum(interviews_total) FILTER (WHERE avg_quality_score IS NOT NULL) AS avg_quality_score
           FROM r)
SELECT interviews, usable, rejected,
       CASE WHEN interviews <> 0 THEN 100.0 * rejected / interviews END AS rejection_pct,
       CASE WHEN target <> 0 THEN 100.0 * usable / target END AS realisation_pct,
       avg_duration_minutes, avg_quality_score,
       CASE WHEN target <> 0 THEN 100.0 * usable / target < 80 END AS warning
FROM a"""),
]

CATALOGUE = "('CAWI', 'CAPI', 'CATI', 'PAPI', 'SMS', 'MIXED')"
USABLE = "('completed', 'submitted', 'validated')"


def _services(table: str) -> str:
    """(survey_id, service) pairs of the JSON service arrays of a survey table."""
    return (f"(SELECT DISTINCT id AS survey_id, unnest(CAST(collection_services AS VARCHAR[])) AS service "
            f"FROM {table} WHERE {_array_len('collection_services')} > 0)")


LAYERS += [
    ("quality_checks", f"""
WITH fi AS (SELECT * FROM fact_interview), fa AS (SELECT * FROM fact_answer),
     c(check_name, severity, failing_rows) AS (
  SELECT 'unique_interview_key', 'error', (SELECT count(*) FROM (SELECT id FROM fi GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'unique_answer_key', 'error', (SELECT count(*) FROM (SELECT id FROM fa GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'unique_answer_slot', 'error', (SELECT count(*) FROM (SELECT 1 FROM fa
                   GROUP BY interview_id, question_code, repeat_index HAVING count(*) > 1))
  UNION ALL SELECT 'unique_date_key', 'error', (SELECT count(*) FROM (SELECT date_key FROM dim_date
                   GROUP BY date_key HAVING count(*) > 1))
  UNION ALL SELECT 'interview_has_survey', 'error', (SELECT count(*) FROM fi WHERE survey_id IS NULL)
  UNION ALL SELECT 'answer_has_interview', 'error', (SELECT count(*) FROM fa WHERE interview_id IS NULL)
  UNION ALL SELECT 'fk_interview_survey', 'error', (SELECT count(*) FROM fi WHERE survey_id IS NOT NULL
                   AND survey_id NOT IN (SELECT id FROM dim_survey WHERE id IS NOT NULL))
  UNION ALL SELECT 'fk_answer_interview', 'error', (SELECT count(*) FROM fa WHERE interview_id IS NOT NULL
                   AND interview_id NOT IN (SELECT id FROM fi WHERE id IS NOT NULL))
  UNION ALL SELECT 'fk_interview_date', 'error', (SELECT count(*) FROM fi WHERE date_key IS NOT NULL
                   AND date_key NOT IN (SELECT date_key FROM dim_date))
  UNION ALL SELECT 'quality_score_range', 'error', (SELECT count(*) FROM fi WHERE quality_score < 0 OR quality_score > 1)
  UNION ALL SELECT 'duration_not_negative', 'error', (SELECT count(*) FROM fi WHERE duration_seconds < 0)
  UNION ALL SELECT 'sampling_weight_positive', 'error', (SELECT count(*) FROM fi WHERE sampling_weight <= 0)
  UNION ALL SELECT 'known_collection_service', 'error', (SELECT count(*) FROM fi WHERE collection_service IS NULL
                   OR collection_service NOT IN {CATALOGUE})
  UNION ALL SELECT 'pii_not_leaked', 'error', (SELECT count(*) FROM fa JOIN dim_question q ON q.id = fa.question_key
                   WHERE q.is_pii AND (fa.value_text IS NOT NULL OR fa.value_number IS NOT NULL
                   OR fa.value_date IS NOT NULL OR fa.value_label IS NOT NULL))
  UNION ALL SELECT 'fk_interview_enumerator', 'warning', (SELECT count(*) FROM fi WHERE enumerator_id IS NOT NULL
                   AND enumerator_id NOT IN (SELECT user_id FROM dim_enumerator WHERE user_id IS NOT NULL))
  UNION ALL SELECT 'fk_answer_question', 'warning', (SELECT count(*) FROM fa WHERE question_key IS NOT NULL
                   AND question_key NOT IN (SELECT id FROM dim_question WHERE id IS NOT NULL))
  UNION ALL SELECT 'usable_have_answers', 'warning', (SELECT count(*) FROM fi WHERE usable_count = 1
                   AND id NOT IN (SELECT interview_id FROM fa WHERE interview_id IS NOT NULL))
  UNION ALL SELECT 'quota_not_overshot', 'warning', (SELECT count(*) FROM fact_quota WHERE is_blocking
                   AND achieved > 1.1 * target)
  UNION ALL SELECT 'no_future_interviews', 'warning', (SELECT count(*) FROM fi
                   WHERE interview_date > CAST({AS_OF} AS DATE)))
SELECT check_name, severity, CAST(failing_rows AS BIGINT) AS failing_rows, failing_rows = 0 AS passed FROM c"""),
    ("quality_summary", """
SELECT CAST(count(*) AS INTEGER) AS total_checks, CAST(count(*) FILTER (WHERE passed) AS INTEGER) AS passed_checks,
       CAST(count(*) FILTER (WHERE NOT passed AND severity = 'error') AS INTEGER) AS failed_errors,
       CAST(count(*) FILTER (WHERE NOT passed AND severity = 'warning') AS INTEGER) AS failed_warnings,
       coalesce(list_sort(list(check_name) FILTER (WHERE NOT passed)), CAST([] AS VARCHAR[])) AS failed_checks,
       count(*) FILTER (WHERE NOT passed AND severity = 'error') = 0 AS publishable
FROM quality_checks"""),
    ("bronze_orphan_check", """
WITH known AS (SELECT DISTINCT id FROM interviews),
     o AS (SELECT 'answers' AS table_name, id, interview_id FROM answers
           WHERE interview_id IS NULL OR interview_id NOT IN (SELECT id FROM known)
           UNION ALL
           SELECT 'paradata', id, interview_id FROM paradata
           WHERE interview_id IS NULL OR interview_id NOT IN (SELECT id FROM known)),
     t(table_name) AS (VALUES ('answers'), ('paradata'))
SELECT t.table_name, count(o.table_name) AS orphan_rows, count(DISTINCT o.id) AS orphan_ids,
       count(DISTINCT o.interview_id) AS orphan_interviews, count(o.table_name) = 0 AS passed
FROM t LEFT JOIN o USING (table_name) GROUP BY t.table_name"""),
    ("enumerator_open_load", """
SELECT survey_id, enumerator_id, count(*) AS open_assignments FROM cur_assignments
WHERE enumerator_id IS NOT NULL AND status IN ('assigned', 'in_progress') GROUP BY ALL"""),
    ("eligible_enumerators", f"""
SELECT DISTINCT s.survey_id, s.service, e.user_id
FROM {_services('cur_surveys')} s JOIN cur_enumerators e
  ON e.status = 'active' AND e.training_completed
 AND (e.certified_services IS NULL OR {_array_len('e.certified_services')} = 0
      OR list_contains(CASE WHEN {_array_len('e.certified_services')} > 0
                            THEN CAST(e.certified_services AS VARCHAR[]) END, s.service))"""),
    ("enumerator_performance", f"""
WITH i AS (SELECT * FROM cur_interviews WHERE survey_id = {MEN} AND enumerator_id IS NOT NULL),
     l AS (SELECT enumerator_id, open_assignments FROM enumerator_open_load WHERE survey_id = {MEN})
SELECT i.enumerator_id, count(*) AS total, count(*) FILTER (WHERE status IN {USABLE}) AS completed,
       count(*) FILTER (WHERE status = 'rejected') AS rejected, count(*) FILTER (WHERE status = 'partial') AS partial,
       round_even(count(*) FILTER (WHERE status IN {USABLE}) / count(*), 3) AS completion_rate,
       round_even(count(*) FILTER (WHERE status = 'rejected') / count(*), 3) AS rejection_rate,
       coalesce(round_even(avg(duration_seconds) / 60.0, 1), 0.0) AS avg_duration_minutes,
       coalesce(round_even(sum(CAST(quality_score AS DECIMAL(18, 9))) / count(quality_score), 3), 0.0)
           AS avg_quality_score,
       CAST(coalesce(max(l.open_assignments), 0) AS BIGINT) AS open_load
FROM i LEFT JOIN l USING (enumerator_id) GROUP BY i.enumerator_id"""),
    ("survey_fieldwork_progress", f"""
WITH u AS (SELECT survey_id, count(*) AS n FROM cur_interviews WHERE status IN {USABLE} GROUP BY survey_id)
SELECT survey_id, 'interview_status' AS dimension, status AS value, count(*) AS count,
       CAST(NULL AS DOUBLE) AS completion FROM cur_interviews GROUP BY ALL
UNION ALL SELECT survey_id, 'collection_service', collection_service, count(*), NULL FROM cur_interviews
          WHERE status IN {USABLE} GROUP BY ALL
UNION ALL SELECT survey_id, 'assignment_status', status, count(*), NULL FROM cur_assignments GROUP BY ALL
UNION ALL SELECT s.id, 'total', 'usable', coalesce(u.n, 0),
          CASE WHEN s.target_sample <> 0 THEN round_even(coalesce(u.n, 0) / s.target_sample, 3) END
          FROM cur_surveys s LEFT JOIN u ON u.survey_id = s.id"""),
    ("flagged_interviews", f"""
SELECT id, enumerator_id, collection_service, quality_score, quality_flags,
       CAST(row_number() OVER (ORDER BY quality_score, id) AS INTEGER) AS position
FROM cur_interviews
WHERE survey_id = {MEN} AND status IN ('completed', 'submitted') AND quality_score < 0.6
ORDER BY position LIMIT 200"""),
    ("enumerator_workload", f"""
WITH o AS (SELECT * FROM cur_assignments WHERE status IN ('assigned', 'in_progress') AND enumerator_id IS NOT NULL),
     n AS (SELECT enumerator_id, count(*) AS open,
                  list(id ORDER BY priority NULLS LAST, due_date NULLS LAST, id)[1:100] AS next_ids
           FROM o GROUP BY enumerator_id),
     d AS (SELECT enumerator_id, count(*) AS done_today FROM cur_interviews
           WHERE status IN {USABLE} AND CAST(ended_at AS DATE) = CAST({AS_OF} AS DATE) GROUP BY enumerator_id),
     a AS (SELECT i.enumerator_id, count(*) AS answers_today FROM cur_answers x JOIN cur_interviews i
           ON i.id = x.interview_id WHERE CAST(x.answered_at AS DATE) = CAST({AS_OF} AS DATE)
           GROUP BY i.enumerator_id)
SELECT e.user_id, CAST(coalesce(n.open, 0) AS BIGINT) AS open,
       coalesce(n.next_ids, CAST([] AS VARCHAR[])) AS next_ids,
       CAST(coalesce(d.done_today, 0) AS BIGINT) AS done_today,
       CAST(coalesce(a.answers_today, 0) AS BIGINT) AS answers_today
FROM cur_enumerators e LEFT JOIN n ON n.enumerator_id = e.user_id LEFT JOIN d ON d.enumerator_id = e.user_id
LEFT JOIN a ON a.enumerator_id = e.user_id"""),
    ("current_questionnaire_versions", """
WITH p AS (SELECT *, row_number() OVER (PARTITION BY survey_id ORDER BY version DESC NULLS LAST, id) AS r
           FROM cur_questionnaires WHERE status = 'published'),
     n AS (SELECT survey_id, max(version) + 1 AS next_version FROM cur_questionnaires GROUP BY survey_id)
SELECT n.survey_id, c.id AS current_id, c.version AS current_version,
       coalesce((SELECT list_sort(list(id)) FROM p WHERE p.survey_id = n.survey_id AND r > 1),
                CAST([] AS VARCHAR[])) AS to_archive, n.next_version
FROM n LEFT JOIN p c ON c.survey_id = n.survey_id AND c.r = 1"""),
    ("survey_overview", f"""
WITH u AS (SELECT survey_id, count(*) AS n FROM cur_interviews WHERE status IN {USABLE} GROUP BY survey_id)
SELECT s.id AS survey_id, s.code, s.status, v.current_version, s.collection_services AS services, s.target_sample,
       CAST(coalesce(u.n, 0) AS BIGINT) AS usable,
       CASE WHEN s.target_sample <> 0 THEN round_even(coalesce(u.n, 0) / s.target_sample, 3) END AS completion
FROM cur_surveys s LEFT JOIN current_questionnaire_versions v ON v.survey_id = s.id
LEFT JOIN u ON u.survey_id = s.id"""),
    ("assignment_status_update", f"""
WITH last AS (SELECT assignment_id, status FROM cur_interviews WHERE assignment_id IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY assignment_id ORDER BY updated_at DESC NULLS LAST,
                                         id DESC) = 1),
     n AS (SELECT a.id, a.status AS old_status,
                  CASE WHEN l.status = 'rejected' THEN 'assigned' WHEN l.status IN {USABLE} THEN 'done'
                       ELSE a.status END AS new_status
           FROM cur_assignments a LEFT JOIN last l ON l.assignment_id = a.id)
SELECT id, old_status, new_status, old_status IS DISTINCT FROM new_status AS changed FROM n"""),
    ("answer_upsert", """
WITH s AS (SELECT DISTINCT ON (id, _batch_id) * FROM answers),
     o AS (SELECT *, coalesce(repeat_index, 0) AS slot_repeat,
                  row_number() OVER (PARTITION BY interview_id, question_code, coalesce(repeat_index, 0)
                                     ORDER BY answered_at DESC NULLS LAST, _ingested_at DESC, id DESC) AS r,
                  count(*) OVER (PARTITION BY interview_id, question_code, coalesce(repeat_index, 0)) AS n
           FROM s)
SELECT interview_id, question_code, slot_repeat AS repeat_index, id AS answer_id, value_text, value_number,
       value_json, n AS submissions, 1 AS saved_events, n - 1 AS changed_events
FROM o WHERE r = 1"""),
    ("frequency_multichoice_exploded", f"""
WITH a AS (SELECT f.survey_id, f.question_code, f.collection_service, f.id, f.sampling_weight, s.value_json
           FROM answer_mart_input f JOIN silver_answer s ON s.id = f.id
           WHERE f.role = 'dimension' AND f.question_type = 'multi_choice'),
     sel AS (SELECT survey_id, question_code, collection_service, sampling_weight,
                    unnest(CASE WHEN {_array_len('value_json')} > 0
                                THEN list_distinct(CAST(value_json AS VARCHAR[]))
                                ELSE ['Non renseigne'] END) AS code FROM a),
     base AS (SELECT survey_id, question_code, collection_service, count(*) AS base_raw,
                     sum(sampling_weight) AS base_weighted FROM a GROUP BY ALL)
SELECT g.survey_id, g.question_code, g.collection_service, g.code, g.n_raw, g.n_weighted, b.base_raw,
       b.base_weighted,
       CASE WHEN b.base_raw <> 0 THEN 100.0 * g.n_raw / b.base_raw END AS pct_raw,
       CASE WHEN b.base_weighted <> 0 THEN 100.0 * g.n_weighted / b.base_weighted END AS pct_weighted
FROM (SELECT survey_id, question_code, collection_service, code, count(*) AS n_raw,
             sum(sampling_weight) AS n_weighted FROM sel GROUP BY ALL) g
JOIN base b ON b.survey_id = g.survey_id AND b.question_code = g.question_code
 AND b.collection_service IS NOT DISTINCT FROM g.collection_service"""),
    ("quota_achievement", f"""
WITH q AS (SELECT id, survey_id, target, dimensions FROM cur_quotas
           WHERE json_valid(dimensions) AND json_type(dimensions) = 'OBJECT'
             AND len(json_keys(dimensions)) > 0),
     k AS (SELECT id AS quota_id, survey_id, dimensions, len(json_keys(dimensions)) AS n,
                  unnest(json_keys(dimensions)) AS k FROM q),
     c AS (SELECT quota_id, survey_id, n, k, json_extract_string(dimensions, '$."' || k || '"') AS v FROM k),
     t AS (SELECT interview_id, question_code, coalesce(value_text, CAST(value_number AS VARCHAR)) AS text
           FROM cur_answers),
     m AS (SELECT c.quota_id, t.interview_id FROM c JOIN t ON t.question_code = c.k AND t.text = c.v
           JOIN cur_interviews i ON i.id = t.interview_id AND i.survey_id = c.survey_id
           AND i.status IN {USABLE}
           GROUP BY c.quota_id, t.interview_id, c.n HAVING count(DISTINCT c.k) = c.n),
     a AS (SELECT quota_id, count(*) AS achieved FROM m GROUP BY quota_id)
SELECT q.id, q.survey_id, q.target, coalesce(a.achieved, 0) AS achieved, coalesce(a.achieved, 0) >= q.target AS is_full
FROM q LEFT JOIN a ON a.quota_id = q.id"""),
    ("allowed_question_types", f"""
WITH t(service, type) AS (VALUES {", ".join(f"('{svc}', '{ty}')" for svc, tys in {
        "CAWI": ("text", "integer", "decimal", "date", "time", "single_choice", "multi_choice", "scale", "note",
                 "calculate", "file", "photo"),
        "CAPI": ("text", "integer", "decimal", "date", "time", "single_choice", "multi_choice", "scale", "note",
                 "calculate", "geopoint", "photo", "audio", "file", "barcode", "signature"),
        "MIXED": ("text", "integer", "decimal", "date", "time", "single_choice", "multi_choice", "scale", "note",
                  "calculate", "geopoint", "photo", "audio", "file", "barcode", "signature"),
        "CATI": ("text", "integer", "decimal", "date", "time", "single_choice", "multi_choice", "scale", "note",
                 "calculate"),
        "PAPI": ("text", "integer", "decimal", "date", "time", "single_choice", "multi_choice", "scale", "note",
                 "calculate"),
        "SMS": ("text", "integer", "single_choice", "multi_choice", "scale", "note")}.items() for ty in tys)}),
     sv AS (SELECT * FROM {_services('cur_surveys')} WHERE service IN {CATALOGUE}),
     n AS (SELECT survey_id, count(*) AS n FROM sv GROUP BY survey_id),
     common AS (SELECT sv.survey_id, t.type FROM sv JOIN t USING (service) GROUP BY sv.survey_id, t.type
                HAVING count(*) = (SELECT n FROM n WHERE n.survey_id = sv.survey_id))
SELECT s.id AS survey_id,
       CASE WHEN n.n IS NULL THEN list_sort(['text', 'integer', 'decimal', 'date', 'time', 'single_choice',
            'multi_choice', 'scale', 'note', 'calculate', 'geopoint', 'photo', 'audio', 'file', 'barcode', 'signature'])
            ELSE coalesce((SELECT list_sort(list(type)) FROM common WHERE common.survey_id = s.id),
                          CAST([] AS VARCHAR[])) END AS types
FROM cur_surveys s LEFT JOIN n ON n.survey_id = s.id"""),
    ("collection_plan_estimate", f"""
WITH c(service, cost_index, minutes, rate) AS (VALUES ('CAWI', 1, 12, 0.25), ('CAPI', 5, 45, 0.85),
        ('CATI', 3, 20, 0.45), ('PAPI', 4, 40, 0.80), ('SMS', 1, 4, 0.18), ('MIXED', 4, 30, 0.70)),
     p AS (SELECT sv.survey_id, 1 - product(1 - c.rate) AS rate, avg(c.minutes) AS minutes,
                  max(c.cost_index) AS cost_index,
                  bool_or(c.service IN ('CAPI', 'CATI', 'PAPI', 'MIXED')) AS requires_enumerator
           FROM {_services('cur_surveys')} sv JOIN c USING (service) GROUP BY sv.survey_id)
SELECT p.survey_id, round_even(p.rate, 3) AS rate, CAST(floor(s.target_sample / p.rate) AS BIGINT) AS contacts,
       round_even(p.minutes, 1) AS minutes, round_even(s.target_sample * p.minutes / 60.0, 1) AS field_hours,
       CAST(p.cost_index AS INTEGER) AS cost_index, p.requires_enumerator,
       CAST(CASE WHEN p.requires_enumerator
                 THEN greatest(1, round_even(round_even(s.target_sample * p.minutes / 60.0, 1) / 120, 0))
                 ELSE 0 END AS BIGINT) AS staff
FROM p JOIN cur_surveys s ON s.id = p.survey_id WHERE s.target_sample > 0"""),
]

LAYERS += [
    ("survey_daily_measures", """
SELECT survey_id, interview_date, count(*) AS interviews, CAST(sum(usable_count) AS BIGINT) AS usable,
       CAST(sum(validated_count) AS BIGINT) AS validated, CAST(sum(rejected_count) AS BIGINT) AS rejected,
       CAST(sum(partial_count) AS BIGINT) AS partial, sum(weighted_usable) AS weighted_usable,
       avg(quality_score) AS avg_quality_score, count(*) FILTER (WHERE quality_score < 0.6) AS low_quality,
       count(*) FILTER (WHERE quality_score < 0.6) * 1.0 / count(*) AS low_quality_rate,
       sum(rejected_count) * 1.0 / count(*) AS reject_rate, avg(duration_minutes) AS avg_minutes,
       avg(correction_ratio) AS avg_correction_ratio, count(DISTINCT enumerator_id) AS active_enumerators,
       CASE WHEN count(DISTINCT interview_date) * count(DISTINCT enumerator_id) <> 0
            THEN sum(usable_count) * 1.0 / (count(DISTINCT interview_date) * count(DISTINCT enumerator_id))
       END AS usable_per_day_per_enumerator
FROM fact_interview WHERE interview_date IS NOT NULL GROUP BY survey_id, interview_date"""),
]

_TYPES_BY_SERVICE = {
    "CAWI": "text integer decimal date time single_choice multi_choice scale note calculate file photo",
    "CAPI": "text integer decimal date time single_choice multi_choice scale note calculate geopoint photo audio "
            "file barcode signature",
    "MIXED": "text integer decimal date time single_choice multi_choice scale note calculate geopoint photo audio "
             "file barcode signature",
    "CATI": "text integer decimal date time single_choice multi_choice scale note calculate",
    "PAPI": "text integer decimal date time single_choice multi_choice scale note calculate",
    "SMS": "text integer single_choice multi_choice scale note",
}
_SERVICE_TYPES = ", ".join(f"('{svc}', '{t}')" for svc, ts in _TYPES_BY_SERVICE.items() for t in ts.split())
_QUOTA_MATCH = f"""
q AS (SELECT id, survey_id, label, target, is_blocking, dimensions FROM cur_quotas
      WHERE json_valid(dimensions) AND json_type(dimensions) = 'OBJECT' AND len(json_keys(dimensions)) > 0),
k AS (SELECT id AS quota_id, survey_id, dimensions, len(json_keys(dimensions)) AS n,
             unnest(json_keys(dimensions)) AS k FROM q),
c AS (SELECT quota_id, survey_id, n, k, json_extract_string(dimensions, '$."' || k || '"') AS v FROM k),
t AS (SELECT interview_id, question_code, coalesce(value_text, CAST(value_number AS VARCHAR)) AS text
      FROM cur_answers),
hits AS (SELECT c.quota_id, i.id AS interview_id, i.status FROM c JOIN t ON t.question_code = c.k AND t.text = c.v
         JOIN cur_interviews i ON i.id = t.interview_id AND i.survey_id = c.survey_id
         GROUP BY c.quota_id, i.id, i.status, c.n HAVING count(DISTINCT c.k) = c.n)"""

LAYERS += [
    ("service_compatibility_report", f"""
WITH t(service, type) AS (VALUES {_SERVICE_TYPES}),
     pairs AS (SELECT n.id AS questionnaire_id, sv.service FROM cur_questionnaires n
               JOIN {_services('cur_surveys')} sv ON sv.survey_id = n.survey_id),
     qs AS (SELECT d.questionnaire_id, d.code, d.type, x.only_services FROM question_design d
            JOIN cur_questions x ON x.id = d.id),
     r AS (SELECT p.questionnaire_id, p.service, qs.code,
                  coalesce({_array_len('qs.only_services')} > 0
                           AND NOT list_contains(CAST(qs.only_services AS VARCHAR[]), p.service), false) AS excluded,
                  t.type IS NULL AS not_allowed
           FROM pairs p LEFT JOIN qs ON qs.questionnaire_id = p.questionnaire_id
           LEFT JOIN t ON t.service = p.service AND t.type = qs.type)
SELECT questionnaire_id, service, count(code) AS question_count,
       count(*) FILTER (WHERE code IS NOT NULL AND excluded) AS excluded,
       coalesce(list_sort(list(code) FILTER (WHERE code IS NOT NULL AND NOT excluded AND not_allowed)),
                CAST([] AS VARCHAR[])) AS unsupported,
       coalesce(len(list(code) FILTER (WHERE code IS NOT NULL AND NOT excluded AND not_allowed)), 0) = 0
           AS compatible
FROM r GROUP BY questionnaire_id, service"""),
    ("interview_quality_score", """
WITH t(collection_service, minutes) AS (VALUES ('CAWI', 12), ('CAPI', 45), ('CATI', 20), ('PAPI', 40),
                                               ('SMS', 4), ('MIXED', 30)),
     a AS (SELECT interview_id, count(*) AS n,
                  count(*) FILTER (WHERE question_type = 'scale' AND value_number IS NOT NULL) AS sn,
                  min(value_number) FILTER (WHERE question_type = 'scale') AS smin,
                  max(value_number) FILTER (WHERE question_type = 'scale') AS smax
           FROM cur_answers GROUP BY interview_id),
     p AS (SELECT interview_id, count(*) AS ch FROM cur_paradata WHERE event_type = 'answer_changed'
           GROUP BY interview_id),
     q AS (SELECT s.questionnaire_id, count(*) AS nq FROM cur_questions x JOIN cur_sections s ON s.id = x.section_id
           GROUP BY s.questionnaire_id),
     b AS (SELECT i.id, t.minutes * 60.0 AS expected, i.duration_seconds AS d, i.collection_service AS svc,
                  i.latitude, coalesce(a.n, 0) AS n, coalesce(q.nq, 0) AS nq, coalesce(p.ch, 0) AS ch,
                  coalesce(a.sn, 0) AS sn, a.smin, a.smax, t.minutes IS NOT NULL AS known
           FROM cur_interviews i LEFT JOIN t ON t.collection_service = i.collection_service
           LEFT JOIN a ON a.interview_id = i.id LEFT JOIN p ON p.interview_id = i.id
           LEFT JOIN q ON q.questionnaire_id = i.questionnaire_id),
     f AS (SELECT *, coalesce(d IS NOT NULL AND d < 0.25 * expected, false) AS f1,
                  coalesce(d IS NOT NULL AND NOT (d < 0.25 * expected) AND d > 4 * expected, false) AS f2,
                  coalesce(svc IN ('CAPI', 'MIXED') AND latitude IS NULL, false) AS f3,
                  coalesce(nq > 0 AND n * 1.0 / nq < 0.5, false) AS f4,
                  coalesce(n > 0 AND ch > n, false) AS f5,
                  coalesce(sn >= 5 AND smin = smax, false) AS f6 FROM b)
SELECT id AS interview_id,
       CASE WHEN known THEN CAST(greatest(0.0, round_even(1.0 - CASE WHEN f1 THEN 0.35 ELSE 0 END
            - CASE WHEN f2 THEN 0.10 ELSE 0 END - CASE WHEN f3 THEN 0.20 ELSE 0 END
            - CASE WHEN f4 THEN 0.20 ELSE 0 END - CASE WHEN f5 THEN 0.10 ELSE 0 END
            - CASE WHEN f6 THEN 0.15 ELSE 0 END, 3)) AS DOUBLE) END AS score,
       CASE WHEN known THEN list_filter([CASE WHEN f1 THEN 'duree_anormalement_courte' END,
            CASE WHEN f2 THEN 'duree_anormalement_longue' END, CASE WHEN f3 THEN 'gps_absent' END,
            CASE WHEN f4 THEN 'taux_de_remplissage_faible' END, CASE WHEN f5 THEN 'corrections_excessives' END,
            CASE WHEN f6 THEN 'reponses_uniformes' END], lambda x: x IS NOT NULL) END AS flags
FROM f"""),
    ("quota_profile_state", f"""
WITH {_QUOTA_MATCH},
     full_quota AS (SELECT id FROM quota_achievement WHERE is_full),
     blocked AS (SELECT h.interview_id, list_sort(list(q.label)) AS labels FROM hits h
                 JOIN q ON q.id = h.quota_id AND q.is_blocking JOIN full_quota f ON f.id = h.quota_id
                 WHERE h.status = 'in_progress' GROUP BY h.interview_id)
SELECT i.id AS interview_id, b.labels IS NULL AS open, coalesce(b.labels, CAST([] AS VARCHAR[])) AS blocked_by
FROM cur_interviews i LEFT JOIN blocked b ON b.interview_id = i.id WHERE i.status = 'in_progress'"""),
    ("scoped_interviews", """
WITH org AS (SELECT org_id FROM cur_surveys WHERE code = 'MEN26'),
     u AS (SELECT min(supervisor_id) AS sup FROM cur_enumerators),
     team AS (SELECT user_id FROM cur_enumerators WHERE supervisor_id = (SELECT sup FROM u))
SELECT i.id, i.survey_id, i.enumerator_id, i.status FROM cur_interviews i
WHERE i.survey_id IN (SELECT id FROM cur_surveys WHERE org_id IN (SELECT org_id FROM org))
  AND i.enumerator_id IN (SELECT user_id FROM team)"""),
]

LAYERS += [
    ("paradata_session_stream", "SELECT * FROM silver_paradata_session"),
    ("interview_current_merge", "SELECT id, _batch_id, status, updated_at FROM cur_interviews"),
    ("idempotent_interview_start", """
SELECT client_uuid, arg_min(id, (created_at, id)) AS kept_id, count(DISTINCT id) AS ids,
       count(DISTINCT id) > 1 AS duplicate
FROM interviews WHERE client_uuid IS NOT NULL GROUP BY client_uuid"""),
    ("late_paradata_events", """
WITH loads AS (SELECT _ingested_at, max(occurred_at) AS m FROM paradata GROUP BY _ingested_at),
     cursors AS (SELECT _ingested_at, max(m) OVER (ORDER BY _ingested_at ROWS BETWEEN UNBOUNDED PRECEDING
                                                   AND 1 PRECEDING) AS cursor FROM loads),
     first AS (SELECT * FROM paradata QUALIFY row_number() OVER (PARTITION BY id
                                                ORDER BY _ingested_at, _batch_id DESC) = 1)
SELECT f.id, f.interview_id, f.event_type, f.occurred_at, f._ingested_at AS first_loaded_at,
       f.occurred_at IS NULL OR (c.cursor IS NOT NULL AND f.occurred_at <= c.cursor) AS is_late
FROM first f LEFT JOIN cursors c USING (_ingested_at)"""),
    ("rolling_usable_rate", """
WITH u AS (SELECT survey_id, CAST(started_at AS DATE) AS d FROM cur_interviews
           WHERE status IN ('completed', 'submitted', 'validated') AND started_at IS NOT NULL),
     days AS (SELECT survey_id, CAST(unnest(generate_series(CAST(d AS TIMESTAMP), CAST(d + 6 AS TIMESTAMP),
                                                             INTERVAL 1 DAY)) AS DATE) AS day FROM u)
SELECT survey_id, day, count(*) AS usable7, count(*) / 7.0 AS rate FROM days GROUP BY survey_id, day"""),
    ("bronze_stream_ingest", """
SELECT 'answers' AS table_name, count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM answers
UNION ALL SELECT 'interviews', count(*), count(DISTINCT id) FROM interviews
UNION ALL SELECT 'paradata', count(*), count(DISTINCT id) FROM paradata"""),
]

LAYERS += [
    ("response_coverage", """
SELECT c.survey_id, c.stratum, g.region, CAST(sum(c.assignments_total) AS BIGINT) AS assignments,
       CAST(sum(c.assignments_done) AS BIGINT) AS done, sum(c.weight_total) AS weight_total,
       sum(c.weight_covered) AS weight_covered,
       CASE WHEN sum(c.assignments_total) <> 0 THEN sum(c.assignments_done) * 1.0 / sum(c.assignments_total) END
           AS response_rate,
       CASE WHEN sum(c.weight_total) <> 0 THEN sum(c.weight_covered) / sum(c.weight_total) END
           AS weighted_response_rate
FROM fact_sample_coverage c LEFT JOIN dim_geography g ON g.geography_key = c.geography_key
GROUP BY c.survey_id, c.stratum, g.region"""),
]

_INTERNAL = {"cur", "question_design", "answer_mart_input"}


def _prelude(upto: str) -> str:
    parts = []
    for name, body in LAYERS:
        if name == upto:
            break
        parts.append(body if name == "cur" else f"{name} AS ({body})")
    return "WITH " + ",\n".join(parts)


def statement(name: str) -> str:
    """Self-contained DuckDB statement producing the table ``name``."""
    bodies = dict(LAYERS)
    if name not in bodies or name in _INTERNAL:
        raise KeyError(name)
    return f"{_prelude(name)}\nSELECT * FROM ({bodies[name]}) AS result"


def names() -> list[str]:
    return [n for n, _ in LAYERS if n not in _INTERNAL]
