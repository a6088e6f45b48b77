"""The warehouse refresh: build, check, and publish gold behind a quality gate.

A run writes every silver and gold table into its own run folder (which also
cuts the lineage of the later steps), runs the quality checks on the written
gold tables, and only when no error-level check fails publishes the run: the
version's manifest is written, then a marker naming the run is renamed into the
append-only publication log in one step. Earlier versions and markers are never
modified, so a failed run leaves the previously published version exactly as it
was. Each step is timed into a run
report written as JSON beside the run.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldstat.plans.quality import run_quality_checks
from fieldstat.plans.warehouse import Warehouse

# Typed publish schema of each gold table (column order and types are part of the contract
# with the tools that read the published files).
PUBLISH_SCHEMAS = {
    "dim_date": "date_key int, date date, year int, quarter int, month int, month_name string, week_of_year int, day_of_month int, day_of_week int, day_name string, is_weekend boolean, year_month string",
    "dim_survey": "id string, code string, title string, status string, target_sample bigint, start_date date, end_date date, planned_duration_days int, default_language string, collection_services_label string, collection_service_count int, is_multimode boolean",
    "dim_collection_service": "collection_service string, service_name string, channel string, supports_offline boolean, is_self_administered boolean, cost_index int, typical_duration_minutes int, typical_response_rate double",
    "dim_enumerator": "user_id string, matricule string, pseudonym string, base_zone string, supervisor_id string, hired_at date, daily_capacity bigint, training_completed boolean, status string, is_active boolean, certified_services_label string",
    "dim_question": "id string, code string, question_label string, type string, analysis_role string, is_required boolean, is_pii boolean, section_id string, section_code string, section_label string, section_order bigint, order_index bigint, questionnaire_id string, version bigint, schema_hash string, survey_id string, absolute_order int",
    "dim_geography": "geography_key string, region string, departement string, commune string",
    "dim_interview_status": "interview_status string, status_label string, status_group string, is_usable boolean",
    "fact_interview": "id string, survey_id string, questionnaire_id string, enumerator_id string, assignment_id string, collection_service string, status string, geography_key string, date_key int, interview_date date, interview_hour int, stratum string, interview_count int, usable_count int, validated_count int, rejected_count int, partial_count int, duration_seconds bigint, duration_minutes double, quality_score double, quality_flag_count int, sampling_weight double, weighted_usable double, event_count bigint, change_count bigint, correction_ratio double, questions_touched bigint, attempts bigint",
    "fact_answer": "id string, interview_id string, question_key string, survey_id string, enumerator_id string, collection_service string, question_code string, question_type string, repeat_index bigint, date_key int, geography_key string, value_text string, value_number double, value_date timestamp_ntz, value_label string, selected_count int, answer_count int, answered_count int, missing_count int, sampling_weight double, weighted_answered double, weighted_value double",
    "fact_fieldwork_daily": "enumerator_id string, collection_service string, date_key int, interview_date date, base_zone string, supervisor_id string, interviews_started bigint, interviews_usable bigint, interviews_rejected bigint, interviews_partial bigint, avg_duration_seconds double, total_duration_seconds bigint, avg_quality_score double, daily_capacity bigint, capacity_utilisation double, field_span_hours double",
    "fact_sample_coverage": "survey_id string, collection_service string, enumerator_id string, geography_key string, stratum string, assignments_total bigint, assignments_done bigint, assignments_open bigint, assignments_overdue bigint, attempts_total bigint, weight_total double, weight_covered double",
    "fact_quota": "id string, survey_id string, label string, dimensions_json string, target bigint, achieved bigint, remaining bigint, completion_rate double, is_full boolean, is_blocking boolean",
}
SILVER_TABLES = ("silver_survey", "silver_question", "silver_choice", "silver_interview",
                 "silver_answer", "silver_enumerator", "silver_assignment", "silver_geography",
                 "silver_paradata_session")
RESULT_SCHEMA = "table_name string, rows bigint, published boolean"
REPORT_SCHEMA = "step string, status string, duration_seconds double, detail string"


def to_publish_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast a gold table to its typed publish schema (by column name, in schema order)."""
    schema = StructType.fromDDL(PUBLISH_SCHEMAS[table])
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p, _ = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


PUBLISHED = "_published"  # append-only log of publications, one marker file each


def _publish_marker(spark: SparkSession, publish_dir: str, run_dir: str, run_id: str) -> None:
    """Publish the run: write its marker in the run folder, then rename it into the log.

    The rename to a new, never used name is the single atomic step of the
    publication; no existing file is replaced or removed.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    tmp = f"{run_dir}/_marker.tmp"
    _write_text(spark, tmp, run_id)
    fs, src, jvm = _fs(spark, tmp)
    log = jvm.org.apache.hadoop.fs.Path(f"{publish_dir}/{PUBLISHED}")
    fs.mkdirs(log)
    if not fs.rename(src, jvm.org.apache.hadoop.fs.Path(f"{publish_dir}/{PUBLISHED}/{stamp}-{run_id}")):
        raise OSError("could not publish the run marker")


def current_version(spark: SparkSession, publish_dir: str) -> str | None:
    """Run id of the published version (the newest marker), or None when nothing was published."""
    fs, log, _ = _fs(spark, f"{publish_dir.rstrip('/')}/{PUBLISHED}")
    if not fs.exists(log):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(log))
    names = [n for n in names if not n.startswith(".") and not n.endswith(".tmp")]
    return names[-1].split("-", 1)[1] if names else None


def read_published(spark: SparkSession, publish_dir: str, table: str) -> DataFrame:
    """A table of the currently published version."""
    run = current_version(spark, publish_dir)
    if run is None:
        raise FileNotFoundError(f"nothing published in {publish_dir}")
    return spark.read.parquet(f"{publish_dir}/runs/{run}/gold/{table}")


def warehouse_refresh(spark: SparkSession, root: str, publish_dir: str, as_of: dt.date | None = None,
                      run_id: str | None = None) -> DataFrame:
    """Build silver and gold, run the checks, publish gold if no error check fails."""
    publish_dir = publish_dir.rstrip("/")
    run_id = run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ") + "-" + uuid.uuid4().hex[:8]
    run_dir = f"{publish_dir}/runs/{run_id}"
    wh = Warehouse(spark, root, as_of)
    report: list[tuple[str, str, float, str]] = []

    def step(name: str, fn):
        t0 = time.time()
        try:
            out = fn()
        except Exception as exc:
            report.append((name, "failed", time.time() - t0, str(exc)))
            _write_report(spark, run_dir, report)
            raise
        report.append((name, "ok", time.time() - t0, ""))
        return out

    def materialize_silver():
        # What is built later, gold included, reads the tables written here. Answers are stored with the
        # question and interview columns that the facts need.
        for name in SILVER_TABLES:
            wh.store("answer_detail" if name == "silver_answer" else name, f"{run_dir}/silver/{name}")

    def materialize_gold():
        written = {}
        for name, df in wh.gold_tables().items():
            path = f"{run_dir}/gold/{name}"
            to_publish_schema(df, name).write.mode("overwrite").parquet(path)
            written[name] = spark.read.parquet(path)
        return written

    step("silver", materialize_silver)
    gold = step("gold", materialize_gold)
    counts = step("count", lambda: {n: df.count() for n, df in gold.items()})
    checks = step("checks", lambda: run_quality_checks(spark, gold, wh.as_of).collect())
    failed_errors = [c.check_name for c in checks if c.severity == "error" and not c.passed]
    gate = not failed_errors
    if gate:
        published = sorted(n for n, c in counts.items() if c > 0)
        step("publish", lambda: (_write_text(spark, f"{run_dir}/MANIFEST", "\n".join(published)),
                                 _publish_marker(spark, publish_dir, run_dir, run_id)))
    else:
        report.append(("publish", "skipped", 0.0, "failed error checks: " + ", ".join(sorted(failed_errors))))
    _write_report(spark, run_dir, report)
    rows = [(n, int(counts[n]), bool(gate and counts[n] > 0)) for n in PUBLISH_SCHEMAS]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def _write_report(spark: SparkSession, run_dir: str, report: list) -> None:
    (spark.createDataFrame(report, REPORT_SCHEMA).coalesce(1)
     .write.mode("overwrite").json(f"{run_dir}/report"))
