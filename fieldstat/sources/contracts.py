"""Contracts of the twelve raw survey tables as landed in bronze.

Each contract names the business key that identifies a record across loads,
the load strategy (full refresh or incremental on a cursor column) and the
typed schema. Every bronze row also carries the lineage columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType

LINEAGE_DDL = "_ingested_at timestamp_ntz, _batch_id string, _source_system string, ingest_date date"


@dataclass(frozen=True)
class TableContract:
    name: str
    key: str
    strategy: str  # 'full' or 'incremental'
    cursor: str | None
    columns_ddl: str
    json_columns: tuple[str, ...] = ()
    pii_columns: tuple[str, ...] = ()

    @property
    def source_schema(self) -> StructType:
        return StructType.fromDDL(self.columns_ddl)

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(f"{self.columns_ddl}, {LINEAGE_DDL}")

    @property
    def columns(self) -> list[str]:
        return self.source_schema.fieldNames()


CONTRACTS: dict[str, TableContract] = {c.name: c for c in [
    TableContract(
        "surveys", "id", "full", None,
        "id string, org_id string, code string, title string, description string, status string, "
        "collection_services string, target_sample bigint, start_date date, end_date date, "
        "default_language string, languages string, created_at timestamp_ntz, updated_at timestamp_ntz",
        json_columns=("collection_services", "languages")),
    TableContract(
        "questionnaires", "id", "full", None,
        "id string, survey_id string, version bigint, title string, status string, schema_hash string, "
        "published_at timestamp_ntz"),
    TableContract(
        "sections", "id", "full", None,
        "id string, questionnaire_id string, code string, label string, order_index bigint, "
        "is_repeatable boolean, repeat_count_question string",
        json_columns=("label",)),
    TableContract(
        "questions", "id", "full", None,
        "id string, section_id string, code string, type string, label string, hint string, "
        "order_index bigint, is_required boolean, relevance string, constraint_expr string, "
        "constraint_message string, calculation string, min_value double, max_value double, "
        "choice_list_id string, allow_other boolean, only_services string, is_pii boolean, "
        "analysis_role string",
        json_columns=("label", "hint", "constraint_message", "only_services")),
    TableContract(
        "choices", "id", "full", None,
        "id string, choice_list_id string, code string, label string, order_index bigint, "
        "score double, is_exclusive boolean",
        json_columns=("label",)),
    TableContract(
        "enumerators", "user_id", "full", None,
        "id string, user_id string, supervisor_id string, matricule string, base_zone string, "
        "device_id string, hired_at date, daily_capacity bigint, certified_services string, "
        "training_completed boolean, status string",
        json_columns=("certified_services",)),
    TableContract(
        "quotas", "id", "full", None,
        "id string, survey_id string, label string, dimensions string, target bigint, "
        "achieved bigint, is_blocking boolean",
        json_columns=("dimensions",)),
    TableContract(
        "sample_units", "id", "full", None,
        "id string, survey_id string, code string, contact_name string, phone string, email string, "
        "address string, geo_level_1 string, geo_level_2 string, geo_level_3 string, "
        "latitude double, longitude double, stratum string, sampling_weight double, "
        "attributes string, created_at timestamp_ntz",
        json_columns=("attributes",),
        pii_columns=("contact_name", "phone", "email", "address", "latitude", "longitude")),
    TableContract(
        "assignments", "id", "incremental", "updated_at",
        "id string, survey_id string, sample_unit_id string, enumerator_id string, "
        "collection_service string, status string, due_date date, priority bigint, attempts bigint, "
        "outcome_code string, created_at timestamp_ntz, updated_at timestamp_ntz"),
    TableContract(
        "interviews", "id", "incremental", "updated_at",
        "id string, survey_id string, questionnaire_id string, assignment_id string, "
        "enumerator_id string, collection_service string, status string, language string, "
        "started_at timestamp_ntz, ended_at timestamp_ntz, duration_seconds bigint, "
        "submitted_at timestamp_ntz, latitude double, longitude double, gps_accuracy_m double, "
        "device_id string, app_version string, validated_by string, validated_at timestamp_ntz, "
        "quality_score double, quality_flags string, sync_batch_id string, client_uuid string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz",
        json_columns=("quality_flags",), pii_columns=("latitude", "longitude")),
    TableContract(
        "answers", "id", "incremental", "answered_at",
        "id string, interview_id string, question_id string, question_code string, "
        "question_type string, repeat_index bigint, value_text string, value_number double, "
        "value_date timestamp_ntz, value_json string, is_other boolean, answered_at timestamp_ntz",
        json_columns=("value_json",), pii_columns=("value_text",)),
    TableContract(
        "paradata", "id", "incremental", "occurred_at",
        "id string, interview_id string, event_type string, question_code string, "
        "occurred_at timestamp_ntz, duration_ms bigint, payload string"),
]}

TABLE_NAMES = tuple(CONTRACTS)  # the tables that ingestion loads

# Supervisors' requests arrive in bronze by themselves.
CONTRACTS["transfer_requests"] = TableContract(
    "transfer_requests", "id", "incremental", "requested_at",
    "id string, assignment_id string, new_enumerator_id string, reason string, requested_by string, "
    "requested_at timestamp_ntz")

# So do the interviews that offline devices send, several in one go.
CONTRACTS["sync_batches"] = TableContract(
    "sync_batches", "id", "incremental", "received_at",
    "id string, survey_id string, device_id string, enumerator_id string, app_version string, "
    "received_at timestamp_ntz, interviews array<struct<client_uuid: string, collection_service: string, "
    "assignment_id: string, language: string, latitude: double, longitude: double, gps_accuracy_m: double, "
    "started_at: timestamp_ntz, answers: array<struct<question_code: string, value: string>>, "
    "paradata: array<struct<event_type: string, question_code: string, occurred_at: timestamp_ntz, "
    "duration_ms: bigint, payload: string>>>>")
