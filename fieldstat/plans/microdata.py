"""Anonymised microdata: one record per usable interview with all its answers side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstat.functions.rules import sql_string

RECORD = ["interview_id", "survey_id", "questionnaire_id", "collection_service", "interview_date", "stratum",
          "sampling_weight"]
VARIABLES = "array<struct<code:string,repeat_index:bigint,number:double,day:timestamp_ntz,text:string>>"


def microdata_export(interviews: DataFrame, answers: DataFrame) -> DataFrame:
    """One row per usable interview; ``variables`` holds its answers by question code and repeat.

    ``answers`` have their personal values masked already. The latest answer to a slot
    counts; one without a value is left out, and an interview without answers has an
    empty list. An interview's answers are bounded by its questionnaire.
    """
    value = F.struct(F.col("value_number").alias("number"), F.col("value_date").alias("day"),
                     F.coalesce("choice_label", "value_text", "value_json").alias("text"))
    slots = (answers.groupBy("interview_id", F.col("question_code").alias("code"),
                             F.coalesce("repeat_index", F.lit(0)).cast("bigint").alias("repeat_index"))
             .agg(F.max_by(value, F.struct("answered_at", "id")).alias("v"))
             .where("v.number IS NOT NULL OR v.day IS NOT NULL OR v.text IS NOT NULL"))
    variables = slots.groupBy("interview_id").agg(
        F.sort_array(F.collect_list(F.struct("code", "repeat_index", "v.number", "v.day", "v.text"))).alias("variables"))
    usable = interviews.where("usable_count = 1").withColumnRenamed("id", "interview_id").select(*RECORD)
    return usable.join(variables, "interview_id", "left").select(
        *RECORD, F.coalesce("variables", F.array()).cast(VARIABLES).alias("variables"))


def _wide_columns(found: list) -> list[str]:
    """SQL of a column for every question code and repeat of one questionnaire version.

    A variable that only ever held numbers, or only dates, keeps that type; others are text.
    """
    columns, used = [], {c.lower() for c in RECORD}
    for r in sorted(found, key=lambda r: (r["code"] or "", r["repeat_index"])):
        name = (r["code"] or "unnamed") + (f"_{r['repeat_index']}" if r["repeat_index"] else "")
        while name.lower() in used:     # Parquet readers ignore the case of names
            name += "_"
        used.add(name.lower())
        kinds = [k for k in ("number", "day", "text") if r[k]]
        slot = f"slots[struct({sql_string(r['code']) if r['code'] is not None else 'CAST(NULL AS STRING)'}, " \
               f"{r['repeat_index']}L)]"
        typed = f"{slot}.{kinds[0]}" if len(kinds) == 1 else \
            f"coalesce({slot}.text, CAST({slot}.number AS STRING), CAST({slot}.day AS STRING))"
        columns.append(f"{typed} AS `{name.replace('`', '``')}`")
    return columns


def write_wide_tables(spark: SparkSession, export: str, target: str) -> list[str]:
    """Write a table per questionnaire version: a row per interview, a column per question and repeat.

    ``export`` is the stored microdata, partitioned by ``version``; each table reads its own
    partition only. The tables are named by the questionnaire's id. What reaches the
    planning process is the list of columns, which the questionnaires bound.
    """
    records = spark.read.parquet(export)
    layout = (records.select("version", F.explode_outer("variables").alias("v"))
              .groupBy("version", "v.code", "v.repeat_index")
              .agg(*[F.max(F.col(f"v.{k}").isNotNull()).alias(k) for k in ("number", "day", "text")]).collect())
    versions: dict[str, list] = {}
    for r in layout:
        found = versions.setdefault(r["version"], [])
        if r["repeat_index"] is not None:
            found.append(r)
    slots = "map_from_entries(transform(variables, v -> struct(struct(v.code, v.repeat_index), v))) AS slots"
    for version, found in versions.items():
        rows = records.where(F.col("version") == version).selectExpr(*RECORD, slots)
        rows.selectExpr(*RECORD, *_wide_columns(found)).write.parquet(f"{target}/{version}")
    return sorted(versions)
