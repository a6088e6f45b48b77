"""Data-quality checks that gate publication of the gold tables.

Each check counts failing rows. Checks of severity ``error`` block publication,
``warning`` checks do not. Range and null checks on one table are fused into a
single aggregation pass; foreign-key checks are explicit anti joins. A check
that cannot run counts as failed with ``failing_rows = -1``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstat.plans.gold import COLLECTION_SERVICES

CHECK_SCHEMA = "check_name string, severity string, failing_rows bigint"

# (name, severity) in report order
CHECKS = [
    ("unique_interview_key", "error"),
    ("unique_answer_key", "error"),
    ("unique_answer_slot", "error"),
    ("unique_date_key", "error"),
    ("interview_has_survey", "error"),
    ("answer_has_interview", "error"),
    ("fk_interview_survey", "error"),
    ("fk_answer_interview", "error"),
    ("fk_interview_date", "error"),
    ("quality_score_range", "error"),
    ("duration_not_negative", "error"),
    ("sampling_weight_positive", "error"),
    ("known_collection_service", "error"),
    ("pii_not_leaked", "error"),
    ("fk_interview_enumerator", "warning"),
    ("fk_answer_question", "warning"),
    ("usable_have_answers", "warning"),
    ("quota_not_overshot", "warning"),
    ("no_future_interviews", "warning"),
]
SEVERITY = dict(CHECKS)


def _duplicates(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).count().where("count > 1").agg(F.count(F.lit(1)).alias("n"))


def _anti(df: DataFrame, ref: DataFrame, left: str, right: str) -> DataFrame:
    r = ref.select(F.col(right).alias("_ref")).distinct()
    return (df.where(F.col(left).isNotNull()).join(r, F.col(left) == F.col("_ref"), "left_anti")
            .agg(F.count(F.lit(1)).alias("n")))


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def interview_counts(interviews: DataFrame, as_of: dt.date) -> DataFrame:
    """One row with the failing interviews of every check that looks at single interviews."""
    score, service = F.col("quality_score"), F.col("collection_service")
    services = [s[0] for s in COLLECTION_SERVICES]
    return interviews.agg(
        F.count_if(F.col("survey_id").isNull()).alias("interview_has_survey"),
        F.count_if((score < 0) | (score > 1)).alias("quality_score_range"),
        F.count_if(F.col("duration_seconds") < 0).alias("duration_not_negative"),
        F.count_if(F.col("sampling_weight") <= 0).alias("sampling_weight_positive"),
        F.count_if(service.isNull() | ~service.isin(*services)).alias("known_collection_service"),
        F.count_if(F.col("interview_date") > F.lit(as_of)).alias("no_future_interviews"))


def check_frames(gold: dict[str, DataFrame], as_of: dt.date) -> dict[str, Callable[[], DataFrame]]:
    """Builders of one-row (n) DataFrames, one per check (for running each by itself)."""
    fi, fa = gold["fact_interview"], gold["fact_answer"]
    dq, dd = gold["dim_question"], gold["dim_date"]

    def pick(name: str) -> Callable[[], DataFrame]:
        return lambda: interview_counts(fi, as_of).select(F.col(name).alias("n"))

    def pii_leak() -> DataFrame:
        pii = dq.where(F.col("is_pii")).select(F.col("id").alias("question_key"))
        leaked = (F.col("value_text").isNotNull() | F.col("value_number").isNotNull()
                  | F.col("value_date").isNotNull() | F.col("value_label").isNotNull())
        return _count(fa.join(pii, "question_key", "left_semi").where(leaked))

    def usable_without_answers() -> DataFrame:
        answered = fa.select(F.col("interview_id").alias("id")).distinct()
        return _count(fi.where(F.col("usable_count") == 1).join(answered, "id", "left_anti"))

    def overshot() -> DataFrame:
        q = gold["fact_quota"]
        return _count(q.where(F.col("is_blocking") & (F.col("achieved") > F.lit(1.1) * F.col("target"))))

    return {
        "unique_interview_key": lambda: _duplicates(fi, ["id"]),
        "unique_answer_key": lambda: _duplicates(fa, ["id"]),
        "unique_answer_slot": lambda: _duplicates(fa, ["interview_id", "question_code", "repeat_index"]),
        "unique_date_key": lambda: _duplicates(dd, ["date_key"]),
        "interview_has_survey": pick("interview_has_survey"),
        "answer_has_interview": lambda: _count(fa.where(F.col("interview_id").isNull())),
        "fk_interview_survey": lambda: _anti(fi, gold["dim_survey"], "survey_id", "id"),
        "fk_answer_interview": lambda: _anti(fa, fi, "interview_id", "id"),
        "fk_interview_date": lambda: _anti(fi, dd, "date_key", "date_key"),
        "quality_score_range": pick("quality_score_range"),
        "duration_not_negative": pick("duration_not_negative"),
        "sampling_weight_positive": pick("sampling_weight_positive"),
        "known_collection_service": pick("known_collection_service"),
        "pii_not_leaked": pii_leak,
        "fk_interview_enumerator": lambda: _anti(fi, gold["dim_enumerator"], "enumerator_id", "user_id"),
        "fk_answer_question": lambda: _anti(fa, dq, "question_key", "id"),
        "usable_have_answers": usable_without_answers,
        "quota_not_overshot": overshot,
        "no_future_interviews": pick("no_future_interviews"),
    }


def _row(spark: SparkSession, name: str, n: int) -> DataFrame:
    return spark.createDataFrame([(name, SEVERITY[name], n)], CHECK_SCHEMA)


def _with_passed(df: DataFrame) -> DataFrame:
    return df.select("check_name", "severity", F.col("failing_rows").cast("bigint"),
                     (F.col("failing_rows") == 0).alias("passed"))


def quality_checks(spark: SparkSession, gold: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    """All checks as one lazy DataFrame (one row each); a check that fails to plan reports -1."""
    builders = check_frames(gold, as_of)
    counts = interview_counts(gold["fact_interview"], as_of)
    parts = [counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check_name"), F.lit(SEVERITY[c]).alias("severity"), F.col(c).alias("failing_rows"))
        for c in counts.columns])).alias("c")).select("c.*")]
    for name, severity in CHECKS:
        if name in counts.columns:
            continue
        try:
            part = builders[name]().select(
                F.lit(name).alias("check_name"), F.lit(severity).alias("severity"),
                F.col("n").cast("bigint").alias("failing_rows"))
        except Exception:
            part = _row(spark, name, -1)
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _with_passed(out)


def run_quality_checks(spark: SparkSession, gold: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Evaluate the checks now; a check whose run raises is recorded as failed with -1.

    All checks are first run together as one job; only if that job fails are they
    re-run one by one so that a single broken check cannot hide the others.
    """
    try:
        rows = quality_checks(spark, gold, as_of).collect()
        return _with_passed(spark.createDataFrame(
            [(r.check_name, r.severity, r.failing_rows) for r in rows], CHECK_SCHEMA))
    except Exception:
        pass
    builders = check_frames(gold, as_of)
    out = []
    for name, severity in CHECKS:
        try:
            n = builders[name]().first()["n"]
        except Exception:
            n = -1
        out.append((name, severity, int(n)))
    return _with_passed(spark.createDataFrame(out, CHECK_SCHEMA))


def quality_summary(checks: DataFrame) -> DataFrame:
    """One publishability verdict from the check rows."""
    failed = ~F.col("passed")
    return checks.agg(
        F.count(F.lit(1)).cast("int").alias("total_checks"),
        F.count_if(F.col("passed")).cast("int").alias("passed_checks"),
        F.count_if(failed & (F.col("severity") == "error")).cast("int").alias("failed_errors"),
        F.count_if(failed & (F.col("severity") == "warning")).cast("int").alias("failed_warnings"),
        F.array_sort(F.collect_list(F.when(failed, F.col("check_name")))).alias("failed_checks"),
    ).withColumn("publishable", F.col("failed_errors") == 0)


def bronze_orphan_check(answers: DataFrame, paradata: DataFrame, interviews: DataFrame) -> DataFrame:
    """Answers and paradata in bronze whose interview never appears in bronze interviews.

    Silver inner-joins answers to interviews and would drop such rows silently,
    so the count is taken on bronze, all rows and repeats included.
    """
    known = interviews.select(F.col("id").alias("interview_id")).distinct()
    parts = []
    for name, df in (("answers", answers), ("paradata", paradata)):
        orphans = df.join(known, "interview_id", "left_anti")
        parts.append(orphans.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("orphan_rows"),
            F.count_distinct("id").alias("orphan_ids"),
            F.count_distinct("interview_id").alias("orphan_interviews"),
        ))
    return parts[0].unionByName(parts[1]).withColumn("passed", F.col("orphan_rows") == 0)
