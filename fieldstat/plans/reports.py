"""Survey report datasets and field alerts.

A report is built for one survey, named by its exact code; an unknown code is
an error. Each dataset is a small DataFrame derived from the marts; the top-k
lists are ``orderBy().limit(k)`` (a distributed partial top-k), positions are
numbered over those k rows only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldstat.functions.columns import ratio
from fieldstat.operators.positions import with_position
from fieldstat.plans.measures import LOW_QUALITY

FIRST_QUESTIONS = 12      # one-way tables shown in a report
SCORECARD_ROWS = 60       # interviewer-service rows in the report scorecard
QUALITY_ROWS = 10         # lowest-scoring interviewer rows
MODE_EFFECT_ROWS = 12     # largest mode effects
MODE_EFFECT_WARNING = 10  # spread in points above which the report warns
REALISATION_WARNING = 80  # realisation percentage below which the report warns
ALERT_LOW_SHARE = 0.1     # share of low-score interviews of a day that raises an alert
ALERT_LOWEST = 5          # interviews listed in a quality alert
DELAY_POINTS = -15        # realised minus theoretical progress, in points, that raises a delay alert


ORDER_DIGITS = 9  # computed values equal to this many decimals count as tied when ranking


def _order_key(c: str):
    """A computed value as a ranking key: values that differ only by rounding noise tie,
    so the stated tie-breakers decide, the same way on every engine and run."""
    return F.round(F.col(c), ORDER_DIGITS)


def _positioned(df: DataFrame, order: list, k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def report_progress(progress: DataFrame, survey_id: str) -> DataFrame:
    rows = progress.where(F.col("survey_id") == survey_id)
    order = [F.col("interviews_total").desc(), F.col("collection_service").asc_nulls_last()]
    return rows.select(
        "collection_service", "service_name", "interviews_total", "interviews_usable",
        "interviews_validated", "interviews_rejected", "weighted_usable", "avg_duration_minutes",
        "avg_quality_score", "completion_rate",
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"))


def report_numeric(numeric: DataFrame, survey_id: str) -> DataFrame:
    """Per question, plain (unweighted) averages of the per-service statistics."""
    return numeric.where(F.col("survey_id") == survey_id).groupBy("question_code", "question_label").agg(
        F.sum("n").alias("n"), F.avg("mean").alias("mean"), F.avg("weighted_mean").alias("weighted_mean"),
        F.avg("median").alias("median"), F.avg("ci95_half_width").alias("ci95"))


def report_frequency(frequency: DataFrame, survey_id: str) -> DataFrame:
    """One-way tables of the first twelve categorical questions, totals over services."""
    rows = frequency.where(F.col("survey_id") == survey_id)
    first = rows.select("question_code").distinct().orderBy("question_code").limit(FIRST_QUESTIONS)
    kept = rows.join(first, "question_code", "left_semi")
    agg = kept.groupBy("question_code", "modality").agg(
        F.sum("n_raw").alias("n_raw"), F.sum("n_weighted").alias("n_weighted"),
        F.min("question_label").alias("_label"))
    q = Window.partitionBy("question_code")
    tr, tw = F.sum("n_raw").over(q), F.sum("n_weighted").over(q)
    return agg.select(
        "question_code",
        F.coalesce(F.min("_label").over(q), F.col("question_code")).alias("question_label"),
        "modality", "n_raw", "n_weighted",
        (F.lit(100.0) * F.col("n_raw") / F.when(tr == 0, 1).otherwise(tr)).alias("pct_raw"),
        (F.lit(100.0) * F.col("n_weighted") / F.when(tw == 0, 1.0).otherwise(tw)).alias("pct_weighted"),
    )


def report_scorecard(scorecard: DataFrame, interviews: DataFrame, survey_id: str) -> DataFrame:
    """The best-producing interviewer-service rows among interviewers who worked on the survey."""
    worked = interviews.where(F.col("survey_id") == survey_id).select("enumerator_id").distinct()
    rows = scorecard.join(worked, "enumerator_id", "left_semi").select(
        "enumerator_id", "collection_service", "matricule", "interviews_started", "interviews_usable",
        "success_rate", "rejection_rate", "interviews_per_day", "avg_quality_score")
    order = [F.col("interviews_usable").desc(), F.col("enumerator_id").asc_nulls_last(),
             F.col("collection_service").asc_nulls_last()]
    return _positioned(rows, order, SCORECARD_ROWS)


def report_quality(quality: DataFrame, survey_id: str) -> DataFrame:
    rows = quality.where(F.col("survey_id") == survey_id).select(
        "collection_service", "enumerator_id", "matricule", "interviews", "avg_quality_score",
        "interviews_flagged", "duration_gap_to_team")
    order = [_order_key("avg_quality_score").asc_nulls_last(), F.col("collection_service").asc_nulls_last(),
             F.col("enumerator_id").asc_nulls_last()]
    return _positioned(rows, order, QUALITY_ROWS)


def report_mode_effect(mode_effect: DataFrame, survey_id: str) -> DataFrame:
    rows = mode_effect.where(F.col("survey_id") == survey_id)
    top_spread = rows.agg(F.max("spread_points").alias("max_spread"))
    order = [_order_key("spread_points").desc_nulls_last(), F.col("question_code").asc_nulls_last(),
             F.col("question_label").asc_nulls_last(), F.col("modality").asc_nulls_last()]
    top = _positioned(rows.select("question_code", "question_label", "modality", "pct_cawi",
                                  "pct_capi", "pct_cati", "pct_papi", "spread_points"),
                      order, MODE_EFFECT_ROWS)
    return top.crossJoin(top_spread).withColumn(
        "warning", F.col("max_spread") > F.lit(MODE_EFFECT_WARNING))


def report_dictionary(questions: DataFrame, survey_id: str) -> DataFrame:
    return questions.where(F.col("survey_id") == survey_id).select(
        F.col("id").alias("question_id"), "code", "question_label", "type", "analysis_role",
        "version", "absolute_order")


def report_instrument(questions: DataFrame, interviews: DataFrame, survey_id: str) -> DataFrame:
    """Latest questionnaire version used by the survey, its schema hash, distinct interviewers."""
    q = questions.where(F.col("survey_id") == survey_id)
    top = q.agg(F.max("version").alias("version"))
    hashes = q.groupBy("version").agg(F.min("schema_hash").alias("schema_hash"))
    people = interviews.where(F.col("survey_id") == survey_id).agg(
        F.count_distinct("enumerator_id").alias("interviewers"))
    return (top.join(hashes, "version", "left").crossJoin(people)
            .select("version", "schema_hash", "interviewers"))


def report_curve(interviews: DataFrame, survey_id: str) -> DataFrame:
    """Usable interviews per collection day and running total by ordinal day."""
    daily = (interviews.where((F.col("survey_id") == survey_id) & F.col("interview_date").isNotNull())
             .groupBy("interview_date").agg(F.sum("usable_count").cast("bigint").alias("usable")))
    w = Window.orderBy("interview_date")
    return daily.select(
        "interview_date", F.row_number().over(w).cast("int").alias("day_number"), "usable",
        F.sum("usable").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("cumulative"))


def report_summary(progress: DataFrame, survey_id: str) -> DataFrame:
    """Headline totals of a survey with interview-weighted mean duration and score."""
    rows = progress.where(F.col("survey_id") == survey_id)
    total = F.col("interviews_total")

    def weighted(c: str):
        has = F.col(c).isNotNull()
        return F.sum(F.when(has, F.col(c) * total)) / F.sum(F.when(has, total))

    agg = rows.agg(
        F.sum("interviews_total").alias("interviews"),
        F.sum("interviews_usable").alias("usable"),
        F.sum("interviews_rejected").alias("rejected"),
        F.max("target_sample").alias("_target"),
        weighted("avg_duration_minutes").alias("avg_duration_minutes"),
        weighted("avg_quality_score").alias("avg_quality_score"),
    )
    realisation = F.when(F.col("_target") != 0, F.lit(100.0) * F.col("usable") / F.col("_target"))
    return agg.select(
        "interviews", "usable", "rejected",
        F.when(F.col("interviews") != 0, F.lit(100.0) * ratio("rejected", "interviews")).alias("rejection_pct"),
        realisation.alias("realisation_pct"),
        "avg_duration_minutes", "avg_quality_score",
    ).withColumn("warning", F.col("realisation_pct") < F.lit(REALISATION_WARNING))


def alert_quality(interviews: DataFrame) -> DataFrame:
    """Survey days where low-score interviews exceed a tenth of the day, with the lowest five.

    The lowest five per day are kept with a ranking limited to five rows, which
    runs partially before the shuffle, so no day's interviews are collected whole.
    """
    dated = interviews.where(F.col("interview_date").isNotNull())
    days = dated.groupBy("survey_id", "interview_date").agg(
        F.count(F.lit(1)).alias("interviews"),
        F.count_if(F.col("quality_score") < LOW_QUALITY).alias("flagged"))
    alerting = days.where(F.col("flagged") > F.lit(ALERT_LOW_SHARE) * F.col("interviews"))
    rank = Window.partitionBy("survey_id", "interview_date").orderBy("quality_score", "id")
    lowest = (dated.where(F.col("quality_score") < LOW_QUALITY)
              .withColumn("_r", F.row_number().over(rank)).where(F.col("_r") <= ALERT_LOWEST)
              .groupBy("survey_id", "interview_date")
              .agg(F.array_sort(F.collect_list(F.struct("_r", "id"))).alias("_low")))
    return alerting.join(lowest, ["survey_id", "interview_date"], "left").select(
        "survey_id", "interview_date", "interviews", "flagged",
        F.coalesce(F.transform("_low", lambda s: s["id"]), F.array().cast("array<string>")).alias("lowest"))


def alert_delay(schedule: DataFrame) -> DataFrame:
    gap = F.lit(100.0) * (F.col("realised") - F.col("theoretical"))
    return (schedule.where(F.col("realised").isNotNull() & F.col("theoretical").isNotNull())
            .select("survey_id", "realised", "theoretical", gap.alias("gap_points"))
            .where(F.col("gap_points") < F.lit(DELAY_POINTS)))


def alert_quota(quotas: DataFrame) -> DataFrame:
    return quotas.where(F.col("is_full") & F.col("is_blocking")).select(
        "id", "survey_id", "label", "target", "achieved")


def survey_bundle(marts: dict[str, DataFrame], interviews: DataFrame, survey_id: str) -> DataFrame:
    """All that an analysis tool shows of one survey: (dataset, position, record), each record of a mart as JSON.

    Scorecards come from the interviewers who worked on the survey, best first; the other marts are in the order of their keys.
    """
    worked = interviews.where(F.col("survey_id") == survey_id).select("enumerator_id").distinct()
    up = lambda *names: [F.col(c).asc_nulls_last() for c in names]
    order = {"mart_collection_progress": up("collection_service"),
             "mart_frequency_table": up("question_code", "collection_service", "modality", "question_label", "section_label"),
             "mart_numeric_summary": up("question_code", "collection_service", "question_label"),
             "mart_enumerator_scorecard": [F.col("interviews_usable").desc_nulls_last(), *up("enumerator_id", "collection_service")],
             "mart_quality_overview": up("avg_quality_score", "collection_service", "enumerator_id")}
    parts = []
    for name, columns in order.items():
        rows = marts[name]
        rows = rows.where(F.col("survey_id") == survey_id) if "survey_id" in rows.columns else rows.join(worked, "enumerator_id", "left_semi")
        record = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
        parts.append(with_position(rows, columns).select(F.lit(name).alias("dataset"), "position", record.alias("record")))
    return reduce(DataFrame.unionByName, parts)
