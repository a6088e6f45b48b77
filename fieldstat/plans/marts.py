"""Marts: weighted statistics over the star schema.

Each mart aggregates first and joins small dimensions afterwards, so the large
fact tables are scanned once and shuffled only on the group keys (with partial
aggregation on the map side). Percentages within a group are computed with a
window over the already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldstat.functions.columns import NOT_GIVEN, ratio
from fieldstat.operators.quantiles import exact_quantiles, join_groups

Z_95 = 1.96  # normal quantile of a two-sided 95% confidence interval


def _pct(part: str, group: list[str]):
    total = F.sum(part).over(Window.partitionBy(*group))
    return F.when(total != 0, F.lit(100.0) * F.col(part) / total)


def usable_answers(facts: DataFrame, role: str) -> DataFrame:
    """Answers of usable interviews whose question has exactly this analysis role."""
    return facts.where(F.col("is_usable") & (F.col("analysis_role") == role))


def mart_frequency_table(facts: DataFrame) -> DataFrame:
    """Weighted one-way frequency of categorical answers by survey, question and service."""
    keys = ["survey_id", "question_code", "question_label", "section_label", "collection_service",
            "modality"]
    agg = (
        usable_answers(facts, "dimension")
        .withColumn("modality", F.coalesce("value_label", F.lit(NOT_GIVEN)))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_raw"), F.sum("sampling_weight").alias("n_weighted"))
    )
    group = ["survey_id", "question_code", "collection_service"]
    return agg.select(*keys, "n_raw", "n_weighted",
                      _pct("n_raw", group).alias("pct_raw"),
                      _pct("n_weighted", group).alias("pct_weighted"))


def numeric_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    """n, mean, weighted mean, median, sd, min, max, quartiles, standard error, 95% half-width.

    Quantiles are exact with linear interpolation; no task holds all values of a group.
    """
    v, w = F.col("value_number"), F.col("sampling_weight")
    sw = F.sum(w)
    stats = df.groupBy(*keys).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.when(sw != 0, F.sum(v * w) / sw).alias("weighted_mean"),
        F.stddev_samp(v).alias("std_dev"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
    )
    quantiles = exact_quantiles(df, keys, "value_number", [0.25, 0.5, 0.75])
    se = F.col("std_dev") / F.sqrt(F.col("n").cast("double"))
    return join_groups(stats, quantiles, keys).select(
        *keys, "n", "mean", "weighted_mean",
        F.col("q1").alias("median"), "std_dev", "min_value", "max_value",
        F.col("q0").alias("p25"), F.col("q2").alias("p75"),
        se.alias("std_error"), (F.lit(Z_95) * se).alias("ci95_half_width"),
    )


def numeric_answers(facts: DataFrame) -> DataFrame:
    return usable_answers(facts, "mesure").where(F.col("value_number").isNotNull())


def mart_numeric_summary(facts: DataFrame) -> DataFrame:
    """Descriptive statistics of numeric answers by survey, question and service."""
    return numeric_stats(numeric_answers(facts),
                         ["survey_id", "question_code", "question_label", "collection_service"])


def pooled_numeric_summary(facts: DataFrame) -> DataFrame:
    """The same statistics pooled over all services of a survey (weighted, not averaged)."""
    return numeric_stats(numeric_answers(facts), ["survey_id", "question_code"])


def approx_numeric_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles from a bounded-memory sketch, for very large groups.

    ``percentile_approx`` returns actual values of the group with a rank error
    of at most n / accuracy; the default keeps it within 0.01 % of n.
    """
    v = F.col("value_number")
    keys = ["survey_id", "question_code", "question_label", "collection_service"]
    stats = numeric_answers(facts).groupBy(*keys).agg(
        F.count(v).alias("n"),
        F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return stats.select(*keys, "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("median"),
                        F.col("_q")[2].alias("p75"))


def mart_collection_progress(interviews: DataFrame, surveys: DataFrame,
                             services: DataFrame) -> DataFrame:
    """Collection progress per survey and service against the whole survey's target."""
    agg = interviews.groupBy("survey_id", "collection_service").agg(
        F.count(F.lit(1)).alias("interviews_total"),
        F.sum("usable_count").cast("bigint").alias("interviews_usable"),
        F.sum("validated_count").cast("bigint").alias("interviews_validated"),
        F.sum("rejected_count").cast("bigint").alias("interviews_rejected"),
        F.sum("weighted_usable").alias("weighted_usable"),
        F.avg("duration_minutes").alias("avg_duration_minutes"),
        F.avg("quality_score").alias("avg_quality_score"),
        F.min("interview_date").alias("first_interview_date"),
        F.max("interview_date").alias("last_interview_date"),
        F.count_distinct("enumerator_id").alias("enumerators_active"),
    )
    s = surveys.select(F.col("id").alias("survey_id"), "code", "title", "target_sample")
    svc = services.select("collection_service", "service_name")
    target = F.col("target_sample")
    return agg.join(s, "survey_id").join(svc, "collection_service", "left").select(
        "survey_id", "code", "title", "target_sample", "collection_service", "service_name",
        "interviews_total", "interviews_usable", "interviews_validated", "interviews_rejected",
        "weighted_usable", "avg_duration_minutes", "avg_quality_score", "first_interview_date",
        "last_interview_date", "enumerators_active",
        F.when(target.isNotNull() & (target != 0), ratio("interviews_usable", "target_sample"))
        .alias("completion_rate"),
    )


def mart_enumerator_scorecard(daily: DataFrame, enumerators: DataFrame) -> DataFrame:
    """Interviewer scorecard per service over daily production; pseudonym, no name."""
    agg = daily.groupBy("enumerator_id", "collection_service").agg(
        F.count_distinct("interview_date").alias("days_worked"),
        F.sum("interviews_started").alias("interviews_started"),
        F.sum("interviews_usable").alias("interviews_usable"),
        F.sum("interviews_rejected").alias("interviews_rejected"),
        (F.avg("avg_duration_seconds") / F.lit(60.0)).alias("avg_duration_minutes"),
        F.avg("avg_quality_score").alias("avg_quality_score"),
        F.avg("capacity_utilisation").alias("avg_capacity_utilisation"),
    )
    e = enumerators.select(F.col("user_id").alias("enumerator_id"), "matricule", "pseudonym",
                           "base_zone", "daily_capacity")
    return agg.join(e, "enumerator_id").select(
        "enumerator_id", "matricule", "pseudonym", "base_zone", "daily_capacity",
        "collection_service", "days_worked", "interviews_started", "interviews_usable",
        "interviews_rejected",
        ratio("interviews_usable", "interviews_started").alias("success_rate"),
        ratio("interviews_rejected", "interviews_started").alias("rejection_rate"),
        ratio("interviews_usable", "days_worked").alias("interviews_per_day"),
        "avg_duration_minutes", "avg_quality_score", "avg_capacity_utilisation",
    )


MODES = ("CAWI", "CAPI", "CATI", "PAPI")


def mart_mode_effect(frequency: DataFrame) -> DataFrame:
    """Weighted share of each modality by service side by side, with the spread between services."""
    svc, pct = F.col("collection_service"), F.col("pct_weighted")
    return (
        frequency.groupBy("survey_id", "question_code", "question_label", "modality")
        .agg(*[F.sum(F.when(svc == m, pct)).alias(f"pct_{m.lower()}") for m in MODES],
             (F.max(pct) - F.min(pct)).alias("spread_points"),
             F.count_distinct(svc).alias("modes_observed"))
        .where(F.col("modes_observed") > 1)
    )


def mart_quality_overview(interviews: DataFrame, enumerators: DataFrame) -> DataFrame:
    """Per-interviewer quality within survey and service, with the gap to the team median duration."""
    keys = ["survey_id", "collection_service", "enumerator_id"]
    agg = interviews.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("interviews"),
        F.avg("quality_score").alias("avg_quality_score"),
        F.count_if(F.col("quality_score") < 0.6).alias("interviews_flagged"),
        F.count_if(F.col("quality_flag_count") > 0).alias("interviews_with_flags"),
        F.avg("duration_minutes").alias("avg_duration_minutes"),
        F.avg("correction_ratio").alias("avg_correction_ratio"),
    )
    e = enumerators.select(F.col("user_id").alias("enumerator_id"), "matricule")
    team = Window.partitionBy("survey_id", "collection_service")
    return agg.join(e, "enumerator_id", "left").select(
        *keys, "matricule", "interviews", "avg_quality_score", "interviews_flagged",
        "interviews_with_flags", "avg_duration_minutes", "avg_correction_ratio",
        (F.col("avg_duration_minutes") - F.median("avg_duration_minutes").over(team))
        .alias("duration_gap_to_team"),
    )


def frequency_multichoice_exploded(facts: DataFrame) -> DataFrame:
    """Frequency of each selected code of multi-choice questions, every selection counted."""
    group = ["survey_id", "question_code", "collection_service"]
    base = usable_answers(facts, "dimension").where(F.col("question_type") == "multi_choice")
    codes = F.array_distinct(F.from_json(F.col("value_json"), "array<string>"))
    selections = (
        base.select(*group, "id", "sampling_weight",
                    F.when(F.json_array_length("value_json") > 0, codes).alias("_codes"))
        .select(*group, "sampling_weight",
                F.explode(F.coalesce(F.col("_codes"), F.array(F.lit(NOT_GIVEN)))).alias("code"))
    )
    counts = selections.groupBy(*group, "code").agg(
        F.count(F.lit(1)).alias("n_raw"), F.sum("sampling_weight").alias("n_weighted"))
    bases = base.groupBy(*group).agg(
        F.count(F.lit(1)).alias("base_raw"), F.sum("sampling_weight").alias("base_weighted"))
    return counts.join(bases, group).select(
        *group, "code", "n_raw", "n_weighted", "base_raw", "base_weighted",
        F.when(F.col("base_raw") != 0, F.lit(100.0) * F.col("n_raw") / F.col("base_raw")).alias("pct_raw"),
        F.when(F.col("base_weighted") != 0, F.lit(100.0) * F.col("n_weighted") / F.col("base_weighted"))
        .alias("pct_weighted"),
    )


MART_FILTER_COLUMNS = ("survey_id", "question_code")
MAX_READ_LIMIT = 10000


def mart_read(marts: dict[str, DataFrame], name: str, survey_id: str | None = None,
              question_code: str | None = None, limit: int = 1000) -> DataFrame:
    """Serve an allow-listed mart with optional equality filters and a bounded row count.

    A filter on a column the mart lacks is refused rather than ignored.
    """
    if name not in marts:
        raise ValueError(f"unknown mart {name!r}; allowed: {sorted(marts)}")
    if not 1 <= int(limit) <= MAX_READ_LIMIT:
        raise ValueError(f"limit must be between 1 and {MAX_READ_LIMIT}")
    df = marts[name]
    for column, value in (("survey_id", survey_id), ("question_code", question_code)):
        if value is None:
            continue
        if column not in df.columns:
            raise ValueError(f"mart {name!r} has no column {column!r} to filter on")
        df = df.where(F.col(column) == F.lit(value))
    first = [c for c in df.columns if c in MART_FILTER_COLUMNS or c in ("collection_service", "enumerator_id", "modality")]
    # The other columns follow, so that the cut at the limit is the same in every run.
    order = first + [c for c in df.columns if c not in first]
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(int(limit))
