"""Headline indicators over the star schema, as tables a dashboard reads.

Each function groups the gold facts by the dimensions a dashboard filters on
and returns the indicators of that grain.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldstat.functions.columns import ratio
from fieldstat.operators.quantiles import join_groups

LOW_QUALITY = 0.6  # quality score below which an interview counts as low quality

# Traffic-light statuses of the collection schedule and their colours.
ON_TRACK, WATCH, LATE = "Conforme", "A surveiller", "En retard"
STATUS_COLOURS = {ON_TRACK: "#2E7D32", WATCH: "#B5501F", LATE: "#C0392B"}
WATCH_FACTOR = 0.85  # realised share at or above this fraction of the theoretical share is "watch"


def _positive_ratio(num: str, den: str):
    d = F.col(den)
    return F.when(d.isNotNull() & (d != 0), ratio(num, den))


def survey_kpis(interviews: DataFrame, surveys: DataFrame) -> DataFrame:
    """Collection indicators per survey; surveys without interviews have zero counts."""
    agg = interviews.groupBy("survey_id").agg(
        F.count(F.lit(1)).alias("interviews"),
        F.sum("usable_count").cast("bigint").alias("usable"),
        F.sum("validated_count").cast("bigint").alias("validated"),
        F.sum("rejected_count").cast("bigint").alias("rejected"),
        F.sum("partial_count").cast("bigint").alias("partial"),
        F.sum("weighted_usable").alias("weighted_usable"),
    )
    s = surveys.select(F.col("id").alias("survey_id"), F.col("target_sample").alias("target"))
    zero = {c: 0 for c in ["interviews", "usable", "validated", "rejected", "partial"]}
    out = s.join(agg, "survey_id", "left").fillna(zero).fillna({"weighted_usable": 0.0})
    return out.select(
        "survey_id", "interviews", "usable", "validated", "rejected", "partial", "weighted_usable",
        "target", _positive_ratio("usable", "target").alias("realisation_rate"),
        F.when(F.col("target").isNotNull(),
               F.greatest(F.lit(0), F.col("target") - F.col("usable"))).cast("bigint").alias("remaining"),
    )


def daily_progress_curve(interviews: DataFrame, surveys: DataFrame) -> DataFrame:
    """Daily usable interviews per survey with running total, 7-day rate and projected end.

    Every calendar day between a survey's first and last usable interview is a
    row; the series per survey is generated from its bounds on the executors.
    """
    usable = interviews.where((F.col("usable_count") == 1) & F.col("interview_date").isNotNull())
    daily = usable.groupBy("survey_id", "interview_date").agg(F.count(F.lit(1)).alias("usable"))
    bounds = daily.groupBy("survey_id").agg(F.min("interview_date").alias("lo"),
                                            F.max("interview_date").alias("hi"),
                                            F.sum("usable").alias("total"))
    days = bounds.select("survey_id", "hi", "total",
                         F.explode(F.sequence("lo", "hi")).alias("interview_date"))
    curve = days.join(daily, ["survey_id", "interview_date"], "left").fillna({"usable": 0})
    by_day = Window.partitionBy("survey_id").orderBy("interview_date")
    last7 = Window.partitionBy("survey_id").orderBy(F.unix_date("interview_date")).rangeBetween(-6, 0)
    curve = curve.select(
        "survey_id", "interview_date", "hi", "total",
        F.col("usable").cast("bigint").alias("usable"),
        F.sum("usable").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("cumulative"),
        (F.sum("usable").over(last7) / F.lit(7.0)).alias("rate7"),
    )
    target = surveys.select(F.col("id").alias("survey_id"), "target_sample")
    last_rate = curve.where(F.col("interview_date") == F.col("hi")).select(
        "survey_id", F.col("rate7").alias("_last_rate"))
    remaining = F.greatest(F.lit(0), F.col("target_sample") - F.col("total"))
    projected = F.when(
        (F.col("_last_rate") > 0) & F.col("target_sample").isNotNull(),
        F.date_add(F.col("hi"), F.ceil(remaining / F.col("_last_rate")).cast("int")))
    return (curve.join(last_rate, "survey_id").join(target, "survey_id", "left")
            .select("survey_id", "interview_date", "usable", "cumulative", "rate7",
                    projected.alias("projected_end")))


def quality_kpis(interviews: DataFrame) -> DataFrame:
    """Quality indicators per survey and service."""
    agg = interviews.groupBy("survey_id", "collection_service").agg(
        F.count(F.lit(1)).alias("interviews"),
        F.avg("quality_score").alias("avg_quality_score"),
        F.sum("rejected_count").alias("_rejected"),
        F.count_if(F.col("quality_score") < LOW_QUALITY).alias("low_quality"),
        F.avg("duration_minutes").alias("avg_minutes"),
        F.avg("correction_ratio").alias("avg_correction_ratio"),
        F.count_distinct("enumerator_id").alias("active_enumerators"),
    )
    return agg.select(
        "survey_id", "collection_service", "interviews", "avg_quality_score",
        ratio("_rejected", "interviews").alias("reject_rate"), "low_quality",
        ratio("low_quality", "interviews").alias("low_quality_rate"),
        "avg_minutes", "avg_correction_ratio", "active_enumerators",
    )


def enumerator_ranking(daily: DataFrame, interviews: DataFrame, enumerators: DataFrame) -> DataFrame:
    """Interviewer league table with rank by usable output and gap to the median duration.

    The rank and the median run over one row per interviewer, a table that
    grows only with the field force.
    """
    prod = daily.groupBy("enumerator_id").agg(
        F.sum("interviews_usable").alias("usable"),
        F.count_distinct("interview_date").alias("days_worked"),
        F.avg("capacity_utilisation").alias("avg_capacity_utilisation"),
    )
    minutes = interviews.where(F.col("enumerator_id").isNotNull()).groupBy("enumerator_id").agg(
        F.avg("duration_minutes").alias("avg_minutes"))
    e = enumerators.select(F.col("user_id").alias("enumerator_id"), "matricule")
    ranked = prod.join(minutes, "enumerator_id", "left").join(e, "enumerator_id", "left")
    median = ranked.agg(F.median("avg_minutes").alias("_median"))
    everyone = Window.orderBy(F.col("usable").desc())
    return ranked.crossJoin(median).select(
        "enumerator_id", "matricule", "usable", "days_worked",
        ratio("usable", "days_worked").alias("per_day"),
        "avg_capacity_utilisation",
        F.dense_rank().over(everyone).cast("int").alias("rank"),
        "avg_minutes",
        (F.col("avg_minutes") - F.col("_median")).alias("duration_gap"),
    )


def answer_measures(answers: DataFrame) -> DataFrame:
    """Answers, answered, item non-response and weighted mean per survey and question."""
    agg = answers.groupBy("survey_id", "question_code").agg(
        F.count(F.lit(1)).alias("answers"),
        F.sum("answered_count").cast("bigint").alias("answered"),
        F.sum("missing_count").alias("_missing"),
        F.sum("weighted_value").alias("_wv"),
        F.sum("sampling_weight").alias("_w"),
    )
    return agg.select(
        "survey_id", "question_code", "answers", "answered",
        ratio("_missing", "answers").alias("item_nonresponse"),
        F.when(F.col("_w") != 0, F.col("_wv") / F.col("_w")).alias("weighted_mean"),
    )


def modality_shares(answers: DataFrame) -> DataFrame:
    """Share of each answer label within its question and survey, over answered answers."""
    agg = answers.where(F.col("answered_count") == 1).groupBy(
        "survey_id", "question_code", "value_label").agg(
        F.count(F.lit(1)).alias("answered"), F.sum("sampling_weight").alias("weight"))
    # A free-text question has as many labels as answers: they stay where they are, only the totals travel.
    pair = ["survey_id", "question_code"]
    totals = agg.groupBy(*pair).agg(F.sum("weight").alias("_weight"), F.sum("answered").alias("_answered"))
    tw, tr = F.col("_weight"), F.col("_answered")
    return join_groups(agg, totals, pair).select(
        *pair, "value_label", "answered", "weight",
        F.when(tw != 0, F.col("weight") / tw).alias("share_weighted"),
        F.when(tr != 0, F.col("answered") / tr).alias("share_raw"),
    )


def quota_kpis(quotas: DataFrame) -> DataFrame:
    """Quota indicators per survey from the stored counters."""
    agg = quotas.groupBy("survey_id").agg(
        F.sum("target").alias("target"), F.sum("achieved").alias("achieved"),
        F.sum("remaining").alias("remaining"),
        F.count_if(F.col("is_full")).alias("full_quotas"),
    )
    return agg.select("survey_id", "target", "achieved", "remaining",
                      _positive_ratio("achieved", "target").alias("fill_rate"), "full_quotas")


def survey_schedule_status(surveys: DataFrame, kpis: DataFrame, as_of: dt.date) -> DataFrame:
    """Realised share of target against the elapsed share of the planned period."""
    period = F.datediff("end_date", "start_date")
    theoretical = F.when(period != 0, F.datediff(F.lit(as_of), F.col("start_date")) / period)
    base = surveys.select(F.col("id").alias("survey_id"), theoretical.alias("theoretical")).join(
        kpis.select("survey_id", F.col("realisation_rate").alias("realised")), "survey_id", "left")
    r, t = F.col("realised"), F.col("theoretical")
    status = (F.when(r.isNull() | t.isNull(), F.lit(None).cast("string"))
              .when(r >= t, F.lit(ON_TRACK))
              .when(r >= F.lit(WATCH_FACTOR) * t, F.lit(WATCH))
              .otherwise(F.lit(LATE)))
    colour = F.when(F.col("status") == ON_TRACK, F.lit(STATUS_COLOURS[ON_TRACK])) \
        .when(F.col("status") == WATCH, F.lit(STATUS_COLOURS[WATCH])) \
        .when(F.col("status") == LATE, F.lit(STATUS_COLOURS[LATE]))
    return (base.select("survey_id", F.col("realised").cast("double"),
                        F.col("theoretical").cast("double"), status.alias("status"))
            .withColumn("color", colour))


def interview_measures(interviews: DataFrame, by: list[str]) -> DataFrame:
    """The interview measures of a dashboard for any grouping of the interview facts.

    ``by`` plays the role of a dashboard's filter context (e.g. survey and day,
    or interviewer and service); every measure is computed for each group.
    """
    agg = interviews.groupBy(*by).agg(
        F.count(F.lit(1)).alias("interviews"),
        F.sum("usable_count").cast("bigint").alias("usable"),
        F.sum("validated_count").cast("bigint").alias("validated"),
        F.sum("rejected_count").cast("bigint").alias("rejected"),
        F.sum("partial_count").cast("bigint").alias("partial"),
        F.sum("weighted_usable").alias("weighted_usable"),
        F.avg("quality_score").alias("avg_quality_score"),
        F.count_if(F.col("quality_score") < LOW_QUALITY).alias("low_quality"),
        F.avg("duration_minutes").alias("avg_minutes"),
        F.avg("correction_ratio").alias("avg_correction_ratio"),
        F.count_distinct("enumerator_id").alias("active_enumerators"),
        F.count_distinct("interview_date").alias("days"),
    )
    return agg.select(
        *by, "interviews", "usable", "validated", "rejected", "partial", "weighted_usable",
        "avg_quality_score", "low_quality", ratio("low_quality", "interviews").alias("low_quality_rate"),
        ratio("rejected", "interviews").alias("reject_rate"), "avg_minutes", "avg_correction_ratio",
        "active_enumerators",
        ratio("usable", F.col("days") * F.col("active_enumerators")).alias("usable_per_day_per_enumerator"))


def response_coverage(coverage: DataFrame, geography: DataFrame) -> DataFrame:
    """Raw and weighted response rates of the sample by survey, stratum and region."""
    regions = geography.select("geography_key", "region")
    agg = (coverage.join(F.broadcast(regions), "geography_key", "left")
           .groupBy("survey_id", "stratum", "region")
           .agg(F.sum("assignments_total").alias("assignments"), F.sum("assignments_done").alias("done"),
                F.sum("weight_total").alias("weight_total"), F.sum("weight_covered").alias("weight_covered")))
    return agg.select("survey_id", "stratum", "region", "assignments", "done", "weight_total", "weight_covered",
                      ratio("done", "assignments").alias("response_rate"),
                      ratio("weight_covered", "weight_total").alias("weighted_response_rate"))
