"""Interview quality scoring and quota matching over whole tables.

The score combines per-interview aggregates (answer count, question count,
correction events, uniform scale answers), each computed by one grouped
aggregation and joined on the interview id. Quota matching is a relational
division: an interview matches a quota when it matches every dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstat.functions.columns import USABLE_STATUSES
from fieldstat.plans.gold import COLLECTION_SERVICES, GEOLOCATED_SERVICES

# Penalties of the interview quality score, in the order the flags are listed.
SHORT_SHARE, SHORT_PENALTY = 0.25, 0.35  # duration under a quarter of the typical one
LONG_FACTOR, LONG_PENALTY = 4, 0.10  # duration over four times the typical one
GPS_PENALTY = 0.20  # no GPS fix where the service geolocates
FILL_SHARE, FILL_PENALTY = 0.5, 0.20  # fewer answers than half the questions
CORRECTION_PENALTY = 0.10  # more answer changes than answers
UNIFORM_MIN, UNIFORM_PENALTY = 5, 0.15  # at least five scale answers, all equal
FLAGS = ("duree_anormalement_courte", "duree_anormalement_longue", "gps_absent",
         "taux_de_remplissage_faible", "corrections_excessives", "reponses_uniformes")


def interview_quality_score(spark: SparkSession, interviews: DataFrame, answers: DataFrame,
                            paradata: DataFrame, questions: DataFrame, sections: DataFrame) -> DataFrame:
    """Recompute every interview's quality score and anomaly flags."""
    typical = spark.createDataFrame([(s[0], s[6]) for s in COLLECTION_SERVICES],
                                    "collection_service string, typical_minutes int")
    answer_stats = answers.groupBy("interview_id").agg(
        F.count(F.lit(1)).alias("_answers"),
        F.count_if((F.col("question_type") == "scale") & F.col("value_number").isNotNull()).alias("_scale_n"),
        F.min(F.when(F.col("question_type") == "scale", F.col("value_number"))).alias("_scale_min"),
        F.max(F.when(F.col("question_type") == "scale", F.col("value_number"))).alias("_scale_max"))
    changes = (paradata.where(F.col("event_type") == "answer_changed").groupBy("interview_id")
               .agg(F.count(F.lit(1)).alias("_changes")))
    per_version = (questions.join(sections.select(F.col("id").alias("section_id"), "questionnaire_id"),
                                  "section_id")
                   .groupBy("questionnaire_id").agg(F.count(F.lit(1)).alias("_questions")))
    rows = (interviews.select(F.col("id").alias("interview_id"), "questionnaire_id", "collection_service",
                              "duration_seconds", "latitude")
            .join(F.broadcast(typical), "collection_service", "left")
            .join(answer_stats, "interview_id", "left")
            .join(changes, "interview_id", "left")
            .join(per_version, "questionnaire_id", "left"))
    expected = F.col("typical_minutes") * 60.0
    d = F.col("duration_seconds")
    n_answers = F.coalesce("_answers", F.lit(0))
    n_questions = F.coalesce("_questions", F.lit(0))
    short = d.isNotNull() & (d < F.lit(SHORT_SHARE) * expected)
    long_ = d.isNotNull() & ~short & (d > F.lit(LONG_FACTOR) * expected)
    gps = F.col("collection_service").isin(*GEOLOCATED_SERVICES) & F.col("latitude").isNull()
    fill = (n_questions > 0) & (n_answers / n_questions < F.lit(FILL_SHARE))
    corrections = (n_answers > 0) & (F.coalesce("_changes", F.lit(0)) > n_answers)
    uniform = (F.coalesce("_scale_n", F.lit(0)) >= UNIFORM_MIN) & (F.col("_scale_min") == F.col("_scale_max"))
    checks = [(short, SHORT_PENALTY), (long_, LONG_PENALTY), (gps, GPS_PENALTY), (fill, FILL_PENALTY),
              (corrections, CORRECTION_PENALTY), (uniform, UNIFORM_PENALTY)]
    score = F.lit(1.0)
    for cond, penalty in checks:
        score = score - F.when(cond, F.lit(penalty)).otherwise(F.lit(0.0))
    flags = F.filter(F.array(*[F.when(c, F.lit(name)) for (c, _), name in zip(checks, FLAGS)]),
                     lambda x: x.isNotNull())
    known = F.col("typical_minutes").isNotNull()
    return rows.select(
        "interview_id",
        F.when(known, F.greatest(F.lit(0.0), F.bround(score, 3))).alias("score"),
        F.when(known, flags).alias("flags"))


def quota_conditions(quotas: DataFrame) -> DataFrame:
    """One row per (quota, dimension): the question code and the text value it requires.

    Quotas whose dimensions are empty or not a JSON object are left out.
    """
    dims = F.from_json(F.col("dimensions"), "map<string,string>")
    q = quotas.select("id", "survey_id", "label", "target", "is_blocking", dims.alias("_dims"))
    q = q.where(F.col("_dims").isNotNull() & (F.size("_dims") > 0))
    return q.select(F.col("id").alias("quota_id"), "survey_id", "label", "target", "is_blocking",
                    F.size("_dims").alias("n_dims"),
                    F.explode("_dims").alias("question_code", "required"))


def plain_decimal(number: Column) -> Column:
    """A number as decimal text with at least one digit after the point and no exponent: 12500000.5, 0.0005, 30.0."""
    short = number.cast("string")       # the fewest digits that tell the number from its neighbours
    long = F.replace(F.format_number(short.try_cast("decimal(38,18)"), 18), F.lit(","), F.lit(""))
    plain = F.regexp_replace(long, "(?<=[.][0-9]{1,18})0+$", "")
    return F.when(short.contains("E"), F.coalesce(plain, short)).otherwise(short)


def answer_texts(answers: DataFrame) -> DataFrame:
    """(interview, question code, text form) of answers: text when given, else the number printed."""
    text = F.coalesce(F.col("value_text"), plain_decimal(F.col("value_number")))
    return answers.select("interview_id", "question_code", text.alias("text")).where(F.col("text").isNotNull())


def quota_matches(conditions: DataFrame, interviews: DataFrame, answers: DataFrame) -> DataFrame:
    """(quota_id, interview_id) pairs where the interview meets every dimension of the quota.

    Only answers that some quota asks for are kept; with their interview's survey they then meet the conditions
    of that survey alone. The pairs that meet as many distinct dimensions as the quota has are the matches.
    """
    wanted = conditions.select(F.col("c_code").alias("question_code"), F.col("required").alias("text")).distinct()
    found = answer_texts(answers).join(wanted, ["question_code", "text"], "left_semi").join(
        interviews.select(F.col("id").alias("interview_id"), "survey_id"), "interview_id")
    hits = found.join(conditions.withColumnsRenamed({"required": "text"}).withColumn("question_code", F.col("c_code")),
                      ["survey_id", "question_code", "text"])
    return (hits.groupBy("quota_id", "interview_id", "n_dims")
            .agg(F.count_distinct("c_code").alias("_met"))
            .where(F.col("_met") == F.col("n_dims")).select("quota_id", "interview_id"))


def _conditions(quotas: DataFrame) -> DataFrame:
    return quota_conditions(quotas).withColumnRenamed("question_code", "c_code")


def quota_achievement(quotas: DataFrame, interviews: DataFrame, answers: DataFrame) -> DataFrame:
    """Complete interviews matching all dimensions of each quota, compared as text."""
    conditions = _conditions(quotas)
    complete = interviews.where(F.col("status").isin(*USABLE_STATUSES))
    achieved = (quota_matches(conditions, complete, answers).groupBy("quota_id")
                .agg(F.count(F.lit(1)).alias("achieved")))
    listed = conditions.select("quota_id", "survey_id", "target").distinct()
    return listed.join(achieved, "quota_id", "left").select(
        F.col("quota_id").alias("id"), "survey_id", "target",
        F.coalesce("achieved", F.lit(0)).cast("bigint").alias("achieved"),
        (F.coalesce("achieved", F.lit(0)) >= F.col("target")).alias("is_full"))


def quota_profile_state(quotas: DataFrame, interviews: DataFrame, answers: DataFrame) -> DataFrame:
    """Whether each in-progress interview falls into a full blocking quota, and which ones."""
    conditions = _conditions(quotas)
    full = quota_achievement(quotas, interviews, answers).where("is_full").select(
        F.col("id").alias("quota_id"))
    blocking = conditions.where(F.col("is_blocking")).join(full, "quota_id", "left_semi")
    open_rows = interviews.where(F.col("status") == "in_progress")
    labels = conditions.select("quota_id", "label").distinct()
    blocked = (quota_matches(blocking, open_rows, answers).join(labels, "quota_id")
               .groupBy("interview_id").agg(F.array_sort(F.collect_list("label")).alias("_labels")))
    return (open_rows.select(F.col("id").alias("interview_id")).join(blocked, "interview_id", "left")
            .select("interview_id", F.col("_labels").isNull().alias("open"),
                    F.coalesce("_labels", F.array().cast("array<string>")).alias("blocked_by")))
