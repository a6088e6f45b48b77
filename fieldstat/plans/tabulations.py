"""Two-way tables: categorical by categorical, and numeric within categorical questions.

Both pair the answers of one interview with each other. The answers are gathered
once per interview, whose size the questionnaire bounds, and paired within the
row, so the answer table is neither joined with itself nor read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldstat.functions.columns import NOT_GIVEN


def _answers_by_interview(facts: DataFrame) -> DataFrame:
    """Per usable interview its categorical answers and its numeric answers outside repeats."""
    role = F.col("analysis_role")
    category = F.struct(F.col("question_code").alias("code"),
                        F.coalesce("value_label", F.lit(NOT_GIVEN)).alias("modality"))
    measure = F.struct(F.col("question_code").alias("code"), F.col("value_number").alias("value"))
    rows = facts.where(F.col("is_usable") & role.isin("dimension", "mesure")
                       & (F.coalesce("repeat_index", F.lit(0)) == 0))
    return rows.groupBy("survey_id", "interview_id").agg(
        F.first("sampling_weight").alias("weight"),
        F.collect_list(F.when(role == "dimension", category)).alias("categories"),
        F.collect_list(F.when((role == "mesure") & F.col("value_number").isNotNull(), measure)).alias("measures"))


def cross_tabulation(facts: DataFrame) -> DataFrame:
    """Weighted table of every pair of categorical questions, with row, column and total percentages.

    The question whose code comes first gives the rows. A percentage is null where
    the weights of its group sum to 0.
    """
    pairs = (_answers_by_interview(facts)
             .select("survey_id", "weight", "categories", F.explode("categories").alias("r"))
             .select("survey_id", "weight", "r",
                     F.explode(F.filter("categories", lambda c: c["code"] > F.col("r.code"))).alias("c")))
    questions = ["survey_id", "row_question", "column_question"]
    cells = pairs.groupBy("survey_id", F.col("r.code").alias("row_question"), F.col("r.modality").alias("row_modality"),
                          F.col("c.code").alias("column_question"), F.col("c.modality").alias("column_modality")).agg(
        F.count(F.lit(1)).alias("n_raw"), F.sum("weight").alias("n_weighted"))

    def percent(*group: str):
        total = F.sum("n_weighted").over(Window.partitionBy(*questions, *group))
        return F.when(total != 0, F.col("n_weighted") * 100 / total)

    # The widest group comes first: its exchange also serves the two narrower ones.
    shares = (cells.withColumn("pct_total", percent())
              .withColumn("pct_row", percent("row_modality"))
              .withColumn("pct_column", percent("column_modality")))
    return shares.select("survey_id", "row_question", "row_modality", "column_question", "column_modality",
                         "n_raw", "n_weighted", "pct_row", "pct_column", "pct_total")


def measure_by_dimension(facts: DataFrame) -> DataFrame:
    """Mean, weighted mean and spread of every numeric question within each categorical answer."""
    pairs = (_answers_by_interview(facts)
             .select("survey_id", "weight", "measures", F.explode("categories").alias("d"))
             .select("survey_id", "weight", "d", F.explode("measures").alias("m")))
    value, weights = F.col("m.value"), F.sum("weight")
    return pairs.groupBy("survey_id", F.col("d.code").alias("dimension_code"), F.col("d.modality").alias("modality"),
                         F.col("m.code").alias("measure_code")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"),
        F.when(weights != 0, F.sum(value * F.col("weight")) / weights).alias("weighted_mean"),
        F.stddev_samp(value).alias("std_dev"))
