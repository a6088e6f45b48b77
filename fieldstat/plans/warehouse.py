"""Wiring of the layers over one bronze root.

``Warehouse`` reads the bronze tables below a root folder and exposes every
silver, gold and mart table as a lazily built DataFrame, memoized so that one
job that needs several of them shares the same logical plan. Nothing runs until
an action is called on a returned DataFrame.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstat.operators.dedup import latest
from fieldstat.plans import device_answers, fieldwork, gold, marts, rules, silver
from fieldstat.session import apply_conf, scratch_dir
from fieldstat.storage import contents_of
from fieldstat.sources.bronze import read_bronze
from fieldstat.sources.contracts import CONTRACTS


class Warehouse:
    """Silver, gold and mart tables over the bronze tables below ``root``.

    ``as_of`` is the reference date of date-dependent flags (overdue
    assignments, the calendar default, future interviews). When not given it is
    the day of the latest interview load found in bronze.
    """

    _shared: dict[tuple, Warehouse] = {}

    @classmethod
    def of(cls, spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> Warehouse:
        """The warehouse of this session and root, shared by the jobs of a process.

        Jobs then reuse the same lazily built silver and gold plans. The plans are dropped
        as soon as files were added below ``root``, so a new load is always seen.
        """
        app = spark.sparkContext.applicationId
        key = (app, root, str(as_of) if as_of is not None else None)
        contents = contents_of(spark, root)
        if key not in cls._shared or cls._shared[key][0] != contents:
            cls._shared[key] = (contents, cls(spark, root, as_of))
        return cls._shared[key][1]

    def __init__(self, spark: SparkSession, root: str, as_of: dt.date | str | None = None):
        apply_conf(spark)
        self.spark = spark
        self.root = root
        self._as_of = as_of
        self._bronze: dict[str, DataFrame] = {}
        self._current: dict[str, DataFrame] = {}
        self._survey_ids: dict[str, str] | None = None

    # -- bronze ---------------------------------------------------------------
    def bronze(self, name: str) -> DataFrame:
        if name not in self._bronze:
            self._bronze[name] = read_bronze(self.spark, self.root, name)
        return self._bronze[name]

    def current(self, name: str) -> DataFrame:
        """Latest version of every record of a bronze table."""
        if name not in self._current:
            self._current[name] = latest(self.bronze(name), CONTRACTS[name].key)
        return self._current[name]

    @cached_property
    def as_of(self) -> dt.date:
        if self._as_of is not None:
            if isinstance(self._as_of, str):
                return dt.date.fromisoformat(self._as_of)
            return self._as_of
        row = self.bronze("interviews").agg(F.max("ingest_date").alias("d")).first()
        return row["d"] if row and row["d"] else dt.date.today()

    # -- silver ---------------------------------------------------------------
    @cached_property
    def silver_survey(self) -> DataFrame:
        return silver.silver_survey(self.current("surveys"))

    @cached_property
    def question_design(self) -> DataFrame:
        return silver.question_design(self.current("questions"), self.current("sections"),
                                      self.current("questionnaires"))

    @cached_property
    def ordered_design(self) -> DataFrame:
        return gold.with_absolute_order(self.question_design)

    @cached_property
    def silver_question(self) -> DataFrame:
        return silver.silver_question(self.question_design)

    @cached_property
    def silver_choice(self) -> DataFrame:
        return silver.silver_choice(self.current("choices"))

    @cached_property
    def silver_enumerator(self) -> DataFrame:
        return silver.silver_enumerator(self.current("enumerators"))

    @cached_property
    def silver_interview(self) -> DataFrame:
        return silver.silver_interview(self.current("interviews"), self.current("enumerators"),
                                       self.current("assignments"), self.current("sample_units"))

    @cached_property
    def answer_detail(self) -> DataFrame:
        return silver.answer_detail(self.current("answers"), self.silver_interview,
                                    self.question_design, self.silver_choice)

    @cached_property
    def silver_answer(self) -> DataFrame:
        return silver.silver_answer(self.answer_detail)

    @cached_property
    def silver_assignment(self) -> DataFrame:
        return silver.silver_assignment(self.current("assignments"), self.current("sample_units"),
                                        self.as_of)

    @cached_property
    def silver_geography(self) -> DataFrame:
        return silver.silver_geography(self.current("sample_units"))

    @cached_property
    def silver_paradata_session(self) -> DataFrame:
        return silver.silver_paradata_session(self.current("paradata"))

    # -- gold -----------------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.silver_interview, self.as_of)

    @cached_property
    def dim_survey(self) -> DataFrame:
        return gold.dim_survey(self.silver_survey)

    @cached_property
    def dim_collection_service(self) -> DataFrame:
        return gold.dim_collection_service(self.spark)

    @cached_property
    def dim_enumerator(self) -> DataFrame:
        return gold.dim_enumerator(self.silver_enumerator)

    @cached_property
    def dim_question(self) -> DataFrame:
        return gold.dim_question(self.ordered_design)

    @cached_property
    def dim_geography(self) -> DataFrame:
        return gold.dim_geography(self.spark, self.silver_geography)

    @cached_property
    def dim_interview_status(self) -> DataFrame:
        return gold.dim_interview_status(self.spark)

    @cached_property
    def fact_interview(self) -> DataFrame:
        return gold.fact_interview(self.silver_interview, self.silver_paradata_session)

    @cached_property
    def answer_facts(self) -> DataFrame:
        return gold.answer_facts(self.answer_detail)

    @cached_property
    def fact_answer(self) -> DataFrame:
        return gold.fact_answer(self.answer_facts)

    @cached_property
    def fact_fieldwork_daily(self) -> DataFrame:
        return gold.fact_fieldwork_daily(self.silver_interview, self.silver_enumerator)

    @cached_property
    def fact_sample_coverage(self) -> DataFrame:
        return gold.fact_sample_coverage(self.silver_assignment)

    @cached_property
    def fact_quota(self) -> DataFrame:
        return gold.fact_quota(self.current("quotas"))

    # -- questionnaire rules --------------------------------------------------
    @cached_property
    def answer_values(self) -> DataFrame:
        """Each interview's answer values at repeat 0, the variables of its rules."""
        return rules.answer_values(self.current("answers"))

    @cached_property
    def evaluated_questions(self) -> DataFrame:
        """Every (interview, question of its questionnaire) with its relevance verdict."""
        return rules.evaluated_questions(self.current("interviews"), self.answer_values, self.ordered_design)

    @cached_property
    def asked_questions(self) -> DataFrame:
        """The same with a mark on the questions that have an answer."""
        return rules.evaluated_questions(self.current("interviews"), self.answer_values, self.ordered_design,
                                         self.current("answers"))

    def checked_documents(self, batches: DataFrame) -> DataFrame:
        """Interviews that devices sent in ``batches``, with the verdict on each of their answers."""
        versions = fieldwork.current_questionnaire_versions(self.current("questionnaires"))
        questionnaires = device_answers.questionnaires_by_survey(versions, self.question_design, self.current("choices"))
        return device_answers.checked_answers(device_answers.device_documents(batches), questionnaires, self.question_design)

    def gold_tables(self) -> dict[str, DataFrame]:
        names = ["dim_date", "dim_survey", "dim_collection_service", "dim_enumerator",
                 "dim_question", "dim_geography", "dim_interview_status", "fact_interview",
                 "fact_answer", "fact_fieldwork_daily", "fact_sample_coverage", "fact_quota"]
        return {n: getattr(self, n) for n in names}

    def store(self, name: str, path: str) -> None:
        """Write a table to ``path``; tables that are built from now on read it there."""
        table = getattr(self, name)
        table.write.mode("overwrite").parquet(path)
        self.__dict__[name] = self.spark.read.schema(table.schema).parquet(path)

    def stored_gold(self) -> dict[str, DataFrame]:
        """Gold tables whose two facts are written once, for jobs that read them many times (the quality checks).

        Each read then scans only the columns that it needs.
        """
        own = Warehouse(self.spark, self.root, self.as_of)
        for name in ("silver_interview", "fact_interview", "fact_answer"):
            own.store(name, scratch_dir(self.spark, name))
        return own.gold_tables()

    # -- marts ----------------------------------------------------------------
    @cached_property
    def mart_frequency_table(self) -> DataFrame:
        return marts.mart_frequency_table(self.answer_facts)

    @cached_property
    def mart_numeric_summary(self) -> DataFrame:
        return marts.mart_numeric_summary(self.answer_facts)

    @cached_property
    def mart_collection_progress(self) -> DataFrame:
        return marts.mart_collection_progress(self.fact_interview, self.dim_survey,
                                              self.dim_collection_service)

    @cached_property
    def mart_enumerator_scorecard(self) -> DataFrame:
        return marts.mart_enumerator_scorecard(self.fact_fieldwork_daily, self.dim_enumerator)

    @cached_property
    def mart_mode_effect(self) -> DataFrame:
        return marts.mart_mode_effect(self.mart_frequency_table)

    @cached_property
    def mart_quality_overview(self) -> DataFrame:
        return marts.mart_quality_overview(self.fact_interview, self.dim_enumerator)

    def marts(self) -> dict[str, DataFrame]:
        names = ["mart_frequency_table", "mart_numeric_summary", "mart_collection_progress",
                 "mart_enumerator_scorecard", "mart_mode_effect", "mart_quality_overview"]
        return {n: getattr(self, n) for n in names}

    # -- helpers --------------------------------------------------------------
    def survey_id(self, code: str) -> str:
        """Id of the survey with this exact code; an unknown code is an error.

        Survey codes are design data: all of them are looked up in one small job
        and kept for the life of the warehouse object.
        """
        if self._survey_ids is None:
            self._survey_ids = {r["code"]: r["id"] for r in self.dim_survey.select("code", "id").collect()}
        if code not in self._survey_ids:
            raise ValueError(f"unknown survey code {code!r}")
        return self._survey_ids[code]
