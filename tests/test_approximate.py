"""Approximate quantiles and distinct counts checked against brute-force exact values."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from fieldstat import jobs
from fieldstat.plans.marts import numeric_answers
from fieldstat.plans.warehouse import Warehouse
from tests.conftest import data_dir


def test_quantiles_within_rank_tolerance(spark):
    root = data_dir("sf0.01")
    keys = ["survey_id", "question_code", "question_label", "collection_service"]
    values = defaultdict(list)
    for r in numeric_answers(Warehouse.of(spark, root).answer_facts).select(*keys, "value_number").collect():
        values[tuple(r[k] for k in keys)].append(r.value_number)
    got = jobs.approx_numeric_quantiles(spark, root).collect()
    assert len(got) == len(values)
    for r in got:
        vals = sorted(values[tuple(r[k] for k in keys)])
        n = len(vals)
        assert r.n == n
        tol = max(1, math.floor(0.01 * n))
        for p, v in ((0.25, r.p25), (0.5, r.median), (0.75, r.p75)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_active_interviewers_within_five_percent(spark):
    root = data_dir("sf0.01")
    i = Warehouse.of(spark, root).current("interviews").where("enumerator_id IS NOT NULL AND started_at IS NOT NULL")
    exact = {(r.survey_id, r.day): r.n for r in i.groupBy("survey_id", F.to_date("started_at").alias("day"))
             .agg(F.count_distinct("enumerator_id").alias("n")).collect()}
    got = {(r.survey_id, r.day): r.interviewers for r in jobs.approx_active_interviewers(spark, root).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert (got[k] == n) if n <= 10 else abs(got[k] - n) <= 0.05 * n


def test_weeks_are_merged_from_days(spark):
    root = data_dir("sf0.01")
    i = Warehouse.of(spark, root).current("interviews").where("enumerator_id IS NOT NULL AND started_at IS NOT NULL")
    exact = {(r.survey_id, r.week): (r.days, r.n) for r in i.groupBy("survey_id", F.expr("date(date_trunc('week', started_at))").alias("week"))
             .agg(F.count_distinct("enumerator_id").alias("n"), F.count_distinct(F.to_date("started_at")).alias("days")).collect()}
    got = {(r.survey_id, r.period_start): (r.active_days, r.interviewers)
           for r in jobs.active_interviewers_by_period(spark, root).collect()}
    assert got.keys() == exact.keys()
    for k, (days, n) in exact.items():
        assert got[k][0] == days and abs(got[k][1] - n) <= 0.05 * n


def test_mart_read_filters_and_limits(spark):
    import pytest

    root = data_dir("sf0.01")
    full = jobs.mart_frequency_table(spark, root)
    survey, code = full.select("survey_id", "question_code").first()
    got = jobs.mart_read(spark, root, "mart_frequency_table", survey_id=survey, question_code=code, limit=10000)
    assert got.count() == full.where((F.col("survey_id") == survey) & (F.col("question_code") == code)).count()
    assert jobs.mart_read(spark, root, "mart_numeric_summary", limit=3).count() == 3
    for bad in (0, 10001):
        with pytest.raises(ValueError):
            jobs.mart_read(spark, root, "mart_frequency_table", limit=bad)
    with pytest.raises(ValueError):
        jobs.mart_read(spark, root, "mart_enumerator_scorecard", survey_id=survey)
    with pytest.raises(ValueError):
        jobs.mart_read(spark, root, "not_a_mart")
