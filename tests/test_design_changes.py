"""Questionnaire designs that change: fingerprints, and question codes that differ only in case. All made up for the tests."""

import json

from fieldstat import jobs
from tests.fixture_data import _row, survey_tables, write_tables


def test_codes_that_differ_only_in_case(spark, tmp_path):
    t = survey_tables()
    for i, (code, rule) in enumerate([("Trees", None), ("big", "trees >= 10"), ("Big", "Trees >= 10 and trees < 10")], 20):
        t["questions"].append(_row("questions", id=code, section_id="new", code=code, type="integer", order_index=i, relevance=rule,
                                   is_required=True, allow_other=False, is_pii=False))
    t["answers"] += [_row("answers", id=f"a-{code}", interview_id="visit1", question_code=code, question_type="integer",
                          repeat_index=0, value_number=n) for code, n in (("trees", 4.0), ("Trees", 12.0), ("big", 1.0))]
    root = write_tables(spark, t, str(tmp_path))
    got = {r.question_id: r.value for r in jobs.rule_evaluation(spark, root).where("interview_id = 'visit1'").collect()}
    assert (got["big"], got["Big"]) == (False, True)
    missing = {r.interview_id: r.missing for r in jobs.missing_required_answers(spark, root).collect()}
    assert missing["visit1"] == ["Big"] and missing["visit2"] == ["Trees"]


def test_bundle_of_one_survey(spark, tmp_path):
    root = write_tables(spark, survey_tables(), str(tmp_path))
    rows = jobs.survey_bundle(spark, root, "ORCH07").collect()
    harvest = [json.loads(r.record) for r in sorted(rows, key=lambda r: r.position) if r.dataset == "mart_numeric_summary"]
    assert [(r["question_code"], r["collection_service"], r["median"]) for r in harvest] == [
        ("harvest", "CAPI", 7.5), ("harvest", "CATI", 10.5)]
    assert {r.dataset for r in rows} == {"mart_collection_progress", "mart_frequency_table", "mart_numeric_summary",
                                         "mart_enumerator_scorecard", "mart_quality_overview"}
