"""Relevance, missing/next questions, closing, calculations and validation on built interviews.

The interviews and answers are made up for the test.
"""

import datetime as dt

import pytest

from fieldstat import jobs
from tests.fixture_data import _row, survey_tables, write_tables

T0 = dt.datetime(2026, 3, 5, 10, 0, 0)


def extra(tables):
    def interview(iid, service, status):
        tables["interviews"].append(_row("interviews", id=iid, survey_id="orchards", questionnaire_id="first",
                                         collection_service=service, status=status, started_at=T0,
                                         latitude=14.7, created_at=T0, updated_at=T0))

    def answer(aid, iid, code, typ, text=None, number=None, js=None):
        tables["answers"].append(_row("answers", id=aid, interview_id=iid, question_code=code,
                                      question_type=typ, repeat_index=0, value_text=text,
                                      value_number=number, value_json=js, answered_at=T0))

    interview("i5", "CAPI", "in_progress")
    answer("a51", "i5", "trees", "integer", number=25.0)
    answer("a52", "i5", "harvest", "decimal", number=1000.0)
    interview("i6", "CATI", "in_progress")
    answer("a61", "i6", "trees", "integer", number=10.0)
    interview("i7", "CAPI", "completed")
    answer("a71", "i7", "trees", "integer", number=25.5)
    answer("a72", "i7", "fenced", "single_choice", text="peut-etre")
    answer("a73", "i7", "harvest", "decimal", number=-100.0)
    interview("i8", "CAPI", "completed")
    answer("a81", "i8", "trees", "integer", number=250.0)
    answer("a82", "i8", "inexistante", "text", text="x")
    answer("a83", "i8", "fenced", "single_choice", text="oui")
    return tables


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_tables(spark, extra(survey_tables()), str(tmp_path_factory.mktemp("rules")))


def test_relevance(spark, root):
    got = {(r.interview_id, r.question_id): r.value for r in jobs.rule_evaluation(spark, root).collect()}
    assert got[("i5", "q2")] is True
    assert got[("i6", "q2")] is False
    assert got[("i7", "q2")] is True
    assert got[("i6", "q1")] is True
    assert ("visit1", "q5") in got and ("visit1", "q2") not in got


def test_missing_required_and_close(spark, root):
    missing = {r.interview_id: (r.missing, r.missing_count)
               for r in jobs.missing_required_answers(spark, root).collect()}
    assert missing["i5"] == (["fenced"], 1)
    assert missing["i6"] == ([], 0)
    assert missing["visit1"] == ([], 0)
    close = {r.interview_id: r.new_status for r in jobs.interview_close_status(spark, root).collect()}
    assert close == {"i5": "close_refused", "i6": "completed"}


def test_next_questions(spark, root):
    nxt = {(r.interview_id, r.position): r.question_code for r in jobs.next_questions(spark, root).collect()}
    assert nxt == {("i5", 1): "fenced", ("i6", 1): "harvest"}
    two = jobs.next_questions(spark, root, k=2).where("interview_id = 'i5'").count()
    assert two == 1


def test_calculations(spark, root):
    got = {(r.interview_id, r.question_code): r.value_number
           for r in jobs.calculated_answers(spark, root).collect()}
    assert got[("i5", "harvest_of_decade")] == 10000.0
    assert got[("i7", "harvest_of_decade")] == -1000.0
    assert ("i6", "harvest_of_decade") not in got


def test_validation(spark, root):
    got = {r.answer_id: (r.accepted, r.reason, r.message) for r in jobs.answer_validation(spark, root).collect()}
    assert got["a51"] == (True, None, None)
    assert got["a71"][1] == "integer_expected"
    assert got["a72"][1] == "unknown_modality"
    assert got["a73"] == (False, "constraint", "No harvest weighs less than nothing.")
    assert got["a81"][1] == "above_max"
    assert got["a82"][1] == "unknown_question"
    assert got["a83"][0] is True


def test_syntax_check(spark, root):
    got = {(r.question_id, r.kind): r for r in jobs.rule_syntax_check(spark, root).collect()}
    assert got[("q2", "relevance")].valid and got[("q2", "relevance")].variables == ["trees"]
    assert got[("q3", "constraint")].unknown == []
    assert got[("q4", "calculation")].forward == []


def test_quota_profile_open(spark, root):
    got = {r.interview_id: (r.open, r.blocked_by) for r in jobs.quota_profile_state(spark, root).collect()}
    assert got == {"i5": (True, []), "i6": (True, [])}
