"""Planning, scoring, quotas, eligibility and imports on rows built by the test.

All people, devices and answers here are made up for the test.
"""

import datetime as dt
import json


from fieldstat.plans import fieldwork, scoring
from fieldstat.sources.contracts import CONTRACTS
from tests.fixture_data import _row

T0 = dt.datetime(2026, 3, 2, 9, 0, 0)


def frame(spark, table, rows):
    return spark.createDataFrame([_row(table, **r) for r in rows], CONTRACTS[table].schema)


def surveys(spark, plans):
    return frame(spark, "surveys", [dict(id=sid, code=sid, collection_services=json.dumps(svc), target_sample=n)
                                    for sid, svc, n in plans])


def test_quality_score_flags(spark):
    interviews = frame(spark, "interviews", [
        dict(id="fast", collection_service="CAPI", questionnaire_id="qn", duration_seconds=30, latitude=14.0),
        dict(id="nogps", collection_service="CAPI", questionnaire_id="qn", duration_seconds=2700),
        dict(id="web", collection_service="CAWI", questionnaire_id="qn", duration_seconds=700),
        dict(id="odd", collection_service="WEB", questionnaire_id="qn", duration_seconds=700)])
    answers = frame(spark, "answers", [dict(id=f"a{k}", interview_id=i, question_code=f"q{k}",
                                            question_type="scale", value_number=3.0)
                                       for i in ("fast", "nogps", "web") for k in range(5)])
    questions = frame(spark, "questions", [dict(id=f"q{k}", section_id="s", code=f"q{k}") for k in range(6)])
    sections = frame(spark, "sections", [dict(id="s", questionnaire_id="qn")])
    paradata = frame(spark, "paradata", [])
    got = {r.interview_id: (r.score, r.flags) for r in scoring.interview_quality_score(
        spark, interviews, answers, paradata, questions, sections).collect()}
    assert got["fast"] == (0.5, ["duree_anormalement_courte", "reponses_uniformes"])
    assert got["nogps"] == (0.65, ["gps_absent", "reponses_uniformes"])
    assert got["web"] == (0.85, ["reponses_uniformes"])
    assert got["odd"] == (None, None)


def test_rejected_interview_reopens_assignment(spark):
    assignments = frame(spark, "assignments", [dict(id="a1", status="done"), dict(id="a2", status="assigned"),
                                               dict(id="a3", status="assigned")])
    interviews = frame(spark, "interviews", [
        dict(id="i1", assignment_id="a1", status="rejected", updated_at=T0),
        dict(id="i0", assignment_id="a1", status="completed", updated_at=T0 - dt.timedelta(days=1)),
        dict(id="i2", assignment_id="a2", status="submitted", updated_at=T0)])
    got = {r.id: (r.new_status, r.changed) for r in fieldwork.assignment_status_update(assignments, interviews).collect()}
    assert got == {"a1": ("assigned", True), "a2": ("done", True), "a3": ("assigned", False)}


def test_quota_matching_and_blocking(spark):
    quotas = frame(spark, "quotas", [
        dict(id="q1", survey_id="s", label="Majeurs", dimensions='{"majeur": "oui"}', target=1, is_blocking=True),
        dict(id="q2", survey_id="s", label="Mineurs", dimensions='{"majeur": "non"}', target=1, is_blocking=True),
        dict(id="q3", survey_id="s", label="Vide", dimensions="{}", target=1, is_blocking=True),
        dict(id="q4", survey_id="s", label="Age", dimensions='{"age": "30.0", "majeur": "oui"}', target=5,
             is_blocking=False)])
    interviews = frame(spark, "interviews", [dict(id="done", survey_id="s", status="completed"),
                                             dict(id="open", survey_id="s", status="in_progress"),
                                             dict(id="other", survey_id="t", status="completed")])
    answers = frame(spark, "answers", [
        dict(id="x1", interview_id="done", question_code="majeur", value_text="oui"),
        dict(id="x2", interview_id="done", question_code="age", value_number=30.0),
        dict(id="x3", interview_id="open", question_code="majeur", value_text="oui"),
        dict(id="x4", interview_id="other", question_code="majeur", value_text="oui")])
    got = {r.id: (r.achieved, r.is_full) for r in scoring.quota_achievement(quotas, interviews, answers).collect()}
    assert got == {"q1": (1, True), "q2": (0, False), "q4": (1, False)}
    state = {r.interview_id: (r.open, r.blocked_by)
             for r in scoring.quota_profile_state(quotas, interviews, answers).collect()}
    assert state == {"open": (False, ["Majeurs"])}


def test_eligibility(spark):
    s = surveys(spark, [("s", ["CAPI", "CATI"], 10)])
    people = frame(spark, "enumerators", [
        dict(id="1", user_id="untrained", status="active", training_completed=False, certified_services="[]"),
        dict(id="2", user_id="cati", status="active", training_completed=True, certified_services='["CATI"]'),
        dict(id="3", user_id="all", status="active", training_completed=True, certified_services="[]"),
        dict(id="4", user_id="none", status="active", training_completed=True, certified_services=None),
        dict(id="5", user_id="gone", status="inactive", training_completed=True, certified_services=None)])
    got = {(r.service, r.user_id) for r in fieldwork.eligible_enumerators(s, people).collect()}
    assert got == {("CATI", "cati"), ("CAPI", "all"), ("CATI", "all"), ("CAPI", "none"), ("CATI", "none")}
