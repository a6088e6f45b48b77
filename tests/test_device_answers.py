"""Answers and interviews sent by offline devices. Surveys, people and answers are made up for the test."""

import datetime as dt
import json
import os
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from fieldstat import jobs
from tests.fixture_data import _arrow_schema, _row, survey_tables, write_tables
from fieldstat.sources.contracts import CONTRACTS

SENT = dt.datetime(2026, 6, 1, 18)


def garden_tables():
    """The orchard survey with a questionnaire for tablets: every type, and constraints that name other questions."""
    t = survey_tables()

    def question(code, kind, order, **more):
        return _row("questions", id=f"g-{code}-{order}", section_id="new", code=code, type=kind, order_index=order,
                    **{"is_required": False, "allow_other": False, "is_pii": False} | more)

    t["questions"] = [
        question("beds", "integer", 1, is_required=True, min_value=0.0, max_value=50.0),
        question("Beds", "integer", 2, constraint_expr="value <= beds"),
        question("water", "multi_choice", 3, choice_list_id="watering"),
        question("plan", "single_choice", 4, choice_list_id="yes_no", constraint_expr="value == 'non' or Beds > 2"),
        question("sown", "date", 5), question("plot", "geopoint", 6), question("note", "text", 7),
        question("call", "text", 8, only_services='["CATI"]'), question("soil", "single_choice", 9, choice_list_id="yes_no",
                                                                       allow_other=True),
        question("beds", "text", 10)]
    next(c for c in t["choices"] if c["code"] == "canal")["is_exclusive"] = True
    return t


def document(uuid, answers, service="CAPI"):
    return {"client_uuid": uuid, "collection_service": service, "answers": [
        {"question_code": code, "value": value} for code, value in answers], "paradata": []}


def batch(name, documents, survey="orchards", person="vera"):
    return _row("sync_batches", id=name, survey_id=survey, device_id="tablet", enumerator_id=person, received_at=SENT,
                interviews=documents)


def plain_check(answers, service="CAPI"):
    """One answer after the other, as a clerk would check them."""
    known, verdicts = {}, []
    for code, value in answers:
        empty, number, codes = value in (None, "", "[]"), None, None

        def reason():
            nonlocal number, codes
            if code not in ("beds", "Beds", "water", "plan", "sown", "plot", "note", "soil") and (code, service) != ("call", "CATI"):
                return "unknown_question"
            if empty:
                return "required" if code == "beds" else None
            if code == "water":
                codes = json.loads(value) if value.startswith("[") else [value]
                if set(codes) - {"drip", "rain", "canal"}:
                    return "unknown_modality"
                return "exclusive" if "canal" in codes and len(set(codes)) > 1 else None
            if code == "plan":
                if value not in ("oui", "non"):
                    return "unknown_modality"
                return None if value == "non" or (known.get("Beds") or 0) > 2 else "constraint"
            if code in ("beds", "Beds"):
                if not re.fullmatch(r"\s*-?[0-9]+(\.[0-9]+)?\s*", value):
                    return "numeric_expected"
                number = float(value)
                if code == "beds" and not 0 <= number <= 50:
                    return "below_min" if number < 0 else "above_max"
                if code == "Beds" and not (known.get("beds") is not None and number <= known["beds"]):
                    return "constraint"
                return None if number == int(number) else "integer_expected"
            if code == "sown":
                return None if value in ("2026-03-02", "2026-03-02T10:11", "10:11:12") else "date_expected"
            if code == "plot":
                return None if value.startswith('{"lat"') else "point_expected"
            return None
        why = reason()
        verdicts.append((code, why, number if why is None else None, codes if why is None else None))
        if why is None:
            known[code] = number
    return verdicts


def test_report_equals_plain_loop(spark, tmp_path):
    luck = random.Random(2)
    values = {"beds": ["3", " 4 ", "7.5", "-1", "99", "many", "", None, "12x"], "Beds": ["1", "3", "5", "2.5", None, "x"],
              "water": ["drip", '["drip","rain"]', '["canal","rain"]', '["canal"]', "[]", "snow", '["snow"]'],
              "plan": ["oui", "non", "maybe", ""], "sown": ["2026-03-02", "2026-03-02T10:11", "10:11:12", "02/03/2026", "2026-02-31"],
              "plot": ['{"lat": 1.5, "lon": -2.5}', "1.5", '["lat"]'], "note": [" é ", "x" * 3000], "call": ["0"],
              "soil": ["clay"], "BEDS": ["1"], "other": [None]}
    sent = []
    for _ in range(200):
        codes = luck.choices(list(values), k=luck.randint(0, 12))
        sent.append([(c, luck.choice(values[c])) for c in codes])
    tables = garden_tables()
    tables["sync_batches"] = [batch(f"b{i}", [document(f"d{i}-{j}", a) for j, a in enumerate(sent[i:i + 5])])
                              for i in range(0, 200, 5)] + [batch("none", []), batch("call", [document("c", [("call", "1")], "cati")])]
    tables["sync_batches"] += tables["sync_batches"][:3]
    got = {}
    for r in jobs.answer_batch_report(spark, write_tables(spark, tables, str(tmp_path))).collect():
        assert r.accepted == (r.reason is None)
        assert (r.batch_id, r.document, r.position) not in got
        got[r.batch_id, r.document, r.position] = r
    expected = {(f"b{i - i % 5}", i % 5 + 1, k): v for i, a in enumerate(sent) for k, v in enumerate(plain_check(a), 1)}
    expected["call", 1, 1] = ("call", None, None, None)
    assert {k: (r.question_code, r.reason, r.value_number, r.codes) for k, r in got.items()} == expected
    by_value = {(r.question_code, r.value_text): r for r in got.values() if r.accepted}
    assert by_value["sown", "2026-03-02"].value_date == dt.datetime(2026, 3, 2)
    assert by_value["sown", "2026-03-02T10:11"].value_date == dt.datetime(2026, 3, 2, 10, 11)
    assert by_value["sown", "10:11:12"].value_date == dt.datetime(1900, 1, 1, 10, 11, 12)
    assert ("plot", "1.5,-2.5") in by_value and ("water", "drip rain") in by_value and ("note", " é ") in by_value


def test_report_checks_a_document_once(spark, tmp_path):
    tables = garden_tables() | {"sync_batches": [batch("b", [document("d", [("beds", "3")])])]}
    report = jobs.answer_batch_report(spark, write_tables(spark, tables, str(tmp_path)))
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("aggregate(") == 1     # the fold over a document's answers


def test_batches_are_taken_in_once(spark, tmp_path):
    root, work = write_tables(spark, garden_tables() | {"sync_batches": []}, str(tmp_path / "in")), str(tmp_path / "work")
    os.remove(f"{root}/sync_batches.parquet")
    os.makedirs(f"{root}/sync_batches.parquet")

    def receive(*batches):
        table = pa.Table.from_pylist(list(batches), _arrow_schema(CONTRACTS["sync_batches"].schema))
        pq.write_table(table, f"{root}/sync_batches.parquet/{batches[0]['id']}-{len(os.listdir(root + '/sync_batches.parquet'))}.parquet")
        return {r.batch_id: (r.received, r.accepted, r.duplicates, r.rejected, r.status, {(e.document, e.reason) for e in r.errors})
                for r in jobs.sync_ingest_stream(spark, root, work).collect()}

    good, wrong = [("beds", "7"), ("Beds", "3")], [("beds", "7"), ("Beds", "9")]
    monday = batch("mon", [document("g1", good), document("tablet-1", good), document("g2", wrong)])
    first = receive(monday, monday)
    assert first == {"mon": (3, 1, 1, 1, "partial", {(3, "constraint")})}
    state = spark.read.format("statestore").option("stateVarName", "owner").load(f"{work}/checkpoints/outcomes")
    # Stored interviews that no device sent stay out of the state.
    assert {r.key.key for r in state.collect()} == {"g1", "tablet-1", "mon:3"}
    # The stream starts again: the old batch counts once, a corrected copy is taken, a resent interview is not.
    tuesday = batch("tue", [document("g2", good), document("g1", good), document("g2", good), document("", good),
                            document("g3", good, "FAX"), document("g4", good, "CAWI"), document("g5", good, None)])
    second = receive(tuesday, monday, batch("void", []), batch("who", [document("g6", good)], person=None),
                     batch("lost", [document("g7", good)], survey="unknown"))
    assert second == first | {
        "tue": (7, 2, 2, 3, "partial", {(4, "missing_client_uuid"), (5, "unknown_service"), (6, "service_not_used")}),
        "void": (0, 0, 0, 0, "completed", set()), "who": (1, 0, 0, 1, "partial", {(1, "missing_interviewer")}),
        "lost": (1, 0, 0, 1, "partial", {(1, "survey_not_collecting")})}
