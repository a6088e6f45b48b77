"""Delimited sources, listings and grouped measures (rows built by the test)."""

import datetime as dt

from pyspark.sql import functions as F

from fieldstat.plans import fieldwork, measures
from fieldstat.sources.bronze import read_delimited


def test_delimited_null_marker(spark, tmp_path):
    path = tmp_path / "answers.csv"
    path.write_text("id,interview_id,question_id,question_code,question_type,repeat_index,value_text,"
                    "value_number,value_date,value_json,is_other,answered_at\n"
                    'a1,i1,q1,nom,text,0,"",\\N,\\N,\\N,\\N,2026-03-02 10:00:00\n'
                    "a2,i1,q2,age,integer,0,\\N,30,\\N,\\N,\\N,2026-03-02 10:01:00\n")
    df = read_delimited(spark, str(path), "answers")
    got = {r.id: (r.value_text, r.value_number) for r in df.collect()}
    assert got == {"a1": ("", None), "a2": (None, 30.0)}


def test_pages(spark):
    df = spark.createDataFrame([(f"a{k:02d}", "s", "open" if k < 8 else "done", "e", k % 3) for k in range(10)],
                               "id string, survey_id string, status string, enumerator_id string, priority int")

    def page(**choice):
        rows = fieldwork.survey_list(df, "s", [F.col("priority"), F.col("id")], ["id"], **choice).collect()
        return [r.id for r in sorted(rows, key=lambda r: r.position)]

    assert page(size=4) == ["a00", "a03", "a06", "a09"] and page(size=4, offset=4) == ["a01", "a04", "a07", "a02"]
    assert page(status="done") == ["a09", "a08"] and page(enumerator_id="f") == []


def test_enumerator_list(spark):
    rows = [("u1", "ENQ2", "Dakar", '["CATI"]'), ("u2", "ENQ1", "Dakar", "[]"), ("u3", "ENQ3", "Thies", None),
            ("u4", None, "dakar", '["CAPI","CATI"]'), ("u5", "ENQ2", "Dakar", "all"), ("u0", "ENQ2", None, '{"CATI": 1}')]
    people = spark.createDataFrame([(*r, 5, False, "inactive") for r in rows],
                                   "user_id string, matricule string, base_zone string, certified_services string, "
                                   "daily_capacity bigint, training_completed boolean, status string")

    def listed(**choice):
        got = sorted(fieldwork.enumerator_list(people, **choice).collect())
        assert [r.position for r in got] == list(range(1, len(got) + 1))
        return [(r.user_id, r.certified_services) for r in got]

    assert listed() == [("u2", []), ("u0", []), ("u1", ["CATI"]), ("u5", []), ("u3", []), ("u4", ["CAPI", "CATI"])]
    assert [u for u, _ in listed(zone="Dakar")] == ["u2", "u1", "u5"]
    assert [u for u, _ in listed(service="capi")] == ["u2", "u3", "u4"]
    assert [u for u, _ in listed(zone="Dakar", service="CATI")] == ["u2", "u1"]


def test_grouped_measures(spark):
    fi = spark.createDataFrame(
        [("s", "CAPI", "e1", dt.date(2026, 3, 1), 1, 0, 0, 0, 1.0, 0.9, 40.0, None),
         ("s", "CAPI", "e1", dt.date(2026, 3, 2), 1, 1, 0, 0, 2.0, 0.5, 50.0, 0.5),
         ("s", "CATI", "e2", dt.date(2026, 3, 2), 0, 0, 1, 0, 0.0, None, None, None)],
        "survey_id string, collection_service string, enumerator_id string, interview_date date, "
        "usable_count int, validated_count int, rejected_count int, partial_count int, weighted_usable double, "
        "quality_score double, duration_minutes double, correction_ratio double")
    got = {r.collection_service: r for r in measures.interview_measures(fi, ["survey_id", "collection_service"])
           .collect()}
    capi = got["CAPI"]
    assert (capi.interviews, capi.usable, capi.low_quality, capi.usable_per_day_per_enumerator) == (2, 2, 1, 1.0)
    assert got["CATI"].reject_rate == 1.0
    total = measures.interview_measures(fi, ["survey_id"]).first()
    assert total.active_enumerators == 2 and total.weighted_usable == 3.0
    assert fi.agg(F.count("*")).first()[0] == 3
