"""Microdata records and the wide tables made from them, on rows built by the test."""

from pyspark.sql import functions as F

from fieldstat.plans import microdata

ANSWERS = ("id string, interview_id string, question_code string, repeat_index bigint, value_number double, "
           "value_date timestamp_ntz, choice_label string, value_text string, value_json string, "
           "answered_at timestamp_ntz")


def test_records_and_wide_tables(spark, tmp_path):
    # Made up for this test: one boat survey with two interviews and a draft.
    interviews = spark.sql("""
        SELECT * FROM VALUES ('i1', 'q1', 1), ('i2', 'q1', 1), ('i3', 'q2', 1), ('i4', 'q1', 0)
        AS t(id, questionnaire_id, usable_count)""").selectExpr(
        "id", "'s' AS survey_id", "questionnaire_id", "'CAPI' AS collection_service", "DATE'2026-05-02' AS interview_date",
        "'coast' AS stratum", "2D AS sampling_weight", "usable_count")
    early, late = "2026-05-02 08:00:00", "2026-05-02 09:00:00"
    rows = [("a1", "i1", "masts", 0, 1.0, None, None, None, None, early),
            ("a2", "i1", "masts", None, 2.0, None, None, None, None, late),
            ("a3", "i1", "masts", 0, 9.0, None, None, None, None, None),
            ("a4", "i1", "crew", 1, None, None, "Cook", "c", None, early),
            ("a5", "i1", "crew", 0, None, None, None, "x", None, early),
            ("a6", "i1", "owner", 0, None, None, None, None, None, early),
            ("a7", "i2", "Masts", 0, None, None, None, None, '["a"]', early),
            ("a8", "i4", "masts", 0, 5.0, None, None, None, None, early)]
    answers = spark.createDataFrame(rows, ANSWERS.replace("answered_at timestamp_ntz", "answered_at string")) \
        .withColumn("answered_at", F.col("answered_at").cast("timestamp_ntz"))
    export = microdata.microdata_export(interviews, answers)
    got = {r.interview_id: [(v.code, v.repeat_index, v.number, v.text) for v in r.variables]
           for r in export.collect()}
    assert got == {"i1": [("crew", 0, None, "x"), ("crew", 1, None, "Cook"), ("masts", 0, 2.0, None)],
                   "i2": [("Masts", 0, None, '["a"]')], "i3": []}

    stored, wide = str(tmp_path / "records"), str(tmp_path / "wide")
    export.withColumn("version", F.col("questionnaire_id")).write.partitionBy("version").parquet(stored)
    assert microdata.write_wide_tables(spark, stored, wide) == ["q1", "q2"]
    first = {r.interview_id: r.asDict() for r in spark.read.parquet(f"{wide}/q1").collect()}
    assert [first["i1"][c] for c in ("crew", "crew_1", "Masts", "masts_")] == ["x", "Cook", None, 2.0]
    assert first["i2"]["Masts"] == '["a"]' and first["i2"]["masts_"] is None
    assert spark.read.parquet(f"{wide}/q2").columns == microdata.RECORD
