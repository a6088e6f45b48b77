"""Checks of the raw answers that offline devices send.

A device sends documents: interviews with their answers as typed text. Each document gets its survey's
published questionnaire, so all questions lie beside its answers and no answer is shuffled alone. The answers are then
checked in their order, because a constraint may name other questions: it sees what the document's
earlier answers held, as far as they were accepted. That is one fold over the document's list.

All functions take batch or streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldstat.functions.rules import TYPES, Value, compile_rule, sql_string
from fieldstat.plans.rules import KINDS, compile_texts, rule_texts

DEVICE_SERVICE = "CAPI"     # what a document without a service was collected by

_TRIMMED = "trim(BOTH ' \\t\\n\\r\\f' FROM a.value)"
_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_DAY, _TIME = "[0-9]{4}-[0-9]{2}-[0-9]{2}", "[0-9]{2}:[0-9]{2}(:[0-9]{2})?"


def questionnaires_by_survey(versions: DataFrame, design: DataFrame, choices: DataFrame) -> DataFrame:
    """(survey_id, questionnaire_id, questions): the published version of each survey, as a map from code to question.

    Of several questions with one code, the first in the questionnaire counts.
    """
    lists = choices.groupBy("choice_list_id").agg(
        F.collect_set("code").alias("codes"), F.collect_set(F.when(F.col("is_exclusive"), F.col("code"))).alias("exclusive"))
    first = Window.partitionBy("questionnaire_id", "code").orderBy(F.col("order_index").asc_nulls_last(), "id")
    questions = design.where("code IS NOT NULL").withColumn("_r", F.row_number().over(first)).where("_r = 1").join(lists, "choice_list_id", "left")
    one = F.struct("code", F.struct(
        "type", "is_required", "min_value", "max_value", "constraint_expr", "allow_other",
        F.from_json("only_services", "array<string>").alias("services"),
        *[F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in ("codes", "exclusive")]))
    maps = questions.groupBy("questionnaire_id").agg(F.map_from_entries(F.collect_list(one)).alias("questions"))
    current = versions.where("current_id IS NOT NULL").select("survey_id", F.col("current_id").alias("questionnaire_id"))
    return current.join(maps, "questionnaire_id", "left")


def device_documents(batches: DataFrame) -> DataFrame:
    """One row per interview in ``batches``: document counts from 1; the service is in upper case.

    A batch without interviews keeps one row, whose document is null.
    """
    docs = batches.select(F.col("id").alias("batch_id"), "survey_id", "device_id", "enumerator_id", "app_version", "received_at",
                          F.posexplode_outer("interviews").alias("document", "i"))
    service = F.upper(F.coalesce("collection_service", F.lit(DEVICE_SERVICE)))
    return docs.withColumn("document", F.col("document") + 1).select(
        "*", "i.*").drop("i").withColumn("collection_service", service)


def _sent(kind: str) -> str:
    """SQL of what an answer holds as a rule value; ``b`` is a typed answer."""
    return {"num": "b.number", "arr": "b.codes", "dat": "b.moment",
            "txt": "CASE WHEN b.number IS NULL AND b.codes IS NULL AND b.moment IS NULL AND NOT b.empty "
                   "THEN b.value END"}[kind]


def checked_answers(documents: DataFrame, questionnaires: DataFrame, design: DataFrame) -> DataFrame:
    """Add ``checked`` to ``documents``: every answer with its verdict and typed slots, in the order sent.

    ``design`` supplies the constraint texts, which are compiled once. A document of a survey without a
    published questionnaire has only unknown questions.
    """
    trees, codes = compile_texts(rule_texts(design, "constraint_expr"))
    others = [c for c in codes if c != "value"]
    slot = lambda i, kind: f"v{i}_{kind}"
    own = Value(**{k: _sent(k) for k in KINDS})

    def lookup(name: str) -> Value | None:
        if name == "value":
            return own
        return Value(**{k: f"s.{slot(others.index(name), k)}" for k in KINDS}) if name in others else None

    typed = f"""transform(coalesce(answers, array()), a -> named_struct('question_code', a.question_code, 'value', a.value,
        'q', questions[a.question_code], 'empty', a.value IS NULL OR a.value IN ('', '[]')))"""
    # Every kind of question reads the text its own way.
    joined = f"""concat(CASE WHEN a.value RLIKE '^{_TIME}$' THEN '1900-01-01 ' ELSE '' END, replace(a.value, 'T', ' '))"""
    parsed = f"""transform(answers, a -> named_struct('question_code', a.question_code, 'value', a.value, 'q', a.q, 'empty', a.empty,
        'number', CASE WHEN a.q.type IN ('integer', 'decimal', 'scale') AND NOT a.empty AND {_TRIMMED} RLIKE '{_NUMBER}'
                       THEN try_cast({_TRIMMED} AS DOUBLE) END,
        'moment', CASE WHEN a.q.type IN ('date', 'time') AND a.value RLIKE '^({_DAY}|{_TIME}|{_DAY}[T ]{_TIME})$'
                       THEN try_cast({joined} AS TIMESTAMP_NTZ) END,
        'codes', CASE WHEN a.q.type = 'multi_choice' AND NOT a.empty THEN
                      CASE WHEN json_array_length(a.value) IS NULL THEN array(a.value) ELSE from_json(a.value, 'array<string>') END END,
        'point', CASE WHEN a.q.type = 'geopoint' THEN
                      get_json_object(a.value, '$.lat') || ',' || get_json_object(a.value, '$.lon') END))"""
    constraint = " ".join(f"WHEN {sql_string(t)} THEN {compile_rule(t, lookup).truthy()}" for t in trees)
    holds = f"CASE b.q.constraint_expr {constraint} END" if trees else "TRUE"
    given = "coalesce(b.codes, array(b.value))"
    reason = f"""CASE
        WHEN b.q IS NULL OR coalesce(size(b.q.services) > 0 AND NOT array_contains(b.q.services, collection_service), FALSE)
          THEN 'unknown_question'
        WHEN b.empty THEN CASE WHEN b.q.is_required THEN 'required' END
        WHEN b.q.type IN ('single_choice', 'multi_choice') AND NOT coalesce(b.q.allow_other, FALSE)
             AND size(array_except({given}, b.q.codes)) > 0 THEN 'unknown_modality'
        WHEN b.q.type = 'multi_choice' AND arrays_overlap(b.codes, b.q.exclusive) AND size(array_distinct(b.codes)) > 1
             THEN 'exclusive'
        WHEN b.q.type IN ('integer', 'decimal', 'scale') AND b.number IS NULL THEN 'numeric_expected'
        WHEN b.number < b.q.min_value THEN 'below_min'
        WHEN b.number > b.q.max_value THEN 'above_max'
        WHEN coalesce(NOT ({holds}), FALSE) THEN 'constraint'
        WHEN b.q.type = 'integer' AND b.number <> floor(b.number) THEN 'integer_expected'
        WHEN b.q.type IN ('date', 'time') AND b.moment IS NULL THEN 'date_expected'
        WHEN b.q.type = 'geopoint' AND b.point IS NULL THEN 'point_expected' END"""
    # The state of the fold: the verdicts so far, and the accepted value of each question that a constraint names.
    start = ", ".join(["'reasons', CAST(array() AS ARRAY<STRING>)",
                       *[f"'{slot(i, k)}', CAST(NULL AS {TYPES[k]})" for i in range(len(others)) for k in KINDS]])
    taken = ", ".join(["'reasons', concat(r.s.reasons, array(r.reason))",
                       *[f"'{slot(i, k)}', CASE WHEN r.reason IS NULL AND r.b.question_code = {sql_string(c)} "
                         f"THEN {_sent(k).replace('b.', 'r.b.')} ELSE r.s.{slot(i, k)} END"
                         for i, c in enumerate(others) for k in KINDS]])
    step = f"transform(array(named_struct('s', s, 'b', b, 'reason', {reason})), r -> named_struct({taken}))[0]"
    fold = f"aggregate(answers, named_struct({start}), (s, b) -> {step}, s -> s.reasons)"
    verdicts = """transform(answers, (b, i) -> named_struct('question_code', b.question_code, 'accepted', reasons[i] IS NULL,
        'reason', reasons[i], 'ok', reasons[i] IS NULL AND NOT b.empty, 'b', b))"""
    slots = """transform(answers, r -> named_struct('question_code', r.question_code, 'accepted', r.accepted, 'reason', r.reason,
        'value_text', CASE WHEN r.ok THEN coalesce(array_join(r.b.codes, ' '), r.b.point, r.b.value) END,
        'value_number', CASE WHEN r.ok THEN r.b.number END, 'value_date', CASE WHEN r.ok THEN r.b.moment END,
        'codes', CASE WHEN r.ok THEN r.b.codes END))"""
    # Most documents can belong to one survey: they are dealt out one by one, and the questionnaires go to every task.
    rows = documents.repartition("batch_id", "document").join(F.broadcast(questionnaires), "survey_id", "left")
    for text in (typed, parsed):
        rows = rows.withColumn("answers", F.expr(text))
    rows = rows.withColumn("reasons", F.expr(fold))
    return rows.withColumn("answers", F.expr(verdicts)).withColumn("checked", F.expr(slots)) \
        .drop("answers", "reasons", "questions")


def answer_batch_report(checked: DataFrame) -> DataFrame:
    """One row per answer of every document, accepted or rejected with the reason; position counts from 1."""
    # An inner explode would first filter on the size of the list and check all answers again for it.
    rows = checked.select("batch_id", "document", "client_uuid", F.posexplode_outer("checked").alias("position", "a"))
    return rows.where("position IS NOT NULL").select("batch_id", "document", (F.col("position") + 1).alias("position"), "client_uuid", "a.*")
