"""A small survey built by the tests: every table, written as Parquet below a folder.

The people, names and answers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from fieldstat.sources.contracts import CONTRACTS

LOAD = dt.datetime(2026, 3, 1, 2, 0, 0)
BATCH = "bronze_20260301T020000Z"


def _row(table: str, load: dt.datetime = LOAD, batch: str = BATCH, **values) -> dict:
    row = {f: None for f in CONTRACTS[table].schema.fieldNames()}
    row.update(_ingested_at=load, _batch_id=batch, _source_system="test", ingest_date=load.date())
    row.update(values)
    return row


def label(fr: str, en: str | None = None) -> str:
    d = {"fr": fr}
    if en:
        d["en"] = en
    return json.dumps(d)


GROWERS = [     # name, watering, harvest in tonnes, sampling weight, service
    ("Lindqvist", "drip", 12.5, 1.5, "CAPI"), ("Okello", "rain", 3.0, 4.0, "CAPI"), ("Marek", "drip", 7.5, 2.0, "CAPI"),
    ("Haldane", "canal", 20.0, 1.0, "CATI"), ("Tupa", "rain", 1.0, 3.5, "CATI")]


def _questions() -> list[dict]:
    """First version: rules and calculations. Second version: what the growers answered."""
    def question(qid, section, code, kind, order, **more):
        return _row("questions", id=qid, section_id=section, code=code, type=kind, order_index=order,
                    label=label(code.replace("_", " ").capitalize()),
                    **{"is_required": False, "allow_other": False, "is_pii": False} | more)

    return [
        question("q1", "old", "trees", "integer", 1, is_required=True, min_value=0.0, max_value=120.0,
                 analysis_role="mesure"),
        question("q2", "old", "fenced", "single_choice", 2, is_required=True, relevance="trees >= 18",
                 choice_list_id="yes_no", analysis_role="dimension"),
        question("q3", "old", "harvest", "decimal", 3, constraint_expr="value >= 0", analysis_role="mesure",
                 constraint_message=label("No harvest weighs less than nothing.")),
        question("q4", "old", "harvest_of_decade", "calculate", 4, calculation="harvest * 10", analysis_role="mesure"),
        question("q5", "new", "grower", "text", 1, is_pii=True),
        question("q6", "new", "watering", "single_choice", 2, is_required=True, choice_list_id="watering",
                 analysis_role="dimension"),
        question("q7", "new", "harvest", "decimal", 3, analysis_role="mesure")]


def survey_tables() -> dict[str, list[dict]]:
    """An orchard survey with two questionnaire versions; five growers answered the second one."""
    t: dict[str, list[dict]] = {name: [] for name in CONTRACTS}
    t["surveys"] = [_row("surveys", id="orchards", org_id="coop", code="ORCH07", title="Orchards", status="active",
                         collection_services='["CAPI","CATI"]', target_sample=20, start_date=dt.date(2026, 1, 5),
                         end_date=dt.date(2026, 5, 5), default_language="fr", languages='["fr"]')]
    for version, (qn, section, status) in enumerate([("first", "old", "archived"), ("second", "new", "published")], 1):
        t["questionnaires"].append(_row("questionnaires", id=qn, survey_id="orchards", version=version, status=status,
                                        schema_hash=f"{version}" * 32))
        t["sections"].append(_row("sections", id=section, questionnaire_id=qn, code="MAIN", label=label("Main"),
                                  order_index=1, is_repeatable=False))
    t["questions"] = _questions()
    for list_id, codes in {"yes_no": ["oui", "non"], "watering": ["drip", "rain", "canal"]}.items():
        t["choices"] += [_row("choices", id=f"{list_id}-{c}", choice_list_id=list_id, code=c, label=label(c.title()),
                              order_index=n, is_exclusive=False) for n, c in enumerate(codes, 1)]
    t["enumerators"] = [_row("enumerators", id="p-vera", user_id="vera", matricule="ENQ777", base_zone="North",
                             daily_capacity=3, certified_services="[]", training_completed=True, status="active",
                             hired_at=dt.date(2024, 6, 1))]
    t["quotas"] = [_row("quotas", id="rainfed", survey_id="orchards", label="Rain-fed", dimensions='{"watering": "rain"}',
                        target=4, achieved=1, is_blocking=True)]
    planned = dt.datetime(2026, 1, 6)
    for k, (name, watering, harvest, weight, service) in enumerate(GROWERS, 1):
        visit = dt.datetime(2026, 1, 10 + 2 * k, 14, 30)
        unit, interview = f"plot{k}", f"visit{k}"
        t["sample_units"].append(_row("sample_units", id=unit, survey_id="orchards", code=unit.upper(), contact_name=name,
                                      geo_level_1="North", stratum="rural", sampling_weight=weight, created_at=planned))
        t["assignments"].append(_row("assignments", id=f"task{k}", survey_id="orchards", sample_unit_id=unit,
                                     enumerator_id="vera", collection_service=service, status="done", attempts=1,
                                     created_at=planned, updated_at=visit))
        t["interviews"].append(_row(
            "interviews", id=interview, survey_id="orchards", questionnaire_id="second", assignment_id=f"task{k}",
            enumerator_id="vera", collection_service=service, status="validated", language="fr", started_at=visit,
            ended_at=visit + dt.timedelta(minutes=25), duration_seconds=1500, latitude=59.3, longitude=17.9,
            quality_score=0.8, quality_flags="[]", client_uuid=f"tablet-{k}", created_at=visit, updated_at=visit))
        for code, kind, slot in [("grower", "text", {"value_text": name}),
                                 ("watering", "single_choice", {"value_text": watering}),
                                 ("harvest", "decimal", {"value_number": harvest})]:
            key = dict(interview_id=interview, question_code=code)
            t["answers"].append(_row("answers", id=f"{interview}-{code}", question_type=kind, repeat_index=0,
                                     answered_at=visit, **key, **slot))
            t["paradata"].append(_row("paradata", id=f"{interview}-{code}-saved", event_type="answer_saved",
                                      occurred_at=visit, duration_ms=700, **key))
    return t


def write_tables(spark, tables: dict[str, list[dict]], folder: str) -> str:
    """Write each table as ``<folder>/<table>.parquet`` (one file per table)."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(folder, exist_ok=True)
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, _arrow_schema(CONTRACTS[name].schema))
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder


def _arrow_schema(schema):
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema)
