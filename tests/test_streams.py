"""Streams over folders that receive a second load between two runs on the same checkpoint.

The interviews and events are made up for the test.
"""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from fieldstat import jobs
from fieldstat.sources.contracts import CONTRACTS
from tests.fixture_data import _arrow_schema, _row

L1, B1 = dt.datetime(2026, 3, 1, 2), "bronze_20260301T020000Z"
L2, B2 = dt.datetime(2026, 3, 2, 2), "bronze_20260302T020000Z"
T = dt.datetime(2026, 2, 27, 9)


def land(spark, root, table, rows, part):
    folder = os.path.join(root, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    pdf = spark.createDataFrame(rows, CONTRACTS[table].schema).toPandas()
    pq.write_table(pa.Table.from_pandas(pdf, preserve_index=False, schema=_arrow_schema(CONTRACTS[table].schema)),
                   os.path.join(folder, f"part-{part}.parquet"))


def interview(load, batch, iid, status, uuid, created, survey="s1"):
    return _row("interviews", load=load, batch=batch, id=iid, survey_id=survey, questionnaire_id="q",
                collection_service="CAPI", status=status, client_uuid=uuid, started_at=T, created_at=created,
                updated_at=load)


def event(load, batch, eid, iid, kind, at):
    return _row("paradata", load=load, batch=batch, id=eid, interview_id=iid, event_type=kind,
                question_code="q1", occurred_at=at, duration_ms=100)


def test_second_load_is_merged_once(spark, tmp_path):
    root, work = str(tmp_path / "landing"), str(tmp_path / "work")
    land(spark, root, "interviews", [interview(L1, B1, "i1", "in_progress", "u1", T),
                                     interview(L1, B1, "i2", "completed", "u2", T)], 0)
    land(spark, root, "paradata", [event(L1, B1, "e1", "i1", "answer_saved", T),
                                   event(L1, B1, "e2", "i1", "answer_changed", T + dt.timedelta(hours=1))], 0)
    first = {r.id: r.status for r in jobs.interview_current_merge(spark, root, work).collect()}
    assert first == {"i1": "in_progress", "i2": "completed"}
    # second load: i1 moves on, a late load re-sends an older state of i2, a resent interview reuses u1,
    # and events arrive late (before the cursor) or twice
    land(spark, root, "interviews", [interview(L2, B2, "i1", "submitted", "u1", T),
                                     interview(L2, B2, "i3", "completed", "u1", T + dt.timedelta(minutes=5))], 1)
    land(spark, root, "interviews", [interview(L1 - dt.timedelta(days=1), "bronze_20260228T020000Z", "i2",
                                               "in_progress", "u2", T)], 2)
    land(spark, root, "paradata", [event(L2, B2, "e3", "i1", "answer_saved", T - dt.timedelta(hours=1)),
                                   event(L2, B2, "e2", "i1", "answer_changed", T + dt.timedelta(hours=1))], 1)
    merged = {r.id: (r.status, r._batch_id) for r in jobs.interview_current_merge(spark, root, work).collect()}
    assert merged == {"i1": ("submitted", B2), "i2": ("completed", B1), "i3": ("completed", B2)}
    starts = {r.client_uuid: (r.kept_id, r.ids, r.duplicate)
              for r in jobs.idempotent_interview_start(spark, root, work).collect()}
    assert starts == {"u1": ("i1", 2, True), "u2": ("i2", 1, False)}
    sessions = {r.interview_id: (r.event_count, r.change_count, r.save_count)
                for r in jobs.paradata_session_stream(spark, root, work).collect()}
    assert sessions == {"i1": (3, 1, 2)}
    late = {r.id: (r.is_late, r.first_loaded_at) for r in jobs.late_paradata_events(spark, root, work).collect()}
    assert late == {"e1": (False, L1), "e2": (False, L1), "e3": (True, L2)}
    again = {r.table_name: r.rows for r in jobs.bronze_stream_ingest(spark, root, work).collect()}
    assert again["interviews"] == 5 and again["paradata"] == 4
    rate = {(r.survey_id, r.day): r.usable7 for r in jobs.rolling_usable_rate(spark, root, work).collect()}
    assert rate[("s1", T.date())] == 3 and rate[("s1", T.date() + dt.timedelta(days=6))] == 3
    assert ("s1", T.date() + dt.timedelta(days=7)) not in rate


def test_derived_tables_take_back_what_changed(spark, tmp_path):
    """Five loads change days, surveys, statuses and events; each result equals a full count of the current rows."""
    root, work = str(tmp_path / "landing"), str(tmp_path / "work")
    day = dt.timedelta(days=1)
    for k in range(5):
        load, batch = L1 + k * day, f"bronze_2026030{k + 1}T020000Z"
        visits = [interview(load, batch, f"i{j}", "completed" if (j + k) % 3 else "rejected", f"u{j}", T, f"s{(j * k) % 2}")
                  | {"started_at": T + (j * k % 4) * day} for j in range(k, 8)]
        land(spark, root, "interviews", visits, k)
        # The event e1 moves from one interview to another; the first one is then left without any.
        land(spark, root, "paradata", [event(load, batch, f"e{j}", f"i{j if j > 1 else 10 + k}", "answer_saved" if j % 2 else "answer_changed",
                                             T + k * day) for j in range(1, 6 - k % 2)], k)
        rates = {(r.survey_id, r.day): r.usable7 for r in jobs.rolling_usable_rate(spark, root, work).collect()}
        current = jobs.interview_current_merge(spark, root, work).count()
        assert current == 8
        fresh = jobs.rolling_usable_rate(spark, root, f"{work}-{k}").collect()
        assert rates == {(r.survey_id, r.day): r.usable7 for r in fresh} and rates
        sessions = {tuple(r) for r in jobs.paradata_session_stream(spark, root, work).collect()}
        assert sessions == {tuple(r) for r in jobs.silver_paradata_session(spark, root).collect()}
        assert {s for s in (r[0] for r in sessions) if len(s) > 2} == {f"i{10 + k}"}
    kinds = os.listdir(f"{work}/interviews_current")
    assert "kind=base" in kinds     # the changes were folded on the way


def test_sketches_forget_interviewers_who_moved(spark, tmp_path):
    root, work = str(tmp_path / "landing"), str(tmp_path / "work")
    day = dt.timedelta(days=1)
    visit = lambda load, batch, i, who, at, survey="s1": interview(load, batch, f"i{i}", "completed", f"u{i}", T, survey) \
        | {"enumerator_id": who, "started_at": at}
    land(spark, root, "interviews", [visit(L1, B1, i, f"p{i % 7}", T + i % 2 * day) for i in range(20)]
         + [visit(L1, B1, 20, "p9", T + 2 * day), visit(L1, B1, 21, None, T), visit(L1, B1, 22, "p1", None),
            visit(L1, B1, 23, "p1", T, None)], 0)
    read = lambda period: {(r.survey_id, r.period_start): (r.active_days, r.interviewers)
                           for r in jobs.active_interviewers_by_period(spark, root, work, period).collect()}
    month = T.date().replace(day=1)
    assert read("month") == {("s1", month): (2, 7), ("s1", dt.date(2026, 3, 1)): (1, 1), (None, month): (1, 1)}
    # The only interview of p9 was held by p1, a day earlier; nobody is left on its former day.
    land(spark, root, "interviews", [visit(L2, B2, 20, "p1", T + day)], 1)
    assert read("month") == {("s1", month): (2, 7), (None, month): (1, 1)}
    assert read("year") == {("s1", dt.date(2026, 1, 1)): (2, 7), (None, dt.date(2026, 1, 1)): (1, 1)}


def test_events_sent_again_count_once(spark, tmp_path):
    """Loads arrive out of order and repeat old events; each run equals a plain loop over all rows."""
    root, work = str(tmp_path / "landing"), str(tmp_path / "work")
    hour, rows = dt.timedelta(hours=1), []
    for k, at in enumerate([1, 3, 2, 5, 4]):
        load, batch = L1 + at * 24 * hour, f"bronze_2026030{at}T020000Z"
        own = [event(load, batch, f"e{j}", f"i{k}", "answer_saved", None if j % 5 == 4 else T + (7 * j + k) % 11 * hour)
               for j in range(k * 2 % 5, 6 + k)]
        land(spark, root, "paradata", own, k)
        rows += own
        expected = {}
        for r in sorted(rows, key=lambda r: r["_ingested_at"]):
            known = [o["occurred_at"] for o in rows if o["_ingested_at"] < r["_ingested_at"] and o["occurred_at"]]
            late = r["occurred_at"] is None or bool(known) and r["occurred_at"] <= max(known)
            expected.setdefault(r["id"], (r["interview_id"], r["_ingested_at"], late))
        found = jobs.late_paradata_events(spark, root, work).collect()
        assert {r.id: (r.interview_id, r.first_loaded_at, r.is_late) for r in found} == expected
        assert len(found) == len(expected)
