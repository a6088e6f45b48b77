"""The whole warehouse over a small orchard survey, with expected rows worked out by hand."""

import datetime as dt
import hashlib
import os

import pytest

from fieldstat import jobs
from fieldstat.plans import publish
from fieldstat.plans.warehouse import Warehouse
from tests.fixture_data import GROWERS, LOAD, _row, survey_tables, write_tables


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_tables(spark, survey_tables(), str(tmp_path_factory.mktemp("survey")))


def rows(df):
    return [r.asDict() for r in df.collect()]


def table(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_answers_are_typed_labelled_and_masked(spark, root):
    expected = {(f"visit{k}", code, text, number, shown) for k, (_, watering, harvest, _, _) in enumerate(GROWERS, 1)
                for code, text, number, shown in [("grower", None, None, None), ("harvest", None, harvest, None),
                                                  ("watering", watering, None, watering.title())]}
    silver = jobs.silver_answer(spark, root)
    assert table(silver, "interview_id", "question_code", "value_text", "value_number", "choice_label") == expected


def test_frequencies_and_mode_effect(spark, root):
    # By phone: canal 1.0 and rain 3.5 of 4.5; on site: drip 3.5 and rain 4.0 of 7.5.
    found = {(r.modality, r.collection_service): (r.n_weighted, round(r.pct_weighted, 2))
             for r in jobs.mart_frequency_table(spark, root).collect()}
    assert found == {("Drip", "CAPI"): (3.5, 46.67), ("Rain", "CAPI"): (4.0, 53.33), ("Canal", "CATI"): (1.0, 22.22),
                     ("Rain", "CATI"): (3.5, 77.78)}
    effect = jobs.mart_mode_effect(spark, root).collect()
    assert [(r.modality, round(r.pct_capi, 2), round(r.pct_cati, 2), r.pct_cawi, round(r.spread_points, 2),
             r.modes_observed) for r in effect] == [("Rain", 53.33, 77.78, None, 24.44, 2)]


def test_harvest_over_all_services(spark, root):
    r = jobs.pooled_numeric_summary(spark, root).first()
    assert (r.question_code, r.n, r.mean, r.median, r.p25) == ("harvest", 5, 8.8, 7.5, 3.0)
    assert r.weighted_mean == pytest.approx(69.25 / 12)


def test_daily_curve(spark, root):
    # A visit every other day from the 12th to the 20th; the last week holds four of the five.
    found = jobs.daily_progress_curve(spark, root).orderBy("interview_date").collect()
    assert [(r.interview_date.day, r.usable, r.cumulative) for r in found] == [
        (12, 1, 1), (13, 0, 1), (14, 1, 2), (15, 0, 2), (16, 1, 3), (17, 0, 3), (18, 1, 4), (19, 0, 4), (20, 1, 5)]
    assert found[-1].rate7 == pytest.approx(4 / 7)
    assert {r.projected_end for r in found} == {dt.date(2026, 1, 20) + dt.timedelta(days=27)}    # 15 at 4/7 a day


def test_quota_is_counted_anew(spark, root):
    assert table(jobs.quota_achievement(spark, root), "target", "achieved", "is_full") == {(4, 2, False)}


def test_checks_allow_publication(spark, root):
    checks = rows(jobs.quality_checks(spark, root))
    assert len(checks) == 19 and not [c for c in checks if c["severity"] == "error" and not c["passed"]]
    assert jobs.quality_summary(spark, root).first().publishable


def test_reports_show_no_names(spark, root):
    reports = [jobs.report_scorecard, jobs.report_quality, jobs.report_progress, jobs.report_summary]
    shown = str([rows(report(spark, root, "ORCH07")) for report in reports])
    assert not [name for name, *_ in GROWERS if name in shown]
    with pytest.raises(ValueError):
        jobs.report_summary(spark, root, "ORCH08")


def test_new_files_are_seen_at_once(spark, tmp_path):
    tables = survey_tables()
    folder = write_tables(spark, tables, str(tmp_path / "growing"))
    assert Warehouse.of(spark, folder) is Warehouse.of(spark, folder)
    assert jobs.fact_interview(spark, folder).count() == 5
    tables["interviews"].append(tables["interviews"][0] | {"id": "visit6"})
    write_tables(spark, tables, folder)
    assert jobs.fact_interview(spark, folder).count() == 6


def test_default_runs_do_not_share_a_folder(spark, root):
    for _ in range(2):
        written = {r.table_name: r.rows_written for r in jobs.bronze_ingest(spark, root).collect()}
        assert (written["interviews"], written["answers"]) == (5, 15)


def _tree_digest(path):
    h = hashlib.sha256()
    for base, _, files in sorted(os.walk(path)):
        for f in sorted(files):
            with open(os.path.join(base, f), "rb") as fh:
                h.update(f.encode() + fh.read())
    return h.hexdigest()


def test_refresh_publishes_then_gate_keeps_previous_version(spark, root, tmp_path):
    out = str(tmp_path / "publish")
    first = {r.table_name: r for r in publish.warehouse_refresh(spark, root, out, run_id="run1").collect()}
    assert first["fact_interview"].rows == 5 and first["fact_interview"].published
    assert publish.current_version(spark, out) == "run1"
    again = {r.table_name: (r.rows, r.published)
             for r in publish.warehouse_refresh(spark, root, out, run_id="run2").collect()}
    assert again == {n: (r.rows, r.published) for n, r in first.items()}
    before = _tree_digest(os.path.join(out, "runs", "run2"))
    # a broken source: a later version of an interview with a score above 1 fails an error check
    tables = survey_tables()
    bad = tables["interviews"][0]
    tables["interviews"].append(_row("interviews", load=LOAD + dt.timedelta(days=1),
                                     batch="bronze_20260302T020000Z",
                                     **{**{k: v for k, v in bad.items() if not k.startswith("_")
                                           and k != "ingest_date"}, "quality_score": 1.5}))
    broken = write_tables(spark, tables, str(tmp_path / "broken"))
    third = {r.table_name: r.published for r in publish.warehouse_refresh(spark, broken, out, run_id="run3")
             .collect()}
    assert not any(third.values())
    assert publish.current_version(spark, out) == "run2"
    assert _tree_digest(os.path.join(out, "runs", "run2")) == before


def test_incremental_ingest_second_run_is_empty(spark, root, tmp_path):
    bronze = str(tmp_path / "bronze")
    first = {r.table_name: r for r in jobs.bronze_ingest(spark, root, bronze, LOAD + dt.timedelta(days=30))
             .collect()}
    assert first["answers"].rows_written == 15 and first["interviews"].rows_written == 5
    second = {r.table_name: r for r in jobs.bronze_ingest(spark, root, bronze, LOAD + dt.timedelta(days=31))
              .collect()}
    assert second["answers"].rows_written == 0 and second["paradata"].rows_written == 0
    assert second["answers"].watermark == first["answers"].watermark
    assert second["surveys"].rows_written == 1
    landed = spark.read.parquet(os.path.join(bronze, "answers.parquet"))
    assert landed.count() == 15
    assert jobs.fact_answer(spark, bronze).count() == 15
    assert jobs.fact_interview(spark, bronze).count() == 5


def test_streams_restart_without_double_counting(spark, root, tmp_path):
    work = str(tmp_path / "streams")
    first = sorted(rows(jobs.paradata_session_stream(spark, root, work)), key=lambda r: r["interview_id"])
    again = sorted(rows(jobs.paradata_session_stream(spark, root, work)), key=lambda r: r["interview_id"])
    batch = sorted(rows(jobs.silver_paradata_session(spark, root)), key=lambda r: r["interview_id"])
    assert first == again == batch
    copies = {r["table_name"]: (r["rows"], r["distinct_ids"])
              for r in rows(jobs.bronze_stream_ingest(spark, root, work))}
    copies_again = {r["table_name"]: (r["rows"], r["distinct_ids"])
                    for r in rows(jobs.bronze_stream_ingest(spark, root, work))}
    assert copies == copies_again == {"answers": (15, 15), "interviews": (5, 5), "paradata": (15, 15)}
