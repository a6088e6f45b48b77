"""Two-way tables, weight calibration and numbered lists on small built rows."""

import pytest
from pyspark.sql import functions as F

from fieldstat.operators.positions import with_position
from fieldstat.plans import calibration, tabulations

FACTS = ("survey_id string, interview_id string, question_code string, analysis_role string, repeat_index bigint, "
         "value_label string, value_number double, sampling_weight double, is_usable boolean")


@pytest.fixture(scope="module")
def facts(spark):
    # Made up for this test: three usable interviews about bread, one unusable.
    return spark.createDataFrame([
        ("s", "i1", "crust", "dimension", 0, "dark", None, 2.0, True),
        ("s", "i1", "Flour", "dimension", None, "rye", None, 2.0, True),
        ("s", "i1", "loaves", "mesure", 0, None, 4.0, 2.0, True),
        ("s", "i2", "crust", "dimension", 0, None, None, 1.0, True),
        ("s", "i2", "Flour", "dimension", 0, "rye", None, 1.0, True),
        ("s", "i2", "loaves", "mesure", 0, None, 1.0, 1.0, True),
        ("s", "i3", "crust", "dimension", 0, "dark", None, 1.0, True),
        ("s", "i3", "crust", "dimension", 1, "pale", None, 1.0, True),
        ("s", "i3", "loaves", "mesure", 0, None, None, 1.0, True),
        ("s", "i4", "crust", "dimension", 0, "dark", None, 9.0, False),
        ("s", "i4", "Flour", "dimension", 0, "oat", None, 9.0, False),
    ], FACTS)


def test_pairs_of_questions(facts):
    rows = {(r.row_question, r.row_modality, r.column_question, r.column_modality):
            (r.n_raw, r.n_weighted, r.pct_row, r.pct_column, r.pct_total)
            for r in tabulations.cross_tabulation(facts).collect()}
    assert rows == {
        ("Flour", "rye", "crust", "dark"): (1, 2.0, pytest.approx(200 / 3), 100.0, pytest.approx(200 / 3)),
        ("Flour", "rye", "crust", "Non renseigne"): (1, 1.0, pytest.approx(100 / 3), 100.0, pytest.approx(100 / 3)),
    }


def test_numbers_within_categories(facts):
    rows = {(r.dimension_code, r.modality): (r.measure_code, r.n, r["mean"], r.weighted_mean, r.std_dev)
            for r in tabulations.measure_by_dimension(facts).collect()}
    assert rows == {
        ("Flour", "rye"): ("loaves", 2, 2.5, 3.0, pytest.approx(4.5 ** 0.5)),
        ("crust", "dark"): ("loaves", 1, 4.0, 4.0, None),
        ("crust", "Non renseigne"): ("loaves", 1, 1.0, 1.0, None),
    }


def _calibrated(spark, units, interviews):
    unit_rows = spark.createDataFrame(
        units, "id string, survey_id string, geo_level_1 string, stratum string, sampling_weight double")
    held = spark.createDataFrame(interviews, "id string, survey_id string, assignment_id string, status string")
    leads = unit_rows.select(F.concat(F.lit("a-"), "id").alias("id"), F.col("id").alias("sample_unit_id"))
    return {r.interview_id: r for r in calibration.weight_calibration(held, leads, unit_rows).collect()}


def test_calibrated_weights_meet_both_margins(spark):
    regions, strata = ["North", " north ", None], ["town", "TOWN", "farm"]
    units = [(f"u{k}", "s", regions[k % 3], strata[k // 3 % 3], None if k % 5 == 0 else 1.0 + k % 4)
             for k in range(90)]
    interviews = [(f"i{k}", "s", f"a-u{k}", "completed") for k in range(0, 90, 2)]
    interviews += [("lost", "s", "a-missing", "completed"), ("draft", "s", "a-u1", "draft")]
    got = _calibrated(spark, units, interviews)
    assert set(got) == {f"i{k}" for k in range(0, 90, 2)} and all(r.converged for r in got.values())
    weight = {u[0]: u[4] or 1.0 for u in units}
    for column in (2, 3):
        wanted, reached = {}, {}
        for u in units:
            name = u[column] and u[column].strip().lower()
            wanted[name] = wanted.get(name, 0) + weight[u[0]]
            if f"i{u[0][1:]}" in got:
                reached[name] = reached.get(name, 0) + got[f"i{u[0][1:]}"].calibrated_weight
        assert reached == pytest.approx(wanted, rel=1e-5)


def test_margins_that_contradict_each_other_do_not_converge(spark):
    units = [("u1", "s", "n", "t", 1.0), ("u2", "s", "m", "f", 3.0), ("u3", "s", "n", "f", 5.0)]
    got = _calibrated(spark, units, [("i1", "s", "a-u1", "validated"), ("i2", "s", "a-u2", "validated")])
    assert not any(r.converged for r in got.values())
    assert got["i1"].initial_weight == 1.0


def test_positions_have_no_gaps(spark):
    rows = spark.range(5000).select(F.col("id"), (F.col("id") * 7919 % 100).alias("k")).repartition(7)
    got = with_position(rows, [F.col("k").desc(), F.col("id")]).collect()
    expected = sorted(((-r.k, r.id) for r in got))
    assert [(-r.k, r.id) for r in sorted(got, key=lambda r: r.position)] == expected
    assert sorted(r.position for r in got) == list(range(1, 5001))
    assert with_position(rows.where("id < 0"), [F.col("id")]).count() == 0
