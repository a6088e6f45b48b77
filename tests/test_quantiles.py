"""Exact quantiles and other results that used to gather a whole group, on rows built by the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from fieldstat.operators.quantiles import exact_quantiles
from fieldstat.plans.measures import modality_shares
from fieldstat.plans.scoring import plain_decimal


def test_quantiles_equal_those_of_sorted_lists(spark):
    luck = random.Random(4)
    rows = [(luck.choice(["a", "b", None]), luck.choice([round(luck.gauss(50, 20), 1), 7.0, None])) for _ in range(3000)]
    rows += [("one", 3.5), ("two", 1.0), ("two", 4.0), ("none", None)]
    shares = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    got = exact_quantiles(spark.createDataFrame(rows, "k string, v double").repartition(7), ["k"], "v", shares)
    found = {r[0]: list(r)[1:] for r in got.collect()}
    assert set(found) == {"a", "b", None, "one", "two"}
    for key, values in found.items():
        assert np.allclose(values, np.quantile([v for k, v in rows if k == key and v is not None], shares), rtol=0, atol=1e-12)


def test_shares_of_many_labels(spark):
    rows = [(None, "q", str(i % 7) if i % 7 else None, 1, 2.0) for i in range(70)] + [("s", "q", "x", 1, 0.0), ("s", "q", "y", 0, 1.0)]
    facts = spark.createDataFrame(rows, "survey_id string, question_code string, value_label string, "
                                        "answered_count int, sampling_weight double")
    got = {(r.survey_id, r.value_label): (r.answered, r.share_weighted, r.share_raw) for r in modality_shares(facts).collect()}
    assert got == {(None, str(i) if i else None): (10, 1 / 7, 1 / 7) for i in range(7)} | {("s", "x"): (1, None, 1.0)}


def test_numbers_without_exponent(spark):
    numbers = {12500000.5: "12500000.5", 0.0005: "0.0005", 30.0: "30.0", -1e7: "-10000000.0", 0.1: "0.1", 1e-9: "0.000000001",
               123456789012345.0: "123456789012345.0", 0.0: "0.0"}
    df = spark.createDataFrame([(n,) for n in numbers] + [(None,)], "n double")
    assert dict(df.select("n", plain_decimal(F.col("n"))).collect()) == numbers | {None: None}
