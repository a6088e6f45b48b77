"""Calibration of sampling weights to the margins of the sample (raking).

All interviews of one region and stratum get the same factor, so the rounds run
over the weight of these cells, not over interviews: Spark sums the cells, each
survey's few cells are fitted in one Python call, and the factors are joined back.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldstat.functions.columns import USABLE_STATUSES

ROUNDS = 100
TOLERANCE = 1e-6
WHITE_SPACE = " \t\n\x0b\f\r"
CELL = ["survey_id", "region", "stratum"]


def _fit_survey(cells: pd.DataFrame) -> pd.DataFrame:
    """Factor of each cell of one survey, and whether the regional targets were met."""
    start = cells["start"].to_numpy(float)
    sample = cells["sample"].to_numpy(float)
    interviewed = cells["interviews"].to_numpy() > 0

    def margin(column: str) -> tuple[np.ndarray, np.ndarray]:
        codes, _ = pd.factorize(cells[column], use_na_sentinel=False)
        wanted = np.bincount(codes, sample)
        wanted[np.bincount(codes, interviewed) == 0] = 0
        covered = wanted.sum()
        return codes, wanted * (sample.sum() / covered if covered else 0)

    margins = [margin("region"), margin("stratum")]
    weight, met = start.copy(), False
    for _ in range(ROUNDS):
        for codes, wanted in margins:
            total = np.bincount(codes, weight)
            weight *= np.divide(wanted, total, out=np.ones_like(total), where=total != 0)[codes]
        codes, wanted = margins[0]
        met = bool((np.abs(np.bincount(codes, weight) - wanted) <= TOLERANCE * wanted).all())
        if met:
            break
    factor = np.divide(weight, start, out=np.ones_like(start), where=start != 0)
    return cells[CELL].assign(factor=factor, converged=met)[interviewed]


def weight_calibration(interviews: DataFrame, assignments: DataFrame, units: DataFrame) -> DataFrame:
    """Weights of usable interviews that agree with the sample by region and by stratum.

    Only interviews whose assignment leads to a sample unit take part. A missing
    weight counts as 1; case and outer white space of regions and strata do not
    matter, and a missing region or stratum is a category of its own.
    """
    def category(name: str):
        return F.lower(F.btrim(F.col(name), F.lit(WHITE_SPACE)))

    sample = units.select(F.col("id").alias("sample_unit_id"), F.col("survey_id").alias("unit_survey"),
                          category("geo_level_1").alias("region"), category("stratum").alias("stratum"),
                          F.coalesce("sampling_weight", F.lit(1.0)).alias("weight"))
    leads = assignments.select(F.col("id").alias("assignment_id"), "sample_unit_id")
    rows = (interviews.where(F.col("status").isin(*USABLE_STATUSES))
            .select(F.col("id").alias("interview_id"), "survey_id", "assignment_id")
            .join(leads, "assignment_id").join(sample, "sample_unit_id"))

    none = F.lit(0.0)
    held = rows.groupBy(*CELL).agg(F.sum("weight").alias("start"), F.count(F.lit(1)).alias("interviews"))
    drawn = sample.groupBy(F.col("unit_survey").alias("survey_id"), "region", "stratum").agg(
        F.sum("weight").alias("sample"))
    cells = (held.withColumn("sample", none)
             .unionByName(drawn.withColumn("start", none).withColumn("interviews", F.lit(0).cast("bigint")))
             .groupBy(*CELL).agg(F.sum("start").alias("start"), F.sum("interviews").alias("interviews"),
                                 F.sum("sample").alias("sample")))
    factors = cells.groupBy("survey_id").applyInPandas(
        _fit_survey, "survey_id string, region string, stratum string, factor double, converged boolean")
    f = factors.select(*[F.col(c).alias(f"_{c}") for c in CELL], "factor", "converged")
    same_cell = F.lit(True)
    for c in CELL:
        same_cell = same_cell & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return rows.join(f, same_cell).select(
        "interview_id", "survey_id", F.col("weight").alias("initial_weight"),
        (F.col("weight") * F.col("factor")).alias("calibrated_weight"), "converged")
