"""Robust estimates of made-up document counts against a plain search in NumPy."""

import numpy as np
import pytest

from fieldstat.llm.robust_outliers import CUTOFF, VECTOR, outlier_distances, robust_estimates

SCHEMA = ("doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, n_capitals long, n_distinct long")


def counts(rng, n, first, lang, source, symbols, capitals, length):
    """Made-up counts of ``n`` documents of one kind."""
    for i in range(n):
        words = int(rng.integers(200, 900))
        chars = int(words * length * np.exp(rng.normal(0, 0.05)))
        yield (first + i, lang, source, words, chars, int(rng.poisson(symbols * chars)), int(rng.poisson(1)),
               int(rng.poisson(0.02 * words)), int(rng.poisson(capitals * chars)), int(words * rng.uniform(0.5, 0.6)))


def vectors(rows):
    words, chars, symbols, lines, repeated, capitals, distinct = np.array([r[3:] for r in rows], float).T
    return np.c_[np.log(chars / words), np.log1p(100 * symbols / chars), np.log1p(100 * capitals / chars),
                 np.sqrt(lines / words), np.sqrt(repeated / words), np.log(distinct) / np.log(words + 1)]


def plain_search(x, rng):
    """Determinant and distances of the best of many random starts, each followed until its half no longer changes."""
    least, best = np.diag([floor ** 2 for _, floor in VECTOR.values()]), None
    for _ in range(200):
        half = rng.choice(len(x), 8, replace=False)
        for _ in range(50):
            centre, shape = x[half].mean(0), np.cov(x[half].T, bias=True) / 0.55 + least
            distance = np.einsum("ij,jk,ik->i", x - centre, np.linalg.inv(shape), x - centre)
            nearer = np.sort(np.argsort(distance, kind="stable")[:(len(x) + 1) // 2])
            if np.array_equal(nearer, half):
                break
            half = nearer
        if best is None or np.linalg.det(shape) < best[0]:
            best = np.linalg.det(shape), distance
    return best


@pytest.mark.parametrize("bad", [0, 30, 130])
def test_verdicts_equal_a_plain_search(spark, bad):
    rng = np.random.default_rng(bad)
    rows = [*counts(rng, 300 - bad, 0, "en", None, 0.001, 0.03, 5), *counts(rng, bad, 1000, "en", None, 0.2, 0.4, 9)]
    other = [*counts(rng, 40, 2000, "fr", "s", 0.2, 0.4, 9), (3000, "fr", "s", 0, 0, 0, 0, 0, 0, 0), (3001, None, "s", 1, 1, 0, 0, 0, 0, 1)]
    found = {r.doc_id: r.distance for r in outlier_distances(spark.createDataFrame(rows + other, SCHEMA)).collect()}
    assert len(found) == len(rows) + len(other) and found[3000] is None and found[3001] == pytest.approx(0)
    x = vectors(rows)
    least, expected = plain_search(x, rng)
    own = np.array([found[r[0]] for r in rows])
    assert ((own > CUTOFF) == (expected > CUTOFF)).all()
    assert (own > CUTOFF).sum() == bad
    estimate = robust_estimates(spark.createDataFrame([("en", None, v.tolist()) for v in x],
                                                      "lang string, source string, x array<double>")).first()
    # Random starts may find another half of nearly the same determinant.
    assert -np.linalg.slogdet(np.reshape(estimate.inverse, (6, 6)))[1] <= np.log(least) + 0.1
    assert all(found[r[0]] <= CUTOFF for r in other[:40])      # ordinary in their own source
