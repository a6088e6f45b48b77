"""Quality score of documents: a support vector machine on Naive Bayes features.

A text is the set of its words, marks and neighbouring pairs (n-gram indicators). Each indicator
is scaled by the log ratio of its frequency in good and in bad texts; a linear model with hinge
loss is fitted to the scaled indicators by dual coordinate descent. The model is a sorted list
of the n-grams that it was fitted to, with their weights; others weigh nothing. A score is their sum over the whole text, turned into a probability on texts that
the fit has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstat.llm.common import distinct, hashed_tokens, mixed, read_table, text_blocks

BLOCK_CHARS = 500_000   # text that is scored at a time
SAMPLE = 8_000          # labelled texts that the model is fitted to, at most
EPOCHS = 20
COST = 0.01
SMOOTHING = 1.0
THRESHOLD = 0.7
# Letters, digits and all characters beyond ASCII form words; other visible characters are marks.
_KINDS = np.array([1 if b > 127 or chr(b).isalnum() else 2 if 32 < b < 127 else 0 for b in range(256)], np.uint8)


def ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, 64-bit hash) of each word, mark and pair of neighbours, as often as they occur.

    Two equal neighbours are one common n-gram, three another, whatever the word.
    """
    doc, one = hashed_tokens(texts, _KINDS)
    same = one[:-1] == one[1:]
    pair = np.where(same, np.uint64(1), mixed(one[:-1] * np.uint64(3) + one[1:]))
    inside = doc[:-1] == doc[1:]
    run = same[:-1] & same[1:] & (doc[:-2] == doc[2:])
    return (np.concatenate([doc, doc[:-1][inside], doc[:-2][run]]),
            np.concatenate([one, pair[inside], np.full(run.sum(), 2, np.uint64)]))


@dataclass
class QualityModel:
    known: np.ndarray       # sorted hashes of the n-grams that have a weight
    weights: np.ndarray
    bias: float
    slope: float            # of the probability, by the margin
    offset: float

    def margins(self, texts: list[str | None]) -> np.ndarray:
        sums = np.full(len(texts), self.bias)
        for start, end in text_blocks(texts, BLOCK_CHARS) if len(self.known) else ():
            doc, found = ngrams(texts[start:end])
            at = np.minimum(np.searchsorted(self.known, found), len(self.known) - 1)
            hit = self.known[at] == found
            both = distinct(doc[hit] << 32 | at[hit])       # a text names each n-gram once
            sums[start:end] += np.bincount(both >> 32, self.weights[both & 0xFFFFFFFF], minlength=end - start)
        return sums

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.offset, -500, 500)))


def _descend(rows: list[np.ndarray], scale: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear model with hinge loss, by dual coordinate descent."""
    sign = np.where(good, 1.0, -1.0)
    norm = np.array([(scale[r] ** 2).sum() + 1 for r in rows])
    w, bias, dual = np.zeros(len(scale)), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            x = scale[rows[i]]
            gradient = sign[i] * (w[rows[i]] @ x + bias) - 1
            new = min(max(dual[i] - gradient / norm[i], 0.0), COST)
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                w[rows[i]] += step * x
                bias += step
                dual[i] = new
    return w * scale, bias


def _calibrate(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the margins of texts with known labels."""
    a, b = 1.0, 0.0
    n = good.sum()
    aim = np.where(good, (n + 1) / (n + 2), 1 / (len(good) - n + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * margin + b, -500, 500)))
        v, e = p * (1 - p) + 1e-9, aim - p
        hessian = np.array([[(v * margin ** 2).sum() + 1e-3, (v * margin).sum()], [(v * margin).sum(), v.sum() + 1e-3]])
        step = np.linalg.solve(hessian, [(e * margin).sum(), e.sum()])
        a, b = a + step[0], b + step[1]
        if abs(step).max() < 1e-6:
            break
    return max(a, 1e-6), b


def fit(labelled: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit to at most ``sample`` rows of ``labelled`` (doc_id, text, good: boolean), drawn by id.

    The n-grams of the sample are gathered in the driver; every fifth text serves to turn margins
    into probabilities. Without labels of both kinds every text scores the share of good ones.
    """
    size = labelled.count()
    chance = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000))
    drawn = labelled.where(F.col("good").isNotNull() & (chance < int(1_000_000 * min(1.0, sample / max(1, size)))))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"chance": batch["chance"], "good": batch["good"], "features": pd.Series(
                [distinct(ngrams([text])[1]).view(np.int64) for text in batch["text"]], batch.index, object)})

    found = drawn.select("text", "good", chance.alias("chance")).mapInPandas(
        features, "chance long, good boolean, features array<long>").toArrow()
    order = np.argsort(found["chance"].to_numpy(), kind="stable")
    good = found["good"].to_numpy().astype(bool)[order]
    if len(set(good.tolist())) < 2:
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.empty(0, np.uint64), np.empty(0), 0.0, 1.0, float(np.log(share / (1 - share))))
    parts = [part for part in found["features"].chunks if len(part)]
    del found
    names = distinct(np.concatenate([distinct(part.flatten().to_numpy().view(np.uint64)) for part in parts]))
    rows = []
    while parts:    # each part is let go once its n-grams are numbered
        part = parts.pop(0)
        places = np.searchsorted(names, part.flatten().to_numpy().view(np.uint64)).astype(np.int32)
        rows += np.split(places, (part.offsets.to_numpy() - part.offsets[0].as_py())[1:-1])
    rows = [rows[i] for i in order]
    known = np.arange(len(rows)) % 5 > 0
    counts = np.full((2, len(names)), SMOOTHING)
    for row, side, learnt in zip(rows, good, known, strict=True):
        if learnt:
            counts[int(side), row] += 1     # a text names each n-gram once
    totals = counts.sum(axis=1)
    ratio = np.log(counts[1] / counts[0]) - np.log(totals[1] / totals[0])
    del counts
    weights, bias = _descend([r for r, k in zip(rows, known, strict=True) if k], ratio, good[known])
    used = weights != 0
    model = QualityModel(names[used], weights[used], bias, 1.0, 0.0)
    margin = np.array([weights[r].sum() + bias for r, k in zip(rows, known, strict=True) if not k])
    model.slope, model.offset = _calibrate(margin, good[~known])
    return model


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """Probability that a text is good, from 0 to 1; an empty or null text has only the bias."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.tolist()))

    return score(text)


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``docs`` with a quality label, once per id; ids with labels of both kinds have none."""
    known = labels.groupBy("doc_id").agg(F.min("quality").alias("low"), F.max("quality").alias("high")) \
        .where("low = high").select("doc_id", (F.col("low") == 1).alias("good"))
    return docs.select("doc_id", "text").join(known, "doc_id")


def held_out(key: str = "doc_id") -> Column:
    """The quarter of the ids whose labels are kept for tests."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % 4 == 2


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the test quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out())
    scored = docs.select("doc_id", held_out().alias("held_out"),
                         quality_score(fit(labelled_documents(docs, labels))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
