"""Quality rules: documents whose statistics are far from those of their language and source.

For every language and source the minimum covariance determinant gives a centre and
covariance that outliers cannot pull: it looks for the half of the documents that lies closest
together, which is the half whose covariance has the smallest determinant. Each step measures all
documents by their Mahalanobis distance, keeps the nearer half and estimates anew, which makes the
determinant smaller. The search begins from several starts; after two steps a group goes on from the best of them until
its determinant no longer falls. Steps are aggregates over thin rows, so a source may hold any share of the
corpus. A document is rejected if its distance to the final estimate is beyond what normal data
would ever show.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstat.llm.common import (distinct, hashed_tokens, mixed, read_table, text_blocks, write_and_read,
                                  write_and_read_thin)

SYMBOLS = "#*$%&|<>"
_KINDS = np.array([b not in b" \t\n\x0b\x0c\r" for b in range(256)], np.uint8)
STATISTICS = ("doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_capitals", "n_distinct")
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, " \
         "n_capitals long, n_distinct long"
# The vector of a document, each part on a scale where ordinary text is about normal. The second
# number is the least spread that counts: below it, a part that hardly varies would reject
# documents for nothing.
VECTOR = {
    "word_length": ("ln(word_chars / n_words)", 0.15),
    "symbols": ("ln(1 + 100 * n_symbols / word_chars)", 0.25),
    "capitals": ("ln(1 + 100 * n_capitals / word_chars)", 0.4),
    "copied_lines": ("sqrt(n_dup_lines / n_words)", 0.05),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.12),
    "variety": ("ln(n_distinct) / ln(n_words + 1)", 0.06),
}
STARTS = 3               # medians with the least spreads, medians with quartile spreads, mean and covariance of all
FIRST_STEPS = 2
STEPS = 20               # at most, from the best start; a few are enough to settle
SETTLED = 0.01           # a fall of the determinant's logarithm that no longer counts
BINS_PER_E = 64          # distance classes per factor e when the nearer half is found
CUTOFF = 45.0            # squared distance; six normal parts exceed it once in about 20 million documents


def text_statistics(texts: list[str | None]) -> pd.DataFrame:
    """The counts of whole texts. Words are runs of characters other than ASCII white space."""
    parts = []
    for start, end in text_blocks(texts):
        own = [t or "" for t in texts[start:end]]
        doc, word = hashed_tokens(own, _KINDS)
        # The text's number in the upper bits keeps the texts apart and in order.
        fresh = distinct(word >> np.uint64(24) | doc.astype(np.uint64) << np.uint64(40)) >> np.uint64(40)
        repeated = np.zeros(len(word) + 2, bool)
        if len(word) >= 3:
            window = mixed(mixed(word[:-2] * np.uint64(3) + word[1:-1]) * np.uint64(3) + word[2:])
            inside = np.flatnonzero(doc[:-2] == doc[2:])
            window = mixed(window[inside] + doc[inside].astype(np.uint64))
            ordered = np.sort(window)
            twice = distinct(ordered[1:][ordered[1:] == ordered[:-1]])
            if len(twice):
                again = twice[np.minimum(np.searchsorted(twice, window), len(twice) - 1)] == window
                for k in range(3):
                    repeated[inside[again] + k] = True
        lines = []
        for text in own:
            seen, again = set(), 0
            for line in text.split("\n"):
                if line in seen:
                    again += 1
                elif line.strip(" \t\r\x0b\x0c"):
                    seen.add(line)
            lines.append(again)
        parts.append(pd.DataFrame({
            "n_words": np.bincount(doc, minlength=len(own)),
            "word_chars": [len(t) - sum(map(t.count, " \t\n\r\x0b\x0c")) for t in own],
            "n_symbols": [sum(map(t.count, SYMBOLS)) for t in own], "n_dup_lines": lines,
            "n_repeat_words": np.bincount(doc[repeated[:len(word)]], minlength=len(own)),
            "n_capitals": [sum(map(t.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")) for t in own], 
            "n_distinct": np.bincount(fresh.astype(np.int64), minlength=len(own))}))
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame()


def document_statistics(docs: DataFrame) -> DataFrame:
    """STATISTICS of every row of ``docs`` (doc_id, text, lang, source); a null text has no words."""
    @F.pandas_udf(COUNTS)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield text_statistics(texts.tolist())

    return docs.select("doc_id", "lang", "source", of("text").alias("of")).select("doc_id", "lang", "source", "of.*")


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from ``centre``."""
    size = range(len(VECTOR))
    return F.expr(" + ".join(f"inverse[{i * len(VECTOR) + j}] * (x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}])"
                             for i in size for j in size))


def _estimates(rows: DataFrame) -> DataFrame:
    """Centre, inverse covariance and logarithm of the determinant (``volume``) of each group and start."""
    size = range(len(VECTOR))
    x = [F.col("x")[i] for i in size]
    pairs = [(i, j) for i in size for j in size if i <= j]
    sums = rows.groupBy("lang", "source", "start").agg(
        F.array(*[F.avg(c) for c in x]).alias("centre"),
        F.array(*[F.covar_pop(x[i], x[j]) for i, j in pairs]).alias("spread"))
    least = np.diag([floor ** 2 for _, floor in VECTOR.values()])

    @F.pandas_udf("inverse array<double>, volume double")
    def shape(spreads: pd.Series) -> pd.DataFrame:
        out = []
        for spread in spreads:
            matrix = np.zeros((len(VECTOR), len(VECTOR)))
            for (i, j), v in zip(pairs, spread, strict=True):
                matrix[i, j] = matrix[j, i] = 0.0 if v is None or np.isnan(v) else v
            # The nearer half of normal data in six dimensions has 0.55 of its covariance.
            matrix = matrix / 0.55 + least
            out.append((np.linalg.inv(matrix).ravel(), np.linalg.slogdet(matrix)[1]))
        return pd.DataFrame(out, columns=["inverse", "volume"])

    return sums.withColumn("shape", shape("spread")).select("lang", "source", "start", "centre", "shape.*")


def _with(rows: DataFrame, groups: DataFrame, *keys: str) -> DataFrame:
    """Add the columns of ``groups`` to the rows of the same language, source and further keys."""
    keys = ("lang", "source", *keys)
    own = groups.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [rows[k].eqNullSafe(own[f"_{k}"]) for k in keys]
    return rows.join(own, reduce(and_, same)).drop(*[f"_{k}" for k in keys])


def _starts(rows: DataFrame) -> DataFrame:
    """The estimates from which the search begins."""
    size = range(len(VECTOR))
    floors = [floor for _, floor in VECTOR.values()]
    quartiles = rows.groupBy("lang", "source").agg(
        *[F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75]).alias(f"q{i}") for i in size])
    spreads = [[F.lit(floor) for floor in floors],
               [F.greatest(F.lit(floor), (F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349) for i, floor in enumerate(floors)]]
    simple = [F.struct(F.lit(n).alias("start"), F.array(*[F.col(f"q{i}")[1] for i in size]).alias("centre"),
                       F.array(*[1 / (own[i] * own[i]) if i == j else F.lit(0.0) for i in size for j in size]).alias("inverse"))
              for n, own in enumerate(spreads)]
    whole = _estimates(rows.withColumn("start", F.lit(STARTS - 1))).drop("volume")
    return quartiles.select("lang", "source", F.inline(F.array(*simple))).unionByName(whole)


def _nearer_half(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """New estimates from the half of each group that is nearest by the given ones."""
    near = _with(rows, estimates).select("lang", "source", "start", "x", F.floor(
        F.log(_distance() + 1e-9) * BINS_PER_E).alias("bin"))
    # The nearer half by a histogram: combinable, and the same on every run.
    bins = near.groupBy("lang", "source", "start", "bin").agg(F.count(F.lit(1)).alias("n"))
    total = bins.groupBy("lang", "source", "start").agg(F.sum("n").alias("total"), F.sort_array(
        F.collect_list(F.struct("bin", "n"))).alias("bins"))
    edge = total.select("lang", "source", "start", F.expr("""aggregate(bins, named_struct('seen', 0L, 'edge', bins[0].bin),
        (s, b) -> named_struct('seen', s.seen + b.n, 'edge', if(2 * s.seen < total, b.bin, s.edge)),
        s -> s.edge)""").alias("edge"))
    edge = write_and_read_thin(edge, "edges")
    return write_and_read_thin(_estimates(_with(near, edge, "start").where("bin <= edge")), "estimates")


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Centre and inverse covariance of each language and source of ``rows`` (lang, source, x)."""
    estimates = write_and_read_thin(_starts(rows), "estimates")
    for _ in range(FIRST_STEPS):
        estimates = _nearer_half(rows, estimates)
    columns = F.struct("start", "centre", "inverse", "volume")
    best = estimates.groupBy("lang", "source").agg(F.min_by(columns, F.struct("volume", "start")).alias("best"))
    estimates = write_and_read_thin(best.select("lang", "source", "best.*"), "estimates")
    for _ in range(STEPS):
        former = estimates.select("lang", "source", F.col("volume").alias("former"))
        estimates = _nearer_half(rows, estimates)
        if _with(estimates, former).where(F.col("volume") < F.col("former") - SETTLED).isEmpty():
            break
    return estimates.select("lang", "source", "centre", "inverse")


def outlier_distances(statistics: DataFrame) -> DataFrame:
    """Add ``distance`` (squared) from the robust estimate of a row's language and source.

    Rows without words get null and count in no estimate. A null language or source is a group of its
    own. In a group of a few rows the least spreads decide. Repeated rows count as often as they come.
    """
    vector = F.array(*[F.coalesce(F.expr(e), F.lit(0.0)).cast("double") for e, _ in VECTOR.values()])
    worded = statistics.where("n_words > 0").select("lang", "source", vector.alias("x"))
    # Every step measures all vectors from up to three centres, so they stay dealt out over all tasks.
    estimates = robust_estimates(write_and_read(worded, "vectors"))
    measured = _with(statistics.withColumn("x", vector), estimates).withColumn(
        "distance", F.when(F.col("n_words") > 0, _distance()))
    wordless = statistics.where("n_words = 0").withColumn("distance", F.lit(None).cast("double"))
    return measured.where("n_words > 0").select(wordless.columns).unionByName(wordless)


def quality_rules(docs: DataFrame) -> DataFrame:
    """Statistics, ``base_failed`` and ``kept`` of every row of ``docs`` (doc_id, text, lang, source).

    A text fails the base rules with under 50 words or if over half of its words lie in three-word runs
    that occur more than once. The others are kept unless they are outliers.
    """
    rows = outlier_distances(write_and_read_thin(document_statistics(docs), "statistics"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & F.coalesce(F.col("distance") <= CUTOFF, F.lit(False)))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Base rules and outlier verdict of every document."""
    return quality_rules(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "distance")
