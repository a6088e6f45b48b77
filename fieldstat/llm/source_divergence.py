"""How far the vocabularies of the sources of a language are apart.

Each source of a language is priced as a smoothed distribution over the language's terms, in billionths. Two
sources differ by the sum of the price differences over all terms. Every pair of sources is one task per slice of
the vocabulary: it holds two sorted arrays of term ids with their prices and merges them, leaping through
the longer one. Terms of both, of either one and of none are priced apart, so the work follows the terms that
occur, not the whole vocabulary, and one result serves both directions.

Slices bound the arrays: no task holds the whole vocabulary of a source. All sums are of whole numbers, so
results don't depend on the order of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldstat.llm.common import read_table, text_blocks, write_and_read_thin

SLICE_TERMS = 20_000     # terms of a language that a pair task merges at a time
PSEUDO_COUNT = 5         # added to the count of every term

# Terms are runs of letters and of all characters beyond ASCII; A-Z count as a-z.
_KEEP = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, docs, n): the documents that hold a term, and how often it occurs in them.

    ``docs`` has lang, source and text; a null counts as an empty text. Every row is a document of its own.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, sources, texts = (c.to_pylist() for c in batch.columns)
            for start, end in text_blocks(texts):
                terms: list[bytes] = []
                lengths = []
                for text in texts[start:end]:
                    terms += (own := text.encode("utf-8", "surrogatepass").translate(_KEEP).split())
                    lengths.append(len(own))
                yield from _summed(langs[start:end], sources[start:end], lengths, terms)

    def _summed(langs: list[str], sources: list[str], lengths: list[int], terms: list[bytes]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], int] = {}
        group = np.array([groups.setdefault(g, len(groups)) for g in zip(langs, sources)])
        coded = pa.array(terms, pa.binary()).dictionary_encode()
        size = max(1, len(coded.dictionary))
        codes = coded.indices.to_numpy().astype(np.int64)
        own, n = np.unique(np.repeat(np.arange(len(lengths)), lengths) * size + codes, return_counts=True)
        found, place = np.unique(group[own // size] * size + own % size, return_inverse=True)
        names = np.array(list(groups), object)[found // size]
        yield pa.RecordBatch.from_arrays([
            pa.array(names[:, 0], pa.string()), pa.array(names[:, 1], pa.string()),
            coded.dictionary.take(pa.array(found % size)).cast(pa.string()),
            pa.array(np.bincount(place, minlength=len(found))),
            pa.array(np.bincount(place, n, len(found)).astype(np.int64))], names=["lang", "source", "term", "docs", "n"])

    blank = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")]
    rows = docs.select(*blank).mapInArrow(count, "lang string, source string, term string, docs long, n long")
    return rows.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))


def _price(n: str | Column, total: str, terms: str) -> Column:
    """A term's share of ``total``, smoothed, in billionths and at least 1; decimals keep it exact."""
    whole = lambda c: F.expr(c).cast("decimal(19,0)")
    share = F.call_function("div", whole(f"{n} + {PSEUDO_COUNT}") * F.lit(10 ** 9).cast("decimal(10,0)"),
                            whole(f"{total} + {PSEUDO_COUNT} * {terms}"))
    return F.lit(1) + share


def merged_difference(a: np.ndarray, price_a: np.ndarray, b: np.ndarray, price_b: np.ndarray,
                      absent_a: int, absent_b: int, terms: int) -> int:
    """Sum of the price differences of two sources over ``terms`` terms.

    ``a`` and ``b`` are the sorted ids of the terms that occur in each; all others have the source's absent price.
    """
    if len(a) > len(b):
        a, price_a, absent_a, b, price_b, absent_b = b, price_b, absent_b, a, price_a, absent_a
    place = np.searchsorted(b, a)
    shared = place < len(b)
    shared[shared] = b[place[shared]] == a[shared]
    only_b = np.ones(len(b), bool)
    only_b[place[shared]] = False
    neither = terms - len(a) - int(only_b.sum())
    return int(np.abs(price_a[shared] - price_b[place[shared]]).sum() + np.abs(price_a[~shared] - absent_b).sum()
               + np.abs(price_b[only_b] - absent_a).sum()) + neither * abs(absent_a - absent_b)


def _pair_differences(slices: DataFrame) -> DataFrame:
    """(lang, source, other, value) for both directions of every pair of sources.

    ``slices`` has a row for every source and slice of its language: ids, prices, absent, terms.
    """
    @F.arrow_udf("long")
    def merged(a: pa.Array, price_a: pa.Array, absent_a: pa.Array, b: pa.Array, price_b: pa.Array,
               absent_b: pa.Array, terms: pa.Array) -> pa.Array:
        array = lambda column, i: column[i].values.to_numpy(zero_copy_only=False)
        return pa.array([merged_difference(array(a, i), array(price_a, i), array(b, i), array(price_b, i),
                                           absent_a[i].as_py(), absent_b[i].as_py(), terms[i].as_py())
                         for i in range(len(a))], pa.int64())

    side = lambda name: slices.select("lang", "slice", *[F.col(c).alias(f"{c}_{name}") for c in
                                                         ("source", "ids", "prices", "absent", "terms")])
    tasks = side("a").join(side("b"), ["lang", "slice"]).where("source_a < source_b")
    value = merged("ids_a", "prices_a", "absent_a", "ids_b", "prices_b", "absent_b", "terms_a")
    sums = tasks.select("lang", "source_a", "source_b", value.alias("value")) \
        .groupBy("lang", "source_a", "source_b").agg(F.sum("value").alias("value"))
    both = F.array(F.struct(F.col("source_a").alias("source"), F.col("source_b").alias("item")),
                   F.struct(F.col("source_b").alias("source"), F.col("source_a").alias("item")))
    return sums.select("lang", "value", F.inline(both))


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    ``docs`` has lang, source and text; nulls count as ''. Terms count if at least ``min_docs`` documents of
    the language hold them. Returns (lang, source, part, item, value, rank), ranked from 1 per source and part:

    * part ``pair``: every other source of the language, the most different first;
    * part ``term``: the ``top`` terms whose price in the source is furthest above that in the language.

    Ties go by item. A source without terms is compared like any other; without kept terms all values are 0.
    """
    counts = write_and_read_thin(term_counts(docs), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")) \
        .where(F.col("docs") >= min_docs).drop("docs")
    kept = write_and_read_thin(kept, "kept-terms")
    count = kept.count() // SLICE_TERMS + 1
    by_term = Window.partitionBy("lang", "slice").orderBy("term")
    kept = kept.withColumn("slice", F.pmod(F.xxhash64("term"), F.lit(count))) \
        .withColumn("id", F.row_number().over(by_term))
    used = write_and_read_thin(counts.select("lang", "source", "term", "n").join(kept, ["lang", "term"]), "used-terms")

    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("lang_terms"), F.sum("lang_n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct() \
        .join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    sources = write_and_read_thin(sources, "sources")

    priced = used.join(sources, ["lang", "source"]).withColumn("price", _price("n", "total", "lang_terms"))
    arrays = priced.groupBy("lang", "source", "slice").agg(
        F.array_sort(F.collect_list(F.struct("id", "price"))).alias("own"))
    sizes = kept.groupBy("lang", "slice").agg(F.count(F.lit(1)).alias("terms"))
    # Where a language has no kept terms, all prices are the same.
    absent = F.when(F.col("lang_terms") > 0, _price("0", "total", "lang_terms")).otherwise(F.lit(1))
    slices = sources.select("lang", "source", absent.alias("absent"),
                            F.explode(F.sequence(*[F.lit(i).cast("long") for i in (0, count - 1)])).alias("slice")) \
        .join(arrays, ["lang", "source", "slice"], "left").join(sizes, ["lang", "slice"], "left") \
        .select("lang", "source", "slice", "absent", F.coalesce("terms", F.lit(0)).alias("terms"),
                *[F.coalesce(F.col("own")[c].cast("array<long>"), F.array().cast("array<long>")).alias(name)
                  for c, name in (("id", "ids"), ("price", "prices"))])
    pairs = _pair_differences(slices).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    above = priced.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                          (F.col("price") - _price("lang_n", "lang_total", "lang_terms")).alias("value")).where("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    rank = F.row_number().over(order).alias("rank")
    return pairs.select("*", rank).unionByName(above.select("*", rank).where(F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between all sources of each language in the documents, and each source's 50 marking terms."""
    return source_divergence(read_table(spark, folder, "documents"))
