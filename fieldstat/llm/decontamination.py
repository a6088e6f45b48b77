"""Benchmark passages in training documents, by a positional inverted index.

The index is a table of segments. A segment covers some whole documents and lists,
for every term in them, the positions where it stands. To find a phrase, the
positions of its rarest terms come first: each list, moved back by the term's place
in the phrase, must agree on where the phrase begins. The same lists answer the
proximity question, where every term may stand a few words off its place.

Segments are searched one by one where they lie, so neither documents nor postings
are shuffled. The benchmark goes to the tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from fieldstat.llm.common import arrow_batches, distinct, read_table, text_blocks, write_and_read

ITEM_BLOCK_BYTES = 16_000_000   # benchmark text sent to the tasks at a time

# A task holds a segment, a row group of the index and a batch of rows on their way to Python. Each is kept small, as
# the memory of an executor is several times their sum. A longer text has a segment of its own.
SEGMENT_CHARS = 300_000
BATCH_BYTES = 4_000_000

# Parquet looks at the size of a row group only after 100 rows unless told otherwise.
SEGMENT_FILES = {"parquet.block.size": 4_000_000, "parquet.page.size.row.check.min": 1}

# Words are runs of 0-9, a-z and all characters beyond ASCII; A-Z count as a-z.
_KEEP = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_KEEP).split()


def build_index(docs: DataFrame) -> DataFrame:
    """Segments over all rows of ``docs`` (doc_id, text): terms with their positions.

    ``terms`` holds the terms with spaces between them, as one value is much cheaper to store and read than a list
    of many. ``ends[i]`` is where the positions of the term number i end in ``positions``;
    ``lengths`` holds the number of words of each document, in the order of the
    positions. A null or empty text has no words but stays in its segment.
    """
    ints, key = ArrayType(IntegerType()), docs.schema["doc_id"].dataType
    schema = StructType([StructField("segment", LongType()), StructField("doc_ids", ArrayType(key)),
                         StructField("lengths", ints),
                         StructField("terms", BinaryType()), StructField("ends", ints),
                         StructField("positions", ints)])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
            for start, end in text_blocks(texts, SEGMENT_CHARS):
                words: list[bytes] = []
                lengths = []
                for text in texts[start:end]:
                    words += (own := words_of(text))
                    lengths.append(len(own))
                coded = pa.array(words, pa.binary()).dictionary_encode()
                codes = coded.indices.to_numpy()
                wrap = lambda values, kind: pa.ListArray.from_arrays([0, len(values)], values.cast(kind))
                number += 1
                yield pa.RecordBatch.from_arrays([
                    pa.array([number]), wrap(ids[start:end], ids.type), wrap(pa.array(lengths, pa.int32()), pa.int32()),
                    pc.binary_join(wrap(coded.dictionary, pa.binary()), b" "),
                    wrap(pa.array(np.cumsum(np.bincount(codes, minlength=len(coded.dictionary)))), pa.int32()),
                    wrap(pa.array(np.argsort(codes, kind="stable")), pa.int32())],
                    names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(segments, schema)


class Phrases:
    """The windows of some benchmark items: runs of ``window`` words, or the whole of a shorter item."""

    def __init__(self, items: list[tuple[object, str | None]], window: int):
        known: dict[bytes, int] = {}
        by_length: dict[int, list[tuple[int, list[int]]]] = {}
        numbers = {i: n for n, i in enumerate(dict.fromkeys(i for i, _ in items))}
        self.item_ids = list(numbers)
        for name, text in items:
            n = numbers[name]
            codes = [known.setdefault(w, len(known)) for w in words_of(text)]
            size = min(window, len(codes))
            if size:
                by_length.setdefault(size, []).extend((n, codes[i:i + size]) for i in range(len(codes) - size + 1))
        self.terms = list(known)
        self.windows = [(np.array([n for n, _ in own]), np.array([w for _, w in own]))
                        for _, own in sorted(by_length.items())]


class Segment:
    """Postings of one segment, searchable by term and position."""

    def __init__(self, row: dict):
        self.lengths = np.asarray(row["lengths"], np.int64)
        self.starts = np.r_[0, np.cumsum(self.lengths)]
        self.positions, self.ends = np.asarray(row["positions"], np.int64), np.asarray(row["ends"], np.int64)
        self.counts = np.diff(np.r_[0, self.ends])
        self.size = max(1, len(self.positions))
        self.keys = np.repeat(np.arange(len(self.ends)), self.counts) * self.size + self.positions
        self.terms = row["terms"]

    def find(self, phrases: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, start) wherever all terms stand within ``slop`` words of their place in one document.

        ``phrases`` holds one row of term numbers each, -1 for a term that the segment lacks.
        """
        which = np.flatnonzero((phrases >= 0).all(axis=1))
        if not len(which):
            return which, which
        terms = phrases[which]
        rarest = np.argsort(self.counts[terms], axis=1, kind="stable")
        first = np.take_along_axis(terms, rarest[:, :1], 1)[:, 0]
        n = self.counts[first]
        row = np.repeat(np.arange(len(which)), n)
        at = self.positions[np.arange(n.sum()) + np.repeat(self.ends[first] - np.cumsum(n), n)]
        start = at - rarest[row, 0]
        if slop:
            start = (start[:, None] + np.arange(-slop, slop + 1)).ravel()
            row = np.repeat(row, 2 * slop + 1)
        inside = (start >= 0) & (start < self.size)
        row, start = row[inside], start[inside]
        doc = np.searchsorted(self.starts, start, "right") - 1
        low, high = self.starts[doc], self.starts[doc + 1]
        inside = start + terms.shape[1] <= high
        row, start, low, high = row[inside], start[inside], low[inside], high[inside]
        for k in range(0 if slop else 1, terms.shape[1]):
            place = rarest[row, k]
            base, due = terms[row, place] * self.size, start + place
            found = np.searchsorted(self.keys, base + np.maximum(due - slop, low))
            there = self.keys[np.minimum(found, len(self.keys) - 1)]
            agree = (found < len(self.keys)) & (there <= base + np.minimum(due + slop, high - 1))
            row, start, low, high = row[agree], start[agree], low[agree], high[agree]
        return which[row], start


def find_passages(index: DataFrame, items: DataFrame, window: int, slop: int) -> DataFrame:
    """Per indexed document: the words hit by benchmark phrases and the items they come from.

    ``items`` has (item_id, text). Returns doc_id, n_words, n_hit (words inside an exact
    phrase), items (ids with an exact phrase, as text) and near_items (ids with a phrase whose words
    all stand within ``slop`` words of their place; exact ones included).
    Items without words match nothing; rows with the same id are one item. The items are searched in blocks; what the blocks find
    in a document is put together by its place in the index, as ids may repeat. The search runs at once and its result
    is stored.
    """
    spark = index.sparkSession
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // ITEM_BLOCK_BYTES + 1
    text = ArrayType(StringType())
    schema = StructType([StructField("segment", LongType()), StructField("place", LongType()),
                         StructField("doc_id", index.schema["doc_ids"].dataType.elementType),
                         StructField("n_words", LongType()), StructField("hits", ArrayType(IntegerType())),
                         StructField("items", text), StructField("near_items", text)])
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text")
        part = index.mapInArrow(_searcher(Phrases([(r[0], r[1]) for r in own.collect()], window), slop, schema), schema)
        found = part if found is None else found.unionByName(part)
    if blocks > 1:
        spread = lambda c: F.array_distinct(F.flatten(F.collect_list(c)))
        found = found.groupBy("segment", "place").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
            *[spread(c).alias(c) for c in ("hits", "items", "near_items")])
    found = found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), "items", "near_items")
    with arrow_batches(spark, BATCH_BYTES):
        return write_and_read(found, "passages")


def _searcher(phrases: Phrases, slop: int, schema: StructType):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].values for c in ("doc_ids", "lengths", "ends", "positions")}
                row["terms"] = pc.split_pattern(batch.column("terms").slice(i, 1), " ").values
                yield matches(row, batch.column("segment")[i].as_py())

    def matches(row: dict, number: int) -> pa.RecordBatch:
        segment = Segment(row)
        own = pc.index_in(pa.array(phrases.terms, pa.binary()), segment.terms).fill_null(-1).to_numpy().astype(np.int64)
        hit = np.zeros(segment.size + 1, np.int64)
        pairs: dict[str, list[np.ndarray]] = {"exact": [], "near": []}
        for item, windows in phrases.windows:
            local = own[windows]
            which, start = segment.find(local, 0)
            np.add.at(hit, start, 1)
            np.add.at(hit, start + windows.shape[1], -1)
            near = segment.find(local, slop) if slop else (which, start)
            for kind, (w, s) in {"exact": (which, start), "near": near}.items():
                doc = np.searchsorted(segment.starts, s, "right") - 1
                pairs[kind].append(doc * len(phrases.item_ids) + item[w])
        marked = np.flatnonzero(np.cumsum(hit)[:segment.starts[-1]])
        cuts = np.searchsorted(marked, segment.starts)
        place = marked - np.repeat(segment.starts[:-1], np.diff(cuts))
        lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(place, pa.int32()))]
        for kind in ("exact", "near"):
            found = distinct(np.concatenate([*pairs[kind], np.empty(0, np.int64)]))
            n = max(1, len(phrases.item_ids))
            names = pa.array([str(phrases.item_ids[x]) for x in found % n], pa.string())
            ends = np.searchsorted(found, np.arange(len(segment.lengths) + 1) * n)
            lists.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), names))
        docs = np.arange(len(segment.lengths))
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(docs), number)), pa.array(docs), row["doc_ids"],
                                           pa.array(segment.lengths), *lists], names=schema.names)

    return search


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 2) -> DataFrame:
    """Index ``docs`` (doc_id, text) and report the benchmark passages of each row.

    Every row comes back, also with a null or empty text or a repeated id. Texts are indexed whole at any length. See ``find_passages``.
    """
    with arrow_batches(docs.sparkSession, BATCH_BYTES):
        index = write_and_read(build_index(docs), "postings", SEGMENT_FILES)
    return find_passages(index, items, window, slop)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of ten benchmark words in every document, with a digest of the items found."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))
