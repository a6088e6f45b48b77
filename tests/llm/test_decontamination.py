"""Phrases found by the index against a search word by word."""

import random
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fieldstat.llm import decontamination
from fieldstat.llm.decontamination import contamination, words_of


def expected(text, items, window, slop):
    words, hit, exact, near = words_of(text), set(), set(), set()
    for item, own in items:
        terms = words_of(own)
        n = min(window, len(terms))
        for i in range(len(terms) - n + 1 if n else 0):
            phrase = terms[i:i + n]
            for p in range(len(words) - n + 1):
                if words[p:p + n] == phrase:
                    hit |= set(range(p, p + n))
                    exact.add(str(item))
                if all(t in words[max(0, p + k - slop):p + k + slop + 1] for k, t in enumerate(phrase)):
                    near.add(str(item))
    return len(words), len(hit), sorted(exact), sorted(near)


def test_equals_search_word_by_word(spark, monkeypatch):
    draw = random.Random(5)
    text = lambda n: " ".join(draw.choice(["red", "Sun", "é1", "sea", "a"]) for _ in range(n))
    docs = [(i, text(draw.randint(0, 40))) for i in range(60)] + [(3, text(30)), (None, text(30)), (70, None), (71, "")]
    items = [(i, text(draw.randint(0, 7))) for i in range(12)] + [(12, None), (13, "absent word")]
    items += [(3, text(5)), (3, items[4][1]), (3, None)]     # one item in several rows
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as n_hit", "0 as segment")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (decontamination.ITEM_BLOCK_BYTES, 60):   # one block of items, and several
        monkeypatch.setattr(decontamination, "ITEM_BLOCK_BYTES", block_bytes)
        found = contamination(frame, bench, window=4, slop=1).collect()
        key = lambda r: (str(r[0]), r[1:])
        assert sorted([(r.doc_id, r.n_words, r.n_hit, sorted(r["items"]), sorted(r.near_items)) for r in found], key=key) \
            == sorted([(i, *expected(t, items, 4, 1)) for i, t in docs], key=key)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert contamination(docs.limit(0), bench).count() == 0
    assert contamination(docs, bench.limit(0)).first().n_hit == 0


def test_long_segments_are_stored_in_small_row_groups(spark, monkeypatch):
    """A task holds a whole row group, so its size must not grow with the number of segments in a file."""
    monkeypatch.setattr(decontamination, "find_passages", lambda index, *_: index)
    docs = spark.range(0, 16, 1, 1).selectExpr("id AS doc_id", "repeat('ab ', 700000) AS text")
    index = contamination(docs, None)
    files = [pq.ParquetFile(urlparse(f).path).metadata for f in index.inputFiles()]
    assert sum(f.num_rows for f in files) == 16
    assert max(f.row_group(i).total_byte_size for f in files for i in range(f.num_row_groups)) < 20_000_000


def test_search_takes_small_batches_of_segments(spark, monkeypatch):
    """What a task holds at a time must not grow with the number of segments that it searches."""
    def batch_sizes(phrases, slop, schema):
        columns = to_arrow_schema(schema)

        def sizes(batches):
            for batch in batches:
                row = {"segment": 0, "place": 0, "doc_id": 0, "n_words": batch.nbytes,
                       "hits": [], "items": [], "near_items": []}
                yield pa.RecordBatch.from_pylist([row], schema=columns)

        return sizes

    monkeypatch.setattr(decontamination, "_searcher", batch_sizes)
    limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(0, 60, 1, 1).selectExpr("id AS doc_id", "repeat('ab ', 80000) AS text")
    bench = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    found = [r.n_words for r in contamination(docs, bench).collect()]
    assert sum(found) > 60 * 4 * 80000
    assert max(found) < 6_000_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == limit
