"""Shards, source mix, fixity audit and the pipeline on made-up rows."""

import pytest
from pyspark.sql import functions as F

from fieldstat.llm import label_sharding
from fieldstat.llm.label_sharding import assign_shards
from fieldstat.llm.source_mix import mix, route, source_targets
from fieldstat.llm.warc_fixity import RANGE_BYTES, audit


@pytest.mark.parametrize("bucket_rows", [20, 50_000])
def test_shards_are_even_and_keep_links(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(label_sharding, "BUCKET_ROWS", bucket_rows)
    rows = [(i, f"{i % 40:03d}" if i < 400 else "hot" if i < 700 else None) for i in range(1003)] + [(5, "005")] * 2
    links = spark.createDataFrame(rows, "doc_id long, link string").withColumn("slot", F.lit("clash"))
    found = assign_shards(links, 8).collect()
    assert len(found) == len(rows)
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(8)}
    assert all(own == list(range(len(own))) for own in slots.values())
    assert {len(own) for own in slots.values()} <= {125, 126}
    places = {link: {r.shard for r in found if r.link == link} for link in {r[1] for r in rows if r[1]}}
    assert sum(len(p) == 1 for link, p in places.items() if link != "hot") >= 36     # of 40 groups
    assert len(places["hot"]) >= 3                                                   # larger than two shards
    assert sorted(map(str, found)) == sorted(map(str, assign_shards(links, 8).collect()))
    assert assign_shards(links.limit(0), 8).count() == 0


def test_targets_share_the_excess():
    sizes = {"b": 100, "a": 1000, None: 1000, "c": 0}
    found = source_targets(sizes, (5, 2, 1), 1.5, 2)
    # a weighs 5, b 2, c 1 and null 5; a and null are equal, b and c are full.
    assert found == {"a": 1475.0, None: 1475.0, "b": 200.0, "c": 0.0}
    assert source_targets({}, (1,), 1.5, 2) == {}


def test_overlapping_sources_are_routed_to_the_needy():
    # Words of both sources must go to b, as a has enough of its own.
    given = route({("a",): 100, ("a", "b"): 100}, {"a": 100.0, "b": 100.0}, 2)
    assert given == {("a",): 100.0, ("a", "b"): 100.0}
    # Repetition only for what is left.
    assert route({("a",): 100, ("a", "b"): 50}, {"a": 120.0, "b": 60.0}, 2) == {("a",): 120.0, ("a", "b"): 60.0}


def test_mix_comes_near_its_quotas(spark):
    rows = [(i, i % 97, ["a"] if i % 2 else ["b", None, "b"]) for i in range(600)] + [(1, 50, None), (2, 50, []),
                                                                                   (None, 7, ["a"])]
    docs = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>").withColumn("rest", F.lit("x"))
    found = mix(docs, {"a": 20_000.0, "b": 3000.0, None: 1000.0}, 2).collect()
    assert len(found) == len(rows) and all(0 <= r.copies <= 2 and r.rest == "x" for r in found)
    taken = lambda s: sum(r.size * r.copies for r in found if r.sources and s in r.sources)
    assert abs(taken("a") - 20_000) < 20 and abs(taken("b") - 4000) < 20
    assert not any(r.copies for r in found if not r.sources)
    assert mix(docs.limit(0), {"a": 5.0}, 2).count() == 0


def test_a_long_document_does_not_end_the_mix(spark):
    for long in range(4):       # some of them come early in the seeded order
        rows = [(i, 2000 if i == long else 10 + i % 7, ["a"]) for i in range(150)]
        found = mix(spark.createDataFrame(rows, "doc_id long, size long, sources array<string>"), {"a": 1500.0}, 2, long)
        assert abs(sum(r.size * r.copies for r in found.collect()) - 1500) <= 8


def test_audit_finds_every_difference(spark):
    step = RANGE_BYTES // 3
    rows = [(f"f{i % 3}", i * step, f"record {i}".encode()) for i in range(200)] + [("f0", None, b"x"), (None, 0, b"y")]
    changed = [r for r in rows if r[1] != 30 * step]
    changed[50] = (*changed[50][:2], b"made-up damage")
    changed[51] = (*changed[51][:2], None)
    changed += [("f9", 4, b"new"), changed[7]]
    schema = "file string, offset long, record binary"
    one, other = spark.createDataFrame(rows, schema), spark.createDataFrame(changed, schema)
    found = {(r.file, r.offset, r.damage) for r in audit(one, other).collect()}
    assert found == {("f0", 30 * step, "missing"), (*changed[50][:2], "altered"), (*changed[51][:2], "altered"),
                     ("f9", 4, "unexpected")}
    assert audit(one, one).count() == 0 and audit(one.limit(0), one.limit(0)).count() == 0


def test_pipeline_keeps_columns_and_clean_documents(spark, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    passage = " ".join(f"bench{i}" for i in range(12))
    clean = lambda i: " ".join(f"w{i}x{k % 50}" for k in range(60))
    rows = [(i, clean(i), "en", f"s{i % 3}", 1) for i in range(120)]
    rows += [(i, "JUNK $$ " * 30 + str(i), "en", "s0", 1) for i in range(120, 160)]
    rows += [(160, clean(4), "en", None, 1), (161, clean(200) + " " + passage, "en", "s1", 1)]
    table = lambda name, data, schema: spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    table("documents", rows, "doc_id long, text string, lang string, source string, n_chars long")
    table("labels", [(i, int(i < 120), 0) for i in range(0, 160, 2)], "doc_id long, quality int, toxic int")
    table("benchmark", [(1, passage), (2, None)], "item_id long, text string")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for _, stage in pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id for r in docs.collect()})
    good = set(range(120))
    assert kept == [good | {160, 161}, good | {161}, good]
    again = pipeline.sharded_documents(spark, docs.withColumns({"shard": F.lit("old"), "rest": F.lit(1)}), str(tmp_path))
    assert again.columns == [*docs.columns, "rest", "shard", "slot"] and {r.shard for r in again.collect()} == set(range(8))
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    final = pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in final} <= good and len(final) > 120
    counts = [sum(r["shard"] == s for r in final) for s in range(8)]
    assert max(counts) - min(counts) <= 1


def test_different_texts_with_one_id_stay(spark, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    passage = " ".join(f"bench{i}" for i in range(12))
    text = lambda i: " ".join(f"w{i}x{k % 50}" for k in range(60))
    rows = [(None if i % 2 else 7, text(i), "s") for i in range(12)] + [(7, text(0), "s"), (8, text(1), "s")]
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows + [(7, text(99) + " " + passage, "s")], "doc_id long, text string, source string")
    different = pipeline.different_documents(spark, docs, str(tmp_path)).cache()
    assert sorted(r.text for r in different.collect()) == sorted([*map(text, range(12)), text(99) + " " + passage])
    assert different.where("doc_id = 8").count() == 1
    clean = pipeline.uncontaminated_documents(spark, different, str(tmp_path)).cache()
    assert sorted(r.text for r in clean.collect()) == sorted(text(i) for i in range(12))
    taken = pipeline.weighted_documents(spark, clean, str(tmp_path)).collect()
    assert len(taken) == 18 and {r.text for r in taken} == {text(i) for i in range(12)}
