"""Fingerprint groups against a comparison of all pairs."""

import random

import pytest

from fieldstat.llm.components import connected_components
from fieldstat.llm.simhash_dedup import fingerprint, fingerprint_links, near_duplicates


def groups_by_all_pairs(prints: dict[int, int], radius: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if ((a ^ b) & (2**64 - 1)).bit_count() <= radius and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


@pytest.mark.parametrize("radius", [3, 4])
def test_links_connect_all_close_fingerprints(spark, radius):
    draw = random.Random(radius)
    prints = [draw.getrandbits(64) for _ in range(30)]
    for p in list(prints):
        for _ in range(4):      # chains of neighbours at two to six bits
            p ^= sum(1 << b for b in draw.sample(range(64), draw.randint(2, 6)))
            prints.append(p)
    signed = {i: p - (p >> 63 << 64) for i, p in enumerate(prints)}
    rows = spark.createDataFrame([(p,) for p in signed.values()], "fingerprint long").distinct()
    found = {r.node: r.component for r in connected_components(fingerprint_links(rows, radius)).collect()}
    expected = groups_by_all_pairs(signed, radius)
    same = {(i, j) for i in signed for j in signed if expected[i] == expected[j]}
    component = {i: found.get(p, p) for i, p in signed.items()}
    assert {(i, j) for i in signed for j in signed if component[i] == component[j]} == same


def test_odd_rows(spark):
    text = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame(
        [(5, text, "x"), (3, text.upper(), None), (9, None, "x"), (8, "", "x"), (7, "  \n", "x"), (6, "word", "x"),
         (5, text, "x"), (4, "quite other words " * 3000, "x")], "doc_id long, text string, fingerprint string")
    found = [(r.doc_id, r.component_id) for r in near_duplicates(docs, 4, 4).orderBy("doc_id").collect()]
    assert found == [(3, 3), (4, 4), (5, 3), (5, 3), (6, 6), (7, 7), (8, 7), (9, 7)]
    assert near_duplicates(docs.limit(0), 4, 4).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7), (501, 500)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert len(found) == 203 and len({found[i] for i in range(201)}) == 1 and found[500] == found[501] != found[0]


def test_few_words_are_one_shingle():
    assert fingerprint("B a", 4) == fingerprint("b  A\n", 4) != 0
    assert fingerprint(None, 4) == fingerprint(" \t", 4) == 0
