"""Words one letter apart, against a comparison of all pairs."""

import random
from collections import Counter

import pytest

from fieldstat.llm import spelling_variants as module


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(words, min_length, min_count):
    n = {w: c for w, c in Counter(w for w in words if w is not None).items() if len(w) >= min_length and c >= min_count}
    near = {w: [x for x in n if one_apart(w, x)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-n[x], x), default=None)
        if best and n[best] >= 5 * n[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize("share", [3, 20_000])
@pytest.mark.parametrize("min_length", [1, 6])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, share, min_length):
    monkeypatch.setattr(module, "SHARE_WORDS", share)
    luck = random.Random(min_length)
    words = []
    for _ in range(250):
        word = "".join(luck.choices("abé", k=luck.randint(1, 9)))
        words += [word] * luck.choice([1, 2, 2, 11, 60, 400])
    words += [None, None, "", "a" * 4000, "a" * 4000, "a" * 4001, "a" * 4001]
    got = module.spelling_variants(spark.createDataFrame([(w, 0) for w in words], "word string, n int"), min_length, 2)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == plain(words, min_length, 2)


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "L'ÉTÉ était-il 2x Long?", "a"), (1, None, "b"), (None, "ÿ×", "c"), (2, "", "d")],
                                 "doc_id long, text string, word string")
    assert [tuple(r) for r in module.document_words(docs).collect()] == [
        (1, "l"), (1, "ÉtÉ"), (1, "était"), (1, "il"), (1, "x"), (1, "long"), (None, "ÿ×")]


def test_no_words(spark):
    assert module.spelling_variants(spark.createDataFrame([], "word string")).collect() == []
