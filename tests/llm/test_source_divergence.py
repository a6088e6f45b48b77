"""Distances between sources, against a plain computation with whole vocabularies."""

import random
import re
from collections import Counter, defaultdict

import pytest

from fieldstat.llm import source_divergence as module

COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def plain(rows, min_docs, top):
    counts, holders, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        small = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        terms = Counter(re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", small))
        for key in ((lang, source), (lang,)):
            counts[key].update(terms)
        holders[lang].update(terms.keys())
        sources[lang].add(source)
    result = set()
    for lang, names in sources.items():
        kept = [t for t, n in holders[lang].items() if n >= min_docs]
        prices = {}
        for key in [(lang,), *[(lang, s) for s in names]]:
            total = sum(counts[key][t] for t in kept) + 5 * len(kept)
            prices[key] = {t: 1 + 10 ** 9 * (counts[key][t] + 5) // total for t in kept}
        for s in names:
            own, whole = prices[lang, s], prices[lang,]
            pairs = [(-sum(abs(own[t] - prices[lang, o][t]) for t in kept), o.encode(), o) for o in names if o != s]
            terms = [(whole[t] - own[t], t.encode(), t) for t in kept if counts[lang, s][t] and own[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result |= {(lang, s, part, item, -v, i) for i, (v, _, item) in enumerate(found, 1)}
    return result


@pytest.mark.parametrize("slice_terms", [4, 20_000])
def test_equals_plain_computation(spark, monkeypatch, slice_terms):
    monkeypatch.setattr(module, "SLICE_TERMS", slice_terms)
    luck = random.Random(5)
    words = ["Ähre", "ähre", "Zug", "zug", "x1y", "日本", "rain", "crop", "yield", "plot", "weed", "b"]
    rows = [(luck.choice(["fr", "en", None]), luck.choice(["a", "b", "é", None, ""]),
             " ".join(luck.choices(words, k=luck.randint(0, 9)))) for _ in range(150)]
    rows += [("en", "mute", None), ("en", "mute", ""), ("sw", "a", "once"), ("sw", "b", None), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, value int")
    got = [tuple(r[c] for c in COLUMNS) for r in module.source_divergence(docs, min_docs=12, top=3).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain(rows, 12, 3)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert module.source_divergence(docs).collect() == []
