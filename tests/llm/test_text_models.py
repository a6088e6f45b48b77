"""Quality scores, languages and outliers on small made-up corpora."""

import collections
import random
import re

import numpy as np
from pyspark.sql import functions as F

from fieldstat.llm import language_id, quality_classifier
from fieldstat.llm.robust_outliers import quality_rules, text_statistics

WORDS = {"en": "the of and water house green over under stone light river walking",
         "fr": "le la et eau maison vert sous pierre lumière rivière marcher où"}


def prose(draw, lang, n):
    words = WORDS[lang].split()
    return " ".join(draw.choice(words) for _ in range(n))


def test_quality_on_texts_held_out(spark):
    draw = random.Random(1)
    rows = []
    for i in range(400):
        text = prose(draw, "en", draw.randint(5, 60))
        rows.append((i, text if i % 3 else re.sub(" ", " $$ ", text.upper()), int(i % 3 > 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    known = docs.where("doc_id < 300")
    model = quality_classifier.fit(quality_classifier.labelled_documents(known.drop("quality"), known))
    scored = docs.where("doc_id >= 300").withColumn("score", quality_classifier.quality_score(model)).collect()
    assert all((r.score >= quality_classifier.THRESHOLD) == (r.quality == 1) for r in scored)
    odd = spark.createDataFrame([(None,), ("",), ("x" * 300_000,)], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(quality_classifier.quality_score(model)).collect())


def test_unknown_words_do_not_change_the_quality(spark):
    draw = random.Random(5)
    rows = [(i, prose(draw, "en" if i % 2 else "fr", 30), i % 2 > 0) for i in range(200)]
    model = quality_classifier.fit(spark.createDataFrame(rows, "doc_id long, text string, good boolean"))
    unknown = " ".join(f"q{i}" for i in range(200_000))
    plain, long, odd = model.margins([rows[1][1], f"{rows[1][1]} {unknown}", unknown])
    assert abs(plain - long) < 1e-9 and odd == model.bias


def test_quality_without_both_labels(spark):
    rows = spark.createDataFrame([(1, "a", True)], "doc_id long, text string, good boolean")
    for labelled in (rows, rows.limit(0)):
        model = quality_classifier.fit(labelled)
        assert 0 <= model.scores(["anything", None])[0] <= 1


def test_language_of_texts_held_out(spark):
    draw = random.Random(2)
    rows = [(i, prose(draw, lang, draw.randint(2, 50)), lang) for i in range(200) for lang in WORDS]
    rows += [(900, None, "en"), (901, "12 !?", "fr"), (902, "", None), (903, "ж" * 50, None), (904, "😀 😀", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    found = language_id.predict(docs, F.col("doc_id") % 3 > 0).collect()
    assert len(found) == len(rows)
    assert all(r.lang_pred == r.lang for r in found if r.doc_id < 200)
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {900, 901, 902, 904}
    assert next(r for r in found if r.doc_id == 903).rejected
    assert {r.lang_pred for r in language_id.predict(docs, F.lit(False)).collect()} == {"und"}


def plain_kneser_ney(texts):
    """log p of the last letter of every four, from sets and dictionaries. Returns a function of (lang, four letters)."""
    grams = {4: collections.Counter()}
    for lang, text in texts:
        spelt = "   " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
        grams[4].update((lang, spelt[i:i + 4]) for i in range(len(spelt) - 3))
    for n in (3, 2, 1):
        grams[n] = collections.Counter((lang, g[1:]) for lang, g in grams[n + 1])
    letters = len({g for _, g in grams[1]}) + 1
    cut = {}
    for n, own in grams.items():
        once, twice = (list(own.values()).count(k) for k in (1, 2))
        cut[n] = once / (once + 2 * twice) if once and twice else 0.5

    def p(lang, gram):
        n = len(gram)
        if not n:
            return 1 / letters
        after = [c for (own, g), c in grams[n].items() if own == lang and g[:-1] == gram[:-1]]
        if not after:
            return p(lang, gram[1:])
        seen = grams[n][lang, gram]
        return (max(seen - cut[n], 0) + cut[n] * len(after) * p(lang, gram[1:])) / sum(after)
    return p, grams[4]


def test_models_equal_plain_kneser_ney(spark):
    draw = random.Random(6)
    texts = [(lang, prose(draw, lang, 8)) for lang in WORDS for _ in range(6)] + [("en", "𠀀𠀁 𠀀"), ("fr", "a1b")]
    models = language_id.fit(spark.createDataFrame(texts, "lang string, text string"))
    # Letters beyond 16 bits count like any other rare letters.
    p, grams = plain_kneser_ney([t for t in texts if "𠀀" not in t[1]] + [("en", "ꀀꀁ ꀀ")])
    known = sorted({g for _, g in grams if "ꀀ" not in g and "ꀁ" not in g})
    packed = np.array([sum(ord(c) << 16 * (3 - i) for i, c in enumerate(g)) for g in known], np.uint64)
    for k, lang in enumerate(models.langs):
        expected = [p(lang, g) for g in known]
        met = np.array([(lang, g) in grams for g in known])
        assert np.allclose(np.exp(models.log_probabilities(packed)[met, k]), np.array(expected)[met], rtol=1e-4)


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = collections.Counter(zip(words, words[1:], words[2:], strict=False))
    again = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(again))


def test_statistics_equal_plain_counts():
    draw = random.Random(3)
    texts = ["".join(draw.choice("ab#é \n\t ") for _ in range(draw.randint(0, 80))) for _ in range(300)]
    texts += [None, "", "a a a a", "x\n\nx\n x"]
    found = text_statistics(texts)
    assert [tuple(r[:5]) for r in found.itertuples(index=False)] == [counted(t) for t in texts]


def test_outliers_of_a_source_go(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 9)))
    rows = [(i, " ".join(word() for _ in range(draw.randint(60, 200))), "en", None if i % 2 else "s") for i in range(200)]
    rows += [(i, " ".join(word().upper() + "###" for _ in range(90)), "en", "s") for i in range(200, 220)]
    rows += [(300, None, None, None), (301, "short text", "en", "s"), (302, "a b c " * 50, "en", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in quality_rules(docs).collect()}
    assert len(found) == len(rows)
    assert {i for i, r in found.items() if r.kept} == set(range(200))
    assert {i for i, r in found.items() if r.base_failed} == {300, 301, 302}
    assert quality_rules(docs.limit(0)).count() == 0
