"""Language of documents by Kneser-Ney character models.

Each language has a model of four characters with interpolated Kneser-Ney smoothing, counted over
all texts to learn from. A text belongs to the language that spells it with the lowest
cross-entropy per character. A text that its best language spells clearly worse than that
language's own texts is marked as rejected.

Four characters are packed into one 64-bit number, so contexts and shorter n-grams are bit
shifts. Models are sorted arrays of such numbers with one column of probabilities per language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstat.llm.common import distinct, mixed, read_table, text_blocks, write_and_read_thin

ORDER = 4
SPACE = 32
_LETTER = np.array([chr(c).isalpha() for c in range(0x110000)])


def characters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, character): lower-case letters, with one space around and between words.

    Letters beyond 16 bits get one of the codes that no letter of 16 bits has.
    """
    own = [(t or "").lower() for t in texts]
    codes = np.frombuffer("".join(own).encode("utf-32-le", "surrogatepass"), np.uint32)
    doc = np.repeat(np.arange(len(own)), [len(t) for t in own])
    letter = _LETTER[codes]
    codes = np.where(codes > 0xFFFF, 0xD800 + codes % 0x2100, codes)
    codes = np.where(letter, codes, SPACE).astype(np.uint64)
    ends = np.r_[doc[1:] != doc[:-1], True] if len(doc) else np.empty(0, bool)
    # A space is kept after a letter of the same text; a text ends with one.
    keep = letter | np.r_[False, letter[:-1]] & np.r_[False, doc[1:] == doc[:-1]] if len(doc) else letter
    codes, doc, last = codes[keep], doc[keep], ends[keep] & letter[keep]
    if last.any():
        at = np.flatnonzero(last) + 1
        codes, doc = np.insert(codes, at, SPACE), np.insert(doc, at, doc[at - 1])
    return doc, codes


def packed(doc: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The last four characters up to each one; spaces stand before a text."""
    grams = codes.copy()
    for back in range(1, ORDER):
        before = np.full(len(codes), SPACE, np.uint64)
        before[back:] = np.where(doc[back:] == doc[:-back], codes[:-back], np.uint64(SPACE))
        grams |= before << np.uint64(16 * back)
    return grams


def count_grams(docs: DataFrame) -> DataFrame:
    """(lang, gram, n) over all rows of ``docs`` (lang, text)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)

        def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            return grams, np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64)

        for batch in batches:
            for lang, own in batch.groupby("lang"):
                texts = own["text"].tolist()
                for start, end in text_blocks(texts):
                    held[lang].append(np.unique(packed(*characters(texts[start:end])), return_counts=True))
                    if len(held[lang]) > 16:
                        held[lang] = [merged(held[lang])]
        for lang, parts in held.items():
            grams, n = merged(parts)
            yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "n": n})

    counted = docs.where("lang is not null and text is not null").select("lang", "text") \
        .mapInPandas(count, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModels:
    """Sorted n-grams of each length, with a log probability per language, and back-off weights of contexts."""
    langs: list[str]
    grams: list[np.ndarray]         # by length, 1 to ORDER
    logs: list[np.ndarray]          # (n-gram, language); NaN where the language lacks the n-gram
    contexts: list[np.ndarray]      # by length of the n-gram that follows from them, 2 to ORDER
    backoff: list[np.ndarray]       # log weight of the shorter n-gram; 0 where the context is unknown
    unknown: float                  # log probability of a character that a language lacks

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(cross-entropy in nats per character and language, characters) of each text."""
        total, chars = np.zeros((len(texts), len(self.langs))), np.zeros(len(texts), np.int64)
        for start, end in text_blocks(texts, 500_000):
            doc, codes = characters(texts[start:end])
            spelt = packed(doc, codes)
            grams = distinct(spelt)
            at = _positions(grams, spelt)
            logs = self.log_probabilities(grams)
            for k in range(len(self.langs)):
                total[start:end, k] = np.bincount(doc, logs[at, k], minlength=end - start)
            chars[start:end] = np.bincount(doc, minlength=end - start)
        return -total / np.maximum(chars, 1)[:, None], chars

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        out = np.full((len(grams), len(self.langs)), self.unknown)
        for length in range(1, ORDER + 1):
            part = grams & np.uint64((1 << 16 * length) - 1)
            if length > 1:
                out += _rows(self.contexts[length - 2], self.backoff[length - 2], part >> np.uint64(16), 0.0)
            known = _rows(self.grams[length - 1], self.logs[length - 1], part, np.nan)
            out = np.where(np.isnan(known), out, known)
        return out


def _positions(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each of ``wanted`` stands in the sorted ``keys``; a table of hashes answers for most of them."""
    top = np.uint64(44)
    table = np.zeros(1 << 20, np.int64)
    table[mixed(keys) >> top] = np.arange(len(keys))
    at = table[mixed(wanted) >> top]
    rest = np.flatnonzero(keys[at] != wanted) if len(keys) else at
    at[rest] = np.searchsorted(keys, wanted[rest])
    return at


def _rows(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[at] == wanted)[:, None], values[at], missing)


def _shorter(gram: str, length: int) -> Column:
    """The last ``length`` characters of an n-gram."""
    return F.col(gram).bitwiseAND(F.lit((1 << 16 * length) - 1))


def _fetched(rows: DataFrame, value: str, langs: list[str], fill: float) -> tuple[np.ndarray, np.ndarray]:
    """The sorted keys of ``rows`` (lang, key, ``value``) and the logarithms of their values by language."""
    place = F.array_position(F.array(*[F.lit(v) for v in langs]), F.col("lang")) - 1
    table = rows.select(place.cast("int").alias("lang"), "key", F.log(value).cast("float").alias("log")).toArrow()
    keys, at = np.unique(table["key"].to_numpy().view(np.uint64), return_inverse=True)
    out = np.full((len(keys), len(langs)), fill, np.float32)
    out[at, table["lang"].to_numpy()] = table["log"].to_numpy()
    return keys, out


def fit(docs: DataFrame) -> LanguageModels | None:
    """Interpolated Kneser-Ney models of all languages in ``docs`` (lang, text); null if there is none.

    All texts and all their n-grams count. Counts, discounts and probabilities are aggregates; only the finished
    models are fetched. They grow with the number of different sequences of four letters.
    """
    levels = [write_and_read_thin(count_grams(docs), "grams")]
    langs = sorted(r["lang"] for r in levels[0].select("lang").distinct().collect())
    if not langs:
        return None
    # Shorter n-grams count the different characters that stand before them.
    for length in range(ORDER - 1, 0, -1):
        levels.insert(0, write_and_read_thin(levels[0].groupBy("lang", _shorter("gram", length).alias("gram")).agg(
            F.count(F.lit(1)).alias("n")), "grams"))
    letters = levels[0].select("gram").distinct().count() + 1
    lower = levels[0].select("lang", F.col("gram").alias("end"), F.lit(1 / letters).alias("below"))
    grams, logs, contexts, weights = [], [], [], []
    for length, own in enumerate(levels, 1):
        once, twice = own.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        own = own.withColumns({"context": F.shiftrightunsigned("gram", 16), "end": _shorter("gram", max(1, length - 1))})
        seen = own.groupBy("lang", "context").agg(F.sum("n").alias("all"), F.count(F.lit(1)).alias("kinds"))
        seen = seen.withColumn("weight", F.lit(discount) * F.col("kinds") / F.col("all"))
        p = (F.col("n") - F.lit(discount)) / F.col("all") + F.col("weight") * F.col("below")
        found = write_and_read_thin(own.join(seen, ["lang", "context"]).join(lower, ["lang", "end"])
                                    .select("lang", F.col("gram").alias("key"), p.alias("p")), "probabilities")
        lower = found.select("lang", F.col("key").alias("end"), F.col("p").alias("below"))
        g, values = _fetched(found, "p", langs, np.nan)
        grams.append(g), logs.append(values)
        if length > 1:
            c, values = _fetched(seen.select("lang", F.col("context").alias("key"), "weight"), "weight", langs, 0.0)
            contexts.append(c), weights.append(values)
    return LanguageModels(langs, grams, logs, contexts, weights, float(np.log(discount / letters / 100)))


def identify(models: LanguageModels, text: str = "text") -> Column:
    """Struct of lang, score (0 to 1) and entropy; lang is ``und`` for a text without letters.

    The score is the best language's share when the languages compete for the whole text.
    """
    @F.pandas_udf("lang string, score double, entropy double")
    def of(texts: pd.Series) -> pd.DataFrame:
        entropy, chars = models.entropies(texts.tolist())
        best = entropy.argmin(axis=1)
        least = entropy[np.arange(len(best)), best]
        odds = np.exp(-np.minimum((entropy - least[:, None]) * chars[:, None], 700)).sum(axis=1)
        return pd.DataFrame({"lang": np.where(chars > 0, np.array(models.langs, object)[best], "und"),
                             "score": np.where(chars > 0, 1 / odds, 0.0), "entropy": least})

    return of(text)


def predict(docs: DataFrame, learn: Column, accept: float = 0.999) -> DataFrame:
    """Add lang_pred, score and rejected to ``docs`` (doc_id, text, lang), in place of columns of these names.

    Other columns but text stay.

    Models are fitted to the rows where ``learn`` holds. A text is rejected if its best language spells it
    with a higher cross-entropy than ``accept`` of the learnt texts of that language have, or if
    it has no letter. Without anything to learn from every text is ``und``.
    """
    docs = docs.withColumn("_learn", learn)
    models = fit(docs.where("_learn"))
    if models is None:
        return docs.drop("text", "_learn").withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0),
                                                        "rejected": F.lit(True)})
    found = write_and_read_thin(docs.withColumn("_found", identify(models)).drop("text"), "languages")
    limits = found.where("_learn and lang = _found.lang").groupBy("lang").agg(
        F.percentile_approx("_found.entropy", accept, 10_000).alias("_limit")).withColumnRenamed("lang", "lang_pred")
    named = found.withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")})
    return named.join(F.broadcast(limits), "lang_pred", "left").withColumn(
        "rejected", F.coalesce(F.col("_found.entropy") > F.col("_limit"), F.col("lang_pred") == "und")) \
        .drop("_learn", "_found", "_limit")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the two thirds of them that are not held out."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    return predict(docs, ~F.col("held_out")).select("doc_id", "held_out", "lang_pred", "score", "rejected")
