"""Misspellings and rare forms of words, tied to the common form one letter away.

The vocabulary is indexed by bit slices: for every position and letter, a bitset tells which words have that letter
there. A word is compared with all others at once. Going through its letters, a few bitsets follow the words that agree
so far without an error and with exactly one: a letter replaced, or one letter more or less, which shifts the positions by one.
Words that begin alike share these steps.

Words one letter apart agree in their first or in their last letters. The vocabulary is therefore dealt out by both,
and a word meets only those that it can be near to. Large shares are split further, so no task grows with the vocabulary.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldstat.llm.common import write_and_read_thin

TASK_WORDS = 5000        # words in the shares of one task, as far as shares can be kept apart
SHARE_WORDS = 20_000     # words that a task indexes at a time, and as many that it compares with them


def document_words(docs: DataFrame) -> DataFrame:
    """(doc_id, word): every run of Latin letters in ``docs`` (doc_id, text), A-Z in lower case.

    A null text has none; repeated rows count each time.
    """
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(small, F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("word"))


class PositionIndex:
    """For every (position, letter) the set of words that have it there, as the bits of one number."""

    def __init__(self, words: list[str]):
        # Long words come first: only they have late positions, whose numbers then stay short.
        self.words = sorted(words, key=len, reverse=True)
        self.letters: dict[tuple[int, str], int] = defaultdict(int)
        self.lengths: dict[int, int] = defaultdict(int)
        for number, word in enumerate(self.words):
            self.lengths[len(word)] |= 1 << number
            for position, letter in enumerate(word):
                self.letters[position, letter] |= 1 << number

    def near(self, questions: list[str], start: int, at_end: bool) -> Iterator[tuple[str, str]]:
        """(question, word) for all words that are one inserted, deleted or replaced letter away.

        With ``at_end``, words that share the first ``start`` letters of the question are left out.
        """
        has = self.letters.get
        everything = (1 << len(self.words)) - 1
        # After each letter: words that agree so far; with one letter replaced; with one less; with one more.
        steps = [(everything, 0, 0, everything)]
        last = ""
        for question in sorted(questions):
            same = 0
            while same < min(len(last), len(question)) and last[same] == question[same]:
                same += 1
            del steps[same + 1:]
            for i in range(len(steps) - 1, len(question)):
                letter = question[i]
                exact, replaced, less, more = steps[-1]
                here = has((i, letter), 0)
                agreeing = exact & here
                steps.append((agreeing, replaced & here | exact ^ agreeing, less & has((i - 1, letter), 0) | exact,
                              more & has((i + 1, letter), 0) | agreeing))
            last, n = question, len(question)
            _, replaced, less, more = steps[-1]
            found = replaced & self.lengths.get(n, 0) | less & self.lengths.get(n - 1, 0) | more & self.lengths.get(n + 1, 0)
            if at_end:
                found &= ~steps[min(start, n)][0]
            while found:
                number = found.bit_length() - 1
                found ^= 1 << number
                yield question, self.words[number]


def near_words(words: DataFrame, min_length: int) -> DataFrame:
    """(word, near): all pairs of ``words`` (word, each once) that one letter separates, in both directions.

    No word may be shorter than ``min_length``.
    """
    half = min_length // 2
    ends = F.array(F.struct(F.lit(False).alias("at_end"), F.substring("word", 1, half).alias("part")),
                   F.struct(F.lit(True).alias("at_end"), F.right("word", F.lit(half)).alias("part")))
    dealt = words.select("word", F.inline(ends))
    # A share of n rows of cells: each word is indexed along one row and compared along one column.
    sizes = dealt.groupBy("at_end", "part").agg(F.floor(F.count(F.lit(1)) / SHARE_WORDS).alias("more"))
    own = F.pmod(F.xxhash64("word"), F.col("more") + 1)
    cells = F.expr("array_distinct(concat(transform(sequence(0, more), x -> struct(own AS row, x AS column)), "
                   "transform(sequence(0, more), x -> struct(x AS row, own AS column))))")
    tasks = dealt.join(sizes, ["at_end", "part"]).withColumn("own", own).select("at_end", "part", "word", "own", F.inline(cells))

    def compare(key: tuple[pa.Scalar, ...], share: pa.Table) -> pa.Table:
        at_end, _, row, column = (k.as_py() for k in key)
        rows = list(zip(share["word"].to_pylist(), share["own"].to_pylist()))
        index = PositionIndex([word for word, own in rows if own == row])
        pairs = list(index.near([word for word, own in rows if own == column], half, at_end))
        return pa.table({"word": pa.array([a for a, _ in pairs], pa.string()),
                         "near": pa.array([b for _, b in pairs], pa.string())})

    share = ["at_end", "part", "row", "column"]
    return tasks.repartition(2 * words.count() // TASK_WORDS + 1, *share).groupBy(*share).applyInArrow(compare, "word string, near string")


def _followed(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where the forms lead in the end. Each round doubles the steps taken."""
    reached = write_and_read_thin(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = write_and_read_thin(reached.join(further, "root", "left"), "roots")
        reached = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next IS NOT NULL").isEmpty():
            return reached


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, dominance: int = 5) -> DataFrame:
    """Group the spellings in ``words`` (word: one row per occurrence; nulls count for nothing).

    Only words of at least ``min_length`` characters and ``min_count`` occurrences take part. Returns per word:
    form (its most frequent near word, ties by code point, if that occurs ``dominance`` times as often or more;
    else null), root (where the forms lead in the end; the word itself without a form), n, n_near and form_n.
    """
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    known = write_and_read_thin(counts.where(F.col("n") >= min_count), "vocabulary")
    pairs = near_words(known.select("word"), min_length).join(known.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                     F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near"))).alias("best"))
    common = -F.col("best.rank") >= dominance * F.col("n")
    found = known.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.rank")).alias("form_n"))
    found = write_and_read_thin(found, "forms")
    roots = _followed(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
