"""Personal data in texts, found from anchors.

One pass of an Aho-Corasick automaton over a text finds the places where personal data can be: at-signs,
schemes, plus signs, digits, bank country codes and words such as "password". At each of them a small parser
extends the find to both sides and checks what it got, so text without anchors costs no more than that pass.

Kinds of spans: ``email``, ``ip``, ``card`` and ``phone``; ``iban`` (with its check digits), ``login`` (a web
address that names a user before its host), ``account`` (the number after a word such as "account" or "passport")
and ``secret`` (the value of a password, token or key). Spans of one kind never overlap, those of different kinds can.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstat.llm.common import read_table

NUMBERED = ("email", "ip", "card", "phone")
KINDS = (*NUMBERED, "iban", "login", "account", "secret")
SPANS = "array<struct<kind: string, start: int, end: int>>"

# Length of the bank account numbers (IBAN) of each country.
IBAN_LENGTHS = """AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29 ES24
FI18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LI21 LT20 LU20
LV21 MC27 MD24 ME22 MK19 MR27 MT31 MU30 NL18 NO15 PK24 PL28 PS29 PT25 QA29 RO24 RS22 SA24 SE24 SI19 SK24 SM27 TN24
TR26 UA29 VA22 XK20"""
ACCOUNT_CUES = "account konto compte cuenta passport passeport pasaporte ssn"
SECRET_CUES = "password passwd passwort secret token api_key apikey api-key"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++){0,3}+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_LOGIN = re.compile(r"""[^\s/@"'<>]+@[^\s"'<>]*[^\s"'<>.,;:!?)]""")
_ACCOUNT = re.compile(r"(?: ?(?:no|nr|number)\b\.?)?[ :=#]{1,3}([A-Z]{0,3}[0-9](?:[ -]?[0-9]){5,19})(?![0-9A-Za-z])")
_SECRET = re.compile(r"""["']?[ ]{0,2}[:=][ ]{0,2}["']?([^\s"',;]{6,})""")

Span = tuple[int, int]


def _email(text: str, at: int, free: int) -> tuple[Span | None, int]:
    start = at
    while start > free and text[start - 1] in _LOCAL:
        start -= 1
    domain = _DOMAIN.match(text, at + 1)
    return ((start, domain.end()), domain.end()) if domain and start < at else (None, free)


def _ip(text: str, at: int, free: int) -> tuple[Span | None, int]:
    found = _DOTTED.match(text, at)
    parts = [p.lstrip("0") for p in found.group().split(".")]
    valid = len(parts) == 4 and all(len(p) < 3 or len(p) == 3 and p <= "255" for p in parts)
    return found.span() if valid else None, found.end()


def _card(text: str, at: int, free: int) -> tuple[Span | None, int]:
    found = _DIGITS.match(text, at)
    digits = [int(c) for c in found.group() if c not in " -"] if found.end() - at < 40 else []
    doubled = sum(digits[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])
    return found.span() if 16 <= len(digits) <= 19 and doubled % 10 == 0 else None, found.end()


def _phone(text: str, at: int, free: int) -> tuple[Span | None, int]:
    found = _PHONE.match(text, at)
    if not found:
        return None, free
    return found.span() if 8 <= sum(map(found.group().count, "0123456789")) <= 15 else None, found.end()


def _iban(text: str, at: int, free: int) -> tuple[Span | None, int]:
    found = _IBAN.match(text, at)
    if not found or at and text[at - 1].isalnum():
        return None, free
    end, length = at, _LENGTHS[text[at:at + 2]]
    while length and end < found.end():
        length -= text[end] != " "
        end += 1
    code = text[at:end].replace(" ", "")
    whole = not length and not text[end:end + 1].isalnum()
    return ((at, end), end) if whole and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1 \
        else (None, free)


def _login(text: str, at: int, free: int) -> tuple[Span | None, int]:
    start = at
    while start > free and text[start - 1] in _LOCAL:
        start -= 1
    found = _LOGIN.match(text, at + 3)
    return ((start, found.end()), found.end()) if found and start < at else (None, free)


def _after_cue(pattern: re.Pattern) -> Callable[[str, int, int], tuple[Span | None, int]]:
    def parse(text: str, at: int, free: int) -> tuple[Span | None, int]:
        found = pattern.match(text, at + 1)
        return (found.span(1), found.end(1)) if found else (None, free)
    return parse


_LENGTHS = {word[:2]: int(word[2:]) for word in IBAN_LENGTHS.split()}
_PARSERS = {"email": _email, "ip": _ip, "card": _card, "phone": _phone, "iban": _iban, "login": _login,
            "account": _after_cue(_ACCOUNT), "secret": _after_cue(_SECRET)}


def _anchors() -> ahocorasick.Automaton:
    """The automaton; each anchor comes with the kinds that it can begin and how far before its end they do.

    What a cue announces begins after it, so for cues that is the last letter.
    """
    digits = "0123456789"
    kinds = {"@": ["email"], "+": ["phone"], "://": ["login"]} | {d: ["ip", "card"] for d in digits}
    kinds |= {country + d: ["iban"] for country in _LENGTHS for d in digits}
    for kind, cues in (("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        kinds |= {written: [kind] for cue in cues.split() for written in (cue, cue.upper(), cue.capitalize())}
    automaton = ahocorasick.Automaton()
    for anchor, own in kinds.items():
        automaton.add_word(anchor, (0 if own[0] in ("account", "secret") else len(anchor) - 1, own))
    automaton.make_automaton()
    return automaton


_ANCHORS = _anchors()


def spans_of(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data in a text, by kind in the order of KINDS, then by start.

    Positions count code points; ``end`` is exclusive. What has the form of a kind but fails its check is
    passed over as a whole.
    """
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    free = dict.fromkeys(KINDS, 0)      # where the search for each kind goes on
    for last, (before, kinds) in _ANCHORS.iter(text or ""):
        for kind in kinds:
            if last - before >= free[kind]:
                span, free[kind] = _PARSERS[kind](text, last - before, free[kind])
                if span:
                    found[kind].append(span)
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def personal_data(text: str | Column) -> Column:
    """The spans of personal data in a text column, as ``spans_of`` gives them; none for a null text."""
    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        spans, ends = [], [0]
        for value in texts:
            spans += spans_of(value.as_py())
            ends.append(len(spans))
        kinds, starts, stops = zip(*spans) if spans else ((), (), ())
        parts = [pa.array(kinds, pa.string()), pa.array(starts, pa.int32()), pa.array(stops, pa.int32())]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                        pa.StructArray.from_arrays(parts, names=["kind", "start", "end"]))

    return find(text)


def redacted(text: str | Column) -> Column:
    """The text with ``[kind]`` in place of each span; of spans that overlap, the first names the gap. Null stays null."""
    @F.pandas_udf("string")
    def cover(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(_covered, na_action="ignore")

    return cover(text)


def _covered(text: str) -> str:
    parts, done = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans_of(text)):
        if start >= done:
            parts += text[done:start], f"[{kind}]"
        done = max(done, end)
    return "".join([*parts, text[done:]])


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: how many spans of the numbered kinds, their digest, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", personal_data("text").alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    numbered = F.filter("found", lambda s: s["kind"].isin(*NUMBERED))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return docs.select("doc_id", *[count(kind) for kind in NUMBERED],
                       F.sha2(listed(numbered), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
