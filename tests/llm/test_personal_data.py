"""Personal data. All addresses, numbers and passwords below are made up for the tests."""

import random
import re

from fieldstat.llm.personal_data import personal_data, redacted, spans_of

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text: str) -> list[tuple[str, int, int]]:
    """A search with patterns, one kind after the other."""
    def valid(kind: str, found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in found.split(".")),
                "card": lambda: 16 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 8 <= len(digits) <= 15}[kind]()
    return [(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if valid(kind, m.group())]


def test_anchored_search_equals_patterns():
    pieces = ["a", "1", "2", "0", ".", "@", "-", " ", "+", "(", "25", "4929243537074654", "é", "x.y", "255", "😀"]
    luck = random.Random(3)
    for _ in range(20_000):
        text = "".join(luck.choices(pieces, k=luck.randint(0, 25)))
        assert [s for s in spans_of(text) if s[0] in PATTERNS] == plain(text), text


def test_accounts_logins_and_secrets():
    text = ('My account no 12345678, password="abcdefg1". IBAN DE89 3704 0044 0532 0130 00, not DE88 3704 0044 0532 0130 00. '
            "https://bob:pw@host.example/x, https://host.example/x")
    assert [(kind, text[a:b]) for kind, a, b in spans_of(text)] == [
        ("email", "pw@host.example"), ("iban", "DE89 3704 0044 0532 0130 00"), ("login", "https://bob:pw@host.example/x"),
        ("account", "12345678"), ("secret", "abcdefg1")]


def test_very_long_texts_take_linear_time():
    for piece in ("1", "1.", "a.b@", "+1 ", "token", "://a"):
        spans_of(piece * 200_000)
    assert spans_of("a" * 500_000 + "@b.c") == [("email", 0, 500_004)]


def test_columns_with_odd_rows(spark):
    rows = [(1, "Ask ann@host.example or +1 (227) 555-0199"), (1, "Ask ann@host.example or +1 (227) 555-0199"),
            (None, None), (2, ""), (3, "nothing here")]
    docs = spark.createDataFrame(rows, "found long, text string")
    got = docs.select("found", personal_data("text").alias("spans"), redacted("text").alias("safe")).collect()
    assert [[tuple(s) for s in r["spans"]] for r in got] == [spans_of(t) for _, t in rows]
    assert [r["safe"] for r in got] == ["Ask [email] or [phone]"] * 2 + [None, "", "nothing here"]
    assert docs.limit(0).select(personal_data("text")).collect() == []
