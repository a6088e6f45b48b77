"""The rule language on single rows: kinds of values, missing answers and refused texts."""

import pytest
from pyspark.sql import functions as F

from fieldstat.functions.rules import RuleError, Value, check_rule, compile_rule, parse_rule

# An invented household: numbers, a text, a list of codes and questions without an answer.
ANSWERS = {"rooms": ("num", 4.0), "people": ("num", 6.0), "debt": ("num", 0.0), "street": ("txt", "Mill Lane"),
           "note": ("txt", ""), "pets": ("arr", ["cat", "hen"]), "tools": ("arr", []),
           "silent": ("num", None), "unsaid": ("txt", None), "unticked": ("arr", None)}
SQL_TYPE = {"num": "double", "txt": "string", "arr": "array<string>"}


def results(spark, rules):
    """Value of each rule for the household, all in one query."""
    schema = ", ".join(f"{name} {SQL_TYPE[kind]}" for name, (kind, _) in ANSWERS.items())
    home = spark.createDataFrame([tuple(v for _, v in ANSWERS.values())], schema)
    known = {name: Value(**{kind: f"`{name}`"}) for name, (kind, _) in ANSWERS.items()}
    compiled = [compile_rule(r, known.get) for r in rules]
    row = home.select(*[F.expr(v.get(k)).alias(f"{k}{i}") for i, v in enumerate(compiled)
                        for k in ("boo", "txt", "num")]).first()
    return [next((row[f"{k}{i}"] for k in ("boo", "txt", "num") if row[f"{k}{i}"] is not None), None)
            for i in range(len(rules))]


GROUPS = {
    "and, or and not give truth values": {
        "rooms and people": True, "rooms and debt": False, "debt or street": True, "note or tools or unsaid": False,
        "not pets": False, "not unticked": True, "(people or silent) + 1": 2.0},
    "extremes and sums take single values, several and lists": {
        "max(people)": 6.0, "min(street)": "Mill Lane", "max(rooms, silent, people)": 6.0, "min([people, 5, silent])": 5.0,
        "sum(rooms)": 4.0, "sum([rooms, people, silent])": 10.0, "sum(silent, unsaid)": None, "min()": None,
        "max(pets)": "hen", "sum(pets)": None, "max(street, rooms)": None, "min('b', 'a')": "a"},
    "membership": {
        "'hen' in pets": True, "'cow' not in pets": True, "'cow' not in unticked": False, "3 in rooms": False,
        "3 not in rooms": False, "'Lane' in street": True, "'Road' not in street": True, "3 not in street": False,
        "rooms in (2, 4)": True, "silent not in [1]": True, "'x' in []": False, "3 not in pets": True},
    "missing answers": {
        "silent > 3": False, "silent == unsaid": True, "silent != 0": True, "silent * 2": None, "people / debt": None,
        "people % debt": None, "count(unticked)": 0.0, "count(street)": 1.0, "is_empty(note)": True,
        "not_empty(tools)": False, "never_asked": None, "selected(unticked, 'cat')": False, "len(unsaid)": None},
    "arithmetic and comparison": {
        "people - rooms ** 2": -10.0, "-people // rooms": -2.0, "round(people / rooms)": 2.0, "round(2 / 3, 3)": 0.667,
        "2 < rooms <= 4 < people": True, "6 > rooms > 5": False, "street < 'N'": True, "street < 9": False,
        "people == '6'": False, "abs(rooms - people)": 2.0},
    "choice and conversion": {
        "'crowded' if people > rooms else 'roomy'": "crowded", "selected(pets, 'cat')": True, "int('17')": 17.0,
        "int('many')": None, "float('1.25') * rooms": 5.0, "str(7)": "7", "  ": True},
}


@pytest.mark.parametrize("about", GROUPS)
def test_rules(spark, about):
    expected = GROUPS[about]
    found = dict(zip(expected, results(spark, expected), strict=True))
    assert found == pytest.approx(expected) if about.startswith("arith") else found == expected


@pytest.mark.parametrize("text", [
    "rooms +", "rooms = 4", "pets[1]", "street.lower()", "sorted(pets)", "sum(x for x in pets)", "{'a': 1}", "rooms is 4",
    "abs(rooms, people)", "selected(pets)", "len()", "round(rooms, 1, 2)", "str(value=rooms)", "max(*pets)", "b'raw'"])
def test_texts_outside_the_language(text):
    with pytest.raises(RuleError):
        parse_rule(text)
    assert check_rule(text) == (False, None)


def test_long_rules_stay_proportional():
    size = lambda n: len(compile_rule(" and ".join(f"rooms > {i} or street" for i in range(n)),
                                      {"rooms": Value(num="r", txt="s"), "street": Value(txt="t")}.get).boo)
    assert size(80) < 2.1 * size(40)


def test_referenced_names():
    assert check_rule("people / max(rooms, 1) > people") == (True, ["people", "rooms"])
    assert check_rule(None) == (True, [])
