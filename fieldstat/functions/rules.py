"""Questionnaire rules compiled to Spark SQL expressions.

Relevance, constraint and calculation rules are short Python-like expressions
(``age >= 18 and sexe == 'F'``, ``revenu / max(nb_membres, 1)``). A rule text is
parsed once on the driver with Python's own ``ast`` module, checked against a
whitelist of constructs, and compiled into Spark SQL expression text that the
executors evaluate over whole tables, inside generated code, with no Python in
the row path. Emitting text (one ``F.expr`` per compiled rule set) keeps the
driver-side cost independent of the rule's size.

Values are dynamically typed in the rule language, so a compiled value is a
``Value``: one expression per possible kind (number, text, list of codes,
timestamp, boolean), of which at most one is non-null on a row. The semantics are
those of the rule language: ``and``/``or`` give a truth value (null, 0, ''
and [] are false), null-safe ``==``, ordering across kinds or with null is
false, a null operand or a zero divisor gives null, a failing conversion gives
null.
"""

from __future__ import annotations

import ast
from collections.abc import Callable
from dataclasses import dataclass, field

FUNCTIONS = ("min", "max", "sum", "abs", "round", "len", "int", "float", "str", "count",
             "selected", "is_empty", "not_empty")

#: Fewest and most arguments of each function; null: any number.
_ARGUMENTS = {"min": (0, None), "max": (0, None), "sum": (0, None), "round": (1, 2), "selected": (2, 2)}

_ALLOWED_NODES = (
    ast.Expression, ast.BoolOp, ast.And, ast.Or, ast.BinOp, ast.Add, ast.Sub, ast.Mult, ast.Div,
    ast.FloorDiv, ast.Mod, ast.Pow, ast.UnaryOp, ast.Not, ast.USub, ast.UAdd, ast.Compare, ast.Eq,
    ast.NotEq, ast.Lt, ast.LtE, ast.Gt, ast.GtE, ast.In, ast.NotIn, ast.IfExp, ast.Call, ast.Name,
    ast.Load, ast.Constant, ast.List, ast.Tuple, ast.Set,
)


class RuleError(ValueError):
    """The text is not a rule of the language."""


def parse_rule(text: str) -> ast.Expression:
    """Parse and validate a rule; raise ``RuleError`` for syntax errors or forbidden constructs."""
    try:
        tree = ast.parse(text.strip(), mode="eval")
    except (SyntaxError, ValueError) as exc:
        raise RuleError(f"syntax error: {exc}") from exc
    for node in ast.walk(tree):
        if not isinstance(node, _ALLOWED_NODES):
            raise RuleError(f"construct not allowed: {type(node).__name__}")
        if isinstance(node, ast.Call):
            if not isinstance(node.func, ast.Name) or node.func.id not in FUNCTIONS:
                raise RuleError("unknown function")
            if node.keywords or any(isinstance(a, ast.Starred) for a in node.args):
                raise RuleError("keyword or starred arguments are not allowed")
            least, most = _ARGUMENTS.get(node.func.id, (1, 1))
            if len(node.args) < least or most is not None and len(node.args) > most:
                raise RuleError(f"wrong number of arguments for {node.func.id}")
        if isinstance(node, ast.Constant) and not isinstance(
                node.value, (int, float, str, bool, type(None))):
            raise RuleError("constant type not allowed")
    return tree


def rule_variables(tree: ast.Expression) -> list[str]:
    """Distinct variable names a parsed rule references, sorted."""
    calls = {id(n.func) for n in ast.walk(tree) if isinstance(n, ast.Call)}
    return sorted({n.id for n in ast.walk(tree) if isinstance(n, ast.Name) and id(n) not in calls})


def check_rule(text: str | None) -> tuple[bool, list[str] | None]:
    """(valid, referenced variables) of a rule text; an empty rule is valid and references nothing."""
    if text is None or not text.strip():
        return True, []
    try:
        return True, rule_variables(parse_rule(text))
    except RuleError:
        return False, None


# -- SQL text helpers -------------------------------------------------------------

TYPES = {"num": "DOUBLE", "txt": "STRING", "arr": "ARRAY<STRING>", "dat": "TIMESTAMP_NTZ",
         "boo": "BOOLEAN"}
TRUE, FALSE = "TRUE", "FALSE"


def sql_string(s: str) -> str:
    """A Spark SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_number(v: float) -> str:
    return f"CAST({float(v)!r} AS DOUBLE)"


def _case(cond: str, a: str, b: str) -> str:
    return f"CASE WHEN {cond} THEN {a} ELSE {b} END"


def _coalesce(parts: list[str], last: str) -> str:
    return f"coalesce({', '.join(parts + [last])})" if parts else last


def _and(parts: list[str]) -> str:
    return "(" + " AND ".join(parts) + ")" if parts else TRUE


# -- dynamically typed values ---------------------------------------------------


@dataclass
class Value:
    """A rule value: per-kind SQL expressions, at most one non-null per row."""
    num: str | None = None
    txt: str | None = None
    arr: str | None = None
    dat: str | None = None
    boo: str | None = None
    is_int: bool = field(default=False)
    literal: object = None

    def get(self, kind: str) -> str:
        c = getattr(self, kind)
        return c if c is not None else f"CAST(NULL AS {TYPES[kind]})"

    def number(self) -> str:
        """Numeric view: numbers, and booleans as 1/0 (as in Python arithmetic)."""
        if self.num is None and self.boo is None:
            return "CAST(NULL AS DOUBLE)"
        if self.boo is None:
            return self.num
        if self.num is None:
            return f"CAST({self.boo} AS DOUBLE)"
        return f"coalesce({self.num}, CAST({self.boo} AS DOUBLE))"

    def has_number(self) -> bool:
        return self.num is not None or self.boo is not None

    def is_null(self) -> str:
        parts = [f"({getattr(self, k)}) IS NULL" for k in TYPES if getattr(self, k) is not None]
        return _and(parts)

    def truthy(self) -> str:
        """Python truthiness; null is false."""
        parts = []
        if self.boo is not None:
            parts.append(self.boo)
        if self.num is not None:
            parts.append(f"({self.num}) <> 0")
        if self.txt is not None:
            parts.append(f"length({self.txt}) > 0")
        if self.arr is not None:
            parts.append(f"size({self.arr}) > 0")
        if self.dat is not None:
            parts.append(f"CASE WHEN ({self.dat}) IS NOT NULL THEN TRUE END")
        return _coalesce(parts, FALSE)


NULL = Value()


def column_value(prefix: str) -> Value:
    """The value held in the four columns ``<prefix>__num/txt/arr/dat``."""
    return Value(**{k: f"`{prefix}__{k}`" for k in ("num", "txt", "arr", "dat")})


def choose(cond: str, a: Value, b: Value) -> Value:
    """Per row: ``a`` where cond is true, else ``b`` (kind by kind)."""
    out = Value(is_int=a.is_int and b.is_int)
    for k in TYPES:
        if getattr(a, k) is None and getattr(b, k) is None:
            continue
        setattr(out, k, _case(cond, a.get(k), b.get(k)))
    return out


def merge_by(key: str, cases: dict[str, Value]) -> Value:
    """Per row: the value of the case whose label equals the SQL expression ``key``."""
    out = Value()
    for k in TYPES:
        whens = [f"WHEN {sql_string(label)} THEN {getattr(v, k)}"
                 for label, v in cases.items() if getattr(v, k) is not None]
        if whens:
            setattr(out, k, f"CASE {key} {' '.join(whens)} END")
    return out


def _eq(a: Value, b: Value) -> str:
    """Python ``==``: null-safe, kinds compared with their own kind only."""
    parts = [f"CASE WHEN {a.is_null()} AND {b.is_null()} THEN TRUE END",
             f"CASE WHEN {a.is_null()} OR {b.is_null()} THEN FALSE END"]
    if a.has_number() and b.has_number():
        parts.append(f"({a.number()}) = ({b.number()})")
    for k in ("txt", "arr", "dat"):
        if getattr(a, k) is not None and getattr(b, k) is not None:
            parts.append(f"({getattr(a, k)}) = ({getattr(b, k)})")
    return _coalesce(parts, FALSE)


_ORDER = {ast.Lt: "<", ast.LtE: "<=", ast.Gt: ">", ast.GtE: ">="}


def _order(op: type, a: Value, b: Value) -> str:
    """Ordering comparison; false with a null operand or across kinds."""
    sym = _ORDER[op]
    parts = []
    if a.has_number() and b.has_number():
        parts.append(f"({a.number()}) {sym} ({b.number()})")
    for k in ("txt", "dat"):
        if getattr(a, k) is not None and getattr(b, k) is not None:
            parts.append(f"({getattr(a, k)}) {sym} ({getattr(b, k)})")
    return _coalesce(parts, FALSE)


def _to_text(v: Value) -> str:
    parts = []
    if v.txt is not None:
        parts.append(v.txt)
    if v.num is not None:
        parts.append(f"CAST(CAST({v.num} AS BIGINT) AS STRING)" if v.is_int else f"CAST({v.num} AS STRING)")
    if v.boo is not None:
        parts.append(f"CASE WHEN {v.boo} THEN 'True' WHEN NOT {v.boo} THEN 'False' END")
    if v.dat is not None:
        parts.append(f"date_format({v.dat}, 'yyyy-MM-dd HH:mm:ss')")
    return _coalesce(parts, "CAST(NULL AS STRING)")


def _arith(op: ast.operator, a: Value, b: Value) -> Value:
    x, y = a.number(), b.number()
    ints = a.is_int and b.is_int
    if isinstance(op, ast.Add):
        out = Value(num=f"({x}) + ({y})", is_int=ints)
        if a.txt is not None and b.txt is not None:
            out.txt = f"concat({a.txt}, {b.txt})"
        if a.arr is not None and b.arr is not None:
            out.arr = f"concat({a.arr}, {b.arr})"
        return out
    if isinstance(op, ast.Sub):
        return Value(num=f"({x}) - ({y})", is_int=ints)
    if isinstance(op, ast.Mult):
        return Value(num=f"({x}) * ({y})", is_int=ints)
    if isinstance(op, ast.Div):
        return Value(num=f"CASE WHEN ({y}) <> 0 THEN ({x}) / ({y}) END")
    if isinstance(op, ast.FloorDiv):
        return Value(num=f"CASE WHEN ({y}) <> 0 THEN CAST(floor(({x}) / ({y})) AS DOUBLE) END", is_int=ints)
    if isinstance(op, ast.Mod):
        return Value(num=f"CASE WHEN ({y}) <> 0 THEN ({x}) - ({y}) * floor(({x}) / ({y})) END", is_int=ints)
    if isinstance(op, ast.Pow):
        p = f"pow({x}, {y})"
        return Value(num=f"CASE WHEN NOT isnan({p}) AND NOT (({x}) = 0 AND ({y}) < 0) THEN {p} END",
                     is_int=ints)
    raise RuleError("operator not allowed")


def _round_digits(x: str, digits: Value) -> str:
    """Half-even rounding to a number of digits; a literal count rounds in decimal."""
    if digits.is_int and isinstance(digits.literal, int):
        return f"bround({x}, {int(digits.literal)})"
    d = digits.number()
    return f"CASE WHEN ({d}) IS NOT NULL THEN bround(({x}) * pow(10, {d}), 0) / pow(10, {d}) END"


def _extreme(name: str, args: list[Value]) -> Value:
    """Smallest or largest of the non-null arguments; one list argument stands for its elements.

    Numbers compare with numbers, texts with texts, times with times; mixed kinds give null.
    """
    pick = {"min": "least", "max": "greatest"}[name]
    found: dict[str, str] = {}
    for k in ("num", "txt", "dat"):
        own = [a.number() if k == "num" else getattr(a, k) for a in args
               if (a.has_number() if k == "num" else getattr(a, k) is not None)]
        if own:
            found[k] = own[0] if len(own) == 1 else f"{pick}({', '.join(own)})"
    if len(args) == 1 and args[0].arr is not None:
        found["txt"] = _coalesce([found["txt"]] if "txt" in found else [], f"array_{name}({args[0].arr})")
    alone = {k: f"CASE WHEN {_and([f'({o}) IS NULL' for j, o in found.items() if j != k])} THEN {v} END"
             if len(found) > 1 else v for k, v in found.items()}
    return Value(**alone, is_int=all(a.is_int for a in args))


def _call(name: str, args: list[Value]) -> Value:
    if name in ("min", "max"):
        return _extreme(name, args) if args else NULL
    if name == "sum":
        nums = [a.number() for a in args if a.has_number()]
        if not nums:
            return NULL
        # A text or a list of codes cannot be added.
        other = [f"({getattr(a, k)}) IS NOT NULL" for a in args for k in ("txt", "arr", "dat")
                 if getattr(a, k) is not None]
        none = " OR ".join([_and([f"({n}) IS NULL" for n in nums]), *other])
        total = " + ".join(f"coalesce({n}, 0D)" for n in nums)
        return Value(num=f"CASE WHEN NOT ({none}) THEN {total} END", is_int=all(a.is_int for a in args))
    if name == "abs":
        return Value(num=f"abs({args[0].number()})", is_int=args[0].is_int)
    if name == "round":
        x = args[0].number()
        if len(args) == 1:
            return Value(num=f"bround({x}, 0)", is_int=True)
        return Value(num=_round_digits(x, args[1]))
    if name == "len":
        parts = []
        if args[0].txt is not None:
            parts.append(f"CAST(length({args[0].txt}) AS DOUBLE)")
        if args[0].arr is not None:
            parts.append(f"CAST(size({args[0].arr}) AS DOUBLE)")
        return Value(num=_coalesce(parts, "CAST(NULL AS DOUBLE)"), is_int=True)
    if name == "int":
        a = args[0]
        parts = [f"CAST(CAST({a.number()} AS BIGINT) AS DOUBLE)"] if a.has_number() else []
        if a.txt is not None:
            t = f"trim({a.txt})"
            parts.append(f"CASE WHEN {t} RLIKE '^[+-]?[0-9]+$' THEN CAST(CAST({t} AS BIGINT) AS DOUBLE) END")
        return Value(num=_coalesce(parts, "CAST(NULL AS DOUBLE)"), is_int=True)
    if name == "float":
        a = args[0]
        parts = [a.number()] if a.has_number() else []
        if a.txt is not None:
            parts.append(f"try_cast(trim({a.txt}) AS DOUBLE)")
        return Value(num=_coalesce(parts, "CAST(NULL AS DOUBLE)"))
    if name == "str":
        return Value(txt=_to_text(args[0]))
    if name == "count":
        a = args[0]
        size = [f"CAST(size({a.arr}) AS DOUBLE)"] if a.arr is not None else []
        return Value(num=_coalesce(size, f"CASE WHEN {a.is_null()} THEN 0D ELSE 1D END"), is_int=True)
    if name == "selected":
        a, code = args
        parts = []
        if a.arr is not None and code.txt is not None:
            parts.append(f"array_contains({a.arr}, {code.txt})")
        if a.txt is not None and code.txt is not None:
            parts.append(f"CASE WHEN ({a.txt}) IS NOT NULL THEN ({a.txt}) = ({code.txt}) END")
        return Value(boo=_coalesce(parts, FALSE))
    if name in ("is_empty", "not_empty"):
        a = args[0]
        empty = [a.is_null()]
        if a.txt is not None:
            empty.append(f"coalesce({a.txt}, 'x') = ''")
        if a.arr is not None:
            empty.append(f"coalesce(size({a.arr}), 1) = 0")
        test = "(" + " OR ".join(empty) + ")"
        return Value(boo=test if name == "is_empty" else f"NOT {test}")
    raise RuleError(f"unknown function {name}")


class _Compiler:
    def __init__(self, lookup: Callable[[str], Value | None]):
        self.lookup = lookup

    def contains(self, item: Value, seq_node: ast.AST, seq: Value) -> str:
        """Python ``in``; null where the right side holds nothing or the item cannot be looked for."""
        if isinstance(seq_node, (ast.List, ast.Tuple, ast.Set)):
            elems = [self.node(e) for e in seq_node.elts]
            return "(" + " OR ".join(_eq(item, e) for e in elems) + ")" if elems else FALSE
        parts = []
        if seq.arr is not None:
            found = f"coalesce(array_contains({seq.arr}, {item.txt}), FALSE)" if item.txt is not None else FALSE
            parts.append(f"CASE WHEN ({seq.arr}) IS NOT NULL THEN {found} END")
        if seq.txt is not None and item.txt is not None:
            parts.append(f"locate({item.txt}, {seq.txt}) > 0")
        return _coalesce(parts, "CAST(NULL AS BOOLEAN)")

    def node(self, n: ast.AST) -> Value:
        if isinstance(n, ast.Expression):
            return self.node(n.body)
        if isinstance(n, ast.Constant):
            v = n.value
            if v is None:
                return NULL
            if isinstance(v, bool):
                return Value(boo=TRUE if v else FALSE)
            if isinstance(v, (int, float)):
                return Value(num=sql_number(v), is_int=isinstance(v, int), literal=v)
            return Value(txt=sql_string(v))
        if isinstance(n, ast.Name):
            found = self.lookup(n.id)
            return found if found is not None else NULL
        if isinstance(n, (ast.List, ast.Tuple, ast.Set)):
            elems = [self.node(e) for e in n.elts]
            return Value(arr=f"array({', '.join(_to_text(e) for e in elems)})" if elems
                         else "CAST(array() AS ARRAY<STRING>)")
        if isinstance(n, ast.UnaryOp):
            v = self.node(n.operand)
            if isinstance(n.op, ast.Not):
                return Value(boo=f"NOT {v.truthy()}")
            if isinstance(n.op, ast.USub):
                lit = -v.literal if isinstance(v.literal, (int, float)) else None
                return Value(num=f"-({v.number()})", is_int=v.is_int, literal=lit)
            return Value(num=v.number(), is_int=v.is_int, literal=v.literal)
        if isinstance(n, ast.BinOp):
            return _arith(n.op, self.node(n.left), self.node(n.right))
        if isinstance(n, ast.BoolOp):
            word = " AND " if isinstance(n.op, ast.And) else " OR "
            return Value(boo="(" + word.join(self.node(v).truthy() for v in n.values) + ")")
        if isinstance(n, ast.Compare):
            left = self.node(n.left)
            result = []
            for op, right_node in zip(n.ops, n.comparators):
                right = self.node(right_node)
                if isinstance(op, ast.Eq):
                    c = _eq(left, right)
                elif isinstance(op, ast.NotEq):
                    c = f"NOT {_eq(left, right)}"
                elif isinstance(op, (ast.In, ast.NotIn)):
                    inside = self.contains(left, right_node, right)
                    c = f"coalesce({inside if isinstance(op, ast.In) else f'NOT {inside}'}, FALSE)"
                else:
                    c = _order(type(op), left, right)
                result.append(c)
                left = right
            return Value(boo=_and(result))
        if isinstance(n, ast.IfExp):
            return choose(self.node(n.test).truthy(), self.node(n.body), self.node(n.orelse))
        if isinstance(n, ast.Call):
            args = n.args
            if n.func.id in ("min", "max", "sum") and len(args) == 1 and isinstance(
                    args[0], (ast.List, ast.Tuple, ast.Set)):
                args = args[0].elts
            return _call(n.func.id, [self.node(a) for a in args])
        raise RuleError(f"construct not allowed: {type(n).__name__}")


def compile_rule(text: str | None, lookup: Callable[[str], Value | None],
                 default: bool = True) -> Value:
    """Compile a rule into a ``Value`` of SQL expressions; an empty rule is ``default``.

    ``lookup`` maps a variable name to its ``Value`` (or None when unknown, which
    reads as null). Raises ``RuleError`` when the text is not a valid rule.
    """
    if text is None or not text.strip():
        return Value(boo=TRUE if default else FALSE)
    return _Compiler(lookup).node(parse_rule(text))
