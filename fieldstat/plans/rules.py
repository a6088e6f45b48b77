"""Jobs that apply questionnaire rules to whole tables.

The interview's variables are its answers at repeat 0, one column set per
referenced question code, built with one aggregation keyed by interview. Rule
texts are design data (a few dozen per questionnaire version): they are
collected to the driver, parsed once, and compiled into one ``CASE`` expression
that the executors evaluate for every (interview, question) row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldstat.functions.columns import json_string_array, json_text
from fieldstat.functions.rules import (
    RuleError,
    TYPES,
    Value,
    check_rule,
    compile_rule,
    merge_by,
    parse_rule,
    rule_variables,
    sql_string,
)

KINDS = ("num", "txt", "arr", "dat")
NON_INPUT_TYPES = ("note", "calculate")  # question types an interviewer never answers


def rule_texts(df: DataFrame, column: str) -> list[str]:
    """Distinct non-empty rule texts of a design column (a small, design-sized list)."""
    rows = df.where(F.col(column).isNotNull() & (F.length(F.trim(F.col(column))) > 0)) \
        .select(column).distinct().collect()
    return sorted(r[0] for r in rows)


def answer_values(answers: DataFrame) -> DataFrame:
    """The rule value of each (interview, question code) at repeat 0, one kind slot filled.

    When a slot was answered twice, the latest answer wins. Precedence of the
    slots: the JSON list of a multi-choice answer, else the number, else the
    date, else the text.
    """
    a = answers.where(F.coalesce(F.col("repeat_index"), F.lit(0)) == 0)
    w = Window.partitionBy("interview_id", "question_code").orderBy(
        F.col("answered_at").desc_nulls_last(), F.col("_ingested_at").desc_nulls_last(),
        F.col("id").desc())
    a = a.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return a.select("interview_id", "question_code", *value_slots())


VALUE_SLOTS_SQL = {
    "arr": "CASE WHEN question_type = 'multi_choice' AND json_array_length(value_json) IS NOT NULL "
           "THEN from_json(value_json, 'array<string>') END",
}


def value_slots_sql() -> dict[str, str]:
    """SQL of the four kind slots of an answer row, in precedence order json, number, date, text."""
    arr = VALUE_SLOTS_SQL["arr"]
    return {
        "num": f"CASE WHEN ({arr}) IS NULL THEN value_number END",
        "txt": f"CASE WHEN ({arr}) IS NULL AND value_number IS NULL AND value_date IS NULL "
               f"THEN value_text END",
        "arr": arr,
        "dat": f"CASE WHEN ({arr}) IS NULL AND value_number IS NULL THEN value_date END",
    }


def value_slots():
    return [F.expr(f"{sql} AS {k}") for k, sql in value_slots_sql().items()]


def interview_context(values: DataFrame, codes: list[str]) -> DataFrame | None:
    """One row per interview with the values of the referenced codes as columns (one pivot).

    Columns are numbered by the place of their code in ``codes`` (``2_num``), as codes that differ
    only in case would clash as column names.
    """
    if not codes:
        return None
    place = F.expr(f"CAST(array_position(array({', '.join(map(sql_string, codes))}), question_code) AS INT)")
    return (values.withColumn("_place", place).where("_place > 0").groupBy("interview_id")
            .pivot("_place", list(range(1, len(codes) + 1)))
            .agg(*[F.first(k, ignorenulls=True).alias(k) for k in KINDS]))


def context_lookup(codes: list[str]):
    places = {c: i for i, c in enumerate(codes, 1)}

    def lookup(name: str) -> Value | None:
        if name not in places:
            return None
        return Value(**{k: f"`{places[name]}_{k}`" for k in KINDS})

    return lookup


def compile_texts(texts: list[str]) -> tuple[dict, list[str]]:
    """Parse rule texts: {text: tree} for the valid ones, and the referenced codes."""
    trees, codes = {}, set()
    for t in texts:
        try:
            tree = parse_rule(t)
        except RuleError:
            continue
        trees[t] = tree
        codes.update(rule_variables(tree))
    return trees, sorted(codes)


def rule_truth_sql(column: str, trees: dict, lookup) -> str:
    """SQL: truthiness of the rule in ``column`` per row; true when empty, null when invalid."""
    whens = [f"WHEN `{column}` IS NULL OR length(trim(`{column}`)) = 0 THEN TRUE"]
    for t in trees:
        whens.append(f"WHEN `{column}` = {sql_string(t)} THEN {compile_rule(t, lookup).truthy()}")
    return "CASE " + " ".join(whens) + " END"


def with_context(rows: DataFrame, values: DataFrame, codes: list[str]) -> DataFrame:
    ctx = interview_context(values, codes)
    return rows if ctx is None else rows.join(ctx, "interview_id", "left")


def evaluated_questions(interviews: DataFrame, values: DataFrame, design: DataFrame,
                        answers: DataFrame | None = None) -> DataFrame:
    """Every (interview, question of its questionnaire) with the relevance verdict.

    ``relevance`` is the rule's truthiness (null when the rule is invalid);
    ``relevant`` also requires the question not to be restricted to other services.
    With ``answers``, ``answered`` tells whether the question has an answer row; the codes
    that an interview answered come with its row, so its questions need no join of their own.
    """
    trees, codes = compile_texts(rule_texts(design, "relevance"))
    lookup = context_lookup(codes)
    base = interviews.select(F.col("id").alias("interview_id"), "questionnaire_id",
                             "collection_service", F.col("status").alias("interview_status"))
    answered = []
    if answers is not None:
        given = answers.groupBy("interview_id").agg(F.collect_set("question_code").alias("_given"))
        base = base.join(given, "interview_id", "left")
        answered = [F.coalesce(F.array_contains("_given", F.col("question_code")), F.lit(False)).alias("answered")]
    rows = with_context(base, values, codes)
    q = F.broadcast(design.select(
        F.col("id").alias("question_id"), "questionnaire_id", F.col("code").alias("question_code"),
        "type", "is_required", "relevance", "only_services", "section_order", "order_index",
        "absolute_order"))
    only = F.col("only_services")
    service_ok = (only.isNull() | (F.json_array_length(only) == 0)
                  | F.coalesce(F.array_contains(json_string_array(only), F.col("collection_service")),
                               F.lit(False)))
    relevance = F.expr(rule_truth_sql("relevance", trees, lookup))
    return rows.join(q, "questionnaire_id").select(
        "interview_id", "questionnaire_id", "collection_service", "interview_status", "question_id",
        "question_code", "type", "is_required", "section_order", "order_index", "absolute_order",
        *answered, relevance.alias("relevance"),
        (F.coalesce(relevance, F.lit(False)) & service_ok).alias("relevant"))


def rule_evaluation(evaluated: DataFrame) -> DataFrame:
    """Truthiness of each question's relevance rule for each interview of its questionnaire."""
    return evaluated.select("interview_id", "question_id", F.col("relevance").alias("value"))


def missing_required_answers(interviews: DataFrame, evaluated: DataFrame) -> DataFrame:
    """Required, relevant questions without any answer row, per interview, in questionnaire order."""
    missing = evaluated.where(F.col("is_required") & F.col("relevant") & ~F.col("answered"))
    lists = missing.groupBy("interview_id").agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce("section_order", F.lit(2 ** 62)).alias("s"),
        F.coalesce("order_index", F.lit(2 ** 62)).alias("o"),
        F.col("question_code").alias("c")))).alias("_m"))
    ids = interviews.select(F.col("id").alias("interview_id"))
    return ids.join(lists, "interview_id", "left").select(
        "interview_id",
        F.coalesce(F.transform("_m", lambda s: s["c"]), F.array().cast("array<string>")).alias("missing"),
        F.coalesce(F.size("_m"), F.lit(0)).cast("int").alias("missing_count"))


OFFLINE_SERVICES = ("CAPI", "PAPI", "MIXED")  # interviews collected offline close as submitted


def interview_close_status(interviews: DataFrame, missing: DataFrame) -> DataFrame:
    """Closing status of in-progress interviews: refused while required answers are missing."""
    open_rows = interviews.where(F.col("status") == "in_progress").select(
        F.col("id").alias("interview_id"), "collection_service")
    n = F.col("missing_count")
    return open_rows.join(missing.select("interview_id", "missing_count"), "interview_id", "left").select(
        "interview_id", F.coalesce(n, F.lit(0)).cast("int").alias("missing_count"),
        F.when(F.coalesce(n, F.lit(0)) > 0, F.lit("close_refused"))
        .when(F.col("collection_service").isin(*OFFLINE_SERVICES), F.lit("submitted"))
        .otherwise(F.lit("completed")).alias("new_status"))


def next_questions(evaluated: DataFrame, k: int = 1) -> DataFrame:
    """The next k relevant, unanswered questions of each open interview, in questionnaire order."""
    cand = evaluated.where((F.col("interview_status") == "in_progress") & F.col("relevant") & ~F.col("answered")
                           & ~F.col("type").isin(*NON_INPUT_TYPES))
    w = Window.partitionBy("interview_id").orderBy(F.col("absolute_order").asc_nulls_last(),
                                                   F.col("question_id"))
    return (cand.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= k)
            .select("interview_id", "position", "question_id", "question_code"))


def calculated_answers(interviews: DataFrame, values: DataFrame, design: DataFrame) -> DataFrame:
    """Results of calculate questions, evaluated in questionnaire order per interview.

    Step j evaluates, for every interview, the j-th calculation of its questionnaire
    version (a CASE over versions), then writes the result into that code's variable
    so later steps see it. The number of steps is the longest chain of calculations
    in one version, a design constant.
    """
    calcs = (design.where((F.col("type") == "calculate") & F.col("calculation").isNotNull()
                          & (F.length(F.trim("calculation")) > 0))
             .select("questionnaire_id", "id", "code", "calculation", "absolute_order").collect())
    by_version: dict[str, list] = {}
    for r in sorted(calcs, key=lambda r: (r["questionnaire_id"], r["absolute_order"] or 0, r["id"])):
        by_version.setdefault(r["questionnaire_id"], []).append(r)
    schema = "interview_id string, question_code string, value_number double, value_text string"
    if not by_version:
        return interviews.sparkSession.createDataFrame([], schema)
    trees, codes = compile_texts([r["calculation"] for r in calcs])
    codes = sorted(set(codes) | {r["code"] for r in calcs})
    rows = with_context(
        interviews.where(F.col("questionnaire_id").isin(*by_version))
        .select(F.col("id").alias("interview_id"), "questionnaire_id"), values, codes)
    lookup = context_lookup(codes)
    context = {f"{place}_{k}" for place in range(1, len(codes) + 1) for k in KINDS}
    steps = max(len(v) for v in by_version.values())
    outputs = []
    for j in range(steps):
        cases, code_whens = {}, []
        for version, items in by_version.items():
            if j >= len(items):
                continue
            item = items[j]
            if item["calculation"] in trees:
                cases[version] = compile_rule(item["calculation"], lookup)
            code_whens.append(f"WHEN {sql_string(version)} THEN {sql_string(item['code'])}")
        result = merge_by("questionnaire_id", cases)
        num = f"coalesce({result.get('num')}, CAST({result.get('boo')} AS DOUBLE))"
        txt = (f"coalesce({result.get('txt')}, date_format({result.get('dat')}, 'yyyy-MM-dd HH:mm:ss'), "
               f"to_json({result.get('arr')}))")
        step = {f"_code{j}": f"CASE questionnaire_id {' '.join(code_whens)} END",
                f"_num{j}": num, f"_txt{j}": f"CASE WHEN ({num}) IS NULL THEN {txt} END",
                f"_arr{j}": result.get("arr"), f"_dat{j}": result.get("dat")}
        rows = rows.selectExpr("*", *[f"{e} AS `{n}`" for n, e in step.items()])
        updates = []
        for place, code in enumerate(codes, 1):
            # A calculation without a result leaves the stored answer in place.
            hit = (f"`_code{j}` = {sql_string(code)} AND "
                   f"(`_num{j}` IS NOT NULL OR `_txt{j}` IS NOT NULL)")
            for k in KINDS:
                updates.append(f"CASE WHEN {hit} THEN `_{k}{j}` ELSE `{place}_{k}` END AS `{place}_{k}`")
        keep = [f"`{c}`" for c in rows.columns if c not in context]
        rows = rows.selectExpr(*keep, *updates)
        outputs.append(f"named_struct('question_code', `_code{j}`, 'value_number', `_num{j}`, "
                       f"'value_text', `_txt{j}`)")
    return (rows.selectExpr("interview_id", f"explode(array({', '.join(outputs)})) AS r")
            .where("r.question_code IS NOT NULL AND (r.value_number IS NOT NULL OR r.value_text IS NOT NULL)")
            .selectExpr("interview_id", "r.question_code", "r.value_number", "r.value_text"))


def answer_validation(answers: DataFrame, interviews: DataFrame, design: DataFrame,
                      choices: DataFrame, values: DataFrame) -> DataFrame:
    """Validate every stored answer against its question; the first failing rule is the reason."""
    first = Window.partitionBy("questionnaire_id", "code").orderBy(
        F.col("order_index").asc_nulls_last(), F.col("id"))
    q = (design.withColumn("_r", F.row_number().over(first)).where("_r = 1").select(
        F.col("questionnaire_id").alias("_qn"), F.col("code").alias("question_code"),
        F.col("type").alias("_type"), F.col("is_required").alias("_required"), "min_value",
        "max_value", "choice_list_id", "allow_other", "only_services", "constraint_expr",
        "constraint_message", F.lit(True).alias("_known")))
    lists = choices.groupBy("choice_list_id").agg(
        F.collect_set("code").alias("_codes"),
        F.collect_set(F.when(F.col("is_exclusive"), F.col("code"))).alias("_exclusive"))
    i = interviews.select(F.col("id").alias("interview_id"), F.col("questionnaire_id").alias("_qn"),
                          "collection_service")
    trees, codes = compile_texts(rule_texts(design, "constraint_expr"))
    other = [c for c in codes if c != "value"]
    rows = (answers.join(i, "interview_id", "left")
            .join(F.broadcast(q), ["_qn", "question_code"], "left")
            .join(F.broadcast(lists), "choice_list_id", "left"))
    rows = with_context(rows, values, other)
    own = Value(**value_slots_sql())
    base_lookup = context_lookup(other)

    def lookup(name: str) -> Value | None:
        return own if name == "value" else base_lookup(name)

    verdict = rule_truth_sql("constraint_expr", trees, lookup)
    constraint_failed = F.expr(f"coalesce(NOT ({verdict}), FALSE)")

    t_ = F.col("_type")
    num = F.col("value_number")
    only = F.col("only_services")
    restricted_away = (F.json_array_length(only) > 0) & ~F.coalesce(
        F.array_contains(json_string_array(only), F.col("collection_service")), F.lit(False))
    all_empty = (F.col("value_text").isNull() & num.isNull() & F.col("value_date").isNull()
                 & F.col("value_json").isNull())
    elems = F.coalesce(json_string_array("value_json"), F.array().cast("array<string>"))
    codes_ok = F.coalesce(F.col("_codes"), F.array().cast("array<string>"))
    other_ok = F.coalesce(F.col("allow_other"), F.lit(False))
    bad_single = ((t_ == "single_choice") & F.col("value_text").isNotNull()
                  & ~F.array_contains(codes_ok, F.col("value_text")) & ~other_ok)
    bad_multi = (t_ == "multi_choice") & (F.size(F.array_except(elems, codes_ok)) > 0) & ~other_ok
    exclusive = ((t_ == "multi_choice")
                 & (F.size(F.array_intersect(elems, F.coalesce(F.col("_exclusive"),
                                                              F.array().cast("array<string>")))) > 0)
                 & (F.size(F.array_distinct(elems)) > 1))
    reason = (F.when(F.col("_known").isNull() | F.coalesce(restricted_away, F.lit(False)),
                     F.lit("unknown_question"))
              .when(F.coalesce(F.col("_required"), F.lit(False))
                    & (all_empty | (F.col("value_text") == "")), F.lit("required"))
              .when(t_.isin("integer", "decimal", "scale") & num.isNull(), F.lit("numeric_expected"))
              .when((t_ == "integer") & (num != F.floor(num)), F.lit("integer_expected"))
              .when(num < F.col("min_value"), F.lit("below_min"))
              .when(num > F.col("max_value"), F.lit("above_max"))
              .when(bad_single | bad_multi, F.lit("unknown_modality"))
              .when(exclusive, F.lit("exclusive"))
              .when(constraint_failed, F.lit("constraint")))
    return rows.select(
        F.col("id").alias("answer_id"), "interview_id", "question_code",
        reason.isNull().alias("accepted"), reason.alias("reason"),
        F.when(reason == "constraint", json_text("constraint_message", "fr")).alias("message"))


RULE_KINDS = (("relevance", "relevance"), ("constraint_expr", "constraint"), ("calculation", "calculation"))


def rule_syntax_check(questions: DataFrame, ordered_design: DataFrame) -> DataFrame:
    """Validity, referenced, unknown and forward-referenced variables of every rule text."""
    spark = questions.sparkSession
    texts = sorted({t for column, _ in RULE_KINDS for t in rule_texts(questions, column)})
    parsed = [(t, *check_rule(t)) for t in texts]
    checked = spark.createDataFrame(parsed or [], "text string, valid boolean, variables array<string>")
    positions = ordered_design.select(F.col("id").alias("question_id"), "questionnaire_id",
                                      "absolute_order")
    rules = None
    for column, kind in RULE_KINDS:
        part = questions.where(F.col(column).isNotNull() & (F.length(F.trim(F.col(column))) > 0)).select(
            F.col("id").alias("question_id"), F.lit(kind).alias("kind"), F.col(column).alias("text"))
        rules = part if rules is None else rules.unionByName(part)
    rules = (rules.join(F.broadcast(checked), "text", "left")
             .join(positions, "question_id", "left"))
    codes = ordered_design.groupBy("questionnaire_id", F.col("code").alias("var")).agg(
        F.max("absolute_order").alias("_last_order"))
    exploded = (rules.where(F.col("valid"))
                .select("question_id", "kind", "questionnaire_id", "absolute_order",
                        F.explode("variables").alias("var"))
                .join(codes, ["questionnaire_id", "var"], "left"))
    unknown = F.col("_last_order").isNull() & ~((F.col("kind") == "constraint") & (F.col("var") == "value"))
    forward = (F.col("_last_order").isNotNull() & (F.col("kind") != "constraint")
               & (F.col("_last_order") >= F.col("absolute_order")))
    flags = exploded.groupBy("question_id", "kind").agg(
        F.array_sort(F.collect_list(F.when(unknown, F.col("var")))).alias("unknown"),
        F.array_sort(F.collect_list(F.when(forward, F.col("var")))).alias("forward"))
    empty = F.array().cast("array<string>")
    return rules.join(flags, ["question_id", "kind"], "left").select(
        "question_id", "kind", "valid", "variables",
        F.when(F.col("valid"), F.coalesce("unknown", empty)).alias("unknown"),
        F.when(F.col("valid"), F.coalesce("forward", empty)).alias("forward"))


def answer_upsert(answers: DataFrame) -> DataFrame:
    """Resolve repeated submissions of an answer slot: the last one wins.

    A slot's submissions are aggregated with ``max_by`` on the submission order, an
    aggregate that combines partially on the map side, so a slot submitted very
    often never gathers its rows in one task.
    """
    subs = answers.dropDuplicates(["id", "_batch_id"])
    slot = ["interview_id", "question_code", "repeat_index"]
    order = F.struct(F.col("answered_at").isNotNull(), F.col("answered_at"), F.col("_ingested_at"),
                     F.col("id"))
    agg = (subs.withColumn("repeat_index", F.coalesce(F.col("repeat_index"), F.lit(0)))
           .groupBy(*slot).agg(
               F.max_by(F.struct("id", "value_text", "value_number", "value_json"), order).alias("w"),
               F.count(F.lit(1)).alias("submissions")))
    return agg.select(*slot, F.col("w.id").alias("answer_id"), "w.value_text", "w.value_number",
                      "w.value_json", "submissions", F.lit(1).alias("saved_events"),
                      (F.col("submissions") - 1).alias("changed_events"))
