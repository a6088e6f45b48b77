"""A training mix that meets token targets per source, by min-cost flow.

A document can belong to several sources, and its words then count for whichever source
needs them. Documents with the same set of sources form one pattern; words flow from the
patterns to the sources' quotas. A first use of a document is free and each
repetition costs more than the one before, so nothing is repeated while unused documents
could serve. The flow is solved over patterns and sources only; then every pattern picks its
documents in an order drawn from a seed.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstat.llm.common import bucket_count, read_table, running_total, write_and_read_thin

Pattern = tuple[str | None, ...]


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...], share: float,
                   most: int) -> dict[str | None, float]:
    """Words due from each source: ``share`` of all words, split by weight.

    The sources take the weights in turn, by code point, null last. No target exceeds ``most`` times
    the source's size; what is above goes to the other sources by weight.
    """
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, targets = share * sum(sizes.values()), list(order), {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = [s for s in open_ if left * weight[s] / total > most * sizes[s]]
        if not full:
            return targets | {s: left * weight[s] / total for s in open_}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in targets]
    return targets


def route(supply: dict[Pattern, int], quotas: dict[str | None, float], most: int) -> dict[Pattern, float]:
    """Words that each pattern gives so that the quotas are met at the least cost of repetition.

    Cheapest augmenting paths: repetition k costs k, quotas already served by one pattern can
    be handed to another. Every path fills an arc or a quota.
    """
    left = dict(quotas)
    given: dict[Pattern, float] = defaultdict(float)
    flow: dict[tuple[Pattern, str | None], float] = defaultdict(float)
    users = {s: [p for p in supply if s in p] for s in quotas}
    for repeat in range(most):
        for start in sorted(supply, key=lambda p: (len(p), str(p))):
            while (room := (repeat + 1) * supply[start] - given[start]) > 1e-6:
                # Breadth first over patterns: start -> source -> pattern that can give way there.
                came: dict[Pattern, tuple[Pattern, str | None] | None] = {start: None}
                queue, end = [start], None
                for p in queue:
                    end = next(((p, s) for s in p if left.get(s, 0) > 1e-6), None)
                    if end:
                        break
                    for s in p:
                        for other in users.get(s, []):
                            if other not in came and flow[other, s] > 1e-6:
                                came[other] = (p, s)
                                queue.append(other)
                if not end:
                    break
                steps, p = [], end[0]
                while came[p]:
                    before, s = came[p]
                    steps.append((before, s, p))
                    p = before
                amount = min([room, left[end[1]], *[flow[other, s] for _, s, other in steps]])
                left[end[1]] -= amount
                flow[end] += amount
                for before, s, other in steps:
                    flow[before, s] += amount
                    flow[other, s] -= amount
                given[start] += amount
    return given


def mix(docs: DataFrame, quotas: dict[str | None, float], most: int, seed: int = 0) -> DataFrame:
    """Add ``copies`` (0 to ``most``), how often the mix uses each row, to ``docs`` (doc_id, size, sources).

    Other columns stay, but one named copies is replaced.

    ``sources`` lists the sources that a row belongs to; null and repeated entries are allowed, an empty
    or null list is never used. Each pattern's rows are taken whole, in seeded order, and those that are
    too long for what is left are passed over. When no row fits any more, the one that comes nearest to
    what is left is added. The number of distinct patterns, not of rows, must fit in the driver.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "size", "sources")]
    rows = write_and_read_thin(docs.select("doc_id", "size", F.array_sort(F.array_distinct("sources")).alias("sources"),
                                           *([F.struct(*others).alias("_others")] if others else [])), "sizes")
    patterns = rows.groupBy("sources").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    supply = {tuple(r["sources"]): r["size"] for r in patterns if r["sources"] and r["size"]}
    given = route(supply, quotas, most)
    # What every row of a pattern gives whole, and the words that remain for one more use of some.
    plan = [(list(p), int(given[p] // n), int(round(given[p] % n))) for p, n in supply.items()]
    plan = rows.sparkSession.createDataFrame(plan, "sources array<string>, full int, rest bigint")
    order = F.xxhash64("doc_id", F.lit(seed))
    bucket = F.shiftrightunsigned(order, 33) % F.lit(bucket_count(sum(r["n"] for r in patterns)))
    ranked = running_total(rows.join(F.broadcast(plan), "sources", "left"), ["sources"], F.col("size"),
                           [order, F.col("doc_id"), F.col("size")], bucket, "before")
    ranked = write_and_read_thin(ranked.withColumn("part", bucket), "ranked")
    rounds = _rounds(ranked.where("size > 0 and rest > 0").select("sources", "size", "before", "part", "rest"))
    ranked = ranked.join(F.broadcast(rounds), "sources", "left").withColumn("more", F.coalesce(F.exists(
        "rounds", lambda r: (F.col("before") > r["after"]) & (F.col("before") <= r["upto"])
        & (F.col("size") <= r["gap"])) & (F.col("size") > 0), F.lit(False)))
    miss = F.abs(F.col("size") - F.col("gap"))
    last = (ranked.where("not more and size > 0").where(miss < F.col("gap"))
            .groupBy("sources").agg(F.min(F.struct(miss.alias("miss"), "before")).alias("best"))
            .select("sources", F.col("best.before").alias("last")))
    more = F.col("more") | F.coalesce((F.col("before") == F.col("last")) & (F.col("size") > 0), F.lit(False))
    return ranked.join(F.broadcast(last), "sources", "left").select(
        *[F.col("_others")[c].alias(c) if c in others else c for c in docs.columns if c != "copies"], (F.coalesce("full", F.lit(0)) + more.cast("int")).alias("copies"))


def _rounds(rows: DataFrame) -> DataFrame:
    """(sources, rounds, gap): which of ``rows`` fit into the rest of their pattern, and what is left of it.

    In each round the rows no longer than the gap are added up in order until one does not fit. All
    between ``after`` and ``upto`` that are no longer than the round's gap are then taken, and the next round
    goes on behind them with what is left.
    """
    def taken(ahead: str, gap: str) -> list:
        return left.where(F.col(ahead) + F.col("size") <= F.col(gap)).groupBy("sources").agg(
            F.sum("size").alias("size"), F.max("before").alias("upto")).collect()

    state = {tuple(r["sources"]): (r["rest"], -1, []) for r in rows.select("sources", "rest").distinct().collect()}
    schema = "sources array<string>, gap bigint, after bigint, rounds array<struct<after: bigint, upto: bigint, gap: bigint>>"
    left = rows
    found = taken("before", "rest")
    while True:
        for r in found:
            gap, after, rounds = state[tuple(r["sources"])]
            state[tuple(r["sources"])] = gap - r["size"], r["upto"], [*rounds, (after, r["upto"], gap)]
        now = rows.sparkSession.createDataFrame([(list(p), *s) for p, s in state.items()], schema)
        left = rows.join(F.broadcast(now.drop("rounds")), "sources").where("before > after and size <= gap")
        left = running_total(left, ["sources"], F.col("size"), [F.col("before")], F.col("part"), "ahead")
        if not (found := taken("ahead", "gap")):
            return now.drop("after")


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                    most: int = 2) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) of every row of ``docs`` (doc_id, text, source)."""
    sized = write_and_read_thin(docs.select("doc_id", "source", word_count("text").alias("size")), "words")
    sources = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sizes = {r["source"]: r["size"] for r in sources}
    targets = source_targets(sizes, weights, share, most)
    per_source = docs.sparkSession.createDataFrame([(s, n, targets[s]) for s, n in sizes.items()],
                                                   "name string, source_size bigint, target double")
    chosen = mix(sized.withColumn("sources", F.array("source")), targets, most)
    return chosen.join(F.broadcast(per_source), F.col("source").eqNullSafe(F.col("name"))).drop("name", "sources")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    mixed = mixed_documents(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
