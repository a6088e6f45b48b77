"""Even shards that keep linked documents together, by balanced label propagation.

Documents with the same link value are neighbours. Every document starts in a shard
drawn from its id. In each round the neighbours' shards are counted, each group of linked
documents turns to the shard where most of it already is, and as many of its documents move
there as the shard's quota has room for. The last step gives every shard exactly its
share of the rows: what a shard has too much goes to those that lack rows,
unlinked documents first, so it cuts as few links as it can.

Only counts per link and shard and thin rows (id, link, shard) are shuffled. A group larger
than a shard is split over several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstat.llm.common import BUCKET_ROWS, bucket_count, read_table, running_total, write_and_read_thin

ROUNDS = 4
SLACK = 1.1     # a shard may hold so many times its share while documents still move


def _join_linked(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with what ``links`` says about their link. Rows without one stay where they are, as they match nothing."""
    return rows.where("link is not null").join(links, "link", "left").unionByName(
        rows.where("link is null"), allowMissingColumns=True)


def _move(rows: DataFrame, shards: int, room: dict[int, int]) -> DataFrame:
    """One round: linked documents go where most of their neighbours are, as far as there is room."""
    counts = rows.where("link is not null").groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"))
    wish = counts.groupBy("link").agg(F.sum("n").alias("size"), F.max_by("shard", F.struct("n", -F.col("shard")))
                                      .alias("goal"), (F.sum("n") - F.max("n")).alias("away")).where("away > 0")
    wish = running_total(wish, ["goal"], F.col("away"), [F.col("link")], F.substring("link", 1, 3), "ahead")
    free = F.element_at(F.array(*[F.lit(room[s]) for s in range(shards)]), F.col("goal") + 1)
    part = F.greatest(F.lit(0), F.least("away", free - F.col("ahead"))) / F.col("away")
    goals = wish.select("link", "goal", part.alias("part")).where("part > 0")
    chance = F.pmod(F.xxhash64("doc_id", "link"), F.lit(1_000_003)) / F.lit(1_000_003)
    return _join_linked(rows, goals).select(
        "doc_id", "link", "crowd", F.when(chance < F.col("part"), F.col("goal")).otherwise(F.col("shard")).alias("shard"))


def _even_out(rows: DataFrame, shards: int, held: dict[int, int]) -> DataFrame:
    """Move the fewest rows that make the shards' counts differ by one at most."""
    total = sum(held.values())
    due = {s: total // shards + (s < total % shards) for s in range(shards)}
    surplus = [max(0, held[s] - due[s]) for s in range(shards)]
    given = [sum(surplus[:s]) for s in range(shards)]
    # Unlinked rows leave first, then whole groups. A crowd that no task could hold is spread over several buckets.
    first = F.pmod(F.xxhash64(F.coalesce("link", F.col("doc_id").cast("string"))), F.lit(bucket_count(total)))
    spread = F.pmod(F.xxhash64("doc_id"), F.coalesce("crowd", F.lit(0)) + 1)
    bucket = F.struct(F.col("link").isNotNull().alias("linked"), first.alias("first"), spread.alias("spread"))
    ranked = running_total(rows, ["shard"], F.lit(1), [F.col("link"), F.col("doc_id")], bucket, "rank")
    of = lambda values: F.element_at(F.array(*[F.lit(v) for v in values]), F.col("shard") + 1)
    seat = of(given) + F.col("rank")
    goal, taken = F.lit(None).cast("int"), 0
    for s in range(shards):
        if lack := max(0, due[s] - held[s]):
            goal = F.when((seat >= taken) & (seat < taken + lack), F.lit(s)).otherwise(goal)
            taken += lack
    return ranked.select("doc_id", "link", F.when(F.col("rank") < of(surplus), goal).otherwise(F.col("shard"))
                         .alias("shard"))


def _held(rows: DataFrame, shards: int) -> dict[int, int]:
    return dict.fromkeys(range(shards), 0) | {r["shard"]: r["n"] for r in
                                              rows.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}


def assign_shards(rows: DataFrame, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """(doc_id, link, shard, slot) of every row of ``rows`` (doc_id, link: string).

    The counts of the shards differ by one at most; ``slot`` numbers the rows of a shard from 0.
    Rows with the same ``link`` are neighbours; a null link has none. Repeated rows and
    rows without an id are placed like any others; an empty table gives an empty result. Reruns agree.
    """
    start = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(shards)).cast("int")
    rows = rows.select("doc_id", "link", start.alias("shard"))
    # A link of one row links nothing. The others know how many tasks' worth of rows they have.
    common = rows.where("link is not null").groupBy("link").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "link", F.floor(F.col("n") / BUCKET_ROWS).alias("crowd"))
    rows = _join_linked(rows, common).select("doc_id", F.when(F.col("crowd").isNotNull(), F.col("link")).alias("link"),
                                             "crowd", "shard")
    rows = write_and_read_thin(rows, "shards")
    held = _held(rows, shards)
    total = sum(held.values())
    for _ in range(rounds):
        room = {s: max(0, int(SLACK * total / shards) - n) for s, n in held.items()}
        rows = write_and_read_thin(_move(rows, shards, room), "shards")
        held = _held(rows, shards)
    rows = write_and_read_thin(_even_out(rows, shards, held), "shards")
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(bucket_count(total)))
    return running_total(rows, ["shard"], F.lit(1), [F.col("doc_id"), F.col("link")], bucket, "slot")


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document; documents with equal texts stay together where they fit."""
    data = F.encode("text", "UTF-8")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", F.sha2(data, 256).alias("link"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size"),
        F.coalesce(F.crc32(data), F.lit(0)).alias("crc"))
    # Equal texts have equal sizes and sums, so both travel inside the row's id.
    rows = docs.select(F.struct("doc_id", "size", "crc").alias("doc_id"), "link")
    placed = assign_shards(rows, shards)
    return placed.select("doc_id.doc_id", F.col("doc_id.size").cast("long").alias("size"),
                         F.col("doc_id.crc").cast("long").alias("text_crc32"), F.lit("rows").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
