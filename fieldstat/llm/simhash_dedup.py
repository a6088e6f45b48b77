"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two fingerprints at most ``r`` bits apart meet in the middle: some value lies
within ``r/2`` bits of both. So every fingerprint stands for all values (variants)
within half the radius, and fingerprints that share a variant are linked. No list
of candidates is cut and no pair at distance ``r`` or less can be missed.

The variants (2081 per fingerprint at four bits) are dealt out by their leading
bits. A fingerprint is sent once to each leading part that its variants have, and
the task there spells out the variants, which keeps the shuffle about seventy times
smaller than sending them. A part with many fingerprints is dealt to several
tasks, each of which takes a share of the variants.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from fieldstat.llm.common import distinct, read_table, write_and_read_thin
from fieldstat.llm.components import connected_components

HASH_SEED = 42
TASK_VARIANTS = 4_000_000   # variants that a task compares at a time
SHINGLES_AT_ONCE = 100_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text: bit i is set if it is set in over half of the shingle hashes.

    Words are runs of characters other than ASCII white space, A-Z in lower case. A
    text with fewer words than a shingle is one shingle; without words it is zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles: Iterable = zip(*(islice(words, i, None) for i in range(shingle_words)), strict=False)
    if len(words) < shingle_words:
        shingles = [words]
    total, counts = 0, np.zeros(64, np.int64)
    digest, shingles = xxhash.xxh64_digest, iter(shingles)
    while part := [digest(b" ".join(s), HASH_SEED) for s in islice(shingles, SHINGLES_AT_ONCE)]:
        bits = np.unpackbits(np.frombuffer(b"".join(part), np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int32)
        total += len(part)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint: bigint) of every row."""
    @F.pandas_udf(LongType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", of("text").alias("fingerprint"))


@lru_cache
def _flips(bits: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """All masks of up to ``most`` of the lowest ``bits`` bits, and the number of bits in each."""
    masks = [(sum(1 << i for i in c), n) for n in range(most + 1) for c in combinations(range(bits), n)]
    return np.array([m for m, _ in masks], np.uint64), np.array([n for _, n in masks], np.int8)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node reachable from each of ``n`` nodes over the edges (a, b)."""
    root = np.arange(n)
    while True:
        ra, rb = root[a], root[b]
        if not (apart := ra != rb).any():
            return root
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root[root] != root).any():
            root = root[root]


def _meeting(prints: np.ndarray, used: np.ndarray, free_bits: int, half: int, radius: int,
             share: int, shares: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions in ``prints`` that share a variant here and are within the radius."""
    low = prints & np.uint64((1 << free_bits) - 1)
    values, owners, flipped = [], [], []
    for n in range(half + 1):
        masks, sizes = _flips(free_bits, half - n)
        who = np.flatnonzero(used == n)
        for at in range(0, len(who), step := max(1, TASK_VARIANTS // 4 // len(masks))):
            some = who[at:at + step]
            v = (low[some][:, None] ^ masks).ravel()
            owner, size = np.repeat(some.astype(np.int32), len(masks)), np.tile(sizes + np.int8(n), len(some))
            if shares > 1:
                mine = (v * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(shares) == share
                v, owner, size = v[mine], owner[mine], size[mine]
            values.append(v), owners.append(owner), flipped.append(size)
    value, owner, size = np.concatenate(values), np.concatenate(owners), np.concatenate(flipped)
    in_order = np.sort(value)
    met = distinct(in_order[1:][in_order[1:] == in_order[:-1]])
    if not len(met):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    shared = met[np.minimum(np.searchsorted(met, value), len(met) - 1)] == value
    value, owner, size = value[shared], owner[shared], size[shared]
    order = np.lexsort((size, value))
    value, owner, size = value[order], owner[order], size[order]
    # The fingerprint nearest to the variant is the centre: whoever has any partner
    # within the radius by way of this variant is also within the radius of the centre.
    first = np.flatnonzero(np.r_[True, value[1:] != value[:-1]])
    centre = np.repeat(first, np.diff(np.r_[first, len(value)]))
    a, b = owner[centre].astype(np.int64), owner.astype(np.int64)
    pairs = distinct((a * len(prints) + b)[(a != b) & (size[centre] + size <= radius)])
    a, b = pairs // len(prints), pairs % len(prints)
    close = np.bitwise_count(prints[a] ^ prints[b]) <= radius
    return a[close], b[close]


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``radius`` bits apart.

    ``prints`` holds distinct values in ``fingerprint``. Of the linked fingerprints that meet
    in one task a spanning forest is returned, so a group of thousands of near copies
    gives one link for each, not one for each pair.
    """
    half = (radius + 1) // 2
    variants = len(_flips(64, half)[0])
    lead = max(4, (prints.count() * variants // TASK_VARIANTS).bit_length())
    free = 64 - lead
    masks, sizes = _flips(lead, half)
    moves = F.array(*[F.struct(F.lit(int(m)).alias("mask"), F.lit(int(n)).alias("used"))
                      for m, n in zip(masks, sizes, strict=True)])
    sent = (prints.select("fingerprint", F.explode(moves).alias("move"))
            .select("fingerprint", F.col("move.used").alias("used"),
                    F.shiftrightunsigned("fingerprint", free).bitwiseXOR(F.col("move.mask")).alias("part")))
    cost = F.element_at(F.array(*[F.lit(len(_flips(free, half - n)[0])) for n in range(half + 1)]), F.col("used") + 1)
    loads = sent.groupBy("part").agg(F.ceil(F.sum(cost) / F.lit(2 * TASK_VARIANTS)).cast("int").alias("shares"))
    dealt = sent.join(loads, "part").withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))

    def links(group: pd.DataFrame) -> pd.DataFrame:
        # In order, so that every local tree hangs from its smallest fingerprint.
        group = group.sort_values("fingerprint")
        own = group["fingerprint"].to_numpy().view(np.uint64)
        a, b = _meeting(own, group["used"].to_numpy(), free, half, radius,
                        int(group["share"].iloc[0]), int(group["shares"].iloc[0]))
        root = _roots(len(own), a, b)
        linked = np.flatnonzero(root != np.arange(len(own)))
        return pd.DataFrame({"a": own[root[linked]].view(np.int64), "b": own[linked].view(np.int64)})

    # Dealt out by the work, not the bytes: each pair of part and share is a few seconds of it.
    return dealt.repartition(2 ** lead, "part", "share").groupBy("part", "share").applyInPandas(links, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """(doc_id, fingerprint: bigint, component_id) of every row of ``docs`` (doc_id, text).

    Rows whose fingerprints are at most ``radius`` bits apart are linked;
    ``component_id`` is the smallest doc_id that can be reached over links. A null or
    empty text has the fingerprint zero and is linked like any other. Repeated rows
    stay; a null doc_id is never a component's name unless it has no other. Other
    columns are ignored.
    """
    rows = write_and_read_thin(fingerprints(docs, shingle_words), "fingerprints")
    prints = write_and_read_thin(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    groups = connected_components(fingerprint_links(prints.select("fingerprint"), radius))
    linked = prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    names = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = write_and_read_thin(linked.join(names, "component").select("fingerprint", "component_id"), "components")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: four-word shingles, at most four bits apart."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
