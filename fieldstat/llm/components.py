"""Connected components of a large graph by contraction.

In each round every node picks one of itself and its neighbours; edges are redrawn between the
picked nodes and loops and repeats go. In odd rounds the smallest node is picked, which ends stars and
cliques at once. In even rounds the one with the smallest random number is picked, which removes an
expected constant share of the nodes of any graph, so the number of rounds grows with the logarithm of
the largest component. Only joins and combinable aggregates are used: no task gathers
the neighbours of a node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldstat.llm.common import write_and_read_thin


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node that has an edge in ``edges`` (a, b: bigint).

    ``component`` is one node of the component, the same for all its nodes. Loops,
    repeated edges and edges with a null end are allowed and say nothing.
    """
    edges = write_and_read_thin(edges.where("a <> b").select("a", "b").distinct(), "edges")
    picks: list[DataFrame] = []
    while not edges.isEmpty():
        rank = lambda c: F.xxhash64(c, F.lit(len(picks))) if len(picks) % 2 else F.lit(0).cast("bigint")
        back = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
        both = edges.select(F.inline(F.array(F.struct("a", "b"), back)))
        best = both.groupBy("a").agg(F.min(F.struct(rank("b").alias("rank"), "b")).alias("near"))
        own = F.struct(rank("a").alias("rank"), F.col("a").alias("b"))
        pick = write_and_read_thin(best.select("a", F.least(own, F.col("near"))["b"].alias("p")), "picks")
        picks.append(pick)
        ends = edges.join(pick.select("a", F.col("p").alias("pa")), "a") \
            .join(pick.select(F.col("a").alias("b"), F.col("p").alias("pb")), "b")
        edges = write_and_read_thin(ends.where("pa <> pb").select(F.least("pa", "pb").alias("a"),
                                                             F.greatest("pa", "pb").alias("b")).distinct(), "edges")
    if not picks:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # Follow the picks from the last round back to the first.
    end = picks[-1]
    for pick in reversed(picks[:-1]):
        later = end.select(F.col("a").alias("p"), F.col("p").alias("end"))
        end = pick.join(later, "p", "left").select("a", F.coalesce("end", "p").alias("p"))
    return end.select(F.col("a").alias("node"), F.col("p").alias("component"))
