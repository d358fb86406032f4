"""Connected components of an edge list of any size.

Every round merges each node into its best-placed neighbour and replaces the
edges by edges between the merged nodes.  "Best" is the smallest id in the
first round, which settles stars around their smallest id at once, and the
smallest hash of (id, round) afterwards.  The hash makes long chains shrink
by a constant factor per round whatever order their ids are in, so the number
of rounds grows with the logarithm of the longest chain and needs no limit.

The rounds move edges only by joins and by grouped minima, which combine
before the shuffle, so one node with very many neighbours does not gather
them in one task.  Each round's result is written to the shared work folder,
which keeps the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.sources.workdir import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id that ``edges`` connects to another.

    ``edges`` has two id columns of one type, in any direction and with
    repeats; rows with a NULL end and edges from an id to itself connect
    nothing.  ``component`` is the smallest id that can be reached, the id
    itself included.  No edges give no rows.
    """
    left, right = edges.columns
    graph = materialize(
        edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b").distinct(),
        "component-edges",
    )
    merges = []
    while not graph.isEmpty():
        merges.append(materialize(_merge_targets(graph, len(merges)), "component-merges"))
        to_a = merges[-1].select(F.col("id").alias("a"), F.col("target").alias("to_a"))
        to_b = merges[-1].select(F.col("id").alias("b"), F.col("target").alias("to_b"))
        graph = materialize(
            graph.join(to_a, "a")
            .join(to_b, "b")
            .where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct(),
            "component-edges",
        )
    if not merges:
        return graph.select(F.col("a").alias("id"), F.col("b").alias("component"))

    ends = merges[-1]
    for earlier in reversed(merges[:-1]):
        later = ends.select(F.col("id").alias("target"), F.col("target").alias("end"))
        ends = earlier.join(later, "target", "left").select("id", F.coalesce("end", "target").alias("target"))
    ends = materialize(ends, "component-ends") if len(merges) > 1 else ends
    smallest = ends.groupBy("target").agg(F.min("id").alias("component"))
    return ends.join(smallest, "target").select("id", "component")


def _merge_targets(graph: DataFrame, round_number: int) -> DataFrame:
    """``(id, target)``: the best-placed node among an id and its neighbours."""

    def place(node):
        return F.struct((node if round_number == 0 else F.xxhash64(node, F.lit(round_number))).alias("place"), node.alias("node"))

    ends = graph.select(F.col("a").alias("id"), F.col("b").alias("other")).unionByName(
        graph.select(F.col("b").alias("id"), F.col("a").alias("other"))
    )
    return (
        ends.groupBy("id")
        .agg(F.min(place(F.col("other"))).alias("best"))
        .select("id", F.least("best", place(F.col("id")))["node"].alias("target"))
    )
