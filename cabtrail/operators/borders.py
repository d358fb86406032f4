"""Graph views of the zone-border list.

Both operators are iterative joins over the symmetric border relation:

* :func:`border_rings` expands a frontier one border step at a time and
  keeps only pairs not reached before, so each (start, zone) pair is
  produced once, at its least number of steps; paths are never enumerated.
* :func:`border_regions` labels the connected components of the relation
  (``operators/components.py``), in few rounds on any graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.operators.components import connected_components
from cabtrail.operators.destinations import border_pairs
from cabtrail.sources.workdir import shared_work_dir


def border_rings(zones: DataFrame, borders: DataFrame, k: int = 3) -> DataFrame:
    """(zone_id, reached_id, hops) for every zone and every other zone within
    ``k`` border steps, at the least number of steps."""
    edges = border_pairs(borders).select(F.col("zone_id").alias("e_from"), F.col("neighbor_id").alias("e_to"))
    starts = zones.select(F.col("LocationID").alias("zone_id")).distinct()
    frontier = starts.join(edges, starts["zone_id"] == edges["e_from"]).select(
        "zone_id", F.col("e_to").alias("reached_id"), F.lit(1).alias("hops")
    )
    reached = frontier
    for hop in range(2, k + 1):
        step = (
            frontier.join(edges, frontier["reached_id"] == edges["e_from"])
            .select("zone_id", F.col("e_to").alias("reached_id"))
            .where(F.col("zone_id") != F.col("reached_id"))
            .distinct()
        )
        fresh = step.join(reached.select("zone_id", "reached_id"), ["zone_id", "reached_id"], "left_anti")
        frontier = fresh.withColumn("hops", F.lit(hop))
        if hop % 4 == 0:
            shared_work_dir(frontier.sparkSession)
            frontier = frontier.checkpoint()
        reached = reached.unionByName(frontier)
    return reached.select("zone_id", "reached_id", F.col("hops").cast("int").alias("hops"))


def border_regions(zones: DataFrame, borders: DataFrame) -> DataFrame:
    """(zone_id, region_id, region_size): connected regions of the border
    graph, each named by its smallest zone id.  Nodes are the zone table's
    ids plus any id the border list names."""
    nodes = (
        zones.select(F.col("LocationID").alias("id"))
        .unionByName(borders.select(F.col("LocationID").alias("id")))
        .unionByName(borders.select(F.col("neighbor_id").alias("id")))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    joined = connected_components(borders.select("LocationID", "neighbor_id"))
    regions = nodes.join(joined, "id", "left").select(
        F.col("id").alias("zone_id"), F.coalesce("component", "id").alias("region_id")
    )
    sizes = regions.groupBy("region_id").agg(F.count(F.lit(1)).alias("region_size"))
    return regions.join(sizes, "region_id").select("zone_id", "region_id", "region_size")
