"""Jobs over the zone-border graph.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame.  The
``*_SQL`` constants state the same answers in SQL over the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabtrail.operators import borders as graph
from cabtrail.sources.tables import read_borders, read_zones

# Border steps explored by the ring job.
RING_STEPS = 3

_EDGES = """SELECT DISTINCT a, b FROM (
    SELECT LocationID AS a, neighbor_id AS b FROM zone_borders
    UNION ALL SELECT neighbor_id, LocationID FROM zone_borders) x WHERE a <> b"""

BORDER_RINGS_SQL = f"""
WITH e AS ({_EDGES}),
p AS (
  SELECT e1.a AS s, e1.b AS r, 1 AS h FROM e e1
  UNION ALL SELECT e1.a, e2.b, 2 FROM e e1 JOIN e e2 ON e1.b = e2.a
  UNION ALL SELECT e1.a, e3.b, 3 FROM e e1 JOIN e e2 ON e1.b = e2.a JOIN e e3 ON e2.b = e3.a)
SELECT s AS zone_id, r AS reached_id, CAST(min(h) AS INT) AS hops
FROM p WHERE s <> r AND s IN (SELECT LocationID FROM taxi_zones)
GROUP BY 1, 2
"""

ZONE_BORDER_REGIONS_SQL = f"""
WITH RECURSIVE e AS ({_EDGES}),
nodes AS (SELECT LocationID AS id FROM taxi_zones UNION SELECT a FROM e UNION SELECT b FROM e),
reach(src, dst) AS (
  SELECT id, id FROM nodes
  UNION SELECT reach.src, e.b FROM reach JOIN e ON reach.dst = e.a)
SELECT src AS zone_id, min(dst) AS region_id, CAST(count(*) OVER (PARTITION BY min(dst)) AS BIGINT) AS region_size
FROM reach GROUP BY src
"""


def border_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones reachable from every zone within three border crossings."""
    return graph.border_rings(read_zones(spark, tables_dir), read_borders(spark, tables_dir), RING_STEPS)


def zone_border_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regions of zones connected by borders, named by their smallest id."""
    return graph.border_regions(read_zones(spark, tables_dir), read_borders(spark, tables_dir))
