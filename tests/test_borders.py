"""Border graph jobs against SQL on DuckDB and hand-made graphs."""

from __future__ import annotations

import pytest

from cabtrail.operators import borders as graph
from cabtrail.plans import borders as plans
from conftest import assert_rows_equal, duck, duck_rows, spark_rows, tables_dir

CASES = [
    (plans.border_rings, plans.BORDER_RINGS_SQL),
    (plans.zone_border_regions, plans.ZONE_BORDER_REGIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    folder = tables_dir(scale)
    assert_rows_equal(spark_rows(job(spark, folder)), duck_rows(duck(folder), sql))


def test_rings_are_symmetric(spark):
    rows = set(spark_rows(plans.border_rings(spark, tables_dir("sf0.01"))))
    assert rows
    assert all((b, a, h) in rows for a, b, h in rows)


def test_regions_on_a_long_path(spark):
    # A path 1-2-...-40 listed one way only, plus an isolated zone 50.
    zones = spark.createDataFrame([(i,) for i in list(range(1, 41)) + [50]], "LocationID bigint")
    borders = spark.createDataFrame([(i + 1, i) for i in range(1, 40)], "LocationID bigint, neighbor_id bigint")
    out = {r["zone_id"]: (r["region_id"], r["region_size"]) for r in graph.border_regions(zones, borders).collect()}
    assert all(out[i] == (1, 40) for i in range(1, 41))
    assert out[50] == (50, 1)


def test_rings_on_a_path(spark):
    zones = spark.createDataFrame([(i,) for i in range(1, 7)], "LocationID bigint")
    borders = spark.createDataFrame([(i, i + 1) for i in range(1, 6)] + [(2, 1), (3, 3)], "LocationID bigint, neighbor_id bigint")
    rows = {(r[0], r[1]): r[2] for r in spark_rows(graph.border_rings(zones, borders, 3))}
    assert rows[(1, 2)] == 1 and rows[(1, 4)] == 3 and (1, 5) not in rows and (3, 3) not in rows
