"""Quality and landing jobs against their SQL statements on DuckDB."""

from __future__ import annotations

import pytest

from cabtrail.plans import quality as plans
from conftest import assert_rows_equal, duck, duck_rows, spark_rows, tables_dir

CASES = [
    (plans.trips_by_year_month, plans.TRIPS_BY_YEAR_MONTH_SQL),
    (plans.load_reconciliation, plans.LOAD_RECONCILIATION_SQL),
    (plans.unknown_zone_trips, plans.UNKNOWN_ZONE_TRIPS_SQL),
    (plans.trip_quality_profile, plans.TRIP_QUALITY_PROFILE_SQL),
    (plans.late_rows_by_file, plans.LATE_ROWS_BY_FILE_SQL),
    (plans.duplicate_trip_groups, plans.DUPLICATE_TRIP_GROUPS_SQL),
    (plans.zone_border_check, plans.ZONE_BORDER_CHECK_SQL),
    (plans.source_manifest, plans.SOURCE_MANIFEST_SQL),
    (plans.landing_folder_check, plans.LANDING_FOLDER_CHECK_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    folder = tables_dir(scale)
    assert_rows_equal(spark_rows(job(spark, folder)), duck_rows(duck(folder), sql))


def test_schema_alignment(spark):
    rows = {r["column_name"]: r for r in plans.schema_alignment(spark, tables_dir("sf0.01")).collect()}
    assert rows["vendorid"]["main_type"] == "BIGINT" and rows["vendorid"]["backfill_type"] == "INT"
    assert rows["vendorid"]["unified_type"] == "BIGINT" and rows["vendorid"]["differs"]
    assert rows["passenger_count"]["unified_type"] == "DOUBLE"
    assert rows["airport_fee"]["differs"] is False
    assert rows["is_cancelled"]["backfill_type"] is None and rows["is_cancelled"]["differs"]
    assert rows["is_cancelled"]["unified_type"] == "BOOLEAN"
    assert rows["tpep_pickup_datetime"]["main_type"] == "TIMESTAMP_NTZ"
    assert len(rows) == 22
