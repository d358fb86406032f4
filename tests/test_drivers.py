"""Driver jobs against their SQL statements on DuckDB."""

from __future__ import annotations

import pytest

from cabtrail.plans import drivers as plans
from conftest import assert_rows_equal, duck, duck_rows, spark_rows, tables_dir

CASES = [
    (plans.driver_earnings_per_mile, plans.DRIVER_EARNINGS_PER_MILE_SQL),
    (plans.above_average_drivers, plans.ABOVE_AVERAGE_DRIVERS_SQL),
    (plans.above_average_cancellations, plans.ABOVE_AVERAGE_CANCELLATIONS_SQL),
    (plans.above_average_drivers_with_fee, plans.ABOVE_AVERAGE_DRIVERS_WITH_FEE_SQL),
    (plans.above_average_cancellations_with_fee, plans.ABOVE_AVERAGE_CANCELLATIONS_WITH_FEE_SQL),
    (plans.top_drivers_earnings, plans.TOP_DRIVERS_EARNINGS_SQL),
    (plans.driver_month_totals, plans.DRIVER_MONTH_TOTALS_SQL),
    (plans.cancellation_rate_by_month, plans.CANCELLATION_RATE_BY_MONTH_SQL),
    (plans.driver_cancellation_profile, plans.DRIVER_CANCELLATION_PROFILE_SQL),
    (plans.driver_activity_days, plans.DRIVER_ACTIVITY_DAYS_SQL),
    (plans.driver_shifts, plans.DRIVER_SHIFTS_SQL),
    (plans.wait_after_dropoff, plans.WAIT_AFTER_DROPOFF_SQL),
    (plans.simultaneous_driver_trips, plans.SIMULTANEOUS_DRIVER_TRIPS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    folder = tables_dir(scale)
    assert_rows_equal(spark_rows(job(spark, folder)), duck_rows(duck(folder), sql))
