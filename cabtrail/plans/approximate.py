"""Jobs that answer within a stated error instead of exactly.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabtrail.operators import approximate as approx
from cabtrail.sources.tables import read_trips


def approx_distinct_drivers_by_zone_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct drivers per drop-off month and zone (HyperLogLog++)."""
    return approx.approx_distinct_drivers(read_trips(spark, tables_dir))


def approx_earnings_per_mile_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated quartiles of per-trip earnings per mile for each vendor."""
    return approx.approx_rate_quartiles(read_trips(spark, tables_dir))


def approx_top_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's five busiest zones from mergeable heavy-hitter summaries."""
    return approx.approx_top_destinations(read_trips(spark, tables_dir))


def sampled_overall_earnings_per_mile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall earnings per mile estimated from a 1% sample of the trips."""
    return approx.sampled_overall_earnings_per_mile(read_trips(spark, tables_dir))
