"""The year's work in one run: trusted tables and both reports, published together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.operators import reports
from cabtrail.sources import fact_table, tablestore
from cabtrail.sources.workdir import temporary_tables

REPORTS = ["destinations", "earnings"]


def publish_year(spark: SparkSession, deliveries: list[DataFrame], zones: DataFrame, months: DataFrame, target: str, year: int = 2022) -> str:
    """Write the trips of all ``deliveries`` and the reports on them to ``target``.

    ``trips``, ``quarantine`` and ``counts`` are those of
    :func:`~cabtrail.sources.fact_table.build_trusted_table`; ``destinations`` and
    ``earnings`` hold one text file each.  All five take the place of earlier ones in
    one step, so a stopped run leaves all earlier results or all new ones.
    Returns ``target``.
    """
    tablestore.finish_swap(spark, target)
    staged = tablestore.staging_folder(spark, target)
    fact_table.write_trusted_tables(spark, deliveries, zones, staged, year)
    trips = spark.read.parquet(f"{staged}/trips").drop(fact_table.MONTH_PARTITION)
    with temporary_tables(spark):
        reports.write_report(reports.destination_report(trips, zones, months), f"{staged}/destinations")
        reports.write_report(reports.earnings_report(trips, months), f"{staged}/earnings")
    tablestore.publish_folder(spark, staged, target)
    return target


def read_reports(spark: SparkSession, target: str) -> DataFrame:
    """``(report, line_no, line)`` of the reports that :func:`publish_year` wrote."""
    first, second = (reports.read_report(spark, f"{target}/{name}").select(F.lit(name).alias("report"), "line_no", "line") for name in REPORTS)
    return first.unionByName(second)
