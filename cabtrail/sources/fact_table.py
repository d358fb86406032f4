"""Building and maintaining the trip fact table.

* :func:`load_fact_table` consolidates deliveries into one table, keeping
  every row and reconciling drifted column types.
* :func:`merge_backfill_into` adds the trips of a resent delivery that the
  table lacks, so a rerun adds nothing.
* :func:`write_partitioned_by_month` writes the table partitioned by
  drop-off month so month filters read one folder.
* :func:`replace_month` swaps one month's folder for a new delivery's rows.
* :func:`split_quarantine` writes clean trips and quarantined trips (with
  the reason) to two tables.

The table is an ordinary Parquet table at its path.  Replacements are swapped in
whole (see ``tablestore``), so a failed or stopped run leaves the old or the new
table.  None of these functions collects rows to the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cabtrail.functions.columns import dropoff_month
from cabtrail.operators.backfill import new_backfill_rows, one_copy_each
from cabtrail.operators.quality import tag_quarantine
from cabtrail.sources import landing, tablestore
from cabtrail.sources.schema import conform, union_deliveries, unified_schema
from cabtrail.sources.workdir import materialize, temporary_tables

MONTH_PARTITION = "month"

# Trips that a task compares at once when copies are dropped: some 200 MB of its memory.
TRIPS_A_PART = 500_000


class OverlappingPaths(ValueError):
    """The target table lies inside a source, or a source inside the target."""


def check_no_overlap(spark: SparkSession, sources: list[str], target: str) -> None:
    for source in sources:
        if tablestore.paths_overlap(spark, source, target):
            raise OverlappingPaths(f"source {source} and target {target} overlap; refusing to write")


def read_delivery(spark: SparkSession, source: str, check_landing: bool = False) -> DataFrame:
    """One delivery as a DataFrame.

    Files whose schemas drifted are reconciled: Spark merges the file schemas
    in parallel (columns missing from some files become NULL there); when two
    files give a column different types, the files are grouped by schema and
    each group is cast to the widest type (see ``schema``) before the union.
    With ``check_landing`` the folder is listed first and must hold only
    Parquet data (markers are ignored).
    """
    paths = landing.loadable_files(spark, source) if check_landing else [source]
    try:
        return spark.read.option("mergeSchema", "true").parquet(*paths)
    except Py4JJavaError as failure:
        if "CANNOT_MERGE_SCHEMAS" not in str(failure.java_exception.getMessage()):
            raise
    return _union_by_file_schema(spark, spark.read.parquet(*paths).inputFiles())


def _union_by_file_schema(spark: SparkSession, files: list[str]) -> DataFrame:
    """Read files grouped by their own schema and union the groups with one
    reconciled schema.  Each file's footer is read once for its schema, many
    at a time."""
    groups: dict[str, list[str]] = {}
    with ThreadPoolExecutor(32) as readers:
        for path, schema in zip(files, readers.map(lambda path: spark.read.parquet(path).schema.json(), files)):
            groups.setdefault(schema, []).append(path)
    frames = [spark.read.parquet(*paths) for paths in groups.values()]
    return union_deliveries(frames, unified_schema(frames))


def consolidate(deliveries: list[DataFrame]) -> DataFrame:
    """UNION ALL of the deliveries with one reconciled schema.

    Columns keep the order and names of the first delivery that has them,
    each with the widest type found; a column missing from a delivery is
    NULL in its rows.
    """
    return union_deliveries(deliveries, unified_schema(deliveries))


def load_fact_table(
    spark: SparkSession,
    sources: list[str],
    target: str,
    check_landing: bool = False,
) -> str:
    """Consolidate the deliveries at ``sources`` into the fact table at ``target``.

    Refuses before writing when a source and the target overlap, and fails
    naming the column when two types cannot be reconciled.  The new table
    replaces any earlier one only once it is completely written.  Returns
    ``target``.
    """
    check_no_overlap(spark, sources, target)
    deliveries = [read_delivery(spark, s, check_landing) for s in sources]
    return tablestore.replace_table(consolidate(deliveries), target)


def read_fact_table(spark: SparkSession, table: str) -> DataFrame:
    tablestore.finish_swap(spark, table)
    return spark.read.parquet(table)


def publish_frame(df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
    return tablestore.replace_table(df, table, partition_by)


def merge_backfill_into(spark: SparkSession, table: str, backfill: DataFrame) -> str:
    """Append to ``table`` the backfill rows whose content it lacks.

    Only the fact rows of the backfill's months are compared, which in a
    month-partitioned table are the only ones read.
    Existing rows are not rewritten, and in a month-partitioned table the new
    rows go into the folder of their own month.  All new rows are added in one
    step, so a stopped run adds all or none of them, and running it again with the
    same backfill adds none.  Returns ``table``.
    """
    current = read_fact_table(spark, table)
    by_month = MONTH_PARTITION in current.columns
    trips = current.drop(MONTH_PARTITION)
    # equal trips have equal months; there are at most twelve and NULL
    months = [r["m"] for r in conform(backfill, trips.schema).select(dropoff_month().alias("m")).distinct().collect()]
    month = F.col(MONTH_PARTITION) if by_month else dropoff_month()
    concerned = F.coalesce(month, F.lit(0)).isin([m or 0 for m in months])
    added = new_backfill_rows(current.where(concerned).drop(MONTH_PARTITION), backfill)
    if by_month:
        added = with_month(added).hint("rebalance", MONTH_PARTITION)
    tablestore.change_table(spark, table, added, [MONTH_PARTITION] if by_month else [], {})
    return table


def with_month(trips: DataFrame) -> DataFrame:
    """All columns plus ``month`` (NULL when the drop-off is NULL)."""
    return trips.withColumn(MONTH_PARTITION, dropoff_month())


def write_partitioned_by_month(trips: DataFrame, table: str) -> str:
    """Write the trips partitioned by drop-off month: one folder per month
    value and one for NULL.

    Without a shuffle every scan task would write a small file into every
    month folder.  The ``rebalance`` hint shuffles by month and lets adaptive
    execution size the output partitions (``advisoryPartitionSizeInBytes``),
    splitting a large month over many tasks and merging small ones, so each
    month folder holds files of a useful size."""
    return tablestore.replace_table(with_month(trips).hint("rebalance", MONTH_PARTITION), table, [MONTH_PARTITION])


def replace_month(spark: SparkSession, table: str, delivery: DataFrame, month: int) -> None:
    """Replace the folder of ``month`` in a month-partitioned table with the
    delivery's rows of that month.

    Only the ``month=<m>`` folder is replaced; the other months
    keep their files.  It is replaced even when the delivery has no rows for
    the month, and running it again gives the same table.  A stopped run leaves
    the old month or the new one.  The month's rows are rebalanced before writing so
    the folder gets files of a useful size, not one per scan task.
    """
    columns = read_fact_table(spark, table).drop(MONTH_PARTITION)
    typed = conform(delivery, unified_schema([columns.limit(0), delivery.limit(0)]))
    typed = conform(typed, columns.schema)
    rows = typed.where(dropoff_month() == F.lit(month)).hint("rebalance")
    tablestore.change_table(spark, table, None, [], {f"{MONTH_PARTITION}={month}": rows})


def split_quarantine(trips: DataFrame, zones: DataFrame, target: str, year: int = 2022) -> tuple[str, str]:
    """Write clean trips to ``target/fact`` and the others, with the first rule they
    break, to ``target/quarantine``; every row lands in exactly one.

    Both tables are replaced together, so a stopped run leaves the earlier two or the
    new two.  Returns their folders.  The trips are read and tagged once.  The
    quarantined rows are a small share of every task, so they are rebalanced before
    writing to avoid one small file per task.
    """
    spark = trips.sparkSession
    tablestore.finish_swap(spark, target)
    staged = tablestore.staging_folder(spark, target)
    with temporary_tables(spark):
        tagged = materialize(tag_quarantine(trips, zones, year), "tagged-trips")
        tagged.where(F.col("reason").isNull()).drop("reason").write.parquet(f"{staged}/fact")
        tagged.where(F.col("reason").isNotNull()).hint("rebalance").write.parquet(f"{staged}/quarantine")
    tablestore.publish_folder(spark, staged, target)
    return f"{target}/fact", f"{target}/quarantine"


def build_trusted_table(spark: SparkSession, deliveries: list[DataFrame], zones: DataFrame, target: str, year: int = 2022) -> str:
    """One row per placeable trip of all ``deliveries``, earlier ones first, in
    ``target/trips``, partitioned by month; returns that path.

    ``target/quarantine`` has the rows that cannot be placed, each with its reason,
    and ``target/counts`` one row of ``input_rows``, ``kept_rows``,
    ``quarantined_rows`` and ``dropped_copies``.  The three are replaced together:
    a stopped run leaves the earlier ones or the new ones.  Delivering a row again
    changes no trip.
    """
    tablestore.finish_swap(spark, target)
    staged = tablestore.staging_folder(spark, target)
    write_trusted_tables(spark, deliveries, zones, staged, year)
    tablestore.publish_folder(spark, staged, target)
    return f"{target}/trips"


def write_trusted_tables(spark: SparkSession, deliveries: list[DataFrame], zones: DataFrame, folder: str, year: int) -> None:
    """Write the three tables of :func:`build_trusted_table` into a new ``folder``."""
    schema = unified_schema(deliveries)
    ranked = [conform(d, schema).withColumn("_delivery", F.lit(n)) for n, d in enumerate(deliveries)]
    arrived = tag_quarantine(reduce(DataFrame.unionByName, ranked), zones, year)
    with temporary_tables(spark):
        seen, kept = Observation(), Observation()
        rows = F.count(F.lit(1)).alias("rows")
        tagged = materialize(arrived.observe(seen, rows, F.count("reason").alias("held")), "tagged-trips")
        held = tagged.where(F.col("reason").isNotNull()).drop("_delivery")
        held.hint("rebalance").write.parquet(f"{folder}/quarantine")
        placed = with_month(tagged.where(F.col("reason").isNull()).drop("reason"))
        parts = seen.get["rows"] // TRIPS_A_PART + 1
        trips = one_copy_each(placed, "_delivery", by=MONTH_PARTITION, parts=parts)
        trips.observe(kept, rows).write.partitionBy(MONTH_PARTITION).parquet(f"{folder}/trips")
        counts = (seen.get["rows"], kept.get["rows"], seen.get["held"])
        columns = "input_rows long, kept_rows long, quarantined_rows long, dropped_copies long"
        report = spark.createDataFrame([(*counts, counts[0] - counts[1] - counts[2])], columns)
        report.coalesce(1).write.parquet(f"{folder}/counts")
