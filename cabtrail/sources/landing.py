"""Checking landing folders before a load.

A landing listing has one row per entry: ``path``, ``file_name``,
``size_bytes`` and ``modified_at``.  It can come from a table or from
:func:`list_landing`, which lists a folder tree through Spark so the check
runs the same way on a cluster file system.

Every entry gets a status:

* ``marker``    names starting with ``_`` or ``.`` (``_SUCCESS``, ``.crc``);
* ``data``      a non-empty file ending in ``.parquet`` (case matters);
* ``empty``     a zero-byte ``.parquet`` file;
* ``rejected``  anything else (``notes.txt``, ``README``, ``x.PARQUET``,
  ``x.parquet.tmp``).

A folder can be loaded when it has data files and no rejected ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabtrail.functions.columns import DROPOFF, ratio

DATA_SUFFIX = ".parquet"


def folder_of(path: Column) -> Column:
    """The path without its last '/' segment."""
    return F.regexp_replace(path, "/[^/]*$", "")


def entry_status(file_name: Column, size_bytes: Column) -> Column:
    is_marker = file_name.startswith("_") | file_name.startswith(".")
    is_parquet = file_name.endswith(DATA_SUFFIX)
    return (
        F.when(is_marker, F.lit("marker"))
        .when(is_parquet & (size_bytes > 0), F.lit("data"))
        .when(is_parquet & (size_bytes == 0), F.lit("empty"))
        .otherwise(F.lit("rejected"))
    )


def source_manifest(listing: DataFrame) -> DataFrame:
    """Classify every landing entry: (path, folder, file_name, size_bytes, status)."""
    return listing.select(
        "path",
        folder_of(F.col("path")).alias("folder"),
        "file_name",
        "size_bytes",
        entry_status(F.col("file_name"), F.col("size_bytes")).alias("status"),
    )


def landing_folder_check(listing: DataFrame) -> DataFrame:
    """Per folder: data and rejected counts, data bytes, whether it can be
    loaded, and the first rejected file name in binary order."""
    manifest = source_manifest(listing)
    is_data = F.col("status") == "data"
    is_rejected = F.col("status") == "rejected"
    return (
        manifest.groupBy("folder")
        .agg(
            F.count_if(is_data).alias("data_files"),
            F.count_if(is_rejected).alias("rejected_files"),
            F.coalesce(F.sum(F.when(is_data, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("data_bytes"),
            F.min(F.when(is_rejected, F.col("file_name"))).alias("first_rejected"),
        )
        .withColumn("loadable", (F.col("rejected_files") == 0) & (F.col("data_files") > 0))
        .select("folder", "data_files", "rejected_files", "data_bytes", "loadable", "first_rejected")
    )


def list_landing(spark: SparkSession, root: str) -> DataFrame:
    """List every visible file under ``root`` as a landing listing.

    Spark's file listing already hides names starting with ``_`` or ``.``
    (markers) and zero-byte files (which hold no rows), so those never reach
    the check.  Only file metadata is read; the binary content column is
    pruned away.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(
        F.col("path"),
        F.regexp_extract(F.col("path"), "([^/]*)$", 1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


class LandingRejected(ValueError):
    """A landing folder holds a file that is not Parquet data."""


def loadable_files(spark: SparkSession, root: str) -> list[str]:
    """Data files under ``root``; raises naming the first rejected file.

    The listing is collected because its size is the number of files, not
    rows; the file paths are what ``spark.read.parquet`` needs anyway.
    """
    manifest = source_manifest(list_landing(spark, root))
    rejected = manifest.where(F.col("status") == "rejected").agg(F.min("path").alias("p")).first()["p"]
    if rejected is not None:
        raise LandingRejected(f"landing folder {root} holds a file that is not Parquet data: {rejected}")
    paths = [r["path"] for r in manifest.where(F.col("status") == "data").select("path").collect()]
    if not paths:
        raise FileNotFoundError(f"no Parquet data files under {root}")
    return sorted(paths)


def load_reconciliation(listing: DataFrame, loads: dict[str, DataFrame]) -> DataFrame:
    """Compare the landing ``listing`` with the rows that each table got from every
    file.

    One row per path that is listed or named by a row's ``source_file``, with a row
    count ``<name>`` for each of ``loads`` and a ``status``: ``loaded`` and
    ``missing`` data files, other entries ``unexpected`` with rows and ``ignored``
    without, and ``unlisted`` paths.  Rows are counted per file before anything is
    compared.
    """
    is_data = entry_status(F.col("file_name"), F.col("size_bytes")) == "data"
    none = {name: F.lit(0).cast("long").alias(name) for name in loads}
    parts = [listing.select("path", "size_bytes", is_data.alias("data"), F.lit(True).alias("listed"), *none.values())]
    for name, rows in loads.items():
        counts = none | {name: F.count(F.lit(1)).alias(name)}
        unknown = (F.lit(None).cast("long").alias("size_bytes"), F.lit(False).alias("data"), F.lit(False).alias("listed"))
        counted = rows.groupBy(F.col("source_file").alias("path")).agg(counts[name])
        parts.append(counted.select("path", *unknown, *(F.col(name) if n == name else none[n] for n in loads)))
    together = reduce(DataFrame.unionByName, parts).groupBy("path").agg(
        F.max("size_bytes").alias("size_bytes"), F.max("data").alias("data"), F.max("listed").alias("listed"), *(F.sum(n).alias(n) for n in loads)
    )
    has_rows = reduce(Column.__add__, map(F.col, loads)) > 0
    status = (
        F.when(~F.col("listed"), "unlisted")
        .when(F.col("data"), F.when(has_rows, "loaded").otherwise("missing"))
        .otherwise(F.when(has_rows, "unexpected").otherwise("ignored"))
    )
    return together.select("path", "size_bytes", *loads, status.alias("status"))


def month_delivery_progress(listing: DataFrame, trips: DataFrame) -> DataFrame:
    """How much of each calendar month had arrived after every day on which files
    with its trips came in.

    A trip arrives when its file was last modified, by the ``listing``; trips of
    unlisted files and trips without a drop-off are left out.  Trips are counted per
    file and month before they meet the listing, so only these counts are moved.
    """
    arrivals = listing.groupBy(F.col("path").alias("source_file")).agg(F.to_date(F.min("modified_at")).alias("arrival_date"))
    counts = trips.where(F.col(DROPOFF).isNotNull()).groupBy("source_file", F.trunc(DROPOFF, "month").alias("month")).count()
    days = counts.join(arrivals.where("arrival_date IS NOT NULL"), "source_file").groupBy("month", "arrival_date").agg(F.sum("count").alias("new_trips"))
    month = Window.partitionBy("month")
    so_far = F.sum("new_trips").over(month.orderBy("arrival_date").rowsBetween(Window.unboundedPreceding, 0))
    return days.select(
        "month",
        "arrival_date",
        F.datediff("arrival_date", F.last_day("month")).alias("days_after_month"),
        "new_trips",
        so_far.alias("trips_so_far"),
        ratio(so_far, F.sum("new_trips").over(month)).alias("share_so_far"),
    )
