"""Data-quality views of the trip table.

The analyses keep every row as delivered; these jobs show what is suspect:
rows outside the year, late rows per file, exact copies, unknown zones,
odd distances and amounts.  Each is one scan with partial aggregation; the
expensive per-row expressions (file-name parsing, dimension lookups) run on
the aggregated rows wherever the definition allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.columns import DROPOFF, PICKUP, dropoff_month
from cabtrail.operators.backfill import CONTENT_HASH, dealt_by_content
from cabtrail.sources.tables import TRIP_COLUMNS


def trips_by_year_month(trips: DataFrame) -> DataFrame:
    ts = F.col(DROPOFF)
    return trips.groupBy(F.year(ts).cast("int").alias("year"), F.month(ts).cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum("total_amount").alias("total_earnings")
    )


def _outside_year(year: int):
    ts = F.col(DROPOFF)
    start = F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz")
    return (ts < start) | (ts >= end)


def trip_quality_profile(trips: DataFrame, year: int = 2022, long_miles: float = 100.0) -> DataFrame:
    """Per drop-off month (NULL drop-offs a group): counts of suspect rows."""
    d = F.col("trip_distance")
    t = F.col("total_amount")
    return trips.groupBy(dropoff_month().alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("VendorID").isNull()).alias("null_vendor"),
        F.count_if(d == 0).alias("zero_distance"),
        F.count_if(d < 0).alias("negative_distance"),
        F.count_if(d > long_miles).alias("long_distance"),
        F.count_if(d.isNull()).alias("null_distance"),
        F.count_if(t < 0).alias("negative_total"),
        F.count_if(t.isNull()).alias("null_total"),
        F.count_if(F.col(DROPOFF) < F.col(PICKUP)).alias("dropoff_before_pickup"),
        F.count_if(_outside_year(year)).alias(f"outside_{year}"),
    )


def unknown_zone_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per side ('pickup', 'dropoff') whose zone id is NULL or not in the
    zone table.  One scan emits each trip's two (side, id) pairs, which are
    counted per side and id; the anti-join against the zone ids then runs on
    one row per distinct id."""
    zone_ids = zones.select(F.col("LocationID").alias("zone_id"))
    sides = F.explode(
        F.array(
            F.struct(F.lit("pickup").alias("side"), F.col("PULocationID").alias("zone_id")),
            F.struct(F.lit("dropoff").alias("side"), F.col("DOLocationID").alias("zone_id")),
        )
    ).alias("s")
    counts = (
        trips.select(sides)
        .groupBy(F.col("s.side").alias("side"), F.col("s.zone_id").alias("zone_id"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )
    return counts.join(zone_ids, "zone_id", "left_anti").select("side", "zone_id", "trip_count")


def file_month(source_file) -> F.Column:
    """First 'YYYY-MM' after 'trips_' in the last path segment, as the first
    day of that month; NULL when absent or not a real month."""
    name = F.regexp_extract(source_file, "([^/]*)$", 1)
    ym = F.regexp_extract(name, r"trips_(\d{4}-\d{2})", 1)
    return F.when(ym != "", F.try_to_timestamp(F.concat(ym, F.lit("-01")), F.lit("yyyy-MM-dd")).cast("date"))


def late_rows_by_file(trips: DataFrame) -> DataFrame:
    """Per source file: rows whose drop-off lies before, in or after the month
    the file is named for.  Rows are counted per file and drop-off month
    first, so the file name is parsed once per group, not once per row."""
    per_month = trips.groupBy(
        "source_file", F.trunc(F.to_date(F.col(DROPOFF)), "month").alias("dropoff_month")
    ).agg(F.count(F.lit(1)).alias("n"))
    fm = file_month(F.col("source_file"))
    m = F.col("dropoff_month")
    per_file = per_month.withColumn("file_month", fm).groupBy("source_file", "file_month").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(m.isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_dropoff"),
        F.coalesce(F.sum(F.when(m == F.col("file_month"), F.col("n"))), F.lit(0)).cast("bigint").alias("in_month"),
        F.coalesce(F.sum(F.when(m < F.col("file_month"), F.col("n"))), F.lit(0)).cast("bigint").alias("earlier"),
        F.coalesce(F.sum(F.when(m > F.col("file_month"), F.col("n"))), F.lit(0)).cast("bigint").alias("later"),
    )
    known = F.col("file_month").isNotNull()
    return per_file.select(
        "source_file",
        "file_month",
        "rows",
        "null_dropoff",
        *[F.when(known, F.col(c)).alias(c) for c in ("in_month", "earlier", "later")],
    )


def duplicate_trip_groups(trips: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows delivered more than once, with their number of copies.

    Grouping on every column treats NULL as equal to NULL.
    """
    columns = columns or TRIP_COLUMNS
    return (
        dealt_by_content(trips, columns)
        .groupBy(CONTENT_HASH, *columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(*columns, "copies")
    )


def deduplicate(trips: DataFrame) -> DataFrame:
    """One copy of each distinct row (all columns, NULL equal to NULL)."""
    return dealt_by_content(trips).dropDuplicates().drop(CONTENT_HASH)


def quarantine_reason(year: int = 2022) -> F.Column:
    """The first rule a trip breaks, in order; NULL for a clean trip.

    ``unknown_zone`` needs a ``zone_known`` column (see :func:`tag_quarantine`).
    """
    ts = F.col(DROPOFF)
    d = F.col("trip_distance")
    return (
        F.when(ts.isNull(), F.lit("null_dropoff"))
        .when(ts < F.col(PICKUP), F.lit("dropoff_before_pickup"))
        .when(d.isNull() | (d < 0), F.lit("bad_distance"))
        .when(~F.col("zone_known"), F.lit("unknown_zone"))
        .when(_outside_year(year), F.lit(f"outside_{year}"))
    )


def tag_quarantine(trips: DataFrame, zones: DataFrame, year: int = 2022) -> DataFrame:
    """Every trip with a ``reason`` column (NULL when clean).

    The zone lookup is a left join against the zone dimension's ids; Spark
    broadcasts that side when its statistics show it is small and falls
    back to a shuffle join otherwise.
    """
    zone_ids = zones.select(F.col("LocationID").alias("_zone"), F.lit(True).alias("_known")).distinct()
    tagged = trips.join(zone_ids, trips["DOLocationID"] == zone_ids["_zone"], "left")
    tagged = tagged.withColumn("zone_known", F.coalesce(F.col("_known"), F.lit(False)))
    return tagged.select(*[trips[c] for c in trips.columns], quarantine_reason(year=year).alias("reason"))


def border_check(borders: DataFrame, zones: DataFrame) -> DataFrame:
    """Distinct ordered border pairs that are repeated, one-way, self pairs
    or name an unknown zone."""
    pairs = borders.groupBy(F.col("LocationID").alias("zone_id"), "neighbor_id").agg(
        F.count(F.lit(1)).alias("listed")
    )
    reverse = pairs.select(
        F.col("neighbor_id").alias("r_zone"), F.col("zone_id").alias("r_neighbor"), F.lit(True).alias("r_listed")
    )
    known = zones.select(F.col("LocationID").alias("k_id"), F.lit(True).alias("k_known"))
    known2 = zones.select(F.col("LocationID").alias("k2_id"), F.lit(True).alias("k2_known"))
    out = (
        pairs.join(
            reverse,
            (pairs["zone_id"] == reverse["r_zone"]) & (pairs["neighbor_id"] == reverse["r_neighbor"]),
            "left",
        )
        .join(known, F.col("zone_id") == F.col("k_id"), "left")
        .join(known2, F.col("neighbor_id") == F.col("k2_id"), "left")
        .select(
            "zone_id",
            "neighbor_id",
            "listed",
            F.coalesce("r_listed", F.lit(False)).alias("reverse_listed"),
            (F.col("zone_id") == F.col("neighbor_id")).alias("self_pair"),
            (F.col("k_known").isNull() | F.col("k2_known").isNull()).alias("unknown_zone"),
        )
    )
    return out.where(
        (F.col("listed") > 1) | ~F.col("reverse_listed") | F.col("self_pair") | F.col("unknown_zone")
    )

