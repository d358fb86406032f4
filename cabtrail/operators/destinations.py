"""Drop-off destinations: counts, monthly rankings and the views built on them.

Every job here counts trips per month and zone first.  That aggregate has at
most 12 x (number of zones) rows however large the trip table is, and the
hot zones are combined map-side by partial aggregation, so the ranking
windows and dimension joins that follow only ever see small inputs.  Jobs
that need the aggregate in several branches write it once to the shared
work folder (``materialize``) so the trip table is scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.functions.columns import dropoff_month, has_dropoff, zone_label_expr
from cabtrail.operators.ranking import by_count_then_id, rank_within, top_k
from cabtrail.sources.workdir import materialize

MONTHS_OF_YEAR = list(range(1, 13))


def zone_labels(zones: DataFrame) -> DataFrame:
    """(zone_id, zone_label) from the zone dimension."""
    return zones.select(F.col("LocationID").alias("zone_id"), zone_label_expr().alias("zone_label"))


def zone_dimension(zones: DataFrame) -> DataFrame:
    """Zone lookup with the number of zone ids sharing each exact label."""
    same_label = Window.partitionBy("zone_label")
    return zone_labels(zones).select("zone_id", "zone_label", F.count(F.lit(1)).over(same_label).alias("label_zones"))


def in_month(trips: DataFrame, m: int) -> DataFrame:
    """Trips whose drop-off falls in month ``m`` of any year; NULL never matches.

    On a table partitioned by drop-off ``month`` (see
    ``fact_table.write_partitioned_by_month``) the filter is on that column,
    so Spark reads only the month's folder; the column is dropped again so
    the result has the trip columns either way.
    """
    if "month" in trips.columns:
        return trips.where(F.col("month") == F.lit(m)).drop("month")
    return trips.where(dropoff_month() == F.lit(m))


def in_year(trips: DataFrame, year: int) -> DataFrame:
    """Trips dropped off in calendar year ``year``, as a half-open range so
    the bounds reach the Parquet scan as pushed filters."""
    start = F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz")
    ts = F.col("tpep_dropoff_datetime")
    return trips.where((ts >= start) & (ts < end))


def destination_counts(trips: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """(month, [extra keys], zone_id, trip_count) for trips with a drop-off."""
    keys = [dropoff_month().alias("month")]
    keys += [F.col(k) for k in (extra_keys or [])]
    keys.append(F.col("DOLocationID").alias("zone_id"))
    return trips.where(has_dropoff()).groupBy(*keys).agg(F.count(F.lit(1)).alias("trip_count"))


def destination_ranks(trips: DataFrame) -> DataFrame:
    """Every zone of every month, ranked busiest first (ties by id, NULL last)."""
    return rank_within(destination_counts(trips), ["month"], by_count_then_id()).select(
        "month", "rank", "zone_id", "trip_count"
    )


def monthly_top_zones(trips: DataFrame, k: int = 5) -> DataFrame:
    """(month, rank, zone_id, trip_count) for ranks 1..k of each month."""
    return rank_within(destination_counts(trips), ["month"], by_count_then_id(), k).select(
        "month", "rank", "zone_id", "trip_count"
    )


def top_destinations(trips: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest drop-off zones of each month of the year, labelled.

    The labels join the at most 12 x k ranked rows, not the trips.
    """
    top = monthly_top_zones(trips, k)
    return top.join(zone_labels(zones), "zone_id", "left").select(
        "month", "rank", "zone_id", "zone_label", "trip_count"
    )


def top_destinations_one_month(trips: DataFrame, m: int, k: int = 5) -> DataFrame:
    """The k busiest drop-off zones of month ``m`` (any year)."""
    counts = (
        in_month(trips, m)
        .groupBy(F.col("DOLocationID").alias("zone_id"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )
    return top_k(counts, by_count_then_id(), k).select("rank", "zone_id", "trip_count")


def top_destinations_by_vendor(trips: DataFrame, k: int = 5) -> DataFrame:
    counts = destination_counts(trips.withColumnRenamed("VendorID", "vendor_id"), ["vendor_id"])
    return rank_within(counts, ["vendor_id", "month"], by_count_then_id(), k).select(
        "vendor_id", "month", "rank", "zone_id", "trip_count"
    )


def _months_with_trips(counts: DataFrame) -> DataFrame:
    return counts.select("month").distinct()


def _top_zone_grid(counts: DataFrame, k: int) -> DataFrame:
    """Every zone ranked 1..k in some month, paired with every month that has
    trips.  The zone set has at most 12 x k rows; each is paired with the 12
    months by ``explode`` and kept where the month has trips (an equi-join
    on month), so no cartesian product is planned."""
    ranked = rank_within(counts, ["month"], by_count_then_id(), k)
    top_zones = ranked.select("zone_id").distinct()
    grid = top_zones.select("zone_id", F.explode(F.array(*[F.lit(m) for m in MONTHS_OF_YEAR])).alias("month"))
    return grid.join(_months_with_trips(counts), "month", "inner")


def top_destination_distribution(trips: DataFrame, k: int = 5) -> DataFrame:
    """Trip counts of every zone that reaches any monthly top k, in every month with trips."""
    counts = materialize(destination_counts(trips), "destination-counts")
    grid = _top_zone_grid(counts, k).alias("g")
    c = counts.alias("c")
    joined = grid.join(
        c, (F.col("g.month") == F.col("c.month")) & F.col("g.zone_id").eqNullSafe(F.col("c.zone_id")), "left"
    )
    return joined.select(
        F.col("g.month").alias("month"),
        F.col("g.zone_id").alias("zone_id"),
        F.coalesce(F.col("c.trip_count"), F.lit(0)).cast("bigint").alias("trip_count"),
    )


def top_destination_drivers(trips: DataFrame, k: int = 5) -> DataFrame:
    """Distinct taxi drivers per month for every zone that reaches any monthly top k.

    One scan counts trips per month, zone and driver (a NULL driver is its
    own group); from that, trip counts and distinct non-NULL drivers per
    month and zone are aggregated and written once, and the ranking, the
    month set and the final lookup all read that small result.
    """
    per_driver = (
        trips.where(has_dropoff())
        .groupBy(dropoff_month().alias("month"), F.col("DOLocationID").alias("zone_id"), "driver_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_zone = per_driver.groupBy("month", "zone_id").agg(
        F.sum("n").cast("bigint").alias("trip_count"), F.count("driver_id").alias("driver_count")
    )
    per_zone = materialize(per_zone, "zone-driver-counts")
    grid = _top_zone_grid(per_zone, k).alias("g")
    d = per_zone.alias("d")
    joined = grid.join(
        d, (F.col("g.month") == F.col("d.month")) & F.col("g.zone_id").eqNullSafe(F.col("d.zone_id")), "left"
    )
    return joined.select(
        F.col("g.month").alias("month"),
        F.col("g.zone_id").alias("zone_id"),
        F.coalesce(F.col("d.driver_count"), F.lit(0)).cast("bigint").alias("driver_count"),
    )


def driver_top_destinations(trips: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent drop-off zones of each taxi driver in each month."""
    counts = destination_counts(trips.where(F.col("driver_id").isNotNull()), ["driver_id"])
    return rank_within(counts, ["driver_id", "month"], by_count_then_id(), k).select(
        "driver_id", "month", "rank", "zone_id", "trip_count"
    )


def pickup_dropoff_flows(trips: DataFrame) -> DataFrame:
    """Trips, miles and earnings per drop-off month and (pick-up zone,
    drop-off zone) pair, each pair ranked within its month by trips (ties by
    pick-up then drop-off id, NULL last).  Partial aggregation combines the
    busy pairs before the shuffle; the ranking window sees one row per pair."""
    flows = (
        trips.where(has_dropoff())
        .groupBy(
            dropoff_month().alias("month"),
            F.col("PULocationID").alias("pickup_zone_id"),
            F.col("DOLocationID").alias("dropoff_zone_id"),
        )
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.sum("trip_distance").alias("total_distance"),
            F.sum("total_amount").alias("total_earnings"),
        )
    )
    order = [
        F.col("trip_count").desc(),
        F.col("pickup_zone_id").asc_nulls_last(),
        F.col("dropoff_zone_id").asc_nulls_last(),
    ]
    return rank_within(flows, ["month"], order).select(
        "month", "rank", "pickup_zone_id", "dropoff_zone_id", "trip_count", "total_distance", "total_earnings"
    )


def hourly_demand_profile(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pick-up borough, weekday (1 = Sunday to 7 = Saturday) and
    hour of day, with each cell's share of the borough's trips.  Trips are
    counted per pick-up zone, weekday and hour first; the borough lookup and
    the share window run on that aggregate (at most zones x 168 rows)."""
    ts = F.col("tpep_pickup_datetime")
    per_zone = trips.groupBy(
        F.col("PULocationID").alias("zone_id"),
        F.dayofweek(ts).alias("weekday"),
        F.hour(ts).alias("hour"),
    ).agg(F.count(F.lit(1)).alias("trip_count"))
    boroughs = zones.select(F.col("LocationID").alias("zone_id"), F.col("Borough").alias("borough"))
    cells = (
        per_zone.join(boroughs, "zone_id", "left")
        .groupBy("borough", "weekday", "hour")
        .agg(F.sum("trip_count").cast("bigint").alias("trip_count"))
    )
    share = F.col("trip_count") / F.sum("trip_count").over(Window.partitionBy("borough"))
    return cells.select("borough", "weekday", "hour", "trip_count", share.alias("borough_share"))


def border_pairs(borders: DataFrame) -> DataFrame:
    """Symmetric border relation (zone_id, neighbor_id): listed either way,
    repeats and self pairs removed."""
    a = borders.select(F.col("LocationID").alias("zone_id"), F.col("neighbor_id"))
    b = borders.select(F.col("neighbor_id").alias("zone_id"), F.col("LocationID").alias("neighbor_id"))
    return a.unionByName(b).where(F.col("zone_id") != F.col("neighbor_id")).distinct()


def top_destination_neighbors(trips: DataFrame, borders: DataFrame, k: int = 5) -> DataFrame:
    """Trips to each monthly top-k zone and to the zones bordering it.

    A neighbour shared by two top zones counts for both, and a neighbour
    that is itself a top zone still counts.
    """
    counts = materialize(destination_counts(trips), "destination-counts")
    top = rank_within(counts, ["month"], by_count_then_id(), k).alias("t")
    edges = border_pairs(borders).alias("e")
    nb = counts.alias("n")
    joined = top.join(edges, F.col("t.zone_id") == F.col("e.zone_id"), "left").join(
        nb, (F.col("n.month") == F.col("t.month")) & (F.col("n.zone_id") == F.col("e.neighbor_id")), "left"
    )
    return joined.groupBy(
        F.col("t.month").alias("month"),
        F.col("t.rank").alias("rank"),
        F.col("t.zone_id").alias("zone_id"),
        F.col("t.trip_count").alias("trip_count"),
    ).agg(
        F.count(F.col("e.neighbor_id")).alias("neighbor_count"),
        F.coalesce(F.sum(F.col("n.trip_count")), F.lit(0)).cast("bigint").alias("neighbor_trip_count"),
    )


def top_destination_rank_changes(trips: DataFrame, k: int = 5) -> DataFrame:
    """Each month's top-k zones with their rank in the previous month."""
    counts = materialize(destination_counts(trips), "destination-counts")
    ranks = rank_within(counts, ["month"], by_count_then_id())
    top = ranks.where(F.col("rank") <= k).alias("t")
    prev = ranks.alias("p")
    joined = top.join(
        prev,
        (F.col("p.month") == F.col("t.month") - 1) & F.col("p.zone_id").eqNullSafe(F.col("t.zone_id")),
        "left",
    )
    return joined.select(
        F.col("t.month").alias("month"),
        F.col("t.rank").alias("rank"),
        F.col("t.zone_id").alias("zone_id"),
        F.col("t.trip_count").alias("trip_count"),
        F.col("p.rank").alias("prev_rank"),
        (F.col("p.rank") - F.col("t.rank")).cast("int").alias("rank_change"),
    )


def top_destinations_year(trips: DataFrame, zones: DataFrame, year: int, k: int = 5) -> DataFrame:
    return top_destinations(in_year(trips, year), zones, k)


def borough_month_trip_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Drop-offs per month and borough with each borough's share of the month.

    Trips are counted per month and zone first; the borough lookup and the
    share window then run on that small aggregate.
    """
    counts = destination_counts(trips)
    boroughs = zones.select(F.col("LocationID").alias("zone_id"), F.col("Borough").alias("borough"))
    by_borough = (
        counts.join(boroughs, "zone_id", "left")
        .groupBy("month", "borough")
        .agg(F.sum("trip_count").cast("bigint").alias("trip_count"))
    )
    month_total = F.sum("trip_count").over(Window.partitionBy("month"))
    return by_borough.select("month", "borough", "trip_count", (F.col("trip_count") / month_total).alias("month_share"))


def month_trip_calendar(trips: DataFrame, months: DataFrame) -> DataFrame:
    """All twelve months in order with their names, trip and vendor counts."""
    per_month = (
        trips.where(has_dropoff())
        .groupBy(dropoff_month().alias("month"))
        .agg(F.count(F.lit(1)).alias("trip_count"), F.count_distinct("VendorID").alias("vendor_count"))
    )
    return (
        months.select(F.col("month").cast("int").alias("month"), "month_name")
        .join(per_month, "month", "left")
        .select(
            "month",
            "month_name",
            F.coalesce("trip_count", F.lit(0)).cast("bigint").alias("trip_count"),
            F.coalesce("vendor_count", F.lit(0)).cast("bigint").alias("vendor_count"),
        )
    )


def vendor_month_share(trips: DataFrame) -> DataFrame:
    counts = (
        trips.where(has_dropoff())
        .groupBy(dropoff_month().alias("month"), F.col("VendorID").alias("vendor_id"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )
    total = F.sum("trip_count").over(Window.partitionBy("month"))
    return counts.select("month", "vendor_id", "trip_count", (F.col("trip_count") / total).alias("month_share"))


def absent_vendor_months(trips: DataFrame, months: DataFrame) -> DataFrame:
    """Months of the year in which a known vendor has no drop-offs at all.

    One scan finds every (vendor, month) pair present, NULL month included
    so vendors whose trips all lack a drop-off still count as known.
    """
    pairs = materialize(
        trips.select(F.col("VendorID").alias("vendor_id"), dropoff_month().alias("month")).distinct(),
        "vendor-months",
    )
    vendors = pairs.where(F.col("vendor_id").isNotNull()).select("vendor_id").distinct()
    present = pairs.where(F.col("vendor_id").isNotNull() & F.col("month").isNotNull())
    every = vendors.select("vendor_id", F.explode(F.array(*[F.lit(m) for m in MONTHS_OF_YEAR])).alias("month"))
    missing = every.join(present, ["vendor_id", "month"], "left_anti")
    names = months.select(F.col("month").cast("int").alias("month"), "month_name")
    return missing.join(names, "month", "left").select("vendor_id", "month", "month_name")
