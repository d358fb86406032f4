"""What a zone is worth to a free taxi: the trips that start there and those that
follow from where they end."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.sources.workdir import materialize, temporary_tables

#: Chance that a driver takes another trip after each one.
CARRY_ON = 0.9
#: What the trips left out at the far end of the chain may add, as a part of the whole.
LEFT_OUT = 1e-18


def zone_onward_earnings(trips: DataFrame, carry_on: float = CARRY_ON) -> DataFrame:
    """``(zone_id, trip_count, earnings_per_trip, onward_earnings)`` per pick-up zone.

    A free driver takes any trip of the zone with equal chance, earns its total and,
    with chance ``carry_on``, is free again where it ends.  ``onward_earnings`` is what
    the driver earns on average from there on.  Trips that end in a zone without
    pick-ups, or nowhere, end the chain.

    The trips are added up by zones once.  A table then says where drivers are
    after a number of trips and, in rows without a next zone, what they have earned by
    then.  Joining it with itself doubles that number, so nine joins reach beyond
    500 trips.  Its size depends on the number of zones alone.
    """
    used = trips.where(F.col("PULocationID").isNotNull() & F.col("total_amount").isNotNull())
    flows = used.groupBy(F.col("PULocationID").alias("zone"), F.col("DOLocationID").alias("next")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("earnings")
    )
    with temporary_tables(trips.sparkSession):
        flows = materialize(flows, "zone-flows")
        zones = materialize(flows.groupBy("zone").agg(F.sum("trips").alias("trips"), (F.sum("earnings") / F.sum("trips")).alias("earned")), "zone-trips")
        moves = flows.where("next IS NOT NULL").join(zones.select("zone", F.col("trips").alias("all")), "zone")
        ahead = moves.select("zone", "next", (F.lit(carry_on) * F.col("trips") / F.col("all")).alias("weight")).unionByName(
            zones.select("zone", F.lit(None).cast("long").alias("next"), F.col("earned").alias("weight"))
        )
        for _ in range(max(1, math.ceil(math.log2(math.log(LEFT_OUT) / math.log(carry_on))))):
            ahead = _twice_as_far(materialize(ahead, "zones-ahead"))
        onward = ahead.where("next IS NULL").select("zone", F.col("weight").alias("onward"))
        answer = zones.join(onward, "zone").select(
            F.col("zone").alias("zone_id"),
            F.col("trips").alias("trip_count"),
            F.col("earned").alias("earnings_per_trip"),
            F.col("onward").alias("onward_earnings"),
        )
        return materialize(answer, "zone-onward-earnings", result=True)


def _twice_as_far(ahead: DataFrame) -> DataFrame:
    # few bytes but much work: every pair of zones meets every third one
    tasks = int(ahead.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    later = ahead.select(F.col("zone").alias("next"), F.col("next").alias("then"), F.col("weight").alias("more"))
    further = ahead.repartition(tasks, "zone").join(later, "next").select("zone", F.col("then").alias("next"), (F.col("weight") * F.col("more")).alias("weight"))
    return further.unionByName(ahead.where("next IS NULL")).groupBy("zone", "next").agg(F.sum("weight").alias("weight"))
