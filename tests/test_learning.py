"""Models: held-out quality, row counts and saved pipelines that score new trips."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cabtrail.learning import demand
from cabtrail.sources.tables import read_trips, read_zones
from conftest import tables_dir


def test_demand_forecast_beats_last_week_and_knows_no_later_trips(spark, scratch):
    folder, first, last = tables_dir("sf0.01"), dt.date(2022, 10, 1), dt.date(2022, 12, 31)
    trips, zones = read_trips(spark, folder), read_zones(spark, folder)
    _, forecast = demand.forecast_pickups(trips, zones, first, last, f"{scratch}/model")
    rows = {(r["zone_id"], r["day"]): r for r in forecast.collect()}
    assert len(rows) == 265 * 92 and all(r["forecast"] >= 0 for r in rows.values())
    daily = {(r["zone_id"], r["day"]): r["trip_count"] for r in demand.daily_pickups(trips, zones, dt.date(2022, 9, 1), last).collect()}
    error = sum((r["forecast"] - r["trip_count"]) ** 2 for r in rows.values())
    naive = sum((daily[zone, day - dt.timedelta(days=7)] - r["trip_count"]) ** 2 for (zone, day), r in rows.items())
    assert (error / naive) ** 0.5 <= 0.9
    assert PipelineModel.load(f"{scratch}/model").stages

    # without the trips of the last week before it, the forecast for a day is the same
    day = dt.date(2022, 10, 20)
    earlier = trips.where(F.to_date("tpep_pickup_datetime") <= F.lit(day - dt.timedelta(days=7)))
    _, again = demand.forecast_pickups(earlier, zones, first, day)
    assert all(abs(r["forecast"] - rows[r["zone_id"], day]["forecast"]) < 1e-9 for r in again.where(F.col("day") == F.lit(day)).collect())
