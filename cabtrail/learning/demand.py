"""Forecasting each zone's daily pick-ups a week ahead.

Trips are counted on a grid of all zones and days, days without trips included, so a
row's neighbours in time are real calendar days.  A forecast for a day uses the counts
of the days up to a week before it: the same weekday of earlier weeks and averages
over the last four weeks and quarter.  The model learns how to weigh these from days
whose own counts were known a week before the first day to forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days between the last count that may be used and the day to forecast.
AHEAD = 7
WEEKS = 4
QUARTER = 91
INPUTS = [*(f"weeks_ago_{k}" for k in range(1, WEEKS + 1)), "month_mean", "quarter_mean"]


def daily_pickups(trips: DataFrame, zones: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``(zone_id, day, trip_count)`` for every zone and every day."""
    day = F.to_date("tpep_pickup_datetime")
    counts = trips.where(day.between(F.lit(first), F.lit(last))).groupBy(F.col("PULocationID").alias("zone_id"), day.alias("day")).count()
    days = F.explode(F.sequence(F.lit(first), F.lit(last)))
    grid = zones.select(F.col("LocationID").alias("zone_id"), days.alias("day"))
    return grid.join(counts, ["zone_id", "day"], "left").select("zone_id", "day", F.coalesce("count", F.lit(0)).alias("trip_count"))


def with_earlier_counts(daily: DataFrame) -> DataFrame:
    """``daily`` with the model's inputs; NULL where the counts begin too late."""
    past = Window.partitionBy("zone_id").orderBy("day")
    mean = lambda days: F.when(F.lag("trip_count", AHEAD + days - 1).over(past).isNotNull(), F.avg("trip_count").over(past.rowsBetween(1 - AHEAD - days, -AHEAD)))
    weeks = {f"weeks_ago_{k}": F.lag("trip_count", 7 * k).over(past).cast("double") for k in range(1, WEEKS + 1)}
    return daily.withColumns(weeks | {"month_mean": mean(7 * WEEKS), "quarter_mean": mean(QUARTER)})


def forecast_pickups(trips: DataFrame, zones: DataFrame, first: dt.date, last: dt.date, model_path: str | None = None) -> tuple[PipelineModel, DataFrame]:
    """The fitted model and ``(zone_id, day, trip_count, forecast)`` for every zone
    and the days from ``first`` to ``last``.

    The year before ``first`` is learned from, up to ``AHEAD`` days before it.  With
    ``model_path`` the model is saved there for forecasting coming days.
    """
    daily = with_earlier_counts(daily_pickups(trips, zones, dt.date(first.year, 1, 1), last))
    known = daily.where((F.col("day") < F.lit(first - dt.timedelta(days=AHEAD - 1))) & F.col("quarter_mean").isNotNull())
    steps = [
        VectorAssembler(inputCols=INPUTS, outputCol="features"),
        LinearRegression(labelCol="trip_count", regParam=0.01, elasticNetParam=0.0),
    ]
    model = Pipeline(stages=steps).fit(known)
    if model_path:
        model.write().save(model_path)
    asked = model.transform(daily.where(F.col("day") >= F.lit(first)))
    return model, asked.select("zone_id", "day", "trip_count", F.greatest("prediction", F.lit(0.0)).alias("forecast"))
