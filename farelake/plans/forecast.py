"""Forecast of a month's daily pickups per zone, learnt from the months before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.quality import partition_slice, valid_trips
from farelake.plans.results import answer
from farelake.sources.lake import month_versions, scan_lake

#: Latest weeks that a zone's usual weekday is taken from.
WEEKS = 8


def learn_demand(valid: DataFrame, year: int, month: int, weeks: int = WEEKS) -> DataFrame:
    """What each zone's weekdays were like in the ``weeks`` before a month.

    One row per zone ever seen before and weekday (0 = Monday): ``expected``,
    the mean pickups of the latest such days, brought to the level of the whole
    city's last week, and ``last_week``, the pickups of the last such day. Days
    without pickups count as 0, and days before the first trip of all do not
    count.
    """
    start = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    past = valid.filter((F.to_date("tpep_pickup_datetime") < start) & F.col("pu_location_id").isNotNull())
    daily = past.groupBy("pu_location_id", F.to_date("tpep_pickup_datetime").alias("day")).agg(F.count("*").alias("trips"))
    age = F.floor((F.date_diff(start, "day") - 1) / 7)
    recent, last_week = (F.sum(F.when(some, F.col("trips"))) for some in (age < weeks, age == 0))
    span = F.least(F.lit(weeks), F.ceil(F.date_diff(start, F.min("day")) / 7))
    city = daily.agg(span.alias("span"), F.coalesce(F.try_divide(F.nullif(last_week, F.lit(0)) * span, recent), F.lit(1)).alias("level"))

    weekdays = daily.groupBy("pu_location_id", F.weekday("day").alias("weekday")).agg(
        recent.alias("recent"), last_week.alias("last_week")
    )
    every = weekdays.select("pu_location_id").distinct().withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
    # The city is one row.
    return every.join(weekdays, ["pu_location_id", "weekday"], "left").join(F.broadcast(city)).select(
        "pu_location_id",
        "weekday",
        (F.coalesce("recent", F.lit(0)) / F.col("span") * F.col("level")).alias("expected"),
        F.coalesce("last_week", F.lit(0)).cast("bigint").alias("last_week"),
    )


def forecast_demand(model: DataFrame, valid: DataFrame, year: int, month: int) -> DataFrame:
    """Each day of the month and zone of the model: ``forecast``, ``last_week`` and ``actual`` pickups."""
    start = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    days = valid.sparkSession.range(1).select(F.explode(F.sequence(start, F.last_day(start))).alias("day"))
    month_trips = partition_slice(valid, year, month).groupBy(
        F.to_date("tpep_pickup_datetime").alias("day"), "pu_location_id"
    ).agg(F.count("*").alias("actual"))
    expected = model.join(days.withColumn("weekday", F.weekday("day")), "weekday")
    return expected.join(month_trips, ["day", "pu_location_id"], "left").select(
        "day",
        "pu_location_id",
        F.col("expected").alias("forecast"),
        "last_week",
        F.coalesce("actual", F.lit(0)).alias("actual"),
    )


def zone_demand_forecast(spark: SparkSession, root: str, year: int, month: int) -> DataFrame:
    """Forecast of a month over the lake at ``root``.

    The model is a stored answer over the months before: later runs forecast
    without learning again, until one of those months changes.
    """
    before = [key for key in month_versions(spark, root) if key < (year, month)]
    model = answer(spark, root, lambda trips, valid, zones: learn_demand(valid, year, month), months=before)
    return forecast_demand(model.rows, valid_trips(scan_lake(spark, root)), year, month)
