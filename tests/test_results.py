"""Stored answers, the demand forecast and the peak of active trips. Trips are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from farelake.operators.conform import conform_all
from farelake.plans import analytics, forecast, load, results
from farelake.plans.results import answer
from tests.rows import T, frame, trip

COUNT = "SELECT month, count(*) AS n FROM valid_trips WHERE payment_type <> 2 GROUP BY month"


def landed(spark, month, n=5, **changes):
    name = f"yellow_tripdata_2024-{month:02d}.parquet"
    return [frame(spark, [trip(name, T(2024, month, 1 + i % 28, 9), **changes) for i in range(n)])]


@pytest.fixture()
def lake(spark, scratch):
    for month in (1, 2):
        load.load_all_months(spark, landed(spark, month), scratch)
    return scratch


def rows(found):
    return sorted(map(tuple, found.rows.collect()))


def test_a_repeat_reads_no_trips_until_a_month_changes(spark, lake):
    first, again = answer(spark, lake, COUNT), answer(spark.newSession(), lake, COUNT.replace(" AS ", "  as "))
    assert (first.reused, again.reused) == (False, True)
    assert rows(first) == rows(again) == [(1, 5), (2, 5)]
    assert not [file for file in again.rows.inputFiles() if "/trips/" in file]

    load.load_all_months(spark, landed(spark, 3), lake)
    added = answer(spark, lake, COUNT)
    assert not added.reused and rows(added) == [(1, 5), (2, 5), (3, 5)]
    names = spark.createDataFrame([("raw/yellow_tripdata_2024-01.parquet", 1, None)], "path string, length long, modification_time timestamp_ntz")
    load.rebuild_month(spark, landed(spark, 1, n=7), names, lake, 2024, 1)
    corrected = answer(spark, lake, COUNT)
    assert not corrected.reused and rows(corrected) == [(1, 7), (2, 5), (3, 5)]


def test_answers_over_some_months_outlast_changes_of_others(spark, lake):
    assert rows(answer(spark, lake, COUNT, months=[(2024, 1)])) == [(1, 5)]
    load.load_all_months(spark, landed(spark, 3), lake)
    assert answer(spark, lake, COUNT, months=[(2024, 1)]).reused
    assert not answer(spark, lake, COUNT, months=[(2024, 2)]).reused


@pytest.mark.parametrize("one, other", [("concat('a, b')", "concat('a', 'b')"), ("1", "1L"), ("'1'", "1"), ("trip_distance", "fare_amount")])
def test_different_queries_have_different_answers(spark, lake, one, other):
    answer(spark, lake, f"SELECT DISTINCT {one} AS x FROM trips")
    assert not answer(spark, lake, f"SELECT DISTINCT {other} AS x FROM trips").reused


@pytest.mark.parametrize("text", ["SELECT rand() AS x FROM trips", "SELECT now() AS x", "SELECT current_date() AS x", "SELECT uuid() AS x"])
def test_answers_that_do_not_follow_from_the_lake_are_not_stored(spark, lake, text):
    assert not any(answer(spark, lake, text).reused for _ in range(2))


def test_python_functions_and_local_rows_are_not_stored(spark, lake):
    def by_function(trips, valid, zones):
        return trips.select(F.udf(lambda x: x, "int")("month").alias("x"))

    def by_rows(trips, valid, zones):
        return trips.join(trips.sparkSession.createDataFrame([(1,)], "month int"), "month").select("month")

    for query in (by_function, by_rows):
        assert not any(answer(spark, lake, query).reused for _ in range(2))


def test_peak_equals_counting_at_every_start(spark):
    rng = random.Random(4)
    start = T(2023, 12, 30)
    rides = []
    for _ in range(300):
        begin = start + dt.timedelta(minutes=30 * rng.randrange(200))
        length = rng.choice([-30, 0, 30, 30, 60, 90, 600, 3000])
        rides.append((begin, None if rng.random() < 0.05 else begin + dt.timedelta(minutes=length)))
    rides += [(T(2023, 12, 31, 23), T(2025, 1, 2)), (T(2025, 1, 2), T(2025, 1, 2, 0, 0, 1)), (T(2025, 1, 3, 5), T(2025, 1, 3, 6))]
    rides += rides[:20]
    found = analytics.peak_active_trips(spark.createDataFrame(rides, "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"))
    rides = [(a, b) for a, b in rides if b and b > a]
    want = []
    for day in sorted({a.date() for a, _ in rides}):
        midnight = dt.datetime.combine(day, dt.time())
        moments = sorted({midnight, *(a for a, _ in rides if a.date() == day)})
        active = [sum(a <= at < b for a, b in rides) for at in moments]
        want.append((day, sum(a.date() == day for a, _ in rides), max(active), moments[active.index(max(active))]))
    assert [tuple(r) for r in found.collect()] == want


def test_forecast_learns_from_the_months_before(spark, scratch):
    """Zone 1 is busy on weekdays, zone 2 at weekends; zone 3 first occurs in the month forecast."""
    rng = random.Random(6)

    def month_rows(month, days, zones=(1, 2)):
        name, out = f"yellow_tripdata_2024-{month:02d}.parquet", []
        for day in range(1, days + 1):
            weekend = dt.date(2024, month, day).weekday() > 4
            for zone in zones:
                n = 2 + rng.randrange(8) if (zone == 2) == weekend else rng.randrange(3)
                out += [trip(name, T(2024, month, day, rng.randrange(24)), pu=zone) for _ in range(n)]
        return [frame(spark, [*out, trip(name, T(2024, month, 1), pu=None)])]

    for month, days in ((1, 31), (2, 29)):
        load.load_all_months(spark, month_rows(month, days), scratch)
    alone = forecast.zone_demand_forecast(spark, scratch, 2024, 3).orderBy("day", "pu_location_id").collect()
    assert len(alone) == 2 * 31 and not any(r.actual for r in alone)

    march = month_rows(3, 31, zones=(1, 2, 3))
    load.load_all_months(spark, march, scratch)
    found = forecast.zone_demand_forecast(spark, scratch, 2024, 3).orderBy("day", "pu_location_id").collect()
    assert [r.forecast for r in found] == [r.forecast for r in alone]
    assert sum(r.actual for r in found) == conform_all(march).filter("pu_location_id < 3").count()
    errors = [sum((getattr(r, name) - r.actual) ** 2 for r in found) for name in ("forecast", "last_week")]
    assert errors[0] < errors[1]


def test_forecast_uses_the_stored_model(spark, lake, monkeypatch):
    used = []
    monkeypatch.setattr(forecast, "answer", lambda *args, **kw: used.append(results.answer(*args, **kw)) or used[-1])
    for _ in range(2):
        forecast.zone_demand_forecast(spark, lake, 2024, 2).count()
    assert [found.reused for found in used] == [False, True]
