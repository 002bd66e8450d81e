"""Property checks: conform against a plain-Python statement of its rules,
and the column helpers on their edge values."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farelake.functions import exact_mean, exact_sum, pct, round_exact, source_month
from farelake.operators.conform import conform
from tests.rows import frame, trip

FILES = ["yellow_tripdata_2024-01.parquet", "yellow_tripdata_2024-02.parquet", "yellow_tripdata_2023-12.parquet",
         "bad_name.parquet"]
PICKUPS = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(2023, 11, 25), max_value=dt.datetime(2024, 3, 5)),
    st.sampled_from([dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2023, 12, 31, 23, 59, 59, 999999)]),
)
AMOUNT = st.one_of(st.none(), st.sampled_from([-5.0, 0.0, 2.0, 100.0, 100.01, 999.99, 1000.0, 1000.01, 5000.0]))
ROW = st.tuples(
    st.sampled_from(FILES), PICKUPS, AMOUNT, AMOUNT,
    st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5, 3.5, 6.0])),
)


def _expected(rows):
    out = []
    for source, pickup, distance, total, passengers in rows:
        if source == "bad_name.parquet" or pickup is None:
            continue
        y, m = int(source[16:20]), int(source[21:23])
        if (pickup.year, pickup.month) != (y, m):
            continue
        terms = [None if distance is None else distance <= 0, None if distance is None else distance > 100,
                 None if total is None else total > 1000]
        flag = True if True in terms else (None if None in terms else False)
        count = None if passengers in (None, 0.0) else int(Decimal(passengers).quantize(Decimal(1), ROUND_HALF_EVEN))
        out.append((pickup, distance, total, count, flag, y, m))
    return sorted(out, key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=0, max_size=12))
def test_conform_matches_plain_rules(spark, rows):
    raw = frame(spark, [trip(era="a", source_file=s, pickup=p, distance=d, total=t, passengers=c)
                        for s, p, d, t, c in rows], "a")
    got = conform(raw).select(
        "tpep_pickup_datetime", "trip_distance", "total_amount", "passenger_count", "is_suspect", "year", "month"
    ).collect()
    assert sorted((tuple(r) for r in got), key=repr) == _expected(rows)


def test_exact_mean_rounds_halves_away_from_zero(spark):
    df = spark.createDataFrame([(10.00,), (14.69,), (-1.0,), (-1.01,)], "x double")
    r = df.agg(
        round_exact(exact_mean(F.when(F.col("x") > 0, F.col("x"))), 2).alias("pos"),
        round_exact(exact_mean(F.when(F.col("x") < 0, F.col("x"))), 2).alias("neg"),
        round_exact(exact_mean(F.when(F.col("x") > 100, F.col("x"))), 2).alias("none"),
    ).collect()[0]
    assert (r.pos, r.neg, r.none) == (12.35, -1.01, None)


def test_pct_is_null_for_empty_whole(spark):
    r = spark.range(1).select(
        pct(F.lit(1), F.lit(32), 2).alias("a"), pct(F.lit(1), F.lit(0), 2).alias("b")
    ).collect()[0]
    assert (r.a, r.b) == (3.13, None)


def test_source_month_accepts_only_landed_names(spark):
    names = ["yellow_tripdata_2024-01.parquet", "yellow_tripdata_2024-13.parquet", "yellow_tripdata_24-01.parquet",
             "green_tripdata_2024-01.parquet", "yellow_tripdata_2024-01.parquet.part", "yellow_tripdata_20x4-01.parquet",
             None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    y, m = source_month(F.col("n"))
    got = [(r.y, r.m) for r in df.select(y.alias("y"), m.alias("m")).collect()]
    assert got == [(2024, 1)] + [(None, None)] * 6


def test_exact_sum_does_not_depend_on_partitioning(spark):
    import random

    rng = random.Random(7)
    values = [(round(rng.uniform(-500, 5000), 2),) for _ in range(5000)]
    df = spark.createDataFrame(values, "x double")
    sums = set()
    for parts in (1, 3, 7, 16):
        r = df.repartition(parts).agg(round_exact(exact_sum("x"), 2).alias("s")).collect()[0]
        sums.add(r.s)
    exact = sum(Decimal(str(v[0])) for v in values)
    assert sums == {float(exact)}
