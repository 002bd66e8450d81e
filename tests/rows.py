"""Small landed-row builders for tests.

All trip values here are made up for the tests; they only mimic the shape
of the landed files of each schema era.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

ERA_A = (
    "source_file string, VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
    "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double, "
    "congestion_surcharge double, airport_fee double"
)
ERA_B = (
    "source_file string, VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count bigint, trip_distance double, RatecodeID bigint, store_and_fwd_flag string, "
    "PULocationID int, DOLocationID int, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double, "
    "congestion_surcharge double, Airport_fee double"
)
ERA_C = ERA_B + ", cbd_congestion_fee double"

T = dt.datetime


def trip(
    source_file="yellow_tripdata_2024-01.parquet",
    pickup=T(2024, 1, 15, 12, 0, 0),
    dropoff=T(2024, 1, 15, 12, 20, 0),
    passengers=1,
    distance=2.0,
    ratecode=1,
    pu=161,
    do=230,
    payment=1,
    fare=15.0,
    tip=3.0,
    tolls=0.0,
    total=20.0,
    congestion=2.5,
    airport=0.0,
    cbd=None,
    era="b",
):
    row = [source_file, 2, pickup, dropoff, passengers, distance, ratecode, "N", pu, do, payment, fare,
           0.5, 0.5, tip, tolls, 1.0, total, congestion, airport]
    if era == "a":
        row[4] = None if passengers is None else float(passengers)
        row[6] = None if ratecode is None else float(ratecode)
    if era == "c":
        row.append(cbd)
    return tuple(row)


def frame(spark: SparkSession, rows: list[tuple], era: str = "b") -> DataFrame:
    schema = {"a": ERA_A, "b": ERA_B, "c": ERA_C}[era]
    return spark.createDataFrame(rows, schema)


def listing(spark: SparkSession, months: list[tuple[int, int]], zero: list[tuple[int, int]] = ()) -> DataFrame:
    rows = [(f"raw/yellow_tripdata_{y:04d}-{m:02d}.parquet", 1000, T(2026, 1, 1)) for y, m in months]
    rows += [(f"raw/yellow_tripdata_{y:04d}-{m:02d}.parquet", 0, T(2026, 1, 1)) for y, m in zero]
    return spark.createDataFrame(rows, "path string, length bigint, modification_time timestamp_ntz")
