"""The trips contract: stored schema, zone schema, report schema and code lists.

Everything that must agree between the loader, the lake reader and the
analytical queries lives here, so a change of contract is one edit.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Column order of the conformed trips table (stored columns, then partitions).
STORED_FIELDS = [
    StructField("tpep_pickup_datetime", TimestampNTZType()),
    StructField("tpep_dropoff_datetime", TimestampNTZType()),
    StructField("pu_location_id", IntegerType()),
    StructField("do_location_id", IntegerType()),
    StructField("passenger_count", IntegerType()),
    StructField("trip_distance", DoubleType()),
    StructField("ratecode_id", IntegerType()),
    StructField("payment_type", IntegerType()),
    StructField("fare_amount", DoubleType()),
    StructField("tip_amount", DoubleType()),
    StructField("tolls_amount", DoubleType()),
    StructField("total_amount", DoubleType()),
    StructField("congestion_surcharge", DoubleType()),
    StructField("airport_fee", DoubleType()),
    StructField("cbd_congestion_fee", DoubleType()),
    StructField("is_suspect", BooleanType()),
]
PARTITION_FIELDS = [StructField("year", IntegerType()), StructField("month", IntegerType())]

STORED_SCHEMA = StructType(STORED_FIELDS)
TRIPS_SCHEMA = StructType(STORED_FIELDS + PARTITION_FIELDS)
TRIP_COLUMNS = [f.name for f in TRIPS_SCHEMA.fields]
PARTITION_COLUMNS = ["year", "month"]
SORT_COLUMN = "tpep_pickup_datetime"

ZONES_SCHEMA = StructType(
    [
        StructField("LocationID", IntegerType()),
        StructField("Borough", StringType()),
        StructField("Zone", StringType()),
        StructField("service_zone", StringType()),
    ]
)

REPORT_SCHEMA = StructType(
    [
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("status", StringType()),
        StructField("rows_read", LongType()),
        StructField("rows_written", LongType()),
        StructField("rows_dropped", LongType()),
        StructField("rows_suspect", LongType()),
        StructField("seconds", DoubleType()),
        StructField("error", StringType()),
    ]
)

# How each conformed column is built from a landed file:
# (output name, source name, kind). Kinds: "ts" timestamp, "code" integer code
# (doubles rounded half to even), "count" integer with 0 meaning unknown,
# "amount" double. Source names resolve case-insensitively.
SOURCE_MAP = [
    ("tpep_pickup_datetime", "tpep_pickup_datetime", "ts"),
    ("tpep_dropoff_datetime", "tpep_dropoff_datetime", "ts"),
    ("pu_location_id", "PULocationID", "code"),
    ("do_location_id", "DOLocationID", "code"),
    ("passenger_count", "passenger_count", "count"),
    ("trip_distance", "trip_distance", "amount"),
    ("ratecode_id", "RatecodeID", "code"),
    ("payment_type", "payment_type", "code"),
    ("fare_amount", "fare_amount", "amount"),
    ("tip_amount", "tip_amount", "amount"),
    ("tolls_amount", "tolls_amount", "amount"),
    ("total_amount", "total_amount", "amount"),
    ("congestion_surcharge", "congestion_surcharge", "amount"),
    ("airport_fee", "airport_fee", "amount"),
]
# Columns a landed file may lack; they become a typed NULL.
OPTIONAL_SOURCE_COLUMNS = [("cbd_congestion_fee", "cbd_congestion_fee", "amount")]
# Source columns dropped at load.
DROPPED_SOURCE_COLUMNS = ["VendorID", "store_and_fwd_flag", "extra", "mta_tax", "improvement_surcharge"]

# The column carrying the landed file name of each raw row.
SOURCE_FILE_COLUMN = "source_file"
# Landed monthly file names: yellow_tripdata_YYYY-MM.parquet.
LANDED_NAME_REGEX = r"^yellow_tripdata_(\d{4})-(\d{2})\.parquet$"
LANDED_PREFIX = "raw/"

# Quality rule thresholds: distance <= 0 or > 100 miles, or total > 1000 USD.
MAX_DISTANCE_MILES = 100.0
MAX_TOTAL_USD = 1000.0

# Expected months of the feed, inclusive.
FIRST_MONTH = (2019, 1)
LAST_MONTH = (2025, 12)

# Version of the lake's rules and layout; a shared lake built under another
# version is not reused.
LAKE_VERSION = "3"

# Rows per Parquet row group in the lake.
ROW_GROUP_ROWS = 2_000_000

# Code lists of the data dictionary.
KNOWN_CODES = {
    "VendorID": [1, 2, 6, 7],
    "RatecodeID": [1, 2, 3, 4, 5, 6, 99],
    "payment_type": [0, 1, 2, 3, 4, 5, 6],
}

# Pickup zones named as airports.
AIRPORT_ZONES = ["JFK Airport", "LaGuardia Airport", "Newark Airport"]

# Special zone ids: 264 is the unknown zone, 265 is outside the city.
UNKNOWN_ZONE_ID = 264
OUTSIDE_ZONE_ID = 265

# Largest result a bounded query returns.
RESULT_CAP = 10_000
