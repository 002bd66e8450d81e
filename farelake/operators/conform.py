"""Conform landed trip rows of any schema era into the one trips contract.

A landed file carries its month only in its name. Each era is read with its
own stored schema; ``conform`` maps it onto ``contract.TRIPS_SCHEMA`` with one
projection: rename, one type per column, both airport-fee spellings unified,
the optional congestion fee back-filled as a typed NULL, zero passengers
turned into unknown, the quality flag added, and rows outside the file's
month dropped (never moved to another month).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from farelake import contract
from farelake.functions import in_source_month, source_month, suspect_flag


class MissingColumnsError(ValueError):
    """A landed era lacks a column the contract requires."""


def resolve_column(df: DataFrame, name: str) -> str | None:
    """The stored name matching ``name`` case-insensitively, or None."""
    wanted = name.lower()
    for c in df.columns:
        if c.lower() == wanted:
            return c
    return None


def missing_required_columns(df: DataFrame) -> list[str]:
    """Required source columns absent from ``df`` (optional ones excluded)."""
    needed = [src for _, src, _ in contract.SOURCE_MAP] + [contract.SOURCE_FILE_COLUMN]
    return [n for n in needed if resolve_column(df, n) is None]


def unify_column_names(raw: DataFrame) -> DataFrame:
    """Rename source columns to their canonical spelling, matched case-insensitively.

    This is what makes ``airport_fee`` and ``Airport_fee`` one column.
    """
    canonical = [src for _, src, _ in contract.SOURCE_MAP + contract.OPTIONAL_SOURCE_COLUMNS]
    canonical.append(contract.SOURCE_FILE_COLUMN)
    renames = {resolve_column(raw, name): name for name in canonical if resolve_column(raw, name) is not None}
    return raw.select(*[F.col(f"`{c}`").alias(renames.get(c, c)) for c in raw.columns])


def backfill_missing_columns(raw: DataFrame) -> DataFrame:
    """Add each optional column a file lacks as a typed NULL (never 0)."""
    out = raw
    for dst, src, _ in contract.OPTIONAL_SOURCE_COLUMNS:
        if resolve_column(out, src) is None:
            out = out.withColumn(src, F.lit(None).cast(contract.TRIPS_SCHEMA[dst].dataType))
    return out


def month_window_filter(raw: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Keep rows whose pickup lies in their file's month; add ``year``, ``month``.

    The month is the landed file's, from its name. Rows outside it and NULL
    pickups are dropped, never moved. ``files`` optionally lists the files to
    keep as ``source_file, year, month`` (one row per file, as small as the
    month range); it is broadcast and joined, which restricts the rows to
    those files and spares parsing the name on every row.
    """
    sf = contract.SOURCE_FILE_COLUMN
    if files is None:
        y, m = source_month(F.col(sf))
        keyed = raw.select("*", y.alias("year"), m.alias("month"))
    else:
        lookup = files.select(
            F.col("source_file").alias("_src_file"),
            F.col("year").cast("int").alias("year"),
            F.col("month").cast("int").alias("month"),
        )
        keyed = raw.join(F.broadcast(lookup), F.col(sf) == F.col("_src_file")).drop("_src_file")
    pickup = F.col("tpep_pickup_datetime").cast("timestamp_ntz")
    return keyed.filter(in_source_month(pickup, F.col("year"), F.col("month")))


def select_rename(raw: DataFrame) -> DataFrame:
    """Keep the contract's source columns under their contract names; drop the rest."""
    pairs = contract.SOURCE_MAP + contract.OPTIONAL_SOURCE_COLUMNS
    return raw.select(*[F.col(src).alias(dst) for dst, src, _ in pairs], "year", "month")


def sentinel_to_null(df: DataFrame, column: str = "passenger_count", sentinel: float = 0) -> DataFrame:
    """Turn a sentinel value (zero passengers) into unknown."""
    dtype = df.schema[column].dataType
    return df.withColumn(column, F.nullif(F.col(column), F.lit(sentinel).cast(dtype)))


def _as_int(c: Column, dtype: DataType) -> Column:
    # Doubles round half to even before the cast, so 2.5 -> 2 and 3.5 -> 4.
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.bround(c, 0).cast("int")
    return c.cast("int")


def standardize_types(df: DataFrame) -> DataFrame:
    """Give every column the contract's one type, whatever the era stored."""
    kinds = {dst: kind for dst, _, kind in contract.SOURCE_MAP + contract.OPTIONAL_SOURCE_COLUMNS}
    cols = []
    for field in df.schema.fields:
        c, kind = F.col(field.name), kinds.get(field.name)
        if kind == "ts":
            c = c.cast("timestamp_ntz")
        elif kind in ("code", "count"):
            c = _as_int(c, field.dataType)
        elif kind == "amount":
            c = c.cast("double")
        else:
            c = c.cast(contract.TRIPS_SCHEMA[field.name].dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def flag_suspect(
    df: DataFrame,
    max_distance: float = contract.MAX_DISTANCE_MILES,
    max_total: float = contract.MAX_TOTAL_USD,
) -> DataFrame:
    """Add ``is_suspect``: distance <= 0 or > max_distance, or total > max_total (three-valued)."""
    flag = suspect_flag(F.col("trip_distance"), F.col("total_amount"), max_distance, max_total)
    return df.withColumn("is_suspect", flag)


def conform(
    raw: DataFrame,
    files: DataFrame | None = None,
    max_distance: float = contract.MAX_DISTANCE_MILES,
    max_total: float = contract.MAX_TOTAL_USD,
) -> DataFrame:
    """Conform one era of landed rows (with ``source_file``) to the contract.

    The steps run in this order and Catalyst fuses them into one filter and
    one projection over the scan. Raises MissingColumnsError when a required
    column is missing, so the caller can fail that era's months and load the
    others.
    """
    missing = missing_required_columns(raw)
    if missing:
        raise MissingColumnsError("missing required columns: " + ", ".join(missing))
    unified = backfill_missing_columns(unify_column_names(raw))
    kept = month_window_filter(unified, files)
    typed = standardize_types(sentinel_to_null(select_rename(kept)))
    return flag_suspect(typed, max_distance, max_total).select(*contract.TRIP_COLUMNS)


def unfit_column(raw: DataFrame) -> Column:
    """Name of the first count or code of a raw row that does not fit its type; NULL if all fit."""
    unfit = []
    for _, src, kind in contract.SOURCE_MAP:
        name = resolve_column(raw, src)
        if kind in ("code", "count") and name is not None:
            value = F.col(name)
            if isinstance(raw.schema[name].dataType, (DoubleType, FloatType)):
                value = F.bround(value, 0)
            unfit.append(F.when(value.isNotNull() & value.try_cast("int").isNull(), F.lit(src)))
    return F.coalesce(*unfit, F.lit(None).cast("string"))


def conform_all(raws: list[DataFrame], files: DataFrame | None = None) -> DataFrame:
    """Conform several eras and union them by name into one trips table."""
    parts = [conform(r, files) for r in raws]
    return reduce(lambda a, b: a.unionByName(b), parts)


def drop_reason(raw: DataFrame) -> Column:
    """Why ``conform`` drops a raw row: null_pickup, before_month, after_month.

    unknown_month when the file name carries no month; NULL for rows that
    are kept.
    """
    y, m = source_month(F.col(resolve_column(raw, contract.SOURCE_FILE_COLUMN)))
    pickup = F.col(resolve_column(raw, "tpep_pickup_datetime")).cast("timestamp_ntz")
    file_idx = y * 12 + m
    pickup_idx = F.year(pickup) * 12 + F.month(pickup)
    return (
        F.when(pickup.isNull(), F.lit("null_pickup"))
        .when(file_idx.isNull(), F.lit("unknown_month"))
        .when(pickup_idx < file_idx, F.lit("before_month"))
        .when(pickup_idx > file_idx, F.lit("after_month"))
    )


def raw_common(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Select named raw columns (case-insensitive) under their canonical names."""
    out = []
    for c in columns:
        name = resolve_column(raw, c)
        out.append((F.col(name) if name else F.lit(None)).alias(c))
    return raw.select(*out)


# Reference SQL (DuckDB, over the landed tables registered under their
# names): the same conform rules stated declaratively, as common table
# expressions ``raw_trips``, ``landed``, ``conformed_trips`` and
# ``valid_trips`` that the queries' reference SQL builds on.
_ERA_SELECT = r"""
  SELECT source_file, CAST(VendorID AS BIGINT) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
         CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance,
         CAST(RatecodeID AS DOUBLE) AS RatecodeID, CAST(PULocationID AS BIGINT) AS PULocationID,
         CAST(DOLocationID AS BIGINT) AS DOLocationID, CAST(payment_type AS BIGINT) AS payment_type,
         fare_amount, tip_amount, tolls_amount, total_amount, congestion_surcharge,
         CAST(airport_fee AS DOUBLE) AS airport_fee, {cbd} AS cbd_congestion_fee
  FROM {table}"""

TRIPS_CTE_SQL = (
    "WITH raw_trips AS ("
    + _ERA_SELECT.format(cbd="CAST(NULL AS DOUBLE)", table="trip_records_a")
    + "\n  UNION ALL"
    + _ERA_SELECT.format(cbd="CAST(NULL AS DOUBLE)", table="trip_records_b")
    + "\n  UNION ALL"
    + _ERA_SELECT.format(cbd="CAST(cbd_congestion_fee AS DOUBLE)", table="trip_records_c")
    + r"""
), named AS (
  SELECT *,
         TRY_CAST(regexp_extract(source_file, '^yellow_tripdata_(\d{4})-(\d{2})\.parquet$', 1) AS INTEGER) AS src_year,
         TRY_CAST(regexp_extract(source_file, '^yellow_tripdata_(\d{4})-(\d{2})\.parquet$', 2) AS INTEGER) AS src_month
  FROM raw_trips
), landed AS (
  SELECT *,
         CASE WHEN src_month BETWEEN 1 AND 12 THEN make_timestamp(src_year, src_month, 1, 0, 0, 0) END AS month_start,
         CASE WHEN src_month BETWEEN 1 AND 12 THEN make_timestamp(src_year, src_month, 1, 0, 0, 0) + INTERVAL 1 MONTH END AS month_end
  FROM named
), conformed_trips AS (
  SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
         CAST(PULocationID AS INTEGER) AS pu_location_id,
         CAST(DOLocationID AS INTEGER) AS do_location_id,
         CAST(round_even(NULLIF(passenger_count, 0), 0) AS INTEGER) AS passenger_count,
         trip_distance,
         CAST(round_even(RatecodeID, 0) AS INTEGER) AS ratecode_id,
         CAST(payment_type AS INTEGER) AS payment_type,
         fare_amount, tip_amount, tolls_amount, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee,
         (trip_distance <= 0 OR trip_distance > 100 OR total_amount > 1000) AS is_suspect,
         src_year AS year, src_month AS month
  FROM landed
  WHERE tpep_pickup_datetime >= month_start AND tpep_pickup_datetime < month_end
), valid_trips AS (
  SELECT * FROM conformed_trips WHERE NOT is_suspect
)
"""
)

CONFORMED_TRIPS_SQL = TRIPS_CTE_SQL + "SELECT * FROM conformed_trips"
VALID_TRIPS_SQL = TRIPS_CTE_SQL + "SELECT * FROM valid_trips"
