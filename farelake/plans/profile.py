"""Profiles of landed files and rows: footers, listings, drift and data quality.

Footer profiles take a column-chunk table (``sources.footers``); listing
profiles take a storage listing (``sources.listing``); row profiles take the
raw landed eras, before any conforming.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType, TimestampNTZType, TimestampType

from farelake import contract
from farelake.functions import pct, round_exact, source_month
from farelake.operators.conform import TRIPS_CTE_SQL as _CTE
from farelake.operators.conform import drop_reason, raw_common, resolve_column
from farelake.sources.listing import LANDED_PATH_REGEX

_FILE_MONTH_REGEX = r"(\d{4})-(\d{2})"
# Quartile accuracy of the column summary: rank error at most 1/1000 of the rows.
_SUMMARY_ACCURACY = 1_000


def _mb(c: Column, digits: int = 1) -> Column:
    return round_exact(c.cast(DecimalType(38, 0)) / F.lit(1_000_000), digits)


def _chunks_once(chunks: DataFrame) -> DataFrame:
    """Each column chunk once: a repeated (file, column, row group) row is a copy."""
    return chunks.dropDuplicates(["file_name", "path_in_schema", "row_group_id"])


def _row_groups(chunks: DataFrame) -> DataFrame:
    """One row per (file, row group), however many column chunks it has."""
    return chunks.groupBy("file_name", "row_group_id").agg(F.max("row_group_num_rows").alias("rows"))


# ---------------------------------------------------------------- listing


def file_inventory(listing: DataFrame) -> DataFrame:
    """Landed monthly files and their bytes, zero-byte files included."""
    landed = listing.filter(F.col("path").rlike(LANDED_PATH_REGEX))
    return landed.agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"),
    ).select("files", "bytes", round_exact(F.col("bytes").cast(DecimalType(38, 0)) / F.lit(10**9), 2).alias("gb"))


def lake_profile_census(listing: DataFrame, chunks: DataFrame) -> DataFrame:
    """Listed size and footer row count side by side for every landed file."""
    listed = listing.filter(F.col("path").rlike(LANDED_PATH_REGEX)).select(
        F.substring_index("path", "/", -1).alias("file_name"), F.col("length").alias("bytes")
    )
    rows = _row_groups(chunks).groupBy("file_name").agg(F.sum("rows").cast("bigint").alias("num_rows"))
    both = listed.join(rows, "file_name", "full")
    y = F.regexp_extract("file_name", _FILE_MONTH_REGEX, 1)
    m = F.regexp_extract("file_name", _FILE_MONTH_REGEX, 2)
    return both.select(
        "file_name",
        F.when(y != "", y.cast("int")).alias("year"),
        F.when(m != "", m.cast("int")).alias("month"),
        "bytes",
        "num_rows",
    )


# ---------------------------------------------------------------- footers


def footer_row_counts(chunks: DataFrame) -> DataFrame:
    """Rows and row groups per file, from footers only."""
    return _row_groups(chunks).groupBy("file_name").agg(
        F.sum("rows").cast("bigint").alias("num_rows"), F.count(F.lit(1)).alias("row_groups")
    )


def row_group_layout(chunks: DataFrame) -> DataFrame:
    """Row groups per file with the largest, smallest and mean row group."""
    return _row_groups(chunks).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("row_groups"),
        F.max("rows").alias("max_rows"),
        F.min("rows").alias("min_rows"),
        round_exact(F.avg(F.col("rows").cast(DecimalType(20, 0))), 1).alias("avg_rows"),
    )


def schema_drift(chunks: DataFrame) -> DataFrame:
    """Files per stored leaf name (case-sensitive) and physical type."""
    return (
        chunks.groupBy(F.col("path_in_schema").alias("name"), "type")
        .agg(F.count_distinct("file_name").alias("files"))
        .orderBy("name", F.desc("files"))
    )


def type_change_boundary(chunks: DataFrame, column: str = "passenger_count") -> DataFrame:
    """First and last file (by name, i.e. by month) stored with each type of a column."""
    return (
        chunks.filter(F.lower("path_in_schema") == column.lower())
        .groupBy("type")
        .agg(
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
            F.count_distinct("file_name").alias("files"),
        )
        .orderBy("first_file")
    )


def column_storage(chunks: DataFrame) -> DataFrame:
    """Compressed and uncompressed MB per column (both fee spellings as one)."""
    agg = _chunks_once(chunks).groupBy(F.lower("path_in_schema").alias("column_name")).agg(
        F.sum("total_compressed_size").alias("_c"), F.sum("total_uncompressed_size").alias("_u")
    )
    ratio = F.try_divide(F.col("_u").cast(DecimalType(38, 0)), F.col("_c").cast(DecimalType(38, 0)))
    return agg.select(
        "column_name",
        _mb(F.col("_c")).alias("mb"),
        _mb(F.col("_u")).alias("uncompressed_mb"),
        round_exact(ratio, 2).alias("ratio"),
    ).orderBy(F.desc("mb"))


def scan_volume(
    chunks: DataFrame,
    columns: list[str] | None = None,
    months: list[tuple[int, int]] | None = None,
) -> DataFrame:
    """Bytes a query reads given its columns and months (partition columns are free)."""
    columns = columns or ["trip_distance", "total_amount"]
    months = months or [(2025, m) for m in range(1, 13)]
    tags = [f"{y:04d}-{m:02d}" for y, m in months]
    picked = _chunks_once(chunks).filter(F.lower("path_in_schema").isin([c.lower() for c in columns])).filter(
        F.regexp_extract("file_name", _FILE_MONTH_REGEX, 0).isin(tags)
    )
    return picked.agg(
        F.count_distinct("file_name").alias("files"),
        F.coalesce(F.sum("total_compressed_size"), F.lit(0)).cast("bigint").alias("bytes"),
    ).select("files", "bytes", _mb(F.col("bytes")).alias("mb"))


# ---------------------------------------------------------------- raw rows


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def raw_rows(raws: list[DataFrame], columns: list[str], codes: tuple[str, ...] = ()) -> DataFrame:
    """The named columns of every era, under canonical names, as one table.

    Columns are cast to a common type (the widest: BIGINT for integers,
    DOUBLE for measures) so eras union cleanly. Columns named in ``codes``
    are always BIGINT; a code stored as a double is rounded half to even.
    """
    parts = [raw_common(raw, columns) for raw in raws]
    common = {}
    for c in columns:
        types = {p.schema[c].dataType.simpleString() for p in parts}
        if c in codes or types <= {"int", "bigint", "void"}:
            common[c] = "bigint"
        elif "string" in types:
            common[c] = "string"
        elif types & {"timestamp_ntz", "timestamp"}:
            common[c] = "timestamp_ntz"
        else:
            common[c] = "double"

    def typed(p: DataFrame, c: str) -> Column:
        if c in codes and p.schema[c].dataType.simpleString() in ("double", "float"):
            return F.bround(F.col(c), 0).cast("bigint").alias(c)
        return F.col(c).cast(common[c]).alias(c)

    return _union([p.select(*[typed(p, c) for c in columns]) for p in parts])


def describe_schema(spark: SparkSession, eras: dict[str, DataFrame]) -> DataFrame:
    """Stored column names and Spark SQL types of each era, in stored order."""
    rows = []
    for era, df in eras.items():
        pos = 0
        for field in df.schema.fields:
            if field.name == contract.SOURCE_FILE_COLUMN:
                continue
            pos += 1
            rows.append((era, pos, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "era string, position int, column_name string, column_type string")


def _pickup_months(raws: list[DataFrame]) -> DataFrame:
    """Raw rows per (landed file, calendar month of pickup), with extremes.

    A few rows per file. Rules about the file's month are then applied to
    these groups instead of to every row.
    """
    rows = raw_rows(raws, [contract.SOURCE_FILE_COLUMN, "tpep_pickup_datetime"])
    pickup = F.col("tpep_pickup_datetime")
    return rows.groupBy(
        contract.SOURCE_FILE_COLUMN,
        F.year(pickup).cast("int").alias("pickup_year"),
        F.month(pickup).cast("int").alias("pickup_month"),
    ).agg(F.count(F.lit(1)).alias("rows"), F.min(pickup).alias("first"), F.max(pickup).alias("last"))


def _outside(groups: DataFrame) -> Column:
    fy, fm = source_month(F.col(contract.SOURCE_FILE_COLUMN))
    same = (F.col("pickup_year") == fy) & (F.col("pickup_month") == fm)
    return F.col("pickup_year").isNotNull() & ~same.eqNullSafe(F.lit(True))


def out_of_month_audit(raws: list[DataFrame]) -> DataFrame:
    """Per landed file: pickups outside its month, NULL pickups, first and last pickup."""
    groups = _pickup_months(raws)
    return groups.groupBy(contract.SOURCE_FILE_COLUMN).agg(
        F.coalesce(F.sum(F.when(_outside(groups), F.col("rows"))), F.lit(0)).cast("bigint").alias("out_of_month"),
        F.coalesce(F.sum(F.when(F.col("pickup_year").isNull(), F.col("rows"))), F.lit(0)).cast("bigint").alias("null_pickups"),
        F.min("first").alias("min_pickup"),
        F.max("last").alias("max_pickup"),
    )


def misfiled_trips(raws: list[DataFrame]) -> DataFrame:
    """Raw rows whose pickup lies in another month than their file's."""
    groups = _pickup_months(raws)
    fy, fm = source_month(F.col(contract.SOURCE_FILE_COLUMN))
    return (
        groups.filter(_outside(groups))
        .groupBy(fy.alias("file_year"), fm.alias("file_month"), "pickup_year", "pickup_month")
        .agg(F.sum("rows").cast("bigint").alias("rows"))
    )


def nulls_by_payment_type(raws: list[DataFrame]) -> DataFrame:
    """Rows and NULL passenger counts per payment type, on raw rows."""
    rows = raw_rows(raws, ["payment_type", "passenger_count"], codes=("payment_type",))
    agg = rows.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("passenger_count").isNull()).alias("nulls")
    )
    return agg.select("payment_type", "n", "nulls", pct(F.col("nulls"), F.col("n"), 2).alias("null_pct"))


def negatives_by_payment_type(raws: list[DataFrame]) -> DataFrame:
    """Negative totals per payment type; types with none are absent."""
    rows = raw_rows(raws, ["payment_type", "total_amount"], codes=("payment_type",))
    return (
        rows.filter(F.col("total_amount") < 0)
        .groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("negatives"), F.min("total_amount").alias("min_total"))
    )


def code_domain_check(raws: list[DataFrame], codes: dict[str, list[int]] | None = None) -> DataFrame:
    """Codes seen per coded column, with counts and whether the dictionary knows them."""
    codes = codes or contract.KNOWN_CODES
    parts = []
    for raw in raws:
        cols = []
        for name in codes:
            src = resolve_column(raw, name)
            c = F.col(src) if src else F.lit(None)
            cols.append(F.bround(c.cast("double"), 0).cast("bigint").alias(name))
        parts.append(raw.select(*cols))
    rows = _union(parts)
    long = rows.unpivot([], list(codes), "column_name", "code")
    known = F.lit(None).cast("boolean")
    for name, values in codes.items():
        known = F.when(F.col("column_name") == name, F.col("code").isin(values)).otherwise(known)
    return (
        long.groupBy("column_name", "code")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("column_name", "code", "n", F.when(F.col("code").isNotNull(), known).alias("is_known"))
    )


def duplicate_trip_audit(raws: list[DataFrame]) -> DataFrame:
    """Per landed file: rows, distinct rows, repeated rows and the most copies of one row.

    Rows are equal when every column is equal, NULL equal to NULL. Copies
    are counted with a partial aggregate on all columns, so a row repeated
    very many times costs no more than any other group.
    """
    parts = []
    for raw in raws:
        sf = resolve_column(raw, contract.SOURCE_FILE_COLUMN)
        copies = raw.groupBy(*[F.col(f"`{c}`") for c in raw.columns]).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(
            copies.groupBy(F.col(sf).alias("source_file")).agg(
                F.sum("_copies").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.max("_copies").alias("max_copies"),
            )
        )
    per_file = _union(parts).groupBy("source_file").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("distinct_rows").cast("bigint").alias("distinct_rows"),
        F.max("max_copies").cast("bigint").alias("max_copies"),
    )
    return per_file.select(
        "source_file", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "max_copies"
    )


def out_of_month_rows(raws: list[DataFrame]) -> DataFrame:
    """Every raw row the load drops, with the reason."""
    parts = []
    for raw in raws:
        reason = drop_reason(raw)
        sel = raw_common(
            raw, [contract.SOURCE_FILE_COLUMN, "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "total_amount"]
        ).withColumn("reason", reason)
        parts.append(
            sel.filter(F.col("reason").isNotNull()).select(
                F.col("source_file").cast("string"),
                "reason",
                F.col("tpep_pickup_datetime").cast("timestamp_ntz"),
                F.col("tpep_dropoff_datetime").cast("timestamp_ntz"),
                F.col("trip_distance").cast("double"),
                F.col("total_amount").cast("double"),
            )
        )
    return _union(parts)


def write_dropped_rows(dropped: DataFrame, path: str) -> None:
    """Write dropped rows aside, partitioned by landed file.

    No shuffle: each scan task writes its own file per landed file it saw,
    so one very large landed file is still written by many tasks.
    """
    (
        dropped.write.mode("overwrite")
        .option("compression", "zstd")
        .partitionBy("source_file")
        .parquet(path)
    )


# ---------------------------------------------------------------- trips


def _text(c: Column, dtype) -> Column:
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, NumericType) and dtype.typeName() in ("double", "float"):
        plain = c.cast("string")
        as_dec = F.regexp_replace(F.regexp_replace(c.cast(DecimalType(38, 12)).cast("string"), r"0+$", ""), r"\.$", "")
        return F.when(plain.contains("E"), as_dec).otherwise(plain)
    return c.cast("string")


def _sketchable(c: Column, dtype) -> Column:
    """A value an HLL sketch accepts (int, bigint, string); others by a 64-bit hash."""
    if dtype.simpleString() in ("int", "bigint", "string"):
        return c
    return F.when(c.isNotNull(), F.xxhash64(c))


def column_summary(trips: DataFrame) -> DataFrame:
    """Per column: type, range, approximate distinct, mean, spread, quartiles, count, null share.

    All statistics of all columns come from one aggregation pass; the
    result is unpacked into one row per column without leaving Spark.
    Distinct counts use HLL sketches (lgK 14, about 0.8% error), whose
    buffer is one compact object per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(trips.schema.fields):
        c = F.col(f"`{f.name}`")
        numeric = isinstance(f.dataType, NumericType)
        aggs += [
            F.min(c).alias(f"_min{i}"),
            F.max(c).alias(f"_max{i}"),
            F.hll_sketch_agg(_sketchable(c, f.dataType), 14).alias(f"_nd{i}"),
            F.count(c).alias(f"_nn{i}"),
        ]
        if numeric:
            d = c.cast("double")
            aggs += [
                F.avg(d).alias(f"_avg{i}"),
                F.stddev_samp(d).alias(f"_std{i}"),
                F.percentile_approx(d, [0.25, 0.5, 0.75], _SUMMARY_ACCURACY).alias(f"_q{i}"),
            ]
    agg = trips.agg(*aggs)
    structs = []
    for i, f in enumerate(trips.schema.fields):
        numeric = isinstance(f.dataType, NumericType)
        none = F.lit(None).cast("double")
        structs.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("column_type"),
                _text(F.col(f"_min{i}"), f.dataType).alias("min_value"),
                _text(F.col(f"_max{i}"), f.dataType).alias("max_value"),
                F.hll_sketch_estimate(F.col(f"_nd{i}")).cast("bigint").alias("approx_unique"),
                (F.col(f"_avg{i}") if numeric else none).alias("avg_value"),
                (F.col(f"_std{i}") if numeric else none).alias("std_value"),
                (F.col(f"_q{i}")[0] if numeric else none).alias("q25"),
                (F.col(f"_q{i}")[1] if numeric else none).alias("q50"),
                (F.col(f"_q{i}")[2] if numeric else none).alias("q75"),
                F.col("_rows").alias("row_count"),
                pct(F.col("_rows") - F.col(f"_nn{i}"), F.col("_rows"), 2).alias("null_pct"),
            )
        )
    return agg.select(F.inline(F.array(*structs)))


def zone_preview(zones: DataFrame, n: int = 10, min_id: int = 263) -> DataFrame:
    """The n lowest zone ids and every zone from ``min_id`` up, each once."""
    first = zones.orderBy(F.asc_nulls_last("LocationID")).limit(n)
    high = zones.filter(F.col("LocationID") >= min_id).join(first.select("LocationID"), "LocationID", "left_anti")
    return first.unionByName(high).orderBy("LocationID")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed tables stating what each profile returns.

_LANDED_PATH = r"'^raw/yellow_tripdata_\d{4}-\d{2}\.parquet$'"
_GROUPS = "SELECT DISTINCT file_name, row_group_id, row_group_num_rows FROM parquet_chunks"

FILE_INVENTORY_SQL = f"""
SELECT count(*) AS files, CAST(coalesce(sum(length), 0) AS BIGINT) AS bytes,
       round(coalesce(sum(length), 0) / 1e9, 2) AS gb
FROM storage_listing WHERE regexp_matches(path, {_LANDED_PATH})"""

FOOTER_ROW_COUNTS_SQL = f"""
WITH g AS ({_GROUPS})
SELECT file_name, CAST(sum(row_group_num_rows) AS BIGINT) AS num_rows, count(*) AS row_groups
FROM g GROUP BY file_name"""

ROW_GROUP_LAYOUT_SQL = f"""
WITH g AS ({_GROUPS})
SELECT file_name, count(*) AS row_groups, max(row_group_num_rows) AS max_rows, min(row_group_num_rows) AS min_rows,
       round(avg(row_group_num_rows), 1) AS avg_rows
FROM g GROUP BY file_name"""

SCHEMA_DRIFT_SQL = """
SELECT path_in_schema AS name, type, count(DISTINCT file_name) AS files
FROM parquet_chunks GROUP BY ALL ORDER BY name, files DESC"""

TYPE_CHANGE_BOUNDARY_SQL = """
SELECT type, min(file_name) AS first_file, max(file_name) AS last_file, count(DISTINCT file_name) AS files
FROM parquet_chunks WHERE lower(path_in_schema) = 'passenger_count' GROUP BY type"""

COLUMN_STORAGE_SQL = """
SELECT lower(path_in_schema) AS column_name, round(sum(total_compressed_size) / 1e6, 1) AS mb,
       round(sum(total_uncompressed_size) / 1e6, 1) AS uncompressed_mb,
       round(sum(total_uncompressed_size) / sum(total_compressed_size), 2) AS ratio
FROM (SELECT DISTINCT * FROM parquet_chunks) GROUP BY 1 ORDER BY mb DESC"""

SCAN_VOLUME_SQL = r"""
SELECT count(DISTINCT file_name) AS files, CAST(coalesce(sum(total_compressed_size), 0) AS BIGINT) AS bytes,
       round(coalesce(sum(total_compressed_size), 0) / 1e6, 1) AS mb
FROM (SELECT DISTINCT * FROM parquet_chunks)
WHERE lower(path_in_schema) IN ('trip_distance', 'total_amount')
  AND regexp_extract(file_name, '(\d{4})-(\d{2})', 0) IN (
      '2025-01', '2025-02', '2025-03', '2025-04', '2025-05', '2025-06',
      '2025-07', '2025-08', '2025-09', '2025-10', '2025-11', '2025-12')"""

LAKE_PROFILE_CENSUS_SQL = f"""
WITH listed AS (
  SELECT regexp_extract(path, '[^/]+$') AS file_name, length AS bytes
  FROM storage_listing WHERE regexp_matches(path, {_LANDED_PATH})
), g AS ({_GROUPS}),
r AS (SELECT file_name, CAST(sum(row_group_num_rows) AS BIGINT) AS num_rows FROM g GROUP BY file_name),
f AS (SELECT coalesce(l.file_name, r.file_name) AS file_name, l.bytes, r.num_rows
      FROM listed l FULL JOIN r ON l.file_name = r.file_name)
SELECT file_name,
       TRY_CAST(regexp_extract(file_name, '(\\d{{4}})-(\\d{{2}})', 1) AS INTEGER) AS year,
       TRY_CAST(regexp_extract(file_name, '(\\d{{4}})-(\\d{{2}})', 2) AS INTEGER) AS month,
       bytes, num_rows
FROM f"""

ZONE_PREVIEW_SQL = """
SELECT LocationID, Borough, Zone, service_zone FROM taxi_zones
WHERE LocationID IN (SELECT LocationID FROM taxi_zones ORDER BY LocationID LIMIT 10) OR LocationID >= 263
ORDER BY LocationID"""

DESCRIBE_SCHEMA_SQL = """
WITH cols AS (
  SELECT right(table_name, 1) AS era, ordinal_position, column_name, data_type
  FROM information_schema.columns
  WHERE table_name IN ('trip_records_a', 'trip_records_b', 'trip_records_c') AND column_name <> 'source_file'
)
SELECT era, CAST(row_number() OVER (PARTITION BY era ORDER BY ordinal_position) AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS column_type
FROM cols"""

OUT_OF_MONTH_AUDIT_SQL = _CTE + """
SELECT source_file,
       count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL
                        AND NOT coalesce(tpep_pickup_datetime >= month_start AND tpep_pickup_datetime < month_end, false)) AS out_of_month,
       count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickups,
       min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup
FROM landed GROUP BY source_file"""

MISFILED_TRIPS_SQL = _CTE + """
SELECT src_year AS file_year, src_month AS file_month,
       CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, count(*) AS rows
FROM landed
WHERE tpep_pickup_datetime IS NOT NULL
  AND NOT coalesce(tpep_pickup_datetime >= month_start AND tpep_pickup_datetime < month_end, false)
GROUP BY ALL"""

NULLS_BY_PAYMENT_TYPE_SQL = _CTE + """
SELECT payment_type, count(*) AS n, count(*) FILTER (WHERE passenger_count IS NULL) AS nulls,
       round(100.0 * count(*) FILTER (WHERE passenger_count IS NULL) / count(*), 2) AS null_pct
FROM raw_trips GROUP BY payment_type"""

NEGATIVES_BY_PAYMENT_TYPE_SQL = _CTE + """
SELECT payment_type, count(*) AS negatives, min(total_amount) AS min_total
FROM raw_trips WHERE total_amount < 0 GROUP BY payment_type"""

CODE_DOMAIN_CHECK_SQL = _CTE + """
, codes AS (
  SELECT 'VendorID' AS column_name, VendorID AS code FROM raw_trips
  UNION ALL SELECT 'RatecodeID', CAST(round_even(RatecodeID, 0) AS BIGINT) FROM raw_trips
  UNION ALL SELECT 'payment_type', payment_type FROM raw_trips
)
SELECT column_name, code, count(*) AS n,
       CASE WHEN code IS NULL THEN NULL
            WHEN column_name = 'VendorID' THEN code IN (1, 2, 6, 7)
            WHEN column_name = 'RatecodeID' THEN code IN (1, 2, 3, 4, 5, 6, 99)
            ELSE code IN (0, 1, 2, 3, 4, 5, 6) END AS is_known
FROM codes GROUP BY column_name, code"""

DUPLICATE_TRIP_AUDIT_SQL = (
    "WITH copies AS ("
    + "\n  UNION ALL".join(
        "\n  SELECT source_file, copies FROM (SELECT *, count(*) AS copies FROM "
        + t
        + " GROUP BY ALL)"
        for t in ("trip_records_a", "trip_records_b", "trip_records_c")
    )
    + """
)
SELECT source_file, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(copies) AS BIGINT) - count(*) AS repeated_rows, max(copies) AS max_copies
FROM copies GROUP BY source_file"""
)

OUT_OF_MONTH_ROWS_SQL = _CTE + """
SELECT source_file,
       CASE WHEN tpep_pickup_datetime IS NULL THEN 'null_pickup'
            WHEN month_start IS NULL THEN 'unknown_month'
            WHEN tpep_pickup_datetime < month_start THEN 'before_month'
            ELSE 'after_month' END AS reason,
       tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, total_amount
FROM landed
WHERE NOT coalesce(tpep_pickup_datetime >= month_start AND tpep_pickup_datetime < month_end, false)"""


# ---------------------------------------------------------------- lake layout


def lake_month_layout(lake_chunks: DataFrame, files: DataFrame) -> DataFrame:
    """Per lake month: files, row groups, rows, largest row group and bytes.

    ``lake_chunks`` is the footer table of the lake's trips folder, whose file
    names are ``year=Y/month=M/part-...``, and ``files`` its list of files. It
    shows whether the load kept row groups large and files few. A month held
    as an empty file has no row group and 0 rows.
    """
    y = F.regexp_extract("file_name", r"year=(\d+)/", 1).cast("int")
    m = F.regexp_extract("file_name", r"month=(\d+)/", 1).cast("int")
    groups = lake_chunks.groupBy("file_name", "row_group_id").agg(
        F.max("row_group_num_rows").alias("rows"), F.sum("total_compressed_size").alias("bytes")
    )
    stored = groups.groupBy(y.alias("year"), m.alias("month")).agg(
        F.count(F.lit(1)).alias("row_groups"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.max("rows").alias("max_row_group_rows"),
        F.sum("bytes").cast("bigint").alias("bytes"),
    )
    months = files.groupBy("year", "month").agg(F.count(F.lit(1)).alias("files"))
    return months.join(stored, ["year", "month"], "left").na.fill(0).orderBy("year", "month")
