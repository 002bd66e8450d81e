"""Storage listings: what landed, and what an earlier load left in the lake.

A listing is a DataFrame ``path, length, modification_time`` with paths
relative to the storage root: ``raw/...`` for landed files and ``lake/...``
for loaded output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake import contract, storage

LANDED_PATH_REGEX = r"^raw/yellow_tripdata_(\d{4})-(\d{2})\.parquet$"
LAKE_FILE_REGEX = r"^lake/trips/year=(\d+)/month=(\d+)/[^/]+\.parquet$"
# Where the loader records that a month's write has finished, under the lake's root.
FINISHED_FOLDER = "finished"
FINISHED_REGEX = r"^lake/finished/(\d{4})-(\d{2})\.json$"


def list_storage(spark: SparkSession, root: str, empty_glob: str = "raw/yellow_tripdata_*") -> DataFrame:
    """List every file under ``root`` without reading any content.

    Non-empty files are listed by the binaryFile source (distributed listing,
    content never read). That source skips zero-byte files, so zero-byte
    files matching ``empty_glob`` (landed monthly files, where an empty file
    means a failed download) are added from one glob.
    """
    base = storage.qualify(spark, root).rstrip("/")
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(base)
        .select(
            F.expr(f"substring(path, {len(base) + 2})").alias("path"),
            F.col("length").cast("bigint").alias("length"),
            F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        )
    )
    empty = storage.empty_files(spark, base, empty_glob) if empty_glob else []
    if not empty:
        return listed
    extra = spark.createDataFrame(empty, "path string, length bigint, mtime bigint").select(
        "path", "length", F.timestamp_millis("mtime").cast("timestamp_ntz").alias("modification_time")
    )
    return listed.unionByName(extra)


def landed_files(listing: DataFrame) -> DataFrame:
    """Landed monthly files: ``year, month, path, file_name, length``.

    Only names of the exact form ``raw/yellow_tripdata_YYYY-MM.parquet``
    count; partial downloads and other names are ignored.
    """
    y = F.regexp_extract("path", LANDED_PATH_REGEX, 1)
    m = F.regexp_extract("path", LANDED_PATH_REGEX, 2)
    return listing.filter(F.col("path").rlike(LANDED_PATH_REGEX)).select(
        y.cast("int").alias("year"),
        m.cast("int").alias("month"),
        "path",
        F.substring_index("path", "/", -1).alias("file_name"),
        "length",
    )


def finished_lake_files(listing: DataFrame) -> DataFrame:
    """Files of finished lake months, ``year, month, length``, from a listing.

    A month is finished when the loader recorded it, or when its one file
    has the final name ``trips.parquet``, which a file only takes once it is
    whole. Temporary files and the files of unfinished writes do not count.
    """

    def months(pattern: str) -> DataFrame:
        y, m = F.regexp_extract("path", pattern, 1), F.regexp_extract("path", pattern, 2)
        found = listing.filter(F.col("path").rlike(pattern) & (F.col("length") > 0))
        return found.select(y.cast("int").alias("year"), m.cast("int").alias("month"), "path", "length")

    files = months(LAKE_FILE_REGEX)
    finished = months(FINISHED_REGEX).unionByName(files.filter(F.col("path").endswith("/trips.parquet")))
    return files.join(finished.select("year", "month").distinct(), ["year", "month"], "left_semi").drop("path")


def expected_months(spark: SparkSession, first: tuple[int, int], last: tuple[int, int]) -> DataFrame:
    """Every calendar month from ``first`` to ``last`` inclusive: ``year, month``."""
    start = f"{first[0]:04d}-{first[1]:02d}-01"
    end = f"{last[0]:04d}-{last[1]:02d}-01"
    months = spark.range(1).select(
        F.explode(
            F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("interval 1 month"))
        ).alias("d")
    )
    return months.select(F.year("d").cast("int").alias("year"), F.month("d").cast("int").alias("month"))


def landed_path(year: F.Column, month: F.Column) -> F.Column:
    """``raw/yellow_tripdata_YYYY-MM.parquet`` with a zero-padded month."""
    return F.format_string(contract.LANDED_PREFIX + "yellow_tripdata_%04d-%02d.parquet", year, month)
