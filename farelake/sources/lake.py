"""Read the month-partitioned trips lake and its zone dimension.

Layout under a lake root (any Hadoop URI):

- ``trips/year=Y/month=M/part-*.parquet``  pickup-sorted, zstd, month not padded
- ``zones/``                              the zone dimension as Parquet
- ``ingest_report/``                      the last load's report as CSV
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake import contract, storage
from farelake.sources.listing import FINISHED_FOLDER


def trips_path(root: str) -> str:
    return f"{root.rstrip('/')}/trips"


def zones_path(root: str) -> str:
    return f"{root.rstrip('/')}/zones"


def report_path(root: str) -> str:
    return f"{root.rstrip('/')}/ingest_report"


def limits_path(root: str) -> str:
    return f"{root.rstrip('/')}/quality_limits.json"


def quality_limits(spark: SparkSession, root: str) -> tuple[float, float]:
    """Largest plausible distance and amount of the lake's quality flag."""
    record = storage.read_text(spark, limits_path(root))
    if not record:
        return contract.MAX_DISTANCE_MILES, contract.MAX_TOTAL_USD
    limits = json.loads(record)
    return limits["max_distance"], limits["max_total"]


def scan_lake(spark: SparkSession, root: str, uniform: bool | None = None) -> DataFrame:
    """All stored trips under one declared schema.

    ``year`` and ``month`` come from the folder names. Filters on them prune
    folders; other filters and the column list reach the Parquet scan. An
    empty lake gives an empty table with the same schema.

    ``uniform`` says every stored file has the declared types; the declared
    schema is then given to the reader directly. Otherwise files are grouped by
    stored schema from their footers, each group is read with its own schema
    and cast to the declared one, and the groups are unioned. By default the
    files are uniform if this loader wrote every month, as its records say.
    """
    path = trips_path(root)
    if not storage.exists(spark, path):
        return spark.createDataFrame([], contract.TRIPS_SCHEMA)
    if uniform is None:
        uniform = not _foreign_months(spark, root)
    if uniform:
        return (
            spark.read.schema(contract.TRIPS_SCHEMA)
            .option("basePath", path)
            # Leftovers of stopped writes have other names.
            .option("pathGlobFilter", "*.parquet")
            .parquet(path)
            .select(*contract.TRIP_COLUMNS)
        )
    return _scan_mixed(spark, path)


def _foreign_months(spark: SparkSession, root: str) -> set[tuple[int, int]]:
    """Months in the lake that this loader has no record of, from two listings."""
    held = storage.matching(spark, f"{trips_path(root)}/year=*/month=*")
    noted = storage.matching(spark, f"{root.rstrip('/')}/{FINISHED_FOLDER}/*.json")
    months = {tuple(map(int, re.findall(r"=(\d+)", path)[-2:])) for path in held}
    return months - {tuple(map(int, path[-12:-5].split("-"))) for path in noted}


def _scan_mixed(spark: SparkSession, path: str) -> DataFrame:
    from farelake.sources.footers import read_footer_chunks

    chunks = read_footer_chunks(spark, path, first_groups=True)
    prints = chunks.groupBy("file_name").agg(
        F.concat_ws(",", F.array_sort(F.collect_list(F.concat_ws(":", "path_in_schema", "type")))).alias("fp")
    )
    groups: dict[str, list[str]] = {}
    for r in prints.collect():
        groups.setdefault(r.fp, []).append(r.file_name)
    parts = []
    for names in groups.values():
        df = spark.read.option("basePath", path).parquet(*[f"{path}/{n}" for n in sorted(names)])
        cols = []
        for f in contract.TRIPS_SCHEMA.fields:
            c = F.col(f.name) if f.name in df.columns else F.lit(None)
            cols.append(c.cast(f.dataType).alias(f.name))
        parts.append(df.select(*cols))
    if not parts:
        return spark.createDataFrame([], contract.TRIPS_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_zones(spark: SparkSession, root: str) -> DataFrame:
    """The zone dimension stored in the lake, typed as the contract says.

    A lake loaded without one gives an empty table of the same schema.
    """
    if not storage.exists(spark, zones_path(root)):
        return spark.createDataFrame([], contract.ZONES_SCHEMA)
    df = spark.read.parquet(zones_path(root))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in contract.ZONES_SCHEMA.fields])


def lake_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored trips file: ``year, month, path, length``.

    Lists files only (the content column is never selected), so no data page
    is read. Months held as an empty file still appear.
    """
    path = trips_path(root)
    schema = "year int, month int, path string, length bigint"
    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema)
    listed = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("basePath", path)
        .load(path)
        .select(
            F.col("year").cast("int").alias("year"),
            F.col("month").cast("int").alias("month"),
            "path",
            "length",
        )
    )
    return listed


def month_versions(spark: SparkSession, root: str) -> dict[tuple[int, int], str]:
    """A digest of each lake month's files, which changes whenever the month is written again.

    It covers names, lengths and times from a listing; no file is opened.
    """
    path = trips_path(root)
    if not storage.exists(spark, path):
        return {}
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    files = F.array_sort(F.collect_list(F.concat_ws("|", "path", "length", F.unix_micros("modificationTime"))))
    versions = listed.groupBy("year", "month").agg(F.sha2(F.array_join(files, "\n"), 256).alias("version"))
    return {(int(r.year), int(r.month)): r.version for r in versions.orderBy("year", "month").collect()}


def lake_month_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows and flagged rows per lake month (reads only the flag)."""
    return (
        scan_lake(spark, root)
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_suspect")).alias("suspect"))
    )
