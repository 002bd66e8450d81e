"""Read landed trip files, each with its own stored schema.

Landed files drift: column types change between eras and a column appears
later. Forcing one schema onto all files fails at read, so files are grouped
by their stored schema and each group is read on its own; the landed file's
name becomes ``source_file``, the only trustworthy source of its month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake import contract
from farelake.sources.footers import read_footers


def read_trip_table(spark: SparkSession, path: str) -> DataFrame:
    """A table of landed rows that already carries ``source_file``."""
    return spark.read.parquet(path)


def screen_landed_files(
    spark: SparkSession, root: str, glob: str = "yellow_tripdata_*.parquet"
) -> tuple[dict[str, list[str]], dict[str, str]]:
    """Group landed files by stored schema and set aside unreadable ones.

    Returns (schema fingerprint -> file names, file name -> error). Computed
    from footers on the executors; only one short fingerprint or error per
    file reaches the driver.
    """
    first = read_footers(spark, root, glob, first_groups=True)
    prints = first.groupBy("file_name").agg(
        F.min("row_group_id").alias("rg"),
        F.concat_ws(",", F.array_sort(F.collect_list(F.concat_ws(":", "path_in_schema", "type")))).alias("fp"),
        F.max("type").alias("err"),
    )
    groups: dict[str, list[str]] = {}
    bad: dict[str, str] = {}
    for r in prints.collect():
        if r.rg < 0:
            bad[r.file_name] = r.err
        else:
            groups.setdefault(r.fp, []).append(r.file_name)
    return groups, bad


def schema_groups(spark: SparkSession, root: str, glob: str = "yellow_tripdata_*.parquet") -> dict[str, list[str]]:
    """Readable landed file names grouped by stored schema (leaf names and physical types)."""
    return screen_landed_files(spark, root, glob)[0]


def read_groups(spark: SparkSession, root: str, groups: dict[str, list[str]]) -> list[DataFrame]:
    """One DataFrame per schema group, ``source_file`` from each file's name."""
    base = root.rstrip("/")
    out = []
    for names in groups.values():
        df = spark.read.parquet(*[f"{base}/{n}" for n in sorted(names)])
        out.append(df.withColumn(contract.SOURCE_FILE_COLUMN, F.col("_metadata.file_name")))
    return out


def read_landed_files(spark: SparkSession, root: str, glob: str = "yellow_tripdata_*.parquet") -> list[DataFrame]:
    """One DataFrame per schema group of the readable landed files under ``root``."""
    return read_groups(spark, root, schema_groups(spark, root, glob))
