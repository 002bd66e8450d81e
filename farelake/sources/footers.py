"""Parquet footer metadata as rows, read on the executors.

Spark has no footer table function, so files are listed with the
binaryFile source (its content column is never selected) and each task reads
the footers of its files with pyarrow: one row per column chunk, the same
shape as a ``parquet_chunks`` table. No data page is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake import storage

CHUNK_SCHEMA = (
    "file_name string, row_group_id int, row_group_num_rows bigint, path_in_schema string, "
    "type string, total_compressed_size bigint, total_uncompressed_size bigint"
)


UNREADABLE = "unreadable: "
#: Column chunks that a Python worker holds before it hands them on.
CHUNKS_AT_ONCE = 10_000


def read_footers(spark: SparkSession, root: str, glob: str = "*.parquet", first_groups: bool = False) -> DataFrame:
    """Column-chunk metadata of every Parquet file under ``root``, with marker rows.

    A file whose footer cannot be read gives one row with ``row_group_id``
    -1 and the error in ``type``. With ``first_groups`` only the first row group
    of each file is listed, which is enough to know the file's columns.
    """
    base = storage.qualify(spark, root).rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(base)
        .select("path", F.expr(f"substring(path, {len(base) + 2})").alias("file_name"))
    )
    unreadable, at_once = UNREADABLE, CHUNKS_AT_ONCE
    columns = ["file_name", "row_group_id", "row_group_num_rows", "path_in_schema", "type",
               "total_compressed_size", "total_uncompressed_size"]

    # Defined inside the job so it is shipped with it and the workers need
    # only pyarrow and pandas, not this package.
    def footer_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import re

        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        for batch in batches:
            out = []
            for uri, name in zip(batch["path"], batch["file_name"]):
                if uri.startswith("file:") and not uri.startswith("file:///"):
                    uri = "file:///" + uri[len("file:"):].lstrip("/")
                # Hadoop's names for object stores are unknown to pyarrow.
                uri = re.sub("^s3[an]:", "s3:", uri)
                try:
                    fs, path = pafs.FileSystem.from_uri(uri)
                    with fs.open_input_file(path) as handle:
                        meta = pq.ParquetFile(handle).metadata
                except Exception as exc:
                    # An unreadable footer becomes one marker row, so one
                    # corrupt file does not fail the whole footer job.
                    out.append((name, -1, 0, None, f"{unreadable}{type(exc).__name__}: {exc}", 0, 0))
                    continue
                for g in range(min(meta.num_row_groups, 1) if first_groups else meta.num_row_groups):
                    rg = meta.row_group(g)
                    for c in range(rg.num_columns):
                        col = rg.column(c)
                        out.append((name, g, rg.num_rows, col.path_in_schema, col.physical_type,
                                    col.total_compressed_size, col.total_uncompressed_size))
                    if len(out) >= at_once:
                        yield pd.DataFrame(out, columns=columns)
                        out = []
            yield pd.DataFrame(out, columns=columns)

    spread = files.repartition(max(1, spark.sparkContext.defaultParallelism), F.col("path"))
    return spread.mapInPandas(footer_rows, CHUNK_SCHEMA)


def read_footer_chunks(
    spark: SparkSession, root: str, glob: str = "*.parquet", first_groups: bool = False
) -> DataFrame:
    """Column-chunk metadata of every Parquet file under ``root``; fails if a footer can't be read.

    ``file_name`` is the file's path relative to ``root`` (just its name for
    files directly in it, ``year=Y/month=M/part-...`` in a lake).
    """
    failure = F.raise_error(F.concat_ws(": ", "file_name", "type")).cast("boolean")
    return read_footers(spark, root, glob, first_groups).filter(F.when(F.col("row_group_id") >= 0, True).otherwise(failure))


def unreadable_files(footers: DataFrame) -> DataFrame:
    """Files whose footer could not be read: ``file_name, error``."""
    return footers.filter(F.col("row_group_id") < 0).select(
        "file_name", F.expr(f"substring(type, {len(UNREADABLE) + 1})").alias("error")
    )
