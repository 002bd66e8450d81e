"""Stream landed trip rows into the month-partitioned lake, exactly once.

Each schema era is a file stream with its own schema; the streams are
conformed with the batch rules and unioned. The Parquet file sink appends
to ``year=Y/month=M`` folders and records every committed batch in its
metadata log, and the checkpoint records the source offsets, so stopping
and restarting at any point neither loses nor duplicates a row.

Readers of the lake folder go through the sink's log and see only committed
batches. For the same reason a lake is fed either by this stream or by the
batch loader, not both, and ``compact_lake`` (a batch rewrite) is for
batch-loaded lakes: files written outside the stream are not in the log.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from farelake import contract
from farelake.operators.conform import conform
from farelake.sources.lake import scan_lake, trips_path


@dataclass(frozen=True)
class StreamSource:
    """A folder of landed files of one schema era, picked by a glob."""

    folder: str
    glob: str


#: Landed files that one micro-batch takes from each era, unless the caller says otherwise.
FILES_PER_BATCH = 100


def era_stream(spark: SparkSession, source: StreamSource, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """A file stream over one era, read with that era's stored schema."""
    schema = spark.read.option("pathGlobFilter", source.glob).parquet(source.folder).schema
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", source.glob)
        .option("maxFilesPerTrigger", max_files)
        .parquet(source.folder)
    )


def conformed_stream(spark: SparkSession, sources: list[StreamSource], max_files: int = FILES_PER_BATCH) -> DataFrame:
    """All eras as one conformed stream."""
    parts = [conform(era_stream(spark, s, max_files)) for s in sources]
    return reduce(lambda a, b: a.unionByName(b), parts)


def stream_into_lake(
    spark: SparkSession,
    sources: list[StreamSource],
    root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int = FILES_PER_BATCH,
):
    """Start the ingest stream; returns the running StreamingQuery.

    With ``available_now`` the query processes what has landed and stops.
    ``max_files`` bounds the landed files per era in one micro-batch.
    """
    writer = (
        conformed_stream(spark, sources, max_files)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", trips_path(root))
        .option("checkpointLocation", checkpoint)
        .option("compression", "zstd")
        .partitionBy(*contract.PARTITION_COLUMNS)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_available(spark: SparkSession, sources: list[StreamSource], root: str, checkpoint: str) -> DataFrame:
    """Process every landed row not yet ingested, then return the lake."""
    query = stream_into_lake(spark, sources, root, checkpoint, available_now=True)
    query.awaitTermination()
    return scan_lake(spark, root)
