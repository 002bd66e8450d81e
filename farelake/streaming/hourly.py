"""Valid pickups per hour and pickup zone, kept up to date from a stream.

The running counts live in Spark's state store (no watermark: a row is
never discarded for arriving late; rows outside their file's month are
dropped by the conform rules instead). Each micro-batch emits the keys it
changed with their new totals. The table is partitioned by day, and a batch
replaces the days it touches, with its totals over the stored ones. So the
table holds one row per key, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake import storage
from farelake.operators.conform import TRIPS_CTE_SQL
from farelake.operators.quality import valid_trips
from farelake.streaming.ingest import FILES_PER_BATCH, StreamSource, conformed_stream


# Built from date and hour, so it stays wall-clock time; date_trunc gives a zoned timestamp.
HOUR_START = (
    "cast(to_date(tpep_pickup_datetime) AS timestamp_ntz) + make_dt_interval(0, hour(tpep_pickup_datetime))"
)
TABLE_SCHEMA = "hour_start timestamp_ntz, pu_location_id int, trips bigint, day date"


def hourly_counts(trips: DataFrame) -> DataFrame:
    """Valid trips per (hour_start, pu_location_id) of a batch or a stream."""
    return (
        valid_trips(trips)
        .groupBy(F.expr(HOUR_START).alias("hour_start"), "pu_location_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def _writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.withColumn("day", F.to_date("hour_start")).persist()
        rows = changed
        if storage.exists(spark, path):
            stored = spark.read.schema(TABLE_SCHEMA).parquet(path)
            same = stored["hour_start"].eqNullSafe(changed["hour_start"]) & stored["pu_location_id"].eqNullSafe(
                changed["pu_location_id"]
            )
            kept = stored.join(changed.select("day").distinct(), "day", "left_semi").join(changed, same, "left_anti")
            rows = changed.unionByName(kept)
        (
            rows.repartition("day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(path)
        )
        changed.unpersist()

    return write


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_hourly_demand(
    spark: SparkSession,
    sources: list[StreamSource],
    table: str,
    checkpoint: str,
    available_now: bool = True,
    rocksdb_state: bool = False,
    max_files: int = FILES_PER_BATCH,
):
    """Start the stream that maintains the hourly table; returns the StreamingQuery.

    The running counts hold one entry per (hour, zone) ever seen. With
    ``rocksdb_state`` the session's state store becomes RocksDB, which keeps
    that state on local disk instead of executor memory; the choice is fixed
    by the first run of a checkpoint.
    """
    if rocksdb_state:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    counts = hourly_counts(conformed_stream(spark, sources, max_files))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_writer(table))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_hourly_demand(spark: SparkSession, table: str) -> DataFrame:
    """The current hourly table; empty before any batch has been written."""
    if not storage.exists(spark, table):
        return spark.createDataFrame([], "hour_start timestamp_ntz, pu_location_id int, trips bigint")
    return spark.read.schema(TABLE_SCHEMA).parquet(table).drop("day")


def run_hourly_demand(
    spark: SparkSession, sources: list[StreamSource], table: str, checkpoint: str, rocksdb_state: bool = False
) -> DataFrame:
    """Process every landed row not yet counted, then return the current table."""
    start_hourly_demand(spark, sources, table, checkpoint, rocksdb_state=rocksdb_state).awaitTermination()
    return read_hourly_demand(spark, table)


# Reference SQL (DuckDB over the landed tables): the final table equals the
# batch count over the valid view.
HOURLY_DEMAND_SQL = TRIPS_CTE_SQL + """
SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start, pu_location_id, count(*) AS trips
FROM valid_trips GROUP BY ALL"""
