"""Streaming ingest and hourly demand: restart after a stop neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from farelake import jobs
from farelake.operators.conform import conform
from farelake.streaming import hourly, ingest
from tests.conftest import data_dir


def _split_era(folder: str) -> tuple[str, str]:
    """Write era a of the smallest tables as two landed batches, by source month."""
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "trip_records_a.parquet"))
    names = table.column("source_file").cast("string")
    early = pc.less(names, "yellow_tripdata_2021-01.parquet")
    first = os.path.join(folder, "batch-1.parquet")
    second = os.path.join(folder, "batch-2.parquet")
    pq.write_table(table.filter(early), first)
    pq.write_table(table.filter(pc.invert(early)), second)
    return first, second


def _expected(spark):
    return conform(spark.read.parquet(os.path.join(data_dir("sf0.001"), "trip_records_a.parquet")))


def test_ingest_restart_neither_loses_nor_repeats(spark, scratch):
    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    first, second = _split_era(src)
    os.rename(second, os.path.join(scratch, "held.parquet"))
    sources = [ingest.StreamSource(src, "batch-*.parquet")]
    root, ck = os.path.join(scratch, "lake"), os.path.join(scratch, "ck")
    part = ingest.ingest_available(spark, sources, root, ck)
    assert part.count() > 0
    os.rename(os.path.join(scratch, "held.parquet"), second)
    full = ingest.ingest_available(spark, sources, root, ck)
    again = ingest.ingest_available(spark, sources, root, ck)
    want = _expected(spark)
    for got in (full, again):
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_hourly_demand_restart_matches_batch(spark, scratch):
    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    first, second = _split_era(src)
    os.rename(second, os.path.join(scratch, "held.parquet"))
    sources = [ingest.StreamSource(src, "batch-*.parquet")]
    table, ck = os.path.join(scratch, "hourly"), os.path.join(scratch, "ck")
    hourly.run_hourly_demand(spark, sources, table, ck)
    os.rename(os.path.join(scratch, "held.parquet"), second)
    got = hourly.run_hourly_demand(spark, sources, table, ck)
    want = hourly.hourly_counts(_expected(spark))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_ingest_stopped_mid_stream_then_resumed(spark, scratch):
    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "trip_records_a.parquet"))
    names = table.column("source_file").cast("string")
    cuts = ["yellow_tripdata_2020-01.parquet", "yellow_tripdata_2021-06.parquet", "yellow_tripdata_2022-06.parquet"]
    lower = None
    for i, cut in enumerate(cuts + [None]):
        keep = pc.less(names, cut) if cut else pc.greater_equal(names, lower)
        if lower is not None and cut is not None:
            keep = pc.and_(keep, pc.greater_equal(names, lower))
        pq.write_table(table.filter(keep), os.path.join(src, f"batch-{i}.parquet"))
        lower = cut
    sources = [ingest.StreamSource(src, "batch-*.parquet")]
    root, ck = os.path.join(scratch, "lake"), os.path.join(scratch, "ck")
    query = ingest.stream_into_lake(spark, sources, root, ck, available_now=False)
    try:
        while query.lastProgress is None or query.lastProgress["batchId"] < 0:
            query.awaitTermination(0.2)
    finally:
        query.stop()
    got = ingest.ingest_available(spark, sources, root, ck)
    want = _expected(spark)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_hourly_demand_with_rocksdb_state(spark, scratch):
    # A separate session, so the state store choice does not leak into other tests.
    spark = spark.newSession()
    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    _split_era(src)
    sources = [ingest.StreamSource(src, "batch-*.parquet")]
    got = hourly.run_hourly_demand(spark, sources, os.path.join(scratch, "hourly"), os.path.join(scratch, "ck"),
                                   rocksdb_state=True)
    want = hourly.hourly_counts(_expected(spark))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == hourly.ROCKSDB_PROVIDER


def test_hourly_table_has_wall_clock_hours_and_survives_a_replayed_batch(spark, scratch):
    path = os.path.join(scratch, "hours")
    rows = [(dt.datetime(2024, 3, 10, 2), 161, 5), (dt.datetime(2024, 3, 10, 3), None, 1)]
    first = spark.createDataFrame(rows, "hour_start timestamp_ntz, pu_location_id int, trips bigint")
    write = hourly._writer(path)
    write(first, 0)
    changed = first.filter("pu_location_id IS NULL").withColumn("trips", F.lit(4).cast("bigint"))
    for _ in range(2):
        write(changed, 1)
    table = hourly.read_hourly_demand(spark, path)
    assert dict(table.dtypes)["hour_start"] == "timestamp_ntz"
    assert sorted(tuple(r) for r in table.collect()) == [(rows[0][0], 161, 5), (rows[1][0], None, 4)]


def test_streams_read_eras_stored_as_folders_of_part_files(spark, scratch):
    for era in jobs.ERAS:
        table = pq.read_table(os.path.join(data_dir("sf0.001"), f"trip_records_{era}.parquet"))
        if era == "b":
            pq.write_table(table, os.path.join(scratch, "trip_records_b.parquet"))
            continue
        folder = os.path.join(scratch, f"trip_records_{era}.parquet")
        os.makedirs(folder)
        pq.write_table(table.slice(0, 100), os.path.join(folder, "part-0.parquet"))
        pq.write_table(table.slice(100), os.path.join(folder, "part-1.parquet"))
    trips = jobs.conformed_trips(spark, data_dir("sf0.001"))
    hours = hourly.hourly_counts(trips)
    for got, want in [(jobs.streaming_month_ingest(spark, scratch), trips), (jobs.streaming_hourly_demand(spark, scratch), hours)]:
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
