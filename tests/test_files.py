"""Real file round trips: landed files by schema era, footers, lake layout."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farelake import contract
from farelake.operators.conform import conform_all
from farelake.plans import load, profile
from farelake.sources import footers
from farelake.sources.footers import read_footer_chunks, read_footers, unreadable_files
from farelake.sources.lake import lake_files, scan_lake, trips_path
from farelake.sources.listing import list_storage
from farelake.sources.raw import read_landed_files
from tests.conftest import data_dir
from tests.rows import listing


def _eras(spark):
    d = data_dir("sf0.001")
    return [spark.read.parquet(f"{d}/trip_records_{e}.parquet") for e in "abc"]


def _write_bronze(eras, folder):
    """One landed file per source month, each with its era's stored schema."""
    import pyarrow.compute as pc

    for era in eras:
        table = era.toArrow()
        names = table.column("source_file").cast("string")
        for name in pc.unique(names).to_pylist():
            part = table.filter(pc.equal(names, name)).drop_columns(["source_file"])
            pq.write_table(part, os.path.join(folder, name), coerce_timestamps="us")


def test_landed_files_read_by_schema_group_match_tables(spark, scratch):
    eras = _eras(spark)
    raw = os.path.join(scratch, "raw")
    os.makedirs(raw)
    _write_bronze(eras, raw)
    groups = read_landed_files(spark, raw)
    assert len(groups) >= 3
    got = conform_all(groups)
    want = conform_all(eras)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    listed = list_storage(spark, scratch)
    assert listed.filter(F.col("path").startswith("raw/yellow_tripdata_")).count() == len(os.listdir(raw))


def test_footer_reader_matches_pyarrow_and_lake_layout(spark, scratch):
    eras = _eras(spark)
    months = sorted({(int(r.source_file[16:20]), int(r.source_file[21:23]))
                     for e in eras for r in e.select("source_file").distinct().collect()})
    root = os.path.join(scratch, "lake")
    load.load_months(spark, eras, listing(spark, months), root, row_group_rows=20)
    chunks = read_footer_chunks(spark, trips_path(root))
    per_file = {r.file_name: r.num_rows for r in profile.footer_row_counts(chunks).collect()}
    expected = {}
    for base, _, files in os.walk(trips_path(root)):
        for f in files:
            if f.endswith(".parquet"):
                meta = pq.read_metadata(os.path.join(base, f))
                expected[os.path.relpath(os.path.join(base, f), trips_path(root))] = meta.num_rows
                assert all(meta.row_group(g).num_rows <= 20 for g in range(meta.num_row_groups))
                assert meta.row_group(0).column(0).compression == "ZSTD"
    assert per_file == expected
    assert sum(per_file.values()) == scan_lake(spark, root).count()


def test_lake_months_are_sorted_by_pickup(spark, scratch):
    eras = _eras(spark)
    root = os.path.join(scratch, "lake")
    load.load_months(spark, eras, listing(spark, [(2024, 1), (2019, 3)]), root)
    for base, _, files in os.walk(trips_path(root)):
        for f in files:
            if f.endswith(".parquet"):
                ts = pq.read_table(os.path.join(base, f), columns=[contract.SORT_COLUMN]).column(0).to_pylist()
                assert ts == sorted(ts)
    stored = pq.read_schema(next(
        os.path.join(b, f) for b, _, fs in os.walk(trips_path(root)) for f in fs if f.endswith(".parquet")))
    assert "year" not in stored.names and "month" not in stored.names


def test_lake_layout_and_storage_from_lake_footers(spark, scratch):
    eras = _eras(spark)
    root = os.path.join(scratch, "lake")
    load.load_months(spark, eras, listing(spark, [(2024, 1), (2019, 3), (2025, 2)]), root, row_group_rows=50)
    chunks = read_footer_chunks(spark, trips_path(root))
    layout = {(r.year, r.month): r for r in profile.lake_month_layout(chunks, lake_files(spark, root)).collect()}
    stored = {(r.year, r.month): r.rows for r in load.stored_month_rows(spark, root).collect()}
    assert {k: v.rows for k, v in layout.items()} == stored
    assert all(r.max_row_group_rows <= 50 and r.files == 1 for r in layout.values())
    load.write_empty_month(spark, root, 2024, 2)
    files, chunks = lake_files(spark, root), read_footer_chunks(spark, trips_path(root))
    empty = profile.lake_month_layout(chunks, files).filter("year = 2024 AND month = 2").first()
    assert (empty.files, empty.row_groups, empty.rows) == (1, 0, 0)
    cols = {r.column_name for r in profile.column_storage(chunks).collect()}
    assert cols == {f.name for f in contract.STORED_SCHEMA.fields}


def test_storage_root_load_screens_corrupt_files(spark, scratch):
    eras = _eras(spark)
    raw = os.path.join(scratch, "raw")
    os.makedirs(raw)
    _write_bronze(eras, raw)
    # Deliberately corrupted landed file, made up for the test.
    bad = os.path.join(raw, "yellow_tripdata_2024-05.parquet")
    with open(bad, "wb") as out:
        out.write(b"not a parquet file" * 10)
    zones = spark.read.parquet(f"{data_dir('sf0.001')}/taxi_zones.parquet")
    zones.coalesce(1).write.option("header", True).csv(os.path.join(scratch, "zones_csv"))
    part = next(f for f in os.listdir(os.path.join(scratch, "zones_csv")) if f.endswith(".csv"))
    os.rename(os.path.join(scratch, "zones_csv", part), os.path.join(raw, "taxi_zone_lookup.csv"))
    with pytest.raises(Exception, match="yellow_tripdata_2024-05.parquet"):
        read_footer_chunks(spark, raw).count()
    bad_rows = unreadable_files(read_footers(spark, raw)).collect()
    assert [r.file_name for r in bad_rows] == ["yellow_tripdata_2024-05.parquet"] and bad_rows[0].error
    report = {(r.year, r.month): r for r in load.load_storage_root(spark, scratch).collect()}
    assert report[(2024, 5)].status == "failed" and "unreadable" in report[(2024, 5)].error
    ok = [k for k, r in report.items() if r.status == "ok"]
    assert len(ok) == len(os.listdir(raw)) - 2
    lake = scan_lake(spark, os.path.join(scratch, "lake"))
    want = conform_all(eras).filter(~((F.col("year") == 2024) & (F.col("month") == 5)))
    assert lake.exceptAll(want).count() == 0 and want.exceptAll(lake).count() == 0
    assert spark.read.parquet(os.path.join(scratch, "lake", "zones")).count() == zones.count()


def test_lake_scan_casts_files_that_store_other_types(spark, scratch):
    root = os.path.join(scratch, "lake")
    row = spark.createDataFrame([tuple([None] * 16)], contract.STORED_SCHEMA).withColumn("pu_location_id", F.lit(161))
    wide = row.withColumn("passenger_count", F.lit(3).cast("bigint")).withColumn("trip_distance", F.lit(2).cast("float"))
    wide.write.parquet(os.path.join(trips_path(root), "year=2024", "month=1"))
    row.withColumn("passenger_count", F.lit(2)).write.parquet(os.path.join(trips_path(root), "year=2024", "month=2"))
    out = scan_lake(spark, root)
    assert out.schema == contract.TRIPS_SCHEMA
    got = sorted((r.passenger_count, r.trip_distance, r.month) for r in out.collect())
    assert got == [(2, None, 2), (3, 2.0, 1)]


def test_copied_chunk_rows_count_once(spark):
    schema = ("file_name string, row_group_id int, row_group_num_rows bigint, path_in_schema string, type string, "
              "total_compressed_size bigint, total_uncompressed_size bigint")
    row = ("yellow_tripdata_2025-01.parquet", 0, 10, "trip_distance", "DOUBLE", 2_000_000, 3_000_000)
    chunks = spark.createDataFrame([row, row, row[:3] + ("Airport_fee", "DOUBLE", 1_000_000, 1_000_000)], schema)
    storage = {r.column_name: r.mb for r in profile.column_storage(chunks).collect()}
    assert storage == {"trip_distance": 2.0, "airport_fee": 1.0}
    volume = profile.scan_volume(chunks).collect()[0]
    assert (volume.files, volume.bytes) == (1, 2_000_000)
    counts = profile.footer_row_counts(chunks).collect()[0]
    assert (counts.num_rows, counts.row_groups) == (10, 1)


def test_first_row_groups_tell_the_columns_of_files_with_many_groups(spark, scratch, monkeypatch):
    monkeypatch.setattr(footers, "CHUNKS_AT_ONCE", 7)
    table = pa.table({"a": list(range(50)), "b": ["x"] * 50})
    for name in ("one", "two"):
        pq.write_table(table, os.path.join(scratch, f"{name}.parquet"), row_group_size=1)
    first = footers.read_footer_chunks(spark, scratch, first_groups=True).select("file_name", "row_group_id", "path_in_schema")
    assert sorted(map(tuple, first.collect())) == [(f"{f}.parquet", 0, c) for f in ("one", "two") for c in "ab"]
    every = footers.read_footer_chunks(spark, scratch)
    assert every.count() == every.distinct().count() == 2 * 50 * 2
