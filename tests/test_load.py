"""Load scenarios: first load, rerun, rebuild, missing and failing months, empty months."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from farelake import contract, storage
from farelake.operators.conform import conform_all
from farelake.plans import analytics, load
from farelake.sources.lake import lake_files, read_zones, scan_lake
from farelake.sources.listing import list_storage
from tests.rows import T, frame, listing, trip

JAN = "yellow_tripdata_2024-01.parquet"
FEB = "yellow_tripdata_2024-02.parquet"
MAR = "yellow_tripdata_2024-03.parquet"


def _raws(spark):
    rows = [trip(source_file=JAN, pickup=T(2024, 1, d, 9)) for d in range(1, 11)]
    rows += [trip(source_file=JAN, pickup=T(2023, 12, 31, 23)), trip(source_file=JAN, pickup=None)]
    rows += [trip(source_file=JAN, distance=0.0)]
    rows += [trip(source_file=FEB, pickup=T(2024, 2, d, 9)) for d in range(1, 6)]
    return [frame(spark, rows)]


def _zones(spark):
    return spark.createDataFrame([(161, "Manhattan", "Midtown Center", "Yellow Zone")], contract.ZONES_SCHEMA)


def _report(df):
    return {(r.year, r.month): r for r in df.collect()}


def _files(spark, root):
    return sorted((r.path, r.length) for r in lake_files(spark, root).collect())


def _mtimes(root):
    out = {}
    for base, _, files in os.walk(os.path.join(root, "trips")):
        for f in files:
            p = os.path.join(base, f)
            out[p] = os.stat(p).st_mtime_ns
    return out


def test_first_load_reports_and_writes_months(spark, scratch):
    ls = listing(spark, [(2024, 1), (2024, 2)], zero=[(2024, 3)])
    rep = _report(load.load_months(spark, _raws(spark), ls, scratch, zones=_zones(spark), first=(2024, 1), last=(2024, 4)))
    jan = rep[(2024, 1)]
    assert (jan.status, jan.rows_read, jan.rows_written, jan.rows_dropped, jan.rows_suspect) == ("ok", 13, 11, 2, 1)
    assert rep[(2024, 2)].rows_written == 5
    for month in (3, 4):
        r = rep[(2024, month)]
        assert r.status == "missing_source" and r.rows_read is None and r.rows_written is None
    trips = scan_lake(spark, scratch)
    assert trips.count() == 16
    assert trips.schema == contract.TRIPS_SCHEMA
    assert read_zones(spark, scratch).count() == 1
    csv = spark.read.option("header", True).csv(os.path.join(scratch, "ingest_report")).collect()
    assert len(csv) == 4


def test_rerun_skips_and_rewrites_nothing(spark, scratch):
    ls = listing(spark, [(2024, 1), (2024, 2)])
    first = _report(load.load_months(spark, _raws(spark), ls, scratch, first=(2024, 1), last=(2024, 2)))
    before = _mtimes(scratch)
    second = _report(load.load_months(spark, _raws(spark), ls, scratch, first=(2024, 1), last=(2024, 2)))
    assert _mtimes(scratch) == before
    for k, r in second.items():
        assert r.status == "skipped"
        assert (r.rows_read, r.rows_written, r.rows_dropped, r.rows_suspect) == (
            first[k].rows_read, first[k].rows_written, first[k].rows_dropped, first[k].rows_suspect)


def test_rebuild_replaces_one_month_and_leaves_others(spark, scratch):
    ls = listing(spark, [(2024, 1), (2024, 2)])
    load.load_months(spark, _raws(spark), ls, scratch, first=(2024, 1), last=(2024, 2))
    feb_files = [p for p in _files(spark, scratch) if "month=2" in p[0]]
    for _ in range(2):
        rep = _report(load.rebuild_month(spark, _raws(spark), ls, scratch, 2024, 1))
        assert rep[(2024, 1)].status == "ok" and rep[(2024, 1)].rows_written == 11
    assert [p for p in _files(spark, scratch) if "month=2" in p[0]] == feb_files
    rows = {(r.year, r.month): r.rows for r in load.stored_month_rows(spark, scratch).collect()}
    assert rows == {(2024, 1): 11, (2024, 2): 5}


def test_missing_source_even_when_month_is_loaded(spark, scratch):
    load.load_months(spark, _raws(spark), listing(spark, [(2024, 1), (2024, 2)]), scratch, first=(2024, 1), last=(2024, 2))
    rep = _report(load.load_months(spark, _raws(spark), listing(spark, [(2024, 2)]), scratch, first=(2024, 1), last=(2024, 2)))
    assert rep[(2024, 1)].status == "missing_source" and rep[(2024, 1)].rows_read is None


def test_failed_era_does_not_stop_other_months(spark, scratch):
    good = frame(spark, [trip(source_file=FEB, pickup=T(2024, 2, 3, 9))])
    bad = frame(spark, [trip(source_file=JAN)]).drop("trip_distance")
    rep = _report(load.load_months(spark, [bad, good], listing(spark, [(2024, 1), (2024, 2)]), scratch,
                                   first=(2024, 1), last=(2024, 2)))
    assert rep[(2024, 1)].status == "failed" and "trip_distance" in rep[(2024, 1)].error
    assert rep[(2024, 1)].rows_written is None
    assert rep[(2024, 2)].status == "ok" and rep[(2024, 2)].rows_written == 1


def test_unfit_value_fails_only_its_month_in_a_single_write(spark, scratch, monkeypatch):
    writes, write_months = [], load.write_months
    monkeypatch.setattr(load, "write_months", lambda *args: (writes.append(args), write_months(*args)))
    # A passenger count too large for INT, made up for the test.
    rows = [trip(source_file=JAN, passengers=2**40), trip(source_file=FEB, pickup=T(2024, 2, 3, 9))]
    rep = _report(load.load_months(spark, [frame(spark, rows)], listing(spark, [(2024, 1), (2024, 2)]), scratch,
                                   first=(2024, 1), last=(2024, 2)))
    assert rep[(2024, 1)].status == "failed" and "passenger_count" in rep[(2024, 1)].error
    assert rep[(2024, 2)].status == "ok" and rep[(2024, 2)].rows_written == 1
    assert len(writes) == 1


def test_failing_write_is_isolated_to_its_month(spark, scratch, monkeypatch):
    write_months = load.write_months

    def write(trips, root, month_rows, *sizes):
        if (2024, 1) in month_rows:
            raise OSError("disk full")
        write_months(trips, root, month_rows, *sizes)

    monkeypatch.setattr(load, "write_months", write)
    rows = [trip(source_file=JAN), trip(source_file=FEB, pickup=T(2024, 2, 3, 9))]
    rep = _report(load.load_months(spark, [frame(spark, rows)], listing(spark, [(2024, 1), (2024, 2)]), scratch,
                                   first=(2024, 1), last=(2024, 2)))
    assert (rep[(2024, 1)].status, rep[(2024, 1)].error) == ("failed", "disk full")
    assert rep[(2024, 2)].status == "ok" and rep[(2024, 2)].rows_written == 1


def test_every_row_outside_the_month_gives_an_empty_partition(spark, scratch):
    rows = [trip(source_file=MAR, pickup=T(2024, 4, 1, 1)), trip(source_file=MAR, pickup=T(2024, 2, 28))]
    rep = _report(load.load_months(spark, [frame(spark, rows)], listing(spark, [(2024, 3)]), scratch,
                                   first=(2024, 3), last=(2024, 3)))
    r = rep[(2024, 3)]
    assert (r.status, r.rows_read, r.rows_written, r.rows_dropped) == ("ok", 2, 0, 2)
    assert {(x.year, x.month): x.rows for x in load.stored_month_rows(spark, scratch).collect()} == {(2024, 3): 0}


def test_rebuild_to_empty_replaces_old_rows(spark, scratch):
    ls = listing(spark, [(2024, 1)])
    load.load_months(spark, _raws(spark), ls, scratch, first=(2024, 1), last=(2024, 1))
    stray = [frame(spark, [trip(source_file=JAN, pickup=T(2024, 5, 1))])]
    load.rebuild_month(spark, stray, ls, scratch, 2024, 1)
    assert scan_lake(spark, scratch).filter(F.col("month") == 1).count() == 0


def test_zone_dimension_is_written_once(spark, scratch):
    load.load_zone_dimension(spark, _zones(spark), scratch)
    other = spark.createDataFrame([(1, "EWR", "Newark Airport", "EWR")], contract.ZONES_SCHEMA)
    kept = load.load_zone_dimension(spark, other, scratch).collect()
    assert [r.LocationID for r in kept] == [161]


def test_zone_csv_round_trip(spark, scratch):
    rows = [(264, "Unknown", None, None), (265, "N/A", "Outside of NYC", "N/A"), (1, "EWR", "Newark Airport", "EWR")]
    src = spark.createDataFrame(rows, contract.ZONES_SCHEMA)
    path = os.path.join(scratch, "taxi_zone_lookup")
    src.coalesce(1).write.option("header", True).csv(path)
    back = load.read_zone_csv(spark, path)
    assert back.schema == contract.ZONES_SCHEMA
    assert sorted(back.collect()) == sorted(src.collect())


def test_restart_plan_ignores_partial_and_temporary_files(spark):
    rows = [
        ("raw/yellow_tripdata_2024-01.parquet", 100, T(2026, 1, 1)),
        ("raw/yellow_tripdata_2024-02.parquet", 100, T(2026, 1, 1)),
        ("raw/yellow_tripdata_2024-03.part", 50, T(2026, 1, 1)),
        ("raw/yellow_tripdata_2024-04.parquet", 0, T(2026, 1, 1)),
        ("lake/trips/year=2024/month=1/trips.parquet", 70, T(2026, 1, 1)),
        ("lake/trips/year=2024/month=2/trips.tmp", 30, T(2026, 1, 1)),
    ]
    ls = spark.createDataFrame(rows, "path string, length bigint, modification_time timestamp_ntz")
    plan = {(r.year, r.month): r for r in load.restart_plan(spark, ls, first=(2024, 1), last=(2024, 4)).collect()}
    assert [plan[(2024, m)].action for m in (1, 2, 3, 4)] == ["skip", "load", "missing_source", "missing_source"]
    assert plan[(2024, 1)].lake_bytes == 70 and plan[(2024, 2)].lake_bytes is None
    rebuild = load.restart_plan(spark, ls, rebuild=True, first=(2024, 1), last=(2024, 4)).collect()
    assert [r.action for r in rebuild] == ["load", "load", "missing_source", "missing_source"]


def test_reconciliation_matches_footers(spark, scratch):
    ls = listing(spark, [(2024, 1), (2024, 2)])
    rep = load.load_months(spark, _raws(spark), ls, scratch, first=(2024, 1), last=(2024, 2))
    chunks = spark.createDataFrame(
        [(JAN, 0, 13, "total_amount", "DOUBLE", 10, 20), (JAN, 0, 13, "trip_distance", "DOUBLE", 10, 20),
         (FEB, 3, 5, "total_amount", "DOUBLE", 10, 20)],
        "file_name string, row_group_id int, row_group_num_rows bigint, path_in_schema string, type string, "
        "total_compressed_size bigint, total_uncompressed_size bigint",
    )
    r = load.load_reconciliation(rep, chunks).collect()[0]
    assert (r.months_loaded, r.rows_read, r.rows_written, r.rows_dropped, r.footer_rows, r.matches) == (2, 18, 16, 2, 18, True)


def test_rollup_refresh_replaces_only_reloaded_months(spark, scratch):
    rows = [trip(source_file=JAN, pickup=T(2024, 1, 3)), trip(source_file=FEB, pickup=T(2024, 2, 3), pu=100)]
    trips = conform_all([frame(spark, rows)])
    path = os.path.join(scratch, "rollup")
    analytics.write_rollup(analytics.monthly_zone_rollup(trips), path)
    feb_before = sorted(os.listdir(os.path.join(path, "year=2024", "month=2")))
    reloaded = conform_all([frame(spark, [trip(source_file=JAN, pickup=T(2024, 1, 4), pu=7)] * 3)])
    analytics.write_rollup(analytics.monthly_zone_rollup(reloaded), path)
    got = {(r.month, r.pu_location_id): r.trips for r in spark.read.parquet(path).collect()}
    assert got == {(1, 7): 3, (2, 100): 1}
    assert sorted(os.listdir(os.path.join(path, "year=2024", "month=2"))) == feb_before


def test_lake_root_may_be_a_uri(spark, scratch):
    root = "file://" + os.path.join(scratch, "lake")
    rep = _report(load.load_months(spark, _raws(spark), listing(spark, [(2024, 1)]), root, first=(2024, 1), last=(2024, 1)))
    assert rep[(2024, 1)].rows_written == 11
    assert scan_lake(spark, root).count() == 11
    assert {(r.year, r.month): r.rows for r in load.stored_month_rows(spark, root).collect()} == {(2024, 1): 11}


def test_csv_types_are_inferred_without_a_schema(spark, scratch):
    from farelake.sources.csv import read_csv_table

    rows = [(264, "Unknown", None, None), (1, "EWR", "Newark Airport", "EWR")]
    path = os.path.join(scratch, "zones_csv")
    spark.createDataFrame(rows, contract.ZONES_SCHEMA).coalesce(1).write.option("header", True).csv(path)
    inferred = read_csv_table(spark, path)
    assert dict(inferred.dtypes) == {"LocationID": "int", "Borough": "string", "Zone": "string", "service_zone": "string"}
    assert sorted(r.LocationID for r in inferred.collect()) == [1, 264]


def test_restart_plan_skips_what_the_loader_finished(spark, scratch):
    root = os.path.join(scratch, "lake")
    load.load_months(spark, _raws(spark), listing(spark, [(2024, 1), (2024, 2)]), root, first=(2024, 1), last=(2024, 2))

    def actions():
        found = list_storage(spark, scratch, empty_glob="").unionByName(listing(spark, [(2024, 1), (2024, 2)]))
        return [r.action for r in load.restart_plan(spark, found, first=(2024, 1), last=(2024, 2)).collect()]

    assert actions() == ["skip", "skip"]
    # An empty record is what a load leaves that stops while it writes the month.
    storage.write_text(spark, load.finished_path(root, 2024, 2), "")
    assert actions() == ["skip", "load"]
    again = load.load_months(
        spark, _raws(spark), listing(spark, [(2024, 1), (2024, 2)]), root, first=(2024, 1), last=(2024, 2)
    )
    assert [r.status for r in again.collect()] == ["skipped", "ok"]


def test_rebuild_keeps_the_other_months_in_the_report(spark, scratch):
    ls = listing(spark, [(2024, 1), (2024, 2)])
    load.load_months(spark, _raws(spark), ls, scratch, first=(2024, 1), last=(2024, 2))
    load.rebuild_month(spark, _raws(spark), ls, scratch, 2024, 1)
    assert [(r.month, r.status) for r in load.read_report(spark, scratch).collect()] == [(1, "ok"), (2, "ok")]


def test_loaded_month_with_unreadable_source_has_no_counts(spark, scratch):
    ls = listing(spark, [(2024, 1)])
    load.load_months(spark, _raws(spark), ls, scratch, first=(2024, 1), last=(2024, 1))
    row = load.load_months(
        spark, [], ls, scratch, first=(2024, 1), last=(2024, 1), known_failures={(2024, 1): "unreadable\nfooter"}
    ).first()
    assert (row.status, row.rows_read, row.rows_dropped, row.error) == ("failed", None, None, "unreadable\nfooter")
    assert load.read_report(spark, scratch).first().error == "unreadable\nfooter"


def test_all_months_of_the_rows_are_loaded_or_the_load_raises(spark, scratch):
    later = trip(source_file="yellow_tripdata_2031-02.parquet", pickup=T(2031, 2, 3))
    load.load_all_months(spark, [frame(spark, [later])], os.path.join(scratch, "good"))
    assert scan_lake(spark, os.path.join(scratch, "good")).count() == 1
    bad = trip(source_file=JAN, pickup=T(2024, 1, 3), passengers=2**40)
    with pytest.raises(RuntimeError, match="2024-01"):
        load.load_all_months(spark, [frame(spark, [later, bad])], os.path.join(scratch, "bad"))


def test_a_half_written_lake_of_another_loader_is_completed(spark, scratch):
    """January is whole under its final name; February has a leftover and some rows of a stopped write."""
    whole = conform_all(_raws(spark))
    for month, name in ((1, "trips.parquet"), (2, "trips.tmp"), (2, "part-0.parquet")):
        folder = os.path.join(scratch, "trips", "year=2024", f"month={month}")
        os.makedirs(folder, exist_ok=True)
        rows = whole.filter(F.col("month") == month).drop("year", "month").toPandas()
        (rows if month == 1 else rows.head(2)).to_parquet(os.path.join(folder, name), coerce_timestamps="us")
    old = _mtimes(scratch)
    months = listing(spark, [(2024, 1), (2024, 2)])
    for status in ("ok", "skipped"):
        report = _report(load.load_months(spark, _raws(spark), months, scratch, first=(2024, 1), last=(2024, 3)))
        assert [report[2024, m].status for m in (1, 2, 3)] == ["skipped", status, "missing_source"]
        assert [report[2024, m].rows_written for m in (1, 2)] == [11, 5]
        assert sorted(map(str, scan_lake(spark, scratch).collect())) == sorted(map(str, whole.collect()))
    new = _mtimes(scratch)
    assert [path for path in old if new.get(path) == old[path]] == [os.path.join(scratch, "trips/year=2024/month=1/trips.parquet")]


def test_files_of_a_month_cover_disjoint_times(spark, scratch):
    """Also where a task writes several slices of a month."""
    rows = spark.range(3_000).select(
        *[(F.expr("timestamp_ntz'2024-02-01' + make_interval(0, 0, 0, 0, 0, 0, id * 1600)") if f.name == contract.SORT_COLUMN
           else F.lit(2) if f.name == "month" else F.lit(2024) if f.name == "year"
           else F.lit(None)).cast(f.dataType).alias(f.name) for f in contract.TRIPS_SCHEMA.fields]
    ).filter(f"{contract.SORT_COLUMN} < timestamp_ntz'2024-03-01'")
    count = rows.count()
    load.write_months(rows, scratch, {(2024, 2): count}, rows_per_file=count // 40)
    written = spark.read.parquet(os.path.join(scratch, "trips")).groupBy(F.input_file_name().alias("file"))
    spans = written.agg(F.min(contract.SORT_COLUMN).alias("low"), F.max(contract.SORT_COLUMN).alias("high"), F.count("*").alias("rows")).orderBy("low").collect()
    assert len(spans) > 20 and sum(r.rows for r in spans) == count and max(r.rows for r in spans) <= count // 20
    assert all(a.high < b.low for a, b in zip(spans, spans[1:], strict=False))


def test_writers_share_months_by_rows(spark):
    """Small months share a writer, and a split month does not wait behind them."""
    months = {(2023, 12): 10, (2024, 1): 80, (2024, 2): 10}
    times = spark.createDataFrame([("2023-12-05", 2023, 12), ("2024-01-01", 2024, 1), ("2024-01-31 23:00:00", 2024, 1), ("2024-02-29", 2024, 2)], "t string, year int, month int")
    task = load._writer(months, 20, 5)
    assert [r[0] for r in times.withColumn(contract.SORT_COLUMN, F.col("t").cast("timestamp_ntz")).orderBy("t").select(task).collect()] == [0, 0, 3, 4]


def test_counting_landed_rows_does_not_sort_them(spark, capsys):
    """A sort would hold every landed row of a file in one task's memory."""
    # A passenger count too large for INT, made up for the test.
    rows = [trip(source_file=JAN), trip(source_file=JAN), trip(source_file=JAN, passengers=2**40)]
    counts = load._file_counts(frame(spark, rows), [JAN])
    counts.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Sort" not in plan
    assert sorted((r.rows, r.unfit) for r in counts.collect()) == [(1, "passenger_count"), (2, None)]
