"""Changed quality limits: counts, stops at any point, and later loads. Trips are made up for the tests."""

import itertools

import pytest

from farelake import storage
from farelake.operators.conform import conform_all, flag_suspect
from farelake.plans import limits, load
from farelake.sources.lake import month_versions, quality_limits, scan_lake
from tests.rows import T, frame, trip

DISTANCES = [None, -1.0, 0.0, 0.5, 29.9, 30.0, 30.1, 100.0, 100.1]
TOTALS = [None, -5.0, 20.0, 1000.0, 1000.5, 2000.0, 2000.5]


def landed(spark, months=(1, 2, 3)):
    rows = [
        trip(f"yellow_tripdata_2024-{m:02d}.parquet", T(2024, m, 1 + i % 28, i % 24), distance=distance, total=total)
        for m in months
        for i, (distance, total) in enumerate(itertools.product(DISTANCES, TOTALS))
    ]
    calm = [trip("yellow_tripdata_2024-04.parquet", T(2024, 4, day, 9)) for day in (9, 3, 3)]
    return [frame(spark, rows + rows[:5] + calm)]


def content(df):
    return sorted(map(str, df.collect()))


def flagged(spark, distance, total):
    trips = conform_all(landed(spark))
    return content(flag_suspect(trips.drop("is_suspect"), distance, total).select(*trips.columns))


@pytest.fixture()
def lake(spark, scratch):
    load.load_all_months(spark, landed(spark), scratch)
    return scratch


def test_new_limits_are_stored_and_counted(spark, lake):
    before = {(r.year, r.month): 0 for r in scan_lake(spark, lake).select("year", "month").distinct().collect()}
    old = month_versions(spark, lake)
    report = limits.change_quality_limits(spark, lake, 30.0, 2000.0).collect()
    assert content(scan_lake(spark, lake)) == flagged(spark, 30.0, 2000.0)
    assert {(r.year, r.month) for r in report} == set(before)
    for r in report:
        assert r.suspect_after == r.suspect_before + r.newly_suspect - r.no_longer_suspect
    # The first five trips occur twice.
    january = report[0]
    over = [*itertools.product(DISTANCES, TOTALS), *((None, t) for t in TOTALS[:5])]
    was, now = (
        [(d is not None and (d <= 0 or d > miles)) or (t is not None and t > usd) for d, t in over]
        for miles, usd in ((100, 1000), (30, 2000))
    )
    assert tuple(january) == (
        2024, 1, len(over), sum(was), sum(now),
        sum(n and not w for w, n in zip(was, now, strict=True)), sum(w and not n for w, n in zip(was, now, strict=True)),
    )
    new = month_versions(spark, lake)
    assert [month for month in new if new[month] == old[month]] == [(2024, 4)]


def test_unchanged_limits_change_nothing(spark, lake):
    old = month_versions(spark, lake)
    report = limits.change_quality_limits(spark, lake, 100.0, 1000.0).collect()
    assert month_versions(spark, lake) == old
    assert not any(r.newly_suspect or r.no_longer_suspect for r in report)


def test_months_stay_sorted_by_pickup(spark, lake):
    limits.change_quality_limits(spark, lake, 30.0, 2000.0)
    for month in (1, 2, 3):
        files = spark.read.parquet(f"{lake}/trips/year=2024/month={month}").inputFiles()
        for file in files:
            pickups = [r[0] for r in spark.read.parquet(file).select("tpep_pickup_datetime").coalesce(1).collect()]
            assert pickups == sorted(pickups)


def test_changed_months_are_dealt_to_tasks_by_rows(spark, lake):
    """One task reads all three months here, but no task has to sort all of them."""
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        limits.change_quality_limits(spark, lake, 30.0, 2000.0)
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    files = [file for file in scan_lake(spark, lake).inputFiles() if "/month=4/" not in file]
    tasks = {file.rsplit("/", 1)[1][: len("part-00000")] for file in files}
    assert len(tasks) == len(files) == 3


class Stopped(Exception):
    pass


@pytest.mark.parametrize("step", range(9))
def test_a_rerun_completes_a_stopped_change(spark, lake, monkeypatch, step):
    """Stop before each journal entry in turn; one month is copied and replaced at a time."""
    whole, write, entries = scan_lake(spark, lake).count(), storage.write_text, itertools.count()

    def stopping(session, path, text):
        if next(entries) == step:
            raise Stopped
        write(session, path, text)

    monkeypatch.setattr(storage, "write_text", stopping)
    try:
        limits.change_quality_limits(spark, lake, 30.0, 2000.0, months_at_once=1)
    except Stopped:
        pass
    monkeypatch.setattr(storage, "write_text", write)
    assert scan_lake(spark, lake).count() == whole
    report = limits.change_quality_limits(spark, lake, 30.0, 2000.0).collect()
    assert content(scan_lake(spark, lake)) == flagged(spark, 30.0, 2000.0)
    # The report covers the whole change. Step 8 is never reached, so nothing was left to change.
    assert all(bool(r.newly_suspect) == (step < 8) for r in report[:3])


def test_a_month_lost_while_it_was_replaced_comes_back(spark, lake, monkeypatch):
    write = limits._write

    def losing(trips, path):
        if path.endswith("/trips"):
            write(trips.filter("day(tpep_pickup_datetime) < 3"), path)
            raise Stopped
        write(trips, path)

    monkeypatch.setattr(limits, "_write", losing)
    with pytest.raises(Stopped):
        limits.change_quality_limits(spark, lake, 30.0, 2000.0)
    monkeypatch.setattr(limits, "_write", write)
    # Another change first completes the stopped one.
    limits.change_quality_limits(spark, lake, 50.0, 1500.0)
    assert content(scan_lake(spark, lake)) == flagged(spark, 50.0, 1500.0)


def test_later_loads_use_the_new_limits(spark, lake):
    limits.change_quality_limits(spark, lake, 30.0, 2000.0)
    assert quality_limits(spark, lake) == (30.0, 2000.0)
    more = [trip("yellow_tripdata_2024-05.parquet", T(2024, 5, 2, 9), distance=d) for d in (30.0, 31.0)]
    load.load_all_months(spark, [frame(spark, more)], lake)
    found = scan_lake(spark, lake).filter("month = 5").orderBy("trip_distance").collect()
    assert [r.is_suspect for r in found] == [False, True]
