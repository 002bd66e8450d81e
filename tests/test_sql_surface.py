"""Bounded results, JSON records and ad-hoc SQL over the lake views."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import AnalysisException, ParseException

from farelake import jobs
from farelake.operators.bounded import bounded_result, json_records
from farelake.plans import load, views
from tests.rows import T, frame, listing, trip


@pytest.mark.parametrize("n,rows,truncated", [(10_000, 10_000, False), (10_001, 10_000, True), (0, 0, None)])
def test_bounded_result_cap_edges(spark, n, rows, truncated):
    out = bounded_result(spark.range(n), 10_000).collect()
    assert len(out) == rows
    if rows:
        assert {r.truncated for r in out} == {truncated}


def test_bounded_result_is_a_sub_multiset(spark):
    df = spark.createDataFrame([(i % 3,) for i in range(50)], "k int")
    out = bounded_result(df, 7).collect()
    assert len(out) == 7 and all(r.truncated for r in out) and all(0 <= r.k < 3 for r in out)


def test_json_records_keep_nulls_text_and_timestamps(spark):
    # Made-up names with non-ASCII text for the test.
    df = spark.createDataFrame(
        [("São Paulo Ávila", None, 3, T(2024, 1, 2, 3, 4, 5))], "borough string, zone string, trips bigint, ts timestamp_ntz"
    )
    rec = json_records(df).collect()[0].record
    assert "São Paulo Ávila" in rec
    obj = json.loads(rec)
    assert list(obj) == ["borough", "zone", "trips", "ts"]
    assert obj["zone"] is None and obj["trips"] == 3 and obj["ts"].startswith("2024-01-02 03:04:05")


def test_json_records_reject_duplicate_names(spark):
    df = spark.sql("SELECT 1 AS a, 2 AS a")
    with pytest.raises(ValueError):
        json_records(df)


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("views-lake"))
    rows = [trip(pickup=T(2024, 1, 1 + i % 28, 9)) for i in range(30)] + [trip(distance=0.0)]
    zones = spark.createDataFrame([(161, "Manhattan", "Midtown Center", "Yellow Zone")],
                                  "LocationID int, Borough string, Zone string, service_zone string")
    load.load_months(spark, [frame(spark, rows)], listing(spark, [(2024, 1)]), root, zones=zones,
                     first=(2024, 1), last=(2024, 1))
    return root


def test_views_report_rows(spark, lake):
    counts = {r.view_name: r.row_count for r in views.register_views(spark, lake).collect()}
    assert counts == {"trips": 31, "valid_trips": 30, "zones": 1}


def test_adhoc_sql_bounds_and_errors(spark, lake):
    views.register_views(spark, lake)
    out = views.adhoc_sql(spark, "SELECT * FROM trips WHERE year = 2024 AND month = 1", cap=10).collect()
    assert len(out) == 10 and out[0].truncated is True
    one = views.adhoc_sql(spark, "SELECT count(*) AS n FROM valid_trips").collect()
    assert one[0].n == 30 and one[0].truncated is False
    with pytest.raises(ParseException):
        views.adhoc_sql(spark, "SELEC * FROM trips")
    with pytest.raises(AnalysisException):
        views.adhoc_sql(spark, "SELECT * FROM no_such_table")


def test_views_see_new_data_after_registering_again(spark, lake, tmp_path):
    root = str(tmp_path / "lake")
    load.load_months(spark, [frame(spark, [trip()])], listing(spark, [(2024, 1)]), root, first=(2024, 1), last=(2024, 2))
    assert views.register_views(spark, root).filter("view_name = 'trips'").collect()[0].row_count == 1
    more = [frame(spark, [trip(), trip(source_file="yellow_tripdata_2024-02.parquet", pickup=T(2024, 2, 2))])]
    load.load_months(spark, more, listing(spark, [(2024, 1), (2024, 2)]), root, first=(2024, 1), last=(2024, 2))
    assert views.register_views(spark, root).filter("view_name = 'trips'").collect()[0].row_count == 2


def test_statement_without_result_gives_zero_rows(spark, lake):
    views.register_views(spark, lake)
    out = views.adhoc_sql(spark, "CREATE OR REPLACE TEMP VIEW recent AS SELECT * FROM trips WHERE month = 1")
    assert out.collect() == [] and "truncated" in out.columns
    assert views.adhoc_sql(spark, "SELECT count(*) AS n FROM recent").collect()[0].n == 31


def test_command_line_lists_every_job():
    from farelake.__main__ import _job_names

    names = _job_names()
    assert "revenue_by_year" in names and "monthly_lake_load" in names
    assert "lake_root" not in names and "build_lake" not in names


def test_command_line_runs_a_job_and_sql(spark, capsys):
    from farelake.__main__ import main
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    assert main(["run", "zone_preview", folder, "--json", "--rows", "3"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == 3 and all(json.loads(x)["LocationID"] for x in lines)
    assert main(["run", "top_pickup_zones", folder, "--json", "--set", "year=2023", "--set", "month=7", "--set", "k=2"]) == 0
    found = [json.loads(x) for x in capsys.readouterr().out.strip().splitlines()]
    want = jobs.top_pickup_zones(spark, folder, 2023, 7, 2).collect()
    assert len(want) == 2 and found == [r.asDict() for r in want]
    with pytest.raises(SystemExit):
        main(["run", "trips_by_year", folder, "--set", "month=7"])
    assert main(["sql", folder, "SELECT count(*) AS n FROM zones"]) == 0
    assert "265" in capsys.readouterr().out
