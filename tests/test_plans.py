"""Physical plans over the lake: pruned columns and folders, broadcast zone joins."""

from __future__ import annotations

import pytest

from farelake import jobs
from farelake.operators.quality import valid_trips
from farelake.plans import analytics
from farelake.sources.lake import read_zones, scan_lake


@pytest.fixture(scope="module")
def lake(spark, sf01):
    return jobs.lake_root(spark, sf01)


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_trips_by_year_reads_only_the_flag(spark, lake, capsys):
    plan = _plan(analytics.trips_by_year(valid_trips(scan_lake(spark, lake))), capsys)
    assert "ReadSchema: struct<is_suspect:boolean>" in plan
    assert "PushedFilters: [IsNotNull(is_suspect), Not(EqualTo(is_suspect,true))]" in plan


def test_revenue_reads_flag_and_total(spark, lake, capsys):
    plan = _plan(analytics.revenue_by_year(valid_trips(scan_lake(spark, lake))), capsys)
    assert "ReadSchema: struct<total_amount:double,is_suspect:boolean>" in plan


def test_one_month_prunes_folders(spark, lake, capsys):
    plan = _plan(analytics.trips_in_month(valid_trips(scan_lake(spark, lake)), 2024, 1), capsys)
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan and "= 2024)" in plan
    assert "(month#" in plan and "= 1)" in plan


def test_three_months_prune_to_the_chosen_years(spark, lake, capsys):
    plan = _plan(analytics.month_across_years(valid_trips(scan_lake(spark, lake))), capsys)
    assert "year#" in plan and "IN (2019,2020,2025)" in plan


def test_zone_join_is_broadcast(spark, lake, capsys):
    trips = valid_trips(scan_lake(spark, lake))
    plan = _plan(analytics.top_pickup_zones(trips, read_zones(spark, lake)), capsys)
    assert "BroadcastHashJoin" in plan
    assert "TakeOrderedAndProject" in plan


def test_load_input_joins_file_months_by_broadcast(spark, sf01, capsys):
    from farelake import contract
    from farelake.operators.conform import conform
    from farelake.plans.load import _writer, file_name_of

    raw = spark.read.parquet(f"{sf01}/trip_records_b.parquet")
    files = spark.createDataFrame([(file_name_of(2024, m), 2024, m) for m in range(1, 13)],
                                  "source_file string, year int, month int")
    sliced = conform(raw, files).repartitionById(12, _writer({(2024, m): 10 for m in range(1, 13)}, 4, 12))
    plan = _plan(sliced.sortWithinPartitions("year", "month", contract.SORT_COLUMN), capsys)
    assert "BroadcastHashJoin" in plan and "year(cast(tpep_pickup_datetime" in plan
    assert plan.count("Exchange (") - plan.count("BroadcastExchange (") == 1
