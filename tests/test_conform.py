"""Conform rules on edge rows: month window, flag logic, types, back-filled columns."""

from __future__ import annotations

import datetime as dt

import pytest

from farelake import contract
from farelake.operators.conform import MissingColumnsError, conform, conform_all
from farelake.operators.quality import valid_trips
from tests.rows import T, frame, trip


def _one(spark, row, era="b"):
    out = conform(frame(spark, [row], era)).collect()
    return out[0] if out else None


@pytest.mark.parametrize(
    "pickup",
    [T(2024, 1, 1, 0, 0, 0), dt.datetime(2024, 1, 31, 23, 59, 59, 999999)],
)
def test_month_edges_are_kept(spark, pickup):
    r = _one(spark, trip(pickup=pickup))
    assert r is not None and r.is_suspect is False and (r.year, r.month) == (2024, 1)


@pytest.mark.parametrize("pickup", [T(2024, 2, 1, 0, 0, 0), T(2002, 12, 31, 22, 59, 39), None])
def test_outside_month_and_null_pickup_are_dropped(spark, pickup):
    assert _one(spark, trip(pickup=pickup)) is None


def test_month_comes_from_the_file_name_not_the_data(spark):
    # A March pickup in the February file is dropped, never moved to March.
    assert _one(spark, trip(source_file="yellow_tripdata_2024-02.parquet", pickup=T(2024, 3, 1, 8))) is None


@pytest.mark.parametrize(
    "distance,total,flag",
    [
        (0.0, 20.0, True),
        (-1.0, 20.0, True),
        (100.01, 20.0, True),
        (100.0, 20.0, False),
        (2.0, 1000.0, False),
        (2.0, 1000.01, True),
        (2.0, -900.0, False),
        (None, 20.0, None),
        (2.0, None, None),
        (None, 5000.0, True),
    ],
)
def test_suspect_flag_three_valued(spark, distance, total, flag):
    r = _one(spark, trip(distance=distance, total=total))
    assert r.is_suspect is flag


def test_dropoff_oddities_are_kept(spark):
    later = _one(spark, trip(dropoff=T(2024, 2, 3)))
    before = _one(spark, trip(dropoff=T(2024, 1, 15, 11)))
    assert later.is_suspect is False and before.is_suspect is False


def test_zero_passengers_become_null_and_flex_fare_nulls_survive(spark):
    r = _one(spark, trip(passengers=0))
    assert r.passenger_count is None and r.is_suspect is False
    flex = _one(spark, trip(payment=0, passengers=None, ratecode=None, congestion=None, airport=None))
    assert flex.payment_type == 0 and flex.ratecode_id is None and flex.airport_fee is None


def test_doubles_round_half_to_even_and_era_a_types(spark):
    rows = [trip(era="a", passengers=p) for p in (2.5, 3.5, 2.7)]
    out = conform(frame(spark, rows, "a")).select("passenger_count").collect()
    assert sorted(r.passenger_count for r in out) == [2, 3, 4]


def test_special_and_unknown_zones_are_kept(spark):
    rows = [trip(pu=z) for z in (264, 265, 999)]
    assert sorted(r.pu_location_id for r in conform(frame(spark, rows)).collect()) == [264, 265, 999]


def test_repeated_rows_stay_repeated(spark):
    out = conform(frame(spark, [trip(), trip()])).collect()
    assert len(out) == 2


def test_three_eras_give_one_schema_and_null_fee_before_2025(spark):
    a = frame(spark, [trip(era="a", source_file="yellow_tripdata_2019-05.parquet", pickup=T(2019, 5, 2))], "a")
    b = frame(spark, [trip()], "b")
    c = frame(spark, [trip(era="c", source_file="yellow_tripdata_2025-03.parquet", pickup=T(2025, 3, 2), cbd=0.75)], "c")
    out = conform_all([a, b, c])
    assert out.schema == contract.TRIPS_SCHEMA
    fees = {(r.year, r.cbd_congestion_fee) for r in out.collect()}
    assert fees == {(2019, None), (2024, None), (2025, 0.75)}


def test_int32_airport_fee_is_unified(spark):
    df = frame(spark, [trip(era="a", source_file="yellow_tripdata_2019-05.parquet", pickup=T(2019, 5, 2))], "a")
    df = df.withColumn("airport_fee", df["airport_fee"].cast("int"))
    r = conform(df).collect()[0]
    assert r.airport_fee == 0.0


def test_missing_required_column_fails(spark):
    df = frame(spark, [trip()]).drop("total_amount")
    with pytest.raises(MissingColumnsError):
        conform(df)


def test_valid_view_excludes_true_and_null_flags(spark):
    rows = [trip(), trip(distance=0.0), trip(distance=None)]
    assert valid_trips(conform(frame(spark, rows))).count() == 1


def test_file_table_and_row_parsing_agree(spark):
    rows = [trip(), trip(source_file="yellow_tripdata_2024-02.parquet", pickup=T(2024, 2, 5)),
            trip(source_file="not_a_landed_file.parquet")]
    raw = frame(spark, rows)
    table = spark.createDataFrame(
        [("yellow_tripdata_2024-01.parquet", 2024, 1), ("yellow_tripdata_2024-02.parquet", 2024, 2)],
        "source_file string, year int, month int",
    )
    assert sorted(conform(raw, table).collect()) == sorted(conform(raw).collect())


def test_thresholds_are_parameters(spark):
    raw = frame(spark, [trip(distance=60.0, total=20.0)])
    assert conform(raw).collect()[0].is_suspect is False
    assert conform(raw, max_distance=50.0).collect()[0].is_suspect is True


def test_raw_profiles_keep_codes_as_bigint(spark):
    from farelake.plans.profile import negatives_by_payment_type, nulls_by_payment_type

    b = frame(spark, [trip(payment=4, total=-5.0)])
    a = frame(spark, [trip(era="a", source_file="yellow_tripdata_2019-05.parquet", pickup=T(2019, 5, 2), total=-2.0,
                           payment=3)], "a")
    a = a.withColumn("payment_type", a["payment_type"].cast("double"))
    nulls = nulls_by_payment_type([a, b])
    assert dict(nulls.dtypes)["payment_type"] == "bigint"
    assert sorted((r.payment_type, r.n) for r in nulls.collect()) == [(3, 1), (4, 1)]
    neg = {r.payment_type: r.min_total for r in negatives_by_payment_type([a, b]).collect()}
    assert neg == {3: -2.0, 4: -5.0}


def test_duplicate_audit_with_a_hot_row(spark):
    from farelake.plans.profile import duplicate_trip_audit

    hot = trip(distance=None, passengers=None)
    rows = [hot] * 20 + [trip(pu=i) for i in range(40)]
    other = [trip(source_file="yellow_tripdata_2024-02.parquet", pickup=T(2024, 2, 2))] * 2
    got = {r.source_file: r for r in duplicate_trip_audit([frame(spark, rows + other)]).collect()}
    jan = got["yellow_tripdata_2024-01.parquet"]
    assert (jan.rows, jan.distinct_rows, jan.repeated_rows, jan.max_copies) == (60, 41, 19, 20)
    feb = got["yellow_tripdata_2024-02.parquet"]
    assert (feb.rows, feb.distinct_rows, feb.repeated_rows, feb.max_copies) == (2, 1, 1, 2)
