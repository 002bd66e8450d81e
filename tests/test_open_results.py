"""Queries without one fixed answer, checked against exact brute-force results.

Approximate quantiles must return a value of the group whose rank is within
1% of the group's rows from the exact rank; distinct estimates must be within
5% of the exact count; samples and bounded slices must be sub-multisets of the
rows they come from.
"""

from __future__ import annotations

import json
import math
from collections import Counter

import pytest

from farelake import jobs
from farelake.operators.conform import VALID_TRIPS_SQL, CONFORMED_TRIPS_SQL


def _rank_ok(value, values: list[float], q: float) -> bool:
    ordered = sorted(values)
    n = len(ordered)
    target = max(1, math.ceil(q * n))
    ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_trip_duration_quantiles_ranks(spark, duck, sf01):
    got = {r.year: r for r in jobs.trip_duration_quantiles(spark, sf01).collect()}
    rows = duck.sql(VALID_TRIPS_SQL).fetchall()
    cols = [d[0] for d in duck.sql(VALID_TRIPS_SQL).description]
    pu, do, yr = cols.index("tpep_pickup_datetime"), cols.index("tpep_dropoff_datetime"), cols.index("year")
    by_year: dict[int, list[float]] = {}
    for r in rows:
        if r[do] is not None:
            by_year.setdefault(r[yr], []).append((r[do] - r[pu]).total_seconds() / 60.0)
    assert set(got) == set(by_year)
    for year, values in by_year.items():
        g = got[year]
        assert g.trips == len(values)
        for q, v in ((0.5, g.p50_min), (0.9, g.p90_min), (0.99, g.p99_min)):
            assert _rank_ok(v, values, q), (year, q, v)


def test_fare_quantiles_ranks(spark, duck, sf01):
    got = {(r.year, r.payment_type): r for r in jobs.fare_quantiles_by_year(spark, sf01).collect()}
    exact = duck.sql(
        "WITH v AS (" + VALID_TRIPS_SQL + ") SELECT year, payment_type, list(fare_amount) FROM v "
        "WHERE fare_amount IS NOT NULL GROUP BY ALL"
    ).fetchall()
    assert set(got) == {(y, p) for y, p, _ in exact}
    for y, p, values in exact:
        g = got[(y, p)]
        assert g.trips == len(values)
        for q, v in ((0.25, g.q25), (0.5, g.q50), (0.75, g.q75), (0.95, g.q95)):
            assert _rank_ok(v, values, q), (y, p, q, v)


def test_distinct_zone_pairs_within_five_percent(spark, duck, sf01):
    got = {(r.year, r.month): r for r in jobs.distinct_zone_pairs_by_month(spark, sf01).collect()}
    exact = duck.sql(
        "WITH v AS (" + VALID_TRIPS_SQL + ") SELECT year, month, count(*), "
        "count(DISTINCT (pu_location_id, do_location_id)) FILTER (WHERE pu_location_id IS NOT NULL "
        "AND do_location_id IS NOT NULL) FROM v GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(exact)
    for y, m, trips, pairs in exact:
        g = got[(y, m)]
        assert g.trips == trips
        assert abs(g.approx_pairs - pairs) <= 0.05 * pairs


def test_column_summary_exact_and_approximate_parts(spark, duck, sf01):
    got = {r.column_name: r for r in jobs.column_summary(spark, sf01).collect()}
    rel = duck.sql(CONFORMED_TRIPS_SQL)
    cols = [d[0] for d in rel.description]
    assert list(got) == cols
    rows = rel.fetchall()
    n = len(rows)
    for i, name in enumerate(cols):
        g = got[name]
        values = [r[i] for r in rows if r[i] is not None]
        assert g.row_count == n
        assert g.null_pct == pytest.approx(round(100 * (n - len(values)) / n, 2), abs=1e-9)
        distinct = len(set(values))
        assert abs(g.approx_unique - distinct) <= 0.05 * distinct
        if not values:
            assert g.min_value is None and g.max_value is None
            continue
        lo, hi = min(values), max(values)
        if isinstance(lo, bool):
            assert (g.min_value, g.max_value) == (str(lo).lower(), str(hi).lower())
        elif hasattr(lo, "strftime"):
            assert (g.min_value, g.max_value) == (lo.strftime("%Y-%m-%d %H:%M:%S"), hi.strftime("%Y-%m-%d %H:%M:%S"))
        else:
            assert (float(g.min_value), float(g.max_value)) == (float(lo), float(hi))
        if isinstance(lo, (int, float)) and not isinstance(lo, bool):
            mean = sum(values) / len(values)
            assert g.avg_value == pytest.approx(mean, rel=1e-6)
            if len(values) > 1:
                var = sum((v - mean) ** 2 for v in values) / (len(values) - 1)
                assert g.std_value == pytest.approx(math.sqrt(var), rel=1e-6, abs=1e-9)
            for q, v in ((0.25, g.q25), (0.5, g.q50), (0.75, g.q75)):
                assert _rank_ok(v, [float(x) for x in values], q), (name, q, v)
        else:
            assert g.avg_value is None and g.q50 is None


def test_suspect_sample_is_a_flagged_sub_multiset(spark, duck, sf01):
    got = [(r.trip_distance, r.total_amount) for r in jobs.suspect_sample(spark, sf01).collect()]
    flagged = duck.sql(
        "WITH c AS (" + CONFORMED_TRIPS_SQL + ") SELECT trip_distance, total_amount FROM c "
        "WHERE year = 2024 AND month = 1 AND is_suspect"
    ).fetchall()
    assert len(got) == min(20, len(flagged))
    assert not (Counter(got) - Counter(flagged))
    for d, t in got:
        assert (d is not None and (d <= 0 or d > 100)) or (t is not None and t > 1000)


def test_month_slice_is_a_bounded_sub_multiset(spark, duck, sf01):
    df = jobs.month_slice_bounded(spark, sf01)
    got = df.collect()
    month = duck.sql("WITH c AS (" + CONFORMED_TRIPS_SQL + ") SELECT * FROM c WHERE year = 2024 AND month = 1").fetchall()
    assert len(got) == min(10_000, len(month))
    assert {r.truncated for r in got} <= {len(month) > 10_000}
    rows = Counter(tuple(r)[:-1] for r in got)
    assert not (rows - Counter(month))


def test_json_records_match_their_rows(spark, sf01):
    records = [json.loads(r.record) for r in jobs.result_json_records(spark, sf01).collect()]
    rows = [r.asDict() for r in jobs.top_pickup_zones(spark, sf01).collect()]
    assert sorted(records, key=json.dumps) == sorted(rows, key=json.dumps)
