"""Analytical queries over the trips table, the valid view and the zones.

Every function takes DataFrames and returns a DataFrame; none collects.
Filters on ``year`` and ``month`` are partition filters, so over a lake scan
only the touched folders are read, and only the columns a query names reach
the Parquet reader. Zone joins are inner equi-joins to a 265-row dimension;
Spark broadcasts it because its size is below the broadcast threshold, and
falls back to a shuffle join if it ever is not. All aggregates are partial
(map-side) first, so a hot pickup zone adds no skew to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from farelake import contract
from farelake.functions import exact_mean, exact_sum, pct, round_double, round_exact
from farelake.operators.conform import TRIPS_CTE_SQL as _CTE
from farelake.operators.quality import partition_slice, suspect_trips

_HLL_LGK = 14  # HLL sketch size: 2^14 buckets, about 0.8% relative error


def _count() -> Column:
    return F.count(F.lit(1))


def _duration_micros() -> Column:
    return F.timestamp_diff("MICROSECOND", F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"))


def _pickup_zone(valid: DataFrame, zones: DataFrame, how: str = "inner") -> DataFrame:
    z = zones.select(
        F.col("LocationID").alias("_zone_id"),
        F.col("Borough").alias("_borough"),
        F.col("Zone").alias("_zone"),
    )
    return valid.join(z, valid["pu_location_id"] == z["_zone_id"], how)


# ---------------------------------------------------------------- demand


def revenue_by_year(valid: DataFrame) -> DataFrame:
    """Trips and revenue in millions of dollars (1 decimal) per year."""
    return (
        valid.groupBy("year")
        .agg(_count().alias("trips"), exact_sum("total_amount").alias("_rev"))
        .select(
            "year",
            "trips",
            round_exact(F.col("_rev") / F.lit(1_000_000), 1).alias("revenue_musd"),
        )
        .orderBy("year")
    )


def trips_by_year(valid: DataFrame) -> DataFrame:
    """Valid trips per year; reads only the flag and the partition columns."""
    return valid.groupBy("year").agg(_count().alias("trips")).orderBy("year")


def trips_by_month(valid: DataFrame) -> DataFrame:
    """Monthly series in calendar order; months without trips are absent."""
    return valid.groupBy("year", "month").agg(_count().alias("trips")).orderBy("year", "month")


def trips_in_month(valid: DataFrame, year: int = 2024, month: int = 1) -> DataFrame:
    """Valid trips of one month: always exactly one row, 0 when empty."""
    return partition_slice(valid, year, month).agg(_count().alias("trips"))


def month_across_years(valid: DataFrame, month: int = 4, years: tuple[int, ...] = (2019, 2020, 2025)) -> DataFrame:
    """One calendar month across chosen years: trips, mean miles, mean total."""
    return (
        partition_slice(valid, list(years), month)
        .groupBy("year")
        .agg(
            _count().alias("trips"),
            round_exact(exact_mean("trip_distance"), 2).alias("avg_miles"),
            round_exact(exact_mean("total_amount"), 2).alias("avg_total_usd"),
        )
        .orderBy("year")
    )


def weekday_hour_demand(valid: DataFrame, year: int = 2025, month: int = 3) -> DataFrame:
    """Pickups by weekday (0 = Sunday) and hour of the stored wall-clock time."""
    ts = F.col("tpep_pickup_datetime")
    return (
        partition_slice(valid, year, month)
        .groupBy((F.dayofweek(ts) - 1).alias("day_of_week"), F.hour(ts).alias("hour"))
        .agg(_count().alias("trips"))
        .select(F.col("day_of_week").cast("int"), F.col("hour").cast("int"), "trips")
        .orderBy("day_of_week", "hour")
    )


def trips_by_hour(valid: DataFrame, year: int = 2020, month: int = 4) -> DataFrame:
    """Pickups by hour of day in one month."""
    return (
        partition_slice(valid, year, month)
        .groupBy(F.hour("tpep_pickup_datetime").cast("int").alias("hour"))
        .agg(_count().alias("trips"))
        .orderBy("hour")
    )


def daily_trips_rolling_week(valid: DataFrame) -> DataFrame:
    """Trips per pickup day and the trailing seven-day average.

    Days without trips count as 0: the window is a range of day numbers, so a
    missing day simply adds nothing. It runs over the daily aggregate, at
    most one row per calendar day however many trips there are.
    """
    daily = valid.groupBy(F.to_date("tpep_pickup_datetime").alias("day")).agg(_count().alias("trips"))
    week = Window.orderBy(F.unix_date(F.col("day"))).rangeBetween(-6, 0)
    return daily.select(
        "day",
        "trips",
        round_exact(F.sum("trips").over(week).cast(DecimalType(20, 0)) / F.lit(7), 2).alias("avg_7d"),
    ).orderBy("day")


def peak_active_trips(valid: DataFrame) -> DataFrame:
    """Per pickup day, the most trips under way at one moment, and the first such moment.

    Every trip counts up at its pickup and down at its dropoff. These steps are
    first added up per instant, then per hour, so the running total carried
    from hour to hour runs over one row per hour of the calendar, and each hour
    is swept on its own. A trip thus counts on every day it touches, however
    long it lasts, without a row for each of them.
    """
    rides = valid.filter("tpep_dropoff_datetime > tpep_pickup_datetime")
    steps = rides.select(F.inline(F.array(
        F.struct(F.col("tpep_pickup_datetime").alias("at"), F.lit(1).alias("step"), F.lit(1).alias("pickups")),
        F.struct(F.col("tpep_dropoff_datetime").alias("at"), F.lit(-1).alias("step"), F.lit(0).alias("pickups")),
    )))
    instants = steps.groupBy("at").agg(F.sum("step").alias("step"), F.sum("pickups").alias("pickups"))
    # Midnight counts too, with the trips that came over from the day before.
    midnights = rides.select(F.date_trunc("day", "tpep_pickup_datetime").cast("timestamp_ntz").alias("at")).distinct()
    instants = instants.unionByName(midnights.selectExpr("at", "0L AS step", "0L AS pickups"))
    instants = instants.withColumn("hour", F.date_trunc("hour", "at").cast("timestamp_ntz"))

    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = instants.groupBy("hour").agg(F.sum("step").alias("net")).select(
        "hour", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("carried")
    )
    # Steps of one instant count together: the range ends with its last row.
    so_far = Window.partitionBy("hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    swept = instants.withColumn("active", F.sum("step").over(so_far)).join(carried, "hour")
    active = F.col("active") + F.col("carried")
    return (
        swept.groupBy(F.to_date("at").alias("day"))
        .agg(
            F.sum("pickups").alias("trips"),
            F.max(active).alias("peak_trips"),
            F.min(F.struct((-active).alias("fewer"), "at"))["at"].alias("peak_at"),
        )
        .filter("trips > 0")
        .orderBy("day")
    )


def month_over_month_growth(valid: DataFrame) -> DataFrame:
    """Monthly trips against the previous month and the same month a year before.

    One aggregation; the comparisons are range windows over month numbers on
    the monthly aggregate (one row per calendar month), so a month without
    trips leaves its successor's comparison NULL.
    """
    monthly = valid.groupBy("year", "month").agg(_count().alias("trips"))
    idx = F.col("year") * 12 + F.col("month") - 1
    by_month = Window.orderBy(idx)

    def before(k: int) -> Column:
        return F.sum("trips").over(by_month.rangeBetween(-k, -k))

    def growth(now: Column, then: Column) -> Column:
        change = (now - then).cast(DecimalType(20, 0)) * F.lit(100)
        return round_exact(F.try_divide(change, then.cast(DecimalType(20, 0))), 1)

    with_prev = monthly.select(
        "year", "month", "trips", before(1).alias("prev_month_trips"), before(12).alias("prev_year_trips")
    )
    return with_prev.select(
        "year",
        "month",
        "trips",
        "prev_month_trips",
        growth(F.col("trips"), F.col("prev_month_trips")).alias("mom_pct"),
        "prev_year_trips",
        growth(F.col("trips"), F.col("prev_year_trips")).alias("yoy_pct"),
    ).orderBy("year", "month")


def zone_daily_pickups(valid: DataFrame) -> DataFrame:
    """Pickups, passengers and revenue per day and pickup zone over the whole lake."""
    return valid.groupBy(
        F.to_date("tpep_pickup_datetime").alias("day"), "pu_location_id"
    ).agg(
        _count().alias("trips"),
        F.sum("passenger_count").cast("bigint").alias("passengers"),
        round_exact(exact_sum("total_amount"), 2).alias("total_usd"),
    )


def monthly_zone_rollup(valid: DataFrame) -> DataFrame:
    """Trips, revenue and miles per month and pickup zone."""
    return valid.groupBy("year", "month", "pu_location_id").agg(
        _count().alias("trips"),
        round_exact(exact_sum("total_amount"), 2).alias("total_usd"),
        round_exact(exact_sum("trip_distance"), 2).alias("miles"),
    ).select("year", "month", "pu_location_id", "trips", "total_usd", "miles")


def write_rollup(rollup: DataFrame, path: str) -> None:
    """Store a (year, month, ...) rollup partitioned by year and month.

    Dynamic partition overwrite replaces only the months present in
    ``rollup``, so refreshing reloaded months leaves the others as they are.
    A year of rollup rows is at most twelve months of zones, so one task per
    year writes it.
    """
    (
        rollup.repartition("year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy("year", "month")
        .parquet(path)
    )


# ---------------------------------------------------------------- zones


def top_pickup_zones(valid: DataFrame, zones: DataFrame, year: int = 2024, month: int = 1, k: int = 10) -> DataFrame:
    """The k busiest pickup zones of a month, grouped by borough and zone names."""
    joined = _pickup_zone(partition_slice(valid, year, month), zones)
    return (
        joined.groupBy(F.col("_borough").alias("borough"), F.col("_zone").alias("zone"))
        .agg(_count().alias("trips"))
        .orderBy(F.desc("trips"), F.asc_nulls_last("borough"), F.asc_nulls_last("zone"))
        .limit(k)
    )


def airport_pickups(valid: DataFrame, zones: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Pickups and mean total per year at zones named as airports."""
    names = list(names or contract.AIRPORT_ZONES)
    airports = zones.filter(F.col("Zone").isin(names))
    return (
        _pickup_zone(valid, airports)
        .groupBy("year", F.col("_zone").alias("airport"))
        .agg(_count().alias("pickups"), round_exact(exact_mean("total_amount"), 2).alias("avg_total_usd"))
        .orderBy("year", F.desc("pickups"), "airport")
    )


def trips_by_borough(valid: DataFrame, zones: DataFrame, year: int = 2024, month: int = 1) -> DataFrame:
    """Pickups per borough in one month, busiest first."""
    return (
        _pickup_zone(partition_slice(valid, year, month), zones)
        .groupBy(F.col("_borough").alias("borough"))
        .agg(_count().alias("trips"))
        .orderBy(F.desc("trips"), F.asc_nulls_last("borough"))
    )


def zone_rank_by_borough(valid: DataFrame, zones: DataFrame, top: int = 3) -> DataFrame:
    """The busiest pickup zones of each borough and year, ranks 1 to ``top``.

    Trips are aggregated per zone first, so the window sees at most one row
    per zone in each (year, borough).
    """
    per_zone = (
        _pickup_zone(valid, zones)
        .groupBy("year", "_borough", "_zone_id", "_zone")
        .agg(_count().alias("trips"))
    )
    w = Window.partitionBy("year", "_borough").orderBy(F.desc("trips"), F.asc("_zone_id"))
    return (
        per_zone.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select(
            "year",
            F.col("_borough").alias("borough"),
            F.col("rank").cast("int"),
            F.col("_zone_id").alias("location_id"),
            F.col("_zone").alias("zone"),
            "trips",
        )
    )


def borough_flow_matrix(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and mean total from each pickup borough to each dropoff borough, per year."""
    pu = zones.select(F.col("LocationID").alias("_pu_id"), F.col("Borough").alias("pu_borough"))
    do = zones.select(F.col("LocationID").alias("_do_id"), F.col("Borough").alias("do_borough"))
    joined = valid.join(pu, valid["pu_location_id"] == pu["_pu_id"]).join(do, valid["do_location_id"] == do["_do_id"])
    return joined.groupBy("year", "pu_borough", "do_borough").agg(
        _count().alias("trips"), round_exact(exact_mean("total_amount"), 2).alias("avg_total_usd")
    )


def top_zone_pairs(valid: DataFrame, year: int = 2024, month: int = 1, k: int = 20) -> DataFrame:
    """The k most frequent pickup-dropoff zone pairs of a month."""
    return (
        partition_slice(valid, year, month)
        .groupBy("pu_location_id", "do_location_id")
        .agg(_count().alias("trips"), round_exact(exact_mean("trip_distance"), 2).alias("avg_miles"))
        .orderBy(F.desc("trips"), F.asc_nulls_last("pu_location_id"), F.asc_nulls_last("do_location_id"))
        .limit(k)
    )


def unknown_zone_share(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Share of trips per month picked up in zone 264, 265 or an unlisted zone."""
    joined = _pickup_zone(valid, zones, "left")
    pu = F.col("pu_location_id")
    agg = joined.groupBy("year", "month").agg(
        _count().alias("trips"),
        F.count_if(pu == contract.UNKNOWN_ZONE_ID).alias("zone_264"),
        F.count_if(pu == contract.OUTSIDE_ZONE_ID).alias("zone_265"),
        F.count_if(F.col("_zone_id").isNull()).alias("unmatched"),
    )
    return agg.select(
        "year",
        "month",
        "trips",
        "zone_264",
        "zone_265",
        "unmatched",
        pct(F.col("zone_264") + F.col("zone_265") + F.col("unmatched"), F.col("trips"), 2).alias("unknown_pct"),
    )


def congestion_fee_by_zone(valid: DataFrame, zones: DataFrame, year: int = 2025) -> DataFrame:
    """Central-district congestion fee collected per pickup zone in one year."""
    fee = F.col("cbd_congestion_fee")
    return (
        _pickup_zone(partition_slice(valid, year), zones, "left")
        .groupBy("pu_location_id")
        .agg(
            F.first("_borough", ignorenulls=True).alias("borough"),
            F.first("_zone", ignorenulls=True).alias("zone"),
            _count().alias("trips"),
            F.count_if(fee > 0).alias("fee_trips"),
            round_exact(exact_sum(fee), 2).alias("fee_usd"),
        )
    )


# ---------------------------------------------------------------- money


def _card_trips(valid: DataFrame) -> DataFrame:
    return valid.filter((F.col("payment_type") == 1) & (F.col("fare_amount") > 0))


def _tip_pct() -> Column:
    return round_double(F.avg(F.try_divide(F.col("tip_amount"), F.col("fare_amount"))) * F.lit(100.0), 1)


def card_tip_rate(valid: DataFrame) -> DataFrame:
    """Mean of per-trip tip / fare ratios, in percent, for card trips per year."""
    return _card_trips(valid).groupBy("year").agg(_tip_pct().alias("tip_pct")).orderBy("year")


def tip_rate_by_borough(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Card trips and mean tip percentage per pickup borough and year."""
    return (
        _pickup_zone(_card_trips(valid), zones)
        .groupBy("year", F.col("_borough").alias("borough"))
        .agg(_count().alias("trips"), _tip_pct().alias("tip_pct"))
    )


def congestion_fee_by_month(valid: DataFrame, year: int = 2025) -> DataFrame:
    """Trips and mean congestion fee (NULLs skipped, zeros kept) per month."""
    return (
        partition_slice(valid, year)
        .groupBy("month")
        .agg(_count().alias("trips"), round_exact(exact_mean("cbd_congestion_fee"), 2).alias("avg_fee_usd"))
        .orderBy("month")
    )


def payment_mix_by_year(valid: DataFrame) -> DataFrame:
    """Trips, share of the year and revenue per payment type, refunds included.

    One aggregation; the year's total is a window over its few payment-type rows.
    """
    per_type = valid.groupBy("year", "payment_type").agg(
        _count().alias("trips"), exact_sum("total_amount").alias("_total")
    )
    year_trips = F.sum("trips").over(Window.partitionBy("year"))
    return per_type.select(
        "year",
        "payment_type",
        "trips",
        pct(F.col("trips"), year_trips, 2).alias("share_pct"),
        round_exact(F.col("_total"), 2).alias("total_usd"),
    )


def airport_fee_by_year(valid: DataFrame) -> DataFrame:
    """Trips charged an airport fee and the fee collected, per year."""
    fee = F.col("airport_fee")
    return valid.groupBy("year").agg(
        _count().alias("trips"),
        F.count_if(fee > 0).alias("fee_trips"),
        round_exact(exact_sum(fee), 2).alias("fee_usd"),
        F.count_if(fee.isNull()).alias("null_fee"),
    )


def refunds_by_month(valid: DataFrame) -> DataFrame:
    """Negative totals per month: count, amount and share of the month's trips."""
    neg = F.col("total_amount") < 0
    agg = valid.groupBy("year", "month").agg(
        _count().alias("trips"),
        F.count_if(neg).alias("refunds"),
        exact_sum(F.when(neg, F.col("total_amount"))).alias("_refund"),
    )
    return agg.filter(F.col("refunds") > 0).select(
        "year",
        "month",
        "refunds",
        round_exact(F.col("_refund"), 2).alias("refund_usd"),
        pct(F.col("refunds"), F.col("trips"), 3).alias("refund_pct"),
    )


# ---------------------------------------------------------------- distributions


def _quantiles(values: DataFrame, keys: list[str], value: str, shares: dict[str, float]) -> DataFrame:
    """Per group its number of trips and the value at each share of them, by nearest rank.

    Equal values are counted first, in parallel and before the shuffle, so a
    group's task sees each distinct value once, however many trips it has.
    """
    counted = values.groupBy(*keys, value).agg(_count().alias("n"))
    group = Window.partitionBy(*keys)
    ranked = counted.withColumns(
        {"upto": F.sum("n").over(group.orderBy(value)), "trips": F.sum("n").over(group)}
    )
    reached = {name: F.col("upto") >= F.ceil(F.col("trips") * F.lit(share)) for name, share in shares.items()}
    return ranked.groupBy(*keys).agg(
        F.max("trips").alias("trips"), *[F.min(F.when(r, F.col(value))).alias(name) for name, r in reached.items()]
    )


def trip_duration_quantiles(valid: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of trip minutes per year."""
    minutes = (_duration_micros() / F.lit(60_000_000.0)).alias("minutes")
    timed = valid.filter(F.col("tpep_dropoff_datetime").isNotNull()).select("year", minutes)
    return _quantiles(timed, ["year"], "minutes", {"p50_min": 0.5, "p90_min": 0.9, "p99_min": 0.99})


def fare_quantiles_by_year(valid: DataFrame) -> DataFrame:
    """Fare quartiles and 95th percentile per year and payment type."""
    priced = valid.filter(F.col("fare_amount").isNotNull())
    shares = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95}
    return _quantiles(priced, ["year", "payment_type"], "fare_amount", shares)


def distinct_zone_pairs_by_month(valid: DataFrame) -> DataFrame:
    """Trips and approximate distinct pickup-dropoff pairs per month."""
    pu, do = F.col("pu_location_id"), F.col("do_location_id")
    pair = F.when(pu.isNotNull() & do.isNotNull(), pu.cast("bigint") * F.lit(4_294_967_296) + do.cast("bigint"))
    return valid.groupBy("year", "month").agg(
        _count().alias("trips"), F.hll_sketch_estimate(F.hll_sketch_agg(pair, _HLL_LGK)).alias("approx_pairs")
    )


def avg_speed_by_hour(valid: DataFrame) -> DataFrame:
    """Miles per hour (ratio of sums) by pickup hour and year."""
    moving = valid.filter(F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime"))
    agg = moving.groupBy("year", F.hour("tpep_pickup_datetime").cast("int").alias("hour")).agg(
        _count().alias("trips"),
        exact_sum("trip_distance").alias("_miles"),
        F.sum(_duration_micros()).alias("_micros"),
    )
    mph = F.try_divide(F.col("_miles") * F.lit(3_600_000_000), F.col("_micros").cast(DecimalType(20, 0)))
    return agg.select("year", "hour", "trips", round_exact(mph, 2).alias("mph"))


# ---------------------------------------------------------------- quality


def suspect_sample(trips: DataFrame, year: int = 2024, month: int = 1, n: int = 20) -> DataFrame:
    """Up to n flagged trips of one month: distance and total."""
    return (
        suspect_trips(partition_slice(trips, year, month))
        .select("trip_distance", "total_amount")
        .orderBy(F.asc_nulls_last("trip_distance"), F.asc_nulls_last("total_amount"))
        .limit(n)
    )


def suspect_rate_by_zone(trips: DataFrame) -> DataFrame:
    """Flagged share of trips per pickup zone and year."""
    flag = F.col("is_suspect")
    agg = trips.groupBy("year", "pu_location_id").agg(
        _count().alias("trips"),
        F.count_if(flag).alias("suspect"),
        F.count_if(flag.isNull()).alias("null_flag"),
    )
    return agg.select("*", pct(F.col("suspect"), F.col("trips"), 2).alias("suspect_pct"))


def suspect_reason_counts(trips: DataFrame) -> DataFrame:
    """Per year, trips under each reason for the flag, and the flag's outcome."""
    d, t, flag = F.col("trip_distance"), F.col("total_amount"), F.col("is_suspect")
    return trips.groupBy("year").agg(
        _count().alias("trips"),
        F.count_if(d <= 0).alias("distance_le_0"),
        F.count_if(d > contract.MAX_DISTANCE_MILES).alias("distance_over_100"),
        F.count_if(t > contract.MAX_TOTAL_USD).alias("total_over_1000"),
        F.count_if(flag).alias("suspect"),
        F.count_if(flag.isNull()).alias("null_flag"),
        F.count_if(~flag).alias("valid"),
    )


def time_order_audit(trips: DataFrame) -> DataFrame:
    """Per month, trips ending before they start, missing an end, or over a day long."""
    pu, do = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    return trips.groupBy("year", "month").agg(
        _count().alias("trips"),
        F.count_if(do < pu).alias("dropoff_before_pickup"),
        F.count_if(do > pu + F.expr("INTERVAL 24 HOURS")).alias("over_24h"),
        F.count_if(do.isNull()).alias("null_dropoff"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed tables stating what each query returns;
# tests compare the queries with them.


_ZJ = "JOIN taxi_zones z ON v.pu_location_id = z.LocationID"


def _exact_mean_sql(col: str, digits: int = 2) -> str:
    """Mean of a DOUBLE column rounded half away from zero, in exact integer arithmetic."""
    micros = f"sum(CAST(round({col} * 1000000) AS HUGEINT))"
    unit = 10 ** (6 - digits)
    return (
        f"CAST(sign({micros}) * ((2 * abs({micros}) + {unit} * count({col})) // (2 * {unit} * count({col}))) AS DOUBLE)"
        f" / {10 ** digits}"
    )


_AVG_TOTAL = _exact_mean_sql("total_amount")
_AVG_MILES = _exact_mean_sql("trip_distance")

REVENUE_BY_YEAR_SQL = _CTE + """
SELECT year, count(*) AS trips, round(sum(total_amount) / 1e6, 1) AS revenue_musd
FROM valid_trips GROUP BY year ORDER BY year"""

TRIPS_BY_YEAR_SQL = _CTE + "SELECT year, count(*) AS trips FROM valid_trips GROUP BY year ORDER BY year"

TRIPS_BY_MONTH_SQL = _CTE + """
SELECT year, month, count(*) AS trips FROM valid_trips GROUP BY year, month ORDER BY year, month"""

TRIPS_IN_MONTH_SQL = _CTE + "SELECT count(*) AS trips FROM valid_trips WHERE year = 2024 AND month = 1"

MONTH_ACROSS_YEARS_SQL = _CTE + f"""
SELECT year, count(*) AS trips, {_AVG_MILES} AS avg_miles, {_AVG_TOTAL} AS avg_total_usd
FROM valid_trips WHERE month = 4 AND year IN (2019, 2020, 2025) GROUP BY year ORDER BY year"""

WEEKDAY_HOUR_DEMAND_SQL = _CTE + """
SELECT CAST(dayofweek(tpep_pickup_datetime) AS INTEGER) AS day_of_week,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips
FROM valid_trips WHERE year = 2025 AND month = 3 GROUP BY ALL ORDER BY 1, 2"""

TRIPS_BY_HOUR_SQL = _CTE + """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips
FROM valid_trips WHERE year = 2020 AND month = 4 GROUP BY ALL ORDER BY 1"""

TOP_PICKUP_ZONES_SQL = _CTE + f"""
SELECT z.Borough AS borough, z.Zone AS zone, count(*) AS trips
FROM valid_trips v {_ZJ} WHERE year = 2024 AND month = 1
GROUP BY ALL ORDER BY trips DESC, borough ASC NULLS LAST, zone ASC NULLS LAST LIMIT 10"""

AIRPORT_PICKUPS_SQL = _CTE + f"""
SELECT year, z.Zone AS airport, count(*) AS pickups, {_AVG_TOTAL} AS avg_total_usd
FROM valid_trips v {_ZJ} WHERE z.Zone IN ('JFK Airport', 'LaGuardia Airport', 'Newark Airport')
GROUP BY ALL ORDER BY year, pickups DESC"""

TRIPS_BY_BOROUGH_SQL = _CTE + f"""
SELECT z.Borough AS borough, count(*) AS trips FROM valid_trips v {_ZJ}
WHERE year = 2024 AND month = 1 GROUP BY ALL ORDER BY trips DESC"""

CARD_TIP_RATE_SQL = _CTE + """
SELECT year, round(avg(tip_amount / fare_amount) * 100, 1) AS tip_pct
FROM valid_trips WHERE payment_type = 1 AND fare_amount > 0 GROUP BY year ORDER BY year"""

CONGESTION_FEE_BY_MONTH_SQL = _CTE + f"""
SELECT month, count(*) AS trips, {_exact_mean_sql("cbd_congestion_fee")} AS avg_fee_usd
FROM valid_trips WHERE year = 2025 GROUP BY month ORDER BY month"""

ZONE_DAILY_PICKUPS_SQL = _CTE + """
SELECT CAST(tpep_pickup_datetime AS DATE) AS day, pu_location_id, count(*) AS trips,
       CAST(sum(passenger_count) AS BIGINT) AS passengers, round(sum(total_amount), 2) AS total_usd
FROM valid_trips GROUP BY ALL"""

MONTHLY_ZONE_ROLLUP_SQL = _CTE + """
SELECT year, month, pu_location_id, count(*) AS trips, round(sum(total_amount), 2) AS total_usd,
       round(sum(trip_distance), 2) AS miles
FROM valid_trips GROUP BY ALL"""

DAILY_TRIPS_ROLLING_WEEK_SQL = _CTE + """
, daily AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS day, count(*) AS trips FROM valid_trips GROUP BY 1)
SELECT d.day, d.trips,
       round((SELECT sum(e.trips) FROM daily e WHERE e.day BETWEEN d.day - 6 AND d.day) / 7.0, 2) AS avg_7d
FROM daily d ORDER BY d.day"""

PEAK_ACTIVE_TRIPS_SQL = _CTE + """
, rides AS (
  SELECT tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff FROM valid_trips
  WHERE tpep_dropoff_datetime > tpep_pickup_datetime
), steps AS (
  SELECT pickup AS instant, 1 AS step FROM rides UNION ALL SELECT dropoff, -1 FROM rides
  UNION ALL SELECT DISTINCT CAST(date_trunc('day', pickup) AS TIMESTAMP), 0 FROM rides
), active AS (
  SELECT DISTINCT instant, CAST(sum(step) OVER (ORDER BY instant) AS BIGINT) AS trips FROM steps
), peaks AS (
  SELECT CAST(instant AS DATE) AS day, trips AS peak_trips, instant AS peak_at FROM active
  QUALIFY row_number() OVER (PARTITION BY CAST(instant AS DATE) ORDER BY trips DESC, instant) = 1
)
SELECT p.day, r.trips, p.peak_trips, p.peak_at
FROM peaks p JOIN (SELECT CAST(pickup AS DATE) AS day, count(*) AS trips FROM rides GROUP BY 1) r ON r.day = p.day
ORDER BY p.day"""

MONTH_OVER_MONTH_GROWTH_SQL = _CTE + """
, m AS (SELECT year, month, count(*) AS trips, year * 12 + month - 1 AS idx FROM valid_trips GROUP BY year, month)
SELECT a.year, a.month, a.trips,
       p.trips AS prev_month_trips, round(100.0 * (a.trips - p.trips) / p.trips, 1) AS mom_pct,
       y.trips AS prev_year_trips, round(100.0 * (a.trips - y.trips) / y.trips, 1) AS yoy_pct
FROM m a LEFT JOIN m p ON p.idx = a.idx - 1 LEFT JOIN m y ON y.idx = a.idx - 12
ORDER BY a.year, a.month"""

ZONE_RANK_BY_BOROUGH_SQL = _CTE + f"""
, per_zone AS (
  SELECT year, z.Borough AS borough, z.LocationID AS location_id, z.Zone AS zone, count(*) AS trips
  FROM valid_trips v {_ZJ} GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year, borough ORDER BY trips DESC, location_id) AS rnk FROM per_zone
)
SELECT year, borough, CAST(rnk AS INTEGER) AS rank, location_id, zone, trips FROM ranked WHERE rnk <= 3"""

BOROUGH_FLOW_MATRIX_SQL = _CTE + f"""
SELECT year, p.Borough AS pu_borough, d.Borough AS do_borough, count(*) AS trips,
       {_AVG_TOTAL} AS avg_total_usd
FROM valid_trips v JOIN taxi_zones p ON v.pu_location_id = p.LocationID
JOIN taxi_zones d ON v.do_location_id = d.LocationID GROUP BY ALL"""

TOP_ZONE_PAIRS_SQL = _CTE + f"""
SELECT pu_location_id, do_location_id, count(*) AS trips, {_AVG_MILES} AS avg_miles
FROM valid_trips WHERE year = 2024 AND month = 1 GROUP BY ALL
ORDER BY trips DESC, pu_location_id ASC NULLS LAST, do_location_id ASC NULLS LAST LIMIT 20"""

PAYMENT_MIX_BY_YEAR_SQL = _CTE + """
SELECT year, payment_type, count(*) AS trips,
       round(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY year), 2) AS share_pct,
       round(sum(total_amount), 2) AS total_usd
FROM valid_trips GROUP BY year, payment_type"""

AIRPORT_FEE_BY_YEAR_SQL = _CTE + """
SELECT year, count(*) AS trips, count(*) FILTER (WHERE airport_fee > 0) AS fee_trips,
       round(sum(airport_fee), 2) AS fee_usd, count(*) FILTER (WHERE airport_fee IS NULL) AS null_fee
FROM valid_trips GROUP BY year"""

TIP_RATE_BY_BOROUGH_SQL = _CTE + f"""
SELECT year, z.Borough AS borough, count(*) AS trips, round(avg(tip_amount / fare_amount) * 100, 1) AS tip_pct
FROM valid_trips v {_ZJ} WHERE payment_type = 1 AND fare_amount > 0 GROUP BY ALL"""

CONGESTION_FEE_BY_ZONE_SQL = _CTE + """
SELECT v.pu_location_id, z.Borough AS borough, z.Zone AS zone, count(*) AS trips,
       count(*) FILTER (WHERE cbd_congestion_fee > 0) AS fee_trips, round(sum(cbd_congestion_fee), 2) AS fee_usd
FROM valid_trips v LEFT JOIN taxi_zones z ON v.pu_location_id = z.LocationID
WHERE year = 2025 GROUP BY ALL"""

AVG_SPEED_BY_HOUR_SQL = _CTE + """
SELECT year, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips,
       round(sum(trip_distance) / (sum(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 3.6e9), 2) AS mph
FROM valid_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime GROUP BY ALL"""

REFUNDS_BY_MONTH_SQL = _CTE + """
SELECT year, month, count(*) FILTER (WHERE total_amount < 0) AS refunds,
       round(sum(total_amount) FILTER (WHERE total_amount < 0), 2) AS refund_usd,
       round(100.0 * count(*) FILTER (WHERE total_amount < 0) / count(*), 3) AS refund_pct
FROM valid_trips GROUP BY year, month HAVING count(*) FILTER (WHERE total_amount < 0) > 0"""

UNKNOWN_ZONE_SHARE_SQL = _CTE + """
SELECT year, month, count(*) AS trips,
       count(*) FILTER (WHERE pu_location_id = 264) AS zone_264,
       count(*) FILTER (WHERE pu_location_id = 265) AS zone_265,
       count(*) FILTER (WHERE z.LocationID IS NULL) AS unmatched,
       round(100.0 * (count(*) FILTER (WHERE pu_location_id IN (264, 265)) + count(*) FILTER (WHERE z.LocationID IS NULL))
             / count(*), 2) AS unknown_pct
FROM valid_trips v LEFT JOIN taxi_zones z ON v.pu_location_id = z.LocationID GROUP BY year, month"""

SUSPECT_RATE_BY_ZONE_SQL = _CTE + """
SELECT year, pu_location_id, count(*) AS trips, count(*) FILTER (WHERE is_suspect) AS suspect,
       count(*) FILTER (WHERE is_suspect IS NULL) AS null_flag,
       round(100.0 * count(*) FILTER (WHERE is_suspect) / count(*), 2) AS suspect_pct
FROM conformed_trips GROUP BY ALL"""

SUSPECT_REASON_COUNTS_SQL = _CTE + """
SELECT year, count(*) AS trips,
       count(*) FILTER (WHERE trip_distance <= 0) AS distance_le_0,
       count(*) FILTER (WHERE trip_distance > 100) AS distance_over_100,
       count(*) FILTER (WHERE total_amount > 1000) AS total_over_1000,
       count(*) FILTER (WHERE is_suspect) AS suspect,
       count(*) FILTER (WHERE is_suspect IS NULL) AS null_flag,
       count(*) FILTER (WHERE NOT is_suspect) AS valid
FROM conformed_trips GROUP BY year"""

TIME_ORDER_AUDIT_SQL = _CTE + """
SELECT year, month, count(*) AS trips,
       count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS dropoff_before_pickup,
       count(*) FILTER (WHERE tpep_dropoff_datetime > tpep_pickup_datetime + INTERVAL 24 HOUR) AS over_24h,
       count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS null_dropoff
FROM conformed_trips GROUP BY year, month"""
