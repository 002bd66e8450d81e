"""Job entry points: one function per job, each taking (spark, data_dir).

``data_dir`` is a folder holding the landed tables:

- ``trip_records_a/b/c.parquet``  landed trip rows of the three schema eras,
  each row carrying the name of its landed monthly file in ``source_file``
- ``taxi_zones.parquet``          the zone lookup
- ``storage_listing.parquet``     a listing of the landing and lake folders
- ``parquet_chunks.parquet``      footer metadata of the landed files

Analytical jobs read the lake that ``monthly_lake_load`` builds from these
tables. It lives in the session's shared workspace (``spark.checkpoint.dir``),
is found through a pointer named after the input files' sizes and times and
the lake version, is loaded once and reused; jobs that change a lake get a
fresh one of their own.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from farelake import contract, storage
from farelake.operators import bounded
from farelake.operators.conform import conform_all
from farelake.operators.quality import partition_slice, valid_trips as _valid_view
from farelake.plans import analytics, forecast, limits, load, profile, views
from farelake.sources.footers import read_footer_chunks
from farelake.sources.lake import lake_files, read_zones, scan_lake, trips_path
from farelake.streaming import hourly, ingest

ERAS = ("a", "b", "c")
_INPUTS = [f"trip_records_{e}" for e in ERAS] + ["taxi_zones", "storage_listing"]
_LAKES: dict[str, str] = {}
# Scans of published shared lakes, which never change once published, so the
# partition listing is done once per session and lake.
_SCANS: dict[str, tuple[SparkSession, DataFrame]] = {}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _eras(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {e: _table(spark, data_dir, f"trip_records_{e}") for e in ERAS}


def _raws(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return list(_eras(spark, data_dir).values())


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "storage_listing")


def _chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "parquet_chunks")


def _zone_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "taxi_zones")


def _fingerprint(spark: SparkSession, data_dir: str) -> str:
    base = storage.qualify(spark, data_dir.rstrip("/"))
    parts = [base, f"lake-version:{contract.LAKE_VERSION}"]
    for name in _INPUTS:
        parts.append(f"{name}:{storage.tree_status(spark, f'{base}/{name}.parquet')}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def build_lake(spark: SparkSession, data_dir: str, root: str, rebuild: bool = False) -> DataFrame:
    """Load every expected month of ``data_dir`` into the lake at ``root``."""
    return load.load_months(
        spark,
        _raws(spark, data_dir),
        _listing(spark, data_dir),
        root,
        zones=_zone_source(spark, data_dir),
        rebuild=rebuild,
    )


def lake_root(spark: SparkSession, data_dir: str) -> str:
    """The shared lake built from ``data_dir``, loading it on first use.

    It holds every month that a landed row's file name gives. A builder loads
    into a folder of its own and only then publishes it by writing a small
    pointer file, so a reader never sees a half-built lake and two processes
    building at once do not write into the same folder. A lake with a failed
    month is not published: the error names the months and their reasons.
    """
    fp = _fingerprint(spark, data_dir)
    if fp in _LAKES:
        return _LAKES[fp]
    pointer = f"{storage.workspace(spark)}/farelake/lake-{fp}.ready"
    root = storage.read_text(spark, pointer)
    if not root or not storage.exists(spark, root):
        root = storage.new_dir(spark, f"lake-{fp}")
        raws = _raws(spark, data_dir)
        load.load_all_months(spark, raws, root, zones=_zone_source(spark, data_dir))
        storage.write_text(spark, pointer, root)
    _LAKES[fp] = root
    return root


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    root = lake_root(spark, data_dir)
    cached = _SCANS.get(root)
    if cached is None or cached[0] is not spark:
        cached = (spark, scan_lake(spark, root))
        _SCANS[root] = cached
    return cached[1]


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return _valid_view(_trips(spark, data_dir))


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_zones(spark, lake_root(spark, data_dir))


# ---------------------------------------------------------------- load


def conformed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed rows conformed to the trips contract (straight from the eras)."""
    return conform_all(_raws(spark, data_dir))


def monthly_lake_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every expected month into a new, empty lake; the ingest report."""
    return build_lake(spark, data_dir, storage.new_dir(spark, "lake"))


def load_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per expected month after an interrupted load: load, skip or missing."""
    return load.restart_plan(spark, _listing(spark, data_dir))


def month_rebuild(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 1) -> DataFrame:
    """Load a new lake, rebuild one month, and list every month's stored rows."""
    root = storage.new_dir(spark, "rebuild")
    build_lake(spark, data_dir, root)
    load.rebuild_month(spark, _raws(spark, data_dir), _listing(spark, data_dir), root, year, month)
    return load.stored_month_rows(spark, root)


def quality_limits_reprocess(
    spark: SparkSession, data_dir: str, max_distance: float = 30.0, max_total: float = 2000.0
) -> DataFrame:
    """Load a new lake, flag its trips by other limits, and list per month which changed sides."""
    root = storage.new_dir(spark, "limits")
    load.load_all_months(spark, _raws(spark, data_dir), root, zones=_zone_source(spark, data_dir))
    return limits.change_quality_limits(spark, root, max_distance, max_total)


def month_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected months and whether each has a usable landed file."""
    return load.month_manifest(spark, _listing(spark, data_dir))


def zone_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone dimension, written to the lake once and read back."""
    return load.load_zone_dimension(spark, _zone_source(spark, data_dir), lake_root(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row totals of the lake's load against the footer row count."""
    report = load.read_report(spark, lake_root(spark, data_dir))
    return load.load_reconciliation(report, _chunks(spark, data_dir))


def lake_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored trip of the lake under the declared schema."""
    return _trips(spark, data_dir)


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default analysis view: trips whose flag is false."""
    return _valid(spark, data_dir)


def out_of_month_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows the load drops, written aside by landed file and read back."""
    path = storage.new_dir(spark, "dropped")
    dropped = profile.out_of_month_rows(_raws(spark, data_dir))
    profile.write_dropped_rows(dropped, path)
    cols = ["source_file", "reason", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "total_amount"]
    return spark.read.schema(dropped.schema).parquet(path).select(*cols)


# ---------------------------------------------------------------- streaming


def _stream_sources(spark: SparkSession, data_dir: str) -> list[ingest.StreamSource]:
    """The landed eras, each stored as one file or as a folder of part files."""
    base = data_dir.rstrip("/")
    names = [f"trip_records_{e}.parquet" for e in ERAS]
    return [
        ingest.StreamSource(f"{base}/{n}", "*") if storage.is_folder(spark, f"{base}/{n}") else ingest.StreamSource(base, n)
        for n in names
    ]


def streaming_month_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed eras into a new lake and return its content."""
    work = storage.new_dir(spark, "stream-ingest")
    return ingest.ingest_available(spark, _stream_sources(spark, data_dir), f"{work}/lake", f"{work}/checkpoint")


def streaming_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed eras into the hourly demand table and return it."""
    work = storage.new_dir(spark, "stream-hourly")
    return hourly.run_hourly_demand(spark, _stream_sources(spark, data_dir), f"{work}/table", f"{work}/checkpoint")


# ---------------------------------------------------------------- files


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed monthly files and their bytes, zero-byte files included."""
    return profile.file_inventory(_listing(spark, data_dir))


def footer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and row groups per file, from footers only."""
    return profile.footer_row_counts(_chunks(spark, data_dir))


def describe_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored column names and Spark SQL types of each era, in stored order."""
    return profile.describe_schema(spark, _eras(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files per stored leaf name (case-sensitive) and physical type."""
    return profile.schema_drift(_chunks(spark, data_dir))


def type_change_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last file (by name, i.e. by month) stored with each type of a column."""
    return profile.type_change_boundary(_chunks(spark, data_dir))


def row_group_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row groups per file with the largest, smallest and mean row group."""
    return profile.row_group_layout(_chunks(spark, data_dir))


def column_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compressed and uncompressed MB per column (both fee spellings as one)."""
    return profile.column_storage(_chunks(spark, data_dir))


def scan_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes a query reads given its columns and months (partition columns are free)."""
    return profile.scan_volume(_chunks(spark, data_dir))


def lake_profile_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed size and footer row count side by side for every landed file."""
    return profile.lake_profile_census(_listing(spark, data_dir), _chunks(spark, data_dir))


def _lake_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_footer_chunks(spark, trips_path(lake_root(spark, data_dir)))


def lake_month_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, row groups, rows and bytes per month of the loaded lake, from its footers."""
    files = lake_files(spark, lake_root(spark, data_dir))
    return profile.lake_month_layout(_lake_chunks(spark, data_dir), files)


def lake_column_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compressed and uncompressed size per stored column of the loaded lake."""
    return profile.column_storage(_lake_chunks(spark, data_dir))


def zone_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The n lowest zone ids and every zone from ``min_id`` up, each once."""
    return profile.zone_preview(_zone_source(spark, data_dir))


# ---------------------------------------------------------------- raw rows


def out_of_month_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: pickups outside its month, NULL pickups, first and last pickup."""
    return profile.out_of_month_audit(_raws(spark, data_dir))


def misfiled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose pickup lies in another month than their file's."""
    return profile.misfiled_trips(_raws(spark, data_dir))


def nulls_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and NULL passenger counts per payment type, on raw rows."""
    return profile.nulls_by_payment_type(_raws(spark, data_dir))


def negatives_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative totals per payment type; types with none are absent."""
    return profile.negatives_by_payment_type(_raws(spark, data_dir))


def code_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes seen per coded column, with counts and whether the dictionary knows them."""
    return profile.code_domain_check(_raws(spark, data_dir))


def duplicate_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: rows, distinct rows, repeated rows and the most copies of one row."""
    return profile.duplicate_trip_audit(_raws(spark, data_dir))


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the conformed trips, read from the lake that holds exactly them."""
    return profile.column_summary(_trips(spark, data_dir))


# ---------------------------------------------------------------- SQL surface


def lake_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``trips``, ``valid_trips`` and ``zones`` over a lake root."""
    return views.register_views(spark, lake_root(spark, data_dir))


def adhoc_sql_bounded(spark: SparkSession, data_dir: str, text: str = "SELECT * FROM valid_trips") -> DataFrame:
    """The bounded result of a SQL text over the views ``trips``, ``valid_trips`` and ``zones``."""
    views.register_views(spark, lake_root(spark, data_dir))
    return views.adhoc_sql(spark, text)


def month_slice_bounded(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 1) -> DataFrame:
    """Trips of one month up to the result's row limit, with a ``truncated`` flag on every row."""
    return bounded.bounded_result(partition_slice(_trips(spark, data_dir), year, month), contract.RESULT_CAP)


def result_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON object text per row, one member per column in column order."""
    return bounded.json_records(top_pickup_zones(spark, data_dir))


# ---------------------------------------------------------------- analytics


def revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue in millions of dollars (1 decimal) per year."""
    return analytics.revenue_by_year(_valid(spark, data_dir))


def trips_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips per year; reads only the flag and the partition columns."""
    return analytics.trips_by_year(_valid(spark, data_dir))


def trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly series in calendar order; months without trips are absent."""
    return analytics.trips_by_month(_valid(spark, data_dir))


def trips_in_month(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 1) -> DataFrame:
    """Valid trips of one month: always exactly one row, 0 when empty."""
    return analytics.trips_in_month(_valid(spark, data_dir), year, month)


def month_across_years(spark: SparkSession, data_dir: str, month: int = 4, years: tuple[int, ...] = (2019, 2020, 2025)) -> DataFrame:
    """One calendar month across chosen years: trips, mean miles, mean total."""
    return analytics.month_across_years(_valid(spark, data_dir), month, years)


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups by weekday (0 = Sunday) and hour of the stored wall-clock time."""
    return analytics.weekday_hour_demand(_valid(spark, data_dir))


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups by hour of day in one month."""
    return analytics.trips_by_hour(_valid(spark, data_dir))


def top_pickup_zones(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 1, k: int = 10) -> DataFrame:
    """The k busiest pickup zones of a month, grouped by borough and zone names."""
    return analytics.top_pickup_zones(_valid(spark, data_dir), _zones(spark, data_dir), year, month, k)


def airport_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups and mean total per year at zones named as airports."""
    return analytics.airport_pickups(_valid(spark, data_dir), _zones(spark, data_dir))


def trips_by_borough(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 1) -> DataFrame:
    """Pickups per borough in one month, busiest first."""
    return analytics.trips_by_borough(_valid(spark, data_dir), _zones(spark, data_dir), year, month)


def card_tip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of per-trip tip / fare ratios, in percent, for card trips per year."""
    return analytics.card_tip_rate(_valid(spark, data_dir))


def congestion_fee_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean congestion fee (NULLs skipped, zeros kept) per month."""
    return analytics.congestion_fee_by_month(_valid(spark, data_dir))


def suspect_sample(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 1, n: int = 20) -> DataFrame:
    """Up to n flagged trips of one month: distance and total."""
    return analytics.suspect_sample(_trips(spark, data_dir), year, month, n)


def zone_daily_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups, passengers and revenue per day and pickup zone over the whole lake."""
    return analytics.zone_daily_pickups(_valid(spark, data_dir))


def suspect_rate_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged share of trips per pickup zone and year."""
    return analytics.suspect_rate_by_zone(_trips(spark, data_dir))


def refunds_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative totals per month: count, amount and share of the month's trips."""
    return analytics.refunds_by_month(_valid(spark, data_dir))


def time_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, trips ending before they start, missing an end, or over a day long."""
    return analytics.time_order_audit(_trips(spark, data_dir))


def suspect_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, trips under each reason for the flag, and the flag's outcome."""
    return analytics.suspect_reason_counts(_trips(spark, data_dir))


def unknown_zone_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of trips per month picked up in zone 264, 265 or an unlisted zone."""
    return analytics.unknown_zone_share(_valid(spark, data_dir), _zones(spark, data_dir))


def monthly_zone_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rollup table beside the lake and read it back."""
    path = storage.new_dir(spark, "rollup")
    analytics.write_rollup(analytics.monthly_zone_rollup(_valid(spark, data_dir)), path)
    return spark.read.parquet(path).select("year", "month", "pu_location_id", "trips", "total_usd", "miles")


def daily_trips_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup day and the trailing seven-day average."""
    return analytics.daily_trips_rolling_week(_valid(spark, data_dir))


def peak_active_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the most trips under way at one moment, and the first such moment."""
    return analytics.peak_active_trips(_valid(spark, data_dir))


def zone_demand_forecast(spark: SparkSession, data_dir: str, year: int = 2025, month: int = 11) -> DataFrame:
    """Daily pickups per zone expected in a month, beside last week's and the actual ones."""
    return forecast.zone_demand_forecast(spark, lake_root(spark, data_dir), year, month)


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips against the previous month and the same month a year before."""
    return analytics.month_over_month_growth(_valid(spark, data_dir))


def zone_rank_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest pickup zones of each borough and year, ranks 1 to ``top``."""
    return analytics.zone_rank_by_borough(_valid(spark, data_dir), _zones(spark, data_dir))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean total from each pickup borough to each dropoff borough, per year."""
    return analytics.borough_flow_matrix(_valid(spark, data_dir), _zones(spark, data_dir))


def top_zone_pairs(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 1, k: int = 20) -> DataFrame:
    """The k most frequent pickup-dropoff zone pairs of a month."""
    return analytics.top_zone_pairs(_valid(spark, data_dir), year, month, k)


def payment_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, share of the year and revenue per payment type, refunds included."""
    return analytics.payment_mix_by_year(_valid(spark, data_dir))


def airport_fee_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips charged an airport fee and the fee collected, per year."""
    return analytics.airport_fee_by_year(_valid(spark, data_dir))


def tip_rate_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card trips and mean tip percentage per pickup borough and year."""
    return analytics.tip_rate_by_borough(_valid(spark, data_dir), _zones(spark, data_dir))


def congestion_fee_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Central-district congestion fee collected per pickup zone in one year."""
    return analytics.congestion_fee_by_zone(_valid(spark, data_dir), _zones(spark, data_dir))


def trip_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trip minutes per year."""
    return analytics.trip_duration_quantiles(_valid(spark, data_dir))


def fare_quantiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fare quartiles and 95th percentile per year and payment type."""
    return analytics.fare_quantiles_by_year(_valid(spark, data_dir))


def distinct_zone_pairs_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and approximate distinct pickup-dropoff pairs per month."""
    return analytics.distinct_zone_pairs_by_month(_valid(spark, data_dir))


def avg_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Miles per hour (ratio of sums) by pickup hour and year."""
    return analytics.avg_speed_by_hour(_valid(spark, data_dir))
