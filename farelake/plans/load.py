"""Load landed monthly trip files into the month-partitioned lake.

The driver only decides, per expected month, what to do (from listings and
per-file counts: one row per month or file); all row work runs as Spark jobs:

1. the zone dimension is written once (a failure aborts the load);
2. one aggregation over the landed rows gives rows read and rows kept per file,
   and finds the months with a value that does not fit its type: they fail here;
3. one shuffle and write loads every pending month: rows are hash-partitioned
   on (year, month, time slice), so a big month is written by many tasks, each
   a disjoint pickup-time slice, sorted by pickup, zstd, bounded row groups;
   dynamic partition overwrite replaces exactly the loaded months;
4. if that write fails for another reason, months are retried one by one so
   one bad month does not stop the others;
5. written and flagged rows are re-read from the lake (the flag column only)
   for the report, which is written as CSV with a header.

A rerun skips months already in the lake unless ``rebuild`` is set, so it
rewrites nothing.
"""

from __future__ import annotations

import itertools
import json
import math
import re
import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake import contract, storage
from farelake.functions import month_bounds, pct
from farelake.operators.conform import (
    TRIPS_CTE_SQL,
    MissingColumnsError,
    conform,
    missing_required_columns,
    resolve_column,
    unfit_column,
)
from farelake.plans.limits import settle_months
from farelake.sources.csv import read_csv_table
from farelake.sources.lake import (
    lake_files,
    lake_month_counts,
    quality_limits,
    read_zones,
    report_path,
    scan_lake,
    trips_path,
    zones_path,
)
from farelake.sources.listing import (
    FINISHED_FOLDER,
    expected_months,
    finished_lake_files,
    landed_files,
    landed_path,
    list_storage,
)
from farelake.sources.raw import read_groups, screen_landed_files

# Rows per written file; a month with more rows is split into time slices.
ROWS_PER_FILE = 2_000_000
# Rows of small months that one task sorts and writes, about 200 bytes of memory each.
ROWS_PER_TASK = 1_000_000


def file_name_of(year: int, month: int) -> str:
    return f"yellow_tripdata_{year:04d}-{month:02d}.parquet"


def month_manifest(
    spark: SparkSession,
    listing: DataFrame,
    first: tuple[int, int] = contract.FIRST_MONTH,
    last: tuple[int, int] = contract.LAST_MONTH,
) -> DataFrame:
    """Expected months and whether each has a usable landed file.

    ``present`` is true only for the exact path with a length above zero;
    ``bytes`` is the listed length, NULL when the path is not listed.
    """
    months = expected_months(spark, first, last).withColumn("path", landed_path(F.col("year"), F.col("month")))
    landed = landed_files(listing).select("path", F.col("length").alias("bytes"))
    return (
        months.join(landed, "path", "left")
        .select(
            "year",
            "month",
            "path",
            F.coalesce(F.col("bytes") > 0, F.lit(False)).alias("present"),
            "bytes",
        )
        .orderBy("year", "month")
    )


def restart_plan(
    spark: SparkSession,
    listing: DataFrame,
    rebuild: bool = False,
    first: tuple[int, int] = contract.FIRST_MONTH,
    last: tuple[int, int] = contract.LAST_MONTH,
) -> DataFrame:
    """Per expected month after an interrupted load: load, skip or missing_source.

    Decided from the listing alone. Partial downloads and leftover temporary
    lake files are ignored; a month is loaded when its lake folder holds a
    finished Parquet file.
    """
    manifest = month_manifest(spark, listing, first, last)
    lake = finished_lake_files(listing).groupBy("year", "month").agg(F.sum("length").alias("lake_bytes"))
    planned = manifest.join(lake, ["year", "month"], "left")
    action = (
        F.when(~F.col("present"), F.lit("missing_source"))
        .when(F.col("lake_bytes").isNotNull() & F.lit(not rebuild), F.lit("skip"))
        .otherwise(F.lit("load"))
    )
    return planned.select(
        "year",
        "month",
        action.alias("action"),
        F.when(F.col("present"), F.col("bytes")).alias("landed_bytes"),
        F.col("lake_bytes").cast("bigint").alias("lake_bytes"),
    ).orderBy("year", "month")


def load_zone_dimension(spark: SparkSession, zones: DataFrame, root: str) -> DataFrame:
    """Write the zone lookup to the lake once and return the stored copy.

    An existing copy is kept as it is. Values are never relabelled, trimmed
    or deduplicated; only the declared types are applied.
    """
    typed = zones.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in contract.ZONES_SCHEMA.fields]
    )
    typed.coalesce(1).write.mode("ignore").option("compression", "zstd").parquet(zones_path(root))
    return read_zones(spark, root)


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup as it lands: CSV with a header, read under the declared schema."""
    return read_csv_table(spark, path, contract.ZONES_SCHEMA)


def finished_path(root: str, year: int, month: int) -> str:
    return f"{root.rstrip('/')}/{FINISHED_FOLDER}/{year:04d}-{month:02d}.json"


def finished_months(spark: SparkSession, root: str) -> set[tuple[int, int]]:
    """Months whose last write into the lake has finished; an empty record is an unfinished write.

    A month without a record, as other loaders leave it, is finished if it has
    a ``trips.parquet``: a file only takes that name once it is whole.
    """
    records = storage.tree_status(spark, f"{root.rstrip('/')}/{FINISHED_FOLDER}")
    noted = {(int(m[1]), int(m[2])): length for name, length, _ in records if (m := re.fullmatch(r"/(\d{4})-(\d{2})\.json", name))}
    whole = lake_files(spark, root).filter(F.col("path").endswith("/trips.parquet") & (F.col("length") > 0))
    others = {(r.year, r.month) for r in whole.select("year", "month").distinct().collect()}
    return {month for month, length in noted.items() if length} | (others - noted.keys())


def _file_counts(raw: DataFrame, files: list[str]) -> DataFrame:
    """Rows per landed file, pickup month and column that has an ``unfit`` value (NULL if all fit).

    The result has a few rows per file, so the caller can tell kept from
    dropped rows without evaluating the month rule on every row. All texts are
    grouping keys: the largest of a text would make Spark sort every landed row.
    """
    sf = resolve_column(raw, contract.SOURCE_FILE_COLUMN)
    pu = resolve_column(raw, "tpep_pickup_datetime")
    scoped = raw.filter(F.col(sf).isin(files))
    if pu is None:
        idx = F.lit(None).cast("int")
    else:
        pickup = F.col(pu).cast("timestamp_ntz")
        idx = F.year(pickup) * 12 + F.month(pickup) - 1
    keys = F.col(sf).alias("source_file"), idx.alias("pickup_month"), unfit_column(raw).alias("unfit")
    return scoped.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def _writer(month_rows: dict[tuple[int, int], int], rows_per_file: int, tasks: int) -> Column:
    """Which of the ``tasks`` writes a trip: each writes about as many rows, of pickup times without gaps.

    A month is cut into equal pickup-time slices of about ``rows_per_file`` rows.
    """
    first = min((12 * y + m for y, m in month_rows), default=0)
    last = max((12 * y + m for y, m in month_rows), default=0)
    rows = [month_rows.get(((i - 1) // 12, (i - 1) % 12 + 1), 0) for i in range(first, last + 1)]
    before = [0, *itertools.accumulate(rows)]
    slices = [max(1, math.ceil(n / rows_per_file)) for n in rows]

    def of_month(values: list[int]) -> Column:
        return F.get(F.lit(values), 12 * F.col("year") + F.col("month") - first).cast("bigint")

    start, end = month_bounds(F.col("year"), F.col("month"))
    offset = F.timestamp_diff("MICROSECOND", start, F.col(contract.SORT_COLUMN))
    part = F.floor(offset * of_month(slices) / F.timestamp_diff("MICROSECOND", start, end))
    return F.floor((of_month(before) + part * of_month(rows) / of_month(slices)) * tasks / max(1, before[-1])).cast("int")


def deal_months(trips: DataFrame, month_rows: dict[tuple[int, int], int], rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Deal trips to the tasks that write them, so that what each sorts is bounded however large the lake is.

    Each month is cut into ceil(rows / rows_per_file) pickup-time slices; a task
    gets slices that follow each other.
    """
    slices = sum(max(1, math.ceil(n / rows_per_file)) for n in month_rows.values())
    # Enough tasks to use every core and to bound what each sorts, never more than there
    # are slices; small months share a task, each still written as its own sorted file.
    cores = trips.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, min(slices, max(cores, math.ceil(sum(month_rows.values()) / min(rows_per_file, ROWS_PER_TASK)))))
    return trips.repartitionById(tasks, _writer(month_rows, rows_per_file, tasks))


def write_months(
    trips: DataFrame,
    root: str,
    month_rows: dict[tuple[int, int], int],
    row_group_rows: int = contract.ROW_GROUP_ROWS,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Replace the lake partitions of the months present in ``trips``.

    Tasks write the slices of ``deal_months``, sorted by pickup, so files of a
    month cover disjoint time ranges and row-group statistics prune one-day filters.
    Partitions of months not in ``trips`` are untouched.
    """
    (
        deal_months(trips, month_rows, rows_per_file)
        .sortWithinPartitions("year", "month", contract.SORT_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .option("parquet.block.row.count.limit", str(row_group_rows))
        .partitionBy(*contract.PARTITION_COLUMNS)
        .parquet(trips_path(root))
    )


def write_empty_month(spark: SparkSession, root: str, year: int, month: int) -> None:
    """Replace one month with an empty but present partition (schema only)."""
    empty = spark.createDataFrame([], contract.STORED_SCHEMA).coalesce(1)
    (
        empty.write.mode("overwrite")
        .option("compression", "zstd")
        .parquet(f"{trips_path(root)}/year={year}/month={month}")
    )


def _message(exc: BaseException) -> str:
    return str(exc).strip() or type(exc).__name__


def load_months(
    spark: SparkSession,
    raws: list[DataFrame],
    listing: DataFrame,
    root: str,
    *,
    zones: DataFrame | None = None,
    rebuild: bool = False,
    only: list[tuple[int, int]] | None = None,
    first: tuple[int, int] = contract.FIRST_MONTH,
    last: tuple[int, int] = contract.LAST_MONTH,
    row_group_rows: int = contract.ROW_GROUP_ROWS,
    rows_per_file: int = ROWS_PER_FILE,
    known_failures: dict[tuple[int, int], str] | None = None,
) -> DataFrame:
    """Load every expected month and return the ingest report.

    ``raws`` are the landed rows, one DataFrame per schema era, each with a
    ``source_file`` column naming its landed file. ``listing`` says which
    files landed. ``only`` restricts the run to some months (a rebuild of one
    month). ``known_failures`` marks months already known to fail (such as
    an unreadable landed file) with their message. Status precedence:
    missing_source, skipped, then ok or failed.
    """
    began = time.time()
    if zones is not None:
        load_zone_dimension(spark, zones, root)

    manifest = month_manifest(spark, listing, first, last).collect()
    if only is not None:
        wanted = set(only)
        manifest = [r for r in manifest if (r.year, r.month) in wanted]
    in_lake = finished_months(spark, root)

    status: dict[tuple[int, int], str] = {}
    errors: dict[tuple[int, int], str] = {}
    preset = dict(known_failures or {})
    pending: list[tuple[int, int]] = []
    for r in manifest:
        key = (r.year, r.month)
        if not r.present:
            status[key] = "missing_source"
        elif key in in_lake and not rebuild:
            # A month whose landed file can't be read has no counts to report.
            status[key] = "failed" if key in preset else "skipped"
            if key in preset:
                errors[key] = preset[key]
        else:
            pending.append(key)
            if key in preset:
                errors[key] = preset[key]
    landed = [file_name_of(*k) for k, s in status.items() if s == "skipped"] + [file_name_of(*k) for k in pending]

    counts: dict[tuple[int, int], tuple[int, int]] = {}
    per_era = []
    missing_by_era = []
    for raw in raws:
        missing = missing_required_columns(raw)
        if resolve_column(raw, contract.SOURCE_FILE_COLUMN) is None:
            raise MissingColumnsError("landed rows carry no source_file column")
        missing_by_era.append(missing)
        per_era.append(_file_counts(raw, landed).withColumn("era", F.lit(len(per_era))))
    # One job counts every era; the scans run side by side.
    file_counts = reduce(lambda a, b: a.unionByName(b), per_era).collect() if per_era else []
    for row in sorted(file_counts, key=lambda r: r.unfit or "", reverse=True):
        key = _month_of(row.source_file)
        if key is None:
            continue
        read, kept = counts.get(key, (0, 0))
        in_month = row.pickup_month == key[0] * 12 + key[1] - 1
        counts[key] = (read + row.rows, kept + (row.rows if in_month else 0))
        missing = missing_by_era[row.era]
        if missing and key in pending:
            errors[key] = "missing required columns: " + ", ".join(missing)
        elif in_month and row.unfit and key in pending:
            errors.setdefault(key, f"{row.unfit} has a value that does not fit its type")

    loadable = [k for k in pending if k not in errors]
    month_rows = {k: counts.get(k, (0, 0))[1] for k in loadable}
    nonempty = [k for k in loadable if month_rows[k] > 0]
    for k in loadable:
        storage.write_text(spark, finished_path(root, *k), "")
    # One row per month to load, so it is small enough to broadcast.
    files = spark.createDataFrame([(file_name_of(*k), *k) for k in nonempty], "source_file string, year int, month int")
    limits = quality_limits(spark, root)
    conformed = [conform(raw, files, *limits) for raw, missing in zip(raws, missing_by_era) if not missing]
    if nonempty and conformed:
        trips = reduce(lambda a, b: a.unionByName(b), conformed)
        try:
            write_months(trips, root, {k: month_rows[k] for k in nonempty}, row_group_rows, rows_per_file)
        except Exception:
            for k in nonempty:
                one = trips.filter((F.col("year") == k[0]) & (F.col("month") == k[1]))
                try:
                    write_months(one, root, {k: month_rows[k]}, row_group_rows, rows_per_file)
                except Exception as exc:
                    errors[k] = _message(exc)
    for k in loadable:
        if month_rows[k] == 0:
            try:
                write_empty_month(spark, root, *k)
            except Exception as exc:
                errors[k] = _message(exc)
    settle_months(spark, root, [k for k in pending if k not in errors])
    for k in pending:
        status[k] = "failed" if k in errors else "ok"
        if k not in errors:
            record = {"rows_read": counts.get(k, (0, 0))[0], "rows_written": month_rows[k]}
            storage.write_text(spark, finished_path(root, *k), json.dumps(record))

    seconds = round(time.time() - began, 3)
    reported = [k for k, s in status.items() if s in ("ok", "skipped")]
    lake_counts = {}
    if reported:
        years = sorted({k[0] for k in reported})
        for r in lake_month_counts(spark, root).filter(F.col("year").isin(years)).collect():
            lake_counts[(r.year, r.month)] = (r.rows, r.suspect)

    rows = []
    for r in manifest:
        key = (r.year, r.month)
        s = status[key]
        if s in ("ok", "skipped"):
            read = counts.get(key, (0, 0))[0]
            written, suspect = lake_counts.get(key, (0, 0))
            rows.append((r.year, r.month, s, read, written, read - written, suspect,
                         seconds if s == "ok" else 0.0, None))
        else:
            rows.append((r.year, r.month, s, None, None, None, None,
                         seconds if s == "failed" else 0.0, errors.get(key)))
    report = spark.createDataFrame(rows, contract.REPORT_SCHEMA)
    # Months outside this run keep the row of their last load.
    kept = []
    if storage.exists(spark, report_path(root)):
        kept = [tuple(r) for r in read_report(spark, root).collect() if (r.year, r.month) not in status]
    stored = spark.createDataFrame(sorted(kept + rows, key=lambda r: r[:2]), contract.REPORT_SCHEMA)
    stored.coalesce(1).write.mode("overwrite").options(header=True, escape='"').csv(report_path(root))
    return report


def load_all_months(spark: SparkSession, raws: list[DataFrame], root: str, zones: DataFrame | None = None) -> DataFrame:
    """Load every month that the landed rows' file names give; raise if one of them fails.

    The months come from the rows themselves, so a file counts whenever it is
    from and whether or not a listing names it.
    """
    names = [raw.select(F.col(resolve_column(raw, contract.SOURCE_FILE_COLUMN)).alias("file")) for raw in raws]
    files = reduce(lambda a, b: a.union(b), names).distinct().collect()
    months = sorted(k for r in files if (k := _month_of(r.file)))
    listing = spark.createDataFrame(
        [(contract.LANDED_PREFIX + file_name_of(*k), 1, None) for k in months],
        "path string, length bigint, modification_time timestamp_ntz",
    )
    first, last = (months[0], months[-1]) if months else (contract.FIRST_MONTH, contract.FIRST_MONTH)
    report = load_months(spark, raws, listing, root, zones=zones, first=first, last=last)
    failed = report.filter("status = 'failed'").collect()
    if failed:
        reasons = "\n".join(f"{r.year}-{r.month:02d}: {r.error}" for r in failed)
        raise RuntimeError(f"{len(failed)} months could not be loaded:\n{reasons}")
    return report


def _month_of(file_name: str) -> tuple[int, int] | None:
    m = re.match(contract.LANDED_NAME_REGEX, file_name or "")
    return (int(m.group(1)), int(m.group(2))) if m else None


def load_storage_root(
    spark: SparkSession,
    storage_root: str,
    *,
    rebuild: bool = False,
    first: tuple[int, int] = contract.FIRST_MONTH,
    last: tuple[int, int] = contract.LAST_MONTH,
) -> DataFrame:
    """Load the landed files of a storage root into its lake; the ingest report.

    The root holds ``raw/`` (``yellow_tripdata_YYYY-MM.parquet`` files and
    ``taxi_zone_lookup.csv``) and receives ``lake/``. Footers are screened
    first: files are grouped by stored schema and each group is read on its
    own; a file whose footer cannot be read fails its month only.
    """
    base = storage_root.rstrip("/")
    raw_dir, lake = f"{base}/raw", f"{base}/lake"
    listing = list_storage(spark, base)
    groups, bad = screen_landed_files(spark, raw_dir)
    failures = {k: f"unreadable landed file: {err}" for name, err in bad.items() if (k := _month_of(name))}
    zones = None
    if storage.exists(spark, f"{raw_dir}/taxi_zone_lookup.csv"):
        zones = read_zone_csv(spark, f"{raw_dir}/taxi_zone_lookup.csv")
    return load_months(
        spark,
        read_groups(spark, raw_dir, groups),
        listing,
        lake,
        zones=zones,
        rebuild=rebuild,
        first=first,
        last=last,
        known_failures=failures,
    )


def read_report(spark: SparkSession, root: str) -> DataFrame:
    """The last load's report as written to the lake."""
    return spark.read.options(header=True, multiLine=True, escape='"').schema(contract.REPORT_SCHEMA).csv(report_path(root))


def rebuild_month(
    spark: SparkSession,
    raws: list[DataFrame],
    listing: DataFrame,
    root: str,
    year: int,
    month: int,
) -> DataFrame:
    """Reload one month, replacing its partition; other months are untouched.

    Returns the report row of that month (status ok with fresh counts).
    """
    return load_months(spark, raws, listing, root, rebuild=True, only=[(year, month)])


def stored_month_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per month present in the lake with its stored row count.

    A month held as an empty partition is present with 0 rows.
    """
    present = lake_files(spark, root).select("year", "month").distinct()
    counts = lake_month_counts(spark, root).select("year", "month", "rows")
    return (
        present.join(counts, ["year", "month"], "left")
        .select("year", "month", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))
        .orderBy("year", "month")
    )


def load_reconciliation(report: DataFrame, chunks: DataFrame) -> DataFrame:
    """One-row totals of a load, checked against an independent footer count.

    The report's loaded months and the footers' distinct row groups are
    stacked into one table and summed in a single aggregation.
    """
    none = F.lit(None).cast("bigint")
    loaded = report.filter(F.col("status").isin("ok", "skipped")).select(
        F.lit(1).cast("bigint").alias("months"),
        "rows_read",
        "rows_written",
        "rows_dropped",
        "rows_suspect",
        none.alias("footer"),
    )
    groups = chunks.select("file_name", "row_group_id", "row_group_num_rows").distinct().select(
        none.alias("months"),
        none.alias("rows_read"),
        none.alias("rows_written"),
        none.alias("rows_dropped"),
        none.alias("rows_suspect"),
        F.col("row_group_num_rows").cast("bigint").alias("footer"),
    )

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    totals = loaded.unionByName(groups).agg(
        total("months").alias("months_loaded"),
        total("rows_read").alias("rows_read"),
        total("rows_written").alias("rows_written"),
        total("rows_dropped").alias("rows_dropped"),
        total("rows_suspect").alias("rows_suspect"),
        total("footer").alias("footer_rows"),
    )
    return totals.select(
        "months_loaded",
        "rows_read",
        "rows_written",
        "rows_dropped",
        "rows_suspect",
        pct(F.col("rows_dropped"), F.col("rows_read"), 3).alias("drop_pct"),
        pct(F.col("rows_suspect"), F.col("rows_written"), 3).alias("suspect_pct"),
        "footer_rows",
        (F.col("rows_read") == F.col("footer_rows")).alias("matches"),
    )


def compact_lake(
    spark: SparkSession,
    root: str,
    months: list[tuple[int, int]] | None = None,
    row_group_rows: int = contract.ROW_GROUP_ROWS,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Rewrite lake months into few large, pickup-sorted row groups.

    The chosen months are first copied in one job to a staging table in the
    shared workspace; then each month's partition is replaced from its copy,
    one month at a time, so a failure never leaves a month half written and
    no row is added, lost or duplicated. Returns the lake after the rewrite.
    """
    counts = {(r.year, r.month): r.rows for r in stored_month_rows(spark, root).collect()}
    targets = sorted(counts) if months is None else [m for m in months if m in counts]
    if not targets:
        return scan_lake(spark, root)
    staging = storage.new_dir(spark, "compaction")
    years = sorted({y for y, _ in targets})
    chosen = F.lit(False)
    for y, m in targets:
        chosen = chosen | ((F.col("year") == y) & (F.col("month") == m))
    (
        scan_lake(spark, root)
        .filter(F.col("year").isin(years))
        .filter(chosen)
        .write.option("compression", "zstd")
        .partitionBy(*contract.PARTITION_COLUMNS)
        .parquet(staging)
    )
    for y, m in targets:
        if counts[(y, m)] == 0:
            write_empty_month(spark, root, y, m)
            continue
        staged = (
            spark.read.schema(contract.TRIPS_SCHEMA)
            .option("basePath", staging)
            .parquet(f"{staging}/year={y}/month={m}")
            .select(*contract.TRIP_COLUMNS)
        )
        write_months(staged, root, {(y, m): counts[(y, m)]}, row_group_rows, rows_per_file)
    storage.remove_own(spark, staging)
    return scan_lake(spark, root)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed tables stating what each load step returns.

_MONTHS = """months AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         printf('raw/yellow_tripdata_%04d-%02d.parquet', year(d), month(d)) AS path
  FROM range(TIMESTAMP '2019-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) t(d)
)"""

MONTH_MANIFEST_SQL = f"""
WITH {_MONTHS}
SELECT m.year, m.month, m.path, coalesce(l.length > 0, false) AS present, l.length AS bytes
FROM months m LEFT JOIN storage_listing l ON l.path = m.path ORDER BY m.year, m.month"""

LOAD_RESTART_AFTER_STOP_SQL = f"""
WITH {_MONTHS},
lake AS (
  SELECT CAST(regexp_extract(path, '^lake/trips/year=(\\d+)/month=(\\d+)/', 1) AS INTEGER) AS year,
         CAST(regexp_extract(path, '^lake/trips/year=(\\d+)/month=(\\d+)/', 2) AS INTEGER) AS month,
         CAST(sum(length) AS BIGINT) AS lake_bytes
  FROM storage_listing WHERE regexp_matches(path, '^lake/trips/year=\\d+/month=\\d+/[^/]+\\.parquet$')
  GROUP BY 1, 2
), planned AS (
  SELECT m.year, m.month, coalesce(l.length > 0, false) AS present, l.length, k.lake_bytes
  FROM months m LEFT JOIN storage_listing l ON l.path = m.path LEFT JOIN lake k ON k.year = m.year AND k.month = m.month
)
SELECT year, month,
       CASE WHEN NOT present THEN 'missing_source' WHEN lake_bytes IS NOT NULL THEN 'skip' ELSE 'load' END AS action,
       CASE WHEN present THEN length END AS landed_bytes, lake_bytes
FROM planned ORDER BY year, month"""

ZONE_DIMENSION_LOAD_SQL = "SELECT LocationID, Borough, Zone, service_zone FROM taxi_zones"

def _reconciliation_sql() -> str:
    return TRIPS_CTE_SQL + f"""
, {_MONTHS},
present AS (
  SELECT regexp_extract(m.path, '[^/]+$') AS file_name
  FROM months m JOIN storage_listing l ON l.path = m.path WHERE l.length > 0
), per_file AS (
  SELECT count(*) AS rows_read,
         count(*) FILTER (WHERE tpep_pickup_datetime >= month_start AND tpep_pickup_datetime < month_end) AS rows_written,
         count(*) FILTER (WHERE tpep_pickup_datetime >= month_start AND tpep_pickup_datetime < month_end
                          AND (trip_distance <= 0 OR trip_distance > 100 OR total_amount > 1000)) AS rows_suspect
  FROM landed WHERE source_file IN (SELECT file_name FROM present)
), footer AS (
  SELECT CAST(coalesce(sum(row_group_num_rows), 0) AS BIGINT) AS footer_rows
  FROM (SELECT DISTINCT file_name, row_group_id, row_group_num_rows FROM parquet_chunks)
)
SELECT (SELECT count(*) FROM present) AS months_loaded, rows_read, rows_written,
       rows_read - rows_written AS rows_dropped, rows_suspect,
       round(100.0 * (rows_read - rows_written) / rows_read, 3) AS drop_pct,
       round(100.0 * rows_suspect / rows_written, 3) AS suspect_pct,
       footer_rows, rows_read = footer_rows AS matches
FROM per_file, footer"""


def _stored_months_sql() -> str:
    return TRIPS_CTE_SQL + f"""
, {_MONTHS},
present AS (SELECT m.year, m.month FROM months m JOIN storage_listing l ON l.path = m.path WHERE l.length > 0),
counts AS (SELECT year, month, count(*) AS rows FROM conformed_trips GROUP BY year, month)
SELECT p.year, p.month, coalesce(c.rows, 0) AS rows
FROM present p LEFT JOIN counts c ON c.year = p.year AND c.month = p.month ORDER BY 1, 2"""


LOAD_RECONCILIATION_SQL = _reconciliation_sql()
STORED_MONTH_ROWS_SQL = _stored_months_sql()
