"""Change the limits of the quality flag in a loaded lake.

Only months in which some trip's flag changes are written again. They are
first copied with their new flags, and then replaced by the copy. A journal
says how far each month has come, so a run that stopped anywhere can be
repeated: a month that may be half replaced still has its whole copy.

Under the lake's root, ``quality_limits.json`` holds the limits in force and
the counts of the last change, and ``quality_limits/<run>/`` its journal. The
copies of a stopped run stay in the workspace; they may be deleted once the
change is complete.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake import contract, storage
from farelake.functions import suspect_flag
from farelake.sources.lake import limits_path, scan_lake, trips_path

Month = tuple[int, int]

CHANGE_SCHEMA = (
    "year int, month int, trips bigint, suspect_before bigint, suspect_after bigint, "
    "newly_suspect bigint, no_longer_suspect bigint"
)


def in_months(trips: DataFrame, months: Iterable[Month]) -> DataFrame:
    """Trips of some lake months; only their folders are read."""
    return trips.filter((F.col("year") * 100 + F.col("month")).isin([y * 100 + m for y, m in months]))


def flag_changes(trips: DataFrame, max_distance: float, max_total: float) -> DataFrame:
    """Per month, how many trips are flagged now and under other limits, and how many change sides."""
    after = suspect_flag(F.col("trip_distance"), F.col("total_amount"), max_distance, max_total)
    before, after = (F.coalesce(flag, F.lit(False)) for flag in (F.col("is_suspect"), after))
    return trips.groupBy("year", "month").agg(
        F.count("*").alias("trips"),
        F.count_if(before).alias("suspect_before"),
        F.count_if(after).alias("suspect_after"),
        F.count_if(after & ~before).alias("newly_suspect"),
        F.count_if(before & ~after).alias("no_longer_suspect"),
    )


def change_quality_limits(
    spark: SparkSession, root: str, max_distance: float, max_total: float, months_at_once: int = 12
) -> DataFrame:
    """Flag the lake's trips by new limits and return ``flag_changes`` per month.

    After a stop, the same call completes the change and reports it whole. If
    the limits differ from those of a stopped change, that one is completed
    first. ``months_at_once`` bounds the copies: so many months are copied and
    replaced together. Later loads into the lake use the new limits.
    """
    stopped = _unfinished(spark, root)
    if stopped and (stopped["max_distance"], stopped["max_total"]) != (max_distance, max_total):
        _complete(spark, root, stopped, months_at_once)
        stopped = None
    change = stopped
    if change is None:
        counts = flag_changes(scan_lake(spark, root), max_distance, max_total).orderBy("year", "month").collect()
        change = {
            "run": uuid.uuid4().hex,
            "max_distance": max_distance,
            "max_total": max_total,
            "finished": False,
            "months": [list(row) for row in counts],
        }
        storage.write_text(spark, limits_path(root), json.dumps(change))
    _complete(spark, root, change, months_at_once)
    return spark.createDataFrame([tuple(row) for row in change["months"]], CHANGE_SCHEMA)


def settle_months(spark: SparkSession, root: str, months: Iterable[Month]) -> None:
    """Note that ``months`` were loaded anew, so that a stopped change leaves them as they are."""
    if stopped := _unfinished(spark, root):
        for month in months:
            _note(spark, root, stopped, month, "done")


def _unfinished(spark: SparkSession, root: str) -> dict | None:
    record = storage.read_text(spark, limits_path(root))
    change = json.loads(record) if record else {"finished": True}
    return None if change["finished"] else change


def _journal(root: str, change: dict, month: Month) -> str:
    return f"{root.rstrip('/')}/quality_limits/{change['run']}/{month[0]:04d}-{month[1]:02d}"


def _note(spark: SparkSession, root: str, change: dict, month: Month, state: str) -> None:
    storage.write_text(spark, _journal(root, change, month), state)


def _complete(spark: SparkSession, root: str, change: dict, months_at_once: int) -> None:
    """Bring every month of the change from its copy into the lake."""
    copied: dict[str, list[Month]] = {}
    waiting = []
    for year, month, _, _, _, newly, no_longer in change["months"]:
        state = storage.read_text(spark, _journal(root, change, (year, month))) if newly or no_longer else "done"
        if not state:
            waiting.append((year, month))
        elif state != "done":
            copied.setdefault(state, []).append((year, month))
    for copy, months in copied.items():
        _replace(spark, root, change, months, copy)

    flag = suspect_flag(F.col("trip_distance"), F.col("total_amount"), change["max_distance"], change["max_total"])
    for i in range(0, len(waiting), months_at_once):
        months, copy = waiting[i : i + months_at_once], storage.new_dir(spark, "flags")
        # The copy has no folders by month, so no task has to sort what it read.
        flagged = in_months(scan_lake(spark, root), months).withColumn("is_suspect", flag)
        flagged.write.option("compression", "zstd").parquet(copy)
        for month in months:
            _note(spark, root, change, month, copy)
        _replace(spark, root, change, months, copy)
        storage.remove_own(spark, copy)
    change["finished"] = True
    storage.write_text(spark, limits_path(root), json.dumps(change))


def _replace(spark: SparkSession, root: str, change: dict, months: list[Month], copy: str) -> None:
    from farelake.plans.load import deal_months

    copied = spark.read.schema(contract.TRIPS_SCHEMA).parquet(copy).select(*contract.TRIP_COLUMNS)
    rows = {(year, month): trips for year, month, trips, *_ in change["months"] if (year, month) in months}
    _write(deal_months(in_months(copied, months), rows), trips_path(root))
    for month in months:
        _note(spark, root, change, month, "done")


def _write(trips: DataFrame, path: str) -> None:
    """Replace the months of ``trips``; each task sorts the rows it was dealt."""
    (
        trips.sortWithinPartitions(*contract.PARTITION_COLUMNS, contract.SORT_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .option("parquet.block.row.count.limit", str(contract.ROW_GROUP_ROWS))
        .partitionBy(*contract.PARTITION_COLUMNS)
        .parquet(path)
    )
