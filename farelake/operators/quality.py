"""Quality views and partition slices over the trips table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def valid_trips(trips: DataFrame) -> DataFrame:
    """Trips whose flag is FALSE; a NULL flag is excluded, as is TRUE."""
    return trips.filter(~F.col("is_suspect"))


def suspect_trips(trips: DataFrame) -> DataFrame:
    """Trips whose flag is TRUE (NULL flags excluded)."""
    return trips.filter(F.col("is_suspect"))


def partition_slice(
    trips: DataFrame,
    years: int | Iterable[int] | None = None,
    months: int | Iterable[int] | None = None,
) -> DataFrame:
    """Whole rows of chosen years and months.

    Filters only partition columns, so a lake scan reads just those folders.
    """
    out = trips
    for name, value in (("year", years), ("month", months)):
        if value is None:
            continue
        if isinstance(value, int):
            out = out.filter(F.col(name) == F.lit(value))
        else:
            out = out.filter(F.col(name).isin(list(value)))
    return out
