"""Column expressions: exact money arithmetic, quality flag, month bounds.

Money and distances are stored as DOUBLE. Sums and means over them are taken
as DECIMAL so that the result does not depend on the order in which
partitions are added up, and so that a mean lying exactly on a half is
rounded away from zero, as the reports require.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from farelake import contract

# Six decimals keep every cent and sub-cent value; 18 digits keep the
# unscaled value in a long, which is Spark's fast decimal path.
EXACT_TYPE = DecimalType(18, 6)


def exact(c: Column | str) -> Column:
    """A DOUBLE measure as an exact DECIMAL(18, 6)."""
    return F.col(c).cast(EXACT_TYPE) if isinstance(c, str) else c.cast(EXACT_TYPE)


def exact_sum(c: Column | str) -> Column:
    """Order-independent sum of a DOUBLE measure, as DECIMAL."""
    return F.sum(exact(c))


def exact_mean(c: Column | str) -> Column:
    """Mean over non-NULL values as DECIMAL; NULL when there are none."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(exact(col)), F.count(col).cast(DecimalType(20, 0)))


def round_exact(c: Column, digits: int) -> Column:
    """Round a DECIMAL half away from zero and return DOUBLE."""
    return F.round(c, digits).cast("double")


def round_double(c: Column, digits: int) -> Column:
    """Round a DOUBLE half away from zero (Spark's HALF_UP on the shown value)."""
    return F.round(c, digits)


def pct(part: Column, whole: Column, digits: int) -> Column:
    """100 * part / whole rounded half up; NULL when whole is 0 or NULL."""
    ratio = F.try_divide(part.cast(DecimalType(20, 0)) * F.lit(100), whole.cast(DecimalType(20, 0)))
    return round_exact(ratio, digits)


def suspect_flag(
    distance: Column,
    total: Column,
    max_distance: float = contract.MAX_DISTANCE_MILES,
    max_total: float = contract.MAX_TOTAL_USD,
) -> Column:
    """Implausible-trip flag under SQL three-valued logic.

    TRUE when any term is true, NULL when none is true and one is NULL.
    Exactly max_distance and exactly max_total pass. No coalesce: a trip with
    an unknown distance and a normal total is neither valid nor suspect.
    """
    return (distance <= F.lit(0.0)) | (distance > F.lit(max_distance)) | (total > F.lit(max_total))


def source_month(file_name: Column) -> tuple[Column, Column]:
    """(year, month) of a landed file, parsed from its name, never its data.

    Names are ``yellow_tripdata_YYYY-MM.parquet``; anything else gives NULL.
    Parsed by position rather than by regular expression: this runs once per
    row, and fixed-offset substrings are several times cheaper.
    """
    prefix, suffix = "yellow_tripdata_", ".parquet"
    shaped = (
        (F.length(file_name) == len(prefix) + 7 + len(suffix))
        & file_name.startswith(prefix)
        & file_name.endswith(suffix)
        & (F.substring(file_name, len(prefix) + 5, 1) == "-")
    )
    y = F.substring(file_name, len(prefix) + 1, 4).try_cast("int")
    m = F.substring(file_name, len(prefix) + 6, 2).try_cast("int")
    ok = shaped & y.between(0, 9999) & m.between(1, 12)
    return F.when(ok, y), F.when(ok, m)


def in_source_month(pickup: Column, year: Column, month: Column) -> Column:
    """Pickup at or after the month's first instant and before the next month's.

    Stated as equal calendar year and month, which is the same interval and
    much cheaper per row than building both bounds. NULL pickups fail.
    """
    return (F.year(pickup) == year) & (F.month(pickup) == month)


def month_bounds(year: Column, month: Column) -> tuple[Column, Column]:
    """First instant of the month and of the next month, as TIMESTAMP_NTZ."""
    start = F.make_date(year, month, F.lit(1))
    end = F.add_months(start, 1)
    return start.cast("timestamp_ntz"), end.cast("timestamp_ntz")
