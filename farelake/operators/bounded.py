"""Bounded results and JSON rendering of result rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from farelake import contract


def bounded_result(df: DataFrame, cap: int = contract.RESULT_CAP) -> DataFrame:
    """At most ``cap`` rows of ``df`` plus a ``truncated`` flag on every row.

    Reads partitions a few at a time and stops at ``cap + 1`` rows, which
    bounds both what is scanned and what Spark's driver holds. Exactly
    ``cap`` rows is not truncated.
    """
    if "truncated" in df.columns:
        raise ValueError("result already has a column named truncated")
    rows = df.take(cap + 1)
    schema = StructType([*df.schema.fields, StructField("truncated", BooleanType())])
    return df.sparkSession.createDataFrame([(*r, len(rows) > cap) for r in rows[:cap]], schema)


def json_records(df: DataFrame) -> DataFrame:
    """One JSON object text per row, one member per column in column order.

    NULLs are kept as JSON null, non-ASCII text is not escaped and
    timestamps are written as ``YYYY-MM-DD HH:MM:SS.ffffff``. A result with
    two columns of the same name is rejected.
    """
    dupes = [name for name, n in Counter(c.lower() for c in df.columns).items() if n > 1]
    if dupes:
        raise ValueError("duplicate column names: " + ", ".join(sorted(dupes)))
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
        "dateFormat": "yyyy-MM-dd",
    }
    cols = [F.col(f"`{c}`") for c in df.columns]
    return df.select(F.to_json(F.struct(*cols), options).alias("record"))
