"""CSV tables as they land: a header line, then rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A CSV file or folder with a header.

    With ``schema`` the columns get exactly those types and no extra pass is
    made; without it the types are inferred, which reads the data once more.
    Empty fields are NULL.
    """
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)
