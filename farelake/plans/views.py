"""SQL surface: the lake's views and bounded ad-hoc SQL over them.

Views are not materialised; a query over ``valid_trips`` is planned through
the view down to the Parquet scan, so its filters and columns are pushed
down like those of any DataFrame. A view made before a load still points
at the files it saw, so register the views again after every load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake import contract
from farelake.operators.bounded import bounded_result
from farelake.operators.conform import TRIPS_CTE_SQL
from farelake.operators.quality import valid_trips
from farelake.sources.lake import read_zones, scan_lake

VIEW_NAMES = ("trips", "valid_trips", "zones")


def register_views(spark: SparkSession, root: str) -> DataFrame:
    """Register ``trips``, ``valid_trips`` and ``zones`` over a lake root.

    Returns one row per view with the rows it returns now.
    """
    trips = scan_lake(spark, root)
    trips.createOrReplaceTempView("trips")
    valid_trips(trips).createOrReplaceTempView("valid_trips")
    read_zones(spark, root).createOrReplaceTempView("zones")
    # One pass over the trips gives both trip views' rows (valid_trips is
    # exactly the rows whose flag is false); the zones are stacked under them
    # and everything is counted in one aggregation.
    trips = spark.table("trips").select(
        F.lit(1).alias("t"), F.when(~F.col("is_suspect"), 1).alias("v"), F.lit(None).cast("int").alias("z")
    )
    zones = spark.table("zones").select(
        F.lit(None).cast("int").alias("t"), F.lit(None).cast("int").alias("v"), F.lit(1).alias("z")
    )
    counts = trips.unionByName(zones).agg(
        F.count("t").alias("trips"), F.count("v").alias("valid_trips"), F.count("z").alias("zones")
    )
    return counts.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(n).alias("view_name"), F.col(n).alias("row_count")) for n in VIEW_NAMES]
            )
        )
    )


def adhoc_sql(spark: SparkSession, text: str, cap: int = contract.RESULT_CAP) -> DataFrame:
    """Run caller SQL over the registered views; at most ``cap`` rows and a flag.

    Syntax errors raise ParseException and unknown names AnalysisException:
    both are the caller's errors. A statement without a result gives zero
    rows.
    """
    return bounded_result(spark.sql(text), cap)


# Reference SQL (DuckDB over the landed tables): rows each view returns.
LAKE_VIEWS_SQL = TRIPS_CTE_SQL + """
SELECT 'trips' AS view_name, count(*) AS row_count FROM conformed_trips
UNION ALL SELECT 'valid_trips', count(*) FROM valid_trips
UNION ALL SELECT 'zones', count(*) FROM taxi_zones"""
