"""farelake: a Spark-native lakehouse for monthly taxi trip files.

The package conforms drifting monthly trip files to one schema, loads them
idempotently into a month-partitioned Parquet lake with an audit report,
profiles files and data from footers and listings, and answers demand,
revenue, tipping and zone questions as DataFrame functions and SQL views.

Layout:

- ``contract``      schemas, code lists and default parameters
- ``functions``     column expressions (rounding, flags, month bounds)
- ``sources``       readers: landed files, the lake, listings, footers
- ``operators``     DataFrame to DataFrame steps: conforming, quality, bounds
- ``plans``         whole jobs: load, profile, analytics, views
- ``streaming``     Structured Streaming ingest and hourly demand
- ``jobs``          one entry point per job, taking (spark, data_dir)
"""

__all__ = ["contract"]
