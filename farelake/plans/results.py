"""Stored answers of repeated queries over a lake.

An answer is kept under the lake's root together with the versions of the
months and of the zone table that it was computed from. Asked again, the same
query gets the stored rows without a look at the trips, in this session or a
later one. As soon as one of those months has been written again, added or
lost, the query runs anew and its answer replaces the old one.

Two queries are the same if Spark resolves them to the same plan, so spacing,
comments and letter case of keywords make no difference.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farelake import storage
from farelake.operators.quality import valid_trips
from farelake.plans.limits import Month, in_months
from farelake.sources.lake import month_versions, read_zones, scan_lake, zones_path

#: A query: SQL over trips, valid_trips and zones, or a function of these three tables.
Query = str | Callable[[DataFrame, DataFrame, DataFrame], DataFrame]

#: Parts of a plan whose outcome does not follow from the lake alone.
OUTSIDE = r'\.(\w*UDF\w*|LocalRelation|LogicalRDD|Current\w+|LocalTimestamp\w*|Now\w*|InMemoryRelation|UnresolvedCatalogRelation|HiveTableRelation)"'


@dataclass(frozen=True)
class Answer:
    """Rows of a query, and whether they were stored before."""

    rows: DataFrame
    reused: bool


def answer(spark: SparkSession, root: str, query: Query, months: Iterable[Month] | None = None) -> Answer:
    """The rows of ``query`` over the lake at ``root``, from a stored answer if one is up to date.

    With ``months``, the query sees only these months of trips, and its answer
    stays up to date when others change. Queries whose outcome does not follow
    from the lake alone (the time, random numbers, Python functions, other
    tables) run every time and are not stored. Rows of a stored answer come in
    the order the query gave them if it fits one file; sort them where it matters.
    """
    # Taken before the tables are listed: a change in between makes the answer
    # look too old, never too new.
    versions = month_versions(spark, root)
    if months is not None:
        months = sorted(set(months))
        versions = {month: versions.get(month) for month in months}
    seen = [sorted(versions.items()), storage.tree_status(spark, zones_path(root))]
    version = hashlib.sha256(repr(seen).encode()).hexdigest()

    asked = _ask(spark, root, query, months)
    plan = plan_text(asked)
    if plan is None:
        return Answer(asked, False)
    settings = [spark.conf.get(name) for name in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")]
    key = hashlib.sha256(repr([plan, settings, months]).encode()).hexdigest()
    folder = f"{root.rstrip('/')}/answers"
    record = storage.read_text(spark, f"{folder}/{key}.json")
    stored = json.loads(record) if record else {}
    reused = stored.get("version") == version and storage.exists(spark, f"{folder}/{stored['rows']}/_SUCCESS")
    if not reused:
        stored = {"version": version, "rows": f"{key}-{uuid.uuid4().hex[:8]}"}
        asked.write.parquet(f"{folder}/{stored['rows']}")
        storage.write_text(spark, f"{folder}/{key}.json", json.dumps(stored))
    return Answer(spark.read.schema(asked.schema).parquet(f"{folder}/{stored['rows']}"), reused)


def _ask(spark: SparkSession, root: str, query: Query, months: list[Month] | None) -> DataFrame:
    """The query's rows, not computed yet; its views live in a session of their own."""
    own = spark.newSession()
    for name in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone", "spark.sql.shuffle.partitions"):
        own.conf.set(name, spark.conf.get(name))
    trips = scan_lake(own, root)
    if months is not None:
        trips = in_months(trips, months)
    tables = {"trips": trips, "valid_trips": valid_trips(trips), "zones": read_zones(own, root)}
    if callable(query):
        return query(*tables.values())
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return own.sql(query)


def plan_text(df: DataFrame) -> str | None:
    """The resolved plan of ``df`` as text that is the same in every session; None if its outcome may vary."""
    plan = df._jdf.queryExecution().analyzed()
    text = plan.toJSON()
    if not plan.deterministic() or re.search(OUTSIDE, text):
        return None
    text = re.sub(r'"jvmId":"[^"]*"|"createTime":-?\d+', "", text)
    numbers: dict[str, int] = {}
    return re.sub(r'(ExprId","id":)(\d+)', lambda m: m[1] + str(numbers.setdefault(m[2], len(numbers))), text)
