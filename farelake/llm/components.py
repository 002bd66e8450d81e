"""Connected components of a large graph, without gathering it anywhere."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.common import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node`` and ``component``.

    ``links`` has columns ``a`` and ``b``. Every round points each node and
    its neighbours at the smallest of them, first the larger neighbours, then
    the smaller ones, until each component is a star around its smallest
    node. The number of rounds grows with the logarithm of the longest path.
    Smallest nodes themselves are not in the result.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    edges = materialise(edges.distinct(), "links")
    while not is_star(edges):
        both = edges.union(edges.select("component", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.min("node")).alias("component"))
        larger = both.join(least, "node").filter("near > node").select(F.col("near").alias("node"), "component")
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("component").alias("least"))
        smaller = larger.join(least, "node").select(
            F.explode(F.array("node", "component")).alias("node"), F.col("least").alias("component")
        )
        edges = materialise(smaller.filter("node <> component").distinct(), "links")
    return edges


def is_star(edges: DataFrame) -> bool:
    """Whether every node has one component, which has none itself."""
    chained = edges.join(edges.select(F.col("node").alias("component")), "component", "left_semi")
    return chained.isEmpty() and edges.groupBy("node").count().filter("count > 1").isEmpty()
