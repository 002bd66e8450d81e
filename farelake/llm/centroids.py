"""Clusters of vectors around centroids, with exact whole-number arithmetic.

The nearest centroid of a vector is found with the threshold algorithm. Each
dimension keeps its centroids sorted by value. All these lists are walked
outward from the vector's own values at once, and every centroid met is
compared in full. A centroid not met yet is at least as far away in each
dimension as the walk has come, so the walk ends as soon as these distances
together exceed the best one found.
"""

import hashlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.common import materialise

#: Largest component after scaling; squared distances then fit a long.
LARGEST = 2**27
#: Vectors compared at once, which bounds a worker's memory.
BLOCK = 1_024


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smallest of equally near ones, and its squared distance."""
    n, (k, dims) = len(vectors), centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    # Sentinels at both ends are further away than any centroid.
    edge = np.full((1, dims), 4 * LARGEST)
    values = np.concatenate([-edge, np.take_along_axis(centroids, order, axis=0), edge])
    order = np.concatenate([order[:1], order, order[-1:]])
    columns = np.arange(dims)

    above = np.stack([np.searchsorted(values[:, d], vectors[:, d]) for d in columns], axis=1)
    below = above - 1
    best = np.full(n, np.iinfo("int64").max)
    cluster = np.full(n, k)
    met = np.zeros((n, k), dtype=bool)
    rows = np.arange(n)
    for _ in range(k):
        own, up, down = vectors[rows], above[rows], below[rows]
        to_lower, to_upper = own - values[down, columns], values[up, columns] - own
        lower = to_lower <= to_upper
        new = np.zeros((len(rows), k), dtype=bool)
        new[np.arange(len(rows))[:, None], order[np.where(lower, down, up), columns]] = True
        new &= ~met[rows]
        met[rows] |= new
        below[rows], above[rows] = down - lower, up + ~lower

        row, number = np.nonzero(new)
        distance = np.full(new.shape, np.iinfo("int64").max)
        distance[row, number] = np.square(own[row] - centroids[number]).sum(axis=1)
        first = distance.argmin(axis=1)
        least = distance[np.arange(len(rows)), first]
        better = (least < best[rows]) | (least == best[rows]) & (first < cluster[rows])
        best[rows[better]], cluster[rows[better]] = least[better], first[better]

        frontier = np.square(np.minimum(to_lower, to_upper)).sum(axis=1)
        rows = rows[(frontier <= best[rows]) & ~met[rows].all(axis=1)]
        if not len(rows):
            break
    return cluster, best


def assigned(centroids: np.ndarray) -> Callable[[Column], Column]:
    """Column function giving the ``cluster`` of a vector and its squared ``distance``."""

    @F.pandas_udf("cluster int, distance long")
    def run(vectors: pd.Series) -> pd.DataFrame:
        blocks = [np.stack(vectors.iloc[i : i + BLOCK]).astype("int64") for i in range(0, len(vectors), BLOCK)]
        found = [nearest(block, centroids) for block in blocks]
        columns = zip(*found, strict=True) if found else ([np.array([], "int64")],) * 2
        return pd.DataFrame(dict(zip(("cluster", "distance"), map(np.concatenate, columns), strict=True)))

    return run


def whole_vectors(embeddings: DataFrame, dims: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector`` of each embedding of ``dims`` finite components, scaled and rounded down."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(
        F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), scale * x.cast("double")))
    ).cast("int"))
    return embeddings.filter((F.size("embedding") == dims) & finite).select("vec_id", scaled.alias("vector"))


def cluster_vectors(
    embeddings: DataFrame, clusters: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256, seed: int = 2
) -> DataFrame:
    """Cluster of each vector after ``rounds`` rounds of assigning vectors and moving centroids.

    Components are taken as ``floor(scale * x)``, and centroids as the floor of
    the mean, so results do not depend on how rows are spread over tasks. The
    first centroids are the vectors whose ids hash lowest together with
    ``seed``. Returns ``vec_id``, ``cluster``, squared ``distance``,
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all) and ``centroid_sha256``.

    Vectors of another length, or with a null or non-finite component, are left
    out. Components beyond 2**27 after scaling count as 2**27. With fewer
    vectors than clusters, each is a first centroid. A null id hashes as an
    empty one, and rows that share an id are ordered by their vectors.
    """
    spark = embeddings.sparkSession
    vectors = materialise(whole_vectors(embeddings, dims, scale), "vectors")
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(rank, "vector").limit(clusters).collect()
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], schema)

    centroids = np.array([row.vector for row in first], dtype="int64")
    for _ in range(rounds):
        moved = vectors.select("vector", assigned(centroids)("vector")["cluster"].alias("cluster"))
        sums = [F.sum(F.get("vector", F.lit(d)).cast("long")) for d in range(dims)]
        # One row of sums for each centroid.
        for row in moved.groupBy("cluster").agg(F.count("*"), *sums).collect():
            centroids[row[0]] = [total // row[1] for total in row[2:]]

    final = vectors.select("vec_id", assigned(centroids)("vector").alias("found")).select("vec_id", "found.*")
    final = materialise(final, "clusters")
    inertia = {row.cluster: row.total for row in final.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest() for centroid in centroids]
    about = [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return final.join(F.broadcast(about), "cluster").select(*(name.split()[0] for name in schema.split(", ")))
