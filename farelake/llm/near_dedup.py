"""Near-duplicate documents by one-permutation MinHash.

A document is its set of word shingles. One hash deals the shingles into bins
and the least hash of each bin makes the signature; an empty bin borrows from
a bin that a fixed random walk finds, which keeps estimates unbiased (optimal
densification). Documents that agree in a band of the signature share a
bucket. The members of a small bucket are all compared. In a large one a star
of pairs is compared: the member that shares most buckets, usually the original
of the others, with each other member. A second star is drawn among those that
also agree in the next band. So the pairs grow with the members, not with their
square. Every pair is then checked on the full sets, and linked documents form
components.

Where a large bucket is not one component after that, its members may share a
long passage and yet be near-copies of a few others only. They meet again in
buckets by their rarest shingles, which the passage doesn't fill.
"""

from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.common import hash_runs, kept_in_worker, materialise, mixed, per_text
from farelake.llm.components import connected_components

SHINGLE_WORDS = 5
#: Two texts with a similarity of 0.85 share no band in 3 of ten million cases.
BANDS, ROWS = 32, 6
BINS = BANDS * ROWS
#: Buckets with up to this many members are compared in full.
FEW = 16
REMEMBERED_WORDS = 500_000
#: Where the bins look for a value when they are empty, step by step.
WALKS = np.random.default_rng(7).integers(0, BINS, (2048, BINS))


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        found = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return found


def shingles(text: bytes) -> np.ndarray:
    """Sorted hashes of the distinct shingles: A-Z lower-cased, words cut at ASCII white space.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    words = text.lower().split()
    hashes = kept_in_worker("word hashes", WordHashes)
    codes = np.fromiter(map(hashes.__getitem__, words), "uint64", len(words))
    return np.unique(hash_runs(codes, min(SHINGLE_WORDS, len(words)))) if words else codes


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least value of each bin, empty bins filled by their walk."""
    spread = mixed(hashes)
    least = np.full(BINS, np.iinfo("uint64").max)
    bins = spread % np.uint64(BINS)
    order = np.lexsort((spread, bins))
    filled, first = np.unique(bins[order], return_index=True)
    least[filled.astype("int64")] = spread[order][first]
    full = np.zeros(BINS, bool)
    full[filled.astype("int64")] = True
    empty, values = np.flatnonzero(~full), least.copy()
    for start in range(0, len(WALKS), 64):
        if not len(empty):
            break
        walk = WALKS[start : start + 64, empty]
        met = full[walk]
        done = met.any(axis=0)
        values[empty[done]] = least[walk[met.argmax(axis=0), np.arange(len(empty))][done]]
        empty = empty[~done]
    values[empty] = least[full].min()
    return values


def sketch(text: bytes) -> tuple:
    """Number of shingles, a digest of their set, and one key for each band."""
    found = shingles(text)
    if not len(found):
        return 0, None, []
    rows = np.column_stack([np.arange(BANDS, dtype="uint64"), signature(found).reshape(BANDS, ROWS)])
    keys = [hash_runs(row, ROWS + 1)[0] for row in rows]
    return len(found), blake2b(found.tobytes(), digest_size=16).digest(), np.array(keys, "uint64").view("int64")


def with_members(held: DataFrame) -> DataFrame:
    """The rows of ``held`` whose ``key`` others hold too, with the number of ``members``, stored."""
    sizes = held.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    return materialise(held.join(sizes, "key"), "buckets")


def banded(sets: DataFrame) -> DataFrame:
    """A row for each band of each set: ``node``, ``n_shingles``, its ``key`` and the ``next`` band's."""
    following = F.concat(F.slice("bands", 2, BANDS - 1), F.slice("bands", 1, 1))
    zipped = F.explode(F.arrays_zip("bands", "next")).alias("key")
    rows = sets.withColumn("next", following).select("node", "n_shingles", zipped)
    return rows.select("node", "n_shingles", F.col("key.bands").alias("key"), F.col("key.next").alias("next"))


def candidate_pairs(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` < ``b`` worth comparing among those that share a bucket: all of a small one, stars of a large one."""

    def comparable(a, b):
        return 100 * F.least(a, b) >= percent * F.greatest(a, b)

    few = shared.filter(F.col("members") <= FEW).groupBy("key")
    few = few.agg(F.collect_list(F.struct("node", "n_shingles")).alias("all")).select("all", F.explode("all").alias("one"))
    later = F.filter("all", lambda m: (m["node"] > F.col("one.node")) & comparable(m["n_shingles"], F.col("one.n_shingles")))
    full = few.select(F.col("one.node").alias("a"), F.explode(later["node"]).alias("b"))

    large = shared.filter(F.col("members") > FEW)
    weights = shared.groupBy("node").agg(F.sum("members").alias("weight"))
    weighed = large.join(weights, "node")
    rank = F.struct("weight", (-F.col("node")).alias("order"), F.col("n_shingles").alias("size"))

    def star(keys: list[str]) -> DataFrame:
        centres = weighed.groupBy(*keys).agg(F.max(rank).alias("centre"), F.count("*").alias("rows"))
        pairs = large.join(centres.filter("rows > 1"), keys).filter(comparable(F.col("n_shingles"), F.col("centre.size")))
        return pairs.select("node", (-F.col("centre.order")).alias("centre"))

    both = star(["key"]).union(star(["key", "next"])).filter("node <> centre")
    return full.union(both.select(F.least("node", "centre"), F.greatest("node", "centre"))).distinct()


def unsettled(shared: DataFrame, components: DataFrame) -> DataFrame:
    """Each ``node`` of the large buckets whose members are not all in one component."""
    large = shared.filter(F.col("members") > FEW).select("key", "node").join(components, "node", "left")
    own = F.coalesce("component", "node")
    mixed = large.groupBy("key").agg(F.min(own).alias("least"), F.max(own).alias("most")).filter("least < most")
    return large.join(mixed, "key", "left_semi").select("node").distinct()


def rarest_shingles(nodes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """A row for each of the rarest shingles of ``nodes``, as ``banded`` gives for bands.

    Two sets that are ``percent`` alike have one of these in common: the other
    shingles alone can't reach the similarity. What sets apart documents around
    a shared passage is rarer than the passage, so it comes first.
    """

    @F.pandas_udf("array<long>")
    def hashes(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(text).view("int64") for text in texts])

    texts = docs.select(F.col("doc_id").alias("node"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    texts = texts.join(nodes, "node", "left_semi").withColumn("row", F.xxhash64("text")).dropDuplicates(["node", "row"])
    sets = materialise(texts.select("node", "row", hashes("text").alias("shingles")), "shingles")
    posted = sets.select("node", "row", F.size("shingles").alias("n_shingles"), F.explode("shingles").alias("key"))
    holders = posted.groupBy("key").agg(F.count("*").alias("holders")).filter("holders > 1")
    own = Window.partitionBy("node", "row")
    rarest = own.orderBy("holders", "key")
    # Shingles that nobody else holds come before all others.
    place = F.col("n_shingles") - F.count("*").over(own) + F.row_number().over(rarest)
    ranked = posted.join(holders, "key").withColumns({"place": place, "next": F.lead("key").over(rarest)})
    searched = ranked.filter(f"place <= n_shingles - (n_shingles * {percent} + 99) div 100 + 1")
    return searched.select("node", "n_shingles", "key", "next")


def across(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Those of ``pairs`` that no component holds together yet."""
    for side in ("a", "b"):
        pairs = pairs.join(components.toDF(side, f"of_{side}"), side, "left")
    return pairs.filter(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")


def linked_pairs(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` whose full shingle sets are at least ``percent`` alike."""

    @F.pandas_udf("boolean")
    def alike(first: pd.Series, second: pd.Series) -> pd.Series:
        recent = lru_cache(maxsize=32)(shingles)

        def test(a: bytes, b: bytes) -> bool:
            a, b = recent(a), recent(b)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            return 100 * shared >= percent * (len(a) + len(b) - shared)

        return pd.Series([test(a, b) for a, b in zip(first, second, strict=True)], dtype=bool)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    first = pairs.join(texts.toDF("a", "text_a"), "a")
    return first.join(texts.toDF("b", "text_b"), "b").filter(alike("text_a", "text_b")).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Groups of documents linked by a shingle similarity of at least ``percent``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links) and ``kept`` for every row. Texts without words are
    linked with nothing. Rows that share an id count as one document and are
    kept or not together. A row with a null id takes part as a copy only.
    """
    sketched = per_text(lambda: sketch, "n_shingles long, digest binary, bands array<long>")(F.col("text"))
    rows = materialise(docs.select("doc_id", sketched.alias("s")).select("doc_id", "s.*"), "sketches")
    groups = rows.filter("digest IS NOT NULL").groupBy("digest", "n_shingles", "bands")
    sets = materialise(groups.agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")), "sets")

    shared = with_members(banded(sets.filter("node IS NOT NULL")))
    copies = sets.filter("copies > 1").select("digest", "node")
    own = rows.select("doc_id", "n_shingles", "digest").join(copies, "digest", "left")
    own = own.withColumn("node", F.coalesce("node", "doc_id"))
    # A row that repeats an id with another text ties the sets of both together.
    ties = own.filter("digest IS NOT NULL AND node <> doc_id").select(F.col("node").alias("a"), F.col("doc_id").alias("b"))
    ties = ties.join(sets.select(F.col("node").alias("b")), "b", "left_semi").select("a", "b")
    components = connected_components(linked_pairs(candidate_pairs(shared, percent), docs, percent).union(ties))
    open_ = materialise(unsettled(shared, components), "unsettled")
    if not open_.isEmpty():
        pairs = candidate_pairs(with_members(rarest_shingles(open_, docs, percent)), percent)
        links = linked_pairs(across(pairs, components), docs, percent)
        components = connected_components(links.union(components.select("component", "node")))
    found = own.join(components, "node", "left")
    component = F.coalesce("component", "node")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
