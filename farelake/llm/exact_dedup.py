"""Exact deduplication through an extendible-hash index of the texts.

A bucket is a prefix of the texts' hashes. The directory says which bucket
each prefix belongs to; doubling it splits buckets with too many hashes by one
more bit and leaves the others alone. Each row goes to the task that owns its
bucket. There rows with equal hashes form a chain, whose texts are compared
byte by byte. The resulting entries, one per distinct text, are a Parquet table
whose files each hold whole buckets in order, so that a lookup reads the row
groups of its own bucket only.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake import storage
from farelake.llm.common import materialise

BUCKET_ENTRIES = 1 << 10
#: The directory has at most two to this power slots; beyond that buckets grow.
MAX_DEPTH = 20


def slot(depth: int) -> Column:
    """The first ``depth`` bits of the hash."""
    return F.when(F.lit(depth == 0), F.lit(0).cast("long")).otherwise(F.shiftrightunsigned("hash", 64 - depth))


def directory(hashes: DataFrame, bucket_entries: int) -> tuple[DataFrame, int]:
    """The directory as a table of ``slot``, ``bucket`` and ``pieces``, and its depth.

    ``hashes`` has each hash with its number of ``rows``. A bucket's number is
    its prefix with a leading 1, so that prefixes of different lengths differ.
    The rows of a bucket are dealt into ``pieces``: more than one only where
    texts with many copies fall into it.
    """
    slots = hashes.groupBy(slot(MAX_DEPTH).alias("slot")).agg(F.count("*").alias("entries"), F.sum("rows").alias("rows"))
    slots = materialise(slots, "slots")
    total = slots.agg(F.sum("entries")).first()[0] or 0

    def prefix(depth: int) -> Column:
        return F.shiftright(F.col("slot") + (1 << MAX_DEPTH), MAX_DEPTH - depth)

    # No smaller directory could hold all entries.
    depth = min(max(total // bucket_entries, 1).bit_length() - 1, MAX_DEPTH)
    placed = slots.withColumn("bucket", prefix(depth))
    while depth < MAX_DEPTH:
        overfull = placed.groupBy("bucket").agg(F.sum("entries").alias("held")).filter(F.col("held") > bucket_entries)
        if overfull.isEmpty():
            break
        depth += 1
        bucket = F.when(F.col("held").isNotNull(), prefix(depth)).otherwise(F.col("bucket"))
        placed = materialise(placed.join(overfull, "bucket", "left").withColumn("bucket", bucket).drop("held"), "slots")

    pieces = placed.groupBy("bucket").agg(F.ceil(F.sum("rows") / (2 * bucket_entries)).alias("pieces"))
    doubled = placed.select(F.shiftright("slot", MAX_DEPTH - depth).alias("slot"), "bucket").distinct()
    return materialise(doubled.join(pieces, "bucket"), "directory"), depth


def write_index(rows: DataFrame, path: str) -> DataFrame:
    """Write the index of ``rows`` to the new folder ``path`` and return it as a table.

    ``rows`` has ``doc_id``, ``text``, ``hash``, ``bucket`` and ``pieces``. The
    index has ``bucket``, ``hash``, ``digest``, ``keep_id`` and ``group_size``.
    """
    dealt = rows.withColumn("piece", F.pmod(F.hash("doc_id"), F.col("pieces"))).repartition("bucket", "piece")
    chained = dealt.groupBy("bucket", "piece", "hash", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("held"))
    # The owner of the bucket puts its pieces together; texts need not travel again.
    found = chained.select("bucket", "hash", F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "held").repartition("bucket")
    entries = found.groupBy("bucket", "hash", "digest").agg(F.max("keep_id").alias("keep_id"), F.sum("held").alias("group_size"))
    entries.sortWithinPartitions("bucket", "hash", "digest").write.parquet(path)
    return rows.sparkSession.read.schema(entries.schema).parquet(path)


def mark_copies(
    docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES, hashed: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """Which row of each group of equal texts stays: the one with the largest ``doc_id``.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` for every row. A null text equals an empty one. Rows that
    repeat both id and text are all marked kept. A null id stays only in a
    group without other ids. ``hashed`` gives a 64-bit number for a text;
    texts for which it is the same are still told apart.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("hash", hashed(F.col("text")))
    keys = materialise(texts.select("doc_id", "hash", F.unhex(F.sha2("text", 256)).alias("digest")), "keys")
    buckets, depth = directory(keys.groupBy("hash").agg(F.count("*").alias("rows")), bucket_entries)

    def in_buckets(rows: DataFrame) -> DataFrame:
        # MAX_DEPTH bounds the directory, however many rows there are.
        return rows.withColumn("slot", slot(depth)).join(F.broadcast(buckets), "slot").drop("slot")

    index = write_index(in_buckets(texts), storage.new_dir(docs.sparkSession, "hash-index"))
    copied = index.filter("group_size > 1")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return in_buckets(keys).join(copied, ["bucket", "hash", "digest"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
