"""Benchmark passages inside documents, found by winnowing.

From every window of words, winnowing keeps the smallest hash among its runs
of half that many words. The same window gives the same hash wherever it
occurs, and neighbouring windows mostly agree, so few hashes stand for a text
and yet no shared window is missed. Documents that share a hash with the
benchmark are then searched for the windows themselves, word for word.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.common import materialise

WINDOW = 10
#: Documents are searched in blocks of so many windows.
BLOCK = 1_000


def words(text: Column) -> Column:
    """Words of ``text``: runs of digits, letters and characters outside ASCII, with A-Z lower-cased."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def with_codes(texts: DataFrame) -> DataFrame:
    """``texts`` with their ``words`` and a hash of each as ``codes``."""
    return texts.withColumn("words", words(F.col("text"))).withColumn("codes", F.transform("words", lambda word: F.xxhash64(word)))


def with_picks(texts: DataFrame, length: int) -> DataFrame:
    """``texts`` with ``picks``: the hash kept for each window of ``length`` of its ``codes``."""
    run = (length + 1) // 2
    others = length - run

    def joined(column: str, n: int, make: Callable[..., Column]) -> Column:
        """``make`` of each element and the ``n`` after it."""
        following = F.transform(column, lambda x, at: make(x, *(F.get(column, at + i) for i in range(1, n + 1))))
        return F.slice(following, F.lit(1), F.greatest(F.size(column) - n, F.lit(0)))

    runs = texts.withColumn("runs", joined("codes", run - 1, lambda *codes: F.xxhash64(*codes)))
    smallest = joined("runs", others, F.least) if others else F.col("runs")
    return runs.withColumn("picks", smallest).drop("runs")


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Each distinct window of the items: its ``length``, its words as ``passage``, its hash and its ``items``."""
    texts = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    texts = materialise(with_codes(texts).filter(F.size("words") > 0).drop("text"), "items")
    lengths = [row[0] for row in texts.select(F.least(F.size("words"), F.lit(window))).distinct().collect()]
    found = None
    for length in lengths or [window]:
        some = texts.filter(F.size("words") >= length if length == window else F.size("words") == length)
        passages = F.transform("picks", lambda pick, at: F.struct(
            F.lit(length).alias("length"), pick.alias("pick"), F.array_join(F.slice("words", at + 1, length), " ").alias("passage")
        ))
        some = with_picks(some, length).select("item", F.explode(passages).alias("w"))
        found = some if found is None else found.union(some)
    return found.select("w.*", "item").groupBy("length", "pick", "passage").agg(F.collect_set("item").alias("items"))


def blocks(docs: DataFrame, window: int, columns: list[str]) -> DataFrame:
    """The ``columns`` of ``docs`` in blocks that start at word ``at`` and overlap by all but one word of a window."""

    def block(at: Column) -> Column:
        return F.struct(at.alias("at"), *(F.slice(c, at + 1, BLOCK + window - 1).alias(c) for c in columns))

    n_words = F.size("codes")
    starts = F.when(n_words > 0, F.sequence(F.lit(0), n_words - 1, F.lit(BLOCK)))
    parts = with_codes(docs).select("doc_id", "text_key", F.explode(F.transform(starts, block)).alias("part"))
    return parts.select("doc_id", "text_key", "part.*")


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items.

    A passage is shared if ``window`` consecutive words of an item occur in the
    document, or all words of a shorter item. Returns ``doc_id``, ``n_words``,
    ``n_hit`` (words inside shared passages), ``n_items``, ``items_sha256``
    (digest of the items' ids, sorted as strings and joined by commas) and
    ``contaminated`` for every row. Null and empty texts have no words, and
    items without words occur nowhere. Items that share an id count as one, and
    a null id counts as an empty one. An empty benchmark leaves all documents
    clean.
    """
    own = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    windows = materialise(benchmark_windows(benchmark, window), "windows")
    lengths = [row.length for row in windows.select("length").distinct().collect()] or [window]

    parts, found = blocks(own, window, ["codes"]), None
    for length in lengths:
        picks = with_picks(parts, length).select("doc_id", "text_key", "at", F.explode(F.array_distinct("picks")).alias("pick"))
        found = picks if found is None else found.union(picks)
    shared = found.join(windows.select("pick").distinct(), "pick", "left_semi")
    shared = materialise(shared.groupBy("doc_id", "text_key", "at").agg(F.collect_set("pick").alias("shared")), "shared")

    hits = spans(own, shared, windows, lengths, window)
    clean = F.sha2(F.lit(""), 256)
    n_words = F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    counted = own.select("doc_id", "text_key", F.coalesce(n_words, F.lit(0)).cast("long").alias("n_words"))
    return left_join(counted, hits).select(
        "doc_id", "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce(F.sha2(F.array_join("items", ","), 256), clean).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def left_join(rows: DataFrame, found: DataFrame, how: str = "left") -> DataFrame:
    """``rows`` with what was ``found`` for the same id, null or not, and text."""
    found = found.withColumnsRenamed({"doc_id": "found_id", "text_key": "found_key"})
    same = rows["doc_id"].eqNullSafe(found["found_id"]) & rows["text_key"].eqNullSafe(found["found_key"])
    return rows.join(found, same, how)


def spans(docs: DataFrame, shared: DataFrame, windows: DataFrame, lengths: list[int], window: int) -> DataFrame:
    """``n_hit`` and the sorted ``items`` of each document that holds a window of the benchmark.

    ``shared`` has the hashes that blocks of documents have in common with the
    benchmark. Only windows with such a hash are compared.
    """
    suspects = left_join(docs, shared.select("doc_id", "text_key").distinct(), "left_semi")
    keys = ["doc_id", "text_key", "at"]
    parts = blocks(suspects, window, ["codes", "words"]).alias("p").join(
        shared.alias("s"), F.expr(" AND ".join(f"p.{key} <=> s.{key}" for key in keys))
    ).select("p.*", "s.shared")
    found = None
    for length in lengths:
        passages = F.transform("picks", lambda pick, i: F.when(F.array_contains("shared", pick), F.struct(
            (F.col("at") + i).alias("start"), F.array_join(F.slice("words", i + 1, length), " ").alias("passage")
        )))
        some = with_picks(parts, length).select("doc_id", "text_key", F.explode(F.array_compact(passages)).alias("w"))
        found = some if found is None else found.union(some)
    placed = found.select("doc_id", "text_key", "w.*").join(windows.select("passage", "length", "items"), "passage")
    placed = placed.groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    # Spans come in order, so each adds what lies behind the furthest end so far.
    n_hit = """aggregate(spans, named_struct('end', 0, 'hit', 0L), (sum, s) -> named_struct(
        'end', greatest(sum.end, s.start + s.length),
        'hit', sum.hit + greatest(0, s.start + s.length - greatest(sum.end, s.start))), sum -> sum.hit)"""
    return placed.select("doc_id", "text_key", F.expr(n_hit).alias("n_hit"), "items")
