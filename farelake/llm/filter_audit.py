"""How quality filters overlap: what each removes in every order of applying them.

Each text is read once by a table-driven transducer over its UTF-8 bytes. A
table gives the actions of every byte (belongs to a word, is a capital, is a
symbol, starts a code point), and wherever the transducer enters and leaves a
word, the word's bytes go into a hash table that compares them in full.
Filters then work on counts alone, so that all orders are tried without
reading a text again.
"""

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.common import materialise, per_text

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#$%&*|"
WORD, CAPITAL, SYMBOL, CODE_POINT = 1, 2, 4, 8
BLOCK = 1 << 20


def byte_actions() -> np.ndarray:
    """The actions of each byte, as a sum of the flags above."""
    table = np.full(256, WORD | CODE_POINT, "uint8")
    table[list(SPACES)] = CODE_POINT
    table[list(SYMBOLS)] |= SYMBOL
    table[ord("A") : ord("Z") + 1] |= CAPITAL
    table[0x80:0xC0] = WORD
    return table


def blocks(text: bytes) -> Iterator[bytes]:
    """``text`` in blocks of about a megabyte that end between words."""
    start = 0
    while start < len(text):
        end = start + BLOCK
        while end < len(text) and text[end] not in SPACES:
            end += 1
        yield text[start:end]
        start = end


def text_signals(text: bytes, actions: np.ndarray) -> tuple[int, int, int, int, int, bytes]:
    """Words, distinct words, capitals, symbols and code points of ``text``, and its digest."""
    n_words, seen, totals = 0, set(), np.zeros(16, "int64")
    for block in blocks(text):
        done = actions[np.frombuffer(block, "uint8")]
        totals += np.bincount(done, minlength=16)
        borders = np.flatnonzero(np.diff(done & WORD, prepend=0, append=0)).tolist()
        n_words += len(borders) // 2
        seen.update(block[start:end] for start, end in zip(borders[::2], borders[1::2], strict=True))
    flags = np.arange(16)
    capitals, symbols, code_points = (int(totals[flags & flag > 0].sum()) for flag in (CAPITAL, SYMBOL, CODE_POINT))
    return n_words, len(seen), capitals, symbols, code_points, hashlib.sha256(text).digest()


def failed(found: Column) -> Column:
    """Letters of the filters that a text fails by itself."""
    conditions = {
        "A": found["n_words"] < 200,
        "B": 100 * found["n_distinct"] < 50 * found["n_words"],
        "C": 100 * found["capitals"] > 3 * found["code_points"],
        "D": found["symbols"] > 0,
    }
    return F.concat(*(F.when(fails, letter).otherwise("") for letter, fails in conditions.items()))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of each ``part`` by the letters of all filters they fail, with how many are good and toxic."""

    def make():
        actions = byte_actions()
        return lambda text: text_signals(text, actions)

    schema = "n_words long, n_distinct long, capitals long, symbols long, code_points long, digest binary"
    read = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), per_text(make, schema)(F.col("text")).alias("found"))
    read = materialise(read.select("doc_id", "part", failed(F.col("found")).alias("fails"), "found.digest"), "signals")
    known = labels.groupBy("doc_id").agg(
        *(F.max(F.coalesce((F.col(of) == 1).cast("int"), F.lit(0))).alias(name) for of, name in (("quality", "good"), ("toxic", "toxic")))
    )
    marked = read.join(known, "doc_id", "left").fillna(0, ["good", "toxic"])

    # Of equal texts, those with the smallest id are no copies. Equal texts are
    # counted before they meet, as there may be very many of them.
    alike = ["digest", "part", "fails", "good", "toxic"]
    rows = marked.groupBy(*alike, "doc_id").agg(F.count("*").alias("n"))
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n")))
    nameless = F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0))
    groups = rows.groupBy(*alike).agg(F.sum("n").alias("n"), first.alias("first"), nameless.alias("nameless"))
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    originals = F.col("nameless") + F.when(F.col("first.doc_id") == smallest, F.col("first.n")).otherwise(0)
    split = groups.withColumn("originals", originals).select("part", "good", "toxic", F.inline(F.array(
        F.struct("fails", F.col("originals").alias("n")),
        F.struct(F.concat("fails", F.lit("E")).alias("fails"), (F.col("n") - F.col("originals")).alias("n")),
    )))
    return split.groupBy("part", "fails").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five filters remove, step by step, in each of their 120 orders.

    The filters remove texts with under 200 words (A), with fewer distinct words
    than half of all (B), with over 3 % capitals (C), with one of ``#$%&*|``
    (D), and texts that a smaller ``doc_id`` also has (E). Returns a row for
    each ``part`` (a value of ``lang``), ``filter_order`` and ``step``, with
    documents ``kept`` after the step, ``removed`` by it, ``redundant`` (they
    fail its filter but went earlier), ``unique_fails`` (they fail no other
    filter), ``good_lost`` and ``toxic_lost`` (removed ones labelled so), and
    ``shapley`` (what the filter removes, summed over all orders).

    A null text counts as empty and a null ``lang`` as an empty one. Rows with a
    null id are no copies. Rows that share id and text are no copies of each
    other. Documents with several labels are good or toxic if one says so. An
    empty table gives no rows.
    """
    counts = materialise(failure_counts(docs, labels), "failures")
    orders = F.lit(["".join(order) for order in permutations("ABCDE")])
    steps = counts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.lit([1, 2, 3, 4, 5])))
    steps = steps.selectExpr(
        "*", "substring(filter_order, step, 1) AS own", "substring(filter_order, 1, step - 1) AS before"
    ).selectExpr("*", "contains(fails, own) AS failing", "translate(before, fails, '') = before AS reached")

    def total(column: str, condition: str) -> Column:
        return F.expr(f"coalesce(sum({column}) FILTER (WHERE {condition}), 0)")

    report = steps.groupBy("part", "filter_order", "step", "own").agg(
        total("n", "reached AND NOT failing").alias("kept"),
        total("n", "reached AND failing").alias("removed"),
        total("n", "failing AND NOT reached").alias("redundant"),
        total("n", "fails = own").alias("unique_fails"),
        total("good", "reached AND failing").alias("good_lost"),
        total("toxic", "reached AND failing").alias("toxic_lost"),
    )
    return report.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")
