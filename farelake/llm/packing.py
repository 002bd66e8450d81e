"""Packing tokenised documents into sequences of fixed capacity, best fit first.

Best-fit decreasing puts the longest piece first, each into the open sequence
with the least room that still holds it. Pieces of one length are
interchangeable, and so are sequences with equal room, so the packing of any
number of documents follows from the count of pieces per length: at most one
number per length reaches Spark's driver. A segment tree over the room left
finds the tightest open sequence in logarithmic time. The plan is a short list
of rules, which every task applies to its own pieces.
"""

from array import array
from collections import defaultdict
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.common import materialise, numbered, per_text, shipped_file
from farelake.llm.forced_bpe import encoder


class Room:
    """Segment tree over the room left: how many open sequences have each room."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.leaves)

    def add(self, room: int, sequences: int) -> None:
        at = room + self.leaves
        while at:
            self.tree[at] += sequences
            at //= 2

    def tightest(self, length: int) -> int | None:
        """The least room of an open sequence that is at least ``length``."""
        at = length + self.leaves
        while not self.tree[at]:
            while at & 1:  # a right child: everything further right is under an ancestor
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at + (not self.tree[2 * at])
        return at - self.leaves


def plan_packing(lengths: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing for ``lengths`` (count per length), as rules.

    A rule (length, first, sequence, each, offset) holds from the piece
    numbered ``first`` of that length on, up to the next rule: ``each`` pieces
    in a row go to each sequence from ``sequence`` on, from ``offset`` on.
    """
    room, rules, used = Room(capacity), [], 0
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room: first sequence, how many

    def put_back(left: int, first: int, count: int) -> None:
        if left and count:
            runs[left].append((first, count))
            room.add(left, count)

    for length in sorted(lengths, reverse=True):
        placed, waiting = 0, lengths[length]
        while waiting:
            left = room.tightest(length)
            if left is None:
                left = capacity
                first, count = used, -(-waiting // (capacity // length))
                used += count
            else:
                first, count = runs[left].pop()
                room.add(left, -count)
            each = min(left // length, waiting)
            filled = min(count, waiting // each)
            rules.append((length, placed, first, each, capacity - left))
            put_back(left - each * length, first, filled)
            put_back(left, first + filled, count - filled)
            placed += filled * each
            waiting -= filled * each
    return rules


def tokenised_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's ids and an end id, cut after each ``capacity`` ids.

    Columns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.
    """
    spec = shipped_file(docs.sparkSession, vocabulary)
    end, width = array("I", [end_id]).tobytes(), 4 * capacity

    def make():
        encode = encoder(spec.value).encode

        def apply(text: bytes) -> tuple:
            ids = encode(text) + end
            parts = [ids[i : i + width] for i in range(0, len(ids), width)]
            return [len(p) // 4 for p in parts], [crc32(p) for p in parts]

        return apply

    cut = per_text(make, "length array<long>, ids_crc32 array<long>")(F.col("text"))
    return (
        docs.select("doc_id", cut.alias("cut"))
        .select("doc_id", F.posexplode(F.arrays_zip("cut.length", "cut.ids_crc32")).alias("piece", "p"))
        .select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"), "p.length", "p.ids_crc32")
    )


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Place every piece of every document: ``sequence_id`` and ``offset`` there.

    Sequences hold at most ``capacity`` ids and have no gaps. A null or empty
    text is one piece that holds the end id. Repeated rows are packed as often
    as they occur; no documents give no rows.
    """
    pieces = materialise(tokenised_pieces(docs, vocabulary, capacity, end_id), "pieces")
    totals = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    rules = np.array(plan_packing(totals, capacity), "int64").reshape(-1, 5)
    rules = docs.sparkSession.sparkContext.broadcast(rules[np.lexsort((rules[:, 1], rules[:, 0]))])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        starts = rules.value[:, 0] << 48 | rules.value[:, 1]
        wanted = length.to_numpy() << 48 | number.to_numpy()
        rule = rules.value[np.searchsorted(starts, wanted, "right") - 1]
        nth = number.to_numpy() - rule[:, 1]
        return pd.DataFrame(
            {"sequence_id": rule[:, 2] + nth // rule[:, 3], "offset": rule[:, 4] + nth % rule[:, 3] * rule[:, 0]}
        )

    placed = numbered(pieces, "length", ["doc_id", "piece", "ids_crc32"]).withColumn("place", place("length", "number"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.*")
