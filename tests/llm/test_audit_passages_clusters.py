"""Filter audit, benchmark passages and vector clusters against plain loops, on small rows made up for the tests."""

import hashlib
import itertools
import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from farelake.llm.centroids import cluster_vectors, nearest
from farelake.llm.decontamination import find_passages
from farelake.llm.filter_audit import BLOCK, audit_filters, byte_actions, text_signals

DOCS = "doc_id long, text string, lang string, part string, n long, items string, spans string"
LABELS = "doc_id long, quality int, toxic int, text string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, "p", 1, "x", "y") for i, t, lang in rows], DOCS)


def removals(docs, labels):
    """Every step of every order, by walking through the documents."""
    good, toxic = ({i for i, *marks in labels if marks[k] == 1 and i is not None} for k in (0, 1))
    parts = defaultdict(list)
    for i, text, lang in docs:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in docs),
        }
        parts[lang or ""].append(({f for f in fails if fails[f]}, i in good, i in toxic))
    out = []
    for part, rows in parts.items():
        steps, shapley = [], defaultdict(int)
        for order in itertools.permutations("ABCDE"):
            left, gone = rows, []
            for step, own in enumerate(order, 1):
                removed = [r for r in left if own in r[0]]
                left = [r for r in left if own not in r[0]]
                counts = (len(left), len(removed), sum(own in r[0] for r in gone), sum(r[0] == {own} for r in rows))
                steps.append((own, part, "".join(order), step, *counts, sum(r[1] for r in removed), sum(r[2] for r in removed)))
                gone += removed
                shapley[own] += len(removed)
        out += [(*row, shapley[own]) for own, *row in steps]
    return sorted(out)


def test_filter_audit_equals_walking_through_every_order(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["Aa", "b#", "c", "dé", "e", *map(str, range(300))][k:]) for _ in range(rng.choice([5, 250, 300])))
             for k in (0, 3, 5, 5, 5, 0)]
    texts += [None, "", "\n\t", "word " * 300, "LOUD " * 210, "日本 🙂"]
    rows = [(i, rng.choice(texts), rng.choice(["en", "fr", "", None])) for i in range(150)]
    rows += [(7, "same", "en"), (7, "same", "en"), (None, "same", "en"), (200, "same", "fr")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 150, 2)] + [(4, 1, 1), (None, 1, 1)]
    found = audit_filters(documents(spark, rows), spark.createDataFrame([(*r, "t") for r in labels], LABELS))
    assert sorted(map(tuple, found.collect())) == removals(rows, labels)


def test_filter_audit_of_an_empty_table(spark):
    assert audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).isEmpty()


@pytest.mark.parametrize("text", ["", " ", "é" * BLOCK, "Ab #é \x0b" * 200_000, "a" * (BLOCK - 1) + " Bcd", "x\x1cy\x85z"])
def test_transducer_counts_long_texts_in_blocks(text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    want = (len(words), len(set(words)), len(re.findall("[A-Z]", text)), text.count("#"), len(text))
    assert text_signals(text.encode(), byte_actions())[:5] == want


def passages(docs, items, window):
    """The same result from comparing every window of every document."""

    def split(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)

    known = defaultdict(set)
    for item, text in items:
        words = split(text)
        length = min(len(words), window)
        for at in range(len(words) - length + 1) if words else []:
            known[tuple(words[at : at + length])].add("" if item is None else str(item))
    out = []
    for i, text in docs:
        words, hit, found = split(text), set(), set()
        for length in range(1, window + 1):
            for at in range(len(words) - length + 1):
                if items_here := known.get(tuple(words[at : at + length])):
                    hit.update(range(at, at + length))
                    found |= items_here
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((i, len(words), len(hit), len(found), digest, bool(hit)))
    return sorted(out, key=str)


@pytest.mark.parametrize("vocabulary", [2, 8, 60])
def test_passages_equal_comparing_every_window(spark, vocabulary):
    rng = random.Random(vocabulary)
    words = [f"{c}{i}" for i in range(vocabulary) for c in "aÉB"]

    def text(n):
        return "".join(rng.choice(words) + rng.choice([" ", "-", "\n\n"]) for _ in range(n))

    items = [(i, text(rng.choice([1, 2, 3, 4, 5, 7, 9, 10, 11, 30]))) for i in range(12 if vocabulary > 2 else 4)]
    items += [(10, "another text"), (10, "another text"), (None, "nameless item here"), (77, None), (78, "?!")]
    docs = [(i, text(rng.choice([0, 3, 12, 60]))) for i in range(40)]
    docs += [(100 + i, text(1005) + (t or "") + text(9)) for i, (_, t) in enumerate(items)]
    docs += [(200, None), (201, ""), (202, "..."), (203, "ANOTHER TEXT"), (203, "nothing"), (203, "nothing"), (None, "another, text")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = find_passages(documents(spark, [(i, t, "en") for i, t in docs]), table)
    assert sorted(map(tuple, found.collect()), key=str) == passages(docs, items, 10)


def test_passages_of_empty_tables(spark):
    docs = documents(spark, [(1, "some words", "en"), (2, None, None)])
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[1:4] for r in find_passages(docs, nothing).orderBy("doc_id").collect()] == [(2, 0, 0), (0, 0, 0)]
    assert find_passages(docs.limit(0), nothing).isEmpty()


def test_threshold_walk_finds_the_nearest_centroid():
    rng = np.random.default_rng(5)
    for k, spread in ((1, 3), (7, 2), (40, 3), (40, 500)):
        centroids, vectors = (rng.integers(-spread, spread, (n, 6)) for n in (k, 3_000))
        every = np.square(vectors[:, None] - centroids[None]).sum(axis=2)
        cluster, distance = nearest(vectors, centroids)
        assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_clusters_equal_plain_rounds(spark):
    rng = random.Random(2)
    rows = [(i, [rng.choice([-1.5, 0.0, 1.0]) + rng.random() for _ in range(4)], "c") for i in range(300)]
    odd = [(900, None, "c"), (901, [], "c"), (902, [1.0] * 3, "c"), (903, [1.0, None, 1.0, 1.0], "c"),
           (904, [float("nan")] * 4, "c"), (905, [float("-inf")] * 4, "c")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, cluster string")
    found = cluster_vectors(table, clusters=9, rounds=3, dims=4)

    ordered = sorted(rows, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    vectors = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, _ in ordered}
    centroids = [vectors[i] for i, *_ in ordered[:9]]
    for step in range(4):
        placed = {i: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids)) for i, v in vectors.items()}
        for k in range(9) if step < 3 else []:
            if mine := [vectors[i] for i, (_, cluster) in placed.items() if cluster == k]:
                centroids[k] = [sum(column) // len(mine) for column in zip(*mine, strict=True)]
    of = defaultdict(int)
    for distance, k in placed.values():
        of[k] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    want = [(i, k, distance, of[k], sum(of.values()), digest[k]) for i, (distance, k) in placed.items()]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_clusters_of_few_and_huge_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert cluster_vectors(spark.createDataFrame([], schema), dims=2).isEmpty()
    rows = [(1, [1e300, -1e300]), (1, [1e300, -1e300]), (None, [0.0, 0.0])]
    found = cluster_vectors(spark.createDataFrame(rows, schema), dims=2).collect()
    assert sorted((r.vec_id or 0, r.distance, r.inertia) for r in found) == [(0, 0, 0), (1, 0, 0), (1, 0, 0)]
