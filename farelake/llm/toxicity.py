"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon holds words that labelled toxic texts use far more often than
clean ones. A word of a text that is not in it is sought among the terms one
edit away, by walking the lexicon's trie with a Levenshtein automaton: a
branch ends as soon as no term below it can match. Each hit counts by its
context: less inside quotation marks or after a word of reporting, more next
to a word that addresses the reader. A logistic model turns a text's hits into
a score.
"""

import re
from collections import defaultdict
from functools import partial
from uuid import uuid4

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.common import kept_in_worker, per_text

#: Labelled texts from which lexicon and model are learned, at most.
TRAINING_ROWS = 40_000
LEAST_TEXTS = 5
LEAST_WEIGHT = 1.0
#: Letters and weight from which a term also catches words one edit away.
NEAR_LETTERS, NEAR_WEIGHT = 5, 2.5
REMEMBERED_WORDS = 500_000
WORD = re.compile(r"\w+")
QUOTES = "\"“”«»„"
ADDRESSING = frozenset("you your yourself u ur du dich dir ihr tu toi te vous tú ti usted".split())
REPORTING = frozenset("said says called wrote quote quoted sagte nannte schrieb dit écrit appelé dijo llamó escribió".split())
#: Digits that stand for letters inside a word.
DISGUISES = str.maketrans("013457", "oieast")
FEATURES = 6


class Lexicon:
    """Weighted terms, the strong ones also in a trie."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self.root: dict = {}
        #: First and last halves of the terms by length: a single edit leaves one of both whole.
        self.firsts, self.lasts = defaultdict(set), defaultdict(set)
        for term in (t for t, w in weights.items() if len(t) >= NEAR_LETTERS and w >= NEAR_WEIGHT):
            node = self.root
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = term
            half = len(term) // 2
            self.firsts[len(term)].add(term[:half])
            self.lasts[len(term)].add(term[half:])
        self.seen: dict[str, tuple[float, bool] | None] = {}

    def find(self, word: str) -> tuple[float, bool] | None:
        """Weight of ``word``, and whether it is a term as it stands; None if it is near no term."""
        if word in self.weights:
            return self.weights[word], True
        for length in range(max(len(word) - 1, NEAR_LETTERS), len(word) + 2):
            half = length // 2
            if word[:half] in self.firsts.get(length, ()) or word[half - length :] in self.lasts.get(length, ()):
                near = self.within_one_edit(word)
                return (max(map(self.weights.__getitem__, near)), False) if near else None
        return None

    def within_one_edit(self, word: str) -> list[str]:
        """Terms of the trie at Levenshtein distance 1.

        The automaton's state is two sets of places in the word, as bits:
        those reached without an edit and those reached with at most one.
        """
        places = defaultdict(int)
        for i, letter in enumerate(word):
            places[letter] |= 1 << i
        found, end, open_ = [], 1 << len(word), [(self.root, 1, 3)]
        while open_:
            node, exact, edited = open_.pop()
            for letter, below in node.items():
                if not letter:
                    if edited & end:
                        found.append(below)
                    continue
                same = places.get(letter, 0)
                straight = (exact & same) << 1
                bent = (edited & same) << 1 | exact | exact << 1 | straight | straight << 1
                if bent:
                    open_.append((below, straight, bent))
        return found

    def features(self, text: str) -> list[float]:
        """What the model sees of a text: strength, number and density of its hits."""
        text = text.lower()
        words = WORD.findall(text)
        if len(self.seen) > REMEMBERED_WORDS:
            self.seen.clear()
        for word in {*words}.difference(self.seen):
            plain = word if word.isalpha() or word.isdigit() else word.translate(DISGUISES)
            self.seen[word] = self.find(plain)
        if not any(map(self.seen.__getitem__, {*words})):
            return [0.0] * FEATURES
        exact, near = [], []
        for i, word in enumerate(words):
            if hit := self.seen[word]:
                (exact if hit[1] else near).append((i, hit[0]))
        quoted = self.quoted_words(text, [i for i, _ in exact + near])
        weigh = partial(self.in_context, words, quoted)
        strong, weak = [*map(weigh, exact)], [*map(weigh, near)]
        terms = {words[i] for i, _ in exact}
        return [
            np.log1p(sum(strong)), max(strong, default=0.0), np.log1p(len(terms)),
            np.log1p(100 * sum(strong) / len(words)), np.log1p(sum(weak)), np.log1p(100 * sum(weak) / len(words)),
        ]

    @staticmethod
    def quoted_words(text: str, hits: list[int]) -> set[int]:
        """Which of the words numbered ``hits`` stand between two quotation marks of one line."""
        if not any(q in text for q in QUOTES):
            return set()
        wanted, quoted, number = {*hits}, set(), 0
        for line in text.split("\n"):
            parts = re.split(f"[{QUOTES}]", line)
            for k, part in enumerate(parts):
                n = len(WORD.findall(part))
                if k % 2 and k + 1 < len(parts):
                    quoted |= wanted.intersection(range(number, number + n))
                number += n
        return quoted

    @staticmethod
    def in_context(words: list[str], quoted: set[int], hit: tuple[int, float]) -> float:
        """The hit's weight, by the three words on each side and by quotation marks."""
        i, weight = hit
        around = {*words[max(0, i - 3) : i + 4]}
        if i in quoted or around & REPORTING:
            return weight * 0.5
        return weight * (1.25 if around & ADDRESSING else 1.0)


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Words that toxic texts use more than clean ones, with a cautious log ratio as weight."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    used = labelled.select("toxic", F.explode(words).alias("word")).filter("length(word) BETWEEN 3 AND 40")
    texts = labelled.groupBy("toxic").count().collect()
    total = {0: 1, 1: 1} | {r["toxic"]: r["count"] for r in texts}
    counts = used.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    ratio = F.log((F.col("toxic") + 0.5) / total[1]) - F.log((F.col("clean") + 0.5) / total[0])
    doubt = 2 * F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    kept = counts.filter(F.col("toxic") >= LEAST_TEXTS).withColumn("weight", ratio - doubt)
    return {r["word"]: r["weight"] for r in kept.filter(F.col("weight") >= LEAST_WEIGHT).collect()}


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Coefficients, the constant first, by Newton steps with a ridge penalty."""
    x = np.column_stack([np.ones(len(x)), x])
    beta, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty
        beta += np.linalg.solve(hessian, x.T @ (y - p) - penalty @ beta)
    return beta


def text_features(shipped, key: str):
    """Column function giving the features of a text for a broadcast lexicon."""

    def make():
        terms = kept_in_worker(key, lambda: Lexicon(shipped.value))
        return lambda text: (terms.features(text.decode("utf-8", "replace")),)

    return per_text(make, "x array<double>")


def train_toxicity(docs: DataFrame, labels: DataFrame):
    """Column function scoring texts from 0 to 1, learned from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``TRAINING_ROWS`` labelled texts are used, chosen by a hash of the
    id. Labels without a value are left out. Without labels of both kinds
    every text scores the share of toxic labels, or 0 without any.
    """
    spark = docs.sparkSession
    chosen = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(TRAINING_ROWS)
    labelled = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    shipped, key = spark.sparkContext.broadcast(learn_lexicon(labelled)), uuid4().hex
    seen = labelled.select("toxic", text_features(shipped, key)(F.col("text")).alias("f")).select("toxic", "f.x")
    rows = seen.collect()
    beta = fit_logistic(np.array([r["x"] for r in rows]).reshape(-1, FEATURES), np.array([r["toxic"] for r in rows]))

    def make():
        terms = kept_in_worker(key, lambda: Lexicon(shipped.value))

        def apply(text: bytes) -> tuple:
            total = beta[0] + np.dot(beta[1:], terms.features(text.decode("utf-8", "replace")))
            return (float(1 / (1 + np.exp(-np.clip(total, -30, 30)))),)

        return apply

    return lambda text: per_text(make, "score double")(text)["score"]
