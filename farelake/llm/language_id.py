"""Language identification with character models smoothed by interpolated Kneser-Ney.

One model per language predicts each letter of a word from the three before
it. The counts behind it cover every training document. A model is a set of
sorted arrays of hashed letter sequences, so memory is small and a batch of
words is scored by binary search. A text gets the language with the lowest
cross-entropy per letter; one that is closer to random letters than to its best
language's own texts is rejected.
"""

import re
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from farelake.llm.common import hash_runs, kept_in_worker, materialise, per_text

ORDER = 4
START, END = "\x02", "\x03"
#: Numbers such as fractions and circled digits, which regular expressions take for letters.
NUMBERS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isalnum() and not c.isalpha() and not c.isdecimal())
#: Longer runs of letters are cut into parts of 32.
WORD = re.compile(rf"[^\W\d_{NUMBERS}]{{1,32}}")
#: The same for texts without numbers from U+10000 on, which a pattern tests one by one.
FAST_WORD = re.compile(rf"[^\W\d_{''.join(c for c in NUMBERS if c < '\U00010000')}]{{1,32}}")
HIGH = re.compile("[\U00010000-\U0010ffff]")
HIGH_NUMBERS = {c for c in NUMBERS if c >= "\U00010000"}
REMEMBERED_WORDS = 400_000
#: Texts with fewer letters and word ends are too short to be rejected.
REJECT_FROM = 40


def words_of(text: str) -> list[str]:
    """The runs of letters of ``text``, in lower case."""
    text = text.lower()
    return (FAST_WORD if HIGH_NUMBERS.isdisjoint(HIGH.findall(text)) else WORD).findall(text)


def letter_counts(docs: DataFrame) -> DataFrame:
    """How often each sequence of four letters occurs per ``lang``, over all of ``docs``."""

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: dict[str, Counter] = defaultdict(Counter)

        def flush() -> pd.DataFrame:
            found = Counter()
            for lang, own in words.items():
                for word, n in own.items():
                    padded = START * (ORDER - 1) + word + END
                    for i in range(len(word) + 1):
                        found[lang, padded[i : i + ORDER]] += n
            words.clear()
            return pd.DataFrame([(*k, n) for k, n in found.items()], columns=["lang", "letters", "n"])

        for part in parts:
            for lang, text in zip(part["lang"], part["text"], strict=True):
                words[lang].update(words_of(text.decode("utf-8", "replace")))
                if sum(map(len, words.values())) > REMEMBERED_WORDS:
                    yield flush()
        yield flush()

    rows = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", F.col("text").cast("binary"))
    counted = rows.mapInPandas(count, "lang string, letters string, n long")
    return counted.groupBy("lang", "letters").agg(F.sum("n").alias("n"))


def codes_of(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), "uint32").astype("uint64")


@F.pandas_udf(LongType())
def hashed(letters: pd.Series) -> pd.Series:
    """The hash of each letter sequence; all have the same length."""
    codes = codes_of("".join(letters)).reshape(len(letters), -1) if len(letters) else np.zeros((0, 0), "uint64")
    length = codes.shape[1]
    return pd.Series(np.broadcast_to(hash_runs(codes.T, length)[:1], (1, len(letters)))[0].view("int64"))


def sorted_table(rows: DataFrame, languages: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``letters`` in order, and the logarithm of their ``values`` in each language."""
    logs = F.transform("values", lambda v: F.ln(v).cast("float"))
    table = rows.select(hashed("letters").alias("hash"), logs.alias("values")).toArrow()
    hashes = table["hash"].to_numpy().view("uint64")
    values = table["values"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(hashes), languages)
    order = np.argsort(hashes)
    return hashes[order], values[order]


class LanguageModels:
    """Log probabilities of all languages in sorted hash arrays, one per sequence length."""

    def __init__(self, counts: DataFrame):
        """Smooth the stored ``counts`` of ``letter_counts``, all of them, in Spark."""
        self.languages = sorted(r["lang"] for r in counts.select("lang").distinct().collect())
        self.tables, self.spares = {}, {}
        if not self.languages:
            return

        def in_each(rows: DataFrame, value: str, missing: float) -> DataFrame:
            """``value`` of each sequence in every language."""
            found = rows.groupBy("letters").agg(F.map_from_entries(F.collect_list(F.struct("lang", value))).alias("found"))
            each = F.transform(F.lit(self.languages), lambda lang: F.coalesce(F.try_element_at("found", lang), F.lit(missing)))
            return found.select("letters", each.alias("values"))

        shares, spares = {}, {}
        for length in range(ORDER, 0, -1):
            rare = counts.groupBy("lang").agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice"))
            discount = F.when(F.col("once") > 0, F.col("once") / (F.col("once") + 2 * F.col("twice"))).otherwise(0.5)
            rare = F.broadcast(rare.select("lang", F.least(F.greatest(discount, F.lit(0.1)), F.lit(0.9)).alias("discount")))
            context = F.substring("letters", 1, length - 1)
            contexts = counts.groupBy("lang", context.alias("context")).agg(F.sum("n").alias("total"), F.count("*").alias("follow"))
            contexts = contexts.join(rare, "lang")
            own = counts.withColumn("context", context).join(contexts, ["lang", "context"])
            own = own.withColumn("share", F.greatest(F.col("n") - F.col("discount"), F.lit(0.0)) / F.col("total"))
            # The share of probability that a context leaves to the shorter one; all of it if it is unknown.
            left = contexts.withColumn("spare", F.col("discount") * F.col("follow") / F.col("total"))
            shares[length] = in_each(own, "share", 0.0)
            spares[length] = materialise(in_each(left.withColumnRenamed("context", "letters"), "spare", 1.0), "spares")
            # Shorter sequences count by how many different letters stand before them.
            shorter = counts.groupBy("lang", F.expr("substring(letters, 2)").alias("letters")).agg(F.count("*").alias("n"))
            counts = materialise(shorter, "letters") if length > 1 else counts

        below = None
        for length in range(1, ORDER + 1):
            rows = shares[length].toDF("whole", "share").withColumn("context", F.substring("whole", 1, length - 1))
            rows = rows.join(spares[length].toDF("context", "spare"), "context")
            if below is None:
                rows = rows.withColumn("below", F.transform("share", lambda _: F.lit(1e-4)))
            else:
                rows = rows.withColumn("end", F.expr("substring(whole, 2)")).join(below.toDF("end", "below"), "end")
            passed = F.zip_with("spare", "below", lambda x, y: x * y)
            chance = F.zip_with("share", passed, lambda x, y: x + y)
            below = materialise(rows.select(F.col("whole").alias("letters"), chance.alias("values")), "chances")
            self.tables[length] = sorted_table(below, len(self.languages))
            self.spares[length] = sorted_table(spares[length], len(self.languages))

    def score(self, words: list[str]) -> np.ndarray:
        """For each word its log probability in every language, then its number of predicted letters."""
        codes = codes_of("".join(START * (ORDER - 1) + w + END for w in words))
        found = np.zeros((len(codes), len(self.languages)), "float32")
        open_ = np.flatnonzero(codes != ord(START))
        for length in range(ORDER, 0, -1):
            hashes, values = self.tables[length]
            keys = hash_runs(codes, length)[open_ - length + 1]
            at = np.minimum(np.searchsorted(hashes, keys), max(len(hashes) - 1, 0))
            hit = hashes[at] == keys if len(hashes) else np.zeros(len(keys), bool)
            found[open_[hit]] += values[at[hit]]
            open_ = open_[~hit]
            if length > 1 and len(open_):
                contexts, spare = self.spares[length]
                keys = hash_runs(codes, length - 1)[open_ - length + 1]
                at = np.minimum(np.searchsorted(contexts, keys), max(len(contexts) - 1, 0))
                known = contexts[at] == keys if len(contexts) else np.zeros(len(keys), bool)
                found[open_[known]] += spare[at[known]]
        found[open_] += np.log(1e-4)
        lengths = np.array([len(w) + ORDER for w in words])
        sums = np.add.reduceat(found, np.cumsum(lengths) - lengths, axis=0)
        return np.column_stack([sums, lengths - ORDER + 1])


class TextScorer:
    """Scores texts word by word, remembering the words seen before."""

    def __init__(self, models: LanguageModels):
        self.models = models
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.models.languages) + 1))

    def entropies(self, text: str) -> tuple[np.ndarray, int] | None:
        """Cross-entropy per letter in every language, and the letters counted; None without letters."""
        words = words_of(text)
        if not words:
            return None
        if len(self.rows) > REMEMBERED_WORDS:
            self.clear()
        fresh = [*{*words}.difference(self.rows)]
        if fresh:
            used = len(self.rows)
            if used + len(fresh) > len(self.scores):
                spare = np.zeros((used + 2 * len(fresh) + 10_000, self.scores.shape[1]))
                self.scores = np.concatenate([self.scores[:used], spare])
            self.scores[used : used + len(fresh)] = self.models.score(fresh)
            self.rows.update(zip(fresh, range(used, used + len(fresh)), strict=True))
        total = self.scores[np.fromiter(map(self.rows.__getitem__, words), "int64", len(words))].sum(axis=0)
        return -total[:-1] / total[-1], int(total[-1])


class LanguageIdentifier:
    """Models of all languages with, per language, the cross-entropy beyond which texts are rejected."""

    def __init__(self, spark, models: LanguageModels, limits: dict[str, float], key: str):
        """``key`` names the models, whose scores for words a worker keeps between tasks."""
        self.shipped = spark.sparkContext.broadcast((models, limits))
        self.key = key

    def __call__(self, text):
        """Struct of ``lang_pred``, ``score`` (0 to 1), ``entropy`` and ``accepted`` for a text column.

        A text that is null or has no letter gets ``und`` with score 0 and is
        accepted: nothing speaks against it.
        """
        shipped, key = self.shipped, self.key

        def make():
            models, limits = shipped.value
            scorer = kept_in_worker(key, lambda: TextScorer(models))

            def apply(text: bytes) -> tuple:
                found = scorer.entropies(text.decode("utf-8", "replace")) if models.languages else None
                if found is None:
                    return "und", 0.0, None, True
                entropy, letters = found
                best = int(entropy.argmin())
                lang, least = models.languages[best], float(entropy[best])
                share = 1 / float(np.exp(np.minimum(least - entropy, 0) * 10).sum())
                return lang, share, least, letters < REJECT_FROM or least <= limits.get(lang, np.inf)

            return apply

        return per_text(make, "lang_pred string, score double, entropy double, accepted boolean")(text)


def train_identifier(docs: DataFrame) -> LanguageIdentifier:
    """Learn from the ``text`` and ``lang`` of all of ``docs``; rows without either are left out."""
    spark = docs.sparkSession
    counts = materialise(letter_counts(docs), "letters")
    models, key = LanguageModels(counts), uuid4().hex
    scored = docs.filter("lang IS NOT NULL").select(
        "lang", LanguageIdentifier(spark, models, {}, key)(F.col("text")).alias("found")
    )
    # Inside the mean, not as a filter, which would score every text twice.
    right = F.when(F.col("found.lang_pred") == F.col("lang"), F.col("found.entropy"))
    means = scored.groupBy("lang").agg(F.avg(right).alias("mean")).filter("mean IS NOT NULL")
    distinct = counts.groupBy("lang").agg(F.count_distinct(F.expr("right(letters, 1)")).alias("letters"))
    letters = {r["lang"]: r["letters"] for r in distinct.collect()}
    # Halfway between a language's own texts and letters drawn at random.
    limits = {r["lang"]: (r["mean"] + float(np.log(letters[r["lang"]]))) / 2 for r in means.collect()}
    return LanguageIdentifier(spark, models, limits, key)
