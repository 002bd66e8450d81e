"""BPE encoding and decoding by cutting words where no merge can happen.

A byte-pair merge always yields a vocabulary token. So where two neighbouring
bytes never stand together inside any token, no merge crosses between them:
the word can be cut there and its fragments encoded on their own. White space
and the tokenizer's split pattern give further certain cuts. Fragments and
words repeat across documents, so each worker remembers what it has encoded.

The vocabulary file is a ``tokenizers`` JSON file of a BPE with word-end
suffix whose normaliser applies NFC, merges white space and lower-cases.
"""

import json
from array import array
from hashlib import sha256
from operator import add
from unicodedata import normalize

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from farelake.llm.common import kept_in_worker, per_text, shipped_file

REMEMBERED_WORDS = 600_000
#: Below this character Python's and the tokenizer's case tables agree.
PLAIN_BELOW = "ɐ"


class ForcedBoundaryBPE(dict):
    """Encoder and decoder; as a mapping, from a space-free chunk to its packed ids."""

    def __init__(self, spec: bytes):
        super().__init__()
        self.library = Tokenizer.from_str(spec.decode())
        self.library.no_truncation()
        self.library.no_padding()
        parsed = json.loads(spec)
        model = parsed["model"]
        self.suffix = model["end_of_word_suffix"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.inner = models.BPE(model["vocab"], merges)
        self.final = models.BPE(model["vocab"], merges, end_of_word_suffix=self.suffix)
        split = next(p["pattern"]["Regex"] for p in parsed["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(split).findall
        if not all(t["content"].startswith("<|") for t in parsed["added_tokens"]):
            raise ValueError("added tokens must start with <|")
        self.tokens = {i: t for t, i in self.library.get_vocab(with_added_tokens=True).items()}
        self.byte_names = byte_names()
        self.joined = set()
        for token in model["vocab"]:
            token = token.removesuffix(self.suffix)
            self.joined.update(map("".join, zip(token, token[1:], strict=False)))

    def encode(self, text: bytes) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        # The strings of added tokens keep their case.
        chunks = text.split() if b"<|" in text else text.lower().split()
        return b"".join(map(self.__getitem__, chunks))

    def decode(self, ids: bytes) -> str:
        """Text of packed ids: their tokens, separated by spaces."""
        return " ".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))

    def __missing__(self, chunk: bytes) -> bytes:
        if chunk.isalpha():
            ids = self.word(chunk.lower().decode())
        elif chunk[-1] in b".," and chunk[:-1].isalpha():
            return self[chunk[:-1]] + self[chunk[-1:]]
        else:
            text = chunk.decode("utf-8", "replace")
            if not text.isprintable() or max(text) >= PLAIN_BELOW or b"<|" in chunk:
                ids = pack(self.library.encode(text, add_special_tokens=False).ids)
            else:
                ids = b"".join(map(self.word, self.split(normalize("NFC", text).lower())))
        if len(chunk) < 64:
            self[chunk] = ids
        return ids

    def word(self, word: str) -> bytes:
        """Ids of one lower-case word of the split pattern, fragment by fragment."""
        if not word.isascii():
            word = "".join(map(self.byte_names.__getitem__, word.encode()))
        if self.joined.issuperset(map(add, word, word[1:])):
            return pack([t.id for t in self.final.tokenize(word)])
        *inner, last = self.fragments(word)
        ids = [t.id for fragment in inner for t in self.inner.tokenize(fragment)]
        return pack(ids + [t.id for t in self.final.tokenize(last)])

    def fragments(self, word: str) -> list[str]:
        """``word`` cut between bytes that no token holds side by side."""
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.joined]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)], strict=True)]


def byte_names() -> list[str]:
    """The character that stands for each byte: itself if visible, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    names, spare = [], 256
    for byte in range(256):
        names.append(chr(byte if byte in visible else spare))
        spare += byte not in visible
    return names


def pack(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def encoder(spec: bytes) -> ForcedBoundaryBPE:
    """The worker's encoder for a vocabulary, with what it remembers."""
    return kept_in_worker(("bpe", spec), lambda: ForcedBoundaryBPE(spec))


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every text: ``doc_id``, ``n_tokens`` and digests of ids and decoded text.

    ``vocabulary`` is the path of the JSON file on Spark's driver. A null text
    counts as empty; repeated rows give repeated results.
    """
    spec = shipped_file(docs.sparkSession, vocabulary)

    def make():
        bpe = encoder(spec.value)

        def apply(text: bytes) -> tuple:
            ids = bpe.encode(text)
            return len(ids) // 4, sha256(ids).hexdigest(), sha256(bpe.decode(ids).encode()).hexdigest()

        return apply

    digest = per_text(make, "n_tokens long, ids_sha256 string, decoded_sha256 string")
    return docs.select("doc_id", digest(F.col("text")).alias("code")).select("doc_id", "code.*")
