"""Token counts of texts of any length, by overlapping chunks that meet at sure boundaries.

A huge document is encoded in chunks that overlap. A token boundary between
two characters that no vocabulary piece holds side by side is stable: no merge
crosses it, whatever stands left or right. Two neighbouring chunks are spliced
at such a boundary inside their overlap. When the overlap has none, it is
widened, at worst to the rest of the document.

Counts equal those of ``sentencepiece`` over the whole text, for BPE models
that leave the text as it is but for a leading space.
"""

import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.common import kept_in_worker, per_text, shipped_file

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 256
REMEMBERED_PARTS = 1_000_000
SPACE = "▁"


class TokenCounter(dict):
    """Counter for one model; as a mapping, from a space-free part of a text to its token count."""

    def __init__(self, model: bytes, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        super().__init__()
        if not 0 < overlap < chunk:
            raise ValueError("the overlap must be positive and shorter than a chunk")
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        self.joined = set()
        for i in range(self.library.get_piece_size()):
            if not (self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i)):
                piece = self.library.id_to_piece(i)
                self.joined.update(map("".join, zip(piece, piece[1:], strict=False)))
        #: Whether a space after another character always starts a new token.
        self.spaces_cut = not any(b == SPACE != a for a, b in self.joined)

    def count(self, text: str) -> int:
        if len(text) > self.chunk:
            return self.spliced(text)
        if not self.spaces_cut or "  " in text or SPACE in text or text[:1] == " " or text[-1:] == " ":
            return len(self.library.encode(text))
        if len(self) > REMEMBERED_PARTS:
            self.clear()
        return sum(map(self.__getitem__, text.split(" ")))

    def __missing__(self, part: str) -> int:
        found = len(self.library.encode(part))
        if len(part) < 64:
            self[part] = found
        return found

    def spliced(self, text: str) -> int:
        """Tokens of a text longer than a chunk; only neighbouring chunks are in memory."""
        total = begin = counted = 0
        size, overlap = self.chunk, self.overlap
        here = self.offsets(text, 0, size)
        while begin + size < len(text):
            end = begin + size
            there = self.offsets(text, end - overlap, end - overlap + size)
            shared = {at for at in there if end - overlap < at < end and self.stable(text, at)}
            splice = max(shared.intersection(here), default=None)
            if splice is None:
                size, overlap = 2 * size, 2 * overlap
                here = self.offsets(text, begin, begin + size)
                continue
            total += sum(counted <= at < splice for at in here)
            begin, counted, here = end - overlap, splice, there
            overlap = self.overlap
        return total + sum(at >= counted for at in here)

    def stable(self, text: str, at: int) -> bool:
        """Whether no piece can hold the characters on both sides of ``at``."""
        return text[at - 1 : at + 1].replace(" ", SPACE) not in self.joined

    def offsets(self, text: str, start: int, end: int) -> list[int]:
        """Where in ``text`` each token of ``text[start:end]`` starts.

        The space that the model puts before a chunk can only change tokens
        before the first stable boundary, which belong to the chunk before.
        """
        coded = self.library.encode(text[start:end], return_type="offset_mapping")
        return [start + begin for begin, _ in coded["offsets"]]


def counter(model: bytes) -> TokenCounter:
    """The worker's counter for a model, with what it remembers."""
    return kept_in_worker(("tokens", model), lambda: TokenCounter(model))


def count_tokens(docs: DataFrame, model: str, limit: int) -> DataFrame:
    """Tokens per document: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``model`` is the path of the sentencepiece file on Spark's driver. A null
    text counts as empty and has no token; repeated rows give repeated results.
    """
    shipped = shipped_file(docs.sparkSession, model)

    def make():
        tokens = counter(shipped.value)
        return lambda text: (len(text), tokens.count(text.decode("utf-8", "replace")))

    counted = per_text(make, "n_bytes long, n_tokens long")
    return docs.select("doc_id", counted(F.col("text")).alias("n")).select(
        "doc_id", "n.*", (F.col("n.n_tokens") > limit).alias("over_limit")
    )
