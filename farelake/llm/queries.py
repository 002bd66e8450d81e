"""The text operators applied to the tables of a data folder.

Each function takes a session and the folder that holds ``documents.parquet``
or ``pages.parquet`` and covers the whole table. Vocabulary files come from
the folder that ``TOKENIZER_DIR`` names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.centroids import cluster_vectors
from farelake.llm.common import tokenizer_file
from farelake.llm.decontamination import find_passages
from farelake.llm.exact_dedup import mark_copies
from farelake.llm.filter_audit import audit_filters
from farelake.llm.forced_bpe import encode_documents
from farelake.llm.language_id import train_identifier
from farelake.llm.near_dedup import near_duplicates
from farelake.llm.packing import pack_documents
from farelake.llm.sharding import assign_shards
from farelake.llm.spot_signatures import compare_edits
from farelake.llm.token_counts import count_tokens
from farelake.llm.toxicity import train_toxicity
from farelake.llm.warc import archive_round_trip


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of equal row counts, compact in size, language and source."""
    assigned = assign_shards(documents(spark, data_dir), ["lang", "source"], 16)
    return assigned.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "cell",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document and whether they exceed a context of 4,096."""
    return count_tokens(documents(spark, data_dir), tokenizer_file("piece_bpe_32k.model"), 4096)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document, its likeness to an edited copy and to the next document, and its group."""
    return compare_edits(documents(spark, data_dir))


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    return encode_documents(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents packed into training sequences of 4,096 tokens."""
    return pack_documents(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal documents and the row of each that stays."""
    return mark_copies(documents(spark, data_dir))


def held_out(parts: int, part: int):
    """Whether a document is kept from training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of the labels is kept from training."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out(5, 0))
    score = train_toxicity(docs, labels)
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document; a quarter of them is kept from training."""
    docs = documents(spark, data_dir)
    identify = train_identifier(docs.filter(~held_out(4, 2)))
    found = docs.select("doc_id", held_out(4, 2).alias("held_out"), identify(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents and the one of each that stays."""
    return near_duplicates(documents(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page as read back from the archives it was written to."""
    return archive_round_trip(spark.read.parquet(f"{data_dir}/pages.parquet"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each language, in every order of applying them."""
    return audit_filters(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark items."""
    return find_passages(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty clusters of the embedding vectors."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
