"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before kept. Toxic documents,
texts in no known language, exact copies and near-duplicates go; what is left
is packed into sequences of 4,096 tokens.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.common import materialise, tokenizer_file
from farelake.llm.exact_dedup import mark_copies
from farelake.llm.language_id import train_identifier
from farelake.llm.near_dedup import near_duplicates
from farelake.llm.packing import pack_documents
from farelake.llm.toxicity import train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below one half, by a model learned from the folder's labels."""
    score = train_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.filter(score(F.col("text")) < 0.5)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that read like one of the languages in ``lang``; texts without letters stay."""
    return docs.filter(train_identifier(docs)(F.col("text"))["accepted"])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each distinct text."""
    marked = materialise(mark_copies(docs), "copies")
    copies = marked.filter(~F.col("kept")).select(F.col("doc_id").alias("copy_id"), F.col("text_sha256").alias("copy_of"))
    same = docs["doc_id"].eqNullSafe(copies["copy_id"]) & (
        F.sha2(F.coalesce(docs["text"], F.lit("")), 256) == copies["copy_of"]
    )
    left = docs.join(copies.distinct(), same, "left_anti")
    # Rows that repeat both id and text are all marked kept.
    repeated = marked.filter("kept").groupBy("doc_id", "text_sha256").count().filter("count > 1")
    return left if repeated.isEmpty() else left.dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 or more; rows with a null id stay."""
    copies = near_duplicates(docs, percent=80).filter(~F.col("kept")).select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each piece of each document with its sequence and its place there."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), name)
    return docs
