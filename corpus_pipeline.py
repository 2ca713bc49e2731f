"""From raw documents to packed training sequences.

Each stage takes what the one before it kept and returns the columns of ``documents``; the last returns the
place of every piece of text in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.credentials import redact_secrets, train_secrets
from starmart.llm.mixing import mixed_documents
from starmart.llm.near_documents import near_duplicates
from starmart.llm.packing import pack, token_pieces
from starmart.llm.queries import table, tokenizer_path
from starmart.llm.toxicity import score_toxicity, train_toxicity
from starmart.session import written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half."""
    model = train_toxicity(docs, table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).where(F.col("toxicity") < 0.5).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles.

    Rows are told apart by id and text together: different texts with one id, or without any, are judged each for itself,
    and of repeated rows one stays.
    """
    named = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(named.select(F.col("_row").alias("doc_id"), "text"), width=5, threshold=(80, 100), rows=5)
    first = groups.where("kept").select(F.col("doc_id").alias("_row")).distinct()
    return named.join(first, "_row", "left_semi").dropDuplicates(["_row", "doc_id"]).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked and lengths to match."""
    clean = redact_secrets(docs, train_secrets(docs))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for, in the order of the mix."""
    return mixed_documents(docs, weights=(3, 1, 2), share=1.5, max_repeats=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048."""
    return pack(written(token_pieces(docs, tokenizer_path(), length=2048), "token-pieces"), length=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing what each one keeps."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "pipeline")
    return docs
