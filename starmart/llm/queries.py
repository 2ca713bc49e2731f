"""Jobs that apply each corpus operator, with production settings, to the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.alignment import link_frequencies, token_groups
from starmart.llm.credentials import LEARNT, PATTERNS, find_secrets, train_secrets
from starmart.llm.katz import katz_scores
from starmart.llm.languages import identify_languages, language_dictionaries
from starmart.llm.mixing import mix_sources
from starmart.llm.near_documents import near_duplicates
from starmart.llm.near_vectors import near_vectors
from starmart.llm.packing import pack, token_pieces
from starmart.llm.repeated_lines import without_repeated_lines
from starmart.session import written
from starmart.llm.top_k import top_k
from starmart.llm.toxicity import score_toxicity, train_toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(folds: int) -> Column:
    """Whether a document is held out: one in ``folds``, by the checksum of its id written as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), width=3, threshold=(85, 100))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return near_vectors(table(spark, folder, "embeddings"), threshold=0.95)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents takes from each, sources weighted 3, 1, 2 in turn."""
    mixed = mix_sources(table(spark, folder, "documents").select("doc_id", "text", "source"), weights=(3, 1, 2), share=1.5, max_repeats=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"), "source", "finish")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048."""
    pieces = written(token_pieces(table(spark, folder, "documents"), tokenizer_path(), length=2048), "token-pieces")
    return pack(pieces, length=2048)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    dictionaries = language_dictionaries(docs.where(~in_fold(5)).select("doc_id", "text", "lang"))
    found = identify_languages(docs, dictionaries)
    return found.select("doc_id", in_fold(5).alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best-scoring other vectors for every twentieth vector."""
    return top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = train_toxicity(docs, table(spark, folder, "labels").where(~in_fold(5)))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", in_fold(5).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a checksum of the patterns' spans, and all spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(docs, train_secrets(docs))
    written_out = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"] != LEARNT)
    return found.select(
        "doc_id", *(count(p[0]) for p in PATTERNS), F.sha2(written_out(base), 256).alias("base_sha256"), written_out(F.col("secrets")).alias("spans")
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a backoff model of nine tenths of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scores = katz_scores(docs, ~in_fold(10))
    return scores.select("doc_id", in_fold(10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without long lines that five or more documents share: counts of lines and a checksum of the rest."""
    kept = without_repeated_lines(table(spark, folder, "documents"), shortest=40, documents=5)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    groups = token_groups(table(spark, folder, "documents"), *paths)
    checksum = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = written(groups.select("doc_id", "n_a", "n_b", "n_groups", "n_links", checksum, "links", "block"), "token-groups")
    return link_frequencies(aligned, *paths)
