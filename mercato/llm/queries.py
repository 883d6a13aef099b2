"""Jobs over a folder of corpus tables: each reads its table whole and returns one row per input row or group.

``location`` is the folder of ``documents``, ``labels``, ``benchmark`` and ``pages``,
one Parquet table each. Tokenizer files lie in the folder ``tokenizers``, by
default the one that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.bpe import ByteBpe
from mercato.llm.decontamination import benchmark_matches
from mercato.llm.near_duplicates import near_duplicate_groups
from mercato.llm.packing import pack_documents
from mercato.llm.page_text import extract_text
from mercato.llm.piece_bpe import PieceBpe
from mercato.llm.suffix_tree import score_texts
from mercato.llm.text import id_remainder
from mercato.llm.token_counts import token_counts
from mercato.llm.toxicity import learn_toxicity, toxic_probability

RANKS, PIECES = "byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model"
CONTEXT_TOKENS = 512
FOLDS = 5


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One table of the corpus folder."""
    return spark.read.parquet(f"{location}/{name}.parquet")


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    """Path of a tokenizer file."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def hex_digest(value: Column) -> Column:
    """SHA-256 in lower-case hexadecimal digits."""
    return F.sha2(value.cast("binary"), 256)


def token_id_digests(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests of both prove that the round trip is exact."""
    bpe = ByteBpe(spark, tokenizer_file(RANKS, tokenizers))
    return (table(spark, location, "documents").select("doc_id", bpe.round_trip(F.col("text")).alias("_")).select("doc_id", "_.*")
            .select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                    hex_digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
                    hex_digest(F.col("decoded")).alias("decoded_sha256")))


def piece_id_digests(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document with the SentencePiece model, end id included, and decode it again; digests of both."""
    bpe = PieceBpe(spark, tokenizer_file(PIECES, tokenizers))
    return (table(spark, location, "documents").select("doc_id", bpe.round_trip(F.col("text")).alias("_")).select("doc_id", "_.*")
            .select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                    hex_digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
                    hex_digest(F.col("decoded")).alias("decoded_sha256")))


def document_token_counts(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    counts = token_counts(table(spark, location, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def packed_documents(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as token ids in rows of 2,048, ready for training."""
    return pack_documents(table(spark, location, "documents"), tokenizer_file(RANKS, tokenizers))


def document_likelihoods(spark: SparkSession, location: str) -> DataFrame:
    """Likelihood of every document under a suffix tree learned from four fifths of them."""
    held_out = id_remainder(F.col("doc_id"), FOLDS) == 1
    scored = score_texts(table(spark, location, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Probability that each document is toxic, learned from the labels of four fifths of the ids."""
    docs = table(spark, location, "documents")
    held_out = id_remainder(F.col("doc_id"), FOLDS) == 0
    model = learn_toxicity(docs, table(spark, location, "labels"), ~held_out)
    return (docs.select("doc_id", held_out.alias("held_out"), toxic_probability(model, docs).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """The near-duplicate group of every document and whether it is the one to keep."""
    groups = near_duplicate_groups(table(spark, location, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Documents that contain benchmark passages, with the items concerned."""
    return benchmark_matches(table(spark, location, "documents"), table(spark, location, "benchmark"))


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every web page and its length in code points."""
    return (table(spark, location, "pages").select("page_id", "url", extract_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("bigint")))
