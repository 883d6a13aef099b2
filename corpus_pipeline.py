"""Prepare a text corpus for training: filter, deduplicate, decontaminate and encode it.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before kept, and the folder of corpus tables (``labels`` and ``benchmark``
are read from there). ``run`` applies them to the table ``documents`` and writes
every step's result to the cluster's shared folder, so that a failure repeats one
step only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.bpe import ByteBpe
from mercato.llm.decontamination import without_benchmark
from mercato.llm.near_duplicates import without_near_duplicates
from mercato.llm.queries import RANKS, table, tokenizer_file
from mercato.llm.toxicity import learn_toxicity, toxic_probability
from mercato.session import work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are likelier ordinary than toxic."""
    model = learn_toxicity(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"), F.lit(True))
    return docs.where(toxic_probability(model, docs) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that quote no benchmark item."""
    return without_benchmark(docs, table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, their number, and whether they decode to the same text."""
    bpe = ByteBpe(spark, tokenizer_file(RANKS))
    encoded = docs.select("doc_id", "text", bpe.round_trip(F.col("text")).alias("_encoded")).select("doc_id", "text", "_encoded.*")
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", F.col("ids").alias("token_ids"), F.size("ids").alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("token_ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = table(spark, sf_dir, "documents")
    folder = work_path(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
