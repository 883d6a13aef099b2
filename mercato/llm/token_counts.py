"""Exact token counts per document without making token ids for documents.

A tokenizer never merges across the cuts described in ``bpe``, so a text has
as many tokens as its chunks together. The same chunks recur all over a corpus:
each distinct one is tokenized once, and its count is joined to the documents that
have it and summed per document. Counts of frequent chunks are broadcast instead.
Frequent means a share of all chunks, so there are at most ``1 / MIN_SHARE`` of them
in a corpus of any size; they are the ones that would make a join uneven.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mercato.llm.bpe import CHUNK
from mercato.llm.text import blocks, distinct_pieces, piece_occurrences, stored

MIN_SHARE = 1e-6


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, built once per Python worker."""
    return Tokenizer.from_str(definition)


class TextSplitter:
    """Cuts texts into chunks; the tokenizer's special strings, which it looks for first, are chunks of their own."""

    def __init__(self, special: list[str]) -> None:
        self.special = sorted(special, key=len, reverse=True)

    def __call__(self, text: str) -> list[str]:
        return self.cut(text, self.special)

    def cut(self, text: str, special: list[str]) -> list[str]:
        if not special:
            return CHUNK.findall(text)
        if special[0] not in text:
            return self.cut(text, special[1:])
        first, *rest = text.split(special[0])
        chunks = self.cut(first, special[1:])
        for part in rest:
            chunks += [special[0], *self.cut(part, special[1:])]
        return chunks


def token_counts(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text.

    ``tokenizer_path`` is the JSON file of a byte-level BPE tokenizer whose
    pre-tokenizer splits on white space. No begin, end or other special tokens
    are added, and nothing is truncated. A null text is empty and has no
    tokens. Rows that share an id count as parts of one document. Other
    columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    split = TextSplitter([t.content for t in Tokenizer.from_str(definition).get_added_tokens_decoder().values()])
    id_type = docs.schema[doc_id].dataType.simpleString()

    @F.arrow_udf("int")
    def tokens_in(pieces: pa.Array) -> pa.Array:
        encoded = tokenizer(shared.value).encode_batch_fast(pieces.to_pylist(), add_special_tokens=False)
        return pa.array([len(e) for e in encoded], pa.int32())

    pieces = stored(distinct_pieces(docs, text, split, F.lit(True)).select("piece", "n", tokens_in("piece").alias("n_tokens")))
    least = (pieces.agg(F.sum("n")).first()[0] or 0) * MIN_SHARE
    table = pieces.where(F.col("n") >= least).select("piece", "n_tokens").toArrow()
    frequent = spark.sparkContext.broadcast(dict(zip(*(c.to_pylist() for c in table.columns))))

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value
        for block in blocks(batches, 1):
            totals: list[int] = []

            def rare(value: str) -> list[str]:
                counts = [(known.get(piece, 0), piece) for piece in split(value)]
                totals.append(sum(n for n, _ in counts))
                return [piece for n, piece in counts if not n]

            names, ids = piece_occurrences(block.column(0), block.column(1).to_pylist(), rare)
            # What is known already travels as one more row, under a name that keeps such rows apart.
            first = str(block.column(0)[0])
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([names, pa.array([first])]),
                pa.concat_arrays([ids, pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), block.column(0))]),
                pa.array([*[None] * len(names), np.array(totals, np.int64)], pa.list_(pa.int64())),
            ], ["piece", "doc_ids", "totals"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = (rows.mapInArrow(look_up, f"piece string, doc_ids array<{id_type}>, totals array<bigint>")
             .join(pieces.where(F.col("n") < least).select("piece", "n_tokens"), "piece", "left")
             .select("n_tokens", "totals", F.posexplode("doc_ids").alias("at", "doc_id"))
             .select("doc_id", F.lit(0).cast("bigint").alias("n_bytes"),
                     F.coalesce(F.get("totals", "at"), "n_tokens").alias("n_tokens")))
    sizes = rows.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                        F.lit(0).cast("bigint").alias("n_tokens"))
    return (found.unionByName(sizes).groupBy("doc_id")
            .agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens")))
