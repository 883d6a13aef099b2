"""What the corpus operators share: words, hashes of the document id, and piece tables.

A *word* is a run of characters other than space and the control characters
U+0009 to U+000D, compared with A-Z lower-cased. Null texts count as empty.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.session import work_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPACES = "[\\x20\\x09-\\x0D]+"
# Text handled together inside a task; bounds the memory of its word lists.
BLOCK_BYTES = 16 * 1024 * 1024


def words_of(text: str | None) -> list[bytes]:
    """The words of one text, in order, as UTF-8 bytes."""
    # Bytes have just these letters and this white space, and are much faster to convert and split than characters.
    return (text or "").encode().lower().split()


def words_column(text: Column) -> Column:
    """The words of a text column as an array, by built-in functions; empty for null or blank texts."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    trimmed = F.btrim(lower, F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder as a table; smaller than a checkpoint, and readers take single columns."""
    path = work_path(df.sparkSession, "corpus_tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(doc_id: Column, parts: int) -> Column:
    """CRC-32 of the id's decimal text modulo ``parts``: a stable split of the documents."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts


def blocks(batches: Iterable[pa.RecordBatch], text: int, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose texts take about ``limit`` bytes together."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // limit
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)


class Codes(dict):
    """Numbers pieces in order of first appearance."""

    def __missing__(self, piece: str | bytes) -> int:
        self[piece] = code = len(self)
        return code


class Remembered(dict):
    """The values that ``find`` gives for texts, found once for every text of up to ``longest`` characters.

    When it holds ``limit`` texts it starts anew, and takes back from its former
    content what occurs again. So at most twice as many are in memory.
    """

    def __init__(self, find: Callable[[str], bytes], limit: int, longest: int = 40) -> None:
        self.find, self.limit, self.longest = find, limit, longest
        self.former: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        value = self.former.get(text)
        if value is None:
            value = self.find(text)
        if len(text) <= self.longest:
            if len(self) >= self.limit:
                self.former = dict(self)
                self.clear()
            self[text] = value
        return value


def block_pieces(texts: list[str | None], split: Callable[[str], list]) -> tuple[Codes, np.ndarray, np.ndarray]:
    """Number the pieces (strings or UTF-8 bytes) of a block of texts: the numbers, each occurrence's number, and its text's place."""
    codes, pieces = Codes(), [split(t or "") for t in texts]
    sizes = np.fromiter(map(len, pieces), np.int64, len(texts))
    code = np.fromiter(map(codes.__getitem__, chain.from_iterable(pieces)), np.int64, int(sizes.sum()))
    return codes, code, np.repeat(np.arange(len(texts)), sizes)


def piece_occurrences(ids: pa.Array, texts: list[str | None], split: Callable[[str], list]) -> tuple[pa.Array, pa.Array]:
    """The distinct pieces of a block of texts, and for each the ids of its texts, once per occurrence."""
    codes, code, text = block_pieces(texts, split)
    offsets = np.concatenate([[0], np.cumsum(np.bincount(code, minlength=len(codes)))]).astype(np.int32)
    return (pa.array(list(codes), pa.string()),
            pa.ListArray.from_arrays(pa.array(offsets), ids.take(pa.array(text[np.argsort(code, kind="stable")]))))


def distinct_pieces(docs: DataFrame, text_column: str, split: Callable[[str], list], weight: Column) -> DataFrame:
    """Every distinct piece of the texts, with its count summed over the rows where ``weight`` is true."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, 0):
            codes, code, text = block_pieces(block.column(0).to_pylist(), split)
            counted = block.column(1).to_numpy(zero_copy_only=False)[text]
            total = np.bincount(code[counted], minlength=len(codes)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(list(codes), pa.string()), pa.array(total)], ["piece", "n"])

    rows = docs.select(F.col(text_column).alias("text"), F.coalesce(weight, F.lit(False)).alias("counted"))
    return (rows.mapInArrow(count, "piece string, n bigint")
            .groupBy("piece").agg(F.sum("n").alias("n")))
