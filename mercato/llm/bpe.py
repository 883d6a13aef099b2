"""Byte-level BPE encoding and decoding with a local rank file.

Texts are cut before encoding, at places where no match of the split pattern
can cross: between a non-space and the white space after it, and before the
last white-space character of a longer run. Every cut-out chunk then encodes by
itself to the ids the whole text would give there, which has three uses:
the pattern needs no look-ahead, so very long white space cannot exhaust the
regex engine; a text of any length is encoded in short steps; and a chunk seen
before costs one dictionary lookup.
"""

from __future__ import annotations

import base64
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from mercato.llm.text import Remembered

# The split pattern without its look-ahead alternative, which the cuts make needless.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
# Unicode's White_Space characters, which the pattern's \s stands for.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
LAST_SPACE = re.compile(f"(?<=[{SPACE}])(?=[{SPACE}][^{SPACE}])")
# Chunks whose ids a worker keeps. With the former ones they take about 150 MB.
KEPT_CHUNKS = 300_000


class ChunkIds:
    """Finds the token ids of texts for one rank file, chunk by chunk."""

    def __init__(self, rank_file: bytes) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.encoding = tiktoken.Encoding("local", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known = Remembered(self._chunk, KEPT_CHUNKS)

    def _chunk(self, chunk: str) -> bytes:
        """Token ids of one chunk, packed as 32-bit integers."""
        return array("i", [i for part in LAST_SPACE.split(chunk) for i in self.encoding.encode_ordinary(part)]).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text; none for null."""
        return np.frombuffer(b"".join(map(self.known.__getitem__, CHUNK.findall(text or ""))), np.int32)

    def decode(self, ids: list | None) -> bytes | None:
        """The bytes that token ids stand for; null for null or an id the file lacks."""
        try:
            return self.encoding.decode_bytes(ids)
        except (KeyError, TypeError):
            return None


@lru_cache(maxsize=2)
def chunk_ids(rank_file: bytes) -> ChunkIds:
    """The encoder of a rank file, built once per Python worker."""
    return ChunkIds(rank_file)


class ByteBpe:
    """Encodes and decodes text columns with one rank file.

    The file lies on the machine that starts the job. Its content, about a
    megabyte, is broadcast, so executors need no copy of the file.
    """

    def __init__(self, spark: SparkSession, rank_path: str) -> None:
        with open(rank_path, "rb") as file:
            self.ranks = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Token ids of each text as an array; null counts as the empty text."""
        return self._encoded(text, False)["ids"]

    def round_trip(self, text: Column) -> Column:
        """``ids`` as ``encode`` gives them and the bytes ``decoded`` from them, in one pass: two calls would encode twice."""
        return self._encoded(text, True)

    def _encoded(self, text: Column, decodes: bool) -> Column:
        ranks = self.ranks

        @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
        def encode(texts: pa.Array) -> pa.Array:
            encoder = chunk_ids(ranks.value)
            ids = [encoder.encode(text.as_py()) for text in texts]
            decoded = [encoder.decode(row.tolist()) if decodes else None for row in ids]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            values = pa.array(np.concatenate([*ids, np.empty(0, np.int32)]))
            return pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(offsets), values), pa.array(decoded, pa.binary())], ["ids", "decoded"])

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that each array of token ids stands for; null for null or an id the file lacks."""
        ranks = self.ranks

        @F.arrow_udf("binary")
        def decode(arrays: pa.Array) -> pa.Array:
            encoder = chunk_ids(ranks.value)
            return pa.array([encoder.decode(row.as_py()) for row in arrays], pa.binary())

        return decode(ids)
