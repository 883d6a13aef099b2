"""Pack token ids of documents into rows of equal length for training.

Each task packs its own documents, so nothing is shuffled and no key can be
hot. It gathers segments up to ``pool_tokens``, places them longest first, each
into the fullest row that still has room, and writes the rows; then it starts
the next pool. A document longer than a row is cut into whole rows and a rest,
which is placed like any other segment, so no token is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.bpe import ByteBpe, chunk_ids
from mercato.llm.text import blocks

COLUMNS = ("input_ids binary, position_ids binary, n_tokens int, cu_seqlens array<int>, "
           "doc_ids array<{id}>, segment_starts array<bigint>")


class OpenRows:
    """Rows with room left, found by best fit.

    A segment tree over the possible capacities 0 to ``length`` counts the
    rows that have each capacity; the search for the smallest capacity that
    fits goes up from its leaf and down again, so it takes logarithmic time.
    """

    def __init__(self, length: int) -> None:
        self.leaves = 1 << length.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = {}

    def _add(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.tree[node] += change
            node >>= 1

    def put(self, row: int, capacity: int) -> None:
        """Offer a row that has this much room left."""
        self.rows.setdefault(capacity, []).append(row)
        self._add(capacity, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the row with the least room for ``size`` and that room; None if none has it."""
        node = size + self.leaves
        if not self.tree[node]:
            while node > 1 and (node & 1 or not self.tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.tree[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._add(capacity, -1)
        return self.rows[capacity].pop(), capacity


def best_fit_decreasing(sizes: list[int], length: int) -> list[list[int]]:
    """Assign segments of the given sizes, each at most ``length``, to rows; returns the segments of each row."""
    rows: list[list[int]] = []
    room = OpenRows(length)
    for segment in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = room.take(sizes[segment])
        if found is None:
            found = len(rows), length
            rows.append([])
        row, capacity = found
        rows[row].append(segment)
        if capacity > sizes[segment]:
            room.put(row, capacity - sizes[segment])
    return rows


def _packed(pool: list[tuple[object, int, np.ndarray]], length: int, pad_id: int, schema: pa.Schema) -> pa.RecordBatch:
    """The rows of one pool of (document id, first token's place in it, ids)."""
    columns: list[list] = [[] for _ in schema]
    for row in best_fit_decreasing([len(ids) for _, _, ids in pool], length):
        ids, positions = np.full(length, pad_id, "<i4"), np.zeros(length, "<i4")
        ends = [0]
        for i in row:
            start, size = ends[-1], len(pool[i][2])
            ids[start:start + size], positions[start:start + size] = pool[i][2], np.arange(size)
            ends.append(start + size)
        values = (ids.tobytes(), positions.tobytes(), ends[-1], ends, [pool[i][0] for i in row], [pool[i][1] for i in row])
        for column, value in zip(columns, values):
            column.append(value)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def pack_documents(docs: DataFrame, rank_path: str, doc_id: str = "doc_id", text: str = "text", length: int = 2048,
                   end_id: int = 50256, pad_id: int = 50256, pool_tokens: int = 4_000_000) -> DataFrame:
    """Encode documents and pack them into rows of ``length`` tokens.

    Each document's ids are followed by ``end_id``; an empty or null text is
    that id alone. A row has ``input_ids`` and ``position_ids`` (which start
    again from 0 at every segment) as little-endian 32-bit integers,
    ``n_tokens`` before the padding, ``cu_seqlens`` (0 and the end of each
    segment), and for each segment its document and the place of its first
    token there. ``pool_tokens`` bounds a task's memory. Other columns are
    ignored, and repeated rows are packed as often as they occur.
    """
    ranks = ByteBpe(docs.sparkSession, rank_path).ranks
    columns = COLUMNS.format(id=docs.schema[doc_id].dataType.simpleString())

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pool, held, schema = chunk_ids(ranks.value), [], 0, None
        for block in blocks(batches, 1):
            schema = schema or pa.schema([
                ("input_ids", pa.binary()), ("position_ids", pa.binary()), ("n_tokens", pa.int32()),
                ("cu_seqlens", pa.list_(pa.int32())), ("doc_ids", pa.list_(block.schema.field(0).type)),
                ("segment_starts", pa.list_(pa.int64()))])
            for key, value in zip(block.column(0).to_pylist(), block.column(1).to_pylist()):
                ids = np.append(encoder.encode(value), np.int32(end_id))
                for start in range(0, len(ids), length):
                    pool.append((key, start, ids[start:start + length]))
                    held += len(pool[-1][2])
                    if held >= pool_tokens:
                        yield _packed(pool, length, pad_id, schema)
                        pool, held = [], 0
        if pool:
            yield _packed(pool, length, pad_id, schema)

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(pack, columns)
