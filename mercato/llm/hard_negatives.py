"""Mine hard negatives: rows of another label that score almost as high as an anchor's positives.

Scores are inner products. A further component gives all vectors the same length, and
then a higher score means a smaller distance, so a cover tree can search for it. The
rows are dealt over slices with one tree each. A node holds the rows within its radius
of a centre, and its children cover the same rows with smaller radii. The radius
bounds the scores of all rows below a node, from above and below. The search takes the
most promising node first, skips nodes outside the wanted range of scores, and scores
the rows of the leaves exactly.

Anchors meet the slices in blocks, so no task needs all rows or all anchors.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.text import stored

# Components are multiplied by this and rounded down, so that scores are whole numbers and ties are exact.
SCALE = 256
# Rows of a slice and anchors of a block, which bound a task's memory.
SLICE_ROWS, BLOCK_ANCHORS = 32_768, 4_096
# Anchors of a block whose scores are found and held together.
GROUP_ANCHORS = 256
# A node of up to so many rows is a leaf.
LEAF_ROWS = 256
# The radius shrinks by this factor from level to level. A node whose rows need more than one centre
# for so many rows stays a leaf: where vectors have no clusters, further levels would only add work.
SHRINK, ROWS_A_CENTRE = 0.9, 32
NODE = np.dtype([("start", "<i4"), ("end", "<i4"), ("first", "<i4"), ("last", "<i4"), ("radius", "<f8")])


def _cover(points: np.ndarray, length: float, radius: float) -> list[tuple[np.ndarray, float]]:
    """Groups of points within ``radius`` of their first member, with the distance they need; none if too many.

    All points are ``length`` away from the origin.
    """
    groups, left = [], np.arange(len(points))
    while len(left):
        if len(groups) * ROWS_A_CENTRE > len(points):
            return []
        distance = np.sqrt(np.maximum(0, 2 * (length * length - points[left] @ points[left[0]])))
        distance[0] = 0
        near = distance <= radius
        groups.append((left[near], float(distance[near].max())))
        left = left[~near]
    return groups


class CoverTree:
    """A cover tree over the rows of one slice, whose order it changes so that each node is a range of rows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, nodes: np.ndarray, length: float) -> None:
        self.ids, self.labels, self.vectors, self.nodes, self.length = ids, labels, vectors, nodes, length

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
        """Split nodes level by level, beginning with one node for all rows."""
        squares = np.einsum("ij,ij->i", vectors, vectors)
        length = float(np.sqrt(squares.max()))
        points = np.column_stack([vectors, np.sqrt(np.maximum(0, length * length - squares))])
        order, nodes = np.arange(len(ids)), [[0, len(ids), 0, 0, 2 * length]]
        for node in nodes:
            start, end, _, _, radius = node
            if end - start > LEAF_ROWS and radius > 0:
                groups = _cover(points[order[start:end]], length, radius * SHRINK)
                node[2:4] = len(nodes), len(nodes) + len(groups)
                members = [order[start + group] for group, _ in groups]
                for rows, (_, needed) in zip(members, groups):
                    order[start:start + len(rows)] = rows
                    nodes.append([start, start + len(rows), 0, 0, needed])
                    start += len(rows)
        return cls(ids[order], labels[order], vectors[order], np.array([tuple(n) for n in nodes], NODE), length)

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest score that each anchor can have with rows of each node."""
        squares = np.einsum("ij,ij->i", anchors, anchors)[:, None] + self.length ** 2
        distance = np.sqrt(np.maximum(0, squares - 2 * (anchors @ self.vectors[self.nodes["start"]].T)))
        # Leaves room for rounding.
        radius, slack = self.nodes["radius"] + 1e-6 * self.length, 0.5 + 1e-12 * squares
        return (squares - (distance + radius) ** 2) / 2 - slack, (squares - np.maximum(0, distance - radius) ** 2) / 2 + slack


class Search:
    """Searches of a few anchors in one tree. A leaf that one of them visits is scored for all at once."""

    def __init__(self, tree: CoverTree, anchors: np.ndarray) -> None:
        self.tree, self.anchors = tree, anchors
        self.least, self.greatest = (bound.tolist() for bound in tree.bounds(anchors))
        self.nodes = tree.nodes.tolist()
        self.scored: dict[int, tuple[np.ndarray, list[int]]] = {}

    def _leaf(self, node: int) -> tuple[np.ndarray, list[int]]:
        """Each anchor's exact scores with the rows of a leaf, and the greatest of them."""
        if node not in self.scored:
            start, end, *_ = self.nodes[node]
            scores = exact_scores(self.anchors, self.tree.vectors[start:end].T)
            self.scored[node] = scores, scores.max(axis=1).tolist()
        return self.scored[node]

    def best(self, anchor: int, fits: Callable[[np.ndarray], np.ndarray], count: int, low: float = -np.inf,
             high: float = np.inf) -> list[tuple[int, int]]:
        """The first ``count`` rows that fit and score from ``low`` to ``high``, as (negative score, id).

        ``fits`` says which of the given rows of the tree are looked for.
        """
        found: list[tuple[int, int]] = []
        least, greatest = self.least[anchor], self.greatest[anchor]
        waiting = [(-greatest[0], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if -bound < low:
                break
            start, _, first, last, _ = self.nodes[node]
            if first < last:
                for child in range(first, last):
                    if greatest[child] >= low and least[child] <= high:
                        heapq.heappush(waiting, (-greatest[child], child))
                continue
            scores, largest = self._leaf(node)
            if largest[anchor] < low:
                continue
            scores = scores[anchor]
            rows = np.flatnonzero((scores >= low) & (scores <= high))
            rows = rows[fits(rows + start)]
            found.extend(zip((-scores[rows]).tolist(), self.tree.ids[rows + start].tolist()))
            if len(found) >= count:
                found = sorted(found)[:count]
                # Later rows must score at least as high as the last one found.
                low = max(low, -found[-1][0])
        return sorted(found)


def exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The matrix product of whole numbers, as 64-bit integers."""
    if np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * len(right) < 2 ** 53:
        return (left @ right).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64)


def _matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones end in zeros, and components beyond ``width`` are left out."""
    rows = [v.values.to_numpy(zero_copy_only=False) for v in vectors]
    matrix = np.zeros((len(rows), max(map(len, rows), default=0) if width is None else width))
    for line, row in zip(matrix, rows):
        line[:len(row)] = row[:len(line)]
    return matrix


def _trees(rows: DataFrame) -> DataFrame:
    """One row per slice with its cover tree: ids, labels, vectors and nodes. Each partition of ``rows`` is a slice."""

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            ids, labels, vectors, part = (c.combine_chunks() for c in pa.Table.from_batches(held).columns)
            tree = CoverTree.build(ids.to_numpy(), labels.to_numpy(zero_copy_only=False), _matrix(vectors))
            yield pa.RecordBatch.from_arrays(
                [part[:1], pa.array([tree.ids], pa.list_(pa.int64())), pa.array([tree.labels.tolist()], pa.list_(labels.type)),
                 pa.array([tree.vectors.tobytes()]), pa.array([tree.nodes.tobytes()]), pa.array([tree.length])],
                ["part", "ids", "labels", "vectors", "nodes", "length"])

    label = rows.schema["label"].dataType.simpleString()
    return rows.withColumn("part", F.spark_partition_id()).mapInArrow(
        build, f"part int, ids array<bigint>, labels array<{label}>, vectors binary, nodes binary, length double")


def _tree(row: pa.Table) -> CoverTree:
    ids, labels, vectors, nodes, length = (row.column(c)[0] for c in ("ids", "labels", "vectors", "nodes", "length"))
    ids = ids.values.to_numpy()
    return CoverTree(ids, labels.values.to_numpy(zero_copy_only=False), np.frombuffer(vectors.as_py()).reshape(len(ids), -1),
                     np.frombuffer(nodes.as_py(), NODE), length.as_py())


def _found(anchors: DataFrame, trees: DataFrame, same_label: bool, count: int, lowest: int) -> DataFrame:
    """Search every slice for every anchor: the ``count`` best rows of each slice for each of the anchor's ``aims``.

    An aim is a row of the anchor's label with its score. The rows looked for have another
    label and at least ``lowest`` percent of that score, but no more than it. With ``same_label``
    the only aim is null, and the other rows of the anchor's label are looked for.
    """

    def search(key: tuple, asked: pa.Table, slices: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        tree = _tree(slices) if slices.num_rows else None
        for start in range(0, asked.num_rows if tree else 0, GROUP_ANCHORS):
            part = asked.slice(start, GROUP_ANCHORS)
            ids, labels, aims = (part.column(c).to_pylist() for c in ("anchor_id", "label", "aims"))
            vectors = [c for chunk in part.column("vector").chunks for c in chunk]
            searches = Search(tree, _matrix(vectors, tree.vectors.shape[1]))
            for i, (anchor_id, label) in enumerate(zip(ids, labels)):
                if same_label:
                    fits = lambda at: (tree.labels[at] == label) & (tree.ids[at] != anchor_id)
                else:
                    fits = lambda at: tree.labels[at] != label
                for aim in aims[i]:
                    high = aim["score"]
                    span = () if high is None else (-(-lowest * high // 100), high)
                    rows.extend((anchor_id, aim["id"], high, found, -score) for score, found in searches.best(i, fits, count, *span))
        columns = list(zip(*rows)) or [()] * 5
        return pa.table({name: pa.array(values, pa.int64()) for name, values in zip(FOUND, columns)})

    parts = (trees.agg(F.max("part")).first()[0] or 0) + 1
    blocks = -(-anchors.count() // BLOCK_ANCHORS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = (anchors.withColumn("block", F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int")).withColumn("part", every(parts)))
    keys = ("part", "block")
    found = asked.groupBy(*keys).cogroup(trees.withColumn("block", every(blocks)).groupBy(*keys)).applyInArrow(
        search, ", ".join(f"{name} bigint" for name in FOUND))
    best = Window.partitionBy("anchor_id", "aim_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


FOUND = ("anchor_id", "aim_id", "aim_score", "found_id", "score")


def hard_negatives(rows: DataFrame, is_anchor: Column, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 5, lowest: int = 80) -> DataFrame:
    """For every anchor and each of its positives, the hardest negatives.

    ``is_anchor`` says which rows are anchors. An anchor's positives are the ``positives``
    other rows of its label that score highest with it. The negatives of a
    positive are the ``negatives`` best rows of other labels whose score is at least ``lowest``
    percent of the positive's and not above it. Equal scores follow the lesser id. Where there are
    fewer rows, all are returned: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``. Scores are inner products of the
    components times 256, rounded down, and must fit 64 bits.

    Rows with a null id, label or vector or with a null, infinite or NaN component take no
    part. Of several rows with one id, the one with the least label and vector counts. Missing
    components at the end of shorter vectors count as zero. Other columns are ignored.
    """
    spark = rows.sparkSession
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    fields = rows.select(F.col(vec_id).cast("bigint").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"),
                         F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), finite.alias("finite"))
    valid = (fields.where("id is not null and label is not null and vector is not null and finite")
             .withColumn("vector", F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))).drop("finite"))
    slices = max(-(-rows.count() // SLICE_ROWS), spark.sparkContext.defaultParallelism)
    once = (valid.repartition(slices, "id").groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row"))
            .select("id", "row.*"))
    trees = stored(_trees(once.select("id", "label", "vector")))
    no_aim = F.array(F.struct(F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("bigint").alias("score")))
    anchors = stored(once.where("is_anchor").select(F.col("id").alias("anchor_id"), "label", "vector", no_aim.alias("aims")))
    best = stored(_found(anchors, trees, True, positives, lowest))
    aims = best.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("found_id").alias("id"), "score")).alias("aims"))
    return _found(anchors.drop("aims").join(aims, "anchor_id"), trees, False, negatives, lowest).select(
        "anchor_id", F.col("aim_id").alias("positive_id"), "rank", F.col("found_id").alias("negative_id"),
        F.col("aim_score").alias("positive_score"), F.col("score").alias("negative_score"))
