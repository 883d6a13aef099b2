"""Hard negatives equal a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm.hard_negatives import CoverTree, hard_negatives


def brute_force(rows, anchors):
    """``rows``: id -> (label, whole numbers)."""
    found = set()
    for a in anchors:
        label, vector = rows[a]
        ranked = sorted((-int(np.dot(vector, v)), i, other) for i, (other, v) in rows.items() if i != a)
        for positive, p, _ in [r for r in ranked if r[2] == label][:5]:
            hard = [r for r in ranked if r[2] != label and 80 * -positive <= 100 * -r[0] <= 100 * -positive][:5]
            found |= {(a, p, n, i, -positive, -s) for n, (s, i, _) in enumerate(hard, 1)}
    return found


def clustered(n, seed=1):
    """Vectors around a few centres, of different lengths, some repeated."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(12, 8))[rng.integers(0, 12, n)] * rng.uniform(0.5, 2, (n, 1)) + rng.normal(size=(n, 8)) * 0.05
    vectors[n // 2:n // 2 + n // 6] = vectors[0]
    return vectors.astype(np.float32)


@pytest.mark.parametrize("scale", [1, 1e6])
def test_negatives_equal_brute_force(spark, scale):
    vectors, labels = clustered(3000) * np.float32(scale), np.random.default_rng(2).integers(0, 4, 3000).tolist()
    rows = [(i, v.tolist(), l, "x") for i, (v, l) in enumerate(zip(vectors, labels))]
    odd = [(None, [1.0] * 8, 1, "x"), (9000, None, 1, "x"), (9100, [1.0, None] * 4, 1, "x"), (9200, [float("nan")] * 8, 1, "x"),
           (9300, [float("inf")] * 8, 1, "x"), (9400, [1.0] * 8, None, "x"), rows[100], rows[0], (9500, [], 2, "x"), (9600, [1.0], 3, "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, part string")
    whole = {i: (l, [int(np.floor(256 * float(x))) for x in v]) for i, v, l, _ in rows}
    whole |= {9500: (2, [0] * 8), 9600: (3, [256] + [0] * 7)}
    found = hard_negatives(frame, F.col("vec_id") % 100 == 0).collect()
    assert {tuple(r) for r in found} == brute_force(whole, [i for i in whole if i % 100 == 0]) and len(found) == len(set(found))


def test_the_tree_leaves_out_far_nodes():
    vectors = np.floor(clustered(5000).astype(float) * 256)
    tree = CoverTree.build(np.arange(5000), np.zeros(5000, int), vectors)
    least, greatest = tree.bounds(tree.vectors[:50])
    scores = tree.vectors[:50] @ tree.vectors.T
    leaves = np.flatnonzero(tree.nodes["first"] == tree.nodes["last"])
    for leaf in leaves:
        inside = scores[:, tree.nodes["start"][leaf]:tree.nodes["end"][leaf]]
        assert (least[:, leaf] <= inside.min(axis=1)).all() and (inside.max(axis=1) <= greatest[:, leaf]).all()
    assert sum(tree.nodes["end"][leaves] - tree.nodes["start"][leaves]) == 5000
    # Most nodes cannot hold anything near the best score.
    assert (greatest[:, leaves] < 0.8 * scores.max(axis=1)[:, None]).mean() > 0.5


def test_no_rows_give_no_negatives(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label string")
    assert hard_negatives(empty, F.lit(True)).count() == 0
