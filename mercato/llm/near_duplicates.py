"""Group near-duplicate documents by the overlap of their five-word shingles.

Documents with equal shingle sets form one class, and only classes are compared.
One-permutation hashing gives each class a signature: the lowest shingle hash in
each of ``BINS`` bins, empty bins filled from others by hashes that depend on
the bin alone (optimal densification). Bands of the signature name buckets, and the
members of a bucket are linked to its least one, a star instead of all pairs.

A star misses two similar classes that are both unlike its centre. Where a bucket still
holds several groups, further members are therefore compared with all others of the bucket,
in blocks, until every pair between two groups has been compared. Members of the bucket's
largest group need no comparisons of their own: those of the other groups cover all such
pairs. All links are decided on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.components import connected_components
from mercato.llm.text import blocks, words_of
from mercato.session import checkpointed

SHINGLE_WORDS = 5
# Documents are linked if intersection and union of their sets fulfil LINK[0] * intersection >= LINK[1] * union.
LINK = (100, 75)
# At the least similarity of 0.75, 24 bands of 4 bins leave one pair in 9,000 without a common bucket.
BAND_ROWS, BANDS = 4, 24
BINS = BAND_ROWS * BANDS
KEPT_WORDS = 400_000
# Members of a bucket on each side of a block of comparisons.
BLOCK_MEMBERS = 128
# Each round compares this many times more blocks of a bucket than the one before, so that few rounds remain.
ROUND_GROWTH = 8
# Shingles compared at a time inside a block; bounds its memory.
BLOCK_SHINGLES = 1 << 15
_ODD = np.array([pow(0x9E3779B97F4A7C15, i, 1 << 64) for i in range(1, BINS + 1)], np.uint64)


class WordHashes(dict):
    """64-bit hashes of words, kept for words seen before."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


@lru_cache(maxsize=1)
def _word_hashes() -> WordHashes:
    return WordHashes()


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finaliser of SplitMix64)."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def shingle_hashes(text: str | None) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles; of a shorter text, that of all its words."""
    words = words_of(text)
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_word_hashes().__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total += hashes[i:len(words) - width + 1 + i] * _ODD[i]
    return np.unique(_mixed(total))


@lru_cache(maxsize=1)
def _probes() -> np.ndarray:
    """For each bin, the bins that it tries in turn when it is empty."""
    return np.random.default_rng(20).integers(0, BINS, (4096, BINS))


def buckets(hashes: np.ndarray) -> np.ndarray:
    """One bucket name per band of a non-empty set's signature."""
    bins = ((hashes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    filled = np.zeros(BINS, bool)
    filled[bins[first]] = True
    lowest = np.zeros(BINS, np.uint64)
    lowest[bins[first]] = hashes[first]
    empty = np.flatnonzero(~filled)
    for probe in _probes():
        if not len(empty):
            break
        source = probe[empty]
        lowest[empty[filled[source]]] = lowest[source[filled[source]]]
        empty = empty[~filled[source]]
    lowest[empty] = hashes[0]
    bands = (lowest * _ODD).reshape(BANDS, BAND_ROWS).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
    return _mixed(bands).view(np.int64)


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, 1):
        sets = [shingle_hashes(t) for t in block.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([
            block.column(0), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
            pa.array([buckets(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
        ], ["doc_id", "n_shingles", "set_key", "buckets"])


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, 1):
        sets = [shingle_hashes(t).view(np.int64) for t in block.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([block.column(0), pa.array(sets, pa.list_(pa.int64()))], ["class_id", "shingles"])


def _stars(members: DataFrame) -> DataFrame:
    """Candidate links from each member of a bucket to its least one, where their sizes allow a link."""
    centres = (members.groupBy("bucket").agg(F.min("class_id").alias("a"), F.min_by("n_shingles", "class_id").alias("n_a"),
                                             F.count(F.lit(1)).alias("size")).where("size > 1"))
    sizes_allow = LINK[0] * F.least("n_a", "n_shingles") >= LINK[1] * F.greatest("n_a", "n_shingles")
    return (members.join(centres, "bucket").where((F.col("class_id") > F.col("a")) & sizes_allow)
            .select("a", F.col("class_id").alias("b")).distinct())


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The candidate links that the full sets confirm."""
    left = sets.withColumnsRenamed({"class_id": "a", "shingles": "of_a"})
    right = sets.withColumnsRenamed({"class_id": "b", "shingles": "of_b"})
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("sizes"))
            .where(LINK[0] * F.col("common") >= LINK[1] * (F.col("sizes") - F.col("common")))
            .select("a", "b"))


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many elements each set on the left shares with each one on the right."""
    flat = [np.concatenate(side) for side in (left, right)]
    owners = [np.repeat(np.arange(len(side)), [len(s) for s in side]) for side in (left, right)]
    shared = np.intersect1d(*flat)
    places = [np.searchsorted(shared, values) for values in flat]
    found = [np.append(shared, 0)[place] == values for place, values in zip(places, flat)]
    found = [same & (place < len(shared)) for same, place in zip(found, places)]
    total = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared), BLOCK_SHINGLES):
        width = min(BLOCK_SHINGLES, len(shared) - start)
        holds = []
        for side, owner, place, same in zip((left, right), owners, places, found):
            here = same & (place >= start) & (place < start + width)
            table = np.zeros((len(side), width), np.float32)
            table[owner[here], place[here] - start] = 1
            holds.append(table)
        total += (holds[0] @ holds[1].T).astype(np.int64)
    return total


def _joined_groups(block: pa.Table) -> pa.Table:
    """Links between the groups of a block that hold similar members, as few as join them."""
    groups = block["component"].to_pylist()
    is_centre = block["centre"].to_numpy()
    sides = [np.flatnonzero(is_centre), np.flatnonzero(~is_centre)]
    links = []
    if len(sides[0]) and len(sides[1]):
        column = block["shingles"].combine_chunks()
        values, offsets = column.values.to_numpy(), column.offsets.to_numpy()
        sets = [[values[offsets[i]:offsets[i + 1]] for i in side] for side in sides]
        sizes = [np.array([len(s) for s in side]) for side in sets]
        common = common_counts(*sets)
        similar = LINK[0] * common >= LINK[1] * (sizes[0][:, None] + sizes[1] - common)
        root: dict = {}

        def find(group):
            while group in root:
                group = root[group]
            return group

        for i, j in zip(*np.nonzero(similar)):
            a, b = sorted((find(groups[sides[0][i]]), find(groups[sides[1][j]])))
            if a != b:
                root[b] = a
                links.append((a, b))
    kind = block.schema.field("component").type
    return pa.table({"a": pa.array([a for a, _ in links], kind), "b": pa.array([b for _, b in links], kind)})


def _blocks_of(others: DataFrame, blocks: int) -> DataFrame:
    """Rows of the blocks that compare a bucket's chosen centres with all its members."""
    centre_blocks = F.least(F.lit(blocks), F.col("centre_blocks")).cast("int")
    as_member = others.select("bucket", "class_id", "component", F.lit(False).alias("centre"), "member_block",
                              F.explode(F.sequence(F.lit(0), centre_blocks - 1)).alias("centre_block"))
    as_centre = others.where("centre").select(
        "bucket", "class_id", "component", "centre",
        F.explode(F.sequence(F.lit(0), F.col("member_blocks") - 1)).alias("member_block"), "centre_block")
    return as_member.unionByName(as_centre)


def _completed(members: DataFrame, groups: DataFrame, sets: DataFrame, id_type: str) -> DataFrame:
    """``groups`` joined further until no bucket holds a pair of similar members in two of them.

    ``members`` are those not yet compared with all others of their bucket.
    """
    left = members.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "bucket", "class_id", F.coalesce("component", "class_id").alias("component"))
    number = lambda of, salt: F.pmod(F.xxhash64("class_id", F.lit(salt)), F.col(of)).cast("int")
    in_blocks = lambda n: F.ceil(n / BLOCK_MEMBERS).cast("int")
    blocks = 1
    while True:
        sizes = left.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
        mixed = (sizes.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("largest"),
                                             F.sum("n").alias("size"), F.max("n").alias("most"))
                 .where("size > most")
                 .select("bucket", "largest", in_blocks(F.col("size")).alias("member_blocks"),
                         in_blocks(F.col("size") - F.col("most")).alias("centre_blocks")))
        open_members = checkpointed(
            left.join(mixed, "bucket")
            .withColumns({"member_block": number("member_blocks", 0), "centre_block": number("centre_blocks", blocks)})
            .withColumn("centre", (F.col("component") != F.col("largest")) & (F.col("centre_block") < blocks)))
        most_blocks = open_members.agg(F.max("centre_blocks")).first()[0]
        if not most_blocks:
            return groups
        links = (_blocks_of(open_members, blocks).join(sets, "class_id")
                 .groupBy("bucket", "member_block", "centre_block")
                 .applyInArrow(_joined_groups, f"a {id_type}, b {id_type}"))
        moved = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("joined"))
        now = F.coalesce("joined", "component").alias("component")
        known = groups.unionByName(moved.select(F.col("component").alias("node"), "component").join(groups, "node", "left_anti"))
        groups = checkpointed(known.join(moved, "component", "left").select("node", now))
        if most_blocks <= blocks:
            return groups
        left = open_members.where("not centre").join(moved, "component", "left").select("bucket", "class_id", now)
        blocks *= ROUND_GROWTH


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least id among the documents linked to it.

    Links are followed through, and a document without any has its own id. Texts
    without words (null ones too) have no shingles and no links. Rows that repeat an
    id repeat in the result; a null id is not compared and keeps a null component.
    Other columns are ignored.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    signed = checkpointed(texts.mapInArrow(
        _signatures, f"doc_id {id_type}, n_shingles bigint, set_key binary, buckets array<bigint>"))
    with_words = signed.where("set_key is not null and doc_id is not null")
    classes = checkpointed(with_words.groupBy("set_key").agg(
        F.min("doc_id").alias("class_id"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("buckets").alias("buckets")))

    members = classes.select("class_id", "n_shingles", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("bucket")
    members = checkpointed(members.join(shared, "bucket"))
    compared = members.select(F.col("class_id").alias("doc_id")).distinct()
    sets = checkpointed(texts.join(compared, "doc_id", "left_semi").mapInArrow(
        _sets, f"class_id {id_type}, shingles array<bigint>").dropDuplicates(["class_id"]))
    links = checkpointed(_confirmed(_stars(members), sets))

    centres = members.groupBy("bucket").agg(F.min("class_id").alias("class_id"))
    groups = _completed(members.join(centres, ["bucket", "class_id"], "left_anti"), connected_components(links), sets, id_type)

    of_class = (classes.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
                .select("set_key", F.coalesce("component", "class_id").alias("component_id")))
    linked = with_words.join(of_class, "set_key").select("doc_id", "n_shingles", "component_id")
    return linked.unionByName(signed.where("set_key is null or doc_id is null")
                              .select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group, with all its columns: the one with the least id."""
    dropped = (near_duplicate_groups(docs, doc_id, text).where("doc_id <> component_id")
               .select(F.col("doc_id").alias("_dropped")).distinct())
    return docs.join(dropped, docs[doc_id] == dropped["_dropped"], "left_anti")
