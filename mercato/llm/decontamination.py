"""Find documents that contain passages of a benchmark, also with words replaced.

Words are hashed at every position through fixed masks that ignore some of the words
that follow. Equal hashes on both sides are hits: a replaced word at an ignored
position does not prevent one. The masks are chosen so that wherever the replaced
words of a passage lie, it has a hit while enough of its words agree. The document and
the benchmark item are then laid over each other at each hit and compared word by word.
Items too short for that are looked for as they are, by the hash of all their words.

Only built-in functions are used. Hashes of the documents are never shuffled:
the benchmark's are broadcast, in parts of bounded size if it is large.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.text import words_column

# The word positions that each mask compares. Together they hit every passage of SPAN words or more within the limits below.
MASKS = ((0, 1, 2, 4, 5), (0, 1, 3, 7, 8))
# Items with fewer words than this must be quoted exactly.
SPAN = 11
# A passage is a run of this many words (or a whole shorter item), of which this share must agree.
PASSAGE_WORDS = 25
LEAST_EQUAL = 0.8
# Documents are dropped only for items of so many words.
LEAST_WORDS = 5
# Benchmark hashes broadcast at a time, about 40 bytes each in an executor's memory.
BROADCAST_SEEDS = 2_000_000


def _seeds(rows: DataFrame, runs: Iterable[tuple[int, ...]], *keep: str) -> DataFrame:
    """A row for each word position and run of compared places that fits there: the kept columns, ``at`` and ``seed``."""
    starts = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1))
    at = lambda offset: F.get(F.col("words"), F.col("at") + offset)
    hashes = F.array(*[F.when(F.col("at") + run[-1] < F.size("words"), F.xxhash64(F.lit(sum(1 << i for i in run)), *map(at, run)))
                       for run in runs])
    return (rows.select(*keep, "words", F.explode(starts).alias("at"))
            .select(*keep, "at", F.explode(hashes).alias("seed")).where("seed is not null"))


def _agreement(words: Column, item: Column, shift: Column) -> Column:
    """Largest share of equal words in a passage of the item laid over the document at ``shift``."""
    equal = F.transform(item, lambda word, i: F.when(i + shift >= 0, F.get(words, i + shift) == word))
    length = F.least(F.lit(PASSAGE_WORDS), F.size(item))
    counts = lambda flags: F.transform(F.sequence(F.lit(1), F.size(item) - length + 1), lambda start: F.size(
        F.filter(F.slice(flags, start, length), lambda same: F.coalesce(same, F.lit(False)))))
    return F.array_max(F.transform(F.array(equal), counts)[0]) / length


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item whose passage it contains.

    Returns ``doc_id``, ``item_id`` and ``agreement``, the best passage's share of
    equal words. Words are compared with A-Z lower-cased. Null texts contain
    nothing. Items under ``SPAN`` words match where all their words stand in a row, so
    an item of one or two common words matches many documents. Repeated rows give
    one pair; rows with a null id match nothing. Other columns are ignored.
    """
    items = (benchmark.select(F.col(item_id).alias("item_id"), words_column(F.col(item_text)).alias("words"))
             .where(F.col("item_id").isNotNull() & (F.size("words") > 0)))
    own = docs.select(F.col(doc_id).alias("doc_id"), words_column(F.col(text)).alias("words")).where("doc_id is not null")
    short = [tuple(range(r.n)) for r in items.select(F.size("words").alias("n")).where(F.col("n") < SPAN).distinct().collect()]
    seeds = reduce(DataFrame.unionByName, [
        _seeds(items.where(F.size("words") >= SPAN), MASKS, "item_id"),
        *[_seeds(items.where(F.size("words") == len(run)), [run], "item_id") for run in short],
    ]).withColumnRenamed("at", "item_at")
    parts = max(1, -(-seeds.count() // BROADCAST_SEEDS))

    def hits(part: int) -> DataFrame:
        some = seeds.where(F.pmod("seed", F.lit(parts)) == part) if parts > 1 else seeds
        return (_seeds(own, [*MASKS, *short], "doc_id").join(F.broadcast(some), "seed")
                .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct())

    found = reduce(DataFrame.unionByName, map(hits, range(parts)))
    return (found.join(own, "doc_id").join(items.withColumnRenamed("words", "item_words"), "item_id")
            .withColumn("agreement", _agreement(F.col("words"), F.col("item_words"), F.col("shift")))
            .where(F.col("agreement") >= LEAST_EQUAL)
            .groupBy("doc_id", "item_id").agg(F.max("agreement").alias("agreement")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      item_text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents that contain no benchmark passage, with all their columns; see ``benchmark_matches``.

    Items under ``least_words`` words are passed over: an answer such as "yes" says nothing about
    where a document comes from.
    """
    telling = benchmark.where(F.size(words_column(F.col(item_text))) >= least_words)
    found = benchmark_matches(docs, telling, doc_id, text, item_text=item_text).select(F.col("doc_id").alias("_matched")).distinct()
    return docs.join(found, docs[doc_id] == found["_matched"], "left_anti")
