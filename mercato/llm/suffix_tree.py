"""Score texts with a probabilistic suffix tree learned from a corpus.

The symbols are words, and the tree's contexts the one or two words before. For a
context the tree lists the words that followed it at least ``LEAST_COUNT`` times. What is
not listed is left to the context without its earliest word, and at last to the words' own
frequencies. A context stays only if its distribution diverges enough from that shorter
one: over the tokens that follow it in the training texts, it must save ``RUN_BITS`` for
each run that it lists. A word is scored in the longest context that stayed.

The tree grows with the corpus. Its runs (a context and the next word) are a table, made
and tested by grouping and joins. Each run holds what it adds to the score of a text in
which it occurs, so a text's score is a sum over its runs. Those that make up a millionth of all
tokens are broadcast, as there cannot be more than a million of any length; the others are
joined. A bit map of fixed size keeps most runs that are not in the tree out of the shuffles.

Words are told apart by 64-bit hashes, and inside runs by 31 bits of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.text import blocks, stored

DEPTH = 2
LEAST_COUNT = 5
RUN_BITS = 20.0
# Weight of the shorter context's distribution, in observations.
BACKOFF = 1.0
BROADCAST_SHARE = 1e-6
WORD_BITS, MAP_BITS = 31, 27
WORD_MASK = (1 << WORD_BITS) - 1
# Where the two parts of a key begin that choose its bits in the map.
MAP_SHIFTS = (64 - MAP_BITS, 64 - 2 * MAP_BITS)
# Hash of the token after the last word.
END = np.int64(0x5851F42D4C957F2D)
# Which bytes belong to words, and the longest word, in bytes, that is hashed together with the others of its block.
IN_WORD = np.array([byte not in b" \t\n\x0b\f\r" for byte in range(256)])
LONG_WORD = 64
# Text whose words are hashed together, and text scored together. Both bound the memory of a task.
HASHED_BYTES, SCORED_BYTES = 1 << 20, 4 << 20
# Bits of a key by which most runs are told from the frequent ones without a search.
SIEVE_BITS = 22
# Runs of the tree that a task holds in memory at most, to look up those of texts.
HELD_RUNS = 500_000
RUN_SCHEMA = "context bigint, word bigint"


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others; different numbers stay different."""
    mixed = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts in a row, and the number of words of each text.

    The words are those of ``words_of``. All words of a block are hashed together, eight bytes at a time.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    content = texts.buffers()[2]
    lower = (content.slice(offsets[0], offsets[-1] - offsets[0]).to_pybytes() if content else b"").lower() + bytes(8)
    offsets = offsets - offsets[0]
    inside = IN_WORD[np.frombuffer(lower, np.uint8)]
    inside[offsets[-1]:] = False
    # A word starts or ends where white space or another text does.
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    starts[offsets] = inside[offsets]
    before = offsets[offsets > 0] - 1
    ends[before] = inside[before]
    first = np.flatnonzero(starts)
    size = np.flatnonzero(ends) + 1 - first
    eight = np.ndarray(len(lower) - 7, np.dtype("<u8"), lower, strides=(1,))
    hashes = _mixed(size.astype(np.uint64))
    left = np.flatnonzero(size <= LONG_WORD)
    for done in range(0, LONG_WORD, 8):
        left = left[size[left] > done] if done else left
        if not len(left):
            break
        unused = (8 * np.maximum(8 + done - size[left], 0)).astype(np.uint64)
        hashes[left] = _mixed(hashes[left] ^ eight[first[left] + done] << unused)
    for word in np.flatnonzero(size > LONG_WORD):
        hashes[word] = xxhash.xxh3_64_intdigest(lower[first[word]:first[word] + size[word]])
    return hashes.view(np.int64), np.diff(np.searchsorted(first, offsets))


def run_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each context with its next word."""
    mixed = context.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + word.astype(np.uint64)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ mixed >> np.uint64(32)).view(np.int64)


class Tokens:
    """The tokens of a block of texts in a row: their word hashes, the numbers used in runs, and their texts' places."""

    def __init__(self, texts: pa.Array) -> None:
        parts = [word_hashes(b.column(0)) for b in blocks([pa.record_batch([texts], ["text"])], 0, HASHED_BYTES)]
        hashes, sizes = map(np.concatenate, zip(*parts))
        self.hashes = np.insert(hashes, np.cumsum(sizes), END)
        self.text = np.repeat(np.arange(len(texts)), sizes + 1)
        self.words = np.maximum(self.hashes & WORD_MASK, 1)

    def contexts(self, length: int) -> np.ndarray:
        """The ``length`` words before each token as one integer; 0 where its text has fewer."""
        context = np.zeros_like(self.words)
        for back in range(length, 0, -1):
            context[length:] = context[length:] << WORD_BITS | self.words[length - back:len(self.words) - back]
        context[length:][self.text[length:] != self.text[:-length]] = 0
        return context

    def keys(self, length: int) -> np.ndarray:
        """The key of each token's run with ``length`` earlier words; 0 where its text has fewer."""
        if not length:
            return self.hashes
        context = self.contexts(length)
        return np.where(context > 0, run_keys(context, self.words), 0)


def _bit_map(keys: DataFrame) -> np.ndarray:
    """A bit map of ``2 ** MAP_BITS`` bits in which two bits of every key are set, whatever their number."""
    both = F.array(*[F.shiftrightunsigned("key", shift).bitwiseAND(F.lit((1 << MAP_BITS) - 1)) for shift in MAP_SHIFTS])
    bit = F.col("bit")
    table = (keys.select(F.explode(both).alias("bit"))
             .select(F.shiftright(bit, 6).alias("place"), F.expr("1L").alias("one"), bit.bitwiseAND(63).cast("int").alias("bit"))
             .groupBy("place").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits")).toArrow())
    found = np.zeros(1 << MAP_BITS - 6, np.int64)
    found[table.column(0).to_numpy()] = table.column(1).to_numpy()
    return found.view(np.uint64)


def _in_map(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may be among those of the bit map."""
    found = np.ones(len(keys), bool)
    for shift in MAP_SHIFTS:
        bit = keys.view(np.uint64) >> np.uint64(shift) & np.uint64((1 << MAP_BITS) - 1)
        found &= (bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found


def _sieve_place(keys: np.ndarray) -> np.ndarray:
    """The first bits of each key."""
    return keys.view(np.uint64) >> np.uint64(64 - SIEVE_BITS)


def _counted(texts: DataFrame, count: Callable[[Tokens], list[np.ndarray]], columns: str) -> DataFrame:
    """Sum what ``count`` finds in blocks of texts: columns that name a run, and last its count."""
    names = [c.split()[0] for c in columns.split(", ")]

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, 0):
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in count(Tokens(block.column(0)))], [*names, "n"])

    return texts.mapInArrow(find, f"{columns}, n bigint").groupBy(*names).agg(F.sum("n").alias("n"))


def _frequent_runs(texts: DataFrame, length: int, shorter: DataFrame) -> DataFrame:
    """Runs of ``length`` words and a next one with at least ``LEAST_COUNT`` occurrences, given the shorter ones' keys."""
    shared = texts.sparkSession.sparkContext.broadcast(_bit_map(shorter))

    def count(tokens: Tokens) -> list[np.ndarray]:
        # A run can only be frequent if both runs within it are.
        frequent, context = _in_map(shared.value, tokens.keys(length - 1)), tokens.contexts(length)
        frequent[1:] &= frequent[:-1].copy()
        place = np.flatnonzero(frequent & (context > 0))
        keys = run_keys(context[place], tokens.words[place])
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
        place = place[order[first]]
        return [context[place], tokens.words[place], np.diff(first, append=len(keys))]

    def with_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("key", pa.array(run_keys(batch.column(0).to_numpy(), batch.column(1).to_numpy())))

    runs = _counted(texts, count, RUN_SCHEMA).where(F.col("n") >= LEAST_COUNT)
    return stored(runs.mapInArrow(with_keys, f"{RUN_SCHEMA}, n bigint, key bigint"))


def _tested(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep the contexts that diverge from their suffixes.

    ``runs`` has for each run its count ``n``, the context's count ``size`` and the next word's
    log10 probability ``parent`` after the shorter context. Returns the runs with the
    probability ``likely`` that now holds and what they add to a score (``gain``), and for each kept
    context what its occurrence adds to the next token's score (``back``).
    """
    size, parent = F.col("size") + BACKOFF, F.pow(F.lit(10.0), "parent")
    rest = runs.groupBy("context").agg(((F.max(size) - F.sum("n")) / F.max(size)).alias("rest"))
    predicted = runs.join(rest, "context").withColumn("predicted", F.log10(F.col("n") / size + F.col("rest") * parent))
    saved = F.sum(F.col("n") * (F.col("predicted") - F.col("parent"))) + (F.max("size") - F.sum("n")) * F.log10(F.max("rest"))
    kept = (predicted.groupBy("context").agg(saved.alias("saved"), F.count("*").alias("runs"), F.log10(F.max("rest")).alias("back"))
            .where(F.col("saved") >= F.col("runs") * RUN_BITS * float(np.log10(2))).select("context", "back"))
    scored = stored(predicted.join(kept, "context", "left").select(
        "context", "word", "key", "n", "back", F.when(F.col("back").isNull(), F.col("parent")).otherwise(F.col("predicted")).alias("likely"),
        F.when(F.col("back").isNull(), 0.0).otherwise(F.col("predicted") - F.col("parent") - F.col("back")).alias("gain")))
    return scored.drop("back"), scored.where("back IS NOT NULL").groupBy("context").agg(F.max("back").alias("back"))


def _tree(texts: DataFrame, words: DataFrame) -> DataFrame:
    """All runs that change a score, single words included: ``key``, ``n``, ``known``, ``base`` and ``score``.

    ``words`` has each word's ``key``, count ``n``, log10 frequency ``base`` and probability ``own``.
    """
    words = words.withColumn("word", F.greatest(F.col("key").bitwiseAND(F.lit(WORD_MASK)), F.lit(1)))
    frequent = words.where(F.col("n") >= LEAST_COUNT)
    # Words that share a number in runs count as one.
    shorter = frequent.groupBy("word").agg(F.sum("n").alias("n"), F.log10(F.sum(F.pow(F.lit(10.0), "own"))).alias("likely"))
    ends = shorter.select("word", F.col("likely").alias("parent"))
    sizes = shorter.select(F.col("word").alias("context"), F.col("n").alias("size"))
    level, parts = words.select("key", "n", F.lit(1).alias("known"), "base", F.col("own").alias("gain"), F.col("word").alias("run")), []
    keys = frequent.select("key")
    for length in range(1, DEPTH + 1):
        runs = _frequent_runs(texts, length, keys)
        tail = F.col("context").bitwiseAND(F.lit((1 << WORD_BITS * (length - 1)) - 1)).alias("tail")
        runs = runs.select("*", tail).join(ends if length > 1 else ends.withColumn("tail", F.lit(0).cast("bigint")), ["tail", "word"])
        runs, contexts = _tested(runs.join(sizes, "context"))
        # The run before a token is that token's context.
        parts.append(level.join(contexts.withColumnRenamed("context", "run"), "run", "left").select(
            "key", "n", "known", "base", (F.col("gain") + F.coalesce("back", F.lit(0.0))).alias("score")))
        run = F.shiftleft("context", WORD_BITS).bitwiseOR(F.col("word"))
        level = runs.select("key", "n", F.lit(0).alias("known"), F.lit(0.0).alias("base"), "gain", run.alias("run"))
        ends = runs.select(F.col("context").alias("tail"), "word", F.col("likely").alias("parent"))
        sizes = runs.select(run.alias("context"), F.col("n").alias("size"))
        keys = runs.select("key")
    parts.append(level.select("key", "n", "known", "base", F.col("gain").alias("score")))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return stored(every.where("known = 1 OR score != 0"))


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the rows where ``training`` is true and score every text.

    Returns ``doc_id``, ``n_tokens`` (words and one end token), ``n_known`` (tokens
    that training texts have), ``train_tokens``, ``base_score`` (log10 probability by
    smoothed word counts alone) and ``score`` (that of the suffix tree). Words that
    training texts lack count as one unknown word, which is as likely as the words
    that occur there once are together. A null text is empty: an end token. Rows that
    share an id count as parts of one document. Other columns are ignored.
    """
    spark = docs.sparkSession
    id_type = docs.schema[doc_id].dataType.simpleString()
    texts = docs.where(training).select(F.col(text).alias("text"))

    def count(tokens: Tokens) -> list[np.ndarray]:
        return list(np.unique(tokens.hashes, return_counts=True))

    words = stored(_counted(texts, count, "key bigint"))
    n_train, n_distinct, n_once = (int(n or 0) for n in words.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1)).first())
    size, unknown = n_train + 0.5 * (n_distinct + 1), (n_once + 0.5) / (n_train + 1)
    base = F.log10((F.col("n") + 0.5) / size)
    tree = _tree(texts, words.select("key", "n", base.alias("base"), (base + float(np.log10(1 - unknown))).alias("own")))
    least = max(1.0, n_train * BROADCAST_SHARE)
    table = tree.where(F.col("n") >= least).orderBy("key").drop("n").toArrow()
    frequent = spark.sparkContext.broadcast([column.to_numpy() for column in table.columns])
    sieve = np.zeros(1 << SIEVE_BITS, bool)
    sieve[_sieve_place(frequent.value[0])] = True
    passed = spark.sparkContext.broadcast(sieve)
    rare = tree.where(F.col("n") < least).drop("n")
    others = spark.sparkContext.broadcast(_bit_map(rare))
    # The texts have many more runs than the tree. While a task can hold its share of the tree's, they need no sorting.
    if rare.count() <= HELD_RUNS * int(spark.conf.get("spark.sql.shuffle.partitions")):
        rare = rare.hint("shuffle_hash")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def found(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where keys of frequent runs are, and their rows in the table of these runs."""
        known, place = frequent.value[0], np.flatnonzero(passed.value[_sieve_place(keys)])
        row = np.searchsorted(known, keys[place])
        same = known.take(row, mode="clip") == keys[place] if len(place) else np.zeros(0, bool)
        return place[same], row[same]

    def sum_frequent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, 1, SCORED_BYTES):
            tokens = Tokens(block.column(1))
            sums = [np.zeros(block.num_rows) for _ in range(3)]
            for length in range(DEPTH + 1):
                place, row = found(tokens.keys(length))
                for total, values in zip(sums, frequent.value[1:]):
                    total += np.bincount(tokens.text[place], values[row], minlength=block.num_rows)
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.array(np.bincount(tokens.text, minlength=block.num_rows)), pa.array(sums[0].astype(np.int64)),
                 pa.array(sums[1]), pa.array(sums[2])], ["doc_id", "n_tokens", "known", "base", "score"])

    def list_others(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, 1, SCORED_BYTES):
            tokens = Tokens(block.column(1))
            for length in range(DEPTH + 1):
                keys = tokens.keys(length)
                place = np.flatnonzero((keys != 0) & _in_map(others.value, keys))
                place = np.delete(place, found(keys[place])[0])
                yield pa.RecordBatch.from_arrays([block.column(0).take(pa.array(tokens.text[place])), pa.array(keys[place])], ["doc_id", "key"])

    of_frequent = rows.mapInArrow(sum_frequent, f"doc_id {id_type}, n_tokens bigint, known bigint, base double, score double")
    of_others = (rows.mapInArrow(list_others, f"doc_id {id_type}, key bigint").join(rare, "key")
                 .select("doc_id", F.lit(0).cast("bigint").alias("n_tokens"), F.col("known").cast("bigint").alias("known"), "base", "score"))
    sums = of_frequent.unionByName(of_others).groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "known", "base", "score")])
    unheard = F.col("n_tokens") - F.col("known")
    return sums.select("doc_id", "n_tokens", F.col("known").alias("n_known"), F.lit(n_train).cast("bigint").alias("train_tokens"),
                       (F.col("base") + unheard * float(np.log10(0.5 / size))).alias("base_score"),
                       (F.col("score") + unheard * float(np.log10(unknown))).alias("score"))
