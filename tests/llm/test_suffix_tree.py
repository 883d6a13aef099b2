"""The suffix tree against a direct computation with dictionaries, on made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from mercato.llm import suffix_tree
from mercato.llm.suffix_tree import BACKOFF, LEAST_COUNT, RUN_BITS, score_texts, word_hashes
from mercato.llm.text import words_of


def direct_scores(texts, training):
    """(tokens, known tokens, base score, score) of every text."""
    split = [(*(text or "").lower().split(), "\n") for text in texts]
    counts = [Counter(t[i - k:i + 1] for t, used in zip(split, training) if used for i in range(k, len(t))) for k in range(3)]
    total = sum(counts[0].values())
    size = total + 0.5 * (len(counts[0]) + 1)
    unknown = (sum(n == 1 for n in counts[0].values()) + 0.5) / (total + 1)
    kept = {}

    def probability(run):
        """Of the last word after those before it."""
        if len(run) == 1:
            return (counts[0][run] + 0.5) / size * (1 - unknown) if run in counts[0] else unknown
        if run[:-1] not in kept:
            return probability(run[1:])
        listed, rest = kept[run[:-1]]
        return listed.get(run[-1], 0) / (counts[len(run) - 2][run[:-1]] + BACKOFF) + rest * probability(run[1:])

    for length in (1, 2):
        after = defaultdict(dict)
        for run, n in counts[length].items():
            if n >= LEAST_COUNT:
                after[run[:-1]][run[-1]] = n
        for context, listed in after.items():
            n = counts[length - 1][context]
            rest = (n + BACKOFF - sum(listed.values())) / (n + BACKOFF)
            saved = (n - sum(listed.values())) * math.log2(rest)
            for word, times in listed.items():
                shorter = probability((*context[1:], word))
                saved += times * math.log2((times / (n + BACKOFF) + rest * shorter) / shorter)
            if saved >= RUN_BITS * len(listed):
                kept[context] = listed, rest
    return len(kept), [(len(t), sum((w,) in counts[0] for w in t), sum(math.log10((counts[0][w,] + 0.5) / size) for w in t),
                        sum(math.log10(probability(t[max(0, i - 2):i + 1])) for i in range(len(t)))) for t in split]


def chains(n):
    """Texts in which the two words before mostly decide the next."""
    rng, texts = random.Random(5), []
    for _ in range(n):
        words = [rng.randrange(40), rng.randrange(40)]
        while len(words) < 50:
            words.append((3 * words[-1] + words[-2]) % 40 if rng.random() < 0.7 else rng.randrange(60))
        texts.append(" ".join(f"W{w}" for w in words))
    return [*texts, None, "", " \t", "unheard words w1 w2", texts[0], "w1 " * 3000]


def test_scores_equal_a_direct_computation(spark):
    texts = chains(300)
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, key int, n int")
    contexts, wanted = direct_scores(texts, [i % 5 != 1 for i in range(len(texts))])
    assert contexts > 100
    rows = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 5 != 1).collect()}
    assert len(rows) == len(texts)
    for i, (tokens, known, base, score) in enumerate(wanted):
        assert (rows[i].n_tokens, rows[i].n_known) == (tokens, known)
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-9) and math.isclose(rows[i].score, score, rel_tol=1e-9), i


def test_more_text_gives_more_contexts():
    assert direct_scores(chains(300), [True] * 306)[0] > direct_scores(chains(30), [True] * 36)[0]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert {(r.doc_id, r.n_tokens, r.n_known) for r in score_texts(docs, F.lit(False)).collect()} == {(1, 3, 0), (2, 1, 0)}
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_hashes_tell_the_same_words_apart_as_a_split():
    # Made up for the test: words of all lengths, texts that touch, white space of every kind, and zero bytes.
    rng = random.Random(1)
    texts = ["".join(rng.choices("aAb\0\u00e9\u00a0 \t\n\x0b\f\r", k=rng.randrange(60))) for _ in range(2000)]
    texts += [None, "", " ", "A" * 64, "a" * 64 + "b", "a" * 65 + " " + "a" * 8 + " " + "a" * 9, "b" * 5000, "B" * 5000 + " x", None]
    for start, end in ((0, len(texts)), (5, 1500), (len(texts) - 1, len(texts)), (3, 3)):
        part = texts[start:end]
        hashes, sizes = word_hashes(pa.array(texts, pa.string()).slice(start, end - start))
        words = [words_of(t) for t in part]
        assert sizes.tolist() == [len(w) for w in words]
        pairs = set(zip([w for each in words for w in each], hashes.tolist()))
        assert len(pairs) == len({w for w, _ in pairs}) == len({h for _, h in pairs})


def test_runs_of_texts_are_sorted_only_if_those_of_the_tree_exceed_memory(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b"), (2, "b c")], "doc_id long, text string")
    plan = lambda: score_texts(docs, F.lit(True))._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan()
    monkeypatch.setattr(suffix_tree, "HELD_RUNS", -1)
    assert "ShuffledHashJoin" not in plan()
