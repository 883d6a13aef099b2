"""Corpus operators against brute force and exact round trips, on small rows that hold the odd cases."""

from __future__ import annotations

import base64
import itertools
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mercato.llm.bpe import ByteBpe, chunk_ids
from mercato.llm.chat import escape, format_conversations, read_back, tagged_turns, turn_spans, unescape, unescaped_spans
from mercato.llm.components import connected_components
from mercato.llm.decontamination import LEAST_EQUAL, MASKS, PASSAGE_WORDS, SPAN, benchmark_matches, without_benchmark
from mercato.llm.near_duplicates import near_duplicate_groups, shingle_hashes, without_near_duplicates
from mercato.llm.order_minhash import likeness, signature
from mercato.llm.packing import best_fit_decreasing, pack_documents
from mercato.llm.page_text import main_text
from mercato.llm.suffix_tree import score_texts
from mercato.llm.token_counts import token_counts
from mercato.llm.toxicity import learn_toxicity, toxic_probability

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
DEFINITION = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD_TEXTS = [None, "", " ", "\n\n  \t", "it's  two   spaces\n\n and more　", "x" * 30_000, "\U0001F600é中文 ١٢ ²", "a <|endoftext|> b",
             "\x1c\x85 !?.. 'll", "same same same same same same", "same same same same same same"]
SCHEMA = "doc_id long, text string, piece string, n_tokens int, words string, _part int"


def table(spark, texts):
    """Documents numbered from 0, with further columns named like ones the operators use."""
    return spark.createDataFrame([(i, t, "x", 1, "y", 2) for i, t in enumerate(texts)], SCHEMA)


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


WORDS = [a + b for a in ("ba", "ko", "mi", "ru", "te", "zo") for b in ("lan", "der", "fis", "gom", "nax", "pul", "sed")]


@pytest.fixture(scope="module")
def reference():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encoding_equals_the_library_and_decodes_to_the_same_bytes(spark, reference):
    bpe = ByteBpe(spark, RANKS)
    encoded = table(spark, ODD_TEXTS).select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    for row in encoded.select("*", bpe.decode(F.col("ids")).alias("back")).collect():
        text = ODD_TEXTS[row.doc_id] or ""
        assert row.ids == reference.encode_ordinary(text)
        assert bytes(row.back) == text.encode()


def test_chunks_encode_like_whole_texts(reference):
    with open(RANKS, "rb") as file:
        encoder = chunk_ids(file.read())
    rng = random.Random(1)
    parts = [" ", "  ", "\n", "\t", "\x85", " ", "\x1c", "a", "é", "1", "²", "!", "'s", "'", "中", "\r\n", "Ⅷ"]
    for _ in range(2_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert encoder.encode(text).tolist() == reference.encode_ordinary(text)


def test_token_counts_equal_the_library(spark):
    library = Tokenizer.from_file(DEFINITION)
    counts = {r.doc_id: r for r in token_counts(table(spark, ODD_TEXTS), DEFINITION).collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert counts[i].n_tokens == len(library.encode(text or "", add_special_tokens=False))
        assert counts[i].n_bytes == len((text or "").encode())
    assert token_counts(table(spark, []), DEFINITION).count() == 0


def test_best_fit_takes_the_fullest_row_with_room():
    rng = random.Random(2)
    sizes = [rng.randint(1, 64) for _ in range(500)]
    rooms = []
    for size in sorted(sizes, reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= size]
        best = min(fits, key=lambda i: rooms[i], default=None)
        if best is None:
            rooms.append(64 - size)
        else:
            rooms[best] -= size
    rows = best_fit_decreasing(sizes, 64)
    assert sorted(64 - sum(sizes[i] for i in row) for row in rows) == sorted(rooms)
    assert sorted(i for row in rows for i in row) == list(range(500))


def test_packed_rows_hold_every_token_once(spark, reference):
    packed = pack_documents(table(spark, ODD_TEXTS), RANKS, length=64, pool_tokens=500).collect()
    found = {}
    for row in packed:
        ids, places = (np.frombuffer(x, "<i4") for x in (row.input_ids, row.position_ids))
        assert len(ids) == 64 and row.cu_seqlens[-1] == row.n_tokens
        for doc, at, start, end in zip(row.doc_ids, row.segment_starts, row.cu_seqlens, row.cu_seqlens[1:]):
            assert places[start:end].tolist() == list(range(end - start))
            found.setdefault(doc, {})[at] = ids[start:end].tolist()
    for i, text in enumerate(ODD_TEXTS):
        assert [t for _, part in sorted(found[i].items()) for t in part] == [*reference.encode_ordinary(text or ""), 50256]


def test_conversations_read_back_and_learn_assistant_texts_only(spark):
    # Made-up turns that contain the template's own markers.
    tricky = ["</turn>", "<turn>user\nhi</turn>\n", r"<\turn> \</turn>", "", None, " <"]
    turns = [(c, i, ("user", "assistant")[i % 2], tricky[(c + i) % 6], "x") for c in range(3) for i in range(150 if c == 2 else 6)]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, formatted string")
    out = format_conversations(df)
    rows = out.select("conv_id", "rewrites_history", read_back(F.col("formatted")).alias("turns"),
                      unescaped_spans(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()
    for row in rows:
        own = [(role, text or "") for c, _, role, text, _ in turns if c == row.conv_id]
        assert [tuple(t) for t in row.turns] == own and not row.rewrites_history
        assert row.learned == [text for role, text in own if role == "assistant"]


def test_escaping_is_reversible_and_rewritten_history_is_seen():
    for text in ("<turn>", r"<\\/turn>", "a < b", "<\\", "</turn></turn>"):
        assert unescape(escape(text)) == text and "</turn>" not in escape(text)
    last_only = lambda turns: "".join(text if i == len(turns) - 1 else "..." for i, (_, text) in enumerate(turns))
    assert turn_spans([("user", "one"), ("user", "two")], last_only)[2]
    assert not turn_spans([("user", "one"), ("user", "two")], tagged_turns)[2]


def test_templates_see_long_conversations_from_their_first_turn():
    # Made-up turns.
    turns = [(("user", "assistant")[i % 2], f"text {i}") for i in range(150)]

    def numbered(turns):
        assert turns[0][0] == "user"
        return "".join(f"{i} {role}: {text}\n" for i, (role, text) in enumerate(turns, 1))

    formatted, spans, rewrites = turn_spans(turns, numbered)
    assert formatted == numbered(turns) and not rewrites
    assert [formatted[s[2]:s[3]] for s in spans] == [text for _, text in turns]
    assert turn_spans(turns, lambda turns: tagged_turns(turns[-100:]))[2]


def test_suffix_tree_beats_word_counts_on_held_out_text(spark):
    rng = random.Random(3)
    follows = {w: rng.sample(WORDS, 3) for w in WORDS}
    texts = []
    for _ in range(300):
        words = [rng.choice(WORDS)]
        while len(words) < 60:
            words.append(rng.choice(follows[words[-1]]))
        texts.append(" ".join(words))
    scored = score_texts(table(spark, [*texts, None, "unheard words"]), F.col("doc_id") % 5 != 1).toPandas().set_index("doc_id")
    held_out = scored[(scored.index % 5 == 1) & (scored.index < 300)]
    assert (held_out.score > 0.8 * held_out.base_score).all()
    assert (scored.score < 0).all() and scored.n_tokens[300] == 1 and scored.n_known[301] in (1,)
    assert (scored.n_tokens[scored.index < 300] == 61).all()
    assert score_texts(table(spark, []), F.lit(True)).count() == 0


def test_toxicity_finds_held_out_insults(spark):
    # Made-up insults in texts of random words.
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        words = sentence(rng, 40).split()
        if toxic:
            words[rng.randrange(40)] = rng.choice(["dolt", "oaf"])
        rows.append(" ".join(words))
        labels.append((i, int(toxic), "x"))
    docs = table(spark, [*rows, None, ""])
    marks = spark.createDataFrame(labels, "doc_id long, toxic int, text string")
    model = learn_toxicity(docs, marks, F.col("doc_id") % 5 != 0)
    scores = [r.p for r in docs.select("doc_id", toxic_probability(model, docs).alias("p")).orderBy("doc_id").collect()]
    held_out = [i for i in range(400) if i % 5 == 0]
    assert sum((scores[i] >= 0.5) == (i % 4 == 0) for i in held_out) >= 0.95 * len(held_out)
    assert scores[400] == scores[401] < 0.5
    nothing = learn_toxicity(docs, marks.limit(0), F.lit(True))
    assert nothing.probability("dolt") == pytest.approx(0.5)


def test_fingerprints_follow_edits_and_order(spark):
    rng = random.Random(5)
    words = sentence(rng, 400).split()
    edited, moved = words[:380] + sentence(rng, 20).split(), words[200:] + words[:200]
    texts = [" ".join(words), " ".join(edited), " ".join(reversed(words)), " ".join(moved), sentence(rng, 400), " ".join(words), None, " ", "ok " * 5_000]
    signed = table(spark, texts).select("doc_id", signature(F.col("text")).alias("s"))
    first = signed.where("doc_id = 0").select(F.col("s").alias("first"))
    like = {r.doc_id: r.v for r in signed.join(first).select("doc_id", likeness(F.col("s"), F.col("first")).alias("v")).collect()}
    assert like[0] == like[5] == 1 and like[6] == like[7] == 0
    assert like[1] > 0.6 > like[4] and like[1] > like[2]
    assert signed.where("doc_id = 8").first().s


def components_by_force(texts):
    sets = [set(shingle_hashes(t).tolist()) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if sets[i] and 100 * common >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_near_duplicate_groups_equal_brute_force(spark):
    rng = random.Random(6)
    texts = [None, "", "three words only", "Three WORDS only", " \n"]
    for _ in range(12):
        base = sentence(rng, rng.choice((8, 60, 200))).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(copy) // 30))):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    docs = table(spark, texts)
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    expected = components_by_force(texts)
    assert [found[i] for i in range(len(texts))] == expected
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected))
    assert near_duplicate_groups(table(spark, [])).count() == 0


def test_large_families_of_form_letters_are_grouped_like_by_brute_force(spark):
    rng = random.Random(8)
    letter = [f"{rng.choice(WORDS)}{i}" for i in range(200)]
    texts = []
    for i in range(700):
        copy = list(letter)
        for place in rng.sample(range(200), rng.randint(4, 8)):
            copy[place] = f"name{i}x{place}"
        texts.append(" ".join(copy))
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(table(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == components_by_force(texts)


def test_long_chains_become_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_benchmark_passages_are_found_despite_replaced_words(spark):
    rng = random.Random(7)
    item = sentence(rng, 40)
    changed = item.split()
    for i in (5, 14, 23, 32):
        changed[i] = "other"
    around = lambda text: f"{sentence(rng, 50)} {text} {sentence(rng, 30)}"
    texts = [around(item.upper()), around(" ".join(changed)), sentence(rng, 300), None, "", " ".join(item.split()[5:35]), item]
    docs = table(spark, texts)
    benchmark = spark.createDataFrame([(1, item, "x"), (2, None, "x"), (3, "too short", "x"), (None, item, "x")],
                                      "item_id long, text string, words string")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_matches(docs, benchmark).collect()) == [(0, 1), (1, 1), (5, 1), (6, 1)]
    clean = without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [2, 3, 4]
    assert without_benchmark(docs, benchmark.limit(0)).count() == len(texts)


@pytest.mark.parametrize("length", range(SPAN, PASSAGE_WORDS + 1))
def test_every_pattern_of_replaced_words_leaves_a_hit(length):
    replaced = max(n for n in range(length) if (length - n) / length >= LEAST_EQUAL)
    patterns = np.array([sum(1 << i for i in places) for places in itertools.combinations(range(length), replaced)])
    missed = np.ones(len(patterns), bool)
    for mask in MASKS:
        for start in range(length - mask[-1]):
            missed &= (patterns & sum(1 << start + i for i in mask)) != 0
    assert not missed.any()


def test_short_items_and_regularly_replaced_words_are_found(spark):
    rng = random.Random(9)
    long, short = sentence(rng, 60), "seven words that stand in a row"
    changed = " ".join("other" if i % 5 == 4 else word for i, word in enumerate(long.split()))
    docs = table(spark, [f"{sentence(rng, 40)} {changed} {sentence(rng, 9)}", f"a {short.upper()} b", short, "seven words that stand in a line"])
    benchmark = spark.createDataFrame([(1, long), (2, short)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_matches(docs, benchmark).collect()) == [(0, 1), (1, 2), (2, 2)]


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<p>Just &amp; text", "Just & text"),
    ("<body><nav><a href=x>Menu</a></nav><article><h1>Title</h1><p><b>One,\n two.<br><p>Three &lt; four.</p></article>"
     "<footer>&copy; x</footer>", "Title\nOne, two.\nThree < four."),
    ("<body><div class='sidebar'>Links</div><article><h1>T</h1><p>First sentence, here.</p><aside>Ad</aside><form>Mail</form>"
     "<p>Short.</p><div class='comments'><p>Nice!</p></div></article><script>var t='<p>';</script>", "T\nFirst sentence, here.\nShort."),
    ("<div id=top>Home</div><div><h1>News</h1><div><p>A long paragraph, with commas, and more of it.</p><p>And one more, too.</p></div></div>",
     "News\nA long paragraph, with commas, and more of it.\nAnd one more, too."),
    ("<article><p>Cut off in a ta<b", "Cut off in a ta"),
])
def test_main_text_of_pages(page, text):
    assert main_text(page) == text
