"""SentencePiece encoding by the prefix table equals the library's."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from mercato.llm.piece_bpe import PieceBpe, prefix_table

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_random_texts_and_runs_of_spaces(library):
    with open(MODEL, "rb") as file:
        table = prefix_table(file.read())
    pick = random.Random(3)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.get_piece_size())]
    texts = ["".join(pick.choices(pieces, k=pick.randint(1, 8))) for _ in range(5000)]
    texts += ["".join(pick.choices("abeinrst  .,\n01ÄßиЖ日語\x00🎉▁", k=pick.randint(0, 30))) for _ in range(5000)]
    texts += [before + " " * n + after for n in range(80) for before in ("", "x") for after in ("", "y", "日")]
    assert all(table.encode(t).tolist() == library.encode(t) for t in texts)


def test_columns_round_trip(spark, library):
    texts = [None, "", " ", "<s> </s>", "Two  words\n", "x" * 100_000, " " * 50_000 + "end", "Two  words\n"]
    bpe = PieceBpe(spark, MODEL)
    rows = (spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
            .select("text", bpe.encode(F.col("text")).alias("ids")).select("text", "ids", bpe.decode(F.col("ids")).alias("back")))
    for text, ids, back in rows.collect():
        assert ids == library.encode(text or "", add_eos=True)
        assert back == library.decode(ids) == (text or "")
    odd = spark.createDataFrame([(None,), ([],), ([5, None],), ([99_999],)], "ids array<int>")
    assert [r[0] for r in odd.select(bpe.decode(F.col("ids"))).collect()] == [None, "", None, None]
