"""The whole corpus pipeline on a few made-up documents, odd ones included."""

from __future__ import annotations

import os

import corpus_pipeline


def test_each_stage_drops_what_it_should(spark, scratch):
    # Made up: ordinary prose, its copy, an insult, a benchmark passage, and texts without words.
    prose = " ".join(f"word{i % 97} stands{i}" for i in range(60))
    passage = " ".join(f"answer{i}" for i in range(40))
    docs = [(1, prose), (2, prose), (3, "you awful fool " * 5), (4, f"so {passage} it is"), (5, None), (6, "")]
    training = [(100 + i, ("you awful fool " if i % 2 else "a kind word ") + f"text{i}") for i in range(200)]
    tables = {
        "documents": spark.createDataFrame([(i, t, "en", None, None) for i, t in docs + training],
                                           "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(i, 1, i % 2) for i, _ in training] + [(5, None, None)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, passage), (2, "yes"), (3, None)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.coalesce(1).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert {i for i in found if i < 100} == {1, 5, 6}
    assert found[5].token_ids == [] and all(r.round_trip and r.n_tokens == len(r.token_ids) for r in found.values())
