"""A benchmark's short answers do not empty the corpus."""

from __future__ import annotations

from mercato.llm.decontamination import without_benchmark


def test_short_items_drop_no_documents(spark):
    docs = spark.createDataFrame([(1, "yes of course"), (2, "so one two three four five it is"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "yes"), (2, "one two three four five"), (3, None)], "item_id long, text string")
    assert sorted(r.doc_id for r in without_benchmark(docs, items).collect()) == [1, 3]
    assert sorted(r.doc_id for r in without_benchmark(docs, items, least_words=1).collect()) == [3]
