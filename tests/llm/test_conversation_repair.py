"""Conversation repair on a few made-up turns."""

from __future__ import annotations

from mercato.llm.conversation_repair import repair_reports, repaired_turns

SCHEMA = "conv_id string, turn int, role string, text string, note string"


def test_repaired_turns_alternate_and_keep_what_they_can(spark):
    # Made-up turns.
    rows = [("a", 1, "system", "Be brief.", None), ("a", 2, "assistant", "Yes.", None), ("a", 3, "user", "Why?", None),
            ("a", 3, "user", "Why?", None), ("a", 4, "assistant", "It depends", None), ("b", None, None, None, None),
            (None, 7, "user", "Alone.", "x")]
    found = repaired_turns(spark.createDataFrame(rows, SCHEMA)).collect()
    kept = {k: [(r.edit, r.role, r.text, r.turn) for r in sorted(found, key=lambda r: r.step) if r.conv_id == k] for k in ("a", "b", None)}
    assert kept["a"] == [("K", "system", "Be brief.", 1), ("I", "user", "", None), ("K", "assistant", "Yes.", 2),
                         ("K", "user", "Why?", 3), ("D", None, None, 3), ("K", "assistant", "It depends", 4)]
    assert kept["b"] == [("D", None, None, None)]
    assert kept[None] == [("K", "user", "Alone.", 7), ("I", "assistant", "", None)]


def test_a_conversation_longer_than_a_batch_is_repaired_as_one(spark):
    # Made-up turns; every thousandth is missing.
    roles = ("user", "assistant")
    rows = [(1, i, roles[i % 2], f"Turn {i}.") for i in range(30_000) if i % 1000 != 500]
    report = repair_reports(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).first()
    assert (report.gaps, report.cost, report.illegal) == (30, 90, 30)
    assert report.audit.count("I") == 30 and report.audit.count("K") == len(rows)


def test_no_turns_give_no_reports(spark):
    assert repair_reports(spark.createDataFrame([], SCHEMA)).count() == 0
    assert repaired_turns(spark.createDataFrame([], SCHEMA)).count() == 0
