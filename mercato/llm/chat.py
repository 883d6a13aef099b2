"""Format conversations for training and locate what each turn became.

A template is any function from a list of turns to one string. Nothing about
its text is assumed: successive prefixes of a conversation are rendered, and
what a longer prefix adds is its last turn's span. A template that changes
earlier text when a turn is added shows in the same comparison.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

# Stands for a turn's text while its place in the rendered turn is looked for (a private-use character).
PROBE = "\uf8ff"
# Where a template renders each turn by itself, a prefix starts at most this many turns back, so that long
# conversations take linear time. All other templates see every prefix from the first turn on.
BLOCK_TURNS = 64

_CONTROL = re.compile(r"<(?=\\*/?turn>)")
_ESCAPED = re.compile(r"<\\(?=\\*/?turn>)")
_TURN = re.compile(r"<turn>(.*?)\n(.*?)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash into every control string (and into what already looks escaped)."""
    return _CONTROL.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub("<", text)


def tagged_turns(turns: list[Turn]) -> str:
    """The default template: each turn between ``<turn>`` and ``</turn>``, its role on the first line."""
    return "".join(f"<turn>{escape(_one_line(role))}\n{escape(text)}</turn>\n" for role, text in turns)


tagged_turns.each_by_itself = True


def _one_line(role: str) -> str:
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def parse_turns(formatted: str) -> list[Turn]:
    """Read the turns back from the default template's output."""
    role = lambda s: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(s))
    return [(role(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def turn_spans(turns: list[Turn], template: Template) -> tuple[str, list[tuple[int, int, int, int]], bool]:
    """Render turn by turn: the text, each turn's (start, end, text start, text end), and whether history changed.

    Where a template rewrites history the spans are those of the text that
    was new when the turn was added, and the text is the whole rendering.
    A template whose attribute ``each_by_itself`` is true promises that no turn's
    rendering depends on the others.
    """
    parts: list[str] = []
    spans, at, rewrites = [], 0, False
    block = BLOCK_TURNS if getattr(template, "each_by_itself", False) else max(1, len(turns))
    for first in range(0, len(turns), block):
        # The turn before the block is its context: a block's text goes on from there.
        context = turns[max(0, first - 1):first]
        before = template(context) if context else ""
        for last in range(first, min(first + block, len(turns))):
            prefix = [*context, *turns[first:last]]
            role, text = turns[last]
            after = template([*prefix, (role, text)])
            if not after.startswith(before):
                return template(turns), [], True
            probe = template([*prefix, (role, PROBE)])
            added = after[len(before):]
            head = probe.rfind(PROBE) - len(before)
            tail = len(probe) - len(before) - head - len(PROBE)
            spans.append((at, at + len(added), at + head, at + len(added) - tail))
            parts.append(added)
            at += len(added)
            before = after
    return "".join(parts), spans, rewrites


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", template: Template = tagged_turns,
                         learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``formatted`` text, ``spans``, ``loss_spans`` and ``rewrites_history``.

    ``spans`` are the turns' places in the text and ``loss_spans`` those of
    the texts written by ``learned_role``, both as code-point offsets. If the
    template rewrites history, no span is stable: both are empty and
    ``rewrites_history`` is true. Turns follow ``turn`` (null first); equal
    numbers follow role and text. A null role or text is empty, and repeated
    rows stay. A conversation is one value of the result, so it must fit a
    row. Other columns are ignored.
    """
    span = "array<struct<start:int,end:int>>"

    def render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rows = []
                for turns in part.column(1).to_pylist():
                    pairs = [(t["role"], t["text"]) for t in turns]
                    formatted, spans, rewrites = turn_spans(pairs, template)
                    learned = [s for s, (who, _) in zip(spans, pairs) if who == learned_role]
                    rows.append((formatted, [{"start": s[0], "end": s[1]} for s in spans],
                                 [{"start": s[2], "end": s[3]} for s in learned], rewrites))
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *[pa.array(c, t) for c, t in zip(columns, (pa.string(), kind, kind, pa.bool_()))]],
                    ["conv_id", "formatted", "spans", "loss_spans", "rewrites_history"])

    value = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                     F.coalesce(text, F.lit("")).alias("text"))
    grouped = turns.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(value)).alias("turns"))
    id_type = turns.schema[conv_id].dataType.simpleString()
    return grouped.mapInArrow(
        render, f"conv_id {id_type}, formatted string, spans {span}, loss_spans {span}, rewrites_history boolean")


def read_back(formatted: Column) -> Column:
    """The turns in texts of the default template, as an array of role and text."""

    @F.arrow_udf("array<struct<role:string,text:string>>")
    def read(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.array([[{"role": r, "text": t} for r, t in parse_turns(x or "")] for x in texts.to_pylist()], kind)

    return read(formatted)


def unescaped_spans(formatted: Column, spans: Column) -> Column:
    """The texts at the given spans, with control strings restored."""

    @F.arrow_udf("array<string>")
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        return pa.array([[unescape(text[p["start"]:p["end"]]) for p in row or []]
                         for text, row in zip(texts.to_pylist(), places.to_pylist())], pa.list_(pa.string()))

    return cut(formatted, spans)
