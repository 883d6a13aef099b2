"""SentencePiece encoding and decoding of BPE models, in time linear in the text.

The library merges neighbours again and again, best score first. The result can
be read off without merging: each prefix of a text has exactly one possible last
token. A token that ends at a place is that one if it *fits* the last token of
the prefix before it, which means that the two, side by side, would not be merged
in another way. So one pass from left to right fills a table with the last token
of every prefix. An automaton finds the tokens that end at each place. The ids are
then read from the table backwards.

No token has a space mark behind another character, so a text can be cut in front
of every run of space marks, and a chunk seen before costs one lookup.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from mercato.llm.text import Remembered

SPACE = "▁"
CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Chunks whose ids a worker keeps, and pairs of tokens whose test it keeps.
KEPT_CHUNKS, KEPT_PAIRS = 250_000, 400_000
# Characters of a text that are cut into chunks at a time, and the start of a run of space marks behind another character.
PART_LENGTH, RUN = 1 << 18, re.compile(f"[^{SPACE}]{SPACE}")
NEVER = float("inf")


class FittingPairs(dict):
    """Whether two tokens, numbered together as ``first * (size + 1) + second``, are the encoding of their joint text.

    The first may also be ``none``: the start of a text, or a character without a token, which nothing joins with.
    """

    def __init__(self, table: PrefixTable) -> None:
        self.table = table

    def __missing__(self, pair: int) -> bool:
        first, second = divmod(pair, self.table.none + 1)
        pieces = self.table.pieces
        if len(self) >= KEPT_PAIRS:
            self.clear()
        self[pair] = fits = first == self.table.none or self.table.stay_apart(pieces[first], pieces[second])
        return fits


class PrefixTable:
    """Finds the token ids of texts for one model.

    ``rank`` orders the merges: 0 is the best score, and equal scores share a
    rank. ``rights`` holds for every token its last parts, from its last character
    up to the token itself, and ``lefts`` its first parts.
    """

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, size = self.library, self.library.get_piece_size()
        written = [i for i in range(size) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))]
        self.ids = {lib.id_to_piece(i): i for i in written}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("The model has tokens with a space behind another character")
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        order = {score: n for n, score in enumerate(sorted({lib.get_score(i) for i in written}, reverse=True))}
        self.rank = {piece: order[lib.get_score(i)] for piece, i in self.ids.items()}
        self.lefts: dict[str, tuple] = {}
        self.rights: dict[str, tuple] = {}
        self.pieces, self.none = [lib.id_to_piece(i) for i in range(size)], size
        self.fits = FittingPairs(self)
        self.known = Remembered(self._chunk, KEPT_CHUNKS)
        self.tokens = ahocorasick.Automaton()
        for piece in sorted(self.ids, key=lambda p: (self.rank[p] if len(p) > 1 else -1, len(p))):
            self._add(piece)
        self.tokens.make_automaton()

    def _add(self, piece: str) -> None:
        """Find the two tokens that ``piece`` is merged from; one that no merge leads to is left out."""
        whole = ((piece, self.rank[piece]),)
        if len(piece) == 1:
            self.lefts[piece] = self.rights[piece] = whole
        else:
            for cut in range(len(piece) - 1, 0, -1):
                left, right = piece[:cut], piece[cut:]
                if left in self.lefts and right in self.lefts and self.stay_apart(left, right, self.rank[piece]):
                    self.lefts[piece], self.rights[piece] = self.lefts[left] + whole, self.rights[right] + whole
                    break
            else:
                return
        self.tokens.add_word(piece, (self.ids[piece], len(piece)))

    def stay_apart(self, left: str, right: str, before: float = NEVER) -> bool:
        """Whether no merge of a rank below ``before`` joins the end of ``left`` to the start of ``right``.

        Both tokens grow towards their full length, the merge of the lower rank
        first. While two parts touch, their own merge must not be due. Of merges
        with equal rank, the one further left comes first.
        """
        ends, starts, i, j = self.rights[left], self.lefts[right], 0, 0
        while True:
            next_left = ends[i + 1][1] if i + 1 < len(ends) else NEVER
            next_right = starts[j + 1][1] if j + 1 < len(starts) else NEVER
            joined = self.rank.get(ends[i][0] + starts[j][0], NEVER)
            if joined < before and joined < next_left and joined <= next_right:
                return False
            if next_left == next_right == NEVER:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def _chunk(self, chunk: str) -> bytes:
        """Token ids of one chunk, packed as 32-bit integers."""
        # The last token of the prefix that ends with each character. The element behind them stands for the empty prefix.
        last, fits, size, done = [self.none] * (len(chunk) + 1), self.fits, self.none + 1, -1
        for end, (token, length) in self.tokens.iter(chunk):
            if end != done and fits[last[end - length] * size + token]:
                last[end], done = token, end
        ids, end = [], len(chunk) - 1
        while end >= 0:
            token = last[end]
            if token == self.none:
                ids.extend(self.bytes[b] for b in reversed(chunk[end].encode()))
                end -= 1
            else:
                ids.append(token)
                end -= len(self.pieces[token])
        ids.reverse()
        return array("i", ids).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text, without any begin or end; none for null."""
        text, start, packed = self.library.normalize(text or ""), 0, []
        # Chunks of a long text are listed a part at a time.
        while start < len(text):
            found = RUN.search(text, start + PART_LENGTH)
            end = found.start() + 1 if found else len(text)
            packed.append(b"".join(map(self.known.__getitem__, CHUNK.findall(text, start, end))))
            start = end
        return np.frombuffer(b"".join(packed), np.int32)

    def decode(self, ids: list | None) -> str | None:
        """The text that token ids stand for; null for null or an id the model lacks."""
        if ids is None or any(i is None or not 0 <= i < self.none for i in ids):
            return None
        return self.library.decode(ids) if ids else ""


@lru_cache(maxsize=1)
def prefix_table(model: bytes) -> PrefixTable:
    """The table of a model, built once per Python worker."""
    return PrefixTable(model)


class PieceBpe:
    """Encodes and decodes text columns with one SentencePiece BPE model.

    The model file lies on the machine that starts the job. Its content, about
    half a megabyte, is broadcast, so executors need no copy of the file.
    """

    def __init__(self, spark: SparkSession, model_path: str) -> None:
        with open(model_path, "rb") as file:
            self.model = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column, end: bool = True) -> Column:
        """Token ids of each text as an array, with the model's end id last if ``end``; null counts as empty.

        Characters without a token of their own become the tokens of their
        UTF-8 bytes. Strings that look like control tokens are ordinary text.
        """
        return self._encoded(text, end, False)["ids"]

    def round_trip(self, text: Column, end: bool = True) -> Column:
        """``ids`` as ``encode`` gives them and the text ``decoded`` from them, in one pass: two calls would encode twice."""
        return self._encoded(text, end, True)

    def _encoded(self, text: Column, end: bool, decodes: bool) -> Column:
        model = self.model

        @F.arrow_udf("struct<ids: array<int>, decoded: string>")
        def encode(texts: pa.Array) -> pa.Array:
            table = prefix_table(model.value)
            last = np.array([table.library.eos_id()] if end else [], np.int32)
            ids = [np.append(table.encode(text.as_py()), last) for text in texts]
            # These ids are the model's own, so the library can take them unchecked.
            decoded = [table.library.decode(row.tolist()) if len(row) else "" for row in ids] if decodes else [None] * len(ids)
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            values = pa.array(np.concatenate([*ids, np.empty(0, np.int32)]))
            return pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(offsets), values), pa.array(decoded, pa.string())], ["ids", "decoded"])

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """The text that each array of token ids stands for; null for null or an id the model lacks."""
        model = self.model

        @F.arrow_udf("string")
        def decode(arrays: pa.Array) -> pa.Array:
            table = prefix_table(model.value)
            return pa.array((table.decode(row.as_py()) for row in arrays), pa.string())

        return decode(ids)
