"""Fingerprint texts by Order MinHash, which estimates how alike two texts are in edit distance.

A text is a sequence of pieces of up to four characters, and its k-mers are the
runs of ``K`` pieces. A k-mer that occurs again counts as another one: it is
numbered by occurrence. The numbered k-mers fall into ``SLOTS`` slots by hash.
Of each slot the two with the lowest hash are selected, put in the order they
have in the text and hashed together, so a fingerprint changes when passages
move, not only when they change. One hash function serves all slots, which
makes a fingerprint cost the same for any number of them.

Everything is a column expression over built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

K = 2
SLOTS_BITS = 6
SLOTS = 1 << SLOTS_BITS
PIECE = r"[^\x20\x09-\x0D]{1,4}"
# A numbered k-mer is one long: its hash above, its place in the text in the low bits.
PLACE_BITS = 28
PLACE = (1 << PLACE_BITS) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times, also inside lambdas."""
    return F.transform(F.array(value), body)[0]


def _placed(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~PLACE)).bitwiseOR(place.cast("bigint"))


def _kmers(pieces: Column) -> Column:
    """Hash and place of the k-mer that starts at each piece; the last ones are padded."""
    return F.transform(pieces, lambda piece, i: _placed(
        F.xxhash64(piece, *[F.coalesce(F.get(pieces, i + j), F.lit("")) for j in range(1, K)]), i))


def _run_starts(kmers: Column) -> Column:
    """For each of the sorted k-mers, the index of the first equal one.

    Each points to its left neighbour if that is equal, and then repeatedly to
    where its target points, which doubles the distance every time.
    """
    same = lambda x, i: (i > 0) & (F.shiftright(F.get(kmers, i - 1), PLACE_BITS) == F.shiftright(x, PLACE_BITS))
    links = F.transform(kmers, lambda x, i: F.when(same(x, i), i - 1).otherwise(i))

    def follow(start: Column) -> Column:
        repeats = F.size(F.filter(start, lambda target, i: target < i))
        rounds = F.ceil(F.log2(F.greatest(repeats, F.lit(2)))).cast("int")
        return F.when(repeats == 0, start).otherwise(F.aggregate(
            F.sequence(F.lit(1), rounds), start, lambda to, _: F.transform(to, lambda target: F.get(to, target))))

    return _let(links, follow)


def _numbered(kmers: Column) -> Column:
    """Give the second and later occurrences of a k-mer hashes of their own."""
    return _let(_run_starts(kmers), lambda starts: F.transform(kmers, lambda x, i: F.when(
        F.get(starts, i) == i, x).otherwise(
        _placed(F.xxhash64(F.shiftright(x, PLACE_BITS), i - F.get(starts, i)), x.bitwiseAND(F.lit(PLACE))))))


def _slot(x: Column) -> Column:
    return F.shiftright(x, 64 - SLOTS_BITS)


def _select(kmers: Column) -> Column:
    """One long per filled slot: the slot above, the hash of its ordered selection below."""
    opens = lambda i: (i == 0) | (_slot(F.get(kmers, i - 1)) != _slot(F.get(kmers, i)))
    heads = F.filter(F.transform(kmers, lambda x, i: F.when(opens(i), i)), lambda i: i.isNotNull())

    def entry(i: Column) -> Column:
        first, second = F.get(kmers, i), F.get(kmers, i + 1)
        alone = second.isNull() | (_slot(second) != _slot(first))
        a, b = F.shiftright(first, PLACE_BITS), F.shiftright(second, PLACE_BITS)
        in_order = first.bitwiseAND(F.lit(PLACE)) < second.bitwiseAND(F.lit(PLACE))
        mixed = F.when(alone, F.xxhash64(a)).when(in_order, F.xxhash64(a, b)).otherwise(F.xxhash64(b, a))
        return F.shiftleft(_slot(first), 32).bitwiseOR(mixed.bitwiseAND(F.lit((1 << 32) - 1)))

    return F.transform(heads, entry)


def signature(text: Column) -> Column:
    """The fingerprint of a text as an array of longs, one for each filled slot.

    It is empty for null texts and for texts of white space only, and equal for
    equal texts.
    """
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0))
    return _let(pieces, lambda p: _let(F.sort_array(_kmers(p)), lambda kmers: _let(
        F.sort_array(_numbered(kmers)), _select)))


def as_string(signature_: Column) -> Column:
    """A fingerprint in hexadecimal digits, slots separated by spaces."""
    return F.array_join(F.transform(signature_, lambda x: F.lower(F.hex(x))), " ")


def likeness(left: Column, right: Column) -> Column:
    """Share of the slots filled in either fingerprint that agree, from 0 to 1.

    Two empty fingerprints are alike (1), an empty one is unlike all others (0).
    """
    slots = lambda s: F.transform(s, lambda x: F.shiftright(x, 32))
    filled = F.size(F.array_union(slots(left), slots(right)))
    return F.when(filled == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(left, right)) / filled)
