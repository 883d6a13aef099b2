"""The rows at given places of an order, found without sorting the table.

A quartile needs three cut points, not the rank of every row. A random sample of a
table shows about where a cut point lies. Counting the rows around that place then
proves between which two keys it must be, and the next sample comes from there only.
Each round narrows all cut points in one scan, and more than tenfold. What is left
of a table after a few rounds is short enough to be listed.

Samples only guide the search. The result is exact, whatever they contain, and the same
at every size and partitioning.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Expected keys of a sample, and the most rows, about, that are sorted in one place instead.
SAMPLED, LISTED = 4_000, 50_000
# Column with a random number per row.
DRAW = "_draw"


@dataclass
class Place:
    """A place to find: the ``rank``-th row (from 1) in ascending order of ``key``, among the rows where ``among`` is true.

    ``key`` is a tuple of columns. Null is the least value. ``rank`` is computed from the
    number of rows; a result of 0 or beyond that number has no row.
    """

    key: tuple[Column, ...]
    rank: Callable[[int], int]
    among: Column | None = None


class _Search:
    """The search for one place: the ``rank``-th of the ``left`` rows whose keys lie between ``low`` and ``high``."""

    def __init__(self, place: Place, types: list[str], total: int) -> None:
        self.key = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(place.key)])
        self.place, self.types, self.among = place, types, F.lit(True) if place.among is None else place.among
        self.low: Row | None = None
        self.high: Row | None = None
        self.rank, self.left, self.found = place.rank(total), total, None
        self.done = not 1 <= self.rank <= total
        self.guesses: tuple[Row, Row, Row] | None = None
        # Rows that the next sample is drawn from, about.
        self.expected = float(total)

    def scan(self) -> tuple:
        """Searches that need the same sample from the next scan have this in common."""
        start = self.low is None and self.high is None and self.guesses is None and self.expected > LISTED
        return (id(self.place.key), id(self.place.among)) if start else (id(self),)

    def literal(self, key: Row) -> Column:
        """A key found earlier, as a column of the same type."""
        return F.struct(*[F.lit(v).cast(t).alias(f"k{i}") for i, (v, t) in enumerate(zip(key, self.types))])

    def measures(self) -> Column:
        """What the next scan finds out: a sample around the guesses, and how many rows lie below each of them."""
        left = self.among
        if self.low is not None:
            left = left & (self.key > self.literal(self.low))
        if self.high is not None:
            left = left & (self.key < self.literal(self.high))
        drawn, counts, place = left, [], F.lit(self.rank)
        if self.guesses is not None:
            low, middle, high = map(self.literal, self.guesses)
            counts = [F.count_if(left & below) for below in (
                self.key < low, self.key < middle, self.key <= middle, self.key <= high)]
            place = place - counts[0] - F.when(counts[1] < self.rank, counts[2] - counts[1]).otherwise(0)
            # Rows with the middle key need no sample, however many they are.
            drawn = left & (self.key >= low) & (self.key <= high) & (self.key != middle)
        if self.expected > LISTED:
            drawn = drawn & (F.col(DRAW) < SAMPLED / self.expected)
        keys = F.sort_array(F.collect_list(F.when(drawn, self.key)))
        if self.expected <= LISTED:
            keys = F.array(F.get(keys, (place - 1).cast("int")))
        return F.struct(keys.alias("keys"), *[n.alias(f"n{i}") for i, n in enumerate(counts)])

    def learn(self, seen: Row) -> None:
        """Narrow the search by the results of a scan."""
        keys, listed = seen["keys"], self.expected <= LISTED
        if self.guesses is not None:
            low, middle, high = self.guesses
            under_low, under_middle, upto_middle, upto_high = seen[1:]
            if under_middle < self.rank <= upto_middle:
                self.found, self.done = middle, True
                return
            after = self.rank > upto_middle
            inside = self.rank <= upto_high if after else self.rank > under_low
            if inside and listed:
                self.found, self.done = keys[0], True
                return
            same_side = [] if listed else [k for k in keys if (_order(k) > _order(middle)) == after]
            # The sample covers one side of the middle up to the outer guess; what lies beyond is seldom needed.
            self.low, self.high = (middle, self.high) if after else (self.low, middle)
            self.left = self.left - upto_middle if after else under_middle
            self.rank -= upto_middle if after else 0
            self.guesses, self.expected = None, float(self.left)
            if inside and same_side:
                start, size = (0, upto_high - upto_middle) if after else (under_low, under_middle - under_low)
                self._guess(same_side, self.rank - start, size)
        elif listed:
            self.found, self.done = keys[0], True
        elif keys:
            self._guess(keys, self.rank, self.left)

    def _guess(self, keys: list[Row], rank: int, size: int) -> None:
        """Choose keys that very likely enclose the place, four standard deviations to either side.

        ``keys`` are a sample of ``size`` rows, of which the place is the ``rank``-th.
        """
        share = rank / size
        margin = 4 * sqrt(len(keys) * share * (1 - share)) + 4
        at = lambda place: keys[min(max(ceil(place), 0), len(keys) - 1)]
        middle = len(keys) * share - 1
        self.guesses = at(middle - margin), at(middle), at(middle + margin)
        low, centre, high = map(_order, self.guesses)
        self.expected = size * sum(low <= k <= high and k != centre for k in map(_order, keys)) / len(keys)


def _order(key: Row) -> tuple:
    """Sorts keys as Spark does, null first."""
    return tuple((False,) if v is None else (True, v) for v in key)


def keys_at(df: DataFrame, places: list[Place]) -> list[Row | None]:
    """The key at each place, or None where there is no such row.

    ``df`` is scanned a few times, so it should be a stored table or a cheap plan. Key
    columns are numbers, strings, booleans or dates.
    """
    if not places:
        return []
    size = lambda p: F.count(F.lit(1)) if p.among is None else F.count_if(p.among)
    totals = df.agg(*[size(p).alias(f"n{i}") for i, p in enumerate(places)]).first()
    types = [[f.dataType.simpleString() for f in df.select(*p.key).schema] for p in places]
    searches = [_Search(*each) for each in zip(places, types, totals)]
    while unfinished := [s for s in searches if not s.done]:
        scans = {s.scan(): s.measures() for s in unfinished}
        seen = dict(zip(scans, df.withColumn(DRAW, F.rand()).agg(*[m.alias(f"s{i}") for i, m in enumerate(scans.values())]).first()))
        for search, result in [(s, seen[s.scan()]) for s in unfinished]:
            search.learn(result)
    return [s.found for s in searches]


def tile_end(tile: int, tiles: int) -> Callable[[int], int]:
    """The place of the last row of a tile, as SQL's NTILE cuts rows: sizes differ by at most one, larger tiles first."""
    return lambda rows: tile * (rows // tiles) + min(tile, rows % tiles)


def with_tiles(df: DataFrame, orders: dict[str, tuple[Column, ...]], tiles: int) -> DataFrame:
    """Add a column per order: the row's NTILE when rows are sorted by these columns, ascending and null first.

    All cut points are found in the same scans of ``df``. The columns of an order
    together must tell any two rows apart.
    """
    ends = range(1, tiles)
    found = iter(keys_at(df, [Place(key, tile_end(t, tiles)) for key in orders.values() for t in ends]))
    columns = {}
    for name, key in orders.items():
        this = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(key)])
        types = [f.dataType.simpleString() for f in df.select(*key).schema]
        cuts = [next(found) for _ in ends]
        behind = [(this > F.struct(*[F.lit(v).cast(t).alias(f"k{i}") for i, (v, t) in enumerate(zip(cut, types))])).cast("int")
                  for cut in cuts if cut is not None]
        columns[name] = reduce(lambda a, b: a + b, behind, F.lit(1))
    return df.withColumns(columns)


def medians(df: DataFrame, columns: dict[str, Column]) -> dict[str, float | None]:
    """The exact median of each numeric column over its non-null values: the middle one, or the mean of both."""
    halves = (lambda n: (n + 1) // 2, lambda n: n // 2 + 1 if n else 0)
    known = [((c,), c.isNotNull()) for c in columns.values()]
    found = iter(keys_at(df, [Place(key, half, among) for key, among in known for half in halves]))
    middle = {name: (next(found), next(found)) for name in columns}
    return {name: None if low is None else (low[0] + high[0]) / 2 for name, (low, high) in middle.items()}
