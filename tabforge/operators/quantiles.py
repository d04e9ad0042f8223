"""Exact quantiles of large columns, without a buffer that holds all their values.

Zero is tried first: it is the median of most flags and of amounts that few rows have.
For the others a sketch of fixed size, one for all quantiles of a column, proposes values, and a count of
the rows below and up to each shows whether it is the one. Where it is not, the counts of two values beside it close it in, and the
next sketch covers only the rows between these. Repeated values, as ages and amounts have, need one round.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.operators.fitting import collect_stats

ACCURACY = 1_000


@dataclass
class _Search:
    """One rank of one column: it lies strictly between ``low``, with ``below`` rows up to it, and ``high``. ``top``: the column's greatest value."""

    key: str
    place: float
    top: float
    low: float | None = None
    high: float | None = None
    below: int = 0
    inside: int = 0
    found: float | None = None

    @property
    def rank(self) -> int:
        return math.floor(self.place)


def _counts(df: DataFrame, xs: dict[str, Column], values: set[tuple[str, float]]) -> dict[tuple[str, float], tuple[int, int, float | None]]:
    """Rows below each value and up to it, and the next greater value."""
    order = sorted(values)
    found = collect_stats(df, {f"{name}{i}": e for i, (key, v) in enumerate(order) for name, e in (
        ("lt", F.count_if(xs[key] < v)), ("le", F.count_if(xs[key] <= v)), ("up", F.min(F.when(xs[key] > v, xs[key]))))})
    return {at: (found[f"lt{i}"], found[f"le{i}"], found[f"up{i}"]) for i, at in enumerate(order)}


def exact_quantiles(df: DataFrame, wanted: dict[str, tuple[Column, list[float]]], accuracy: int = ACCURACY) -> dict[str, list[float] | None]:
    """The quantiles of each column, interpolated between the two rows beside them; None if it has no value.

    Null is no value; NaN is not allowed. Each round is two aggregates, whatever the number of columns.
    """
    if not wanted:
        return {}
    names = {key: f"x{i}" for i, key in enumerate(wanted)}
    xs = {key: F.col(name) for key, name in names.items()}
    # Columns of their own, so that each value is derived once a row and not once in every aggregate.
    df = df.select(*[c.cast("double").alias(names[key]) for key, (c, _) in wanted.items()])
    first = collect_stats(df, {f"{how}_{names[key]}": e for key, x in xs.items() for how, e in (
        ("n", F.count(x)), ("top", F.max(x)), ("lt", F.count_if(x < 0)), ("le", F.count_if(x <= 0)), ("up", F.min(F.when(x > 0, x))))})
    sizes = {key: first[f"n_{name}"] for key, name in names.items()}
    searches = {(key, p): _Search(key, p * (sizes[key] - 1), first[f"top_{names[key]}"], inside=sizes[key])
                for key, (_, ps) in wanted.items() if sizes[key] for p in ps}
    for s in searches.values():
        _narrow(s, 0.0, *(first[f"{how}_{names[s.key]}"] for how in ("lt", "le", "up")))
    shift = 2.0 / accuracy
    while open_ := [s for s in searches.values() if s.found is None]:
        ranges: dict[tuple, list[_Search]] = {}
        for s in open_:
            ranges.setdefault((s.key, s.low, s.high), []).append(s)
        shares = {at: [min(max((s.rank - s.below + 0.5) / s.inside + d, 0.0), 1.0) for s in own for d in (0.0, -shift, shift)] for at, own in ranges.items()}
        found = collect_stats(df, {f"q{i}": F.percentile_approx(_between(xs[at[0]], ranges[at][0]), F.array(*map(F.lit, shares[at])), accuracy) for i, at in enumerate(ranges)})
        near = [(s, found[f"q{i}"][3 * j:3 * j + 3]) for i, own in enumerate(ranges.values()) for j, s in enumerate(own)]
        for candidates in (slice(0, 1), slice(1, 3)):  # the values beside are only counted where the first is not the one
            left = [(s, values[candidates]) for s, values in near if s.found is None]
            counts = _counts(df, xs, {(s.key, v) for s, values in left for v in values})
            for s, values in left:
                for v in values:
                    _narrow(s, v, *counts[s.key, v])
    return {key: [searches[key, p].found for p in ps] if sizes[key] else None for key, (_, ps) in wanted.items()}


def _between(x: Column, s: _Search) -> Column:
    """The values that a search has left."""
    left = x if s.low is None else F.when(x > s.low, x)
    return left if s.high is None else F.when(x < s.high, left)


def _narrow(s: _Search, v: float, below: int, upto: int, following: float | None) -> None:
    """Take what the counts of one value tell about a search."""
    if below <= s.rank < upto:
        upper = v if s.rank + 1 < upto or following is None else following
        s.found = v if s.place == s.rank or upper == v else (s.rank + 1 - s.place) * v + (s.place - s.rank) * upper
    elif upto <= s.rank and following == s.top:
        s.found = s.top
    elif upto <= s.rank and (s.low is None or v > s.low):
        s.inside -= upto - s.below
        s.low, s.below = v, upto
    elif s.rank < below and (s.high is None or v < s.high):
        s.inside = below - s.below
        s.high = v
