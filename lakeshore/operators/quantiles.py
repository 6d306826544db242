"""Exact quantiles of numeric columns without moving the columns' values.

A sketch of each column gives two values near each wanted order statistic.  The
next scan counts what lies below and up to each of them.  That settles the
positions that fall on these values, however often a value repeats; for the others
it leaves the values strictly between two limits.  Where these are still many they
are sketched and narrowed again, and only the few left are shuffled and ranked.  Each
round leaves less than a hundredth of the values, so a thousand times the rows take
two rounds more at most, and what is shuffled stays the same.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Values per bracket that are ranked directly.
FEW = 200_000
#: Size of a sketch, and the share of a bracket's rows by which its answer may
#: be off, about twice its usual error.  The counts show if it was more.
SKETCH_SIZE = 4000
MARGIN = 0.003


@dataclass(frozen=True)
class Bracket:
    """The values of a column strictly between ``low`` and ``high``, where None is no limit.

    ``places`` are the wanted sorted positions among them, ``before`` is the
    number of values up to ``low``, ``inside`` that of the values between.
    """

    column: str
    places: tuple[int, ...]
    before: int
    inside: int
    low: float | None = None
    high: float | None = None

    def value(self) -> Column:
        return F.col(self.column).cast("double")

    def holds(self) -> Column:
        above = self.value().isNotNull() if self.low is None else self.value() > self.low
        return above if self.high is None else above & (self.value() < self.high)


def near_places(df: DataFrame, brackets: list[Bracket]) -> list[list[float] | None]:
    """Per bracket, two of its values that should enclose its places; None if it holds nothing but NaN."""
    # Brackets with the same limits, as all of a column have at first, share a sketch.
    names = {key: f"s{i}" for i, key in enumerate({(b.column, b.low, b.high): b for b in brackets})}
    inside = {names[b.column, b.low, b.high]: F.nanvl(b.value() if b.low is b.high is None else F.when(b.holds(), b.value()), F.lit(None)) for b in brackets}
    sketches = df.agg(*(F.kll_sketch_agg_double(value, SKETCH_SIZE).alias(name) for name, value in inside.items()),
                      *(F.count(value).alias(f"n_{name}") for name, value in inside.items()))

    def enclosing(b: Bracket) -> Column:
        name = names[b.column, b.low, b.high]
        shares = [(min(b.places) - b.before) / b.inside - MARGIN, (max(b.places) - b.before + 1) / b.inside + MARGIN]
        return F.when(F.col(f"n_{name}") > 0, F.kll_sketch_get_quantile_double(name, F.array(*(F.lit(min(max(share, 0.0), 1.0)) for share in shares))))

    return list(sketches.select(*(enclosing(b).alias(f"b{i}") for i, b in enumerate(brackets))).first())


def narrowed(df: DataFrame, brackets: list[Bracket]) -> tuple[dict[tuple[str, int], float], list[Bracket]]:
    """Two scans: the order statistics that they settle, and narrower brackets for the others.

    Every bracket loses at least the values that limit the new ones, so that this ends.
    """
    near = near_places(df, brackets)
    limits = list(dict.fromkeys((b.column, limit) for b, pair in zip(brackets, near) for limit in pair or []))
    counts = {}
    if limits:
        row = df.agg(*(F.struct(F.count_if(F.col(c).cast("double") < limit), F.count_if(F.col(c).cast("double") <= limit)).alias(f"c{i}")
                       for i, (c, limit) in enumerate(limits))).first()
        counts = dict(zip(limits, row))
    found, left = {}, defaultdict(set)
    for b, pair in zip(brackets, near):
        if pair is None:
            found |= {(b.column, place): math.nan for place in b.places}
            continue
        for place in b.places:
            low, before, high, upto = b.low, b.before, b.high, b.before + b.inside
            for limit in pair:
                below, through = counts[b.column, limit]
                if place < below:
                    high, upto = limit, below
                    break
                if place < through:
                    found[b.column, place] = limit
                    break
                low, before = limit, through
            if (b.column, place) not in found:
                left[b.column, before, upto - before, low, high].add(place)
    return found, [Bracket(column, tuple(sorted(places)), before, inside, low, high)
                   for (column, before, inside, low, high), places in left.items()]


def ranked(df: DataFrame, brackets: list[Bracket]) -> dict[tuple[str, int], float]:
    """The brackets' order statistics, by sorting the values in them."""
    inside = F.array(*(F.when(b.holds(), F.struct(F.lit(i).alias("bracket"), b.value().alias("value"))) for i, b in enumerate(brackets)))
    values = (df.where(reduce(or_, (b.holds() for b in brackets))).select(F.explode(inside).alias("x")).where("x is not null")
              .groupBy("x.bracket", "x.value").agg(F.count("*").alias("n")))
    upto = values.withColumn("upto", F.sum("n").over(Window.partitionBy("bracket").orderBy("value")))
    places = F.array(*(F.array(*(F.lit(place - b.before) for place in b.places)) for b in brackets))
    hits = upto.select("bracket", "value", "n", "upto", F.explode(F.get(places, F.col("bracket"))).alias("at")).where("at < upto and at >= upto - n")
    return {(brackets[i].column, at + brackets[i].before): value for i, at, value in hits.select("bracket", "at", "value").collect()}


def order_statistics(df: DataFrame, brackets: list[Bracket]) -> dict[tuple[str, int], float]:
    """Values at the brackets' places, by column and position."""
    found = {}
    while many := [b for b in brackets if b.inside > FEW]:
        settled, narrower = narrowed(df, many)
        found |= settled
        brackets = [b for b in brackets if b.inside <= FEW] + narrower
    return found | (ranked(df, brackets) if brackets else {})


def exact_quantiles(df: DataFrame, counts: dict[str, int], quantiles: tuple[float, ...]) -> dict[str, list[float | None]]:
    """Quantiles of each column, interpolated between sorted values at ``q * (count - 1)``.

    ``counts`` has the number of non-null values per column; a column without
    any gets None.
    """
    places = {(column, q): q * (n - 1) for column, n in counts.items() if n for q in quantiles}
    found = order_statistics(df, [Bracket(column, tuple({math.floor(at), math.ceil(at)}), 0, counts[column]) for (column, _), at in places.items()])

    def value(column: str, q: float) -> float | None:
        if (column, q) not in places:
            return None
        at = places[column, q]
        low, high = found[column, math.floor(at)], found[column, math.ceil(at)]
        return low + (at - math.floor(at)) * (high - low)

    return {column: [value(column, q) for q in quantiles] for column in counts}
