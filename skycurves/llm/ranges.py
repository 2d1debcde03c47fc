"""Contiguous key ranges of similar weight, the same on every run over the same rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells that the keys' whole span is divided into at first.
CELLS = 4096
#: Stands for a missing key, so that rows without one sort first.
NO_KEY = -(1 << 63)


def _numbered(df: DataFrame, key: str, borders: list[int], to: str) -> DataFrame:
    """Add ``to``: how many of the ascending ``borders`` after the first are at or below ``key``."""
    if len(borders) < 2:
        return df.withColumn(to, F.lit(0))
    splits = [-float("inf"), *map(float, borders[1:]), float("inf")]
    place = Bucketizer(splits=splits, inputCol="_place", outputCol="_range")
    return place.transform(df.withColumn("_place", F.col(key).cast("double"))).withColumn(
        to, F.col("_range").cast("int")).drop("_place", "_range")


@dataclass
class KeyRanges:
    """Ranges numbered from 0 in key order; ``firsts`` holds each range's smallest key."""

    firsts: list[int]

    def numbered(self, df: DataFrame, key: str, to: str) -> DataFrame:
        """``df`` with the number of each row's range in the column ``to``."""
        return _numbered(df, key, self.firsts, to)


def _cells(rows: DataFrame, lows: list[int], highs: list[int], pieces: list[int]) -> list[tuple[int, int, int]]:
    """Divide each span into equal pieces; ``(smallest key, largest key, weight)`` of those with rows."""
    at = F.col("span") + 1
    low, high, n = (F.element_at(F.lit(v), at) for v in (list(map(float, lows)), list(map(float, highs)), pieces))
    piece = F.floor((F.col("key").cast("double") - low) / (high - low) * n)
    found = _numbered(rows, "key", lows, "span").groupBy(
        "span", F.when(high > low, F.greatest(F.lit(0), F.least(n - 1, piece))).alias("piece")
    ).agg(F.min("key"), F.max("key"), F.sum("weight"))
    return [(r[2], r[3], r[4] or 0) for r in found.collect()]


def key_ranges(df: DataFrame, key: Column, weight: Column, target: int) -> KeyRanges:
    """Cut the integer ``key`` into ranges of at least ``target`` summed ``weight``.

    The keys' span is divided into ``CELLS`` equal cells, whose weights (one number each) are summed by
    Spark.  Cells above the target are divided again, each between its own smallest and largest key,
    until every cell is within the target or holds one key.  So neither far-away keys nor the size of
    the table make a range heavy: one weighs less than two targets unless a single key weighs more.
    Keys that are equal in double precision count as one.
    """
    rows = df.select(key.alias("key"), weight.alias("weight"))
    low, high = rows.where(F.col("key") != NO_KEY).agg(F.min("key"), F.max("key")).first()
    new, done = _cells(rows, [low or 0], [high or 0], [CELLS]), []
    while new:
        heavy = sorted(c for c in new if c[2] > target and float(c[0]) < float(c[1]))
        done += [c for c in new if not (c[2] > target and float(c[0]) < float(c[1]))]
        if not heavy:
            break
        lows, highs, weights = map(list, zip(*heavy))
        span = _numbered(rows, "key", lows, "span")
        inside = span.where(F.col("key").between(F.element_at(F.lit(lows), F.col("span") + 1),
                                                 F.element_at(F.lit(highs), F.col("span") + 1))).drop("span")
        new = _cells(inside, lows, highs, [2 + 2 * w // target for w in weights])
    firsts, held = [], 0
    for first, _, weighs in sorted(done):
        if not firsts or held >= target:
            firsts.append(first)
            held = 0
        held += weighs
    return KeyRanges(firsts)
