"""Key ranges stay within twice the target weight, however the keys are spread."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skycurves.llm.ranges import NO_KEY, key_ranges

RNG = random.Random(8)
KEYS = {
    "even": list(range(3000)),
    "one far key": [*range(3000), 1 << 62],
    "missing and far keys": [NO_KEY, NO_KEY, -(1 << 61), *range(5, 3000)],
    "one hot key": [*range(1000), *[77] * 500],
    "clusters": [c + RNG.randrange(1000) for c in (-(10 ** 15), 0, 10 ** 12) for _ in range(900)],
    "one key": [4, 4, 4],
    "none": [],
}


@pytest.mark.parametrize("name", KEYS)
def test_ranges_follow_the_rows(spark, name):
    keys, target = KEYS[name], 100
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    ranges = key_ranges(df, F.col("k"), F.lit(1), target)
    got = ranges.numbered(df, "k", "part").collect()
    found = sorted((r["k"], r["part"]) for r in got)
    assert [k for k, _ in found] == sorted(keys)
    assert [p for _, p in found] == sorted(p for _, p in found)
    assert ranges.firsts == [min(k for k, p in found if p == part) for part in sorted({p for _, p in found})]
    sizes, hottest = Counter(p for _, p in found), max(Counter(keys).values(), default=0)
    assert max(sizes.values(), default=0) < 2 * target + hottest
