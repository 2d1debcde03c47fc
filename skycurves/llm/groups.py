"""Groups of rows in sorted partitions, and grids that split large groups over tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def contiguous(batches: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Yield each run of rows with equal ``keys`` of a sorted partition, one group in memory at a time."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        change = np.zeros(len(batch), bool)
        for k in keys:
            values = batch[k].to_numpy()
            change[1:] |= values[1:] != values[:-1]
        if held and any(held[-1][k].iat[-1] != batch[k].iat[0] for k in keys):
            yield pd.concat(held) if len(held) > 1 else held[0]
            held = []
        cuts = [0, *np.flatnonzero(change), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            if a:
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            held.append(batch.iloc[a:b])
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


def block_pairs(df: DataFrame, blocks: Column, key: Column) -> DataFrame:
    """Copy every row into the cells of its group's triangle of block pairs.

    A group cut into ``blocks`` blocks is compared in ``blocks * (blocks + 1) / 2`` cells
    ``(block_a, block_b)``, ``block_a <= block_b``, so that each pair of rows meets in exactly
    one cell and no task holds more than two blocks.  ``block`` is the row's own block.
    """
    own = df.withColumn("block", F.pmod(F.xxhash64(key), blocks).cast("int"))
    other = F.explode(F.sequence(F.lit(0), blocks.cast("int") - 1))
    return own.withColumn("_other", other).select(
        "*", F.least("block", "_other").alias("block_a"), F.greatest("block", "_other").alias("block_b")
    ).drop("_other")


def by_cell(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deal rows out by ``keys`` and sort each partition so that cells lie together."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, *keys).sortWithinPartitions(*keys)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Hand rows to Python ``rows`` at a time, for steps that run inside the block and whose rows are large."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(key, before)


class Labels:
    """Components of the members of one cell, with only the links that join them."""

    def __init__(self, n: int):
        self.of = np.arange(n)

    def link(self, member: int, others: np.ndarray) -> np.ndarray:
        """Join ``member`` with ``others``; return one of them per component that it newly reaches."""
        labels, first = np.unique(self.of[others], return_index=True)
        new = labels != self.of[member]
        if new.any():
            self.of[np.isin(self.of, labels[new])] = self.of[member]
        return others[first[new]]
