"""Zoned catalogs: tables with ``zone`` and halo copies, saved by name and bucketed by zone.

A zoned catalog stores each row in its home zone (``dup = 0``) and, within
1/12 of a zone of an edge, a copy in the neighbouring zone (``dup = 1``).  It is
saved as a named table bucketed and sorted by ``zone``, so zone-keyed joins of
two such tables need no shuffle and zone-range scans skip row groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycurves.operators.prepare import with_zone_halo


# Rows of one zone go to at most this many write tasks: a dense zone is split,
# and each bucket gets at most this many files.
ZONE_SPREAD = 8


def default_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def save_zoned(
    df: DataFrame,
    name: str,
    path: str,
    buckets: int | None = None,
    recompute_zone: bool = True,
    dec: str = "dec",
    ra: str = "ra",
) -> DataFrame:
    """Add zone and halo copies to ``df``, save it as table ``name`` at ``path``, return the table.

    ``recompute_zone`` drops any existing ``zone``/``dup`` and derives them from
    ``dec``.  The table is external (its files live at ``path``) and replaces an
    earlier table of the same name.

    Before the write the rows are shuffled on the zone and a hash of the row
    into ``ZONE_SPREAD`` parts, so a write task holds few buckets (without it
    every task writes a file for every bucket it touches) and a dense zone is
    written by several tasks.  The hash is of the row's own values, so a
    retried task gets the same rows.
    """
    spark = df.sparkSession
    base = df.drop("zone", "dup") if recompute_zone else df
    zoned = with_zone_halo(base, dec)
    n = buckets or default_buckets(spark)
    part = F.pmod(F.xxhash64(*[F.col(c) for c in zoned.columns]), F.lit(ZONE_SPREAD))
    (
        zoned.repartition(n, F.col("zone"), part).write.mode("overwrite")
        .bucketBy(n, "zone")
        .sortBy("zone", ra)
        .option("path", path)
        .saveAsTable(name)
    )
    return spark.table(name)


def load(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def home_rows(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("dup") == 0)


@contextmanager
def joined_by_zone(spark: SparkSession) -> Iterator[None]:
    """Let joins on the zone and further keys use catalogs as they are bucketed, without an exchange.

    Holds for queries that run inside the block.
    """
    key = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)
