"""Differences between two stored light-curve tables, found through digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycurves.operators.curves import BAND_CURVE_COLUMNS
from skycurves.operators.prepare import in_zones


def curve_digest(arrays: list[str] = BAND_CURVE_COLUMNS) -> Column:
    """64-bit digest of a row's arrays; lengths and the places of nulls, which hashes skip, count too."""
    return F.xxhash64(*[part for a in arrays for part in (F.size(a), F.col(a), F.transform(a, lambda x: x.isNull()))])


def changed_zones(old: DataFrame, new: DataFrame) -> list[int]:
    """Zones whose home rows differ between two tables, by digests that do not depend on row order.

    At most 10,801 numbers come to the driver.
    """
    def digests(df: DataFrame, name: str) -> DataFrame:
        row = F.xxhash64("ps1_objid", curve_digest())
        return df.where("dup = 0").groupBy("zone").agg(F.struct(F.bit_xor(row), F.count(F.lit(1))).alias(name))

    both = digests(old, "old").join(digests(new, "new"), "zone", "full")
    return [r["zone"] for r in both.where(~F.col("old").eqNullSafe(F.col("new"))).select("zone").collect()]


def curve_differences(old: DataFrame, new: DataFrame, values: list[str]) -> DataFrame:
    """Objects that were ``added``, ``lost`` or ``changed``, with ``values`` of both tables.

    A change is any difference in an array's length, order or elements.  Only zones whose digests
    differ are read and joined; an object that moved to another zone changes both.
    """
    zones = changed_zones(old, new)

    def side(df: DataFrame, name: str) -> DataFrame:
        return in_zones(df.where("dup = 0"), zones).select(
            "ps1_objid", curve_digest().alias(f"digest_{name}"), *[F.col(v).alias(f"{v}_{name}") for v in values])

    both = side(old, "old").join(side(new, "new"), "ps1_objid", "full")
    status = F.when(F.col("digest_old").isNull(), "added").when(F.col("digest_new").isNull(), "lost").when(
        F.col("digest_old") != F.col("digest_new"), "changed")
    return both.select("ps1_objid", status.alias("status"), *[f"{v}_{name}" for v in values for name in ("old", "new")]).where(
        F.col("status").isNotNull())
