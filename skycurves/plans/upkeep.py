"""Keeping a stored light-curve table current as new matchfiles are converted.

The table is split into hash buckets of the primary id, each a part of a
:class:`~skycurves.sources.parts.PartTable`.  A merge rebuilds only the rows
whose family changed or gained detections, and rewrites only the buckets that
hold them, so its cost follows the new data rather than the table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycurves.operators import curves, families, match
from skycurves.plans.common import SELF_RADIUS_ARCSEC, Run
from skycurves.sources.parts import PartTable
from skycurves.sources.store import DetectionStore


class LightCurveTable:
    """Light curves stored by hash bucket of ``matchid`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.parts = PartTable(spark, root, "bucket")
        self.buckets = buckets

    def bucket(self, col: str = "matchid"):
        return F.pmod(F.xxhash64(F.col(col)), F.lit(self.buckets)).cast("int")

    def read(self) -> DataFrame | None:
        got = self.parts.read()
        return None if got is None else got.select(*curves.CURVE_COLUMNS)

    def write_all(self, rows: DataFrame) -> None:
        self.parts.replace(rows.withColumn("bucket", self.bucket()), list(range(self.buckets)))

    def merge(
        self, detections: DataFrame, new_detections: DataFrame, pairs: DataFrame, counts: DataFrame | None = None,
    ) -> list[int]:
        """Bring the table in line with ``pairs`` over ``detections``; returns rewritten buckets.

        ``new_detections`` are the detections added since the last merge;
        ``counts`` (``matchid, nrec``) optionally names hot sources for
        :func:`~skycurves.operators.curves.tag`.  A
        primary is rebuilt when its member set differs from the stored row's
        sources or when a member has new detections; a stored primary that no
        longer heads a family is deleted.  Other rows are left as they are.
        """
        old = self.read()
        if old is None:
            old = self.spark.createDataFrame([], "matchid bigint, combined_matchids array<bigint>")
        old_members = old.select(
            F.col("matchid").alias("id1"), F.explode(F.array_distinct("combined_matchids")).alias("id2")
        )
        new_members = pairs.select("id1", "id2").join(detections.select(F.col("matchid").alias("id2")).distinct(), "id2")
        changed = (
            old_members.withColumn("_o", F.lit(True))
            .join(new_members.withColumn("_n", F.lit(True)), ["id1", "id2"], "full_outer")
            .where(F.col("_o").isNull() | F.col("_n").isNull())
            .select("id1")
        )
        touched = curves.tag(new_detections.select("matchid").distinct(), pairs).select(F.col("_family").alias("id1"))
        affected = changed.unionByName(touched).distinct().checkpoint()
        buckets = sorted(
            r["bucket"] for r in affected.select(self.bucket("id1").alias("bucket")).distinct().collect()
        )
        if not buckets:
            return []
        members = pairs.join(affected, "id1", "left_semi")
        member_rows = detections.join(members.select(F.col("id2").alias("matchid")), "matchid", "left_semi")
        rebuilt = curves.assemble(curves.tag(member_rows, members, counts))
        keep = old.where(self.bucket().isin(buckets)).join(
            affected.select(F.col("id1").alias("matchid")), "matchid", "left_anti"
        )
        rows = keep.select(*curves.CURVE_COLUMNS).unionByName(rebuilt.select(*curves.CURVE_COLUMNS))
        self.parts.replace(rows.withColumn("bucket", self.bucket()), buckets)
        return buckets


def resolved_pairs_of(positions: DataFrame) -> DataFrame:
    """Per-cell families with ownership, from a position table with halos."""
    pairs = match.self_match_cells(positions, SELF_RADIUS_ARCSEC)
    return families.owned_families(families.cell_families(pairs, positions))


def _counts(positions: DataFrame) -> DataFrame:
    return positions.where(F.col("dup") == 0).select("matchid", "nrec")


def upsert_light_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table from already converted files, then merge the pending files into it.

    Families are resolved over all files at merge time.  The merged table
    equals a full rebuild over all files; merging again with nothing pending
    leaves it unchanged.
    """
    run = Run(spark, data_dir, "upsert_light_curves")
    t = run.tables
    store = DetectionStore(spark, run.path("store"))
    old_files = t.matchfiles.join(t.converted_files.select("path"), "path", "left_semi")
    first = store.convert(t.sourcedata, None, old_files)
    table = LightCurveTable(spark, run.path("light_curves"))
    old_long = curves.long_from_band_wide(store.detections(first))
    old_pairs = run.save("old_pairs", resolved_pairs_of(store.positions(first)))
    table.write_all(curves.assemble(curves.tag(old_long, old_pairs, _counts(store.positions(first)))))

    added = store.convert(t.sourcedata, None, t.matchfiles)
    all_long = curves.long_from_band_wide(store.detections())
    new_long = curves.long_from_band_wide(store.detections(added))
    pairs = run.save("pairs", resolved_pairs_of(store.positions()))
    table.merge(all_long, new_long, pairs, _counts(store.positions()))
    return table.read()
