"""Streaming conversion and matching equal their batch results after a stop and restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from skycurves.operators import curves, match, prepare
from skycurves.sources import workspace
from skycurves.sources.parts import PartTable
from skycurves.streaming import jobs

from test_store import _tables


def _land(sd, folder: str, paths: list[str], stamp: int) -> None:
    sd.where(F.col("path").isin(paths)).coalesce(1).write.mode("overwrite").parquet(folder)
    for f in os.listdir(folder):
        os.utime(os.path.join(folder, f), (stamp, stamp))


def test_convert_stream_restart_equals_batch(spark):
    sd, files = _tables(spark, 3)
    paths = [r["path"] for r in files.collect()]
    root = tempfile.mkdtemp(prefix="stream-")
    _land(sd, f"{root}/landing/w1", paths[:1], 1_600_000_000)
    jobs.convert_stream(spark, f"{root}/landing/*/*.parquet", files, f"{root}/out", f"{root}/ckpt")
    # A late file and an unlisted one arrive after the restart.
    _land(sd, f"{root}/landing/w2", paths[1:] + ["/survey/unlisted.matches"], 1_600_100_000)
    jobs.convert_stream(spark, f"{root}/landing/*/*.parquet", files, f"{root}/out", f"{root}/ckpt")
    got = jobs.converted(spark, f"{root}/out")
    want = prepare.band_wide(prepare.long_detections(sd, files))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_reference_match_stream_equals_batch(spark):
    sd, files = _tables(spark, 3)
    ref = spark.createDataFrame(
        [(1, 10.0, 5.0), (2, 11.0005, 5.0), (3, 12.002 + 0.5 / 3600, 5.0)], "objID bigint, ref_ra double, ref_dec double"
    )
    root = tempfile.mkdtemp(prefix="stream-")
    paths = [r["path"] for r in files.collect()]
    _land(sd, f"{root}/landing/w1", paths[:2], 1_600_000_000)
    jobs.reference_match_stream(spark, f"{root}/landing/*/*.parquet", files, ref, f"{root}/out", f"{root}/ckpt")
    _land(sd, f"{root}/landing/w2", paths[2:], 1_600_100_000)
    jobs.reference_match_stream(spark, f"{root}/landing/*/*.parquet", files, ref, f"{root}/out", f"{root}/ckpt")
    got = jobs.reference_matches(spark, f"{root}/out")
    long = prepare.long_detections(sd, files).select("matchid", "expid", "ra", "dec")
    want = match.nearest_per_row(long, ref, 1.0, "objID").select("matchid", "expid", "objID", "dist_arcsec")
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_light_curve_stream_restart_equals_batch(spark):
    sd, files = _tables(spark, 3)
    paths = [r["path"] for r in files.collect()]
    long = prepare.long_detections(sd, files)
    first = {
        p: prepare.long_detections(sd.where(F.col("path") == p), files).agg(F.min("matchid")).first()[0]
        for p in (paths[0], paths[2])
    }
    # Every source is its own family, except that the first sources of the first
    # and last files form one family, which gains rows in both micro-batches.
    sources = long.select("matchid").distinct()
    joined, other = first[paths[0]], first[paths[2]]
    family_map = sources.select(
        F.when(F.col("matchid") == other, F.lit(joined)).otherwise(F.col("matchid")).alias("id1"),
        F.col("matchid").alias("id2"),
    )
    root = tempfile.mkdtemp(prefix="stream-")
    _land(sd, f"{root}/landing/w1", paths[:1], 1_600_000_000)
    jobs.light_curve_stream(spark, f"{root}/landing/*/*.parquet", files, family_map, f"{root}/out", f"{root}/ckpt", buckets=4)
    _land(sd, f"{root}/landing/w2", paths[1:], 1_600_100_000)
    jobs.light_curve_stream(spark, f"{root}/landing/*/*.parquet", files, family_map, f"{root}/out", f"{root}/ckpt", buckets=4)
    got = jobs.current_light_curves(spark, f"{root}/out").orderBy("matchid").collect()
    want = curves.assemble(curves.tag(long, family_map)).select(*curves.CURVE_COLUMNS).orderBy("matchid").collect()
    assert len(got) == len(want) == 3 * 4 - 1
    assert got == want
    merged = [r for r in got if r["matchid"] == joined][0]
    assert sorted(set(merged["combined_matchids"])) == sorted([joined, other])


def test_light_curve_batch_rewrites_only_its_own_patch_of_sky(spark):
    sd, files = _tables(spark, 3)
    paths = [r["path"] for r in files.collect()]
    sources = prepare.long_detections(sd, files).select(F.col("matchid").alias("id1"), F.col("matchid").alias("id2")).distinct()
    root = tempfile.mkdtemp(prefix="stream-")
    stored = PartTable(spark, f"{root}/out/curves", "bucket")
    _land(sd, f"{root}/landing/w1", paths[:1], 1_600_000_000)
    jobs.light_curve_stream(spark, f"{root}/landing/*/*.parquet", files, sources, f"{root}/out", f"{root}/ckpt")
    before = stored.parts()
    assert len(before) == 1  # one matchfile: one channel of one field
    _land(sd, f"{root}/landing/w2", paths[1:], 1_600_100_000)
    jobs.light_curve_stream(spark, f"{root}/landing/*/*.parquet", files, sources, f"{root}/out", f"{root}/ckpt")
    after = stored.parts()
    assert len(after) == 3 and before.items() <= after.items()


def test_light_curve_batch_replayed_after_a_stop_counts_once(spark):
    sd, files = _tables(spark, 3)
    long = prepare.long_detections(sd, files)
    # One family per local id, so that every file adds to the light curves of the first.
    first = long.agg(F.min("matchid")).first()[0]
    families = long.select((F.lit(first) + F.col("localMatchID")).alias("id1"), F.col("matchid").alias("id2"))
    families = families.distinct().unionByName(long.select(F.col("matchid").alias("id1"), F.col("matchid").alias("id2")).distinct()).distinct()
    paths = [r["path"] for r in files.collect()]
    root = tempfile.mkdtemp(prefix="stream-")
    args = (spark, f"{root}/landing/*/*.parquet", files, families, f"{root}/out", f"{root}/ckpt")
    stored = PartTable(spark, f"{root}/out/curves", "bucket")
    _land(sd, f"{root}/landing/w1", paths[:1], 1_600_000_000)
    jobs.light_curve_stream(*args)
    before = stored.parts()
    _land(sd, f"{root}/landing/w2", paths[1:], 1_600_100_000)
    jobs.light_curve_stream(*args)
    # As if the stream had stopped after replacing some parts: one part is as before, the batch is not committed.
    part, folder = next(iter(before.items()))
    assert stored.parts()[part] != folder
    workspace.write_text(spark, f"{root}/out/curves/_parts/bucket={part}", folder)
    for name in ("1", ".1.crc"):
        os.remove(f"{root}/ckpt/commits/{name}")
    jobs.light_curve_stream(*args)
    got = jobs.current_light_curves(spark, f"{root}/out").orderBy("matchid").collect()
    want = curves.assemble(curves.tag(long, families)).select(*curves.CURVE_COLUMNS).orderBy("matchid").collect()
    assert [r["combined_matchids"] for r in got] == [r["combined_matchids"] for r in want]
    assert [r["mjd"] for r in got] == [r["mjd"] for r in want]
