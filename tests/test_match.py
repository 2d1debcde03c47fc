"""Cell and sphere joins against brute force, and plan shape checks."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from skycurves.functions import sky
from skycurves.operators import match, prepare


def _points(n: int, seed: int, ra0: float, dec0: float, spread_arcsec: float):
    rng = random.Random(seed)
    pts = []
    for i in range(n):
        ra = (ra0 + rng.uniform(-spread_arcsec, spread_arcsec) / 3600) % 360
        dec = max(-90.0, min(90.0, dec0 + rng.uniform(-spread_arcsec, spread_arcsec) / 3600))
        pts.append((i, ra, dec))
    return pts


def _hav_arcsec(a, b):
    d1, d2 = math.radians(a[2]), math.radians(b[2])
    h = math.sin((d2 - d1) / 2) ** 2 + math.cos(d1) * math.cos(d2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return math.degrees(2 * math.asin(math.sqrt(min(1.0, h)))) * 3600


@pytest.mark.parametrize(
    "ra0,dec0",
    [(0.0, 0.0), (359.9995, 10.0), (45.0, 89.9995), (200.0, -89.9993), (10.0, 60.0), (120.0, 0.0083)],
)
def test_sphere_self_match_equals_brute_force(spark, ra0, dec0):
    pts = _points(150, 7, ra0, dec0, 6.0)
    df = spark.createDataFrame(pts, "matchid bigint, ra double, dec double")
    got = {(r["id1"], r["id2"]) for r in match.self_match_sphere(df, 1.5).collect()}
    want = {
        (a[0], b[0]) for a in pts for b in pts if a[0] < b[0] and _hav_arcsec(a, b) < 1.5 - 1e-6
    }
    edge = {
        (a[0], b[0]) for a in pts for b in pts if a[0] < b[0] and abs(_hav_arcsec(a, b) - 1.5) <= 1e-6
    }
    assert want <= got <= want | edge


def test_crossmatch_each_pair_once_across_seam(spark):
    left = spark.createDataFrame([(1, 359.9999, 0.008), (2, 0.0001, 89.99995)], "lid bigint, ra double, dec double")
    right = spark.createDataFrame(
        [(10, 0.0001, 0.008), (11, 180.0, 89.99995), (12, 90.0, 0.008)], "objID bigint, ref_ra double, ref_dec double"
    )
    got = sorted((r["lid"], r["objID"]) for r in match.sphere_join(left, right, 1.0).collect())
    assert got == [(1, 10), (2, 11)]


def test_cell_self_match_equals_brute_force(spark):
    # Made-up source positions packed around a cell corner to exercise the halos.
    pts = _points(200, 11, 10.0005, 0.0002, 8.0)
    df = spark.createDataFrame(pts, "matchid bigint, ra double, dec double")
    pos = prepare.with_cell_halo(df.withColumn("nrec", F.lit(1).cast("bigint")))
    got = sorted(
        (r["subzone"], r["id1"], r["id2"]) for r in match.self_match_cells(pos, 1.5).collect()
    )
    rows = pos.collect()
    r2 = (1.5 / 3600) ** 2
    want = sorted(
        (a["subzone"], a["matchid"], b["matchid"])
        for a in rows for b in rows
        if a["subzone"] == b["subzone"] and (a["ra"] - b["ra"]) ** 2 + (a["dec"] - b["dec"]) ** 2 < r2
    )
    assert got == want


def test_radius_wider_than_halo_is_rejected(spark):
    df = spark.createDataFrame([(1, 1.0, 1.0, 0, 0)], "matchid bigint, ra double, dec double, zone bigint, subzone bigint")
    with pytest.raises(ValueError):
        match.self_match_cells(df, 6.0)


def test_nearest_keeps_repeats_and_breaks_ties_by_id(spark):
    left = spark.createDataFrame([(1, 10.0, 0.0), (1, 10.0, 0.0)], "lid bigint, ra double, dec double")
    off = 0.5 / 3600
    right = spark.createDataFrame(
        [(7, 10.0 + off, 0.0), (5, 10.0 - off, 0.0), (9, 10.0 + 3 * off, 0.0)], "objID bigint, ref_ra double, ref_dec double"
    )
    got = [(r["lid"], r["objID"]) for r in match.nearest_per_row(left, right, 1.0, "objID").collect()]
    assert got == [(1, 5), (1, 5)]


def test_partner_anti_join(spark):
    left = spark.createDataFrame([(1, 10.0, 0.0), (2, 20.0, 0.0)], "lid bigint, ra double, dec double")
    right = spark.createDataFrame([(7, 10.0 + 0.5 / 3600, 0.0)], "objID bigint, ref_ra double, ref_dec double")
    assert [r["lid"] for r in match.sphere_has_partner(left, right, 1.0).collect()] == [2]
    assert [r["lid"] for r in match.sphere_has_partner(left, right, 1.0, keep=True).collect()] == [1]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_distance_joins_are_equi_joins(spark):
    df = spark.createDataFrame(_points(50, 3, 10.0, 10.0, 5.0), "matchid bigint, ra double, dec double")
    pos = prepare.with_cell_halo(df.withColumn("nrec", F.lit(1).cast("bigint")))
    for plan in (_plan(match.self_match_cells(pos)), _plan(match.self_match_sphere(df))):
        assert "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan


def test_cover_is_exact_near_pole(spark):
    h = sky.sphere_cell_height_deg(1.0 / 3600)
    df = spark.createDataFrame([(0.0, 89.99999)], "ra double, dec double")
    cover = df.select(F.size(sky.sphere_cover_cells("ra", "dec", 1.0 / 3600, h))).first()[0]
    assert cover >= 1
