"""Jobs over saved catalogs and checks against the reference catalog, with plain versions of each."""

from __future__ import annotations

import math
import random
import re
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

import compare
from skycurves.functions import ids, sky
from skycurves.operators import curves, layout, match, nearest, prepare, stats, variability
from skycurves.plans import rebuild, saved
from skycurves.plans.common import Run
from skycurves.sources import catalog, workspace


def separation(a: tuple, b: tuple) -> float:
    (r1, d1), (r2, d2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((d2 - d1) / 2) ** 2 + math.cos(d1) * math.cos(d2) * math.sin((r2 - r1) / 2) ** 2
    return math.degrees(2 * math.asin(min(1, math.sqrt(h)))) * 3600


def test_nearest_anywhere_equals_all_pairs(spark):
    rng = random.Random(2)
    spots = [(rng.uniform(0, 360), rng.uniform(-90, 90)) for _ in range(6)]
    right = [(k, (r + rng.gauss(0, s)) % 360, max(-90.0, min(90.0, d + rng.gauss(0, s)))) for k, (r, d, s) in
             enumerate((r, d, s) for r, d in spots for s in (1e-4, 0.1, 3) for _ in range(20))]
    right += [(900, 10.0, 20.0), (901, 10.0, 20.0), (902, 0.0, -90.0), (903, 359.9999, 5.0)]
    left = [(k, rng.uniform(0, 360), math.degrees(math.asin(rng.uniform(-1, 1)))) for k in range(60)]
    left += [(100, 10.0, 20.0), (101, 0.0001, 5.0), (102, 180.0, 90.0), (103, 77.0, -89.999), (104, None, None)]
    found = nearest.nearest_anywhere(
        spark.createDataFrame(left, "id long, ra double, dec double"),
        spark.createDataFrame(right, "objID long, ref_ra double, ref_dec double"), "id", "objID").collect()
    want = {k: min((round(separation((r, d), o[1:]), 6), o[0]) for o in right)[1] if r is not None else None for k, r, d in left}
    assert {r["id"]: r["objID"] for r in found} == want
    none = spark.createDataFrame([], "objID long, ref_ra double, ref_dec double")
    alone = nearest.nearest_anywhere(spark.createDataFrame(left, "id long, ra double, dec double"), none, "id", "objID")
    assert alone.count() == len(left) and alone.where("objID is not null").isEmpty()


def test_exact_medians(spark):
    rng = random.Random(3)
    groups = {"big": [rng.gauss(0, 1) for _ in range(60_001)], "even": [1.0, 4.0, 2.0, 9.0], "ties": [5.0] * 30_000 + [6.0] * 30_000,
              "one": [7.5], "odd": [3.0, float("nan"), 1.0, 2.0]}
    rows = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v double")
    got = {r["g"]: (r["n"], r["median"]) for r in stats.exact_medians(rows, ["g"], "v", accuracy=1000).collect()}
    clean = {g: [v for v in vs if v == v] for g, vs in groups.items()}
    assert got == {g: (len(vs), statistics.median(vs)) for g, vs in clean.items()}


def test_variability_of_short_and_constant_curves(spark):
    arrays = ", ".join(f"{c}_{b} array<{t}>" for b in "gri" for c, t in (("mjd", "double"), ("mag", "float"), ("magerr", "float")))
    empty = [[], [], []]
    rows = [(1, [1.0], [15.5], [0.1], *empty, *empty), (2, [1.0, 2.0, 3.0], [14.1] * 3, [0.1] * 3, *empty, *empty),
            (3, [1.0, 2.0], [15.0, float("inf")], [0.1, 0.1], [1.0], [None], [0.1], [1.0], [15.0], [0.0])]
    got = {r["ps1_objid"]: r for r in variability.band_statistics(spark.createDataFrame(rows, f"ps1_objid long, {arrays}")).collect()}
    assert sorted(got) == [1, 2, 3] and [got[k]["n_used"] for k in (1, 2, 3)] == [1, 3, 1]
    assert got[1]["stddev_mag"] is None and got[1]["chi2_reduced"] is None and got[1]["amplitude"] == 0
    assert abs(got[2]["stddev_mag"]) < 1e-9 and got[2]["von_neumann"] is None


def test_region_reads_only_its_buckets_and_adds_up(spark, tiny):
    run = Run(spark, tiny, "region")
    table = saved._saved_curves(run)
    dec = (table.agg(F.min("dec")).first()[0] // 1, table.agg(F.max("dec")).first()[0] + 1)
    middle = sum(dec) / 2
    parts = [saved.in_region(table, ra, d) for ra in ((180.0, 10.0), (10.0, 180.0)) for d in ((dec[0], middle), (middle, dec[1]))]
    ids = Counter(r["ps1_objid"] for part in parts for r in part.select("ps1_objid").collect())
    assert ids == Counter(r["ps1_objid"] for r in catalog.home_rows(table).select("ps1_objid").collect())
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")  # the plan names its buckets
    try:
        few = saved.in_region(table, (0.0, 1.0), (middle, middle + 0.01)).select("ra")
        plan = few._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert re.search("SelectedBucketsCount: [12] out of 8", plan), plan


def test_one_to_one_keeps_closest_free_pairs(spark, tmp_path):
    rng = random.Random(4)
    pairs = [(e, rng.randrange(12), rng.randrange(12), rng.choice([0.1, 0.2, rng.random()])) for e in range(8) for _ in range(60)]
    pairs += pairs[:50]
    want, used = set(), set()
    for e, d, o, m in sorted(set(pairs), key=lambda p: (round(p[3], 6), p[2], p[1])):
        if (e, "d", d) not in used and (e, "o", o) not in used:
            want.add((e, d, o, m))
            used |= {(e, "d", d), (e, "o", o)}
    df = spark.createDataFrame(pairs, "expid long, matchid long, objID long, dist_arcsec double")
    assert {tuple(r) for r in match.one_to_one(df, "expid", "matchid", "objID", str(tmp_path)).collect()} == want
    assert match.one_to_one(df.limit(0), "expid", "matchid", "objID", str(tmp_path / "none")).isEmpty()


def test_saved_catalogs_match_without_exchange(spark, tiny):
    got = saved.zone_join_saved_catalogs(spark, tiny)
    run = Run(spark, tiny, "plain")
    left = [(r["matchid"], r["ra"], r["dec"]) for r in catalog.home_rows(saved.light_curves.save_zoned_curves(run)).collect()]
    right = [(r["ps1_objid"], r["ra"], r["dec"]) for r in rebuild.rebuilt(run).collect()]
    pairs = {(a, b) for a, *p in left for b, *q in right if abs(p[1] - q[1]) < 1 / 3600 and separation(p, q) < 1}
    want = pairs | {(a, None) for a, *_ in left if a not in {p[0] for p in pairs}}
    want |= {(None, b) for b, *_ in right if b not in {p[1] for p in pairs}}
    assert Counter((r["matchid"], r["ps1_objid"]) for r in got.collect()) == Counter(want)
    assert got.where("(dist_arcsec is null) != (matchid is null or ps1_objid is null)").isEmpty()


def test_zone_match_plan_keeps_buckets(spark, tmp_path):
    rng = random.Random(5)
    stars = [(k, rng.uniform(0, 360), rng.uniform(-1, 1)) for k in range(300)]
    sides = []
    for name, pos in (("left_stars", ("ra", "dec")), ("right_stars", ("ref_ra", "ref_dec"))):
        df = spark.createDataFrame(stars, f"{name}_id long, {pos[0]} double, {pos[1]} double")
        sides.append(catalog.save_zoned(df, f"{name}_{tmp_path.name.replace('-', '_')}", str(tmp_path / name), dec=pos[1], ra=pos[0]))
    with catalog.joined_by_zone(spark):
        found = match.zone_match(*sides, 1.0)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "SortMergeJoin" in plan
        assert found.where("left_stars_id = right_stars_id").count() == found.count() == 300


def test_strips_are_even(spark, tiny):
    rows = rebuild.merged_rows(Run(spark, tiny, "strips")).groupBy("zone").count().collect()
    strips = sorted(saved.balanced_strips(spark, tiny).collect(), key=lambda r: r["strip"])
    total, fullest = sum(r["count"] for r in rows), max(r["count"] for r in rows)
    assert [r["strip"] for r in strips] == list(range(len(strips))) and len(strips) <= 16
    assert all(a["max_zone"] < b["min_zone"] for a, b in zip(strips, strips[1:]))
    for s in strips:
        assert s["n_rows"] == sum(r["count"] for r in rows if s["min_zone"] <= r["zone"] <= s["max_zone"]) <= total / 16 + fullest
    assert sum(s["n_rows"] for s in strips) == total


def test_adaptive_cells_match_plain_division(spark):
    rng = random.Random(6)
    points = [(rng.uniform(0, 360), rng.uniform(-90, 90)) for _ in range(300)] + [(100.0, 45.0)] * 40 + [(359.999, 90.0)] * 3
    points += [(100 + rng.random() / 100, 45 + rng.random() / 100) for _ in range(200)]

    def divide(level, a, b, inside):
        if len(inside) <= 15 or level == 9:
            return {(level, a, b): len(inside)}
        side, out = 180 / 2 ** (level + 1), {}
        for x in (2 * a, 2 * a + 1):
            for y in (2 * b, 2 * b + 1):
                out |= divide(level + 1, x, y, [p for p in inside if p[0] // side == x and min((p[1] + 90) // side, 2 ** (level + 1) - 1) == y])
        return out

    want = divide(0, 0, 0, [p for p in points if p[0] < 180]) | divide(0, 1, 0, [p for p in points if p[0] >= 180])
    rows = points + [(None, 1.0), (400.0, 1.0), (5.0, float("nan"))]
    got = layout.adaptive_cells(spark, spark.createDataFrame(rows, "ra double, dec double"), 15, deepest=9).collect()
    assert {(r["level"], r["bin1"], r["bin2"]): r["count"] for r in got} == want and len(got) == len(want)


def test_release_differences_equal_a_plain_comparison(spark, tiny):
    got = {r["ps1_objid"]: r for r in saved.release_differences(spark, tiny).collect()}
    con = compare.duck(tiny)
    new = {r[0]: r[1:] for r in con.sql(rebuild.REBUILD_BAND_LIGHT_CURVES_SQL).fetchall()}
    con.execute("CREATE TABLE converted AS SELECT m.* FROM matchfiles m WHERE path IN (SELECT path FROM converted_files)")
    con.execute("CREATE OR REPLACE VIEW matchfiles AS SELECT * FROM converted")
    old = {r[0]: r[1:] for r in con.sql(rebuild.REBUILD_BAND_LIGHT_CURVES_SQL).fetchall()}
    status = {k: "added" if k not in old else "lost" if k not in new else "changed" for k in old | new
              if k not in old or k not in new or repr(old[k][14:]) != repr(new[k][14:])}
    assert {k: r["status"] for k, r in got.items()} == status and "changed" in status.values()
    assert all(r["nobs_r_old"] == (old[k][9] if k in old else None) for k, r in got.items())


def test_comparison_finds_lost_rows_and_moved_nulls(spark, tmp_path):
    arrays = saved.curves.BAND_CURVE_COLUMNS
    schema = "ps1_objid long, zone long, dup int, " + ", ".join(f"{a} array<double>" for a in arrays)

    def row(key, zone, first):
        return (key, zone, 0, first, *[[] for _ in arrays[1:]])

    old = spark.createDataFrame([row(1, 5, [1.0, None]), row(2, 5, [float("nan")]), row(3, 6, [1.0]), row(4, 7, [2.0])], schema)
    new = spark.createDataFrame([row(1, 5, [None, 1.0]), row(2, 5, [float("nan")]), row(4, 8, [2.0])], schema)
    found = saved.differences.curve_differences(old, new, [])
    assert {tuple(r) for r in found.collect()} == {(1, "changed"), (3, "lost")}
    assert saved.differences.changed_zones(new, new) == [] and saved.differences.curve_differences(new, new, []).isEmpty()


def test_rebuild_without_any_match_is_empty(spark, tiny, tmp_path):
    """All reference objects are removed for the test, so nothing can match."""
    run = Run(spark, tiny, "no_objects")
    run.tables.ref_catalog = run.tables.ref_catalog.limit(0)
    curves = rebuild.rebuilt(run)
    assert curves.isEmpty() and "mag_g" in curves.columns
    density = stats.sky_grid_counts(spark, curves)
    assert density.count() == 48_000 and density.agg(F.sum("count")).first()[0] == 0


def test_strips_are_built_where_detections_lie(spark, tmp_path):
    """Objects and detections on both sides of zone edges; detections must not be shuffled once they are saved."""
    run = Run(spark, str(tmp_path), "saved-strips")
    arcsec, rng = 1 / 3600, random.Random(3)
    stars = [(k, rng.choice([0.0, 10.0, 359.99999]), (5400 + k) / 60 - 90 + rng.uniform(-1, 1) * arcsec) for k in range(40)]
    run.tables.ref_catalog = spark.createDataFrame(
        [(k, ra, dec, 15.0, 15.0, 15.0, math.floor((dec + 90) * 60), 0) for k, ra, dec in stars],
        "objID long, ra double, dec double, gMeanPSFMag double, rMeanPSFMag double, iMeanPSFMag double, zone long, dup int")
    seen = spark.createDataFrame(
        [(100 * k + e, e % 4, e % 3 + 1, ra, dec + rng.uniform(-1.2, 1.2) * arcsec) for k, ra, dec in stars for e in range(8)],
        "matchid long, expid long, filterid int, ra double, dec double")
    band = {b: F.when(F.col("filterid") == n, F.col("expid")) for n, b in ids.BANDS.items()}
    rows = seen.select(*[
        band.get(name[-1] if name[-2] == "_" else "", F.col(name if name in seen.columns else "matchid")).cast(kind).alias(name)
        for name, kind in prepare.band_wide_columns(False)]).withColumn("zone", sky.zone("dec"))
    name = run.table_name(rebuild.MERGED_TABLE)
    run.once("merged", lambda: catalog.home_rows(catalog.save_zoned(rows, name, run.path("merged"))).select(*rows.columns))
    strips = rebuild.StripRebuild(run, run.path("strips"))
    low, n = strips.layout()
    with catalog.joined_by_zone(spark):
        built = strips.strip_rows(list(range(n)), low, n)
        plan = built._jdf.queryExecution().executedPlan().toString()
        assert re.findall(r"Exchange hashpartitioning\((.*?)#", plan) == ["zone"]
        got = built.drop("strip").collect()
    plain = curves.object_light_curves(rebuild.kept_matches(rows, rebuild.reference_objects(run, mags=True)))
    assert len(got) > 30 and sorted(map(str, got)) == sorted(map(str, plain.collect()))


def test_zoned_light_curves_are_stored_once(spark, tiny):
    run = Run(spark, tiny, "zoned-once")
    saved.light_curves.save_zoned_curves(run)
    folders = workspace.list_dirs(spark, run.dir)
    held = [f for f in folders if "combined_matchids" in spark.read.option("recursiveFileLookup", "true").parquet(run.path(f)).columns]
    assert held == ["zoned_light_curves"]
