"""Column expressions: ids, zones, halo cells, distances, bins."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from skycurves.functions import ids, sky
from skycurves.operators import prepare


def test_global_id_and_channel(spark):
    df = spark.createDataFrame([(600, 2, 3, 2, 42)], "field int, ccd int, quad int, filt int, local bigint")
    rc = ids.readout_channel("ccd", "quad")
    row = df.select(
        rc.alias("rc"),
        ids.global_id("local", "field", rc, "filt").alias("src"),
        ids.global_id("local", "field", rc, "filt", True).alias("tr"),
    ).first()
    assert row["rc"] == 6
    assert row["src"] == 10600062000042
    assert row["tr"] == 600062000042


def test_overflowing_local_id_fails(spark):
    df = spark.createDataFrame([(600, 6, 2, 1_000_000)], "field int, rc int, filt int, local bigint")
    with pytest.raises(Exception, match="out of range"):
        df.select(ids.checked_global_id("local", "field", "rc", "filt")).collect()


def test_id_part_failures_names_rules(spark):
    df = spark.createDataFrame([(10000, 100, 12, -1)], "field int, rc int, filt int, local bigint")
    got = df.select(ids.id_part_failures("local", "field", "rc", "filt").alias("r")).first()["r"]
    assert got == ["local_id", "field", "channel", "filter"]


def test_zones(spark):
    df = spark.createDataFrame([(-90.0,), (0.008,), (89.999,), (90.0,)], "dec double")
    assert [r[0] for r in df.select(sky.zone("dec")).collect()] == [0, 5400, 10799, 10800]


@pytest.mark.parametrize(
    "ra,dec,cells",
    [
        (10.5, 0.008, {5400010}),
        (10.5, 0.001, {5400010, 5399010}),
        (10.001, 0.008, {5400010, 5400009}),
        (10.001, 0.001, {5400010, 5400009, 5399010, 5399009}),
    ],
)
def test_halo_cells(spark, ra, dec, cells):
    df = spark.createDataFrame([(1, ra, dec)], "matchid bigint, ra double, dec double")
    rows = prepare.with_cell_halo(df).collect()
    assert {r["subzone"] for r in rows} == cells
    assert sum(1 for r in rows if r["dup"] == 0) == 1


def _sep(spark, a, b):
    df = spark.createDataFrame([(*a, *b)], "ra1 double, dec1 double, ra2 double, dec2 double")
    return df.select(
        F.sqrt(sky.planar_sep2("ra1", "dec1", "ra2", "dec2")).alias("flat"),
        sky.sphere_sep_deg("ra1", "dec1", "ra2", "dec2").alias("sphere"),
    ).first()


def test_metric_at_dec_60(spark):
    got = _sep(spark, (10.0, 60.0), (10.0 + 2 / 3600, 60.0))
    assert got["flat"] * 3600 == pytest.approx(2.0, abs=1e-6)
    assert got["sphere"] * 3600 == pytest.approx(1.0, abs=1e-3)


def test_seam_and_pole(spark):
    seam = _sep(spark, (359.9999, 0.008), (0.0001, 0.008))
    assert seam["sphere"] * 3600 == pytest.approx(0.72, abs=1e-3)
    assert seam["flat"] * 3600 > 1000
    pole = _sep(spark, (0.0, 89.9999), (180.0, 89.9999))
    assert pole["sphere"] * 3600 == pytest.approx(0.72, abs=1e-3)


def test_unsigned_flags(spark):
    # Made-up measurement rows for the test: only the flag values matter.
    df = spark.createDataFrame([(32768, float("nan")), (65535, 1.5)], "catflags int, mag float")
    got = prepare.normalize_types(df).collect()
    assert [r["catflags"] for r in got] == [32768, 65535]
    assert [r["catflags_wrapped"] for r in got] == [-32768, -1]
    assert got[0]["mag"] is None and got[1]["mag"] == 1.5


def test_cover_cells_are_distinct_and_contain_home(spark):
    r = 1.5 / 3600
    h = sky.sphere_cell_height_deg(r)
    pts = [(0.0, 89.9999), (359.99999, -30.0), (123.4, 0.0), (10.0, -89.9999)]
    df = spark.createDataFrame(pts, "ra double, dec double")
    rows = df.select(
        sky.sphere_home_cell("ra", "dec", h).alias("home"), sky.sphere_cover_cells("ra", "dec", r, h).alias("cover")
    ).collect()
    for row in rows:
        cover = [(c["zi"], c["ci"]) for c in row["cover"]]
        assert len(cover) == len(set(cover))
        assert (row["home"]["zi"], row["home"]["ci"]) in cover


def test_bin_index_is_floor(spark):
    df = spark.createDataFrame([(-0.5,), (0.0,), (9.99,), (10.0,)], "x double")
    got = [r[0] for r in df.select(sky.bin_index("x", 0.0, 1.0)).collect()]
    assert got == [math.floor(-0.5), 0, 9, 10]


def test_field_and_band_unpack_from_global_id(spark):
    rows = [(1, 1234, 63, 3, 999_999), (0, 0, 0, 1, 0), (1, 9_999, 99, 9, 5)]
    df = spark.createDataFrame(rows, "t int, field int, rc int, filt int, local bigint")
    gid = ids.global_id("local", "field", "rc", "filt", F.col("t") == 0)
    got = df.select(ids.field_of(gid).alias("f"), ids.filter_of(gid).alias("b"), "field", "filt").collect()
    assert all(r["f"] == r["field"] and r["b"] == r["filt"] for r in got)
