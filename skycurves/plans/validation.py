"""Validation of a rebuilt release: counts, sky maps and recovery of known variable stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycurves.functions import ids
from skycurves.operators import match, periods, stats
from skycurves.plans.common import CATALOG_RADIUS_ARCSEC, Run, sphere_dist_sql
from skycurves.plans.rebuild import (
    MATCHES_SQL, MERGED_BASE_SQL, MERGED_TABLE, REBUILT_SQL, REBUILT_TABLE, merged_rows, rebuilt,
)
from skycurves.sources import catalog

_REBUILT_BASE = MERGED_BASE_SQL + "," + MATCHES_SQL + "," + REBUILT_SQL

RELEASE_COUNTS_SQL = _REBUILT_BASE + """,
halo AS (
  SELECT 'merged_detections' AS table_name, count(*) AS n_home,
         count(*) FILTER (WHERE (("dec" + 90) * 60) - floor(("dec" + 90) * 60) < 1e0 / 12
                           OR floor(("dec" + 90) * 60) + 1 - (("dec" + 90) * 60) < 1e0 / 12) AS n_halo
  FROM merged
  UNION ALL
  SELECT 'band_light_curves', count(*),
         count(*) FILTER (WHERE (("dec" + 90) * 60) - floor(("dec" + 90) * 60) < 1e0 / 12
                           OR floor(("dec" + 90) * 60) + 1 - (("dec" + 90) * 60) < 1e0 / 12)
  FROM objects
)
SELECT 'release_detections' AS table_name, count(*) AS n_rows, count(*) FILTER (WHERE dup = 0) AS n_home,
       count(*) FILTER (WHERE dup <> 0) AS n_halo FROM release_detections
UNION ALL
SELECT 'ref_catalog', count(*), count(*) FILTER (WHERE dup = 0), count(*) FILTER (WHERE dup <> 0) FROM ref_catalog
UNION ALL
SELECT table_name, n_home + n_halo, n_home, n_halo FROM halo"""

SKY_HISTOGRAM_SQL = MERGED_BASE_SQL + """,
pts AS (SELECT ra, "dec" FROM merged WHERE ra IS NOT NULL AND "dec" IS NOT NULL AND isfinite(ra) AND isfinite("dec")),
b AS (SELECT min(ra) AS lo1, max(ra) AS hi1, min("dec") AS lo2, max("dec") AS hi2 FROM pts)
SELECT (CASE WHEN hi1 = lo1 THEN 0 WHEN ra = hi1 THEN 99 ELSE floor((ra - lo1) / ((hi1 - lo1) / 100)) END)::INTEGER AS bin1,
       (CASE WHEN hi2 = lo2 THEN 0 WHEN "dec" = hi2 THEN 99 ELSE floor(("dec" - lo2) / ((hi2 - lo2) / 100)) END)::INTEGER
         AS bin2,
       count(*) AS count
FROM pts, b GROUP BY ALL"""

_GRID_SQL = """
grid AS (SELECT (i // 120)::INTEGER AS bin1, (i % 120)::INTEGER AS bin2 FROM range(48000) t(i)),
counts AS (
  SELECT floor(ra / 0.9)::INTEGER AS bin1, floor("dec" + 30)::INTEGER AS bin2, count(*) AS n
  FROM points WHERE ra >= 0 AND ra < 360 AND "dec" >= -30 AND "dec" < 90 GROUP BY ALL
)
SELECT g.bin1, g.bin2, g.bin1 * 0.9e0 AS ra_lo, g.bin2 - 30e0 AS dec_lo, coalesce(c.n, 0)::BIGINT AS count
FROM grid g LEFT JOIN counts c ON g.bin1 = c.bin1 AND g.bin2 = c.bin2"""

SKY_DENSITY_MAP_SQL = _REBUILT_BASE + ", points AS (SELECT ra, \"dec\" FROM objects)," + _GRID_SQL

_VDIST = sphere_dist_sql("v.ra", 'v."dec"', "o.ra", 'o."dec"')
_RECOVERED_SQL = f"""
recovered AS (
  SELECT v.*, o.ps1_objid, {_VDIST} AS dist_arcsec, o.nobs_g, o.nobs_r, o.nobs_i, o.mjd_r, o.mag_r
  FROM variable_stars v JOIN objects o ON o."dec" BETWEEN v."dec" - 1e0 / 3600 AND v."dec" + 1e0 / 3600
  WHERE {_VDIST} < 1
  QUALIFY row_number() OVER (PARTITION BY v.name ORDER BY round({_VDIST}, 6), o.ps1_objid) = 1
)"""
VARIABLE_RECOVERY_MAP_SQL = (
    _REBUILT_BASE + "," + _RECOVERED_SQL + ", points AS (SELECT ra, \"dec\" FROM recovered)," + _GRID_SQL
)
VARIABLE_RECOVERY_RATE_SQL = _REBUILT_BASE + "," + _RECOVERED_SQL + """
SELECT v.vtype, count(*) AS n_known, count(r.name) AS n_recovered, count(r.name) / count(*) AS fraction,
       avg(r.dist_arcsec) AS mean_dist_arcsec
FROM variable_stars v LEFT JOIN recovered r ON r.name = v.name GROUP BY v.vtype"""
VARIABLE_STAR_LIGHT_CURVES_SQL = _REBUILT_BASE + "," + _RECOVERED_SQL + """
SELECT name, period, vtype, ps1_objid, dist_arcsec, nobs_g, nobs_r, nobs_i, mjd_r, mag_r FROM recovered"""


def release_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with and without halo copies of the release tables and the rebuilt tables."""
    run = Run(spark, data_dir, "release_counts")
    t = run.tables
    rebuilt(run)
    parts = [
        stats.halo_counts(t.release_detections, "release_detections"),
        stats.halo_counts(t.ref_catalog, "ref_catalog"),
        stats.halo_counts(catalog.load(spark, run.table_name(MERGED_TABLE)), "merged_detections"),
        stats.halo_counts(catalog.load(spark, run.table_name(REBUILT_TABLE)), "band_light_curves"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sky_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged detections on a 100 x 100 grid of RA and dec with bounds from the data."""
    run = Run(spark, data_dir, "sky_histogram")
    return stats.histogram2d(merged_rows(run), "ra", "dec", 100, 100)


def sky_density_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density of rebuilt objects on the fixed 400 x 120 sky grid, empty bins included."""
    run = Run(spark, data_dir, "sky_density_map")
    return stats.sky_grid_counts(spark, rebuilt(run))


def _recovered(run: Run) -> DataFrame:
    """Each known variable star with its nearest rebuilt object within 1" (ties to smaller id)."""
    def build():
        right = rebuilt(run).select(
            "ps1_objid", F.col("ra").alias("ref_ra"), F.col("dec").alias("ref_dec"),
            "nobs_g", "nobs_r", "nobs_i", "mjd_r", "mag_r",
        )
        best = match.nearest_per_row(run.tables.variable_stars, right, CATALOG_RADIUS_ARCSEC, "ps1_objid")
        return run.save("recovered", best)
    return run.once("recovered", build)


def variable_recovery_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where known variable stars were recovered, on the 400 x 120 sky grid."""
    run = Run(spark, data_dir, "variable_recovery_map")
    return stats.sky_grid_counts(spark, _recovered(run))


def variable_recovery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per variable type: known, recovered, their share and the mean match distance."""
    run = Run(spark, data_dir, "variable_recovery_rate")
    known = run.tables.variable_stars.groupBy("vtype").agg(F.count(F.lit(1)).alias("n_known"))
    found = _recovered(run).groupBy("vtype").agg(
        F.count(F.lit(1)).alias("n_recovered"), F.avg("dist_arcsec").alias("mean_dist_arcsec")
    )
    both = known.join(found, "vtype", "left")
    n_rec = F.coalesce(F.col("n_recovered"), F.lit(0)).cast("bigint")
    return both.select(
        "vtype", "n_known", n_rec.alias("n_recovered"),
        (n_rec / F.col("n_known")).cast("double").alias("fraction"), "mean_dist_arcsec",
    )


def variable_star_light_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recovered known variable star with its rebuilt light curve (r band arrays)."""
    run = Run(spark, data_dir, "variable_star_light_curves")
    return _recovered(run).select(
        "name", "period", "vtype", "ps1_objid", "dist_arcsec", "nobs_g", "nobs_r", "nobs_i", "mjd_r", "mag_r"
    )


def period_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of the recovered known variables, per band, found again from their rebuilt light curves.

    One row per recovered variable and band: the points used, the period of
    the highest Lomb-Scargle peak between 0.2 and 2 days, its power, and the
    relative difference from the catalog period (null where the catalog has
    none or the band has too few points).
    """
    run = Run(spark, data_dir, "period_search")
    rec = _recovered(run).select("name", "vtype", "period", "ps1_objid")
    bands = list(ids.BANDS.values())
    arrays = rebuilt(run).select("ps1_objid", *[F.col(f"{k}_{b}") for b in bands for k in ("mjd", "mag")])
    per_band = rec.join(arrays, "ps1_objid", "inner").select(
        "name", "vtype", "period",
        F.explode(F.array(*[
            F.struct(F.lit(b).alias("band"), F.col(f"mjd_{b}").alias("mjd"), F.col(f"mag_{b}").alias("mag"))
            for b in bands
        ])).alias("_c"),
    )
    found = per_band.select("name", "vtype", "period", "_c.band", periods.period_of("_c.mjd", "_c.mag").alias("_p"))
    return found.select(
        "name", "vtype", "period", "band", F.col("_p.n_obs").alias("n_obs"),
        F.col("_p.best_period").alias("best_period"), F.col("_p.power").alias("power"),
        (F.abs(F.col("_p.best_period") - F.col("period")) / F.col("period")).alias("rel_error"),
    )
