"""Jobs over the saved light-curve catalogs: regions, variability, comparisons and the division of the sky."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycurves.operators import curves, differences, layout, match, prepare, variability
from skycurves.plans import conversion, light_curves
from skycurves.plans.common import CATALOG_RADIUS_ARCSEC, Run
from skycurves.plans.rebuild import (
    MATCHES_SQL, MERGED_BASE_SQL, REBUILT_SQL, REBUILT_TABLE, matches, merged, merged_rows, rebuilt, reference_objects,
)
from skycurves.sources import catalog

REGION_RA = (359.9, 0.2)
REGION_DEC = (-24.5, -24.4)
STRIPS = 16

_REBUILT_BASE = MERGED_BASE_SQL + "," + MATCHES_SQL + "," + REBUILT_SQL
REGION_LIGHT_CURVES_SQL = _REBUILT_BASE + """
SELECT * FROM objects WHERE (ra >= 359.9 OR ra < 0.2) AND "dec" >= -24.5 AND "dec" < -24.4"""

_POINTS_SQL = _REBUILT_BASE + ", raw AS (" + " UNION ALL ".join(
    f"SELECT ps1_objid, '{b}' AS band, unnest(mjd_{b}) AS mjd, unnest(mag_{b})::DOUBLE AS mag,"
    f" unnest(magerr_{b})::DOUBLE AS err, unnest(range(len(mjd_{b}))) AS k FROM objects" for b in "gri"
) + "), points AS (SELECT * FROM raw WHERE isfinite(mag) AND isfinite(err) AND err > 0)"
VARIABILITY_STATISTICS_SQL = _POINTS_SQL + """,
stepped AS (
  SELECT *, mag - lag(mag) OVER w AS step, sum(mag / err ** 2) OVER g / sum(1 / err ** 2) OVER g AS mean
  FROM points WINDOW w AS (PARTITION BY ps1_objid, band ORDER BY k), g AS (PARTITION BY ps1_objid, band)
)
SELECT ps1_objid, band, count(*) AS n_used, any_value(mean) AS weighted_mean_mag, stddev_samp(mag) AS stddev_mag,
       max(mag) - min(mag) AS amplitude,
       CASE WHEN count(*) > 1 THEN sum(((mag - mean) / err) ** 2) / (count(*) - 1) END AS chi2_reduced,
       CASE WHEN max(mag) > min(mag) THEN sum(step ** 2) / ((count(*) - 1) * var_samp(mag)) END AS von_neumann
FROM stepped GROUP BY ps1_objid, band"""
DIMMING_EVENTS_SQL = _POINTS_SQL + """,
middle AS (SELECT ps1_objid, band, median(mag) AS median_mag FROM points GROUP BY ps1_objid, band),
marked AS (
  SELECT *, mag - median_mag > 3 * err AS dim, row_number() OVER (PARTITION BY ps1_objid, band ORDER BY k) AS n
  FROM points JOIN middle USING (ps1_objid, band)
), runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY ps1_objid, band ORDER BY k) AS run FROM marked WHERE dim
), events AS (
  SELECT ps1_objid, band, arg_min(mjd, k) AS first_mjd, arg_max(mjd, k) AS last_mjd, count(*) AS n_points,
         any_value(median_mag) AS median_mag, max(mag) - any_value(median_mag) AS depth, min(k) AS k
  FROM runs GROUP BY ps1_objid, band, run HAVING count(*) >= 2
)
SELECT ps1_objid, band, row_number() OVER (PARTITION BY ps1_objid, band ORDER BY k) AS event, first_mjd, last_mjd, n_points,
       median_mag, depth
FROM events"""


def in_region(table: DataFrame, ra: tuple[float, float], dec: tuple[float, float]) -> DataFrame:
    """Home rows of a saved zoned catalog in a region, lower bounds included, upper ones not.

    A region whose lower ``ra`` exceeds its upper one crosses RA 0.  Only the region's zones are read.
    """
    zones = range(math.floor((dec[0] + 90.0) * 60), math.floor((dec[1] + 90.0) * 60) + 1)
    after, before = F.col("ra") >= ra[0], F.col("ra") < ra[1]
    rows = catalog.home_rows(prepare.in_zones(table, zones))
    return rows.where((after | before if ra[0] > ra[1] else after & before) & (F.col("dec") >= dec[0]) & (F.col("dec") < dec[1]))


def _saved_curves(run: Run) -> DataFrame:
    """The stored rebuilt light curves, halo copies included."""
    rebuilt(run)
    return catalog.load(run.spark, run.table_name(REBUILT_TABLE))


def region_light_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored light curves of a region across RA 0."""
    table = _saved_curves(Run(spark, data_dir, "region_light_curves"))
    return in_region(table, REGION_RA, REGION_DEC).select(*curves.OBJECT_STATS_COLUMNS, *curves.BAND_CURVE_COLUMNS)


def variability_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variability statistics of every rebuilt light curve and band."""
    return variability.band_statistics(rebuilt(Run(spark, data_dir, "variability_statistics")))


def dimming_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches in which a rebuilt light curve stays far below its median brightness."""
    return variability.dimming_events(rebuilt(Run(spark, data_dir, "dimming_events")))


def one_to_one_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches in which a detection serves one object and an object one detection per exposure."""
    run = Run(spark, data_dir, "one_to_one_matches")
    pairs = matches(merged_rows(run).select("matchid", "expid", "ra", "dec", "zone"), reference_objects(run))
    return match.one_to_one(pairs, "expid", "matchid", "objID", run.path("rounds"))


def zone_join_saved_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-matched and reference-matched light curves that are the same star, and those only one catalog has."""
    run = Run(spark, data_dir, "zone_join_saved_catalogs")
    left = light_curves.save_zoned_curves(run).select("matchid", "nobs_avail", "ra", "dec", "zone", "dup")
    right = _saved_curves(run).select(
        "ps1_objid", (F.col("nobs_g") + F.col("nobs_r") + F.col("nobs_i")).alias("nobs_rebuilt"),
        F.col("ra").alias("ref_ra"), F.col("dec").alias("ref_dec"), "zone", "dup")
    with catalog.joined_by_zone(spark):
        found = match.zone_match(left, right, CATALOG_RADIUS_ARCSEC)
        return run.save("matched", found.select("matchid", "ps1_objid", "dist_arcsec", "nobs_avail", "nobs_rebuilt"))


def release_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Light curves that the files still to be converted add to or change in the release."""
    new, old = Run(spark, data_dir, "release_new"), Run(spark, data_dir, "release_old")
    pending = conversion.unconverted(old.tables.matchfiles, old.tables.converted_files).select("path")
    old.tables.matchfiles = old.tables.matchfiles.join(pending, "path", "left_anti")
    values = [f"{v}_{b}" for v in ("nobs", "mean_mag") for b in "gri"]
    return differences.curve_differences(_saved_curves(old), _saved_curves(new), values)


def balanced_strips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged detections saved as strips of nearly equal size, one folder each; returns the strips."""
    run = Run(spark, data_dir, "balanced_strips")
    rows = merged(run)
    zones = run.save("zones", layout.even_strips(rows, STRIPS))
    placed = rows.join(F.broadcast(zones.select("zone", "strip")), "zone")
    placed.repartitionByRange("zone", "ra").write.partitionBy("strip").parquet(run.path("strips"))
    return zones.groupBy("strip").agg(
        F.min("zone").alias("min_zone"), F.max("zone").alias("max_zone"), F.sum("n_rows").alias("n_rows"))


def adaptive_density_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the sky that hold at most 1,000 merged detections each, small where it is crowded."""
    return layout.adaptive_cells(spark, merged_rows(Run(spark, data_dir, "adaptive_density_map")).select("ra", "dec"))
