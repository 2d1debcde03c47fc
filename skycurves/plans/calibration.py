"""Calibration of new data: offsets from the reference catalog, counterparts of transients, exposure zero points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycurves.functions import ids, sky
from skycurves.operators import curves, match, nearest, photometry, prepare, stats
from skycurves.plans.common import CATALOG_RADIUS_ARCSEC, LONG_SOURCES_SQL, LONG_WITH_TRANSIENTS_SQL, Run, sphere_dist_sql
from skycurves.plans.rebuild import kept_matches, merged_rows, reference_objects

NO_MAGNITUDE = -999.0

_FILE_DIST = sphere_dist_sql("s.ra", 's."dec"', "r.ra", 'r."dec"')
MATCHFILE_CALIBRATION_SQL = f"""
WITH s AS (SELECT row_number() OVER () AS rid, * FROM sourcedata),
near AS (
  SELECT s.rid, s.path, s.mag, s.ra, s."dec", r.ra AS ref_ra, r."dec" AS ref_dec,
         CASE m.filterID WHEN 1 THEN r.gMeanPSFMag WHEN 2 THEN r.rMeanPSFMag WHEN 3 THEN r.iMeanPSFMag END AS ref_mag
  FROM s JOIN matchfiles m USING (path) JOIN ref_catalog r
    ON r.dup = 0 AND r."dec" BETWEEN s."dec" - 1e0 / 3600 AND s."dec" + 1e0 / 3600
  WHERE {_FILE_DIST} < 1
  QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY round({_FILE_DIST}, 6), r.objID) = 1
), offsets AS (
  SELECT *, 3600 * (((ra - ref_ra + 540) % 360) - 180) * cos(radians(ref_dec)) AS ra_off, 3600 * ("dec" - ref_dec) AS dec_off,
         CASE WHEN isfinite(mag) AND isfinite(ref_mag) AND ref_mag <> -999 THEN mag::DOUBLE - ref_mag END AS mag_off
  FROM near
)
SELECT m.path, (SELECT count(*) FROM sourcedata x WHERE x.path = m.path) AS n_rows, count(o.rid) AS n_matched,
       median(ra_off) AS ra_offset_arcsec, median(dec_off) AS dec_offset_arcsec, count(mag_off) AS n_mag,
       median(mag_off) AS mag_offset
FROM matchfiles m LEFT JOIN offsets o USING (path) GROUP BY m.path"""

_STAR_DIST = sphere_dist_sql("t.ra", 't."dec"', "r.ra", 'r."dec"')
TRANSIENT_COUNTERPARTS_SQL = "WITH " + LONG_WITH_TRANSIENTS_SQL + f""",
once AS (SELECT DISTINCT matchid, expid, mjd, ra, "dec", mag FROM long WHERE matchid < 10000000000000),
placed AS (SELECT *, first_value(ra) OVER (PARTITION BY matchid ORDER BY mjd, expid) AS ra0 FROM once),
t AS (
  SELECT matchid, count(DISTINCT expid) AS n_exposures, min(mjd) AS first_mjd, max(mjd) AS last_mjd, min(mag) AS peak_mag,
         (avg(CASE WHEN ra - ra0 > 180 THEN ra - 360 WHEN ra - ra0 < -180 THEN ra + 360 ELSE ra END) + 360) % 360 AS ra,
         avg("dec") AS "dec"
  FROM placed GROUP BY matchid
)
SELECT t.*, r.objID, {_STAR_DIST} AS dist_arcsec
FROM t LEFT JOIN (SELECT * FROM ref_catalog WHERE dup = 0) r ON true
QUALIFY row_number() OVER (PARTITION BY t.matchid ORDER BY round(dist_arcsec, 6), r.objID) = 1"""

_PAIR_DIST = sphere_dist_sql("n.ra", 'n."dec"', "o.ra", 'o."dec"')
COMPARE_REDUCTIONS_SQL = "WITH " + LONG_SOURCES_SQL + f""",
n AS (SELECT DISTINCT matchid, expid, filterid, ra, "dec", mag FROM long),
o AS (
  SELECT matchid, expid, filterid, ra, "dec", CASE filterid WHEN 1 THEN mag_g WHEN 2 THEN mag_r WHEN 3 THEN mag_i END AS mag
  FROM release_detections WHERE dup = 0
), near AS (
  SELECT n.expid, n.filterid, n.matchid AS a, o.matchid AS b, {_PAIR_DIST} AS dist,
         CASE WHEN isfinite(n.mag) AND isfinite(o.mag) THEN n.mag::DOUBLE - o.mag END AS off
  FROM n JOIN o ON n.expid = o.expid AND n.filterid = o.filterid WHERE {_PAIR_DIST} < 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY expid, filterid, a ORDER BY round(dist, 6), b) AS i,
         row_number() OVER (PARTITION BY expid, filterid, b ORDER BY round(dist, 6), a) AS j FROM near
), pairs AS (SELECT * FROM ranked WHERE i = 1 AND j = 1),
n_n AS (SELECT expid, filterid, count(*) AS n_new FROM n GROUP BY ALL),
n_o AS (SELECT expid, filterid, count(*) AS n_old FROM o GROUP BY ALL)
SELECT expid, filterid, any_value(n_new) AS n_new, any_value(n_old) AS n_old, count(a) AS n_pairs, median(dist) AS median_dist_arcsec,
       count(off) AS n_mag, median(off) AS mag_offset, stddev_samp(off) AS mag_scatter
FROM n_n JOIN n_o USING (expid, filterid) LEFT JOIN pairs USING (expid, filterid) GROUP BY expid, filterid"""


def _count(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def file_offsets(measurements: DataFrame, files: DataFrame, objects: DataFrame, radius: float = CATALOG_RADIUS_ARCSEC) -> DataFrame:
    """Per file: rows, matched rows, and median offsets of position and magnitude from the reference objects.

    ``objects`` has ``objID, ref_ra, ref_dec`` and the mean magnitude of each band.  Medians are exact
    also for files that hold a large part of all rows.
    """
    rows = measurements.select("path", "ra", "dec", "mag")
    near = match.nearest_per_row(rows, objects, radius, "objID").join(files.select("path", "filterID"), "path")
    theirs = F.coalesce(*[F.when(F.col("filterID") == n, F.col(f"{b}MeanPSFMag")) for n, b in ids.BANDS.items()])
    theirs = F.when((theirs != NO_MAGNITUDE) & ~F.isnan(theirs), theirs)
    ours = F.when(~F.isnan("mag"), F.col("mag").cast("double"))
    offsets = near.select("path", F.inline(F.array(
        F.struct(F.lit("ra").alias("kind"),
                 (3600 * sky.wrapped_offset("ra", "ref_ra") * F.cos(F.radians("ref_dec"))).alias("offset")),
        F.struct(F.lit("dec").alias("kind"), (3600 * (F.col("dec") - F.col("ref_dec"))).alias("offset")),
        F.struct(F.lit("mag").alias("kind"), (ours - theirs).alias("offset")))))
    medians = stats.exact_medians(offsets, ["path", "kind"], "offset").groupBy("path").agg(*[
        F.max(F.when(F.col("kind") == kind, F.col(c))).alias(f"{kind}_{c}") for kind in ("ra", "dec", "mag") for c in ("n", "median")])
    counts = rows.groupBy("path").agg(F.count(F.lit(1)).alias("rows"))

    return files.select("path").join(counts, "path", "left").join(medians, "path", "left").select(
        "path", _count("rows").alias("n_rows"), _count("ra_n").alias("n_matched"), F.col("ra_median").alias("ra_offset_arcsec"),
        F.col("dec_median").alias("dec_offset_arcsec"), _count("mag_n").alias("n_mag"), F.col("mag_median").alias("mag_offset"))


def matchfile_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets of every matchfile from the reference catalog."""
    run = Run(spark, data_dir, "matchfile_calibration")
    t = run.tables
    return file_offsets(t.sourcedata, t.matchfiles, reference_objects(run, mags=True).drop("zone"))


def transient_summary(rows: DataFrame) -> DataFrame:
    """One row per transient; equal rows count once and positions are averaged across RA 0."""
    once = rows.select("matchid", "expid", "mjd", "ra", "dec", "mag").distinct()
    first = once.groupBy("matchid").agg(F.min_by("ra", F.struct("mjd", "expid")).alias("ra0"))
    placed = once.join(first, "matchid")
    shift = F.when(F.col("ra") - F.col("ra0") > 180, -360.0).when(F.col("ra") - F.col("ra0") < -180, 360.0).otherwise(0.0)
    return placed.groupBy("matchid").agg(
        F.countDistinct("expid").alias("n_exposures"), F.min("mjd").alias("first_mjd"), F.max("mjd").alias("last_mjd"),
        F.min("mag").alias("peak_mag"), F.pmod(F.avg(F.col("ra") + shift), F.lit(360.0)).alias("ra"), F.avg("dec").alias("dec"))


def transient_counterparts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transient with its nearest reference object, however far away."""
    run = Run(spark, data_dir, "transient_counterparts")
    rows = run.transient_rows("expid", "mjd", "ra", "dec", "mag")
    found = run.save("transients", transient_summary(rows))
    return nearest.nearest_anywhere(found, reference_objects(run).drop("zone"), "matchid", "objID")


def compare_reductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the new reduction moved positions and magnitudes in exposures that the release also has.

    Old and new rows of an exposure and band pair up where each is the other's nearest.  The pairs are
    written with both ids and magnitudes; the result has one row per exposure and band.
    """
    run = Run(spark, data_dir, "compare_reductions")
    exposure = ["expid", "filterid"]
    new = run.source_rows("expid", "ra", "dec", "mag").distinct()
    old = prepare.drop_halo(run.tables.release_detections).select(
        *exposure, F.col("matchid").alias("old_matchid"), F.col("ra").alias("ref_ra"), F.col("dec").alias("ref_dec"),
        curves.own_band_value("mag").alias("old_mag"))
    shared = new.groupBy(*exposure).agg(F.count(F.lit(1)).alias("n_new")).join(
        old.groupBy(*exposure).agg(F.count(F.lit(1)).alias("n_old")), exposure)
    near = match.sphere_join(new, old, CATALOG_RADIUS_ARCSEC, on=exposure)
    pairs = match.mutual_nearest(near, exposure, "matchid", "old_matchid")
    difference = F.col("mag").cast("double") - F.col("old_mag")
    usable = F.abs(difference) < float("inf")  # neither side null, NaN or infinite
    pairs = run.save("pairs", pairs.select(
        *exposure, "matchid", "old_matchid", "mag", "old_mag", "dist_arcsec", F.when(usable, difference).alias("mag_change")))
    middle = [stats.exact_medians(pairs, exposure, c).select(*exposure, F.col("n").alias(f"{c}_n"), F.col("median").alias(f"{c}_median"))
              for c in ("dist_arcsec", "mag_change")]
    spread = pairs.groupBy(*exposure).agg(F.stddev_samp("mag_change").alias("mag_scatter"))
    out = shared
    for more in (*middle, spread):
        out = out.join(more, exposure, "left")
    return out.select(
        *exposure, "n_new", "n_old", _count("dist_arcsec_n").alias("n_pairs"), F.col("dist_arcsec_median").alias("median_dist_arcsec"),
        _count("mag_change_n").alias("n_mag"), F.col("mag_change_median").alias("mag_offset"), "mag_scatter")


def relative_photometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The factor that brings each exposure's fluxes onto the common scale of the exposures linked with it.

    Uses every kept detection with a finite magnitude and a finite, positive error, and writes the kept
    detections with ``corrected_mag``, null where the exposure has no zero point.
    """
    run = Run(spark, data_dir, "relative_photometry")
    kept = run.save("kept", kept_matches(merged_rows(run), reference_objects(run)))
    error = F.col("magerr").cast("double")
    usable = kept.select(
        "expid", "filterid", "zone", "objID", curves.own_band_value("mag").cast("double").alias("mag"),
        curves.own_band_value("magerr").alias("magerr"),
    ).where((F.abs("mag") < float("inf")) & (error > 0) & (error < float("inf"))).withColumn("weight", 1 / (error * error))
    solved = run.save("zero_points", photometry.zero_points(usable, run.path("solver"), run.table_name("shared_stars")))
    run.save("corrected_detections", kept.join(solved.select("expid", "filterid", "zero_point"), ["expid", "filterid"], "left").select(
        *[kept[c] for c in kept.columns], (curves.own_band_value("mag") - F.col("zero_point")).alias("corrected_mag")))
    return solved.select("expid", "filterid", "group_expid", "n_used", F.pow(F.lit(10.0), 0.4 * F.col("zero_point")).alias("flux_factor"))
