"""Rebuild against a reference catalog: merge releases, crossmatch, best matches, per-band curves.

The merged detections are matched to reference objects within 1" on the
sphere; for each object and exposure the closest detection is kept; each
object's kept detections are folded into statistics and per-band arrays.  The
rebuild runs in strips of 150 zones, each written to its own folder, so a
stopped rebuild redoes only unfinished strips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skycurves.functions import sky
from skycurves.operators import curves, match, prepare, stats
from skycurves.plans.common import (
    BAND_WIDE_SQL, CATALOG_RADIUS_ARCSEC, LONG_SOURCES_SQL, MERGED_SQL, Run, sphere_dist_sql,
)
from skycurves.sources import catalog
from skycurves.sources.parts import PartTable

STRIP_ZONES = 150
MATCH_COLUMNS = ["matchid", "expid", "filterid", "ra", "dec", "objID", "ref_ra", "ref_dec", "zone", "dist_arcsec"]
MERGED_TABLE = "merged_detections"
REBUILT_TABLE = "band_light_curves"
VARIABLE_TABLE = "variable_catalog"


def merged_rows(run: Run) -> DataFrame:
    """The merged releases straight from the raw tables: reports read only the columns they use."""
    t = run.tables
    new = prepare.band_wide(prepare.long_detections(t.sourcedata, t.matchfiles))
    return prepare.merge_releases(new, t.release_detections)


def merged(run: Run) -> DataFrame:
    """Home rows of the merged releases, after saving the zoned table with halo copies."""
    def build():
        union = merged_rows(run)
        table = catalog.save_zoned(union, run.table_name(MERGED_TABLE), run.path(MERGED_TABLE))
        return catalog.home_rows(table).select(*union.columns)
    return run.once("merged", build)


def reference_objects(run: Run, mags: bool = False) -> DataFrame:
    """Home rows of the reference catalog as the right side of a match."""
    ref = prepare.drop_halo(run.tables.ref_catalog)
    cols = [F.col("objID"), F.col("ra").alias("ref_ra"), F.col("dec").alias("ref_dec"), F.col("zone")]
    if mags:
        cols += [F.col(f"{b}MeanPSFMag") for b in ("g", "r", "i")]
    return ref.select(*cols)


def matches(left: DataFrame, right: DataFrame, radius: float = CATALOG_RADIUS_ARCSEC) -> DataFrame:
    """Every (detection, object) pair within ``radius``; the object's zone replaces the detection's."""
    return match.sphere_join(left.drop("zone"), right, radius)


def curve_inputs(detections: DataFrame) -> DataFrame:
    """Merged detections with only the columns that light curves are made of."""
    used = {"matchid", "filterid", "ra", "dec", "expid", "zone", "dup", *curves.BAND_CURVE_COLUMNS}
    return detections.select(*[c for c in detections.columns if c in used])


def kept_matches(left: DataFrame, right: DataFrame) -> DataFrame:
    """The closest detection per (object zone, exposure, object), all detection columns kept."""
    return match.closest_per_group(matches(left, right), ["zone", "expid", "objID"], ["matchid"])


# Reference SQL ----------------------------------------------------------------

MERGED_BASE_SQL = "WITH " + ",".join([LONG_SOURCES_SQL, BAND_WIDE_SQL, MERGED_SQL])
_DIST = sphere_dist_sql("m.ra", 'm."dec"', "r.ra", 'r."dec"')
MATCHES_SQL = f"""
matches AS (
  SELECT m.* EXCLUDE (zone), r.objID, r.ra AS ref_ra, r."dec" AS ref_dec, r.zone,
         r.gMeanPSFMag, r.rMeanPSFMag, r.iMeanPSFMag, {_DIST} AS dist_arcsec
  FROM merged m JOIN ref_catalog r
    ON r.dup = 0 AND r."dec" BETWEEN m."dec" - 1e0 / 3600 AND m."dec" + 1e0 / 3600
  WHERE {_DIST} < 1
), kept AS (
  SELECT * FROM matches
  QUALIFY row_number() OVER (PARTITION BY zone, expid, objID ORDER BY round(dist_arcsec, 6), matchid) = 1
)"""
_MATCH_COLS = "matchid, expid, filterid, ra, \"dec\", objID, ref_ra, ref_dec, zone, dist_arcsec"

MERGE_RELEASES_SQL = MERGED_BASE_SQL + "\nSELECT * FROM merged"
CROSSMATCH_ALL_SQL = MERGED_BASE_SQL + "," + MATCHES_SQL + f"\nSELECT {_MATCH_COLS} FROM matches"
BEST_PER_EXPOSURE_SQL = MERGED_BASE_SQL + "," + MATCHES_SQL + f"\nSELECT {_MATCH_COLS} FROM kept"
EXPOSURE_DUPLICATES_SQL = MERGED_BASE_SQL + "," + MATCHES_SQL + """
SELECT zone, expid, objID, count(*) AS n_matches, count(DISTINCT matchid) AS n_ids, min(dist_arcsec) AS min_dist_arcsec
FROM matches GROUP BY zone, expid, objID HAVING count(*) >= 2"""
COLUMN_EXTENT_SQL = MERGED_BASE_SQL + """
SELECT min(zone) AS min_zone, max(zone) AS max_zone, ((max(zone) - min(zone)) // 150 + 1)::BIGINT AS n_strips,
       count(*) AS n_rows FROM merged"""

_OWN_MJD = "CASE filterid WHEN 1 THEN mjd_g WHEN 2 THEN mjd_r WHEN 3 THEN mjd_i END"
# Element order of the per-band arrays: time, then id, exposure and position to break ties.
_TIES = '{t} NULLS FIRST, matchid NULLS FIRST, expid NULLS FIRST, ra NULLS FIRST, "dec" NULLS FIRST'
_BAND_LISTS = ",\n".join(
    f"       coalesce(list({f}_{b} ORDER BY {_TIES.format(t=f"mjd_{b}")}) FILTER (WHERE filterid = {n}), []) AS {f}_{b}"
    for n, b in [(1, "g"), (2, "r"), (3, "i")]
    for f in ["mjd", "mag", "magerr", "psfflux", "psffluxerr", "catflags", "expid", "rcID", "fieldID", "xpos", "ypos"]
)
_OBJECT_SQL = f"""
objects AS (
  SELECT objID AS ps1_objid, zone, avg(ra) AS ra, avg("dec") AS "dec",
         stddev_samp(ra) AS ra_stddev, stddev_samp("dec") AS dec_stddev,
         avg(mag_g)::DOUBLE AS mean_mag_g, avg(mag_r)::DOUBLE AS mean_mag_r, avg(mag_i)::DOUBLE AS mean_mag_i,
         count(expid_g) AS nobs_g, count(expid_r) AS nobs_r, count(expid_i) AS nobs_i,
         any_value(gMeanPSFMag) AS ps1_gMeanPSFMag, any_value(rMeanPSFMag) AS ps1_rMeanPSFMag,
         any_value(iMeanPSFMag) AS ps1_iMeanPSFMag,
         list(ra ORDER BY {_TIES.format(t=_OWN_MJD)}) AS ra_detections,
         list("dec" ORDER BY {_TIES.format(t=_OWN_MJD)}) AS dec_detections,
{_BAND_LISTS}
  FROM kept GROUP BY zone, objID
)"""
_STATS_COLS = (
    'ps1_objid, zone, ra, "dec", ra_stddev, dec_stddev, mean_mag_g, mean_mag_r, mean_mag_i, '
    "nobs_g, nobs_r, nobs_i, ps1_gMeanPSFMag, ps1_rMeanPSFMag, ps1_iMeanPSFMag"
)
OBJECT_STATS_SQL = MERGED_BASE_SQL + "," + MATCHES_SQL + "," + _OBJECT_SQL + f"\nSELECT {_STATS_COLS} FROM objects"
BAND_LIGHT_CURVES_SQL = (
    MERGED_BASE_SQL + "," + MATCHES_SQL + "," + _OBJECT_SQL
    + "\nSELECT * EXCLUDE (ra, \"dec\", ra_stddev, dec_stddev, mean_mag_g, mean_mag_r, mean_mag_i, nobs_g, nobs_r,"
    " nobs_i, ps1_gMeanPSFMag, ps1_rMeanPSFMag, ps1_iMeanPSFMag) FROM objects"
)
# The rebuilt table: the object rows with zone recomputed from the mean dec.
REBUILT_SQL = _OBJECT_SQL.replace("objects AS (", "objects0 AS (", 1) + """,
objects AS (SELECT * REPLACE (floor(("dec" + 90) * 60)::BIGINT AS zone) FROM objects0)"""
REBUILD_BAND_LIGHT_CURVES_SQL = MERGED_BASE_SQL + "," + MATCHES_SQL + "," + REBUILT_SQL + "\nSELECT * FROM objects"

_REF_DIST = sphere_dist_sql("m.ra", 'm."dec"', "r.ra", 'r."dec"')
UNMATCHED_DETECTIONS_SQL = MERGED_BASE_SQL + f"""
SELECT matchid, expid, filterid, ra, "dec",
       CASE filterid WHEN 1 THEN mag_g WHEN 2 THEN mag_r WHEN 3 THEN mag_i END AS mag
FROM merged m
WHERE NOT EXISTS (
  SELECT 1 FROM ref_catalog r
  WHERE r.dup = 0 AND r."dec" BETWEEN m."dec" - 1e0 / 3600 AND m."dec" + 1e0 / 3600 AND {_REF_DIST} < 1
)"""
REFERENCE_OBJECTS_WITHOUT_DETECTIONS_SQL = MERGED_BASE_SQL + f"""
SELECT objID, ra, "dec", rMeanPSFMag FROM ref_catalog r
WHERE r.dup = 0 AND NOT EXISTS (
  SELECT 1 FROM merged m
  WHERE m."dec" BETWEEN r."dec" - 1e0 / 3600 AND r."dec" + 1e0 / 3600 AND {_REF_DIST} < 1
)"""
_VAR_DIST = sphere_dist_sql("v.ra", 'v."dec"', "r.ra", 'r."dec"')
CROSSMATCH_NEAREST_SQL = f"""
SELECT v.name, v.ra, v."dec", r.objID, r.ra AS ref_ra, r."dec" AS ref_dec, {_VAR_DIST} AS dist_arcsec
FROM variable_stars v JOIN ref_catalog r
  ON r.dup = 0 AND r."dec" BETWEEN v."dec" - 1e0 / 3600 AND v."dec" + 1e0 / 3600
WHERE {_VAR_DIST} < 1
QUALIFY row_number() OVER (PARTITION BY v.name ORDER BY round({_VAR_DIST}, 6), r.objID) = 1"""
ZONED_VARIABLE_CATALOG_SQL = """
WITH z AS (SELECT *, floor(("dec" + 90) * 60)::BIGINT AS hz, ("dec" + 90) * 60 AS zf FROM variable_stars)
SELECT name, ra, "dec", period, amplitude, vtype, hz AS zone, 0 AS dup FROM z
UNION ALL SELECT name, ra, "dec", period, amplitude, vtype, hz - 1, 1 FROM z WHERE zf - hz < 1e0 / 12
UNION ALL SELECT name, ra, "dec", period, amplitude, vtype, hz + 1, 1 FROM z
  WHERE zf - hz >= 1e0 / 12 AND hz + 1 - zf < 1e0 / 12"""


# jobs ------------------------------------------------------------------------

def merge_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """New band-wide detections and the earlier release's home rows, unioned, with ``zone``.

    Saves the zoned table (with halo copies) by name; returns its home rows.
    """
    return merged(Run(spark, data_dir, "merge_releases"))


def check_release_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-by-column comparison of the new and release detection layouts."""
    run = Run(spark, data_dir, "check_release_schemas")
    t = run.tables
    new = prepare.band_wide(prepare.long_detections(t.sourcedata, t.matchfiles)).drop("psfmag", "psfmagerr")
    release = t.release_detections.drop(*prepare.RELEASE_EXTRAS)
    rows = [(n, a, b, ta, tb, a and b and ta == tb) for n, a, b, ta, tb in prepare.compare_schemas(new, release)]
    schema = T.StructType([
        T.StructField("column_name", T.StringType()), T.StructField("in_new", T.BooleanType()),
        T.StructField("in_release", T.BooleanType()), T.StructField("new_type", T.StringType()),
        T.StructField("release_type", T.StringType()), T.StructField("same_type", T.BooleanType()),
    ])
    return spark.createDataFrame(rows, schema)


RELEASE_OVERLAP_SQL = """
WITH n AS (SELECT expid, count(*) AS n_new, min(mjd) AS mjd_new FROM sourcedata GROUP BY expid),
r AS (SELECT expid, count(*) AS n_release, min(least(mjd_g, mjd_r, mjd_i)) AS mjd_release
      FROM release_detections WHERE dup = 0 GROUP BY expid)
SELECT expid, n_new, n_release, mjd_new, mjd_release FROM n JOIN r USING (expid)
"""


def release_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposures measured both in the new matchfiles and in the earlier release."""
    t = Run(spark, data_dir, "release_overlap").tables
    new = t.sourcedata.groupBy("expid").agg(F.count(F.lit(1)).alias("n_new"), F.min("mjd").alias("mjd_new"))
    old = prepare.drop_halo(t.release_detections).groupBy("expid").agg(
        F.count(F.lit(1)).alias("n_release"), F.min(F.least("mjd_g", "mjd_r", "mjd_i")).alias("mjd_release")
    )
    return new.join(old, "expid", "inner").select("expid", "n_new", "n_release", "mjd_new", "mjd_release")


def zoned_variable_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known variable stars saved as a zoned catalog with halo copies (all rows returned)."""
    run = Run(spark, data_dir, "zoned_variable_catalog")
    return catalog.save_zoned(run.tables.variable_stars, run.table_name(VARIABLE_TABLE), run.path(VARIABLE_TABLE))


def crossmatch_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every merged detection paired with every reference object within 1" on the sphere."""
    run = Run(spark, data_dir, "crossmatch_all")
    left = merged_rows(run).select("matchid", "expid", "filterid", "ra", "dec", "zone")
    return matches(left, reference_objects(run)).select(*MATCH_COLUMNS)


CROSSMATCH_NEAREST_COLUMNS = ["name", "ra", "dec", "objID", "ref_ra", "ref_dec", "dist_arcsec"]


def crossmatch_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each known variable star, the nearest reference object within 1" (ties to smaller objID)."""
    run = Run(spark, data_dir, "crossmatch_nearest")
    right = reference_objects(run).drop("zone")
    best = match.nearest_per_row(run.tables.variable_stars, right, CATALOG_RADIUS_ARCSEC, "objID")
    return best.select(*CROSSMATCH_NEAREST_COLUMNS)


def best_per_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each reference object and exposure, the closest matching detection."""
    run = Run(spark, data_dir, "best_per_exposure")
    left = merged_rows(run).select("matchid", "expid", "filterid", "ra", "dec", "zone")
    return kept_matches(left, reference_objects(run)).select(*MATCH_COLUMNS)


def exposure_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object-exposure groups that matched more than one detection."""
    run = Run(spark, data_dir, "exposure_duplicates")
    left = merged_rows(run).select("matchid", "expid", "filterid", "ra", "dec", "zone")
    m = matches(left, reference_objects(run))
    g = m.groupBy("zone", "expid", "objID").agg(
        F.count(F.lit(1)).alias("n_matches"), F.countDistinct("matchid").alias("n_ids"),
        F.min("dist_arcsec").alias("min_dist_arcsec"),
    )
    return g.where(F.col("n_matches") >= 2)


def object_curves(run: Run) -> DataFrame:
    """Statistics and per-band arrays of every object with a kept detection (one pass)."""
    def build():
        kept = kept_matches(curve_inputs(merged_rows(run)), reference_objects(run, mags=True))
        return run.save("object_curves", curves.object_light_curves(kept))
    return run.once("object_curves", build)


def object_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reference object: mean position and scatter, per-band mean magnitude and count."""
    run = Run(spark, data_dir, "object_stats")
    return object_curves(run).select(*curves.OBJECT_STATS_COLUMNS)


def band_light_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reference object: per-band time-ordered arrays and all detection positions."""
    run = Run(spark, data_dir, "band_light_curves")
    return object_curves(run).select("ps1_objid", "zone", *curves.BAND_CURVE_COLUMNS)


def column_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone range of the merged detections and the number of 150-zone strips covering it."""
    run = Run(spark, data_dir, "column_extent")
    return stats.zone_strips(merged_rows(run), STRIP_ZONES)


# strips ----------------------------------------------------------------------

class StripRebuild:
    """The strip-by-strip rebuild of per-band light curves into ``root``.

    Strips are half-open ranges of 150 reference-object zones starting at the
    smallest zone of the merged detections; the first and last strips also
    take the objects one zone beyond the data, which 1" matches can reach.
    Every object is built in exactly one strip from all of its detections:
    those of its own zone and the halo copies that the saved detections hold
    there.  That table is bucketed by zone, so matches, best matches and light
    curves are made where the detections lie; only reference objects move.

    Strips are the parts of a :class:`~skycurves.sources.parts.PartTable`:
    each has its own output folder, a strip counts as finished once its
    pointer is written, and rebuilding a strip replaces only that strip.
    All unfinished strips are built by one Spark job, or by one job per ``wave`` strips,
    which bounds what a stop can lose.  A job reads only the zones of its strips.
    """

    def __init__(self, run: Run, root: str, wave: int | None = None):
        self.run = run
        self.spark = run.spark
        self.table = PartTable(run.spark, root, "strip")
        self.wave = wave

    def layout(self) -> tuple[int, int]:
        ext = stats.zone_strips(merged(self.run), STRIP_ZONES).first()
        if ext["n_rows"] == 0:
            return 0, 0
        return int(ext["min_zone"]), int(ext["n_strips"])

    def finished(self, k: int) -> bool:
        return self.table.has(k)

    @staticmethod
    def _strip_of(zone_col, min_zone: int, n: int):
        k = F.floor((zone_col - min_zone) / STRIP_ZONES).cast("int")
        return F.least(F.greatest(k, F.lit(0)), F.lit(n - 1))

    def strip_rows(self, strips: list[int], min_zone: int, n: int) -> DataFrame:
        """Statistics and band arrays of the objects of ``strips``, with a ``strip`` column."""
        objects = reference_objects(self.run, mags=True).withColumn("strip", self._strip_of(F.col("zone"), min_zone, n))
        objects = objects.where(F.col("strip").isin(strips)).withColumnRenamed("zone", "_object_zone")
        merged(self.run)
        dets = curve_inputs(catalog.load(self.spark, self.run.table_name(MERGED_TABLE))).drop("dup")
        if len(strips) < n:
            dets = prepare.in_zones(dets, {
                z for k in strips for z in range(min_zone + k * STRIP_ZONES - 1, min_zone + (k + 1) * STRIP_ZONES + 1)})
        near = objects.withColumn("zone", sky.zone("ref_dec")).hint("shuffle_hash")
        pairs = match.sphere_join(dets, near, CATALOG_RADIUS_ARCSEC, on=["zone"])
        pairs = pairs.withColumnRenamed("zone", "_saved_zone").withColumnRenamed("_object_zone", "zone")
        place = ["_saved_zone", "strip"]  # the first names the bucket that holds the rows, so that nothing is shuffled
        kept = match.closest_per_group(pairs, [*place, "zone", "expid", "objID"], ["matchid"])
        return curves.object_light_curves(kept, group_extra=place).drop("_saved_zone")

    def run_strips(self, only: list[int] | None = None) -> list[int]:
        """Build every unfinished strip (or only the given ones); returns the strips built."""
        min_zone, n = self.layout()
        todo = [k for k in (range(n) if only is None else only) if not self.finished(k)]
        size = self.wave or max(len(todo), 1)
        for at in range(0, len(todo), size):
            wave = todo[at:at + size]
            with catalog.joined_by_zone(self.spark):
                self.table.replace(self.strip_rows(wave, min_zone, n), wave)
        return todo

    def combine(self) -> DataFrame:
        """Union the finished strips, recompute zones from mean dec, save zoned with halos (no match: no rows)."""
        min_zone, n = self.layout()
        missing = [k for k in range(n) if not self.finished(k)]
        if missing:
            raise RuntimeError(f"strips not finished: {missing}")
        cols = curves.OBJECT_STATS_COLUMNS + curves.BAND_CURVE_COLUMNS
        union = self.table.read(list(range(n)))
        if union is None:  # nothing matched
            union = self.spark.createDataFrame([], self.strip_rows([0], min_zone, 1).schema)
        table = catalog.save_zoned(union.select(*cols), self.run.table_name(REBUILT_TABLE), self.run.path(REBUILT_TABLE))
        return catalog.home_rows(table).select(*cols)


def rebuilt(run: Run) -> DataFrame:
    """Home rows of the rebuilt, re-zoned per-band light-curve table."""
    def build():
        strips = StripRebuild(run, run.path("strips"))
        strips.run_strips()
        return strips.combine()
    return run.once("rebuilt", build)


def rebuild_band_light_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-band light curves of every reference object, built strip by strip and re-zoned."""
    return rebuilt(Run(spark, data_dir, "rebuild_band_light_curves"))


# detections and objects without partners ------------------------------------

def unmatched_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged detections with no reference object within 1"."""
    run = Run(spark, data_dir, "unmatched_detections")
    left = merged_rows(run).select(
        "matchid", "expid", "filterid", "ra", "dec", curves.own_band_value("mag").alias("mag")
    )
    right = reference_objects(run)
    return match.sphere_has_partner(left, right, CATALOG_RADIUS_ARCSEC, keep=False)


def reference_objects_without_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference objects that no merged detection falls within 1" of."""
    run = Run(spark, data_dir, "reference_objects_without_detections")
    left = prepare.drop_halo(run.tables.ref_catalog).select("objID", "ra", "dec", "rMeanPSFMag")
    right = merged_rows(run).select(F.col("ra").alias("det_ra"), F.col("dec").alias("det_dec"))
    return match.sphere_has_partner(left, right, CATALOG_RADIUS_ARCSEC, ("ra", "dec"), ("det_ra", "det_dec"), keep=False)
