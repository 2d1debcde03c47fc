"""Light-curve jobs: tag detections with families and fold them into aligned arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycurves.operators import curves, stats
from skycurves.plans.common import (
    CELL_FAMILIES_SQL, CELL_PAIRS_SQL, CURVES_SELECT_SQL, GLOBAL_FAMILIES_SQL, LONG_SOURCES_SQL,
    LONG_WITH_TRANSIENTS_SQL, POSITIONS_SQL, RESOLVED_SQL, SPHERE_FAMILIES_SQL, SPHERE_PAIRS_SQL, Run,
)
from skycurves.sources import catalog


_CELL_CHAIN = ",".join([POSITIONS_SQL, CELL_PAIRS_SQL, CELL_FAMILIES_SQL, RESOLVED_SQL])

BUILD_LIGHT_CURVES_SQL = (
    "WITH RECURSIVE " + LONG_SOURCES_SQL + "," + _CELL_CHAIN + ", tags AS (SELECT id1, id2 FROM resolved)"
    + CURVES_SELECT_SQL
)
STAR_LIGHT_CURVES_SQL = (
    "WITH RECURSIVE " + LONG_WITH_TRANSIENTS_SQL + "," + _CELL_CHAIN + ", tags AS (SELECT id1, id2 FROM resolved)"
    + CURVES_SELECT_SQL
)
GLOBAL_LIGHT_CURVES_SQL = (
    "WITH RECURSIVE " + LONG_SOURCES_SQL + "," + POSITIONS_SQL + "," + CELL_PAIRS_SQL + "," + GLOBAL_FAMILIES_SQL
    + ", tags AS (SELECT id1, id2 FROM global_families)" + CURVES_SELECT_SQL
)

SPHERE_LIGHT_CURVES_SQL = (
    "WITH RECURSIVE " + LONG_SOURCES_SQL + "," + POSITIONS_SQL + "," + SPHERE_PAIRS_SQL + "," + SPHERE_FAMILIES_SQL
    + ", tags AS (SELECT id1, id2 FROM sphere_families)"
    + CURVES_SELECT_SQL.replace(
        "SELECT t.id1 AS matchid, avg(d.ra) AS ra,",
        "SELECT t.id1 AS matchid, ((any_value(h.ra) + avg((((d.ra - h.ra + 180) % 360 + 360) % 360) - 180))"
        " % 360 + 360) % 360 AS ra,",
    ).replace("JOIN tags t ON d.matchid = t.id2", "JOIN tags t ON d.matchid = t.id2 JOIN home h ON h.matchid = t.id1")
)
_BUILD_CURVES_CTE = (
    "WITH RECURSIVE " + LONG_SOURCES_SQL + "," + _CELL_CHAIN + ", tags AS (SELECT id1, id2 FROM resolved)"
    + ", curves AS (" + CURVES_SELECT_SQL + ")"
)
LARGEST_LIGHT_CURVES_SQL = _BUILD_CURVES_CTE + """
SELECT (row_number() OVER (ORDER BY nobs_avail DESC, matchid))::INTEGER AS rank, matchid, nobs_avail,
       len(list_distinct(combined_matchids))::BIGINT AS n_sources, list_max(mjd) - list_min(mjd) AS mjd_span
FROM curves ORDER BY nobs_avail DESC, matchid LIMIT 20"""
FAMILY_BAND_SUMMARY_SQL = (
    "WITH RECURSIVE " + LONG_SOURCES_SQL + "," + _CELL_CHAIN + """
SELECT t.id1 AS matchid, d.filterid, count(*) AS nobs, count(d.mag) AS n_mag, avg(d.mag) AS mean_mag,
       count(DISTINCT d.matchid) AS n_sources
FROM long d JOIN resolved t ON d.matchid = t.id2 GROUP BY t.id1, d.filterid"""
)
ZONED_LIGHT_CURVES_SQL = _BUILD_CURVES_CTE + """,
z AS (SELECT *, floor(("dec" + 90) * 60)::BIGINT AS hz, ("dec" + 90) * 60 AS zf FROM curves)
SELECT * EXCLUDE (hz, zf), hz AS zone, 0 AS dup FROM z
UNION ALL SELECT * EXCLUDE (hz, zf), hz - 1, 1 FROM z WHERE zf - hz < 1e0 / 12
UNION ALL SELECT * EXCLUDE (hz, zf), hz + 1, 1 FROM z WHERE zf - hz >= 1e0 / 12 AND hz + 1 - zf < 1e0 / 12"""


def _assembled(run: Run, pairs: DataFrame, transients: bool = False) -> DataFrame:
    return curves.assemble(curves.tag(run.long(transients), pairs, run.source_counts(transients)))


def _curves(run: Run, pairs: DataFrame, step: str, transients: bool = False) -> DataFrame:
    return run.save(step, _assembled(run, pairs, transients))


def build_light_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """One light curve per kept family: detections tagged by the resolved pairs, folded into arrays."""
    run = Run(spark, data_dir, "build_light_curves")
    return _curves(run, run.resolved_pairs(), "light_curves")


def star_light_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions, self-match, per-cell families and light curves over sources and transients."""
    run = Run(spark, data_dir, "star_light_curves")
    return _curves(run, run.resolved_pairs(transients=True), "light_curves", transients=True)


def global_light_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Light curves of whole-sky families: every source detection in exactly one row."""
    run = Run(spark, data_dir, "global_light_curves")
    return _curves(run, run.global_families(), "light_curves")


def sphere_light_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Light curves of sphere-matched families, with an RA mean that is safe at the 0/360 seam.

    The mean RA is taken as offsets from the primary's own mean RA, wrapped into
    (-180, 180], then shifted back into [0, 360).
    """
    run = Run(spark, data_dir, "sphere_light_curves")
    fam = run.sphere_families()
    ref = run.positions_only().where(F.col("dup") == 0).select(
        F.col("matchid").alias("_family"), F.col("ra").alias("_ra0")
    )
    tagged = curves.tag(run.long(), fam, run.source_counts()).join(ref, "_family", "inner")
    return run.save("light_curves", curves.assemble(tagged, ra_mean=curves.seam_safe_ra("_ra0")))


def save_zoned_curves(run: Run) -> DataFrame:
    """Save the light curves as a zoned catalog (bucketed by zone) with halo copies and return it."""
    lc = _assembled(run, run.resolved_pairs())
    return catalog.save_zoned(lc, run.table_name("zoned_light_curves"), run.path("zoned_light_curves"))


def zoned_light_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The light curves saved as a zoned catalog with halo copies."""
    return save_zoned_curves(Run(spark, data_dir, "zoned_light_curves"))


def family_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per light curve and band: observations, usable magnitudes, mean magnitude, sources."""
    run = Run(spark, data_dir, "family_band_summary")
    tagged = curves.tag(run.long(), run.resolved_pairs(), run.source_counts())
    return curves.band_summary_tagged(tagged)


def largest_light_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 light curves with the most observations, ranked (a top-k report)."""
    run = Run(spark, data_dir, "largest_light_curves")
    tagged = curves.tag(run.long(), run.resolved_pairs(), run.source_counts())
    return curves.top_by_size(curves.curve_sizes(tagged), 20)


def approx_sources_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct sources per dec zone of the detections (HyperLogLog++)."""
    run = Run(spark, data_dir, "approx_sources_per_zone")
    rows = run.source_rows("dec").select("matchid", F.floor((F.col("dec") + 90.0) * 60).cast("bigint").alias("zone"))
    return stats.approx_distinct_per(rows, "zone", "matchid", 0.01).select(
        "zone", F.col("n").cast("bigint").alias("n_sources")
    )


def approx_magnitude_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact counts and approximate 5/50/95th magnitude percentiles per band."""
    run = Run(spark, data_dir, "approx_magnitude_quantiles")
    rows = run.source_rows("mag")
    q = stats.approx_quantiles(rows, "filterid", "mag")
    return q.select(
        "filterid", F.col("n").cast("bigint").alias("n"),
        F.col("_q")[0].cast("float").alias("q05"), F.col("_q")[1].cast("float").alias("q50"),
        F.col("_q")[2].cast("float").alias("q95"),
    )
