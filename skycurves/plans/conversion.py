"""Conversion jobs: matchfile rows to band-wide detections and positions, and file checks.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the raw tables,
and returns its result as a DataFrame read back from the run's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycurves.functions import ids
from skycurves.operators import prepare
from skycurves.plans.common import (
    BAND_WIDE_SQL, LONG_SOURCES_SQL, LONG_WITH_TRANSIENTS_SQL, POSITIONS_SQL, Run,
)
from skycurves.sources import matchfile
from skycurves.sources.store import POSITIONS, DetectionStore
from skycurves.sources.tables import MEASUREMENTS

BAND_WIDE_COLUMNS = [n for n, _ in prepare.band_wide_columns(True)]

CONVERT_MATCHFILES_SQL = "WITH " + LONG_SOURCES_SQL + "," + BAND_WIDE_SQL + "\nSELECT * FROM band_wide"
CONVERT_WITH_TRANSIENTS_SQL = "WITH " + LONG_WITH_TRANSIENTS_SQL + "," + BAND_WIDE_SQL + "\nSELECT * FROM band_wide"
CONVERT_POSITIONS_ONLY_SQL = "WITH " + LONG_SOURCES_SQL + "," + POSITIONS_SQL + "\nSELECT * FROM positions"
INCREMENTAL_CONVERT_SQL = (
    "WITH " + LONG_SOURCES_SQL.replace("long AS (", "long0 AS (", 1)
    + ", long AS (SELECT * FROM long0 WHERE path NOT IN (SELECT path FROM converted_files)),"
    + BAND_WIDE_SQL + "\nSELECT * FROM band_wide"
)
NORMALIZE_TYPES_SQL = """
SELECT path, matchid, ra, "dec", mjd, expid, programid,
""" + ",\n".join(
    f"       CASE WHEN NOT isfinite({c}) THEN NULL ELSE {c} END AS {c}"
    for c in ["mag", "magerr", "psfmag", "psfmagerr", "psfflux", "psffluxerr", "xpos", "ypos", "chi", "sharp"]
) + """,
       catflags::INTEGER AS catflags,
       (CASE WHEN catflags >= 32768 THEN catflags::INTEGER - 65536 ELSE catflags::INTEGER END)::SMALLINT AS catflags_wrapped
FROM sourcedata"""


def convert_matchfiles(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Band-wide detections of every delivered matchfile, with global ids.

    Writes detections partitioned by readout channel and the position table
    into the detection store at ``root``, by default a new one; files the store already holds are skipped.
    """
    return Run(spark, data_dir, "convert_matchfiles").store(root=root).detections()


def convert_with_transients(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """As :func:`convert_matchfiles` over sources and transients together."""
    return Run(spark, data_dir, "convert_with_transients").store(True, root).detections()


def read_matchfile_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of every newly arrived binary matchfile, with its header attributes."""
    files = Run(spark, data_dir, "read_matchfile_bytes").tables.matchfile_bytes
    return matchfile.read_matchfiles(files).where(F.col("table") != matchfile.HEADER)


def convert_hdf5_matchfiles(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Convert newly arrived binary matchfiles, sources and transients, into a detection store.

    ``root`` names the store, by default a new one; files that it already holds are not read again.
    """
    run = Run(spark, data_dir, "convert_hdf5_matchfiles")
    store = DetectionStore(spark, root or run.path("store"), transients=True)
    rows = run.save("decoded", matchfile.read_matchfiles(store.pending(run.tables.matchfile_bytes)),
                    matchfile.decoded_schema(), partition_by=["table"])
    sources, transients = (rows.where(F.col("table") == t).select(*MEASUREMENTS.fieldNames()) for t in matchfile.TABLES)
    store.convert(sources, transients, rows.where(F.col("table") == matchfile.HEADER).select("path", *matchfile.ATTRIBUTES))
    return store.detections()


def hdf5_positions_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position table of newly arrived binary matchfiles, reading only id, ra and dec of their records."""
    run = Run(spark, data_dir, "hdf5_positions_only")
    rows = matchfile.read_matchfiles(run.tables.matchfile_bytes, ["matchid", "ra", "dec"]).where(F.col("table") != matchfile.HEADER)
    rc = ids.readout_channel("ccdID", "quadrantID")
    key = ids.checked_global_id("matchid", "fieldID", rc, "filterID", F.col("table") == "transientdata")
    return run.save("positions", prepare.position_catalog(rows.select(key.alias("matchid"), "ra", "dec")), POSITIONS)


def convert_positions_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source position catalog: mean position and count per global id, with cell halos."""
    return Run(spark, data_dir, "convert_positions_only").positions_only()


def normalize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw measurement rows with NaN as null, unsigned flags widened and their wrapped value."""
    run = Run(spark, data_dir, "normalize_types")
    return run.save("normalized", prepare.normalize_types(run.tables.sourcedata))


PENDING_FILES_SQL = """
SELECT path, fieldID, rcID, filterID, delivered_at
FROM matchfiles m
WHERE NOT EXISTS (SELECT 1 FROM converted_files c WHERE c.path = m.path)
"""


def unconverted(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Files whose exact path the manifest does not list."""
    return files.join(manifest.select("path"), "path", "left_anti")


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered matchfiles with no entry in the conversion manifest (exact path match)."""
    t = Run(spark, data_dir, "pending_files").tables
    return unconverted(t.matchfiles, t.converted_files).select(
        "path", "fieldID", "rcID", "filterID", "delivered_at"
    )


def incremental_convert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Convert only files the manifest does not list; returns the rows appended by this run.

    ``root`` names the store, by default a new one.  A new store's manifest starts from ``converted_files``; the batch protocol of
    :class:`~skycurves.sources.store.DetectionStore` makes a rerun after a stop
    deliver each pending file exactly once.
    """
    run = Run(spark, data_dir, "incremental_convert")
    t = run.tables
    store = DetectionStore(spark, root or run.path("store"))
    if store.manifest().isEmpty():
        store.seed_manifest(t.converted_files)
    new = store.convert(t.sourcedata, None, t.matchfiles)
    return store.detections(new)


VALIDATE_MATCHFILE_ATTRIBUTES_SQL = """
WITH r AS (
  SELECT path, 'rc_mismatch' AS rule FROM matchfiles
   WHERE rcID IS NULL OR ccdID IS NULL OR quadrantID IS NULL OR rcID <> 4 * (ccdID - 1) + quadrantID - 1
  UNION ALL SELECT path, 'ccd_range' FROM matchfiles WHERE ccdID IS NULL OR ccdID NOT BETWEEN 1 AND 16
  UNION ALL SELECT path, 'quadrant_range' FROM matchfiles WHERE quadrantID IS NULL OR quadrantID NOT BETWEEN 1 AND 4
  UNION ALL SELECT path, 'filter_range' FROM matchfiles WHERE filterID IS NULL OR filterID NOT BETWEEN 1 AND 3
  UNION ALL SELECT path, 'field_range' FROM matchfiles WHERE fieldID IS NULL OR fieldID NOT BETWEEN 0 AND 9999
)
SELECT DISTINCT path, rule FROM r
"""


def _range_rule(c: str, lo: int, hi: int):
    col = F.col(c)
    return col.isNull() | (col < lo) | (col > hi)


def matchfile_attribute_failures(matchfiles: DataFrame) -> DataFrame:
    """``(path, rule)`` for every header rule a file fails."""
    rc = ids.readout_channel("ccdID", "quadrantID")
    rules = [
        ("rc_mismatch", F.col("rcID").isNull() | rc.isNull() | (F.col("rcID") != rc)),
        ("ccd_range", _range_rule("ccdID", 1, 16)),
        ("quadrant_range", _range_rule("quadrantID", 1, 4)),
        ("filter_range", _range_rule("filterID", 1, 3)),
        ("field_range", _range_rule("fieldID", 0, 9999)),
    ]
    failed = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    return matchfiles.select("path", F.explode(failed).alias("rule")).distinct()


def validate_matchfile_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matchfiles whose header attributes are out of range or disagree, one row per rule."""
    return matchfile_attribute_failures(Run(spark, data_dir, "validate_matchfile_attributes").tables.matchfiles)


CHECK_GLOBAL_ID_RANGE_SQL = """
WITH rows AS (
  SELECT 'source' AS kind, path, matchid FROM sourcedata
  UNION ALL SELECT 'transient', path, matchid FROM transientdata
), j AS (
  SELECT r.kind, r.path, r.matchid, m.fieldID, 4 * (m.ccdID - 1) + m.quadrantID - 1 AS rc, m.filterID
  FROM rows r JOIN matchfiles m ON r.path = m.path
), f AS (
  SELECT kind, path, matchid, 'local_id' AS rule FROM j WHERE matchid IS NULL OR matchid NOT BETWEEN 0 AND 999999
  UNION ALL SELECT kind, path, matchid, 'field' FROM j WHERE fieldID IS NULL OR fieldID NOT BETWEEN 0 AND 9999
  UNION ALL SELECT kind, path, matchid, 'channel' FROM j WHERE rc IS NULL OR rc NOT BETWEEN 0 AND 99
  UNION ALL SELECT kind, path, matchid, 'filter' FROM j WHERE filterID IS NULL OR filterID NOT BETWEEN 0 AND 9
)
SELECT kind, path, matchid, rule, count(*) AS n_rows FROM f GROUP BY ALL
"""


def check_global_id_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects whose local id or file attributes would spill into other id digits."""
    t = Run(spark, data_dir, "check_global_id_range").tables
    rows = t.sourcedata.select(F.lit("source").alias("kind"), "path", "matchid").unionByName(
        t.transientdata.select(F.lit("transient").alias("kind"), "path", "matchid")
    )
    joined = prepare.attach_attributes(rows, t.matchfiles)
    rc = ids.readout_channel("ccdID", "quadrantID")
    bad = ids.id_part_failures("matchid", "fieldID", rc, "filterID")
    return (
        joined.select("kind", "path", "matchid", F.explode(bad).alias("rule"))
        .groupBy("kind", "path", "matchid", "rule")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


FILE_INGEST_REPORT_SQL = """
WITH paths AS (
  SELECT path FROM matchfiles UNION SELECT path FROM sourcedata UNION SELECT path FROM transientdata
), s AS (
  SELECT path, count(*) AS n_rows, count(DISTINCT matchid) AS n_sources, count(DISTINCT expid) AS n_exposures,
         sum(CASE WHEN NOT isfinite(mag) THEN 1 ELSE 0 END) AS n_nan_mag
  FROM sourcedata GROUP BY path
), d AS (
  SELECT path, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM sourcedata) GROUP BY path
), tr AS (
  SELECT path, count(*) AS n FROM transientdata GROUP BY path
)
SELECT p.path, p.path IN (SELECT path FROM matchfiles) AS in_matchfiles,
       coalesce(s.n_rows, 0)::BIGINT AS n_rows, coalesce(s.n_sources, 0)::BIGINT AS n_sources,
       coalesce(s.n_exposures, 0)::BIGINT AS n_exposures,
       (coalesce(s.n_rows, 0) - coalesce(d.n_distinct, 0))::BIGINT AS n_repeated,
       coalesce(s.n_nan_mag, 0)::BIGINT AS n_nan_mag, coalesce(tr.n, 0)::BIGINT AS n_transient_rows
FROM paths p LEFT JOIN s USING (path) LEFT JOIN d USING (path) LEFT JOIN tr USING (path)
"""


def file_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matchfile path: rows, sources, exposures, repeated rows, NaN magnitudes, transients.

    Repeated rows are equal in ``(path, matchid, expid)``, so rows are first
    folded on that narrow key (combined map-side), and the per-path counts are
    taken over the folded rows; no per-path set of whole rows is held.
    """
    t = Run(spark, data_dir, "file_ingest_report").tables
    sd = t.sourcedata
    folded = sd.groupBy("path", "matchid", "expid").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.isnan("mag").cast("int")).alias("_nan")
    )
    per_src = folded.groupBy("path").agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("_n_distinct"),
        F.sum("_nan").alias("n_nan_mag"),
        F.countDistinct("matchid").alias("n_sources"),
        F.countDistinct("expid").alias("n_exposures"),
    )
    tr = t.transientdata.groupBy("path").agg(F.count(F.lit(1)).alias("n_transient_rows"))
    listed = t.matchfiles.select("path", F.lit(True).alias("in_matchfiles"))
    paths = (
        t.matchfiles.select("path").unionByName(per_src.select("path")).unionByName(tr.select("path")).distinct()
    )
    out = paths.join(listed, "path", "left").join(per_src, "path", "left").join(tr, "path", "left")

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return out.select(
        "path",
        F.coalesce(F.col("in_matchfiles"), F.lit(False)).alias("in_matchfiles"),
        z("n_rows").alias("n_rows"), z("n_sources").alias("n_sources"), z("n_exposures").alias("n_exposures"),
        (z("n_rows") - z("_n_distinct")).alias("n_repeated"), z("n_nan_mag").alias("n_nan_mag"),
        z("n_transient_rows").alias("n_transient_rows"),
    )
