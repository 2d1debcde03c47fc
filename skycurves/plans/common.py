"""Shared steps of the end-to-end jobs.

Each step writes its table into the run folder and returns it read back with
a declared schema, so later steps start from storage rather than from a long
plan, and a lost executor only recomputes the current step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skycurves.operators import families, match, prepare
from skycurves.sources import workspace
from skycurves.sources.store import POSITIONS, DetectionStore
from skycurves.sources.tables import Tables

SELF_RADIUS_ARCSEC = 1.5
CATALOG_RADIUS_ARCSEC = 1.0

PAIRS = T.StructType([T.StructField("id1", T.LongType()), T.StructField("id2", T.LongType())])
CELL_PAIRS = T.StructType([
    T.StructField("zone", T.LongType()), T.StructField("subzone", T.LongType()),
    T.StructField("id1", T.LongType()), T.StructField("ra1", T.DoubleType()), T.StructField("dec1", T.DoubleType()),
    T.StructField("id2", T.LongType()), T.StructField("ra2", T.DoubleType()), T.StructField("dec2", T.DoubleType()),
])
SPHERE_PAIRS = T.StructType([
    T.StructField("id1", T.LongType()), T.StructField("id2", T.LongType()), T.StructField("sep_arcsec", T.DoubleType()),
])


class Run:
    """One run of a job: its raw tables and its own output folder."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str):
        self.spark = spark
        self.tables = Tables(spark, data_dir)
        self.dir = workspace.new_run_dir(spark, name)
        self._cache: dict[str, DataFrame] = {}

    def path(self, step: str) -> str:
        return f"{self.dir}/{step}"

    def table_name(self, name: str) -> str:
        """The catalog name of this run's table ``name``; runs never replace each other's tables."""
        return f"{name}_{self.dir.rsplit('-', 1)[-1]}"

    def save(self, step: str, df: DataFrame, schema: T.StructType | None = None, partition_by=None) -> DataFrame:
        """Write ``df`` as this run's table ``step`` and read it back (declared schema if given)."""
        out = self.path(step)
        workspace.write_parquet(df, out, partition_by=partition_by)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        back = reader.parquet(out)
        return back.select(*df.columns) if schema is None else back

    def once(self, key: str, make) -> DataFrame:
        if key not in self._cache:
            self._cache[key] = make()
        return self._cache[key]

    # conversion ------------------------------------------------------------
    def store(self, transients: bool = False, root: str | None = None) -> DetectionStore:
        """The detection store with every delivered file, at ``root`` or in this run's folder."""
        key = f"store:{transients}"
        if key not in self._cache:
            t = self.tables
            store = DetectionStore(self.spark, root or self.path("store_t" if transients else "store"), transients)
            store.convert(t.sourcedata, t.transientdata if transients else None, t.matchfiles)
            self._cache[key] = store
        return self._cache[key]

    def band_wide(self, transients: bool = False) -> DataFrame:
        return self.store(transients).detections()

    def long(self, transients: bool = False) -> DataFrame:
        from skycurves.operators.curves import long_from_band_wide

        return long_from_band_wide(self.band_wide(transients))

    def positions(self, transients: bool = False) -> DataFrame:
        """Position rows with cell halos, as the conversion wrote them."""
        return self.store(transients).positions()

    def source_rows(self, *cols: str, transients: bool = False) -> DataFrame:
        """Raw measurement columns with the packed global ``matchid`` and ``filterid``.

        Reads only ``path``, ``matchid`` and the requested columns; float NaN
        becomes null.  Rows of unlisted files are dropped.
        """
        t = self.tables
        rows = t.sourcedata.select("path", "matchid", *cols).withColumn("_t", F.lit(False))
        if transients:
            rows = rows.unionByName(t.transientdata.select("path", "matchid", *cols).withColumn("_t", F.lit(True)))
        return self._identified(rows, cols)

    def transient_rows(self, *cols: str) -> DataFrame:
        """:meth:`source_rows` of the transients alone."""
        rows = self.tables.transientdata.select("path", "matchid", *cols).withColumn("_t", F.lit(True))
        return self._identified(rows, cols)

    def _identified(self, rows: DataFrame, cols: tuple[str, ...]) -> DataFrame:
        from skycurves.functions import ids
        from skycurves.sources.tables import MEASUREMENT_FLOATS

        joined = rows.join(self.tables.matchfiles.select("path", "fieldID", "ccdID", "quadrantID", "filterID"), "path", "inner")
        rc = ids.readout_channel("ccdID", "quadrantID")
        gid = ids.checked_global_id("matchid", "fieldID", rc, "filterID", F.col("_t"))
        return joined.select(
            gid.alias("matchid"), F.col("filterID").alias("filterid"),
            *[prepare.nan_to_null(c).alias(c) if c in MEASUREMENT_FLOATS else F.col(c) for c in cols],
        )

    def positions_only(self) -> DataFrame:
        """Source positions straight from ``(path, matchid, ra, dec)``, no band layout."""
        def build():
            long = self.source_rows("ra", "dec")
            return self.save("positions", prepare.position_catalog(long), POSITIONS)
        return self.once("positions_only", build)

    def source_counts(self, transients: bool = False) -> DataFrame:
        """``matchid, nrec``: detections per source, from the home rows of the position table."""
        pos = self.positions(True) if transients else self.positions_only()
        return prepare.drop_halo(pos).select("matchid", "nrec")

    # identities --------------------------------------------------------------
    def cell_pairs(self, transients: bool = False) -> DataFrame:
        def build():
            pos = self.positions(transients) if transients else self.positions_only()
            pairs = match.self_match_cells(pos, SELF_RADIUS_ARCSEC)
            return self.save(f"cell_pairs_{int(transients)}", pairs, CELL_PAIRS)
        return self.once(f"cell_pairs:{transients}", build)

    def cell_members(self, transients: bool = False) -> DataFrame:
        def build():
            pos = self.positions(transients) if transients else self.positions_only()
            members = families.cell_families(self.cell_pairs(transients), pos)
            return self.save(f"cell_members_{int(transients)}", members)
        return self.once(f"cell_members:{transients}", build)

    def resolved_pairs(self, transients: bool = False) -> DataFrame:
        def build():
            owned = families.owned_families(self.cell_members(transients))
            return self.save(f"resolved_pairs_{int(transients)}", owned, PAIRS)
        return self.once(f"resolved:{transients}", build)

    def global_families(self) -> DataFrame:
        def build():
            fam = families.global_families(self.cell_pairs().select("id1", "id2"))
            return self.save("global_families", fam, PAIRS)
        return self.once("global", build)

    def sphere_pairs(self) -> DataFrame:
        def build():
            home = prepare.drop_halo(self.positions_only())
            pairs = match.self_match_sphere(home, SELF_RADIUS_ARCSEC)
            return self.save("sphere_pairs", pairs, SPHERE_PAIRS)
        return self.once("sphere_pairs", build)

    def sphere_families(self) -> DataFrame:
        def build():
            home = prepare.drop_halo(self.positions_only()).select(
                F.col("matchid").alias("id1"), F.col("matchid").alias("id2")
            )
            edges = self.sphere_pairs().select("id1", "id2").unionByName(home)
            fam = families.global_families(edges)
            return self.save("sphere_families", fam, PAIRS)
        return self.once("sphere_families", build)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests to check
# the jobs.  The pieces are common table expressions that the jobs' own
# statements chain together.

_FLOATS_SQL = ",\n".join(
    f"         CASE WHEN NOT isfinite(s.{c}) THEN NULL ELSE s.{c} END AS {c}"
    for c in ["mag", "magerr", "psfmag", "psfmagerr", "psfflux", "psffluxerr", "xpos", "ypos", "chi", "sharp"]
)

_LONG_PART_SQL = """
  SELECT {prefix} + m.fieldID::BIGINT * 1000000000 + (4 * (m.ccdID - 1) + m.quadrantID - 1)::BIGINT * 10000000
         + m.filterID::BIGINT * 1000000 + s.matchid AS matchid,
         s.path, s.matchid AS localMatchID, m.filterID AS filterid, 4 * (m.ccdID - 1) + m.quadrantID - 1 AS rc,
         m.rcID, m.fieldID, s.ra, s."dec", s.mjd, s.expid, s.programid,
{floats},
         s.catflags::INTEGER AS catflags
  FROM {table} s JOIN matchfiles m ON s.path = m.path"""

# Source detections in long form with global ids, NaN as null.
LONG_SOURCES_SQL = "long AS (" + _LONG_PART_SQL.format(
    prefix="10000000000000", floats=_FLOATS_SQL, table="sourcedata") + "\n)"
# Sources and transients (transient ids lead with 0).
LONG_WITH_TRANSIENTS_SQL = "long AS (" + _LONG_PART_SQL.format(
    prefix="10000000000000", floats=_FLOATS_SQL, table="sourcedata") + "\n  UNION ALL" + _LONG_PART_SQL.format(
    prefix="0", floats=_FLOATS_SQL, table="transientdata") + "\n)"

# Mean positions per global id with zone and RA-cell halo copies (needs `long`).
POSITIONS_SQL = """
pos0 AS (
  SELECT matchid, avg(ra) AS ra, avg("dec") AS "dec", count(*) AS nrec FROM long GROUP BY matchid
), pos1 AS (
  SELECT *, floor(("dec" + 90) * 60)::BIGINT AS hz, ("dec" + 90) * 60 AS zf FROM pos0
), pos2 AS (
  SELECT matchid, ra, "dec", nrec, hz AS zone, 0 AS dup FROM pos1
  UNION ALL SELECT matchid, ra, "dec", nrec, hz - 1, 1 FROM pos1 WHERE zf - hz < 1e0 / 12
  UNION ALL SELECT matchid, ra, "dec", nrec, hz + 1, 1 FROM pos1 WHERE zf - hz >= 1e0 / 12 AND hz + 1 - zf < 1e0 / 12
), pos3 AS (
  SELECT *, zone * 1000 + floor(ra)::BIGINT AS hs FROM pos2
), positions AS (
  SELECT matchid, ra, "dec", nrec, zone, hs AS subzone, dup FROM pos3
  UNION ALL SELECT matchid, ra, "dec", nrec, zone, hs - 1, 1 FROM pos3 WHERE ra - floor(ra) < 10e0 / 3600
  UNION ALL SELECT matchid, ra, "dec", nrec, zone, hs + 1, 1 FROM pos3
    WHERE ra - floor(ra) >= 10e0 / 3600 AND floor(ra) + 1 - ra < 10e0 / 3600
)"""

# Ordered flat-metric pairs of one cell closer than 1.5" (needs `positions`).
CELL_PAIRS_SQL = """
pairs AS (
  SELECT a.zone, a.subzone, a.matchid AS id1, a.ra AS ra1, a."dec" AS dec1,
         b.matchid AS id2, b.ra AS ra2, b."dec" AS dec2
  FROM positions a JOIN positions b ON a.subzone = b.subzone
  WHERE (a.ra - b.ra) * (a.ra - b.ra) + (a."dec" - b."dec") * (a."dec" - b."dec") < (1.5e0 / 3600) * (1.5e0 / 3600)
)"""

# Per-cell connected components by transitive closure, smallest id as primary.
CELL_FAMILIES_SQL = """
cell_edges AS (
  SELECT DISTINCT subzone, id1 AS a, id2 AS b FROM pairs
), cell_reach AS (
  SELECT subzone, a AS src, b AS dst FROM cell_edges
  UNION
  SELECT r.subzone, r.src, e.b FROM cell_reach r JOIN cell_edges e ON r.subzone = e.subzone AND r.dst = e.a
), cell_members AS (
  SELECT c.subzone, min(c.src) AS id1, c.dst AS id2, any_value(p.ra) AS ra, any_value(p."dec") AS "dec"
  FROM cell_reach c JOIN positions p ON p.subzone = c.subzone AND p.matchid = c.dst
  GROUP BY c.subzone, c.dst
)"""

# Families kept in the cell of their centroid, as distinct (primary, member).
RESOLVED_SQL = """
centroids AS (
  SELECT subzone, id1, avg(ra) AS mra, avg("dec") AS mdec FROM cell_members GROUP BY subzone, id1
), resolved AS (
  SELECT DISTINCT m.id1, m.id2 FROM cell_members m JOIN centroids c ON m.subzone = c.subzone AND m.id1 = c.id1
  WHERE floor((c.mdec + 90) * 60)::BIGINT * 1000 + floor(c.mra)::BIGINT = c.subzone
)"""

# Whole-graph components of the cell pairs, one row per source.
GLOBAL_FAMILIES_SQL = """
g_edges AS (
  SELECT DISTINCT id1 AS a, id2 AS b FROM pairs
), g_reach AS (
  SELECT a AS src, b AS dst FROM g_edges
  UNION
  SELECT r.src, e.b FROM g_reach r JOIN g_edges e ON r.dst = e.a
), global_families AS (
  SELECT min(src) AS id1, dst AS id2 FROM g_reach GROUP BY dst
)"""

_CURVE_ORDER = "ORDER BY " + ", ".join(
    f"d.{c} NULLS FIRST"
    for c in ["mjd", "matchid", "programid", "filterid", "mag", "magerr", "psfmag", "psfmagerr", "psfflux",
              "psffluxerr", "chi", "catflags", "sharp", "xpos", "ypos"]
)
_CURVE_ARRAYS_SQL = ",\n".join(
    f"       list(d.{src} {_CURVE_ORDER}) AS {name}"
    for name, src in [("combined_matchids", "matchid"), ("mjd", "mjd")] + [
        (c, c) for c in ["programid", "filterid", "mag", "magerr", "psfmag", "psfmagerr", "psfflux", "psffluxerr",
                         "chi", "catflags", "sharp", "xpos", "ypos"]
    ]
)
# Light curves of detections tagged by a (id1, id2) relation named `tags`.
CURVES_SELECT_SQL = f"""
SELECT t.id1 AS matchid, avg(d.ra) AS ra, avg(d."dec") AS "dec", count(*) AS nobs_avail,
{_CURVE_ARRAYS_SQL}
FROM long d JOIN tags t ON d.matchid = t.id2
GROUP BY t.id1
"""

_BAND_SQL = ",\n".join(
    f"         CASE WHEN filterid = {num} THEN {src} END::{typ} AS {col}_{band}"
    for num, band in [(1, "g"), (2, "r"), (3, "i")]
    for col, src, typ in [
        ("mjd", "mjd", "DOUBLE"), ("mag", "mag", "FLOAT"), ("magerr", "magerr", "FLOAT"),
        ("psfflux", "psfflux", "FLOAT"), ("psffluxerr", "psffluxerr", "FLOAT"), ("catflags", "catflags", "INTEGER"),
        ("expid", "expid", "BIGINT"), ("xpos", "xpos", "FLOAT"), ("ypos", "ypos", "FLOAT"), ("chi", "chi", "FLOAT"),
        ("sharp", "sharp", "FLOAT"), ("programid", "programid", "INTEGER"), ("rcID", "rcID", "INTEGER"),
        ("fieldID", "fieldID", "INTEGER"),
    ]
)
# Band-wide layout of `long` (needs `long`).
BAND_WIDE_SQL = f"""
band_wide AS (
  SELECT matchid, localMatchID, filterid, ra, "dec", expid, psfmag, psfmagerr,
{_BAND_SQL}
  FROM long
)"""

# New band-wide rows without psf magnitudes plus the release's home rows, with zone.
MERGED_SQL = """
merged AS (
  SELECT * EXCLUDE (psfmag, psfmagerr), floor(("dec" + 90) * 60)::BIGINT AS zone FROM band_wide
  UNION ALL BY NAME
  SELECT * EXCLUDE (zone, dup, psfmag, psfmagerr, relphotflags, sid, snr, x, y, z),
         floor(("dec" + 90) * 60)::BIGINT AS zone
  FROM release_detections WHERE dup = 0
)"""


def sphere_dist_sql(ra1: str, dec1: str, ra2: str, dec2: str) -> str:
    """Great-circle separation in arcseconds (haversine), as DuckDB SQL text."""
    return (
        f"degrees(2 * asin(sqrt(least(1, pow(sin(radians({dec2} - {dec1}) / 2), 2)"
        f" + cos(radians({dec1})) * cos(radians({dec2})) * pow(sin(radians({ra2} - {ra1}) / 2), 2))))) * 3600"
    )

# Sources only, with unordered pairs of distinct sources closer than 1.5" on the sphere (needs `positions`).
SPHERE_PAIRS_SQL = """
home AS (SELECT * FROM positions WHERE dup = 0),
sphere_pairs AS (
  SELECT a.matchid AS id1, b.matchid AS id2, """ + sphere_dist_sql("a.ra", 'a."dec"', "b.ra", 'b."dec"') + """ AS sep_arcsec
  FROM home a JOIN home b
    ON a.matchid < b.matchid AND b."dec" BETWEEN a."dec" - 1.5e0 / 3600 AND a."dec" + 1.5e0 / 3600
  WHERE """ + sphere_dist_sql("a.ra", 'a."dec"', "b.ra", 'b."dec"') + """ < 1.5
)"""

# Components of the sphere pairs, every home source a family of at least itself.
SPHERE_FAMILIES_SQL = """
s_edges AS (
  SELECT id1 AS a, id2 AS b FROM sphere_pairs UNION SELECT id2, id1 FROM sphere_pairs
  UNION SELECT matchid, matchid FROM home
), s_reach AS (
  SELECT a AS src, b AS dst FROM s_edges
  UNION
  SELECT r.src, e.b FROM s_reach r JOIN s_edges e ON r.dst = e.a
), sphere_families AS (
  SELECT min(src) AS id1, dst AS id2 FROM s_reach GROUP BY dst
)"""
