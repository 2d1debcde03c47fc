"""Identity jobs: self-match pairs, families per cell and over the whole sky, and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycurves.functions import ids, sky
from skycurves.operators import families, match, prepare
from skycurves.plans.common import (
    CELL_FAMILIES_SQL, CELL_PAIRS_SQL, GLOBAL_FAMILIES_SQL, LONG_SOURCES_SQL, PAIRS, POSITIONS_SQL, RESOLVED_SQL,
    SPHERE_FAMILIES_SQL, SPHERE_PAIRS_SQL, Run, sphere_dist_sql,
)

_CELL_BASE = "WITH RECURSIVE " + ",".join([LONG_SOURCES_SQL, POSITIONS_SQL, CELL_PAIRS_SQL])

SELF_MATCH_SQL = _CELL_BASE + "\nSELECT * FROM pairs"
FAMILIES_PER_CELL_SQL = _CELL_BASE + "," + CELL_FAMILIES_SQL + "\nSELECT subzone, id1, id2, ra, \"dec\" FROM cell_members"
RESOLVE_IDENTITIES_SQL = _CELL_BASE + "," + CELL_FAMILIES_SQL + "," + RESOLVED_SQL + "\nSELECT id1, id2 FROM resolved"
FAMILIES_GLOBAL_SQL = _CELL_BASE + "," + GLOBAL_FAMILIES_SQL + "\nSELECT id1, id2 FROM global_families"
FAMILY_SIZE_DISTRIBUTION_SQL = (
    _CELL_BASE + "," + GLOBAL_FAMILIES_SQL
    + "\nSELECT n_members, count(*) AS n_families FROM"
    " (SELECT id1, count(*) AS n_members FROM global_families GROUP BY id1) GROUP BY n_members"
)
CELL_VS_GLOBAL_FAMILIES_SQL = (
    _CELL_BASE + "," + CELL_FAMILIES_SQL + "," + RESOLVED_SQL + "," + GLOBAL_FAMILIES_SQL + """,
cell AS (SELECT id2, count(*) AS n_cell, min(id1) AS cell_primary FROM resolved GROUP BY id2)
SELECT g.id2, coalesce(c.n_cell, 0)::BIGINT AS n_cell, c.cell_primary, g.id1 AS global_primary
FROM global_families g LEFT JOIN cell c ON g.id2 = c.id2
WHERE coalesce(c.n_cell, 0) <> 1 OR c.cell_primary <> g.id1"""
)
CELL_OCCUPANCY_SQL = (
    _CELL_BASE + """,
pc AS (SELECT subzone, count(*) AS n_pairs FROM pairs GROUP BY subzone)
SELECT p.subzone, any_value(p.zone) AS zone, count(*) AS n_rows, count(*) FILTER (WHERE p.dup = 0) AS n_home,
       coalesce(any_value(pc.n_pairs), 0)::BIGINT AS n_pairs
FROM positions p LEFT JOIN pc ON p.subzone = pc.subzone GROUP BY p.subzone"""
)

FAMILY_MERGE_AUDIT_SQL = _CELL_BASE + "," + CELL_FAMILIES_SQL + "," + RESOLVED_SQL + """,
tagged AS (
  SELECT id1, id2, ((id2 % 10000000000000) // 1000000000)::INTEGER AS fieldID,
         ((id2 % 10000000) // 1000000)::INTEGER AS filterid
  FROM resolved
), spans AS (
  SELECT id1, count(*) AS n_members, count(DISTINCT fieldID) AS n_fields, count(DISTINCT filterid) AS n_bands
  FROM tagged GROUP BY id1
), home AS (SELECT matchid, ra, "dec" FROM positions WHERE dup = 0)
SELECT t.id1, t.id2, t.fieldID, t.filterid, s.n_members, s.n_fields, s.n_bands,
       """ + sphere_dist_sql("p.ra", 'p."dec"', "m.ra", 'm."dec"') + """ AS sep_arcsec
FROM tagged t JOIN spans s ON s.id1 = t.id1 JOIN home p ON p.matchid = t.id1 JOIN home m ON m.matchid = t.id2
WHERE s.n_fields > 1 OR s.n_bands > 1"""

_SPHERE_BASE = "WITH RECURSIVE " + ",".join([LONG_SOURCES_SQL, POSITIONS_SQL, SPHERE_PAIRS_SQL])
SELF_MATCH_SPHERE_SQL = _SPHERE_BASE + "\nSELECT * FROM sphere_pairs"
FAMILIES_SPHERE_SQL = _SPHERE_BASE + "," + SPHERE_FAMILIES_SQL + "\nSELECT id1, id2 FROM sphere_families"
SAME_FILE_PAIRS_SQL = _SPHERE_BASE + """,
kept AS (SELECT * FROM sphere_pairs WHERE id1 // 1000000 = id2 // 1000000),
n AS (SELECT matchid, count(*) AS n FROM long GROUP BY matchid),
e AS (SELECT DISTINCT matchid, expid FROM long)
SELECT k.id1, k.id2, k.sep_arcsec, coalesce(n1.n, 0) AS n1, coalesce(n2.n, 0) AS n2,
       (SELECT count(*) FROM e e1 JOIN e e2 ON e1.expid = e2.expid WHERE e1.matchid = k.id1 AND e2.matchid = k.id2)
         AS n_common
FROM kept k LEFT JOIN n n1 ON n1.matchid = k.id1 LEFT JOIN n n2 ON n2.matchid = k.id2"""
CHAIN_LINKED_MEMBERS_SQL = _CELL_BASE + "," + GLOBAL_FAMILIES_SQL + """,
und AS (SELECT DISTINCT id1 AS a, id2 AS b FROM pairs WHERE id1 <> id2),
bfs AS (
  SELECT DISTINCT id1 AS root, id1 AS node, 0 AS hops FROM global_families
  UNION
  SELECT b.root, u.b, b.hops + 1 FROM bfs b JOIN und u ON u.a = b.node WHERE b.hops < 40
), best AS (SELECT root, node, min(hops) AS hops FROM bfs GROUP BY root, node)
SELECT f.id1, f.id2, b.hops::INTEGER AS hops
FROM global_families f JOIN best b ON b.root = f.id1 AND b.node = f.id2
WHERE f.id1 <> f.id2 AND NOT EXISTS (SELECT 1 FROM und u WHERE u.a = f.id1 AND u.b = f.id2)"""


def self_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered pairs of source position rows of one cell closer than 1.5" (flat metric)."""
    return Run(spark, data_dir, "self_match").cell_pairs()


def families_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of each cell's pairs, one row per (cell, member), before ownership."""
    return Run(spark, data_dir, "families_per_cell").cell_members()


def resolve_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved (primary, member) pairs of families kept in the cell holding their centroid."""
    return Run(spark, data_dir, "resolve_identities").resolved_pairs()


def families_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the 1.5" match graph over the whole sky, one row per source."""
    return Run(spark, data_dir, "families_global").global_families()


def self_match_sphere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered pairs of distinct sources within 1.5" on the sphere, each once."""
    return Run(spark, data_dir, "self_match_sphere").sphere_pairs()


def families_sphere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families from sphere matches: seam- and pole-safe connected components."""
    return Run(spark, data_dir, "families_sphere").sphere_families()


def cell_vs_global_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources whose per-cell family assignment differs from the whole-sky one."""
    run = Run(spark, data_dir, "cell_vs_global_families")
    cell = run.resolved_pairs().groupBy("id2").agg(
        F.count(F.lit(1)).alias("n_cell"), F.min("id1").alias("cell_primary")
    )
    glob = run.global_families().select("id2", F.col("id1").alias("global_primary"))
    both = glob.join(cell, "id2", "left").select(
        "id2", F.coalesce(F.col("n_cell"), F.lit(0)).cast("bigint").alias("n_cell"), "cell_primary", "global_primary"
    )
    return both.where((F.col("n_cell") != 1) | (F.col("cell_primary") != F.col("global_primary")))


def chain_linked_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members reaching their primary only through other sources, with the shortest chain length."""
    run = Run(spark, data_dir, "chain_linked_members")
    pairs = run.cell_pairs().select("id1", "id2")
    fam = run.global_families()
    direct = pairs.select("id1", "id2").unionByName(pairs.select(F.col("id2").alias("id1"), F.col("id1").alias("id2")))
    indirect = fam.where(F.col("id1") != F.col("id2")).join(direct, ["id1", "id2"], "left_anti")
    hops = families.shortest_hops(fam, pairs)
    return indirect.join(hops, ["id1", "id2"], "inner").select("id1", "id2", "hops")


def family_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of families by number of member sources."""
    fam = Run(spark, data_dir, "family_size_distribution").global_families()
    sizes = fam.groupBy("id1").agg(F.count(F.lit(1)).alias("n_members"))
    return sizes.groupBy("n_members").agg(F.count(F.lit(1)).alias("n_families"))


def same_file_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sphere pairs of distinct sources from the same matchfile, with detection counts.

    ``n_common`` counts exposures both sources were measured in: the distinct
    (source, exposure) rows of the two sources joined on the exposure.
    """
    run = Run(spark, data_dir, "same_file_pairs")
    pairs = run.sphere_pairs().where(ids.file_prefix("id1") == ids.file_prefix("id2"))
    counts = run.positions_only().where(F.col("dup") == 0).select("matchid", F.col("nrec").alias("n"))
    exposures = run.source_rows("expid").select("matchid", "expid").distinct()
    involved = pairs.select(F.col("id1").alias("matchid")).unionByName(pairs.select(F.col("id2").alias("matchid"))).distinct()
    exp_in = exposures.join(involved, "matchid", "left_semi")
    e1 = exp_in.select(F.col("matchid").alias("id1"), "expid")
    e2 = exp_in.select(F.col("matchid").alias("id2"), "expid")
    common = (
        pairs.select("id1", "id2").join(e1, "id1").join(e2, ["id2", "expid"])
        .groupBy("id1", "id2").agg(F.count(F.lit(1)).alias("n_common"))
    )
    c1 = counts.select(F.col("matchid").alias("id1"), F.col("n").alias("n1"))
    c2 = counts.select(F.col("matchid").alias("id2"), F.col("n").alias("n2"))
    return (
        pairs.join(c1, "id1", "left").join(c2, "id2", "left").join(common, ["id1", "id2"], "left")
        .select(
            "id1", "id2", "sep_arcsec",
            F.coalesce("n1", F.lit(0)).cast("bigint").alias("n1"),
            F.coalesce("n2", F.lit(0)).cast("bigint").alias("n2"),
            F.coalesce("n_common", F.lit(0)).cast("bigint").alias("n_common"),
        )
    )


def cell_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position rows, home rows and match pairs per sky cell."""
    run = Run(spark, data_dir, "cell_occupancy")
    pos = run.positions_only().groupBy("subzone").agg(
        F.first("zone").alias("zone"), F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("dup") == 0).alias("n_home"),
    )
    pairs = run.cell_pairs().groupBy("subzone").agg(F.count(F.lit(1)).alias("n_pairs"))
    return pos.join(pairs, "subzone", "left").select(
        "subzone", "zone", "n_rows", "n_home", F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs")
    )


def greedy_reference_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier one-pass family assignment per cell, with ownership, as resolved pairs.

    Pairs of a cell are taken in ``(id1, id2)`` order.  Unlike
    :func:`resolve_identities` it never merges two families, so chains can
    split; comparing both shows which published pairs the old pass got wrong.
    """
    run = Run(spark, data_dir, "greedy_reference_families")
    members = families.greedy_families(run.cell_pairs(), members=run.cell_members())
    owned = families.owned_families(members)
    return run.save("greedy_pairs", owned, PAIRS)


def family_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of resolved families that span more than one field or band, with their offsets.

    One row per member of every family whose members come from at least two
    fields or two bands: primary, member, the member's field and band, the
    family's numbers of members, fields and bands, and the member's
    great-circle separation from the primary's mean position in arcseconds.
    Merges across fields and bands are where a wrong link can join two stars,
    so large separations here are the ones to review.  All counts combine
    map-side; the positions are joined on the ids.
    """
    run = Run(spark, data_dir, "family_merge_audit")
    tagged = run.resolved_pairs().select(
        "id1", "id2", ids.field_of("id2").alias("fieldID"), ids.filter_of("id2").alias("filterid")
    )
    spans = tagged.groupBy("id1").agg(
        F.count(F.lit(1)).alias("n_members"),
        F.countDistinct("fieldID").alias("n_fields"),
        F.countDistinct("filterid").alias("n_bands"),
    ).where((F.col("n_fields") > 1) | (F.col("n_bands") > 1))
    home = run.positions_only().where(F.col("dup") == 0)
    primary = home.select(F.col("matchid").alias("id1"), F.col("ra").alias("_ra1"), F.col("dec").alias("_dec1"))
    member = home.select(F.col("matchid").alias("id2"), F.col("ra").alias("_ra2"), F.col("dec").alias("_dec2"))
    rows = tagged.join(spans, "id1", "inner").join(primary, "id1", "inner").join(member, "id2", "inner")
    return rows.select(
        "id1", "id2", "fieldID", "filterid", "n_members", "n_fields", "n_bands",
        sky.sphere_sep_arcsec(F.col("_ra1"), F.col("_dec1"), F.col("_ra2"), F.col("_dec2")).alias("sep_arcsec"),
    )


def seam_families(positions: DataFrame, radius_arcsec: float = 1.5) -> DataFrame:
    """Per-cell families with ownership over position rows whose RA cells wrap at 360.

    ``positions`` holds one home row per source (``matchid, ra, dec``); halo
    copies are made with :func:`~skycurves.operators.prepare.with_cell_halo`
    with ``wrap_ra``, so two sources on either side of RA 0 share a cell.
    """
    halo = prepare.with_cell_halo(positions.select("matchid", "ra", "dec"), wrap_ra=True)
    pairs = match.self_match_cells(halo, radius_arcsec)
    return families.owned_families(families.cell_families(pairs, halo), wrap_ra=True)


def cell_seam_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources whose per-cell families change when the RA cells wrap at 360.

    The per-cell match of the published pairs does not wrap RA, so a star seen
    at RA 359.9999 in one file and 0.0001 in another becomes two families.
    One row per source whose set of primaries differs between the plain cells
    and cells that wrap: the source, its primaries without and with the wrap
    (sorted; empty when it has none).  A source sits in at most four cells, so
    each set holds at most four ids.
    """
    run = Run(spark, data_dir, "cell_seam_families")
    plain = run.resolved_pairs()
    home = run.positions_only().where(F.col("dup") == 0)
    wrapped = run.save("seam_pairs", seam_families(home), PAIRS)

    def primaries(pairs: DataFrame, name: str) -> DataFrame:
        return pairs.groupBy(F.col("id2").alias("matchid")).agg(F.sort_array(F.collect_set("id1")).alias(name))

    both = primaries(plain, "plain_primaries").join(primaries(wrapped, "wrapped_primaries"), "matchid", "full_outer")
    empty = F.array().cast("array<bigint>")
    out = both.select(
        "matchid",
        F.coalesce("plain_primaries", empty).alias("plain_primaries"),
        F.coalesce("wrapped_primaries", empty).alias("wrapped_primaries"),
    )
    return out.where(F.col("plain_primaries") != F.col("wrapped_primaries"))
