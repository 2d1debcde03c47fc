"""Positional joins: cell self-match, sphere crossmatch, nearest and best matches.

A distance join has no equality, so a plain join would be a nested loop.  Every
join here first gives both sides grid-cell keys -- one side in its home cell,
the other copied into every cell its search circle touches -- and then joins on
the keys with the exact distance as a residual filter.  Each pair meets in
exactly one cell, the join is a shuffled equi-join that Spark can split when a
cell is hot, and the work per cell stays small because the cells are only a few
radii wide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skycurves.functions import sky

HALO_ARCSEC = 5.0  # the stored dec halo; a cell self-match cannot reach further


def self_match_cells(
    positions: DataFrame,
    radius_arcsec: float = 1.5,
    cell: str = "subzone",
    grid_radii: float = 8.0,
    id_col: str = "matchid",
) -> DataFrame:
    """All ordered pairs of rows of one cell closer than the radius, flat metric.

    Distance is ``dra**2 + ddec**2`` in degrees with no cos(dec) factor and no RA
    wrap.  Self-pairs and both orders are kept, and a pair appears again in
    every halo cell holding both rows.  Inside a cell the rows are gridded in
    squares of ``grid_radii`` radii, so dense cells do not pair every row with
    every other.
    """
    if radius_arcsec > HALO_ARCSEC:
        raise ValueError(f"radius {radius_arcsec}\" is wider than the {HALO_ARCSEC}\" cell halo")
    r = sky.arcsec(radius_arcsec)
    size = grid_radii * r
    base = positions.select(
        F.col("zone"), F.col(cell).alias("cell"), F.col(id_col).alias("id"), "ra", "dec"
    )
    left = base.select(
        "zone", "cell", F.col("id").alias("id1"), F.col("ra").alias("ra1"),
        F.col("dec").alias("dec1"), sky.planar_home_cell("ra", "dec", size).alias("g"),
    ).select("*", F.col("g.bx").alias("bx"), F.col("g.by").alias("by")).drop("g")
    right = base.select(
        "cell", F.col("id").alias("id2"), F.col("ra").alias("ra2"), F.col("dec").alias("dec2"),
        F.explode(sky.planar_cover_cells("ra", "dec", r, size)).alias("g"),
    ).select("*", F.col("g.bx").alias("bx"), F.col("g.by").alias("by")).drop("g")
    pairs = left.join(right, ["cell", "bx", "by"], "inner").where(
        sky.planar_sep2("ra1", "dec1", "ra2", "dec2") < r * r
    )
    return pairs.select(
        "zone", F.col("cell").alias(cell), "id1", "ra1", "dec1", "id2", "ra2", "dec2"
    )


def sphere_join(
    left: DataFrame,
    right: DataFrame,
    radius_arcsec: float,
    left_pos: tuple[str, str] = ("ra", "dec"),
    right_pos: tuple[str, str] = ("ref_ra", "ref_dec"),
    how: str = "inner",
    cell_deg: float | None = None,
    dist_col: str = "dist_arcsec",
    on: list[str] | None = None,
) -> DataFrame:
    """Pairs of rows closer than ``radius_arcsec`` on the sphere, each pair once.

    ``on`` names columns of both sides that must be equal as well (inner joins only).

    ``left`` keeps its home cell and ``right`` is copied to the cells its circle
    covers (RA wraps, the full ring near a pole).  Other column names of the two sides
    must be disjoint.  ``how="left"`` keeps left rows without a partner with a
    null distance.
    """
    r = sky.arcsec(radius_arcsec)
    h = sky.sphere_cell_height_deg(r, cell_deg)
    lra, ldec = left_pos
    rra, rdec = right_pos
    lk = left.select("*", sky.sphere_home_cell(lra, ldec, h).alias("_c")).select(
        "*", F.col("_c.zi").alias("_zi"), F.col("_c.ci").alias("_ci")
    ).drop("_c")
    rk = right.select("*", F.explode(sky.sphere_cover_cells(rra, rdec, r, h)).alias("_c")).select(
        "*", F.col("_c.zi").alias("_zi"), F.col("_c.ci").alias("_ci")
    ).drop("_c")
    dist = sky.sphere_sep_arcsec(F.col(lra), F.col(ldec), F.col(rra), F.col(rdec))
    if how == "inner":
        joined = lk.join(rk, ["_zi", "_ci", *(on or [])], "inner").withColumn(dist_col, dist)
        return joined.where(F.col(dist_col) < radius_arcsec).drop("_zi", "_ci")
    if how == "left":
        cond = (lk["_zi"] == rk["_zi"]) & (lk["_ci"] == rk["_ci"]) & (dist < radius_arcsec)
        joined = lk.join(rk, cond, "left")
        return joined.withColumn(
            dist_col, F.when(rk["_zi"].isNotNull(), dist)
        ).drop("_zi", "_ci")
    raise ValueError(f"unsupported join type {how!r}")


def sphere_has_partner(
    left: DataFrame,
    right: DataFrame,
    radius_arcsec: float,
    left_pos: tuple[str, str] = ("ra", "dec"),
    right_pos: tuple[str, str] = ("ref_ra", "ref_dec"),
    keep: bool = False,
    cell_deg: float | None = None,
) -> DataFrame:
    """Left rows with (``keep=True``) or without any right row within the radius.

    A semi/anti join on the cell keys with the distance as the join condition,
    so every left row -- repeats included -- is kept or dropped once.
    """
    r = sky.arcsec(radius_arcsec)
    h = sky.sphere_cell_height_deg(r, cell_deg)
    lra, ldec = left_pos
    rra, rdec = right_pos
    lk = left.select("*", sky.sphere_home_cell(lra, ldec, h).alias("_c")).select(
        "*", F.col("_c.zi").alias("_zi"), F.col("_c.ci").alias("_ci")
    ).drop("_c")
    rk = right.select(
        F.col(rra).alias("_rra"), F.col(rdec).alias("_rdec"),
        F.explode(sky.sphere_cover_cells(rra, rdec, r, h)).alias("_c"),
    ).select("_rra", "_rdec", F.col("_c.zi").alias("_rzi"), F.col("_c.ci").alias("_rci"))
    cond = (
        (F.col("_zi") == F.col("_rzi"))
        & (F.col("_ci") == F.col("_rci"))
        & (sky.sphere_sep_arcsec(F.col(lra), F.col(ldec), F.col("_rra"), F.col("_rdec")) < radius_arcsec)
    )
    return lk.join(rk, cond, "left_semi" if keep else "left_anti").drop("_zi", "_ci")


def self_match_sphere(
    positions: DataFrame, radius_arcsec: float = 1.5, id_col: str = "matchid",
    cell_deg: float | None = None,
) -> DataFrame:
    """Unordered pairs of distinct sources closer than the radius on the sphere.

    ``id1 < id2`` and each pair appears once, whatever the cell layout.
    """
    pts = positions.select(F.col(id_col).alias("id"), "ra", "dec")
    left = pts.select(F.col("id").alias("id1"), F.col("ra").alias("ra1"), F.col("dec").alias("dec1"))
    right = pts.select(F.col("id").alias("id2"), F.col("ra").alias("ra2"), F.col("dec").alias("dec2"))
    pairs = sphere_join(
        left, right, radius_arcsec, ("ra1", "dec1"), ("ra2", "dec2"),
        cell_deg=cell_deg, dist_col="sep_arcsec",
    )
    return pairs.where(F.col("id1") < F.col("id2")).select("id1", "id2", "sep_arcsec")


def rounded(dist: str = "dist_arcsec", digits: int = 6):
    """Distance rounded to 10**-digits arcsec, the tie-breaking precision."""
    return F.round(F.col(dist), digits)


def closest_per_group(
    matches: DataFrame, group: list[str], order: list[str], dist: str = "dist_arcsec"
) -> DataFrame:
    """One row per group: the smallest rounded distance, then the smallest ``order`` columns.

    Written as an aggregate, so the reduction is combined on the map side before
    any shuffle, instead of sorting every row of a window.  The row itself is the
    last part of what is compared, so it travels once.
    """
    payload = [c for c in matches.columns if c not in group]
    key = F.struct(rounded(dist).alias("_d"), *[F.col(c) for c in order], F.struct(*payload).alias("_p"))
    best = matches.groupBy(*group).agg(F.min(key).alias("_best"))
    return best.select(*group, *[F.col(f"_best._p.{c}").alias(c) for c in payload]).select(*matches.columns)


def nearest_per_row(
    left: DataFrame,
    right: DataFrame,
    radius_arcsec: float,
    right_id: str,
    left_pos: tuple[str, str] = ("ra", "dec"),
    right_pos: tuple[str, str] = ("ref_ra", "ref_dec"),
    cell_deg: float | None = None,
) -> DataFrame:
    """For every left row, its nearest right row within the radius (ties to the smaller id).

    Left rows without a partner are dropped.  Repeated left rows are first
    folded into one row with a multiplicity, matched once, and expanded again,
    so exact repeats give repeated output rows without repeated work.
    """
    left_cols = left.columns
    folded = left.groupBy(*left_cols).agg(F.count(F.lit(1)).alias("_n"))
    pairs = sphere_join(folded, right, radius_arcsec, left_pos, right_pos, cell_deg=cell_deg)
    best = closest_per_group(pairs, left_cols + ["_n"], [right_id])
    return best.withColumn("_rep", F.explode(F.array_repeat(F.lit(1), F.col("_n").cast("int")))).drop(
        "_rep", "_n"
    )


def one_to_one(pairs: DataFrame, within: str, left: str, right: str, folder: str, dist: str = "dist_arcsec") -> DataFrame:
    """The pairs in which each ``left`` and each ``right`` serves once per ``within``, closest pairs first.

    Pairs rank by rounded distance, then ``right``, then ``left``; one is kept unless a better kept pair
    has its left or its right.  Each round keeps the pairs that are the best of both their sides and
    drops those that lose a side to them.  Nearly all pairs are settled by the first round; later ones
    work on the stored rest below ``folder``.
    """
    from skycurves.sources import workspace

    key = [F.col(c) for c in (within, left, right)]
    rest = pairs.groupBy(*key).agg(F.min(dist).alias(dist)).withColumn("_rank", F.struct(rounded(dist), right, left))
    rest = rest.repartition(within)
    by_left, by_right = Window.partitionBy(within, left), Window.partitionBy(within, right)
    kept, rounds = [], 0
    while True:
        best = (F.col("_rank") == F.min("_rank").over(by_left)) & (F.col("_rank") == F.min("_rank").over(by_right))
        judged = rest.withColumn("_kept", best)
        taken = F.max("_kept").over(by_left) | F.max("_kept").over(by_right)
        done = workspace.materialize(judged.withColumn("_taken", taken).where("_kept or not _taken"), f"{folder}/round-{rounds}")
        kept.append(done.where("_kept").select(*key, dist))
        rest = done.where("not _kept").drop("_kept", "_taken")
        rounds += 1
        if rest.isEmpty():
            break
    out = kept[0]
    for more in kept[1:]:
        out = out.unionByName(more)
    return out


def zone_match(left: DataFrame, right: DataFrame, radius_arcsec: float,
               left_pos: tuple[str, str] = ("ra", "dec"), right_pos: tuple[str, str] = ("ref_ra", "ref_dec"),
               dist: str = "dist_arcsec") -> DataFrame:
    """Full outer match of two zoned catalogs that keeps every row in its own zone.

    Both sides carry ``zone`` and ``dup``.  Home rows of one side meet home rows and halo copies of the
    other, so pairs across a zone edge are found once, in the zone of the home row.  The join keys are
    the zone and a cell within it, so catalogs that are bucketed alike need no exchange.
    """
    if radius_arcsec > HALO_ARCSEC:
        raise ValueError(f"radius {radius_arcsec}\" is wider than the {HALO_ARCSEC}\" zone halo")

    def home(df: DataFrame, pos: tuple[str, str]) -> DataFrame:
        n = sky.sphere_ring_cells(F.col("zone"), sky.ZONE_HEIGHT_DEG)
        cell = F.pmod(F.floor(F.col(pos[0]) / (F.lit(360.0) / n)).cast("int"), n)
        return df.where("dup = 0").select("*", cell.alias("_cell")).drop("dup")

    def covering(df: DataFrame, pos: tuple[str, str]) -> DataFrame:
        cells = sky.sphere_cover_cells(pos[0], pos[1], sky.arcsec(radius_arcsec), sky.ZONE_HEIGHT_DEG)
        own = F.transform(F.filter(cells, lambda c: c["zi"] == F.col("zone")), lambda c: c["ci"])
        return df.select("*", F.explode(own).alias("_cell")).drop("dup")

    separation = sky.sphere_sep_arcsec(F.col(left_pos[0]), F.col(left_pos[1]), F.col(right_pos[0]), F.col(right_pos[1]))

    def near(a: DataFrame, b: DataFrame):
        return (a["zone"] == b["zone"]) & (a["_cell"] == b["_cell"]) & (separation < radius_arcsec)

    a, b = home(left, left_pos), covering(right, right_pos).hint("merge")
    met = a.join(b, near(a, b), "left").drop("zone", "_cell").withColumn(
        dist, F.when(F.col(right_pos[0]).isNotNull(), separation))
    c, d = home(right, right_pos), covering(left, left_pos).hint("merge")
    lone = c.join(d, near(c, d), "left_anti").drop("zone", "_cell")
    return met.unionByName(lone, allowMissingColumns=True)


def mutual_nearest(pairs: DataFrame, within: list[str], left: str, right: str, dist: str = "dist_arcsec") -> DataFrame:
    """Pairs in which each side is the other's nearest; equal rounded distances go to the smaller id."""
    ranked = pairs.repartition(*within)
    first = F.min(F.struct(rounded(dist), F.col(right))).over(Window.partitionBy(*within, left))
    second = F.min(F.struct(rounded(dist), F.col(left))).over(Window.partitionBy(*within, right))
    both = ranked.withColumn("_theirs", first[right]).withColumn("_ours", second[left])
    return both.where((F.col("_theirs") == F.col(right)) & (F.col("_ours") == F.col(left))).drop("_theirs", "_ours")
