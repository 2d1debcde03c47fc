"""Nearest neighbours at any distance, by descending a tree of occupied sky cells.

Cells are squares in (ra, dec) whose sides halve from level to level.  Each occupied cell keeps one
of its own points and the largest distance that two of its points can have.  The point's distance
from a searcher is an upper bound of the nearest distance, and that distance less the cell's extent a
lower bound for everything in the cell.  A search therefore goes on only into cells whose lower
bound does not exceed the best upper bound, and no cell that it leaves can hold the nearest point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skycurves.functions import sky
from skycurves.operators.match import rounded

#: Levels of the tree; a cell of level L has sides of 180 / 2**L degrees.
LEVELS = (2, 4, 6, 8, 10, 12)
#: Levels up to this one have at most 8,256 cells, small enough to send to every task.
SMALL_LEVEL = 6
#: Room for rounding in distances near 180 degrees, in arcseconds.
SLACK = 0.01


def _extent(lo_ra: str, hi_ra: str, lo_dec: str, hi_dec: str) -> Column:
    """Arcseconds that no distance within the box exceeds: along a meridian, then along a parallel."""
    widest = F.when((F.col(lo_dec) <= 0) & (F.col(hi_dec) >= 0), F.lit(1.0)).otherwise(
        F.greatest(F.cos(F.radians(lo_dec)), F.cos(F.radians(hi_dec))))
    return (F.col(hi_dec) - F.col(lo_dec) + (F.col(hi_ra) - F.col(lo_ra)) * widest) * 3600.0


def _levels(points: DataFrame) -> dict[int, DataFrame]:
    """Occupied cells of each level, from ``(bx, by, p_ra, p_dec)`` on the finest one."""
    box = [F.min("lo_ra").alias("lo_ra"), F.max("hi_ra").alias("hi_ra"), F.min("lo_dec").alias("lo_dec"), F.max("hi_dec").alias("hi_dec"),
           F.min("point").alias("point")]
    cells = points.select("bx", "by", F.col("p_ra").alias("lo_ra"), F.col("p_ra").alias("hi_ra"), F.col("p_dec").alias("lo_dec"),
                          F.col("p_dec").alias("hi_dec"), F.struct("p_ra", "p_dec").alias("point")).groupBy("bx", "by").agg(*box)
    out = {LEVELS[-1]: cells}
    for level, finer in zip(LEVELS[-2::-1], LEVELS[:0:-1]):
        step = finer - level
        cells = cells.withColumns({c: F.shiftright(c, step) for c in ("bx", "by")}).groupBy("bx", "by").agg(*box)
        out[level] = cells
    return out


def nearest_anywhere(
    left: DataFrame, right: DataFrame, left_id: str, right_id: str,
    left_pos: tuple[str, str] = ("ra", "dec"), right_pos: tuple[str, str] = ("ref_ra", "ref_dec"), dist: str = "dist_arcsec",
) -> DataFrame:
    """Every left row with the ``right_id`` of its nearest right row and their distance.

    ``left_id`` is unique.  Distances equal after rounding to 10**-6 arcseconds go to the smaller
    ``right_id``.  Both new columns are null if ``right`` is empty or the left row has no position.
    """
    side = 180.0 / 2 ** LEVELS[-1]
    points = right.select(
        F.col(right_id), F.col(right_pos[0]).alias("p_ra"), F.col(right_pos[1]).alias("p_dec"),
        F.floor(F.col(right_pos[0]) / side).cast("int").alias("bx"), F.floor((F.col(right_pos[1]) + 90.0) / side).cast("int").alias("by"))
    cells = _levels(points)
    search = left.select(F.col(left_id).alias("_id"), F.col(left_pos[0]).alias("_ra"), F.col(left_pos[1]).alias("_dec"),
                         F.lit(0).alias("px"), F.lit(0).alias("py")).where("_ra is not null and _dec is not null")
    for before, level in zip((None, *LEVELS), LEVELS):
        step = 31 if before is None else level - before
        children = cells[level].select(
            F.shiftright("bx", step).alias("px"), F.shiftright("by", step).alias("py"), "bx", "by", "point",
            _extent("lo_ra", "hi_ra", "lo_dec", "hi_dec").alias("extent"))
        children = F.broadcast(children) if level <= SMALL_LEVEL else children
        away = sky.sphere_sep_arcsec("_ra", "_dec", "point.p_ra", "point.p_dec")
        bound = F.min("away").over(Window.partitionBy("_id"))
        search = search.join(children, ["px", "py"]).withColumn("away", away).withColumn("bound", bound).where(
            F.col("away") - F.col("extent") <= F.col("bound") + SLACK
        ).select("_id", "_ra", "_dec", F.col("bx").alias("px"), F.col("by").alias("py"))
    met = search.join(points.withColumnsRenamed({"bx": "px", "by": "py"}), ["px", "py"]).withColumn(
        dist, sky.sphere_sep_arcsec("_ra", "_dec", "p_ra", "p_dec"))
    best = met.groupBy("_id").agg(F.min(F.struct(rounded(dist).alias("d"), F.col(right_id).alias("id"), F.col(dist).alias("exact"))).alias("_best"))
    return left.join(best, left[left_id] == best["_id"], "left").select(
        *[left[c] for c in left.columns], F.col("_best.id").alias(right_id), F.col("_best.exact").alias(dist))
