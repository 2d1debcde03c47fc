"""Relative photometry: one zero point per exposure, from the stars that exposures share.

Every magnitude is modelled as the star's own magnitude plus the exposure's zero
point.  The weighted least-squares solution follows from conjugate gradients over
the exposures.  A star's magnitude is always the weighted mean over its exposures,
so only zero points are unknown.  The detections are stored once, bucketed by
star; each step then joins the exposures' values to them, takes the means star by
star in place, and shuffles no more than sums per exposure.  Pairs of exposures
are never listed, however many stars they share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skycurves.operators.families import connected_components
from skycurves.sources import workspace

EXPOSURE = ["expid", "filterid"]
STAR = ["zone", "objID", "filterid"]


class PhotometryDidNotSettle(RuntimeError):
    """Raised when zero points are still moving after the step limit."""


def _pull(detections: DataFrame, value: str, *more: F.Column) -> DataFrame:
    """Per exposure, the weighted sum of ``value``'s distances from the mean of each star."""
    star = Window.partitionBy(*STAR)
    mean = F.sum(F.col("weight") * F.col(value)).over(star) / F.col("star_weight")
    return detections.withColumn("_off", F.col("weight") * (F.col(value) - mean)).groupBy(*EXPOSURE).agg(
        F.sum("_off").alias("pull"), *more)


def _remaining(state: DataFrame) -> tuple[float, float]:
    """The residual's squared norm, and the largest shift in magnitudes that any exposure still asks for."""
    return tuple(state.agg(F.sum(F.col("r") * F.col("r") / F.col("d")), F.max(F.abs(F.col("r") / F.col("d")))).first())


def shared_stars(detections: DataFrame, folder: str, table: str) -> DataFrame:
    """Save the detections of stars with several exposures as ``table``, bucketed by star."""
    spark = detections.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    star = Window.partitionBy(*STAR)
    rows = detections.repartition(buckets, *STAR).select(
        *STAR, "expid", "mag", "weight", F.sum("weight").over(star).alias("star_weight"),
        F.min("expid").over(star).alias("first_expid"), F.max("expid").over(star).alias("_last"))
    rows.where("first_expid < _last").drop("_last").write.bucketBy(buckets, *STAR).sortBy(*STAR).option(
        "path", f"{folder}/shared_stars").saveAsTable(table)
    return spark.table(table)


def zero_points(detections: DataFrame, folder: str, table: str, tolerance: float = 1e-10, max_steps: int = 1000) -> DataFrame:
    """Zero points ``Z`` minimising the summed ``weight * (mag - Z - M)**2`` over all stars' magnitudes ``M``.

    ``detections`` has ``expid, filterid, zone, objID, mag, weight`` with finite values and positive
    weights, one row per star and exposure; rows without ``expid`` are left out.  Exposures of one band
    linked by shared stars, directly or through others, form a group named by its smallest ``expid``.
    Within a group the zero points add up to 0; an exposure alone has exactly 0.

    Returns ``expid, filterid, group_expid, n_used, zero_point``.  Steps are written to ``folder``, the
    bucketed detections as ``table``.  Ends when no exposure asks for a shift above ``tolerance``
    magnitudes, and raises :class:`PhotometryDidNotSettle` after ``max_steps``.
    """
    detections = detections.where(F.col("expid").isNotNull())
    shared = shared_stars(detections, folder, table)
    own = F.col("weight") * (1 - F.col("weight") / F.col("star_weight"))
    damping = F.greatest(F.sum(own), 1e-12 * F.sum("weight")).alias("d")
    state = workspace.materialize(
        _pull(shared, "mag", damping).select(
            *EXPOSURE, "d", F.lit(0.0).alias("z"), F.col("pull").alias("r"), (F.col("pull") / F.col("d")).alias("p")),
        f"{folder}/step-0")
    norm, shift = _remaining(state)
    step = 0
    while shift is not None and shift > tolerance:
        step += 1
        if step > max_steps:
            raise PhotometryDidNotSettle(f"an exposure still moves by {shift} mag after {max_steps} steps")
        pulled = _pull(shared.join(state.select(*EXPOSURE, "p"), EXPOSURE), "p")
        moved = workspace.materialize(state.join(pulled, EXPOSURE), f"{folder}/step-{step}")
        length = norm / moved.agg(F.sum(F.col("p") * F.col("pull"))).first()[0]
        state = moved.select(*EXPOSURE, "d", (F.col("z") + length * F.col("p")).alias("z"),
                             (F.col("r") - length * F.col("pull")).alias("r"), "p")
        before = norm
        norm, shift = _remaining(state)
        state = state.withColumn("p", F.col("r") / F.col("d") + norm / before * F.col("p"))

    links = shared.select("filterid", "first_expid", "expid").distinct()
    groups = connected_components(links, "first_expid", "expid", by=["filterid"]).select(
        "filterid", F.col("node").alias("expid"), F.col("root").alias("group_expid"))
    solved = workspace.materialize(
        detections.groupBy(*EXPOSURE).agg(F.count(F.lit(1)).alias("n_used"))
        .join(state.select(*EXPOSURE, "z"), EXPOSURE, "left").join(groups, EXPOSURE, "left")
        .select(*EXPOSURE, F.coalesce("group_expid", "expid").alias("group_expid"), "n_used", F.coalesce("z", F.lit(0.0)).alias("z")),
        f"{folder}/solved")
    middle = solved.groupBy("filterid", "group_expid").agg(F.avg("z").alias("middle"))
    return solved.join(middle, ["filterid", "group_expid"]).select(
        *EXPOSURE, "group_expid", "n_used", (F.col("z") - F.col("middle")).alias("zero_point"))
