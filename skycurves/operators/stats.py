"""Release validation statistics: extents, counts, histograms and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skycurves.functions import sky


def extent(df: DataFrame, col: str) -> tuple:
    """(min, max) of a column over finite values, computed in one aggregate."""
    c = F.col(col)
    finite = F.when(~F.isnan(c), c) if dict(df.dtypes)[col] in ("double", "float") else c
    row = df.agg(F.min(finite).alias("lo"), F.max(finite).alias("hi")).first()
    return row["lo"], row["hi"]


def zone_strips(df: DataFrame, width: int = 150, col: str = "zone") -> DataFrame:
    """One row: zone range, number of half-open strips of ``width`` zones, row count."""
    return df.agg(
        F.min(col).alias("min_zone"), F.max(col).alias("max_zone"), F.count(F.lit(1)).alias("n_rows")
    ).select(
        "min_zone", "max_zone",
        (F.floor((F.col("max_zone") - F.col("min_zone")) / width) + 1).cast("bigint").alias("n_strips"),
        "n_rows",
    )


def halo_counts(df: DataFrame, name: str) -> DataFrame:
    """``(table_name, n_rows, n_home, n_halo)`` of a zoned table, in one pass."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("dup") == 0).alias("n_home")
    ).select(
        F.lit(name).alias("table_name"), "n_rows", "n_home",
        (F.col("n_rows") - F.col("n_home")).alias("n_halo"),
    )


def _finite(c: str):
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col)


def histogram2d(
    df: DataFrame,
    x: str,
    y: str,
    nx: int,
    ny: int,
    bounds: tuple[float | None, float | None, float | None, float | None] = (None, None, None, None),
) -> DataFrame:
    """Counts of ``(x, y)`` on an ``nx`` by ``ny`` grid of half-open bins.

    Missing bounds are taken from the data (one aggregate); a value equal to a
    computed maximum goes in the last bin, a zero-width range puts everything
    in bin 0, and rows outside the bounds or with null/NaN coordinates are
    skipped.  Returns only the non-empty bins ``(bin1, bin2, count)``.
    """
    rows = df.where(_finite(x) & _finite(y)).select(F.col(x).alias("_x"), F.col(y).alias("_y"))
    xlo, xhi, ylo, yhi = bounds
    if None in bounds:
        got = rows.agg(F.min("_x"), F.max("_x"), F.min("_y"), F.max("_y")).first()
        if got[0] is None:
            return rows.select(F.lit(0).alias("bin1"), F.lit(0).alias("bin2"), F.lit(0).cast("bigint").alias("count")).limit(0)
        computed_top = (xhi is None, yhi is None)
        xlo = got[0] if xlo is None else xlo
        xhi = got[1] if xhi is None else xhi
        ylo = got[2] if ylo is None else ylo
        yhi = got[3] if yhi is None else yhi
    else:
        computed_top = (False, False)

    def binned(c: str, lo: float, hi: float, n: int, top_inclusive: bool):
        if hi == lo:
            return F.when(F.col(c) == lo, F.lit(0)), F.col(c) == lo
        step = (hi - lo) / n
        b = sky.bin_index(c, lo, step)
        b = F.least(b, F.lit(n - 1)) if top_inclusive else b
        upper = (F.col(c) <= hi) if top_inclusive else (F.col(c) < hi)
        keep = (F.col(c) >= lo) & upper & (b >= 0) & (b < n)
        return b, keep

    bx, kx = binned("_x", xlo, xhi, nx, computed_top[0])
    by, ky = binned("_y", ylo, yhi, ny, computed_top[1])
    return (
        rows.where(kx & ky)
        .select(bx.cast("int").alias("bin1"), by.cast("int").alias("bin2"))
        .groupBy("bin1", "bin2")
        .count()
    )


def dense_grid(
    spark: SparkSession, counts: DataFrame, nx: int, ny: int, x0: float, dx: float, y0: float, dy: float
) -> DataFrame:
    """Every bin of a fixed grid with its lower edges, empty bins counted 0.

    The grid is generated with ``spark.range`` and left-joined to the sparse
    counts, so no driver-side array is built.
    """
    grid = spark.range(nx * ny).select(
        (F.col("id") / ny).cast("int").alias("bin1"), F.pmod(F.col("id"), F.lit(ny)).cast("int").alias("bin2")
    )
    return grid.join(counts, ["bin1", "bin2"], "left").select(
        "bin1", "bin2",
        (F.col("bin1") * dx + x0).alias("ra_lo"), (F.col("bin2") * dy + y0).alias("dec_lo"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def sky_grid_counts(
    spark: SparkSession, points: DataFrame, ra: str = "ra", dec: str = "dec",
    nx: int = 400, ny: int = 120, ra0: float = 0.0, ra1: float = 360.0, dec0: float = -30.0, dec1: float = 90.0,
) -> DataFrame:
    """Density on a fixed sky grid (default 400 x 120 over RA 0..360, dec -30..90), all bins."""
    dx = (ra1 - ra0) / nx
    dy = (dec1 - dec0) / ny
    inside = points.where(
        (F.col(ra) >= ra0) & (F.col(ra) < ra1) & (F.col(dec) >= dec0) & (F.col(dec) < dec1)
    )
    counts = (
        inside.select(
            F.least(sky.bin_index(ra, ra0, dx), F.lit(nx - 1)).alias("bin1"),
            F.least(sky.bin_index(dec, dec0, dy), F.lit(ny - 1)).alias("bin2"),
        )
        .groupBy("bin1", "bin2")
        .count()
    )
    return dense_grid(spark, counts, nx, ny, ra0, dx, dec0, dy)


def approx_distinct_per(df: DataFrame, group: str, col: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count of ``col`` per ``group`` (relative error ``rsd``)."""
    return df.groupBy(group).agg(F.approx_count_distinct(col, rsd).alias("n"))


def approx_quantiles(
    df: DataFrame, group: str, col: str, probs=(0.05, 0.5, 0.95), accuracy: int = 10000
) -> DataFrame:
    """Exact count and approximate percentiles of the non-null values of ``col`` per group."""
    vals = df.where(_finite(col))
    q = F.percentile_approx(col, list(probs), accuracy)
    return vals.groupBy(group).agg(F.count(col).alias("n"), q.alias("_q"))


def exact_medians(df: DataFrame, group: list[str], value: str, accuracy: int = 10_000) -> DataFrame:
    """``group``, count ``n`` and exact ``median`` of the non-null values, for groups of any size.

    A mergeable sketch first brackets the middle of each group within a few parts in ``accuracy``.
    Then the values below the bracket are only counted, and those inside are ranked, so no task holds
    more than that small part of a group.  An even number of values gives the mean of the middle two.
    """
    values = df.where(_finite(value)).select(*group, F.col(value).cast("double").alias("_v"))
    near = 2.0 / accuracy
    bracket = values.groupBy(*group).agg(
        F.count("_v").alias("n"), F.percentile_approx("_v", [0.5 - near, 0.5 + near], accuracy).alias("_b"))
    lo, hi = F.col("_b")[0], F.col("_b")[1]
    inside = values.join(bracket, group).where(F.col("_v") <= hi)
    counted = inside.groupBy(*group, "n", F.when(F.col("_v") >= lo, F.col("_v")).alias("_v")).count()
    upto = F.sum("count").over(Window.partitionBy(*group).orderBy(F.col("_v").asc_nulls_first()))

    def at(rank):
        return F.max(F.when((F.col("_upto") > rank) & (F.col("_upto") - F.col("count") <= rank), F.col("_v")))

    ranked = counted.withColumn("_upto", upto)
    return ranked.groupBy(*group, "n").agg(
        ((at(F.floor((F.col("n") - 1) / 2)) + at(F.floor(F.col("n") / 2))) / 2).alias("median"))
