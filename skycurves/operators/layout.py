"""Division of the sky by the number of rows: even strips of zones and cells of limited size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEEPEST = 16


def even_strips(df: DataFrame, strips: int = 16) -> DataFrame:
    """``zone, n_rows, strip``: consecutive zones put into at most ``strips`` strips of nearly equal rows.

    A strip holds at most its even share and one zone more.  Zones are counted exactly; there are at
    most 10,801 of them, whatever the number of rows.
    """
    zones = df.groupBy("zone").agg(F.count(F.lit(1)).alias("n_rows"))
    south = Window.orderBy("zone")
    before = F.sum("n_rows").over(south) - F.col("n_rows")
    share = F.floor(before * strips / F.sum("n_rows").over(south.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return zones.withColumn("_share", share).withColumn("strip", F.dense_rank().over(Window.orderBy("_share")) - 1).drop("_share")


def adaptive_cells(spark: SparkSession, points: DataFrame, most: int = 1000, deepest: int = DEEPEST, step: int = 4) -> DataFrame:
    """Cells that cover the sky and hold at most ``most`` points each, except on the ``deepest`` level.

    A cell of level L is a square of 180 / 2**L degrees in (ra, dec); fuller ones divide into four.
    Points outside [0, 360) and [-90, 90] do not count.  Returns ``level, bin1, bin2, ra_lo, dec_lo,
    count``, empty cells included.  Points are counted once, on the deepest level; coarser counts come
    from finer ones, ``step`` levels at a time.
    """
    side = 180.0 / 2 ** deepest
    inside = points.where((F.col("ra") >= 0) & (F.col("ra") < 360) & F.col("dec").between(-90, 90))
    finest = inside.select(
        F.least(F.floor(F.col("ra") / side), F.lit(2 ** (deepest + 1) - 1)).cast("int").alias("bin1"),
        F.least(F.floor((F.col("dec") + 90.0) / side), F.lit(2 ** deepest - 1)).cast("int").alias("bin2"),
    ).groupBy("bin1", "bin2").count().withColumn("level", F.lit(deepest))
    counts, low = finest, deepest
    found = [finest]
    while low > 0:
        up = min(step, low)
        shifted = [F.struct(F.shiftright("bin1", k).alias("bin1"), F.shiftright("bin2", k).alias("bin2"),
                            F.lit(low - k).alias("level"), "count") for k in range(1, up + 1)]
        found.append(counts.select(F.inline(F.array(*shifted))).groupBy("bin1", "bin2", "level").agg(F.sum("count").alias("count")))
        low -= up
        counts = found[-1].where(F.col("level") == low)
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    divided = every.where((F.col("count") > most) & (F.col("level") < deepest))
    quarters = divided.select(F.inline(F.array(*[
        F.struct((F.col("level") + 1).alias("level"), (F.col("bin1") * 2 + a).alias("bin1"), (F.col("bin2") * 2 + b).alias("bin2"))
        for a in (0, 1) for b in (0, 1)])))
    top = spark.range(2).select(F.lit(0).alias("level"), F.col("id").cast("int").alias("bin1"), F.lit(0).alias("bin2"))
    size = F.lit(180.0) / F.pow(F.lit(2.0), F.col("level"))
    cells = top.unionByName(quarters).join(every, ["level", "bin1", "bin2"], "left")
    return cells.where((F.coalesce("count", F.lit(0)) <= most) | (F.col("level") == deepest)).select(
        "level", "bin1", "bin2", (size * F.col("bin1")).alias("ra_lo"), (size * F.col("bin2") - 90.0).alias("dec_lo"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
