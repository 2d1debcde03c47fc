"""Zoned catalogs: halo copies, bucket files and round trip."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from skycurves.sources import catalog


def test_zoned_catalog_keeps_rows_and_bounds_files_per_bucket(spark):
    # 2000 positions over 40 input partitions, one dense zone holding half of them.
    rows = spark.range(2000).select(
        F.col("id").alias("objid"),
        (F.col("id") * 0.137 % 360).alias("ra"),
        F.when(F.col("id") % 2 == 0, F.lit(10.01)).otherwise(F.col("id") * 0.011 - 5.0).alias("dec"),
    ).repartition(40)
    path = tempfile.mkdtemp(prefix="zoned-") + "/t"
    table = catalog.save_zoned(rows, "zoned_test_table", path, buckets=4)
    home = catalog.home_rows(table).select("objid", "ra", "dec")
    assert sorted(home.collect()) == sorted(rows.collect())
    files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    assert 0 < len(files) <= 4 * catalog.ZONE_SPREAD
    halo = table.where(F.col("dup") == 1)
    assert halo.where(F.abs(F.col("zone") - F.floor((F.col("dec") + 90) * 60)) != 1).count() == 0
