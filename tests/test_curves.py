"""Light-curve assembly: aligned arrays, null slots, counts."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from skycurves.operators import curves


def _detections(spark, rows):
    cols = ["matchid", "mjd", "mag", "ra", "dec"]
    df = spark.createDataFrame(rows, "matchid bigint, mjd double, mag float, ra double, dec double")
    for name, _ in curves.CURVE_FIELDS:
        if name not in cols:
            df = df.withColumn(name, F.lit(None).cast("float" if name not in ("programid", "filterid", "catflags") else "int"))
    return df


def test_arrays_stay_aligned_with_nulls(spark):
    det = _detections(spark, [(7, 2.0, 15.0, 1.0, 1.0), (7, 1.0, None, 1.0, 1.0)])
    pairs = spark.createDataFrame([(7, 7)], "id1 bigint, id2 bigint")
    row = curves.assemble(curves.tag(det, pairs)).first()
    assert row["mjd"] == [1.0, 2.0]
    assert row["mag"] == [None, 15.0]
    assert row["nobs_avail"] == 2


def test_detection_tagged_once_per_pair(spark):
    det = _detections(spark, [(7, 1.0, 15.0, 1.0, 1.0), (8, 2.0, 16.0, 1.0, 1.0), (8, 2.0, 16.0, 1.0, 1.0)])
    pairs = spark.createDataFrame([(7, 7), (7, 8), (8, 8)], "id1 bigint, id2 bigint")
    got = {r["matchid"]: r for r in curves.assemble(curves.tag(det, pairs)).collect()}
    assert got[7]["nobs_avail"] == 3 and got[7]["combined_matchids"] == [7, 8, 8]
    assert got[8]["nobs_avail"] == 2
    assert sum(r["nobs_avail"] for r in got.values()) == 5


def test_largest_ranks_ties_by_id(spark):
    lc = spark.createDataFrame(
        [(3, 2, [3, 3], [1.0, 2.0]), (1, 2, [1, 2], [5.0, 5.5]), (2, 1, [2], [1.0])],
        "matchid bigint, nobs_avail bigint, combined_matchids array<bigint>, mjd array<double>",
    )
    got = [(r["rank"], r["matchid"], r["n_sources"]) for r in curves.largest(lc, 2).collect()]
    assert got == [(1, 1, 2), (2, 3, 1)]


def test_hot_source_split_equals_plain_join(spark):
    # Source 7 is hot: many detections, some repeated, some with a null magnitude;
    # it heads its own family and is also a member of family 9.
    rows = [(7, float(i % 40), None if i % 11 == 0 else 15.0 + i % 3, 1.0, 1.0) for i in range(300)]
    rows += [(8, 1.0, 16.0, 2.0, 2.0), (8, 1.0, 16.0, 2.0, 2.0), (9, 3.0, None, 3.0, 3.0), (10, 4.0, 17.0, 4.0, 4.0)]
    det = _detections(spark, rows)
    pairs = spark.createDataFrame([(7, 7), (7, 8), (9, 9), (9, 7), (11, 12)], "id1 bigint, id2 bigint")
    counts = det.groupBy("matchid").agg(F.count(F.lit(1)).alias("nrec"))
    plain = curves.tag(det, pairs)
    split = curves.tag(det, pairs, counts, hot_rows=10, split=8)
    assert split.columns == plain.columns
    assert Counter(map(tuple, split.collect())) == Counter(map(tuple, plain.collect()))
    assert curves.assemble(split).orderBy("matchid").collect() == curves.assemble(plain).orderBy("matchid").collect()


def test_reports_from_tagged_match_reports_from_arrays(spark):
    rows = [(7, 2.0, 15.0, 1.0, 1.0), (7, 1.0, None, 1.0, 1.0), (8, 5.0, 16.0, 1.0, 1.0), (9, 1.0, 17.0, 2.0, 2.0)]
    det = _detections(spark, rows).withColumn("filterid", F.when(F.col("mjd") > 1.5, 1).otherwise(2))
    pairs = spark.createDataFrame([(7, 7), (7, 8), (9, 9)], "id1 bigint, id2 bigint")
    tagged = curves.tag(det, pairs)
    lc = curves.assemble(tagged)
    key = ["matchid", "filterid"]
    assert curves.band_summary_tagged(tagged).orderBy(*key).collect() == curves.band_summary(lc).orderBy(*key).collect()
    assert curves.top_by_size(curves.curve_sizes(tagged), 5).collect() == curves.largest(lc, 5).collect()
