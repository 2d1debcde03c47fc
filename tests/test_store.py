"""Exactly-once conversion into the detection store, across stops and reruns."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from skycurves.operators import prepare
from skycurves.sources.store import DetectionStore
from skycurves.sources.tables import MATCHFILES, MEASUREMENTS

# Made-up matchfile paths and header attributes for the tests.
FILES = [
    ("/survey/f1/a.matches", 201, 1, 1, 0, 1),
    ("/survey/f1/b.matches", 201, 1, 2, 1, 2),
    ("/survey/f2/c.matches", 700, 8, 4, 31, 2),
]


def _tables(spark, n_files: int):
    when = dt.datetime(2020, 3, 2, tzinfo=dt.timezone.utc)
    files = spark.createDataFrame([(*f, when) for f in FILES[:n_files]], MATCHFILES)
    rows = []
    for k, f in enumerate(FILES):
        for local in range(4):
            for e in range(3):
                rows.append((
                    f[0], local, 10.0 + k + local * 1e-3, 5.0, 58300.0 + e, 100 + e, 1,
                    15.0, 0.01, 15.1, 0.01, 100.0, 1.0, 10.0, 20.0, 0.5, 0.1, 32768 if e == 0 else 0,
                ))
    # A repeated row and a row of a file nobody delivered.
    rows.append(rows[0])
    rows.append(("/survey/unlisted.matches", *rows[1][1:]))
    return spark.createDataFrame(rows, MEASUREMENTS), files


def _expected(sd, files):
    return prepare.band_wide(prepare.long_detections(sd, files))


def test_convert_then_rerun_adds_nothing(spark):
    sd, files = _tables(spark, 2)
    store = DetectionStore(spark, tempfile.mkdtemp(prefix="store-"))
    assert len(store.convert(sd, None, files)) == 1
    assert store.convert(sd, None, files) == []
    got = store.detections()
    assert got.count() == 2 * 12 + 1
    assert got.exceptAll(_expected(sd, files)).count() == 0


def test_stop_between_write_and_record_loses_and_doubles_nothing(spark):
    sd, files2 = _tables(spark, 2)
    _, files3 = _tables(spark, 3)
    store = DetectionStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.convert(sd, None, files2)
    # A run that planned and wrote the third file's batch, then stopped.
    batch = store.plan(files3)
    store._write_batch(batch, sd, None, files3)
    store.convert(sd, None, files3)
    got = store.detections()
    want = _expected(sd, files3)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert store.manifest().where(F.col("batch").isNotNull()).select("path").distinct().count() == 3


def test_pending_ignores_manifest_extras_and_uses_exact_paths(spark):
    sd, files = _tables(spark, 3)
    store = DetectionStore(spark, tempfile.mkdtemp(prefix="store-"))
    when = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    seed = spark.createDataFrame(
        [(FILES[0][0], when, "v1 "), (FILES[0][0], when, "v1"), (FILES[1][0] + " ", when, "v1"), ("/gone", when, "v0")],
        "path string, converted_at timestamp, tool_version string",
    )
    store.seed_manifest(seed)
    assert sorted(r["path"] for r in store.pending(files).collect()) == [FILES[1][0], FILES[2][0]]


def test_part_with_emptied_pointer_counts_as_unwritten(spark, tmp_path):
    from skycurves.sources import workspace
    from skycurves.sources.parts import PartTable

    table = PartTable(spark, f"{tmp_path}/parts", "part")
    rows = spark.createDataFrame([(1, 0), (2, 1)], "value int, part int")
    table.replace(rows, [0, 1, 2])
    assert [table.has(k) for k in (0, 1, 2, 3)] == [True, True, True, False]
    table.replace(rows.where("part = 1"), [1])
    assert table.read().count() == 2
    workspace.write_text(spark, table._pointer(1), "")
    assert not table.has(1) and sorted(table.parts()) == [0, 2]


def test_renamed_release_column_is_reported_and_stops_the_merge(spark, tiny, tmp_path):
    import os

    import pytest

    from skycurves.plans import rebuild

    for name in ("matchfiles", "sourcedata", "transientdata"):
        os.symlink(f"{tiny}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    release = spark.read.parquet(f"{tiny}/release_detections.parquet").withColumnRenamed("mag_g", "magnitude_g")
    release.write.parquet(f"{tmp_path}/release_detections.parquet")
    report = {r.column_name: (r.in_new, r.in_release) for r in rebuild.check_release_schemas(spark, str(tmp_path)).collect()}
    assert (report["mag_g"], report["magnitude_g"]) == ((True, False), (False, True))
    with pytest.raises(ValueError, match="magnitude_g"):
        rebuild.merge_releases(spark, str(tmp_path))
