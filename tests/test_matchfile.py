"""Binary matchfiles: decoding, conversion into a store, and files that cannot be read."""

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from skycurves.plans import conversion
from skycurves.sources import matchfile
from skycurves.sources.tables import MEASUREMENTS, read_table


def test_decoded_measurements_are_whole(spark, tiny):
    files = read_table(spark, tiny, "matchfile_bytes")
    rows = matchfile.read_matchfiles(files).cache()
    assert rows.where("table = 'header'").count() == files.count()
    data = rows.where("table != 'header'")
    assert data.where("ra < 0 or ra >= 360 or abs(dec) > 90 or mjd not between 58200 and 58930 or matchid is null"
                      " or programid not between 1 and 3 or catflags not between 0 and 65535").count() == 0
    # All measurements of an exposure share their time.
    assert data.groupBy("expid").agg(F.countDistinct("mjd").alias("n")).where("n > 1").count() == 0
    few = matchfile.read_matchfiles(files, ["matchid", "ra", "dec"]).where("table != 'header'")
    assert few.columns == ["path", *matchfile.ATTRIBUTES, "matchid", "ra", "dec", "table"]
    assert few.exceptAll(data.select(few.columns)).count() == 0 and few.count() == data.count() > 0


def test_decoded_values_stand_in_the_file_in_column_order(spark, tiny):
    """Every decoded record, packed again in the order of its columns, is found in the file's bytes."""
    file = read_table(spark, tiny, "matchfile_bytes").limit(1)
    content = bytes(file.first()["content"])
    types = {"long": "<i8", "double": "<f8", "float": "<f4", "integer": "<i4"}
    fields = [(f.name, "<u2" if f.name == "catflags" else types[f.dataType.typeName()]) for f in MEASUREMENTS.fields if f.name != "path"]
    rows = matchfile.read_matchfiles(file).where("table != 'header' and not isnan(mag)").select([n for n, _ in fields]).collect()
    assert len(rows) > 10 and all(np.array([tuple(r)], fields).tobytes() in content for r in rows)


def test_positions_need_three_columns(spark, tiny):
    got = conversion.hdf5_positions_only(spark, tiny).where("dup = 0")
    full = conversion.convert_hdf5_matchfiles(spark, tiny).groupBy("matchid").agg(F.count("*").alias("nrec"))
    assert got.select("matchid", "nrec").exceptAll(full).isEmpty() and got.count() == full.count()


def test_conversions_into_a_kept_store_add_nothing_twice(spark, tiny, tmp_path):
    first = conversion.convert_matchfiles(spark, tiny, str(tmp_path / "all")).count()
    assert conversion.convert_matchfiles(spark, tiny, str(tmp_path / "all")).count() == first > 0
    assert conversion.incremental_convert(spark, tiny, str(tmp_path / "new")).count() > 0
    assert conversion.incremental_convert(spark, tiny, str(tmp_path / "new")).isEmpty()


def test_second_conversion_adds_nothing(spark, tiny, tmp_path):
    root = str(tmp_path / "store")
    n = conversion.convert_hdf5_matchfiles(spark, tiny, root).count()
    assert n == conversion.read_matchfile_bytes(spark, tiny).count()
    assert conversion.convert_hdf5_matchfiles(spark, tiny, root).count() == n


@pytest.mark.parametrize("change", ["substring(content, 1, 3000)", "cast(replace(hex(content), hex('transientdata'), "
                                    "hex('transientdatb')) as string)"])
def test_unreadable_files_fail(spark, tiny, change):
    # Contents cut short or with a renamed table, made up for the test.
    files = read_table(spark, tiny, "matchfile_bytes").limit(1)
    broken = F.expr(change) if change.startswith("sub") else F.unhex(F.expr(change))
    with pytest.raises(PythonException):
        matchfile.read_matchfiles(files.withColumn("content", broken)).collect()
