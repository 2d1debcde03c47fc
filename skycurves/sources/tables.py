"""Declared schemas and readers for the survey's raw tables.

Every reader passes an explicit schema, so a scan never infers types and a
change in the files fails loudly instead of silently re-typing a column.
Readers take the folder that holds the tables; they name no fixed location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Photometry columns of one measurement, in file order.
MEASUREMENT_FLOATS = [
    "mag", "magerr", "psfmag", "psfmagerr", "psfflux", "psffluxerr",
    "xpos", "ypos", "chi", "sharp",
]

MATCHFILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("fieldID", T.IntegerType()),
    T.StructField("ccdID", T.IntegerType()),
    T.StructField("quadrantID", T.IntegerType()),
    T.StructField("rcID", T.IntegerType()),
    T.StructField("filterID", T.IntegerType()),
    T.StructField("delivered_at", T.TimestampType()),
])

MEASUREMENTS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("matchid", T.LongType()),
        T.StructField("ra", T.DoubleType()),
        T.StructField("dec", T.DoubleType()),
        T.StructField("mjd", T.DoubleType()),
        T.StructField("expid", T.LongType()),
        T.StructField("programid", T.IntegerType()),
    ]
    + [T.StructField(c, T.FloatType()) for c in MEASUREMENT_FLOATS]
    # Stored as unsigned 16-bit; read widened to int so 32768 stays 32768.
    + [T.StructField("catflags", T.IntegerType())]
)

REF_CATALOG = T.StructType([
    T.StructField("objID", T.LongType()),
    T.StructField("ra", T.DoubleType()),
    T.StructField("dec", T.DoubleType()),
    T.StructField("gMeanPSFMag", T.DoubleType()),
    T.StructField("rMeanPSFMag", T.DoubleType()),
    T.StructField("iMeanPSFMag", T.DoubleType()),
    T.StructField("zone", T.LongType()),
    T.StructField("dup", T.IntegerType()),
])

_BAND_FIELDS = [
    ("mjd", T.DoubleType()), ("mag", T.FloatType()), ("magerr", T.FloatType()),
    ("psfflux", T.FloatType()), ("psffluxerr", T.FloatType()),
    ("catflags", T.ShortType()), ("expid", T.LongType()),
    ("xpos", T.FloatType()), ("ypos", T.FloatType()), ("chi", T.FloatType()),
    ("sharp", T.FloatType()), ("programid", T.IntegerType()),
    ("rcID", T.ShortType()), ("fieldID", T.ShortType()),
]

RELEASE_DETECTIONS = T.StructType(
    [
        T.StructField("matchid", T.LongType()),
        T.StructField("localMatchID", T.LongType()),
        T.StructField("filterid", T.IntegerType()),
        T.StructField("ra", T.DoubleType()),
        T.StructField("dec", T.DoubleType()),
        T.StructField("expid", T.LongType()),
    ]
    + [T.StructField(f"{n}_{b}", t) for b in ("g", "r", "i") for n, t in _BAND_FIELDS]
    + [
        T.StructField("zone", T.LongType()),
        T.StructField("dup", T.IntegerType()),
        T.StructField("psfmag", T.FloatType()),
        T.StructField("psfmagerr", T.FloatType()),
        T.StructField("relphotflags", T.ShortType()),
        T.StructField("sid", T.LongType()),
        T.StructField("snr", T.FloatType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
    ]
)

VARIABLE_STARS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("ra", T.DoubleType()),
    T.StructField("dec", T.DoubleType()),
    T.StructField("period", T.DoubleType()),
    T.StructField("amplitude", T.FloatType()),
    T.StructField("vtype", T.StringType()),
])

CONVERTED_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("converted_at", T.TimestampType()),
    T.StructField("tool_version", T.StringType()),
])

MATCHFILE_BYTES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

SCHEMAS = {
    "matchfile_bytes": MATCHFILE_BYTES,
    "matchfiles": MATCHFILES,
    "sourcedata": MEASUREMENTS,
    "transientdata": MEASUREMENTS,
    "ref_catalog": REF_CATALOG,
    "release_detections": RELEASE_DETECTIONS,
    "variable_stars": VARIABLE_STARS,
    "converted_files": CONVERTED_FILES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    The earlier release keeps the columns and types it is stored with, so that a renamed or
    missing column shows up in the schema check and stops the merge instead of reading as null.
    """
    if name == "release_detections":
        return spark.read.parquet(table_path(data_dir, name))
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the raw tables of one data folder: ``Tables(spark, d).sourcedata``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
