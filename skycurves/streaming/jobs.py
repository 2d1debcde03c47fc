"""Structured Streaming jobs over matchfile rows arriving as Parquet files.

Rows are read from a landing folder as a file stream with a declared schema;
files are taken oldest first, and no file is ever skipped for its age, so a
file delivered weeks late is still read in full.  There is no watermark:
nothing is dropped for lateness.  Each job keeps its progress in its
checkpoint folder and resumes from it after a stop:

* :func:`convert_stream` writes band-wide detections through the file sink,
  whose commit log makes every micro-batch land exactly once;
* :func:`light_curve_stream` merges each micro-batch into the stored light
  curves of the patches of sky that its files cover; a replayed batch skips
  the parts that already hold it;
* :func:`reference_match_stream` matches each micro-batch against a static
  catalog and writes it under its batch id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skycurves.functions import ids
from skycurves.operators import curves, match, prepare
from skycurves.sources.parts import PartTable
from skycurves.sources.store import BAND_WIDE
from skycurves.sources.tables import MEASUREMENTS

NEVER_TOO_OLD = "36500d"


def detection_stream(spark: SparkSession, landing: str, files_per_trigger: int = 256) -> DataFrame:
    """Measurement rows of the Parquet files arriving under ``landing`` (a folder or glob)."""
    return (
        spark.readStream.schema(MEASUREMENTS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", NEVER_TOO_OLD)
        .option("latestFirst", "false")
        .parquet(landing)
    )


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def convert_stream(
    spark: SparkSession, landing: str, matchfiles: DataFrame, sink: str, checkpoint: str,
    files_per_trigger: int = 256,
) -> None:
    """Convert every landed file to band-wide detections, partitioned by readout channel.

    Runs until the files present at start are processed, then stops; a later
    call picks up from the checkpoint.
    """
    rows = detection_stream(spark, landing, files_per_trigger)
    bw = prepare.band_wide(prepare.long_detections(rows, matchfiles), keep=["rc"])
    query = (
        bw.writeStream.format("parquet").option("checkpointLocation", checkpoint)
        .partitionBy("rc").trigger(availableNow=True).start(sink)
    )
    _finish(query)


def converted(spark: SparkSession, sink: str) -> DataFrame:
    """The detections committed by :func:`convert_stream` (read through the sink's log)."""
    schema = T.StructType(list(BAND_WIDE.fields) + [T.StructField("rc", T.IntegerType())])
    return spark.read.schema(schema).parquet(sink).select(*BAND_WIDE.fieldNames())


def _curve_parts(spark: SparkSession, sink: str) -> PartTable:
    return PartTable(spark, f"{sink}/curves", "bucket")


def light_curve_stream(
    spark: SparkSession, landing: str, matchfiles: DataFrame, family_map: DataFrame, sink: str, checkpoint: str,
    files_per_trigger: int = 256, buckets: int = 4096,
) -> None:
    """Keep a stored light-curve table current as rows land.

    ``family_map`` is a static ``(id1, id2)`` table (family, source).  The
    table under ``sink/curves`` is stored in ``buckets`` parts, by field and
    readout channel of the family's id.  A matchfile covers one channel of one
    field, so a micro-batch touches the parts of its own patches of sky only:
    its detections are merged into the light curves stored there, and all
    other parts keep their files.  What a batch costs thus follows the files
    in it and not the length of the history.

    No state store holds measurements, and they are stored once, in the light
    curves.  Every part names the batch that wrote it last, so a batch that is
    replayed after a stop skips the parts that already hold it.
    """
    rows = detection_stream(spark, landing, files_per_trigger)
    long = prepare.long_detections(rows, matchfiles).select(
        "matchid", "filterid", "ra", "dec", "mjd", "programid",
        "mag", "magerr", "psfmag", "psfmagerr", "psfflux", "psffluxerr", "chi", "catflags", "sharp", "xpos", "ypos",
    )
    parts = _curve_parts(spark, sink)

    def bucket(family: str) -> Column:
        return F.pmod(F.xxhash64(ids.channel_prefix(family)), F.lit(buckets)).cast("int")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        files = [r[0] for r in batch.select(ids.file_prefix("matchid")).distinct().collect()]
        members = family_map.where(ids.file_prefix("id2").isin(files))
        touched = [r[0] for r in members.select(bucket("id1")).distinct().collect()]
        label = f"batch-{batch_id}-"
        stored = parts.parts(touched)
        due = sorted(k for k in touched if f"/{label}" not in stored.get(k, ""))
        if not due:
            return
        new = curves.tag(curves.source_pieces(batch), members.where(bucket("id1").isin(due)))
        pieces = new.drop("matchid").withColumnRenamed("_family", "matchid")
        old = parts.read(due)
        if old is not None:
            pieces = pieces.unionByName(old.select(*pieces.columns))
        # A few tasks share each part, so that they are all busy and yet write few files.
        share = -(-4 * int(spark.conf.get("spark.sql.shuffle.partitions")) // len(due))
        dealt = pieces.withColumns({
            "bucket": bucket("matchid"), "_share": F.pmod(F.xxhash64("matchid"), F.lit(share)),
        }).repartition("bucket", "_share")
        parts.replace(curves.merge_pieces(dealt, ["bucket", "_share", "matchid"]).drop("_share"), due, label)

    query = (
        long.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch).trigger(availableNow=True).start()
    )
    _finish(query)


def current_light_curves(spark: SparkSession, sink: str) -> DataFrame:
    """The light-curve table kept by :func:`light_curve_stream`."""
    got = _curve_parts(spark, sink).read()
    if got is None:
        raise ValueError(f"no light curves under {sink} yet")
    return got.select(*curves.CURVE_COLUMNS)


def reference_match_stream(
    spark: SparkSession, landing: str, matchfiles: DataFrame, reference: DataFrame, sink: str, checkpoint: str,
    radius_arcsec: float = 1.0, files_per_trigger: int = 256,
) -> None:
    """Match every landed row to its nearest reference object within the radius.

    ``reference`` is a static ``(objID, ref_ra, ref_dec)`` table.  Rows with no
    object in reach are dropped; repeated rows give repeated matches.
    """
    rows = detection_stream(spark, landing, files_per_trigger)
    long = prepare.long_detections(rows, matchfiles).select("matchid", "expid", "ra", "dec")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        best = match.nearest_per_row(batch, reference, radius_arcsec, "objID")
        best.select("matchid", "expid", "objID", "dist_arcsec").write.mode("overwrite").parquet(
            f"{sink}/batch={batch_id}"
        )

    query = (
        long.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch).trigger(availableNow=True).start()
    )
    _finish(query)


def reference_matches(spark: SparkSession, sink: str) -> DataFrame:
    """All matches written by :func:`reference_match_stream`."""
    return spark.read.parquet(sink).select("matchid", "expid", "objID", "dist_arcsec")
