"""The converted detection store: band-wide detections, positions and a manifest.

Layout under one root folder::

    _plans/batch=<id>/          paths planned for a batch (written first)
    detections/batch=<id>/rc=<k>/   band-wide detections, by readout channel
    positions/batch=<id>/       position rows with cell halos
    manifest/                   (path, converted_at, tool_version, batch)

A batch becomes visible only when the manifest records it, and it is recorded
only after both of its tables were committed.  A run that stops anywhere is
finished by the next run: a planned batch whose tables are complete is
recorded, an incomplete one is rewritten in place (overwriting only its own
folders), and only then are new files planned.  Every file is therefore
delivered exactly once however often the job is stopped and restarted.

Sources and transients carry their file in their global id, so the positions
of one batch are final: a later batch never adds rows to an earlier source.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skycurves.operators import prepare
from skycurves.sources import workspace
from skycurves.sources.tables import CONVERTED_FILES

TOOL_VERSION = "skycurves-0.1.0"

_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(), "float": T.FloatType()}
BAND_WIDE = T.StructType([T.StructField(n, _TYPES[t]) for n, t in prepare.band_wide_columns(True)])
POSITIONS = T.StructType([
    T.StructField("matchid", T.LongType()),
    T.StructField("ra", T.DoubleType()),
    T.StructField("dec", T.DoubleType()),
    T.StructField("nrec", T.LongType()),
    T.StructField("zone", T.LongType()),
    T.StructField("subzone", T.LongType()),
    T.StructField("dup", T.IntegerType()),
])
MANIFEST = T.StructType(list(CONVERTED_FILES.fields) + [T.StructField("batch", T.StringType())])


class DetectionStore:
    """Exactly-once conversion of matchfiles into a detection store at ``root``."""

    def __init__(self, spark: SparkSession, root: str, transients: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.transients = transients

    # folders -----------------------------------------------------------------
    def _plan_dir(self, batch: str) -> str:
        return f"{self.root}/_plans/batch={batch}"

    def _det_dir(self, batch: str) -> str:
        return f"{self.root}/detections/batch={batch}"

    def _pos_dir(self, batch: str) -> str:
        return f"{self.root}/positions/batch={batch}"

    def _done(self, folder: str) -> bool:
        return workspace.exists(self.spark, f"{folder}/_SUCCESS")

    # reading -----------------------------------------------------------------
    def manifest(self) -> DataFrame:
        path = f"{self.root}/manifest"
        if not workspace.exists(self.spark, path):
            return self.spark.createDataFrame([], MANIFEST)
        return self.spark.read.schema(MANIFEST).parquet(path)

    def recorded_batches(self) -> list[str]:
        rows = self.manifest().where(F.col("batch").isNotNull()).select("batch").distinct().collect()
        return sorted(r["batch"] for r in rows)

    def detections(self, batches: list[str] | None = None) -> DataFrame:
        """Band-wide detections of recorded (or the given) batches, read with a declared schema."""
        batches = self.recorded_batches() if batches is None else batches
        if not batches:
            return self.spark.createDataFrame([], BAND_WIDE)
        schema = T.StructType(list(BAND_WIDE.fields) + [T.StructField("rc", T.IntegerType())])
        frames = [
            self.spark.read.schema(schema).option("basePath", self._det_dir(b)).parquet(self._det_dir(b))
            for b in batches
        ]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out.select(*BAND_WIDE.fieldNames())

    def positions(self, batches: list[str] | None = None) -> DataFrame:
        batches = self.recorded_batches() if batches is None else batches
        if not batches:
            return self.spark.createDataFrame([], POSITIONS)
        return self.spark.read.schema(POSITIONS).parquet(*[self._pos_dir(b) for b in batches])

    # writing -----------------------------------------------------------------
    def seed_manifest(self, converted: DataFrame) -> None:
        """Start the manifest from an earlier conversion's list (no batch of this store)."""
        rows = converted.select(*CONVERTED_FILES.fieldNames(), F.lit(None).cast("string").alias("batch"))
        rows.write.mode("append").parquet(f"{self.root}/manifest")

    def _write_batch(self, batch: str, sourcedata: DataFrame, transientdata, matchfiles: DataFrame) -> None:
        planned = self.spark.read.parquet(self._plan_dir(batch)).select("path")
        files = matchfiles.join(planned, "path", "left_semi")
        long = prepare.long_detections(sourcedata, files, transientdata if self.transients else None)
        bw = prepare.band_wide(long, keep=["rc"])
        bw.write.mode("overwrite").partitionBy("rc").parquet(self._det_dir(batch))
        written = self.spark.read.schema(
            T.StructType(list(BAND_WIDE.fields) + [T.StructField("rc", T.IntegerType())])
        ).parquet(self._det_dir(batch))
        # Positions from the committed detections, so both tables agree.
        pos = prepare.position_catalog(written.select("matchid", "ra", "dec"))
        pos.write.mode("overwrite").parquet(self._pos_dir(batch))

    def _record(self, batch: str, tool_version: str) -> None:
        planned = self.spark.read.parquet(self._plan_dir(batch)).select("path")
        rows = planned.select(
            "path", F.current_timestamp().alias("converted_at"),
            F.lit(tool_version).alias("tool_version"), F.lit(batch).alias("batch"),
        )
        rows.write.mode("append").parquet(f"{self.root}/manifest")

    def recover(self, sourcedata, transientdata, matchfiles, tool_version: str = TOOL_VERSION) -> list[str]:
        """Finish batches planned by a stopped run; returns the batches recorded now."""
        recorded = set(self.recorded_batches())
        done = []
        for name in workspace.list_dirs(self.spark, f"{self.root}/_plans"):
            batch = name.removeprefix("batch=")
            if batch in recorded or not self._done(self._plan_dir(batch)):
                continue
            if not (self._done(self._det_dir(batch)) and self._done(self._pos_dir(batch))):
                self._write_batch(batch, sourcedata, transientdata, matchfiles)
            self._record(batch, tool_version)
            done.append(batch)
        return done

    def pending(self, matchfiles: DataFrame) -> DataFrame:
        """Delivered files whose exact path the manifest does not list."""
        return matchfiles.join(self.manifest().select("path"), "path", "left_anti")

    def plan(self, matchfiles: DataFrame) -> str | None:
        """Write the list of pending paths as a new batch; None when nothing is pending."""
        pending = self.pending(matchfiles).select("path")
        if pending.limit(1).count() == 0:
            return None
        batch = uuid.uuid4().hex
        pending.write.mode("overwrite").parquet(self._plan_dir(batch))
        return batch

    def convert(
        self, sourcedata: DataFrame, transientdata: DataFrame | None, matchfiles: DataFrame,
        tool_version: str = TOOL_VERSION,
    ) -> list[str]:
        """Recover, then convert every pending file as one new batch; returns batches recorded."""
        done = self.recover(sourcedata, transientdata, matchfiles, tool_version)
        batch = self.plan(matchfiles)
        if batch is not None:
            self._write_batch(batch, sourcedata, transientdata, matchfiles)
            self._record(batch, tool_version)
            done.append(batch)
        return done
