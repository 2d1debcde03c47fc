"""Reading matchfiles from raw bytes.

A matchfile is an HDF5 file with the source and transient measurements of one sky field,
readout channel and band.  Its group ``/matches`` holds both record tables and the header
attributes.  Each task decodes the files it is given; the driver never sees their contents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from skycurves.sources import hdf5
from skycurves.sources.tables import MEASUREMENTS

ATTRIBUTES = ["fieldID", "ccdID", "quadrantID", "rcID", "filterID"]
TABLES = ["sourcedata", "transientdata"]
#: Value of ``table`` in the one row per file that carries no measurement.
HEADER = "header"


def decoded_schema(columns: Sequence[str] | None = None) -> T.StructType:
    """``path``, the header attributes, the measurement columns (all by default) and ``table``."""
    fields = [f for f in MEASUREMENTS.fields if f.name != "path" and (columns is None or f.name in columns)]
    return T.StructType([T.StructField("path", T.StringType()), *(T.StructField(a, T.IntegerType()) for a in ATTRIBUTES),
                         *fields, T.StructField("table", T.StringType())])


def decode(path: str, content: bytes, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The header row of one file, then its measurements; fails if a table or attribute is missing."""
    matches = hdf5.root(content).children()["matches"]
    attributes, tables = matches.integers(), matches.children()
    missing = [a for a in ATTRIBUTES if a not in attributes] + [t for t in TABLES if t not in tables]
    if missing:
        raise ValueError(f"{path}: /matches lacks {', '.join(missing)}")

    def batch(table: str, rows: int, records: np.ndarray | None) -> pa.RecordBatch:
        fixed = {"path": path, "table": table, **{a: attributes[a] for a in ATTRIBUTES}}
        return pa.record_batch([
            pa.array([fixed[f.name]] * rows, f.type) if f.name in fixed
            else pa.nulls(rows, f.type) if records is None
            else pa.array(np.ascontiguousarray(records[f.name])).cast(f.type) for f in schema], schema)

    yield batch(HEADER, 1, None)
    for table in TABLES:
        for records in tables[table].records():
            yield batch(table, len(records), records)


def read_matchfiles(files: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Decode ``files`` (``path``, ``content``), such as Spark's ``binaryFile`` source lists them.

    Returns one row per measurement, repeated ones included, and one row per file with ``table``
    = ``header``.  ``columns`` names the measurement columns to read.
    """
    schema = decoded_schema(columns)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                yield from decode(path.as_py(), content.as_py(), arrow)

    return files.select("path", "content").mapInArrow(run, schema)
