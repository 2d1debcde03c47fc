"""Tables whose parts are replaced one at a time, with a pointer per part.

A part is a value of one integer column (a strip, a hash bucket of ids).
Replacing parts writes their new rows into a fresh version folder, then points
each replaced part at its new folder (or at ``NO_ROWS``, for a part left without
rows).  A pointer without content comes from a stopped write; its part counts as unwritten.  Readers follow the pointers only, so a write that stops midway leaves
the previous contents in force, a part can be rewritten without touching the
others, and no folder is ever overwritten in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skycurves.sources import workspace

#: Content of the pointer of a part that was written and holds no rows.
NO_ROWS = "no rows"


class PartTable:
    """A table at ``root`` made of parts keyed by the integer column ``part_col``."""

    def __init__(self, spark: SparkSession, root: str, part_col: str, schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.part_col = part_col
        self.schema = schema

    def _pointer(self, k: int) -> str:
        return f"{self.root}/_parts/{self.part_col}={k}"

    def has(self, k: int) -> bool:
        """Whether part ``k`` has been written (possibly as empty)."""
        return workspace.exists(self.spark, self._pointer(k)) and bool(workspace.read_text(self.spark, self._pointer(k)))

    def parts(self, only: Iterable[int] | None = None) -> dict[int, str]:
        """Current folder of every written part, or of the given ones (``NO_ROWS`` for an empty part)."""
        wanted, out = None if only is None else set(only), {}
        for name in workspace.list_files(self.spark, f"{self.root}/_parts"):
            if name.startswith(f"{self.part_col}="):
                k = int(name.split("=", 1)[1])
                if wanted is None or k in wanted:
                    out[k] = workspace.read_text(self.spark, self._pointer(k))
        return {k: folder for k, folder in out.items() if folder}

    def replace(self, rows: DataFrame, parts: list[int], label: str = "") -> None:
        """Make ``rows`` (carrying ``part_col``) the new contents of ``parts``.

        The name of the new version folder begins with ``label``, so that :meth:`parts` tells who wrote a part last.
        """
        version = f"{self.root}/data/{label}{uuid.uuid4().hex}"
        rows.write.mode("overwrite").partitionBy(self.part_col).parquet(version)
        written = {
            int(name.split("=", 1)[1])
            for name in workspace.list_dirs(self.spark, version)
            if name.startswith(f"{self.part_col}=")
        }
        for k in parts:
            workspace.write_text(self.spark, self._pointer(k), f"{version}/{self.part_col}={k}" if k in written else NO_ROWS)

    def read(self, parts: list[int] | None = None) -> DataFrame | None:
        """Rows of the current parts (all, or the given ones); None when they hold no rows."""
        current = self.parts(parts)
        keys = sorted(current) if parts is None else [k for k in parts if k in current]
        folders = [current[k] for k in keys if current[k] != NO_ROWS]
        if not folders:
            return None
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*folders)
