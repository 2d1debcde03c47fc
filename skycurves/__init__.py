"""skycurves: sky-survey detections to analysis-ready catalogs, as Spark DataFrame jobs.

Layers:

* ``functions`` -- Column expressions (global ids, zones, cells, separations, bins).
* ``operators`` -- DataFrame -> DataFrame steps (typing, band layout, positions,
  cell and sphere crossmatch, connected-component families, light-curve assembly,
  statistics).
* ``sources`` -- table readers with declared schemas, run folders, zoned catalogs,
  matchfile decoding, manifests and strip output.
* ``streaming`` -- Structured Streaming versions of conversion and matching.
* ``plans`` -- end-to-end jobs, each a function ``(spark, data_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
