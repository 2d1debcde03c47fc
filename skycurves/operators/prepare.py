"""Typing, ids, band-wide layout, positions, halos and the release merge.

The long table (one row per measurement, with a ``filterid`` column) is the
canonical form; the band-wide layout is derived from it in one ``select``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skycurves.functions import ids, sky
from skycurves.sources.tables import MEASUREMENT_FLOATS

# Measurement columns that the band-wide layout suffixes with the band letter,
# in output order, followed by the two file attributes it also suffixes.
BAND_COLUMNS = [
    "mjd", "mag", "magerr", "psfflux", "psffluxerr", "catflags", "expid",
    "xpos", "ypos", "chi", "sharp", "programid",
]
BAND_ATTRIBUTES = ["rcID", "fieldID"]
BAND_TYPES = {
    "mjd": "double", "mag": "float", "magerr": "float", "psfflux": "float",
    "psffluxerr": "float", "catflags": "int", "expid": "bigint", "xpos": "float",
    "ypos": "float", "chi": "float", "sharp": "float", "programid": "int",
    "rcID": "int", "fieldID": "int",
}
BAND_WIDE_HEAD = [
    ("matchid", "bigint"), ("localMatchID", "bigint"), ("filterid", "int"),
    ("ra", "double"), ("dec", "double"), ("expid", "bigint"),
    ("psfmag", "float"), ("psfmagerr", "float"),
]
# Columns of the earlier release that the merge drops before the union.
RELEASE_EXTRAS = ["zone", "dup", "psfmag", "psfmagerr", "relphotflags", "sid", "snr", "x", "y", "z"]


def band_wide_columns(with_psf: bool = True) -> list[tuple[str, str]]:
    """(name, type) of the band-wide detection layout."""
    head = [c for c in BAND_WIDE_HEAD if with_psf or c[0] not in ("psfmag", "psfmagerr")]
    tail = [
        (f"{c}_{b}", BAND_TYPES[c])
        for b in ids.BANDS.values()
        for c in BAND_COLUMNS + BAND_ATTRIBUTES
    ]
    return head + tail


def nan_to_null(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def wrap_signed16(c: Column | str) -> Column:
    """The same 16 bits read as a signed number: 32768 -> -32768, 65535 -> -1."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col >= 32768, col - 65536).otherwise(col).cast("smallint")


def normalize_types(rows: DataFrame) -> DataFrame:
    """NaN floats to null, ``catflags`` unsigned as int plus its wrapped 16-bit value."""
    out = []
    for name in rows.columns:
        if name in MEASUREMENT_FLOATS:
            out.append(nan_to_null(name).cast("float").alias(name))
        elif name == "catflags":
            out.append(F.col(name).cast("int").alias(name))
        else:
            out.append(F.col(name))
    return rows.select(*out, wrap_signed16("catflags").alias("catflags_wrapped"))


def attach_attributes(rows: DataFrame, matchfiles: DataFrame) -> DataFrame:
    """Header attributes of each row's matchfile, joined on the exact path.

    Rows whose file is not listed are dropped.  The attribute table has one
    row per file; the planner broadcasts it when its measured size is below
    the broadcast threshold and shuffles it otherwise.
    """
    attrs = matchfiles.select("path", "fieldID", "ccdID", "quadrantID", "rcID", "filterID")
    return rows.join(attrs, "path", "inner")


def long_detections(
    sourcedata: DataFrame,
    matchfiles: DataFrame,
    transientdata: DataFrame | None = None,
    check_ids: bool = True,
) -> DataFrame:
    """Measurements in long form with packed global ids and clean types.

    Columns: ``matchid`` (global), ``localMatchID``, ``filterid``, ``rc``,
    ``rcID`` and ``fieldID`` (header), ``is_transient``, then the measurement
    columns with NaN as null and ``catflags`` unsigned.
    """
    parts = [sourcedata.withColumn("is_transient", F.lit(False))]
    if transientdata is not None:
        parts.append(transientdata.withColumn("is_transient", F.lit(True)))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = attach_attributes(rows, matchfiles)
    rc = ids.readout_channel("ccdID", "quadrantID")
    make_id = ids.checked_global_id if check_ids else ids.global_id
    gid = make_id("matchid", "fieldID", rc, "filterID", F.col("is_transient"))
    return rows.select(
        gid.alias("matchid"),
        F.col("matchid").alias("localMatchID"),
        F.col("filterID").alias("filterid"),
        rc.alias("rc"),
        F.col("rcID"),
        F.col("fieldID"),
        F.col("is_transient"),
        "ra", "dec", "mjd", "expid", "programid",
        *[nan_to_null(c).cast("float").alias(c) for c in MEASUREMENT_FLOATS],
        F.col("catflags").cast("int").alias("catflags"),
    )


def band_wide(long: DataFrame, with_psf: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Band-wide layout: 14 columns per band, typed nulls for the other bands."""
    cols = [F.col(n).cast(t).alias(n) for n, t in BAND_WIDE_HEAD if with_psf or n not in ("psfmag", "psfmagerr")]
    for num, b in ids.BANDS.items():
        in_band = F.col("filterid") == num
        for c in BAND_COLUMNS + BAND_ATTRIBUTES:
            cols.append(F.when(in_band, F.col(c)).cast(BAND_TYPES[c]).alias(f"{c}_{b}"))
    return long.select(*cols, *(keep or []))


def positions(long: DataFrame) -> DataFrame:
    """Mean position and record count per global id (repeats count, RA not wrapped)."""
    return long.groupBy("matchid").agg(
        F.avg("ra").alias("ra"), F.avg("dec").alias("dec"), F.count(F.lit(1)).alias("nrec")
    )


def with_zone_halo(df: DataFrame, dec: str = "dec") -> DataFrame:
    """Add ``zone`` and ``dup``: the home row, plus a copy in the neighbouring zone
    for a row within 1/12 of a zone of its edge."""
    home = sky.zone(dec)
    other = sky.neighbour_zone(dec)
    copies = F.filter(
        F.array(
            F.struct(home.alias("zone"), F.lit(0).alias("dup")),
            F.struct(other.alias("zone"), F.lit(1).alias("dup")),
        ),
        lambda s: s["zone"].isNotNull(),
    )
    return (
        df.withColumn("_copy", F.explode(copies))
        .withColumn("zone", F.col("_copy.zone"))
        .withColumn("dup", F.col("_copy.dup"))
        .drop("_copy")
    )


def with_cell_halo(df: DataFrame, ra: str = "ra", dec: str = "dec", wrap_ra: bool = False) -> DataFrame:
    """Zone halo, then ``subzone`` with an RA-neighbour copy within 10" of a degree.

    A row gets 1, 2 or 4 copies; only the home copy has ``dup = 0``.  With
    ``wrap_ra`` a row within 10" of RA 0 or 360 is copied into the cell on the
    other side of the seam, its RA shifted by 360 degrees so flat distances in
    that cell stay right; otherwise it goes to the empty cell -1 or 360.
    """
    zoned = with_zone_halo(df, dec)
    home = sky.subzone("zone", ra)
    other = sky.neighbour_subzone(home, ra)
    other_ra = F.col(ra)
    if wrap_ra:
        low = F.floor(F.col(ra)) == 0
        high = F.floor(F.col(ra)) == 359
        near_low = F.col(ra) - F.floor(F.col(ra)) < sky.RA_HALO_DEG
        near_high = F.floor(F.col(ra)) + 1 - F.col(ra) < sky.RA_HALO_DEG
        seam = F.col("zone") * sky.SUBZONE_SCALE
        other = F.when(low & near_low, seam + 359).when(high & near_high & ~near_low, seam).otherwise(other)
        other_ra = (
            F.when(low & near_low, F.col(ra) + 360.0)
            .when(high & near_high & ~near_low, F.col(ra) - 360.0)
            .otherwise(F.col(ra))
        )
    copies = F.filter(
        F.array(
            F.struct(home.alias("subzone"), F.col("dup").alias("dup"), F.col(ra).alias("_ra")),
            F.struct(other.alias("subzone"), F.lit(1).alias("dup"), other_ra.alias("_ra")),
        ),
        lambda s: s["subzone"].isNotNull(),
    )
    return (
        zoned.withColumn("_copy", F.explode(copies))
        .withColumn("subzone", F.col("_copy.subzone"))
        .withColumn("dup", F.col("_copy.dup"))
        .withColumn(ra, F.col("_copy._ra"))
        .drop("_copy")
    )


def position_catalog(long: DataFrame) -> DataFrame:
    """Positions with cell halos: ``matchid, ra, dec, nrec, zone, subzone, dup``."""
    return with_cell_halo(positions(long)).select(
        "matchid", "ra", "dec", "nrec", "zone", "subzone", "dup"
    )


def drop_halo(df: DataFrame) -> DataFrame:
    return df.where(F.col("dup") == 0)


def in_zones(df: DataFrame, zones: Iterable[int], col: str = "zone") -> DataFrame:
    """Rows of the given zones.

    The zones are listed because a scan of a table bucketed by zone skips buckets only for listed
    values; their range is stated too, so that row groups outside it are skipped as well.
    """
    listed = sorted(zones)
    if not listed:
        return df.where(F.lit(False))
    return df.where(F.col(col).between(listed[0], listed[-1]) & F.col(col).isin(listed))


def release_side(release: DataFrame) -> DataFrame:
    """Home rows of the earlier release without its extra columns, small ints widened."""
    kept = drop_halo(release).drop(*RELEASE_EXTRAS)
    return kept.select(
        *[
            F.col(f.name).cast("int").alias(f.name) if isinstance(f.dataType, (T.ShortType, T.ByteType)) else F.col(f.name)
            for f in kept.schema.fields
        ]
    )


def compare_schemas(left: DataFrame, right: DataFrame) -> list[tuple[str, bool, bool, str | None, str | None]]:
    """Column-by-column comparison of two layouts: (name, in_left, in_right, type_l, type_r)."""
    lt = {f.name: f.dataType.simpleString() for f in left.schema.fields}
    rt = {f.name: f.dataType.simpleString() for f in right.schema.fields}
    names = list(lt) + [n for n in rt if n not in lt]
    return [(n, n in lt, n in rt, lt.get(n), rt.get(n)) for n in names]


def merge_releases(new_band_wide: DataFrame, release: DataFrame) -> DataFrame:
    """Bag union of new band-wide detections and the release's home rows, with ``zone``.

    The new side drops ``psfmag``/``psfmagerr``; both sides must then have the
    same column names or the job fails.  Values are kept as they are, so the
    release's wrapped 16-bit flags stay negative.
    """
    new = new_band_wide.drop("psfmag", "psfmagerr")
    old = release_side(release)
    if set(new.columns) != set(old.columns):
        only_new = sorted(set(new.columns) - set(old.columns))
        only_old = sorted(set(old.columns) - set(new.columns))
        raise ValueError(f"release layouts differ: only new {only_new}, only release {only_old}")
    old = old.select(*[F.col(c).cast(new.schema[c].dataType).alias(c) for c in new.columns])
    return new.unionByName(old).withColumn("zone", sky.zone("dec"))
