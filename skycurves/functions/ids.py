"""Identifier expressions: readout channel, packed global ids and band names.

A global id packs the file a source came from into its digits::

    T * 10**13 + field * 10**9 + rc * 10**7 + filter * 10**6 + local

with ``T = 1`` for a source and ``T = 0`` for a transient, so ids from different
files never collide.  Every part must fit its digits; :func:`id_part_failures`
names the parts that do not, and :func:`checked_global_id` fails the job instead
of producing a wrong id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band numbers used by the survey's filterID column and their names.
BANDS = {1: "g", 2: "r", 3: "i"}

SOURCE_PREFIX = 10**13
FIELD_SCALE = 10**9
CHANNEL_SCALE = 10**7
FILTER_SCALE = 10**6

# Inclusive value ranges each packed part must respect.
LOCAL_ID_RANGE = (0, 999_999)
FIELD_RANGE = (0, 9_999)
CHANNEL_RANGE = (0, 99)
FILTER_RANGE = (0, 9)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def readout_channel(ccd: Column | str, quadrant: Column | str) -> Column:
    """Readout channel ``4 * (ccd - 1) + quadrant - 1`` (0..63 for 16 CCDs)."""
    return (_col(ccd) - 1) * 4 + _col(quadrant) - 1


def global_id(
    local: Column | str,
    field: Column | str,
    rc: Column | str,
    filterid: Column | str,
    transient: Column | bool = False,
) -> Column:
    """Packed 64-bit global id, computed in ``bigint`` arithmetic."""
    prefix = (
        F.when(transient, F.lit(0)).otherwise(F.lit(SOURCE_PREFIX))
        if isinstance(transient, Column)
        else F.lit(0 if transient else SOURCE_PREFIX)
    )
    return (
        prefix.cast("bigint")
        + _col(field).cast("bigint") * FIELD_SCALE
        + _col(rc).cast("bigint") * CHANNEL_SCALE
        + _col(filterid).cast("bigint") * FILTER_SCALE
        + _col(local).cast("bigint")
    )


def _outside(c: Column, bounds: tuple[int, int]) -> Column:
    lo, hi = bounds
    return c.isNull() | (c < lo) | (c > hi)


def id_part_failures(
    local: Column | str, field: Column | str, rc: Column | str, filterid: Column | str
) -> Column:
    """Array of rule names (``local_id``, ``field``, ``channel``, ``filter``) that fail."""
    rules = [
        ("local_id", _outside(_col(local), LOCAL_ID_RANGE)),
        ("field", _outside(_col(field), FIELD_RANGE)),
        ("channel", _outside(_col(rc), CHANNEL_RANGE)),
        ("filter", _outside(_col(filterid), FILTER_RANGE)),
    ]
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
        lambda x: x.isNotNull(),
    )


def checked_global_id(
    local: Column | str,
    field: Column | str,
    rc: Column | str,
    filterid: Column | str,
    transient: Column | bool = False,
) -> Column:
    """:func:`global_id`, raising a job error when any part overflows its digits."""
    bad = id_part_failures(local, field, rc, filterid)
    return F.when(
        F.size(bad) == 0, global_id(local, field, rc, filterid, transient)
    ).otherwise(
        F.raise_error(
            F.concat(
                F.lit("global id part out of range: "),
                F.array_join(bad, ","),
                F.lit(" (local="),
                _col(local).cast("string"),
                F.lit(", field="),
                _col(field).cast("string"),
                F.lit(")"),
            )
        ).cast("bigint")
    )


def file_prefix(gid: Column | str) -> Column:
    """The file part of a global id (type, field, channel and band): ``id div 10**6``."""
    return F.floor(_col(gid) / FILTER_SCALE).cast("bigint")


def channel_prefix(gid: Column | str) -> Column:
    """The type, field and channel of a global id, which the bands of one patch of sky share: ``id div 10**7``."""
    return F.floor(_col(gid) / CHANNEL_SCALE).cast("bigint")


def field_of(gid: Column | str) -> Column:
    """The field number packed in a global id."""
    return F.floor(F.pmod(_col(gid), F.lit(SOURCE_PREFIX)) / FIELD_SCALE).cast("int")


def filter_of(gid: Column | str) -> Column:
    """The band number packed in a global id."""
    return F.floor(F.pmod(_col(gid), F.lit(CHANNEL_SCALE)) / FILTER_SCALE).cast("int")


def band_name(filterid: Column | str) -> Column:
    """Band letter for a band number, null for an unknown band."""
    c = _col(filterid)
    out = None
    for num, name in BANDS.items():
        out = (F.when(c == num, F.lit(name))) if out is None else out.when(c == num, F.lit(name))
    return out
