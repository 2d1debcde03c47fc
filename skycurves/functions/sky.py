"""Sky-cell and distance expressions.

Cells follow the zones scheme: a *zone* is a 1 arcminute strip of declination,
``zone = floor((dec + 90) * 60)``, and a *subzone* (cell) is one degree of RA
inside it, ``subzone = zone * 1000 + floor(ra)``.  Halo copies put rows near a
cell edge into the neighbouring cell as well, so that a join on the cell key
finds every pair closer than the halo width.

All functions return native Column expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ZONE_HEIGHT_DEG = 1.0 / 60.0
ZONES_PER_DEG = 60
SUBZONE_SCALE = 1000
# Halo widths of the stored cell layout: a dec halo of 1/12 of a zone (5")
# and an RA halo of 10" on each side of a whole degree.
DEC_HALO_FRACTION = 1.0 / 12.0
RA_HALO_DEG = 10.0 / 3600.0
MAX_ZONE = 180 * ZONES_PER_DEG


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def arcsec(value: float) -> float:
    """Arcseconds to degrees."""
    return value / 3600.0


def zone_float(dec: Column | str) -> Column:
    return (_col(dec) + 90.0) * ZONES_PER_DEG


def zone(dec: Column | str) -> Column:
    """1' declination strip index, ``floor((dec + 90) * 60)`` as bigint."""
    return F.floor(zone_float(dec)).cast("bigint")


def subzone(zone_col: Column | str, ra: Column | str) -> Column:
    """Cell index ``zone * 1000 + floor(ra)`` as bigint."""
    return (_col(zone_col) * SUBZONE_SCALE + F.floor(_col(ra))).cast("bigint")


def neighbour_zone(dec: Column | str) -> Column:
    """The zone a row is copied into, or null when it is not near a zone edge.

    ``zone - 1`` if the fractional zone is below 1/12, ``zone + 1`` if it is
    above 11/12 (strict comparisons).
    """
    zf = zone_float(dec)
    z = F.floor(zf)
    return (
        F.when(zf - z < DEC_HALO_FRACTION, z - 1)
        .when(z + 1 - zf < DEC_HALO_FRACTION, z + 1)
        .cast("bigint")
    )


def neighbour_subzone(subzone_col: Column | str, ra: Column | str) -> Column:
    """The RA-neighbour cell of a row within 10" of a whole degree, else null."""
    r = _col(ra)
    fl = F.floor(r)
    return (
        F.when(r - fl < RA_HALO_DEG, _col(subzone_col) - 1)
        .when(fl + 1 - r < RA_HALO_DEG, _col(subzone_col) + 1)
        .cast("bigint")
    )


def planar_sep2(ra1, dec1, ra2, dec2) -> Column:
    """Squared flat separation in deg^2: no cos(dec) factor and no RA wrap."""
    dra = _col(ra1) - _col(ra2)
    ddec = _col(dec1) - _col(dec2)
    return dra * dra + ddec * ddec


def sphere_sep_deg(ra1, dec1, ra2, dec2) -> Column:
    """Great-circle separation in degrees (haversine, stable at small angles)."""
    d1 = F.radians(_col(dec1))
    d2 = F.radians(_col(dec2))
    dra = F.radians(_col(ra2) - _col(ra1))
    ddec = d2 - d1
    h = F.pow(F.sin(ddec / 2.0), 2) + F.cos(d1) * F.cos(d2) * F.pow(F.sin(dra / 2.0), 2)
    return F.degrees(2.0 * F.asin(F.sqrt(F.least(F.lit(1.0), h))))


def sphere_sep_arcsec(ra1, dec1, ra2, dec2) -> Column:
    return sphere_sep_deg(ra1, dec1, ra2, dec2) * 3600.0


def wrapped_offset(ra: Column | str, ref: Column | str) -> Column:
    """RA offset from ``ref`` in (-180, 180], so means do not break at RA 0/360."""
    return F.pmod(_col(ra) - _col(ref) + 180.0, F.lit(360.0)) - 180.0


def bin_index(x: Column | str, lo: Column | float, step: Column | float) -> Column:
    """Half-open histogram bin ``floor((x - lo) / step)`` as int."""
    lo_c = lo if isinstance(lo, Column) else F.lit(float(lo))
    step_c = step if isinstance(step, Column) else F.lit(float(step))
    return F.floor((_col(x) - lo_c) / step_c).cast("int")


def sphere_cell_height_deg(radius_deg: float, cell_deg: float | None = None) -> float:
    """Height of the matching grid: at least the radius, by default 16 radii (or 10")."""
    h = cell_deg if cell_deg is not None else max(16.0 * radius_deg, arcsec(10.0))
    if h < radius_deg:
        raise ValueError("matching cells must be at least as tall as the radius")
    return h


def sphere_ring_cells(zone_idx: Column, height_deg: float) -> Column:
    """Number of RA cells in a grid ring, so cells stay roughly square on the sky."""
    centre = (zone_idx.cast("double") + 0.5) * height_deg - 90.0
    n = F.floor(F.lit(360.0) * F.cos(F.radians(F.abs(centre))) / height_deg)
    return F.greatest(F.lit(1), n.cast("int"))


def sphere_home_cell(ra: Column | str, dec: Column | str, height_deg: float) -> Column:
    """Struct ``(zi, ci)`` of the matching-grid cell holding a point."""
    zi = F.floor((_col(dec) + 90.0) / height_deg).cast("int")
    n = sphere_ring_cells(zi, height_deg)
    ci = F.pmod(F.floor(_col(ra) / (F.lit(360.0) / n)).cast("int"), n)
    return F.struct(zi.alias("zi"), ci.alias("ci"))


def sphere_cover_cells(
    ra: Column | str, dec: Column | str, radius_deg: float, height_deg: float
) -> Column:
    """Array of ``(zi, ci)`` cells that a circle of ``radius_deg`` touches.

    RA wraps at 360 and a circle that reaches a pole covers its whole ring.
    The cells of one point are distinct, so a point joined against the home
    cells of another side meets each partner exactly once.
    """
    eps = 1e-9
    r = radius_deg
    d = _col(dec)
    a = _col(ra)
    zlo = F.greatest(F.lit(0), F.floor((d - r - eps + 90.0) / height_deg).cast("int"))
    top = int(math.floor(180.0 / height_deg))
    zhi = F.least(F.lit(top), F.floor((d + r + eps + 90.0) / height_deg).cast("int"))
    reaches_pole = F.abs(d) + r >= 90.0 - eps
    half_width = F.degrees(
        F.asin(F.least(F.lit(1.0), F.lit(math.sin(math.radians(r))) / F.cos(F.radians(F.abs(d) + r))))
    )
    alpha = F.when(reaches_pole, F.lit(180.0)).otherwise(half_width) + eps

    def ring(zi: Column) -> Column:
        n = sphere_ring_cells(zi, height_deg)
        w = F.lit(360.0) / n
        c_lo = F.floor((a - alpha) / w).cast("int")
        c_hi = F.floor((a + alpha) / w).cast("int")
        count = F.least(n, c_hi - c_lo + 1)
        start = F.when(count >= n, F.lit(0)).otherwise(c_lo)
        return F.transform(
            F.sequence(F.lit(0), count - 1),
            lambda k: F.struct(zi.alias("zi"), F.pmod(start + k, n).alias("ci")),
        )

    return F.flatten(F.transform(F.sequence(zlo, zhi), ring))


def planar_home_cell(x: Column | str, y: Column | str, size: float) -> Column:
    return F.struct(
        F.floor(_col(x) / size).cast("bigint").alias("bx"),
        F.floor(_col(y) / size).cast("bigint").alias("by"),
    )


def planar_cover_cells(x: Column | str, y: Column | str, radius: float, size: float) -> Column:
    """Grid cells of side ``size`` that the box ``x +- radius, y +- radius`` touches."""
    eps = 1e-12
    bx_lo = F.floor((_col(x) - radius - eps) / size).cast("bigint")
    bx_hi = F.floor((_col(x) + radius + eps) / size).cast("bigint")
    by_lo = F.floor((_col(y) - radius - eps) / size).cast("bigint")
    by_hi = F.floor((_col(y) + radius + eps) / size).cast("bigint")
    return F.flatten(
        F.transform(
            F.sequence(bx_lo, bx_hi),
            lambda bx: F.transform(
                F.sequence(by_lo, by_hi), lambda by: F.struct(bx.alias("bx"), by.alias("by"))
            ),
        )
    )
