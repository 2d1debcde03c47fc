"""Period search: a Lomb-Scargle periodogram of each light curve band.

A light curve is one row of time-ordered arrays, so the search runs row by row
inside Arrow batches (a pandas UDF): Spark spreads the rows over tasks and no
shuffle is needed.  The frequency grid is evaluated in blocks, so the memory of
one row stays at ``block x observations`` however long the curve is.

The periodogram is the classical one (Lomb 1976, Scargle 1982): the mean is
removed, each frequency gets its own time offset ``tau``, and the power is
divided by twice the variance, so pure noise gives peaks of about 1 and a clean
sinusoid of ``N`` points a peak near ``N / 2``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PERIOD_RESULT = T.StructType([
    T.StructField("n_obs", T.LongType()),
    T.StructField("best_period", T.DoubleType()),
    T.StructField("power", T.DoubleType()),
])

# Fewest usable points for a search; shorter curves get a null period.
MIN_POINTS = 5


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row products."""
    return np.einsum("ij,ij->i", a, b)


def lomb_scargle(t: np.ndarray, y: np.ndarray, freqs: np.ndarray, block: int = 1024) -> np.ndarray:
    """Lomb-Scargle power of ``y(t)`` at ``freqs`` (cycles per unit of ``t``), variance-normalised."""
    t = np.asarray(t, dtype=float)
    y = np.asarray(y, dtype=float)
    y = y - y.mean()
    var = y.var()
    out = np.empty(len(freqs))
    if var == 0:
        out[:] = 0.0
        return out
    for lo in range(0, len(freqs), block):
        w = 2 * np.pi * np.asarray(freqs[lo:lo + block], dtype=float)[:, None]
        arg = w * t
        cos, sin = np.cos(arg), np.sin(arg)
        # The double angles and the shift by w * tau follow from these two without further sines.
        shift = np.arctan2(2 * _dot(sin, cos), _dot(cos, cos) - _dot(sin, sin))[:, None] / 2
        c = cos * np.cos(shift) + sin * np.sin(shift)
        s = sin * np.cos(shift) - cos * np.sin(shift)
        out[lo:lo + block] = ((c @ y) ** 2 / _dot(c, c) + (s @ y) ** 2 / _dot(s, s)) / (2 * var)
    return out


def frequency_grid(baseline: float, min_period: float, max_period: float, oversample: float) -> np.ndarray:
    """Frequencies from ``1/max_period`` to ``1/min_period``, spaced ``1/(oversample * baseline)``."""
    step = 1.0 / (oversample * baseline)
    return np.arange(1.0 / max_period, 1.0 / min_period + step / 2, step)


def best_period(
    t, y, min_period: float, max_period: float, oversample: float,
) -> tuple[int, float | None, float | None]:
    """``(points used, period of the highest peak, its power)``; null period below MIN_POINTS."""
    t = pd.Series(t, dtype="float64").to_numpy() if t is not None else np.empty(0)
    y = pd.Series(y, dtype="float64").to_numpy() if y is not None else np.empty(0)
    ok = np.isfinite(t) & np.isfinite(y)
    t, y = t[ok], y[ok]
    n = int(len(t))
    if n < MIN_POINTS or t.max() <= t.min():
        return n, None, None
    freqs = frequency_grid(float(t.max() - t.min()), min_period, max_period, oversample)
    power = lomb_scargle(t - t.min(), y, freqs)
    k = int(np.argmax(power))
    return n, float(1.0 / freqs[k]), float(power[k])


def period_of(
    mjd: str | Column, mag: str | Column,
    min_period: float = 0.2, max_period: float = 2.0, oversample: float = 5.0,
) -> Column:
    """Struct column ``(n_obs, best_period, power)`` of the light curve in the two arrays.

    Pairs with a null or NaN time or magnitude are left out.  Periods are in
    the unit of ``mjd`` (days); the default range covers RR Lyrae stars.
    """
    @F.pandas_udf(PERIOD_RESULT)
    def search(times: pd.Series, mags: pd.Series) -> pd.DataFrame:
        found = [best_period(t, y, min_period, max_period, oversample) for t, y in zip(times, mags)]
        return pd.DataFrame(found, columns=["n_obs", "best_period", "power"])

    return search(F.col(mjd) if isinstance(mjd, str) else mjd, F.col(mag) if isinstance(mag, str) else mag)
