"""Per-band statistics and dimming events of stored light curves, computed inside each row's arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycurves.functions import ids
from skycurves.functions.arrays import let, total


def usable_points(band: str) -> Column:
    """Points ``(mjd, mag, err)`` of a band with finite magnitude and a finite, positive error, in stored order."""
    def good(p: Column) -> Column:
        finite = [p[c].isNotNull() & ~F.isnan(p[c]) & (F.abs(p[c]) < float("inf")) for c in ("mag", "err")]
        return finite[0] & finite[1] & (p["err"] > 0)

    points = F.arrays_zip(*[F.col(f"{c}_{band}").alias(c) for c in ("mjd", "mag", "magerr")])
    named = F.transform(points, lambda p: F.struct(
        p["mjd"].alias("mjd"), p["mag"].cast("double").alias("mag"), p["magerr"].cast("double").alias("err")))
    return F.filter(named, good)


def _statistics(points: Column) -> Column:
    n = F.size(points)
    mags = F.transform(points, lambda p: p["mag"])

    def around(m: Column) -> Column:
        squares = total(points, lambda p: F.pow(p["mag"] - m["mean"], 2))
        steps = total(points, lambda p, k: F.pow(p["mag"] - F.get(points, k - 1)["mag"], 2))
        chi2 = total(points, lambda p: F.pow((p["mag"] - m["weighted"]) / p["err"], 2))
        amplitude = F.array_max(mags) - F.array_min(mags)
        return F.struct(
            n.cast("bigint").alias("n_used"), m["weighted"].alias("weighted_mean_mag"),
            F.when(n > 1, F.sqrt(squares / (n - 1))).alias("stddev_mag"), amplitude.alias("amplitude"),
            F.when(n > 1, chi2 / (n - 1)).alias("chi2_reduced"),
            F.when((n > 1) & (amplitude > 0), steps / squares).alias("von_neumann"))

    weight = total(points, lambda p: 1 / (p["err"] * p["err"]))
    means = F.struct((total(points, lambda p: p["mag"]) / n).alias("mean"),
                     (total(points, lambda p: p["mag"] / (p["err"] * p["err"])) / weight).alias("weighted"))
    return F.when(n > 0, let(means, around))


def band_statistics(curves: DataFrame, obj: str = "ps1_objid") -> DataFrame:
    """Variability statistics per object and band, for bands with a usable point.

    ``von_neumann`` is the mean square of successive differences over the variance: near 2 for noise,
    small for slow changes.  Sums run over deviations from the mean, so bright stars lose no digits.
    """
    found = F.array(*[
        F.struct(F.lit(b).alias("band"), let(usable_points(b), _statistics).alias("s")) for b in ids.BANDS.values()])
    return curves.select(obj, F.inline(F.filter(found, lambda x: x["s"].isNotNull()))).select(obj, "band", "s.*")


def _events(points: Column, sigmas: float, shortest: int) -> Column:
    """Runs of at least ``shortest`` successive points fainter than the median by ``sigmas`` errors."""
    n = F.size(points)
    sorted_mags = F.sort_array(F.transform(points, lambda p: p["mag"]))
    median = let(sorted_mags, lambda m: (F.get(m, F.floor((n - 1) / 2).cast("int")) + F.get(m, F.floor(n / 2).cast("int"))) / 2)

    def runs(middle: Column) -> Column:
        def ends(dim: Column) -> Column:
            places = F.transform(dim, lambda d, k: F.struct(d.alias("dim"), k.alias("at")))

            def borders(step: int) -> Column:
                edge = F.filter(places, lambda p: p["dim"] & ~F.coalesce(F.get(dim, p["at"] + step), F.lit(False)))
                return F.transform(edge, lambda p: p["at"])

            pairs = F.zip_with(borders(-1), borders(1), lambda a, b: F.struct(a.alias("first"), (b - a + 1).alias("n")))
            return F.filter(pairs, lambda r: r["n"] >= shortest)

        def event(r: Column, number: Column) -> Column:
            return let(F.slice(points, r["first"] + 1, r["n"]), lambda part: F.struct(
                (number + 1).alias("event"), part[0]["mjd"].alias("first_mjd"), F.element_at(part, -1)["mjd"].alias("last_mjd"),
                r["n"].cast("bigint").alias("n_points"), middle.alias("median_mag"),
                (F.array_max(F.transform(part, lambda p: p["mag"])) - middle).alias("depth")))

        dim = F.transform(points, lambda p: p["mag"] - middle > sigmas * p["err"])
        return F.transform(let(dim, ends), event)

    return let(median, runs)


def dimming_events(curves: DataFrame, sigmas: float = 3.0, shortest: int = 2, obj: str = "ps1_objid") -> DataFrame:
    """Stretches in which an object stays much fainter than its median in a band, numbered in time order."""
    bands = F.array(*[
        F.struct(F.lit(b).alias("band"), let(usable_points(b), lambda p: _events(p, sigmas, shortest)).alias("events"))
        for b in ids.BANDS.values()])
    return curves.select(obj, F.inline(bands)).select(obj, "band", F.inline("events"))
