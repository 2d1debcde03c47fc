"""Period search: the blocked periodogram against a direct sum, and recovery of known periods."""

from __future__ import annotations

import math

import numpy as np

from skycurves.operators import periods


def _direct_power(t, y, f):
    y = [v - sum(y) / len(y) for v in y]
    var = sum(v * v for v in y) / len(y)
    w = 2 * math.pi * f
    tau = math.atan2(sum(math.sin(2 * w * x) for x in t), sum(math.cos(2 * w * x) for x in t)) / (2 * w)
    c = [math.cos(w * (x - tau)) for x in t]
    s = [math.sin(w * (x - tau)) for x in t]
    cy = sum(a * b for a, b in zip(c, y))
    sy = sum(a * b for a, b in zip(s, y))
    return (cy * cy / sum(a * a for a in c) + sy * sy / sum(a * a for a in s)) / (2 * var)


def _curve(period, n, seed, noise=0.02):
    rnd = np.random.default_rng(seed)
    t = np.sort(rnd.uniform(0, 700, n)) + 58200.0
    y = 15.0 + 0.4 * np.sin(2 * np.pi * t / period + 0.3) + rnd.normal(0, noise, n)
    return t, y


def test_blocked_periodogram_equals_direct_sum():
    t, y = _curve(0.61, 40, 1)
    t = t - t.min()
    freqs = np.linspace(0.5, 5.0, 37)
    got = periods.lomb_scargle(t, y, freqs, block=8)
    want = [_direct_power(list(t), list(y), f) for f in freqs]
    assert np.allclose(got, want, rtol=1e-9, atol=1e-12)


def test_known_periods_are_found():
    for k, period in enumerate([0.33, 0.52, 0.78, 1.4]):
        t, y = _curve(period, 60, 10 + k)
        n, found, power = periods.best_period(t, y, 0.2, 2.0, 5.0)
        assert n == 60
        assert abs(found - period) / period < 0.002
        assert power > 10


def test_short_and_gappy_curves(spark):
    t, y = _curve(0.45, 30, 3)
    mags = [float(v) for v in y]
    mags[4] = None  # a missing magnitude keeps its slot
    rows = [(1, [float(v) for v in t], mags), (2, [58200.0, 58201.0], [15.0, 15.1]), (3, [], [])]
    df = spark.createDataFrame(rows, "id int, mjd array<double>, mag array<float>")
    got = {r["id"]: r["p"] for r in df.select("id", periods.period_of("mjd", "mag").alias("p")).collect()}
    assert got[1]["n_obs"] == 29 and abs(got[1]["best_period"] - 0.45) / 0.45 < 0.002
    assert got[2]["n_obs"] == 2 and got[2]["best_period"] is None and got[2]["power"] is None
    assert got[3]["n_obs"] == 0 and got[3]["best_period"] is None


def test_recovered_variables_give_back_their_periods(spark, data_root):
    from pyspark.sql import functions as F

    from skycurves.plans import validation

    got = validation.period_search(spark, f"{data_root}/sf0.01").cache()
    per_star = got.groupBy("name").agg(F.count("*").alias("bands")).collect()
    assert per_star and all(r["bands"] == 3 for r in per_star)
    long_curves = got.where((F.col("n_obs") >= 20) & F.col("period").isNotNull()).collect()
    assert len(long_curves) >= 3
    assert all(r["rel_error"] < 0.01 for r in long_curves)


def test_two_sines_a_frequency_and_point(monkeypatch):
    rng = np.random.default_rng(4)
    t, freqs = np.sort(rng.uniform(0, 60, 90)), np.linspace(0.5, 5, 700)
    y = np.sin(2 * np.pi * 1.7 * t) + rng.normal(0, 0.2, 90)
    tau = np.array([np.arctan2(np.sin(4 * np.pi * f * t).sum(), np.cos(4 * np.pi * f * t).sum()) / (4 * np.pi * f) for f in freqs])
    c, s = (g(2 * np.pi * freqs[:, None] * (t - tau[:, None])) for g in (np.cos, np.sin))
    v = y - y.mean()
    want = ((c @ v) ** 2 / (c * c).sum(1) + (s @ v) ** 2 / (s * s).sum(1)) / (2 * v.var())
    sizes, sine = [], np.sin
    monkeypatch.setattr(periods.np, "sin", lambda x: sizes.append(np.size(x)) or sine(x))
    assert np.allclose(periods.lomb_scargle(t, y, freqs), want, rtol=1e-9, atol=1e-12)
    assert sum(n >= 700 * 90 for n in sizes) == 1
