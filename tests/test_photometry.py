"""Exposure zero points against a dense least-squares solution."""

from __future__ import annotations

import math
import random
import re
import uuid
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from skycurves.operators import photometry
from skycurves.plans import calibration, rebuild
from skycurves.plans.common import Run
from skycurves.sources import workspace

COLUMNS = "expid long, filterid int, zone long, objID long, mag double, weight double"


def dense_solution(rows: list[tuple]) -> dict:
    """``(expid, filterid) -> (smallest expid of its group, rows, zero point)`` from one dense system."""
    exposures = sorted({r[:2] for r in rows})
    stars = sorted({(r[2] or 0, r[3] or 0, r[1]) for r in rows})
    at, star_at = ({k: i for i, k in enumerate(keys)} for keys in (exposures, stars))
    a, b = np.zeros((len(rows), len(exposures) + len(stars))), np.zeros(len(rows))
    group = {e: e for e in exposures}
    members = defaultdict(set)
    for i, (expid, band, zone, obj, mag, weight) in enumerate(rows):
        star = (zone or 0, obj or 0, band)
        a[i, at[expid, band]] = a[i, len(exposures) + star_at[star]] = math.sqrt(weight)
        b[i] = math.sqrt(weight) * mag
        members[star].add((expid, band))
    for linked in members.values():
        roots = {group[e] for e in linked}
        group = {e: min(roots) if g in roots else g for e, g in group.items()}
    z = np.linalg.lstsq(a, b, rcond=1e-13)[0][:len(exposures)]
    mean = {g: np.mean([z[at[e]] for e in exposures if group[e] == g]) for g in set(group.values())}
    return {e: (group[e][0], sum(r[:2] == e for r in rows), z[at[e]] - mean[group[e]]) for e in exposures}


def solve(spark, rows, **options):
    folder = workspace.new_run_dir(spark, "photometry-test")
    df = photometry.zero_points(spark.createDataFrame(rows, COLUMNS), folder, f"stars_{uuid.uuid4().hex}", **options)
    return {(r["expid"], r["filterid"]): (r["group_expid"], r["n_used"], r["zero_point"]) for r in df.collect()}


def made_up_rows() -> list[tuple]:
    """A chain of overlapping exposures in two bands, a second group, and one exposure alone."""
    rng = random.Random(5)
    rows = []
    for band in (1, 2):
        shift = [rng.gauss(0, 0.3) for _ in range(14)]
        for star in range(120):
            own = rng.uniform(14, 21)
            first = star // 10
            for e in range(first, first + rng.randint(1, 3)):
                error = rng.uniform(0.005, 0.3)
                rows.append((100 + e, band, star % 3, star, own + shift[e] + rng.gauss(0, error), error ** -2))
    rows += [(7, 1, 9, 900, 15.0, 4.0), (8, 1, 9, 900, 15.5, 1.0), (9, 2, 9, 900, 15.5, 1.0)]
    return rows


def test_zero_points_equal_dense_solution(spark):
    rows = made_up_rows()
    got, want = solve(spark, rows), dense_solution(rows)
    assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in want.items()}
    assert max(abs(got[k][2] - want[k][2]) for k in want) < 1e-7
    assert got[9, 2] == (9, 1, 0.0)
    assert got[7, 1][2] == pytest.approx(-0.25) and got[8, 1][2] == pytest.approx(0.25)


def test_unsettled_and_empty_input(spark):
    with pytest.raises(photometry.PhotometryDidNotSettle):
        solve(spark, made_up_rows(), max_steps=1)
    assert solve(spark, []) == {}
    assert solve(spark, [(None, 1, 1, 1, 15.0, 1.0)]) == {}


def test_a_step_shuffles_sums_only(spark):
    name = f"stars_{uuid.uuid4().hex}"
    shared = photometry.shared_stars(
        spark.createDataFrame(made_up_rows(), COLUMNS), workspace.new_run_dir(spark, "photometry-test"), name)
    values = F.broadcast(spark.createDataFrame([(100, 1, 0.1)], "expid long, filterid int, p double"))
    step = photometry._pull(shared.join(values, photometry.EXPOSURE), "p")
    plan = step._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange hashpartitioning\((.*?)#", plan) == ["expid"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_equals_dense_solution(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    run = Run(spark, data_dir, "photometry-test")
    kept = rebuild.kept_matches(rebuild.merged_rows(run), rebuild.reference_objects(run)).collect()
    rows = []
    for r in kept:
        band = {1: "g", 2: "r", 3: "i"}[r["filterid"]]
        mag, error = r[f"mag_{band}"], r[f"magerr_{band}"]
        if r["expid"] is not None and None not in (mag, error) and math.isfinite(mag) and math.isfinite(error) and error > 0:
            rows.append((r["expid"], r["filterid"], r["zone"], r["objID"], mag, error ** -2))
    want = {k: (group, n, 10 ** (0.4 * z)) for k, (group, n, z) in dense_solution(rows).items()}
    found = calibration.relative_photometry(spark, data_dir).collect()
    got = {(r["expid"], r["filterid"]): (r["group_expid"], r["n_used"], r["flux_factor"]) for r in found}
    assert len(found) == len(got) and {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in want.items()}
    assert all(got[k][2] == pytest.approx(want[k][2], rel=1e-4) for k in want)
