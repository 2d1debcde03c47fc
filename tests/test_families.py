"""Family resolution: connected components and the earlier one-pass assignment."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from skycurves.operators import families, match, prepare

# (pairs in order, expected families as {primary: members}) for the smallest-id rule.
CASES = [
    ([(1, 5), (5, 1)], {1: {1, 5}}),
    ([(1, 5), (5, 1), (9, 1), (1, 9)], {1: {1, 5, 9}}),
    ([(5, 1), (1, 5), (9, 1), (1, 9)], {1: {1, 5, 9}}),
    ([(1, 5), (5, 1), (9, 5), (5, 9), (10, 9), (9, 10)], {1: {1, 5, 9, 10}}),
    ([(23, 19), (1, 1), (2, 9), (1, 3)], {1: {1, 3}, 2: {2, 9}, 19: {19, 23}}),
    ([(85, 72), (72, 85), (72, 72)], {72: {72, 85}}),
    ([(1, 2), (3, 4), (2, 3)], {1: {1, 2, 3, 4}}),
    ([(1, 2), (3, 4), (2, 4)], {1: {1, 2, 3, 4}}),
]


def _families(rows):
    out: dict[int, set[int]] = {}
    for r in rows:
        out.setdefault(r["root"], set()).add(r["node"])
    return out


@pytest.mark.parametrize("pairs,expected", CASES)
def test_components(spark, pairs, expected):
    df = spark.createDataFrame(pairs, "id1 bigint, id2 bigint")
    got = _families(families.connected_components(df).collect())
    assert got == expected


def test_components_per_cell_are_separate(spark):
    df = spark.createDataFrame([(1, 1, 2), (1, 2, 3), (2, 3, 4), (2, 4, 4)], "subzone bigint, id1 bigint, id2 bigint")
    got = {(r["subzone"], r["node"]): r["root"] for r in families.connected_components(df, by=["subzone"]).collect()}
    assert got == {(1, 1): 1, (1, 2): 1, (1, 3): 1, (2, 3): 3, (2, 4): 3}


def test_long_chain_settles(spark):
    chain = [(i, i + 1) for i in range(200)]
    df = spark.createDataFrame(chain[::-1], "id1 bigint, id2 bigint")
    got = _families(families.connected_components(df).collect())
    assert got == {0: set(range(201))}


def test_round_limit_raises(spark):
    chain = [(i, i + 1) for i in range(64)]
    df = spark.createDataFrame(chain, "id1 bigint, id2 bigint")
    with pytest.raises(families.ComponentsDidNotSettle):
        families.connected_components(df, max_rounds=1).collect()


def _greedy(spark, pairs):
    # The input position is the visiting order.
    rows = [(55, a, b, 1.1, 1.2, i) for i, (a, b) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "subzone bigint, id1 bigint, id2 bigint, ra2 double, dec2 double, ord int")
    return {(r["id1"], r["id2"]) for r in families.greedy_families(df, order_by=["ord"]).collect()}


def test_greedy_matches_earlier_assignment(spark):
    assert _greedy(spark, [(1, 5), (5, 1), (9, 1), (1, 9)]) == {(1, 5), (1, 9)}
    assert _greedy(spark, [(5, 1), (1, 5), (9, 1), (1, 9)]) == {(5, 1), (5, 9)}
    assert _greedy(spark, [(1, 5), (5, 1), (9, 5), (5, 9), (10, 9), (9, 10)]) == {(1, 5), (1, 9), (1, 10)}
    assert _greedy(spark, [(23, 19), (1, 1), (2, 9), (1, 3)]) == {(23, 19), (1, 1), (2, 9), (1, 3)}
    # The one-pass rule never merges: (1,2),(3,4),(2,3) stays two families.
    got = _greedy(spark, [(1, 2), (3, 4), (2, 3)])
    assert {p for p, _ in got} == {1, 3}


def test_shortest_hops(spark):
    fam = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (1, 4)], "id1 bigint, id2 bigint")
    pairs = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (1, 3)], "id1 bigint, id2 bigint")
    got = {(r["id2"], r["hops"]) for r in families.shortest_hops(fam, pairs).collect()}
    assert got == {(1, 0), (2, 1), (3, 1), (4, 2)}


def test_greedy_by_component_equals_greedy_by_cell(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for cell in (55, 56):
        for i in range(120):
            a = rnd.randrange(200)
            b = max(0, a + rnd.randrange(-2, 3))
            rows.append((cell, a, b, a * 0.001, b * 0.001, rnd.randrange(1000)))
        rows.append((cell, 3, 3, 0.003, 0.003, 5))
    pairs = spark.createDataFrame(rows, "subzone bigint, id1 bigint, id2 bigint, ra2 double, dec2 double, ord int")
    ids = pairs.select("subzone", F.col("id1").alias("matchid")).union(pairs.select("subzone", "id2")).distinct()
    positions = ids.select("subzone", "matchid", (F.col("matchid") * 0.001).alias("ra"), F.lit(1.0).alias("dec"))
    members = families.cell_families(pairs, positions)
    by_cell = families.greedy_families(pairs, order_by=["ord", "id1", "id2"])
    by_comp = families.greedy_families(pairs, order_by=["ord", "id1", "id2"], members=members)
    assert sorted(by_comp.collect()) == sorted(by_cell.collect())
    assert members.select("subzone", "id1").distinct().count() > 20


def test_seam_families_join_stars_across_ra_zero(spark):
    from skycurves.plans import identities

    arc = 1 / 3600
    # Sources 1 and 2 straddle RA 0 within 0.4"; 3 and 4 are a pair away from the seam;
    # 5 sits alone at the seam; 6 sits exactly on RA 0.
    rows = [
        (1, 360 - 0.2 * arc, 5.01), (2, 0.2 * arc, 5.01),
        (3, 10.5, 5.01), (4, 10.5 + 0.5 * arc, 5.01),
        (5, 359.9999, -3.2), (6, 0.0, 20.3),
    ]
    home = spark.createDataFrame(rows, "matchid bigint, ra double, dec double")
    got = sorted(tuple(r) for r in identities.seam_families(home).collect())
    assert got == [(1, 1), (1, 2), (3, 3), (3, 4), (5, 5), (6, 6)]
    plain = prepare.with_cell_halo(home)
    pairs = match.self_match_cells(plain, 1.5)
    unwrapped = sorted(tuple(r) for r in families.owned_families(families.cell_families(pairs, plain)).collect())
    assert unwrapped == [(1, 1), (2, 2), (3, 3), (3, 4), (5, 5), (6, 6)]


def test_one_pass_takes_many_groups_at_once(spark):
    """Components of one pair each must not cost a call of their own."""
    pairs = spark.range(2000).selectExpr(
        "id % 7 as subzone", "2 * id as id1", "2 * id + 1 as id2", "double(id) as ra2", "double(-id) as dec2")
    members = pairs.selectExpr("subzone", "id1", "explode(array(id1, id2)) as id2")
    got = families.greedy_families(pairs, members=members)
    assert "FlatMapGroups" not in got._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in got.collect()} == {(k % 7, 2 * k, 2 * k + 1, float(k), float(-k)) for k in range(2000)}
