"""Families: sources that are one star, as connected components of a match graph.

:func:`connected_components` runs the large-star / small-star algorithm
(Kiveris et al. 2014, "Connected Components in MapReduce and Beyond") as
DataFrame joins and aggregates.  Each round is a handful of shuffles keyed by
node; the edge table is checkpointed after every round so lineage stays short,
and the loop stops when the edge set is a forest of stars centred on each
component's smallest id -- an exact test, not a heuristic.  Components can be
computed inside groups (``by``, e.g. per sky cell) or over the whole graph.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycurves.functions import sky


class ComponentsDidNotSettle(RuntimeError):
    """Raised when connected components are still changing after the round limit."""


def _undirected(edges: DataFrame, by: list[str]) -> DataFrame:
    """Both directions of every non-loop edge, as (by..., u, v)."""
    e = edges.where(F.col("u") != F.col("v"))
    return e.select(*by, "u", "v").unionByName(e.select(*by, F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame, by: list[str]) -> DataFrame:
    """Link every neighbour larger than u to the smallest id of u's neighbourhood."""
    both = _undirected(edges, by)
    low = both.groupBy(*by, "u").agg(F.min("v").alias("m"))
    return (
        both.join(low, [*by, "u"])
        .where(F.col("v") > F.col("u"))
        .select(*by, F.col("v").alias("u"), F.least(F.col("m"), F.col("u")).alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame, by: list[str]) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them (edges are (big, small))."""
    low = edges.groupBy(*by, "u").agg(F.min("v").alias("m"))
    linked = edges.join(low, [*by, "u"]).select(*by, F.col("v").alias("u"), F.col("m").alias("v"))
    return (
        linked.where(F.col("u") != F.col("v"))
        .unionByName(low.select(*by, "u", F.col("m").alias("v")))
        .distinct()
    )


def _is_star_forest(edges: DataFrame, by: list[str]) -> bool:
    """True when every child has one parent and no parent is itself a child."""
    roles = edges.select(*by, F.col("u").alias("n"), F.lit(1).alias("child"), F.lit(0).alias("parent")).unionByName(
        edges.select(*by, F.col("v").alias("n"), F.lit(0).alias("child"), F.lit(1).alias("parent"))
    )
    per_node = roles.groupBy(*by, "n").agg(F.sum("child").alias("c"), F.max("parent").alias("p"))
    bad = per_node.where((F.col("c") > 1) | ((F.col("c") >= 1) & (F.col("p") == 1)))
    return bad.limit(1).count() == 0


def connected_components(
    pairs: DataFrame,
    src: str = "id1",
    dst: str = "id2",
    by: Iterable[str] = (),
    max_rounds: int = 64,
    checkpoint: bool = True,
) -> DataFrame:
    """Map every node of ``pairs`` to the smallest id of its connected component.

    Returns ``(by..., node, root)`` with one row per distinct node (per group).
    Self-pairs add a node without an edge.  Raises
    :class:`ComponentsDidNotSettle` if the components have not settled after
    ``max_rounds`` rounds.
    """
    by = list(by)
    base = pairs.select(*by, F.col(src).alias("u"), F.col(dst).alias("v"))
    nodes = base.select(*by, F.col("u").alias("node")).unionByName(base.select(*by, F.col("v").alias("node"))).distinct()
    # Orient every edge from the larger to the smaller id.
    edges = base.where(F.col("u") != F.col("v")).select(
        *by, F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).distinct()
    if checkpoint:
        edges = edges.checkpoint()
    settled = False
    for _ in range(max_rounds):
        edges = _small_star(_large_star(edges, by), by)
        if checkpoint:
            edges = edges.checkpoint()
        if _is_star_forest(edges, by):
            settled = True
            break
    if not settled:
        raise ComponentsDidNotSettle(f"components still changing after {max_rounds} rounds")
    parent = edges.select(*by, F.col("u").alias("node"), F.col("v").alias("root"))
    return nodes.join(parent, [*by, "node"], "left").select(
        *by, "node", F.coalesce(F.col("root"), F.col("node")).alias("root")
    )


def cell_families(pairs: DataFrame, positions: DataFrame, cell: str = "subzone") -> DataFrame:
    """Families inside each cell, before ownership.

    One row per (cell, member): ``id1`` = the family's smallest id, ``id2`` =
    the member, ``ra``/``dec`` = the member's position row in that cell.
    """
    comps = connected_components(pairs, by=[cell])
    pos = positions.select(F.col(cell), F.col("matchid").alias("node"), "ra", "dec")
    return comps.join(pos, [cell, "node"], "inner").select(
        cell, F.col("root").alias("id1"), F.col("node").alias("id2"), "ra", "dec"
    )


def owned_families(members: DataFrame, cell: str = "subzone", wrap_ra: bool = False) -> DataFrame:
    """Keep a family only in the cell that holds its centroid.

    The centroid averages the member rows of the family in that cell, so each
    member's position counts once.  With ``wrap_ra`` (cells whose halo copies
    are shifted across RA 0/360) the centroid's RA is taken modulo 360.
    Returns the distinct ``(id1, id2)`` pairs.
    """
    centroid = members.groupBy(cell, "id1").agg(F.avg("ra").alias("mra"), F.avg("dec").alias("mdec"))
    mra = F.pmod(F.col("mra"), F.lit(360.0)) if wrap_ra else F.col("mra")
    owned = centroid.where(sky.subzone(sky.zone("mdec"), mra) == F.col(cell)).select(cell, "id1")
    return members.join(owned, [cell, "id1"], "left_semi").select("id1", "id2").distinct()


def global_families(pairs: DataFrame) -> DataFrame:
    """Whole-graph families: one row per source, ``id1`` = smallest id of its component."""
    comps = connected_components(pairs)
    return comps.select(F.col("root").alias("id1"), F.col("node").alias("id2"))


def _greedy_pass(batches: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """One ordered pass over sorted pairs, assigning members to the first primary seen.

    What is known of ids is dropped when ``keys`` change, so memory stays at one group's ids.
    """
    group, primaries, owner = None, set(), {}
    for batch in batches:
        places, owners, members = [], [], []
        columns = zip(zip(*[batch[k].tolist() for k in keys]), batch["id1"].tolist(), batch["id2"].tolist())
        for at, (key, a, b) in enumerate(columns):
            if key != group:
                group, primaries, owner = key, set(), {}
            if a in primaries:
                if b in owner:
                    continue
                p, m = a, b
            elif b in primaries:
                if a in owner:
                    continue
                p, m = b, a
            elif a in owner:
                p, m = owner[a], b
            elif b in owner:
                p, m = owner[b], a
            else:
                p, m = a, b
                primaries.add(a)
            owner[m] = p
            places.append(at)
            owners.append(p)
            members.append(m)
        kept = batch.iloc[places]
        yield pd.DataFrame({
            keys[0]: kept[keys[0]].to_numpy(), "id1": np.array(owners, np.int64), "id2": np.array(members, np.int64),
            "ra": kept["ra2"].to_numpy(), "dec": kept["dec2"].to_numpy()})


def greedy_families(
    pairs: DataFrame, cell: str = "subzone", order_by: list[str] | None = None, members: DataFrame | None = None,
) -> DataFrame:
    """The earlier one-pass family assignment, per cell, in a fixed pair order.

    Pairs of a cell are visited in ``order_by`` order (default ``id1, id2``).
    The first rule that fits applies: a pair touching a primary adds the other
    id unless it is already assigned; a pair touching an assigned id adds the
    other to that id's family; otherwise ``id1`` becomes a primary.  Families
    are never merged, and rows carry the second id's position, as the earlier
    assignment wrote them.  Returns ``(cell, id1, id2, ra, dec)``.

    A pair only reads and changes what is known of its own two ids, so the
    connected components of a cell's pairs can be visited apart, each in the
    same order.  Given ``members`` (``cell, id1`` = component, ``id2`` =
    member, as from :func:`cell_families`), each component is one group of
    the pass, so a dense cell is spread over many tasks; without it each cell
    is one group.  A task passes over all its groups in one go, as most hold a few pairs.
    """
    order = order_by or ["id1", "id2"]

    schema = f"{cell} bigint, id1 bigint, id2 bigint, ra double, dec double"
    extra = [c for c in order if c not in (cell, "id1", "id2", "ra2", "dec2")]
    rows = pairs.select(cell, "id1", "id2", "ra2", "dec2", *extra)
    keys = [cell]
    if members is not None:
        comp = members.select(cell, F.col("id2").alias("id1"), F.col("id1").alias("_comp")).distinct()
        rows = rows.join(comp, [cell, "id1"], "inner")
        keys = [cell, "_comp"]
    dealt = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    return dealt.mapInPandas(lambda batches: _greedy_pass(batches, keys), schema)


def shortest_hops(families: DataFrame, pairs: DataFrame) -> DataFrame:
    """Shortest chain length, in pairs, from every member to its family's primary.

    A breadth-first search from all primaries at once, one join per hop, on the
    distinct undirected edges of ``pairs``.  Returns ``(id1, id2, hops)`` for
    every member, the primary itself with 0 hops.
    """
    edges = pairs.where(F.col("id1") != F.col("id2")).select(F.col("id1").alias("a"), F.col("id2").alias("b"))
    edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    edges = edges.checkpoint()
    roots = families.select("id1").distinct()
    seen = roots.select("id1", F.col("id1").alias("node"), F.lit(0).alias("hops")).checkpoint()
    frontier = seen
    for step in itertools.count(1):
        nxt = (
            frontier.join(edges, frontier["node"] == edges["a"])
            .select("id1", F.col("b").alias("node"))
            .distinct()
            .join(seen.select("id1", "node"), ["id1", "node"], "left_anti")
            .withColumn("hops", F.lit(step))
            .checkpoint()
        )
        if nxt.limit(1).count() == 0:
            break
        seen = seen.unionByName(nxt).checkpoint()
        frontier = nxt
    return families.join(seen.withColumnRenamed("node", "id2"), ["id1", "id2"], "left").select(
        "id1", "id2", F.col("hops").cast("int").alias("hops")
    )
