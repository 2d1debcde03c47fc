"""Near-duplicate embeddings by spherical k-means cells and blocked cosine products.

Unit vectors are assigned to the centre with the largest cosine.  A vector is also sent to
every later cell that could hold a partner: one whose border lies within the angle that the
similarity allows.  So each similar pair meets in exactly one cell, and cells find all pairs.
Equal vectors are compared once and counted as often as they occur.

Vectors in clusters rarely reach a second cell, vectors spread evenly reach most.  So the number of
cells is chosen by how many copies of a vector a sample needs.  A cell of one label is one task as long
as it fits a block of ``BLOCK_BYTES``; larger ones are split into block pairs over many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from skycurves.llm.groups import Labels, block_pairs, by_cell, contiguous
from skycurves.operators.families import connected_components
from skycurves.sources import workspace

SAMPLE_ROWS = 20_000
MOST_CELLS = 256
#: Vectors in one block of a comparison, as double precision numbers.
BLOCK_BYTES = 16 << 20
#: Cosines held at once.
TILE = 1 << 21


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1, safely for very large and very small ones."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 15, seed: int = 5) -> np.ndarray:
    """Centres of length 1 that maximise the cosines of their vectors."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        home = (vectors @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, vectors)
        size = np.linalg.norm(sums, axis=1)
        centres = np.where(size[:, None] > 1e-9, sums / np.maximum(size, 1e-9)[:, None], centres)
    return np.unique(centres.round(12), axis=0)


def cells_of(vectors: np.ndarray, centres: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, cells and whether the cell is the row's own, for the own cell and all later ones in reach."""
    cosines = vectors @ centres.T
    home = cosines.argmax(1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-12))
    to_border = (cosines[np.arange(len(vectors)), home][:, None] - cosines) / apart[home]
    reach = np.sqrt(1 - similarity**2) + 1e-9
    row, cell = np.nonzero((to_border <= reach) & (np.arange(len(centres)) >= home[:, None]))
    return row, cell, cell == home[row]


def fit_centres(sample: np.ndarray, largest: int, block: int, similarity: float) -> np.ndarray:
    """Centres of as many cells as need the fewest copies of a vector.

    ``largest`` is the number of vectors of the largest label, of which ``block`` fit a block.  A vector is
    copied to each cell in its reach, and there to each block.
    """
    centres, fewest, cells = sample[:1], np.inf, 2
    while cells <= MOST_CELLS:
        tried = spherical_kmeans(sample, cells)
        reached = len(cells_of(sample[:2000], tried, similarity)[0]) / len(sample[:2000])
        copies = reached * max(1, reached * largest / cells / block)
        if copies >= fewest:
            break
        centres, fewest, cells = tried, copies, 4 * cells
        if copies == reached:
            break
    return centres


def vector_components(vectors: DataFrame, similarity: float = 0.98) -> DataFrame:
    """Links and components of ``vec_id, embedding, label`` rows with equal labels.

    Returns ``vec_id``, ``n_links`` (other vectors at ``similarity`` or more), ``component_id`` (the
    smallest ``vec_id`` reachable) and ``kept`` (the component's first vector).  Null labels and
    vectors that are null, empty, zero or hold null or non-finite numbers link with nothing; vectors of
    different lengths are never alike.  Centres are fitted on at most ``SAMPLE_ROWS`` vectors; all
    vectors are compared.
    """
    spark = vectors.sparkSession
    run = workspace.new_run_dir(spark, "vector-dedup")
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(
        F.col("label").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0), F.lit(False))
    kind, dtype = ("float", np.float32) if vectors.schema["embedding"].dataType.elementType == FloatType() else ("double", np.float64)
    rows = vectors.select("vec_id", "label", F.col("embedding").cast(f"array<{kind}>").alias("embedding"))
    distinct = workspace.materialize(
        rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumn("node", F.xxhash64("label", "embedding", F.lit(1))), f"{run}/distinct")

    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0]
    sample = distinct.select("embedding", F.size("embedding").alias("width")).orderBy("width", F.xxhash64("embedding"))
    widths = distinct.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = widths["width"] if widths else 0
    fitted = sample.where(F.col("width") == width).limit(SAMPLE_ROWS).toArrow().to_pandas()
    centres = fit_centres(unit(np.stack(fitted["embedding"]).astype(float)), largest, BLOCK_BYTES // (8 * width), similarity) if (
        len(fitted)) else np.zeros((1, 1))

    def assign(batches):
        for batch in batches:
            sizes = batch["embedding"].str.len().to_numpy()
            for size in np.unique(sizes):
                part = batch[sizes == size]
                x = np.stack(part["embedding"])
                row, cell, own = cells_of(unit(x.astype(float)), centres, similarity) if size == width else (
                    np.arange(len(part)), np.full(len(part), -int(size)), np.ones(len(part), bool))
                yield part[["label", "node", "copies"]].assign(
                    cells=np.split(cell, np.flatnonzero(own)[1:]), vector=[v.tobytes() for v in x.astype(dtype)])

    reached = distinct.select("label", "node", "copies", "embedding").mapInPandas(
        assign, "label long, node long, copies long, cells array<int>, vector binary")
    placed = reached.select("label", "node", "copies", "vector", F.posexplode("cells").alias("later", "cell")).select(
        "label", "node", "copies", "vector", "cell", (F.col("later") == 0).alias("own"))  # a vector's own cell comes first
    size = F.sum(F.length("vector").cast("long")) * (8 // np.dtype(dtype).itemsize)
    extent = workspace.materialize(
        placed.groupBy("label", "cell").agg(F.ceil(size / BLOCK_BYTES).cast("int").alias("blocks")), f"{run}/extent")
    keys = ["label", "cell", "block_a", "block_b"]
    dealt = by_cell(block_pairs(placed.join(extent, ["label", "cell"]), F.col("blocks"), F.col("node")), keys)

    def compare(batches):
        for group in contiguous(batches, keys):
            x = unit(np.stack([np.frombuffer(v, dtype) for v in group["vector"]]).astype(float))
            block, own = group["block"].to_numpy(), group["own"].to_numpy()
            copies, node = group["copies"].to_numpy(), group["node"].to_numpy()
            a = np.flatnonzero(block == group["block_a"].iat[0])
            b = np.flatnonzero(block == group["block_b"].iat[0])
            apart = group["block_a"].iat[0] != group["block_b"].iat[0]
            links, labels, other, joined = np.zeros(len(x), np.int64), Labels(len(x)), node.copy(), []
            others, step = x[b].T, max(1, TILE // max(1, len(b)))
            for first in range(0, len(a), step):
                i, j = np.nonzero(x[a[first:first + step]] @ others >= similarity)
                i, j = a[first + i], b[j]
                alike = (own[i] | own[j]) & (i != j)
                i, j = i[alike], j[alike]
                if not len(i):
                    continue
                np.add.at(links, i, copies[j])
                if apart:
                    np.add.at(links, j, copies[i])
                starts = np.flatnonzero(np.diff(i, prepend=-1))
                joined += [(node[k], 0, node[m]) for k, near in zip(i[starts], np.split(j, starts[1:])) for m in labels.link(k, near)]
            some = links > 0
            yield pd.DataFrame({"node": node[some], "links": links[some], "other": other[some]})
            if joined:
                yield pd.DataFrame(joined, columns=["node", "links", "other"])

    found = workspace.materialize(dealt.mapInPandas(compare, "node long, links long, other long"), f"{run}/found")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.where("node != other"), "node", "other")
    named = distinct.join(counts, "node", "left").join(roots, "node", "left").select(
        "node", "first", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "node").alias("root"))
    named = workspace.materialize(named.where("copies > 1 or links > 0"), f"{run}/named")
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    named = workspace.materialize(
        named.join(smallest, "root").select("node", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id"),
        f"{run}/components")
    keyed = rows.select("vec_id", F.when(usable, F.xxhash64("label", "embedding", F.lit(1))).alias("node"))
    result = keyed.where("node is not null").join(named, "node", "left").select("vec_id", "n_links", "component_id")
    result = result.unionByName(keyed.where("node is null").select(
        "vec_id", F.lit(None).cast("long").alias("n_links"), F.lit(None).cast("long").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
