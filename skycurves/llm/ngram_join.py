"""Similar documents by the Jaccard similarity of their word shingles, exactly.

Two documents link when their sets of distinct shingles reach the similarity; the result
names each document's component.  The join works in three steps:

1. *Frequencies.*  Tasks send sorted, delta-coded shingle hashes to the counters of their
   range, which answer how many shingles of each set occur in others.  A set that shares fewer
   than the similarity asks for links with nothing and is done; most long texts end here.  A
   bounded list of the most frequent shingles comes back too.
2. *Candidates.*  With rare shingles first, two similar sets share one among the first
   ``size - ceil(similarity * size) + 1`` shingles of each.  Those prefixes are indexed, and sets
   in one index list whose sizes allow the similarity are chained together, first inside each run
   and then across runs, so a list of n sets makes n links and not all pairs.
3. *Comparison.*  The sets of each candidate component are compared exactly.  Index lists are
   ordered by set size, so a set skips the leading positions that are too small for it; the overlap
   counts of a set are derived from those of the set before it by the shingles in which they differ.
   Large components are split into block pairs over many tasks.

The frequent-shingle list steers only the order of shingles; results do not depend on it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycurves.llm.groups import Labels, block_pairs, by_cell, contiguous, small_batches
from skycurves.llm.hashing import U64, chunks, mix, shingle_sets
from skycurves.operators.families import connected_components
from skycurves.sources import workspace

#: Most frequent shingles kept as ordering hints (9 bytes each in every task).
FREQUENT = 1 << 19
#: Shingles that a counter sorts at a time.
SLICE = 1 << 19
#: Sets and shingles in one block of a comparison.
BLOCK_SETS, BLOCK_SHINGLES = 64, 1 << 20
#: Most bits in the filter of document keys (16 MB), and bits in one of Spark's bitmaps.
FILTER_BITS, WORD_BITS = 1 << 27, 1 << 15


def planes(values: np.ndarray) -> bytes:
    """Unsigned integers as byte planes, whose high planes compress to nothing."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(raw: bytes, dtype: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def pack(values: np.ndarray) -> bytes:
    """Sorted integers as the byte planes of their differences."""
    return planes(np.diff(values, prepend=values.dtype.type(0)))


def unpack(raw: bytes, dtype: type) -> np.ndarray:
    return np.cumsum(from_planes(raw, dtype), dtype=dtype)


def _signatures(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One 64-bit hash per set, equal for equal sets; 0 for empty ones."""
    sums = np.concatenate((np.zeros(1, U64), np.cumsum(mix(values ^ U64(0x5BD1E995)), dtype=U64)))
    ends = np.cumsum(counts)
    return np.where(counts > 0, mix(sums[ends] - sums[ends - counts] + counts.astype(U64)), U64(0)).view(np.int64)


def _runs(batches, width: int):
    """Runs of rows with bounded text, as ``(rows, shingles, set sizes)``."""
    for batch in batches:
        for first, texts in chunks(batch["text"]):
            yield batch.iloc[first:first + len(texts)], *shingle_sets(texts, width)


def _fresh(signature: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The first of each group of equal sets, empty ones left out."""
    fresh = np.zeros(len(counts), bool)
    fresh[np.unique(signature, return_index=True)[1]] = True
    return fresh & (counts > 0)


def _row() -> Column:
    """Key of a row by its id and text; only exact repeats of a row share it."""
    return F.xxhash64("doc_id", F.col("doc_id").isNull(), "text")


def _profile(docs: DataFrame, width: int, buckets: int) -> DataFrame:
    """Size, signature and number of shared shingles of every document, and the frequent shingles.

    Each run of texts sends its distinct shingles (40 bits) to the counters of their ranges, which
    answer with the number of shingles per document that other runs hold too.  Answers name documents
    by their place in the run, and runs by a digest of their sets: if a repeated task reads its rows in
    another order, which scans of files never do, the job fails instead of crediting other documents.
    """

    def scan(batches):
        part = TaskContext.get().partitionId()
        for number, (batch, values, counts) in enumerate(_runs(batches, width)):
            signature = _signatures(values, counts)
            fresh = _fresh(signature, counts)
            token = values[np.repeat(fresh, counts)] >> U64(24)
            order = np.argsort(token)
            token, owner = token[order], np.repeat(np.flatnonzero(fresh), counts[fresh])[order]
            start = np.flatnonzero(np.append(True, token[1:] != token[:-1])[:len(token)])
            times = np.diff(start, append=len(token))
            shared = np.bincount(owner[np.repeat(times > 1, times)], minlength=len(batch))
            ids = batch["doc_id"].astype("Int64")
            digest = hashlib.blake2b(signature.tobytes(), digest_size=8, key=f"{part} {number}".encode()).digest()
            key = int.from_bytes(digest, "big") >> 1
            rows = [{"bucket": number % buckets, "batch": key, "ids": ids.fillna(0).to_numpy(np.int64).tobytes(),
                     "known": ids.notna().to_numpy(bool).tobytes(),
                     "keys": batch["row"].to_numpy(np.int64).tobytes(), "sizes": counts.astype(np.int64).tobytes(),
                     "signatures": signature.tobytes(), "shared": shared.astype(np.int64).tobytes()}]
            token, owner = token[start], np.where(times == 1, owner[start], 0).astype(np.uint32)
            cuts = np.searchsorted(token, np.array([(k << 40) // buckets for k in range(buckets + 1)], U64))
            rows += [{"bucket": k, "batch": key, "tokens": pack(token[a:b]), "refs": planes(owner[a:b]),
                      "times": planes(times[a:b].astype(np.uint32))} for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            yield pd.DataFrame(rows, columns=columns)

    def count(batches):
        heard = []
        for batch in batches:
            own = batch["tokens"].isna()
            yield batch[own]
            heard += [(r.bucket, r.batch, unpack(r.tokens, U64), from_planes(r.refs, np.uint32), from_planes(r.times, np.uint32))
                      for r in batch[~own].itertuples()]
        if not heard:
            return
        answers, often = [[] for _ in heard], []
        low, high = min(h[2][0] for h in heard), max(h[2][-1] for h in heard)
        slices = 1 + sum(len(h[2]) for h in heard) // SLICE
        borders = low + np.arange(1, slices + 1, dtype=U64) * ((high - low) // U64(slices) + U64(1))
        cuts = [np.concatenate(([0], np.searchsorted(h[2], borders))) for h in heard]
        for k in range(slices):  # one part of the range at a time, so that sorting needs little memory
            parts = [(i, slice(c[k], c[k + 1])) for i, c in enumerate(cuts) if c[k + 1] > c[k]]
            if not parts:
                continue
            token, at = np.unique(np.concatenate([heard[i][2][p] for i, p in parts]), return_inverse=True)
            total = np.bincount(at, np.concatenate([heard[i][4][p] for i, p in parts])).astype(np.int64)
            begin = 0
            for i, p in parts:
                refs, times = heard[i][3][p], heard[i][4][p]
                answers[i].append(refs[(times == 1) & (total[at[begin:begin + len(refs)]] > 1)])
                begin += len(refs)
            often.append((token[total >= 4] >> U64(8), total[total >= 4]))
        rows = []
        for (bucket, key, *_), found in zip(heard, answers):
            refs, n = np.unique(np.concatenate(found), return_counts=True)
            rows.append({"bucket": bucket, "batch": key, "refs": planes(refs), "times": planes(n.astype(np.uint32))})
        rows.append({"bucket": bucket, "batch": -1 - bucket, "tokens": np.concatenate([t for t, _ in often]).tobytes(),
                     "sizes": np.concatenate([n for _, n in often]).tobytes()})
        yield pd.DataFrame(rows, columns=columns)

    def settle(batches):
        for cell in contiguous(batches, ["batch"]):
            if cell["batch"].iat[0] < 0:
                for row in cell.itertuples():
                    shingle = np.frombuffer(row.tokens, np.int64)
                    yield pd.DataFrame({"doc_id": pd.array([None] * len(shingle), "Int64"), "row": 0, "size": np.frombuffer(row.sizes, np.int64),
                                        "signature": 0, "shared": 0, "shingle": shingle})
                continue
            own = cell[cell["ids"].notna()].iloc[0]
            shared = np.frombuffer(own["shared"], np.int64).copy()
            for row in cell[cell["ids"].isna()].itertuples():
                shared[from_planes(row.refs, np.uint32)] += from_planes(row.times, np.uint32)
            ids = pd.arrays.IntegerArray(np.frombuffer(own["ids"], np.int64).copy(), ~np.frombuffer(own["known"], bool))
            yield pd.DataFrame({"doc_id": ids, "row": np.frombuffer(own["keys"], np.int64), "size": np.frombuffer(own["sizes"], np.int64),
                                "signature": np.frombuffer(own["signatures"], np.int64), "shared": shared,
                                "shingle": pd.array([None] * len(ids), "Int64")})

    columns = ["bucket", "batch", "ids", "known", "keys", "sizes", "signatures", "shared", "tokens", "refs", "times"]
    schema = "bucket int, batch long, " + ", ".join(f"{c} binary" for c in columns[2:])
    counted = docs.select("doc_id", "text", _row().alias("row")).mapInPandas(scan, schema).repartitionById(
        buckets, "bucket").mapInPandas(count, schema)
    return by_cell(counted, ["batch"]).mapInPandas(
        settle, "doc_id long, row long, size long, signature long, shared long, shingle long")


def _frequent(profile: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles (32-bit, sorted) and the power of two of their frequency."""
    counted = profile.where(F.col("shingle").isNotNull()).select(
        "shingle", F.floor(F.log2("size")).cast("int").alias("level"))
    lowest, total = 64, 0
    for level, n in sorted(((r["level"], r["count"]) for r in counted.groupBy("level").count().collect()), reverse=True):
        total += n
        if total > limit:
            break
        lowest = level
    rows = counted.where(F.col("level") >= lowest).toArrow()  # columns: a row object each would take 30 times the memory
    shingle, level = rows["shingle"].to_numpy().astype(np.uint32), rows["level"].to_numpy().astype(np.uint8)
    order = np.argsort(shingle)
    return shingle[order], level[order]


def _chain(token: np.ndarray, size: np.ndarray, node: np.ndarray, percent: int):
    """Link neighbours by size within each index list; thin lists to the ends of their size classes.

    Returns the distinct links and the positions of the entries that stand for all others: any set
    that could link with a dropped entry can also link with one of the kept ones.
    """
    order = np.lexsort((node, size, token))
    token, size, node = token[order], size[order], node[order]
    near = (token[1:] == token[:-1]) & (100 * size[:-1] >= percent * size[1:]) & (node[1:] != node[:-1])
    links = np.unique(np.column_stack((node[:-1][near], node[1:][near])), axis=0)
    grade = np.floor(np.log(size) / -np.log(percent / 100) + 1e-9)
    edge = np.ones(len(token) + 1, bool)
    edge[1:-1] = (token[1:] != token[:-1]) | (grade[1:] != grade[:-1])
    return links, order[edge[:-1] | edge[1:]]


def _stars(links: np.ndarray) -> np.ndarray:
    """The same components with every node linked to the smallest of its component."""
    nodes, ends = np.unique(links, return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all():
            break
    far = root != np.arange(len(nodes))
    return np.column_stack((nodes[root[far]], nodes[far]))


def _candidates(docs: DataFrame, frequent, width: int, percent: int, buckets: int) -> DataFrame:
    """Links ``(a, b)`` between set signatures whose components hold every similar pair."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    blank = {"tokens": b"", "refs": b"", "sets": b"", "sizes": b"", "links": b""}

    def prefixes(values, counts):
        """The rare-first prefix of every set: tokens and owners."""
        hot, level = shared.value
        grade = np.zeros(len(values), np.uint8)
        if len(hot):
            short = (values >> U64(32)).astype(np.uint32)
            maybe = np.zeros(1 << 20, bool)
            maybe[hot >> 12] = True
            some = np.flatnonzero(maybe[short >> 12])
            at = np.minimum(np.searchsorted(hot, short[some]), len(hot) - 1)
            grade[some] = np.where(hot[at] == short[some], level[at], 0)
        ends = np.cumsum(counts)
        keep = []
        length = counts - -(-percent * counts // 100) + 1
        busy = np.add.reduceat(np.append(grade, 0).astype(np.int64), ends - counts) > 0
        for a, b, n, mixed in zip(ends - counts, ends, length, busy):
            keep.append(a + np.argsort(grade[a:b], kind="stable")[:n] if mixed else np.arange(a, min(b, a + n)))
        return np.concatenate(keep), np.repeat(np.arange(len(counts)), [len(k) for k in keep])

    def index(batches):
        for number, (_, values, counts) in enumerate(_runs(batches, width)):
            signature = _signatures(values, counts)
            fresh = _fresh(signature, counts)
            if not fresh.any():
                continue
            values, counts, signature = values[np.repeat(fresh, counts)], counts[fresh], signature[fresh]
            at, owner = prefixes(values, counts)
            token = values[at] >> U64(16)
            links, kept = _chain(token, counts[owner], signature[owner], percent)
            kept = kept[np.argsort(token[kept], kind="stable")]
            token, owner = token[kept], owner[kept].astype(np.uint32)
            cuts = np.searchsorted(token, np.array([(k << 48) // buckets for k in range(buckets + 1)], U64))
            rows = [blank | {"bucket": number % buckets, "links": links.tobytes()}]
            for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if b > a:
                    used, refs = np.unique(owner[a:b], return_inverse=True)
                    rows.append(blank | {"bucket": k, "tokens": pack(token[a:b]), "sets": signature[used].tobytes(),
                                         "refs": planes(refs.astype(np.uint32)),
                                         "sizes": counts[used].astype(np.uint32).tobytes()})
            yield pd.DataFrame(rows)

    def meet(batches):
        tokens, sizes, nodes, links = [], [], [], [np.zeros((0, 2), np.int64)]
        for batch in batches:
            for row in batch.itertuples():
                if row.links:
                    links.append(np.frombuffer(row.links, np.int64).reshape(-1, 2))
                if row.tokens:
                    refs = from_planes(row.refs, np.uint32)
                    tokens.append(unpack(row.tokens, np.uint64))
                    sizes.append(np.frombuffer(row.sizes, np.uint32)[refs])
                    nodes.append(np.frombuffer(row.sets, np.int64)[refs])
        if tokens:
            token = np.concatenate(tokens)
            order = np.argsort(token)
            same = token[order[1:]] == token[order[:-1]]
            both = order[np.append(same, False) | np.append(False, same)]
            links.append(_chain(token[both], np.concatenate(sizes)[both].astype(np.int64),
                                np.concatenate(nodes)[both], percent)[0])
        found = _stars(np.concatenate(links))
        yield pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})

    schema = "bucket int, tokens binary, refs binary, sets binary, sizes binary, links binary"
    return docs.select("text").mapInPandas(index, schema).repartitionById(buckets, "bucket").mapInPandas(
        meet, "a long, b long")


def similar_sets(queries: list[np.ndarray], targets: list[np.ndarray], percent: int):
    """For every query set, the positions of the target sets that reach the similarity.

    Both lists hold sorted arrays of distinct shingles in ascending size.  Yields
    ``(query, positions)`` for queries with any.
    """
    if not queries or not targets:
        return
    sizes = np.array([len(t) for t in targets])
    tokens, token = np.unique(np.concatenate(targets), return_inverse=True)
    rank = np.repeat(np.arange(len(targets)), sizes)
    lists = np.sort(token.astype(np.int64) * len(targets) + rank)
    ends = np.searchsorted(lists, np.arange(1, len(tokens) + 1) * len(targets))
    lists %= len(targets)

    def count(wanted: np.ndarray, skip: int) -> np.ndarray:
        """How many of the wanted tokens each target holds, lists read from position ``skip`` on."""
        starts = ends[wanted - 1] * (wanted > 0)
        if skip:
            starts = starts + np.array([np.searchsorted(lists[a:b], skip) for a, b in zip(starts, ends[wanted])], int)
        n = ends[wanted] - starts
        at = np.repeat(starts - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.bincount(lists[at], minlength=len(targets))

    last, overlap, skipped = np.zeros(0, np.int64), np.zeros(len(targets), np.int64), 0
    for i, query in enumerate(queries):
        at = np.minimum(np.searchsorted(tokens, query), len(tokens) - 1)
        known = at[tokens[at] == query]
        gone = np.setdiff1d(last, known, assume_unique=True)
        new = np.setdiff1d(known, last, assume_unique=True)
        if len(gone) + len(new) < len(known):
            overlap = overlap - count(gone, skipped) + count(new, skipped)
        else:
            skipped = int(np.searchsorted(sizes * 100, percent * len(query)))
            overlap = count(known, skipped)
        last = known
        linked = np.flatnonzero((overlap > 0) & (100 * overlap >= percent * (len(query) + sizes - overlap)))
        linked = linked[linked >= skipped]
        if len(linked):
            yield i, linked


def _compare(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Exact links ``(a, b)`` between the set signatures of candidate components; enough to connect all that link."""

    def read(batches):
        for batch, values, counts in _runs(batches, width):
            ends = np.cumsum(counts)
            sets = [values[e - n:e].tobytes() for e, n in zip(ends, counts)]
            right = (_signatures(values, counts) == batch["signature"].to_numpy()) & ~batch["signature"].duplicated()
            yield batch[["root", "blocks", "signature"]].assign(shingles=sets)[right]

    def compare(batches):
        for cell in contiguous(batches, ["root", "block_a", "block_b"]):
            cell = cell.drop_duplicates("signature")  # rows with equal keys bring their set once each
            order = np.argsort(cell["shingles"].str.len().to_numpy(), kind="stable")
            ids, block = cell["signature"].to_numpy()[order], cell["block"].to_numpy()[order]
            sets = [np.frombuffer(raw, U64) for raw in cell["shingles"].to_numpy()[order]]
            left = np.flatnonzero(block == cell["block_a"].iat[0])
            right = np.flatnonzero(block == cell["block_b"].iat[0])
            labels, links = Labels(len(ids)), []
            for i, linked in similar_sets([sets[k] for k in left], [sets[k] for k in right], percent):
                links += [(ids[left[i]], ids[k]) for k in labels.link(left[i], right[linked])]
            if links:
                yield pd.DataFrame(links, columns=["a", "b"])

    sets = members.mapInPandas(read, "root long, blocks int, signature long, shingles binary")
    cells = by_cell(block_pairs(sets, F.col("blocks"), F.col("signature")), ["root", "block_a", "block_b"])
    return cells.mapInPandas(compare, "a long, b long")


def _keyed(docs: DataFrame, keys: DataFrame, most_bits: int = FILTER_BITS) -> DataFrame:
    """Texts of the documents whose key ``row`` is in ``keys``, with its other columns.

    A bitmap of hashed keys, sent to every task, drops most other texts before the join, so that they
    are not shuffled.  It has 32 bits a key up to ``most_bits``; beyond that more texts pass, and the
    join still decides.
    """
    bits = min(most_bits, max(WORD_BITS, 1 << (32 * keys.count()).bit_length()))
    place = F.pmod("row", F.lit(bits))
    words = keys.select(place.alias("at")).groupBy(F.floor(F.col("at") / WORD_BITS).alias("word")).agg(
        F.bitmap_construct_agg(F.col("at") % WORD_BITS).alias("bits")).collect()
    table = np.zeros((bits // WORD_BITS, WORD_BITS // 8), np.uint8)
    for word in words:
        table[word["word"]] = np.frombuffer(word["bits"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(table.ravel())

    @F.pandas_udf("boolean")
    def listed(at: pd.Series) -> pd.Series:
        at = at.to_numpy()
        return pd.Series((shared.value[at >> 3] >> (at & 7)) & 1 == 1)

    return docs.select("text", _row().alias("row")).where(listed(place)).join(keys, "row").drop("row")


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """:func:`_groups` with all Python steps run in small batches, since rows carry texts and shingle sets."""
    with small_batches(docs.sparkSession):
        return _groups(docs, width, percent)


def _groups(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Every row's ``doc_id``, key ``row``, ``size``, group ``root`` (null if it links with no other) and ``component``."""
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    run = workspace.new_run_dir(spark, "ngram-join")
    profile = workspace.materialize(_profile(docs, width, buckets), f"{run}/profile")
    every = profile.where(F.col("shingle").isNull())
    full = every.where("size > 0")
    first = workspace.materialize(
        full.groupBy("signature", "size").agg(F.min("doc_id").alias("first"), F.min("row").alias("row"),
                                              F.count("*").alias("copies"), F.max("shared").alias("shared")), f"{run}/first")
    able = first.where(100 * F.col("shared") >= percent * F.col("size"))
    texts = workspace.materialize(_keyed(docs, able.select("row", "signature")), f"{run}/texts")

    links = workspace.materialize(
        _candidates(texts, _frequent(profile, FREQUENT), width, percent, buckets), f"{run}/links")
    rooted = workspace.materialize(
        connected_components(links, "a", "b").withColumnRenamed("node", "signature"), f"{run}/candidates")
    members = rooted.join(able, "signature")
    extent = members.groupBy("root").agg(F.count("*").alias("n"), F.sum("size").alias("shingles"))
    blocks = F.greatest(F.least(F.ceil(F.col("n") / BLOCK_SETS), F.lit(16)), F.ceil(F.col("shingles") / BLOCK_SHINGLES))
    members = members.join(extent.where("n > 1").select("root", blocks.cast("int").alias("blocks")), "root").select(
        "signature", "root", "blocks")
    similar = workspace.materialize(_compare(texts.join(members, "signature"), width, percent), f"{run}/similar")
    linked = workspace.materialize(
        first.join(connected_components(similar, "a", "b").withColumnRenamed("node", "signature"), "signature", "left")
        .where((F.col("copies") > 1) | F.col("root").isNotNull())
        .select("signature", "size", "first", F.coalesce("root", "signature").alias("root")), f"{run}/linked")
    smallest = linked.groupBy("root").agg(F.min("first").alias("component"))
    named = workspace.materialize(
        linked.join(smallest, "root").select("signature", "size", "root", "component"), f"{run}/components")
    columns = ["doc_id", "row", "size", "root", "component"]
    return full.join(named, ["signature", "size"], "left").select(columns).unionByName(
        every.where("size = 0").select("doc_id", "row", "size"), allowMissingColumns=True)


def ngram_components(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Component of every document under the similarity join.

    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable by links.  Null texts and texts
    without words have no shingles and link with nothing; rows of a repeated id are compared
    by their own text; rows without id keep a null component unless their text is linked.
    """
    return _grouped(docs, width, percent).select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def one_of_similar(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """One row of each group of near copies, that with the smallest id, and every row that has no copy.

    Rows are told apart by id and text, so different texts of one id are judged on their own, and
    of exact repeats of a row one stays.  Rows without id stay only where no copy has one.
    """
    run = workspace.new_run_dir(docs.sparkSession, "one-of-similar")
    rows = _grouped(docs, width, percent).where(F.col("root").isNotNull()).groupBy("root", "row").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("times"))
    rows = workspace.materialize(rows, f"{run}/rows")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = rows.groupBy("root").agg(F.min_by("row", order).alias("kept"))
    copies = workspace.materialize(
        rows.join(kept, "root").where("row != kept or times > 1").select("row", (F.col("row") == F.col("kept")).alias("stays")),
        f"{run}/copies")
    keyed = docs.select(F.struct("*").alias("document"), _row().alias("row"))
    single = keyed.join(copies, "row", "left_anti")
    repeated = keyed.join(copies.where("stays"), "row", "left_semi").dropDuplicates(["row"])
    return single.unionByName(repeated).select("document.*")
