"""Alignment of two tokenizers by the bytes that their tokens cover, and which tokens correspond.

Tasks encode texts with both tokenizers and link tokens whose bytes overlap.  How often two ids are
linked is then counted outside memory, as an external sort would:

1. Every run of texts writes its pair-document records in the order of the pairs: left ids parted by
   their low digits (the radix), then left id, then right id, compressed with zstd.
2. A heap merges the sorted runs of a radix part and adds up each pair's documents, at most
   ``FAN_IN`` runs at a time, until one table per part is left.  No part holds more rows than the
   two vocabularies have pairs.
3. That order keeps the pairs of a left id together, so its highest count is known as they pass, and
   counts stream back to the runs, which add them up per document.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycurves.llm.groups import by_cell, contiguous
from skycurves.llm.hashing import chunks
from skycurves.llm.ngram_join import from_planes, pack, planes, unpack
from skycurves.llm.packing import encoder
from skycurves.sources import workspace

RADIX = 64
FAN_IN = 256
RUN_BYTES = 2 << 20


class Side:
    """One tokenizer: its encoder (of a text; for sentencepiece, of a list) and the bytes of its tokens."""

    def __init__(self, encode, tokens: list[bytes]):
        self.encode = encode
        self.tokens = tokens
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.names = {sep: np.array([f"{i}{sep}" for i in range(len(tokens))], "S") for sep in ",|;"}
        self.digits = np.char.str_len(self.names[","])
        self.parted = not any(re.search(rb"[^ ] ", token) for token in tokens)


def byte_level(ranks_file: str) -> Side:
    """A byte-level BPE vocabulary given as ranks; text that looks like a special token is plain text."""
    with open(ranks_file, "rb") as lines:
        ranks = {int(r): base64.b64decode(t) for t, r in map(bytes.split, lines)}
    return Side(encoder(ranks_file, special=False), [ranks.get(i, b"") for i in range(max(ranks) + 1)])


def pieces(model_file: str) -> Side:
    """A sentencepiece vocabulary; its byte pieces stand for single bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return Side(partial(model.encode, num_threads=1), [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
                               for i, name in enumerate(names)])


def _order(left: np.ndarray, right: np.ndarray, sides: tuple[Side, Side]) -> np.ndarray:
    """Pairs as integers that sort by radix part, left id, right id."""
    rows = -(-len(sides[0].tokens) // RADIX)
    return (left % RADIX * rows + left // RADIX) * len(sides[1].tokens) + right


class Aligned:
    """Aligned tokens of distinct stretches of text, each with its leading space.

    Stretches that sentencepiece does not give back byte for byte are not ``whole`` and have no tokens.
    """

    def __init__(self, sources: list[str], sides: tuple[Side, Side]):
        left, right = sides
        self.whole = np.zeros(len(sources), bool)
        ids, self.counts, size = ([], []), np.zeros((2, len(sources)), np.int64), np.zeros(len(sources), np.int64)
        for i, (source, a, b) in enumerate(zip(sources, map(left.encode, sources), right.encode([s[1:] for s in sources]))):
            raw = source.encode("utf-8", "surrogatepass")
            if b"".join(map(right.tokens.__getitem__, b)) == raw:
                self.whole[i], size[i] = True, len(raw)
                self.counts[:, i] = len(a), len(b)
                ids[0].extend(a)
                ids[1].extend(b)
        self.sides, self.ids = sides, [np.array(x, np.int64) for x in ids]
        self.part_ends = np.cumsum(size)
        self.ends = [np.cumsum(side.sizes[x]) for side, x in zip(sides, self.ids)]
        cuts = np.sort(np.concatenate(self.ends), kind="stable")
        again = np.append(False, cuts[1:] == cuts[:-1])[:len(cuts)]
        self.joint, cuts = cuts[again], cuts[~again]
        self.n_groups, self.n_links = self._per_part(self.joint), self._per_part(cuts)
        self.links = _order(*(x[np.searchsorted(e, cuts)] for x, e in zip(self.ids, self.ends)), sides)

    def _per_part(self, ends: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(ends, self.part_ends, side="right"), prepend=0)

    def written(self) -> list[bytes]:
        """Each stretch's groups as ``left,left|right;left|right,right;``."""
        before = np.append(0, self.joint)
        group = [np.searchsorted(self.joint, e) for e in self.ends]
        place = [np.arange(len(group[0])) + np.searchsorted(self.ends[1], before[group[0]], side="right"),
                 np.arange(len(group[1])) + np.searchsorted(self.ends[0], self.joint[group[1]], side="right")]
        out = np.zeros(len(group[0]) + len(group[1]), f"S{max(s.names[','].itemsize for s in self.sides)}")
        size = np.zeros(len(out) + 1, np.int64)
        for s, last in ((0, "|"), (1, ";")):
            side, ids = self.sides[s], self.ids[s]
            closes = self.joint[group[s]] == self.ends[s]
            out[place[s]] = np.where(closes, side.names[last][ids], side.names[","][ids])
            size[place[s] + 1] = side.digits[ids]
        text = out.tobytes().replace(b"\0", b"")
        ends = np.cumsum(size)[np.cumsum(self.counts.sum(axis=0))].tolist()
        return [text[a:b] for a, b in zip([0, *ends[:-1]], ends)]


class Run:
    """Aligned tokens of a run of texts, put together from the distinct words of the run.

    No token of either side reaches from a letter over the space behind it, so a text is the sum of parts
    that begin with their spaces, and each distinct part is aligned once.  That does not hold for texts
    where other white space stands before several spaces, or that end with a space; they are one part, and
    so is every text if the sentencepiece vocabulary has pieces that cross from one word to the next.
    Texts that are empty or have a part that is not whole have no tokens.
    """

    PARTS = re.compile(r" +[^ ]*")
    WHOLE = re.compile(r"[^\S ] (?!\S)| \Z")

    def __init__(self, texts: list[bytes], sides: tuple[Side, Side]):
        index: dict[str, int] = {}
        used, n = [np.zeros(0, np.int64)], np.zeros(len(texts), np.int64)
        for i, raw in enumerate(texts):
            if raw:
                source = " " + raw.decode("utf-8", "surrogatepass")
                parts = self.PARTS.findall(source) if sides[1].parted and not self.WHOLE.search(source) else [source]
                used.append(np.array([index.setdefault(p, len(index)) for p in parts], np.int64))
                n[i] = len(parts)
        self.part, self.text = np.concatenate(used), np.repeat(np.arange(len(texts)), n)
        self.aligned = Aligned(list(index), sides)
        broken = np.zeros(len(texts), bool)
        broken[self.text[~self.aligned.whole[self.part]]] = True
        keep = ~broken[self.text]
        self.part, self.text = self.part[keep], self.text[keep]
        self.ends = np.searchsorted(self.text, np.arange(len(texts)), side="right")
        self.n_a, self.n_b = map(self._total, self.aligned.counts)
        self.n_groups, self.n_links = self._total(self.aligned.n_groups), self._total(self.aligned.n_links)

    def _total(self, of_part: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(of_part[self.part]))[self.ends], prepend=0)

    def digests(self) -> list[str]:
        """SHA-256 of each text's groups, written ``left,left|right;left|right,right``; empty without tokens."""
        written, part, ends = self.aligned.written(), self.part.tolist(), self.ends.tolist()
        return [hashlib.sha256(b"".join([written[p] for p in part[a:b]])[:-1]).hexdigest() if b > a else ""
                for a, b in zip([0, *ends[:-1]], ends)]

    def records(self) -> dict[str, bytes]:
        """The run's distinct pairs in order, the number of texts that hold each, and which texts how often."""
        n = self.aligned.n_links
        first, n = (np.cumsum(n) - n)[self.part], n[self.part]
        at = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
        text_bits = max(len(self.ends) - 1, 0).bit_length()
        key = self.aligned.links[at] << text_bits | np.repeat(self.text, n)
        key.sort()
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
        key, times = key[first], np.diff(first, append=len(key))
        pair, first = np.unique(key >> text_bits, return_index=True)
        holders = np.diff(first, append=len(key))
        return {"pairs": squeeze(pack(pair)), "holders": squeeze(planes(holders)),
                "texts": squeeze(planes((key & (1 << text_bits) - 1).astype(np.uint32))), "times": squeeze(planes(times))}


def squeeze(raw: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(raw)


def spread(raw: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(raw)


def merge_runs(runs: list[tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge compressed sorted runs of (pair, count) with a heap and add up each pair's counts."""

    def read(pairs: bytes, counts: bytes):
        return zip(unpack(spread(pairs), np.int64).tolist(), from_planes(spread(counts), np.int64).tolist())

    merged = groupby(heapq.merge(*(read(*run) for run in runs), key=itemgetter(0)), key=itemgetter(0))
    total = np.array([(pair, sum(n for _, n in same)) for pair, same in merged], np.int64).reshape(-1, 2)
    return total[:, 0].copy(), total[:, 1].copy()


def _encode(docs: DataFrame, files: tuple[str | None, str | None]) -> DataFrame:
    """One row per document; the first of each run also carries the run's records."""

    def scan(batches):
        folder = os.environ.get("TOKENIZER_DIR", "")
        sides = (byte_level(files[0] or os.path.join(folder, "byte_bpe_50k.tiktoken")),
                 pieces(files[1] or os.path.join(folder, "piece_bpe_32k.model")))
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, texts in chunks(batch["text"], RUN_BYTES):
                run = Run(texts, sides)
                out = pd.DataFrame({
                    "doc_id": batch["doc_id"].astype("Int64").array[first:first + len(texts)], "run": number,
                    "place": np.arange(len(texts)), "n_a": run.n_a, "n_b": run.n_b, "n_groups": run.n_groups,
                    "n_links": run.n_links, "groups_sha256": run.digests()})
                records = run.records() if run.n_links.any() else dict.fromkeys(("pairs", "holders", "texts", "times"))
                for name, body in records.items():
                    out[name] = [body] + [None] * (len(texts) - 1)
                yield out
                number += 1

    return docs.select("doc_id", "text").mapInPandas(
        scan, "doc_id long, run long, place long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,"
              " pairs binary, holders binary, texts binary, times binary")


PART = "bucket int, part long, run long, pairs binary, counts binary"


def _radix_parts(rows: int, width: int):
    """Cut every run at the borders of the radix parts."""
    borders = np.arange(1, RADIX) * rows * width

    def cut(batches):
        for batch in batches:
            for run in batch.itertuples():
                pair, count = unpack(spread(run.pairs), np.int64), from_planes(spread(run.holders), np.int64)
                cuts = np.searchsorted(pair, borders)
                yield pd.DataFrame([(k, run.part, run.run, squeeze(pack(p)), squeeze(planes(c))) for k, (p, c) in
                                    enumerate(zip(np.split(pair, cuts), np.split(count, cuts))) if len(p)],
                                   columns=["bucket", "part", "run", "pairs", "counts"])

    return cut


def _merge(batches):
    for cell in contiguous(batches, ["bucket", "part"]):
        pair, count = merge_runs(list(zip(cell["pairs"], cell["counts"])))
        yield pd.DataFrame({"bucket": cell["bucket"].iloc[:1], "part": cell["part"].iloc[:1], "run": -1,
                            "pairs": [squeeze(pack(pair))], "counts": [squeeze(planes(count))]})


def _answers(width: int):
    """Corpus-wide counts of every run's pairs; the counts that are their left id's highest are negated."""

    def look_up(batches):
        known, signed = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for row in batch.itertuples():
                pair = unpack(spread(row.pairs), np.int64)
                if row.run < 0:
                    known, count = pair, from_planes(spread(row.counts), np.int64)
                    left, first = np.unique(known // width, return_index=True)
                    highest = np.repeat(np.maximum.reduceat(count, first), np.diff(first, append=len(known)))
                    signed = np.where(count == highest, -count, count)
                else:
                    yield pd.DataFrame({"run": [row.run], "bucket": [row.bucket],
                                        "counts": [squeeze(planes(signed[np.searchsorted(known, pair)]))]})

    return look_up


def _contributions(batches):
    """Add up the counts of each document's links, run by run."""
    for cell in contiguous(batches, ["run"]):
        own = cell.iloc[0]
        count = np.concatenate([from_planes(spread(c), np.int64) for c in cell["counts"].iloc[1:]])
        count = np.repeat(count, from_planes(spread(own["holders"]), np.int64))
        text, times = from_planes(spread(own["texts"]), np.uint32), from_planes(spread(own["times"]), np.int64)
        sums = np.zeros((2, int(text.max()) + 1), np.int64)
        np.add.at(sums[0], text, times * (count < 0))
        np.add.at(sums[1], text, times * np.abs(count))
        yield pd.DataFrame({"run": own["run"], "place": np.arange(sums.shape[1]), "n_best": sums[0], "count_sum": sums[1]})


def align_tokens(docs: DataFrame, left_file: str | None = None, right_file: str | None = None) -> DataFrame:
    """Align the tokens of every whole text under a byte-level and a sentencepiece vocabulary.

    ``docs`` needs ``doc_id`` and ``text``.  The files default to ``byte_bpe_50k.tiktoken`` and
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names on each machine.  Returns per row of
    ``docs``: ``doc_id``; ``n_a`` and ``n_b``, its tokens; ``n_groups``, the stretches between bytes where
    tokens of both sides end; ``n_links``, the overlapping token pairs; ``n_best``, the links whose ids
    are linked in more documents than (or as many as) the left id with any other; ``count_sum``, those
    numbers of documents summed over all links; ``groups_sha256``.  Texts without tokens (see
    :class:`Run`) have zeros and an empty digest.  Repeated rows count each time.
    """
    spark = docs.sparkSession
    folder = workspace.new_run_dir(spark, "token-alignment")
    ranks = left_file or os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
    model = right_file or os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
    rows, width = -(-len(byte_level(ranks).tokens) // RADIX), len(pieces(model).tokens)
    every = workspace.materialize(_encode(docs, (left_file, right_file)), f"{folder}/runs")
    runs = every.where(F.col("pairs").isNotNull())
    parts = -(-runs.count() // FAN_IN) or 1
    part = F.pmod(F.xxhash64("run"), F.lit(parts))
    cut = workspace.materialize(
        runs.select("run", part.alias("part"), "pairs", "holders").mapInPandas(_radix_parts(rows, width), PART), f"{folder}/parts")
    counted, left = cut, parts
    while True:
        counted = by_cell(counted, ["bucket", "part"]).mapInPandas(_merge, PART)
        if left == 1:
            break
        left = -(-left // FAN_IN)
        counted = counted.withColumn("part", F.col("part") % left)
    table = workspace.materialize(counted, f"{folder}/counts").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    shuffles = int(spark.conf.get("spark.sql.shuffle.partitions"))
    answers = cut.unionByName(table.withColumn("part", F.col("part").cast("long"))).repartition(
        shuffles, "bucket", "part").sortWithinPartitions("bucket", "part", "run").mapInPandas(
        _answers(width), "run long, bucket int, counts binary")
    own = runs.select("run", F.lit(-1).alias("bucket"), "holders", "texts", "times")
    summed = own.unionByName(answers, allowMissingColumns=True).repartition(shuffles, "run").sortWithinPartitions(
        "run", "bucket").mapInPandas(_contributions, "run long, place long, n_best long, count_sum long")
    return every.join(summed, ["run", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256")
