"""Packing tokenised documents into training sequences by reciprocal-capacity classes.

A piece whose length lies in ``(capacity / (k + 1), capacity / k]`` belongs to class k, and a
sequence of class k takes exactly k pieces.  Documents are cut so that almost all pieces have
a length that fills its class without a gap: whole sequences, then halves, quarters and so on
down to ``GRAIN`` tokens, and one short tail.  Workers pack their share independently; the
few pieces that do not fill a sequence of their class share the worker's last sequences.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycurves.sources import workspace

CAPACITY = 2048
GRAIN = 128
END_OF_TEXT = 1
WORKER_TOKENS = 4_000_000
#: White space from this length on needs an encoder that does not backtrack.
LONG_SPACE = 50_000

#: How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def added_tokens(vocabulary_file: str) -> dict[str, int]:
    """Tokens that a vocabulary holds besides its merged bytes, with their ids; none without such a file."""
    if not os.path.exists(vocabulary_file):
        return {}
    with open(vocabulary_file, encoding="utf-8") as file:
        added = json.load(file)["added_tokens"]
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
        raise ValueError(f"{vocabulary_file}: added tokens that depend on the text around them")
    return {t["content"]: t["id"] for t in added}


def encoder(ranks_file: str, special: bool = True):
    """A function from text to token ids.

    The vocabulary's added tokens are read from the ``.json`` file beside the ranks.  Where a text holds one,
    it becomes that token's id, and the parts around it are encoded on their own; without ``special`` such
    text is encoded like any other.  Texts with very long white space, which the fast encoder cannot split,
    are encoded from that file as well.
    """
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    vocabulary_file = os.path.splitext(ranks_file)[0] + ".json"
    added = added_tokens(vocabulary_file) if special else {}
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)

    @functools.cache
    def patient():
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(vocabulary_file)
        tokenizer.encode_special_tokens = not special
        return tokenizer

    def encode(text: str) -> list[int]:
        if len(text) > LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
            return patient().encode(text, add_special_tokens=False).ids
        if added and any(token in text for token in added):
            return encoding.encode(text, allowed_special="all")
        return encoding.encode_ordinary(text)

    return encode


def cut(length: int, capacity: int = CAPACITY, grain: int = GRAIN) -> list[int]:
    """Lengths of the pieces of a document of ``length`` tokens."""
    pieces, rest = [capacity] * (length // capacity), length % capacity
    size = capacity // 2
    while size >= grain:
        if rest >= size:
            pieces.append(size)
            rest -= size
        size //= 2
    return pieces + [rest] * (rest > 0)


def token_pieces(docs: DataFrame, ranks_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise every whole text and cut it into pieces.

    ``ranks_file`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names on
    each machine.  Each text ends with the id ``END_OF_TEXT``; null texts are empty.
    """

    def tokenise(batches):
        path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        encode = encoder(path)
        for batch in batches:
            rows = []
            for doc, text in enumerate(batch["text"]):
                tokens = encode(text) if isinstance(text, str) else []
                tokens.append(END_OF_TEXT)
                ids = memoryview(np.array(tokens, "<u4").tobytes())
                start, total = 0, len(ids) // 4
                for n in cut(total, capacity):
                    rows.append((doc, start, n, zlib.crc32(ids[4 * start:4 * (start + n)]), total))
                    start += n
            out = pd.DataFrame(rows, columns=["doc", "start", "length", "ids_crc32", "doc_tokens"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").array[out.pop("doc").to_numpy()])
            yield out

    return docs.select("doc_id", "text").mapInPandas(
        tokenise, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def fill(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece of one worker."""
    order = np.argsort(-lengths, kind="stable")
    size = lengths[order]
    k = capacity // size
    opens = np.flatnonzero(np.diff(k, prepend=-1))
    per_class = np.diff(np.append(opens, len(k)))
    rank = np.arange(len(k)) - np.repeat(opens, per_class)
    whole = rank < np.repeat(per_class // k[opens] * k[opens], per_class)
    fresh = whole & (rank % k == 0)
    sequence = np.cumsum(fresh) - 1
    before = np.cumsum(size * whole) - size * whole
    offset = before - before[np.flatnonzero(fresh)][sequence] if fresh.any() else np.zeros(len(k), np.int64)
    used: list[int] = []
    first = int(fresh.sum())
    for i in np.flatnonzero(~whole):
        at = next((b for b, n in enumerate(used) if n + size[i] <= capacity), len(used))
        if at == len(used):
            used.append(0)
        sequence[i], offset[i] = first + at, used[at]
        used[at] += int(size[i])
    out = np.empty((2, len(k)), np.int64)
    out[:, order] = sequence, offset
    return out[0], out[1]


def pack(docs: DataFrame, ranks_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document before it), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``.  Every row of ``docs`` is packed,
    repeated rows too.
    """
    run = workspace.new_run_dir(docs.sparkSession, "packing")
    pieces = workspace.materialize(token_pieces(docs, ranks_file, capacity), f"{run}/pieces")
    size = pieces.agg(F.sum("length").alias("tokens"), F.count("*").alias("rows")).first()
    workers = 1 + max((size["tokens"] or 0) // WORKER_TOKENS, size["rows"] // 200_000)

    def place(share: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = fill(share["length"].to_numpy(), capacity)
        return share.assign(sequence_id=(share["worker"].to_numpy().astype(np.int64) << 32) + sequence,
                            offset=offset).drop(columns="worker")

    worker = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(workers)).cast("int")
    return pieces.withColumn("worker", worker).groupBy("worker").applyInPandas(
        place, ", ".join(f"{c} long" for c in (*pieces.columns, "sequence_id", "offset")))
