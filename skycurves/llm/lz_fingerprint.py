"""Compression-like similarity of texts from the phrases of a Lempel-Ziv parse.

A text is parsed into dictionary phrases, each the longest phrase seen before plus one character
(LZ78).  Texts that compress well together share many phrases, so the overlap of their phrase
sets stands for it.  A fingerprint holds the smallest hashes of the set; two fingerprints give an
estimate of the sets' Jaccard similarity.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycurves.llm.hashing import U64, mix, span_hashes
from skycurves.llm.ranges import NO_KEY, key_ranges

HASHES = 128
PART_CHARACTERS = 8_000_000


def parse(text: str, ends: list[int], known: set[str]) -> None:
    """Continue a parse: ``ends`` holds the ends of the phrases so far, ``known`` their texts.

    Every phrase's beginnings are known phrases too, so the search for the longest known one
    starts at the length of the phrase before and moves a step at a time.
    """
    n, i = len(text), ends[-1] if ends else 0
    step = 1
    while i < n:
        j = i + step
        if text[i:j] in known:
            j += 1
            while j <= n and text[i:j] in known:
                j += 1
        else:
            while j - 1 > i and text[i:j - 1] not in known:
                j -= 1
        known.add(text[i:j])
        step = j - i
        i = j
        ends.append(min(j, n))


def _hashes(text: str, ends: list[int]) -> np.ndarray:
    """Hashes of consecutive phrases, the first of which starts the text."""
    if not ends:
        return np.zeros(0, U64)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    cuts = np.array(ends)
    return span_hashes(mix(codes.astype(U64) + U64(1)), np.concatenate(([0], cuts[:-1])), cuts)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The ``HASHES`` smallest distinct hashes, to 32 bits."""
    short = (hashes >> U64(32)).astype("<u4")
    if len(short) > 4 * HASHES:
        short = short[short <= np.partition(short, 2 * HASHES)[2 * HASHES]]
    return np.unique(short)[:HASHES]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of phrases in common, 0 to 1; two empty texts are alike."""
    union = np.union1d(a, b)[:HASHES]
    if not len(union):
        return 1.0
    return float(np.isin(union, np.intersect1d(a, b, assume_unique=True)).sum() / len(union))


def fingerprint(text: str) -> np.ndarray:
    ends: list[int] = []
    parse(text, ends, set())
    return sketch(_hashes(text, ends))


def fingerprint_with_edit(text: str, tail: str, keep: int) -> tuple[np.ndarray, str, np.ndarray]:
    """Fingerprints of ``text`` and of its first ``keep`` characters followed by ``tail``.

    The parse of the edited text is the same up to the last phrase that ends before the edit, so
    only the rest is parsed again.
    """
    ends: list[int] = []
    known: set[str] = set()
    parse(text, ends, known)
    hashes = _hashes(text, ends)
    edited = text[:keep] + tail
    shared = int(np.searchsorted(ends, keep, side="right"))
    if shared == len(ends):
        shared = max(shared - 1, 0)
    starts = [0, *ends]
    last = len(ends) - (len(known) < len(ends))  # the end of a text can repeat an earlier phrase
    known -= {text[a:b] for a, b in zip(starts[shared:last], ends[shared:last])}
    again, base = ends[:shared], starts[shared]
    parse(edited, again, known)
    fresh = _hashes(edited[base:], [e - base for e in again[shared:]])
    return sketch(hashes), edited, sketch(np.concatenate((hashes[:shared], fresh)))


def encoded(values: np.ndarray) -> str:
    return base64.b64encode(values.tobytes()).decode()


def neighbour_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, compare it with the next document and with an edited copy.

    The edited copy replaces the last quarter of the characters by the first characters of the next
    document by ascending ``doc_id`` (after the last, the first).  Null texts are empty; rows without
    id come first; rows that share an id follow in the order of their texts.  A table of one row is
    its own neighbour.

    Documents are dealt out in ranges of ids.  Each range also gets the first document of the next
    one, so no range waits for another.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_KEY))
    text = F.coalesce("text", F.lit(""))
    ranges = key_ranges(docs, key, F.length(text) + 64, PART_CHARACTERS)
    n = max(len(ranges.firsts), 1)
    own = F.col("own")
    opens = F.element_at(F.lit(ranges.firsts or [0]), own + 1) == F.col("key")
    before = F.pmod(own - 1, F.lit(n))
    copies = F.when(opens, F.array(F.struct(own.alias("part"), F.lit(False).alias("guest")),
                                   F.struct(before.alias("part"), F.lit(True).alias("guest")))
                    ).otherwise(F.array(F.struct(own.alias("part"), F.lit(False).alias("guest"))))
    keyed = ranges.numbered(docs.select("doc_id", key.alias("key"), text.alias("text")), "key", "own")
    dealt = keyed.select("doc_id", "key", "text", F.explode(copies).alias("at")).select(
        "doc_id", "key", "text", "at.part", "at.guest")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = dealt.repartition(max(n, parts), "part").sortWithinPartitions("part", "guest", "key", "text")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            out = []
            for row in batch[["doc_id", "text", "part", "guest"]].itertuples(index=False):
                if held is not None:
                    out.append([held, row.text])
                held = None if row.guest else row
            if out:
                yield _compared(out)

    def _compared(pairs: list) -> pd.DataFrame:
        rows = []
        for row, following in pairs:
            quarter = len(row.text) // 4
            mine, edited, other = fingerprint_with_edit(row.text, following[:quarter], len(row.text) - quarter)
            rows.append([row.doc_id, len(row.text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                         mine, other, likeness(mine, other)])
        prints = [r[3] for r in rows]
        following = [prints[i + 1] if i + 1 < len(rows) and pairs[i][1] is pairs[i + 1][0].text
                     else fingerprint(pairs[i][1]) for i in range(len(rows))]
        return pd.DataFrame({
            "doc_id": pd.array([None if pd.isna(r[0]) else int(r[0]) for r in rows], "Int64"),
            "n_chars": [r[1] for r in rows], "edited_sha256": [r[2] for r in rows],
            "fingerprint": [encoded(r[3]) for r in rows], "edited_fingerprint": [encoded(r[4]) for r in rows],
            "near_edited": [r[5] for r in rows], "near_next": [likeness(a, b) for a, b in zip(prints, following)]})

    return rows.mapInPandas(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                     "edited_fingerprint string, near_edited double, near_next double")
