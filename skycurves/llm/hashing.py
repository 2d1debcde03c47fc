"""Vectorised hashes of words and word shingles over batches of texts.

Texts are joined into one byte buffer and every step runs on whole arrays, so the
cost per document is a few array slots instead of a few dozen calls.  Hashes are
64-bit and depend on the bytes alone: equal words and shingles have equal hashes
in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

U64 = np.uint64
#: Text handled at once; larger runs need more memory and are no faster.
CHUNK_BYTES = 512 << 10

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> U64(33))
    x = x * U64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> U64(33))
    x = x * U64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U64(33))


_BYTE = mix(np.arange(1, 257, dtype=U64))
_FOLDED = np.arange(256)
_FOLDED[65:91] += 32
_LOWER_BYTE = _BYTE[_FOLDED]


class _Powers:
    """Powers of an odd base modulo 2**64, grown to the longest buffer seen."""

    def __init__(self, base: int):
        self.base = U64(base)
        self.values = np.ones(1, U64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(max(n, CHUNK_BYTES), self.base, U64)
            steps[0] = 1
            self.values = np.multiply.accumulate(steps)
        return self.values[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_BASE_INVERSE)


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``codes[start:end]`` for every span, from one running sum.

    ``codes`` are 64-bit values of the symbols.  The running sum weights each symbol
    by a power of the base; dividing a difference by the power at the span's start
    makes the hash independent of where the span lies.
    """
    n = len(codes)
    sums = np.zeros(n + 1, U64)
    np.cumsum(codes * _UP.upto(n), out=sums[1:])
    down = _DOWN.upto(n + 1)
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(U64))


def chunks(texts: Sequence[str | None], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a batch into runs of encoded texts of about ``limit`` bytes (one text at least)."""
    first, size, run = 0, 0, []
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if run and size + len(raw) > limit:
            yield first, run
            first, size, run = i, 0, []
        run.append(raw)
        size += len(raw)
    if run:
        yield first, run


class Words:
    """The words of a run of texts: spans in one buffer, their hashes and their text."""

    def __init__(self, run: list[bytes], lower: bool = True):
        self.buffer = np.frombuffer(b"\n".join(run) + b"\n", np.uint8)
        lengths = np.fromiter((len(r) + 1 for r in run), np.int64, len(run))
        self.text_ends = np.cumsum(lengths)
        inside = ~_SPACE[self.buffer]
        edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=np.int8(0)))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.text = np.searchsorted(self.text_ends, self.starts, side="right")
        self.hashes = span_hashes((_LOWER_BYTE if lower else _BYTE)[self.buffer], self.starts, self.ends)
        self.counts = np.bincount(self.text, minlength=len(run))
        self.firsts = np.cumsum(self.counts) - self.counts


def shingle_sets(run: list[bytes], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``width``-word shingles of each text, as sorted 64-bit hashes.

    Returns ``(hashes, counts)``: the sets one after another, and each one's size.
    A text with fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    words = Words(run)
    n = len(words.hashes)
    if not n:
        return np.zeros(0, U64), np.zeros(len(run), np.int64)
    position = np.arange(n) - words.firsts[words.text]
    left = words.counts[words.text] - position
    starts = np.flatnonzero((left >= width) | (position == 0))
    owner = words.text[starts]
    size = np.minimum(words.counts[owner], width)
    padded = np.concatenate((words.hashes, np.zeros(width, U64)))
    value = size.astype(U64)
    for k in range(width):
        value = np.where(k < size, mix(value + padded[starts + k] + U64(k + 1)), value)
    ends = np.cumsum(np.bincount(owner, minlength=len(run)))
    for a, b in zip(np.concatenate(([0], ends[:-1])), ends):
        value[a:b].sort()
    fresh = np.ones(len(value), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[fresh], np.bincount(owner[fresh], minlength=len(run))
