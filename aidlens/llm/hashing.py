"""Word and shingle hashes of whole texts, computed with NumPy over batches of UTF-8 bytes.

A word is a run of bytes other than white space (``common.SPACE_CHARS``), with A-Z lower-cased."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20  # texts hashed together; a longer text forms a chunk of its own
_BASE = 0x9E3779B97F4A7C15 & ~7 | 3
_random = np.random.default_rng(20240501)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        n = max(n, CHUNK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` with about ``limit`` bytes each."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield start, stop
        start = stop


def word_spans(texts: pa.Array, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts, the start and end of each word in them, and where each text's words begin.

    ``between`` marks the bytes that part words."""
    held = pc.fill_null(texts, "").cast(pa.large_binary())
    _, ends, data = held.buffers()
    edge = np.frombuffer(ends, np.int64)[held.offset:held.offset + len(held) + 1]
    raw = np.frombuffer(data, np.uint8)[edge[0]:edge[-1]] if data and edge[-1] > edge[0] else np.zeros(0, np.uint8)
    edge = edge - edge[0]
    space = between[raw]
    cut = np.ones(len(raw) + 1, bool)  # whether a word may begin here
    cut[1:-1] = space[:-1]
    cut[edge] = True
    starts = np.flatnonzero(~space & cut[:-1])
    cut[:-1] = space
    cut[edge] = True
    stops = np.flatnonzero(~space & cut[1:]) + 1
    return raw, starts, stops, np.searchsorted(starts, edge)


def span_hashes(raw: np.ndarray, starts: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
    """Hashes of the bytes from ``starts`` to each of ``ends``."""
    up, down = _power(len(raw) + 1)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[raw] * up[:len(raw)], out=total[1:])
    return [mix((total[end] - total[starts]) * down[starts]) for end in ends]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the bounds of each text's words."""
    raw, starts, stops, bounds = word_spans(texts)
    return span_hashes(raw, starts, stops)[0], bounds


def shingle_hashes(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the bounds of each text's; a shorter text is one run."""
    word, bounds = word_hashes(texts)
    count = np.diff(bounds)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    ends = np.concatenate([[0], np.cumsum(runs)])
    text = np.repeat(np.arange(len(count)), runs)
    first = np.arange(ends[-1]) - ends[text] + bounds[text]
    length = np.minimum(count, size)[text]
    padded = np.concatenate([word, np.zeros(size, np.uint64)])
    value = length.astype(np.uint64)
    for k in range(size):
        value = value + np.where(k < length, padded[first + k] * _PLACE[k], np.uint64(0))
    return mix(value), ends


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for start, stop in chunks(texts):
        value, ends = shingle_hashes(texts.slice(start, stop - start), size)
        for a, b in zip(ends[:-1], ends[1:]):
            yield np.unique(value[a:b])
