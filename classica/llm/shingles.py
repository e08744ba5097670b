"""Hashed word shingles of whole texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SEPARATORS = b"\x20\x09\x0a\x0b\x0c\x0d"
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
CHUNK_BYTES = 1 << 22
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of every word of a byte array that ends with a separator."""
    is_separator = np.zeros(256, bool)
    is_separator[list(SEPARATORS)] = True
    outside = is_separator[data]
    edges = np.flatnonzero(np.diff(np.r_[True, outside]))
    starts, ends = edges[::2], edges[1::2]
    of_byte = mixed(np.arange(1, 257, dtype=np.uint64))
    powers = np.full(len(data) + 1, _BASE)
    powers[0] = 1
    sums = np.r_[np.uint64(0), np.cumsum(of_byte[data] * np.cumprod(powers)[:-1], dtype=np.uint64)]
    powers[1:] = _INVERSE
    return starts, mixed((sums[ends] - sums[starts]) * np.cumprod(powers)[starts])


def _chunk_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    starts, words = word_hashes(np.frombuffer(b" ".join(texts) + b" ", np.uint8))
    ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled = rolled * _BASE + words[k:len(words) - width + 1 + k] if len(rolled) else rolled
    rolled = mixed(rolled)
    first = 0
    for end in ends:
        if end - first >= width:
            yield np.unique(rolled[first:end - width + 1])
        else:  # the whole sequence is one shingle, told apart from longer ones by its length
            value = np.uint64(end - first)
            for w in words[first:end]:
                value = value * _BASE + w
            yield mixed(np.array([value]))[: min(1, end - first)]
        first = end


def shingle_sets(texts: Sequence[str | None], width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the `width`-word shingles of each text.

    Letters A-Z count as lower case; words are runs without ASCII white space.
    A text with fewer words has its whole sequence as one shingle, one without
    words or a null has none.
    """
    chunk: list[bytes] = []
    size = 0
    with np.errstate(over="ignore"):
        for text in texts:
            data = (text or "").encode("utf-8", "surrogatepass").translate(LOWER)
            chunk.append(data)
            size += len(data)
            if size >= CHUNK_BYTES:
                yield from _chunk_sets(chunk, width)
                chunk, size = [], 0
        if chunk:
            yield from _chunk_sets(chunk, width)
