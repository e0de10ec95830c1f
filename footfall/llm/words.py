"""Vectorised scans over the bytes of whole text columns: words, word hashes and shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse modulo 2**64."""
    if len(_POWERS[0]) <= n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(n + 1, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[0], _POWERS[1]


def text_blocks(column: pa.Array, block_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks (first row, end row, bytes, row offsets within them) of a text column; nulls are
    empty. A block holds whole texts: about ``block_bytes``, or one longer text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    buffers = column.buffers()
    if n == 0:
        return
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None and buffers[2].size \
        else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        end = min(n, max(end, first + 1))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each run without white space (``\\x20``, ``\\x09``-``\\x0D``)."""
    inside = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                spans: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit hash of each word with A-Z lower-cased, index of the first word of each text and
    the total). ``spans`` are those of :func:`word_spans`, if known."""
    start, end = spans or word_spans(data, offsets)
    power, inverse = _powers(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[_LOWER[data]] * power[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start]), np.searchsorted(start, offsets)


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`substring_hashes` hashes any substring."""
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * _powers(len(data))[0][:len(data)], out=total[1:])
    return total


def substring_hashes(sums: np.ndarray, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """64-bit hashes of the substrings that begin at ``start``."""
    return mix((sums[start + length] - sums[start]) * _powers(len(sums) - 1)[1][start])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(distinct shingle hashes, sorted within each text; start of each text's set and the total).

    A shingle is ``k`` consecutive words; a text with fewer words has its whole word sequence as
    its one shingle, and a text without words has none.
    """
    words, first = word_hashes(data, offsets)
    n_words = np.diff(first)
    text = np.repeat(np.arange(len(n_words)), n_words)
    place = np.arange(len(words)) - first[:-1][text]
    value = np.zeros(len(words), dtype=np.uint64)
    for j in range(k):
        other = np.zeros(len(words), dtype=np.uint64)
        other[:len(words) - j] = words[j:]
        other[place + j >= n_words[text]] = 0
        value = (value + other) * np.uint64(_BASE)
    whole = (place + k <= n_words[text]) | (place == 0)
    value, text = mix(value[whole]), text[whole]
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    value, text = value[new], text[new]
    return value, np.searchsorted(text, np.arange(len(n_words) + 1))
