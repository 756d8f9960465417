"""Vectorized word and word n-gram hashes of Arrow text columns.

Words are maximal runs of bytes other than ASCII white space; A-Z count as
a-z.  A word's hash is a polynomial over its bytes, read off running sums, so
a whole batch is hashed without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in pieces of about this many bytes, which bounds memory
# however long a text or an Arrow batch is.
PIECE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = x.copy()
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_POWERS = {"up": _powers(_BASE, PIECE_BYTES), "down": _powers(pow(_BASE, -1, 1 << 64), PIECE_BYTES)}


def _power(kind: str, n: int) -> np.ndarray:
    if len(_POWERS[kind]) < n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        return _powers(base, n)
    return _POWERS[kind][:n]


def _hash_piece(data: np.ndarray, fresh: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, start and end offsets of the words of one piece; ``fresh`` marks
    the offsets at which a new text begins."""
    word = ~_BLANK[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    begins |= word & fresh
    starts = np.flatnonzero(begins)
    ends = np.empty(len(data), dtype=bool)
    ends[-1:] = True
    ends[:-1] = ~word[1:] | fresh[1:]
    stops = np.flatnonzero(ends & word) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * _power("up", len(data)), out=sums[1:])
    return mix((sums[stops] - sums[starts]) * _power("down", len(data))[starts]), starts, stops


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its texts (nulls: empty)."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.empty(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def text_words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, for runs of consecutive rows, the first row, the word counts, the
    word hashes and the words' (start, end) offsets in ``text_bytes``."""
    data, bounds = text_bytes(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + PIECE_BYTES, "right")) - 1)
        hashes, spans = [np.empty(0, dtype=np.uint64)], [np.empty((0, 2), dtype=np.int64)]
        at = int(bounds[row])
        while at < bounds[end]:
            stop = int(bounds[end])
            if stop - at > PIECE_BYTES:  # one long text: cut it at white space
                stop = at + PIECE_BYTES
                while stop < bounds[end] and not _BLANK[data[stop]]:
                    stop += 1
            piece = data[at:stop]
            fresh = np.zeros(len(piece), dtype=bool)
            inner = bounds[row:end] - at
            fresh[inner[(inner >= 0) & (inner < len(piece))]] = True
            found, *span = _hash_piece(piece, fresh)
            hashes.append(found)
            spans.append(np.column_stack(span) + at)
            at = stop
        where = np.concatenate(spans)
        counts = np.diff(np.searchsorted(where[:, 0], bounds[row:end + 1]))
        yield row, counts, np.concatenate(hashes), where
        row = end


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words of one text; fewer
    words make one shingle of their own kind, no words make none."""
    if not len(words):
        return words
    take = min(size, len(words))
    weights = mix(np.arange(1, take + 1, dtype=np.uint64)) | np.uint64(1)
    total = np.zeros(len(words) - take + 1, dtype=np.uint64)
    for i in range(take):
        total += words[i:len(words) - take + 1 + i] * weights[i]
    total += np.uint64(take)
    total = mix(total)
    total.sort()
    keep = np.empty(len(total), dtype=bool)
    keep[0] = True
    np.not_equal(total[1:], total[:-1], out=keep[1:])
    return total[keep]
