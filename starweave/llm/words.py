"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy for all rows at once.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Hashes are those of the word's UTF-8
bytes, with A-Z lower-cased on request. They depend on nothing but the bytes,
so they agree between tasks, runs and machines. Two different words share a
hash with a chance of about 2**-64.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 16
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

_INSIDE = bytes(b not in b" \t\n\v\f\r" for b in range(256))
_LOWER = bytes(range(256)).lower()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """Words of a text column: ``hashes`` in reading order; row ``i`` owns ``rows[i]:rows[i + 1]``.

    ``starts`` and ``ends`` are byte positions in ``data``, the column's UTF-8 bytes.
    """

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows (NULL as empty) and the offsets of the rows in them."""
    binary = pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)
    if column.null_count:
        column = column.fill_null(b"" if binary else "")
    column = column.cast(pa.large_binary() if binary else pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(at):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def words_of(column: pa.Array, lower: bool = True) -> Words:
    data, offsets = text_bytes(column)
    n = len(data)
    inside = np.ones(n + 1, bool)
    raw = data.tobytes()
    inside[:n] = np.frombuffer(raw.translate(_INSIDE), bool)
    inside[n] = False
    first = inside[:n].copy()
    first[1:] &= ~inside[: n - 1]
    border = offsets[:-1][offsets[:-1] < n]
    first[border] = inside[border]  # a row starts a new word even without white space before it
    starts = np.flatnonzero(first)
    last = inside[:n].copy()
    last &= ~inside[1:]
    before = offsets[1:][offsets[1:] > 0] - 1
    last[before] = inside[before]
    ends = np.flatnonzero(last) + 1
    rows = np.searchsorted(starts, offsets)
    values = np.frombuffer(raw.translate(_LOWER), np.uint8) if lower else data
    return Words(_hashes(values, starts, ends), rows, starts, ends, data)


@lru_cache(maxsize=1)
def _piece_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, PIECE_BYTES), _powers(_INVERSE, PIECE_BYTES)


def _hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each word from running sums, piece by piece so that temporary arrays stay small."""
    out, one = np.empty(len(starts), np.uint64), np.uint64(1)  # one keeps a NUL byte from counting as nothing
    up, down = _piece_powers()
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + PIECE_BYTES, "right")))
        size = ends[j - 1] - low
        if size > len(up):  # one word longer than a piece
            up, down = _powers(_BASE, size), _powers(_INVERSE, size)
        total = np.zeros(size + 1, np.uint64)
        np.cumsum((values[low : ends[j - 1]].astype(np.uint64) + one) * up[:size], out=total[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (total[e] - total[s]) * down[s]
        i = j
    return mix(out)


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive words; entry ``i`` covers words ``i`` to ``i + n - 1``."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = mix(out * np.uint64(_BASE) + hashes[k : k + count])  # the product makes the order of the words count
    return out


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20):
    """Cut a batch into runs of rows with about ``most_bytes`` of text each; a row is never split."""
    size = np.diff(text_bytes(batch.column(column))[1])
    at, filled = 0, 0
    for i, s in enumerate(size):
        if filled and filled + s > most_bytes:
            yield batch.slice(at, i - at)
            at, filled = i, 0
        filled += s
    if at < batch.num_rows:
        yield batch.slice(at)


def _sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (a ufunc such as ``np.minimum``) of every ``width`` consecutive values, in log2(width) steps."""
    out, covered = values, 1
    while covered < width:
        step = min(covered, width - covered)
        out = best(out[:-step], out[step:])
        covered += step
    return out


def minimisers(grams: np.ndarray, width: int) -> np.ndarray:
    """Places of the values that are the smallest of some ``width`` consecutive ones (or of all, if there are fewer).

    Equal stretches of text choose equal places, and two chosen places in a
    row are at most ``width`` apart.
    """
    if not len(grams):
        return np.zeros(0, np.int64)
    width = min(width, len(grams))
    lowest = _sliding(grams, width, np.minimum)
    pad = np.zeros(width - 1, np.uint64)
    return np.flatnonzero(_sliding(np.concatenate([pad, lowest, pad]), width, np.maximum) == grams)
