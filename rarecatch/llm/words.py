"""Vectorised word and shingle hashes over whole Arrow columns of text.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased.  Every word gets a 64-bit
polynomial hash taken from one running sum over the column's bytes, so no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21  # text hashed at once; one longer text is hashed alone

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint64) + np.uint64(1))


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.ones(max(n, SLICE_BYTES), np.uint64)
        done = 1
        while done < len(known):
            more = min(done, len(known) - done)
            known[done : done + more] = known[:more] * np.uint64(pow(base, done, 1 << 64))
            done += more
        if n <= SLICE_BYTES:  # tables for a rare longer text are not kept
            _powers[base] = known
    return known[:n]


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` for runs of rows with a bounded number of bytes.

    Nulls count as empty texts.  Row ``first + i`` of the column is
    ``bytes[offsets[i]:offsets[i + 1]]``.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


@dataclass
class Words:
    """Hashes of all words of some texts; text ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def hash_words(data: np.ndarray, offsets: np.ndarray, parting: np.ndarray = SPACE) -> Words:
    """Hash every word of the texts that ``offsets`` cuts out of ``data``.

    ``parting`` tells for each byte value whether it separates words.
    """
    inside = ~parting[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    starts_text = offsets[:-1][offsets[:-1] < len(data)]
    opens[starts_text] = inside[starts_text]
    starts = np.flatnonzero(opens)
    bounds = np.searchsorted(starts, offsets)
    if len(starts) == 0:
        return Words(np.empty(0, np.uint64), bounds)
    letters = data[inside]
    at = (np.cumsum(inside) - 1)[starts]
    total = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[letters] * _powers_of(_BASE, len(letters)), out=total[1:])
    ends = np.append(at[1:], len(letters))
    return Words(mix((total[ends] - total[at]) * _powers_of(_BASE_INVERSE, len(letters))[at]), bounds)


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive words."""
    n = max(0, len(words) - length + 1)
    runs = np.zeros(n, np.uint64)
    for i in range(length):
        runs = mix(runs * np.uint64(31) + words[i : i + n])
    return runs


def shingle_sets(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``length`` words.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    for _, data, offsets in text_slices(column):
        words = hash_words(data, offsets)
        runs = hash_runs(words.hashes, length)
        for begin, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            if end - begin >= length:
                yield np.unique(runs[begin : end - length + 1])
            elif end > begin:
                yield hash_runs(words.hashes[begin:end], int(end - begin))
            else:
                yield np.empty(0, np.uint64)
