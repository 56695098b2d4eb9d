"""Word hashing over Arrow text columns, without a Python object per word.

A text's words are the maximal runs of bytes that are not breaks.  Every break
is an ASCII character, so runs can be found in the UTF-8 bytes.  A word's hash
is a polynomial over its bytes modulo 2^64, taken from one running sum, with
A-Z read as a-z.  Texts are worked through in pieces of about ``PIECE`` bytes
that end between words, so memory does not grow with the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE = 1 << 20
#: Bytes of text that a task works on at once, single longer texts aside.
SLICE = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _table(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Words are whatever stands between white space.
WHITE_SPACE = _table((0x09, 0x0D), (0x20, 0x20))
#: Words are letters and digits; every other ASCII character breaks them.
NOT_ALPHANUMERIC = _table((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

_FOLDED = np.arange(1, 257, dtype=np.uint64)
_FOLDED[ord("A"):ord("Z") + 1] += 32


def slices(texts: pa.Array, size: int = SLICE) -> Iterator[tuple[int, int]]:
    """(first row, rows) of consecutive parts of about ``size`` bytes each."""
    rows = max(1, len(texts) * size // max(1, texts.nbytes))
    for start in range(0, len(texts), rows):
        yield start, min(rows, len(texts) - start)


def in_slices(batches: Iterator[pa.RecordBatch], size: int = SLICE,
              column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what is computed from them stays small."""
    for batch in batches:
        for start, rows in slices(batch.column(column), size):
            yield batch.slice(start, rows)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = [_powers(_BASE, PIECE), _powers(_INVERSE, PIECE)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits (one to one)."""
    v = values ^ (values >> np.uint64(30))
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


def _piece_end(data, breaks, offsets, at: int, end: int) -> int:
    """The end of a piece that starts at ``at`` and cuts no word."""
    size = PIECE
    while True:
        stop = min(at + size, end)
        edge = int(offsets[np.searchsorted(offsets, stop, "right") - 1])
        if edge > at:
            return edge
        gaps = np.flatnonzero(breaks[data[at:stop]])
        if len(gaps):
            return at + int(gaps[-1]) + 1
        size *= 2


def hash_words(texts: pa.Array, breaks: np.ndarray,
               stem: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and per text the range of its words:
    text i has the hashes ``bounds[i]:bounds[i + 1]``.  Null counts as empty.
    With ``stem``, only so many first bytes of each word count."""
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    none = np.zeros(0, dtype=np.uint64)
    if not len(texts) or texts.buffers()[2] is None:
        return none, np.zeros(len(texts) + 1, dtype=np.int64)
    offsets = np.frombuffer(texts.buffers()[1], dtype=width)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)
    hashes, places = [none], [np.zeros(0, dtype=np.int64)]
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        stop = _piece_end(data, breaks, offsets, at, end)
        piece = data[at:stop]
        inside = ~breaks[piece]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, stop)] - at
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last)
        if stem:
            ends = np.minimum(ends, starts + stem - 1)
        if len(piece) > len(_POWERS[0]):
            _POWERS[:] = [_powers(_BASE, len(piece)), _powers(_INVERSE, len(piece))]
        terms = _FOLDED[piece]
        terms *= _POWERS[0][:len(piece)]
        sums = np.cumsum(terms, dtype=np.uint64)
        hashes.append(mix((sums[ends] - sums[starts] + terms[starts]) * _POWERS[1][starts]))
        places.append(starts + at)
        at = stop
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words (none if fewer)."""
    count = len(words) - size + 1
    if count <= 0:
        return words[:0]
    total = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words[i:i + count]
    return mix(total)
