"""Hashed words and byte n-grams of many texts at once, in numpy.

Texts come as one Arrow array; its UTF-8 bytes are one numpy array, which is read in slices
of bounded size, so neither a very long text nor a large batch needs much memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 1 << 20
#: a-z, digits and all bytes of characters beyond ASCII make words; texts are in lower case.
_IN_WORD = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)          # 2**64 over the golden ratio, odd
_POWERS = np.cumprod(np.full(256, _MULTIPLIER), dtype=np.uint64)


def text_bytes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes and where each begins, with the end last; null is empty."""
    texts = pc.fill_null(texts, "")
    texts = (pc.utf8_lower(texts) if lower else texts).cast(pa.large_binary())
    _, starts, data = texts.buffers()
    starts = np.frombuffer(starts, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), starts


def slices(starts: np.ndarray, size: int = SLICE) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts (first, end) with about ``size`` bytes; a longer text is alone."""
    first, count = 0, len(starts) - 1
    while first < count:
        end = max(first + 1, int(np.searchsorted(starts, starts[first] + size, side="right")) - 1)
        yield first, min(end, count)
        first = end


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads unsigned 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def words(data: np.ndarray, starts: np.ndarray, stems: tuple[int, ...] = ()) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where each word of ``data`` begins, its 64-bit hash, and that of its first n bytes for n in ``stems``.

    ``starts`` says where texts begin: no word goes on from one text to the next.
    """
    inside = _IN_WORD[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = starts[(starts > 0) & (starts < len(data))]
    first[cuts], last[cuts - 1] = inside[cuts], inside[cuts - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    if not len(begin):
        return begin, [np.zeros(0, np.uint64)] * (1 + len(stems))
    places = np.flatnonzero(inside)
    sizes = end - begin
    before = np.cumsum(sizes) - sizes
    nth = np.arange(len(places)) - np.repeat(before, sizes)
    terms = (data[places].astype(np.uint64) + np.uint64(1)) * _POWERS[nth & 255]
    hashes = [mixed(np.add.reduceat(terms, before))]
    for n in stems:
        hashes.append(mixed(np.add.reduceat(np.where(nth < n, terms, np.uint64(0)), before) + np.uint64(n)))
    return begin, hashes
