"""Words and word n-grams of Arrow text columns, hashed with numpy over the raw UTF-8 bytes.

Every separator the operators use is an ASCII byte, so words can be found on bytes without
decoding. A word's hash is a polynomial of its bytes modulo 2**64 taken from one running sum over
the whole slice, and an n-gram's hash mixes the hashes of its words; equal word sequences always
get equal hashes, and different ones collide with a chance of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of texts that are handed on together, and bytes that are hashed at once: the arrays beside a block take
#: about 40 times as much memory, so a very long text is hashed in many blocks.
SLICE_BYTES, BLOCK_BYTES = 2_000_000, 1 << 17
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def byte_table(separators: bytes) -> np.ndarray:
    """Map each byte to 1 + its lower-case (A-Z only) value, separators to 0."""
    table = np.arange(1, 257, dtype=np.uint64)
    table[65:91] += np.uint64(32)
    table[np.frombuffer(separators, dtype=np.uint8)] = 0
    return table


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    out = []
    for factor in (_BASE, _INVERSE):
        powers = np.full(BLOCK_BYTES, factor, dtype=np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of whole texts of about SLICE_BYTES; yields (first row, texts)."""
    sizes = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([0 if n is None else n for n in pc.binary_length(texts).to_pylist()], out=sizes[1:])
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(sizes, sizes[first] + SLICE_BYTES, side="right")) - 1)
        yield first, texts.slice(first, last - first)
        first = last


def _block_words(values: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Polynomials, starts and lengths of a block's words; separators are 0, and no word goes over a break."""
    inside = values != 0
    apart = np.zeros(len(values) + 1, dtype=bool)
    apart[breaks] = True
    starts = np.flatnonzero(inside & (apart[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (apart[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    up, down = _powers()
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * down[: len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * up[starts], starts, ends - starts


def word_hashes(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words start (len + 1).

    A null text has no words. A word may be longer than a block: its polynomial goes on in the next one.
    """
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for first in range(0, len(data), BLOCK_BYTES):
        block = data[first : first + BLOCK_BYTES]
        breaks = offsets[np.searchsorted(offsets, first) : np.searchsorted(offsets, first + len(block), side="right")] - first
        sums, starts, sizes = _block_words(table[block], breaks)
        if found and len(starts) and starts[0] == 0 and not (len(breaks) and breaks[0] == 0):
            last_sums, last_starts, last_sizes = found[-1]
            if last_starts[-1] + last_sizes[-1] == first:
                last_sums[-1:] += sums[:1] * np.uint64(pow(_INVERSE, int(last_sizes[-1]), 2**64))
                last_sizes[-1] += sizes[0]
                sums, starts, sizes = sums[1:], starts[1:], sizes[1:]
        if len(starts):
            found.append((sums, starts + first, sizes))
    if not found:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    sums, starts, sizes = (np.concatenate(x) for x in zip(*found, strict=True))
    return mix(sums + sizes.astype(np.uint64)), np.searchsorted(starts, offsets)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive words (runs over a text's end included)."""
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for k in range(n):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k : k + len(total)]
    return mix(total)
