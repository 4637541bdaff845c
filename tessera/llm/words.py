"""Words and word shingles of many texts at once, as NumPy arrays over one byte buffer.

Used inside Arrow batches: a batch's texts lie end to end in one buffer, so finding and
hashing words takes a few array passes instead of a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)

# The bytes 0x20 and 0x09 to 0x0D separate words.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row bounds) for runs of whole texts of about ``block_bytes``.

    A null text has no bytes. A longer text makes a block of its own.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """``data`` with the letters A to Z in lower case."""
    return data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))


def word_spans(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of ``inside`` bytes; no run crosses a row bound."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    fresh = np.ones(len(inside) + 1, bool)
    np.logical_not(inside[:-1], out=fresh[1:-1])
    fresh[bounds] = True
    starts = np.flatnonzero(inside & fresh[:-1])
    fresh[:-1] |= ~inside
    return starts, np.flatnonzero(inside & fresh[1:]) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, from one running sum over the buffer."""
    powers = np.full(len(data) + 1, _BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    powers[1:] = _BASE_INVERSE
    np.multiply.accumulate(powers, out=powers)
    return mix((sums[ends] - sums[starts]) * powers[starts])


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles of ``size`` words.

    Letters A to Z count as lower case. A text with fewer words has one shingle, the whole
    sequence; a text without words, or a null, has none.
    """
    for _, data, bounds in text_blocks(texts):
        data = lower_ascii(data)
        starts, ends = word_spans(~SPACES[data], bounds)
        words = span_hashes(data, starts, ends)
        joined = words[:max(0, len(words) - size + 1)].copy()
        for k in range(1, size):
            joined = joined * _STEP + words[k:k + len(joined)]
        joined = mix(joined)
        rows = np.searchsorted(starts, bounds)
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
            if b - a >= size:
                yield np.unique(joined[a:b - size + 1])
            elif b > a:
                whole = words[a:a + 1]
                for k in range(a + 1, b):
                    whole = whole * _STEP + words[k]
                yield mix(whole)
            else:
                yield words[:0]
