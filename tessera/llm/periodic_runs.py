"""Repetitions inside texts: stretches of words that repeat with a fixed period.

A run of period q holds at least three periods. For every power of two B up to q, some block
of B words that starts at a multiple of B then lies inside the run together with its copy q
words on. So blocks of B words are compared with the words B to 2B on, for each B in turn. All
distances of a block are compared at once: the squared differences between a block and every
stretch of its window add up to a convolution, which a number-theoretic transform gives
exactly. Distances without any mismatch are then extended to whole runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS, LEAST_PERIODS = 24, 3
SMALLEST_BLOCK = 8
# Transforms are taken modulo this prime, which has roots of unity for sizes up to 65,536.
PRIME, GENERATOR = 65_537, 3
LONGEST_BLOCK = 1 << 15
# Words of short texts that are searched together, and numbers that one transform holds.
BATCH_WORDS, TRANSFORM_NUMBERS = 1 << 17, 1 << 16
# Stretches of words are compared by polynomials modulo this prime before they are compared word by word.
HASH_PRIME, HASH_BASE = (1 << 31) - 1, 1_103_515_245


@lru_cache(maxsize=None)
def _root_powers(size: int) -> np.ndarray:
    """The powers of a primitive root of unity of order ``size``."""
    root, powers = pow(GENERATOR, (PRIME - 1) // size, PRIME), [1]
    for _ in range(size - 1):
        powers.append(powers[-1] * root % PRIME)
    return np.array(powers, np.float64)


@lru_cache(maxsize=None)
def _dft(rows: int, columns: int, size: int, inverse: bool) -> np.ndarray:
    """root ** (row * column), for the root of order ``size`` or its inverse."""
    exponents = np.outer(np.arange(rows), np.arange(columns)) % size
    return _root_powers(size)[-exponents % size if inverse else exponents]


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime, up to one multiple of it. Whole numbers below 2 ** 53 stay exact."""
    times = x * (1 / PRIME)
    np.floor(times, out=times)
    times *= PRIME
    x -= times
    return x


def _split(size: int) -> tuple[int, int]:
    first = 1 << (size.bit_length() // 2) if size > 64 else 1
    return first, size // first


def transform(x: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, with the frequencies of a long one in transposed order.

    Rows are folded into a table, so that matrix products transform its columns and then its rows.
    """
    size = x.shape[1]
    first, second = _split(size)
    if first > 1:
        x = _reduced(_dft(first, first, first, False) @ x.reshape(-1, first, second))
        x = _reduced(x * _dft(first, second, size, False)).reshape(-1, second)
    return _reduced(x @ _dft(second, second, second, False)).reshape(-1, size)


def inverse_transform(x: np.ndarray) -> np.ndarray:
    """Undo ``transform``, but for the factor ``size``."""
    size = x.shape[1]
    first, second = _split(size)
    x = _reduced(x.reshape(-1, second) @ _dft(second, second, second, True))
    if first > 1:
        x = _reduced(x.reshape(-1, first, second) * _dft(first, second, size, True))
        x = _reduced(_dft(first, first, first, True) @ x)
    return x.reshape(-1, size)


def matching_distances(values: np.ndarray, squares: np.ndarray, starts: np.ndarray, block: int, nearest: int,
                       count: int) -> np.ndarray:
    """For each block of ``block`` values from ``starts`` on, which of ``count`` distances from
    ``nearest`` on lead to a stretch with the same values. ``squares`` are the running sums of
    their squares. A wrong match is possible, as sums are taken modulo the prime; a missed one isn't.

    The sum of squared differences is the sum of both stretches' squares less twice their
    product, and the products at all distances are one cyclic correlation.
    """
    size = 1 << (block + count - 2).bit_length()
    padded = np.zeros((2 * len(starts), size))
    # Turned round, so that the product of transforms belongs to the correlation.
    padded[:len(starts), -np.arange(block) % size] = values[starts[:, None] + np.arange(block)]
    padded[len(starts):, :block + count - 1] = values[starts[:, None] + nearest + np.arange(block + count - 1)]
    padded = transform(padded)
    products = inverse_transform(_reduced(padded[:len(starts)] * padded[len(starts):]))[:, :count]
    there = starts[:, None] + nearest + np.arange(count)
    both = squares[there + block] - squares[there] + (squares[starts + block] - squares[starts])[:, None]
    left = _reduced(both - 2 * _reduced(products * pow(size, -1, PRIME)))
    return (left == 0) | (left == PRIME)


@lru_cache(maxsize=4)
def _hash_powers(size: int) -> np.ndarray:
    powers = np.ones(size, np.uint64)
    done, step = 1, HASH_BASE
    while done < size:
        powers[done:2 * done] = powers[:min(done, size - done)] * np.uint64(step) % np.uint64(HASH_PRIME)
        done, step = 2 * done, step * step % HASH_PRIME
    return powers


class _Extender:
    """How far two stretches of words stay equal to either side."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.powers = _hash_powers(1 << len(words).bit_length())
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum((words.astype(np.uint64) + np.uint64(1)) * self.powers[:len(words)] % np.uint64(HASH_PRIME), out=self.sums[1:])

    def _equal(self, at: np.ndarray, size: np.ndarray, distance: np.ndarray) -> np.ndarray:
        here = (self.sums[at + size] - self.sums[at]) % np.uint64(HASH_PRIME)
        there = (self.sums[at + distance + size] - self.sums[at + distance]) % np.uint64(HASH_PRIME)
        return here * self.powers[distance] % np.uint64(HASH_PRIME) == there

    def stretch(self, at: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first and last (exclusive) position around ``at`` with the same word ``distance`` on."""
        low, high = np.zeros_like(at), at.copy()  # words before ``at`` that are surely, and perhaps, equal
        low_right, high_right = np.zeros_like(at), len(self.words) - distance - at
        for _ in range(len(self.words).bit_length()):
            size = (low + high + 1) // 2
            good = self._equal(at - size, size, distance)
            low, high = np.where(good, size, low), np.where(good, high, size - 1)
            size = (low_right + high_right + 1) // 2
            good = self._equal(at, size, distance)
            low_right, high_right = np.where(good, size, low_right), np.where(good, high_right, size - 1)
        return at - low, at + low_right

    def exact_stretch(self, first: int, last: int, at: int, distance: int) -> tuple[int, int]:
        """The part around ``at`` of a stretch from ``stretch`` that is equal word by word."""
        differ = first + np.flatnonzero(self.words[first:last] != self.words[first + distance:last + distance])
        if len(differ):
            k = int(np.searchsorted(differ, at))
            first, last = int(differ[k - 1]) + 1 if k else first, int(differ[k]) if k < len(differ) else last
        return first, last


def find_runs(words: np.ndarray, text_words: np.ndarray, seed: int = 7) -> np.ndarray:
    """All runs of ``words`` as rows of (start, length, period), by start and then period.

    ``words`` are numbers below 2 ** 31 - 2, equal for equal words. A word that stands only once
    may separate texts, as no run holds it. ``text_words`` is the length of the text that each
    word belongs to; it only saves looking for periods that don't fit.
    """
    # Words past the end match nothing: numbers of their own, and zeros for the transforms.
    extender = _Extender(words)
    symbols = np.random.default_rng(seed).integers(1, PRIME, int(words.max(initial=0)) + 1)
    longest = int(text_words.max(initial=0))
    values = np.concatenate([symbols[words], np.zeros(2 * max(longest, 2 * SMALLEST_BLOCK))]).astype(np.float64)
    found: dict[tuple[int, int], int] = {}
    squares = np.concatenate([[0], np.cumsum(values * values % PRIME)])
    scale = SMALLEST_BLOCK
    while longest >= max(LEAST_WORDS, LEAST_PERIODS * scale):
        starts = np.arange(0, len(words), scale)
        starts = starts[text_words[starts] >= max(LEAST_WORDS, LEAST_PERIODS * scale)]
        nearest = 1 if scale == SMALLEST_BLOCK else scale
        block = min(scale, LONGEST_BLOCK)
        for first in range(nearest, 2 * scale, block if scale > SMALLEST_BLOCK else 2 * scale):
            count = min(block if scale > SMALLEST_BLOCK else 2 * scale, 2 * scale - first)
            rows = max(1, TRANSFORM_NUMBERS // (2 * (block + count)))
            before, before_start = np.zeros(count, bool), -1
            for a in range(0, len(starts), rows):
                some = starts[a:a + rows]
                match = matching_distances(values, squares, some, block, first, count)
                # Only the first of neighbouring blocks that match at one distance is extended.
                follows = np.diff(some, prepend=before_start) == scale
                earlier = np.vstack([before[None], match[:-1]]) & follows[:, None]
                row, shift = np.nonzero(match & ~earlier)
                before, before_start = match[-1], int(some[-1])
                at, distance = some[row], shift + first
                inside = at + distance + block <= len(words)
                _add_runs(found, extender, at[inside], distance[inside])
        scale *= 2
    return np.array(sorted((s, e - s, q) for (s, e), q in found.items()), np.int64).reshape(-1, 3)


def _add_runs(found: dict[tuple[int, int], int], extender: _Extender, at: np.ndarray, distance: np.ndarray) -> None:
    """Extend matches of ``at`` with the words ``distance`` on, and keep those that are runs.

    A run shows at multiples of its period too, over the same words; the smallest one counts.
    """
    if not len(at):
        return
    first, last = extender.stretch(at, distance)
    long = last - first + distance >= np.maximum(LEAST_WORDS, LEAST_PERIODS * distance)
    rows = np.unique(np.stack([distance[long], first[long], last[long], at[long]], 1), axis=0)
    checked = set()
    for q, s, e, x in rows.tolist():
        if found.get((s, e + q), q + 1) <= q or (q, s, e) in checked:
            continue
        first_equal, last_equal = extender.exact_stretch(s, e, x, q)
        if (first_equal, last_equal) == (s, e):
            checked.add((q, s, e))
        size = last_equal - first_equal + q
        if size >= max(LEAST_WORDS, LEAST_PERIODS * q):
            found[first_equal, last_equal + q] = min(q, found.get((first_equal, last_equal + q), q))


def _word_numbers(texts: list[bytes]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    """The words of each text, their numbers end to end, and the length of each one's text.
    After each text stands a number of its own."""
    words = [text.split() for text in texts]  # at the bytes 0x20 and 0x09 to 0x0D
    numbers: dict[bytes, int] = {}
    flat = [numbers.setdefault(word, len(numbers)) for text in words for word in (*text, b"")]
    sizes = np.array([len(text) + 1 for text in words])
    flat = np.array(flat, np.int64)
    ends = np.cumsum(sizes) - 1
    flat[ends] = len(numbers) + np.arange(len(words))
    return words, flat, np.repeat(sizes - 1, sizes)


def _groups(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts that are searched together; a long text stands alone."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        more = len(text.as_buffer()) // 6 + 1 if text.is_valid else 1
        if size and size + more > BATCH_WORDS:
            yield first, i
            first, size = i, 0
        size += more
    if first < len(texts):
        yield first, len(texts)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in batches:
        column = batch.column("text").cast(pa.binary())
        for first, last in _groups(column):
            words, numbers, text_words = _word_numbers([x or b"" for x in column.slice(first, last - first).to_pylist()])
            runs = find_runs(numbers, text_words)
            begins = np.cumsum([0, *(len(text) + 1 for text in words)])
            of_text = np.searchsorted(runs[:, 0], begins)
            runs[:, 0] -= begins[np.searchsorted(begins, runs[:, 0], "right") - 1]
            shorter = []
            for text, a, b in zip(words, of_text[:-1].tolist(), of_text[1:].tolist()):
                if a < b:
                    change = np.zeros(len(text) + 1, np.int64)
                    np.add.at(change, runs[a:b, 0] + runs[a:b, 2], 1)
                    np.add.at(change, runs[a:b, 0] + runs[a:b, 1], -1)
                    text = [text[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()]
                shorter.append(b" ".join(text))
            found = pa.StructArray.from_arrays([pa.array(x) for x in runs.T], fields=list(run_type))
            yield pa.record_batch([batch.column("id").slice(first, last - first),
                                   pa.array(np.diff(begins) - 1, pa.int64()),
                                   pa.ListArray.from_arrays(pa.array(of_text, pa.int32()), found),
                                   pa.array(shorter, pa.binary()).cast(pa.string())],
                                  names=["id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the stretches of each text that repeat with a period, and cut their repetitions.

    Words are what stands between spaces, tabs and line ends. A run is a stretch of at least 24
    words and three periods in which words one period apart are equal, as long as possible, with
    its smallest period. Returns the id column, ``n_words``, ``runs`` (start, length and period
    in words, by start and period) and ``collapsed``: the text with only the first period of
    each run, words joined by single spaces.

    Each row is handled by itself, whatever its id, and other columns are ignored. A null or
    empty text has no words and no runs, and collapses to an empty text. A text is searched
    whole by one task, which needs about 200 bytes a word for a text of any length.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(_search, f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, "
                                     "collapsed string")
    return found.withColumnRenamed("id", id_col)


def _stronger(best: Column, run: Column) -> Column:
    """The run with more periods; the earlier one if they are equal. Products compare exactly."""
    more = run["length"] * best["period"] > best["length"] * run["period"]
    return F.when(best.isNull() | more, run).otherwise(best)


def run_report(collapsed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per text: the number of runs, the one with the most periods, and digests of all runs and
    of the collapsed text."""
    kind = collapsed.schema["runs"].dataType.elementType.simpleString()
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    best = F.aggregate("runs", F.lit(None).cast(kind), _stronger)
    return collapsed.withColumn("_best", best).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "_best.start", "_best.length", "_best.period",
        F.expr("1000 * _best.length div _best.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
