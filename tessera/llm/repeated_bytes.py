"""Removal of long byte strings that occur earlier in the corpus.

Suffixes are compared by their first ``length`` bytes only, as longer common prefixes follow
from those. They are not all sorted: every window of ``length`` bytes is filed under its anchor,
the smallest hash among the short grams it contains. Equal windows have equal anchors, so
windows under an anchor that occurs once are unique and never leave their task. The others are
sorted by anchor and place with Spark's external sort, and each that repeats an earlier one of
its anchor is marked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import broadcast_if_small, read_text_table, staged
from tessera.llm.words import mix, span_hashes, text_blocks

GRAM = 32
MAX_BROADCAST_ANCHORS = 4_000_000
# Runs of windows under one anchor beyond which several tasks share them.
RUNS_PER_TASK = 200_000
_LOW = np.uint64((1 << 24) - 1)


def _runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window start and number of windows of each run of windows that share
    an anchor. Windows lie within one text."""
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    begins = np.arange(len(data) - GRAM + 1)
    grams = span_hashes(data, begins, begins + GRAM)
    # Hash first, then position: of equal grams the leftmost is the anchor.
    ranked = (grams & ~_LOW) | (begins.astype(np.uint64) & _LOW)
    width = length - GRAM + 1
    padded = np.full(-(-len(ranked) // width) * width, ~np.uint64(0))
    padded[:len(ranked)] = ranked
    table = padded.reshape(-1, width)
    upto = np.minimum.accumulate(table, axis=1).ravel()
    onward = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(data) - length + 1
    least = np.minimum(onward[:windows], upto[width - 1:width - 1 + windows])
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts = np.flatnonzero(row[:windows] == row[length - 1:])
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (least[starts[1:]] != least[starts[:-1]]) | (np.diff(starts) > 1)
    first = np.flatnonzero(new)
    begin = starts[first]
    anchor = begin + ((least[begin] - begin.astype(np.uint64)) & _LOW).astype(np.int64)
    return grams[anchor], begin, np.diff(np.append(first, len(starts)))


def _count_anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in text_blocks(batch.column("text")):
                anchors, n = np.unique(_runs(data, bounds, length)[0], return_counts=True)
                yield pa.record_batch([pa.array(anchors.view(np.int64)), pa.array(n)], names=["anchor", "n"])
    return run


def _cut_runs(length: int):
    """Rows (anchor, id, h, start, bytes): all windows of a run as one byte string."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_blocks(batch.column("text")):
                anchors, begin, n = _runs(data, bounds, length)
                size = n + length - 1
                offsets = np.concatenate([[0], np.cumsum(size)])
                copied = data[np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], size)]
                own = np.searchsorted(bounds, begin, "right") - 1
                pieces = pa.Array.from_buffers(pa.large_binary(), len(n), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(copied)])
                at = pa.array(row + own)
                yield pa.record_batch([pa.array(anchors.view(np.int64)), batch.column("id").take(at), batch.column("h").take(at),
                                       pa.array(begin - bounds[own]), pieces.cast(pa.binary())],
                                      names=["anchor", "id", "h", "start", "bytes"])
    return run


def _mark_repeats(length: int):
    """From runs sorted by anchor, share and place: the byte ranges (id, h, first, last) whose
    windows occurred before under the same anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_anchor, seen, before = None, np.zeros(0, np.uint64), None
        for batch in batches:
            for row, data, bounds in text_blocks(batch.column("bytes")):
                part = batch.slice(row, len(bounds) - 1)
                anchor = part.column("anchor").to_numpy()
                start = part.column("start").to_numpy()
                share, shares = part.column("share").to_numpy(), part.column("shares").to_numpy()
                keys = list(zip(anchor.tolist(), share.tolist(), part.column("id").to_pylist(), part.column("h").to_pylist(), start.tolist()))
                # An input row that came twice is one document, not a repeat of itself.
                twice = np.array([a == b for a, b in zip(keys, [before, *keys])])
                before = keys[-1]
                n = np.diff(bounds) - length + 1
                own = np.repeat(np.arange(len(n)), n)
                offset = np.arange(len(own)) - np.repeat(np.cumsum(n) - n, n)
                at = bounds[own] + offset
                window = span_hashes(data, at, at + length)
                mine = ~twice[own] & (window % shares[own].astype(np.uint64) == share[own].astype(np.uint64))
                own, offset, window = own[mine], offset[mine], mix(window[mine] ^ mix(anchor[own[mine]].view(np.uint64)))
                _, first = np.unique(window, return_index=True)
                repeated = np.ones(len(window), bool)
                repeated[first] = False
                if open_anchor == keys[0][:2]:
                    repeated |= np.isin(window, seen)
                # Only the last anchor can go on in the next rows.
                last = keys[-1][:2]
                going_on = (anchor[own] == last[0]) & (share[own] == last[1])
                seen = np.union1d(seen if last == open_anchor else seen[:0], window[going_on])
                open_anchor = last

                own, offset = own[repeated], offset[repeated]
                new = np.ones(len(own) + 1, bool)
                new[1:-1] = (own[1:] != own[:-1]) | (offset[1:] != offset[:-1] + 1)
                opens, closes = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
                rows = pa.array(own[opens])
                yield pa.record_batch([part.column("id").take(rows), part.column("h").take(rows), pa.array(start[own[opens]] + offset[opens]),
                                       pa.array(start[own[closes]] + offset[closes] + length)], names=["id", "h", "first", "last"])
    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the ranges ``cuts`` out of each text: kept bytes, bytes before, removed, and spans."""
    for batch in batches:
        for row, data, bounds in text_blocks(batch.column("text")):
            part = batch.slice(row, len(bounds) - 1)
            out = []
            for begin, end, cuts in zip(bounds[:-1].tolist(), bounds[1:].tolist(), part.column("cuts")):
                text, kept, at, spans = data[begin:end].tobytes(), [], 0, 0
                upto = -1
                for cut in sorted((c["first"], c["last"]) for c in cuts.as_py() or ()):
                    if cut[0] > upto:
                        kept.append(text[at:cut[0]])
                        spans += 1
                    at = upto = max(upto, cut[1])
                kept.append(text[at:])
                out.append((b"".join(kept), len(text), spans))
            kept, size, spans = zip(*out)
            yield pa.record_batch([part.column("id"), pa.array(kept, pa.binary()), pa.array(size, pa.int64()),
                                   pa.array([a - len(b) for a, b in zip(size, kept)], pa.int64()), pa.array(spans, pa.int64())],
                                  names=["id", "kept", "n_bytes", "n_removed", "n_spans"])


def drop_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier: in a
    document with a smaller id, or further ahead in the same one.

    Strings are judged on the input, may overlap, and never cross documents. Returns one row
    per input row: the id column, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed``
    and ``n_spans`` (maximal removed runs). A null text counts as empty. Equal rows are one
    document; other rows that share an id follow each other in the order of a hash. Rows
    without an id come first. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("h", F.xxhash64("text"))
    kind = rows.schema["id"].dataType.simpleString()
    anchors = (rows.select("text").mapInArrow(_count_anchors(length), "anchor long, n long").groupBy("anchor")
               .agg(F.sum("n").alias("n")).filter("n > 1")
               .select("anchor", F.ceil(F.col("n") / RUNS_PER_TASK).cast("long").alias("shares")))
    anchors = broadcast_if_small(staged(anchors, "repeated_anchors"), MAX_BROADCAST_ANCHORS)
    runs = (rows.mapInArrow(_cut_runs(length), f"anchor long, id {kind}, h long, start long, bytes binary").join(anchors, "anchor")
            .withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))))
    cuts = (runs.repartition("anchor", "share").sortWithinPartitions("anchor", "share", "id", "h", "start")
            .mapInArrow(_mark_repeats(length), f"id {kind}, h long, first long, last long"))
    cuts = staged(cuts.groupBy("id", "h").agg(F.collect_set(F.struct("first", "last")).alias("cuts")), "byte_ranges")
    cuts = cuts.withColumnsRenamed({"id": "_id", "h": "_h"})
    joined = rows.join(cuts, F.col("id").eqNullSafe(F.col("_id")) & (F.col("h") == F.col("_h")), "left").select("id", "text", "cuts")
    return (joined.mapInArrow(_remove, f"id {kind}, kept binary, n_bytes long, n_removed long, n_spans long")
            .withColumnRenamed("id", id_col))


def document_remainders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    left = drop_repeated_bytes(read_text_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
