"""Language identification with labelled spans, for documents that may mix languages.

Every word gets a score per language from the character trigrams it is made of. The script of
its letters first narrows the languages that may claim it. A Viterbi pass then finds the best
sequence of languages over the words of a text, where each change of language costs
``SWITCH_PENALTY``, so a quotation becomes a span of its own and a single odd word does not.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.tables import read_text_table
from tessera.llm.words import word_spans

TRIGRAM_BUCKETS = 1 << 16
SWITCH_PENALTY = 12.0
SAMPLE_PER_LANGUAGE = 2000
UNKNOWN = "und"
_SPAN = T.StructType().add("start", "long").add("end", "long").add("lang", "string")
RESULT_SCHEMA = T.StructType().add("lang_pred", "string").add("score", "double").add("spans", T.ArrayType(_SPAN))
RESULT_COLUMNS = RESULT_SCHEMA.fieldNames()
# Words whose scores are held at once, times the number of languages.
MAX_SCORES = 2_000_000
BLOCK_CHARS = 1 << 18
# Rows of a batch that are Python strings at the same time.
TEXTS_AT_ONCE = 500

# Unicode blocks by script: first and last code point.
SCRIPT_RANGES = {
    "latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F), (0x1C80, 0x1C8F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0x08A0, 0x08FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "indic": [(0x0900, 0x0DFF), (0xA8E0, 0xA8FF)],
    "thai": [(0x0E00, 0x0E7F)],
    "georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF), (0x2D00, 0x2D2F)],
    "ethiopic": [(0x1200, 0x139F), (0x2D80, 0x2DDF)],
    "kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)],
    "han": [(0x2E80, 0x2FDF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
}


@functools.cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """By code point: the lower-case letter (0 for what is no letter) and the script's number
    (0 for other scripts)."""
    lower = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        if chr(c).isalpha():
            small = chr(c).lower()
            lower[c] = ord(small) if len(small) == 1 else c
    script = np.zeros(0x110000, np.uint8)
    for number, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            script[first:last + 1] = number
    return lower, script


def _blocks(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, code points, where each row begins) of runs of whole texts; a zero follows
    each text, so no trigram spans two of them."""
    first, size, block = 0, 0, []
    for row, text in enumerate(texts, 1):
        block.append(text or "")
        size += len(block[-1]) + 1
        if size >= BLOCK_CHARS or row == len(texts):
            points = np.frombuffer(("\0".join(block) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
            yield first, points, np.cumsum([0] + [len(x) + 1 for x in block])
            first, size, block = row, 0, []


def _letters(points: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Trigram bucket of each character, starts and ends of the words, and each word's script."""
    lower, script = _characters()
    z = lower[points]
    starts, ends = word_spans(z > 0, bounds)
    around = np.concatenate([[np.uint32(0)], z, [np.uint32(0)]]).astype(np.uint32)
    code = (around[:-2] * np.uint32(0x9E3779B1) + z) * np.uint32(0x85EBCA77) + around[2:]
    code = (code ^ (code >> np.uint32(15))) * np.uint32(0xC2B2AE3D)
    return code >> np.uint32(16), starts, ends, script[points[starts]]


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, feature, n): trigram buckets, and letters by script as negative features."""
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for lang in sorted(set(langs)):
            own = batch.column("text").filter(pa.array([x == lang for x in langs])).to_pylist()
            grams, scripts = np.zeros(TRIGRAM_BUCKETS, np.int64), np.zeros(len(SCRIPT_RANGES) + 1, np.int64)
            for _, points, bounds in _blocks(own):
                codes, starts, ends, script = _letters(points, bounds)
                inside = np.zeros(len(points) + 1, np.int8)
                inside[starts] = 1
                inside[ends] -= 1
                grams += np.bincount(codes[np.cumsum(inside[:-1]) > 0], minlength=TRIGRAM_BUCKETS)
                scripts += np.bincount(script, ends - starts, len(scripts)).astype(np.int64)
            counts = np.concatenate([grams, scripts])
            feature = np.concatenate([np.arange(TRIGRAM_BUCKETS), -1 - np.arange(len(scripts))])
            seen = counts > 0
            yield pa.record_batch([pa.array([lang] * int(seen.sum()), pa.string()), pa.array(feature[seen]),
                                   pa.array(counts[seen])], names=["lang", "feature", "n"])


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
        sample_per_language: int = SAMPLE_PER_LANGUAGE) -> dict:
    """Learn trigram scores and scripts per language from labelled texts.

    About ``sample_per_language`` whole texts of each language are read, chosen by a hash of
    the text; rows without a text or a label are not used. What reaches the driver is one
    count per language and trigram bucket, however many texts there are.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter("lang is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return {"languages": [], "scores": None, "allowed": None, "prior": None}
    grain = 1 << 20
    limit = F.create_map(*[F.lit(x) for k in languages for x in (k, int(grain * sample_per_language / sizes[k]) + 1)])
    chosen = rows.filter("text is not null").filter(F.pmod(F.xxhash64("text"), F.lit(grain)) < limit[F.col("lang")])
    counts = (chosen.mapInArrow(_count_trigrams, "lang string, feature long, n long")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    grams = np.full((TRIGRAM_BUCKETS, len(languages)), 0.5)
    scripts = np.zeros((len(SCRIPT_RANGES) + 1, len(languages)))
    column = counts["lang"].map(languages.index).to_numpy(int)
    feature, n = counts["feature"].to_numpy(int), counts["n"].to_numpy(float)
    gram = feature >= 0
    grams[feature[gram], column[gram]] += n[gram]
    scripts[-1 - feature[~gram], column[~gram]] = n[~gram]
    scores = np.log(grams / grams.sum(axis=0))
    # A language may claim a script that makes up at least a hundredth of its letters.
    allowed = scripts >= 0.01 * np.maximum(1, scripts.sum(axis=0))
    total = sum(sizes.values())
    return {"languages": languages, "scores": (scores - scores.max(axis=1, keepdims=True)).astype(np.float32),
            "allowed": allowed, "prior": np.log([sizes[k] / total for k in languages]).astype(np.float32)}


def _word_scores(codes, starts, ends, script, model) -> np.ndarray:
    """Score of each word in each language; words of a script that no language uses say nothing."""
    sums = np.zeros((len(codes) + 1, len(model["languages"])), np.float64)
    np.cumsum(model["scores"][codes], axis=0, out=sums[1:], dtype=np.float64)
    scores = (sums[ends] - sums[starts]).astype(np.float32)
    allowed = model["allowed"][script]
    scores[~allowed] = -1e4
    scores[~allowed.any(axis=1)] = 0
    return scores


def best_languages(scores: np.ndarray, bounds: np.ndarray, prior: np.ndarray, penalty: float) -> np.ndarray:
    """The language number of each word on the best path through each text.

    ``bounds`` delimits the texts' words. All texts advance together, one word a step, longest
    texts first, so a step handles the leading part of the arrays.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = bounds[:-1][order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), "left")
    came_from = np.zeros(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    value = np.tile(prior, (len(lengths), 1))
    for t in range(steps):
        m = active[t]
        now = value[:m]
        best = now.argmax(axis=1)
        switched = now[np.arange(m), best][:, None] - np.float32(penalty)
        stay = now >= switched
        came_from[begin[:m] + t] = np.where(stay, own, best[:, None])
        now = np.where(stay, now, switched) + scores[begin[:m] + t]
        value[:m] = now - now.max(axis=1, keepdims=True)
    labels = np.zeros(len(scores), np.int16)
    state = value.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        m = active[t]
        at = begin[:m] + t
        labels[at] = state[:m]
        state[:m] = came_from[at, state[:m]]
    return labels


def _label(model: dict, penalty: float):
    """Replace the column ``_text`` of each batch by the language columns."""
    languages = model["languages"]
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))

    def labelled(rest: pa.RecordBatch, *columns) -> pa.RecordBatch:
        return pa.record_batch([*rest.columns, *columns], names=[*rest.schema.names, *RESULT_COLUMNS])

    def label_run(rest: pa.RecordBatch, parts) -> pa.RecordBatch:
        """Label texts whose words were scored in several blocks: (scores, starts, ends, words by text)."""
        scores, starts, ends, words = (np.concatenate(x) for x in zip(*parts))
        bounds = np.concatenate([[0], np.cumsum(words)])
        labels = best_languages(scores, bounds, model["prior"], penalty)
        row = np.repeat(np.arange(len(words)), words)
        letters = np.zeros((len(words), len(languages)))
        np.add.at(letters, (row, labels), ends - starts)
        total = letters.sum(axis=1)
        lang = [languages[k] if n else UNKNOWN for k, n in zip(letters.argmax(axis=1), total)]
        first = np.ones(len(labels) + 1, bool)
        first[1:-1] = labels[1:] != labels[:-1]
        first[bounds] = True
        opens = np.flatnonzero(first[:-1])
        closes = np.flatnonzero(first[1:])
        spans = pa.StructArray.from_arrays(
            [pa.array(starts[opens]), pa.array(ends[closes]), pa.array(np.array(languages, object)[labels[opens]], pa.string())],
            fields=list(spans_type.value_type))
        offsets = np.searchsorted(opens, bounds).astype(np.int32)
        return labelled(rest, pa.array(lang, pa.string()), pa.array(letters.max(axis=1) / np.maximum(total, 1)),
                        pa.ListArray.from_arrays(pa.array(offsets), spans))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, TEXTS_AT_ONCE) for whole in batches for at in range(0, len(whole), TEXTS_AT_ONCE)):
            texts, rest = batch.column("_text").to_pylist(), batch.drop_columns(["_text"])
            if not languages:
                n = len(texts)
                yield labelled(rest, pa.array([UNKNOWN] * n, pa.string()), pa.array([0.0] * n, pa.float64()), pa.array([[]] * n, spans_type))
                continue
            parts, done, held = [], 0, 0
            for first, points, bounds in _blocks(texts):
                codes, starts, ends, script = _letters(points, bounds)
                word_rows = np.searchsorted(starts, bounds)
                words = np.diff(word_rows)
                shift = np.repeat(bounds[:-1], words)
                parts.append((_word_scores(codes, starts, ends, script, model), starts - shift, ends - shift, words))
                held += len(starts) * len(languages)
                upto = first + len(words)
                if held >= MAX_SCORES or upto == len(texts):
                    yield label_run(rest.slice(done, upto - done), parts)
                    parts, done, held = [], upto, 0
    return run


def identify(docs: DataFrame, model: dict, text_col: str = "text", keep: Sequence[str] = ("doc_id",),
             switch_penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Label the language spans of every whole text.

    Returns one row per input row: the columns ``keep``, ``lang_pred`` (the language with the
    most letters), ``score`` (its share of the letters) and ``spans`` (start, end and language
    of each run of words, in characters). A null text, or one without letters, is ``und`` with
    a score of 0 and no spans; so is every text if the model knows no language. Letters of a
    script that no learned language uses join the span around them. An input column named like
    a result is not kept.
    """
    kept = [c for c in keep if c not in RESULT_COLUMNS]
    rows = docs.select(*kept, F.col(text_col).alias("_text"))
    schema = T.StructType([f for f in rows.schema if f.name != "_text"] + RESULT_SCHEMA.fields)
    return rows.mapInArrow(_label(model, switch_penalty), schema)


def held_out(id_col: str) -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out fifth."""
    docs = read_text_table(spark, tables_dir, "documents")
    model = fit(docs.filter(~held_out("doc_id")))
    return identify(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "spans")
