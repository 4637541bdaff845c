"""Periodic runs of words against a search of every period. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import periodic_runs


def direct_runs(words: list) -> list[tuple[int, int, int]]:
    """Every stretch of equal words one period apart, for each period from the smallest on."""
    n, found = len(words), {}
    for q in range(1, n // 3 + 1):
        start = None
        for i in range(n - q + 1):
            equal = i < n - q and words[i] == words[i + q]
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i - start + q >= max(24, 3 * q):
                    found.setdefault((start, i + q), q)
                start = None
    return sorted((s, e - s, q) for (s, e), q in found.items())


def test_runs_match_a_search_of_every_period():
    rng = random.Random(1)
    for size in [*range(60), *[rng.randrange(60, 400) for _ in range(60)]]:
        words = [rng.randrange(3) for _ in range(size)]
        if size % 3 == 0:  # a long period from somewhere on
            a = rng.randrange(size + 1)
            p = 1 + rng.randrange(max(1, (size - a) // 3))
            words = [rng.randrange(50) for _ in range(a + p)]
            words = [words[i if i < a else a + (i - a) % p] for i in range(size)]
        if size % 7 == 0:
            words = (([0] * rng.randrange(1, 40) + [1]) * 12)[:size]
        got = periodic_runs.find_runs(np.array(words, np.int64), np.full(size, size))
        assert list(map(tuple, got.tolist())) == direct_runs(words)


def test_periods_longer_than_a_transform_are_found(monkeypatch):
    monkeypatch.setattr(periodic_runs, "LONGEST_BLOCK", 16)
    words = np.concatenate([np.arange(500), np.tile(np.arange(500, 707), 4), [3, 4]])
    assert periodic_runs.find_runs(words, np.full(len(words), len(words))).tolist() == [[500, 828, 207]]


def test_texts_collapse_to_the_first_period(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(150))) for _ in range(80)]
    texts += ["", None, " \n ", "x " * 24, "x " * 23, "one\ttwo\x0bthree " * 10, "\x1cé ü " * 30, "w " * 300_000]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(3, texts[3]), (None, "y " * 30)], "doc_id long, text string")
    docs = docs.withColumn("runs", F.lit(1)).withColumn("id", F.lit("x"))  # names that the operator uses too
    found = periodic_runs.collapse_runs(docs)
    rows = found.collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        words = ("y " * 30 if row["doc_id"] is None else texts[row["doc_id"]] or "").encode().split()
        runs = direct_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(r) for r in row["runs"]] == runs and row["n_words"] == len(words)
        again = {i for s, length, q in runs for i in range(s + q, s + length)}
        assert row["collapsed"].encode() == b" ".join(w for i, w in enumerate(words) if i not in again)
    report = {r["doc_id"]: r for r in periodic_runs.run_report(found).collect()}
    assert report[80][1:6] == (0, None, None, None, None)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_the_run_with_most_periods_is_reported(spark):
    words = ["a", "b"] * 13 + ["c"] + ["d", "e", "f"] * 20 + ["g"] + ["h", "i"] * 40 + ["j"] + ["k"] * 40
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    row = periodic_runs.run_report(periodic_runs.collapse_runs(docs)).first()
    assert row[1:6] == (4, 88, 80, 2, 40_000)  # as many periods as the last run, but earlier
