"""Similarity joins against brute force over small made-up texts with odd rows."""

from __future__ import annotations

import glob
import random

import pytest
from pyspark.sql import functions as F

from tessera.llm.decontaminate import benchmark_overlap
from tessera.llm.line_dedup import drop_repeated_lines
from tessera.llm.near_dedup import near_duplicates
from tessera.session import shared_folder

VOCABULARY = [f"w{i}" for i in range(400)]


def made_up_texts(seed: int = 5) -> list[tuple]:
    """Made-up texts: unrelated ones, a chain of small edits, exact copies and odd cases."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(VOCABULARY, k=rng.randrange(6, 80))) for _ in range(30)]
    words = rng.choices(VOCABULARY, k=90)
    for _ in range(12):
        words = list(words)
        words[rng.randrange(90)] = rng.choice(VOCABULARY)
        texts.append(" ".join(words))
    texts += [texts[3], texts[3].upper(), texts[40], "one two", "One  two", "", "   ", "alone"]
    return [(i, t) for i, t in enumerate(texts)] + [(len(texts), None)]


def shingle_set(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} - {()}


def alike(a, b):
    return bool(a and b) and len(a & b) * 100 >= 80 * len(a | b)


@pytest.mark.parametrize("size", [4, 5])
def test_groups_match_brute_force(spark, size):
    rows = made_up_texts()
    sets = {i: shingle_set(t, size) for i, t in rows}
    group = {i: i for i in sets}
    for _ in sets:  # smallest id reachable
        for a in sets:
            for b in sets:
                if a < b and alike(sets[a], sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("signature", F.lit("clash"))
    got = {r["doc_id"]: r for r in near_duplicates(df, words=size).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == group
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r["kept"] == (i == group[i]) for i, r in got.items())


def test_groups_of_repeated_null_and_missing_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None), (2, "A b c d e f")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in near_duplicates(df).collect())
    assert [x for x in got if x[0]] == [(1, 1, True), (1, 1, True), (2, 1, False)]
    assert near_duplicates(df.limit(0)).count() == 0


def test_lines_match_brute_force(spark):
    rng = random.Random(8)
    lines = [t for _, t in made_up_texts(9) if t]
    docs = [(i, "\n".join(rng.choices(lines, k=rng.randrange(1, 6)))) for i in range(25)] + [(25, ""), (26, None), (27, "\n \n")]
    seen, want = [], {}
    for i, text in docs:
        kept = []
        for line in text.split("\n") if text is not None else []:
            own = shingle_set(line, 5)
            if not any(alike(own, other) for other in seen):
                kept.append(line)
            seen.append(own)
        want[i] = None if text is None else "\n".join(kept)
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("pos", F.lit("clash"))
    got = drop_repeated_lines(df)
    assert got.columns == ["doc_id", "text", "pos", "n_lines", "n_removed"]
    assert {r["doc_id"]: r["text"] for r in got.collect()} == want
    assert drop_repeated_lines(df.limit(0)).count() == 0


def test_lines_around_a_common_passage(spark):
    """Made-up lines that share a passage and little else, some of them with other white space."""
    rng = random.Random(3)
    passage = " ".join(rng.choices(VOCABULARY, k=25))
    lines = [passage + " " + " ".join(rng.choices(VOCABULARY, k=25)) for _ in range(40)]
    lines += [lines[7].replace(" ", "\t"), "\r" + lines[8].upper() + " \x0b\x0c", lines[9] + " w1 w2", " \t", " \t"]
    df = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {r["doc_id"]: r["n_removed"] for r in drop_repeated_lines(df).collect()} == {i: int(40 <= i < 43) for i in range(45)}


def test_tokens_of_lines_leave_the_disk(spark):
    """The largest intermediate tables are gone before the texts are joined."""
    shared = shared_folder(spark).removeprefix("file:")
    tables = [f"{shared}/tessera/*/llm/{name}/*" for name in ("lines", "line_sets")]
    before = [set(glob.glob(table)) for table in tables]
    drop_repeated_lines(spark.createDataFrame([(1, "a b c d e f\na b"), (2, "A b c d e f")], "doc_id long, text string"))
    assert [set(glob.glob(table)) for table in tables] == before


def test_benchmark_words_match_brute_force(spark):
    rng = random.Random(4)
    few = VOCABULARY[:6]  # so few words that windows overlap and repeat by chance
    items = [(k, " ".join(rng.choices(few if k % 2 else VOCABULARY, k=n))) for k, n in enumerate([1, 3, 5, 12, 13, 14, 30, 40])]
    items += [(3, "w7 w8"), (98, None), (99, "...")]
    docs = [(i, " ".join(rng.choices(few, k=60))) for i in range(8)]
    docs += [(20, "W1, " + items[6][1].upper() + "! end"), (21, items[7][1][: len(items[7][1]) // 2]), (22, None), (23, ""), (23, "w7-w8"), (24, "é W7 w8É")]
    # A contaminated row that stands twice, and ids with several texts: one goes on after the other's
    # end, one is as long and shares five words, so that a document can mix both without a window.
    docs += [(30, items[6][1])] * 2 + [(31, items[4][1] + " w1")] * 3
    words, others = items[6][1].split(), rng.choices(VOCABULARY, k=30)
    items += [(4, items[4][1] + " w1 w2"), (6, " ".join(others[:10] + words[10:15] + others[15:]))]
    docs += [(32, " ".join(words[5:15] + others[15:20])), (33, " ".join(others[15:]))]
    windows = {}
    for k, text in items:
        words = (text or "").strip(".").split()
        n = min(13, len(words))
        for a in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[a:a + n]), set()).add(str(k))
    want = []
    for i, text in docs:
        words = (text or "").replace("W", "w").replace(",", "").replace("!", "").replace("-", " ").replace("END", "end").split()
        hit, found = set(), set()
        for window, ids in windows.items():
            for a in range(len(words) - len(window) + 1):
                if tuple(words[a:a + len(window)]) == window:
                    found |= ids
                    hit |= set(range(a, a + len(window)))
        want.append((i, len(words), len(hit), sorted(found)))
    got = benchmark_overlap(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    assert benchmark_overlap(spark.createDataFrame(docs, "doc_id long, text string"),
                             spark.createDataFrame([], "item_id long, text string")).filter("n_hit > 0").count() == 0
