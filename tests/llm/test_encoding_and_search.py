"""Encoding, search, sharding, byte removal and licences against direct computations."""

from __future__ import annotations

import json
import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import bpe
from tessera.llm.hamming_search import nearest_codes
from tessera.llm.licenses import known_licenses, scan_licenses
from tessera.llm.repeated_bytes import drop_repeated_bytes
from tessera.llm.sharding import shard_texts

VOCABULARY_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    rng = random.Random(2)
    letters = "aeinrst  \n\t'0123,.!?éñ漢字😀́ ​"
    texts = ["".join(rng.choices(letters, k=rng.randrange(200))) for _ in range(300)]
    texts += ["", None, "it's <|endoftext|> done", "   spaces   ", "a" * 3000, "long words " * 20000]
    library = Tokenizer.from_file(VOCABULARY_FILE)
    content = bpe.read_vocabulary(VOCABULARY_FILE)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = bpe.decode(bpe.encode(df, content), content).collect()
    assert len(got) == len(texts)
    for row in got:
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["tokens"], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row["text"] == text


def test_words_in_use_stay_known(monkeypatch):
    """Made-up texts with more words than an encoder remembers: a common one is learned only once."""
    monkeypatch.setattr(bpe, "REMEMBERED_STRETCHES", 50)
    encoder = bpe.Encoder(json.loads(bpe.read_vocabulary(VOCABULARY_FILE)))
    library = Tokenizer.from_file(VOCABULARY_FILE)
    learned, learn = [], encoder.learn
    monkeypatch.setattr(encoder, "learn", lambda words: (learned.extend(words), learn(words)))
    for k in range(20):
        text = "".join(f" common\u00a0word{chr(97 + k)}{chr(97 + i)}x, \x1c{'ab' * i}" for i in range(26)) + " common"
        ids = np.frombuffer(encoder.encode(pa.array([text]))[0].as_py(), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
    assert learned.count(" common") == 1


def test_nearest_codes_match_brute_force(spark):
    rng = np.random.default_rng(1)
    codes = rng.integers(-2**63, 2**63, 400).tolist() + [7] * 40 + [7 ^ (1 << k) for k in range(60)]
    df = spark.createDataFrame(list(enumerate(codes)) + [(900, None), (None, 7), (5, codes[5])], "id long, code long")
    got = {}
    for r in nearest_codes(df, df.filter("id % 20 = 0"), k=5).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["distance"], r["id"])
    for q in range(0, len(codes), 20):
        order = sorted((int(c ^ codes[q]).bit_count() if c ^ codes[q] >= 0 else ((c ^ codes[q]) % 2**64).bit_count(), i)
                       for i, c in enumerate(codes) if i != q)
        assert [got[q][k] for k in range(1, 6)] == order[:5]


def test_shards_have_the_smallest_possible_capacity(spark):
    rng = random.Random(3)
    texts = ["x" * rng.randrange(1, 60) + str(i % 37) for i in range(200)] + ["same"] * 30 + [None, None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = shard_texts(df, 7).withColumn("h", F.xxhash64(F.lit(1))).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    home, load, slots, order = {}, {}, {}, []
    for r in rows:
        text = texts[r["doc_id"]]
        assert r["size"] == len(text or "") + 8 and home.setdefault(text, r["shard"]) == r["shard"]
        load[r["shard"]] = load.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and max(load) < 7
    for r in sorted(rows, key=lambda r: (r["shard"], r["slot"])):  # groups in the order they were cut
        if not order or order[-1][0] != texts[r["doc_id"]]:
            order.append([texts[r["doc_id"]], 0])
        order[-1][1] += r["size"]

    def shards_needed(capacity):
        n, room = 1, capacity
        for _, size in order:
            if size > room:
                n, room = n + 1, capacity
            room -= size
        return n if max(s for _, s in order) <= capacity else 99

    assert shards_needed(max(load.values())) <= 7 < shards_needed(max(load.values()) - 1)
    assert shard_texts(df.limit(0), 7).count() == 0


def test_repeated_bytes_match_brute_force(spark):
    rng = random.Random(6)
    parts = ["".join(rng.choices("abcdé ", k=n)) for n in (30, 99, 100, 101, 180, 400)] + ["ab" * 120]
    docs = [(i, "".join(rng.choices(parts, k=rng.randrange(1, 5)))) for i in range(30)] + [(30, ""), (31, None), (32, "é" * 49), (33, "é" * 90)]
    seen, want = set(), []
    for i, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        spans = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        want.append((i, bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), spans))
    df = spark.createDataFrame(docs + docs[:1], "doc_id long, text string")  # one row twice
    got = sorted((r["doc_id"], bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in drop_repeated_bytes(df).collect())
    assert got == sorted(want + want[:1])


def test_licence_copies_in_other_spelling_are_found(spark):
    known = known_licenses(spark)
    mit = known.filter("license = 'MIT'").orderBy(F.length("text").desc()).first()["text"]
    rows = [(1, mit.upper().replace("\n", "\n  ")), (2, mit.replace("<year>", "1999").replace("license", "licence")), (3, mit[:-30]),
            (4, None), (None, "Released under the MIT Licence"), (6, "text\nAll rights reserved.\n"), (6, "...")]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()
    assert sorted((r["doc_id"] or 0, r["license"] or "", *r["notices"]) for r in got) == [
        (0, "MIT"), (1, "MIT"), (2, "MIT"), (3, ""), (4, ""), (6, ""), (6, "", "all-rights-reserved")]


def test_licence_copies_with_other_copyright_lines(spark):
    known = known_licenses(spark)
    texts = {name: known.filter(F.col("license") == name).orderBy(F.length("text").desc()).first()["text"] for name in ("MIT", "BSD-3-Clause")}
    lines = ["Copyright The Example Authors.", "Copyright Example, Inc. and other contributors", "Copyright (c) 2020 A\nAll rights reserved.",
             "/* Copyright Ann Lee */", "© 1999 A", ""]  # made-up holders
    rows = []
    for name, text in texts.items():
        own = next(line for line in text.split("\n") if line.lower().startswith("copyright"))
        rest = text.replace("All rights reserved.", "")
        rows += [(len(rows) + k, name, rest.replace(own, line)) for k, line in enumerate(lines)]
        # Sentences on copyright may begin a line; without one of its words it is another text.
        rows += [(len(rows), name, text.replace("copyright notice", "\ncopyright notice")), (len(rows) + 1, None, text.replace("conditions", ""))]
    got = {r["doc_id"]: r["license"] for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, want string, text string"), known).collect()}
    assert got == {i: want for i, want, _ in rows}
    empty = spark.createDataFrame([], "doc_id long, text string, license int")
    assert scan_licenses(empty, known).count() == 0
