"""From raw documents to training tokens, in stages that each keep only what they should.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps with the columns
of the ``documents`` table, except the last, which returns tokens. Every stage's result is
written before the next one starts, so a lost executor costs no more than its part of a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, decontaminate, language_id, line_dedup, near_dedup
from tessera.llm.tables import broadcast_if_small, read_text_table, staged

MAX_BROADCAST_IDS = 4_000_000


def _packed(docs: DataFrame) -> DataFrame:
    """Id and text, with all other columns in one, so that no name clashes with a stage's own columns."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")]).alias("_rest"))


def _unpacked(found: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The packed ``columns`` again, some of them ``changed``."""
    return found.select(*[changed.get(c, F.col(c if c in ("doc_id", "text") else f"_rest.`{c}`")).alias(c) for c in columns])


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any letters or text, and set ``lang`` to the language found. The
    languages are learned from the labelled documents outside the held-out fifth. Without any
    such label, documents keep the ``lang`` that they have."""
    model = language_id.fit(docs.filter(~language_id.held_out("doc_id")))
    texts = _packed(docs.filter(F.col("text").rlike(r"\p{L}")))
    found = language_id.identify(texts, model, keep=texts.columns)
    return _unpacked(found, docs.columns, lang=F.when(F.col("score") > 0, F.col("lang_pred")).otherwise(F.col("_rest.lang")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that stand in an earlier document or earlier in the same one. A document
    that loses every line with it goes."""
    shorter = line_dedup.drop_repeated_lines(_packed(docs)).filter(~((F.col("n_removed") > 0) & ~F.col("text").rlike(r"\S")))
    return _unpacked(shorter, docs.columns, n_chars=F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _without(docs, near_dedup.near_duplicates(docs).filter("not kept"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    found = decontaminate.benchmark_overlap(docs, read_text_table(spark, tables_dir, "benchmark"))
    return _without(docs, found.filter(decontaminate.contaminated()))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the ids in ``dropped``, without moving texts while those are few."""
    ids = broadcast_if_small(staged(dropped.select("doc_id").distinct(), "dropped"), MAX_BROADCAST_IDS)
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokens of each document, their number, and the text that they decode to. The vocabulary
    is byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Written in between, so that encoders and decoders don't share an executor's memory.
    encoded = staged(bpe.encode(docs, vocabulary), "encoded")
    return (bpe.decode(encoded, vocabulary)
            .withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("long")))


STAGES = [
    ("language_id", known_language),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs = read_text_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), f"pipeline_{name}")
    return docs
