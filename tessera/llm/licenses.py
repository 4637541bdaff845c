"""Recognising known licence texts by a digest of their canonical form.

Spelling, case, punctuation and the copyright line differ between copies of one licence. Each
text is reduced to a form in which copies agree, and looked up as a whole by its digest.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_text_table

# Spellings that count as equal: the left one is replaced by the right one.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment", "analyse": "analyze", "artefact": "artifact",
    "authorisation": "authorization", "authorised": "authorized", "cancelled": "canceled",
    "catalogue": "catalog", "centre": "center", "favour": "favor", "fulfil": "fulfill",
    "judgement": "judgment", "labour": "labor", "licence": "license", "licenced": "licensed", "licences": "licenses",
    "modelling": "modeling", "offence": "offense", "organisation": "organization",
    "practise": "practice", "programme": "program", "recognise": "recognize",
    "sublicence": "sublicense", "utilisation": "utilization", "whilst": "while", "wilful": "willful",
}
# A line that says since when or by whom the copyright is held. A sentence on copyright may begin a line too, so
# a name must begin with a capital letter and be none of the words that such sentences go on with.
COPYRIGHT_LINE = (r"(?im)^[ \t#*/;]*(?:copyright[ \t]*(?:\(c\)|©|[0-9<\[{])|\(c\)[ \t]|©"
                  r"|(?-i:Copyright[ \t]+(?!(?:Disclaimer|Doctrine|Holder|Interest|Law|License|Notice|Owner|Permission|Statement|Treaty))\p{Lu}))"
                  r"[^\n]*$")
# Often follows the copyright line, and says nothing about the licence around it.
RESERVED_LINE = " \n all  rights  reserved \n "
# One-line notices by the licence that they name.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "SPDX-License-Identifier: CC-BY-4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "Licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-only"],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT"],
    "all-rights-reserved": ["All rights reserved."],
}


def canonical_lines(text: Column) -> Column:
    """The words of a text, lower-case and in one spelling, without copyright lines. Line ends stay
    between words; two spaces stand between others, so that equal neighbours are both replaced."""
    plain = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, " "))
    words = F.concat(F.lit("\n"), F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", "  "), F.lit("\n"))
    spelled = F.regexp_replace(words, r" *\n[ \n]*", " \n ")
    for own, common in EQUIVALENT_WORDS.items():
        spelled = F.replace(spelled, F.lit(f" {own} "), F.lit(f" {common} "))
    return spelled


def whole_text(lines: Column) -> Column:
    """The canonical form of a text, whatever its line breaks."""
    return F.trim(F.replace(F.replace(lines, F.lit(RESERVED_LINE), F.lit(" \n ")), F.lit("\n"), F.lit("")))


def _or_line(lines: Column) -> Column:
    """The whole text, or the reserved line if there is nothing else."""
    whole = whole_text(lines)
    return F.when(whole != "", whole).otherwise(F.trim(F.replace(lines, F.lit("\n"), F.lit(""))))


def known_licenses(spark: SparkSession) -> DataFrame:
    """The licences that come with the library (license, text): whole texts, with and without
    their title, and one-line notices."""
    rows = [(name, notice) for name, notices in NOTICES.items() for notice in notices]
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        rows += [(path.stem, text), (path.stem, text.lstrip().partition("\n")[2])]
    return spark.createDataFrame(rows, "license string, text string")


def scan_licenses(docs: DataFrame, licenses: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the texts that are copies of a known licence, and the lines that are.

    ``licenses`` (license, text) is a small table of licence texts and notices; of two with one
    canonical form the first name counts. Returns one row per input row: the id column,
    ``license`` (of the whole text, or null) and ``notices`` (sorted distinct licences of
    single lines, other than the whole text). A null text, or one without words, matches
    nothing. Equal rows get equal results; other columns are ignored.
    """
    digest = F.sha2(F.col("part").cast("binary"), 256).alias("digest")
    known = (licenses.select("license", _or_line(canonical_lines(F.col("text"))).alias("part")).filter("part <> ''")
             .groupBy(digest).agg(F.min("license").alias("license")))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("h", F.xxhash64("text"))
    # Each text is brought into its form once; its lines are then parts of that.
    single = F.transform(F.split("lines", "\n"), lambda line: F.trim(line))
    parts = F.concat(F.array(_or_line(F.col("lines"))), F.when(F.col("more"), single).otherwise(F.array().cast("array<string>")))
    rows_with_lines = rows.select("id", "h", F.contains("text", F.lit("\n")).alias("more"), canonical_lines(F.col("text")).alias("lines"))
    found = (rows_with_lines.select("id", "h", F.posexplode(parts).alias("k", "part")).filter("part <> ''").select("id", "h", "k", digest)
             .join(F.broadcast(known), "digest").groupBy("id", "h")
             .agg(F.max(F.when(F.col("k") == 0, F.col("license"))).alias("license"),
                  F.sort_array(F.collect_set(F.when(F.col("k") > 0, F.col("license")))).alias("notices")))
    found = found.withColumnsRenamed({"id": "_id", "h": "_h"})
    return (rows.join(found, F.col("id").eqNullSafe(F.col("_id")) & (F.col("h") == F.col("_h")), "left")
            .select(F.col("id").alias(id_col), "license",
                    F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licences and licence notices in every document."""
    return scan_licenses(read_text_table(spark, tables_dir, "documents"), known_licenses(spark))
