"""Licence scan: whole texts and single lines looked up among known licences by the digest of their canonical form."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.llm.tables import read_table

# Licence identifiers with notices that stand for them.
LINES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\");"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("BSD-2-Clause", "SPDX-License-Identifier: BSD-2-Clause"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("MPL-2.0", "SPDX-License-Identifier: MPL-2.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
]
LAST_TERM = "END OF TERMS AND CONDITIONS"


def full_texts() -> list[tuple[str, str]]:
    """Licence identifiers with full texts: under each usual title and none, with and without what follows the terms.

    A file in ``license_texts`` is named by the identifier, with ``.plain`` for a second wording; its first
    paragraph holds the titles, one in a line.
    """
    out = []
    for file in sorted(files("gapwise.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        titles, body = file.read_text("utf-8").split("\n\n", 1)
        terms = body.split(LAST_TERM)[0]
        bodies = {body, terms, terms + LAST_TERM} if LAST_TERM in body else {body}
        name = file.name.removesuffix(".txt").removesuffix(".plain")
        out += [(name, f"{title}\n\n{text}") for title in [*titles.split("\n"), ""] for text in sorted(bodies)]
    return out


NOTICES = LINES + full_texts()

# Spellings that mean the same in licence texts.
SPELLINGS = [("licence", "license"), ("sub license", "sublicense"), ("non infringement", "noninfringement"), ("copyright owner", "copyright holder"), ("https ", "http ")]


# Words that follow "copyright" where a licence's sentence goes on, not where an owner is named.
SENTENCE = "also|and|are|disclaimer|doctrines|holders?|if|in|including|infringement|interests?|is|laws?|license|like|line|more|notices?|of|on|or|ownership|patent|permission|resulting|rights?|statements?|then|the (library|program|software|work)|those|to|treaty"
OWNER = rf"^((c |portions )?(copyright )+(c |\d|(?!({SENTENCE})\b).{{1,100}}$)|c (\D{{0,80}} )?(19|20)\d\d\b|spdx filecopyrighttext )"

# Names that each user of a licence fills in, and addresses of its publisher that changed over time.
NAMES = r"\b(neither the name of|software is provided by|as is and|in no event shall) .{1,150}? (may be used|as is|disclaims?|be liable)\b"
ADDRESS = r"\b(51 franklin|59 temple|675 mass) .{10,60}? usa\b ?"


def one_spelling(text: Column) -> Column:
    for variant, usual in SPELLINGS:
        text = F.replace(text, F.lit(variant), F.lit(usual))
    return text


def canonical_lines(text: Column) -> Column:
    """The text's lines in lower case, without punctuation and with one spelling; copyright and blank lines drop out."""
    signs = F.regexp_replace(F.lower(text), "©|&copy;", " copyright c ")
    plain = one_spelling(F.regexp_replace(signs, r"[^\p{L}\p{N}\n]+", " "))
    lines = F.transform(F.split(plain, "\n"), lambda line: F.trim(line))
    return F.filter(lines, lambda line: (line != "") & ~line.rlike(OWNER))


def whole_text(lines: Column) -> Column:
    """Canonical lines as one, however they were broken, without names that vary; a reservation of rights goes with the copyright lines."""
    rest = F.filter(lines, lambda line: line != "all rights reserved")
    joined = one_spelling(F.array_join(F.when(F.size(rest) > 0, rest).otherwise(lines), " "))
    return F.regexp_replace(F.regexp_replace(joined, NAMES, "$1 $2"), ADDRESS, "")


def known_digests(spark: SparkSession, known: list[tuple[str, str]]) -> DataFrame:
    table = spark.createDataFrame(known, "license string, notice string")
    return table.select("license", F.sha2(whole_text(canonical_lines(F.col("notice"))), 256).alias("digest")).distinct()


def find_licenses(docs: DataFrame, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """Licences that a document (doc_id, text) is, or names in a line of its own.

    Returns doc_id, ``license``, and ``line``: the 1-based number among the lines that count, or 0 when the
    whole text is the licence.  A line that occurs again counts again; a document of one line gives line 0 and
    line 1.  Null and empty texts give no row; repeated rows give their rows again; other columns are ignored.
    ``known`` holds (license, notice) pairs, a list that every executor can hold.
    """
    docs = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines")).filter(F.size("lines") > 0)
    units = docs.select("doc_id", F.posexplode(F.concat(F.array(whole_text(F.col("lines"))), "lines")).alias("line", "unit"))
    digests = units.select("doc_id", F.col("line").cast("long"), F.sha2("unit", 256).alias("digest"))
    return digests.join(F.broadcast(known_digests(docs.sparkSession, known or NOTICES)), "digest").select("doc_id", "license", "line")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences found in the documents."""
    return find_licenses(read_table(spark, folder, "documents"))
