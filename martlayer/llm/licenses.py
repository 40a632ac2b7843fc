"""Find documents and lines that are a known licence text, by digest.

Texts are first brought to one form: lower case, no punctuation, no copyright lines,
one spelling. Whole texts, and each of their lines, then either have the digest of a
known licence or notice, or not. One hash join looks them all up.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlayer.sources.tables import read_table

# Usual one-line notices. Whole licence texts lie in the folder license_texts.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
]

# Spellings that mean the same, in canonical form (words between single spaces).
SAME = [("licence", "license"), ("licenced", "licensed"), ("sub license", "sublicense"), ("sublicence", "sublicense"),
        ("non infringement", "noninfringement"), ("version 2 0", "2 0"), ("v2 0", "2 0"),
        ("version 3", "3"), ("v3", "3"), ("https", "http"), ("copyright owner", "copyright holder"), ("copyright owners", "copyright holders")]

# Lines that begin so go on with a sentence of a licence; others with "copyright" name an owner.
SENTENCE = r"^ copyright (notice|license|holder|holders|owner|owners|law|laws|and|or|on|interest|treaty|disclaimer|permission|statement) "

# What may differ between whole texts of one licence: titles, addresses, list numbers and names of owners.
TITLE = (r"^((the|mit|isc|expat|apache|bsd|gnu|mozilla|artistic|lesser|library|affero|general|free|documentation|public|license|"
         r"licenses|version|simplified|revised|modified|new|clause|[0-9]+|january|february|march|june|november|"
         r"http www apache org|creative commons legal code|cc0|universal|all rights reserved)( |$))+")
VARIED = [(r"(51 franklin st(reet)? fifth floor|59 temple place( suite 330)?|675 mass ave) (boston|cambridge) ma [0-9]{5}( [0-9]{4})?( usa)? ?", ""),
          (TITLE, ""),  # after the addresses, as it takes numbers too
          (r"\b[1-4a-d] (redistributions (of|in)|neither the name) ", "$1 "),
          (r"neither the names? of .+? nor the names", "neither the name of the owner nor the names"),
          (r"provided by .+? as is ", "provided by the owner as is "),
          (r"in no event shall .+? be liable", "in no event shall the owner be liable"),
          (r"modify and or distribute", "modify and distribute"), (r"  +", " ")]
# Texts often stop here, without the advice on how to apply the licence.
LAST_TERMS = "END OF TERMS AND CONDITIONS"


def canonical_line(line: Column) -> Column:
    """One line in canonical form; empty for copyright lines."""
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for old, new in SAME:
        words = F.replace(words, F.lit(f" {old} "), F.lit(f" {new} "))
    return F.when((words.startswith(" copyright ") & ~words.rlike(SENTENCE)) | F.ltrim(line).startswith("©"), "").otherwise(F.trim(words))


def canonical_text(lines: Column) -> Column:
    """The whole text from its canonical lines, without what differs between texts of one licence."""
    plain = text = F.array_join(lines, " ")
    for varied, same in VARIED:
        text = F.regexp_replace(text, varied, same)
    # Licences permit something; other texts need not be searched.
    return F.when(plain.contains("permi"), F.trim(text)).otherwise(plain)


def digests(text: Column) -> Column:
    """Digests of the canonical text: first of the whole, then of every line that has words."""
    lines = F.filter(F.transform(F.split(text, "\n"), canonical_line), lambda x: x != "")
    # Bound once by the outer transform, so that the lines are brought to form once.
    return F.flatten(F.transform(F.array(lines), lambda found: F.transform(
        F.concat(F.array(canonical_text(found)), found), lambda x: F.sha2(x.cast("binary"), 256))))


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license`` and ``text`` of the licences and notices that come with the library."""
    texts = [(f.stem, f.read_text(encoding="utf-8")) for f in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]
    texts += [(name, text[:text.index(LAST_TERMS) + len(LAST_TERMS)]) for name, text in texts if LAST_TERMS in text]
    return spark.createDataFrame(NOTICES + texts, "license string, text string")


def license_matches(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row for each document and licence found: ``doc_id``, ``license``, ``whole_text``
    (the document is nothing but that licence) and ``n_lines`` (lines that are its notice).

    Documents without text or match have no row. Repeated rows of a document add up. ``known``
    is sent to every task: it is a list of licences, not a table that grows with the documents.
    """
    lookup = known.select("license", digests(known["text"])[0].alias("digest")).distinct()
    units = docs.where(docs["text"].isNotNull()).select("doc_id", F.posexplode(digests(docs["text"])).alias("place", "digest"))
    return (units.join(F.broadcast(lookup), "digest").groupBy("doc_id", "license")
            .agg(F.max(F.col("place") == 0).alias("whole_text"), F.count_if(F.col("place") > 0).alias("n_lines")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences and notices in all documents."""
    return license_matches(read_table(spark, data_dir, "documents"), known_licenses(spark))
