"""Licence scans: documents whose entire text is a known licence.

Texts are brought to a canonical form: lower case, without title and copyright lines, with one spelling for words that licences spell in
several ways, and without punctuation or extra white space. Equal canonical texts have equal SHA-256 digests, so a scan
is one hash per document and a join with the digests of the known licences. Licences that end with advice on how to apply them are
also known without it.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.llm.tables import read_text_table

#: Spellings that count as equal: each word on the left is read as the one on the right.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "initialise": "initialize",
    "judgement": "judgment",
    "merchantibility": "merchantability",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "per cent": "percent",
    "sub license": "sublicense",
    "whilst": "while",
}

#: A heading with the licence's name, and lines with its version or address, before an empty line.
_TITLE = r"(?i)\A\s*[^\n]{0,60}\b(?:licen[cs]e|legal code)\b[^\n]{0,20}\n(?:\s*(?:version|https?:|cc0|[=-])[^\n]*\n)*(?=[^\S\n]*\n)"
#: Words that follow "copyright" inside the sentences of licences, where a line may begin with it.
_IN_SENTENCES = (
    "also and are disclaimer doctrines holders? if in interests? is laws? licen[cs]es? like line notices? of on or owners? ownership patent permission "
    "resulting statements? the those treaty"
).replace(" ", "|")
_COPYRIGHT = (
    r"(?m)^[^\w\n]*(?:(?:copyright|©|\(c\))\s*(?:©|\(c\)|:|<|\[|\d).*"
    rf"|(?:copyright|©|\(c\))[^\S\n]+(?!(?:{_IN_SENTENCES})\b)\p{{L}}.*)$"
)
_ADVICE = r"(?s)END OF TERMS AND CONDITIONS.*"


def canonical(text: Column) -> Column:
    """The canonical form of a licence text; null stays null."""
    plain = F.lower(F.regexp_replace(text, _TITLE, ""))
    plain = F.regexp_replace(plain, _COPYRIGHT, " ")
    plain = F.regexp_replace(plain, r"(?m)^\W*all rights reserved\W*$", " ")
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    plain = F.replace(plain, F.lit("licence"), F.lit("license"))  # also inside "licences" and "sublicenced"
    for spelling, usual in EQUIVALENT_SPELLINGS.items():
        plain = F.replace(plain, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.trim(plain)


def known_licences(spark: SparkSession) -> DataFrame:
    """The licence texts that come with the library: ``licence`` (its usual short name) and ``text``."""
    folder = files("revspark.llm") / "licence_texts"
    rows = [(f.name.removesuffix(".txt").split(" (")[0], f.read_text(encoding="utf-8")) for f in sorted(folder.iterdir(), key=lambda f: f.name) if f.name.endswith(".txt")]
    return spark.createDataFrame(rows, "licence string, text string")


def scan_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """The licence that each document is, if any: ``doc_id``, ``licence``, ``canonical_sha256``.

    ``docs`` has ``doc_id`` and ``text``, ``licences`` has ``licence`` and ``text``; more columns are ignored. Where known licences share one canonical
    text, the first name in order counts. A null text has no digest and no licence; a text without letters or digits
    has no licence. Every row gives one row; an empty table gives an empty result.
    """
    digest = F.sha2(canonical(F.col("text")), 256)
    forms = F.array("text", F.regexp_replace("text", _ADVICE, "END OF TERMS AND CONDITIONS"), F.regexp_replace("text", _ADVICE, ""))
    known = (
        licences.select("licence", F.explode(forms).alias("text")).where(canonical(F.col("text")) != "").groupBy(digest.alias("canonical_sha256")).agg(F.min("licence").alias("licence"))
    )
    return (
        docs.select("doc_id", digest.alias("canonical_sha256")).join(known, "canonical_sha256", "left")
        .select("doc_id", "licence", "canonical_sha256")
    )


def licence_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence of every document below ``base_dir``."""
    return scan_licences(read_text_table(spark, base_dir, "documents"), known_licences(spark))
