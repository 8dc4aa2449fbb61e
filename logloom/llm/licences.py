"""Licence detection by matching digests of canonicalised text.

Canonicalisation removes differences in case, punctuation, layout, copyright lines, copyright holder
names and spelling variants. The digest of the canonical form is hash-joined to known licence digests.
Matching is therefore exact: changing one word of the terms, such as adding "not", prevents a match.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.licence_catalogue import long_licence_digests, standard_licences

# Caps the size of the broadcast lookup table, at about 100 bytes per digest.
MAX_KNOWN_TEXTS = 200_000

# Equivalent spellings, based on the SPDX matching guidelines. _ISE_ENDING handles -ise/-ize variants.
_SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "artefact": "artifact",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "copyright\nowner": "copyright\nholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "licenc": "licens",
    "modell": "model",
    "noncommercial": "non commercial",
    "noninfringe": "non infringe",
    "offence": "offense",
    "percent": "per cent",
    "practise": "practice",
    "programme": "program",
    "sublicens": "sub licens",
    "whilst": "while",
    "willful": "wilful",
}
_ISE_ENDING = r"s(?<=[iy]s)(?=e|ation|ing)"

# The (prefix, suffix) phrases that surround the copyright holder's name in common licences.
_HOLDER_DELIMITERS = (
    ("neither the name of", "nor the names of"),
    ("software is provided by", "as is"),
    ("provided as is and", "disclaims all"),
    ("in no event shall", "be liable"),
)
_HOLDER_NAME = r"(?:\S++\s++){1,12}?"

# Match a full copyright line or a list marker, after any comment markers. A bare "copyright" only counts
# at the start of the text, because a wrapped licence may have a line starting with "copyright notice".
_FIRST_COPYRIGHT = r"\A[^\p{L}\p{N}]*+copyright\b.*"
_COPYRIGHT = r"(?:copyright\W{0,3}(?:\(c\)|©|\d{4}|year|yyyy)|©|\(c\) ?\d{4})"
_LIST_ITEM = r"(?:\d{1,2}|[a-z])[.)](?=[ \t]+\p{L})"
_IGNORED_LINE_PREFIX = rf"(?md)^(?:{_FIRST_COPYRIGHT}|[^\p{{L}}\p{{N}}\n]{{0,40}}?(?:{_COPYRIGHT}.*|{_LIST_ITEM}))"
# Match any word separator within a line, unless it is already a single space.
_WORD_SEPARATOR = r"[^\p{L}\p{N}\n](?:[^\p{L}\p{N}\n]+|(?<! ))"


def scan_licences(
    documents: DataFrame,
    known: Iterable[tuple[str, str]] | None = None,
    known_by_digest: Iterable[tuple[str, str]] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``text_digest``, ``text_licence`` and ``licences``.

    ``text_licence`` is the licence matching the full text (e.g. a licence file), or null. ``licences`` is
    a sorted array that also includes matches on a whole paragraph or line (e.g. an embedded notice).

    Null text is treated as empty, text with no words matches nothing, and long texts are not truncated.
    Rows with the same id (including null) and text digest are deduplicated, and empty input gives empty
    output. If known texts share a digest, ``licences`` contains all their identifiers and ``text_licence``
    is the first in sort order. Other columns are ignored, and only ids and digests are shuffled.

    :param known: ``(identifier, text)`` pairs; defaults to :func:`standard_licences`. Use
        :func:`~logloom.llm.licence_catalogue.read_licences` to load more from a directory.
    :param known_by_digest: ``(identifier, text_digest)`` pairs from an earlier scan; defaults to
        :func:`long_licence_digests`
    """
    canonicalised = documents.select(
        F.col(id_column).alias("id"),
        canonicalise_text(F.col(text_column)).alias("form"),
    )
    lines = F.split("form", "\n")
    paragraphs = F.split("form", "\n\n")
    part_digests = F.transform(
        F.array_union(lines, F.array_remove(paragraphs, F.col("form"))), _digest
    )
    hashed = canonicalised.select(
        "id", _digest(F.col("form")).alias("text_digest"), part_digests.alias("parts")
    )
    exploded = hashed.withColumn(
        "digest", F.explode_outer(F.array_append("parts", F.col("text_digest")))
    )

    catalogue = known_digests(
        documents.sparkSession,
        standard_licences() if known is None else known,
        long_licence_digests() if known_by_digest is None else known_by_digest,
    )
    is_entire_text = F.col("digest") == F.col("text_digest")
    joined = exploded.join(F.broadcast(catalogue), "digest", "left")
    matches = joined.filter(is_entire_text | F.isnotnull("licence"))
    return matches.groupBy(F.col("id").alias(id_column), "text_digest").agg(
        F.min(F.when(is_entire_text, F.col("licence"))).alias("text_licence"),
        F.sort_array(F.collect_set("licence")).alias("licences"),
    )


def known_digests(
    spark: SparkSession,
    known: Iterable[tuple[str, str]],
    known_by_digest: Iterable[tuple[str, str]] = (),
) -> DataFrame:
    """Build a distinct ``(licence, digest)`` lookup table from at most :data:`MAX_KNOWN_TEXTS` entries."""
    all_entries = chain(
        ({"licence": licence, "text": text} for licence, text in known),
        ({"licence": licence, "digest": digest} for licence, digest in known_by_digest),
    )
    entries = list(islice(all_entries, MAX_KNOWN_TEXTS + 1))
    if len(entries) > MAX_KNOWN_TEXTS:
        raise ValueError(f"a scan takes at most {MAX_KNOWN_TEXTS} known texts")
    schema = pa.schema(dict.fromkeys(("licence", "text", "digest"), pa.string()))
    texts = spark.createDataFrame(pa.Table.from_pylist(entries, schema))
    digest = F.coalesce("digest", _digest(canonicalise_text(F.col("text"))))
    digests = texts.select("licence", digest.alias("digest"))
    return digests.filter(F.col("digest") != _digest(F.lit(""))).distinct()


def canonicalise_text(text: Column) -> Column:
    """Normalise text to lowercase words and numbers, separated by single spaces or newlines.

    Standardises spelling and removes copyright lines, list markers, and copyright holder names of up to
    twelve words between known delimiter phrases.
    """
    lowercased = F.lower(F.make_valid_utf8(F.coalesce(text, F.lit(""))))
    cleaned = F.replace(
        F.regexp_replace(lowercased, _IGNORED_LINE_PREFIX, ""),
        F.lit("&"),
        F.lit(" and "),
    )
    form = F.regexp_replace(cleaned, _WORD_SEPARATOR, " ")
    for variant, replacement in {
        " \n": "\n",
        "\n ": "\n",
        **_SPELLING_VARIANTS,
    }.items():
        form = F.replace(form, F.lit(variant), F.lit(replacement))
    for prefix, suffix in _HOLDER_DELIMITERS:
        holder_pattern = f"{prefix} {_HOLDER_NAME}{suffix}".replace(" ", r"\s++")
        form = F.regexp_replace(form, holder_pattern, f"{prefix} {suffix}")
    return F.regexp_replace(form, _ISE_ENDING, "z")


def _digest(form: Column) -> Column:
    """Return the SHA-256 digest of canonicalised text, treating line breaks as spaces."""
    return F.sha2(F.trim(F.regexp_replace(form, "\n+", " ")), 256)
