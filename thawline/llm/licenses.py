"""Licence detection by digest lookup on canonicalized text.

Canonicalization is based on the SPDX matching guidelines. It ignores case, punctuation, whitespace,
comment markers, list numbers, titles, copyright statements, spelling variants, the copyright holder's
name in a BSD licence and a trailing "end of terms and conditions". The digest of the full text is then
hash-joined with the digests of known licences, each with and without its "how to apply" appendix.
Paragraphs and lines are looked up the same way to detect file headers and notices. There is no fuzzy
matching, because a changed or added word makes a different licence.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    btrim,
    col,
    collect_set,
    concat,
    explode,
    get,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from thawline.llm import license_texts
from thawline.llm.documents import (
    DOCUMENT_KEY,
    broadcast_if_small,
    text_key,
    text_or_empty,
    join_findings,
)
from thawline.sources.scratch import materialize

SCOPES = ("document", "paragraph", "line")

# Maps spelling variants to their canonical form. Stems also cover their inflections.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# Keywords that indicate licence terms and so cannot be part of a copyright holder's name.
_LICENSE_KEYWORDS = (
    "all rights|permission|redistribution|everyone|licen[sc]ed?|spdx|(?:released|distributed|available) under|"
    r"this \w+ (?:\w+ ){0,2}is|you|use|is|are|must|shall|may (?:be|not)|do not|not|only"
)
_ABBREVIATIONS = r"\p{L}|inc|ltd|corp|co|llc|pty|jr|sr|dr|prof|al"

# A copyright statement is an optional title, a marker, then years and names up to the end of the sentence or line,
# or the first licence keyword. A wrapped line starting with "copyright notice" does not count as a marker.
_COPYRIGHT_MARK = (
    r"(?:copyright[ \t:]*+(?:\(c\)|©|(?=[0-9<\[{]))|©|\(c\)[ \t]*+(?=[0-9]))"
)
_HOLDER_NAME_TOKEN = rf"""[^\S\n]*+(?!["(]?(?:{_LICENSE_KEYWORDS})\b)\S++"""
_SENTENCE_CONTINUATION = rf"(?:(?<![.;!])|(?<=[0-9]\.)|(?<=[^\p{{L}}](?:{_ABBREVIATIONS})\.)|(?=[ \t]++[<(\[]))"
_TITLE = r"(?:the )?(?:mit|isc|bsd[a-z0-9 -]{0,10}?) licen[sc]e(?: \(mit\))?[ \t]++"
_COPYRIGHT = rf"(?:{_TITLE})?(?:{_COPYRIGHT_MARK}(?:{_HOLDER_NAME_TOKEN}{_SENTENCE_CONTINUATION})*+(?:{_HOLDER_NAME_TOKEN})?+[ \t]*+)++"

# Copyright statements and list numbers match only at the start of a line, after any comment markers.
_LIST_NUMBER = r"(?:[0-9]{1,2}|[a-z]|[ivx]{2,4})[.)][ \t]"
_LINE_NOISE = rf"\n[^\p{{L}}\p{{N}}\n]*?(?:{_COPYRIGHT}|{_LIST_NUMBER})"

# Matches the title and "all rights reserved" notice that precede the licence terms in canonicalized text.
_PREAMBLE = r"\A(?:(?:allrightsreserved\n*+|(?:(?:the)?(?:mit|isc|bsd[a-z0-9]{0,10}?)license(?:mit)?)?\n++)(?!\z))*+"

# Matches the BSD licence phrases that name the copyright holder in canonicalized text.
_HOLDER = (
    "neitherthenameof.{1,60}?(?=northenamesof)|thissoftwareisprovidedby.{1,60}?(?=asisandanyexpress)|"
    "innoeventshall.{1,60}?(?=beliableforanydirectindirect)"
)
_END_OF_TERMS = "endoftermsandconditions"
_APPENDIX = rf"{_END_OF_TERMS}(?:appendix)?howtoapply.*"


def built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Return the texts and notices in `license_texts` as a DataFrame of (`license`, `text`)."""
    prefix = explode(lit(list(license_texts.NOTICE_PREFIXES)))
    notices = _create_license_table(spark, license_texts.names(), "name").withColumn(
        "lead_in", prefix
    )
    return _create_license_table(
        spark, license_texts.list_license_texts(), "text"
    ).union(notices.select("license", concat("lead_in", "name")))


def read_catalogue(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from a directory with one file per licence, named `<identifier>` or `<identifier>.txt`."""
    identifier = regexp_replace("_metadata.file_name", r"\.txt$", "").alias("license")
    return spark.read.text(str(directory), wholetext=True).select(
        identifier, col("value").alias("text")
    )


def compute_catalogue_digests(catalogue: DataFrame) -> DataFrame:
    """Return a catalogue's distinct (`license`, `digest`) pairs, skipping entries with a null name or no terms.

    Entries with a "how to apply" appendix also get a digest without it. If several entries share the same terms
    before the appendix, only the shortest get that digest, since the others add text such as a licence exception.
    """
    full_texts = catalogue.filter(isnotnull("license")).select(
        "license", _extract_license_terms(canonicalize_lines("text")).alias("whole")
    )
    entries = full_texts.withColumns(
        {"bare": regexp_replace("whole", _APPENDIX, ""), "size": length("whole")}
    )
    entries = entries.withColumn(
        "least", F.min("size").over(Window.partitionBy("bare"))
    )
    variants = array("whole", when(col("size") == col("least"), col("bare")))
    exploded = entries.select("license", explode(variants).alias("unit"))
    return exploded.filter(col("unit") != "").select("license", _digest()).distinct()


def find_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Match each document against a catalogue of (`license`, `text`), defaulting to the built-in catalogue.

    Returns one row per row of `docs` with `doc_id`, the best match's `license` and `scope` (null if none), and
    a sorted array of all matching `licenses`. Matches are ranked by widest scope in `SCOPES`, then by name.
    A standalone "all rights reserved" notice ranks below any licence. Null and empty texts never match.
    Duplicate rows get the same result, and IDs may be null. Texts are never truncated, and empty input
    returns no rows.
    """
    license_digests = (
        _built_in_digests(docs.sparkSession)
        if catalogue is None
        else compute_catalogue_digests(catalogue)
    )
    canonical_docs = docs.select(
        "doc_id", text_key(), canonicalize_lines("text").alias("lines")
    )
    paragraphs = F.filter(
        split("lines", "\n\n+"),
        lambda paragraph: btrim(paragraph, lit("\n")).contains("\n"),
    )
    segments_by_scope = array(
        array(_extract_license_terms(col("lines"))),
        transform(paragraphs, _extract_license_terms),
        split("lines", "\n"),
    )
    doc_scopes = canonical_docs.select(
        *DOCUMENT_KEY, posexplode(segments_by_scope).alias("scope", "units")
    )
    segments = doc_scopes.select(*DOCUMENT_KEY, "scope", explode("units").alias("unit"))

    hits = segments.select(*DOCUMENT_KEY, "scope", _digest()).join(
        broadcast_if_small(materialize(license_digests)), "digest"
    )
    match = struct(
        (col("license") == license_texts.ALL_RIGHTS_RESERVED).alias("reserved"),
        "scope",
        "license",
    )
    matches = hits.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set(match)).alias("matches")
    )
    best_match = get("matches", 0)
    return join_findings(docs, matches, "matches").select(
        "doc_id",
        best_match["license"].alias("license"),
        get(lit(list(SCOPES)), best_match["scope"]).alias("scope"),
        sort_array(array_distinct("matches.license")).alias("licenses"),
    )


def canonicalize_lines(text: Column | str) -> Column:
    """Normalize text to the lowercase letters and digits used for licence matching, preserving line breaks."""
    lines = concat(lit("\n"), lower(text_or_empty(text)))
    lines = replace(regexp_replace(lines, _LINE_NOISE, "\n"), lit("&"), lit("and"))
    lines = regexp_replace(lines, r"[^\p{L}\p{N}\n]+", "")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        lines = replace(lines, lit(variant), lit(canonical))
    return lines


def _built_in_digests(spark: SparkSession) -> DataFrame:
    precomputed = [
        *license_texts.LONG_TEXT_DIGESTS.items(),
        *license_texts.WITH_APPENDIX_DIGESTS.items(),
    ]
    return compute_catalogue_digests(built_in_catalogue(spark)).union(
        _create_license_table(spark, precomputed, "digest")
    )


def _create_license_table(
    spark: SparkSession, pairs: Iterable[tuple[str, str]], value_col: str
) -> DataFrame:
    keys, values = (lit(list(column)) for column in zip(*pairs))
    return (
        spark.range(1, numPartitions=1)
        .select(inline(arrays_zip(keys, values)))
        .toDF("license", value_col)
    )


def _extract_license_terms(lines: Column) -> Column:
    """Concatenate canonical lines, stripping the preamble, copyright holder and any trailing end-of-terms marker."""
    concatenated = replace(regexp_replace(lines, _PREAMBLE, ""), lit("\n"))
    return regexp_replace(concatenated, rf"{_HOLDER}|{_END_OF_TERMS}\z", "")


def _digest() -> Column:
    return sha2("unit", 256).alias("digest")
