"""Licence detection by exact hash matching of normalised text.

Documents and catalogue texts are normalised the same way and joined on their SHA-256 digests. A match always
covers an entire unit: the full text (a licence file), a single paragraph or line (a notice), or a span of
consecutive paragraphs (a licence embedded in code or prose).
Sentences that only mention a licence, and licences with modified wording, do not match.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.frames import broadcast_or_salted_join, repartition_if_small
from tablework.llm.licence_catalogue import (
    ALL_RIGHTS_RESERVED,
    TERMS,
    iter_licence_texts,
)
from tablework.operators.joins import lookup_join
from tablework.sources.local import create_local_dataframe
from tablework.workspace import materialize

UNKNOWN_TERMS = "unknown"

# Maps spelling variants to their canonical form. Applied after whitespace and punctuation are removed.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "willful": "wilful",
}

# Matches a copyright line with a year or holder, stopping before any "all rights reserved" on that line.
_COPYRIGHT = r"(?:copyright:? *(?:\(c\)|©|\d{4}|[<\[{])|\(c\) *\d{4}|©)[^\n]*?(?=all rights reserved|\n|\z)"
_LIST_MARKER = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)] "
_LINE_PREFIX = rf"\n[^\p{{L}}\p{{N}}\n]{{0,40}}?(?:{_COPYRIGHT}|{_LIST_MARKER})"
_RIGHTS_RESERVED_MARKER = "allrightsreserved"
# Leading characters used to prefilter paragraphs that could start a licence. Affects performance only, not results.
_PREFIX_LENGTH = 48


def builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Return `licence` and `text` for the built-in full licences, file headers and common one-line notices."""
    return create_local_dataframe(
        spark, iter_licence_texts(), "licence string, text string"
    )


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read `licence` and `text` from an SPDX-style directory with one file per licence, named by its identifier."""
    files_df = spark.read.text(path, wholetext=True)
    return files_df.select(
        F.regexp_replace("_metadata.file_name", r"\.txt$", ""), "value"
    ).toDF("licence", "text")


def scan_licences(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, `canonical_sha256`, sorted `licences` and their strictest `terms`.

    `matches` lists each `licence` with its `unit` (text, paragraph or line) and that unit's 1-based `number`.
    A multi-paragraph span has the unit `paragraphs` and the number of its first paragraph.
    A full-text match takes precedence over matches on individual lines. Likewise, "all rights reserved" inside a
    matched span or in the preceding paragraph is treated as part of that licence's copyright line.
    Unmatched documents, including null and empty texts, get empty arrays and null `terms`. Rows are deduplicated
    by id and text, with a null id treated like any other. Other columns are dropped.
    """
    lines = _canonical_lines(F.col("text")).alias("lines")
    canonical_text = F.coalesce(
        F.nullif(_join_lines(F.col("lines")), F.lit("")), "lines"
    )
    catalogue_df = catalogue.select("licence", lines).withColumn("form", canonical_text)
    catalogue_df = materialize(
        _fingerprint_licence_texts(catalogue_df.filter(F.col("form").rlike(r"\S"))),
        "licence-wordings",
    )
    digests_df = materialize(
        catalogue_df.select("digest", "licence").distinct(), "licence-digests"
    )
    prefixes_df = catalogue_df.withColumn("opening", F.explode("openings")).withColumn(
        "length", F.explode("lengths")
    )
    prefixes_df = materialize(
        prefixes_df.groupBy("opening").agg(F.collect_set("length").alias("lengths")),
        "openings",
    )

    keyed_df = repartition_if_small(docs).select(
        "doc_id", F.xxhash64("text").alias("key"), "text"
    )
    texts_df = keyed_df.select("doc_id", "key", lines)
    units_df = texts_df.select(
        "doc_id",
        "key",
        F.explode_outer(_build_match_units(F.col("lines"))).alias("unit", "forms"),
    )
    units_df = units_df.select(
        "doc_id", "key", "unit", F.posexplode_outer("forms").alias("place", "form")
    )
    units_df = units_df.filter("unit = 'text' OR form != ''").withColumn(
        "form", _normalize_spelling(F.col("form"))
    )
    prefix_hash = F.when(
        F.col("unit") == "paragraph", F.xxhash64(F.substring("form", 1, _PREFIX_LENGTH))
    )
    units_df = units_df.withColumns(
        {
            "digest": F.sha2("form", 256),
            "opening": prefix_hash,
            "length": F.length("form"),
        }
    )

    joined_df = broadcast_or_salted_join(
        broadcast_or_salted_join(units_df.drop("form"), digests_df, ["digest"], "left"),
        prefixes_df,
        ["opening"],
        "left",
    )
    may_start_span = F.array_max("lengths") > F.col("length")
    unit_number = (F.col("place") + 1).alias("number")
    joined_df = joined_df.filter(
        F.expr("unit = 'text' OR licence IS NOT NULL") | may_start_span
    )
    match = F.when(
        F.col("licence").isNotNull(), F.struct("licence", "unit", unit_number)
    )
    scans_df = joined_df.groupBy("doc_id", "key").agg(
        F.max(F.when(F.col("unit") == "text", F.col("digest"))).alias(
            "canonical_sha256"
        ),
        F.collect_set(match).alias("matches"),
        F.collect_set(F.when(may_start_span, F.struct(unit_number, "lengths"))).alias(
            "starts"
        ),
    )
    scans_df = materialize(scans_df, "licence-scans")
    full_text_matches = F.filter("matches", lambda match: match["unit"] == "text")

    span_starts_df = (
        scans_df.filter((F.size("starts") > 0) & (F.size(full_text_matches) == 0))
        .select("key", "starts")
        .dropDuplicates(["key"])
    )
    candidates_df = lookup_join(
        keyed_df, materialize(span_starts_df, "licence-starts"), ["key"]
    )
    spans_df = materialize(
        _find_matching_spans(candidates_df.select("key", "starts", lines), digests_df),
        "licence-runs",
    )
    matches = F.sort_array(F.concat("matches", F.coalesce("runs", F.array())))
    scans_df = lookup_join(scans_df, spans_df, ["key"], "left").withColumn(
        "matches", matches
    )

    effective_matches = F.filter(
        "matches",
        lambda match: (match["licence"] != ALL_RIGHTS_RESERVED)
        | F.coalesce("reserves", F.lit(True)),
    )
    licences = F.array_distinct(
        F.when(F.size(full_text_matches) > 0, full_text_matches).otherwise(
            effective_matches
        )["licence"]
    )
    summary_cols = licences.alias("licences"), _strictest_terms(licences).alias("terms")
    return scans_df.select("doc_id", "canonical_sha256", *summary_cols, "matches")


def _fingerprint_licence_texts(catalogue_df: DataFrame) -> DataFrame:
    """Compute each catalogue text's `digest`, expected span `lengths` and prefix hashes (`openings`).

    Two lengths are needed because a spelling variant can cross a paragraph boundary.
    """
    paragraph_length_sum = F.aggregate(
        _split_paragraphs(F.col("lines")),
        F.lit(0),
        lambda acc, lines: acc + _length(lines),
    )
    prefix_lengths = F.sequence(F.lit(1), F.lit(_PREFIX_LENGTH))
    return catalogue_df.withColumn("form", _normalize_spelling(F.col("form"))).select(
        "licence",
        F.sha2("form", 256).alias("digest"),
        F.array(F.length("form"), paragraph_length_sum).alias("lengths"),
        F.transform(
            prefix_lengths, lambda length: F.xxhash64(F.left("form", length))
        ).alias("openings"),
    )


def _find_matching_spans(texts_df: DataFrame, digests_df: DataFrame) -> DataFrame:
    """Find the multi-paragraph spans (`runs`) that match a catalogue text, per `key`.

    `starts` lists candidate start paragraphs and their expected span lengths. Only spans of exactly those lengths
    are hashed. `reserves` flags an "all rights reserved" line that belongs to no matched span.
    """
    texts_df = texts_df.select(
        "key", "starts", _split_paragraphs(F.col("lines")).alias("paragraphs")
    )
    texts_df = texts_df.withColumn("sizes", F.transform("paragraphs", _length))

    def build_span(first: Column, length: Column) -> Column:
        def extend_span(acc: Column, size: Column) -> Column:
            extended = F.struct(
                (acc["n"] + 1).alias("n"), (acc["size"] + size).alias("size")
            )
            return F.when(acc["size"] < length, extended).otherwise(acc)

        def hash_span(acc: Column) -> Column:
            canonical_text = _normalize_spelling(
                _join_lines(F.array_join(F.slice("paragraphs", first, acc["n"]), ""))
            )
            fields = (
                first.alias("first"),
                (first + acc["n"] - 1).alias("last"),
                F.sha2(canonical_text, 256).alias("digest"),
            )
            return F.when((acc["size"] == length) & (acc["n"] > 1), F.struct(*fields))

        empty_span = F.struct(F.lit(0).alias("n"), F.lit(0).alias("size"))
        return F.aggregate(
            F.slice("sizes", first, length), empty_span, extend_span, hash_span
        )

    def is_outside_spans(paragraph_number: Column) -> Column:
        return ~F.exists(
            "spans",
            lambda span: paragraph_number.between(span["first"] - 1, span["last"]),
        )

    spans = F.transform(
        "starts",
        lambda start: F.transform(
            start["lengths"], lambda length: build_span(start["number"], length)
        ),
    )
    rights_reserved_positions = F.transform(
        "paragraphs",
        lambda lines, index: F.when(
            lines.rlike(f"(?m)^{_RIGHTS_RESERVED_MARKER}$"), index + 1
        ),
    )
    candidates_df = texts_df.select(
        "key",
        F.array_compact(rights_reserved_positions).alias("reserving"),
        F.flatten(spans).alias("runs"),
    )
    matched_df = broadcast_or_salted_join(
        candidates_df.select(
            "key", "reserving", F.inline_outer(F.array_compact("runs"))
        ),
        digests_df,
        ["digest"],
    )
    grouped_df = matched_df.groupBy("key", "reserving").agg(
        F.collect_set(
            F.expr("struct(licence, 'paragraphs' AS unit, first AS number)")
        ).alias("runs"),
        F.collect_set(F.struct("first", "last")).alias("spans"),
    )
    return grouped_df.select(
        "key", "runs", F.exists("reserving", is_outside_spans).alias("reserves")
    )


def _canonical_lines(text: Column) -> Column:
    """Lowercase the text, strip copyright lines and list markers, and keep only letters, digits and newlines."""
    lowercased = F.concat(F.lit("\n"), F.lower(F.coalesce(text, F.lit(""))))
    cleaned = F.replace(
        F.regexp_replace(lowercased, _LINE_PREFIX, "\n"), F.lit("&"), F.lit("and")
    )
    return F.regexp_replace(cleaned, r"[^\p{L}\p{N}\n]+|\A\n", "")


def _join_lines(lines: Column) -> Column:
    """Concatenate lines and strip "all rights reserved", which counts as part of the preceding copyright line."""
    return F.replace(F.replace(lines, F.lit("\n")), F.lit(_RIGHTS_RESERVED_MARKER))


def _split_paragraphs(lines: Column) -> Column:
    return F.split(F.btrim(lines, F.lit("\n")), "\n\n+")


def _length(lines: Column) -> Column:
    return F.length(_normalize_spelling(_join_lines(lines)))


def _build_match_units(lines: Column) -> Column:
    """Map each unit type to its canonical strings: the full text, its paragraphs (if several) and its lines."""
    paragraphs = F.when(
        lines.contains("\n\n"), F.transform(_split_paragraphs(lines), _join_lines)
    )
    units_by_type = {
        "text": F.array(_join_lines(lines)),
        "paragraph": paragraphs,
        "line": F.split(lines, "\n"),
    }
    return F.map_from_arrays(
        F.lit(list(units_by_type)), F.array(*units_by_type.values())
    )


def _normalize_spelling(text: Column) -> Column:
    for variant, canonical in SPELLING_VARIANTS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return text


def _strictest_terms(licences: Column) -> Column:
    """Return the most restrictive terms. Licences missing from `TERMS` need manual review, so they rank strictest."""
    licences_by_terms = {
        terms: F.lit(identifiers.split()) for terms, identifiers in TERMS.items()
    }
    unknown = F.when(
        F.size(F.array_except(licences, F.concat(*licences_by_terms.values()))) > 0,
        UNKNOWN_TERMS,
    )
    return F.coalesce(
        unknown,
        *(
            F.when(F.arrays_overlap(licences, licences_by_terms[terms]), terms)
            for terms in reversed(TERMS)
        ),
    )
