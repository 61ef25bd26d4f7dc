"""Detect each file's license from its own header, falling back to the nearest ancestor directory's license file.

Text is matched against templates by cosine similarity of sparse TF-IDF vectors, using only built-in Spark expressions.
Each lookup table is materialized to get its size. Small tables are broadcast; for large ones, both join sides read
directly from a shuffle, so adaptive query execution can split partitions skewed by a common notice or directory.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featuretide.llm.batches import named
from featuretide.llm.license_templates import PROPRIETARY, TEMPLATES
from featuretide.operators.joins import broadcast_if_small
from featuretide.workspace import materialize

# Case-insensitive keywords that mark a line as part of a license header.
LEGAL_CUES = (
    "licens",
    "licenc",
    "copyright",
    "rights reserved",
    "free software",
    "redistribut",
    "permission",
    "public domain",
    "creative commons",
    "cc by",
    "gpl",
)
LICENSE_FILE_NAME = r"(?i)(^|/)((un)?licen[sc]e|copying)([-._][^/]*)?$"
# Matches a word or a version number.
WORD = r"\d++(?:\.\d++)?|[\p{L}\d]++"

_CUE = "|".join(LEGAL_CUES)


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    *,
    min_similarity: float = 0.5,
    path_col: str = "path",
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns plus each file's `path`, `license`, `similarity`, `origin` and `license_path`.

    A header is a block of consecutive paragraphs that each contain a legal keyword, anywhere in the text. It is matched
    both in full and in parts, since unrelated text may be adjacent. Files named like LICENSE or COPYING are also
    matched as a whole. The best match scoring at least `min_similarity` is the file's own license, with origin "own".
    A bare "all rights reserved" counts only if nothing else matches. A license is superseded by one that extends its
    text (for example, with a third clause) if the extension is the best match for any passage.

    Other files inherit from the license file in the nearest directory that has one, with origin "inherited".
    If neither applies, all four license columns are null. Ties are broken by license, then path, in ascending order.

    The path separator is "/". A file with a null path inherits nothing, and a null text has no license of its own.
    Returns one row per input row, including duplicates. Output columns replace `keep` columns of the same name.
    """
    output_cols = ("path", "license", "similarity", "origin", "license_path")
    passthrough = F.struct(
        *(named(name) for name in keep if name.lower() not in output_cols),
        named(path_col).alias("path"),
    )
    path = named(path_col).cast("string")
    files = files.select(
        passthrough.alias("kept"),
        F.coalesce(path.rlike(LICENSE_FILE_NAME), F.lit(False)).alias(
            "is_license_file"
        ),
        F.regexp_extract(path, r"(?s)^(.*/)?", 1).alias("directory"),
        F.lower(named(text_col).cast("string")).alias("text"),
    )
    passages = _extract_passages(F.col("text"), F.col("is_license_file"), templates)
    files = materialize(files.withColumn("passages", passages).drop("text"))
    files = files.withColumn(
        "wording", F.unhex(F.sha2(F.array_join("passages", "\0"), 256))
    )
    # Many files share a notice, so deduplicate before matching. Each notice's terms then stay in one partition.
    notices = (
        files.filter("passages IS NOT NULL")
        .groupBy("wording")
        .agg(F.any_value("passages").alias("passages"))
    )
    matches = materialize(_best_matches(notices, templates, min_similarity))

    files = files.drop("passages").join(broadcast_if_small(matches), "wording", "left")
    own_license = F.when(
        F.col("license").isNotNull(),
        F.struct("license", "similarity", F.col("kept.path").alias("source")),
    )
    files = files.select(
        "kept", "is_license_file", "directory", own_license.alias("own")
    )
    files = files.join(
        broadcast_if_small(materialize(_directory_licenses(files))), "directory", "left"
    )
    resolved_license = F.coalesce("own", "inherited")
    return files.select(
        "kept.*",
        resolved_license["license"].alias("license"),
        resolved_license["similarity"].alias("similarity"),
        F.when(F.col("own").isNotNull(), "own")
        .when(resolved_license.isNotNull(), "inherited")
        .alias("origin"),
        resolved_license["source"].alias("license_path"),
    )


def _extract_passages(
    text: Column, is_license_file: Column, templates: Sequence[tuple[str, str]]
) -> Column:
    """Extract distinct headers, header parts and full license files from lowercased text, or null if none exist."""
    # Any line without words separates paragraphs, even if it contains comment markers.
    paragraphs = F.split(text, r"\n(?:[^\p{L}\d\n]*+\n)++")
    headers = F.concat(
        _extract_legal_blocks(paragraphs),
        _extract_legal_blocks(F.split(text, "\n")),
        _extract_cue_windows(text, templates),
    )
    passages = F.when(
        text.rlike(_CUE), F.array_append(headers, F.when(is_license_file, text))
    )
    return F.array_distinct(
        F.array_compact(passages.when(is_license_file, F.array(text)))
    )


def _extract_legal_blocks(segments: Column) -> Column:
    """Return the lines or paragraphs with a legal keyword, both individually and merged into consecutive blocks."""
    legal_segments = F.transform(
        segments,
        lambda segment: F.when(
            segment.rlike(_CUE), F.regexp_replace(segment, r"\n|\z", " ")
        ),
    )
    # Concatenate with a newline in place of each null (non-matching) segment, then split to get consecutive blocks.
    blocks = F.array_remove(F.split(F.array_join(legal_segments, "", "\n"), "\n"), "")
    return F.array_union(blocks, F.array_compact(legal_segments))


def _extract_cue_windows(text: Column, templates: Sequence[tuple[str, str]]) -> Column:
    """Extract word windows starting at each line with a legal keyword, so adjacent text does not dilute a notice.

    Window sizes start at the longest template's word count and halve repeatedly, so each template has one of similar size.
    """
    max_words = max(
        [
            1,
            *(
                len(re.findall(r"[^\W_]+", template_text))
                for _, template_text in templates
            ),
        ]
    )
    window_sizes = [max_words >> shift for shift in range(max_words.bit_length())]
    patterns = [rf"(?:[^\p{{L}}\d]*+(?:{WORD})){{1,{size}}}+" for size in window_sizes]

    def extract_prefix_windows(full_window: Column) -> Column:
        windows = F.array(
            *(F.regexp_extract(full_window, pattern, 0) for pattern in patterns)
        )
        # Require a complete first line, since a truncated line can produce a false positive.
        return F.filter(windows, lambda window: window.contains("\n"))

    full_windows = F.regexp_extract_all(
        text, F.lit(rf"(?md)^(?=.*?(?:{_CUE}))(?=({patterns[0]}))"), 1
    )
    return F.flatten(F.transform(full_windows, extract_prefix_windows))


def _term_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each unigram and bigram in `text`, with its log-scaled count as `frequency`."""
    normalized = F.regexp_replace(
        F.replace(F.lower("text"), F.lit("licenc"), F.lit("licens")),
        r"(?<=\d)\.0\b",
        "",
    )
    df = df.select(
        *keys, F.regexp_extract_all(normalized, F.lit(WORD), 0).alias("words")
    )
    next_words = F.slice("words", 2, F.size("words"))
    bigrams = F.array_compact(
        F.zip_with(
            "words", next_words, lambda left, right: F.concat(left, F.lit(" "), right)
        )
    )
    terms = df.select(*keys, F.explode(F.concat("words", bigrams)).alias("term"))
    return terms.groupBy(*keys, "term").agg(
        (1 + F.log(F.count("*"))).alias("frequency")
    )


def _inverse_document_frequency(licenses_with_term: Column, n_licenses: int) -> Column:
    return 1 + F.log((1 + n_licenses) / (1 + licenses_with_term))


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index from each term to its license count and L2-normalized TF-IDF weight per template."""
    template_array = F.from_json(
        F.lit(json.dumps(list(templates))), "array<array<string>>"
    )
    df = spark.range(1, numPartitions=1).select(
        F.posexplode(template_array).alias("template", "pair")
    )
    df = df.select(
        "template", F.col("pair")[0].alias("license"), F.col("pair")[1].alias("text")
    )
    terms = _term_counts(df, ["template", "license"])
    terms = terms.withColumn(
        "licenses", F.size(F.collect_set("license").over(Window.partitionBy("term")))
    )
    weight = F.col("frequency") * _inverse_document_frequency(
        F.col("licenses"), len(dict(templates))
    )
    terms = terms.withColumn(
        "weight", weight / F.sqrt(F.sum(weight**2).over(Window.partitionBy("template")))
    )
    postings = F.collect_list(F.struct("template", "license", "weight")).alias("uses")
    return terms.groupBy("term", "licenses").agg(postings)


def _best_matches(
    notices: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the best `license` and `similarity` for each `wording` with a passage that reaches `min_similarity`."""
    passage_keys = ["wording", "passage"]
    terms = _term_counts(
        notices.select("wording", F.posexplode("passages").alias("passage", "text")),
        passage_keys,
    )
    index = materialize(_build_template_index(notices.sparkSession, templates))
    tfidf = F.col("frequency") * _inverse_document_frequency(
        F.coalesce("licenses", F.lit(0)), len(dict(templates))
    )
    vectors = terms.join(broadcast_if_small(index), "term", "left").withColumn(
        "value", tfidf
    )
    # Add the passage itself under a null template ID, so the same dot product also yields its squared norm.
    self_posting = F.struct(
        F.lit(None).alias("template"),
        F.lit(None).alias("license"),
        F.col("value").alias("weight"),
    )
    factors = vectors.select(
        *passage_keys,
        "value",
        F.inline(F.concat(F.array(self_posting), F.coalesce("uses", F.array()))),
    )
    dot_products = factors.groupBy(*passage_keys, "template", "license").agg(
        F.expr("sum(value * weight) AS product")
    )
    squared_norm = F.max(F.when(F.isnull("template"), F.col("product"))).over(
        Window.partitionBy(passage_keys)
    )
    similarities = dot_products.withColumn(
        "similarity", F.round(F.col("product") / F.sqrt(squared_norm), 6)
    )
    candidates = similarities.filter(
        F.isnotnull("template") & (F.col("similarity") >= min_similarity)
    )
    best_match = F.min_by(
        F.struct("license", "similarity"),
        _license_sort_key(F.col("license"), F.col("similarity")),
    )
    matches = (
        candidates.groupBy(*passage_keys)
        .agg(best_match.alias("best"))
        .select("wording", "best.*")
    )
    matches = matches.withColumn(
        "found", F.collect_set("license").over(Window.partitionBy("wording"))
    )
    for base, extension in _find_license_extensions(templates):
        matches = matches.filter(
            (F.col("license") != base) | ~F.array_contains("found", extension)
        )
    return (
        matches.groupBy("wording")
        .agg(best_match.alias("best"))
        .select("wording", "best.*")
    )


def _find_license_extensions(
    templates: Sequence[tuple[str, str]],
) -> list[tuple[str, str]]:
    """Return (base, extension) pairs where the extension contains the base text, so part of it matches the base."""
    texts = [
        (name, f" {' '.join(text.lower().split())} ")
        for name, text in templates
        if name != PROPRIETARY
    ]
    substring_pairs = {
        (base, other)
        for base, base_text in texts
        for other, other_text in texts
        if base_text in other_text
    }
    return sorted(
        (base, other)
        for base, other in substring_pairs
        if (other, base) not in substring_pairs
    )


def _license_sort_key(
    license_id: Column, similarity: Column, *tiebreakers: Column
) -> Column:
    return F.struct(license_id == PROPRIETARY, -similarity, license_id, *tiebreakers)


def _directory_licenses(files: DataFrame) -> DataFrame:
    """Return the license `inherited` by each directory containing files, from the nearest license file at or above it."""
    own_license = F.col("own")
    declared_licenses = (
        files.filter("is_license_file AND own IS NOT NULL")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(
            F.min_by(
                own_license,
                _license_sort_key(
                    own_license["license"],
                    own_license["similarity"],
                    own_license["source"],
                ),
            ).alias("declared")
        )
    )
    # Directories end in a slash, except the root, which is the empty string.
    depths = F.explode(
        F.sequence(F.lit(0), F.regexp_count("directory", F.lit("/")))
    ).alias("depth")
    ancestor = F.expr(
        "IF(depth = 0, '', substring_index(directory, '/', depth) || '/')"
    )
    ancestors = (
        files.select("directory")
        .distinct()
        .select("directory", depths)
        .withColumn("ancestor", ancestor)
    )
    ancestor_licenses = ancestors.join(
        broadcast_if_small(materialize(declared_licenses)), "ancestor"
    )
    return ancestor_licenses.groupBy("directory").agg(
        F.max_by("declared", "depth").alias("inherited")
    )
