"""Predefined reports, each applying one corpus operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretide.llm.decontamination import find_contamination
from featuretide.llm.jaccard import SimilarityConfig, jaccard_components
from featuretide.llm.language import fit_languages, identify_languages
from featuretide.llm.packing import cut_pieces, pack_pieces
from featuretide.llm.quality import clean_lines
from featuretide.llm.secret_scan import PATTERNS, find_secrets, fit_secret_tagger
from featuretide.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES, read_documents
from featuretide.llm.token_counts import count_tokens
from featuretide.llm.toxicity import fit_toxicity, score_toxicity
from featuretide.llm.urls import ALLOW, BLOCK, Rule, filter_urls, looks_unwanted
from featuretide.llm.vocabularies import (
    BYTE_LEVEL_TOKENIZER,
    PIECE_MODEL,
    tokenizer_path,
)

TOXICITY_THRESHOLD = 0.7
CONTEXT_TOKENS = 4096
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with at least 90% Jaccard similarity on three-word shingles."""
    return jaccard_components(
        read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=3, threshold=0.9),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for the `held_out` third of documents are excluded from training."""
    held_out = _assign_fold(3) == 1
    model = fit_toxicity(
        DOCUMENTS.read(spark, data_dir), LABELS.read(spark, data_dir).filter(~held_out)
    )
    return score_toxicity(read_documents(spark, data_dir), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("clauses").alias("n_clauses"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a digest of the matched item IDs."""
    return find_contamination(
        read_documents(spark, data_dir), BENCHMARK.read(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document, with counts and a digest of the fixed patterns' full matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    tagger = fit_secret_tagger(DOCUMENTS.read(spark, data_dir))
    return find_secrets(
        read_documents(spark, data_dir), tagger, whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language. The `held_out` fifth of documents is excluded from training."""
    held_out = _assign_fold(5) == 0
    model = fit_languages(
        DOCUMENTS.read(spark, data_dir).filter(~held_out),
        tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )
    predictions = identify_languages(read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL, based on explicit rules or the quality of pages sharing its URL template."""
    return filter_urls(
        PAGES.read(spark, data_dir), looks_unwanted(F.col("html")), URL_RULES
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece a position in a 2,048-token sequence, replacing its token IDs with a checksum."""
    pieces = cut_pieces(
        read_documents(spark, data_dir),
        tokenizer_path(BYTE_LEVEL_TOKENIZER, tokenizer_dir),
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, failed line counts per rule, and whether it passes the filter."""
    return clean_lines(read_documents(spark, data_dir)).drop("clean_text")


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's length in bytes and tokens, and whether it exceeds a 4,096-token context window."""
    token_counts = count_tokens(
        read_documents(spark, data_dir), tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return token_counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
