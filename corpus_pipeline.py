"""Turn raw documents into packed training sequences: clean, deduplicate, decontaminate, redact, pack.

Each stage takes a session, the previous stage's output, and the data directory. All but the last preserve the input
columns. Any column may be null; the first stage drops null text and the others treat it as empty. Duplicate rows are
processed identically until deduplication keeps one of them. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretide.llm.decontamination import find_contamination
from featuretide.llm.jaccard import SimilarityConfig, drop_near_duplicates
from featuretide.llm.packing import cut_pieces, pack_pieces
from featuretide.llm.quality import clean_lines
from featuretide.llm.secret_scan import fit_secret_tagger, redact_secrets
from featuretide.llm.tables import BENCHMARK, read_documents
from featuretide.llm.vocabularies import BYTE_LEVEL_TOKENIZER, tokenizer_path
from featuretide.workspace import materialize, materialize_and_clean_up


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules."""
    checked = clean_lines(
        docs.select("text", F.struct("*").withField("text", F.lit("")).alias("row")),
        keep=["row"],
    )
    cleaned = checked.filter("kept").select(
        F.col("row").withField("text", F.col("clean_text")).alias("row")
    )
    return _refresh_char_counts(cleaned.select("row.*"))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% Jaccard similarity of five-word shingles), keeping the smallest id per cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    nested = docs.select("text", F.struct("*").alias("row"))
    checked = find_contamination(nested, BENCHMARK.read(spark, sf_dir), keep=["row"])
    return checked.filter("NOT contaminated").select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a placeholder. No document is dropped."""
    return _refresh_char_counts(redact_secrets(docs, fit_secret_tagger(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and its position in a 2,048-token sequence."""
    return pack_pieces(cut_pieces(docs, tokenizer_path(BYTE_LEVEL_TOKENIZER)))


STAGES = [
    ("quality_rules", keep_good_text),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared directory."""

    def run_stages() -> DataFrame:
        docs = read_documents(spark, sf_dir)
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_and_clean_up(spark, run_stages)


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
