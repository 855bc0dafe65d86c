"""Queries that run each operator on a full corpus directory with production parameters."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, regexp_extract, sha2, size

from stakeline.llm import url_filters
from stakeline.llm.corpus import read_table
from stakeline.llm.cross_entropy import cross_entropy_difference
from stakeline.llm.decontamination import find_contamination
from stakeline.llm.derivatives import build_derivatives
from stakeline.llm.inner_repeats import find_intra_document_repeats
from stakeline.llm.line_chunks import remove_repeated_chunks
from stakeline.llm.near_duplicates import SimilarityConfig, near_duplicate_components
from stakeline.llm.packing import measure_documents, pack
from stakeline.llm.passages import find_repeated_passages
from stakeline.llm.quality_classifier import (
    CLEAN,
    fit_quality_model,
    labels_to_grades,
    score_quality,
)
from stakeline.llm.repetition import apply_repetition_rules
from stakeline.llm.token_counts import Vocabulary, count_tokens, read_rank_vocabulary
from stakeline.llm.url_filters import ALLOW, BLOCK
from stakeline.llm.warc import read_warc
from stakeline.operators.joins import lookup_join

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

SITE_VERDICTS = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
# Extracts the document id from a page's URL path.
DOC_ID_PATTERN = r"/([0-9]+)"


def load_production_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary used for token counts, from ``TOKENIZER_DIR`` by default."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return read_rank_vocabulary(Path(directory, VOCABULARY_FILE))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to near-duplicate components at 80% similarity of 4-word shingles."""
    docs = read_table(spark, sf_dir, "documents")
    return near_duplicate_components(docs, SimilarityConfig(shingle_words=4))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, keeping near duplicates in separate sequences."""
    docs = read_table(spark, sf_dir, "documents")
    return pack(
        measure_documents(
            docs, load_production_vocabulary(), near_duplicates(spark, sf_dir)
        )
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that fall in a 10-gram shared with a benchmark item."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repetition_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    return apply_repetition_rules(read_table(spark, sf_dir, "documents"))


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document, using the vocabulary in ``TOKENIZER_DIR`` by default."""
    vocabulary = load_production_vocabulary(tokenizer_dir)
    return count_tokens(read_table(spark, sf_dir, "documents"), vocabulary)


def warc_derivatives(spark: SparkSession, crawl_dir: str) -> DataFrame:
    """Build metadata and plain-text records for all responses in a directory of WARC files."""
    return build_derivatives(read_warc(spark, crawl_dir))


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it is at least 50% likely to be clean."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return score_quality(docs, fit_quality_model(docs, labels_to_grades(labels)))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find passages of 50+ words that exactly or nearly duplicate earlier text in any document."""
    docs = read_table(spark, sf_dir, "documents")
    return find_repeated_passages(docs).unionByName(find_intra_document_repeats(docs))


def cross_entropy_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between the clean subset and the full corpus."""
    grades = labels_to_grades(read_table(spark, sf_dir, "labels"))
    clean = grades.filter(grades["grade"] == CLEAN)
    return cross_entropy_difference(read_table(spark, sf_dir, "documents"), clean)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each text the multi-line chunks that occur earlier in the corpus."""
    return remove_repeated_chunks(read_table(spark, sf_dir, "documents"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by site rule, falling back to rules learned from labelled pages.

    A page's training label comes from its site rule or, if none matches, from its document's grade.
    """
    pages = read_table(spark, sf_dir, "pages")
    site_rules = url_filters.build_site_rules(spark, SITE_VERDICTS)
    doc_id = regexp_extract("path", DOC_ID_PATTERN, 1).try_cast("long")
    site_verdicts = url_filters.apply_site_rules(pages, site_rules).withColumn(
        "doc_id", doc_id
    )
    grades = labels_to_grades(read_table(spark, sf_dir, "labels"))
    is_unwanted = coalesce(col("verdict") == BLOCK, col("grade") != CLEAN)
    graded_pages = lookup_join(site_verdicts, grades, "doc_id", scatter_by="page_id")
    learned_rules = url_filters.learn_url_rules(
        graded_pages.withColumn("unwanted", is_unwanted)
    )
    return url_filters.classify_urls(pages, site_rules, learned_rules).drop("url")
