"""Pipeline from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the corpus directory, which also holds the ``labels`` and ``benchmark`` tables. No
stage truncates long texts, and empty input produces empty output. All stages except the last
preserve the input columns, including any extra ones, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from stakeline.llm.corpus import read_table
from stakeline.llm.decontamination import drop_contaminated
from stakeline.llm.line_chunks import drop_repeated_chunks, find_original_texts
from stakeline.llm.near_duplicates import drop_near_duplicates
from stakeline.llm.packing import measure_documents, pack
from stakeline.llm.quality_classifier import (
    fit_quality_model,
    labels_to_grades,
    select_by_quality,
)
from stakeline.llm.queries import load_production_vocabulary
from stakeline.sources.scratch import materialize


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out junk and toxic documents with a classifier trained on the labels.

    Null, empty and wordless texts are dropped. Rows are classified independently, including
    duplicates and rows with a null id, and ties count as clean. If no label matches a document,
    every text with at least one word is kept.
    """
    grades = labels_to_grades(read_table(spark, sf_dir, "labels"))
    return select_by_quality(docs, fit_quality_model(docs, grades))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate multi-line chunks, dropping documents that end up empty or have a null id.

    The occurrence in the document with the lowest id is kept. Null and empty texts pass through
    unchanged, and duplicate rows are not deduplicated against each other. ``n_chars`` is
    recomputed if present.
    """
    deduplicated_df = drop_repeated_chunks(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of near duplicates.

    Line deduplication reduces a near duplicate to the parts that differ, so documents that lost
    lines are also compared by their original text. Null and empty texts never match and are kept.
    One row is kept per id, and rows with a null id are dropped.
    """
    original_texts_df = find_original_texts(
        docs, read_table(spark, sf_dir, "documents")
    )
    return drop_near_duplicates(docs, earlier_texts=original_texts_df)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item.

    Null and empty texts are kept, as are rows with a null id. Rows that share an id are kept or
    dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 2,048 tokens, separately for each ``source``.

    Longer documents are split into chunks, and a null or empty text becomes a zero-token chunk. A
    null source forms its own group. Ties in length are broken by id, duplicate rows are packed
    once, and rows with a null id are dropped.
    """
    return pack(measure_documents(docs, load_production_vocabulary()))


STAGES = [
    ("quality_classifier", select_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
