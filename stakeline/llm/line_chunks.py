"""Line deduplication using content-defined chunking.

A rolling hash is computed over each pair of consecutive line hashes. A chunk boundary is placed
between the two lines when:

- the hash is a local minimum, so a long block is split the same way wherever it appears;
- the hash is too rare in the corpus for a repeated chunk to span both lines, so even a short block
  is separated from the surrounding text (Lu, Jin and Du, frequency-based chunking, 2010).

Both rules are position-independent. The multi-line chunks are then compared byte for byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stakeline.llm import corpus
from stakeline.llm.batches import Columns, map_batches
from stakeline.llm.tokens import RollingHash, counts_to_offsets, has_word, split_lines
from stakeline.operators.bloom import semi_join
from stakeline.operators.joins import lookup_join
from stakeline.sources.scratch import materialize

# The text hash distinguishes different texts that share a document ID.
DOCUMENT_KEY = ["doc_id", "text_hash"]

PAIR_COLUMNS = (
    "doc_id long, text_hash long, hash long, start int, second_start int, end int"
)


def remove_repeated_chunks(docs: DataFrame, min_copies: int = 2) -> DataFrame:
    """Deduplicate multi-line chunks that occur at least ``min_copies`` times in the corpus.

    The first occurrence, ordered by document ID and then position, is kept. A single repeated line,
    such as a heading, is never removed on its own, and a blank line is removed only between two
    removed lines. Output columns are ``doc_id``, ``text`` (the remaining lines, unchanged and in
    order), ``n_removed_chunks`` and ``n_removed_lines``.

    Null and empty texts are unchanged, and a text with all lines removed becomes empty. Long texts
    are never truncated. Rows with a null ID are dropped. Duplicate rows each count as a copy and
    are all returned, but are not deduplicated against each other. Other columns are ignored, and
    empty input produces an empty result.
    """
    num_kept_lines = when(
        array_size("kept") > 0, _count_lines(_remaining_text())
    ).otherwise(0)
    num_removed_lines = when(isnull("removed"), 0).otherwise(
        _count_lines(col("text")) - num_kept_lines
    )
    return _with_removals(docs, min_copies).select(
        "doc_id",
        _remaining_text().alias("text"),
        coalesce(array_size("removed"), lit(0)).cast("long").alias("n_removed_chunks"),
        num_removed_lines.cast("long").alias("n_removed_lines"),
    )


def drop_repeated_chunks(docs: DataFrame, min_copies: int = 2) -> DataFrame:
    """Deduplicate ``text`` as in :func:`remove_repeated_chunks`, preserving all input columns.

    Documents left blank by the removal are dropped.
    """
    cleaned_df = _with_removals(docs, min_copies).withColumn("text", _remaining_text())
    filtered_df = cleaned_df.filter(isnull("removed") | col("text").rlike(r"\S"))
    return filtered_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def find_original_texts(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` for ``originals`` that appear in ``docs`` with lines removed.

    Compares line hashes to avoid shuffling the text. If several originals share an ID, one of them
    represents the group in the comparison.
    """
    line_hashes = transform(split("text", "\n"), lambda line: xxhash64(line))
    current_hashes = corpus.texts_with_ids(docs).select(
        "doc_id", line_hashes.alias("left")
    )
    original_hashes = corpus.texts_with_ids(originals).select(
        "doc_id", line_hashes.alias("all")
    )
    original_hashes = original_hashes.groupBy("doc_id").agg(F.max("all").alias("all"))
    is_shortened = (size("left") < size("all")) & (
        size(array_except("left", "all")) == 0
    )
    shortened_df = lookup_join(
        current_hashes, original_hashes, "doc_id", "inner"
    ).filter(is_shortened)
    return semi_join(corpus.texts(originals), shortened_df, "doc_id")


def _with_removals(docs: DataFrame, min_copies: int) -> DataFrame:
    """Return each ``row`` and ``text`` with any ``removed`` byte ranges and ``kept`` segments."""
    text = col("text").cast("string")
    keyed_docs = docs.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("long"),
        xxhash64(text).alias("text_hash"),
        text,
        struct("*").withField("text", lit(None).cast("string")).alias("row"),
    )
    texts = keyed_docs.drop("row")
    pairs = materialize(map_batches(texts, _line_pairs, PAIR_COLUMNS), "line_pairs")
    frequent_hashes = (
        pairs.groupBy("hash").count().filter(col("count") >= min_copies).drop("count")
    )
    candidates = _collect_removed_ranges(
        _split_into_chunks(lookup_join(pairs, frequent_hashes, "hash", "inner"))
    )
    chunks = materialize(
        texts.join(candidates, DOCUMENT_KEY)
        .select(*DOCUMENT_KEY, col("text").cast("binary"), inline("removed"))
        .withColumn("content", _slice_range(col("text"), col("start"), col("end") - 1))
        .drop("text"),
        "chunk_contents",
    )
    location = struct(*DOCUMENT_KEY, "start")
    chunk_stats = chunks.groupBy("content").agg(
        F.min(location).alias("first"), count("*").alias("n")
    )
    duplicates = lookup_join(
        chunks, chunk_stats.filter(col("n") >= min_copies), "content", "inner"
    )
    removals = _collect_removed_ranges(duplicates.filter(location != col("first")))
    return keyed_docs.join(removals, DOCUMENT_KEY, "left").withColumn(
        "kept", _kept_parts()
    )


def _line_pairs(batch: pa.RecordBatch) -> Columns:
    """Pair each non-blank line with the next non-blank line in the same text.

    A pair's byte range includes a trailing newline, even at the end of the text.
    """
    lines = split_lines(batch["text"])
    non_blank = np.flatnonzero(lines.spread(has_word(lines.vocabulary)))
    pair_indices = np.flatnonzero(np.diff(lines.owners[non_blank]) == 0)
    first_lines = non_blank[pair_indices]
    second_lines = non_blank[pair_indices + 1]

    row_indices = lines.owners[first_lines]
    offsets = counts_to_offsets(lines.spread(pc.binary_length(lines.vocabulary)) + 1)
    text_starts = offsets[lines.bounds[row_indices]]
    return {
        **{name: batch[name].take(row_indices) for name in DOCUMENT_KEY},
        "hash": RollingHash(lines.hashes()[non_blank])
        .runs(pair_indices, 2)
        .view(np.int64),
        "start": offsets[first_lines] - text_starts,
        "second_start": offsets[second_lines] - text_starts,
        "end": offsets[second_lines + 1] - text_starts,
    }


def _split_into_chunks(frequent_pairs: DataFrame) -> DataFrame:
    """Merge overlapping line pairs into chunks, splitting at local hash minima."""
    doc_window = Window.partitionBy(DOCUMENT_KEY).orderBy("start")
    overlaps_previous = lag("second_start").over(doc_window).eqNullSafe(col("start"))
    overlaps_next = lead("start").over(doc_window).eqNullSafe(col("second_start"))
    is_local_min = col("hash") < least(
        lag("hash").over(doc_window), lead("hash").over(doc_window)
    )
    return (
        frequent_pairs.repartition(*DOCUMENT_KEY)
        .distinct()
        .withColumn("is_cut", overlaps_previous & overlaps_next & is_local_min)
        .filter(~col("is_cut"))
        .withColumn("opens_chunk", ~overlaps_previous)
        .withColumn("chunk", count_if("opens_chunk").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "chunk")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )


def _collect_removed_ranges(chunks: DataFrame) -> DataFrame:
    ranges = sort_array(collect_set(struct("start", "end")))
    return chunks.groupBy(DOCUMENT_KEY).agg(ranges.alias("removed"))


def _slice_range(data: Column, start: Column, end: Column) -> Column:
    return substring(data, start + 1, end - start)


def _kept_parts() -> Column:
    """Return the ``text`` segments outside the ``removed`` ranges, except blank interior ones."""

    def extract_segments(data: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            content = _slice_range(data, start, end - 1).cast("string")
            is_first_or_last = (start == 0) | (end > length(data))
            return when(
                (start < end) & (is_first_or_last | content.rlike(r"\S")), content
            )

        starts = array_prepend("removed.end", 0)
        ends = array_append("removed.start", length(data) + 1)
        return array_compact(zip_with(starts, ends, extract_segment))

    # Wrap the binary cast in an array so that it is evaluated once rather than once per range.
    segments = transform(array(col("text").cast("binary")), extract_segments)[0]
    return when(isnotnull("removed"), segments)


def _remaining_text() -> Column:
    return coalesce(array_join("kept", "\n"), "text")


def _count_lines(text: Column) -> Column:
    return regexp_count(text, lit("\n")) + 1
