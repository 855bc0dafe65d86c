"""Benchmark decontamination: find documents that contain a word window from a benchmark item.

This is a prefix-filtered set join that uses only Spark built-in functions. A document can contain
a window only if it contains all of its shingles, so with the shingles ordered by ascending corpus
frequency, the prefix is just the first one. Documents are joined to these prefixes, length and
position filters prune most candidates, and the rest are verified word for word.

The corpus is scanned twice, for shingle frequencies and for the join, and its texts are never
shuffled. Windows are broadcast if their measured size is small. Otherwise positions are prefiltered
with a Bloom filter of the window shingles, and only those that pass are shuffled, each with a few
words of context.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from stakeline.llm import corpus
from stakeline.operators.bloom import build_bloom_filter
from stakeline.operators.joins import lookup_join
from stakeline.sources.scratch import materialize

# A run of digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

SHINGLE_WORDS = 3
MAX_BLOCK_BYTES = 256 << 20
# Broadcast size overhead per window word, excluding its characters.
WORD_OVERHEAD_BYTES = 32


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_broadcast_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Measure each document's overlap with ``benchmark``, which has ``item_id`` and ``text``.

    A-Z are lowercased, and non-alphanumeric ASCII characters separate words. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. The output
    columns are ``doc_id``, ``n_words``, ``hit_words`` (zero-based positions of the words covered by
    any matching window), ``item_ids`` (the items with a matching window, sorted as strings) and
    ``contaminated``.

    A document or item with null or empty text has no words and matches nothing. Texts are never
    truncated. An item with a null id contributes to ``hit_words`` but not ``item_ids``. Documents
    with a null id are dropped, and matches for duplicate ids are merged into one row. Other columns
    are ignored. Empty ``docs`` produces no rows; with an empty benchmark, all documents are clean.
    ``max_broadcast_bytes`` is the broadcast size limit and does not affect results.
    """
    windows = materialize(
        _build_benchmark_windows(benchmark, window_words), "benchmark_windows"
    )
    window_bytes = octet_length(array_join("window", "")) + WORD_OVERHEAD_BYTES * size(
        "window"
    )
    total_bytes, widths = windows.agg(
        F.sum(window_bytes), collect_set(_shingle_width())
    ).first()

    doc_shingles = _document_shingles(docs, sorted(widths) or [SHINGLE_WORDS])
    if (total_bytes or 0) <= max_broadcast_bytes:
        candidates = _join_by_broadcast(doc_shingles, windows)
    else:
        candidates = _join_by_shuffle(doc_shingles, windows, window_words)
    occurrences = materialize(_find_occurrences(candidates), "leaks")

    hit_position = explode_outer(
        sequence("start", col("start") + array_size("window") - 1)
    )
    coverage = (
        occurrences.select("doc_id", "n_words", hit_position.alias("hit"))
        .groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            sort_array(collect_set("hit")).alias("hit_words"),
        )
    )
    matched_windows = (
        occurrences.filter(isnotnull("window")).select("doc_id", "window").distinct()
    )
    matched_items = (
        lookup_join(matched_windows, windows, "window", "inner")
        .groupBy("doc_id")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return coverage.join(matched_items, "doc_id", "left").withColumns(
        {
            "item_ids": coalesce("item_ids", array()),
            "contaminated": size("hit_words") > 0,
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`find_contamination`, preserving all columns."""
    results = find_contamination(docs, benchmark, window_words)
    # Materialize the ids so Spark knows their size; if small, the join avoids shuffling the corpus.
    contaminated_ids = materialize(
        results.filter("contaminated").select("doc_id"), "contaminated"
    )
    return corpus.exclude_by_ids(docs, contaminated_ids)


def _words(text: Column) -> Column:
    # Spark's lower() is much faster than translate(), and equivalent for ASCII text.
    lowercased = when(F.length(text) == octet_length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return regexp_extract_all(coalesce(lowercased, lit("")), lit(WORD_PATTERN), 0)


def _shingle_width() -> Column:
    return least(size("window"), lit(SHINGLE_WORDS))


def _shingle(words_col: str, start: Column, width: Column) -> Column:
    """Hash ``width`` words from ``start``. Unused slots are null and do not affect the hash."""
    return xxhash64(
        *[when(width > i, get(words_col, start + i)) for i in range(SHINGLE_WORDS)]
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    words = _words(col("text").cast("string")).alias("words")
    items = benchmark.select(col("item_id").cast("string"), words).filter(
        size("words") > 0
    )
    last_start = greatest(size("words") - window_words, lit(0))
    window_starts = items.withColumn("start", explode(sequence(lit(0), last_start)))
    window = F.slice("words", col("start") + 1, window_words)
    return window_starts.select("item_id", window.alias("window")).distinct()


def _document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return one shingle row per position and width. Texts without words get a null position.

    Each row references its text's full ``words`` array, which is free unless a shuffle follows.
    """
    tokenized = corpus.texts_with_ids(docs).select(
        "doc_id", _words(col("text")).alias("words")
    )
    positions = tokenized.select(
        "*", posexplode_outer("words").alias("position", "word")
    )
    shingles = [_shingle("words", col("position"), lit(width)) for width in widths]
    shingle = explode_outer(array(shingles)) if len(shingles) > 1 else shingles[0]
    return positions.select("doc_id", "words", "position", shingle.alias("shingle"))


def _build_window_shingles(windows: DataFrame) -> DataFrame:
    offset = explode(sequence(lit(0), size("window") - _shingle_width()))
    return (
        windows.select("window")
        .distinct()
        .withColumn("offset", offset)
        .withColumn("shingle", _shingle("window", col("offset"), _shingle_width()))
    )


def _select_prefix_shingles(
    doc_shingles: DataFrame, window_shingles: DataFrame
) -> DataFrame:
    """Select each window's rarest shingle and its ``offset`` in the window.

    Windows with a shingle that is absent from the corpus cannot match and are dropped.
    """
    frequency = coalesce("count", lit(0)).alias("frequency")
    return (
        lookup_join(window_shingles, doc_shingles.groupBy("shingle").count(), "shingle")
        .groupBy("window")
        .agg(F.min(struct(frequency, "shingle", "offset")).alias("rarest"))
        .filter(col("rarest.frequency") > 0)
        .select("window", "rarest.shingle", "rarest.offset")
    )


def _join_by_broadcast(doc_shingles: DataFrame, windows: DataFrame) -> DataFrame:
    """Left-join every position to the broadcast window prefixes, keeping all of its text's words."""
    window_shingles = _build_window_shingles(windows)
    candidate_shingles = doc_shingles.join(
        broadcast(window_shingles.select("shingle").distinct()), "shingle"
    )
    candidates = doc_shingles.join(
        broadcast(_select_prefix_shingles(candidate_shingles, window_shingles)),
        "shingle",
        "left",
    )
    return candidates.withColumns({"n_words": size("words"), "first_word": lit(0)})


def _join_by_shuffle(
    doc_shingles: DataFrame, windows: DataFrame, window_words: int
) -> DataFrame:
    """Left-join Bloom-filtered positions to the window prefixes, keeping only nearby words.

    The first position of each text is always included.
    """
    window_shingles = materialize(_build_window_shingles(windows), "window_shingles")
    candidate_shingles = doc_shingles.filter(
        build_bloom_filter(window_shingles.select("shingle").distinct())
    )
    prefixes = materialize(
        _select_prefix_shingles(candidate_shingles, window_shingles), "prefixes"
    )

    first_word = greatest(col("position") - window_words + 1, lit(0))
    excerpts = doc_shingles.filter(
        build_bloom_filter(prefixes.select("shingle")) | _is_first_position()
    ).select(
        "doc_id",
        "position",
        "shingle",
        size("words").alias("n_words"),
        first_word.alias("first_word"),
        F.slice("words", first_word + 1, 2 * window_words).alias("words"),
    )
    return lookup_join(excerpts, prefixes, "shingle")


def _is_first_position() -> Column:
    return coalesce("position", lit(0)) == 0


def _find_occurrences(candidates: DataFrame) -> DataFrame:
    """Return the ``start`` of each exact ``window`` match, keeping at least one row per document."""
    start = col("position") - col("offset")
    length = array_size("window")
    in_bounds = (start >= 0) & (start + length <= col("n_words"))
    doc_window = F.slice("words", start - col("first_word") + 1, length)
    is_match = when(in_bounds, doc_window == col("window"))
    return candidates.filter(is_match | _is_first_position()).select(
        "doc_id",
        col("n_words").cast("long"),
        when(is_match, start).alias("start"),
        when(is_match, col("window")).alias("window"),
    )
