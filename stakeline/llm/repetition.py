"""Heuristic quality filters that reject short or highly repetitive texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, greatest, lit, when

from stakeline.llm import corpus
from stakeline.llm.batches import Columns, map_batches
from stakeline.llm.tokens import (
    RollingHash,
    Tokens,
    coverage_mask,
    has_word,
    split_lines,
    split_words,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3

# Maximum fraction of characters in duplicate n-grams, keyed by n (Rae et al. 2021, table A1).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class RepetitionRules:
    """Length and repetition thresholds. A text exactly at a threshold passes."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_dup_line_share: float = 0.30
    max_dup_line_char_share: float = 0.20
    max_dup_ngram_char_share: Mapping[int, float] = field(
        default_factory=NGRAM_LIMITS.copy
    )


def apply_repetition_rules(
    docs: DataFrame, rules: RepetitionRules | None = None
) -> DataFrame:
    """Compute each text's repetition metrics and check them against ``rules``, without a shuffle.

    Words are split on ASCII whitespace and are case-sensitive. The output columns are:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in any trigram that occurs more than once;
    - ``base_failed``: the text has too few words or too many repeated words;
    - ``kept``: ``base_failed`` is false and the comma-separated ``failed_rules`` is empty;
    - ``dup_line_share``, ``dup_line_char_share`` and ``dup_<n>gram_char_share``: the ratios checked
      against the thresholds. First occurrences do not count as duplicates.

    Each input row produces one output row, including duplicates and rows with a null id. Null or
    empty texts have all-zero metrics and fail the length check. Texts are not truncated. Other
    columns are ignored, and empty input returns an empty result.
    """
    rules = rules or RepetitionRules()
    ngram_sizes = sorted(rules.max_dup_ngram_char_share)
    base_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    helper_cols = [
        "n_lines",
        "line_chars",
        "dup_line_chars",
        *(f"dup_{n}gram_chars" for n in ngram_sizes),
    ]

    def measure_repetition(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"]
        return {
            "doc_id": batch["doc_id"],
            **_measure_words(texts, ngram_sizes),
            **_measure_lines(texts),
        }

    schema = ", ".join(f"{name} long" for name in ["doc_id", *base_cols, *helper_cols])
    metrics = map_batches(corpus.texts(docs), measure_repetition, schema)

    ratio_checks = {
        "dup_line_share": (
            _safe_ratio("n_dup_lines", "n_lines"),
            rules.max_dup_line_share,
        ),
        "dup_line_char_share": (
            _safe_ratio("dup_line_chars", "line_chars"),
            rules.max_dup_line_char_share,
        ),
    }
    for n in ngram_sizes:
        ratio = _safe_ratio(f"dup_{n}gram_chars", "word_chars")
        ratio_checks[f"dup_{n}gram_char_share"] = (
            ratio,
            rules.max_dup_ngram_char_share[n],
        )
    failures = [
        when(ratio > limit, name) for name, (ratio, limit) in ratio_checks.items()
    ]
    failed_rules = concat_ws(",", *failures)
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    return metrics.select(
        "doc_id",
        *base_cols,
        base_failed.alias("base_failed"),
        (~base_failed & (failed_rules == "")).alias("kept"),
        failed_rules.alias("failed_rules"),
        *[ratio.alias(name) for name, (ratio, _) in ratio_checks.items()],
    )


def _safe_ratio(numerator: str, denominator: str) -> Column:
    return col(numerator) / greatest(denominator, lit(1))


def _measure_words(texts: pa.Array, ngram_sizes: list[int]) -> Columns:
    words = split_words(texts)
    chars = words.spread(pc.utf8_length(words.vocabulary))
    symbols = words.spread(pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN))
    metrics = {
        "n_words": words.counts,
        "word_chars": words.total(chars),
        "n_symbols": words.total(symbols),
    }
    for n, starts, dup_starts in _find_repeated_ngrams(
        words, {REPEAT_WINDOW, *ngram_sizes}
    ):
        if n == REPEAT_WINDOW:
            metrics["n_repeat_words"] = words.total(
                coverage_mask(starts, starts + n, len(chars))
            )
        if n in ngram_sizes:
            in_duplicate = coverage_mask(dup_starts, dup_starts + n, len(chars))
            metrics[f"dup_{n}gram_chars"] = words.total(chars * in_duplicate)
    return metrics


def _find_repeated_ngrams(
    words: Tokens, ngram_sizes: Iterable[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n and the starts of n-grams repeated in a text, with and without first occurrences.

    Every prefix of a repeated n-gram is also repeated, so each size only checks the start positions
    that matched at the previous size.
    """
    hasher = RollingHash(words.hashes())
    remaining = words.remaining()
    starts = np.arange(len(remaining))
    for n in sorted(ngram_sizes):
        starts = starts[remaining[starts] >= n]
        keys = hasher.runs(starts, n) + words.owners[starts].astype(np.uint64)
        _, ngram_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
        is_repeated = counts[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
        yield n, starts, starts[_mark_duplicates(ngram_ids)]


def _measure_lines(texts: pa.Array) -> Columns:
    lines = split_lines(texts)
    is_nonblank = lines.spread(has_word(lines.vocabulary))
    chars = lines.spread(pc.utf8_length(lines.vocabulary))
    is_duplicate = is_nonblank & _mark_duplicates(
        lines.owners * len(lines.vocabulary) + lines.ids
    )
    return {
        "n_lines": lines.total(is_nonblank),
        "line_chars": lines.total(chars * is_nonblank),
        "n_dup_lines": lines.total(is_duplicate),
        "dup_line_chars": lines.total(chars * is_duplicate),
    }


def _mark_duplicates(keys: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate
