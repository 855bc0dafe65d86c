"""Test the repetition rules against a pure-Python reference implementation."""

from collections import Counter

import pytest

from stakeline.llm.repetition import NGRAM_LIMITS, apply_repetition_rules
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_tuples,
    random_words,
    words_of,
)


def reference_repetition_metrics(doc_id, text):
    words = words_of(text)
    n_chars = sum(map(len, words))
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    dup_lines = list((Counter(lines) - Counter(set(lines))).elements())

    def find_repeated_positions(n, include_first):
        ngram_starts = {}
        for start in range(len(words) - n + 1):
            ngram_starts.setdefault(tuple(words[start : start + n]), []).append(start)
        repeats = [
            starts if include_first else starts[1:]
            for starts in ngram_starts.values()
            if len(starts) > 1
        ]
        return {start + i for starts in repeats for start in starts for i in range(n)}

    n_repeated_words = len(find_repeated_positions(3, True))
    shares_and_limits = [
        (len(dup_lines) / max(len(lines), 1), 0.3),
        (len("".join(dup_lines)) / max(len("".join(lines)), 1), 0.2),
    ]
    for n, limit in NGRAM_LIMITS.items():
        shares_and_limits.append(
            (
                sum(len(words[i]) for i in find_repeated_positions(n, False))
                / max(n_chars, 1),
                limit,
            )
        )
    base_failed = len(words) < 50 or 2 * n_repeated_words > len(words)
    is_kept = not base_failed and all(
        share <= limit for share, limit in shares_and_limits
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_metrics = len(words), n_chars, n_symbols, len(dup_lines), n_repeated_words
    return (
        doc_id,
        *base_metrics,
        base_failed,
        is_kept,
        *(share for share, _ in shares_and_limits),
    )


def test_metrics_match_reference_implementation(spark):
    rows = list(EDGE_CASE_ROWS)
    for seed in range(150):
        words = random_words(seed, 10 + seed, vocabulary=2 + seed % 30)
        rows.append((seed, " ".join(words).replace("w1 ", "\n").replace("w2", "É|#")))
    result = apply_repetition_rules(make_documents_df(spark, rows)).drop("failed_rules")
    assert to_sorted_tuples(result) == to_sorted_tuples(
        reference_repetition_metrics(*row) for row in rows
    )


def test_verdicts_at_threshold_boundaries(spark):
    unique_words = [f"w{i:03}" for i in range(100)]
    texts = {
        "49 words": unique_words[:49],
        "50 words": unique_words[:50],
        "a tenth repeated": unique_words[:90] + unique_words[:10],
        "more than a tenth repeated": unique_words[:89] + unique_words[:11],
        "half in repeats": unique_words[:75] + unique_words[:25],
        "more than half in repeats": unique_words[:74] + unique_words[:26],
    }
    docs = make_documents_df(
        spark, [(i, " ".join(words)) for i, words in enumerate(texts.values())]
    )
    rows = sorted(apply_repetition_rules(docs).collect())
    assert dict(zip(texts, [(row.base_failed, row.kept) for row in rows])) == {
        "49 words": (True, False),
        "50 words": (False, True),
        "a tenth repeated": (False, True),
        "more than a tenth repeated": (False, False),
        "half in repeats": (False, False),
        "more than half in repeats": (True, False),
    }
    assert rows[3].failed_rules == "dup_10gram_char_share"
    assert rows[3].dup_10gram_char_share == pytest.approx(0.11)
