"""Tests for MinHash sketch accuracy and for connected components against an all-pairs reference."""

from itertools import combinations

import numpy as np
import pytest

from stakeline.llm import near_duplicates
from stakeline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_components,
)
from stakeline.llm.sketching import EMPTY_BIN, compute_sketches
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    apply_random_edits,
    filter_rows_with_id,
    to_sorted_tuples,
    random_words,
    words_of,
)


def reference_near_duplicates(rows, width):
    shingles = {}
    for doc_id, text in filter_rows_with_id(rows):
        words = words_of(ascii_lower(text))
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    component = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 5 * overlap >= 4 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            low, high = sorted((component[left], component[right]))
            component = {
                key: low if label == high else label for key, label in component.items()
            }
    return [
        (i, len(shingles[i]), component[i], component[i] == i)
        for i, _ in filter_rows_with_id(rows)
    ]


def make_near_duplicate_corpus():
    """Build copies above and below the threshold, a long transitive chain, and texts sharing a passage."""
    texts = [
        apply_random_edits(random_words(seed % 12, 120), seed, seed % 7)
        for seed in range(240)
    ]
    texts += [
        apply_random_edits(random_words(20, 150), seed, 2) for seed in range(1000, 1060)
    ]
    chain_words = random_words(21, 500)
    texts += [chain_words[start : start + 100] for start in range(0, 400, 9)]
    texts += [
        random_words(22, 80) + random_words(seed, seed % 40)
        for seed in range(2003, 2120)
        if seed % 40 > 5
    ]
    texts += [["a", "b"], ["A", "\tB"], ["b", "a"], ["É"], ["é"], ["x"] * 9, ["x"] * 30]
    shuffled_ids = np.random.default_rng(0).permutation(len(texts)).tolist()
    return [(doc_id, " ".join(words)) for doc_id, words in zip(shuffled_ids, texts)]


@pytest.mark.parametrize("size", [5, 100, 5000])
def test_sketches_fill_every_bin_and_estimate_jaccard_without_bias(size):
    n_pairs, n_bins, overlap = 300, 128, size * 4 // 5
    elements = (
        np.random.default_rng(size)
        .integers(2**63, size=(n_pairs, size))
        .astype(np.uint64)
    )
    full_sketches = compute_sketches(elements.ravel(), np.full(n_pairs, size), n_bins)
    subset_sketches = compute_sketches(
        elements[:, :overlap].ravel(), np.full(n_pairs, overlap), n_bins
    )
    estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert (full_sketches != EMPTY_BIN).all() and (subset_sketches != EMPTY_BIN).all()
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.std() < 1.15 * np.sqrt(0.8 * 0.2 / n_bins)


def test_single_element_fills_all_bins_and_empty_set_fills_none():
    single, empty = compute_sketches(np.array([7], np.uint64), np.array([1, 0]), 128)
    assert (single != EMPTY_BIN).all() and (empty == EMPTY_BIN).all()


@pytest.mark.parametrize(("width", "crowded_above"), [(4, 8), (5, 1), (5, 10_000)])
def test_components_match_all_pairs_reference(spark, monkeypatch, width, crowded_above):
    monkeypatch.setattr(near_duplicates, "TILE_MEMBERS", 16)
    rows = make_near_duplicate_corpus() + EDGE_CASE_ROWS
    config = SimilarityConfig(shingle_words=width, crowded_above=crowded_above)
    result_df = near_duplicate_components(make_documents_df(spark, rows), config)
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        reference_near_duplicates(rows, width)
    )


def test_keeps_one_row_per_component_with_inclusive_threshold(spark):
    words_a = random_words(1, 104)
    words_b = random_words(2, 104)
    texts = [words_a, words_a[:84], words_b, words_b[:83]]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)] * 2 + [
        (4, None),
        (5, None),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 2, 3, 4, 5]


@pytest.fixture
def compared(monkeypatch):
    """Record how many candidate pairs each `_confirm` call verifies against their texts."""
    pair_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    return pair_counts


def template_family(size):
    """Generate synthetic pages from a 300-word template with 16 slots of 6 possible values each."""
    words, rows = random_words(3, 300), []
    for doc_id, values in enumerate(
        np.random.default_rng(size).integers(6, size=(size, 16))
    ):
        for slot, value in enumerate(values):
            words[10 + 18 * slot] = f"slot{slot}value{value}"
        rows.append((doc_id, " ".join(words)))
    return rows


def test_templated_pages_match_reference_without_verifying_all_pairs(spark, compared):
    comparison_counts = []
    for rows in map(template_family, (300, 600)):
        result_df = near_duplicate_components(
            make_documents_df(spark, rows), SimilarityConfig(shingle_words=4)
        )
        assert to_sorted_tuples(result_df) == to_sorted_tuples(
            reference_near_duplicates(rows, 4)
        )
        comparison_counts.append(sum(compared))
        compared.clear()
    assert comparison_counts[1] < min(3 * comparison_counts[0], 20 * 600)


def test_skewed_buckets_need_a_linear_number_of_comparisons(spark, compared):
    texts = [random_words(1, 150)] * 1000
    texts += [
        apply_random_edits(random_words(1, 150), seed, 1 + seed % 3)
        for seed in range(1000)
    ]
    texts += [
        random_words(2, 80) + random_words(seed, 30) for seed in range(1000, 2000)
    ]
    docs_df = make_documents_df(
        spark, [(i, " ".join(words)) for i, words in enumerate(texts)]
    )
    assert near_duplicate_components(docs_df).filter("kept").count() == 1 + 1000
    assert sum(compared) < 2 * len(texts)
