"""Test the vertical scan and hard-negative mining against brute force on synthetic vectors."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from stakeline.llm.hard_negatives import MiningRules, mine_hard_negatives
from stakeline.llm.vertical_scan import VerticalBlock
from tests.llm.made_up import to_sorted_tuples, with_conflicting_columns


def mine_triples(spark, rows, **rules):
    """Mine triples using every fifth ID as an anchor."""
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )
    conflicting_columns = {
        name: lit(name)
        for name in ("vector", "is_anchor", "blocks", "positives", "rank")
    }
    input_df = with_conflicting_columns(embeddings_df).withColumns(conflicting_columns)
    return to_sorted_tuples(
        mine_hard_negatives(input_df, col("vec_id") % 5 == 0, MiningRules(**rules))
    )


def reference_hard_negatives(rows):
    valid_entries = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label, *(vector or ())) and all(
            map(math.isfinite, vector)
        ):
            entry = label, [math.floor(256 * x) for x in vector]
            valid_entries[vec_id] = min(entry, valid_entries.get(vec_id, entry))
    for anchor, (label, vector) in valid_entries.items():
        if anchor % 5 == 0:
            scores = {
                i: sum(x * y for x, y in zip(vector, v))
                for i, (_, v) in valid_entries.items()
            }
            ranked_ids = sorted(
                valid_entries.keys() - {anchor}, key=lambda i: (-scores[i], i)
            )
            for positive in [i for i in ranked_ids if valid_entries[i][0] == label][:5]:
                positive_score = scores[positive]
                candidate_ids = [
                    i
                    for i in ranked_ids
                    if 50 * positive_score <= 100 * scores[i] <= 95 * positive_score
                ]
                for rank, i in enumerate(
                    [i for i in candidate_ids if valid_entries[i][0] != label][:3], 1
                ):
                    yield anchor, positive, rank, i, positive_score, scores[i]


@settings(max_examples=300, deadline=None)
@given(
    st.integers(0, 10**6),
    st.sampled_from([1, 3, 200, 10**5, 10**8]),
    st.integers(1, 40),
)
def test_scan_returns_top_k_per_score_range(seed, max_abs_value, dimensions):
    rng = np.random.default_rng(seed)
    query, *vectors = rng.integers(
        -max_abs_value, max_abs_value + 1, (rng.integers(2, 300), dimensions)
    )
    scores = np.array(vectors) @ query
    eligible = rng.random(len(vectors)) < rng.random()
    score_ranges = rng.choice(scores, (4, 2)).tolist()
    block = VerticalBlock(np.array(vectors), dimensions * max_abs_value**2)
    for (low, high), (top_rows, top_scores) in zip(
        score_ranges, block.search(query, eligible, score_ranges, 3)
    ):
        rows_in_range = [
            i for i in np.flatnonzero(eligible) if low <= scores[i] <= high
        ]
        assert (
            top_rows.tolist()
            == sorted(rows_in_range, key=lambda i: (-scores[i], i))[:3]
        )
        assert top_scores.tolist() == scores[top_rows].tolist()


def test_scan_prunes_most_cells_when_few_dimensions_dominate_query():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-100, 101, (20_000, 64))
    query = rng.permutation(np.ceil(100 * 0.7 ** np.arange(64)).astype(np.int64))
    block = VerticalBlock(vectors, 64 * 100**2)
    max_score = 64 * 100**2
    ((top_rows, _),) = block.search(
        query, np.ones(len(vectors), bool), [(-max_score, max_score)], 5
    )
    assert (
        top_rows.tolist() == np.argsort(-(vectors @ query), kind="stable")[:5].tolist()
    )
    assert block.cells_read < vectors.size / 3


@pytest.mark.parametrize(
    "block_cells", [1 << 20, 8 * 50], ids=["one block", "blocks and batches"]
)
def test_triples_match_reference(spark, block_cells):
    """A third of the rows share the same vector, and coarse components make score ties common."""
    rng = np.random.default_rng(1)
    vectors = (rng.integers(-3, 4, (450, 8)) / 100).tolist()
    labels = rng.choice([0, 0, 0, 1, 2, 3], 450).tolist()
    rows = [(i - 20, vectors[i if i % 3 else 0], labels[i]) for i in range(450)]
    rows += [(1000, vectors[1], 7), (1005, vectors[2], 8), (1006, vectors[2], 8)]
    expected = to_sorted_tuples(reference_hard_negatives(rows))
    assert (
        len(expected) > 1000
        and mine_triples(spark, rows, block_cells=block_cells) == expected
    )


def test_handles_edge_case_rows_and_score_range_boundaries(spark):
    quantization_step = 1 / 256
    rows = [
        (0, [quantization_step, 0.0], 1),
        (1, [100 * quantization_step], 1),
        (1, [100 * quantization_step], 1),
        (1, [1.0], 2),
    ]
    rows += [
        (i, [score * quantization_step, 5.0], 2)
        for i, score in ((2, 96), (3, 95), (4, 50), (6, 49))
    ]
    rows += [
        (7, [0.3, invalid_value], 2)
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    rows += [(8, None, 2), (9, [0.3], None), (None, [0.3], 2), (11, [], 3)]
    rows += [(12, [0.0] * 5000 + [1.0], 3)]
    triples = mine_triples(spark, rows)
    assert (
        triples
        == to_sorted_tuples(reference_hard_negatives(rows))
        == [(0, 1, 1, 3, 100, 95), (0, 1, 2, 4, 100, 50)]
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 1)], [(0, [], 1)]])
def test_returns_no_triples_without_rows_anchors_or_positives(spark, rows):
    assert mine_triples(spark, rows) == []


def test_raises_if_scores_could_overflow(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        mine_triples(spark, [(0, [-1e30], 1)])
