"""Tests for batched local alignment against a per-pair Smith-Waterman reference."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from stakeline.llm import local_alignment
from stakeline.llm.local_alignment import best_local_chains, run_batched_searches

WORD_LIST_STRATEGY = st.lists(st.integers(0, 2), max_size=30)


def reference_alignment(text, source, edit_cost):
    cells, empty_cell = {}, (0, [])
    for x, word in enumerate(text):
        for y, source_word in enumerate(source):
            predecessors = [
                cells.get(cell, empty_cell)
                for cell in ((x - 1, y - 1), (x - 1, y), (x, y - 1))
            ]
            edited = [(score - edit_cost, chain) for score, chain in predecessors]
            matched = (
                [(predecessors[0][0] + 1, [*predecessors[0][1], (x, y)])]
                if word == source_word
                else []
            )
            cells[x, y] = max(
                [empty_cell, *matched, *edited], key=lambda candidate: candidate[0]
            )
    return max([empty_cell, *cells.values()], key=lambda candidate: candidate[0])[1]


@settings(deadline=None, max_examples=100)
@given(
    st.lists(st.tuples(WORD_LIST_STRATEGY, WORD_LIST_STRATEGY), max_size=20),
    st.integers(1, 4),
)
def test_batched_chains_match_per_pair_reference(pairs, edit_cost):
    arrays = [tuple(np.array(words, np.uint64) for words in pair) for pair in pairs]
    assert best_local_chains(arrays, edit_cost) == [
        reference_alignment(*pair, edit_cost) for pair in pairs
    ]


def test_searches_are_batched_into_one_fill_per_round(monkeypatch):
    original_fill = local_alignment._fill
    batch_shapes = []

    def fill_spy(matches, edit_cost):
        batch_shapes.append([matrix.shape for matrix in matches])
        return original_fill(matches, edit_cost)

    def search(shift):
        text = np.arange(100)
        first_chain = yield text, text[shift : shift + 20]
        second_chain = yield text, text[shift : shift + 30]
        return first_chain[0], len(first_chain), len(second_chain)

    monkeypatch.setattr(local_alignment, "_fill", fill_spy)
    results = run_batched_searches([search(shift) for shift in range(10)], 4)
    assert results == [((shift, 0), 20, 30) for shift in range(10)]
    assert batch_shapes == [[(20, 20)] * 10, [(30, 30)] * 10]
