"""Batched Smith-Waterman local alignment for pairs of short texts.

A single row of one pair's score table is too short to amortize the overhead of a NumPy call, so the
tables of several pairs are stacked horizontally and filled together.
"""

from __future__ import annotations

from collections.abc import Generator, Sequence
from typing import NamedTuple, TypeVar

import numpy as np

from stakeline.llm.chaining import Anchor
from stakeline.llm.tokens import counts_to_offsets

MAX_TABLES_PER_BATCH = 16

Result = TypeVar("Result")
SequencePair = tuple[np.ndarray, np.ndarray]
# A generator that yields (text, source) to request an alignment and receives the best chain.
Search = Generator[SequencePair, list[Anchor], Result]


class _AlignmentTable(NamedTuple):
    """The submatrix at offset (``top``, ``left``) that contains a pair's best alignment."""

    top: int
    left: int
    matches: np.ndarray
    end_rows: np.ndarray
    end_columns: np.ndarray


def run_batched_searches(
    searches: Sequence[Search[Result]], edit_cost: int
) -> list[Result]:
    """Run all searches, batching their alignment requests, and return their results."""
    results = [None] * len(searches)
    responses = dict.fromkeys(range(len(searches)))
    while responses:
        requests = {}
        for index, response in responses.items():
            try:
                requests[index] = searches[index].send(response)
            except StopIteration as stop:
                results[index] = stop.value
        responses = dict(
            zip(requests, best_local_chains(list(requests.values()), edit_cost))
        )
    return results


def best_local_chains(
    pairs: Sequence[SequencePair], edit_cost: int
) -> list[list[Anchor]]:
    """Return the matches in each pair's best local alignment, breaking ties by earliest end."""
    chains = [[] for _ in pairs]
    by_height = sorted(range(len(pairs)), key=lambda index: len(pairs[index][0]))
    for batch_start in range(0, len(pairs), MAX_TABLES_PER_BATCH):
        indices = by_height[batch_start : batch_start + MAX_TABLES_PER_BATCH]
        tables = {
            i: table
            for i in indices
            if (table := _build_alignment_table(*pairs[i], edit_cost))
        }
        if tables:
            scores = _fill([table.matches for table in tables.values()], edit_cost)
            for (index, table), shifted_scores in zip(tables.items(), scores):
                chains[index] = _trace_back(table, shifted_scores, edit_cost)
    return chains


def _build_alignment_table(
    text: np.ndarray, source: np.ndarray, edit_cost: int
) -> _AlignmentTable | None:
    """Build the match matrix, cropped to the region that can contain the best alignment.

    That alignment either starts and ends with match runs scoring more than ``edit_cost``, or is a
    single longest run. Returns ``None`` if there are no matches.
    """
    # Pad each row with an empty column so that diagonals have a fixed stride and never wrap.
    width = len(source) + 1
    matches = np.zeros((len(text), width), bool)
    matches[:, :-1] = text[:, None] == source
    runs, run_length = matches.ravel(), 1
    while (
        run_length <= edit_cost
        and (longer_runs := runs[: -width - 1] & runs[width + 1 :]).any()
    ):
        runs, run_length = longer_runs, run_length + 1
    run_starts = runs.nonzero()[0]
    if not len(run_starts):
        return None
    rows = run_starts // width
    columns = run_starts - rows * width
    top, left = int(rows[0]), int(columns.min())
    matches = matches[top : rows[-1] + run_length, left : columns.max() + run_length]
    return _AlignmentTable(
        top, left, matches, rows + (run_length - top), columns + (run_length - left)
    )


def _fill(matches: list[np.ndarray], edit_cost: int) -> list[np.ndarray]:
    """Fill the score tables, adding the gap cost from the origin to cancel out gap penalties.

    Each table's base score exceeds all scores to its left, so scores cannot leak between tables.
    """
    height = max(map(len, matches))
    widths = [table.shape[1] + 1 for table in matches]
    bounds = counts_to_offsets(widths).tolist()
    is_match = np.zeros((height, bounds[-1] - 1), bool)
    for table, start in zip(matches, bounds):
        is_match[: len(table), start : start + table.shape[1]] = table
    gains = is_match.astype(np.int32)
    gains *= edit_cost + 1
    gains += edit_cost

    base_scores = np.repeat(
        np.arange(len(matches)) * (edit_cost + 1) * (height + 1), widths
    )
    first_row = (base_scores + edit_cost * np.arange(bounds[-1])).astype(np.int32)
    scores = first_row + edit_cost * np.arange(height + 1, dtype=np.int32)[:, None]
    for best, diagonal, above, row in zip(
        gains, scores[:-1, :-1], scores[:-1, 1:], scores[1:, 1:]
    ):
        best += diagonal
        np.maximum(best, above, out=best)
        np.maximum(best, row, out=best)
        np.maximum.accumulate(best, out=row)
    return [scores[:, start:] for start in bounds[:-1]]


def _trace_back(
    table: _AlignmentTable, shifted_scores: np.ndarray, edit_cost: int
) -> list[Anchor]:
    top, left, matches, rows, columns = table
    best_index = (shifted_scores[rows, columns] - edit_cost * (rows + columns)).argmax()
    x = rows.item(best_index)
    y = columns.item(best_index)
    chain = []
    score = shifted_scores.item(x, y)
    base_score = shifted_scores.item(0, 0)
    while score > base_score + edit_cost * (x + y):
        # The diagonal move into a match is always optimal, so the entire run is on the path.
        diagonal = matches[x - 1 :: -1, y - 1 :: -1].diagonal().tobytes()
        if run := len(diagonal.partition(b"\0")[0]):
            x = x - run
            y = y - run
            score = score - run * (2 * edit_cost + 1)
            chain[:0] = zip(
                range(top + x, top + x + run), range(left + y, left + y + run)
            )
        elif score == shifted_scores.item(x - 1, y - 1) + edit_cost:
            x, y, score = x - 1, y - 1, score - edit_cost
        elif score == shifted_scores.item(x - 1, y):
            x -= 1
        else:
            y -= 1
    return chain
