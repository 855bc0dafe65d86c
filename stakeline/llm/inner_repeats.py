"""Find exact and near-duplicate passages within a single document.

Uses the same seed-chain-align approach as ``passages``. Both positions of an anchor are in the same
text, so matching needs no shuffle and compares words directly rather than by hash. Each seed is
anchored to its nearest previous occurrence, which keeps periodic text on a single diagonal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stakeline.llm import corpus
from stakeline.llm.batches import Columns, arrow_schema, map_batches
from stakeline.llm.chaining import (
    Anchor,
    Passage,
    align_chain,
    find_best_passages,
    chain_anchors,
)
from stakeline.llm.passages import PASSAGE_COLUMNS, PassageRules, in_dense_span
from stakeline.llm.tokens import split_words, window_hashes


def find_intra_document_repeats(
    docs: DataFrame, rules: PassageRules | None = None
) -> DataFrame:
    """Find repeats within each document, with the output schema of ``find_repeated_passages``.

    A source starts before its repeat and may overlap it, so a phrase repeated back to back produces
    one row, and removing that passage leaves one copy. The output covers every exact repeat of
    ``min_words`` words. A near duplicate is aligned if ``min_seeds`` of its seeds last occurred in
    its source. Passages may overlap, but are never nested.

    Null, empty and short texts produce no passages, and long texts are never truncated. Rows with a
    null ID are dropped, and passages from rows with the same ID are combined and deduplicated.
    Other columns are ignored, and empty input produces an empty result.
    """
    rules = rules or PassageRules()
    output_schema = f"doc_id long, {PASSAGE_COLUMNS}"
    column_names = arrow_schema(output_schema).names

    def find_batch_repeats(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"], lower=True)
        # Offset the word IDs per document so that seeds cannot match across documents.
        doc_scoped_ids = words.ids + words.owners * len(words.vocabulary)
        anchors = _find_previous_occurrences(doc_scoped_ids, rules.seed_words)
        bounds = np.searchsorted(anchors[0], words.bounds)
        output_rows = []
        for row in np.flatnonzero(np.diff(bounds) >= rules.min_seeds):
            doc_id, (start, end) = (
                batch["doc_id"][row].as_py(),
                words.bounds[row : row + 2],
            )
            doc_anchors = anchors[:, bounds[row] : bounds[row + 1]] - start
            for passage in _find_repeats(words.ids[start:end], doc_anchors, rules):
                output_rows.append((doc_id, *passage[:2], doc_id, *passage[2:]))
        return {
            name: [row[i] for row in output_rows] for i, name in enumerate(column_names)
        }

    return map_batches(
        corpus.texts_with_ids(docs), find_batch_repeats, output_schema
    ).distinct()


def _find_previous_occurrences(words: np.ndarray, window_size: int) -> np.ndarray:
    """Return the sorted starts of repeated windows and the nearest previous occurrence of each."""
    hashes = window_hashes(words, window_size)
    # Pack the position into the low bits so that a single sort orders by hash, then position.
    position_bits = np.uint64(len(words).bit_length())
    keys = np.sort(
        hashes >> position_bits << position_bits
        | np.arange(len(hashes), dtype=np.uint64)
    )
    hash_prefixes = keys >> position_bits
    positions = (keys - (hash_prefixes << position_bits)).view(np.int64)
    candidates = np.flatnonzero(hash_prefixes[1:] == hash_prefixes[:-1])
    candidates = candidates[np.argsort(positions[candidates + 1])]
    starts = positions[candidates + 1]
    previous_starts = positions[candidates]
    is_match = np.ones(len(candidates), bool)
    for offset in range(window_size):
        is_match &= words[starts + offset] == words[previous_starts + offset]
    return np.stack([starts[is_match], previous_starts[is_match]])


def _find_repeats(
    text: np.ndarray, anchors: np.ndarray, rules: PassageRules
) -> list[Passage]:
    anchors = anchors[:, in_dense_span(anchors[0], rules)]
    if not anchors.size:
        return []
    passages = []
    coverage_ends = np.zeros(len(text), np.int64)
    for chain in _build_chains(anchors, rules):
        if coverage_ends[chain[0][0]] >= chain[-1][0] + rules.seed_words:
            continue
        # Cap the margin to avoid aligning words with themselves.
        margin = max(min(rules.reach, *(x - y for x, y in chain)), rules.seed_words)
        blocks = align_chain(text, text, chain, margin)
        blocks = [block for block in blocks if block.source_start < block.start]
        for passage in find_best_passages(blocks, rules.edit_cost, rules.min_words):
            start, end = passage[:2]
            if end - start >= rules.min_words:
                passages.append(passage)
                coverage_ends[start:end] = np.maximum(coverage_ends[start:end], end)
    passages += _find_uncovered_exact_repeats(text, coverage_ends, rules.min_words)

    outermost = []
    for passage in sorted(
        passages, key=lambda passage: (passage.start, -passage.end, passage)
    ):
        if not outermost or passage.end > outermost[-1].end:
            outermost.append(passage)
    return outermost


def _build_chains(anchors: np.ndarray, rules: PassageRules) -> list[list[Anchor]]:
    """Return chains with at least ``min_seeds`` seeds, in descending order of seed count.

    A chain is split wherever a diagonal shift requires more edits than a passage can tolerate.
    """
    # Anchors extend to their full exact-match block, so its endpoints and a few samples suffice.
    is_consecutive = (np.diff(anchors) == 1).all(axis=0)
    is_sampled = anchors[0] % max(rules.reach // 4, 1) == 0
    indices = np.flatnonzero(
        is_sampled
        | ~(np.append(False, is_consecutive) & np.append(is_consecutive, False))
    )
    seed_counts = np.diff(indices, append=anchors.shape[1])
    seeds_per_anchor = dict(
        zip(map(tuple, anchors[:, indices].T.tolist()), seed_counts.tolist())
    )

    segments = []
    for chain in chain_anchors(list(seeds_per_anchor), rules.reach):
        diagonal = None
        for x, y in chain:
            if (
                diagonal is None
                or abs(x - y - diagonal) * rules.edit_cost >= rules.min_words
            ):
                segments.append([])
            segments[-1].append((x, y))
            diagonal = x - y
    ranked = sorted(
        ((sum(map(seeds_per_anchor.get, segment)), segment) for segment in segments),
        reverse=True,
    )
    return [segment for count, segment in ranked if count >= rules.min_seeds]


def _find_uncovered_exact_repeats(
    text: np.ndarray, coverage_ends: np.ndarray, min_words: int
) -> Iterator[Passage]:
    """Yield exact repeats missed because their seeds anchored to closer partial matches."""
    windows = _find_previous_occurrences(text, min_words)
    windows = windows[:, coverage_ends[windows[0]] < windows[0] + min_words]
    for run in np.hsplit(
        windows, 1 + np.flatnonzero((np.diff(windows) != 1).any(axis=0))
    ):
        if run.size:
            (start, source_start), length = (
                run[:, 0].tolist(),
                run.shape[1] + min_words - 1,
            )
            yield Passage(start, start + length, source_start, source_start + length, 0)
