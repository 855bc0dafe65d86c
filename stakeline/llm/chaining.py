"""Seed-chain-extend alignment: chain the seeds two texts share, then align along each chain."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from stakeline.llm.tokens import window_hashes

# The (text position, source position) of a word that matches in both.
Anchor = tuple[int, int]

NO_CHAIN = (float("-inf"), -1)

# Minimum number of consecutive matching words to justify searching beyond the ends of a chain.
MARGIN_WORDS = 3


class MatchingBlock(NamedTuple):
    """A run of words that matches exactly between a text and its source."""

    start: int
    source_start: int
    length: int


class Passage(NamedTuple):
    """Aligned half-open word ranges in a text and its source, with the alignment's edit count."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class PrefixMaxTree:
    """A Fenwick tree for prefix-maximum queries."""

    def __init__(self, size: int) -> None:
        self._tree = [NO_CHAIN] * (size + 1)

    def offer(self, index: int, value: tuple[float, int]) -> None:
        """Store ``value`` at ``index`` if it exceeds the current value."""
        tree, index = self._tree, index + 1
        while index < len(tree) and tree[index] < value:
            tree[index] = value
            index += index & -index

    def below(self, index: int) -> tuple[float, int]:
        """Return the maximum value at any index strictly less than ``index``."""
        tree, best = self._tree, NO_CHAIN
        while index:
            if tree[index] > best:
                best = tree[index]
            index -= index & -index
        return best


def find_dense_spans(
    runs: Sequence[tuple[int, int]], edit_cost: int
) -> list[tuple[int, int]]:
    """Merge sorted seed runs, given as inclusive (first, last) positions, into maximal dense spans.

    A span is dense if each prefix and suffix has at least one seed per ``edit_cost`` non-seed
    positions. This holds for the seeds a passage shares with its source, provided they are at most
    ``edit_cost`` words long. Extra seeds only increase density, so every passage lies in a span.
    """
    spans, stack, n_seeds = [], [], 0
    for first, last in runs:
        start_score = (edit_cost + 1) * n_seeds - first
        end_score = start_score + edit_cost * (last - first)
        n_seeds += last - first + 1
        while stack:
            span_index, prev_start_score, prev_end_score = stack[-1]
            if prev_start_score <= start_score:
                if prev_end_score > end_score:
                    break
                first = spans[span_index][0]
                start_score = prev_start_score
                del spans[span_index:]
            stack.pop()
        stack.append((len(spans), start_score, end_score))
        spans.append((first, last))
    return spans


def chain_anchors(anchors: Sequence[Anchor], max_gap: int) -> list[list[Anchor]]:
    """Partition anchors, sorted by their distinct positions, into chains increasing in both texts.

    Each anchor scores ``max_gap``, minus a gap penalty equal to its distance from its predecessor,
    averaged over the two texts. The penalty separates into one term per anchor, so the best
    predecessor is a prefix maximum over source positions. Chains are backtracked in descending
    score order and split at gaps longer than ``max_gap``. Each anchor belongs to exactly one chain.
    """
    if all(
        u - x < max_gap and 0 < v - y < max_gap for (x, y), (u, v) in pairwise(anchors)
    ):
        return [list(anchors)] if anchors else []
    source_positions = sorted({y for _, y in anchors})
    tree = PrefixMaxTree(len(source_positions))
    scores, predecessors = [], []
    for i, (x, y) in enumerate(anchors):
        source_rank = bisect_left(source_positions, y)
        mean_position = (x + y) / 2
        best_score, predecessor = tree.below(source_rank)
        scores.append(max_gap + max(best_score - mean_position, 0))
        predecessors.append(predecessor if best_score >= mean_position else -1)
        tree.offer(source_rank, (scores[-1] + mean_position, i))

    chains, visited = [], {-1}
    for i in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        successor = None
        while i not in visited:
            x, y = anchors[i]
            if successor is None or max(successor[0] - x, successor[1] - y) > max_gap:
                chains.append([])
            chains[-1].append(successor := (x, y))
            visited.add(i)
            i = predecessors[i]
    return [chain[::-1] for chain in chains]


def align_chain(
    text: np.ndarray, source: np.ndarray, chain: Sequence[Anchor], margin: int
) -> list[MatchingBlock]:
    """Return the matching blocks along a chain, up to ``margin`` words beyond each end.

    Each anchor is extended to a maximal exact match, and only the remaining gaps are searched.
    """
    blocks = []
    x, y = (max(position - margin, 0) for position in chain[0])
    x_limit, y_limit = (position + margin for position in chain[-1])
    for anchor_x, anchor_y in chain:
        if not (x <= anchor_x < len(text) and y <= anchor_y < len(source)):
            continue
        left_length = _common_prefix_length(
            text[x:anchor_x][::-1], source[y:anchor_y][::-1]
        )
        right_length = _common_prefix_length(
            text[anchor_x:x_limit], source[anchor_y:y_limit]
        )
        gaps = text[x : anchor_x - left_length], source[y : anchor_y - left_length]
        blocks += _find_matching_blocks(*gaps, x, y, 1 if blocks else MARGIN_WORDS)
        blocks.append(
            MatchingBlock(
                anchor_x - left_length,
                anchor_y - left_length,
                left_length + right_length,
            )
        )
        x = anchor_x + right_length
        y = anchor_y + right_length
    blocks += _find_matching_blocks(
        text[x:x_limit], source[y:y_limit], x, y, MARGIN_WORDS
    )
    return [block for block in blocks if block.length]


def find_best_passages(
    blocks: Sequence[MatchingBlock], edit_cost: int, max_drop: int
) -> Iterator[Passage]:
    """Yield the highest-scoring segments of an alignment, scoring 1 per matching word.

    A segment ends at its peak once its score goes negative or drops by ``max_drop`` (X-drop).
    """
    first = 0
    while first < len(blocks):
        score = peak_score = blocks[first].length
        last, edits, edits_at_peak = first, 0, 0
        for i in range(first + 1, len(blocks)):
            previous, block = blocks[i - 1 : i + 1]
            gap_edits = _count_gap_edits(previous, block)
            score = score - edit_cost * gap_edits
            edits = edits + gap_edits
            if score < 0 or score <= peak_score - max_drop:
                break
            score += block.length
            if score >= peak_score:
                last, peak_score, edits_at_peak = i, score, edits
        head, tail = blocks[first], blocks[last]
        end = tail.start + tail.length
        source_end = tail.source_start + tail.length
        yield Passage(head.start, end, head.source_start, source_end, edits_at_peak)
        first = last + 1


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the longest common prefix.

    Compares exponentially growing chunks, so run time scales with the prefix, not the inputs.
    """
    size, n_matched = min(len(left), len(right)), 0
    while n_matched < size and left.item(n_matched) == right.item(n_matched):
        end = min(size, 4 * n_matched + 256)
        if first_mismatch := int(
            (left[n_matched:end] != right[n_matched:end]).argmax()
        ):
            return n_matched + first_mismatch
        n_matched = end
    return n_matched


def _find_matching_blocks(
    text: np.ndarray, source: np.ndarray, x: int, y: int, min_words: int
) -> list[MatchingBlock]:
    """Return the matching blocks of two spans, if they share ``min_words`` consecutive words.

    One- or two-word matches can be coincidental, so they are dropped if they raise the edit count.
    """
    if len(text) < min_words or len(source) < min_words:
        return []
    text_ngrams, source_ngrams = (
        (text, source)
        if min_words == 1
        else (window_hashes(w, min_words) for w in (text, source))
    )
    if set(text_ngrams.tolist()).isdisjoint(source_ngrams.tolist()):
        return []
    matcher = SequenceMatcher(None, text.tolist(), source.tolist(), autojunk=False)
    blocks = [MatchingBlock(x, y, 0)]
    for i, j, length in matcher.get_matching_blocks():
        block = MatchingBlock(x + i, y + j, length)
        while 0 < blocks[-1].length < MARGIN_WORDS:
            previous, short_block = blocks[-2:]
            if _count_gap_edits(previous, short_block) + _count_gap_edits(
                short_block, block
            ) <= _count_gap_edits(previous, block):
                break
            blocks.pop()
        blocks.append(block)
    return blocks[1:-1]


def _count_gap_edits(previous: MatchingBlock, block: MatchingBlock) -> int:
    start_deltas = (
        block.start - previous.start,
        block.source_start - previous.source_start,
    )
    return max(start_deltas) - previous.length
