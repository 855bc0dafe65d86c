"""Count greedy longest-match WordPiece tokens without materializing them.

Uses the automaton from Song et al., "Fast WordPiece Tokenization" (2021), storing a count in place
of each list of popped tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stakeline.llm.batches import Columns, flatten_binary_array, map_batches
from stakeline.llm.tokens import counts_to_offsets, split_words

# The automaton is sent to every executor and takes roughly 100 bytes per vocabulary byte.
MAX_VOCABULARY_BYTES = 4 << 20

WORD_ROOT, CONTINUATION_ROOT, NOWHERE = 0, 1, -1
UNKNOWN_NODE = 0
# Below this many words, the scalar loop is faster than the vectorized one.
MIN_VECTORIZED_WORDS = 64


class Vocabulary(NamedTuple):
    """Word-initial and continuation pieces, encoded as UTF-8."""

    initial: frozenset[bytes]
    continuing: frozenset[bytes]


def word_piece_vocabulary(pieces: Iterable[str], marker: str = "##") -> Vocabulary:
    """Build a vocabulary from ``vocab.txt``-style pieces; ``marker`` prefixes continuations."""
    pieces = list(pieces)
    return Vocabulary(
        frozenset(piece.encode() for piece in pieces if not piece.startswith(marker)),
        frozenset(
            piece[len(marker) :].encode()
            for piece in pieces
            if piece.startswith(marker)
        ),
    )


def read_rank_vocabulary(path: str | Path) -> Vocabulary:
    """Read a byte-level ``.tiktoken`` file, where a leading space marks a word-initial piece.

    Any single byte may also start a word, so no word is out of vocabulary.
    """
    lines = Path(path).read_bytes().splitlines()
    pieces = [base64.b64decode(line.split()[0]) for line in lines if line.strip()]
    continuing = frozenset(piece for piece in pieces if not piece.startswith(b" "))
    initial = frozenset(piece[1:] for piece in pieces if piece.startswith(b" "))
    return Vocabulary(
        initial | {piece for piece in continuing if len(piece) == 1}, continuing
    )


class PieceCounter:
    """A vocabulary trie that counts the pieces of a word in one pass over its bytes.

    When no edge matches, greedy matching emits ``pops[node]`` pieces from the bytes consumed so far
    and resumes at ``failure[node]``, the node for the remaining suffix. This avoids backtracking.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        if (
            sum(len(piece) for pieces in vocabulary for piece in pieces)
            > MAX_VOCABULARY_BYTES
        ):
            raise ValueError(
                f"the vocabulary has more than {MAX_VOCABULARY_BYTES} bytes"
            )
        # Keyed by node ID and byte, packed as node << 8 | byte.
        self.edges: dict[int, int] = {}
        depths, terminal_nodes = [0, 0], set()
        for root, pieces in zip((WORD_ROOT, CONTINUATION_ROOT), vocabulary):
            for piece in sorted(pieces):
                node = root
                for depth, byte in enumerate(piece, 1):
                    node = self.edges.setdefault(node << 8 | byte, len(depths))
                    if node == len(depths):
                        depths.append(depth)
                terminal_nodes.add(node)

        self.failure = [NOWHERE] * len(depths)
        self.pops = [0] * len(depths)
        for edge, node in sorted(self.edges.items(), key=lambda item: depths[item[1]]):
            if node in terminal_nodes:
                self.failure[node], self.pops[node] = CONTINUATION_ROOT, 1
            else:
                parent, byte = divmod(edge, 256)
                self.failure[node], n_popped = self._step(self.failure[parent], byte)
                self.pops[node] = self.pops[parent] + n_popped

        # Also store the edges as a bitmap with one bit per key. Children are looked up by bit rank.
        keys = np.array(sorted(self.edges), np.uint64)
        self._children = np.array(
            [*map(self.edges.get, keys.tolist()), NOWHERE], np.int32
        )
        self._edge_bits = np.zeros(4 * len(depths), np.uint64)
        np.bitwise_or.at(self._edge_bits, keys >> 6, 1 << (keys & 63))
        self._bits_before = counts_to_offsets(np.bitwise_count(self._edge_bits)).astype(
            np.int32
        )
        self._links = np.array([self.failure, self.pops], np.int32)

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or ``UNKNOWN_NODE`` if greedy matching fails."""
        node, n_pieces = WORD_ROOT, 0
        for byte in word:
            child = self.edges.get(node << 8 | byte)
            if child is None:
                child, n_popped = self._step(node, byte)
                n_pieces += n_popped
            node = child
        while node not in (CONTINUATION_ROOT, NOWHERE):
            node, n_pieces = self.failure[node], n_pieces + self.pops[node]
        return UNKNOWN_NODE if node == NOWHERE else n_pieces

    def count_all(self, words: pa.Array) -> np.ndarray:
        """Vectorized :meth:`count`. Each word follows one edge or failure link per iteration."""
        data, offsets = flatten_binary_array(pa.chunked_array([words]))
        counts, (failure, pops) = np.zeros(len(words), np.int64), self._links
        indices, pos, end = np.arange(len(words)), offsets[:-1], offsets[1:]
        nodes = np.full(len(words), WORD_ROOT, np.int32)
        n_pieces = np.zeros(len(words), np.int32)
        while len(indices) >= MIN_VECTORIZED_WORDS:
            byte = data.take(pos, mode="clip")
            bitmap_idx = nodes << 2 | byte >> 6
            prefix_bits = self._edge_bits.take(bitmap_idx) << (63 - (byte & 63))
            has_edge = (prefix_bits.view(np.int64) < 0) & (pos < end)
            edge_idx = (
                self._bits_before.take(bitmap_idx) + np.bitwise_count(prefix_bits) - 1
            )
            n_pieces = n_pieces + pops.take(nodes) * ~has_edge
            pos = pos + has_edge
            nodes = np.where(
                has_edge, self._children.take(edge_idx), failure.take(nodes)
            )

            is_done = (nodes == CONTINUATION_ROOT) & (pos == end)
            counts[indices[is_done]] = n_pieces[is_done]
            active = np.flatnonzero(~is_done & (nodes != NOWHERE))
            state = indices, pos, end, nodes, n_pieces
            indices, pos, end, nodes, n_pieces = (
                values.take(active) for values in state
            )
        counts[indices] = [
            self.count(data[offsets[i] : offsets[i + 1]].tobytes()) for i in indices
        ]
        return counts

    def _step(self, node: int, byte: int) -> tuple[int, int]:
        """Return the next node for a byte and the number of pieces popped along failure links."""
        n_popped = 0
        while node != NOWHERE and node << 8 | byte not in self.edges:
            node, n_popped = self.failure[node], n_popped + self.pops[node]
        return self.edges.get(node << 8 | byte, NOWHERE), n_popped


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, *passthrough_cols: str
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` per text, without a shuffle.

    Texts are split into words on ASCII whitespace, and each word is tokenized by greedy longest
    match. A word that cannot be tokenized counts as one unknown token. Runtime is linear in word
    length, so words and texts are never truncated.

    Each input row produces one output row, including duplicates and rows with a null ID. Null or
    empty texts have zero counts. Other columns are dropped unless listed in ``passthrough_cols``.
    Empty input produces an empty result.
    """
    counter = PieceCounter(vocabulary)
    df = docs.select(
        col("doc_id").cast("long"), *passthrough_cols, col("text").cast("string")
    )

    def count_pieces(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"])
        piece_counts = words.spread(counter.count_all(words.vocabulary))
        n_unknown = words.total(piece_counts == UNKNOWN_NODE)
        return {
            **{name: batch[name] for name in ("doc_id", *passthrough_cols)},
            "n_words": words.counts,
            "n_tokens": words.total(piece_counts) + n_unknown,
            "n_unknown": n_unknown,
        }

    schema = (
        f"{df.drop('text').schema.toDDL()}, n_words long, n_tokens long, n_unknown long"
    )
    return map_batches(df, count_pieces, schema)
