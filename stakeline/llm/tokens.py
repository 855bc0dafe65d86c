"""Tokenize batches of texts into flat arrays of words or lines, and hash token sequences."""

from __future__ import annotations

from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Spark regex matching one word, consistent with ``split_words``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class Tokens:
    """The flattened, dictionary-encoded tokens of a batch of texts.

    Token ``i`` is ``vocabulary[ids[i]]`` and belongs to text ``owners[i]``. Text ``t`` has the
    ``counts[t]`` tokens from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    def __init__(self, token_lists: pa.Array, keep_empty: bool) -> None:
        encoded = pc.list_flatten(token_lists).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy()
        self.bounds = counts_to_offsets(
            pc.list_value_length(token_lists).fill_null(0).to_numpy()
        )
        if not keep_empty:
            is_empty = (
                self.ids == pc.index(pc.binary_length(self.vocabulary), 0).as_py()
            )
            self.bounds -= np.flatnonzero(is_empty).searchsorted(self.bounds)
            self.ids = self.ids[~is_empty]
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spread(self, vocabulary_values: pa.Array | np.ndarray) -> np.ndarray:
        """Expand one value per vocabulary entry to one value per token."""
        return np.asarray(vocabulary_values)[self.ids]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, stable across batches."""
        return self.spread(hash_strings(self.vocabulary))

    def positions(self) -> np.ndarray:
        """Return each token's zero-based position within its text."""
        return np.arange(len(self.ids)) - self.bounds[self.owners]

    def remaining(self) -> np.ndarray:
        """Return the number of tokens from each token to the end of its text, inclusive."""
        return self.bounds[self.owners + 1] - np.arange(len(self.ids))

    def total(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token integer values for each text."""
        return np.diff(counts_to_offsets(token_values)[self.bounds])


def split_words(texts: pa.Array, lower: bool = False) -> Tokens:
    """Split texts on ASCII whitespace, optionally lowercasing A-Z. Nulls produce no tokens."""
    return Tokens(
        pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts), False
    )


def split_lines(texts: pa.Array) -> Tokens:
    """Split texts on line feeds, keeping empty lines. Nulls produce no tokens."""
    return Tokens(pc.split_pattern(texts, "\n"), True)


def has_word(strings: pa.Array) -> np.ndarray:
    """Return whether each string contains anything other than ASCII whitespace."""
    return pc.binary_length(pc.ascii_trim_whitespace(strings)).to_numpy() > 0


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Convert strings to ``bytes`` objects. Unlike decoding, this cannot fail on invalid UTF-8."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer. Each seed gives an unrelated permutation."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(
        (seed + 1) * GOLDEN_GAMMA % 2**64
    )
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


class RollingHash:
    """A polynomial rolling hash that uses prefix sums to hash any span in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(values), base, np.uint64))

        self._sums = np.append(
            np.uint64(0), np.cumsum(values * compute_powers(GOLDEN_GAMMA))
        )
        self._shift_back = compute_powers(pow(GOLDEN_GAMMA, -1, 2**64))

    def runs(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hash of each span. Equal spans have equal hashes regardless of position."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts])
            * self._shift_back[starts]
        )


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` values. Best suited to short windows and short texts."""
    if len(values) < size:
        return np.zeros(0, np.uint64)
    return np.correlate(values.astype(np.uint64, copy=False), _window_weights(size))


@cache
def _window_weights(size: int) -> np.ndarray:
    return mix64(np.arange(size)) | np.uint64(1)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive span lengths to start offsets, followed by the final end offset."""
    return np.append(0, np.cumsum(counts, dtype=np.int64))


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
