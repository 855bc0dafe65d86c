"""Compute shingle sets and similarity sketches for batches of texts.

Implements the sketch from Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from stakeline.llm.tokens import RollingHash, mix64, split_words

EMPTY_BIN = np.iinfo(np.uint64).max


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the count per text.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    words = split_words(texts, lower=True)
    remaining = words.remaining()
    starts = np.flatnonzero((remaining >= width) | (words.positions() == 0))
    hashes = RollingHash(words.hashes()).runs(
        starts, np.minimum(remaining[starts], width)
    )
    text_ids = words.owners[starts]
    for text_hashes in np.split(hashes, np.flatnonzero(np.diff(text_ids)) + 1):
        text_hashes.sort()
    is_distinct = np.ones(len(hashes), bool)
    is_distinct[1:] = (hashes[1:] != hashes[:-1]) | (text_ids[1:] != text_ids[:-1])
    return hashes[is_distinct], np.bincount(text_ids[is_distinct], minlength=len(texts))


def shingle_set(text: bytes | None, width: int) -> set[tuple[bytes, ...]]:
    """Return the same shingles as :func:`shingle_hashes` for one text, as word tuples."""
    words = (text or b"").lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def compute_sketches(
    elements: np.ndarray, sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute a sketch of ``n_bins`` values per set, for estimating Jaccard similarity.

    Each round assigns every element of an unfinished set to a bin, and each bin keeps the minimum
    value from the earliest round that filled it. The first ``n_bins`` rounds pick bins by hash, so
    a large set finishes in one round. Each later round targets one bin, so even a singleton set
    fills every bin. The fraction of matching bins is an unbiased estimator with the same Chernoff
    bounds as ``n_bins`` independent MinHashes. Sketches of empty sets remain ``EMPTY_BIN``.
    """
    sketches = np.full((len(sizes), n_bins), EMPTY_BIN, np.uint64)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    is_unfinished = sizes > 0
    round_bits = (2 * n_bins).bit_length()
    for round_idx in range(2 * n_bins):
        if not len(elements):
            break
        hashes = mix64(elements, seed=round_idx)
        bin_ids = (
            (hashes % np.uint64(n_bins)).astype(np.int64)
            if round_idx < n_bins
            else round_idx - n_bins
        )
        values = (hashes >> np.uint64(round_bits)) | np.uint64(
            round_idx << (64 - round_bits)
        )
        np.minimum.at(sketches.reshape(-1), set_ids * n_bins + bin_ids, values)
        is_unfinished[is_unfinished] = (sketches[is_unfinished] == EMPTY_BIN).any(
            axis=1
        )
        is_active = is_unfinished[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
    return sketches


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive sketch values to a key, salted with the band index."""
    keys = mix64(np.arange(n_bands))
    for coordinates in np.moveaxis(sketches.reshape(len(sketches), n_bands, -1), 2, 0):
        keys = mix64(keys ^ coordinates)
    return keys
