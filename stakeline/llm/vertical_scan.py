"""Exact inner-product search over a block of vectors, scanning dimension by dimension.

Implements BOND: de Vries, Mamoulis, Nes and Kersten, "Efficient k-NN search on vertically
decomposed data" (2002), extended from the overall top-k to the top-k within a score window.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Inclusive lower and upper score bounds.
ScoreWindow = tuple[int, int]

# Maximum number of candidate pruning passes per scan.
PRUNING_STEPS = 8
# Read full columns until the bitmap density drops to this value, then only the candidates' cells.
SPARSE_THRESHOLD = 0.25
# Dtypes, fastest first, with the maximum score for which all sums and bounds remain exact.
MAX_EXACT_SCORE_BY_DTYPE = {np.float32: 2**22, np.float64: 2**51, np.int64: 2**61}
MAX_SCORE = max(MAX_EXACT_SCORE_BY_DTYPE.values())


class VerticalBlock:
    """Integer vectors in a columnar layout, with the minimum and maximum of each dimension.

    No full or partial inner product with a query may exceed ``max_score`` in magnitude.
    """

    def __init__(self, vectors: np.ndarray, max_score: int) -> None:
        dtype = next(
            dt for dt, limit in MAX_EXACT_SCORE_BY_DTYPE.items() if max_score <= limit
        )
        self.columns = np.ascontiguousarray(vectors.T, dtype)
        self.extremes = np.stack([vectors.min(axis=0), vectors.max(axis=0)])
        self.cells_read = 0

    def search(
        self,
        query: np.ndarray,
        eligible: np.ndarray,
        windows: Sequence[ScoreWindow],
        k: int,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the top ``k`` ``eligible`` rows and their scores for each window, highest first.

        Dimensions are scanned in descending order of query magnitude. The column minima and maxima
        bound the contribution of the remaining dimensions, and a row is pruned from the bitmap once
        those bounds exclude it from every window. Ties are broken by lowest row index.
        """
        order = np.argsort(-np.abs(query), kind="stable")[: np.count_nonzero(query)]
        contributions = np.sort(self.extremes[:, order] * query[order], axis=0)
        weights = query.astype(self.columns.dtype)
        step = max(-(-len(order) // PRUNING_STEPS), 1)

        rows, bitmap = np.arange(len(eligible)), eligible
        scores = np.zeros(len(rows), self.columns.dtype)
        for start in range(0, len(order), step):
            if np.count_nonzero(bitmap) <= SPARSE_THRESHOLD * len(eligible):
                rows, scores, bitmap = rows[bitmap], scores[bitmap], bitmap[bitmap]
            dimensions = order[start : start + step]
            scores += weights[dimensions] @ self._read(dimensions, rows)
            min_gain, max_gain = contributions[:, start + step :].sum(axis=1).tolist()
            bitmap = _prune_candidates(bitmap, scores, min_gain, max_gain, windows, k)

        ranking = np.argsort(-scores[bitmap], kind="stable")
        rows, scores = rows[bitmap][ranking], scores[bitmap][ranking].astype(np.int64)
        top_k = (
            np.flatnonzero((low <= scores) & (scores <= high))[:k]
            for low, high in windows
        )
        return [(rows[indices], scores[indices]) for indices in top_k]

    def _read(self, dimensions: np.ndarray, rows: np.ndarray) -> np.ndarray:
        read_all = len(rows) == self.columns.shape[1]
        cells = (
            self.columns[dimensions]
            if read_all
            else self.columns[dimensions[:, None], rows]
        )
        self.cells_read += cells.size
        return cells


def _prune_candidates(
    bitmap: np.ndarray,
    scores: np.ndarray,
    min_gain: int,
    max_gain: int,
    windows: Sequence[ScoreWindow],
    k: int,
) -> np.ndarray:
    """Return a bitmap of the candidates that can still reach the top ``k`` of any window.

    The remaining dimensions add between ``min_gain`` and ``max_gain`` to each score. If at least
    ``k`` rows are guaranteed to fall within a window, the k-th best tightens its lower bound.
    """
    is_viable = np.zeros(len(bitmap), bool)
    for low, high in windows:
        if max_gain - min_gain <= high - low:
            guaranteed = scores[
                bitmap & (scores >= low - min_gain) & (scores <= high - max_gain)
            ]
            if len(guaranteed) >= k:
                low = int(np.partition(guaranteed, -k)[-k]) + min_gain
        is_viable |= (scores >= low - max_gain) & (scores <= high - min_gain)
    return bitmap & is_viable
