"""Non-negative least squares for a wide, sparse matrix whose columns are sums of a few weighted unit vectors."""

import numpy as np


def fit_pattern_counts(
    patterns: np.ndarray, demand: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the pattern counts x >= 0 that minimise |weights * (slots provided - demand)|.

    Each row of `patterns` lists its slots as indices into `demand`; an index with weight 0 serves as padding.
    The Lawson-Hanson active-set method used here selects at most `len(demand)` patterns, which keeps the counts
    robust to rounding.
    """
    target = weights * demand
    tolerance = 1e-7 * max(float((weights * target).max()), 1.0)
    active_set = _ActiveSet(target)
    counts = np.zeros(0)
    for _ in range(10 * len(demand)):
        gains = (weights * (target - counts @ active_set.columns))[patterns].sum(axis=1)
        best_index = int(gains.argmax())
        column = weights * np.bincount(patterns[best_index], minlength=len(demand))
        if gains[best_index] <= tolerance or not active_set.add(best_index, column):
            break
        counts = np.append(counts, 0.0)
        while ((unconstrained := active_set.solve()) <= 0).any():
            # Step towards the unconstrained solution until a pattern's count reaches zero, then drop that pattern.
            step_sizes = np.where(
                unconstrained <= 0,
                counts / (counts - unconstrained).clip(min=1e-12),
                np.inf,
            )
            leaving_index = int(step_sizes.argmin())
            counts = np.delete(
                counts + step_sizes[leaving_index] * (unconstrained - counts),
                leaving_index,
            )
            active_set.remove(leaving_index)
        counts = unconstrained
    return np.bincount(np.array(active_set.members, int), counts, len(patterns))


class _ActiveSet:
    """The active columns and the incrementally updated inverse of their Gram matrix."""

    def __init__(self, target: np.ndarray):
        self.members = []
        self.columns = np.zeros((0, len(target)))
        self._target = target
        self._inverse = np.zeros((0, 0))

    def add(self, pattern_index: int, column: np.ndarray) -> bool:
        """Add a column if it is linearly independent of the active columns, and return whether it was added."""
        projection = self._inverse @ (self.columns @ column)
        residual = column - projection @ self.columns
        if residual @ residual <= 1e-10 * (column @ column):
            return False
        update_vector = np.append(projection, -1.0)
        self._inverse = np.pad(self._inverse, (0, 1)) + np.outer(
            update_vector, update_vector / (residual @ residual)
        )
        self.columns = np.vstack([self.columns, column])
        self.members.append(pattern_index)
        return True

    def remove(self, index: int) -> None:
        row = self._inverse[index]
        self._inverse = np.delete(
            np.delete(self._inverse - np.outer(row, row / row[index]), index, 0),
            index,
            1,
        )
        self.columns = np.delete(self.columns, index, 0)
        del self.members[index]

    def solve(self) -> np.ndarray:
        """Return the least-squares coefficients, with one refinement step to correct numerical drift in the inverse."""
        estimate = self._inverse @ (self.columns @ self._target)
        return estimate + self._inverse @ (
            self.columns @ (self._target - estimate @ self.columns)
        )
