"""Leading eigenvectors of a symmetric matrix by spectrum slicing.

The signs of the pivots of an LDLᵀ factorisation of ``A - shift * I`` tell how
many eigenvalues lie above ``shift``.  Such counts bracket one eigenvalue after
the other, so none is missed or numbered wrongly; inside its bracket, Rayleigh
quotient iteration converges cubically.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
# Where a diagonal pivot is preferred to a pair (Bunch and Parlett): bounds the growth of the rest.
DIAGONAL_PIVOT = (1 + np.sqrt(17)) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of ``matrix`` are larger than ``shift``."""
    rest, positive = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        beside = np.abs(np.tril(rest, -1))
        row, col = np.unravel_index(np.argmax(beside), beside.shape)
        single = int(np.argmax(diagonal))
        if max(diagonal[single], beside[row, col]) == 0:
            break
        # A pair of pivots is taken only where its determinant is negative: one is positive, one negative.
        pivots = [single] if diagonal[single] >= DIAGONAL_PIVOT * beside[row, col] else [row, col]
        positive += 1 if len(pivots) == 2 else int(rest[single, single] > 0)
        others = np.delete(np.arange(len(rest)), pivots)
        side = rest[np.ix_(others, pivots)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivots, pivots)], side.T)
        rest = (rest + rest.T) / 2
    return positive


class Slices:
    """Counts already made for one matrix, kept to bracket further eigenvalues."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        self.scale = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
        self.counts = {-2 * self.scale - 1: len(matrix), 2 * self.scale + 1: 0}

    def above(self, shift: float) -> int:
        if shift not in self.counts:
            self.counts[shift] = count_above(self.matrix, shift)
        return self.counts[shift]

    def bracket(self, number: int) -> tuple[float, float]:
        """The narrowest known interval that holds eigenvalue ``number``, counted from the largest as 1."""
        return max(s for s, n in self.counts.items() if n >= number), min(s for s, n in self.counts.items() if n < number)

    def is_alone(self, number: int) -> bool:
        low, high = self.bracket(number)
        return self.above(low) == number and self.above(high) == number - 1


def _orthogonal(vector: np.ndarray, found: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = vector - found @ (found.T @ vector)
    return vector / np.linalg.norm(vector)


def _refined(matrix: np.ndarray, found: np.ndarray, shift: float, start: np.ndarray, scale: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, kept orthogonal to the vectors ``found`` before."""
    vector = _orthogonal(start, found)
    for step in range(30):
        try:
            solved = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            solved = np.linalg.solve(matrix - (shift + 4 * EPS * scale) * np.eye(len(matrix)), vector)
        vector = _orthogonal(solved, found)
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= 8 * EPS * scale:
            break
        # The first solves keep the middle of the bracket as shift and so turn towards its eigenvector.
        shift = value if step >= 2 else shift
    return value, vector


def leading(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues of a covariance matrix, ``most`` at most, falling, and unit eigenvectors as columns.

    Eigenvalues that rounding can't tell from 0 are left out.  Equal ones get
    orthogonal vectors of their common space.
    """
    size, slices = len(matrix), Slices(matrix)
    tiny = 4 * size * EPS * slices.scale
    values, found, rng = [], np.zeros((size, 0)), np.random.default_rng(3)
    for number in range(1, min(most, size) + 1):
        if slices.above(tiny) < number:
            break
        while True:
            low, high = slices.bracket(number)
            narrow = high - low <= 2 * tiny
            if slices.is_alone(number) or narrow:
                value, vector = _refined(matrix, found, (low + high) / 2, rng.normal(size=size), slices.scale)
                # Counts on both sides of the result certify its number.
                if narrow or (slices.above(value - tiny) >= number > slices.above(value + tiny)):
                    break
            slices.above((low + high) / 2)
        values.append(value)
        found = np.column_stack([found, vector])
    return np.array(values), found
