"""Gap-weighted subsequence kernel for short strings (Lodhi et al., 2002) and a Nyström SVM built on it.

The kernel measures similarity by shared three-byte subsequences. Each occurrence is weighted by
`decay` raised to the number of skipped bytes, so inserted characters weaken a match without
breaking it. Strings are padded with a space at each end, and the kernel is normalised so that
self-similarity is one.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

CELLS_AT_ONCE = 200_000
MIN_EIGENVALUE = 1e-4
NEWTON_STEPS = 30


@dataclass(frozen=True)
class SubsequenceTable:
    """Lookup table of subsequence weights for evaluating weighted sums of kernels against landmark strings.

    `rows[code(a), code(b), code(c)]` is the row index into `weights` for the subsequence abc. Row
    zero is reserved for subsequences that occur in no landmark. Each column of `weights` represents
    one weighted sum.
    """

    codes: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    decay: float

    @classmethod
    def of(cls, landmarks: Sequence[bytes], decay: float) -> "SubsequenceTable":
        """Build a table that evaluates the kernel against each landmark, with one column per landmark."""
        alphabet = np.unique(np.frombuffer(b"".join([b" ", *landmarks]), np.uint8))
        codes = np.zeros(256, np.int32)
        codes[alphabet] = np.arange(1, len(alphabet) + 1)
        rows = np.zeros((len(alphabet) + 1,) * 3, np.int32)
        batches = [
            (indices, _cells(codes[padded], len(rows)), padded)
            for indices, padded in _batch_by_length(landmarks)
        ]
        distinct_ids = np.unique(
            np.concatenate(
                [subsequence_ids.ravel() for _, subsequence_ids, _ in batches]
            )
        )
        rows.flat[distinct_ids] = np.arange(1, len(distinct_ids) + 1)
        weights = np.zeros((len(distinct_ids) + 1, len(landmarks)), np.float32)
        for indices, subsequence_ids, padded in batches:
            normalised_weights = _gap_weights(len(padded), decay)[
                :, None
            ] / _kernel_norms(padded, decay)
            np.add.at(
                weights, (rows.take(subsequence_ids), indices), normalised_weights
            )
        return cls(codes, rows, weights, decay)

    def combined(self, coefficients: np.ndarray) -> "SubsequenceTable":
        """Return a single-column table holding a linear combination of this table's columns."""
        return SubsequenceTable(
            self.codes,
            self.rows,
            self.weights @ np.float32(coefficients)[:, None],
            self.decay,
        )

    def evaluate(self, strings: Sequence[bytes]) -> np.ndarray:
        """Return a matrix with one row per string and one column per kernel sum. Empty strings get zeros."""
        kernel_sums = np.zeros((len(strings), self.weights.shape[1]), np.float32)
        for indices, padded in _batch_by_length(strings, self.weights.shape[1]):
            matched_weights = self.weights.take(
                self.rows.take(_cells(self.codes[padded], len(self.rows))), axis=0
            )
            raw_sums = _gap_weights(len(padded), self.decay) @ matched_weights.reshape(
                len(matched_weights), -1
            )
            kernel_sums[indices] = (
                raw_sums.reshape(len(indices), -1)
                / _kernel_norms(padded, self.decay)[:, None]
            )
        return kernel_sums


@dataclass(frozen=True)
class KernelMachine:
    """Support vector machine whose decision function is a weighted sum of kernels against landmarks."""

    table: SubsequenceTable
    bias: float

    @classmethod
    def fit(
        cls,
        strings: Sequence[bytes],
        labels: np.ndarray,
        sample_weights: np.ndarray,
        landmarks: Sequence[bytes],
        decay: float,
    ) -> "KernelMachine":
        """Minimise the squared hinge loss on Nyström features (Williams and Seeger, 2001). Labels are +1 or -1."""
        table = SubsequenceTable.of(landmarks, decay)
        eigenvalues, eigenvectors = np.linalg.eigh(
            table.evaluate(landmarks).astype(np.float64)
        )
        whitening = eigenvectors[:, eigenvalues > MIN_EIGENVALUE] / np.sqrt(
            eigenvalues[eigenvalues > MIN_EIGENVALUE]
        )
        features = np.column_stack(
            [table.evaluate(strings) @ np.float32(whitening), np.ones(len(strings))]
        )
        coefficients = _fit_linear_svm(features * labels[:, None], sample_weights)
        return cls(
            table.combined(whitening @ coefficients[:-1]), float(coefficients[-1])
        )

    def margins(self, strings: Sequence[bytes]) -> np.ndarray:
        """Return the decision value for each string. Values above zero indicate the positive class."""
        return self.table.evaluate(strings)[:, 0] + self.bias


def _fit_linear_svm(
    signed_features: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM with the finite Newton method (Keerthi and DeCoste, 2005) on features multiplied by their labels."""

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + sample_weights @ np.maximum(1 - signed_features @ weights, 0) ** 2
        )

    weights = np.zeros(signed_features.shape[1])
    for _ in range(NEWTON_STEPS):
        is_active = signed_features @ weights < 1
        scaled = signed_features[is_active] * np.sqrt(sample_weights[is_active, None])
        step = (
            np.linalg.solve(
                scaled.T @ scaled + np.eye(len(weights)),
                sample_weights[is_active] @ signed_features[is_active],
            )
            - weights
        )
        previous_loss = objective(weights)
        while objective(weights + step) > previous_loss:
            step /= 2
        weights += step
        if previous_loss - objective(weights) < 1e-6 * previous_loss:
            break
    return weights


def _batch_by_length(
    strings: Sequence[bytes], num_columns: int = 1
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-length, non-empty strings as (indices, padded byte matrix with one column per string)."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    buffer = np.frombuffer(b" ".join([b"", *strings, b""]), np.uint8)
    starts = np.cumsum(lengths + 1) - lengths - 1
    for length in np.unique(lengths[lengths > 0]).tolist():
        indices = np.flatnonzero(lengths == length)
        cells_per_string = (length + 2) * (length + 1) * length // 6 * num_columns
        for batch_indices in np.array_split(
            indices,
            min(len(indices), 1 + len(indices) * cells_per_string // CELLS_AT_ONCE),
        ):
            yield batch_indices, buffer[
                np.arange(length + 2)[:, None] + starts[batch_indices]
            ]


def _position_triples(length: int) -> tuple[np.ndarray, ...]:
    """Return all position triples (i, j, k) with i < j < k as three index arrays."""
    upper_triangle = ~np.tri(length, dtype=bool)
    return np.nonzero(upper_triangle[:, :, None] & upper_triangle)


def _gap_weights(length: int, decay: float) -> np.ndarray:
    first, _, last = _position_triples(length)
    return np.float32(decay ** (last - first - 2))


def _cells(codes: np.ndarray, base: int) -> np.ndarray:
    """Encode every length-three subsequence in each column of `codes` as a three-digit integer in `base`."""
    first, middle, last = _position_triples(len(codes))
    return (codes * base * base)[first] + (codes * base)[middle] + codes[last]


def _kernel_norms(padded: np.ndarray, decay: float) -> np.ndarray:
    """Return sqrt(K(s, s)) for the string s in each column.

    K(s, s) is the sum, over all pairs of equal middle bytes, of the gap-weighted matches before
    the pair multiplied by those after it.
    """
    length = len(padded)
    gaps = np.subtract.outer(np.arange(length), np.arange(length)) - 1
    decay_matrix = np.float32(np.where(gaps >= 0, decay ** np.abs(gaps), 0))
    matches = (padded[:, None] == padded).astype(np.float32)
    matches_before, matches_after = (
        weights @ (weights @ matches.reshape(length, -1)).reshape(matches.shape)
        for weights in (decay_matrix, decay_matrix.T)
    )
    return np.sqrt(np.einsum("ijn,ijn,ijn->n", matches, matches_before, matches_after))
