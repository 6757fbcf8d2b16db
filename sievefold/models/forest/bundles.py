"""Feature bundling to reduce the cost of building histograms for all features.

Binary, low-cardinality and highly correlated features have few distinct bin combinations. A bundle of them
is encoded as one feature, counted with one addition per row, and then decoded into per-feature histograms.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from sievefold.arrays import take_unchecked, find_run_bounds
from sievefold.models.forest.splitting import BootstrapSample, unpack_counts
from sievefold.models.forest.trees import BINS

# Maximum bin combinations per bundle, and the number of most recent bundles a feature may be merged into.
MAX_CODES = BINS * BINS
MAX_OPEN_BUNDLES = 6
# Decoding takes one step per combination and feature at every node, and must cost less than the per-row additions
# it saves. Merging a feature may therefore add one step per ROWS_PER_STEP rows, or FREE_STEPS if that is larger.
ROWS_PER_STEP, FREE_STEPS = 3, BINS
# Approximate number of rows, evenly spaced across the block, sampled to choose the bundles.
BUNDLING_SAMPLE_ROWS = 1 << 14


class Bundle(NamedTuple):
    """Per-row codes, and a (bundled features, codes) lookup table of histogram cells, `feature * BINS + bin`."""

    codes: np.ndarray
    cells: np.ndarray

    def likely_steps(self, column: np.ndarray, sample_slice: slice) -> float:
        """Estimate the extra decoding steps for one more feature from a row sample. This is a lower bound."""
        return self._steps(
            np.count_nonzero(
                np.bincount(
                    self.codes[sample_slice] * np.intp(BINS) + column[sample_slice]
                )
            )
        )

    def joined(
        self, feature_index: int, column: np.ndarray, max_steps: float
    ) -> "Bundle | None":
        """Return a bundle that includes the feature, or None if it would add more than `max_steps` decoding steps."""
        joint_codes = self.codes * np.intp(BINS)
        joint_codes += column
        is_seen = np.bincount(joint_codes) > 0
        if self._steps(len(seen_codes := np.flatnonzero(is_seen))) > max_steps:
            return None
        cells = np.vstack(
            [
                self.cells[:, seen_codes // BINS],
                feature_index * BINS + seen_codes % BINS,
            ]
        )
        return Bundle(
            take_unchecked((np.cumsum(is_seen) - 1).astype(np.uint16), joint_codes),
            cells,
        )

    def _steps(self, num_codes: int) -> float:
        return (
            num_codes * (len(self.cells) + 1) - self.cells.size
            if num_codes <= MAX_CODES
            else np.inf
        )


class Bundles:
    """A block's binned features, bundled for trees that split its rows across roughly `nodes` nodes."""

    def __init__(self, bins: np.ndarray, nodes: float) -> None:
        bundles = _bundle_features(
            bins, max(len(bins) / nodes / ROWS_PER_STEP, FREE_STEPS)
        )
        # Store each row's codes contiguously, padded to whole words, so a single lookup fetches them all.
        self._by_row = np.zeros((len(bins), 4 * -(-len(bundles) // 4)), np.uint16)
        self.codes = self._by_row.T[: len(bundles)]
        self._node_cells = bins.shape[1] * BINS
        np.stack([codes for codes, _ in bundles], out=self.codes)
        *self._starts, self._size = np.cumsum(
            [0, *(cells.shape[1] for _, cells in bundles)]
        ).tolist()
        offset_bundle_pairs = zip(self._starts, bundles, strict=True)
        sources = np.concatenate(
            [
                start + np.indices(cells.shape)[1].ravel()
                for start, (_, cells) in offset_bundle_pairs
            ]
        )
        targets = np.concatenate([cells.ravel() for _, cells in bundles])
        order = np.argsort(targets)
        self._sources = sources[order]
        self._firsts = find_run_bounds(targets[order])[:-1]
        self._cells = targets[order[self._firsts]]

    def histogram(
        self, samples: Iterable[BootstrapSample], nodes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the same histogram as `splitting` with all features selected in order. Offsets are row indices."""
        packed_counts = np.zeros((nodes, self._size), np.int64)
        for sample in samples:
            node_offsets = sample.node * self._size
            increments = sample.tally.view(np.int64)
            cell_indices = np.empty_like(node_offsets)
            row_codes = self._by_row.take(sample.offset, axis=0, mode="wrap")
            for start, codes in zip(self._starts, row_codes.T, strict=False):
                cell_indices[:] = codes
                cell_indices += node_offsets
                np.add.at(packed_counts.ravel()[start:], cell_indices, increments)
        nonempty_nodes = np.flatnonzero(packed_counts.any(axis=1))
        packed_counts = np.add.reduceat(
            packed_counts[nonempty_nodes].take(self._sources, axis=1),
            self._firsts,
            axis=1,
        )
        cells = nonempty_nodes[:, None] * self._node_cells + self._cells
        nonzero_indices = np.flatnonzero(packed_counts != 0)
        return take_unchecked(cells, nonzero_indices), unpack_counts(
            take_unchecked(packed_counts, nonzero_indices)
        )


def _bundle_features(bins: np.ndarray, max_steps: float) -> list[Bundle]:
    """Greedily merge each feature into the cheapest recent bundle, or start a new one if over the `max_steps` budget."""
    bundles = []
    empty_bundle = Bundle(np.zeros(len(bins), np.uint16), np.empty((0, 1), np.intp))
    columns = np.ascontiguousarray(bins.T)
    sample_slice = slice(None, None, 1 + len(bins) // BUNDLING_SAMPLE_ROWS)
    cardinalities = [
        np.count_nonzero(np.bincount(column[sample_slice])) for column in columns
    ]
    for feature_index in np.argsort(cardinalities, kind="stable"):
        column, step_budget = (
            columns[feature_index],
            max_steps + cardinalities[feature_index],
        )
        candidates = range(len(bundles))[-MAX_OPEN_BUNDLES:]
        added_steps, best_index = min(
            ((bundles[i].likely_steps(column, sample_slice), i) for i in candidates),
            default=(np.inf, 0),
        )
        merged = (
            bundles[best_index].joined(feature_index, column, step_budget)
            if added_steps <= step_budget
            else None
        )
        if merged:
            bundles[best_index] = merged
        else:
            bundles.append(empty_bundle.joined(feature_index, column, BINS))
    return bundles
