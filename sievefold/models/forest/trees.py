"""Feature binning, and decision trees stored as flat node arrays.

The root's `path` is 1, and the children of a node with path `p` have `2 * p` (left) and `2 * p + 1`
(right). Subtrees grown in different tasks can therefore be merged just by sorting on `path`, and
the sort order alone determines the index of each node's children.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

from sievefold.arrays import take_unchecked, find_run_bounds

BINS = 64
# The deepest level whose paths fit in a signed 64-bit integer.
MAX_DEPTH = 62
# Sentinel `feature` values for nodes without a split. A LARGE node is also open, but is waiting for a histogram.
LEAF, OPEN, ABSENT, LARGE = -1, -2, -3, -4
# No bin exceeds this threshold, so it routes every row the same way.
NO_SPLIT = 255
# Class probabilities are fixed-point numbers, so that vote totals do not depend on summation order.
VOTE_SCALE = 1 << 30
# Rows are processed in slices of about this size so that their arrays stay in the CPU cache.
SLICE_ROWS = 1 << 15
# Bitmask traversal beats row-by-row traversal within these limits: minimum rows, maximum depth, maximum nodes per tile.
MASKED_ROWS = 1 << 13
MASKED_LEVELS = 16
MASKED_NODES = 128
# The number of 64-row words in a tile's bitmask, and the number of rows whose tiles are traversed together.
TILE_WORDS, DESCENDING_ROWS = 32, 1 << 18
# The number of bits in a row's sort key, and the maximum bins of a low-cardinality feature, whose bits come first.
ORDER_DIGITS, FEW_BINS = 32, 4
# If low-cardinality features need more bits than this (e.g. one-hot columns), the other features' top bits come first.
LEADING_DIGITS = 8
# Indices of the all-ones and all-zeros masks in every `RowSets`. Each equals the side it leaves empty (0 left, 1 right).
EVERYONE, NOBODY = 0, 1
SIDES = np.arange(2)

TREE_NODE = np.dtype(
    [
        ("path", "u8"),
        ("feature", "i2"),
        ("cut", "u1"),
        ("depth", "u1"),
        ("rows", "i8"),
        ("share", "i4"),
        ("gain", "f4"),
    ]
)


class Binning(NamedTuple):
    """Per-feature imputation values and the upper edges of all bins but the last.

    Trees only compare values, so binning the imputed values gives the same trees as scaling first.
    """

    fill: np.ndarray
    edges: Sequence[np.ndarray]

    def apply(self, raw: np.ndarray) -> np.ndarray:
        """Impute missing values in a raw feature matrix and return its bin indices."""
        imputed = np.where(np.isnan(raw), self.fill, raw)
        bins = np.empty(raw.shape, np.uint8)
        for feature_idx, edges in enumerate(self.edges):
            bins[:, feature_idx] = np.searchsorted(edges, imputed[:, feature_idx])
        return bins

    def subset(self, feature_indices: np.ndarray) -> "Binning":
        """Return the binning for the features at the given indices."""
        return Binning(
            self.fill[feature_indices],
            [self.edges[feature_idx] for feature_idx in feature_indices],
        )


class PruningSpec(NamedTuple):
    """A sub-forest of a larger forest: its first trees, pruned by maximum depth and minimum split size."""

    trees: int
    max_depth: int
    min_split: int

    def stops_at(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that the pruned forest does not split."""
        return (nodes["depth"] >= self.max_depth) | (nodes["rows"] < self.min_split)


def bins_column(held_out: int | None) -> str:
    """Return the name of the bins column for the training set that excludes fold `held_out`."""
    return "bins" if held_out is None else f"bins_without_{held_out}"


def compute_bin_edges(quantiles: Sequence[float], fill: float) -> np.ndarray:
    """Compute bin edges from quantiles. The fill value and each repeated quantile get their own bin."""
    values, counts = np.unique([*quantiles, fill, fill], return_counts=True)
    return np.union1d(values, np.nextafter(values[counts > 1], -np.inf))


def pack_splits(left_child: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    """Pack each node's left child and threshold so that adding a bin above the threshold carries into the child index."""
    return (left_child << 8) + (NO_SPLIT - threshold)


def step(
    node: np.ndarray,
    offsets: np.ndarray,
    bins: np.ndarray,
    split_features: np.ndarray,
    packed_splits: np.ndarray,
) -> np.ndarray:
    """Move rows down one level. `offsets` holds each row's start index in the flattened `bins`."""
    flat_idx = take_unchecked(split_features, node)
    flat_idx += offsets
    child = take_unchecked(packed_splits, node)
    child += take_unchecked(bins, flat_idx)
    child >>= 8
    return child


class TreeBatch:
    """Complete trees, each sorted by `path`, concatenated for vectorized traversal."""

    def __init__(self, nodes: np.ndarray) -> None:
        self.nodes = nodes
        self.depth = int(nodes["depth"].max())
        is_root = nodes["path"] == 1
        self._splits = nodes["feature"] >= 0
        self.roots = np.flatnonzero(is_root)
        first_child = np.cumsum(is_root + 2 * self._splits) - 2
        self._places = np.arange(len(nodes))
        self._left = np.where(self._splits, first_child, self._places)
        self._feature = np.maximum(nodes["feature"], 0).astype(np.intp)
        self._switch = pack_splits(
            self._left, np.where(self._splits, nodes["cut"], NO_SPLIT)
        )
        self._test = self._feature * BINS + np.where(
            self._splits, nodes["cut"], BINS - 1
        )

    def walk(
        self, bins: np.ndarray, offsets: np.ndarray, start: np.ndarray, level: int = 0
    ) -> np.ndarray:
        """Return the leaf each row reaches from its `start` node at depth `level`. `offsets` and `start` broadcast."""
        node = np.broadcast_to(start, np.broadcast_shapes(start.shape, offsets.shape))
        for _ in range(level, self.depth):
            node = step(node, offsets, bins, self._feature, self._switch)
        return node

    def leaves(self, slices: Sequence["RowSets"]) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield consecutive row spans, each with a (trees, rows) matrix of leaf indices."""
        for rows in slices:
            if len(rows.bins) < MASKED_ROWS:
                yield rows.span, self.walk(
                    rows.bins, _row_offsets(rows.bins), self.roots[:, None]
                )
                continue
            traversals = [self._descend(rows, root) for root in self.roots]
            for start in range(0, len(rows.bins), SLICE_ROWS):
                bins = rows.bins[start : start + SLICE_ROWS]
                first_row = rows.span.start + start
                leaves = np.empty((len(traversals), len(bins)), np.intp)
                for tree_leaves, (frontier, frontier_idx, level) in zip(
                    leaves, traversals, strict=True
                ):
                    frontier.take(
                        frontier_idx[start : start + len(bins)],
                        out=tree_leaves,
                        mode="wrap",
                    )
                    if level < self.depth:
                        tree_leaves[:] = self.walk(
                            bins, _row_offsets(bins), tree_leaves, level
                        )
                yield slice(first_row, first_row + len(bins)), leaves

    def members(
        self, rows: "RowSets", roots: np.ndarray, is_target: np.ndarray
    ) -> Iterator["Members"]:
        """Yield the rows that reach the target nodes under `roots`. Other rows are never processed individually."""

        def to_members(
            node_idx: np.ndarray, tile: np.ndarray, masks: np.ndarray
        ) -> Members:
            nonzero_words = np.flatnonzero(masks != 0)
            mask_idx = nonzero_words // rows.words
            word_offsets = (
                tile - np.arange(len(tile))
            ) * rows.words + rows.span.start // 64
            return Members(
                take_unchecked(node_idx, mask_idx),
                take_unchecked(word_offsets, mask_idx) + nonzero_words,
                take_unchecked(masks, nonzero_words),
            )

        for root in roots[is_target[roots]]:
            yield to_members(
                np.full(rows.tiles, root), np.arange(rows.tiles), rows.present
            )
        for tile, node_idx, child_masks in self._divided(rows, roots):
            children = take_unchecked(self._left, node_idx) + SIDES[:, None]
            if len(selected := np.flatnonzero(take_unchecked(is_target, children))):
                masks = child_masks.reshape(-1, rows.words).take(selected, axis=0)
                yield to_members(
                    take_unchecked(children, selected),
                    take_unchecked(tile, selected % len(tile)),
                    masks,
                )

    def _descend(
        self, rows: "RowSets", root: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Traverse one tree with bitmasks; return the frontier, each row's index into it, and the level to resume `walk` at.

        A row's left/right decisions form the bits of its index. Traversal stops at a level with too many nodes.
        """
        branch_masks = np.zeros(
            (min(self.depth, MASKED_LEVELS), rows.tiles, rows.words), np.uint64
        )
        frontier = np.array([root])
        level, resume_level = 0, self.depth
        for level, (tile, node_idx, child_masks) in enumerate(
            self._divided(rows, frontier), start=1
        ):
            run_starts = find_run_bounds(tile)[:-1]
            branch_masks[level - 1, tile[run_starts]] = np.bitwise_or.reduceat(
                child_masks[1], run_starts
            )
            frontier = (
                self._left[frontier, None] + self._splits[frontier, None] * SIDES
            ).ravel()
            if level == MASKED_LEVELS or len(node_idx) > MASKED_NODES * rows.tiles:
                resume_level = level
                break
        return (
            frontier,
            _pack_masks(branch_masks[:level].reshape(level, rows.tiles * rows.words)),
            resume_level,
        )

    def _divided(
        self, rows: "RowSets", roots: np.ndarray, probed_feature: int = -1
    ) -> Iterator["Level"]:
        """Yield the internal nodes level by level, skipping those that a tile's bin ranges make unreachable.

        Each node partitions its row mask, 64 rows per operation. A node that splits on `probed_feature` keeps
        all rows in its left mask, which both children then inherit.
        """
        roots = roots[self._splits[roots]]
        node_idx = roots.repeat(rows.tiles)
        tile = np.tile(np.arange(rows.tiles), len(roots))
        parent_masks, source_idx = rows.present, tile
        while len(node_idx):
            empty_side = mask_idx = take_unchecked(
                rows.mask_of,
                tile * rows.mask_of.shape[1] + take_unchecked(self._test, node_idx),
            )
            if probed_feature >= 0:
                is_probed = take_unchecked(self._feature, node_idx) == probed_feature
                mask_idx, empty_side = np.where(is_probed, NOBODY, mask_idx), np.where(
                    is_probed, -1, mask_idx
                )
            child_masks = np.empty((2, len(node_idx), rows.words), np.uint64)
            left = parent_masks.take(
                source_idx, axis=0, out=child_masks[0], mode="wrap"
            )
            right = rows.above.take(mask_idx, axis=0, out=child_masks[1], mode="wrap")
            right &= left
            left ^= right
            yield Level(tile, node_idx, child_masks)
            first_child = take_unchecked(self._left, node_idx)
            should_visit = np.empty((len(node_idx), 2), bool)
            for side in range(2):
                np.logical_and(
                    take_unchecked(self._splits[side:], first_child),
                    empty_side != side,
                    out=should_visit[:, side],
                )
            visit_indices = np.flatnonzero(should_visit)
            parent = visit_indices >> 1
            side = visit_indices & 1
            source_idx = parent + len(node_idx) * (
                side * ~is_probed[parent] if probed_feature >= 0 else side
            )
            parent_masks = child_masks.reshape(-1, rows.words)
            tile = take_unchecked(tile, parent)
            node_idx = take_unchecked(first_child, parent) + side

    def shares(self, pruning: PruningSpec) -> np.ndarray:
        """Return, for each node, the fixed-point class 1 probability of the leaf that replaces it after pruning."""
        probabilities = self.nodes["share"].astype(np.int64)
        pruned_indices = np.flatnonzero(self._splits & pruning.stops_at(self.nodes))
        if not len(pruned_indices):
            return probabilities
        replacement_idx = np.arange(len(probabilities))
        replacement_idx[self._left[pruned_indices]] = replacement_idx[
            self._left[pruned_indices] + 1
        ] = pruned_indices
        for _ in range(self.depth.bit_length()):
            replacement_idx = replacement_idx.take(replacement_idx)
        return probabilities.take(replacement_idx)

    def probed_votes(
        self,
        pruning: PruningSpec,
        slices: Sequence["RowSets"],
        feature: int,
        probe_bins: np.ndarray,
    ) -> np.ndarray:
        """Sum the votes over all trees and rows with `feature` fixed to each of `probe_bins` (partial dependence).

        Rows follow both branches at nodes that split on the feature. Each leaf then has a row count
        for the bin range that leads to it, so a single traversal covers all probes.
        """
        right_counts = np.zeros(len(self.nodes), np.int64)
        for rows in slices:
            for _, node_idx, (_, right) in self._divided(rows, self.roots, feature):
                np.add.at(
                    right_counts,
                    node_idx,
                    np.bitwise_count(right)
                    .sum(axis=1, dtype=np.uint16)
                    .astype(np.int64),
                )
        probabilities = self.shares(pruning)
        vote_deltas = np.zeros(BINS + 1)
        node_idx = self.roots
        row_counts = np.full(len(self.roots), sum(len(rows.bins) for rows in slices))
        low = np.zeros(len(node_idx), np.intp)
        high = np.full(len(node_idx), BINS)
        while len(node_idx):
            is_internal = self._splits[node_idx]
            votes = probabilities[node_idx] * row_counts * ~is_internal
            vote_deltas += np.bincount(low, votes, BINS + 1) - np.bincount(
                high, votes, BINS + 1
            )
            node_idx = node_idx[is_internal]
            row_counts = row_counts[is_internal]
            low = low[is_internal]
            high = high[is_internal]
            is_probed = self._feature[node_idx] == feature
            first_right_bin = self.nodes["cut"][node_idx] + 1
            row_counts = np.concatenate(
                [
                    row_counts - right_counts[node_idx],
                    np.where(is_probed, row_counts, right_counts[node_idx]),
                ]
            )
            low = np.concatenate([low, np.where(is_probed, first_right_bin, low)])
            high = np.concatenate([np.where(is_probed, first_right_bin, high), high])
            node_idx = np.concatenate([self._left[node_idx], self._left[node_idx] + 1])
        return np.cumsum(vote_deltas)[probe_bins]


class Level(NamedTuple):
    """The (tile, node index) pairs split at one tree level, with their left and right row masks in `sides`."""

    tile: np.ndarray
    place: np.ndarray
    sides: np.ndarray


class Members(NamedTuple):
    """Node membership bitmasks: of the 64 block rows starting at `64 * word`, those in `mask` reach node index `place`."""

    place: np.ndarray
    word: np.ndarray
    mask: np.ndarray


class RowSets:
    """A tiled bitmap index over a `span` of binned rows.

    `present[tile]` masks the rows in a tile, and `above[mask_of[tile, feature * BINS + bin]]` those in a higher bin.
    """

    def __init__(self, bins: np.ndarray, span: slice) -> None:
        self.bins, self.span = bins[span], span
        self.words = min(TILE_WORDS, -(-len(self.bins) // 64))
        self.tiles = -(-len(self.bins) // (64 * self.words))

    @cached_property
    def present(self) -> np.ndarray:
        flags = np.zeros((self.tiles, 64 * self.words), bool)
        flags.ravel()[: len(self.bins)] = True
        return np.packbits(flags, axis=1).view(np.uint64)

    @cached_property
    def mask_of(self) -> np.ndarray:
        min_bin, max_bin = np.array(
            [(column.min(axis=1), column.max(axis=1)) for column in self._columns()]
        ).swapaxes(0, 1)
        has_left = min_bin.T[..., None] <= np.arange(BINS)
        has_right = max_bin.T[..., None] > np.arange(BINS)
        mask_indices = np.where(has_right, EVERYONE, NOBODY)
        splits_tile = has_left & has_right
        mask_indices[splits_tile] = (
            NOBODY + 1 + np.arange(np.count_nonzero(splits_tile))
        )
        return np.ascontiguousarray(mask_indices.reshape(self.tiles, -1))

    @cached_property
    def above(self) -> np.ndarray:
        masks = np.zeros((self.mask_of.max() + 1, 8 * self.words), np.uint8)
        masks[EVERYONE] = 0xFF
        by_feature = self.mask_of.reshape(self.tiles, -1, BINS).swapaxes(0, 1)
        for column, mask_indices in zip(self._columns(), by_feature, strict=True):
            for threshold in np.flatnonzero(
                (mask_indices > NOBODY).any(axis=0)
            ).tolist():
                splits_tile = mask_indices[:, threshold] > NOBODY
                masks[mask_indices[splits_tile, threshold]] = np.packbits(
                    column > threshold, axis=1
                )[splits_tile]
        return masks.view(np.uint64)

    def _columns(self) -> Iterator[np.ndarray]:
        """Yield each feature's bins as a (tiles, rows) matrix, padding the last tile with the last row."""
        padding = 64 * self.words * self.tiles - len(self.bins)
        return (
            np.pad(column, (0, padding), "edge").reshape(self.tiles, -1)
            for column in self.bins.T
        )


class Curve(NamedTuple):
    """A space-filling curve that clusters rows with similar bins, so that each tile reaches few nodes.

    Low-cardinality features come first. The bits of the others are interleaved, each bisecting the rows.
    Successive halves are traversed in opposite directions, as in a Gray code, to keep the curve continuous.
    `flips` holds the XOR mask applied to a row's position, indexed by feature and bin.
    """

    flips: dict[int, np.ndarray]

    @classmethod
    def through(cls, bins: np.ndarray) -> "Curve":
        """Fit a curve to these rows. It can also assign positions to unseen rows."""
        key_bits = []
        for feature_idx, column in enumerate(bins.T):
            counts = np.bincount(column, minlength=BINS)
            cardinality = int(np.count_nonzero(counts))
            is_low_cardinality = cardinality <= FEW_BINS
            rank = np.cumsum(counts > 0) - 1
            if not is_low_cardinality:
                # Ranks track the empirical CDF as closely as possible while remaining distinct per bin.
                quantile_rank = (
                    BINS * (2 * np.cumsum(counts) - counts) // (2 * len(bins))
                )
                rank += np.maximum.accumulate(quantile_rank - rank).clip(
                    0, BINS - cardinality
                )
            top_bit = (
                (cardinality if is_low_cardinality else BINS) - 1
            ).bit_length() - 1
            for bit_idx in range((cardinality - 1).bit_length()):
                key_bits.append(
                    (
                        -1 if is_low_cardinality else bit_idx,
                        cardinality,
                        feature_idx,
                        bit_idx,
                        (rank ^ (rank >> 1)) >> (top_bit - bit_idx) & 1,
                    )
                )
        if sum(priority < 0 for priority, *_ in key_bits) > LEADING_DIGITS:
            key_bits = [
                (1 if priority < 0 else priority, *rest) for priority, *rest in key_bits
            ]
        xor_masks = {}
        for key_bit_idx, (_, _, feature_idx, _, bit_values) in enumerate(
            sorted(key_bits)[:ORDER_DIGITS]
        ):
            xor_masks[feature_idx] = xor_masks.get(feature_idx, 0) ^ bit_values * (
                (1 << (ORDER_DIGITS - key_bit_idx)) - 1
            )
        return cls(
            {
                feature_idx: xor_mask.astype(np.uint32)
                for feature_idx, xor_mask in xor_masks.items()
            }
        )

    def positions(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's position along the curve."""
        position = np.zeros(len(bins), np.uint32)
        for feature_idx, xor_mask in self.flips.items():
            position ^= xor_mask.take(bins[:, feature_idx])
        return position


def locality_sort_order(bins: np.ndarray) -> np.ndarray:
    """Return indices that sort the rows along a fitted `Curve`, or the original order if there are too few to benefit."""
    if len(bins) < MASKED_ROWS:
        return np.arange(len(bins))
    return np.argsort(Curve.through(bins).positions(bins))


def slice_rows(bins: np.ndarray, limit: int = DESCENDING_ROWS) -> list[RowSets]:
    """Split the rows into even, non-empty slices of at most `limit` rows, rounded up to whole 64-row words."""
    num_rows = len(bins)
    num_slices = -(-len(bins) // limit)
    slice_size = 64 * -(-num_rows // (64 * num_slices)) if num_rows else 1
    return [
        RowSets(bins, slice(start, min(start + slice_size, num_rows)))
        for start in range(0, num_rows, slice_size)
    ]


def _row_offsets(bins: np.ndarray) -> np.ndarray:
    """Return each row's start index in the flattened bins."""
    return np.arange(0, bins.size, bins.shape[1])


def _pack_masks(masks: np.ndarray) -> np.ndarray:
    """Pack up to 16 masks into one integer per row, whose bits indicate which masks contain the row."""
    low_byte = np.zeros(64 * masks.shape[1], np.uint8)
    for bits in np.unpackbits(masks[-8:].view(np.uint8), axis=1):
        low_byte += low_byte
        low_byte += bits
    return (
        low_byte
        if len(masks) <= 8
        else (_pack_masks(masks[:-8]).astype(np.uint16) << 8) | low_byte
    )
