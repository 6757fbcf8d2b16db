"""Bootstrap sampling, class histograms and Gini splits, vectorized over many nodes.

Every random choice is derived from a hash of the tree and the row or node. A node therefore gets
the same split whether one task holds its rows or its histogram is aggregated across the cluster.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from sievefold.arrays import take_unchecked, find_run_bounds
from sievefold.models.forest.trees import (
    ABSENT,
    BINS,
    LARGE,
    LEAF,
    MAX_DEPTH,
    NO_SPLIT,
    OPEN,
    SLICE_ROWS,
    TREE_NODE,
    VOTE_SCALE,
    Binning,
    Members,
    bins_column,
    step,
    pack_splits,
)

# `counts` holds the number of distinct sampled rows, class 0 draws and class 1 draws. `region` is a
# hash of the split conditions leading to the node, and `drawn` counts the features found constant in it.
# `shipment` and `leads` control how an open node's rows are routed to the task that grows its subtree.
TRAINING_NODE = np.dtype(
    [
        ("path", "u8"),
        ("region", "u8"),
        ("shipment", "i8"),
        ("counts", "i8", (3,)),
        ("tree", "i4"),
        ("gain", "f4"),
        ("drawn", "i4"),
        ("feature", "i2"),
        ("cut", "u1"),
        ("depth", "u1"),
        ("leads", "u1"),
    ],
    align=True,
)

# The three counts are bit-packed into one integer, so one addition per row updates them all.
PACKED_COUNT_BITS = 21
MAX_PACKED_ROWS = 1 << (PACKED_COUNT_BITS - 1)
MAX_DRAWS = 9
# Packed counts for a sampled row, indexed by `2 * draws + label`.
PACKED_COUNTS = np.array(
    [
        (1 << 2 * PACKED_COUNT_BITS) + (draws << shift)
        for draws in range(MAX_DRAWS + 1)
        for shift in (PACKED_COUNT_BITS, 0)
    ]
)

# A row's bootstrap count follows Poisson(1) and is looked up by the top bits of a hash.
DRAW_BITS = 16
POISSON_CDF = np.cumsum(
    [math.exp(-1) / math.factorial(draws) for draws in range(MAX_DRAWS)]
)
DRAW_COUNT_LOOKUP = np.searchsorted(
    POISSON_CDF * (1 << DRAW_BITS), np.arange(1 << DRAW_BITS) + 0.5
).astype(np.uint8)
MIN_SAMPLED_HASH = np.uint64(int(DRAW_COUNT_LOOKUP.searchsorted(1)) << (64 - DRAW_BITS))
# Upper bound on rows times sampled features for a single histogram in a task.
BATCH_VALUES = 3 << 18
# Rows per leaf beyond which a larger block has no benefit, and the minimum block size that amortizes reading the trees.
ROWS_PER_LEAF, LEAST_BLOCK_ROWS = 1 << 12, 1 << 17
# Rows are sampled and counted in slices of this size so that intermediate arrays stay in the CPU cache.
SAMPLE_SLICE_ROWS = 3 << 13
# Histogram subtraction counts all features in the smaller sibling. It pays off up to this many, in total and per sampled feature.
SUBTRACTED_INPUTS, SUBTRACTED_PER_DRAW = 64, 9


@dataclass(frozen=True, eq=False)
class ForestSpec:
    """Training configuration for one forest. `tree_keys`, `max_depth` and `min_split` have one element per tree."""

    held_out: int | None
    columns: np.ndarray
    binning: Binning
    features_per_split: int
    min_leaf: int
    class_weights: tuple[float, float]
    tree_keys: np.ndarray
    max_depth: np.ndarray
    min_split: np.ndarray

    def bins(self, block: np.ndarray) -> np.ndarray:
        """Select this forest's features from a block of binned rows."""
        return block[bins_column(self.held_out)].take(self.columns, axis=1)

    def fitted_rows(self, block: np.ndarray) -> "BinnedRows":
        """Return this forest's training rows from a binned block, preserving their order."""
        bins = self.bins(block)
        train_indices = np.flatnonzero(block["fold"] != self.held_out)
        return BinnedRows(
            block["key"][train_indices],
            block["label"][train_indices].astype(np.uint8),
            bins.take(train_indices, axis=0),
        )

    @property
    def subtracts(self) -> bool:
        """Whether histograms cover all features, so a node's histogram can be computed as parent minus sibling."""
        return len(self.columns) <= min(
            SUBTRACTED_INPUTS, SUBTRACTED_PER_DRAW * self.features_per_split
        )

    @property
    def node_cells(self) -> int:
        """The number of cells in the histogram of a large node."""
        return BINS * (len(self.columns) if self.subtracts else self.features_per_split)

    @property
    def batch_rows(self) -> int:
        """The number of rows a task processes per batch, counting each row once per tree."""
        return math.ceil(BATCH_VALUES / self.features_per_split)


class BinnedRows(NamedTuple):
    """Training rows as contiguous arrays."""

    keys: np.ndarray
    labels: np.ndarray
    bins: np.ndarray


class BootstrapSample(NamedTuple):
    """Sampled rows, one entry per row and tree: offset into the flattened bins, node index and packed counts."""

    offset: np.ndarray
    node: np.ndarray
    tally: np.ndarray

    def moved_to(self, node: np.ndarray) -> Self:
        """Reassign the rows to the given nodes, dropping those with a negative node index."""
        active_indices = np.flatnonzero(node >= 0)
        if len(active_indices) == len(node):
            return self._replace(node=node)
        return type(self)(
            take_unchecked(self.offset, active_indices),
            take_unchecked(node, active_indices),
            take_unchecked(self.tally, active_indices),
        )


def max_rows_per_task(depth: int) -> int:
    """Return the maximum number of rows a task should hold at once for trees of this depth."""
    return min(MAX_PACKED_ROWS, max(LEAST_BLOCK_ROWS, ROWS_PER_LEAF << int(depth)))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with SplitMix64."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def tree_keys(seed: int, trees: int) -> np.ndarray:
    """Generate a random odd multiplier per tree. A smaller forest's keys are a prefix of a larger one's."""
    seed_hash = splitmix64(np.array([seed % (1 << 64)], np.uint64))
    return splitmix64(seed_hash + np.arange(trees, dtype=np.uint64)) | 1


def bootstrap_counts(row_keys: np.ndarray, per_tree_keys: np.ndarray) -> np.ndarray:
    """Return how many times each row appears in each tree's bootstrap sample. The arguments broadcast."""
    return take_unchecked(
        DRAW_COUNT_LOOKUP,
        ((row_keys * per_tree_keys) >> (64 - DRAW_BITS)).view(np.intp),
    )


def is_drawn(hashes: np.ndarray) -> np.ndarray:
    """Return whether `bootstrap_counts` is positive, given the products of the row and tree keys."""
    return hashes >= MIN_SAMPLED_HASH


def create_root_nodes(trees: Sequence[int]) -> np.ndarray:
    """Create an unsplit root node for each of the given trees."""
    roots = np.zeros(len(trees), TRAINING_NODE)
    roots["tree"], roots["path"], roots["feature"] = trees, 1, LARGE
    return roots


def sample_span(
    rows: BinnedRows, span: slice, key: np.uint64, row_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the span-relative indices and packed counts of the rows one tree samples, optionally filtered by `row_mask`."""
    hashes = rows.keys[span] * key
    sampled_indices = np.flatnonzero(
        is_drawn(hashes) if row_mask is None else is_drawn(hashes) & row_mask
    )
    return sampled_indices, _pack_counts(
        take_unchecked(hashes, sampled_indices),
        take_unchecked(rows.labels[span], sampled_indices),
    )


def sample_node_rows(
    rows: BinnedRows, members: Members, keys: np.ndarray, node_ids: np.ndarray
) -> Iterator[BootstrapSample]:
    """Yield the sampled rows among `members`, given the tree key and node ID at each node index.

    Only member rows are hashed. The returned offsets are row indices, not offsets into the flattened bins.
    """
    popcounts = np.bitwise_count(members.mask).astype(np.intp)
    # Unpacking a word takes about as much memory as processing eight of its rows.
    for start, stop in pairwise(
        find_run_bounds(np.cumsum(popcounts + 8) // SAMPLE_SLICE_ROWS).tolist()
    ):
        node_idx, word_idx, mask, sizes = (
            values[start:stop] for values in (*members, popcounts)
        )
        (row_idx,) = np.unpackbits(mask.view(np.uint8)).view(bool).nonzero()
        row_idx += (64 * (word_idx - np.arange(len(word_idx)))).repeat(sizes)
        run_starts = find_run_bounds(node_idx)[:-1]
        node_idx = take_unchecked(node_idx, run_starts)
        sizes = np.add.reduceat(sizes, run_starts)
        hashes = take_unchecked(rows.keys, row_idx)
        run_keys = take_unchecked(keys, node_idx)
        hashes *= (
            run_keys[0] if (run_keys == run_keys[0]).all() else run_keys.repeat(sizes)
        )
        (sampled_indices,) = is_drawn(hashes).nonzero()
        row_idx = take_unchecked(row_idx, sampled_indices)
        sizes = sampled_indices.searchsorted(sizes.cumsum())
        sizes[1:] -= sizes[:-1]
        yield BootstrapSample(
            row_idx,
            take_unchecked(node_ids, node_idx).repeat(sizes),
            _pack_counts(
                take_unchecked(hashes, sampled_indices),
                take_unchecked(rows.labels, row_idx),
            ),
        )


def bootstrap_spans(
    rows: BinnedRows, keys: np.ndarray, spans: Iterable[range]
) -> Iterator[BootstrapSample]:
    """Yield bootstrap samples in batches, sampling the i-th span into node i with the i-th tree key."""

    def concat_samples(samples: list[BootstrapSample]) -> BootstrapSample:
        return (
            BootstrapSample(*map(np.concatenate, zip(*samples, strict=True)))
            if len(samples) > 1
            else samples[0]
        )

    pending, rows_scanned = [], 0
    for node, (key, span) in enumerate(zip(keys, spans, strict=True)):
        for start in span[::SLICE_ROWS]:
            stop = min(start + SLICE_ROWS, span.stop)
            sampled_indices, packed_counts = sample_span(rows, slice(start, stop), key)
            pending.append(
                BootstrapSample(
                    (start + sampled_indices) * rows.bins.shape[1],
                    np.full(len(sampled_indices), node),
                    packed_counts,
                )
            )
            rows_scanned += stop - start
            if rows_scanned >= SLICE_ROWS:
                yield concat_samples(pending)
                pending, rows_scanned = [], 0
    if pending:
        yield concat_samples(pending)


def sample_features(nodes: np.ndarray, growth: ForestSpec) -> np.ndarray:
    """Return each node's candidate features: the next `features_per_split` in its own random permutation."""
    num_features = len(growth.columns)
    node_keys = splitmix64(growth.tree_keys[nodes["tree"]] * nodes["path"])
    permutations = np.argsort(
        splitmix64(node_keys[:, None] + np.arange(num_features, dtype=np.uint64)),
        axis=1,
    )
    slots = (
        nodes["drawn"][:, None] + np.arange(growth.features_per_split)
    ) % num_features
    return np.take_along_axis(permutations, slots, axis=1)


def histogram(
    samples: Iterable[BootstrapSample], bins: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a sparse histogram: non-empty cells, indexed by (node, sampled feature, bin), and their three counts.

    Rows in node -1 accumulate in padding cells at the end, which is cheaper than filtering them out.
    """
    num_nodes, slots = features.shape
    packed_totals = np.zeros((num_nodes + 1) * slots * BINS, np.int64)
    features_by_slot = np.ascontiguousarray(features.T)
    for sample in samples:
        # `add.at` is many times slower on an unpickled copy of a dtype than on NumPy's built-in instance.
        first_cell = sample.node * (slots * BINS)
        packed_counts = sample.tally.view(np.int64)
        for slot, slot_features in enumerate(features_by_slot):
            flat_idx = take_unchecked(slot_features, sample.node)
            flat_idx += sample.offset
            np.add.at(
                packed_totals[slot * BINS :],
                np.add(first_cell, take_unchecked(bins, flat_idx), out=flat_idx),
                packed_counts,
            )
    cells = np.flatnonzero(packed_totals[: num_nodes * slots * BINS] != 0)
    return cells, unpack_counts(take_unchecked(packed_totals, cells))


def unpack_counts(packed_counts: np.ndarray) -> np.ndarray:
    """Unpack summed packed counts into three rows: distinct rows, class 0 draws and class 1 draws."""
    return (
        packed_counts >> np.array([[2 * PACKED_COUNT_BITS], [PACKED_COUNT_BITS], [0]])
    ) & ((1 << PACKED_COUNT_BITS) - 1)


def split(
    nodes: np.ndarray,
    features: np.ndarray,
    cells: np.ndarray,
    counts: np.ndarray,
    growth: ForestSpec,
) -> tuple[np.ndarray, np.ndarray]:
    """Split open nodes using their `histogram`, and return the updated nodes with two children each.

    A leaf's children are `ABSENT`. A node whose sampled features were all constant is marked `ABSENT`
    and requeued as its own first child, to retry with the next features.
    """
    slots = features.shape[1]
    cells_per_slot = np.bincount(cells // BINS, minlength=len(nodes) * slots)
    prefix_sums = np.zeros((3, len(cells) + 1), np.int64)
    np.cumsum(counts, axis=1, out=prefix_sums[:, 1:])
    start_sums = prefix_sums.take(np.cumsum(cells_per_slot) - cells_per_slot, axis=1)
    end_sums = prefix_sums.take(np.cumsum(cells_per_slot), axis=1)
    totals = (end_sums - start_sums)[:, ::slots]
    best_idx, left_counts, gain = _find_best_splits(
        cells, prefix_sums[:, 1:], start_sums, end_sums, slots, growth
    )
    split_indices = cells[best_idx] // (slots * BINS)

    updated_nodes = nodes.copy()
    updated_nodes["counts"], updated_nodes["feature"], updated_nodes["cut"] = (
        totals.T,
        LEAF,
        NO_SPLIT,
    )
    updated_nodes["feature"][split_indices] = features.ravel()[cells[best_idx] // BINS]
    updated_nodes["cut"][split_indices] = (
        (cells[best_idx] + cells[best_idx + 1] - 1) // 2 % BINS
    )
    updated_nodes["gain"][split_indices] = gain

    children = np.zeros((len(nodes), 2), TRAINING_NODE)
    children["feature"] = ABSENT
    for side, side_counts in enumerate(
        [left_counts, totals[:, split_indices] - left_counts]
    ):
        children[split_indices, side] = _create_children(
            updated_nodes[split_indices], side, side_counts, growth
        )

    all_constant = (cells_per_slot.reshape(-1, slots) == 1).all(axis=1)
    retry_indices = np.flatnonzero(
        all_constant & (nodes["drawn"] + slots < len(growth.columns))
    )
    children[retry_indices, 0] = updated_nodes[retry_indices]
    children["feature"][retry_indices, 0] = OPEN
    children["drawn"][retry_indices, 0] += slots
    updated_nodes["feature"][retry_indices] = ABSENT
    return updated_nodes, children.ravel()


def split_dense_histograms(
    nodes: np.ndarray, histograms: np.ndarray, growth: ForestSpec
) -> tuple[np.ndarray, np.ndarray]:
    """Run `split` on dense histograms of all features, indexed by (count, node, cell). Retries run immediately."""
    updated_nodes = nodes.copy()
    children = np.zeros((len(nodes), 2), TRAINING_NODE)
    by_feature = histograms.reshape(3, -1, BINS)
    pending_indices = np.arange(len(nodes))
    while len(nodes):
        features = sample_features(nodes, growth)
        sampled_histograms = by_feature.take(
            pending_indices[:, None] * len(growth.columns) + features, axis=1
        )
        updated_nodes[pending_indices], new_children = split(
            nodes, features, *to_sparse_histograms(sampled_histograms), growth
        )
        children[pending_indices] = new_children.reshape(-1, 2)
        pending_indices = pending_indices[
            updated_nodes["feature"][pending_indices] == ABSENT
        ]
        nodes = children[pending_indices, 0]
    return updated_nodes, children


def to_sparse_histograms(histograms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert dense histograms, with the three counts on the first axis, to the sparse format of `histogram`."""
    cells = np.flatnonzero(histograms[0] != 0)
    return cells, histograms.reshape(3, -1).take(cells, axis=1)


def grow_subtrees(
    nodes: np.ndarray, rows: BinnedRows, spans: Iterable[range], growth: ForestSpec
) -> np.ndarray:
    """Fully grow open nodes that each have all their rows in one span, and return them with their descendants."""
    samples = list(bootstrap_spans(rows, growth.tree_keys[nodes["tree"]], spans))
    finished = []
    while len(nodes):
        features = sample_features(nodes, growth)
        updated_nodes, children = split(
            nodes, features, *histogram(samples, rows.bins, features), growth
        )
        is_open = children["feature"] == OPEN
        finished += [
            updated_nodes[updated_nodes["feature"] != ABSENT],
            children[children["feature"] == LEAF],
        ]
        nodes = children[is_open]
        samples = (
            _descend(samples, rows.bins, updated_nodes, is_open) if len(nodes) else []
        )
    return np.concatenate(finished)


def to_tree_nodes(nodes: np.ndarray, growth: ForestSpec) -> np.ndarray:
    """Convert finished training nodes to `TREE_NODE`s for scoring. A tree with no sampled rows predicts 0.5."""
    tree_nodes = np.empty(len(nodes), TREE_NODE)
    for name in ("path", "feature", "cut", "depth", "gain"):
        tree_nodes[name] = nodes[name]
    neg_weight, pos_weight = (nodes["counts"][:, 1:] * growth.class_weights).T
    probability = np.divide(
        pos_weight,
        neg_weight + pos_weight,
        out=np.full(len(nodes), 0.5),
        where=neg_weight + pos_weight > 0,
    )
    tree_nodes["share"] = np.rint(probability * VOTE_SCALE)
    tree_nodes["rows"] = nodes["counts"][:, 0]
    return tree_nodes


def _pack_counts(hashes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return packed counts for sampled rows. Overwrites `hashes`, the products of the row and tree keys."""
    hashes >>= 64 - DRAW_BITS
    return take_unchecked(
        PACKED_COUNTS,
        2 * take_unchecked(DRAW_COUNT_LOOKUP, hashes.view(np.intp)) + labels,
    )


def _descend(
    samples: Iterable[BootstrapSample],
    bins: np.ndarray,
    parents: np.ndarray,
    is_open: np.ndarray,
) -> list[BootstrapSample]:
    """Route rows from parent nodes to their children, dropping rows whose child is not open."""
    split_features = np.maximum(parents["feature"], 0).astype(np.intp)
    packed_splits = pack_splits(2 * np.arange(len(parents)), parents["cut"])
    child_ids = np.where(is_open, np.cumsum(is_open) - 1, -1)
    routed = (
        s.moved_to(
            take_unchecked(
                child_ids, step(s.node, s.offset, bins, split_features, packed_splits)
            )
        )
        for s in samples
    )
    return [sample for sample in routed if len(sample.node)]


def _find_best_splits(
    cells: np.ndarray,
    prefix_sums: np.ndarray,
    start_sums: np.ndarray,
    end_sums: np.ndarray,
    slots: int,
    growth: ForestSpec,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each splittable node, return the index of the last left cell, the left counts and the impurity decrease.

    `prefix_sums` accumulates the counts over all cells; `start_sums` and `end_sums` hold its values at
    both ends of each sampled feature's cells. Ties go to the first candidate split.
    """
    slot_idx = cells // BINS
    smaller_child_rows = np.minimum(
        prefix_sums[0] - take_unchecked(start_sums[0], slot_idx),
        take_unchecked(end_sums[0], slot_idx) - prefix_sums[0],
    )
    candidates = np.flatnonzero(smaller_child_rows >= growth.min_leaf)
    slot_idx = take_unchecked(slot_idx, candidates)
    weighted_counts = []
    for count_idx, weight in enumerate(growth.class_weights, start=1):
        cumulative = take_unchecked(prefix_sums[count_idx], candidates)
        weighted_counts += [
            weight * (cumulative - take_unchecked(start_sums[count_idx], slot_idx)),
            weight * (take_unchecked(end_sums[count_idx], slot_idx) - cumulative),
        ]
    left_neg, right_neg, left_pos, right_pos = weighted_counts
    left_total = left_neg + left_pos
    right_total = right_neg + right_pos
    gain = (left_pos * right_neg - left_neg * right_pos) ** 2 / (
        left_total * right_total * (left_total + right_total)
    )

    node_bounds = find_run_bounds(slot_idx // slots)
    max_gain = np.maximum.reduceat(gain, node_bounds[:-1])
    best_candidates = np.flatnonzero(gain == max_gain.repeat(np.diff(node_bounds)))
    best_candidates = best_candidates[
        find_run_bounds(slot_idx[best_candidates] // slots)[:-1]
    ]
    best_idx = candidates[best_candidates]
    return (
        best_idx,
        prefix_sums[:, best_idx] - start_sums[:, slot_idx[best_candidates]],
        2 * max_gain,
    )


def _create_children(
    parents: np.ndarray, side: int, counts: np.ndarray, growth: ForestSpec
) -> np.ndarray:
    children = np.zeros(len(parents), TRAINING_NODE)
    tree = parents["tree"]
    depth = parents["depth"] + 1
    if (depth > MAX_DEPTH).any():
        raise ValueError(f"a tree still splits at depth {MAX_DEPTH}; set max_depth")
    encoded_split = (parents["feature"].astype(np.uint64) << 9) + (
        parents["cut"].astype(np.uint64) << 1
    )
    children["tree"], children["depth"], children["counts"] = tree, depth, counts.T
    children["path"] = 2 * parents["path"] + side
    children["region"] = splitmix64(parents["region"] + encoded_split + side)
    num_rows, neg_count, pos_count = counts
    has_enough_rows = num_rows >= np.maximum(
        growth.min_split[tree], 2 * growth.min_leaf
    )
    can_split = (
        (depth < growth.max_depth[tree])
        & has_enough_rows
        & (neg_count > 0)
        & (pos_count > 0)
    )
    children["feature"] = np.where(can_split, OPEN, LEAF)
    return children
