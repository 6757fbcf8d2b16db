"""The arithmetic that tasks run on large blocks, on rows that are made up for the tests."""

import numpy as np
import pytest

from sievefold.models.forest import crowns, splitting, trees, voting
from sievefold.models.forest.bundles import Bundles
from sievefold.models.forest.splitting import (
    BinnedRows,
    ForestSpec,
    to_tree_nodes,
    bootstrap_spans,
    grow_subtrees,
    histogram,
    create_root_nodes,
    bootstrap_counts,
    tree_keys,
)
from sievefold.models.forest.trees import (
    LARGE,
    TreeBatch,
    PruningSpec,
    locality_sort_order,
    slice_rows,
)

ROWS, TREES = 70_001, 2


@pytest.fixture(scope="module")
def rows() -> BinnedRows:
    random = np.random.default_rng(5)
    bins = random.integers(0, [64, 2, 30, 1, 4], (ROWS, 5), np.uint8)
    labels = bins[:, 0] / 32 + 2 * bins[:, 1] - 2 > random.logistic(size=ROWS)
    return BinnedRows(
        random.integers(0, 1 << 64, ROWS, np.uint64), labels.astype(np.uint8), bins
    )


def make_growth_config(depth: int) -> ForestSpec:
    limits = np.full(TREES, depth), np.full(TREES, 2)
    return ForestSpec(
        None, np.arange(5), None, 2, 1, (1.0, 1.0), tree_keys(1, TREES), *limits
    )


def grow_test_forest(rows: BinnedRows, growth: ForestSpec) -> list[np.ndarray]:
    forest = [
        grow_subtrees(create_root_nodes([tree]), rows, [range(ROWS)], growth)
        for tree in range(TREES)
    ]
    return [nodes[np.argsort(nodes["path"])] for nodes in forest]


def predict_leaf_values(nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    return nodes["share"][
        TreeBatch(nodes).walk(bins, np.arange(len(bins)) * bins.shape[1], np.array([0]))
    ].astype(int)


@pytest.mark.parametrize("depth", [1, 9, 30])
def test_masks_give_the_votes_of_a_walk_and_replace_it_in_shallow_trees(
    rows, monkeypatch, depth
):
    growth = make_growth_config(depth)
    forest = [to_tree_nodes(nodes, growth) for nodes in grow_test_forest(rows, growth)]
    shares = np.array([predict_leaf_values(nodes, rows.bins) for nodes in forest])
    left_out = bootstrap_counts(rows.keys, growth.tree_keys[:, None]) == 0
    monkeypatch.setattr(voting, "read_trees", lambda *_, **__: enumerate(forest))
    if depth < 10:
        monkeypatch.delattr(trees, "step")
    (votes,) = voting._count_votes(
        "", rows.bins, [PruningSpec(TREES, depth, 2)], (rows.keys, growth.tree_keys)
    )
    assert np.array_equal(votes, np.sum([shares, shares * left_out, left_out], axis=1))


@pytest.mark.parametrize(("level", "every"), [(0, 1), (3, 1), (3, 8), (9, 2)])
def test_histograms_of_sorted_slices_equal_those_of_a_walk(
    rows, monkeypatch, level, every
):
    growth = make_growth_config(10)
    nodes = grow_test_forest(rows, growth)[0]
    nodes = nodes[nodes["depth"] <= level]
    last = np.flatnonzero(nodes["depth"] == level)
    nodes["feature"][last] = trees.LEAF
    nodes["feature"][last[::every]] = LARGE

    def counted(block: BinnedRows) -> list:
        found = crowns._compute_histograms(
            block, slice_rows(block.bins), np.array([0]), TreeBatch(nodes), growth
        )
        return [histograms.as_batch(0) for histograms in found]

    with monkeypatch.context() as walking:
        walking.setattr(crowns, "MASKED_ROWS", ROWS + 1)
        expected = counted(rows)
    monkeypatch.delattr(trees, "step")
    assert (
        counted(
            BinnedRows(*(values[locality_sort_order(rows.bins)] for values in rows))
        )
        == expected
    )


@pytest.mark.parametrize(("depth", "stays"), [(10, True), (25, False)])
def test_small_nodes_of_shallow_trees_ship_no_rows(depth, stays):
    node = create_root_nodes([0])
    node["feature"], node["depth"], node["counts"] = trees.OPEN, 6, 50
    assert (
        crowns.NodeSizeThresholds(16, 1 << 22, 15_000_000).is_large(
            node, make_growth_config(depth)
        )
        == stays
    )


@pytest.mark.parametrize("feature", [0, 1, 3])
def test_probing_sorted_slices_equals_walking_every_varied_row(rows, feature):
    growth = make_growth_config(9)
    probes = np.array([0, 1, 31, 63])
    forest = [to_tree_nodes(nodes, growth) for nodes in grow_test_forest(rows, growth)]
    varied = [
        np.where(np.arange(5) == feature, probe, rows.bins).astype(np.uint8)
        for probe in probes
    ]
    expected = [
        sum(predict_leaf_values(nodes, bins).sum() for nodes in forest)
        for bins in varied
    ]
    slices = slice_rows(rows.bins[locality_sort_order(rows.bins)], 5_000)
    votes = TreeBatch(np.concatenate(forest)).probed_votes(
        PruningSpec(TREES, 9, 2), slices, feature, probes
    )
    assert votes.tolist() == expected


@pytest.mark.parametrize("size", [0, 1, ROWS])
def test_bundles_give_the_histograms_of_all_inputs_with_fewer_additions(rows, size):
    block = BinnedRows(*(values[:size] for values in rows))
    inputs = rows.bins.shape[1]
    samples = list(bootstrap_spans(block, tree_keys(1, TREES), [range(size)] * TREES))
    bundles = Bundles(block.bins, nodes=100)
    found = bundles.histogram(
        (sample._replace(offset=sample.offset // inputs) for sample in samples), TREES
    )
    expected = histogram(samples, block.bins, np.tile(np.arange(inputs), (TREES, 1)))
    assert all(np.array_equal(*pair) for pair in zip(found, expected, strict=True))
    assert len(bundles.codes) <= 3


@pytest.mark.parametrize("sifted_nodes", [0, crowns.SIFTED_NODES])
def test_subtraction_grows_the_same_trees_from_under_half_the_rows(
    rows, monkeypatch, sifted_nodes
):
    monkeypatch.setattr(crowns, "SIFTED_NODES", sifted_nodes)
    block = BinnedRows(*(values[locality_sort_order(rows.bins)] for values in rows))
    growth = make_growth_config(9)
    slices = slice_rows(block.bins, 30_000)
    bundles = Bundles(block.bins, nodes=1)
    nodes, inherited, counted = create_root_nodes(range(TREES)), [], []
    while (is_large := nodes["feature"] == LARGE).any():
        (found,) = crowns._compute_histograms(
            block, slices, np.arange(TREES), TreeBatch(nodes), growth, bundles
        )
        counted.append(found.counts[:, 0].sum())
        summed = crowns._sum_histograms(
            (part.as_batch(0) for part in [found, *inherited]), growth.node_cells
        )
        others, *inherited = crowns._split_large_nodes(
            *summed, growth, crowns.NodeSizeThresholds(1, branch_values=1)
        )
        nodes = np.concatenate(
            [nodes[~is_large], others.nodes, *(heirs.nodes for heirs in inherited)]
        )
        nodes = nodes[np.lexsort([nodes["path"], nodes["tree"]])]
    assert np.array_equal(
        to_tree_nodes(nodes, growth),
        to_tree_nodes(np.concatenate(grow_test_forest(rows, growth)), growth),
    )
    assert len(counted) == 9
    assert 2 * max(counted[1:]) <= counted[0]


def test_a_tile_of_alike_rows_meets_a_fraction_of_the_nodes(rows):
    grove = TreeBatch(grow_test_forest(rows, make_growth_config(10))[0])
    (part,) = slice_rows(rows.bins[locality_sort_order(rows.bins)])
    met = sum(len(level.place) for level in grove._divided(part, grove.roots))
    assert met / part.tiles < (grove.nodes["feature"] >= 0).sum() / 4


def test_only_the_rows_of_counted_nodes_are_hashed(rows, monkeypatch):
    growth = make_growth_config(3)
    nodes = grow_test_forest(rows, growth)[0]
    nodes["feature"][-1] = LARGE
    grove = TreeBatch(nodes)
    hashed = []
    is_drawn = splitting.is_drawn
    reached = grove.walk(rows.bins, np.arange(ROWS) * rows.bins.shape[1], grove.roots)
    monkeypatch.setattr(
        splitting,
        "is_drawn",
        lambda hashes: hashed.append(len(hashes)) or is_drawn(hashes),
    )
    (found,) = crowns._compute_histograms(
        rows, slice_rows(rows.bins), np.array([0]), grove, growth
    )
    assert sum(hashed) == (reached == len(nodes) - 1).sum() < ROWS / 2
    assert (
        found.counts[:, 0].sum() == growth.features_per_split * nodes["counts"][-1, 0]
    )


def append_binary_features(bins: np.ndarray) -> np.ndarray:
    return np.hstack(
        [bins, np.random.default_rng(6).integers(0, 2, (len(bins), 36), np.uint8)]
    )


def test_many_flags_do_not_scatter_rows_with_alike_numbers(rows):
    grove = TreeBatch(grow_test_forest(rows, make_growth_config(10))[0])
    bins = append_binary_features(rows.bins)

    def met(order: np.ndarray) -> int:
        (part,) = slice_rows(bins[order])
        return sum(len(level.place) for level in grove._divided(part, grove.roots))

    assert met(locality_sort_order(bins)) < met(np.arange(ROWS)) / 3


def test_bundles_of_many_flags_are_exact_and_cheaper_to_take_apart_than_to_fill(rows):
    block = rows._replace(bins=append_binary_features(rows.bins))
    nodes = 16
    samples = list(bootstrap_spans(block, tree_keys(1, TREES), [range(ROWS)] * TREES))
    inputs = block.bins.shape[1]
    bundles = Bundles(block.bins, nodes)
    found = bundles.histogram(
        (sample._replace(offset=sample.offset // inputs) for sample in samples), TREES
    )
    expected = histogram(samples, block.bins, np.tile(np.arange(inputs), (TREES, 1)))
    assert all(np.array_equal(*pair) for pair in zip(found, expected, strict=True))
    assert len(bundles._sources) < len(bundles.codes) * ROWS / nodes
