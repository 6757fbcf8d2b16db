import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from sievefold.dataset import Dataset
from sievefold.models.base import SPLITS, Model
from sievefold.models.blocks import Blocks
from sievefold.models.forest import (
    RandomForest,
    binning,
    branches,
    crowns,
    growing,
    learner,
    splitting,
    voting,
)
from sievefold.models.forest.binning import build_binned_blocks, fit_split_binning
from sievefold.models.forest.growing import train_forests
from sievefold.models.forest.learner import build_forest_spec
from sievefold.models.forest.splitting import (
    sample_features,
    create_root_nodes,
    split,
    bootstrap_counts,
    tree_keys,
)
from sievefold.models.forest.storage import read_trees
from sievefold.models.forest.trees import (
    BINS,
    MAX_DEPTH,
    OPEN,
    VOTE_SCALE,
    Binning,
    PruningSpec,
    compute_bin_edges,
)
from sievefold.models.persistence import load_model, save_model
from sievefold.models.training import TrainingSet
from sievefold.session import get_shared_folder
from sievefold.sources.folders import list_folder
from tests.helpers import assert_rows, get_query_plan


@pytest.fixture(scope="module")
def training(planted):
    with TrainingSet.in_folds(planted, folds=3) as training_set:
        yield training_set


def load_trees(folder: str) -> list[np.ndarray]:
    trees = dict(read_trees(folder))
    return [trees[tree_id] for tree_id in range(len(trees))]


def assert_same_trees(folder: str, other_folder: str) -> None:
    assert all(
        np.array_equal(*pair)
        for pair in zip(load_trees(folder), load_trees(other_folder), strict=True)
    )


def record_calls(monkeypatch, module, name: str) -> list[tuple]:
    """Spy on a function and return a list that collects the arguments of each subsequent call."""
    calls, original = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


def collect_binned_rows(training, model):
    """Collect the keys, labels, folds and bins of all rows, bypassing the cache."""
    raw_features = model.trial.preparation.raw_vector()
    rows = training.dataset.rows.select(
        F.xxhash64("id"), "label", training.fold, raw_features
    ).collect()
    keys, labels, folds = np.array([row[:3] for row in rows]).T
    return (
        keys.astype(np.uint64),
        labels,
        folds,
        model.growth.binning.apply(np.array([r[3] for r in rows], float)),
    )


def get_leaf_probabilities(tree: np.ndarray, bins: np.ndarray) -> list[float]:
    nodes = {int(node["path"]): node for node in tree}
    probabilities = []
    for row in bins:
        path = 1
        while nodes[path]["feature"] >= 0:
            path = 2 * path + int(row[nodes[path]["feature"]] > nodes[path]["cut"])
        probabilities.append(nodes[path]["share"] / VOTE_SCALE)
    return probabilities


def weighted_gini_impurity(weights: np.ndarray, labels: np.ndarray) -> float:
    positive_rate = weights @ labels / weights.sum()
    return weights.sum() * 2 * positive_rate * (1 - positive_rate)


def brute_force_split_gains(
    bins, labels, weights, features, min_leaf
) -> dict[tuple[int, int], float]:
    gains = {}
    for feature in features:
        for threshold in range(BINS):
            left = bins[:, feature] <= threshold
            if min(left.sum(), (~left).sum()) >= min_leaf:
                child_impurity = weighted_gini_impurity(
                    weights[left], labels[left]
                ) + weighted_gini_impurity(weights[~left], labels[~left])
                gains[feature, threshold] = (
                    weighted_gini_impurity(weights, labels) - child_impurity
                )
    return gains


def find_first_nonconstant_feature_sample(
    spec, tree_id: int, path: int, bins: np.ndarray
) -> list[int]:
    node = create_root_nodes([tree_id])
    node["path"] = path
    for node["drawn"] in range(0, bins.shape[1], spec.features_per_split):
        (features,) = sample_features(node, spec)
        if np.ptp(bins[:, features], axis=0).any():
            return features.tolist()
    return []


@pytest.mark.parametrize(
    "forest",
    [
        RandomForest(n_estimators=3, max_depth=6),
        RandomForest(
            n_estimators=2,
            max_depth=None,
            min_samples_leaf=1,
            min_samples_split=2,
            max_features=1,
        ),
        RandomForest(
            2,
            7,
            min_samples_leaf=5,
            min_samples_split=30,
            max_features="all",
            class_weight="balanced",
        ),
    ],
)
def test_every_node_matches_exhaustive_split_search(training, forest):
    (model,) = forest.fit_many(training, [forest.trial(training, held_out=2)])
    keys, labels, folds, bins = collect_binned_rows(training, model)
    class_counts = np.bincount(labels[folds != 2])
    class_weights = (
        class_counts.sum() / (2 * class_counts) if forest.class_weight else np.ones(2)
    )
    for tree_id, tree in enumerate(load_trees(model.folder)):
        weights = (
            bootstrap_counts(keys, model.growth.tree_keys[tree_id])
            * (folds != 2)
            * class_weights[labels]
        )
        rows_by_path = {1: np.flatnonzero(weights)}
        for node in tree:
            path = int(node["path"])
            rows = rows_by_path.pop(path)
            positive_rate = np.average(labels[rows], weights=weights[rows])
            assert (node["rows"], node["share"] / VOTE_SCALE) == (
                len(rows),
                pytest.approx(positive_rate),
            )
            can_split = (
                path.bit_length() <= (forest.max_depth or math.inf)
                and len(rows) >= forest.min_samples_split
                and len(set(labels[rows])) == 2
            )
            features = (
                find_first_nonconstant_feature_sample(
                    model.growth, tree_id, path, bins[rows]
                )
                if can_split
                else []
            )
            gains = brute_force_split_gains(
                bins[rows],
                labels[rows],
                weights[rows],
                features,
                forest.min_samples_leaf,
            )
            assert (node["feature"] >= 0) == bool(gains)
            if gains:
                assert gains[node["feature"], node["cut"]] == pytest.approx(
                    max(gains.values())
                )
                assert node["gain"] == pytest.approx(max(gains.values()), abs=1e-4)
                goes_right = bins[rows, node["feature"]] > node["cut"]
                rows_by_path |= {
                    2 * path: rows[~goes_right],
                    2 * path + 1: rows[goes_right],
                }
        assert not rows_by_path


@pytest.mark.parametrize("branch_values", [1, 600])
def test_trees_are_independent_of_partitioning_and_local_split_threshold(
    planted, training, request, branch_values
):
    forest = RandomForest(n_estimators=6, max_depth=5)
    spec = build_forest_spec(training, [forest.trial(training, held_out=1)])
    (baseline_folder,) = train_forests(build_binned_blocks(training, [1]), [spec])
    request.getfixturevalue("many_partitions")
    request.getfixturevalue("monkeypatch").setattr(crowns, "CELLS_AT_ONCE", 2_000)
    with TrainingSet.in_folds(
        planted.with_rows(planted.rows.repartition(5)), folds=3
    ) as repartitioned:
        (distributed_folder,) = train_forests(
            build_binned_blocks(repartitioned, [1]), [spec], branch_values
        )
        assert (
            build_binned_blocks(repartitioned, [1]).partitions
            > build_binned_blocks(training, [1]).partitions
        )
    assert_same_trees(baseline_folder, distributed_folder)


def test_subtree_tasks_never_receive_root_or_oversized_nodes(training, monkeypatch):
    """With one feature per split, some root nodes sample a constant feature and must resample."""
    finish_calls = record_calls(monkeypatch, growing, "finish_trees")
    spec = build_forest_spec(
        training, [RandomForest(n_estimators=30, max_features=1).trial(training)]
    )
    train_forests(
        build_binned_blocks(training, [None]),
        [spec],
        branch_values=300 * len(spec.columns),
    )
    open_nodes = finish_calls[0][2].where(F.col("feature") == OPEN).collect()
    assert open_nodes
    assert all(node.depth > 0 and 0 < node.counts[0] <= 300 for node in open_nodes)


@pytest.mark.parametrize("split_up", [TrainingSet.in_folds, TrainingSet.with_holdout])
def test_held_out_rows_do_not_leak_into_trees(planted, split_up):
    forest = RandomForest(n_estimators=4)
    with split_up(planted) as baseline:
        overrides = {
            "signal": F.col("signal") * 50,
            "hint": F.lit(9.0),
            "empty": F.col("id"),
            "kind": F.lit("A"),
        }
        overrides["label"] = 1 - F.col("label")
        modified_df = baseline.dataset.rows.withColumn(
            "fold", baseline.fold
        ).withColumns(
            {
                name: F.when(F.col("fold") == 1, value).otherwise(F.col(name))
                for name, value in overrides.items()
            }
        )
        with TrainingSet(
            baseline.dataset.with_rows(modified_df), F.col("fold")
        ) as modified:
            before, after = (
                forest.fit_many(data, [forest.trial(data, held_out=1)])[0]
                for data in (baseline, modified)
            )
    assert_same_trees(before.folder, after.folder)
    assert_rows(
        after.transform(planted.rows),
        before.transform(planted.rows).collect(),
        tolerance=0,
    )


def test_bins_are_balanced_despite_offsets_and_outliers(spark):
    expressions = [
        "sin(id)",
        "1.7e9 + id",
        "if(id = 7, 0, 1.7e9 + id)",
        "if(id = 7, 1e30, id)",
        "exp(id / 50)",
    ]
    features = [
        f"double({expression}) AS x{index}"
        for index, expression in enumerate(expressions)
    ]
    df = spark.range(6200).selectExpr("id", "id % 2 AS label", *features)
    with TrainingSet.in_folds(Dataset.describe(df, "id", "label")) as training:
        bins = fit_split_binning(training, 2).apply(
            training.fitted_rows(2).drop("id", "label").toPandas().to_numpy()
        )
    assert max(np.bincount(column).max() for column in bins.T) < 2 * len(bins) / (
        BINS - 2
    )


def test_forests_in_a_search_share_data_passes_and_binning(planted, monkeypatch):
    split_calls = record_calls(monkeypatch, growing, "split_level")
    binning_calls = record_calls(monkeypatch, binning, "_binned")
    with TrainingSet.in_folds(planted.only(["signal", "no.ise"]), folds=3) as training:
        forests = [
            RandomForest(4, 3, min_samples_leaf=min_leaf, max_features="all")
            for min_leaf in (1, 2, 4, 8)
        ]
        specs = [
            build_forest_spec(training, [forest.trial(training, fold)])
            for forest in forests
            for fold in (1, 2, 3)
        ]
        blocks = build_binned_blocks(training, training.folds)
        train_forests(blocks, specs, branch_values=1)
        assert build_binned_blocks(training, [2]) is blocks
        assert blocks.rows.is_cached
    assert (len(split_calls), len(binning_calls), blocks.rows.is_cached) == (
        3,
        1,
        False,
    )


def test_unlimited_depth_tree_raises_at_max_supported_depth(training):
    spec = build_forest_spec(
        training, [RandomForest(1, None, max_features=1).trial(training)]
    )
    node = create_root_nodes([0])
    node["depth"] = MAX_DEPTH
    with pytest.raises(ValueError, match="set max_depth"):
        split(
            node,
            np.array([[0]]),
            np.array([0, 1]),
            np.array([[9, 9], [9, 0], [0, 9]]),
            spec,
        )


def test_candidates_sharing_trees_match_separately_trained_forests(training):
    forests = [
        RandomForest(8, 3),
        RandomForest(5, 9, min_samples_split=40),
        RandomForest(3, 7),
    ]
    trials = [forest.trial(training, held_out=1) for forest in forests]
    batch_models = RandomForest.fit_many(training, trials)
    separate_models = [RandomForest.fit_many(training, [trial])[0] for trial in trials]
    assert len({model.folder for model in batch_models}) == 1
    batch_df, separate_df = (
        RandomForest.score_many(training, models, SPLITS, exact=True)
        for models in (batch_models, separate_models)
    )
    assert sorted(batch_df.collect()) == sorted(separate_df.collect())
    for batch_model, separate_model in zip(batch_models, separate_models, strict=True):
        assert batch_model.importances() == pytest.approx(separate_model.importances())


@pytest.mark.parametrize("at_once", [1_000_000, 150])
def test_scores_match_tree_traversal_at_any_batch_size(training, monkeypatch, at_once):
    monkeypatch.setattr(voting, "GROVE_SIZE", at_once)
    monkeypatch.setattr(voting, "VOTING_ROWS", at_once)
    forest = RandomForest(n_estimators=7, max_depth=5)
    (model,) = forest.fit_many(training, [forest.trial(training, held_out=3)])
    keys, labels, folds, bins = collect_binned_rows(training, model)
    probabilities = np.array(
        [get_leaf_probabilities(tree, bins) for tree in load_trees(model.folder)]
    )
    is_oob = bootstrap_counts(keys, model.growth.tree_keys[:, None]) == 0
    has_oob_score = (folds != 3) & is_oob.any(axis=0)
    expected = {
        "train": probabilities.mean(axis=0)[folds != 3],
        "valid": probabilities.mean(axis=0)[folds == 3],
        "oob": np.average(
            probabilities[:, has_oob_score], axis=0, weights=is_oob[:, has_oob_score]
        ),
    }
    for split_names in (SPLITS, ["valid"]):
        scores = forest.score_many(
            training, [model], split_names, exact=True
        ).toPandas()
        for split_name in split_names:
            assert sorted(scores.score[scores.side == split_name]) == pytest.approx(
                sorted(expected[split_name])
            )
        assert scores.outcome[scores.side == "valid"].sum() == labels[folds == 3].sum()
    scored_df = model.transform(training.dataset.rows)
    assert "Exchange" not in get_query_plan(scored_df)
    assert sorted(row.probability for row in scored_df.collect()) == pytest.approx(
        sorted(probabilities.mean(axis=0))
    )


def test_bootstrap_counts_are_independent_and_poisson_distributed():
    keys = np.random.default_rng(0).integers(0, 1 << 64, 50_000, dtype=np.uint64)
    counts = bootstrap_counts(keys, tree_keys(seed=1, trees=40)[:, None])
    poisson_pmf = [math.exp(-1) / math.factorial(count) for count in range(5)]
    assert np.bincount(counts.ravel())[:5] / counts.size == pytest.approx(
        poisson_pmf, abs=0.002
    )
    assert np.abs(np.corrcoef(counts) - np.eye(40)).max() < 0.025


def test_features_are_sampled_uniformly_without_replacement(training):
    spec = build_forest_spec(training, [RandomForest(n_estimators=50).trial(training)])
    nodes = create_root_nodes(range(50)).repeat(400)
    nodes["path"] = np.tile(np.arange(1, 401), 50)
    first, second = sample_features(nodes, spec).T
    n_features = len(spec.columns)
    frequencies = np.bincount(
        first * n_features + second, minlength=n_features * n_features
    ).reshape(n_features, n_features) / len(nodes)
    assert frequencies == pytest.approx(
        (1 - np.eye(n_features)) / (n_features * (n_features - 1)), abs=0.006
    )


def test_rare_and_imputed_values_get_separate_bins():
    edges = compute_bin_edges([1.0] * 61, fill=0.99)
    assert len(set(np.searchsorted(edges, [0.0, 0.99, 1.0, 2.0]))) == 4
    assert len(compute_bin_edges(np.arange(61.0), fill=0.5)) < BINS


def test_optimized_partial_dependence_matches_brute_force(training):
    forests = [
        RandomForest(n_estimators=9, max_depth=5),
        RandomForest(n_estimators=12, max_depth=8),
    ]
    grid = {
        feature: [-9.0, -0.4, 0.0, 0.7, 9.0]
        for feature in training.dataset.features[:2]
    }
    for model in RandomForest.fit_many(
        training, [forest.trial(training) for forest in forests]
    ):
        brute_force = Model.mean_probabilities(model, training, grid)
        assert model.mean_probabilities(training, grid) == pytest.approx(
            brute_force, abs=1e-9
        )


def test_probabilities_are_close_to_mllib(planted):
    """Compare with MLlib's regressor: on 0/1 labels its splits match Gini, and its classifier would merge leaves."""
    labelled_df = planted.labelled().rows
    model = RandomForest(n_estimators=150, max_depth=5, max_features=3).fit(planted)
    features_df = labelled_df.select(
        "id",
        "label",
        array_to_vector(model.trial.preparation.vector()).alias("features"),
    )
    mllib_model = RandomForestRegressor(
        numTrees=150,
        maxDepth=5,
        minInstancesPerNode=2,
        featureSubsetStrategy="3",
        maxBins=BINS,
        seed=1,
    ).fit(features_df)
    joined_df = model.transform(labelled_df).join(
        mllib_model.transform(features_df), "id"
    )
    assert (
        joined_df.agg(
            F.avg(F.abs(joined_df.probability - joined_df.prediction))
        ).first()[0]
        < 0.03
    )
    assert model.importances() == pytest.approx(
        mllib_model.featureImportances.toArray(), abs=0.05
    )


def test_save_and_load_preserves_predictions(spark, planted, tmp_path):
    model = RandomForest(n_estimators=5, max_depth=None).fit(planted)
    save_model(spark, model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert loaded.trial == model.trial
    assert_rows(
        loaded.transform(planted.rows),
        model.transform(planted.rows).collect(),
        tolerance=0,
    )


def test_fits_single_row_and_single_class_datasets(planted):
    for df in (planted.rows.where("id = 1"), planted.rows.where("label = 1")):
        scored_df = (
            RandomForest(n_estimators=20)
            .fit(planted.with_rows(df))
            .transform(planted.rows)
        )
        (probability,) = {row.probability for row in scored_df.collect()}
        assert (probability > 0.5) == df.first().label


@pytest.mark.parametrize(
    ("rule", "count"),
    [("sqrt", 4), ("log2", 4), ("all", 24), (0.7, 16), (0.01, 1), (5, 5), (99, 24)],
)
def test_features_per_split_rounds_down(rule, count):
    assert RandomForest(max_features=rule).features_per_split(24) == count


@pytest.mark.parametrize(
    "options",
    [
        {"n_estimators": 0},
        {"max_depth": "5"},
        {"min_samples_split": 1},
        {"max_features": "3"},
        {"max_features": 1.5},
        {"oob_score": 1},
        {"class_weight": "equal"},
        {"trees": 5},
        {"max_depth": 63},
    ],
)
def test_invalid_options_are_rejected(options):
    with pytest.raises(ValueError):
        RandomForest().with_options(**options)


def test_shuffling_rows_in_batches_does_not_change_trees(training, monkeypatch):
    specs = [
        build_forest_spec(training, [RandomForest(6, 8).trial(training, fold)])
        for fold in (1, 2)
    ]
    blocks = build_binned_blocks(training, [1, 2])
    finish_calls = record_calls(monkeypatch, growing, "finish_trees")
    baseline_folders = train_forests(blocks, specs)
    ((*_, workloads, _, _),) = finish_calls
    max_batch_bytes = 0.9 * min(workload.bytes for workload in workloads.values())
    monkeypatch.setattr(
        growing,
        "WAVE_BYTES",
        max_batch_bytes / training.dataset.spark.sparkContext.defaultParallelism,
    )
    store_calls = record_calls(monkeypatch, branches, "stored")
    for baseline_folder, batched_folder in zip(
        baseline_folders, train_forests(blocks, specs), strict=True
    ):
        assert_same_trees(baseline_folder, batched_folder)
    assert [list(call[4]) for call in finish_calls] == [[0, 1], [0], [1]]
    assert len(store_calls) == sum(
        math.ceil(workload.bytes / max_batch_bytes) for workload in workloads.values()
    )


def test_skewed_partitions_are_rebalanced_into_one_block_per_core(
    spark, planted, monkeypatch
):
    monkeypatch.setattr("sievefold.models.blocks.BLOCK_ROWS", 1)
    with TrainingSet.whole(planted) as training_set:
        blocks = build_binned_blocks(training_set, [None])
        sizes_df = blocks.map(
            lambda partition: (
                pa.record_batch({"n": [len(block)]}) for block in partition
            ),
            "n bigint",
        )
        sizes = [row.n for row in sizes_df.collect()]
    assert (len(sizes), sum(sizes)) == (
        spark.sparkContext.defaultParallelism,
        training_set.size(),
    )


def test_sampling_a_constant_feature_needs_no_extra_pass(training, monkeypatch):
    spec = build_forest_spec(
        training, [RandomForest(12, 2, max_features=1).trial(training)]
    )
    blocks = build_binned_blocks(training, [None])
    split_calls = record_calls(monkeypatch, growing, "split_level")
    (subtraction_folder,) = train_forests(blocks, [spec], branch_values=1)
    assert len(split_calls) == 2
    monkeypatch.setattr(splitting, "SUBTRACTED_INPUTS", 0)
    assert_same_trees(
        subtraction_folder, *train_forests(blocks, [spec], branch_values=1)
    )


def test_batched_level_splits_preserve_trees_and_clean_up_histograms(
    spark, training, monkeypatch
):
    specs = [
        build_forest_spec(training, [RandomForest(4, 3).trial(training, fold)])
        for fold in (1, 2)
    ]
    blocks = build_binned_blocks(training, [1, 2])
    baseline_folders = train_forests(blocks, specs)
    monkeypatch.setattr(growing, "WAVE_CELLS", 1)
    split_calls = record_calls(monkeypatch, growing, "split_level")
    for baseline_folder, batched_folder in zip(
        baseline_folders, train_forests(blocks, specs, branch_values=1), strict=True
    ):
        assert_same_trees(baseline_folder, batched_folder)
    assert [list(call[3]) for call in split_calls] == [[0], [1]] * 3
    assert not [
        name
        for name in list_folder(spark, get_shared_folder(spark))
        if name.startswith("level-")
    ]


@pytest.mark.parametrize(("inputs", "block_rows"), [(9, 40_000), (40, 10_000)])
def test_narrow_rows_are_scored_in_larger_blocks_of_bounded_size(
    spark, monkeypatch, inputs, block_rows
):
    monkeypatch.setattr(voting, "VOTING_ROWS", 10_000)
    monkeypatch.setattr(
        voting,
        "_count_votes",
        lambda _, bins, __: np.full((1, 1, len(bins)), len(bins) * VOTE_SCALE),
    )
    binary_binning = Binning(np.zeros(inputs), [np.array([0.5])] * inputs)
    block_size = voting.probability(
        F.array_repeat(F.col("id") / 2, inputs),
        "",
        binary_binning,
        PruningSpec(1, 1, 2),
    )
    assert_rows(
        spark.range(0, 80_000, 1, 1).select(block_size).distinct(),
        [(float(block_rows),)],
    )


@pytest.mark.parametrize("value", ["sin(id)", "1.0D"])
def test_large_table_is_globally_sorted_and_evenly_partitioned_even_with_ties(
    spark, monkeypatch, value
):
    def to_record_batches(blocks):
        for block in blocks:
            yield pa.record_batch(
                {
                    "keys": [block["key"].astype(np.int64)],
                    "bins": [block["bins"].ravel().tolist()],
                }
            )

    monkeypatch.setattr("sievefold.models.blocks.BLOCK_ROWS", 1)
    df = spark.range(40_000).selectExpr("id", "id % 2 AS label", f"{value} AS x")
    with TrainingSet.whole(Dataset.describe(df, "id", "label")) as training_set:
        actual = (
            build_binned_blocks(training_set, [None])
            .map(to_record_batches, "keys array<bigint>, bins array<bigint>", 40_000)
            .collect()
        )
    expected_keys = [key for (key,) in df.select(F.xxhash64("id")).collect()]
    assert sorted(key for block in actual for key in block.keys) == sorted(
        expected_keys
    )
    assert (
        max(len(block.keys) for block in actual)
        < 1.2 * 40_000 / spark.sparkContext.defaultParallelism
    )
    assert all(block.bins == sorted(block.bins) for block in actual)


def test_global_sort_does_not_change_trees(planted, training, monkeypatch):
    specs = [
        build_forest_spec(training, [RandomForest(4, 3).trial(training, fold)])
        for fold in (1, 2)
    ]
    baseline_folders = train_forests(build_binned_blocks(training, [1, 2]), specs)
    monkeypatch.setattr("sievefold.models.blocks.BLOCK_ROWS", 1)
    with TrainingSet.in_folds(planted, folds=3) as large_training:
        for baseline_folder, sorted_folder in zip(
            baseline_folders,
            train_forests(build_binned_blocks(large_training, [1, 2]), specs),
            strict=True,
        ):
            assert_same_trees(baseline_folder, sorted_folder)


def test_shallow_forests_are_trained_and_scored_in_small_blocks(
    spark, training, monkeypatch
):
    blocks = build_binned_blocks(training, [None])
    spec = build_forest_spec(training, [RandomForest(2, 2).trial(training)])
    map_calls = record_calls(monkeypatch, Blocks, "map")
    train_forests(blocks, [spec], branch_values=1)
    assert [block_rows for *_, block_rows in map_calls] == [1 << 17] * 2
    monkeypatch.setattr(
        voting,
        "_count_votes",
        lambda _, bins, __: np.full((1, 1, len(bins)), len(bins) * VOTE_SCALE),
    )
    block_size = voting.probability(
        F.array(F.col("id") / 2),
        "",
        Binning(np.zeros(1), [np.array([0.5])]),
        PruningSpec(1, 5, 2),
    )
    assert (
        spark.range(0, 400_000, 1, 1)
        .select(block_size.alias("rows"))
        .agg(F.max("rows"))
        .first()[0]
        <= 1 << 17
    )
