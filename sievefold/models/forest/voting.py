"""Random forest scoring. Each task streams the stored trees over its own partition of the rows.

Scoring takes a single pass with no shuffle or persistence, regardless of forest size.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sievefold.arrays import to_matrix, batch_by_size, take_unchecked
from sievefold.models.base import SCORE_SCHEMA, BlockScores, to_score_batches
from sievefold.models.blocks import Blocks
from sievefold.models.forest.splitting import ForestSpec, is_drawn, max_rows_per_task
from sievefold.models.forest.storage import batch_trees, read_tree_chunks, read_trees
from sievefold.models.forest.trees import (
    DESCENDING_ROWS,
    VOTE_SCALE,
    Binning,
    PruningSpec,
    locality_sort_order,
    slice_rows,
)
from sievefold.operators.metrics import OUT_OF_BAG, VALID

# Rows per scoring block. The trees are read once per block.
VOTING_ROWS = 1 << 18
# With one vote accumulator and at most this many inputs, sort larger blocks so each tile visits fewer nodes.
NARROW_INPUTS, SINGLE_TALLY_FACTOR = 16, 4
# Trees are batched for traversal until their node count plus one copy of the rows per tree reaches this size.
GROVE_SIZE = 1 << 16
# Upper bound on the nodes in a tree batch times the rows per slice when computing partial dependence.
MAX_PROBE_BITS = 1 << 29
# Maximum number of rows sorted and sliced at a time when computing partial dependence.
MAX_PROBE_ROWS = 1 << 19


@dataclass(frozen=True, eq=False)
class ScoringRequest:
    """A trained forest and the pruning specs to score it with, each mapped to its trial indices."""

    folder: str
    growth: ForestSpec
    prunings: dict[PruningSpec, list[int]]


def probability(
    inputs: Column, folder: str, binning: Binning, pruning: PruningSpec
) -> Column:
    """Return the class-1 probability averaged over the trees, given the raw `inputs`."""
    target_rows = VOTING_ROWS * (
        SINGLE_TALLY_FACTOR if len(binning.edges) <= NARROW_INPUTS else 1
    )
    block_rows = min(target_rows, max_rows_per_task(pruning.max_depth))

    @F.arrow_udf("bigint")
    def votes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        binned = (binning.apply(to_matrix(vectors)) for vectors in batches)
        for block in batch_by_size(binned, len, block_rows):
            yield pa.array(_count_votes(folder, np.concatenate(block), [pruning])[0, 0])

    return votes(inputs) / (pruning.trees * VOTE_SCALE)


def score_forests(
    blocks: Blocks, polls: Sequence[ScoringRequest], splits: Sequence[str], exact: bool
) -> DataFrame:
    """Score binned rows with all forests in one pass. The result has schema `SCORE_SCHEMA`."""

    def score_block(
        request: ScoringRequest, block: np.ndarray
    ) -> Iterator[BlockScores]:
        spec = request.growth
        rows = block[
            (block["fold"] == spec.held_out) | any(split != VALID for split in splits)
        ]
        is_valid = rows["fold"] == spec.held_out
        bags = (
            (np.ascontiguousarray(rows["key"]), spec.tree_keys)
            if OUT_OF_BAG in splits
            else None
        )
        votes = _count_votes(
            request.folder, spec.bins(rows), list(request.prunings), bags
        )
        for (pruning, trials), pruning_votes in zip(
            request.prunings.items(), votes, strict=True
        ):
            for split in splits:
                vote_sum, num_trees = (
                    pruning_votes[1:]
                    if split == OUT_OF_BAG
                    else (pruning_votes[0], pruning.trees)
                )
                selected = np.flatnonzero(
                    (is_valid == (split == VALID)) & (num_trees > 0)
                )
                probabilities = vote_sum / (np.maximum(num_trees, 1) * VOTE_SCALE)
                labels, scores = rows["label"][selected], probabilities[selected]
                yield from (
                    BlockScores(trial, split, labels, scores) for trial in trials
                )

    def score_partition(partition: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for block in partition:
            yield from to_score_batches(
                (item for request in polls for item in score_block(request, block)),
                exact,
            )

    return blocks.map(score_partition, SCORE_SCHEMA, VOTING_ROWS)


def compute_partial_dependence(
    blocks: Blocks,
    folder: str,
    columns: np.ndarray,
    binning: Binning,
    pruning: PruningSpec,
    grid_points: Sequence[tuple[int, float]],
) -> list[float]:
    """For each (input index, value) pair, return the mean probability with that input set to the value in all rows."""
    input_indices = np.array([index for index, _ in grid_points])
    grid_bins = np.array(
        [np.searchsorted(binning.edges[index], value) for index, value in grid_points]
    )

    def sum_votes(block: np.ndarray) -> np.ndarray:
        bins = binning.apply(block["values"][:, columns])
        votes = np.zeros(len(grid_points))
        slices_by_size = {}
        bins, base_size = bins.take(locality_sort_order(bins), axis=0), min(
            len(bins), DESCENDING_ROWS
        )
        for _, tree_batch in batch_trees(
            read_trees(folder, limit=pruning.trees), 0, MAX_PROBE_BITS // base_size
        ):
            # Larger trees need smaller slices. Scaling by powers of two lets similarly sized trees reuse them.
            size = max(
                1,
                base_size
                >> (
                    base_size * len(tree_batch.nodes) // (MAX_PROBE_BITS + 1)
                ).bit_length(),
            )
            if size not in slices_by_size:
                slices_by_size[size] = slice_rows(bins, size)
            for index in np.unique(input_indices):
                mask = input_indices == index
                votes[mask] += tree_batch.probed_votes(
                    pruning, slices_by_size[size], index, grid_bins[mask]
                )
        return votes / VOTE_SCALE

    totals = blocks.evened(MAX_PROBE_ROWS).sum(
        sum_votes, len(grid_points), MAX_PROBE_ROWS
    )
    return (totals / (blocks.count * pruning.trees)).tolist()


def count_split_rows(
    spark: SparkSession, polls: Sequence[ScoringRequest]
) -> dict[int, int]:
    """Sum the sampled rows over the split nodes of each trial's pruned forest, as its standalone training cost."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = {
                name: batch[name].flatten().to_numpy()
                for name in ("feature", "depth", "rows")
            }
            split_rows = nodes["rows"] * (nodes["feature"] >= 0)
            for pruning, trials in polls[batch["poll"][0].as_py()].prunings.items():
                is_used = np.repeat(
                    batch["tree"].to_numpy() < pruning.trees,
                    batch["rows"].value_lengths(),
                )
                total = (split_rows * (is_used & ~pruning.stops_at(nodes))).sum()
                yield pa.record_batch({"trial": trials, "work": [total] * len(trials)})

    forest_dfs = (
        read_tree_chunks(
            spark, request.folder, len(request.growth.tree_keys)
        ).withColumn("poll", F.lit(index))
        for index, request in enumerate(polls)
    )
    chunks_df = reduce(DataFrame.union, forest_dfs).select(
        "poll", "tree", "feature", "depth", "rows"
    )
    return dict(
        chunks_df.mapInArrow(count_partition, "trial bigint, work bigint")
        .groupBy("trial")
        .sum("work")
        .collect()
    )


def _count_votes(
    folder: str,
    bins: np.ndarray,
    prunings: Sequence[PruningSpec],
    bags: tuple[np.ndarray, np.ndarray] | None = None,
) -> np.ndarray:
    """Return votes indexed by (pruning, statistic, row), traversing each tree once for all pruning specs.

    The first statistic is the vote sum over all trees. If `bags` provides the row keys and tree keys,
    it is followed by the out-of-bag vote sum and the number of trees that did not sample the row.
    """
    votes = np.zeros((len(prunings), 3 if bags else 1, len(bins)), np.int64)
    trees = read_trees(folder, limit=max(pruning.trees for pruning in prunings))
    order = locality_sort_order(bins)
    slices = slice_rows(bins.take(order, axis=0))
    row_keys, tree_keys = (bags[0].take(order), bags[1]) if bags else (None, None)
    # Group specs that differ only in tree count. Each tree votes in the smallest forest containing it; a cumulative sum fills in the rest.
    groups = defaultdict(list)
    for accumulator, pruning in sorted(
        zip(votes, prunings, strict=True), key=itemgetter(1)
    ):
        groups[pruning._replace(trees=0)].append((pruning.trees, accumulator))
    for tree_ids, tree_batch in batch_trees(trees, len(bins), GROVE_SIZE):
        node_votes_by_spec = {
            spec: tree_batch.shares(spec)
            for spec, group in groups.items()
            if group[-1][0] > tree_ids[0]
        }
        vote_targets = [
            (
                index,
                node_votes,
                next(
                    accumulator
                    for num_trees, accumulator in groups[spec]
                    if num_trees > tree_id
                ),
            )
            for index, tree_id in enumerate(tree_ids.tolist())
            for spec, node_votes in node_votes_by_spec.items()
            if groups[spec][-1][0] > tree_id
        ]
        for row_slice, leaves in tree_batch.leaves(slices):
            if bags:
                is_out_of_bag = ~is_drawn(
                    row_keys[row_slice] * tree_keys[tree_ids, None]
                )
            for index, node_votes, accumulator in vote_targets:
                tree_votes = take_unchecked(node_votes, leaves[index])
                accumulator[0, row_slice] += tree_votes
                if bags:
                    accumulator[1, row_slice] += tree_votes * is_out_of_bag[index]
                    accumulator[2, row_slice] += is_out_of_bag[index]
    for group in groups.values():
        for (_, smaller), (_, larger) in pairwise(group):
            larger += smaller
    for accumulator in votes:
        accumulator[:, order] = accumulator.copy()
    return votes
