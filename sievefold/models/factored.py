"""Training data for linear models, with sparse indicator features factored out.

A vocabulary adds one feature per term and grows with the table, but each row sets only a few of them.
Each distinct pattern of these indicators is stored once per block. A linear model treats the pattern as an
offset shared by its rows, so the per-row cost is independent of the vocabulary size.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sievefold.models.blocks import CODEC, Blocks, sum_over_blocks

FACTORED_ROWS = 1 << 16
# An indicator is rare if set in less than RARE_SHARE of the rows. Factoring pays off with at least LEAST_RARE of them.
RARE_SHARE, LEAST_RARE = 1 / 8, 8
SCHEMA = "fold int, label binary, is_rare binary, sizes binary, content binary"


class FoldRows(NamedTuple):
    """Rows of one fold, grouped into runs of length `sizes` with identical values for the `is_rare` features.

    `patterns` has shape (rare features, runs) and `values` has shape (remaining features, rows).
    """

    fold: int
    label: np.ndarray
    is_rare: np.ndarray
    sizes: np.ndarray
    patterns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, fold: int, label: np.ndarray, values: np.ndarray) -> Self:
        """Factor a (rows, features) matrix. No feature is marked rare if too few rows share a pattern."""
        is_one, is_missing = values == 1, np.isnan(values)
        is_rare = (is_one | is_missing | (values == 0)).all(axis=0) & (
            is_one.sum(axis=0) < RARE_SHARE * len(values)
        )
        if is_rare.sum() >= LEAST_RARE:
            bits = np.hstack(
                [np.packbits(mask & is_rare, axis=1) for mask in (is_one, is_missing)]
            )
            _, first_indices, pattern_ids, sizes = np.unique_all(
                bits.ravel().view(f"V{bits.shape[1]}")
            )
            if 2 * len(sizes) <= len(values):
                order = np.argsort(pattern_ids, kind="stable")
                patterns = values[first_indices][:, is_rare].T
                return cls(
                    fold,
                    label[order],
                    is_rare,
                    sizes,
                    patterns,
                    values.compress(~is_rare, axis=1)[order].T,
                )
        return cls.plain(fold, label, values.T)

    @classmethod
    def plain(cls, fold: int, label: np.ndarray, values: np.ndarray) -> Self:
        """Wrap a (features, rows) matrix as a single run with no rare features."""
        return cls(
            fold,
            label,
            np.zeros(len(values), bool),
            np.array([len(label)]),
            np.empty((0, 1)),
            values,
        )

    @classmethod
    def unpacked(
        cls, fold: int, label: bytes, is_rare: bytes, sizes: bytes, content: bytes
    ) -> Self:
        """Deserialize the fields of a row produced by `packed`."""
        labels, rare_mask, run_sizes = map(
            np.frombuffer, (label, is_rare, sizes), (np.uint8, bool, np.int64)
        )
        shapes = np.array(
            [[rare_mask.sum(), len(run_sizes)], [(~rare_mask).sum(), len(labels)]]
        )
        values_start, total_size = np.cumsum(shapes.prod(axis=1)).tolist()
        data = np.frombuffer(pa.decompress(content, 8 * total_size, CODEC), np.float64)
        return cls(
            fold,
            labels,
            rare_mask,
            run_sizes,
            data[:values_start].reshape(shapes[0]),
            data[values_start:].reshape(shapes[1]),
        )

    def expanded(self) -> Self:
        """Return the same rows in dense form, with no features factored out."""
        values = np.empty((len(self.is_rare), len(self.label)))
        values[~self.is_rare], values[self.is_rare] = self.values, self.patterns.repeat(
            self.sizes, axis=1
        )
        return self.plain(self.fold, self.label, values)

    def packed(self) -> pa.RecordBatch:
        """Serialize to a single-row batch matching `SCHEMA`."""
        arrays = {
            "label": self.label.astype(np.uint8),
            "is_rare": self.is_rare,
            "sizes": self.sizes.astype(np.int64),
        }
        fields = {name: [array.tobytes()] for name, array in arrays.items()}
        content = pa.compress(
            self.patterns.tobytes() + self.values.tobytes(), CODEC, asbytes=True
        )
        return pa.record_batch(
            {"fold": pa.array([self.fold], pa.int32()), **fields, "content": [content]}
        )


@dataclass(frozen=True)
class FactoredRows:
    """A DataFrame exposed to tasks as `FoldRows`, persisted on the executors until `release` is called."""

    rows: DataFrame

    @classmethod
    def cached(cls, blocks: Blocks) -> Self:
        """Split blocks by fold, then factor, transpose and cache them for reuse across passes."""

        def factor_partition(
            partition: Iterator[np.ndarray],
        ) -> Iterator[pa.RecordBatch]:
            for block in partition:
                for fold in np.unique(block["fold"]).tolist():
                    row_indices = np.flatnonzero(block["fold"] == fold)
                    yield FoldRows.of(
                        fold, block["label"][row_indices], block["values"][row_indices]
                    ).packed()

        return cls(blocks.map(factor_partition, SCHEMA, FACTORED_ROWS).persist())

    def release(self) -> None:
        """Unpersist the rows. Subsequent reads recompute them."""
        self.rows.unpersist()

    def map(
        self,
        task: Callable[[Iterator[FoldRows]], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply `task` to each partition."""

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row for batch in batches for row in zip(*batch.columns, strict=True)
            )
            yield from task(
                FoldRows.unpacked(*(field.as_py() for field in row)) for row in rows
            )

        return self.rows.mapInArrow(map_partition, schema)

    def sum(
        self, compute_stats: Callable[[FoldRows], np.ndarray], size: int
    ) -> np.ndarray:
        """Apply `compute_stats` to each `FoldRows` and sum the resulting vectors of length `size`."""
        return sum_over_blocks(self.map, compute_stats, size)
