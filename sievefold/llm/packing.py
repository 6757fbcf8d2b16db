"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

The algorithm (Csirik, Johnson, Kenyon, Orlin, Shor and Weber, 2006) counts open sequences by gap
(remaining capacity) and places each piece so as to minimize the sum of the squared counts. This
keeps many gap sizes available, so later pieces tend to fit exactly. A new sequence is opened only
when no gap fits: shards are finite, so sequences opened just to add gap sizes would stay underfilled.

Pieces are hash-partitioned into shards with similar length distributions. Spark sorts each shard by
descending length and streams the pieces through the packer, which tracks only the open gaps.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievefold.arrays import pack_slices
from sievefold.functions.columns import column
from sievefold.llm.rows import text_as_bytes, get_column_type
from sievefold.llm.tokens import TOKEN_ID_DTYPE, Encoder
from sievefold.llm.words import ranges, iter_text_slices
from sievefold.session import MAX_TASKS, broadcast_with_code

MAX_SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1
DOCUMENTS_PER_SHARD = 16_384
TOKENIZE_BATCH_BYTES = 4 << 20
# The high bits of a sequence id hold its shard number.
SHARD_SHIFT = 36


class SumOfSquaresPacker:
    """Online sum-of-squares bin packer that breaks ties by choosing the tightest fit."""

    def __init__(self, capacity: int, first_id: int = 0) -> None:
        self.capacity = capacity
        self.next_id = first_id
        self.counts = np.zeros(capacity, np.int32)
        self.open: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence id and the piece's offset in it."""
        gap = self._best_gap(length)
        if gap == self.capacity:
            sequence_id, self.next_id = self.next_id, self.next_id + 1
        else:
            sequence_id = self.open[gap].pop()
            self.counts[gap] -= 1
        if gap > length:
            self.open[gap - length].append(sequence_id)
            self.counts[gap - length] += 1
        return sequence_id, self.capacity - gap

    def _best_gap(self, length: int) -> int:
        """Return the size of the best gap to fill, or the full capacity if a new sequence is needed."""
        remaining_gaps = self.counts[length:].astype(bool).nonzero()[0]
        if len(remaining_gaps) == 0:
            return self.capacity
        # Decrementing a count n changes its square by 1 - 2n; incrementing changes it by 1 + 2n.
        cost_deltas = (
            2 * (self.counts[remaining_gaps] - self.counts[remaining_gaps + length])
            + 1
            + (remaining_gaps > 0)
        )
        return int(remaining_gaps[cost_deltas.argmin()]) + length


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    id: str = "doc_id",
    text: str = "text",
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append `eos_token_id`, and split it into pieces of at most `capacity` tokens.

    Returns `id`, `piece` (zero-based), `start` (token offset within the document), `length` and
    `token_ids` (little-endian uint32). Only a document's last piece can be shorter than `capacity`.
    """
    texts_df = documents.select(column(id).alias("id"), text_as_bytes(text))
    encoder = broadcast_with_code(
        documents.sparkSession, Encoder(Path(tokenizer_path).read_text("utf-8"))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches, TOKENIZE_BATCH_BYTES):
            token_ids, doc_offsets = encoder.value.encode(texts)
            token_ids = np.insert(token_ids, doc_offsets[1:], eos_token_id).astype(
                TOKEN_ID_DTYPE, copy=False
            )
            doc_offsets = doc_offsets + np.arange(len(doc_offsets))
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(texts)), piece_counts)
            piece_indices = ranges(np.zeros_like(piece_counts), piece_counts)
            piece_offsets = np.append(
                doc_offsets[doc_indices] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "id": batch["id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "token_ids": pack_slices(token_ids, piece_offsets),
                }
            )

    return texts_df.mapInArrow(
        tokenize_batches,
        f"id {get_column_type(texts_df, 'id')}, piece int, start long, length long, token_ids binary",
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    id: str = "doc_id",
    text: str = "text",
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
) -> DataFrame:
    """Assign each piece from `tokenize_and_split` a `sequence_id` and an `offset` in that sequence.

    Sequences hold at most `capacity` tokens, contiguous from offset 0. A null or empty text yields one
    piece containing only `eos_token_id`. Duplicate rows and rows with a null id are packed normally.
    Pieces of equal length are placed in id order, so the packing is deterministic regardless of
    input partitioning or task retries. Empty input produces an empty result.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    num_shards = min(
        MAX_TASKS, max(1, math.ceil(documents.count() / documents_per_shard))
    )
    pieces_df = (
        tokenize_and_split(documents, tokenizer_path, id, text, capacity, eos_token_id)
        .withColumn(
            "shard",
            F.pmod(F.xxhash64("id", "piece", "token_ids"), F.lit(num_shards)).cast(
                "int"
            ),
        )
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions(F.desc("length"), "id", "piece", "token_ids")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = None
        for batch in batches:
            packer = packer or SumOfSquaresPacker(
                capacity, batch["shard"][0].as_py() << SHARD_SHIFT
            )
            sequence_ids, offsets = zip(
                *map(packer.place, batch["length"].to_pylist()), strict=True
            )
            yield batch.append_column(
                "sequence_id", pa.array(sequence_ids)
            ).append_column("offset", pa.array(offsets))

    return pieces_df.mapInArrow(
        pack_partition, f"{pieces_df.schema.toDDL()}, sequence_id long, offset long"
    ).select(
        F.col("id").alias(id),
        "piece",
        "start",
        "length",
        "token_ids",
        "sequence_id",
        "offset",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per packed sequence, with its concatenated `token_ids` and its pieces' start `offsets`."""
    grouped_df = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias("pieces")
    )
    token_ids = F.aggregate(
        "pieces.token_ids",
        F.lit(b""),
        lambda acc, piece_tokens: F.concat(acc, piece_tokens),
    )
    return grouped_df.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
