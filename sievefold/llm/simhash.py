"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a meet-in-the-middle search.

Two fingerprints are within Hamming distance d exactly when their Hamming balls of radius d/2
intersect. Each distinct fingerprint therefore emits the bit-flipped variants in its ball, the
variants are shuffled, and fingerprints that collide on a variant are linked. The number of
fingerprints per variant is bounded by the ball size, so there are no hot keys, regardless of how
many duplicates a document has.

An odd distance cannot be split evenly, so one side has to flip an extra bit. When an odd number of
bits differ, more than half of them are set in the same fingerprint, and it is enough for that
fingerprint to clear them. The outer shell of the ball therefore only needs the variants that clear
bits: about 500 instead of 2,016 at distance three.
"""

import math
from collections.abc import Iterator
from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievefold.arrays import to_list_array, find_run_bounds
from sievefold.llm.components import connected_components
from sievefold.llm.rows import text_as_bytes, group_by_shard, to_keyed_rows, row_key
from sievefold.llm.winnowing import mix_bits
from sievefold.session import get_shuffle_partitions, stored

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Larger distances would require enumerating hundreds of thousands of variants per fingerprint.
MAX_SUPPORTED_DISTANCE = 6
SHINGLES_PER_BATCH = 60_000
BIT_FLIPS_PER_BATCH = 1 << 22
VARIANTS_PER_SHARD = 1 << 20


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash of a text: a bitwise majority vote over its shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. Shingles are weighted by frequency.
    A text with fewer than `shingle_words` words is treated as a single shingle, and a text with no
    words hashes to zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for hashes in batched(
        map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)), SHINGLES_PER_BATCH
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(hashes)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def find_near_duplicate_groups(
    documents: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's `id`, `fingerprint` and `component_id` (the smallest id in its connected component).

    Fingerprints are linked when their Hamming distance is at most `max_distance`. Null texts and
    texts with no words have fingerprint zero and are linked like any other. Duplicate rows are
    preserved and share a component. `component_id` is null only if every id in the component is
    null. Empty input produces an empty result.
    """
    grouped_df = _with_representatives(documents, id, text, shingle_words, max_distance)
    return grouped_df.select(
        F.col("key.id").alias(id),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each component of `find_near_duplicate_groups`.

    Ties on id are broken by the smaller text hash. Rows with the same id and text are deduplicated.
    """
    representative_keys_df = (
        _with_representatives(documents, id, text, shingle_words, max_distance)
        .filter("key = leader")
        .select("key")
    )
    keyed_df = to_keyed_rows(documents, id, text).dropDuplicates(["key"])
    return keyed_df.join(representative_keys_df.distinct(), "key", "left_semi").select(
        "row.*"
    )


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (`fingerprint`, `hub`) that transitively connect distinct fingerprints within `max_distance`.

    Any fingerprint that emits a variant is within `max_distance` of every fingerprint whose inner
    ball contains that variant. Linking it only to the smallest of those (the hub) yields the same
    connected components as emitting all pairs.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"the distance must be from 0 to {MAX_SUPPORTED_DISTANCE} bits"
        )
    inner_radius = max_distance // 2
    bit_combinations = (
        positions
        for num_bits in range(max_distance - inner_radius + 1)
        for positions in combinations(range(FINGERPRINT_BITS), num_bits)
    )
    masks = np.array(
        [
            sum(1 << position for position in positions)
            for positions in bit_combinations
        ],
        np.uint64,
    )
    is_inner = np.bitwise_count(masks) <= inner_radius
    avg_ball_size = is_inner.sum() + (~is_inner).sum() / 2 ** (inner_radius + 1)
    num_shards = max(
        1, math.ceil(fingerprints_df.count() * avg_ball_size / VARIANTS_PER_SHARD)
    )

    def emit_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield variants in one array per shard, with the mask indices needed to recover their fingerprints."""
        for batch in batches:
            num_chunks = math.ceil(len(batch) * len(masks) / BIT_FLIPS_PER_BATCH)
            for chunk in np.array_split(
                batch["fingerprint"].to_numpy().view(np.uint64), num_chunks
            ):
                row_indices, mask_indices = np.nonzero(
                    is_inner | (chunk[:, None] & masks == masks)
                )
                variants = chunk[row_indices] ^ masks[mask_indices]
                shard_ids = (mix_bits(variants) % np.uint64(num_shards)).astype(
                    np.min_scalar_type(num_shards)
                )
                order = shard_ids.argsort(kind="stable")
                bounds = find_run_bounds(shard_ids[order])
                list_arrays = (
                    to_list_array(values[order], bounds)
                    for values in (variants, mask_indices.astype(np.uint16))
                )
                yield pa.record_batch(
                    [np.int64(shard_ids[order[bounds[:-1]]]), *list_arrays],
                    ["shard", "variants", "flips"],
                )

    def find_collisions(shard: pa.Table) -> pa.Table:
        variants = pc.list_flatten(shard["variants"]).to_numpy()
        mask_indices = pc.list_flatten(shard["flips"]).to_numpy().view(np.uint16)
        fingerprints = variants ^ masks.view(np.int64)[mask_indices]
        inner_indices = np.flatnonzero(is_inner[mask_indices])
        inner_indices = inner_indices[fingerprints[inner_indices].argsort()]
        first_match = pc.index_in(variants, pa.array(variants[inner_indices]))
        pairs = pa.table(
            {
                "fingerprint": fingerprints,
                "hub": pc.take(fingerprints[inner_indices], first_match),
            }
        )
        return pairs.filter(pc.not_equal(*pairs.columns))

    # Repartition explicitly: each fingerprint expands into many variants, so Spark must not size tasks by input size.
    num_partitions = min(
        num_shards, get_shuffle_partitions(fingerprints_df.sparkSession)
    )
    repartitioned_df = fingerprints_df.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    variants_df = repartitioned_df.mapInArrow(
        emit_variants, "shard long, variants array<long>, flips array<short>"
    )
    collisions_df = group_by_shard(
        variants_df, F.col("shard"), num_shards
    ).applyInArrow(find_collisions, "fingerprint long, hub long")
    return collisions_df.distinct().filter(
        f"bit_count(fingerprint ^ hub) <= {max_distance}"
    )


def _with_representatives(
    documents: DataFrame, id: str, text: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's `key` and `fingerprint`, with the key of its component's representative as `leader`."""

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(data.as_py(), shingle_words) for data in texts], pa.int64()
        )

    fingerprints_df = documents.select(
        row_key(id, text),
        compute_fingerprints(text_as_bytes(text)).alias("fingerprint"),
    )
    fingerprints_df = stored(fingerprints_df, "fingerprints")
    sort_key = F.struct(F.col("key.id").isNull().alias("unnamed"), "key")
    distinct_df = stored(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct-fingerprints",
    )

    roots_df = connected_components(
        find_near_duplicate_pairs(distinct_df.select("fingerprint"), max_distance),
        "fingerprint",
        "hub",
    )
    joined_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components_df = stored(
        joined_df.withColumn("root", F.coalesce("root", "fingerprint")), "components"
    )
    representatives_df = stored(
        components_df.groupBy("root").agg(F.min("first")["key"].alias("leader")),
        "leaders",
    )
    return fingerprints_df.join(
        components_df.join(representatives_df, "root").select("fingerprint", "leader"),
        "fingerprint",
    )
