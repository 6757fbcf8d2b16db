import random

import pytest
import xxhash

from sievefold.llm import queries
from sievefold.llm.components import connected_components
from sievefold.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from sievefold.session import create_local_dataframe
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    assert_same_rows,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_connected_components(nodes, edges) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def test_sample_components_match_brute_force_comparison(spark, medium_tables):
    fingerprints = {
        i: reference_fingerprint(text)
        for i, text in read_sample_rows(medium_tables, "documents", "doc_id", "text")
    }
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    roots = reference_connected_components(fingerprints, edges)
    assert_same_rows(
        queries.simhash_components(spark, medium_tables),
        [(i, f"{fingerprints[i]:016x}", roots[i]) for i in fingerprints],
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_pairs_connect_exactly_the_fingerprints_within_hamming_distance(
    spark, distance
):
    rng, fingerprints = random.Random(distance), {0, (1 << 64) - 1, 7, 1 << 63}
    for _ in range(150):
        bits = rng.getrandbits(64)
        for _ in range(3):
            fingerprints.add(bits)
            bits ^= sum(
                1 << position for position in rng.sample(range(64), rng.randint(1, 5))
            )
    fingerprints |= {0xF0F0_0000 ^ rng.getrandbits(9) for _ in range(60)}
    all_edges = {
        (signed(a), signed(b))
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= distance
    }
    nodes = list(map(signed, fingerprints))
    actual_edges = set(
        map(
            tuple,
            find_near_duplicate_pairs(
                create_local_dataframe(spark, zip(nodes), "fingerprint long"), distance
            ).collect(),
        )
    )
    assert actual_edges <= all_edges
    assert reference_connected_components(
        nodes, actual_edges
    ) == reference_connected_components(nodes, all_edges)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((5000, leaf) for leaf in range(1000, 1300)),
        (9000, 9000),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a long, b long"), "a", "b"
    )
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_fingerprint_accumulates_bit_counts_across_blocks_of_long_text():
    text = "la " * 70_000 + generate_text(70_500, 1)
    assert fingerprint(text.encode()) == signed(reference_fingerprint(text))


def test_groups_and_deduplicates_edge_case_rows(spark):
    rows = make_edge_case_rows()
    components = [1, 1, 1, 4, 5, 6, 7, 7, 7, None, 1, -8]
    expected = [
        (i, signed(reference_fingerprint(text)), root)
        for (i, text), root in zip(rows, components, strict=True)
    ]
    assert_same_rows(find_near_duplicate_groups(table(spark, rows)), expected)
    expected_deduplicated = [
        (*rows[index], *CLASHING_COLUMNS) for index in (0, 3, 4, 5, 6, 8, 9, 11)
    ]
    assert_same_rows(drop_near_duplicates(table(spark, rows)), expected_deduplicated)


def test_empty_input_has_no_groups(spark):
    assert find_near_duplicate_groups(table(spark, [])).collect() == []
