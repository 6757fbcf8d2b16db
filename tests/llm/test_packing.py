import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sievefold.llm import queries
from sievefold.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_documents
from sievefold.llm.tokens import Encoder, get_tokenizer_path
from tests.llm.corpus import (
    assert_same_rows,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
)


def reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), np.array(
                chunk, "<u4"
            ).tobytes()


def get_sequence_sizes(chunks) -> list[int]:
    sizes = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sizes[chunk.sequence_id]
        sizes[chunk.sequence_id] += chunk.length
    return list(sizes.values())


@pytest.fixture(scope="module", params=[queries.TOKENIZER, "byte_bpe_50k.json"])
def encoder(request) -> Encoder:
    instance = Encoder(Path(get_tokenizer_path(request.param)).read_text("utf-8"))
    assert instance.by_word == (request.param == queries.TOKENIZER)
    return instance


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.text(st.sampled_from(" \n.,'sAΣİ") | st.characters(max_codepoint=0x2100)),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_tokenizer(encoder, texts):
    ids, bounds = encoder.encode([text.encode() for text in texts])
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, bounds[1:-1])] == expected


def test_placement_minimizes_sum_of_squared_gap_counts():
    def sum_of_squares(gaps):
        return sum(
            count * count for gap, count in Counter(gaps.values()).items() if gap
        )

    packer = SumOfSquaresPacker(20)
    gaps = {}
    rng = random.Random(1)
    for length in rng.choices(range(1, 21), k=400):
        candidate_costs = [
            sum_of_squares(gaps | {sequence_id: gap - length})
            for sequence_id, gap in gaps.items()
            if gap >= length
        ]
        sequence_id, offset = packer.place(length)
        assert (sequence_id in gaps) == bool(candidate_costs)
        assert offset == 20 - gaps.get(sequence_id, 20)
        gaps[sequence_id] = 20 - offset - length
        assert sum_of_squares(gaps) == min(
            candidate_costs, default=sum_of_squares(gaps)
        )


def test_packs_sample_documents_into_near_optimal_sequence_count(spark, medium_tables):
    packed_df = queries.packed_sequences(spark, medium_tables)
    expected = reference_chunks(
        read_sample_rows(medium_tables, "documents", "doc_id", "text"), 4096
    )
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected],
    )
    sizes = get_sequence_sizes(packed_df.collect())
    assert max(sizes) <= 4096
    assert len(sizes) <= math.ceil(sum(sizes) / 4096) + 1


def test_edge_case_rows_pack_independently_of_partitioning_and_reassemble(spark):
    rows = make_edge_case_rows() + [
        (100 + seed, generate_text(seed % 9, seed)) for seed in range(60)
    ]
    packed_df, repacked_df = (
        pack_documents(
            df,
            get_tokenizer_path(queries.TOKENIZER),
            capacity=500,
            documents_per_shard=20,
        )
        for df in (table(spark, rows), table(spark, rows[::-1]).coalesce(1))
    )
    chunks = packed_df.collect()
    assert_same_rows(repacked_df, chunks)
    assert Counter(chunk[:5] for chunk in chunks) == Counter(
        reference_chunks(rows, 500)
    )
    assert max(get_sequence_sizes(chunks)) == 500
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[chunk.sequence_id].startswith(chunk.token_ids, 4 * chunk.offset)
        for chunk in chunks
    )


def test_empty_table_produces_no_chunks(spark):
    assert (
        pack_documents(
            table(spark, []), get_tokenizer_path(queries.TOKENIZER)
        ).collect()
        == []
    )
