import math
import random
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stridelake.llm.packing import (
    assemble_sequences,
    best_two_fit,
    split_into_pieces,
    pack_pieces,
)
from stridelake.llm.tokenization import TextEncoder, WordEncoder, tokenizer_path
from tests.llm.corpus import (
    sorted_rows,
    make_documents_df,
    edge_case_rows,
    generate_text,
)

TRICKY_CHARACTERS = "aS's Σİ\u0301\u00a0\x1c\x85\n\t\v1.<|>"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))


def reference_best_two_fit(lengths, capacity):
    remaining = list(lengths)
    while remaining:
        current_bin = []
        for length in sorted(remaining, reverse=True):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        swap_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(sorted(remaining, reverse=True), 2)
            if current_bin[-1] < sum(pair) <= swap_capacity
        ]
        if pairs and len(current_bin) > 1:
            remaining.append(current_bin.pop())
            for length in max(pairs, key=lambda pair: (sum(pair), pair[1])):
                current_bin.append(length)
                remaining.remove(length)
        yield current_bin


def assert_gapless(rows, capacity):
    end_offsets = {}
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets.get(row.sequence_id, 0)
        end_offsets[row.sequence_id] = row.offset + row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    lengths = [5, 4, 3, 3, 3, 2]
    assert [
        [lengths[item] for item in items] for items in best_two_fit(lengths, 10)
    ] == [[5, 3, 2], [4, 3, 3]]


@given(st.lists(st.integers(1, 30), max_size=30))
def test_bins_match_brute_force_reference(lengths):
    bins = list(best_two_fit(lengths, 30))
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert [[lengths[item] for item in items] for items in bins] == list(
        reference_best_two_fit(lengths, 30)
    )


@pytest.fixture(scope="module")
def forgetful_encoder(tokenizer):
    return WordEncoder(tokenizer, max_words=20)


@settings(deadline=None)
@given(
    st.lists(st.text(st.sampled_from(TRICKY_CHARACTERS) | st.characters(codec="utf-8")))
)
def test_word_encoder_matches_text_encoder(tokenizer, forgetful_encoder, texts):
    texts = [text.encode() for text in texts]
    assert forgetful_encoder.encode(texts) == TextEncoder(tokenizer).encode(texts)


def test_word_cache_has_low_memory_overhead(tokenizer):
    encoder = WordEncoder(tokenizer)
    text = b" ".join(b"w%d" % i for i in range(20_000))
    encoder.encode([b"first"])
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        payload_bytes = len(text) + len(encoder.encode([text])[0])
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_bytes
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes < 2 * payload_bytes


class CountingEncoder(TextEncoder):
    """Encode each text as a single token ID: the number of texts this instance has encoded so far."""

    met = 0

    def _ids(self, text):
        self.met += 1
        return np.array([self.met], "<u4")


def test_encoder_state_does_not_leak_between_tasks(spark):
    docs = spark.range(0, 100, 1, 100).selectExpr("id AS doc_id", "string(id) AS text")
    pieces = split_into_pieces(docs, CountingEncoder(None)).collect()
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in pieces] == [[1, 0]] * 100


@pytest.mark.parametrize("encoder", [TextEncoder, WordEncoder])
def test_packed_sequences_preserve_all_document_tokens(spark, tokenizer, encoder):
    rows = [
        *((n, generate_text(n, n)) for n in range(80)),
        (90, "a " * 127),
        (91, "a " * 128),
        *edge_case_rows(),
    ]
    packed = pack_pieces(
        split_into_pieces(
            make_documents_df(spark, rows, clashing=True), encoder(tokenizer), 128
        ),
        128,
        400,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    pieces = packed.collect()
    assert_gapless(pieces, 128)
    actual = [
        (*row[:3], sequences[row.sequence_id][row.offset :][: row.length].tolist())
        for row in pieces
    ]
    encoded = [
        (row[0], [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0])
        for row in rows
    ]
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, start // 128, start, ids[start : start + 128])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 128)
    )


def test_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    lengths = [min(int(rng.lognormvariate(6.2, 0.8)) + 1, 2048) for _ in range(6000)]
    pieces = spark.createDataFrame(
        list(enumerate(lengths)), "pool bigint, length bigint"
    )
    packed = pack_pieces(pieces, pool_size=2000).collect()
    assert assert_gapless(packed, 2048) <= 1.003 * math.ceil(sum(lengths) / 2048)
    assert sorted_rows(packed) == sorted_rows(
        pack_pieces(pieces.repartition(5), pool_size=2000)
    )


def test_heavily_duplicated_rows_are_packed_in_chunks(spark):
    packed = pack_pieces(
        spark.range(25_000).selectExpr("3L AS length"), 10, pool_size=100
    ).collect()
    assert len(packed) == 25_000 and assert_gapless(packed, 10) < 8340


def test_packing_raises_on_oversized_or_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.createDataFrame([(11,), (None,), (3,)], "length bigint"), 10)
