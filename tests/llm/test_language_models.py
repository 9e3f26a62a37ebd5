import math
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from stridelake.llm import context_mixing
from stridelake.llm.context_mixing import _Stream, train_predictors, with_code_length
from stridelake.llm.unigrams import score_unigrams
from stridelake.llm.weights import BROADCAST_NGRAMS_CONF
from stridelake.session import session_settings
from tests.llm.corpus import (
    sorted_rows,
    make_documents_df,
    edge_case_rows,
    reference_tokenize,
    generate_text,
)

TRAINING_ROWS = [(doc_id, generate_text(doc_id, 400)) for doc_id in range(60)]


def reference_unigram_scores(rows, training_rows):
    counts = Counter(
        token
        for row in training_rows
        for token in [*reference_tokenize(row[1]), " end"]
    )
    total = counts.total()
    for doc_id, text, *_ in rows:
        token_counts = [counts[token] for token in [*reference_tokenize(text), " end"]]
        score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        yield str(doc_id), len(token_counts), sum(map(bool, token_counts)), total, score


def assert_scores(actual, expected):
    actual = sorted(
        (str(row.doc_id), row.n_tokens, row.n_known, row.train_tokens, row.base_score)
        for row in actual
    )
    assert actual == [
        (*row[:-1], pytest.approx(row[-1], rel=1e-9)) for row in sorted(expected)
    ]


@pytest.fixture(scope="module")
def predictors(spark):
    return train_predictors(
        make_documents_df(spark, TRAINING_ROWS, clashing=True), slot_bits=14
    )


def collect_code_lengths(docs, predictors):
    return dict(with_code_length(docs, predictors).select("doc_id", "coded").collect())


@pytest.mark.parametrize("head_size", ["1000000", "20"])
def test_unigram_scores_match_reference(spark, head_size):
    rows = [*TRAINING_ROWS[:10], *edge_case_rows()]
    with session_settings(spark, {BROADCAST_NGRAMS_CONF: head_size}):
        actual = score_unigrams(
            make_documents_df(spark, rows, clashing=True),
            make_documents_df(spark, rows[::2]),
            "doc_id",
        )
    assert_scores(actual.collect(), reference_unigram_scores(rows, rows[::2]))


def test_held_out_code_length_is_close_to_source_entropy(spark, predictors):
    text = generate_text("held out", 5000)
    # Each word has 1-4 syllables, each sampled uniformly from 10 options.
    entropy = 5000 * (2 + 2.5 * math.log2(10)) / len(text)
    assert (
        entropy
        < collect_code_lengths(make_documents_df(spark, [(1, text)]), predictors)[
            1
        ].bits_per_byte
        < 1.1 * entropy
    )


def test_mixer_adapts_within_document(spark, predictors):
    foreign_text = generate_text(
        "foreign", 6000, "ak ol im ren ut ahs ev bo ir nad".split()
    )
    scores = collect_code_lengths(
        make_documents_df(
            spark,
            [
                (1, foreign_text[:120]),
                (2, foreign_text),
                (3, generate_text("native", 6000)),
            ],
        ),
        predictors,
    )
    assert (
        scores[3].bits_per_byte
        < scores[2].bits_per_byte
        < 0.9 * scores[1].bits_per_byte
    )


def test_probabilities_of_distinct_texts_sum_to_at_most_one(spark):
    texts = [
        " ".join(words)
        for size in range(5)
        for words in product(["a", "é", "abababab"], repeat=size)
    ]
    trained = train_predictors(
        make_documents_df(spark, enumerate(texts * 20)), slot_bits=14
    )
    scores = collect_code_lengths(
        make_documents_df(spark, enumerate(texts)), trained
    ).values()
    assert 0.3 < sum(10**score.log10_probability for score in scores) <= 1


def test_accent_increases_probability_of_later_words_in_same_language(spark):
    shared = "and then some more words"
    trained = train_predictors(
        make_documents_df(spark, enumerate([f"é {shared} oui", f"ü {shared} ja"] * 50)),
        slot_bits=14,
    )
    scores = collect_code_lengths(
        make_documents_df(spark, [(1, f"é {shared} oui"), (2, f"ü {shared} oui")]),
        trained,
    )
    assert scores[1].log10_probability > scores[2].log10_probability + 1


def test_scoring_and_training_are_independent_of_partitioning(spark, predictors):
    rows = list(enumerate(row[1] for row in [*TRAINING_ROWS[:5], *edge_case_rows()]))
    docs = make_documents_df(spark, rows, clashing=True)
    coalesced_scores = collect_code_lengths(docs.coalesce(1), predictors)
    repartitioned_scores = collect_code_lengths(
        docs.repartition(8, "doc_id"), predictors
    )
    assert coalesced_scores == {
        doc_id: pytest.approx(score) for doc_id, score in repartitioned_scores.items()
    }
    assert all(
        -math.inf < score.log10_probability < 0 for score in coalesced_scores.values()
    )
    retrained = train_predictors(
        make_documents_df(spark, TRAINING_ROWS).coalesce(1), slot_bits=14
    )
    assert sorted_rows(retrained.table) == sorted_rows(predictors.table)


def test_unrelated_contexts_do_not_affect_score(spark):
    # The scored and training texts share no letters, so only letter-free contexts overlap, with equal counts in both runs.
    docs = make_documents_df(
        spark, [(1, generate_text("apart", 200, "ab cd ef gh".split()))]
    )
    scores = []
    for digits in ("0123456789", "9876543210"):
        training_rows = [
            (doc_id, generate_text(doc_id, 400, digits)) for doc_id in range(20)
        ]
        scores.append(
            collect_code_lengths(
                docs,
                train_predictors(make_documents_df(spark, training_rows), slot_bits=10),
            )[1]
        )
    assert scores[0] == pytest.approx(scores[1])


def test_scores_are_independent_of_broadcast_size(spark):
    training_df = make_documents_df(spark, TRAINING_ROWS)
    docs = make_documents_df(
        spark,
        enumerate(row[1] for row in [*TRAINING_ROWS[:5], *edge_case_rows()]),
        clashing=True,
    )
    small, large = (train_predictors(training_df, slot_bits=bits) for bits in (10, 18))
    assert collect_code_lengths(docs, small) == {
        doc_id: pytest.approx(score)
        for doc_id, score in collect_code_lengths(docs, large).items()
    }
    assert large.rare.isEmpty() and not small.rare.isEmpty()


def test_odds_match_reference_context_counts(spark):
    def get_bit_prefixes(key):
        return [(bit, key >> (7 - bit)) for bit in range(8)]

    trained = train_predictors(
        make_documents_df(spark, TRAINING_ROWS[:10]), slot_bits=10
    )
    training_keys = (
        _Stream([text.encode() for _, text in TRAINING_ROWS[:10]]).keys.ravel().tolist()
    )
    counts = Counter(
        prefix for key in training_keys for prefix in get_bit_prefixes(key)
    )
    keys = _Stream(
        [generate_text("mixed", 300, "ka lo mi ner tu shy vé ox".split()).encode()]
    ).keys
    expected = [
        round(
            8 * math.log((counts[bit, prefix] + 0.1) / (counts[bit, prefix ^ 1] + 0.1))
        )
        for key in keys.ravel().tolist()
        for bit, prefix in get_bit_prefixes(key)
    ]
    actual = trained.frequent.value.odds(
        keys, trained.rare.toArrow()["entries"].combine_chunks()
    )
    assert actual.view(np.int8).ravel().tolist() == expected


def reference_counts(texts):
    key_counts = Counter()
    for keys, counts in context_mixing._count_text_keys(pa.array(texts)):
        key_counts.update(dict(zip(keys.tolist(), counts.tolist())))
    return key_counts


@pytest.mark.parametrize("held", [1, 1 << 21])
def test_preaggregated_counts_match_direct_key_counts(monkeypatch, held):
    texts = [
        text.encode()
        for text in [
            "",
            "a",
            "é" + "k" * 40,
            "ü abcd abcde " * 9,
            *dict(TRAINING_ROWS[:9]).values(),
        ]
    ]
    monkeypatch.setattr(context_mixing, "_SORTED_BYTES", 5000)
    monkeypatch.setattr(context_mixing, "_SITUATIONS_HELD", held)
    for batch in (texts, texts[:1]):
        assert reference_counts(batch) == Counter(_Stream(batch).keys.ravel().tolist())


def test_training_sort_input_is_less_than_half_of_key_count(monkeypatch):
    sizes = []
    original_tally_of = context_mixing.tally_of
    monkeypatch.setattr(
        context_mixing,
        "tally_of",
        lambda arrays: sizes.extend(map(len, arrays)) or original_tally_of(arrays),
    )
    total_keys = reference_counts([text.encode() for _, text in TRAINING_ROWS]).total()
    assert 0 < sum(sizes) < total_keys / 2


def test_match_model_predicts_from_latest_matching_context_in_same_text():
    texts = [
        "",
        "",
        "k" * 30,
        generate_text("long", 20_000),
        *[generate_text("twice", 50)] * 2,
    ]
    texts, expected = [
        context_mixing._normalize_text(text.encode()) for text in texts
    ], []
    for text in texts:
        padded, next_byte_by_context = b" " * 8 + text, {}
        for position, byte in enumerate(text):
            expected.append(
                next_byte_by_context.get(padded[position : position + 8], 0)
            )
            next_byte_by_context[padded[position : position + 8]] = byte
    assert context_mixing._ByteContexts.of_texts(texts).predicted.tolist() == expected


def reference_mixing(odds, states):
    """Compute a text's log10 probability bit by bit, with an AdaGrad weight update after each block."""
    weights = np.append(context_mixing._INITIAL_WEIGHTS.repeat(2, axis=0), np.ones(8))
    gradients = np.zeros(32)
    squared_gradient_sums = np.full(32, 4.0)
    nats = 0
    block_size = 128
    block_end = 128
    for position, (quantized_logits, state) in enumerate(
        zip(odds[..., None].view(np.int8).transpose(1, 2, 0), states), start=1
    ):
        for bit, inputs in enumerate(quantized_logits.astype(np.float32) / 8):
            weight_indices = 8 * state + 4 * (bit // 4) + np.arange(4)
            mixed_logit = float(
                sum(weights[weight_indices].astype(np.float32) * inputs)
            )
            scale_index = 24 + min(int(abs(mixed_logit)), 7)
            probability = 1 / (1 + math.exp(-mixed_logit * weights[scale_index]))
            nats -= math.log(probability)
            gradients[weight_indices] += (1 - probability) * inputs
            gradients[scale_index] += (1 - probability) * mixed_logit
        if position == block_end:
            squared_gradient_sums += gradients**2
            weights += (
                np.repeat([0.04, 0.02], [24, 8])
                * gradients
                / np.sqrt(squared_gradient_sums)
            )
            gradients[:], block_size = 0, min(2 * block_size, 2048)
            block_end += block_size
    return -nats / math.log(10)


def test_scores_match_reference_mixing(spark, predictors):
    texts = [
        "",
        "k" * 126,
        "k" * 127,
        generate_text("long", 1200),
        f"{generate_text('again', 30)} " * 6,
    ]
    scores = collect_code_lengths(
        make_documents_df(spark, enumerate(texts)), predictors
    )
    rare_entries = predictors.rare.toArrow()["entries"].combine_chunks()
    for doc_id, text in enumerate(texts):
        stream = _Stream([text.encode()])
        expected = reference_mixing(
            predictors.frequent.value.odds(stream.keys, rare_entries), stream.states
        )
        assert scores[doc_id].log10_probability == pytest.approx(expected)


def test_duplicate_texts_are_scored_once(predictors, monkeypatch):
    texts = [b"ka lo", b"mi", b"ka lo", b"ka lo"]
    streamed_texts = []
    monkeypatch.setattr(
        context_mixing,
        "_Stream",
        lambda batch: streamed_texts.extend(batch) or _Stream(batch),
    )
    scores = context_mixing._compute_code_lengths(
        predictors.frequent, texts, pa.array([[]] * 4, pa.list_(pa.binary()))
    )
    first, other, *duplicates = scores["log10_probability"]
    assert (
        streamed_texts == texts[:2] and duplicates == [first, first] and other != first
    )


def test_lookup_join_skips_contexts_that_cannot_be_in_rare_table(spark):
    trained = train_predictors(
        make_documents_df(spark, TRAINING_ROWS[:2]), slot_bits=14
    )
    lookup_contexts = context_mixing._find_missing_contexts(
        trained.frequent, [b"quite unheard of"]
    )["contexts"]
    assert trained.rare.isEmpty() and lookup_contexts.to_pylist() == [[]]


def test_untrained_model_uses_eight_bits_per_byte(spark):
    empty_df = make_documents_df(spark, [])
    docs = make_documents_df(spark, [(1, None), (2, " Two\n words ")])
    scores = collect_code_lengths(docs, train_predictors(empty_df, slot_bits=10))
    assert scores == {
        doc_id: pytest.approx((-size * math.log10(256), 8))
        for doc_id, size in ((1, 1), (2, 11))
    }
    assert_scores(
        score_unigrams(docs, empty_df, "doc_id").collect(),
        [("1", 1, 0, 0, 0), ("2", 3, 0, 0, 0)],
    )
