import random

import pytest
from tokenizers import Tokenizer

from stridelake.llm.token_counts import (
    TokenCounter,
    apply_edit_log,
    batch_edits,
    index_tokens,
)
from stridelake.llm.tokenization import load_ranks, tokenizer_path
from stridelake.scratch import materialize
from tests.llm.corpus import (
    sorted_rows,
    make_documents_df,
    edge_case_rows,
    generate_text,
)

EDIT_LOG_SCHEMA = (
    "doc_id bigint, edit_no int, start int, length int, replacement string"
)

# Text fragments whose pre-tokenization depends on the adjacent text.
FRAGMENTS = [
    "it",
    "'",
    "s",
    "'ll",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\u00a0",
    "\x1c",
    "12",
    "!?",
    "é",
    "😀",
    "漢",
    "word",
]


@pytest.fixture(scope="module")
def encoding():
    return load_ranks(tokenizer_path("byte_bpe_50k.tiktoken"))


def test_token_counts_match_reference_tokenizer_on_edge_cases(spark, encoding):
    rows = [*edge_case_rows(), (1, f"a{' ' * 1_100_000}b")]
    reference_tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    reference_tokenizer.encode_special_tokens = True
    index_df = index_tokens(
        make_documents_df(spark, rows, clashing=True), TokenCounter.of(spark, encoding)
    )
    expected = [
        (
            row[0],
            len(reference_tokenizer.encode(row[1] or "", add_special_tokens=False)),
        )
        for row in rows
    ]
    assert sorted_rows(index_df.select("doc_id", "n_tokens")) == sorted_rows(expected)


@pytest.mark.parametrize("segment_chars", [1, 12])
def test_counts_and_segment_trees_stay_exact_across_incremental_updates(
    spark, encoding, segment_chars
):
    rng = random.Random(segment_chars)
    counter = TokenCounter.of(spark, encoding, segment_chars)

    def make_random_text(max_fragments):
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))

    texts = {doc_id: make_random_text(80) for doc_id in range(300)}
    index_df = index_tokens(make_documents_df(spark, texts.items()), counter)
    for _ in range(3):
        edits = []
        for edit_no, doc_id in enumerate(rng.choices(list(texts), k=1500)):
            start = rng.randint(0, len(texts[doc_id]) + 2)
            length = rng.choice([0, 0, 1, 2, 5, 30, 500])
            replacement = make_random_text(rng.choice([0, 1, 3, 40]))
            texts[doc_id] = (
                texts[doc_id][:start] + replacement + texts[doc_id][start + length :]
            )
            edits.append((doc_id, edit_no, start, length, replacement))
        index_df = materialize(
            apply_edit_log(
                index_df,
                spark.createDataFrame(rng.sample(edits, len(edits)), EDIT_LOG_SCHEMA),
                counter,
            )
        )
        for row in index_df.collect():
            assert (row.text, row.char_tree[1]) == (texts[row.doc_id], len(row.text))
            assert row.n_tokens == len(encoding.encode_ordinary(row.text))
            assert len(row.char_tree) == len(row.token_tree)
            for tree in (row.char_tree, row.token_tree):
                assert all(
                    tree[node] == tree[2 * node] + tree[2 * node + 1]
                    for node in range(1, len(tree) // 2)
                )


def test_edit_reencodes_only_nearby_text(spark, encoding):
    counter = TokenCounter.of(spark, encoding)
    index_df = index_tokens(
        make_documents_df(
            spark, [(1, generate_text(1, 20_000)), (2, generate_text(2, 100))]
        ),
        counter,
    )
    edited_df = apply_edit_log(
        index_df,
        spark.createDataFrame([(1, 0, 50_000, 3, "new")], EDIT_LOG_SCHEMA),
        counter,
    )
    reencoded_chars = dict(edited_df.select("doc_id", "reencoded_chars").collect())
    assert 0 < reencoded_chars[1] < 600 and reencoded_chars[2] == 0


@pytest.mark.usefixtures("fine_grained")
def test_skewed_edits_are_applied_in_bounded_batches(spark, encoding):
    counter = TokenCounter.of(spark, encoding)
    texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(4)}
    index_df = index_tokens(make_documents_df(spark, texts.items()), counter)
    edits = [(0, n // 2, n // 2 * 7, 2, f"<{n // 2}>") for n in range(100)] + [
        (1, n, n, 0, "é") for n in range(36)
    ]
    edits.append((2, 0, 5, 5, ""))
    for doc_id, _, start, length, replacement in edits:
        texts[doc_id] = (
            texts[doc_id][:start] + replacement + texts[doc_id][start + length :]
        )
    edit_log_df = spark.createDataFrame(edits[::-1], EDIT_LOG_SCHEMA)
    assert sorted(len(row.edits) for row in batch_edits(edit_log_df, 35).collect()) == [
        1,
        1,
        30,
        35,
        35,
        35,
    ]
    batched_df = apply_edit_log(index_df, edit_log_df, counter, edits_per_turn=35)
    assert dict(batched_df.select("doc_id", "text").collect()) == texts
    assert sorted_rows(batched_df) == sorted_rows(
        apply_edit_log(index_df, edit_log_df, counter)
    )


def test_handles_edge_case_edits_and_empty_tables(spark, encoding):
    counter = TokenCounter.of(spark, encoding)
    index_df = index_tokens(
        make_documents_df(spark, [(1, "a b"), (2, None), (3, "gone"), (None, "stays")]),
        counter,
    )
    edit_log = [
        (1, 1, -4, -1, "<"),
        (1, 2, None, None, ">"),
        *[(2, None, 9, 9, "x")] * 2,
        (3, 1, 0, 99, None),
    ]
    edit_log = spark.createDataFrame(
        [*edit_log, (None, 1, 0, 1, "?"), (77, 1, 0, 1, "?")], EDIT_LOG_SCHEMA
    )
    assert sorted_rows(
        apply_edit_log(index_df, edit_log, counter).select("text")
    ) == sorted_rows(zip(["<a b>", "xx", "", "stays"]))
    assert apply_edit_log(index_df, edit_log.limit(0), counter).count() == 4
    assert apply_edit_log(index_df.limit(0), edit_log, counter).isEmpty()
