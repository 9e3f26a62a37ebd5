import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stridelake.llm.decontamination import (
    SearchConfig,
    drop_contaminated,
    find_contamination,
    longest_matches,
)
from stridelake.llm.suffix_array import BARRIER, SuffixArray
from tests.llm.corpus import (
    sorted_rows,
    make_documents_df,
    edge_case_rows,
    reference_tokenize,
    generate_text,
    ngrams,
)

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return reference_tokenize(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def reference_report(rows, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        for ngram in ngrams(tokenize(text), min(10, len(tokenize(text)) or 1)):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text, *_ in rows:
        words = tokenize(text)
        matches = [
            (start, ngram)
            for n in ngram_sizes
            for start, ngram in enumerate(ngrams(words, n))
            if ngram in item_ids_by_ngram
        ]
        hit_positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        yield doc_id, len(words), len(hit_positions), sorted(
            {
                matched_id
                for _, ngram in matches
                for matched_id in item_ids_by_ngram[ngram]
            }
        )


def make_contaminated_corpus():
    rng = random.Random(2)
    long_texts = [generate_text(("item", i), 30) for i in range(6)]
    items = [
        *enumerate(long_texts),
        (10, long_texts[0]),
        (3, long_texts[3]),
        (11, "Two, three!"),
        (12, "echo " * 15),
    ]
    items += [(13, "?"), (14, None)]

    def sample_excerpt():
        start = rng.randrange(15)
        return rng.choice([" ", ", ", "\n_"]).join(
            rng.choice(long_texts).split()[start : start + rng.randint(8, 14)]
        )

    rows = [
        (
            doc_id,
            f"{sample_excerpt()} {generate_text(doc_id, 20)} {sample_excerpt().upper()} {sample_excerpt()}",
        )
        for doc_id in range(40)
    ]
    split_excerpt_rows = [
        (50, " ".join(long_texts[1].split()[:6])),
        (51, " ".join(long_texts[1].split()[6:12])),
    ]
    return [*rows, *split_excerpt_rows, *edge_case_rows()], items


@given(
    st.lists(st.integers(BARRIER, 2), max_size=40),
    st.lists(st.integers(0, 2), min_size=1, max_size=12),
)
def test_suffix_array_finds_all_occurrences_and_longest_match(text, pattern):
    index = SuffixArray(np.array([*text, BARRIER]))
    starts = np.arange(len(pattern))
    query = np.array(pattern), starts, len(pattern) - starts
    for start, low, high, length, position in zip(
        starts, *index.occurrences(*query), *index.longest_matches(*query)
    ):
        suffix = tuple(pattern[start:])
        expected_positions = [
            i for i, ngram in enumerate(ngrams(text, len(suffix))) if ngram == suffix
        ]
        assert sorted(index.suffixes[low:high]) == expected_positions
        assert length == max(
            size
            for size in range(len(suffix) + 1)
            if suffix[:size] in ngrams(text, size)
        )
        assert tuple(text[position : position + length]) == suffix[:length]


@pytest.mark.parametrize(
    "search", [SearchConfig(), SearchConfig(shard_bytes=2000, block_bytes=700)]
)
def test_hits_match_reference_regardless_of_sharding(spark, search):
    rows, items = make_contaminated_corpus()
    docs = make_documents_df(spark, rows, clashing=True)
    benchmark = spark.createDataFrame(items, ITEM_SCHEMA)
    expected = list(reference_report(rows, items))
    report = find_contamination(docs, benchmark, search)
    assert sorted_rows(
        report.select("doc_id", "n_words", "n_hit", "item_ids")
    ) == sorted_rows(expected)
    clean_df = drop_contaminated(docs, benchmark, search)
    assert clean_df.columns == docs.columns
    assert sorted_rows(clean_df.select("doc_id")) == sorted_rows(
        (doc_id,) for doc_id, _, n_hit, _ in expected if not n_hit
    )


def test_longest_matches_reports_lengths_and_positions(spark):
    docs = make_documents_df(spark, [(1, "a b c x"), (2, "y z B c, d e"), (3, None)])
    benchmark = spark.createDataFrame(
        [(7, "a b c d e f"), (8, "q x"), (9, "none")], ITEM_SCHEMA
    )
    assert sorted_rows(longest_matches(docs, benchmark)) == [
        (7, 4, 2, 2, 1),
        (8, 1, 1, 3, 1),
    ]


def test_handles_empty_tables_and_null_item_id(spark):
    docs = make_documents_df(spark, [(1, "a b")])
    empty_benchmark = spark.createDataFrame([], ITEM_SCHEMA)
    assert sorted_rows(
        find_contamination(docs, empty_benchmark).select("n_words", "n_hit")
    ) == [(2, 0)]
    assert find_contamination(make_documents_df(spark, []), empty_benchmark).isEmpty()
    null_id_benchmark = spark.createDataFrame([(None, "b")], ITEM_SCHEMA)
    assert sorted_rows(
        find_contamination(docs, null_id_benchmark).select("n_hit", "item_ids")
    ) == [(1, [None])]
