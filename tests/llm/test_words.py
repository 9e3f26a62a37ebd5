import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from stridelake.llm.arrays import sliding_reduce, window_hashes
from stridelake.llm.sampling import bounded_sample
from stridelake.llm.words import Words
from tests.llm.corpus import EDGE_CASE_TEXTS, sorted_rows, reference_tokenize, ngrams


@given(st.lists(st.text("aAbé \n\t\x00", max_size=40), min_size=1, max_size=6))
def test_words_and_hashes_match_regex_tokenizer(texts):
    words = Words([text.encode() for text in texts])
    expected = [word for text in texts for word in reference_tokenize(text)]
    assert [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(reference_tokenize(text)) for text in texts]
    for width in (1, 3, 5):
        pairs = set(
            zip(
                ngrams(expected, width),
                window_hashes(words.hashes, width).tolist(),
                strict=True,
            )
        )
        assert (
            len(pairs)
            == len({window for window, _ in pairs})
            == len({window_hash for _, window_hash in pairs})
        )


def test_hash_covers_every_byte_of_long_words():
    long_words = [
        text.encode() for text in EDGE_CASE_TEXTS if text and len(text) == 70_000
    ]
    permuted_words = [b"a" * 8 + b"b" * 8 + b"c" * 8, b"a" * 8 + b"c" * 8 + b"b" * 8]
    assert len(set(Words(long_words + permuted_words).hashes)) == 4


@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_minimum(values, width):
    assert sliding_reduce(np.array(values), width, np.minimum).tolist() == [
        min(window) for window in ngrams(values, width)
    ]


def test_sample_is_bounded_per_stratum_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr("id", "if(id < 5, 'rare', 'common') AS kind")
    sample_df = bounded_sample(df, 50, ["kind"])
    assert dict(sample_df.groupBy("kind").count().collect()) == {
        "rare": 5,
        "common": 50,
    }
    assert sorted_rows(sample_df) == sorted_rows(
        bounded_sample(df.repartition(7), 50, ["kind"])
    )
    assert bounded_sample(df, 50).count() == 50
