"""Test the built-in queries on the sample tables against reference implementations and held-out labels."""

import hashlib
import html
import math
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from stridelake.llm import queries
from stridelake.llm.tokenization import tokenizer_path
from tests.llm.corpus import (
    sorted_rows,
    reference_connected_components,
    reference_tokenize,
    ngrams,
)
from tests.llm.test_decontamination import reference_report
from tests.llm.test_language_models import assert_scores, reference_unigram_scores
from tests.llm.test_packing import assert_gapless
from tests.llm.test_quality_rules import BASE_COLUMNS, reference_counts
from tests.llm.test_simhash import hamming_distance, reference_fingerprint


def read(sample_dir, table_name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pylist()
    ]


@pytest.fixture(scope="module")
def rows(sample_dir):
    return read(sample_dir, "documents")


def fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def retention_rates(verdicts_df, sample_dir):
    """Return the fraction of documents kept for the low-quality and high-quality labels, in that order."""
    kept_by_id = dict(verdicts_df.select("doc_id", "kept").collect())
    labels = read(sample_dir, "labels")
    return [
        np.mean(
            [kept_by_id[doc_id] for doc_id, quality, _ in labels if quality == label]
        )
        for label in (0, 1)
    ]


def test_perplexity_quality(spark, sample_dir):
    low_quality_rate, high_quality_rate = retention_rates(
        queries.perplexity_quality(spark, sample_dir), sample_dir
    )
    assert low_quality_rate < 0.5 and high_quality_rate > 0.95


def test_main_texts(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in read(sample_dir, "pages")
    ]
    assert sorted_rows(
        queries.main_texts(spark, sample_dir).drop("confidence")
    ) == sorted_rows(expected)


def test_texts_without_repeats(spark, sample_dir, rows):
    actual = {
        row.doc_id: row
        for row in queries.texts_without_repeats(spark, sample_dir).collect()
    }
    seen_50grams, seen_20grams = set(), set()
    for doc_id, text, *_ in sorted(rows):
        words = reference_tokenize(text)
        remaining_words = reference_tokenize(actual[doc_id].text)
        assert (
            seen_50grams.isdisjoint(ngrams(remaining_words, 50))
            and len(remaining_words) == len(words) - actual[doc_id].n_removed_words
        )
        assert actual[doc_id].text == text or not seen_20grams.isdisjoint(
            ngrams(words, 20)
        )
        seen_50grams.update(ngrams(words, 50))
        seen_20grams.update(ngrams(words, 20))


def test_near_duplicate_groups(spark, sample_dir, rows):
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    groups = reference_connected_components(
        fingerprints, lambda left, right: hamming_distance(left[1], right[1]) <= 4
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", min(group)[0])
        for group in groups
        for doc_id, fingerprint in group
    ]
    assert sorted_rows(queries.near_duplicate_groups(spark, sample_dir)) == sorted_rows(
        expected
    )


def test_quality_verdicts(spark, sample_dir, rows):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    assert sorted_rows(verdicts_df.select(BASE_COLUMNS)) == sorted_rows(
        reference_counts(*row) for row in rows
    )
    low_quality_rate, high_quality_rate = retention_rates(verdicts_df, sample_dir)
    assert low_quality_rate < 0.05 and high_quality_rate > 0.95


def test_language_model_scores(spark, sample_dir, rows):
    actual = queries.language_model_scores(spark, sample_dir).collect()
    assert all(row.held_out == (fold(row.doc_id, 5) == 1) for row in actual)
    assert_scores(
        actual,
        reference_unigram_scores(rows, [row for row in rows if fold(row[0], 5) != 1]),
    )
    assert np.median([row.bits_per_byte for row in actual if row.held_out]) < 2.5
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_benchmark_overlap(spark, sample_dir, rows):
    def hash_items(items):
        return hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest()

    expected = [
        (
            doc_id,
            word_count,
            overlap_count,
            len(items),
            hash_items(items),
            overlap_count > 0,
        )
        for doc_id, word_count, overlap_count, items in reference_report(
            rows, read(sample_dir, "benchmark")
        )
    ]
    assert sorted_rows(queries.benchmark_overlap(spark, sample_dir)) == sorted_rows(
        expected
    )


def test_predicted_languages(spark, sample_dir, rows):
    actual = {
        row.doc_id: row
        for row in queries.predicted_languages(spark, sample_dir).collect()
    }
    assert all(row.held_out == (fold(doc_id, 4) == 2) for doc_id, row in actual.items())
    assert (
        np.mean(
            [
                actual[doc_id].lang_pred == lang
                for doc_id, _, lang, *_ in rows
                if actual[doc_id].held_out
            ]
        )
        > 0.97
    )


def test_packed_sequences(spark, sample_dir, rows):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    encodings = tokenizer.encode_batch(
        [row[1] for row in rows], add_special_tokens=False
    )
    expected = [
        (
            row[0],
            chunk_index,
            2048 * chunk_index,
            len(chunk),
            zlib.crc32(chunk.tobytes()),
        )
        for row, encoding in zip(rows, encodings)
        for chunk_index, chunk in enumerate(
            np.split(
                np.array([*encoding.ids, 0], "<u4"),
                range(2048, len(encoding) + 1, 2048),
            )
        )
    ]
    actual = queries.packed_sequences(spark, sample_dir).collect()
    assert sorted_rows(row[:5] for row in actual) == sorted_rows(expected)
    assert assert_gapless(actual, 2048) <= 1.005 * math.ceil(
        sum(row.length for row in actual) / 2048
    )
