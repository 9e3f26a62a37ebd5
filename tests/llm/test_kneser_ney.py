import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stridelake.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    classify_by_perplexity,
    estimate_discounts,
    compute_perplexities,
    train_ngram_model,
    select_trusted_documents,
)
from stridelake.llm.ngram_stripes import PASS_BYTES_CONFIG_KEY
from stridelake.llm.weights import BROADCAST_NGRAMS_CONF
from stridelake.session import session_settings
from tests.llm.corpus import (
    sorted_rows,
    make_documents_df,
    edge_case_rows,
    reference_tokenize,
    generate_text,
    ngrams,
)

TRUSTED_TEXTS = [generate_text(seed, 80, ["ka", "lo", "mi"]) for seed in range(40)]


class ReferenceModel:
    """Textbook recursive implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.discounts[n] = (
                0,
                *estimate_discounts(
                    *(counts_of_counts[frequency] for frequency in range(1, 5))
                ),
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        return ngrams(
            [*["<s> "] * (self.order - 1), *reference_tokenize(text), "</s> "],
            self.order,
        )

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.followers[()]) + 1)
        )
        if not (followers := self.followers.get(ngram[:-1])):
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = followers.get(ngram[-1], 0)
        backoff_mass = sum(
            discounts[min(follower_count, 3)] for follower_count in followers.values()
        )
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(followers.values())

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


@pytest.fixture(scope="module")
def model(spark):
    return train_ngram_model(
        make_documents_df(
            spark, enumerate([*TRUSTED_TEXTS, TRUSTED_TEXTS[0], None]), clashing=True
        )
    )


def test_discounts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts(100, 5, 0, 0)
        == estimate_discounts(100, 1, 50, 1)
        == FALLBACK_DISCOUNTS
    )


def test_reference_probabilities_sum_to_one():
    reference = ReferenceModel(TRUSTED_TEXTS, 3)
    for context in (("ka", "lo"), ("<s> ", "<s> "), ("new", "ka")):
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.followers[()], "new"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("head_size", ["1000000", "150", "0"])
def test_scores_match_reference_regardless_of_broadcast_size(spark, model, head_size):
    rows = [
        (1, TRUSTED_TEXTS[0]),
        (2, generate_text("new", 200, ["ka", "lo", "mi"]).upper()),
        (3, generate_text(3, 50)),
        *edge_case_rows(),
    ]
    with session_settings(spark, {BROADCAST_NGRAMS_CONF: head_size}):
        actual = compute_perplexities(
            make_documents_df(spark, rows, clashing=True), model
        ).collect()
    reference = ReferenceModel(TRUSTED_TEXTS, 3)
    expected = sorted((str(row[0]), reference.score(row[1])) for row in rows)
    scores = sorted((str(row.doc_id), row.log10_probability) for row in actual)
    assert scores == [(doc_id, pytest.approx(score)) for doc_id, score in expected]


@pytest.mark.parametrize("order", [1, 2, 4])
def test_multi_pass_scores_match_reference_with_skewed_contexts_and_duplicates(
    spark, order
):
    texts = [
        *TRUSTED_TEXTS,
        *(f"{'ka ' * 30}{generate_text(seed, 20)}" for seed in range(10)),
    ]
    rows = (
        list(
            enumerate(
                [
                    *texts[::7],
                    *[generate_text("new", 200, ["ka", "lo", "mi"])] * 5,
                    "ka " * 9,
                    None,
                ]
            )
        )
        * 2
    )
    with session_settings(spark, {PASS_BYTES_CONFIG_KEY: "15000"}):
        trained = train_ngram_model(make_documents_df(spark, enumerate(texts)), order)
        assert (
            len(trained.stripes.passes(trained.texts)) > 1
            and len(trained.stripes.crowded) >= order - 1
        )
        actual = (
            compute_perplexities(make_documents_df(spark, rows), trained)
            .select("doc_id", "log10_probability")
            .collect()
        )
    reference = ReferenceModel(texts, order)
    assert sorted(actual) == [
        (doc_id, pytest.approx(reference.score(text))) for doc_id, text in sorted(rows)
    ]


def test_extra_passes_do_not_rescan_input(spark, model):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_read(text):
        read_count.add(1)
        return text

    def score_and_count_reads(pass_bytes):
        read_count.value = 0
        docs = make_documents_df(spark, enumerate(TRUSTED_TEXTS)).withColumn(
            "text", count_read.asNondeterministic()("text")
        )
        with session_settings(spark, {PASS_BYTES_CONFIG_KEY: str(pass_bytes)}):
            return sorted_rows(compute_perplexities(docs, model)), read_count.value

    corpus_bytes = sum(map(len, TRUSTED_TEXTS))
    assert score_and_count_reads(corpus_bytes) == score_and_count_reads(
        10 * corpus_bytes
    )


def test_quantile_threshold_is_computed_per_language(spark, model):
    syllables_by_lang = {
        "near": ["ka", "lo", "mi"],
        "far": ["ka", "lo", "mi", "zu"],
        None: ["ka", "zu"],
    }
    texts = [
        (generate_text((lang, n), 300, syllables), lang)
        for lang, syllables in syllables_by_lang.items()
        for n in range(9)
    ]
    outliers = [
        (generate_text(lang, 300, ["q", "x"]), lang) for lang in syllables_by_lang
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(
            [*outliers, *texts, *[(TRUSTED_TEXTS[0], "tied")] * 4]
        )
    ]
    results = classify_by_perplexity(
        make_documents_df(spark, rows), model, quantile=0.9
    ).collect()
    assert len(results) == len(rows)
    assert sorted(row.doc_id for row in results if not row.kept) == [0, 1, 2]
    assert all(row.kept == (row.perplexity <= row.threshold) for row in results)


def test_only_high_quality_non_toxic_documents_are_trusted(spark):
    labels = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, 1),
        (2, 0, 0),
        (3, None, 0),
        (4, 1, None),
        (None, 1, 0),
    ]
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    assert sorted_rows(
        select_trusted_documents(
            make_documents_df(spark, enumerate(TRUSTED_TEXTS)), labels
        ).select("doc_id")
    ) == [(0,), (4,)]


def test_training_uses_all_trusted_documents(spark):
    rows = [(doc_id, f"ka w{doc_id} lo w{doc_id % 7}") for doc_id in range(6000)]
    labels = spark.createDataFrame(
        [(doc_id, 1, 0) for doc_id, _ in rows], "doc_id bigint, quality int, toxic int"
    )
    trained = train_ngram_model(
        select_trusted_documents(make_documents_df(spark, rows), labels)
    )
    actual = dict(
        compute_perplexities(make_documents_df(spark, rows[::200]), trained)
        .select("doc_id", "log10_probability")
        .collect()
    )
    reference = ReferenceModel([text for _, text in rows], 3)
    assert actual == {
        doc_id: pytest.approx(reference.score(text)) for doc_id, text in rows[::200]
    }


def test_empty_tables(spark, model):
    empty_df = make_documents_df(spark, [])
    assert classify_by_perplexity(empty_df, model).isEmpty()
    untrained_result = classify_by_perplexity(
        make_documents_df(spark, [(1, "a b")]), train_ngram_model(empty_df)
    )
    assert sorted_rows(untrained_result.select("perplexity", "kept")) == [(1.0, True)]
