import random
from collections import Counter

import pytest

from stridelake.llm.quality_rules import (
    apply_quality_rules,
    drop_low_quality,
    fit_beta_prior,
)
from tests.llm.corpus import (
    sorted_rows,
    make_documents_df,
    edge_case_rows,
    reference_tokenize,
    generate_text,
    ngrams,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(doc_id, text, *_):
    words = reference_tokenize(text, lower=False)
    lines = [line for line in (text or "").split("\n") if reference_tokenize(line)]
    ngram_counts = Counter(ngrams(words, 5))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams(words, 5))
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_counts_match_reference(spark):
    boundary_text = f"a b c d e {generate_text(1, 40)} a b c d e"
    rows = [
        (1, boundary_text),
        (2, boundary_text.replace(generate_text(1, 40), generate_text(1, 39))),
        (3, generate_text(3, 10)),
        *edge_case_rows(),
    ]
    report = apply_quality_rules(make_documents_df(spark, rows, clashing=True))
    assert sorted_rows(report.select(BASE_COLUMNS)) == sorted_rows(
        reference_counts(*row) for row in rows
    )
    assert sorted_rows(
        report.filter("doc_id IN (1, 2, 3)").select("doc_id", "kept")
    ) == [(1, True), (2, False), (3, True)]


def test_rejects_only_hosts_with_many_failures(spark):
    hosts = {f"good{i}.example": (36, 4) for i in range(12)}
    hosts |= {
        "https://WWW.spam.example/page?x": (5, 60),
        "tiny.example": (1, 2),
        None: (3, 30),
    }
    texts = [
        (generate_text((host, i), 40) if i < n_clean else "too short", "en", host)
        for host, (n_clean, n_failing) in hosts.items()
        for i in range(n_clean + n_failing)
    ]
    docs = make_documents_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(texts)], clashing=True
    )
    report = apply_quality_rules(docs).collect()
    assert {row.host for row in report if row.host_rejected} == {"spam.example"}
    retained_counts = Counter(
        row.host for row in report if row.kept and "good" not in str(row.host)
    )
    assert retained_counts == {"tiny.example": 1, None: 3}
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert sorted_rows(filtered_df) == sorted_rows(
        docs.filter(docs.doc_id.isin([row.doc_id for row in report if row.kept]))
    )


def test_additional_rules_reject_low_quality_texts_that_pass_base_rules(spark):
    clean_text = generate_text(1, 80)
    low_quality_texts = [
        clean_text.upper(),
        clean_text.replace(" ", " | "),
        f"{clean_text}\n" + "\n".join(f"a\nb\nc\n{n}" for n in range(9)),
    ]
    report = apply_quality_rules(
        make_documents_df(spark, enumerate([clean_text, *low_quality_texts]))
    )
    assert sorted_rows(report.select("doc_id", "base_failed", "kept")) == [
        (n, False, n == 0) for n in range(4)
    ]


def test_beta_prior_recovers_host_failure_rate_distribution(spark):
    rng = random.Random(1)
    hosts = [
        (n_docs, rng.binomialvariate(n_docs, rng.betavariate(2, 8)))
        for n_docs in rng.choices(range(5, 200), k=4000)
    ]
    assert fit_beta_prior(
        spark.createDataFrame(hosts, ["documents", "failures"])
    ) == pytest.approx((2, 8), rel=0.1)


def test_empty_table(spark):
    assert apply_quality_rules(make_documents_df(spark, [])).isEmpty()
