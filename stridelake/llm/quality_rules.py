"""Heuristic document quality filters, and rejection of hosts whose documents mostly fail them.

Each host's failure rate is shrunk towards the mean across hosts, using a beta prior fitted to all hosts. A host is
therefore not rejected for two bad pages, while one with thousands loses even the pages that pass the rules.
"""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.arrays import GOLDEN_GAMMA, coverage_mask, group_sums, window_hashes
from stridelake.llm.batches import map_texts_to_struct
from stridelake.llm.words import WHITESPACE, Words
from stridelake.scratch import materialize_result, materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_COUNT_FIELDS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_capitals".split()
)

# Exclude UTF-8 continuation bytes so that each code point is counted once.
_WORD_CHARACTERS = bytes(
    code for code in range(256) if code not in WHITESPACE and code >> 6 != 0b10
)

# Matches a bare hostname or a URL; the scheme, user info and "www." are optional.
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/@]*@)?(?:www\.)?([^/:?#]*)"

# Lower and upper bounds on the prior's effective sample size, in documents.
_PRIOR_STRENGTH_RANGE = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A document fails below ``min_words`` or above any maximum; the first two are the base rules.

    A host is rejected if its smoothed pass rate is below ``min_relative_pass_rate`` times the mean across hosts.
    """

    min_words: int = 10
    max_repeat_word_percent: int = 20
    max_symbols_per_100_words: int = 25
    max_duplicate_line_percent: int = 50
    max_capital_percent: int = 40
    min_relative_pass_rate: float = 0.5

    def base_failed(self, counts: Column) -> Column:
        is_repetitive = (
            100 * counts["n_repeat_words"]
            > self.max_repeat_word_percent * counts["n_words"]
        )
        return (counts["n_words"] < self.min_words) | is_repetitive

    def failed(self, counts: Column) -> Column:
        return (
            self.base_failed(counts)
            | (
                100 * counts["n_symbols"]
                > self.max_symbols_per_100_words * counts["n_words"]
            )
            | (
                100 * counts["n_dup_lines"]
                > self.max_duplicate_line_percent * counts["n_lines"]
            )
            | (
                100 * counts["n_capitals"]
                > self.max_capital_percent * counts["word_chars"]
            )
        )


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    keys = (
        window_hashes(words.hashes, REPEAT_WINDOW)[starts]
        + words.owners[starts].view(np.uint64) * GOLDEN_GAMMA
    )
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = starts[order[np.concatenate([duplicate_idx, duplicate_idx + 1])]]
    return group_sums(
        coverage_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words)),
        words.bounds,
    )


def _compute_text_counts(texts: list[bytes]) -> dict:
    words = Words(texts, lower=False)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return {
        "n_words": words.counts,
        "word_chars": words.count_bytes(_WORD_CHARACTERS),
        "n_symbols": words.count_bytes(SYMBOLS),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_capitals": words.count_bytes(string.ascii_uppercase.encode()),
    }


def text_counts(text: Column | str) -> Column:
    """Return a struct of the counts used by the rules. Words are split on ASCII whitespace; blank lines are ignored.

    ``word_chars`` is measured in code points, ``n_dup_lines`` counts lines that duplicate an earlier line, and
    ``n_repeat_words`` counts the words covered by 5-grams that occur more than once in the text.
    """
    return map_texts_to_struct(
        _compute_text_counts,
        ", ".join(f"{name} bigint" for name in _COUNT_FIELDS),
        text,
    )


def extract_host(source: Column | str) -> Column:
    """Extract the lowercase host from a URL or hostname, or return null if there is none."""
    return F.nullif(
        F.regexp_extract(F.lower(F.trim(source)), _HOST_PATTERN, 1), F.lit("")
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate alpha and beta from per-host ``documents`` and ``failures`` by the beta-binomial method of moments.

    Hosts are weighted equally so that the largest one does not dominate the prior.
    """
    failure_rate = F.col("failures") / F.col("documents")
    mean, variance, noise = host_stats.agg(
        F.avg(failure_rate), F.var_pop(failure_rate), F.avg(1 / F.col("documents"))
    ).first()
    if mean is None:
        return 1.0, 1.0
    min_strength, max_strength = _PRIOR_STRENGTH_RANGE
    correlation = (
        (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        if variance and noise < 1
        else 0.0
    )
    strength = (
        min(max(1 / correlation - 1, min_strength), max_strength)
        if correlation > 0
        else max_strength
    )
    return mean * strength, (1 - mean) * strength


@materialize_result
def evaluate_hosts(outcomes: DataFrame, min_relative_pass_rate: float) -> DataFrame:
    """Aggregate per-document ``failed`` flags by ``host`` into a smoothed ``host_failure_rate`` and ``host_rejected``."""
    aggregations = F.count("*").alias("documents"), F.count_if("failed").alias(
        "failures"
    )
    host_stats = materialize(
        outcomes.filter(F.col("host").isNotNull()).groupBy("host").agg(*aggregations)
    )
    alpha, beta = fit_beta_prior(host_stats)
    failure_rate = F.round(
        (F.col("failures") + alpha) / (F.col("documents") + alpha + beta), 9
    )
    is_rejected = 1 - failure_rate < min_relative_pass_rate * beta / (alpha + beta)
    return host_stats.select(
        "host",
        failure_rate.alias("host_failure_rate"),
        is_rejected.alias("host_rejected"),
    )


def _evaluate_documents(docs: DataFrame, rules: QualityRules) -> DataFrame:
    counts = F.col("counts")
    return docs.select(
        "doc_id",
        extract_host("source").alias("host"),
        text_counts("text").alias("counts"),
    ).select(
        "doc_id",
        "host",
        "counts.*",
        rules.base_failed(counts).alias("base_failed"),
        rules.failed(counts).alias("failed"),
    )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Report each document's counts, rule results and host status, given ``doc_id``, ``text`` and ``source``.

    A document is ``kept`` if it passes every rule and its host is not rejected. Empty text fails the length rule.
    Documents without a host are evaluated on the rules alone. Duplicate rows each count towards their host's rate.
    """
    outcomes = materialize(_evaluate_documents(docs, rules))
    is_host_rejected = F.coalesce("host_rejected", F.lit(False))
    return outcomes.join(
        evaluate_hosts(outcomes, rules.min_relative_pass_rate), "host", "left"
    ).select(
        "doc_id",
        *_COUNT_FIELDS[:5],
        "base_failed",
        (~F.col("failed") & ~is_host_rejected).alias("kept"),
        *_COUNT_FIELDS[5:],
        "failed",
        "host",
        "host_failure_rate",
        is_host_rejected.alias("host_rejected"),
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows kept by :func:`apply_quality_rules`. Counts are computed twice to avoid shuffling text by id."""
    host_results = evaluate_hosts(
        _evaluate_documents(docs, rules), rules.min_relative_pass_rate
    )
    rejected_hosts = materialize(host_results.filter("host_rejected").select("host"))
    passing_docs = docs.filter(~rules.failed(text_counts("text")))
    return passing_docs.join(
        rejected_hosts,
        extract_host(passing_docs["source"]) == rejected_hosts["host"],
        "left_anti",
    )
