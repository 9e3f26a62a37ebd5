import random
from itertools import accumulate, combinations, groupby

import pytest

from stridelake.llm.line_runs import find_near_duplicate_nodes
from stridelake.llm.paragraphs import LshConfig, paragraph_components
from stridelake.llm.substring_dedup import (
    SubstringDedupConfig,
    remove_duplicate_spans,
    deduplicate_substrings,
    find_duplicate_spans,
)
from tests.llm.corpus import (
    replace_words,
    sorted_rows,
    reference_connected_components,
    make_documents_df,
    edge_case_rows,
    reference_tokenize,
    generate_text,
    ngrams,
)


def reference_line_runs(text):
    """Yield the word range and shingles of runs of consecutive short lines (under 50 words each).

    A run has at least 50 words and is either a whole block of short lines or the shortest run
    starting or ending at one of its lines.
    """
    block_start = 0
    for is_short, line_lengths in groupby(
        filter(None, map(len, map(reference_tokenize, text.split("\n")))),
        lambda length: length < 50,
    ):
        offsets = list(accumulate(line_lengths, initial=block_start))
        for (left, start), (right, end) in combinations(enumerate(offsets), 2):
            is_minimal = offsets[right - 1] - start < 50 or end - offsets[left + 1] < 50
            if (
                is_short
                and end - start >= 50
                and (is_minimal or (start, end) == (block_start, offsets[-1]))
            ):
                yield range(start, end), set(
                    ngrams(reference_tokenize(text)[start:end], 5)
                )
        block_start = offsets[-1]


def reference_removals(rows):
    """Return the word positions to remove, keyed by document ID and reason.

    Covers near-duplicate paragraphs and line runs, and exact 50-word windows, that match a document with a lower ID.
    """
    paragraphs, min_id_by_window = [], {}
    for doc_id, text in sorted(rows):
        start = 0
        for words in map(reference_tokenize, text.split("\n")):
            if len(words) >= 20:
                paragraphs.append(
                    (doc_id, range(start, start + len(words)), set(ngrams(words, 5)))
                )
            start += len(words)
        for window in ngrams(reference_tokenize(text), 50):
            min_id_by_window.setdefault(window, doc_id)
    removed = {
        (doc_id, reason): set()
        for doc_id, _ in rows
        for reason in ("paragraph", "lines", "passage")
    }
    runs = [
        (doc_id, *run) for doc_id, text in rows for run in reference_line_runs(text)
    ]
    for doc_id, span, shingles in runs:
        if any(
            other_id < doc_id
            and 5 * len(shingles & other_shingles) >= 4 * len(shingles | other_shingles)
            for other_id, _, other_shingles in paragraphs + runs
        ):
            removed[doc_id, "lines"].update(span)
    for group in reference_connected_components(
        paragraphs,
        lambda left, right: 5 * len(left[2] & right[2]) >= 4 * len(left[2] | right[2]),
    ):
        for doc_id, span, _ in group:
            if doc_id > min(member[0] for member in group):
                removed[doc_id, "paragraph"].update(span)
    for doc_id, text in rows:
        for start, window in enumerate(ngrams(reference_tokenize(text), 50)):
            if min_id_by_window[window] < doc_id:
                removed[doc_id, "passage"].update(range(start, start + 50))
    return removed


def make_overlapping_documents():
    """Generate documents sharing paragraphs with up to six changed words, and embedded passages of varying length."""
    rng = random.Random(3)
    base_texts = [
        generate_text(i, size) for i, size in enumerate((49, 50, 90, 140, 200))
    ]

    def generate_line(seed):
        words = rng.choice(base_texts).split()
        start = rng.randrange(20)
        passage = " ".join(words[start : start + rng.choice((49, 50, 51, 80, 200))])
        mutated = replace_words(
            " ".join(words), *rng.sample(range(len(words)), rng.randint(0, 6))
        )
        return rng.choice(
            [
                mutated,
                mutated,
                f"{generate_text(seed, 40)} {passage} {generate_text((seed, 1), 40)}",
                generate_text(seed, 60),
            ]
        )

    return [
        (
            doc_id,
            "\n".join(generate_line((doc_id, n)) for n in range(rng.randint(1, 4))),
        )
        for doc_id in range(90)
    ]


def wrap_text(text, words_per_line):
    words = text.split()
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, len(words), words_per_line)
    )


@pytest.mark.parametrize("slice_size", [512, 3])
def test_duplicate_spans_match_brute_force(spark, slice_size):
    rows = make_overlapping_documents()
    expected = reference_removals(rows)
    actual = {key: set() for key in expected}
    for span in find_duplicate_spans(
        make_documents_df(spark, rows),
        SubstringDedupConfig(banding=LshConfig(slice_size=slice_size)),
    ).collect():
        actual[span.rank, span.reason].update(range(span.start, span.end))
    assert actual == expected
    assert any(
        expected[doc_id, "paragraph"] - expected[doc_id, "passage"]
        for doc_id, _ in rows
    )


def test_removes_near_duplicates_in_short_lines(spark):
    paragraph = generate_text("short", 30)
    boilerplate = generate_text("stock", 14)
    passage = generate_text("verse", 60)
    listing = generate_text("list", 300)
    cases = [
        (f"{paragraph}\n{generate_text(1, 60)}\n{boilerplate}", 0),
        (f"{boilerplate}\n{generate_text(2, 60)}\n{replace_words(paragraph, 29)}", 30),
        (passage, 0),
        (wrap_text(replace_words(passage, 30), 10), 60),
        (wrap_text(replace_words(passage, 30, mark="another"), 7), 60),
        (
            f"{generate_text(3, 19)}\n{wrap_text(replace_words(passage, 30, mark='third'), 10)}\n{generate_text(4, 19)}",
            60,
        ),
        (wrap_text(" ".join(listing.split()[:50]), 2), 0),
        # Adjacent runs in this list are near duplicates, but only the leading runs match an earlier document.
        (wrap_text(listing, 2), 54),
    ]
    texts, removed_counts = zip(*cases)
    result_df = remove_duplicate_spans(make_documents_df(spark, enumerate(texts)))
    assert sorted_rows(result_df.select("doc_id", "n_removed_words")) == sorted_rows(
        enumerate(removed_counts)
    )


def test_finds_runs_that_match_each_other_but_not_the_hub(spark):
    shingle_sets = [
        (1, range(100)),
        (2, range(30, 130)),
        (3, range(31, 131)),
        (4, range(1, 101)),
        (5, range(500, 600)),
    ]
    shingles_df = spark.createDataFrame(
        [(node, list(shingles)) for node, shingles in shingle_sets],
        "node bigint, shingles array<bigint>",
    )
    schema = "bucket bigint, node bigint, rank bigint, hub bigint, later_run boolean"
    candidates_df = spark.createDataFrame(
        [(7, node, node, 1, node > 1) for node, _ in shingle_sets], schema
    )
    assert sorted_rows(
        find_near_duplicate_nodes(candidates_df, shingles_df, LshConfig())
    ) == [(3,), (4,)]


def test_links_paragraphs_that_match_each_other_but_not_the_hub(spark):
    shingle_sets = [
        (1, range(100)),
        (2, range(30, 130)),
        (3, range(31, 131)),
        (4, range(1, 101)),
        (5, range(500, 600)),
    ]
    shingles_df = spark.createDataFrame(
        [(node, list(shingles)) for node, shingles in shingle_sets],
        "node bigint, shingles array<bigint>",
    )
    candidates_df = spark.createDataFrame(
        [(7, node, 1) for node, _ in shingle_sets],
        "bucket bigint, node bigint, hub bigint",
    )
    assert sorted_rows(
        paragraph_components(candidates_df, shingles_df, LshConfig())
    ) == [(3, 2), (4, 1)]


def test_removes_duplicate_spans_and_preserves_other_text(spark):
    passage = generate_text("passage", 60)
    unique_texts = [generate_text(("own", i), 70) for i in range(6)]
    duplicate_cases = {
        2: (
            f"{unique_texts[1]}  {passage.upper()}\t{unique_texts[2]}\n\nShort  line. ",
            f"{unique_texts[1]} {unique_texts[2]}\n\nShort  line.",
        ),
        3: (
            f"é {unique_texts[3]}\n{passage}\n{unique_texts[4]}",
            f"é {unique_texts[3]}\n{unique_texts[4]}",
        ),
        4: (f" {passage} ", ""),
        None: (f"{passage} {unique_texts[5]}", unique_texts[5]),
    }
    unchanged_rows = [
        (1, f"{unique_texts[0]} {passage}\nShort  line."),
        *edge_case_rows(),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *unchanged_rows,
            *((doc_id, text) for doc_id, (text, _) in duplicate_cases.items()),
        ],
        clashing=True,
    )
    expected = [(*row[:2], 0) for row in unchanged_rows] + [
        (doc_id, text, 60) for doc_id, (_, text) in duplicate_cases.items()
    ]
    assert sorted_rows(
        remove_duplicate_spans(docs_df).select("doc_id", "text", "n_removed_words")
    ) == sorted_rows(expected)

    deduplicated_df = deduplicate_substrings(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected_with_lengths = [
        (doc_id, text, len(text or "")) for doc_id, text, _ in expected if doc_id != 4
    ]
    assert sorted_rows(
        deduplicated_df.select("doc_id", "text", "n_chars")
    ) == sorted_rows(expected_with_lengths)


def test_lsh_tuning_meets_target_recall():
    num_bands, rows_per_band = LshConfig().tune()
    assert (num_bands, rows_per_band) == (14, 4)
    assert 1 - (1 - 0.8**rows_per_band) ** num_bands >= 0.999
    with pytest.raises(ValueError, match="recall"):
        LshConfig(threshold=0.05, max_hashes=8).tune()
