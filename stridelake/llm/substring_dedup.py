"""Substring deduplication: remove long spans that also occur in a document with a lower id.

Exact and near-duplicate paragraphs are found by MinHash LSH (:mod:`paragraphs`), and each cluster is kept only in its
first document. Runs of short lines also use LSH (:mod:`line_runs`). A passage copied into the middle of a paragraph
does not make the paragraphs similar, so an exact match on word windows (:mod:`passages`) follows. The corpus is
scanned three times: to compute sketches, to hash the few candidate spans, and to remove the duplicates.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.arrays import (
    coverage_mask,
    expand_ranges,
    build_list_array,
    window_hashes,
)
from stridelake.llm.batches import map_texts_to_struct
from stridelake.llm.identity import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    with_document_key,
)
from stridelake.llm.line_runs import (
    find_near_duplicate_nodes,
    find_run_collisions,
    find_short_line_runs,
)
from stridelake.llm.paragraphs import (
    SKETCHES_DDL,
    LshConfig,
    find_bucket_collisions,
    find_long_lines,
    paragraph_components,
    sketch_spans,
)
from stridelake.llm.passages import (
    RUNS_DDL,
    find_anchored_runs,
    find_recurring_runs,
    find_repeated_windows,
)
from stridelake.llm.words import Words
from stridelake.operators.lookups import join_skewed
from stridelake.scratch import materialize_result, materialize

_SPAN_COLUMNS = [*DOCUMENT_KEY_COLUMNS, "start", "end"]


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Deduplication thresholds: ``min_words`` for passages and line runs, ``min_paragraph_words`` for paragraphs.

    Shorter spans, such as stock phrases, are not deduplicated.
    """

    min_words: int = 50
    banding: LshConfig = LshConfig()
    min_paragraph_words: int = 20


def _sketch_texts(settings: SubstringDedupConfig, texts: list[bytes]) -> dict:
    words = Words(texts)
    paragraphs = find_long_lines(
        words, min(settings.min_paragraph_words, settings.min_words)
    )
    return {
        "paragraphs": sketch_spans(words, *paragraphs, settings.banding),
        "line_runs": sketch_spans(
            words, *find_short_line_runs(words, settings.min_words), settings.banding
        ),
        "runs": find_anchored_runs(words, settings.min_words),
    }


def _span_positions(
    words: Words, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's text index and its start and end offsets into the batch's ``words``."""
    text_indices = spans.value_parent_indices().to_numpy()
    flat_spans = spans.flatten()
    return text_indices, *(
        words.bounds[text_indices] + flat_spans.field(name).to_numpy()
        for name in ("start", "end")
    )


def _hash_spans(texts: list[bytes], requests: pa.ListArray) -> dict:
    words = Words(texts)
    text_indices, starts, ends = _span_positions(words, requests)
    widths = requests.flatten().field("width").to_numpy()
    request_indices, positions = expand_ranges(starts, ends - starts - widths + 1)
    hashes = np.empty(len(positions), np.uint64)
    for width in np.unique(widths).tolist():
        width_mask = widths[request_indices] == width
        hashes[width_mask] = window_hashes(words.hashes, width)[positions[width_mask]]
    return {
        "hashes": build_list_array(
            text_indices,
            len(texts),
            build_list_array(request_indices, len(text_indices), hashes.view(np.int64)),
        )
    }


def _with_hashes(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """Add a ``hashes`` column with the hash of every ``width``-word window in each requested span."""
    request = F.struct("node", "start", "end", "width")
    requests_by_doc = requests.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.collect_set(request).alias("request")
    )
    matched_docs = (
        docs.select(*document_key(), "text")
        .join(requests_by_doc, DOCUMENT_KEY_COLUMNS)
        .dropDuplicates(DOCUMENT_KEY_COLUMNS)
    )
    hashes = map_texts_to_struct(
        _hash_spans, "hashes array<array<bigint>>", "text", F.col("request")
    )["hashes"]
    hashed_docs = matched_docs.select(
        *DOCUMENT_KEY_COLUMNS, "request", hashes.alias("hashes")
    )
    return hashed_docs.select(
        *DOCUMENT_KEY_COLUMNS, F.inline(F.arrays_zip("request", "hashes"))
    ).select(*DOCUMENT_KEY_COLUMNS, "request.*", "hashes")


def _find_duplicate_paragraphs(
    paragraphs: DataFrame, components: DataFrame
) -> DataFrame:
    clustered = paragraphs.join(components, "node", "left").select(
        *_SPAN_COLUMNS, F.coalesce("parent", "node").alias("node")
    )
    clustered = materialize(clustered)
    first_ranks = clustered.groupBy("node").agg(F.min("rank").alias("first_rank"))
    return join_skewed(clustered, first_ranks, ["node"]).filter(
        F.col("rank") > F.col("first_rank")
    )


@materialize_result
def find_duplicate_spans(
    docs: DataFrame, settings: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return the spans to remove: the document key, word offsets ``start`` and ``end`` (exclusive), and ``reason``.

    ``reason`` is ``paragraph``, ``lines`` or ``passage``, and spans may overlap. A paragraph is a single line. Words
    are split on ASCII whitespace, only A-Z are lowercased, and word sequences are compared by 64-bit hash. Duplicates
    within a document or between rows with the same id are kept; rows with a null id count as one document, ranked last.
    """
    sketch = map_texts_to_struct(
        partial(_sketch_texts, settings),
        f"paragraphs {SKETCHES_DDL}, line_runs {SKETCHES_DDL}, runs {RUNS_DDL}",
        "text",
    )
    sketches = materialize(
        docs.select(*document_key(), sketch.alias("sketch")).select(
            *DOCUMENT_KEY_COLUMNS, "sketch.*"
        )
    )
    paragraphs = sketches.select(*DOCUMENT_KEY_COLUMNS, F.inline("paragraphs"))
    line_runs = sketches.select(*DOCUMENT_KEY_COLUMNS, F.inline("line_runs"))
    lines = line_runs.withColumn("is_run", F.lit(True)).union(
        paragraphs.withColumn("is_run", F.lit(False))
    )
    line_collisions = find_run_collisions(lines)
    representative = F.min(F.struct(*_SPAN_COLUMNS, "buckets")).alias("example")
    distinct_paragraphs = paragraphs.groupBy("node").agg(
        representative, F.count("*").alias("copies")
    )
    distinct_paragraphs = materialize(
        distinct_paragraphs.select("node", "copies", "example.*")
    )
    paragraph_collisions = find_bucket_collisions(distinct_paragraphs)
    runs = find_recurring_runs(sketches.select(*DOCUMENT_KEY_COLUMNS, F.inline("runs")))

    candidate_nodes = (
        paragraph_collisions.select("node")
        .union(line_collisions.select("node"))
        .distinct()
    )
    candidates = (
        join_skewed(lines, candidate_nodes, ["node"])
        .groupBy("node")
        .agg(F.min(F.struct(*_SPAN_COLUMNS)).alias("example"))
    )
    requests = candidates.select(
        "node", "example.*", F.lit(settings.banding.shingle_words).alias("width")
    ).unionByName(
        runs.filter(~F.col("is_copy")).withColumn("width", F.lit(settings.min_words)),
        allowMissingColumns=True,
    )
    hashed_spans = materialize(_with_hashes(requests, docs))

    shingles = hashed_spans.filter(F.col("node").isNotNull()).select(
        "node", F.array_distinct("hashes").alias("shingles")
    )
    duplicate_paragraphs = _find_duplicate_paragraphs(
        paragraphs,
        paragraph_components(paragraph_collisions, shingles, settings.banding),
    )
    repeated_windows = find_repeated_windows(
        hashed_spans.filter(F.col("node").isNull()), settings.min_words
    )
    duplicate_passages = (
        runs.filter("is_copy").select(*_SPAN_COLUMNS).unionByName(repeated_windows)
    )
    duplicate_line_runs = line_runs.join(
        find_near_duplicate_nodes(line_collisions, shingles, settings.banding), "node"
    )
    return (
        duplicate_paragraphs.select(*_SPAN_COLUMNS, F.lit("paragraph").alias("reason"))
        .union(duplicate_line_runs.select(*_SPAN_COLUMNS, F.lit("lines")))
        .union(duplicate_passages.select(*_SPAN_COLUMNS, F.lit("passage")))
    )


def _remove_spans(texts: list[bytes], spans: pa.ListArray) -> dict:
    words = Words(texts, lower=False)
    text_indices, starts, ends = _span_positions(words, spans)
    is_removed = coverage_mask(starts, ends, len(words))
    cleaned_texts: list[bytes | None] = [None] * len(texts)
    for text_idx in np.unique(text_indices).tolist():
        text_start, text_end = words.bounds[text_idx : text_idx + 2]
        kept_bounds = text_start + np.flatnonzero(
            np.diff(~is_removed[text_start:text_end], prepend=False, append=False)
        )
        byte_starts, byte_ends = (
            words.starts[kept_bounds[0::2]].tolist(),
            words.ends[kept_bounds[1::2] - 1].tolist(),
        )
        separators = [
            b"\n" if b"\n" in words.data[end:next_start] else b" "
            for end, next_start in zip(byte_ends, byte_starts[1:])
        ]
        segments = (
            sep + words.data[start:end]
            for sep, start, end in zip([b"", *separators], byte_starts, byte_ends)
        )
        cleaned_texts[text_idx] = b"".join(segments)
    removed_counts = np.bincount(words.owners[is_removed], minlength=len(texts))
    return {
        "remainder": cleaned_texts,
        "n_words": words.counts,
        "n_removed_words": removed_counts,
    }


def _with_spans_removed(
    docs: DataFrame, settings: SubstringDedupConfig
) -> tuple[DataFrame, Column]:
    """Return each input ``row`` with its removal result in ``cut``, plus an expression for the deduplicated text."""
    spans = (
        find_duplicate_spans(docs, settings)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(
            F.collect_set(F.struct("start", "end")).alias("spans"),
            F.size(
                F.collect_set(F.when(F.col("reason") == "paragraph", F.col("start")))
            ).alias("paragraphs"),
        )
    )
    removal_result = map_texts_to_struct(
        _remove_spans,
        "remainder binary, n_words bigint, n_removed_words bigint",
        "row.text",
        F.col("spans"),
    )
    rows = join_skewed(
        with_document_key(docs), spans, DOCUMENT_KEY_COLUMNS, "left"
    ).withColumn("cut", removal_result)
    return rows, F.coalesce(F.col("cut.remainder").cast("string"), "row.text")


def remove_duplicate_spans(
    docs: DataFrame, settings: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove the spans from :func:`find_duplicate_spans`, returning ``doc_id``, ``text``, and word and removal counts.

    A span is replaced by one newline if it contained or was adjacent to one, otherwise by one space, and by nothing at
    either end of the text. Texts with nothing to remove, including nulls, are returned unchanged.
    """
    rows, text = _with_spans_removed(docs, settings)
    num_removed_paragraphs = (
        F.zeroifnull("paragraphs").cast("bigint").alias("n_removed_paragraphs")
    )
    return rows.select(
        "row.doc_id",
        text.alias("text"),
        "cut.n_words",
        "cut.n_removed_words",
        num_removed_paragraphs,
    )


def deduplicate_substrings(
    docs: DataFrame, settings: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Rewrite ``text`` as in :func:`remove_duplicate_spans`, update ``n_chars`` and drop rows that lose all words."""
    rows, text = _with_spans_removed(docs, settings)
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.col("spans").isNull(), F.col("row.n_chars")).otherwise(length),
        )
    is_fully_removed = F.col("spans").isNotNull() & (F.length(text) == 0)
    # A filter would be pushed down below the projection and run span removal twice for every text.
    return rows.select(F.inline(F.when(~is_fully_removed, F.array(row))))
