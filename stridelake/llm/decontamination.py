"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task indexes its documents shard by shard and binary-searches every suffix of every benchmark item, so the
corpus is never shuffled. The benchmark is broadcast in blocks of a target size, and each additional block costs another
pass over the corpus. Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.arrays import coverage_mask, expand_ranges, build_list_array
from stridelake.llm.batches import to_utf8_bytes, map_texts_to_struct
from stridelake.llm.identity import DOCUMENT_KEY_COLUMNS, document_key
from stridelake.llm.suffix_array import BARRIER, SuffixArray
from stridelake.llm.words import NOT_ALPHANUMERIC, Words
from stridelake.scratch import materialize


@dataclass(frozen=True)
class SearchConfig:
    """A match must cover at least ``window`` words or an entire item. The byte sizes only control batching."""

    window: int = 10
    shard_bytes: int = 4 << 20
    block_bytes: int = 4 << 20


class _BenchmarkBlock:
    """A block of benchmark items encoded as word ids, with the start and length of each suffix."""

    def __init__(self, block: pa.Table):
        words = Words(block["text"].to_pylist(), NOT_ALPHANUMERIC)
        vocabulary, self.ids = np.unique(words.hashes, return_inverse=True)
        self.vocabulary = pd.Index(vocabulary)
        self.item_ids = block["item_id"].combine_chunks()
        self.owners = words.owners
        self.item_words = words.counts[words.owners]
        self.starts = np.arange(len(words))
        self.lengths = words.bounds[1:][words.owners] - self.starts


class _DocumentShard:
    """A shard of documents indexed by a suffix array, with the longest match for each benchmark item suffix."""

    def __init__(self, texts: list[bytes], items: _BenchmarkBlock):
        words = Words(texts, NOT_ALPHANUMERIC)
        tokens, self.bounds = words.tokens()
        ids = items.vocabulary.get_indexer(tokens)
        self.word_counts = words.counts
        self.index = SuffixArray(np.where(ids < 0, BARRIER, ids))
        self.longest, self.positions = self.index.longest_matches(
            items.ids, items.starts, items.lengths
        )

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map token positions to document indices and word offsets within those documents."""
        doc_indices = np.searchsorted(self.bounds, positions, "right") - 1
        return doc_indices, positions - self.bounds[doc_indices]


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[tuple[Broadcast, bool]]:
    """Broadcast the deduplicated items one block at a time, yielding ``(broadcast, is_last)`` pairs."""
    items = benchmark.select("item_id", to_utf8_bytes("text").alias("text"))
    total_bytes = items.agg(
        F.sum(F.length("text") + F.length(F.concat_ws("", "item_id")))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block_index in range(num_blocks):
        block = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_index
        ).distinct()
        broadcast = benchmark.sparkSession.sparkContext.broadcast(
            _BenchmarkBlock(block.toArrow())
        )
        yield broadcast, block_index == num_blocks - 1
        if block_index < num_blocks - 1:
            broadcast.destroy()


def _find_hits(block: Broadcast, window: int, texts: list[bytes]) -> dict:
    items: _BenchmarkBlock = block.value
    shard = _DocumentShard(texts, items)
    min_lengths = np.minimum(items.item_words, window)
    matched = np.flatnonzero(shard.longest >= min_lengths)
    low, high = shard.index.occurrences(items.ids, matched, min_lengths[matched])
    # Identical benchmark windows share a suffix array range, so deduplicate the ranges before expanding them.
    (low, high, length), match_range_ids = np.unique(
        [low, high, min_lengths[matched]], axis=1, return_inverse=True
    )
    range_ids, ranks = expand_ranges(low, high - low)
    positions = shard.index.suffixes[ranks]
    hit_mask = coverage_mask(positions, positions + length[range_ids], shard.bounds[-1])
    starts, ends = np.flatnonzero(np.diff(hit_mask, prepend=False)).reshape(-1, 2).T
    doc_indices, offsets = shard.locate(starts)
    range_docs = pd.DataFrame(
        {"stretch": range_ids, "doc": shard.locate(positions)[0]}
    ).drop_duplicates()
    range_items = pd.DataFrame(
        {"stretch": match_range_ids, "item": items.owners[matched]}
    ).drop_duplicates()
    pairs = (
        range_docs.merge(range_items)[["doc", "item"]]
        .drop_duplicates()
        .sort_values("doc")
    )
    return {
        "n_words": shard.word_counts,
        "spans": build_list_array(
            doc_indices, len(texts), {"start": offsets, "end": offsets + ends - starts}
        ),
        "item_ids": build_list_array(
            pairs["doc"].to_numpy(),
            len(texts),
            items.item_ids.take(pairs["item"].to_numpy()),
        ),
    }


def _hits_column(
    block: Broadcast, benchmark: DataFrame, config: SearchConfig
) -> Column:
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    ddl = f"n_words bigint, spans array<struct<start: bigint, end: bigint>>, item_ids array<{item_type}>"
    return map_texts_to_struct(
        partial(_find_hits, block, config.window),
        ddl,
        "text",
        chunk_bytes=config.shard_bytes,
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by the union of ``spans``, which must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        words = acc["words"] + end - F.greatest(acc["end"], span["start"])
        return F.struct(words.alias("words"), end.alias("end"))

    return F.aggregate(
        spans, F.expr("named_struct('words', 0L, 'end', 0L)"), merge_span
    )["words"]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Report where each ``text`` matches a word window from ``benchmark`` (columns ``item_id`` and ``text``).

    Returns ``doc_id``, ``n_words``, ``spans`` (matched words as zero-based ``[start, end)`` ranges; spans from
    different blocks may overlap), ``item_ids`` (sorted and distinct; null counts as an id) and ``n_hit``. An item
    without words matches nothing.
    """
    array_cols = ("spans", "item_ids")
    partial_reports = []
    for block, is_last in _broadcast_benchmark_blocks(benchmark, config.block_bytes):
        hits = _hits_column(block, benchmark, config).alias("hits")
        report = docs.select("doc_id", *document_key(), hits).select(
            "doc_id", *DOCUMENT_KEY_COLUMNS, "hits.*"
        )
        if not is_last:
            partial_reports.append(materialize(report).where(F.size("spans") > 0))
    if partial_reports:
        agg_exprs = (
            F.flatten(F.collect_set(name)).alias(f"more_{name}") for name in array_cols
        )
        prior_hits = (
            reduce(DataFrame.unionByName, partial_reports)
            .groupBy(*DOCUMENT_KEY_COLUMNS)
            .agg(*agg_exprs)
        )
        merged_cols = {
            name: F.coalesce(F.concat(name, f"more_{name}"), name)
            for name in array_cols
        }
        report = report.join(prior_hits, DOCUMENT_KEY_COLUMNS, "left").withColumns(
            merged_cols
        )
    deduped = report.select(
        "doc_id",
        "n_words",
        *(F.sort_array(F.array_distinct(c)).alias(c) for c in array_cols),
    )
    return deduped.withColumn("n_hit", _count_covered_words(F.col("spans")))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows for which :func:`find_contamination` finds no matches."""
    for block, is_last in _broadcast_benchmark_blocks(benchmark, config.block_bytes):
        docs = docs.where(F.size(_hits_column(block, benchmark, config)["spans"]) == 0)
        if not is_last:
            docs = materialize(docs)
    return docs


def _find_best_matches(block: Broadcast, texts: list[bytes]) -> dict:
    items: _BenchmarkBlock = block.value
    shard = _DocumentShard(texts, items)
    matched = pd.DataFrame({"item": items.owners, "length": shard.longest})[
        shard.longest > 0
    ]
    best = matched.groupby("item")["length"].idxmax().to_numpy(np.int64)
    best = best[np.argsort(shard.positions[best])]
    doc_indices, offsets = shard.locate(shard.positions[best])
    fields = {
        "item_id": items.item_ids.take(items.owners[best]),
        "match_words": shard.longest[best],
        "item_start": (items.item_words - items.lengths)[best],
        "doc_start": offsets,
    }
    return {"matches": build_list_array(doc_indices, len(texts), fields)}


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find each item's longest verbatim match in the corpus, with no minimum length, and one of its locations.

    Returns ``item_id``, ``match_words``, ``doc_id``, and the zero-based word offsets ``doc_start`` and ``item_start``.
    Items that share no words with the corpus are omitted.
    """
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    ddl = f"matches array<struct<item_id: {item_type}, match_words: bigint, item_start: bigint, doc_start: bigint>>"
    longest, parts = F.max("match").alias("match"), []
    for block, _ in _broadcast_benchmark_blocks(benchmark, config.block_bytes):
        result = map_texts_to_struct(
            partial(_find_best_matches, block),
            ddl,
            "text",
            chunk_bytes=config.shard_bytes,
        )
        matches = docs.select("doc_id", F.inline(result["matches"]))
        match = F.struct("match_words", "doc_id", "doc_start", "item_start").alias(
            "match"
        )
        parts.append(
            materialize(
                matches.select("item_id", match).groupBy("item_id").agg(longest)
            )
        )
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy("item_id")
        .agg(longest)
        .select("item_id", "match.*")
    )
