"""Dictionary-encode texts as compact integers, so multi-pass jobs split and hash their words only once.

Frequent words are encoded by rank and all others by their 64-bit hash. The encoding only saves space: every code
decodes to the word's hash, regardless of which words are ranked.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.batches import map_texts_to_struct
from stridelake.llm.words import BEGIN, END, Words

# Maximum number of ranked words, which caps the broadcast size (8 bytes per word).
_MAX_RANKED_WORDS = 1 << 20

# The BEGIN padding token has rank 0 in every vocabulary.
BEGIN_CODE = 0

# Values below this threshold are packed into three bytes. All others are replaced by it and stored separately in full.
_OVERFLOW_THRESHOLD = (1 << 24) - 1


class CompactUInt64Array(NamedTuple):
    """A uint64 array in half the memory. Entries of ``small`` at or above ``_OVERFLOW_THRESHOLD`` point into ``listed``."""

    small: np.ndarray
    listed: np.ndarray

    def at(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        small = self.small[indices]
        values = small.astype(np.uint64)
        overflow_indices = np.flatnonzero(small >= _OVERFLOW_THRESHOLD)
        values.put(
            overflow_indices,
            self.listed.take(small.take(overflow_indices) - _OVERFLOW_THRESHOLD),
        )
        return values


class TokenBlock(NamedTuple):
    """Encoded tokens for a batch of texts. Text ``owners[i]`` spans ``codes`` from ``bounds[i]`` to ``bounds[i + 1]``."""

    owners: np.ndarray
    bounds: np.ndarray
    codes: CompactUInt64Array


@dataclass(frozen=True)
class Vocabulary:
    """Maps word hashes to codes and back. ``ranked`` holds the hashes of the frequent words."""

    ranked: Broadcast[pd.Index]

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        ranks = self.ranked.value.get_indexer(hashes)
        return np.where(ranks < 0, hashes, ranks.view(np.uint64))

    def hashes(self, codes: np.ndarray) -> np.ndarray:
        ranked_hashes = self.ranked.value.to_numpy()
        hashes = ranked_hashes.take(codes.view(np.int64), mode="clip")
        unranked_indices = np.flatnonzero(codes >= len(ranked_hashes))
        hashes.put(unranked_indices, codes.take(unranked_indices))
        return hashes


def build_vocabulary(
    counts: DataFrame, max_words: int = _MAX_RANKED_WORDS
) -> Vocabulary:
    """Build a vocabulary of up to ``max_words`` ranked words from a materialized table of hash ``key`` and ``count``."""
    words = counts.select(
        "key", F.floor(F.log2("count")).cast("tinyint").alias("level")
    )
    histogram = sorted(words.groupBy("level").count().collect(), reverse=True)
    top_levels = [
        level
        for (level, _), total in zip(
            histogram, accumulate(size for _, size in histogram)
        )
        if total <= max_words
    ]
    keys = (
        words.where(F.col("level").isin(top_levels))
        .toArrow()
        .sort_by([("level", "descending")])["key"]
    )
    ranked_hashes = pd.unique(np.append([BEGIN, END], keys.to_numpy().view(np.uint64)))
    return Vocabulary(
        counts.sparkSession.sparkContext.broadcast(pd.Index(ranked_hashes))
    )


def pack(values: np.ndarray) -> list[bytes]:
    """Compress a uint64 array of mostly small values, grouping bytes of equal significance into byte planes."""
    small = values.astype("<u4").ravel()
    overflow_indices = np.flatnonzero(values >= _OVERFLOW_THRESHOLD)
    small[overflow_indices] = _OVERFLOW_THRESHOLD
    parts = [small.view(np.uint8)[byte::4].copy() for byte in range(3)] + [
        values.take(overflow_indices)
    ]
    return [
        values.size.to_bytes(8),
        *(pa.compress(part, "zstd", asbytes=True) for part in parts),
    ]


def unpack(packed: Sequence[bytes]) -> CompactUInt64Array:
    """Decompress the output of :func:`pack` into a flat array."""
    size, *planes, overflow_data = packed
    small = np.zeros(int.from_bytes(size), "<u4")
    for byte, plane in enumerate(planes):
        small.view(np.uint8)[byte::4] = np.frombuffer(
            pa.decompress(plane, len(small), "zstd"), np.uint8
        )
    overflow_indices = np.flatnonzero(small == _OVERFLOW_THRESHOLD)
    small[overflow_indices] = _OVERFLOW_THRESHOLD + np.arange(len(overflow_indices))
    return CompactUInt64Array(
        small,
        np.frombuffer(
            pa.decompress(overflow_data, 8 * len(overflow_indices), "zstd"), np.uint64
        ),
    )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, padding: int, *passthrough_cols: Column
) -> DataFrame:
    """Encode each ``text``, returning ``passthrough_cols``, ``n_bytes`` and ``owner``, the id of its token sequence.

    One row per chunk also holds the chunk's :class:`TokenBlock` columns; duplicate texts in a chunk share an owner id.
    Materialize the result before using it, since a task retry may assign different ids.
    """

    def encode_chunk(texts: list[bytes], row_ids: pa.Array) -> dict:
        id_by_text = dict(zip(texts, row_ids.to_pylist()))
        tokens, bounds = Words(list(id_by_text)).tokens(padding)
        block = list(id_by_text.values()), bounds, pack(vocabulary.codes(tokens))
        columns = {
            name: [value] + [None] * (len(texts) - 1)
            for name, value in zip(TokenBlock._fields, block)
        }
        return columns | {
            "n_bytes": [len(text) for text in texts],
            "owner": [id_by_text[text] for text in texts],
        }

    ddl = "n_bytes bigint, owner bigint, owners array<bigint>, bounds array<bigint>, codes array<binary>"
    indexed_df = docs.select(
        *passthrough_cols, "text", F.monotonically_increasing_id().alias("row")
    )
    encoded_df = indexed_df.withColumn(
        "coded", map_texts_to_struct(encode_chunk, ddl, "text", F.col("row"))
    )
    return encoded_df.select(*indexed_df.columns[: len(passthrough_cols)], "coded.*")


def iter_token_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenBlock]:
    """Yield the token blocks from record batches of :func:`encode_texts` output."""
    for batch in batches:
        for row in np.flatnonzero(batch["codes"].is_valid()):
            owners, bounds, codes = (batch[name][row] for name in TokenBlock._fields)
            yield TokenBlock(
                owners.values.to_numpy().view(np.uint64),
                bounds.values.to_numpy(),
                unpack(codes.as_py()),
            )
