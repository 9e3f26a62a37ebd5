"""Vectorized word splitting. Words are stored as offsets into one buffer to avoid a Python object per word."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from stridelake.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    expand_ranges,
    group_sums,
    mix64,
)

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Sentinel hashes that mark the start and end of a text.
BEGIN, END = mix64(np.array([1, 2], np.uint64))

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view of ``data`` with one little-endian uint64 for each sliding 8-byte window."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


class Words:
    """A batch of UTF-8 texts split into words (maximal runs of bytes not in ``separators``); ``lower`` lowercases ASCII.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` spans the words from ``bounds[t]`` to ``bounds[t + 1]``.
    """

    def __init__(
        self, texts: Sequence[bytes], separators: bytes = WHITESPACE, lower: bool = True
    ):
        joined = b"\n".join([b"", *texts, b"\n" * 8])
        self.data = joined.lower() if lower else joined
        in_word = np.frombuffer(
            self.data.translate(bytes(code not in separators for code in range(256))),
            bool,
        )
        transitions = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = transitions[0::2].copy()
        self.ends = transitions[1::2].copy()
        self.byte_bounds = sizes_to_bounds([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        view = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            (view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > 8)
        num_extra_chunks = (lengths[long_words] - 1) // 8
        group_idx, chunk_idx = expand_ranges(1, num_extra_chunks)
        word_idx = long_words[group_idx]
        chunks = (
            view[self.starts[word_idx] + 8 * chunk_idx]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - 8 * chunk_idx, 8)]
        )
        hashes[long_words] += group_sums(
            mix64(mix64(chunks) + chunk_idx.view(np.uint64) * GOLDEN_GAMMA),
            sizes_to_bounds(num_extra_chunks),
            np.uint64,
        )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words that fits within a single text."""
        return expand_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))[
            1
        ]

    def windows_or_whole(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's start index and length. A text with 1 to ``width`` words yields a single window."""
        text_indices, start_indices = expand_ranges(
            self.bounds[:-1], np.maximum(self.counts - width + 1, self.counts > 0)
        )
        return start_indices, np.minimum(self.counts, width)[text_indices]

    def line_bounds(self) -> np.ndarray:
        """Return the index of the first word of each line that contains words, followed by the total word count."""
        newline_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) == ord("\n")
        )
        return np.unique(np.searchsorted(self.starts, newline_offsets))

    def count_bytes(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_set``, which must not contain a newline."""
        matches = np.frombuffer(
            self.data.translate(bytes(code in byte_set for code in range(256))),
            np.uint8,
        )
        return group_sums(matches, self.byte_bounds)

    def tokens(self, padding: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token array and per-text bounds. Each text is ``padding`` BEGIN tokens, its word hashes and END."""
        bounds = sizes_to_bounds(self.counts + padding + 1)
        tokens = np.full(bounds[-1], BEGIN)
        tokens[expand_ranges(bounds[:-1] + padding, self.counts)[1]] = self.hashes
        tokens[bounds[1:] - 1] = END
        return tokens, bounds
