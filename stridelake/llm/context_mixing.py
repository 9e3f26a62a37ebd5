"""Compression-based language model that scores text by logistic mixing of bit predictors (Mahoney, 2005).

Each text is normalized (ASCII lowercased, one space after each word, end marker appended) and coded bit by bit. Each
predictor gives the odds of the next byte's bits for one type of context, estimated independently per context from
counts over all training texts (:mod:`context_odds`). The log odds are summed with weights selected by a gate, and a
final stage calibrates the result. Mixer weights and calibration factors are learned online from the preceding bytes of
the document and reset for each document, so a score is a true log probability and does not depend on how the corpus is
partitioned.

Log odds are stored in favour of the observed bit, so the bits never need to be unpacked.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    expand_ranges,
    build_list_array,
    mix64,
    run_bounds,
    slices_by_cost,
)
from stridelake.llm.batches import to_utf8_bytes, chunk_slices, map_texts_to_struct
from stridelake.llm.context_odds import (
    ContextOdds,
    Tally,
    fit_context_odds,
    merge_tallies,
    tally_of,
    sum_counts_by_key,
)
from stridelake.llm.words import WHITESPACE, sliding_uint64_view
from stridelake.scratch import materialize_result

PREDICTORS = (
    "three bytes of the word",
    "four bytes",
    "word so far",
    "earlier match, or else place in the word",
)
_THREE_BYTES, _FOUR_BYTES, _WORD = range(3)

# This byte never occurs in valid UTF-8.
_END_MARKER = b"\xff"

_NORMALIZATION_TABLE = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE)).lower()

_CHUNK_BYTES = 1 << 18

# Training limits: input bytes per sort of packed contexts, and packed contexts buffered before conversion to keys.
_SORTED_BYTES, _SITUATIONS_HELD = 1 << 21, 1 << 21

# Batch sizes for key generation (in bytes) and bit mixing (in tiles), chosen to fit in a core's cache.
_SLAB_BYTES, _SLAB_TILES = 1 << 16, 128

# The prefix length from which a word identifies its language, and the cap on the byte offset within a word.
_TELLING_BYTES, _LAST_PLACE = 4, 20

# Per-predictor salt added to the context hash.
_SALTS = mix64(np.arange(1, len(PREDICTORS) + 1, dtype=np.uint64))

# Initial mixer weights for each document, by match state: no match, new match, or previous prediction correct.
_INITIAL_WEIGHTS = np.array(
    [[0.3, 0.2, 0.2, 0.35], [0.25, 0.25, 0.3, 0.25], [0.1, 0.15, 0.2, 0.6]], np.float32
)
_NUM_GATES = 2 * len(_INITIAL_WEIGHTS)
_CONFIDENCE_LEVELS = 8
_MIXER_RATE, _REFINER_RATE = 0.04, 0.02

# Initial and maximum block size in bytes. Weights are updated after each block, and the size doubles up to the maximum.
_BLOCK_SIZES = 128, 2048

# Masks of the valid bits in each half of a tile, indexed by the number of bytes in the tile.
_TILE_BYTES = 32
_TILE_BIT_MASKS = np.tri(_TILE_BYTES + 1, _TILE_BYTES, -1, np.float32).repeat(4, axis=1)


def _normalize_text(text: bytes) -> bytes:
    return b" ".join(
        [
            *filter(
                None,
                map(bytes.strip, text.translate(_NORMALIZATION_TABLE).split(b"  ")),
            ),
            _END_MARKER,
        ]
    )


def _predict_from_matches(
    data: np.ndarray, history: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte that followed the previous occurrence of each history in the same text, and the match state."""
    index_mask, keys = (
        np.uint64((1 << len(data).bit_length()) - 1),
        history * GOLDEN_GAMMA,
    )
    keys &= ~index_mask
    keys |= np.arange(len(data), dtype=np.uint64)
    # A radix sort on the leading bits leaves the keys nearly sorted, so the merge sort finishes in about one pass.
    prefixes = (keys >> 48).astype(np.uint16)
    for start, end in pairwise(bounds.tolist()):
        text_keys = keys[start:end]
        text_keys[:] = text_keys.take(prefixes[start:end].argsort(kind="stable"))
        text_keys.sort(kind="stable")
    same_hash = keys[1:] ^ keys[:-1] <= index_mask
    same_hash[bounds[1:-1] - 1] = False
    matches = np.flatnonzero(same_hash)
    previous, current = (
        (view.take(matches) & index_mask).view(np.int64) for view in (keys, keys[1:])
    )
    predicted, state = np.zeros((2, len(data)), np.uint8)
    predicted[current], state[current] = data.take(previous), 1
    state[1:] += state[1:] & state[:-1] & (predicted == data)[:-1]
    return predicted, state


class _ByteContexts(NamedTuple):
    """Predictor inputs for each byte of ``data``.

    ``history`` holds the preceding eight bytes and ``place`` the offset within the word. A few bytes are not enough to
    identify a language, so short contexts also include ``accent``, the most recent non-ASCII byte in the same text.
    It indicates the script and diacritics without requiring a language label.
    """

    data: np.ndarray
    history: np.ndarray
    accent: np.ndarray
    place: np.ndarray
    predicted: np.ndarray
    state: np.ndarray

    @classmethod
    def of_texts(cls, texts: list[bytes]) -> Self:
        data = np.frombuffer(b"".join(texts), np.uint8)
        bounds = sizes_to_bounds([len(text) for text in texts])
        history = np.concatenate(
            [sliding_uint64_view(b" " * 8 + text)[:-1] for text in texts]
        )
        index = np.arange(len(history), dtype=np.int32)
        prev = history.view(np.uint8)[7::8].copy()
        offset = np.minimum(
            index - np.maximum.accumulate(index * (prev == ord(" "))), _LAST_PLACE
        ).astype(np.uint8)
        is_run_start = prev > 127
        is_run_start[bounds[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        accent = prev.take(run_starts).repeat(np.diff(run_starts, append=len(prev)))
        return cls(
            data, history, accent, offset, *_predict_from_matches(data, history, bounds)
        )

    @classmethod
    def of_situations(cls, packed: np.ndarray) -> Self:
        data, accent, predicted, offset_and_state = (
            packed.view(np.uint8)[byte::8].copy() for byte in range(4)
        )
        return cls(
            data, packed, accent, offset_and_state >> 2, predicted, offset_and_state & 3
        )

    def situations(self) -> np.ndarray:
        """Pack all but the older half of the history into one uint64. This determines all keys except long words'."""
        packed = self.history.copy()
        for byte, values in enumerate(
            (self.data, self.accent, self.predicted, self.place << 2 | self.state)
        ):
            packed.view(np.uint8)[byte::8] = values
        return packed

    def keys(self, predictor: int, out: np.ndarray | None = None) -> np.ndarray:
        context = self._context(predictor)
        context *= GOLDEN_GAMMA
        keys = np.add(context, _SALTS[predictor], out=out)
        keys.view(np.uint8)[0::8] = self.data
        return keys

    def _context(self, predictor: int) -> np.ndarray:
        if predictor == _THREE_BYTES:
            return self._word_ending(3, self.accent)
        if predictor == _FOUR_BYTES:
            return self.history >> 32
        if predictor == _WORD:
            return self._word_ending(7, self.accent * (self.place < _TELLING_BYTES))
        unmatched = self.state == 0
        match = self._word_ending(
            2,
            self.accent * unmatched,
            self.place * unmatched,
            self.predicted,
            self.state,
        )
        match.view(np.uint8)[0::8] *= unmatched
        return match

    def _word_ending(self, size: int, *features: np.ndarray) -> np.ndarray:
        """Pack up to ``size`` preceding bytes, back to the last space, with one higher-order byte per feature."""
        context = self.history >> (
            56 - 8 * np.minimum(self.place, np.full_like(self.place, size - 1))
        )
        for byte, feature in enumerate(features, size):
            context.view(np.uint8)[byte::8] = feature
        return context


class _Stream:
    """The match state and per-predictor keys of every byte in a batch of texts."""

    def __init__(self, texts: list[bytes]):
        normalized = list(map(_normalize_text, texts))
        self.sizes = np.array([len(text) for text in normalized])
        self.bounds = sizes_to_bounds(self.sizes)
        self.keys = np.empty((len(PREDICTORS), self.bounds[-1]), np.uint64)
        self.states = np.empty(self.bounds[-1], np.uint8)
        for rows in slices_by_cost(self.sizes, _SLAB_BYTES):
            span = slice(self.bounds[rows.start], self.bounds[rows.stop])
            slab = _ByteContexts.of_texts(normalized[rows])
            self.states[span] = slab.state
            for predictor, keys in enumerate(self.keys):
                slab.keys(predictor, out=keys[span])


def _count_predictor_keys(
    packed_contexts: np.ndarray, counts: np.ndarray
) -> Iterator[Tally]:
    contexts = _ByteContexts.of_situations(packed_contexts)
    for predictor in range(len(PREDICTORS)):
        selection = (
            contexts.place < _TELLING_BYTES if predictor == _WORD else slice(None)
        )
        yield sum_counts_by_key(contexts.keys(predictor)[selection], counts[selection])


def _count_text_keys(texts: pa.Array) -> Iterator[Tally]:
    """Count packed contexts and generate keys only for the distinct ones. Long-word keys are counted separately."""
    buffered = []
    for rows in chunk_slices(texts, _SORTED_BYTES):
        packed_contexts, long_word_keys = [], []
        for slab_rows in chunk_slices(texts[rows], _SLAB_BYTES):
            slab = _ByteContexts.of_texts(
                list(map(_normalize_text, texts[rows][slab_rows].to_pylist()))
            )
            packed_contexts.append(slab.situations())
            long_word_keys.append(
                slab.keys(_WORD).take(np.flatnonzero(slab.place >= _TELLING_BYTES))
            )
        yield tally_of(long_word_keys)
        buffered.append(tally_of(packed_contexts))
        if (
            rows.stop == len(texts)
            or sum(len(counts) for _, counts in buffered) >= _SITUATIONS_HELD
        ):
            tally, buffered = merge_tallies(buffered), []
            yield from _count_predictor_keys(*tally)


def train_predictors(docs: DataFrame, slot_bits: int = 20) -> ContextOdds:
    """Train the predictors by counting every context in ``text``. Unseen contexts give even odds for each bit.

    ``slot_bits`` does not affect scores. It limits the broadcast size, at 88 bytes per slot (88 MB by default).
    """
    if not 10 <= slot_bits <= 22:
        raise ValueError("slot_bits must be from 10 to 22")
    return fit_context_odds(docs, _count_text_keys, slot_bits)


class _AdaGrad:
    """AdaGrad optimizer: each parameter's step size shrinks as its squared gradients accumulate."""

    def __init__(self, initial_values: np.ndarray, learning_rate: float):
        self.values = initial_values.astype(np.float32)
        self._rate = learning_rate
        self._total = np.zeros(len(initial_values))
        self._squares = np.full(len(initial_values), 4.0)

    def note(self, indices: np.ndarray, gradients: np.ndarray) -> None:
        self._total += np.bincount(indices.ravel(), gradients.ravel(), len(self.values))

    def learn(self) -> None:
        self._squares += self._total * self._total
        self.values += self._rate * self._total / np.sqrt(self._squares)
        self._total[:] = 0


class _ByteTiles:
    """A stream's bytes grouped into tiles that share a text, block and match state, and therefore a set of weights.

    ``places`` has one row of byte positions per tile, of which the first ``sizes`` are valid. ``steps`` holds the
    bounds of the tiles in every text's first block, then those in the second block, and so on.
    """

    def __init__(self, stream: _Stream):
        edges, max_size = [0], stream.sizes.max()
        while edges[-1] < max_size:
            edges.append(edges[-1] + min(edges[-1] + _BLOCK_SIZES[0], _BLOCK_SIZES[1]))
        text_ids, steps = expand_ranges(0, np.searchsorted(edges, stream.sizes))
        blocks = np.append(
            stream.bounds[text_ids] + np.take(edges, steps), stream.bounds[-1]
        )
        by_state = [
            np.flatnonzero(stream.states == state)
            for state in range(len(_INITIAL_WEIGHTS))
        ]
        runs = sizes_to_bounds(
            np.concatenate(
                [np.diff(np.searchsorted(positions, blocks)) for positions in by_state]
            )
        )
        run, rank = expand_ranges(0, -(-np.diff(runs) // _TILE_BYTES))
        order = np.argsort(steps[run % len(steps)], kind="stable")
        run, starts = run[order], (runs[run] + _TILE_BYTES * rank)[order]
        self.states, block = np.divmod(run, len(steps))
        self.texts = text_ids[block]
        self.steps = run_bounds(steps[block]).tolist()
        self.sizes = np.minimum(runs[run + 1] - starts, _TILE_BYTES)
        positions = np.concatenate([*by_state, np.zeros(_TILE_BYTES, np.int64)])
        self.places = sliding_window_view(positions, _TILE_BYTES)[starts]


def _code_length_nats(stream: _Stream, odds: np.ndarray) -> np.ndarray:
    """Return the code length of each text in nats.

    All texts are processed together, one block of each per step. A row of bits holds one nibble of each byte in a tile.
    """
    tiles = _ByteTiles(stream)
    num_texts = len(stream.sizes)
    mixer = _AdaGrad(
        np.tile(_INITIAL_WEIGHTS.T.repeat(2, axis=1), num_texts).ravel(), _MIXER_RATE
    )
    refiner = _AdaGrad(np.ones(num_texts * _CONFIDENCE_LEVELS), _REFINER_RATE)
    text_ids = tiles.texts.repeat(2)
    row_sizes = tiles.sizes.repeat(2)
    gates = ((tiles.texts * _NUM_GATES + 2 * tiles.states)[:, None] + (0, 1)).ravel()
    gates = gates + np.arange(len(PREDICTORS))[:, None] * num_texts * _NUM_GATES
    level_offsets = (text_ids * _CONFIDENCE_LEVELS).astype(np.int32)[:, None]
    nats = np.empty(len(text_ids))
    for step_start, step_end in pairwise(tiles.steps):
        weights = mixer.values / 8
        corrections = -refiner.values
        for start, stop in pairwise(
            [*range(step_start, step_end, _SLAB_TILES), step_end]
        ):
            rows = slice(2 * start, 2 * stop)
            nibble_odds = odds.take(tiles.places[start:stop], axis=1, mode="wrap")[
                ..., None
            ].view(np.int32)
            quantized = np.ascontiguousarray(nibble_odds.swapaxes(2, 3)).view(np.int8)
            inputs = quantized.reshape(len(PREDICTORS), -1, 4 * _TILE_BYTES).astype(
                np.float32
            )
            logits = np.einsum("prb,pr->rb", inputs, weights.take(gates[:, rows]))
            levels = np.abs(logits).clip(0, _CONFIDENCE_LEVELS - 1).astype(np.int32)
            levels += level_offsets[rows]
            levels = levels.astype(np.int64)
            odds_against = np.exp(
                (logits * corrections.take(levels, mode="wrap")).clip(-30, 30)
            )
            odds_against *= _TILE_BIT_MASKS.take(row_sizes[rows], axis=0)
            inverse_probs = 1 + odds_against
            nats[rows] = np.einsum("rb->r", np.log(inverse_probs).astype(np.float64))

            error = np.divide(odds_against, inverse_probs, out=odds_against)
            mixer.note(gates[:, rows], np.vecdot(inputs, error) / 8)
            refiner.note(levels, np.multiply(error, logits, out=logits))
        mixer.learn()
        refiner.learn()
    return np.bincount(text_ids, nats, num_texts)


def _compute_code_lengths(
    frequent: Broadcast, texts: list[bytes], rare: pa.ListArray
) -> dict:
    text_to_id = {}
    text_ids = [text_to_id.setdefault(text, len(text_to_id)) for text in texts]
    stream = _Stream(list(text_to_id))
    nats = _code_length_nats(stream, frequent.value.odds(stream.keys, rare.flatten()))[
        text_ids
    ]
    return {
        "log10_probability": -nats / math.log(10),
        "bits_per_byte": nats / math.log(2) / stream.sizes[text_ids],
    }


def _find_missing_contexts(frequent: Broadcast, texts: list[bytes]) -> dict:
    stream = _Stream(texts)
    missing = frequent.value.absent(stream.keys.ravel())
    contexts = (stream.keys.take(missing) >> 8).view(np.int64)
    text_ids = np.searchsorted(stream.bounds, missing % stream.bounds[-1], "right") - 1
    order = np.argsort(text_ids, kind="stable")
    return {"contexts": build_list_array(text_ids[order], len(texts), contexts[order])}


@materialize_result
def _lookup_rare_entries(rows: DataFrame, predictors: ContextOdds) -> DataFrame:
    """Return, for each ``text_hash``, the entries of the ``rare`` contexts that occur in its text."""
    kernel = partial(_find_missing_contexts, predictors.frequent)
    missing = map_texts_to_struct(
        kernel, "contexts array<bigint>", "row.text", chunk_bytes=_CHUNK_BYTES
    )["contexts"]
    lookups = rows.select(
        "text_hash", F.explode(F.array_distinct(missing)).alias("context")
    )
    return (
        lookups.join(predictors.rare, "context")
        .groupBy("text_hash")
        .agg(F.collect_set("entries").alias("rare"))
    )


def with_code_length(docs: DataFrame, predictors: ContextOdds) -> DataFrame:
    """Add a ``coded`` struct column with the ``log10_probability`` and ``bits_per_byte`` of ``text``.

    An empty text is scored as the end marker alone.
    """
    rows = docs.select(
        F.xxhash64(to_utf8_bytes("text")).alias("text_hash"), F.struct("*").alias("row")
    )
    # Both branches make duplicate texts adjacent within a partition, where they are scored only once.
    if predictors.rare.isEmpty():
        rows = rows.hint("rebalance", "text_hash").sortWithinPartitions("text_hash")
        rows = rows.withColumn("rare", F.array().cast("array<binary>"))
    else:
        rows = rows.join(
            _lookup_rare_entries(rows, predictors).hint("merge"), "text_hash", "left"
        )
    kernel = partial(_compute_code_lengths, predictors.frequent)
    ddl = "log10_probability double, bits_per_byte double"
    scores = map_texts_to_struct(
        kernel, ddl, "row.text", F.col("rare"), chunk_bytes=_CHUNK_BYTES
    )
    return rows.select("row.*", scores.alias("coded"))
