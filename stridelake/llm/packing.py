"""Pack documents into training sequences using best-two-fit bin packing (Friesen and Langston, 1991).

Pieces are hash-partitioned into pools of a fixed target size, each a representative sample of the length distribution,
and the pools are packed in parallel. Compared with one global pool, this costs about one partly filled sequence per pool.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.batches import (
    CHUNK_BYTES,
    arrow_schema,
    to_record_batch,
    to_utf8_bytes,
    chunk_slices,
    release_memory,
)
from stridelake.llm.tokenization import TextEncoder
from stridelake.scratch import materialize

_PIECES_DDL = (
    "pieces array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
)
_ID_BYTES = 4


def _tokenize_and_split(
    encoder: TextEncoder, capacity: int, end_id: int, texts: list[bytes]
) -> dict:
    def split_ids(ids: bytes) -> list[tuple]:
        chunks = (
            ids[start : start + capacity * _ID_BYTES]
            for start in range(0, len(ids), capacity * _ID_BYTES)
        )
        return [
            (i, i * capacity, len(chunk) // _ID_BYTES, chunk)
            for i, chunk in enumerate(chunks)
        ]

    return {
        "pieces": [
            split_ids(ids + end_id.to_bytes(_ID_BYTES, "little"))
            for ids in encoder.encode(texts)
        ]
    }


def split_into_pieces(
    docs: DataFrame, encoder: TextEncoder, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and the ``ids`` as little-endian unsigned 32-bit
    integers. An empty text produces one piece containing only ``end_id``.
    """
    # Workers cache broadcast values across tasks, so each task unpickles its own encoder, whose state can then be freed.
    encoder_broadcast = docs.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(encoder)
    )
    schema = arrow_schema(_PIECES_DDL)

    def tokenize_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        task_encoder = cloudpickle.loads(encoder_broadcast.value)
        for texts in batches:
            for row_slice in chunk_slices(texts, CHUNK_BYTES):
                yield to_record_batch(
                    _tokenize_and_split(
                        task_encoder, capacity, end_id, texts[row_slice].to_pylist()
                    ),
                    schema,
                ).to_struct_array()

    @F.arrow_udf(_PIECES_DDL)
    def split_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from tokenize_chunks(batches)
        release_memory()

    return docs.select("doc_id", F.inline(split_texts(to_utf8_bytes("text"))["pieces"]))


class _RemainingItems:
    """Unpacked items indexed by length. Available lengths are also tracked in a bitset and a bit-reversed copy."""

    def __init__(self, lengths: Sequence[int], capacity: int):
        self._capacity, self._lengths = capacity, lengths
        self._items: dict[int, list[int]] = defaultdict(list)
        self._stock = self._mirrored = 0
        for item in range(len(lengths)):
            self.put(item)

    def _toggle(self, length: int) -> None:
        self._stock ^= 1 << length
        self._mirrored ^= 1 << self._capacity - length

    def put(self, item: int) -> None:
        length = self._lengths[item]
        if not self._items[length]:
            self._toggle(length)
        self._items[length].append(item)

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            self._toggle(length)
        return self._items[length].pop()

    def longest(self, free_space: int) -> int:
        """Return the largest available length that fits in ``free_space``, or zero if none does."""
        return (self._stock & (2 << free_space) - 1 | 1).bit_length() - 1

    def best_pair(self, free_space: int, current_length: int) -> tuple[int, int] | None:
        """Return the two lengths with the largest sum that fits ``free_space`` and exceeds ``current_length``, if any."""
        for total in range(free_space, current_length, -1):
            half = total // 2
            if total % 2 == 0 and len(self._items[half]) > 1:
                return half, half
            shorter_mask = (
                self._stock
                & self._mirrored >> self._capacity - total
                & (1 << total - half) - 1
            )
            if shorter_mask:
                return (
                    total - shorter_mask.bit_length() + 1,
                    shorter_mask.bit_length() - 1,
                )
        return None


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield bins as lists of item indices. Lengths must be between 1 and ``capacity``.

    Each bin is filled greedily with the longest item that fits. Its shortest item is then swapped for the best-fitting
    pair of unpacked items, if that leaves less free space.
    """
    remaining = _RemainingItems(lengths, capacity)
    while remaining.longest(capacity):
        items, free_space = [], capacity
        while length := remaining.longest(free_space):
            items.append(remaining.take(length))
            free_space -= length
        shortest = lengths[items[-1]]
        # Skip single-item bins: no remaining item fits alongside that item, so swapping it out would only defer its bin.
        if len(items) > 1 and (
            pair := remaining.best_pair(free_space + shortest, shortest)
        ):
            replacements = [remaining.take(length) for length in pair]
            remaining.put(items.pop())
            items += replacements
        yield items


def _rebatch(batches: Iterable[pa.RecordBatch], max_rows: int) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        if buffer and sum(map(len, buffer)) + len(batch) > max_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
        buffer.append(batch)
    yield pa.Table.from_batches(buffer)


def pack_pieces(
    pieces_df: DataFrame, capacity: int = 2048, pool_size: int = 16384
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning a ``sequence_id`` and ``offset`` that replace any existing values.

    The result is independent of row order and partitioning. Duplicate rows are packed once per occurrence; if they
    grow a pool beyond twice ``pool_size``, it is packed in chunks.
    """
    pieces_df = materialize(pieces_df.drop("sequence_id", "offset"))
    num_pieces, num_invalid = pieces_df.agg(
        F.count("*"), F.count("*") - F.count_if(F.col("length").between(1, capacity))
    ).first()
    if num_invalid:
        raise ValueError(f"{num_invalid} pieces have no length from 1 to {capacity}")
    num_pools = max(math.ceil(num_pieces / pool_size), 1)

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sequence_id = key[0].as_py()
        for pool in _rebatch(batches, 2 * pool_size):
            pool = pool.sort_by("draw")
            lengths = pool["length"].to_pylist()
            assignments = np.empty((2, len(pool)), np.int64)
            for items in best_two_fit(lengths, capacity):
                offset = 0
                for item in items:
                    assignments[:, item] = sequence_id, offset
                    offset += lengths[item]
                sequence_id += num_pools
            yield from pa.table(
                {
                    "row": pool["row"],
                    "sequence_id": assignments[0],
                    "offset": assignments[1],
                }
            ).to_batches()

    hashed_df = pieces_df.select(
        F.struct("*").alias("row"), "length", F.xxhash64("*").alias("draw")
    )
    schema = (
        hashed_df.select("row").schema.add("sequence_id", "long").add("offset", "long")
    )
    packed_df = (
        hashed_df.withColumn("pool", F.pmod("draw", F.lit(num_pools)))
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )
    return packed_df.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths`` in order."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
