"""Incremental token counts that are updated on each edit without re-encoding the whole document.

Each text is split into segments at pre-token boundaries. Two segment trees, stored with the text, hold the character
and token totals under each node. An edit locates the affected segments in the character tree, re-encodes only those,
and updates their ancestors. The count exactly matches a full encoding because segments split only where whitespace
follows non-whitespace, and no pre-token of a byte-level vocabulary spans or looks across such a boundary.
"""

import re
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding

from stridelake.llm.batches import map_texts_to_struct
from stridelake.llm.tokenization import count_tokens
from stridelake.operators.ordering import number_rows_per_group
from stridelake.scratch import materialize_result, materialize

_SEGMENT_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]")
_TREES_DDL = "char_tree array<int>, token_tree array<int>"
_EDIT_FIELDS = ("edit_no", "start", "length", "replacement")


def _build_segment_tree(leaves: list[int]) -> list[int]:
    """Build a segment tree of sums in heap order: the root is node 1, and node ``n`` has children ``2n`` and ``2n + 1``."""
    levels = [
        leaves + [0] * ((1 << max(len(leaves) - 1, 0).bit_length()) - len(leaves))
    ]
    while len(levels[0]) > 1:
        levels.insert(
            0, [left + right for left, right in zip(levels[0][0::2], levels[0][1::2])]
        )
    return sum(levels, [0])


def _set_leaf(tree: list[int], node: int, value: int) -> None:
    delta = value - tree[node]
    while node:
        tree[node] += delta
        node //= 2


def _find_leaf(char_tree: list[int], position: int) -> tuple[int, int]:
    """Return the leaf containing ``position`` (the last non-empty leaf if past the end) and its start offset."""
    node, start = 1, 0
    while 2 * node < len(char_tree):
        node *= 2
        if position >= start + char_tree[node] and char_tree[node + 1]:
            node, start = node + 1, start + char_tree[node]
    return node, start


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens with a broadcast byte-level encoding. Segments end at the first boundary after ``segment_chars``."""

    encoding: Broadcast
    segment_chars: int = 256

    @classmethod
    def of(
        cls, spark: SparkSession, encoding: Encoding, segment_chars: int = 256
    ) -> Self:
        return cls(spark.sparkContext.broadcast(encoding), segment_chars)

    def measure(self, text: str, num_slots: int = 0) -> tuple[list[int], list[int]]:
        """Return per-segment character and token counts. Segments grow up to 2x if that fits them in ``num_slots``."""
        chars_per_slot = -(-len(text) // max(num_slots, 1))
        size = (
            chars_per_slot
            if num_slots
            and self.segment_chars < chars_per_slot <= 2 * self.segment_chars
            else self.segment_chars
        )
        encoding = self.encoding.value
        char_counts = []
        token_counts = []
        start = 0
        while start < len(text):
            end = (
                boundary.start()
                if (boundary := _SEGMENT_BOUNDARY.search(text, start + size))
                else len(text)
            )
            char_counts.append(end - start)
            token_counts.append(count_tokens(encoding, text[start:end]))
            start = end
        return char_counts, token_counts


@dataclass
class _IndexedDocument:
    text: str
    char_tree: list[int]
    token_tree: list[int]
    reencoded_chars: int = 0

    def edit(
        self, counter: TokenCounter, start: int, length: int, replacement: str
    ) -> None:
        start = min(max(start, 0), len(self.text))
        end = min(start + max(length, 0), len(self.text))
        # Include one character of context on each side so the edit cannot affect the region's outer boundaries.
        first_leaf, region_start = _find_leaf(self.char_tree, max(start - 1, 0))
        last_leaf, last_leaf_start = _find_leaf(self.char_tree, end)
        region = (
            self.text[region_start:start]
            + replacement
            + self.text[end : last_leaf_start + self.char_tree[last_leaf]]
        )
        self.text = self.text[:start] + replacement + self.text[end:]
        self.reencoded_chars += len(region)
        num_slots = last_leaf - first_leaf + 1
        for tree, leaves in zip(
            (self.char_tree, self.token_tree), counter.measure(region, num_slots)
        ):
            if len(leaves) > num_slots:
                tree[:] = _build_segment_tree(
                    [
                        leaf
                        for leaf in tree[len(tree) // 2 : first_leaf]
                        + leaves
                        + tree[last_leaf + 1 :]
                        if leaf
                    ]
                )
            else:
                for node, value in enumerate(
                    leaves + [0] * (num_slots - len(leaves)), first_leaf
                ):
                    _set_leaf(tree, node, value)


def _build_trees(counter: TokenCounter, texts: list[bytes]) -> dict:
    char_counts, token_counts = zip(
        *(counter.measure(text.decode(errors="replace")) for text in texts)
    )
    return {
        "char_tree": list(map(_build_segment_tree, char_counts)),
        "token_tree": list(map(_build_segment_tree, token_counts)),
    }


def _replay_edits(
    counter: TokenCounter,
    texts: list[bytes],
    chars: pa.Array,
    tokens: pa.Array,
    edits: pa.Array,
) -> dict:
    decoded = (text.decode(errors="replace") for text in texts)
    docs = list(map(_IndexedDocument, decoded, chars.to_pylist(), tokens.to_pylist()))
    for doc, doc_edits in zip(docs, edits.to_pylist()):
        for edit in filter(None, doc_edits or []):
            start = len(doc.text) if edit["start"] is None else edit["start"]
            doc.edit(counter, start, edit["length"] or 0, edit["replacement"] or "")
    return {name: [getattr(doc, name) for doc in docs] for name in vars(docs[0])}


def _with_token_count(index: DataFrame) -> DataFrame:
    return index.withColumn("n_tokens", F.col("token_tree")[1].cast("bigint"))


def index_tokens(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Build a token index to persist and edit: ``doc_id``, ``text`` (never null), both segment trees and ``n_tokens``."""
    trees = map_texts_to_struct(
        partial(_build_trees, counter), _TREES_DDL, "text"
    ).alias("trees")
    index = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), trees)
    return _with_token_count(index.select("doc_id", "text", "trees.*"))


def apply_edits(index: DataFrame, edits: Column, counter: TokenCounter) -> DataFrame:
    """Apply each index row's array of (``start``, ``length``, ``replacement``) edits without a shuffle.

    Edits are applied sequentially, each to the result of the previous one. Positions are zero-based code point offsets,
    clamped to the text. A null start defaults to the end of the text, a null length to zero and a null replacement to
    the empty string. Other columns pass through, and ``reencoded_chars`` reports how many characters were re-encoded.
    """
    input_cols = "text", F.col("char_tree"), F.col("token_tree"), edits
    edited = map_texts_to_struct(
        partial(_replay_edits, counter),
        f"text string, {_TREES_DDL}, reencoded_chars bigint",
        *input_cols,
    )
    updated_cols = ("text", "char_tree", "token_tree", "reencoded_chars")
    return _with_token_count(
        index.withColumns({name: edited[name] for name in updated_cols})
    )


@materialize_result
def batch_edits(log: DataFrame, edits_per_turn: int) -> DataFrame:
    """Group each ``doc_id``'s ``edits`` into ordered arrays of bounded size. ``turn`` is the zero-based batch number."""
    ranked = number_rows_per_group(
        log.dropna(subset="doc_id").select("doc_id", *_EDIT_FIELDS),
        ["doc_id"],
        _EDIT_FIELDS,
        "place",
    )
    batch_id = F.floor((F.col("place") - 1) / edits_per_turn).alias("turn")
    return ranked.groupBy("doc_id", batch_id).agg(
        F.array_sort(F.collect_list(F.struct(*_EDIT_FIELDS))).alias("edits")
    )


@materialize_result
def apply_edit_log(
    index: DataFrame,
    log: DataFrame,
    counter: TokenCounter,
    edits_per_turn: int = 100_000,
) -> DataFrame:
    """Run :func:`apply_edits` on an edit log keyed by ``doc_id``, ordered by ``edit_no`` with ties broken by content.

    Edits with a null or unknown id are ignored, and duplicate edits are all applied. A row holds at most
    ``edits_per_turn`` edits; documents with more are processed in additional batches that skip all other documents.
    """
    batches = batch_edits(log, edits_per_turn)

    def get_batch(batch_id: int) -> DataFrame:
        return batches.filter(F.col("turn") == batch_id).drop("turn")

    def apply_batch(df: DataFrame) -> DataFrame:
        edited_df = apply_edits(
            df.withColumnRenamed("reencoded_chars", "so_far"), F.col("edits"), counter
        )
        return edited_df.withColumn(
            "reencoded_chars", F.col("so_far") + F.col("reencoded_chars")
        ).drop("edits", "so_far")

    initial_df = index.select(
        "doc_id", "text", "char_tree", "token_tree", F.lit(0).alias("reencoded_chars")
    )
    active_df = apply_batch(initial_df.join(get_batch(0), "doc_id", "left"))
    completed_dfs = []
    for batch_id in range(1, batches.agg(F.zeroifnull(F.max("turn"))).first()[0] + 1):
        active_df = materialize(active_df)
        completed_dfs.append(active_df.join(get_batch(batch_id), "doc_id", "left_anti"))
        active_df = apply_batch(
            active_df.drop("n_tokens").join(get_batch(batch_id), "doc_id")
        )
    return reduce(DataFrame.unionByName, [*completed_dfs, active_df])
