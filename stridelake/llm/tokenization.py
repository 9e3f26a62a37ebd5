"""Utilities for loading public tokenizers and encoding corpora with them."""

import base64
import os
import re
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

# Pre-tokenization pattern for GPT-2-style byte-level vocabularies.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+$|\s+(?!\S)|\s+"""

# The lookahead above overflows the regex stack on a million consecutive spaces. A pre-token ends before the last space
# of a run, so long texts are split there. Each run then matches at the end of a chunk, which needs no lookahead.
_BEFORE_LAST_SPACE = re.compile(r"(?<=[^\S\x1c-\x1f])(?=[^\S\x1c-\x1f][\S\x1c-\x1f])")
_LONG_TEXT_THRESHOLD = 100_000

_WORDS_PER_CALL = 256
_BYTES = pa.large_binary()


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load_ranks(path: str) -> Encoding:
    """Load a byte-level encoding from a BPE ranks file."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return Encoding(
        Path(path).stem,
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def count_tokens(encoding: Encoding, text: str) -> int:
    if len(text) < _LONG_TEXT_THRESHOLD:
        return len(encoding.encode_ordinary(text))
    return sum(
        len(encoding.encode_ordinary(chunk)) for chunk in _BEFORE_LAST_SPACE.split(text)
    )


class TextEncoder:
    """Encodes texts as little-endian uint32 token ids using any tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: list[bytes]) -> list[bytes]:
        return [self._ids(text).tobytes() for text in texts]

    def _ids(self, text: bytes) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoded.ids, "<u4")


class WordEncoder(TextEncoder):
    """Caching encoder for tokenizers that split on and discard whitespace. Produces the same ids several times faster.

    Only cache misses are tokenized. Above ``max_words`` the newer half is evicted, since frequent words appear early.
    """

    def __init__(self, tokenizer: Tokenizer, max_words: int = 600_000):
        super().__init__(Tokenizer.from_str(tokenizer.to_str()))
        # Words never contain a newline, so it can serve as a special token that delimits each word's ids.
        self._tokenizer.add_special_tokens(["\n"])
        self._max_words = max_words
        self._known = self._tokenized(pa.array([], _BYTES))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(
            pa.array(texts, _BYTES).view(pa.large_string())
        )
        words = word_lists.values.view(_BYTES).dictionary_encode()
        ids = pa.ListArray.from_arrays(
            word_lists.offsets, self._look_up(words.dictionary).take(words.indices)
        )
        return pc.binary_join(ids, pa.scalar(b"", _BYTES)).to_pylist()

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        if len(self._known) > self._max_words:
            self._known = self._known[: self._max_words // 2]
        cache_hits = self._known.filter(pc.is_in(self._known["word"], distinct_words))
        indices = (
            pc.index_in(distinct_words, cache_hits["word"])
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        new_entries = self._tokenized(distinct_words.filter(indices < 0))
        indices[indices < 0] = len(cache_hits) + np.arange(len(new_entries))
        if len(new_entries):
            self._known = pa.concat_tables([self._known, new_entries])
        return (
            pa.concat_tables([cache_hits, new_entries])["ids"]
            .combine_chunks()
            .take(indices)
        )

    def _tokenized(self, words: pa.Array) -> pa.Table:
        """Tokenize words into an Arrow table of ``word`` and ``ids``, which uses far less memory than Python objects."""
        batches = batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        ids = np.concatenate(
            [
                np.empty(0, "<u4"),
                *(self._ids(b"\n".join([*batch, b""])) for batch in batches),
            ]
        )
        is_delimiter = ids == self._tokenizer.token_to_id("\n")
        offsets = ids.itemsize * np.append(
            0, np.flatnonzero(is_delimiter) - np.arange(len(words))
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids[~is_delimiter])]
        return pa.table(
            {"word": words, "ids": pa.Array.from_buffers(_BYTES, len(words), buffers)}
        )
