"""Byte-pair encoding and decoding with a published byte-level vocabulary in the ``tokenizer.json`` format."""

import functools
import json
import re
from array import array
from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from airlens.llm.word_splitting import WordSplitter, byte_characters, bytes_of
from airlens.llm.workers import SMALL_SLICE_SIZE, with_computed_columns
from airlens.sources.files import Location

# Limits of the per-worker token cache: the maximum number of words and the maximum word length.
_REMEMBERED, _REMEMBERED_CHARS = 650_000, 32

_ENCODED_SCHEMA = "token_ids array<int>, n_tokens long"
_DECODED_SCHEMA = "decoded string"


def encode_texts(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize ``text`` and add ``token_ids``, ``n_tokens`` and, if ``with_decoded`` is set, ``decoded``.

    No truncation, padding or special tokens are applied, but a special token that appears in the text maps to its id.
    Null or empty text yields no tokens, duplicate rows are encoded identically, and empty input gives empty output.
    Existing columns are preserved unless an output column has the same name.
    """

    def encode(codec: BytePairCodec, texts: pa.Array) -> list:
        ids = codec.encode(texts)
        return [
            ids,
            pc.list_value_length(ids),
            *([codec.decode(ids)] if with_decoded else []),
        ]

    return _with_codec(
        docs,
        "text",
        tokenizer_path,
        encode,
        f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}" if with_decoded else _ENCODED_SCHEMA,
    )


def decode_tokens(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Null lists count as empty; null and unknown ids are skipped."""
    return _with_codec(
        df,
        "token_ids",
        tokenizer_path,
        lambda codec, ids: [codec.decode(ids)],
        _DECODED_SCHEMA,
    )


def merge_symbols(
    symbols: list[int], ranks: Mapping[tuple[int, int], int], merged_ids: list[int]
) -> list[int]:
    """Merge adjacent symbols, lowest rank first and leftmost on ties. Rank ``r`` produces ``merged_ids[r]``.

    Symbols are stored in a doubly linked list and candidate merges in a heap. Stale heap entries are skipped
    when popped, so a word of n symbols takes O(n log n) time.
    """
    get_rank = ranks.get
    # The sentinel is the neighbour of both ends and never merges.
    symbols = [*symbols, None]
    prev_index = list(range(-1, len(symbols)))
    next_index = list(range(1, len(symbols) + 1))
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        symbols[left] = symbol = merged_ids[rank]
        symbols[right] = None
        next_index[left] = successor = next_index[right]
        prev_index[successor] = left
        if (rank := get_rank((symbols[prev_index[left]], symbol))) is not None:
            heappush(heap, (rank, prev_index[left]))
        if (rank := get_rank((symbol, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return [symbol for symbol in symbols if symbol is not None]


class BytePairCodec:
    """A per-worker BPE encoder and decoder built from a tokenizer definition."""

    def __init__(self, definition: dict):
        model = definition["model"]
        self._ids = model["vocab"]
        self._inner_bytes, self._final_bytes = (
            {
                value: self._ids[character + suffix]
                for character, value in byte_characters().items()
            }
            for suffix in ("", model.get("end_of_word_suffix") or "")
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._ranks = {
            (self._ids[left], self._ids[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = [self._ids[left + right] for left, right in merges]

        added_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        self._added = {
            content: array("i", [token_id]).tobytes()
            for content, token_id in added_tokens.items()
        }
        longest_first = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({longest_first or '(?!)'})")

        self._split = WordSplitter(definition).split
        self._words = _BoundedCache(self._encode_word)

        self._restores_bytes = definition["decoder"] is not None
        to_bytes = bytes_of if self._restores_bytes else str.encode
        bytes_by_id = {
            token_id: to_bytes(token)
            for token, token_id in (self._ids | added_tokens).items()
        }
        self._strings = pa.array(
            [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 1)],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encoded = [self._encode_text(text or "") for text in texts.to_pylist()]
        offsets = np.cumsum([0, *map(len, encoded)]) // np.dtype(np.int32).itemsize
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(encoded), np.int32)
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text. Tokens are joined with spaces if the tokenizer has no decoder."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._strings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._strings)))
        )
        cumulative_valid = np.concatenate(
            [[0], np.cumsum(tokens.is_valid().to_numpy(zero_copy_only=False))]
        )
        offsets = cumulative_valid[
            np.cumsum([0, *pc.list_value_length(id_lists).fill_null(0).to_pylist()])
        ]
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        joined = pc.binary_join(token_lists, b"" if self._restores_bytes else b" ")
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _encode_text(self, text: str) -> bytes:
        parts = self._added_pattern.split(text)
        parts[0::2] = [
            b"".join(map(self._words.__getitem__, self._split(part)))
            for part in parts[0::2]
        ]
        parts[1::2] = [self._added[part] for part in parts[1::2]]
        return b"".join(parts)

    def _encode_word(self, word: str) -> bytes:
        *leading_bytes, last_byte = word.encode()
        symbols = [
            *map(self._inner_bytes.get, leading_bytes),
            self._final_bytes[last_byte],
        ]
        return array("i", merge_symbols(symbols, self._ranks, self._merged)).tobytes()


class _BoundedCache(dict):
    """A memoization cache for short string keys that is cleared when it reaches capacity."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: str) -> bytes:
        value = self._compute(key)
        if len(key) <= _REMEMBERED_CHARS:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[key] = value
        return value


def _with_codec(
    df: DataFrame, column: str, tokenizer_path: str, compute: Callable, schema: str
) -> DataFrame:
    """Apply ``compute`` to ``column``. The tokenizer is broadcast, since its size is independent of the corpus."""
    definition = Location.at(df.sparkSession, tokenizer_path).read_text()
    _validate_tokenizer(json.loads(definition))
    broadcast_definition = df.sparkSession.sparkContext.broadcast(definition)
    return with_computed_columns(
        df,
        column,
        lambda values: compute(_load_codec(broadcast_definition.value), values),
        schema,
        slice_size=SMALL_SLICE_SIZE,
    )


@functools.lru_cache(maxsize=1)
def _load_codec(definition: str) -> BytePairCodec:
    return BytePairCodec(json.loads(definition))


def _validate_tokenizer(definition: dict) -> None:
    """Reject unsupported tokenizer features before any job starts, since they would produce incorrect tokens."""
    WordSplitter(definition)
    model = definition["model"]
    options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    checks = {
        "a model other than BPE": model["type"] != "BPE",
        "its decoder": (definition["decoder"] or {}).get("type", "ByteLevel")
        != "ByteLevel",
        **{option: model.get(option) for option in options},
        **{
            flag: any(token[flag] for token in definition["added_tokens"])
            for flag in flags
        },
    }
    if unsupported := [feature for feature, is_present in checks.items() if is_present]:
        raise ValueError(
            f"The tokenizer file is not supported because of {', '.join(unsupported)}"
        )
