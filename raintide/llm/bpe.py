"""Byte-pair encoding and decoding with a pretrained tokenizer file.

Merges use a priority queue of ranks over a doubly linked list of symbols, so a word of n bytes
takes O(n log n) steps. The vocabulary is broadcast and the corpus is never shuffled.
"""

import json
import os
import re
import weakref
from array import array
from collections.abc import Callable, Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from raintide.llm.arrays import to_list_array, sizes_to_offsets
from raintide.llm.tasks import append_columns, broadcast_model
from raintide.llm.text_rules import TextRules, split_into_chunks, token_bytes
from raintide.llm.words import as_strings

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Limits for the per-worker cache of token ids by word. Longer words are not cached.
MAX_CACHE_ENTRIES = 680_000
MAX_CACHED_LENGTH = 64

# Each distinct chunk is encoded once per batch, so larger batches than usual are more efficient.
CHUNK_BYTES = 2 * 2**20

_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Sentinel for both ends of a word, and for a symbol that was merged into its left neighbour.
_NO_SYMBOL = -1


class BytePairTokenizer:
    """A byte-level BPE tokenizer with the vocabulary, merges and text rules of a ``tokenizer.json``.

    Raises ``ValueError`` if the file requires an unsupported option, rather than producing ids
    that differ from those its model was trained on.
    """

    def __init__(self, spec: dict):
        _validate_tokenizer_spec(spec)
        self.rules = {
            name: spec[name] for name in ("version", "normalizer", "pre_tokenizer")
        }
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}

        vocab = spec["model"]["vocab"]
        word_suffix = spec["model"].get("end_of_word_suffix") or ""
        alphabet = {token_bytes(token)[0]: token for token in vocab if len(token) == 1}
        self.byte_ids = [vocab[alphabet[byte]] for byte in range(256)]
        self.last_byte_ids = [
            vocab[alphabet[byte] + word_suffix] for byte in range(256)
        ]

        # Without a decoder, the vocabulary strings are joined verbatim, separated by spaces.
        to_bytes, self.separator = (
            (token_bytes, b"") if spec["decoder"] else (str.encode, b" ")
        )
        id_to_bytes = {token_id: to_bytes(token) for token, token_id in vocab.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special.items()
        }
        self.strings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

        # Indexed as ranks[left][right]. The extra last entry is empty, so ``_NO_SYMBOL`` never merges.
        self.ranks: list[dict[int, int]] = [{} for _ in range(len(self.strings) + 1)]
        self.merged: list[int] = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocab[left]][vocab[right]] = rank
            self.merged.append(vocab[left + right])

    @classmethod
    def from_file(cls, name: str, directory: str | None = None) -> "BytePairTokenizer":
        """Load a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR]) / name
        return cls(json.loads(path.read_text(encoding="utf-8")))

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_")
        }

    def merge(self, word: bytes) -> list[int]:
        """Encode one word, merging the lowest-ranked adjacent pair first and the leftmost on ties."""
        ranks, byte_ids = self.ranks, self.byte_ids
        symbols = [_NO_SYMBOL, *[byte_ids[byte] for byte in word], _NO_SYMBOL]
        symbols[-2] = self.last_byte_ids[word[-1]]
        size = len(symbols)
        prev_links = list(range(-1, size - 1))
        next_links = list(range(1, size + 1))

        # Each entry is a packed integer that sorts by rank, then by position of the left symbol.
        heap = [
            rank * size + left
            for left in range(1, size - 2)
            if (rank := ranks[symbols[left]].get(symbols[left + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, left = divmod(heappop(heap), size)
            right = next_links[left]
            if ranks[symbols[left]].get(symbols[right]) != rank:
                continue  # Stale entry: one of the symbols was merged after it was pushed.
            merged = symbols[left] = self.merged[rank]
            symbols[right] = _NO_SYMBOL
            prev_pos = prev_links[left]
            next_pos = next_links[right]
            next_links[left], prev_links[next_pos] = next_pos, left
            if (rank := ranks[symbols[prev_pos]].get(merged)) is not None:
                heappush(heap, rank * size + prev_pos)
            if (rank := ranks[merged].get(symbols[next_pos])) is not None:
                heappush(heap, rank * size + left)
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as token ids. Special tokens in the text map to their own ids."""
        parts_by_text = list(map(self._specials.split, texts))
        chunks, part_offsets = split_into_chunks(
            [part.encode() for parts in parts_by_text for part in parts]
        )
        chunks = chunks.dictionary_encode()
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        packed = self._packed_ids(distinct_chunks)

        ids = np.frombuffer(b"".join(packed), np.int32)
        sizes = np.fromiter(map(len, packed), np.int64) // ids.itemsize
        ids_by_chunk = pa.LargeListArray.from_arrays(sizes_to_offsets(sizes), ids).take(
            chunks.indices
        )
        text_offsets = ids_by_chunk.offsets.take(
            part_offsets[sizes_to_offsets(list(map(len, parts_by_text)))]
        )
        return pa.ListArray.from_arrays(
            text_offsets.cast(pa.int32()), ids_by_chunk.values
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of ids to text, joining tokens as the file's decoder specifies."""
        ids = id_lists.flatten().fill_null(_NO_SYMBOL).to_numpy()
        tokens = self.strings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.strings)))
        )
        parent_indices = (
            id_lists.value_parent_indices().filter(tokens.is_valid()).to_numpy()
        )
        token_lists = to_list_array(parent_indices, tokens.drop_null(), len(id_lists))
        return as_strings(pc.binary_join(token_lists, self.separator))

    def _packed_ids(self, chunks: Sequence[str]) -> list[bytes]:
        special_ids = {
            token: array("i", [token_id]).tobytes()
            for token, token_id in self.special.items()
        }
        encode_word = self._word_ids.__getitem__
        return [
            (
                special_ids[chunk]
                if chunk in special_ids
                else b"".join(map(encode_word, words))
            )
            for chunk, words in zip(chunks, self._text_rules.words(chunks))
        ]

    @cached_property
    def _word_ids(self) -> "_Memo":
        # Avoid a reference cycle, so the cache is freed as soon as a worker drops the tokenizer.
        weak_self = weakref.proxy(self)
        return _Memo(
            lambda word: (
                array("i", weak_self.merge(word.encode())).tobytes() if word else b""
            )
        )

    @cached_property
    def _text_rules(self) -> TextRules:
        return TextRules(self.rules)

    @cached_property
    def _specials(self) -> re.Pattern:
        longest_first = sorted(self.special, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")


def encode(documents: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Add a ``token_ids`` column, without inserting special tokens, truncating or padding.

    Null or empty text yields no ids. Rows are encoded independently, so duplicates are preserved.
    """
    broadcast_tokenizer = broadcast_model(documents.sparkSession, tokenizer)

    def encode_batch(texts: pa.Array) -> list:
        return [broadcast_tokenizer.value.encode(as_strings(texts))]

    return append_columns(
        documents, "text string", encode_batch, "token_ids array<int>", CHUNK_BYTES
    )


def decode(df: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Add a ``decoded`` column with the text of ``token_ids``, including special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    broadcast_tokenizer = broadcast_model(df.sparkSession, tokenizer)

    def decode_batch(id_lists: pa.ListArray) -> list:
        return [broadcast_tokenizer.value.decode(id_lists)]

    return append_columns(df, "token_ids array<int>", decode_batch, "decoded string")


def round_trip(documents: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass, to show each text as a model will see it."""
    broadcast_tokenizer = broadcast_model(documents.sparkSession, tokenizer)

    def round_trip_batch(texts: pa.Array) -> list:
        id_lists = broadcast_tokenizer.value.encode(as_strings(texts))
        return [id_lists, broadcast_tokenizer.value.decode(id_lists)]

    output_schema = "token_ids array<int>, decoded string"
    return append_columns(
        documents, "text string", round_trip_batch, output_schema, CHUNK_BYTES
    )


class _Memo(dict):
    """A bounded cache of function results for short string keys. It is cleared when full."""

    def __init__(self, function: Callable):
        self.function = function

    def __missing__(self, key: str) -> bytes:
        result = self.function(key)
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        if len(key) <= MAX_CACHED_LENGTH:
            self[key] = result
        return result


def _validate_tokenizer_spec(spec: dict) -> None:
    model, decoder = spec["model"], spec["decoder"]
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    for option in _UNSUPPORTED_TOKEN_OPTIONS:
        if any(token[option] for token in spec["added_tokens"]):
            unsupported.append(f"added tokens with {option}")
    if any(re.search(r"\s", token["content"]) for token in spec["added_tokens"]):
        unsupported.append("added tokens with white space")
    if model.get("type", "BPE") != "BPE":
        unsupported.append(f"the model {model['type']}")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"the decoder {decoder['type']}")
    if unsupported:
        raise ValueError(f"unsupported tokenizer file: {', '.join(unsupported)}")
    TextRules(spec)
