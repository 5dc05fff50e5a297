"""Vectorized tokenization of a batch of texts into lowercase words, with no per-word Python loop.

Only ASCII characters act as delimiters or are lowercased, so tokenization runs on UTF-8 bytes.
"""

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from raintide.llm.arrays import sizes_to_offsets, offsets_to_parent_indices


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the separators to spaces."""
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


SPLIT_ON_WHITESPACE = _build_translation_table(string.whitespace)
SPLIT_ON_PUNCTUATION = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, stored as flat, dictionary-encoded arrays.

    Attributes:
        vocabulary: The distinct words, as bytes.
        ids: The vocabulary index of each word.
        bounds: Word offsets; text ``i`` spans ``bounds[i]`` up to ``bounds[i + 1]``, exclusive.
        owners: The index of the text that contains each word.
        starts: The byte offset of each word within its text.
        sizes: The length of each word in bytes.
    """

    vocabulary: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is stable across batches."""
        return hash_words(self.vocabulary)[self.ids]

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within one text."""
        remaining_words = self.bounds[1:][self.owners] - np.arange(len(self.ids))
        return np.flatnonzero(remaining_words >= length)


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert the texts to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def as_strings(texts: pa.Array) -> list[str]:
    """Convert the texts to Python strings. Nulls become empty, and invalid bytes become U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def split_words(texts: Sequence[bytes], translation_table: bytes) -> WordBatch:
    """Tokenize the texts using ``SPLIT_ON_WHITESPACE`` or ``SPLIT_ON_PUNCTUATION``."""
    normalized = b" ".join([b"", *texts, b""]).translate(translation_table)
    in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = word_boundaries[::2]
    sizes = word_boundaries[1::2] - word_boundaries[::2]

    text_offsets = sizes_to_offsets([len(text) + 1 for text in texts])
    word_offsets = np.searchsorted(starts, text_offsets)
    text_indices = offsets_to_parent_indices(word_offsets)

    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes)),
        pa.py_buffer(normalized.translate(None, b" ")),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(sizes), buffers
    ).dictionary_encode()
    return WordBatch(
        vocabulary=encoded.dictionary.to_numpy(zero_copy_only=False),
        ids=encoded.indices.to_numpy(),
        bounds=word_offsets,
        owners=text_indices,
        starts=starts - text_offsets[text_indices],
        sizes=sizes,
    )
