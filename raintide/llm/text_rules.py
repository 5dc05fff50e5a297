"""Text normalisation and pre-tokenization rules defined by a tokenizer file."""

import json
import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import regex
import tokenizers

from raintide.llm.arrays import sizes_to_offsets

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]

# The byte-level pre-tokenizer's default split pattern, used unless the file disables it.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Byte-level vocabularies encode the space and non-printable bytes as code points starting at 256.
_NON_PRINTABLE_BYTES = dict(
    enumerate(
        (
            byte
            for byte in range(256)
            if chr(byte) == " " or not chr(byte).isprintable()
        ),
        256,
    )
)


def token_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    return token.translate(_NON_PRINTABLE_BYTES).encode("latin-1")


def split_into_chunks(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split UTF-8 texts before each whitespace run that starts with a space or a line feed.

    Returns the chunks of all texts, and each text's offsets into that array.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = sizes_to_offsets(list(map(len, texts)))
    space_offsets = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    space_offsets = space_offsets[data[space_offsets - 1] > ord(" ")]
    preceding_bytes = (
        data[space_offsets - 2].astype(np.uint16) << 8 | data[space_offsets - 1]
    )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets[~np.isin(preceding_bytes, _MULTIBYTE_SPACE_SUFFIXES)]] = (
        is_boundary[text_offsets]
    ) = True
    chunk_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(pa.large_string(), len(chunk_offsets) - 1, buffers)
    return chunks, np.searchsorted(chunk_offsets, text_offsets)


class TextRules:
    """A tokenizer file's normaliser and pre-tokenizer. Raises ``ValueError`` on unsupported steps.

    Libraries follow different Unicode versions, so they disagree on the category, case and ordering
    of newer characters. The fast path covers the Basic Multilingual Plane as of Unicode 3.2. Chunks
    with any other character fall back to the much slower ``tokenizers`` package, the reference
    implementation of the file format.
    """

    def __init__(self, spec: dict):
        self.normalisers = [
            _build_normaliser(step)
            for step in _get_steps(spec["normalizer"], "normalizers")
        ]
        self.pattern = _compile_pattern(
            _build_pretokenizer_pattern(
                _get_steps(spec["pre_tokenizer"], "pretokenizers")
            )
        )
        stable_chars = (
            c for c in _bmp_characters() if unicodedata.ucd_3_2_0.category(c) != "Cn"
        )
        self.recent = re.compile(f"[^{re.escape(''.join(stable_chars))}]")
        empty_model_spec = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self.published = tokenizers.Tokenizer.from_str(
            json.dumps(spec | empty_model_spec)
        )

        probe = " One  two.\n\n3 4\tit's,   end. "
        expected_words, *words_by_chunk = self.words(
            [probe, *split_into_chunks([probe.encode()])[0].to_pylist()]
        )
        if expected_words != [word for words in words_by_chunk for word in words]:
            raise ValueError(
                "unsupported pre-tokenizer: its words run on into white space"
            )

    def words(self, chunks: Sequence[str]) -> Iterator[list[str]]:
        """Yield each chunk's normalised words. Concatenating them gives the full text's words."""
        normalised = chunks
        for normalise in self.normalisers:
            normalised = map(normalise, normalised)
        words_by_chunk = map(self.pattern.findall, normalised)
        for words, fallback_match in zip(
            words_by_chunk, map(self.recent.search, chunks)
        ):
            yield (
                self._published_words(fallback_match.string)
                if fallback_match
                else words
            )

    def _published_words(self, chunk: str) -> list[str]:
        if self.normalisers:
            chunk = self.published.normalizer.normalize_str(chunk)
        words = self.published.pre_tokenizer.pre_tokenize_str(chunk)
        return [token_bytes(word).decode() for word, _ in words]


def _bmp_characters() -> str:
    return "".join(map(chr, range(0x10000)))


def _compile_pattern(pattern: str) -> re.Pattern:
    """Compile with character classes expanded to explicit ranges, which match four times faster."""
    characters = _bmp_characters()

    def expand_to_ranges(class_match: re.Match) -> str:
        runs = regex.findall(f"{class_match[0]}+", characters)
        return (
            "["
            + "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)
            + "]"
        )

    char_class_pattern = r"\[(?:\\.|[^\]\\])+\]|\\[pP]\{\w+\}|\\[sSdDwW\W]"
    return re.compile(re.sub(char_class_pattern, expand_to_ranges, pattern))


def _get_steps(config: dict | None, sequence_field: str) -> list[dict]:
    return [] if config is None else config.get(sequence_field, [config])


def _lowercase_per_char(text: str) -> str:
    """Lowercase each character independently, so a capital sigma never becomes a final sigma."""
    return text.replace("Σ", "σ").lower()


def _build_normaliser(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            return _lowercase_per_char
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(_compile_pattern(pattern).sub, content.replace("\\", r"\\"))
    raise ValueError(f"unsupported normaliser: {step['type']}")


def _build_pretokenizer_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_SPLIT
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {[step['type'] for step in steps]}")
