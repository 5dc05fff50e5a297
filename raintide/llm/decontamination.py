"""Detect and remove benchmark contamination in training documents.

The benchmark's word windows (n-grams) are broadcast as hash sets. Every document window is looked
up in them, and each hit is verified word by word, so hash collisions cannot cause false positives.
The corpus is never shuffled.

Words are runs of digits, ASCII letters and non-ASCII characters, with ASCII letters lowercased. An
item's windows are its runs of ``window`` words; a shorter, non-empty item is a single window.
"""

import math
from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raintide.llm.arrays import (
    to_list_array,
    count_pairs,
    gather_list_indices,
    run_start_mask,
    window_hashes,
)
from raintide.llm.prefix_sums import midpoint_bucket, with_prefix_sums
from raintide.llm.tasks import ROW_OVERHEAD, append_columns, broadcast_model
from raintide.llm.words import SPLIT_ON_PUNCTUATION, WordBatch, as_bytes, split_words
from raintide.storage import materialize

WINDOW_WORDS = 10

# Maximum bytes of benchmark text per broadcast. The hash sets use about ten times as much memory.
BROADCAST_TEXT_BYTES = 32 * 2**20


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark``, a table of ``(item_id, text)``.

    Adds the columns ``n_words``; ``hit_words``, the zero-based positions of words in any matching
    window; and ``item_ids``, the distinct ids of the matched items as sorted strings.

    Null text has no words. An item with a null id still matches but is omitted from ``item_ids``,
    and items with the same id count as one. Duplicate documents are preserved. An empty benchmark
    matches nothing. A benchmark larger than ``broadcast_bytes`` is split into chunks, each of which
    costs one pass over the corpus.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    annotated = documents.withColumns({"hit_words": F.array(), "item_ids": F.array()})
    for chunk_id, items in enumerate(
        _iter_benchmark_chunks(benchmark, broadcast_bytes)
    ):
        annotated = _accumulate_overlaps(
            materialize(annotated) if chunk_id else annotated,
            _BenchmarkIndex(items, window),
        )
    return annotated.withColumn(
        "item_ids", F.array_sort(F.array_distinct(F.array_compact("item_ids")))
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the documents with no ``find_overlaps`` matches, preserving the input columns."""
    annotated = find_overlaps(_wrap_documents(documents), benchmark, window)
    return _unwrap_documents(annotated.where(F.size("hit_words") == 0))


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return all documents, with the spans matched by ``find_overlaps`` removed from their text.

    Text before a span's first word and after its last word is preserved. Null text stays null.
    """
    annotated = find_overlaps(_wrap_documents(documents), benchmark, window)
    return _unwrap_documents(
        append_columns(
            annotated,
            "text string, hit_words array<int>",
            _remove_spans_batch,
            "text string",
        )
    )


def _wrap_documents(documents: DataFrame) -> DataFrame:
    """Select the text and nest the other columns in a struct to avoid column name collisions."""
    other_columns = F.struct("*").withField("text", F.lit(""))
    return documents.select("text", other_columns.alias("document"))


def _unwrap_documents(wrapped: DataFrame) -> DataFrame:
    restored = F.col("document").withField("text", F.col("text"))
    return wrapped.select(restored.alias("document")).select("document.*")


def _iter_benchmark_chunks(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Yield the benchmark in chunks that exceed ``max_bytes`` by at most one item."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD
    items = benchmark.select(
        F.col("item_id").cast("string"),
        F.col("text").cast("string"),
        size.alias("size"),
    )
    num_chunks = math.ceil((items.agg(F.sum("size")).first()[0] or 0) / max_bytes)
    if num_chunks <= 1:
        yield items.toArrow()
        return
    with_offsets, total_bytes = with_prefix_sums(items, ["item_id", "text"])
    bucket = midpoint_bucket(F.col("offset"), F.col("size"), total_bytes, num_chunks)
    for chunk_id in range(num_chunks):
        yield with_offsets.where(bucket == chunk_id).toArrow()


def _windows_equal(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    length: int,
) -> np.ndarray:
    is_equal = np.ones(len(left_starts), bool)
    for offset in range(length):
        is_equal &= left[left_starts + offset] == right[right_starts + offset]
    return is_equal


class _WindowSet:
    """A hash set of distinct benchmark windows of one length, each mapped to its source items."""

    def __init__(self, words: WordBatch, starts: np.ndarray, length: int):
        self.ids, self.length = words.ids, length
        hashes = window_hashes(self.ids, starts, length)
        order = np.argsort(hashes)
        hashes, starts = hashes[order], starts[order]

        is_distinct = np.ones(len(starts), bool)
        is_distinct[1:] = ~_windows_equal(
            self.ids, starts[1:], self.ids, starts[:-1], length
        )
        self.starts = starts[is_distinct]
        self.items = words.owners[starts].astype(np.int32)
        self.item_bounds = np.flatnonzero(np.append(is_distinct, True))

        # Hashes can collide, so each hash maps to a list of windows.
        is_new_hash = run_start_mask(hashes[is_distinct])
        self.hashes = pd.Index(hashes[is_distinct][is_new_hash])
        self.window_bounds = np.flatnonzero(np.append(is_new_hash, True))

    def occurrences(
        self, ids: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position in ``ids`` and the window index of each match."""
        slots = self.hashes.get_indexer(window_hashes(ids, starts, self.length))
        hits, windows = gather_list_indices(self.window_bounds, slots[slots >= 0])
        starts = starts[slots >= 0][hits]
        verified = _windows_equal(
            ids, starts, self.ids, self.starts[windows], self.length
        )
        return starts[verified], windows[verified]


class _BenchmarkIndex:
    """An index of benchmark items: a word-to-id vocabulary and a window set per window length."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(as_bytes(items["text"]), SPLIT_ON_PUNCTUATION)
        self.item_ids = items["item_id"].combine_chunks().cast(pa.string())
        self.word_ids = {word: word_id for word_id, word in enumerate(words.vocabulary)}
        starts_by_length = {
            length: words.bounds[:-1][words.counts == length]
            for length in range(1, window)
        }
        starts_by_length[window] = words.window_starts(window)
        self.sets = [
            _WindowSet(words, starts, length)
            for length, starts in starts_by_length.items()
            if len(starts)
        ]

    def overlaps(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return a mask of matched words, and parallel arrays of text indices and item ids."""
        vocabulary_ids = np.fromiter(
            map(self.word_ids.get, words.vocabulary, repeat(-1)), np.int64
        )
        ids = vocabulary_ids[words.ids]
        hit_mask = np.zeros(len(ids), bool)
        text_indices = [np.empty(0, np.int64)]
        item_indices = [np.empty(0, np.int32)]
        for window_set in self.sets:
            starts, matches = window_set.occurrences(
                ids, words.window_starts(window_set.length)
            )
            hit_mask[starts[:, None] + np.arange(window_set.length)] = True
            matched_texts, matches, _ = count_pairs(words.owners[starts], matches)
            pair_indices, item_positions = gather_list_indices(
                window_set.item_bounds, matches
            )
            text_indices.append(matched_texts[pair_indices])
            item_indices.append(window_set.items[item_positions])
        text_indices, item_indices, _ = count_pairs(
            np.concatenate(text_indices), np.concatenate(item_indices)
        )
        return hit_mask, text_indices, self.item_ids.take(item_indices)


def _accumulate_overlaps(annotated: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    """Merge the overlaps with one benchmark chunk into those from previous chunks."""
    broadcast_index = broadcast_model(annotated.sparkSession, index)

    def match_batch(
        texts: pa.Array, hit_words: pa.ListArray, item_ids: pa.ListArray
    ) -> list:
        words = split_words(as_bytes(texts), SPLIT_ON_PUNCTUATION)
        hit_mask, item_rows, matched_ids = broadcast_index.value.overlaps(words)
        previous_hit_rows = hit_words.value_parent_indices().to_numpy()
        hit_mask[words.bounds[previous_hit_rows] + hit_words.flatten().to_numpy()] = (
            True
        )
        hit_rows = words.owners[hit_mask]
        positions = (np.flatnonzero(hit_mask) - words.bounds[hit_rows]).astype(np.int32)
        new_item_ids = to_list_array(item_rows, matched_ids, len(texts)).to_pylist()
        return [
            words.counts,
            to_list_array(hit_rows, positions, len(texts)),
            [
                previous + new
                for previous, new in zip(item_ids.to_pylist(), new_item_ids)
            ],
        ]

    overlap_schema = "hit_words array<int>, item_ids array<string>"
    return append_columns(
        annotated,
        f"text string, {overlap_schema}",
        match_batch,
        f"n_words long, {overlap_schema}",
    )


def _remove_spans_batch(texts: pa.Array, hit_words: pa.ListArray) -> list:
    rows = zip(texts.cast(pa.large_binary()).to_pylist(), hit_words.to_pylist())
    return [
        [
            text and _remove_hit_words(text, hits).decode(errors="replace")
            for text, hits in rows
        ]
    ]


def _remove_hit_words(text: bytes, hit_words: list[int]) -> bytes:
    if not hit_words:
        return text
    words = split_words([text], SPLIT_ON_PUNCTUATION)
    hits = np.array(hit_words)
    is_span_start = run_start_mask(hits - np.arange(len(hits)))
    first_words = hits[is_span_start]
    last_words = hits[np.roll(is_span_start, -1)]
    spans = zip(
        words.starts[first_words], words.starts[last_words] + words.sizes[last_words]
    )
    adjacent_spans = pairwise([(0, 0), *spans, (len(text), len(text))])
    return b"".join(text[end:start] for (_, end), (start, _) in adjacent_spans)
