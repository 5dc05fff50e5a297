"""MinHash signatures and an LSH forest index over them (Bawa, Condie and Ganesan, 2005).

Each tree is a prefix trie of MinHash digits, stored as a sorted table of paths. Two sets with
Jaccard similarity s agree on the first d digits of a tree with probability s^d, so shorter
prefixes give higher recall.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raintide.llm.arrays import extend_hash, offsets_to_parent_indices, window_hashes
from raintide.llm.words import SPLIT_ON_WHITESPACE, split_words

_DIGIT_DTYPE = np.dtype(">u2")

# Number of shingles permuted per batch. Bounds memory use for very long texts.
_SHINGLE_BATCH_SIZE = 512


def compute_shingle_sets(texts: Sequence[bytes], length: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``length``-word shingles.

    A text with fewer words, including an empty one, produces a single shingle of all its words.
    """
    words = split_words(texts, SPLIT_ON_WHITESPACE)
    hashes = words.hashes()
    shingles = window_hashes(hashes, np.arange(len(hashes) - length + 1), length)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < length:
            sets.append(window_hashes(hashes, np.array([start]), end - start))
        else:
            ordered = np.sort(shingles[start : end - length + 1])
            sets.append(np.delete(ordered, np.flatnonzero(ordered[1:] == ordered[:-1])))
    return sets


@dataclass(frozen=True)
class LshForest:
    """An LSH forest, configured by its dimensions and its prefix-shortening limits.

    Attributes:
        trees, depth: The number of tries, and the number of digits per path.
        recall: Target recall. Prefixes are shortened at least until a pair exactly at the threshold
            is found with this probability. Recall is higher for more similar pairs.
        sparse_node, shortest: Extra candidates are cheap in nodes with at most ``sparse_node``
            sets, so those prefixes are shortened further, down to ``shortest`` digits.
    """

    trees: int = 32
    depth: int = 8
    recall: float = 0.9999
    sparse_node: int = 3
    shortest: int = 4

    def recall_at(self, similarity: float, prefix_length: int) -> float:
        """Return the probability that two sets share a prefix of this length in any tree."""
        return 1 - (1 - similarity**prefix_length) ** self.trees

    def signatures(self, sets: Iterable[np.ndarray]) -> Iterator[bytes]:
        """Yield each set's signature: its concatenated paths, each a tree index and its digits."""
        seeds = np.arange(self.trees * self.depth, dtype=np.uint64)
        multipliers = extend_hash(seeds, np.uint64(1)).astype(np.uint32) | np.uint32(1)
        paths = np.empty((self.trees, 1 + self.depth), _DIGIT_DTYPE)
        paths[:, 0] = np.arange(self.trees)
        for shingles in sets:
            values = shingles.astype(np.uint32)[:, None]
            batch_minima = [
                (values[start : start + _SHINGLE_BATCH_SIZE] * multipliers).min(axis=0)
                for start in range(0, len(values), _SHINGLE_BATCH_SIZE)
            ]
            paths[:, 1:] = np.minimum.reduce(batch_minima).reshape(
                self.trees, self.depth
            )
            yield paths.tobytes()

    def nodes(self, sets: DataFrame, threshold: float) -> DataFrame:
        """Map ``(set_key, signature)`` rows to ``(node, set_key)`` for nodes where they may collide.

        The tries are range-partitioned by path, so even the largest node is spread across tasks.
        """
        if not 0 < threshold <= 1 or self.recall_at(threshold, 1) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach the recall at {threshold}"
            )
        width = (1 + self.depth) * _DIGIT_DTYPE.itemsize
        paths = [
            F.substring("signature", 1 + tree * width, width)
            for tree in range(self.trees)
        ]
        tries = sets.select(F.explode(F.array(*paths)).alias("path"), "set_key")
        tries = tries.repartitionByRange("path", "set_key").sortWithinPartitions(
            "path", "set_key"
        )

        def assign_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                path_buffer = batch["path"].cast(pa.binary(width)).buffers()[1]
                digits = np.frombuffer(
                    path_buffer, _DIGIT_DTYPE, len(batch) * (1 + self.depth)
                )
                rows, nodes = self.shortened(digits.reshape(len(batch), -1), threshold)
                yield pa.record_batch(
                    {"node": nodes, "set_key": batch["set_key"].take(rows)}
                )

        return tries.mapInArrow(assign_nodes, "node long, set_key long")

    def shortened(
        self, paths: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and node ids of the sorted paths in non-singleton nodes.

        Each path starts at full depth and is shortened one digit at a time. The first and last
        nodes may extend beyond this batch, so they are never treated as sparse or as singletons.
        """
        common_prefix_lengths = (
            np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(axis=1) - 1
        )

        def get_node_sizes(prefix_length: int) -> np.ndarray:
            bounds = np.flatnonzero(
                np.concatenate([[True], common_prefix_lengths < prefix_length, [True]])
            )
            sizes = np.diff(bounds).astype(float)
            sizes[[0, -1]] = np.inf
            return sizes[offsets_to_parent_indices(bounds)]

        depths = np.full(len(paths), self.depth)
        sizes = get_node_sizes(self.depth)
        for prefix_length in range(self.depth - 1, 0, -1):
            below_target_recall = (
                self.recall_at(threshold, prefix_length + 1) < self.recall
            )
            if not below_target_recall and prefix_length < self.shortest:
                break
            parent_sizes = get_node_sizes(prefix_length)
            shorten_mask = below_target_recall | (parent_sizes <= self.sparse_node)
            depths[shorten_mask], sizes[shorten_mask] = (
                prefix_length,
                parent_sizes[shorten_mask],
            )

        rows = np.flatnonzero(sizes > 1)
        prefix_mask = np.arange(1 + self.depth) <= depths[rows, None]
        prefixes = np.where(prefix_mask, paths[rows].astype(np.int64), -1)
        starts = np.arange(len(rows)) * (1 + self.depth)
        return rows, window_hashes(prefixes.ravel(), starts, 1 + self.depth).view(
            np.int64
        )
