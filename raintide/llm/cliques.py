"""Find cliques of mutually similar shingle sets without pairwise comparisons.

Take any set P as a pivot. Two sets missing a and b of its shingles share at least |P| - a - b,
which gives a lower bound on their Jaccard similarity. A set is *close* to the pivot if this bound
reaches the threshold against another set of the same size missing equally many. The bound for two
close sets is the mediant of their individual bounds, so every pair of close sets is similar.

The choice of pivot affects only how many sets are close, never correctness.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raintide.llm.arrays import sizes_to_offsets, offsets_to_parent_indices
from raintide.llm.forest import compute_shingle_sets
from raintide.llm.words import as_bytes
from raintide.operators.joins import lookup_join


def majority_shingles(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the shingles in more than half of the sets: the consensus text of near-duplicates."""
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    return shingles[2 * counts > len(sets)]


def close_to_pivot_mask(
    pivot: np.ndarray, sets: Sequence[np.ndarray], threshold: float
) -> np.ndarray:
    """Return a boolean mask of the sets that are close to ``pivot``. All sets must be non-empty."""
    sizes = np.array(list(map(len, sets)))
    pivot_overlap = np.bincount(
        offsets_to_parent_indices(sizes_to_offsets(sizes)),
        np.isin(np.concatenate(sets), pivot),
    )
    min_intersection = 2 * pivot_overlap - len(pivot)
    return min_intersection / (2 * sizes - min_intersection) >= threshold


def find_clique_members(
    large_groups: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return the ``set_key`` of each set that is close to its group's pivot.

    ``large_groups`` has columns ``(anchor, block, set_key, text)``. The anchor identifies a group,
    and a block is a random subset of the group that fits in one task. The pivot is computed from
    one block and replicated to every block in the group.
    """

    def compute_pivot(block: pa.Table) -> pa.Table:
        pivot = majority_shingles(
            compute_shingle_sets(as_bytes(block["text"]), shingle_words)
        )
        return pa.table({"anchor": block["anchor"][:1], "pivot": [pivot.tobytes()]})

    def filter_close_sets(block: pa.Table, pivot_table: pa.Table) -> pa.Table:
        pivot = np.frombuffer(pivot_table["pivot"][0].as_py(), np.uint64)
        sets = compute_shingle_sets(as_bytes(block["text"]), shingle_words)
        return block.select(["set_key"]).filter(
            close_to_pivot_mask(pivot, sets, threshold)
        )

    blocks = large_groups.select("anchor", "block").distinct()
    first_blocks = (
        blocks.groupBy("anchor").agg(F.min("block").alias("block")).select("block")
    )
    samples = large_groups.join(first_blocks, "block", "left_semi").select(
        "anchor", "text"
    )
    pivots = samples.groupBy("anchor").applyInArrow(
        compute_pivot, "anchor long, pivot binary"
    )
    block_pivots = lookup_join(blocks, pivots, "anchor").select(
        F.col("block").alias("target"), "pivot"
    )
    members = large_groups.select("block", "set_key", "text").groupBy("block")
    return members.cogroup(block_pivots.groupBy("target")).applyInArrow(
        filter_close_sets, "set_key long"
    )
