"""NumPy helpers for ragged arrays: many short lists stored as flat values plus offsets.

List ``i`` of such an array is ``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike


def sizes_to_offsets(sizes: ArrayLike) -> np.ndarray:
    """Convert list sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def gather_list_indices(
    offsets: np.ndarray, list_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each value in the selected lists, return its index into the selection and flat index."""
    selected_offsets = sizes_to_offsets(
        offsets[list_indices + 1] - offsets[list_indices]
    )
    parents = offsets_to_parent_indices(selected_offsets)
    return (
        parents,
        np.arange(selected_offsets[-1])
        + (offsets[list_indices] - selected_offsets[:-1])[parents],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def fast_argsort(values: np.ndarray) -> np.ndarray:
    """Argsort non-negative integers several times faster than ``np.argsort``.

    Only a plain sort is vectorised, so each value's index is packed into its low bits. If packing
    truncates the values, a second sort fixes the few that end up out of order.
    """
    index_bits = len(values).bit_length()
    truncated_bits = max(int(values.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = values.astype(np.uint64)
    packed >>= truncated_bits
    packed <<= index_bits
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= 2**index_bits - 1
    order = packed.view(np.int64)
    return order[np.argsort(values[order], kind="stable")] if truncated_bits else order


def factorise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct integers and the index of each input value among them."""
    order = fast_argsort(values)
    sorted_values = values[order]
    is_run_start = run_start_mask(sorted_values)
    codes = np.empty(len(values), np.int32)
    codes[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return sorted_values[is_run_start], codes


def count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs and their counts. Values must be below 2**31."""
    pairs, counts = np.unique(left.astype(np.int64) << 32 | right, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def to_list_array(
    parent_indices: np.ndarray, values: ArrayLike, num_lists: int
) -> pa.ListArray:
    """Build an Arrow array of ``num_lists`` lists from values sorted by parent index."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def extend_hash(prefix_hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Update 64-bit sequence hashes with one more element, using the SplitMix64 mixing function."""
    mixed = prefix_hashes * np.uint64(0x9E3779B97F4A7C15) + next_values
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(values: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the window of ``length`` values beginning at each start index."""
    values = values.astype(np.uint64, copy=False)
    hashes = np.full(len(starts), length, np.uint64)
    for step in range(length):
        hashes = extend_hash(hashes, values[step:][starts])
    return hashes
