"""Bounded edit distance for long strings, where Spark's ``levenshtein`` takes time quadratic in their length.

This module is serialized to the executors with the tasks, so it imports nothing from the rest of the library.
"""

import pyarrow as pa


def _common_prefix_length(first: str, second: str) -> int:
    low = 0
    high = min(len(first), len(second)) if first[:1] == second[:1] else 0
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if first[low:mid] == second[low:mid] else (low, mid - 1)
    return low


def distance(first: str, second: str, max_edits: int) -> int:
    """Return the edit distance, capped at ``max_edits`` + 1, by trying each edit operation at the first mismatch."""
    if first == second:
        return 0
    if not max_edits or abs(len(first) - len(second)) > max_edits:
        return max_edits + 1
    prefix_length = _common_prefix_length(first, second)
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    return 1 + min(
        distance(first[prefix_length + i :], second[prefix_length + j :], max_edits - 1)
        for i, j in edit_offsets
    )


def edit_distances(
    first_texts: pa.Array, second_texts: pa.Array, max_edits: int
) -> pa.Array:
    """Compute ``distance`` element-wise over two string arrays."""
    pairs = zip(first_texts.to_pylist(), second_texts.to_pylist())
    return pa.array(
        [distance(first, second, max_edits) for first, second in pairs], pa.int32()
    )
