"""Small numpy helpers for the work inside tasks."""

import numpy as np
import pyarrow as pa

# 2 to the 64 divided by the golden ratio: the usual multiplier of multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where each of several consecutive runs begins, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    begins = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=begins[1:])
    return np.flatnonzero(begins)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Make every bit of unsigned 64-bit values depend on all the others."""
    mixed = (hashes ^ (hashes >> 32)) * GOLDEN_RATIO_64
    return mixed ^ (mixed >> 29)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow list column."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of at least one list, all equally long, as a matrix."""
    whole = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return whole.flatten().to_numpy().reshape(len(whole), -1)


class SpanningForest:
    """Takes any number of links, and keeps just enough to connect the same nodes: at most one per node."""

    _BUFFERED_LINKS = 1 << 20

    def __init__(self):
        self._links = [np.empty((2, 0), np.int64)]
        self._buffered = 0

    def add(self, ends: np.ndarray, other_ends: np.ndarray) -> None:
        """Take in links between pairs of nodes."""
        self._links.append(np.stack([ends, other_ends]))
        self._buffered += len(ends) + 16
        if self._buffered > self._BUFFERED_LINKS + self._links[0].shape[1]:
            self._links, self._buffered = [self.links()], 0

    def links(self) -> np.ndarray:
        """Two rows: nodes, and the least node that each is connected with. The least nodes themselves are left out."""
        nodes, ends = np.unique(
            np.concatenate(self._links, axis=1), return_inverse=True
        )
        ends = ends.reshape(2, -1)
        root = np.arange(len(nodes))
        while ends.size:
            np.minimum.at(root, ends.max(axis=0), ends.min(axis=0))
            while (root != (above := root[root])).any():
                root = above
            ends = root[ends]
            ends = ends[:, ends[0] != ends[1]]
        return np.stack([nodes, nodes[root]])[:, root != np.arange(len(nodes))]
