"""Content-defined suffix sampling for finding long duplicate substrings.

Each window of ``gap`` positions contributes the position whose next few bytes have the minimum hash; see Schleimer et
al., "Winnowing: Local Algorithms for Document Fingerprinting" (2003). Selection depends only on the window's content.
Identical substrings of the threshold length therefore have a sampled suffix at the same offset within their first
``gap`` bytes, and those suffixes match for the rest of the substring. Sorting only the sample misses no duplicates.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from registry_lake.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, run_starts
from registry_lake.llm.tasks import Batches, split_batches

_BLOCK_BYTES = 1 << 16
_POSITION_MASK = np.uint64((1 << 32) - 1)


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each byte range in ``data``."""
    chunks = map(data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, chunks), np.uint64, len(starts)
    ).view(np.int64)


def _representative_indices(keys: np.ndarray, is_eligible: np.ndarray) -> np.ndarray:
    """Map each column of ``keys`` to its own index, but in runs of equal eligible columns map the tail to the second."""
    is_repeat = np.zeros(len(is_eligible) + 1, bool)
    is_repeat[2:] = (
        (keys[:, 1:] == keys[:, :-1]).all(axis=0) & is_eligible[1:] & is_eligible[:-1]
    )
    return np.maximum.accumulate(
        np.where(is_repeat[1:] & is_repeat[:-1], 0, np.arange(len(is_eligible)))
    )


@dataclass(frozen=True)
class SuffixSample:
    """Samples a suffix from every window of ``gap`` positions to find repeats of at least ``min_length`` bytes.

    Each sampled suffix is a row with these columns:

    - ``row`` and ``position``: the document's row ID and the byte offset where the suffix starts.
    - ``rank``: the initial rank, a hash of the first ``gap`` bytes.
    - ``offset_0``, ``offset_1``, ...: the distance to the sampled suffix it is paired with in each doubling step.
    - ``lead`` and ``strings``: the suffix represents ``strings`` consecutive substrings of ``min_length`` bytes, the
      first of which starts ``lead`` bytes before it. ``stretch`` is the hash of the byte range they cover.

    Text with a short period, such as a single repeated word, has a sampled suffix in every period, all with the same
    ``stretch``. The first two are enough to produce a tie, so the second represents the rest.
    """

    min_length: int
    gap: int

    @property
    def offsets(self) -> list[int]:
        """The maximum offset for each doubling step. The last may be capped to stay within the substring."""
        offsets = []
        prefix_length = self.gap
        shared_length = self.min_length - self.gap + 1
        while shared_length - prefix_length >= self.gap:
            offsets.append(min(prefix_length, shared_length - prefix_length))
            prefix_length += offsets[-1]
        return offsets

    @property
    def schema(self) -> str:
        """The output schema of ``suffixes`` as a DDL string."""
        offset_fields = "".join(
            f", offset_{step} int" for step in range(len(self.offsets))
        )
        return f"row long, position int, rank long, lead int, strings int, stretch long{offset_fields}"

    def _choices(self, data: bytes) -> np.ndarray:
        """Return the minimum-hash position in the window starting at each byte, choosing the leftmost on ties."""
        num_positions = len(data) + self.gap - 1
        words = np.ndarray(
            num_positions, "<u8", data + bytes(self.gap + 8), strides=(1,)
        )
        min_hashes = (words << np.uint64(8 * max(8 - self.gap, 0))) * GOLDEN_RATIO_64
        min_hashes &= ~_POSITION_MASK
        min_hashes |= np.arange(num_positions, dtype=np.uint64)
        width = 1
        while width < self.gap:
            step = min(width, self.gap - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        return (min_hashes & _POSITION_MASK).view(np.int64)

    def _block(
        self, data: bytes, start: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return sampled positions in and just past a block, with their first and last windows and paired positions."""
        base = max(start - self.gap, 0)
        minimizers = self._choices(
            data[base : start + _BLOCK_BYTES + 2 * (self.min_length + self.gap)]
        )
        first_windows = run_starts(minimizers)
        last_windows, positions = (
            np.append(first_windows[1:], len(minimizers)) - 1,
            minimizers[first_windows],
        )
        in_bounds = (positions >= start - base) & (positions < len(data) - base)
        positions = positions[in_bounds]
        partners = [
            minimizers.take(positions + offset - self.gap + 1, mode="clip") + base
            for offset in self.offsets
        ]
        return (
            positions + base,
            first_windows[in_bounds] + base,
            last_windows[in_bounds] + base,
            partners,
        )

    def first_ranks(self, batches: Batches) -> Batches:
        """Yield only the initial ranks of ``suffixes``. A rank shared by multiple suffixes appears at least twice."""
        for batch in split_batches(batches, "text"):
            data = b"".join(batch["text"].to_pylist())
            for start in range(0, len(data), _BLOCK_BYTES):
                positions, *_ = self._block(data, start)
                positions = positions[positions < start + _BLOCK_BYTES]
                ranks, counts = np.unique(
                    hash_ranges(data, positions, positions + self.gap),
                    return_counts=True,
                )
                yield pa.record_batch({"rank": np.repeat(ranks, np.minimum(counts, 2))})

    def suffixes(self, batches: Batches) -> Batches:
        """Yield sampled suffixes from batches with a numeric ``row`` ID and a binary ``text`` column."""
        for batch in split_batches(batches, "text"):
            texts = batch["text"].to_pylist()
            data, doc_offsets, row_ids = (
                b"".join(texts),
                lengths_to_offsets(list(map(len, texts))),
                batch["row"].to_numpy(),
            )
            yield from (
                self._describe(data, start, doc_offsets, row_ids)
                for start in range(0, len(data), _BLOCK_BYTES)
            )

    def _describe(
        self, data: bytes, start: int, doc_offsets: np.ndarray, row_ids: np.ndarray
    ) -> pa.RecordBatch:
        positions, first_win, last_win, partners = self._block(data, start)
        doc_idx = np.searchsorted(doc_offsets, positions, "right") - 1
        first_win = np.maximum(first_win, doc_offsets[doc_idx])
        last_win = np.minimum(last_win, doc_offsets[doc_idx + 1] - self.min_length)
        range_hashes = hash_ranges(data, first_win, last_win + self.min_length)
        in_block = positions < start + _BLOCK_BYTES

        representatives = _representative_indices(
            np.stack([range_hashes, doc_idx, in_block]), last_win >= first_win
        )
        selected, counts = np.unique(representatives[in_block], return_counts=True)
        partner_positions = [
            positions[
                representatives.take(
                    np.searchsorted(positions, pos[selected]), mode="clip"
                )
            ]
            for pos in partners
        ]
        positions, first_win, last_win, doc_idx = (
            positions[selected],
            first_win[selected],
            last_win[selected],
            doc_idx[selected],
        )
        return pa.record_batch(
            {
                "row": row_ids[doc_idx],
                "position": (positions - doc_offsets[doc_idx]).astype(np.int32),
                "rank": hash_ranges(data, positions, positions + self.gap),
                "lead": (positions - first_win).astype(np.int32),
                "strings": (np.maximum(last_win - first_win + 1, 0) * counts).astype(
                    np.int32
                ),
                "stretch": range_hashes[selected],
                **{
                    f"offset_{step}": (pos - positions).astype(np.int32)
                    for step, pos in enumerate(partner_positions)
                },
            }
        )
