"""Split texts into overlapping fragments so that identical byte windows always go to the same shard.

A window's *anchor* is its minimizer (the substring with the smallest hash), and that hash is its routing key.
Consecutive windows usually share an anchor and are shuffled as one fragment. If an anchor is frequent enough
to cause shard skew, the fragment is split again using longer anchors, and ultimately into single windows.

Fragments are stored in Arrow tables. ``pivot`` is the offset of the anchor's midpoint within ``bytes``.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from fillgauge.llm.arrays import (
    GOLDEN_GAMMA,
    KeyIndex,
    iter_bounded_slices,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
    mix64,
)
from fillgauge.llm.texts import PackedBytes

_WINDOWS_PER_CHUNK = 1 << 16
_BYTES_PER_BATCH = 1 << 17


def _extract_substrings(
    packed: PackedBytes, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths)),
        pa.py_buffer(packed.data.take(concat_ranges(starts, lengths))),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


def _slice_fragments(
    parents: pa.Table,
    packed: PackedBytes,
    parent_indices: np.ndarray,
    relative_offsets: np.ndarray,
    lengths: np.ndarray,
) -> dict:
    return {
        "bytes": _extract_substrings(
            packed, packed.offsets[parent_indices] + relative_offsets, lengths
        ),
        "doc_id": parents["doc_id"].to_numpy()[parent_indices],
        "start": (
            parents["start"].to_numpy()[parent_indices] + relative_offsets
        ).astype(np.int32),
        "length": lengths.astype(np.int32),
    }


def _hash_substrings(packed: PackedBytes, width: int) -> np.ndarray:
    """Hash every substring of ``width`` bytes. The hashes are used only for partitioning, never to confirm a match."""
    num_substrings = packed.offsets[-1] - width + 1
    lanes = packed.lanes << 8 * max(8 - width, 0)
    hashes = np.full(num_substrings, width, np.uint64)
    for offset in [*range(0, width - 8, 8), max(width - 8, 0)]:
        hashes ^= lanes[offset : offset + num_substrings]
        hashes *= GOLDEN_GAMMA
    return hashes


def _find_minimizers(hashes: np.ndarray, span: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``span`` hashes, comparing their upper 32 bits."""
    indexed_hashes = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_span = 1
    while current_span < span:
        step = min(current_span, span - current_span)
        indexed_hashes = np.minimum(indexed_hashes[:-step], indexed_hashes[step:])
        current_span = current_span + step
    return indexed_hashes.astype(np.int32)


@dataclass(frozen=True)
class FragmentSplitter:
    """Splits texts given a ``window`` size and minimum ``anchor`` size in bytes. ``crowded`` holds hot routing keys."""

    window: int
    anchor: int
    crowded: KeyIndex = field(default_factory=lambda: KeyIndex(np.empty(0, np.uint64)))

    @property
    def widths(self) -> list[int]:
        """The anchor widths to try, in ascending order up to the full window size."""
        return sorted(set(np.linspace(self.anchor, self.window, 4, dtype=int).tolist()))

    def pieces(self, documents: pa.RecordBatch) -> Iterator[pa.Table]:
        """Yield size-bounded tables of document chunks that cover every window exactly once."""
        packed = PackedBytes.of(documents["text"])
        parents = pa.table(
            {"doc_id": documents["doc_id"], "start": np.zeros(len(documents), np.int32)}
        )
        chunk_counts = -(
            -np.maximum(packed.lengths - self.window + 1, 0) // _WINDOWS_PER_CHUNK
        )
        parent_indices = lengths_to_parent_indices(chunk_counts)
        relative_offsets = _WINDOWS_PER_CHUNK * concat_ranges(0, chunk_counts)
        lengths = np.minimum(
            packed.lengths[parent_indices] - relative_offsets,
            _WINDOWS_PER_CHUNK + self.window - 1,
        )
        for batch in iter_bounded_slices(lengths, _BYTES_PER_BATCH):
            yield pa.table(
                _slice_fragments(
                    parents,
                    packed,
                    parent_indices[batch],
                    relative_offsets[batch],
                    lengths[batch],
                )
            )

    def around_anchors(self, chunks: pa.Table, width: int) -> pa.Table:
        """Return one fragment per run of consecutive windows that share an anchor of ``width`` bytes."""
        packed = PackedBytes.of(chunks["bytes"].combine_chunks())
        hashes = _hash_substrings(packed, width)
        anchors = _find_minimizers(hashes, self.window - width + 1)
        cross_boundary_starts = packed.offsets[1:-1, None] - np.arange(1, self.window)
        anchors[cross_boundary_starts] = -1
        starts = find_run_starts(anchors)
        is_valid = anchors[starts] >= 0
        starts, window_counts = (
            starts[is_valid],
            np.diff(starts, append=len(anchors))[is_valid],
        )
        chunk_indices = np.searchsorted(packed.offsets, starts, "right") - 1
        anchors = anchors[starts]
        columns = _slice_fragments(
            chunks,
            packed,
            chunk_indices,
            starts - packed.offsets[chunk_indices],
            window_counts + self.window - 1,
        )
        pivots = (anchors - starts + width // 2).astype(np.int32)
        return pa.table({**columns, "pivot": pivots, "route": mix64(hashes[anchors])})

    def cut(self, documents: pa.RecordBatch) -> Iterator[pa.Table]:
        """Split documents (``doc_id``, ``text``) into fragments, re-splitting those with hot routing keys."""
        for chunks in self.pieces(documents):
            for width in self.widths:
                fragments = self.around_anchors(chunks, width)
                needs_split = np.zeros(len(fragments), bool)
                needs_split[self.crowded.find(fragments["route"].to_numpy())[0]] = (
                    width < self.window
                )
                if not needs_split.any():
                    yield fragments
                    break
                yield fragments.filter(~needs_split)
                chunks = fragments.filter(needs_split)

    def may_repeat(self, fragments: pa.Table) -> np.ndarray:
        """Return a mask that is False for fragments guaranteed to share no window with another document's fragments.

        A shared window has the same pivot in both fragments, and at least half of it lies on one side of the pivot.
        """
        packed = PackedBytes.of(fragments["bytes"].combine_chunks())
        pivots = fragments["pivot"].to_numpy()
        doc_ids = fragments["doc_id"].to_numpy()
        half_window = self.window // 2
        half_anchor = self.anchor // 2
        is_candidate = np.zeros(len(fragments), bool)
        for relative_offsets in (pivots - half_window, pivots - half_anchor):
            valid_indices = np.flatnonzero(
                (relative_offsets >= 0)
                & (relative_offsets + half_window + half_anchor <= packed.lengths)
            )
            side_hashes = packed.hashes(
                packed.offsets[valid_indices] + relative_offsets[valid_indices],
                np.full(len(valid_indices), half_window + half_anchor),
            )
            order = np.argsort(side_hashes)
            group_starts = find_run_starts(side_hashes[order])
            grouped_doc_ids = doc_ids[valid_indices[order]]
            has_multiple_docs = np.minimum.reduceat(
                grouped_doc_ids, group_starts
            ) < np.maximum.reduceat(grouped_doc_ids, group_starts)
            is_candidate[valid_indices[order]] |= np.repeat(
                has_multiple_docs, np.diff(group_starts, append=len(order))
            )
        return is_candidate
