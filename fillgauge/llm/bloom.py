"""A log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom Filter Language Models", 2007).

Each count is quantised to a logarithmic *level*, and its key is inserted once per level up to that level.
A lookup probes successive levels until the first miss, so a level is never underestimated, and
overestimating by ``d`` levels requires ``d`` consecutive false positives.

The key space is partitioned into independently built *segments*. The upper 32 bits of a key select its segment,
and the lower 32 bits, its *tag*, identify it within that segment, so only tags are shuffled. In a segment of a
million keys, one in 4,000 has a tag collision and is overestimated, which is far rarer than a false positive.
All bits of a probe are in the same 64-bit word, so each probe costs one memory access.
"""

import math
from dataclasses import dataclass

import numpy as np

from fillgauge.llm.arrays import GOLDEN_GAMMA, find_run_starts, mix64

_BITS_PER_PROBE = 5


@dataclass(frozen=True)
class Quantiser:
    """Maps counts to levels whose lower bounds grow by a factor of ``base``. Level 0 represents a count of 0."""

    base: float

    @property
    def bounds(self) -> np.ndarray:
        """The minimum count of each level, starting at level 1."""
        return np.unique(
            np.ceil(self.base ** np.arange(math.log(2.0**62, self.base)))
        ).astype(np.int64)

    def levels(self, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, counts, "right")

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Return the geometric midpoint of each level's count range."""
        bounds = self.bounds.astype(float)
        return np.append(0, np.sqrt(bounds[:-1] * (bounds[1:] - 1))).take(
            levels, mode="clip"
        )


def get_segment_ids(keys: np.ndarray, num_segments: int) -> np.ndarray:
    """Return each key's segment ID. Segments are equal-width key ranges, so sorted keys are grouped by segment."""
    return ((keys >> 32) * num_segments >> 32).view(np.int64)


def get_key_tags(keys: np.ndarray) -> np.ndarray:
    """Return the lower 32 bits of each key, which identify it within its segment."""
    return keys.astype(np.uint32)


def get_level_dtype(max_level: int) -> np.dtype:
    """Return the smallest signed integer dtype that can hold every level."""
    return np.min_scalar_type(-max_level - 1)


def count_keys_by_segment(
    keys: np.ndarray, num_segments: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs of the non-empty segments and their key counts. ``keys`` must be sorted."""
    segment_ids = get_segment_ids(keys, num_segments)
    starts = find_run_starts(segment_ids)
    return segment_ids[starts], np.diff(starts, append=len(keys))


def _compute_probe_masks(
    keys: np.ndarray, level: int, num_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index within its segment and its bit mask at the given level."""
    hashes = mix64(
        get_key_tags(keys) + np.uint64(level * int(GOLDEN_GAMMA) % (1 << 64))
    )
    masks = np.zeros(len(keys), np.uint64)
    for bit in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> 6 * bit & 63)
    return ((hashes >> 32) * num_words >> 32).view(np.int64), masks


def build_segment(
    keys: np.ndarray, levels: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build a segment's array of 64-bit words from distinct keys or their tags."""
    words = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_compute_probe_masks(keys, level, len(words)))
    return words


def read_levels(
    words: np.ndarray, offsets: np.ndarray, keys: np.ndarray, max_level: int
) -> np.ndarray:
    """Look up each key's level in a filter whose segment ``i`` is ``words[offsets[i]:offsets[i + 1]]``.

    When reading a single segment, tags can be passed instead of keys.
    """
    segment_ids = get_segment_ids(keys, len(offsets) - 1)
    starts = offsets[segment_ids]
    sizes = np.diff(offsets).view(np.uint64)[segment_ids]
    levels = np.zeros(len(keys), get_level_dtype(max_level))
    active_indices = np.arange(len(keys))
    for level in range(1, max_level + 1):
        word_indices, masks = _compute_probe_masks(
            keys[active_indices], level, sizes[active_indices]
        )
        active_indices = active_indices[
            words.take(starts[active_indices] + word_indices) & masks == masks
        ]
        if not len(active_indices):
            break
        levels[active_indices] = level
    return levels
