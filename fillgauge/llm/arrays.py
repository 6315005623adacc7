"""NumPy steps that several operators run inside their tasks."""

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map unsigned 64-bit values one to one onto values whose bits look independent."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine_hashes(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """One hash for two hashes in order."""
    return mix64(earlier * GOLDEN_GAMMA + later)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, followed by the total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For every element of pieces of these lengths, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def iter_runs(values: np.ndarray) -> Iterator[slice]:
    """The runs of equal neighbours."""
    starts = find_run_starts(values).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cover all items with slices whose sizes sum to at most ``limit``; a larger item is a slice by itself."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


class KeyIndex:
    """Exact lookup of unsigned 64-bit keys. A table of flags turns most absent keys away before the search."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        self._bits = min(24, len(keys).bit_length() + 5)
        self._flags = np.zeros(1 << self._bits, bool)
        self._flags[self._slots(keys)] = True

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * GOLDEN_GAMMA) >> (64 - self._bits)).view(np.int64)

    def _search(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        likely = np.flatnonzero(self._flags.take(self._slots(probes)))
        places = np.searchsorted(self._keys, probes[likely])
        present = self._keys.take(places, mode="clip") == probes[likely]
        return likely[present], places[present]

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions of the probes that are present, and for each the position of one equal key."""
        found, places = self._search(probes)
        return found, self._order[places]

    def pairs(
        self, probes: np.ndarray, limit: int = 1 << 20
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The positions of every equal probe and key, in order of probe, about ``limit`` pairs at a time."""
        found, places = self._search(probes)
        counts = np.searchsorted(self._keys, probes[found], "right") - places
        for part in iter_bounded_slices(counts, limit):
            yield np.repeat(found[part], counts[part]), self._order[
                concat_ranges(places[part], counts[part])
            ]
