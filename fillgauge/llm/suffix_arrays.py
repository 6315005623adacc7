"""Per-shard suffix array construction by induced sorting (SA-IS), and longest common prefix (LCP) arrays.

Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009), and
Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
"""

import numpy as np

from fillgauge.llm.arrays import lengths_to_offsets, find_run_starts
from fillgauge.llm.texts import PackedBytes


def _is_s_type(symbols: np.ndarray) -> np.ndarray:
    """Return whether each suffix is S-type (smaller than the next suffix) rather than L-type (larger)."""
    starts = find_run_starts(symbols)
    values = symbols[starts]
    return np.repeat(
        np.append(values[:-1] < values[1:], True), np.diff(starts, append=len(symbols))
    )


class _InducedSortScan:
    """A left-to-right induced sorting pass that orders the suffixes selected by ``target_mask``."""

    def __init__(self, symbols: np.ndarray, target_mask: np.ndarray):
        self._symbols = symbols
        # For each suffix i, the bucket of suffix i - 1, or -1 if that suffix is not a target.
        self._bucket_before = np.roll((symbols + 1) * target_mask - 1, 1)
        self._vacancies = np.bincount(
            self._bucket_before + 1, minlength=int(symbols.max()) + 2
        )[1:]

    def __call__(self, seeds: np.ndarray) -> np.ndarray:
        """Place the seed suffixes at their bucket tails, then fill each bucket from its head.

        Each iteration processes all entries up to the next empty slot, since no induced suffix can precede it.
        """
        seed_symbols = self._symbols.take(seeds)
        bucket_heads = lengths_to_offsets(
            self._vacancies + np.bincount(seed_symbols, minlength=len(self._vacancies))
        )
        order = np.full(bucket_heads[-1], -1, np.int32)
        order[np.arange(len(seeds)) + np.cumsum(self._vacancies).take(seed_symbols)] = (
            seeds
        )
        cursor, window_size = 0, 1024
        while cursor < len(order):
            window = order[cursor : cursor + window_size]
            if window[first_empty := window.argmin()] < 0:
                window = window[:first_empty]
            cursor = cursor + len(window)
            window_size = 2 * len(window) + 1024
            buckets = self._bucket_before.take(window)
            (source_indices,) = (buckets >= 0).nonzero()
            sort_keys = (
                buckets.take(source_indices).astype(np.int64) << 32 | source_indices
            )
            sort_keys.sort()
            buckets = sort_keys >> 32
            slots = (
                bucket_heads.take(buckets)
                + np.arange(len(sort_keys))
                - buckets.searchsorted(buckets)
            )
            order[slots] = window.take(sort_keys & 0xFFFFFFFF) - 1
            # For duplicate bucket indices, NumPy keeps the last value assigned, which is also the largest.
            bucket_heads[buckets] = slots + 1
        return order


def _rank_substrings(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to already sorted substrings, so that equal substrings share a rank."""
    differs = lengths[1:] != lengths[:-1]
    candidates, offset = np.flatnonzero(~differs), 0
    while len(candidates):
        is_equal = symbols[offset:].take(starts.take(candidates)) == symbols[
            offset:
        ].take(starts[1:].take(candidates))
        differs[candidates.compress(~is_equal)], offset = True, offset + 1
        candidates = candidates.compress(is_equal & (lengths.take(candidates) > offset))
    return lengths_to_offsets(differs)


def _sort_lms_suffixes(lms_order: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Break ties between leftmost S-type (LMS) suffixes by recursing on the reduced string of substring ranks.

    A unique rank is already in place and ends any comparison, so it is only needed directly after a tied rank.
    """
    is_tied = np.bincount(ranks).take(ranks) > 1
    if not is_tied.any():
        return lms_order
    rank_by_position = np.empty_like(ranks)
    tied_by_position = np.empty_like(is_tied)
    rank_by_position[lms_order], tied_by_position[lms_order] = ranks, is_tied
    required_positions = np.flatnonzero(
        tied_by_position | np.roll(tied_by_position, 1) | (rank_by_position == 0)
    )
    dense_ranks = (
        np.cumsum(np.bincount(rank_by_position[required_positions]) > 0) - 1
    ).astype(np.int32)
    sorted_positions = required_positions.take(
        _sort_suffixes(dense_ranks.take(rank_by_position[required_positions]))
    )
    lms_order[is_tied] = sorted_positions.compress(
        tied_by_position.take(sorted_positions)
    )
    return lms_order


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of ``symbols``, which must end with a unique 0 sentinel."""
    is_s_type = _is_s_type(symbols)
    lms_starts = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    lms_indices = np.full(len(symbols), -1, np.int32)
    lms_indices[lms_starts] = np.arange(len(lms_starts))
    s_target_mask = is_s_type & (symbols > 0)
    forward_scan = _InducedSortScan(symbols, ~is_s_type)
    backward_scan = _InducedSortScan(symbols.max() - symbols, s_target_mask)

    def induce(seeds: np.ndarray) -> np.ndarray:
        """Induce the order of L-type suffixes from the LMS seeds, then of S-type suffixes from the L-types."""
        partial_order = forward_scan(seeds)
        return backward_scan(
            partial_order.compress(~s_target_mask.take(partial_order))[::-1]
        )[::-1]

    lms_order = lms_indices.take(
        induce(
            np.sort(symbols[lms_starts].astype(np.int64) << 32 | lms_starts)
            & 0xFFFFFFFF
        )
    )
    lms_order = lms_order.compress(lms_order >= 0)
    ranks = _rank_substrings(
        symbols,
        lms_starts.take(lms_order),
        np.diff(lms_starts, append=len(symbols) - 1).take(lms_order) + 1,
    )
    return induce(lms_starts.take(_sort_lms_suffixes(lms_order, ranks)))


def build_suffix_array(shard: PackedBytes) -> np.ndarray:
    """Return the byte offsets of the shard's suffixes in lexicographic order."""
    size = shard.offsets[-1]
    if not size:
        return np.empty(0, np.int32)
    symbols = shard.data[: size + 1].astype(np.int16) + 1
    symbols[-1] = 0
    return _sort_suffixes(symbols)[1:]


def _common_prefix_lengths(
    shard: PackedBytes, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length in bytes of each suffix pair, comparing eight bytes at a time."""
    lanes = shard.lanes
    max_lengths = shard.offsets[-1] - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    while len(active_pairs):
        matched_bytes = lengths[active_pairs]
        diff_bits = (
            lanes[left[active_pairs] + matched_bytes]
            ^ lanes[right[active_pairs] + matched_bytes]
        )
        matched_bytes += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        lengths[active_pairs] = matched_bytes
        active_pairs = active_pairs.compress(
            (diff_bits == 0) & (matched_bytes < max_lengths[active_pairs])
        )
    return np.minimum(lengths, max_lengths)


def build_plcp_array(shard: PackedBytes, suffix_array: np.ndarray) -> np.ndarray:
    """Return the permuted LCP array: each position's LCP length with its predecessor in the suffix array.

    If both suffixes are preceded by the same byte, the value is the previous position's minus one,
    so only the remaining (irreducible) pairs are compared.
    """
    size = len(suffix_array)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (
        shard.data.take(predecessors[:-1]) == shard.data[:size][:-1]
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(size, np.int32)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        shard, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)
